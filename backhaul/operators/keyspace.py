"""Reconstruct the state of string keys and hashes from a key-value store's command log.

A key is `(db, key_name)`. Commands are applied in `seq` order; the log may be out of order and contain
duplicates.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backhaul.functions.labels import all_matching_labels, first_matching_label
from backhaul.functions.patterns import matches_glob
from backhaul.functions.times import epoch_millis, moment
from backhaul.operators import ordered
from backhaul.operators.joins import flag_matches, get_latest_per_key, skew_safe_join
from backhaul.scratch import checkpoint

KEY_COLUMNS = ["db", "key_name"]
TARGET_COLUMNS = ["target_db", "target_key"]
NUM_DATABASES = 16

# The key type produced by each write command.
KEY_TYPES = {"SET": "string", "HSET": "hash", "ZADD": "zset", "ZINCRBY": "zset"}

# Sentinel TTL values for a key with no expiry and for a key that no longer exists.
TTL_NO_EXPIRY = -1
TTL_KEY_MISSING = -2


def get_current_strings(commands_df: DataFrame) -> DataFrame:
    """Return the keys whose latest SET or DEL is a SET, with `text_value`, `set_seq` and `set_at`."""
    writes_df = commands_df.where("command IN ('SET', 'DEL')")
    latest_df = get_latest_per_key(
        writes_df.select(*KEY_COLUMNS, "seq", "ts", "command", "text_value"),
        KEY_COLUMNS,
        "seq",
    )
    return latest_df.where("command = 'SET'").selectExpr(
        *KEY_COLUMNS, "text_value", "seq AS set_seq", "ts AS set_at"
    )


def resolve_reads(commands_df: DataFrame) -> DataFrame:
    """Return each GET and EXISTS with whether its key existed at that point (`found`) and, for GET, the value read."""
    timeline_df = commands_df.where(
        "command IN ('SET', 'DEL', 'GET', 'EXISTS')"
    ).select("seq", *KEY_COLUMNS, "command", "text_value")
    write = F.expr("IF(command IN ('SET', 'DEL'), struct(command, text_value), NULL)")
    resolved_df = ordered.with_running_values(
        timeline_df,
        KEY_COLUMNS,
        ["seq"],
        {"write": ordered.last_before(write)},
        drop_copies=True,
    )
    return resolved_df.where("command IN ('GET', 'EXISTS')").selectExpr(
        "seq",
        *KEY_COLUMNS,
        "command",
        "write.command <=> 'SET' AS found",
        "IF(command = 'GET' AND write.command = 'SET', write.text_value, NULL) AS text_value",
    )


def scan_keys(commands_df: DataFrame, patterns: Sequence[str]) -> DataFrame:
    """Return one row per glob pattern and existing key that matches it, with the key's type."""
    matched_patterns = all_matching_labels(
        {pattern: matches_glob(F.col("key_name"), pattern) for pattern in patterns}
    )
    writes_df = commands_df.where(F.col("command").isin(*KEY_TYPES, "DEL")).select(
        *KEY_COLUMNS, "seq", "command"
    )
    existing_df = (
        get_latest_per_key(writes_df, KEY_COLUMNS, "seq")
        .where("command != 'DEL'")
        .replace(KEY_TYPES, subset="command")
    )
    return existing_df.select(
        F.explode(matched_patterns).alias("key_pattern"),
        *KEY_COLUMNS,
        F.col("command").alias("key_type"),
    )


def sample_keys(keys_df: DataFrame, sample_size: int, seed: int) -> DataFrame:
    """Sample up to `sample_size` keys per database. Ordering by a seeded hash makes this independent of partitioning."""
    sort_order = [F.xxhash64(F.lit(seed), *KEY_COLUMNS), "key_name"]
    sampled_df = ordered.top_n_per_group(
        keys_df.select(*KEY_COLUMNS), ["db"], sort_order, sample_size, "draw"
    )
    key_counts_df = keys_df.groupBy("db").agg(F.count("*").alias("live_keys"))
    return sampled_df.join(key_counts_df, "db").selectExpr(
        "db", "int(draw) AS draw", "key_name", "live_keys"
    )


def get_last_deletes(commands_df: DataFrame) -> DataFrame:
    """Return the `seq` of the latest DEL as `deleted_seq` for each key that was ever deleted."""
    return (
        commands_df.where("command = 'DEL'")
        .groupBy(*KEY_COLUMNS)
        .agg(F.max("seq").alias("deleted_seq"))
    )


def get_hash_fields(commands_df: DataFrame) -> DataFrame:
    """Return one row per current `field` of every hash, with its latest `value`."""
    writes_df = commands_df.where("command = 'HSET' AND member_name IS NOT NULL")
    fields_df = writes_df.selectExpr(
        *KEY_COLUMNS, "member_name AS field", "text_value AS value", "seq"
    )
    latest_df = skew_safe_join(
        get_latest_per_key(fields_df, [*KEY_COLUMNS, "field"], "seq"),
        get_last_deletes(commands_df),
        KEY_COLUMNS,
        "left",
    )
    return latest_df.where("deleted_seq IS NULL OR seq > deleted_seq").select(
        *KEY_COLUMNS, "field", "value"
    )


def collect_hash_entries(fields_df: DataFrame) -> DataFrame:
    """Return one row per hash with its sorted `entries`. Use `get_hash_fields` for hashes too large for one row."""
    entries = F.sort_array(F.collect_list(F.struct("field", "value")))
    return fields_df.groupBy(*KEY_COLUMNS).agg(
        F.count("*").alias("field_count"), entries.alias("entries")
    )


def compute_ttls(commands_df: DataFrame, as_of: datetime) -> DataFrame:
    """Compute the TTL at `as_of` of every key ever SET, in milliseconds (`pttl`) and seconds (`ttl`).

    Each command sets or clears the expiry time. A key is missing if, after its last SET, it was deleted or a
    command arrived at or after the previous expiry time: an expired key cannot be renewed.
    """
    expires_at = F.expr(
        """CASE command WHEN 'EXPIRE' THEN now + amount * 1000 WHEN 'PEXPIRE' THEN now + amount
                        WHEN 'EXPIREAT' THEN amount * 1000 WHEN 'PEXPIREAT' THEN amount END"""
    )
    timeline_df = (
        commands_df.withColumns(
            {
                "now": epoch_millis(F.col("ts")),
                "amount": F.col("amount").cast("decimal(19,0)"),
            }
        )
        .where(
            """command IN ('SET', 'DEL', 'PERSIST')
               OR command IN ('EXPIRE', 'PEXPIRE', 'EXPIREAT', 'PEXPIREAT') AND amount IS NOT NULL"""
        )
        .select(*KEY_COLUMNS, "seq", "command", "now", expires_at.alias("deadline"))
    )
    previous_expiry = {"due": ordered.previous(F.col("deadline"))}
    key_state_df = (
        ordered.with_running_values(
            timeline_df, KEY_COLUMNS, ["seq"], previous_expiry, drop_copies=True
        )
        .groupBy(*KEY_COLUMNS)
        .agg(
            F.expr("max(seq) FILTER (WHERE command = 'SET') AS created"),
            F.expr("max(seq) FILTER (WHERE command = 'DEL' OR now >= due) AS ended"),
            (F.max_by("deadline", "seq") - epoch_millis(moment(as_of))).alias(
                "remaining"
            ),
        )
        .where("created IS NOT NULL")
    )
    sentinel_sql = f"CASE WHEN ended > created OR remaining <= 0 THEN {TTL_KEY_MISSING} WHEN remaining IS NULL THEN {TTL_NO_EXPIRY} END"
    max_ttl = 2**63 - 1
    return key_state_df.selectExpr(
        *KEY_COLUMNS,
        f"coalesce({sentinel_sql}, try_cast(remaining AS BIGINT), {max_ttl}) AS pttl",
        f"coalesce({sentinel_sql}, try_cast(round(remaining / 1000) AS BIGINT), {max_ttl}) AS ttl",
    )


def with_move_targets(commands_df: DataFrame) -> DataFrame:
    """Add `target_db` and `target_key` for RENAME, RENAMENX and MOVE; at least one is null if the target is invalid."""
    is_rename = "command IN ('RENAME', 'RENAMENX')"
    is_valid_move = f"command = 'MOVE' AND amount BETWEEN 0 AND {NUM_DATABASES - 1}"
    return commands_df.selectExpr(
        "*",
        f"CASE WHEN {is_rename} THEN db WHEN {is_valid_move} THEN try_cast(amount AS INT) END AS target_db",
        f"CASE WHEN {is_rename} THEN new_key WHEN {is_valid_move} THEN key_name END AS target_key",
    )


def validate_moves(snapshot_df: DataFrame, commands_df: DataFrame) -> DataFrame:
    """Validate all renames and moves of the snapshot's keys as one batch; `reason` is null for valid requests.

    Requests that share a key are all rejected, because the result would depend on their order.
    """
    moves_df = (
        with_move_targets(commands_df)
        .dropna(subset=TARGET_COLUMNS)
        .select("seq", "command", *KEY_COLUMNS, *TARGET_COLUMNS)
        .distinct()
    )
    requests_df = checkpoint(
        skew_safe_join(
            moves_df, snapshot_df.select(*KEY_COLUMNS, "text_value"), KEY_COLUMNS
        )
    )
    affected_keys = F.array_distinct(
        F.array(
            F.struct(*KEY_COLUMNS),
            F.expr("struct(target_db AS db, target_key AS key_name)"),
        )
    )
    conflicts_df = (
        requests_df.select(F.inline(affected_keys))
        .groupBy(*KEY_COLUMNS)
        .count()
        .where("count > 1")
        .select(*KEY_COLUMNS)
    )
    flagged_df = flag_matches(
        flag_matches(requests_df, conflicts_df, "source_shared"),
        conflicts_df.toDF(*TARGET_COLUMNS),
        "target_shared",
    )
    flagged_df = flag_matches(
        flagged_df,
        snapshot_df.select(*KEY_COLUMNS).toDF(*TARGET_COLUMNS),
        "target_live",
    )
    reason = first_matching_label(
        {
            "same_key": F.expr("db = target_db AND key_name = target_key"),
            "shared_key": F.expr("source_shared OR target_shared"),
            "target_exists": F.expr("target_live AND command != 'RENAME'"),
        }
    )
    return flagged_df.select(*requests_df.columns, reason.alias("reason"))


def apply_moves(snapshot_df: DataFrame, moves_df: DataFrame) -> DataFrame:
    """Apply the moves accepted by `validate_moves` to the snapshot; `moved` flags their target keys."""
    affected_keys_df = moves_df.select(*KEY_COLUMNS).union(
        moves_df.select(*TARGET_COLUMNS)
    )
    unchanged_df = snapshot_df.join(
        affected_keys_df, KEY_COLUMNS, "left_anti"
    ).selectExpr(*KEY_COLUMNS, "text_value", "false AS moved")
    return unchanged_df.union(
        moves_df.selectExpr(*TARGET_COLUMNS, "text_value", "true")
    )
