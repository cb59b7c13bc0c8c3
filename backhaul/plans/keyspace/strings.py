"""Jobs for the key-value store's string keys and hashes."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backhaul.functions.times import moment
from backhaul.operators import keyspace
from backhaul.operators.renames import trace_value_lineage
from backhaul.plans import job
from backhaul.scratch import checkpoint, resolve_output_folder
from backhaul.sources.outputs import accepted, publish, publish_with_quarantine
from backhaul.sources.tables import read_table

KEY_PATTERNS = ("*", "cache:*", "board:*:w?", "[ps]*:b*")


@job
def kv_snapshot(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: datetime | None = None,
) -> DataFrame:
    """Write a snapshot of the string keys and their values, at the end of the log or at `as_of`.

    Returns one row per key whose latest SET or DEL is a SET. Expiry and renames are handled separately by `kv_ttl`
    and `kv_trace_renames`.
    """
    commands = read_table(spark, data_dir, "kv_commands")
    if as_of is not None:
        commands = commands.where(F.col("ts") <= moment(as_of))
    return publish(
        keyspace.get_current_strings(commands),
        f"{resolve_output_folder(spark, out_dir)}/strings",
    )


@job
def kv_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each GET and EXISTS as a cache hit or miss.

    A read is a hit if the latest preceding SET or DEL of its key is a SET. GET hits also include the value.
    """
    return keyspace.resolve_reads(read_table(spark, data_dir, "kv_commands"))


@job
def kv_scan(
    spark: SparkSession, data_dir: str, *, patterns: tuple[str, ...] = KEY_PATTERNS
) -> DataFrame:
    """Search the keyspace with glob patterns.

    Returns one row per pattern and existing key that fully matches it. The key's latest write determines its type:
    'string', 'hash' or 'zset'.
    """
    return keyspace.scan_keys(read_table(spark, data_dir, "kv_commands"), patterns)


@job
def kv_random_keys(
    spark: SparkSession, data_dir: str, *, size: int = 10, seed: int = 0
) -> DataFrame:
    """Randomly sample string keys for spot checks.

    Returns up to `size` distinct live keys per database, with that database's live key count. The sample is
    deterministic for a given seed.
    """
    return keyspace.sample_keys(
        keyspace.get_current_strings(read_table(spark, data_dir, "kv_commands")),
        size,
        seed,
    )


@job
def hash_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contents of each hash at the end of the log, one row per key.

    `entries` lists the fields written since the key's last DEL, sorted by name, each with its latest value.
    """
    return keyspace.collect_hash_entries(hash_field_table(spark, data_dir))


@job
def hash_field_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contents of each hash at the end of the log, one row per field.

    Unlike `hash_snapshot`, this works for hashes of any size.
    """
    return keyspace.get_hash_fields(read_table(spark, data_dir, "kv_commands"))


@job
def kv_ttl(
    spark: SparkSession, data_dir: str, *, as_of: datetime = datetime(2022, 2, 1)
) -> DataFrame:
    """Compute the remaining time to live (TTL) of each string key at `as_of`.

    Returns one row per key that was ever SET, with its TTL in milliseconds (`pttl`) and seconds (`ttl`). -1 means the
    key has no expiry and -2 means it no longer exists.
    """
    return keyspace.compute_ttls(read_table(spark, data_dir, "kv_commands"), as_of)


@job
def kv_rekey(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply all logged renames and moves to the final snapshot as one batch.

    Requests that share a key are rejected, as is a RENAMENX or MOVE to an existing key. Writes the new snapshot, in
    which `moved` flags the destination keys of applied requests.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    commands = read_table(spark, data_dir, "kv_commands")
    snapshot = checkpoint(
        keyspace.get_current_strings(commands).select(
            *keyspace.KEY_COLUMNS, "text_value"
        )
    )
    moves = accepted(
        publish_with_quarantine(
            keyspace.validate_moves(snapshot, commands), f"{out_dir}/requests", "reason"
        )
    )
    return publish(keyspace.apply_moves(snapshot, moves), f"{out_dir}/strings")


@job
def kv_trace_renames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay renames and moves in log order to trace the lineage of each value.

    Returns one row per string key at the end of the log, with the SET that wrote its value (`origin_seq`) and the
    number of times the value was renamed or moved.
    """
    return trace_value_lineage(read_table(spark, data_dir, "kv_commands"))
