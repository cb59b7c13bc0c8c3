"""Correct order-dependent results for late-arriving data by recomputing only what each batch can affect."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backhaul.functions.times import time_bucket
from backhaul.operators.file_trees import derive_change_events
from backhaul.operators.joins import get_latest_per_key, skew_safe_join, union_all
from backhaul.operators.registry import build_leases
from backhaul.scratch import checkpoint
from backhaul.streaming.tables import Journal, KeyedTable, lowest


def recompute_affected_windows(
    batch_df: DataFrame,
    batch_id: int,
    journal: Journal,
    result_table: KeyedTable,
    compute: Callable[[DataFrame], DataFrame],
    group: str,
    result_time: str,
    reach_seconds: float,
) -> None:
    """Update results that each depend only on rows in the same `group` within `reach_seconds` of `result_time`.

    `reach_seconds` is positive for a lookahead window, such as a session, and negative for a lookback window. Time
    is split into buckets of that length. A new row can affect results in its own bucket and one adjacent bucket,
    which are recomputed from the three buckets centred on the row.
    """
    new_rows = journal.append(batch_df, batch_id)
    if batch_id <= 1:
        result_table.write(compute(new_rows), batch_id)
        return

    bucket_seconds = abs(reach_seconds)
    affected_buckets = new_rows.select(
        group, time_bucket(F.col("ts"), bucket_seconds).alias("_cell")
    ).distinct()

    def filter_to_buckets(
        df: DataFrame, time_col: str, offsets: Sequence[int]
    ) -> DataFrame:
        buckets = affected_buckets.withColumn(
            "_cell",
            F.explode(F.array(*(F.col("_cell") + offset for offset in offsets))),
        )
        bucketed_df = df.withColumn(
            "_cell", time_bucket(F.col(time_col), bucket_seconds)
        )
        return skew_safe_join(
            bucketed_df, buckets, [group, "_cell"], "left_semi"
        ).select(*df.columns)

    history = journal.around(new_rows, "ts", 2 * bucket_seconds, batch_id)
    recomputed_df = compute(
        checkpoint(filter_to_buckets(history, "ts", (-1, 0, 1)).unionByName(new_rows))
    )
    result_table.write(
        filter_to_buckets(
            recomputed_df, result_time, (-1, 0) if reach_seconds > 0 else (0, 1)
        ),
        batch_id,
    )


def update_leases(
    events: DataFrame,
    batch_id: int,
    journal: Journal,
    lease_table: KeyedTable,
    lease_seconds: float,
) -> None:
    """Update the lease table. A late event can merge two leases or split one.

    Each instance is recomputed from the start of the first lease that was still active at its earliest new
    event. Events of leases that had already ended are not replayed.
    """
    new_events = journal.append(events, batch_id)
    if batch_id <= 1:
        lease_table.write(build_leases(new_events, lease_seconds), batch_id)
        return

    earliest_events = new_events.groupBy("entry_key").agg(
        F.expr("min(struct(ts, seq)) AS since")
    )
    existing_leases = lease_table.read(
        batch_id, among=earliest_events.select("entry_key")
    )
    affected_leases = checkpoint(
        skew_safe_join(existing_leases, earliest_events, "entry_key")
        .where("deadline >= since.ts")
        .select(*existing_leases.columns)
    )
    lease_starts = affected_leases.selectExpr(
        "entry_key", "struct(leased_at AS ts, first_seq AS seq) AS since"
    )
    replay_starts = checkpoint(
        earliest_events.union(lease_starts)
        .groupBy("entry_key")
        .agg(F.min("since").alias("since"))
    )

    recent_events = journal.where(
        F.col("ts") >= lowest(replay_starts, F.col("since.ts")), batch_id
    )
    replay_events = (
        skew_safe_join(recent_events, replay_starts, "entry_key")
        .where("struct(ts, seq) >= since")
        .select(*new_events.columns)
    )
    lease_table.replace(
        affected_leases,
        checkpoint(
            build_leases(checkpoint(replay_events.union(new_events)), lease_seconds)
        ),
        batch_id,
    )


def update_file_events(
    writes: DataFrame,
    batch_id: int,
    journal: Journal,
    state_table: KeyedTable,
    event_table: KeyedTable,
) -> None:
    """Update the file event table. A late write also changes the event derived from the next write to its path.

    Writes are replayed starting at the batch's minimum `file_id`. Each path's initial digest comes from its latest
    stored state or, if it has been written since, from the `before` value of the first of those writes.
    """
    history = state_candidates = new_writes = journal.append(writes, batch_id)
    if batch_id > 1:
        min_file_id = lowest(new_writes, F.col("file_id"))
        paths = new_writes.select("file_path").distinct()
        recent_writes = journal.where(
            F.col("file_id") >= min_file_id, batch_id, beside=paths
        )
        replay_writes = checkpoint(
            skew_safe_join(recent_writes, paths, "file_path", "left_semi")
        )
        first_write_ids = (
            replay_writes.groupBy("file_path")
            .agg(F.min("file_id").alias("file_id"))
            .select("file_id")
        )
        digests_from_events = event_table.read(
            batch_id, among=first_write_ids
        ).selectExpr("file_path", "before AS digest")
        digests_from_state = (
            state_table.read(batch_id, among=paths)
            .where(F.col("file_id") < min_file_id)
            .select("file_path", "digest")
        )
        history = checkpoint(
            union_all(
                [new_writes, replay_writes, digests_from_events, digests_from_state]
            )
        )
        state_candidates = new_writes.unionByName(replay_writes)
    changes = derive_change_events(history).where("file_id IS NOT NULL")
    event_table.write(changes.withColumn("deleted", F.col("event").isNull()), batch_id)
    state_table.write(
        get_latest_per_key(
            state_candidates.select("file_path", "file_id", "digest"),
            state_table.key,
            "file_id",
        ),
        batch_id,
    )
