"""Append-only alerts for expired leases, computed with bounded state."""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from backhaul.functions.times import seconds_to_interval, epoch_micros, time_bucket

_LEASES_PER_CELL = 100


def detect_expired_leases(
    events: DataFrame, lease_seconds: float, watermark_delay: str
) -> DataFrame:
    """Emit a row for each heartbeat in a `get_instance_events` stream with no further event within `lease_seconds`.

    A row is emitted once the maximum event time is `watermark_delay` past `lost_at`. Its state is then evicted, and
    events behind the watermark are dropped. Each instance's timeline is split into time buckets that overlap by one
    lease duration, which distributes a hot key across tasks.
    """
    lease_duration = seconds_to_interval(lease_seconds)
    bucket_seconds = lease_seconds * _LEASES_PER_CELL
    ts, last_event = F.col("ts"), F.col("last")
    return (
        events.withColumn("event_time", F.timestamp_micros(epoch_micros(ts)))
        .withWatermark("event_time", watermark_delay)
        .withColumn(
            "cell",
            F.explode(
                F.sequence(
                    time_bucket(ts - lease_duration, bucket_seconds),
                    time_bucket(ts, bucket_seconds),
                )
            ),
        )
        .groupBy(
            "entry_key",
            "cell",
            F.session_window("event_time", f"{lease_seconds} seconds"),
        )
        .agg(F.max(F.struct("ts", "seq", "op")).alias("last"))
        .where(
            (last_event["op"] != "delete")
            & (time_bucket(last_event["ts"], bucket_seconds) == F.col("cell"))
        )
        .select("entry_key", (last_event["ts"] + lease_duration).alias("lost_at"))
    )


def monitor_late_data(query: StreamingQuery) -> Iterator[dict]:
    """Poll a query, yielding cumulative `dropped_rows` and the `watermark` when it drops late rows or terminates."""
    metrics = {"dropped_rows": 0, "watermark": None}
    last_batch_id = -1
    is_terminated = False
    while not is_terminated:
        is_terminated = query.awaitTermination(1)
        dropped_count = 0
        for progress in query.recentProgress:
            if (
                progress["batchId"] > last_batch_id
                and "addBatch" in progress["durationMs"]
            ):
                last_batch_id, metrics["watermark"] = progress["batchId"], progress[
                    "eventTime"
                ].get("watermark")
                dropped_count += sum(
                    operator["numRowsDroppedByWatermark"]
                    for operator in progress["stateOperators"]
                )
        metrics["dropped_rows"] += dropped_count
        if dropped_count or is_terminated:
            yield dict(metrics)
