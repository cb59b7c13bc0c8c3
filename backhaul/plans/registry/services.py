"""Configuration and service discovery."""

from pyspark.sql import DataFrame, SparkSession

from backhaul.operators import registry
from backhaul.operators.registry import LEASE_SECONDS
from backhaul.plans import job
from backhaul.scratch import resolve_output_folder
from backhaul.sources.outputs import write_report
from backhaul.sources.tables import read_table, stream_table
from backhaul.streaming.alerts import detect_expired_leases, monitor_late_data
from backhaul.streaming.corrections import update_leases, recompute_affected_windows
from backhaul.streaming.latest import stream_latest_records
from backhaul.streaming.runner import MAX_FILES, run_foreach_batch, running_query
from backhaul.streaming.tables import Journal, KeyedTable, day_of


@job
def watch_config(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    prefix: str = "/config/",
    max_files: int = MAX_FILES,
) -> DataFrame:
    """Maintain a table of current settings from the stream of registry events.

    For each key under `prefix`, the put or delete with the highest `seq` wins. Subscribers read upserts and
    deletes from the table's `changes`; a stale put that arrives late is never emitted there.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    settings = KeyedTable(spark, f"{out_dir}/settings", ["entry_key"])
    events = stream_table(spark, data_dir, "registry_events", max_files).where(
        "op IN ('put', 'delete')"
    )
    changes = events.where(events.entry_key.startswith(prefix)).selectExpr(
        "entry_key", "entry_value", "seq", "op = 'delete' AS deleted"
    )
    run_foreach_batch(
        stream_latest_records(changes, settings.key, "seq"), out_dir, settings.write
    )
    return settings.read()


@job
def discover_instances(
    spark: SparkSession, data_dir: str, *, lease_seconds: float = LEASE_SECONDS
) -> DataFrame:
    """Resolve each service lookup to the instances that were live at lookup time.

    Returns one row per lookup and instance whose latest prior event is a heartbeat within the lease duration. `host`
    and `port` come from the instance's latest put, and are null if that put omits them.
    """
    return registry.resolve_lookups(
        read_table(spark, data_dir, "registry_events"), lease_seconds
    )


@job
def watch_service_members(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    lease_seconds: float = LEASE_SECONDS,
    max_files: int = MAX_FILES,
) -> DataFrame:
    """Emit a membership notification whenever an instance joins or leaves a service.

    Returns one row per instance put or delete, with the sorted names of the instances that hold a lease immediately
    after it. Notifications affected by a late event are recomputed.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    journal = Journal(spark, f"{out_dir}/events", "seq", day_of("ts"))
    notifications = KeyedTable(spark, f"{out_dir}/notices", ["seq"])
    events = registry.get_instance_events(
        stream_table(spark, data_dir, "registry_events", max_files)
    )

    def update_notifications(batch_df: DataFrame, batch_id: int) -> None:
        recompute_affected_windows(
            batch_df,
            batch_id,
            journal,
            notifications,
            compute=lambda history: registry.build_membership_notifications(
                history, lease_seconds
            ),
            group="service",
            result_time="ts",
            reach_seconds=-lease_seconds,
        )

    run_foreach_batch(
        events.select("seq", "ts", "op", "service", "instance"),
        out_dir,
        update_notifications,
    )
    return notifications.read().drop("ts")


@job
def expire_leases(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    lease_seconds: float = LEASE_SECONDS,
    max_files: int = MAX_FILES,
) -> DataFrame:
    """Record the instances that stopped sending heartbeats without deregistering.

    Returns one row per expired lease, with its start time, expiry time and heartbeat count. A heartbeat exactly at
    the deadline renews the lease. An active lease is reported as expired at its deadline until a later event
    updates it.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    journal = Journal(spark, f"{out_dir}/events", "seq", day_of("ts"))
    leases = KeyedTable(
        spark, f"{out_dir}/leases", ["entry_key", "first_seq"], found_by=["entry_key"]
    )
    events = registry.get_instance_events(
        stream_table(spark, data_dir, "registry_events", max_files)
    )
    run_foreach_batch(
        events.select("seq", "ts", "op", "entry_key"),
        out_dir,
        lambda batch_df, batch_id: update_leases(
            batch_df, batch_id, journal, leases, lease_seconds
        ),
    )
    return (
        leases.read()
        .where("lost")
        .selectExpr("entry_key", "deadline AS lost_at", "leased_at", "heartbeats")
    )


@job
def lease_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    lease_seconds: float = LEASE_SECONDS,
    lateness: str = "3 days",
    max_files: int = MAX_FILES,
) -> DataFrame:
    """Emit a final alert for each expired lease, once no heartbeat arriving within `lateness` can renew it.

    Unlike `expire_leases`, this keeps no history and its output is append-only, so alerts are safe to act on. The run
    report includes the final `watermark`, beyond which alerts are still pending, and `dropped_rows`, the number of
    rows dropped as late data.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    events = registry.get_instance_events(
        stream_table(spark, data_dir, "registry_events", max_files)
    )
    alerts = detect_expired_leases(events, lease_seconds, lateness)
    path = f"{out_dir}/alerts"
    writer = alerts.writeStream.format("parquet").option("path", path)
    with running_query(spark, writer, f"{out_dir}/checkpoint") as query:
        for metrics in monitor_late_data(query):
            write_report(spark, out_dir, **metrics)
    return spark.read.schema(alerts.schema).parquet(path)
