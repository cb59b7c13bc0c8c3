"""Compute leases and service membership from a service registry's event log.

An instance registers under `/services/SERVICE/INSTANCE`. Each put or keepalive is a heartbeat that holds its
lease for a fixed TTL, and a delete releases the lease. Events are ordered by `ts`, then `seq`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from backhaul.functions import json_values
from backhaul.functions.times import seconds_to_interval, time_bucket
from backhaul.operators import ordered
from backhaul.operators.joins import skew_safe_join, union_all
from backhaul.scratch import checkpoint

LEASE_SECONDS = 10

_ADDRESS_SCHEMA = StructType(
    [StructField("host", StringType()), StructField("port", IntegerType())]
)
_ORDER_COLUMNS = ["ts", "seq"]


def _key_part(index: int) -> Column:
    return F.split_part("entry_key", F.lit("/"), F.lit(index))


def get_instance_events(events_df: DataFrame) -> DataFrame:
    """Return the put, keepalive and delete events of service instances, adding `service` and `instance` columns."""
    is_instance = F.col("entry_key").rlike(r"\A/services/[^/]+/[^/]+\z")
    instance_events_df = events_df.where(
        F.col("op").isin("put", "keepalive", "delete") & is_instance
    )
    return instance_events_df.withColumns(
        {"service": _key_part(3), "instance": _key_part(4)}
    )


def get_service_lookups(events_df: DataFrame) -> DataFrame:
    """Return the `seq`, `ts` and `service` of each distinct `discover` request."""
    lookups_df = events_df.where(
        (F.col("op") == "discover") & F.col("entry_key").rlike(r"\A/services/[^/]+\z")
    )
    return lookups_df.select("seq", "ts", _key_part(3).alias("service")).distinct()


def find_live_instances(
    events_df: DataFrame,
    probes_df: DataFrame,
    lease_seconds: float,
    details: Column | None = None,
) -> DataFrame:
    """Return one row per probe (`seq`, `ts`, `service`) and `instance` that holds a lease just after the probe.

    `details` is an expression over an event. Each row gets the instance's last non-null value as of the probe.

    Each probe is joined only to instances with a heartbeat within one TTL of it, and only once per instance
    regardless of heartbeat count. Each pair is then checked with an as-of lookup in that instance's event history.
    """
    lease_ttl = seconds_to_interval(lease_seconds)
    bucket = time_bucket(F.col("ts"), lease_seconds)
    heartbeat_buckets_df = (
        events_df.where("op != 'delete'")
        .withColumn("cell", F.explode(F.array(bucket, bucket + 1)))
        .groupBy("service", "instance", "cell")
        .agg(
            F.min("ts").alias("first_beat"),
            (F.max("ts") + lease_ttl).alias("last_deadline"),
        )
    )
    candidates_df = (
        skew_safe_join(
            probes_df.withColumn("cell", bucket),
            heartbeat_buckets_df,
            ["service", "cell"],
        )
        .where("ts >= first_beat AND ts < last_deadline")
        .selectExpr("service", "instance", *_ORDER_COLUMNS, "true AS is_probe")
    )
    details = F.lit(None).cast("boolean") if details is None else details
    # No need to deduplicate events: a probe gets the same result whichever duplicate sorts last.
    history_df = events_df.select(
        "service",
        "instance",
        *_ORDER_COLUMNS,
        F.lit(False).alias("is_probe"),
        "op",
        details.alias("given")
    )
    timeline_df = ordered.with_running_values(
        checkpoint(union_all([history_df, candidates_df])),
        ["service", "instance"],
        [*_ORDER_COLUMNS, "is_probe"],
        {
            "last_event": ordered.last_before(
                F.when(~F.col("is_probe"), F.struct("op", "ts"))
            ),
            "details": ordered.last_before(F.col("given")),
        },
    )
    holds_lease = (F.col("last_event.op") != "delete") & (
        F.col("ts") < F.col("last_event.ts") + lease_ttl
    )
    return timeline_df.where(F.col("is_probe") & holds_lease).select(
        "seq", "service", "instance", "details"
    )


def resolve_lookups(
    events_df: DataFrame, lease_seconds: float = LEASE_SECONDS
) -> DataFrame:
    """Return the live instances for each lookup, with the host and port from their latest put."""
    instance_events_df = get_instance_events(events_df)
    puts_df = json_values.with_parsed_json(
        instance_events_df.where("op = 'put'"), "parsed", F.col("entry_value")
    )
    registration = F.struct(
        json_values.conform_to_type(F.col("parsed"), _ADDRESS_SCHEMA).alias("address")
    )
    puts_df = checkpoint(
        puts_df.withColumn("registered", registration).drop("parsed", "entry_value")
    )
    enriched_df = union_all([puts_df, instance_events_df.where("op != 'put'")])
    live_df = find_live_instances(
        enriched_df, get_service_lookups(events_df), lease_seconds, F.col("registered")
    )
    return live_df.selectExpr(
        "seq AS lookup_seq",
        "instance",
        "service",
        "details.address.host",
        "details.address.port",
    )


def build_membership_notifications(
    events_df: DataFrame, lease_seconds: float = LEASE_SECONDS
) -> DataFrame:
    """Return the service's members just after each put or delete in deduplicated `get_instance_events` output."""
    changes_df = events_df.where("op != 'keepalive'").select(
        "seq", "ts", "op", "service", "instance"
    )
    live_df = find_live_instances(
        events_df, changes_df.select("seq", "ts", "service"), lease_seconds
    )
    members_df = live_df.groupBy("seq").agg(
        F.sort_array(F.collect_list("instance")).alias("names")
    )
    member_names = F.coalesce("names", F.array())
    return changes_df.join(members_df, "seq", "left").select(
        *changes_df.columns,
        F.size(member_names).alias("member_count"),
        F.array_join(member_names, ",").alias("members")
    )


def build_leases(
    events_df: DataFrame, lease_seconds: float = LEASE_SECONDS
) -> DataFrame:
    """Sessionize deduplicated `get_instance_events` output into one row per lease.

    A lease starts at its first heartbeat (`leased_at`, `first_seq`) and continues while each of its `heartbeats`
    is followed by another no later than the `deadline`. It is marked `lost` unless a delete arrives by then.
    """
    lease_ttl = seconds_to_interval(lease_seconds)
    event = F.struct("ts", "is_beat")
    heartbeats_df = ordered.with_running_values(
        events_df.selectExpr("entry_key", *_ORDER_COLUMNS, "op != 'delete' AS is_beat"),
        ["entry_key"],
        _ORDER_COLUMNS,
        {
            "prior": ordered.previous(event),
            "next": ordered.next_value(event),
            "nth": ordered.total(F.expr("int(is_beat)")),
        },
    ).where("is_beat")
    is_renewal = (
        F.col("prior.is_beat") & (F.col("ts") <= F.col("prior.ts") + lease_ttl)
    ).eqNullSafe(True)
    has_next_within_ttl = (F.col("next.ts") <= F.col("ts") + lease_ttl).eqNullSafe(True)
    boundaries_df = heartbeats_df.select(
        "entry_key",
        F.struct(*_ORDER_COLUMNS, "nth").alias("beat"),
        (~is_renewal).alias("opens"),
        (~has_next_within_ttl | ~F.col("next.is_beat")).alias("closes"),
        (~has_next_within_ttl).alias("lost"),
    ).where("opens OR closes")

    paired_df = ordered.with_running_values(
        checkpoint(boundaries_df),
        ["entry_key"],
        ["beat.nth"],
        {"edge": ordered.previous(F.col("beat"))},
    )
    first_heartbeat = F.when(F.col("opens"), F.col("beat")).otherwise(F.col("edge"))
    return paired_df.where("closes").select(
        "entry_key",
        first_heartbeat["seq"].alias("first_seq"),
        first_heartbeat["ts"].alias("leased_at"),
        (F.col("beat.ts") + lease_ttl).alias("deadline"),
        (F.col("beat.nth") - first_heartbeat["nth"] + 1).alias("heartbeats"),
        "lost",
    )
