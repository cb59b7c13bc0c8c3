"""Counts, estimates and rollout cohorts over a request log that may contain duplicates."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from backhaul.functions.shares import weighted_choice
from backhaul.operators.joins import get_latest_per_key

# A HyperLogLog sketch with 2**14 registers has a standard error below 1%.
SKETCH_BITS = 14
# Approximate quantiles have a relative rank error of at most 1/2000.
QUANTILE_ACCURACY = 2_000


def count_matches(requests: DataFrame, conditions: Mapping[str, Column]) -> DataFrame:
    """Count the distinct requests that match each condition. Only ids and flags are shuffled."""
    flags = {
        f"_match_{index}": condition
        for index, condition in enumerate(conditions.values())
    }
    deduplicated = requests.withColumns(flags).select("request_id", *flags).distinct()
    counts = (
        F.struct(F.lit(name).alias("filter_name"), F.count_if(flag).alias("requests"))
        for name, flag in zip(conditions, flags)
    )
    return deduplicated.agg(F.array(*counts).alias("counts")).select(F.inline("counts"))


def estimate_active_visitors(requests: DataFrame) -> DataFrame:
    """Estimate distinct clients per day and per trailing week. Weekly estimates merge the daily HLL sketches."""
    # Hash the ids because HLL sketches ignore empty strings.
    client_hash = F.when(F.col("client_id").isNotNull(), F.xxhash64("client_id"))
    daily_sketches = requests.groupBy(F.col("ts").cast("date").alias("seen")).agg(
        F.hll_sketch_agg(client_hash, SKETCH_BITS).alias("sketch")
    )
    same_day_sketch = F.when(F.col("seen") == F.col("day"), F.col("sketch"))
    return (
        daily_sketches.withColumn(
            "day", F.explode(F.sequence("seen", F.date_add("seen", 6)))
        )
        .groupBy("day")
        .agg(
            F.max(F.hll_sketch_estimate(same_day_sketch)).alias("daily_visitors"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("weekly_visitors"),
        )
        .where("daily_visitors IS NOT NULL")
    )


def summarize_response_sizes(requests: DataFrame) -> DataFrame:
    """Return the daily count of responses with a known size, and their approximate p50, p95 and p99 sizes."""
    response_sizes = requests.where("bytes_sent IS NOT NULL").select(
        "request_id", F.col("ts").cast("date").alias("day"), "bytes_sent"
    )
    quantiles = F.percentile_approx("bytes_sent", [0.5, 0.95, 0.99], QUANTILE_ACCURACY)
    daily_stats = (
        response_sizes.distinct()
        .groupBy("day")
        .agg(F.count("*").alias("responses"), quantiles.alias("sizes"))
    )
    return daily_stats.selectExpr(
        "day", "responses", "sizes[0] AS p50", "sizes[1] AS p95", "sizes[2] AS p99"
    )


def _get_latest_client_tags(requests: DataFrame) -> DataFrame:
    """Return each `client_id` with its latest non-null `version_tag`, or null if it was never tagged."""
    client_tags = requests.where("client_id IS NOT NULL").selectExpr(
        "client_id",
        "version_tag",
        "IF(version_tag IS NULL, NULL, request_id) AS tagged_at",
    )
    return get_latest_per_key(client_tags, ["client_id"], "tagged_at")


def assign_versions(
    requests: DataFrame, stages: Sequence[int], old_version: str, new_version: str
) -> DataFrame:
    """Assign each client a version per rollout stage, given as the percentage of untagged clients on `new_version`.

    Tagged clients keep their latest tag. The others are bucketed by a hash of their id, so raising the percentage
    only ever adds clients to the new version.
    """
    if not all(0 <= percent <= 100 for percent in stages):
        raise ValueError("Stages are percentages from 0 to 100")
    client_stages = _get_latest_client_tags(requests).withColumn(
        "stage_percent", F.explode(F.lit(list(stages)))
    )
    bucket_version = F.when(
        F.pmod(F.xxhash64("client_id"), F.lit(100)) < F.col("stage_percent"),
        new_version,
    ).otherwise(old_version)
    return client_stages.select(
        "client_id",
        "stage_percent",
        F.col("version_tag").alias("existing_tag"),
        F.coalesce("version_tag", bucket_version).alias("assigned_version"),
    )


def split_by_weight(
    requests: DataFrame, stages: Sequence[Mapping[str, float]]
) -> DataFrame:
    """Assign each client a version per `stage` (1-based), where a stage maps any number of versions to weights.

    A client is `pinned` to its latest tag while that version's weight is positive. The others use `weighted_choice`.
    """
    if not stages:
        raise ValueError("At least one stage is needed")
    tag, assignments = F.col("version_tag"), []
    for stage, weights in enumerate(stages, 1):
        is_pinned = tag.isin(
            [version for version, weight in weights.items() if weight > 0]
        ).eqNullSafe(True)
        version = F.when(is_pinned, tag).otherwise(
            weighted_choice(F.col("client_id"), weights)
        )
        columns = (
            F.lit(stage).alias("stage"),
            is_pinned.alias("pinned"),
            version.alias("assigned_version"),
        )
        assignments.append(F.struct(*columns))
    return _get_latest_client_tags(requests).select(
        "client_id", F.inline(F.array(*assignments))
    )
