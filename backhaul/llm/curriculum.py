"""Mix sources to target weights that change over the course of training.

Training time runs from 0 to 1. A source's `weights` define a piecewise-linear schedule with evenly spaced knots.
The area under the schedule determines the source's share of the budget, and its CDF gives the fraction of the target
due at any time. Each source's documents are shuffled and repeated for each epoch, and each copy is positioned by
applying the inverse CDF to its midpoint offset. A range sort on that position interleaves all sources.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from backhaul.functions.reuse import let, make_temp_column_name
from backhaul.operators.ordered import number_rows
from backhaul.scratch import checkpoint, materialize
from backhaul.session import get_shuffle_partitions

# Split each source into at least this many buckets per task to spread a skewed source across all tasks.
_BUCKETS_PER_TASK = 8


def word_count(text_col: str) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return F.coalesce(
        F.regexp_count(text_col, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)
    ).cast("long")


def _normalize_knots(weights: Column) -> Column:
    """Return a schedule with at least two knots, replacing missing, negative and non-finite weights with 0."""
    sanitized = F.transform(
        weights.cast("array<double>"),
        lambda weight: F.when((weight > 0) & (weight < math.inf), weight).otherwise(
            0.0
        ),
    )
    return F.when(F.size(weights) > 1, sanitized).otherwise(
        F.array_repeat(F.coalesce(F.get(sanitized, 0), F.lit(0.0)), 2)
    )


def _cumulative_areas(knots: Column) -> Column:
    """Compute the cumulative area at each knot using the trapezoidal rule with unit spacing."""
    return F.aggregate(
        F.sequence(F.lit(1), F.size(knots) - 1),
        F.array(F.lit(0.0)),
        lambda areas, i: F.concat(
            areas, F.array(areas[i - 1] + (knots[i - 1] + knots[i]) / 2)
        ),
    )


def _invert_schedule_cdf(fraction: Column, knots: Column, areas: Column) -> Column:
    """Return the time at which the schedule reaches `fraction` of its total area."""
    num_segments = F.size(knots) - 1
    target_area = fraction * areas[num_segments]

    def solve_segment(segment: Column) -> Column:
        # Solve weight * x + slope * x^2 / 2 = remaining_area, using a form that also works when the slope is 0.
        remaining_area = target_area - areas[segment]
        weight = knots[segment]
        slope = knots[segment + 1] - knots[segment]
        offset = F.try_divide(
            2 * remaining_area,
            weight
            + F.sqrt(
                F.greatest(weight * weight + 2 * slope * remaining_area, F.lit(0.0))
            ),
        )
        return F.least(
            (segment + F.coalesce(offset, F.lit(0.0))) / num_segments, F.lit(1.0)
        )

    segment_index = F.size(
        F.filter(F.slice(areas, 2, num_segments - 1), lambda area: area < target_area)
    )
    return let(segment_index, solve_segment)


def _with_targets(
    sources: DataFrame, budget_share: float, max_epochs: int
) -> DataFrame:
    """Add each source's `target` by allocating the budget by `weight` and redistributing any excess over the cap."""
    weight = F.col("weight")
    cap = F.col("source_size") * max_epochs
    is_capped, prev_num_capped = F.lit(False), -1
    while True:
        total_size, num_capped, capped_budget, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.count_if(is_capped),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if not uncapped_weight:
            return sources.withColumn(
                "target", F.when(is_capped, cap).otherwise(0).cast("double")
            )
        allocation = (
            weight
            * float(budget_share * total_size - (capped_budget or 0))
            / uncapped_weight
        )
        if num_capped <= prev_num_capped:
            return sources.withColumn("target", F.least(allocation, cap))
        is_capped = allocation > cap
        prev_num_capped = num_capped


def _null_safe_source_key(source_col: str) -> Column:
    """Wrap the source in a struct to make it a null-safe join key."""
    return F.struct(F.col(source_col).cast("string").alias("name"))


def _assign_sampling_keys(
    docs: DataFrame, id_col: str, source_col: str, size: Column, seed: int
) -> DataFrame:
    """Return each full `row` with its `source`, `id`, `size`, seeded hash (`draw`) and hash bucket (`stretch`)."""
    size = F.greatest(size.cast("long"), F.lit(0))
    sampling_hash = F.xxhash64(F.lit(seed), id_col, size)
    # Each bucket is a contiguous hash range, so the number of buckets does not affect the order.
    bucket = F.shiftright(
        sampling_hash,
        64
        - (
            _BUCKETS_PER_TASK * get_shuffle_partitions(docs.sparkSession) - 1
        ).bit_length(),
    )
    rows = docs.select(
        F.struct("*"),
        _null_safe_source_key(source_col),
        bucket,
        sampling_hash,
        id_col,
        size,
    )
    return rows.toDF("row", "source", "stretch", "draw", "id", "size")


def plan_mix(
    docs: DataFrame,
    schedules: DataFrame,
    *,
    id_col: str = "doc_id",
    source_col: str = "source",
    size_col: str = "size",
    budget_share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Add the `source_size` and `target` of each row's source, and `positions`, the time of each sampled copy.

    `schedules` has the columns `source_col` and `weights`. The budget is `budget_share` of the total size. Targets
    are capped at `max_epochs` times the source size. Documents are never split, so a source misses its target by at
    most half a document. Null is treated as a regular source. Sources without a schedule and rows with a null or
    non-positive size are never sampled. Duplicate rows count as separate documents. The order is deterministic and
    depends only on ids, sizes and `seed`. Empty input returns an empty DataFrame.
    """
    rows = _assign_sampling_keys(docs, id_col, source_col, F.col(size_col), seed)
    bucket_sizes = checkpoint(
        rows.groupBy("source", "stretch").agg(F.sum("size").alias("size"))
    )
    source_sizes = bucket_sizes.groupBy("source").agg(
        F.sum("size").alias("source_size")
    )
    source_weights = schedules.groupBy(
        _null_safe_source_key(source_col).alias("source")
    ).agg(F.max("weights").alias("weights"))
    sources = (
        source_sizes.join(source_weights, "source", "left")
        .withColumn("knots", _normalize_knots(F.col("weights")))
        .withColumn("areas", _cumulative_areas(F.col("knots")))
        .withColumn("weight", F.expr("element_at(areas, -1) / (size(knots) - 1)"))
    )
    sources = _with_targets(checkpoint(sources), budget_share, max_epochs)

    start_offset = F.sum("size").over(
        Window.partitionBy("source").orderBy("stretch")
    ) - F.col("size")
    bucket_offsets = bucket_sizes.select(
        "source", "stretch", start_offset.alias("start")
    ).join(sources, "source")
    bucket_window = (
        Window.partitionBy("source", "stretch")
        .orderBy("draw", "id")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    midpoint = F.col("start") + F.sum("size").over(bucket_window) - F.col("size") / 2
    with_midpoints = rows.join(bucket_offsets, ["source", "stretch"]).withColumn(
        "middle", midpoint
    )

    epoch_offsets = F.array(
        *(F.col("middle") + epoch * F.col("source_size") for epoch in range(max_epochs))
    )
    positions = F.transform(
        F.filter(
            epoch_offsets,
            lambda offset: (F.col("size") > 0) & (offset <= F.col("target")),
        ),
        lambda offset: _invert_schedule_cdf(
            offset / F.col("target"), F.col("knots"), F.col("areas")
        ),
    )
    plan_col = make_temp_column_name(docs, "plan")
    planned = with_midpoints.select(
        "row.*",
        F.struct("source_size", "target", positions.alias("positions")).alias(plan_col),
    )
    return planned.withColumns(
        {name: F.col(plan_col)[name] for name in ("source_size", "target", "positions")}
    ).drop(plan_col)


def expand_to_training_order(
    planned: DataFrame, *, id_col: str = "doc_id", step_col: str | None = None
) -> DataFrame:
    """Explode `plan_mix` output to one row per copy with its `epoch` and `position`, sorted by position, then id.

    If `step_col` is set, the copies are also numbered from 1 in that order, which requires checkpointing them.
    """
    copies = planned.drop("epoch", "position").select(
        "*", F.posexplode("positions").alias("epoch", "position")
    )
    copies = copies.drop("positions")
    sort_cols = ["position", id_col]
    return (
        number_rows(copies, sort_cols, step_col)
        if step_col
        else copies.orderBy(*sort_cols)
    )


def mix_documents(
    docs: DataFrame,
    schedules: DataFrame,
    size: Column,
    *,
    id_col: str = "doc_id",
    source_col: str = "source",
    budget_share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return the rows of `docs` in training order, sampled and repeated according to `plan_mix`.

    Copies are planned and range-partitioned without their text. Each partition covers a contiguous hash range within
    a bucket, so a routing table of those ranges sends the full rows to their partitions in one shuffle. The table
    grows with sources times tasks. Spark broadcasts it when it is small enough, and otherwise joins by bucket.

    `docs` is read twice and must be deterministic. Its columns pass through unchanged, regardless of their names.
    Ties on position are broken by id, then by row hash.
    """
    rows = _assign_sampling_keys(docs, id_col, source_col, size, seed).withColumn(
        "content", F.xxhash64(F.to_json("row"))
    )
    source_weights = schedules.select(F.col(source_col).alias("name"), "weights")
    metadata = materialize(rows.drop("row").withColumn("name", F.col("source.name")))
    planned = plan_mix(
        metadata,
        source_weights,
        id_col="id",
        source_col="name",
        budget_share=budget_share,
        max_epochs=max_epochs,
        seed=seed,
    )
    num_partitions = get_shuffle_partitions(docs.sparkSession)
    sort_cols = ["position", "id", "content"]
    copies = expand_to_training_order(planned, id_col="id").select(
        "source", "stretch", "draw", "epoch", *sort_cols
    )
    # Materialize to fix the sampled range boundaries, so a retried task cannot send a row to another partition.
    copies = materialize(
        copies.repartitionByRange(num_partitions, *sort_cols).withColumn(
            "range", F.spark_partition_id()
        )
    )

    routing_table = copies.groupBy("source", "stretch", "epoch", "range")
    routing_table = materialize(
        routing_table.agg(
            F.min("draw").alias("first_draw"), F.max("draw").alias("last_draw")
        )
    )
    routed = rows.join(routing_table, ["source", "stretch"]).where(
        "draw BETWEEN first_draw AND last_draw"
    )
    key_cols = ["range", "draw", "content"]
    combined = routed.select(*key_cols, "row").unionByName(
        copies.select(*key_cols, "position", "id"), allowMissingColumns=True
    )
    # A full row has a null position, so it sorts immediately before its copies.
    fill_window = (
        Window.partitionBy(*key_cols)
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    filled = combined.repartitionById(num_partitions, "range").withColumn(
        "row", F.first("row").over(fill_window)
    )
    return (
        filled.where("position IS NOT NULL")
        .sortWithinPartitions(*sort_cols)
        .select("row.*")
    )
