"""Row numbers and running values that never put a whole table or a skewed group in a single task.

A window function sorts each group in one task. `with_running_values` instead samples the table, splits oversized
groups into consecutive slices, and runs the window over each slice. The state a slice needs from the others
(such as a total or last value) is reduced to one row per slice and joined back afterwards.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from backhaul.functions.reuse import let
from backhaul.operators.joins import skew_safe_join
from backhaul.scratch import checkpoint
from backhaul.session import get_shuffle_partitions

SLICES_PER_PARTITION = 4
MAX_SLICES = 16_384
MIN_SLICE_ROWS = 2_000
SAMPLES_PER_SLICE = 16
TOP_K_ROWS = 10_000

_MICROSECOND_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], name: str = "position"
) -> DataFrame:
    """Sort `df` by `order_by`, which must have no ties, and add consecutive row numbers starting at 1."""
    # Checkpoint to pin the sampled range boundaries, so a retried task cannot number its rows differently.
    sorted_df = checkpoint(
        df.orderBy(*order_by).withColumns(
            {"_range": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}
        )
    )
    # Collects only one row per shuffle partition, regardless of table size.
    partition_stats = (
        sorted_df.groupBy("_range").agg(F.min("_row"), F.count("*")).collect()
    )
    offsets = [0] * (
        max((partition_id for partition_id, _, _ in partition_stats), default=0) + 1
    )
    cumulative_count = 0
    for partition_id, first_row_id, partition_size in sorted(partition_stats):
        offsets[partition_id] = cumulative_count + 1 - first_row_id
        cumulative_count += partition_size
    position = F.expr(
        f"_row + array({', '.join(f'{offset}L' for offset in offsets)})[_range]"
    )
    return sorted_df.withColumn(name, position).drop("_range", "_row")


def page(
    df: DataFrame, order_by: Sequence[Column | str], skip: int, limit: int | None
) -> DataFrame:
    """Return up to `limit` rows (all if None) after the first `skip`, each with its `position` under `order_by`.

    Early pages use a top-k query to avoid a full sort. Deep pages use a distributed sort.
    """
    if min(skip, limit or 0) < 0:
        raise ValueError("skip and limit must not be negative")
    if limit is None:
        numbered_df = number_rows(df, order_by)
    elif skip + limit > TOP_K_ROWS:
        numbered_df = number_rows(df, order_by).where(F.col("position") <= skip + limit)
    else:
        position = F.row_number().over(Window.orderBy(*order_by)).cast("long")
        numbered_df = (
            df.orderBy(*order_by).limit(skip + limit).withColumn("position", position)
        )
    return numbered_df.where(F.col("position") > skip)


@dataclass(frozen=True)
class RunningFunction:
    """A window function that can be computed from partial results over consecutive slices of a group.

    `within` evaluates it inside one slice. `summary` aggregates a slice to one value, given each row's sort key.
    `across` combines the other slices' summaries into a carry value. `merge` combines the slice-local result
    with the carry, which is null if the other slices contribute nothing.
    """

    within: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    across: Callable[[Column, WindowSpec], Column]
    merge: Callable[[Column, Column], Column]


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _cumulative(value: Column, agg_func: Callable, merge: Callable) -> RunningFunction:
    return RunningFunction(
        within=lambda window: agg_func(value).over(_cumulative_frame(window)),
        summary=lambda sort_key: agg_func(value),
        across=lambda summary, summary_window: agg_func(summary).over(
            _preceding_frame(summary_window)
        ),
        merge=merge,
    )


def total(value: Column) -> RunningFunction:
    """Return the running sum within the group, including the current row."""
    return _cumulative(
        value, F.sum, lambda local, carry: F.coalesce(local + carry, local, carry)
    )


def row_count() -> RunningFunction:
    """Return the 1-based row number within the group."""
    return total(F.lit(1))


def group_size() -> RunningFunction:
    """Return the total number of rows in the group."""
    return RunningFunction(
        within=lambda window: F.count("*").over(_unbounded_frame(window)),
        summary=lambda sort_key: F.count("*"),
        across=lambda summary, summary_window: F.sum(summary).over(
            _unbounded_frame(summary_window)
        ),
        merge=lambda local, carry: F.coalesce(carry, local),
    )


def smallest(value: Column) -> RunningFunction:
    """Return the running minimum within the group, including the current row."""
    return _cumulative(value, F.min, F.least)


def largest(value: Column) -> RunningFunction:
    """Return the running maximum within the group, including the current row."""
    return _cumulative(value, F.max, F.greatest)


def last_before(value: Column) -> RunningFunction:
    """Return the last non-null value among the group's preceding rows (an as-of lookup)."""
    return RunningFunction(
        within=lambda window: F.last(value, ignorenulls=True).over(
            _preceding_frame(window)
        ),
        summary=lambda sort_key: F.max_by(value, F.when(value.isNotNull(), sort_key)),
        across=lambda summary, summary_window: F.last(summary, ignorenulls=True).over(
            _preceding_frame(summary_window)
        ),
        merge=F.coalesce,
    )


def _offset_value(value: Column, offset: Callable, edge: Callable) -> RunningFunction:
    # Wrap in a struct to distinguish a null value in the adjacent row from a missing row.
    wrapped = F.struct(value.alias("value"))
    return RunningFunction(
        within=lambda window: offset(wrapped).over(window),
        summary=lambda sort_key: edge(wrapped, sort_key),
        across=lambda summary, summary_window: offset(summary).over(summary_window),
        merge=lambda local, carry: F.coalesce(local, carry)["value"],
    )


def previous(value: Column) -> RunningFunction:
    """Return the value in the previous row (lag)."""
    return _offset_value(value, F.lag, F.max_by)


def next_value(value: Column) -> RunningFunction:
    """Return the value in the next row (lead)."""
    return _offset_value(value, F.lead, F.min_by)


def _end(value: Column, window_func: Callable, edge: Callable) -> RunningFunction:
    wrapped = F.struct(value.alias("value"))
    return RunningFunction(
        within=lambda window: window_func(wrapped).over(_unbounded_frame(window)),
        summary=lambda sort_key: edge(wrapped, sort_key),
        across=lambda summary, summary_window: window_func(summary).over(
            _unbounded_frame(summary_window)
        ),
        merge=lambda local, carry: F.coalesce(carry, local)["value"],
    )


def opening(value: Column) -> RunningFunction:
    """Return the value in the group's first row."""
    return _end(value, F.first, F.min_by)


def last_value(value: Column) -> RunningFunction:
    """Return the value in the group's last row."""
    return _end(value, F.last, F.max_by)


def with_running_values(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[Column | str],
    values: dict[str, RunningFunction],
    drop_copies: bool = False,
) -> DataFrame:
    """Add a column per running function in `values`, computed per `partition_by` group in ascending `order_by`.

    `order_by` must have no ties within a group. Set `drop_copies` to remove exact duplicate rows first.
    Sampling re-evaluates `df`, so checkpoint it first if it is more expensive than a scan.
    """
    sort_key = F.struct(F.xxhash64(*partition_by).alias("_group"), *order_by)
    slice_number = _compute_slice_number(df, sort_key)
    if drop_copies:
        df = df.distinct()
    is_skewed = slice_number is not None
    sliced_df = df.withColumn("_slice", slice_number) if is_skewed else df
    window = Window.partitionBy(
        *partition_by, *(["_slice"] if is_skewed else [])
    ).orderBy(*order_by)
    result_df = sliced_df.withColumns(
        {f"_own_{name}": func.within(window) for name, func in values.items()}
    )

    if is_skewed:
        join_key = F.struct("_slice", *partition_by)
        summary_window = Window.partitionBy(*partition_by).orderBy("_slice")
        carry_df = (
            sliced_df.where("_slice >= 0")
            .groupBy("_slice", *partition_by)
            .agg(
                *(
                    func.summary(sort_key).alias(f"_summary_{name}")
                    for name, func in values.items()
                )
            )
            .select(
                join_key.alias("_piece"),
                *(
                    func.across(F.col(f"_summary_{name}"), summary_window).alias(
                        f"_carried_{name}"
                    )
                    for name, func in values.items()
                ),
            )
        )
        # A skewed group has one more slice than boundaries, so the broadcast side has at most 2 * MAX_SLICES rows.
        result_df = result_df.join(
            F.broadcast(carry_df), join_key == F.col("_piece"), "left"
        )

    merged_cols = (
        func.merge(
            F.col(f"_own_{name}"),
            F.col(f"_carried_{name}") if is_skewed else F.lit(None),
        ).alias(name)
        for name, func in values.items()
    )
    return result_df.select(*df.columns, *merged_cols)


def has_skewed_group(df: DataFrame, partition_by: Sequence[str]) -> bool:
    """Return whether sampling finds a group large enough for `with_running_values` to split into slices."""
    return (
        _compute_slice_number(df, F.struct(F.xxhash64(*partition_by).alias("_group")))
        is not None
    )


def _compute_slice_number(df: DataFrame, sort_key: Column) -> Column | None:
    """Return a slice number that increases within each skewed group and is -1 elsewhere, or None if there is no skew.

    `sort_key` is a struct of the group hash and the sort columns. Slice boundaries are literals in the query plan,
    so slice assignment is deterministic across task retries.
    """
    num_rows = df.count()
    num_slices = min(
        SLICES_PER_PARTITION * get_shuffle_partitions(df.sparkSession),
        MAX_SLICES,
        num_rows // MIN_SLICE_ROWS,
    )
    if num_slices < 2:
        return None
    # Pick boundaries at regular intervals in the sorted sample, but only where one group spans the whole interval.
    boundaries_df = (
        df.sample(min(1.0, num_slices * SAMPLES_PER_SLICE / num_rows), seed=0)
        .select(sort_key.alias("place"))
        .agg(F.sort_array(F.collect_list("place")).alias("sample"))
        .selectExpr(f"""slice(filter(sample, (cut, i) ->
                    i % {SAMPLES_PER_SLICE} = 0 AND cut._group = get(sample, i - {SAMPLES_PER_SLICE})._group
                ), 1, {MAX_SLICES}) AS cuts""")
    )
    # Round-trip through JSON to embed an array of structs in the plan as a single literal.
    boundaries_json, group_hashes = boundaries_df.select(
        F.to_json("cuts", _MICROSECOND_TIMESTAMP_OPTIONS), "cuts._group"
    ).first()
    if not group_hashes:
        return None

    boundaries = F.from_json(
        F.lit(boundaries_json), boundaries_df.schema["cuts"].dataType
    )
    steps = F.lit(
        [2**power for power in reversed(range(len(group_hashes).bit_length()))]
    )

    def find_slice(row_key: Column) -> Column:
        """Count the boundaries at or before `row_key` using binary search."""
        return F.aggregate(
            steps,
            F.lit(0),
            lambda acc, step: F.when(
                F.get(boundaries, acc + step - 1) <= row_key, acc + step
            ).otherwise(acc),
        )

    return F.when(
        sort_key["_group"].isin(list(dict.fromkeys(group_hashes))),
        let(sort_key, find_slice),
    ).otherwise(-1)


def supports_window_group_limit(spark: SparkSession, limit: int) -> bool:
    """Return whether Spark applies `row_number() <= limit` before the shuffle, which keeps skewed groups small."""
    return limit <= int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold"))


def top_n_per_group(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    name: str,
) -> DataFrame:
    """Return each group's first `limit` rows in ascending `order_by`, with a 1-based row number in column `name`."""
    if supports_window_group_limit(df.sparkSession, limit):
        numbered_df = df.withColumn(
            name,
            F.row_number().over(Window.partitionBy(*partition_by).orderBy(*order_by)),
        )
    else:
        numbered_df = with_running_values(
            checkpoint(df), partition_by, order_by, {name: row_count()}
        )
    return numbered_df.where(F.col(name) <= limit)


def rank_rows(
    df: DataFrame, partition_by: Sequence[str], measure: str, tiebreakers: Sequence[str]
) -> DataFrame:
    """Add `rank`, `dense_rank` and `position` per group by descending `measure`, using `tiebreakers` for `position`.

    Ranks are computed once per distinct measure and joined back, so `partition_by` and `measure` must not be null.
    """
    df = checkpoint(df)
    measure_desc = -F.col(measure)
    ranks_df = with_running_values(
        checkpoint(df.groupBy(*partition_by, measure).agg(F.count("*").alias("_tied"))),
        partition_by,
        [measure_desc],
        {"_through": total(F.col("_tied")), "dense_rank": row_count()},
    ).selectExpr(*partition_by, measure, "_through - _tied + 1 AS rank", "dense_rank")
    numbered_df = with_running_values(
        df, [*partition_by, measure], tiebreakers, {"_among_tied": row_count()}
    )
    ranked_df = skew_safe_join(numbered_df, ranks_df, [*partition_by, measure])
    return ranked_df.withColumn("position", F.expr("rank + _among_tied - 1")).drop(
        "_among_tied"
    )
