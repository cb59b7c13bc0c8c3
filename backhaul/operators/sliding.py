"""Sliding window aggregates over SQL RANGE frames, such as the minute before each row.

A RANGE frame can contain any number of rows, so no fixed overlap between partitions can cover it. Instead, the ordering
axis is split into blocks as wide as the frame, making every frame a suffix of one block plus a prefix of the next. Rows
at the same point are pre-aggregated, and each point emits a probe row at both bounds of its frame. A forward and a
backward running aggregate over each block fill in all probes. A frame therefore costs two lookups regardless of its row
count, and a large block is split into slices like any other skewed group.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from backhaul.operators import ordered
from backhaul.operators.joins import skew_safe_join
from backhaul.operators.moving import UNBOUNDED
from backhaul.scratch import materialize


@dataclass(frozen=True)
class SlidingAggregate:
    """An aggregate of `value`. `scan` computes and merges partial aggregates, and `finish` finalizes the result."""

    value: Column
    scan: Callable[[Column], ordered.RunningFunction]
    finish: Callable[[Column], Column] = lambda result: result

    def of(self, values: Column) -> Column:
        return self.scan(values).summary(F.lit(None))


def count_if(condition: Column) -> SlidingAggregate:
    """Count the rows in the frame that satisfy `condition`."""
    return SlidingAggregate(
        F.when(condition, 1), ordered.total, lambda result: F.coalesce(result, F.lit(0))
    )


def total(value: Column) -> SlidingAggregate:
    return SlidingAggregate(value, ordered.total)


def smallest(value: Column) -> SlidingAggregate:
    return SlidingAggregate(value, ordered.smallest)


def largest(value: Column) -> SlidingAggregate:
    return SlidingAggregate(value, ordered.largest)


def _boundary_value(
    value: Column,
    ties: Sequence[str],
    scan: Callable[[Column], ordered.RunningFunction],
) -> SlidingAggregate:
    sort_key = F.struct("_at", *ties).alias("place")
    return SlidingAggregate(
        F.struct(sort_key, value.alias("value")), scan, lambda result: result["value"]
    )


def first(value: Column, ties: Sequence[str]) -> SlidingAggregate:
    """Return the value in the frame's first row, even if it is null. The `ties` columns are used as tiebreakers."""
    return _boundary_value(value, ties, ordered.smallest)


def last(value: Column, ties: Sequence[str]) -> SlidingAggregate:
    """Return the value in the frame's last row, even if it is null. The `ties` columns are used as tiebreakers."""
    return _boundary_value(value, ties, ordered.largest)


def with_sliding_values(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Column,
    aggregates: Mapping[str, SlidingAggregate],
    frame: tuple[int, int],
) -> DataFrame:
    """Add the named sliding `aggregates`, partitioned by `partition_by` and ordered by the integer `order_by`.

    `frame` gives the inclusive start and end offsets from each row's value, so (-60, 0) over seconds is the minute up
    to the row, including ties; either offset may be +/-`UNBOUNDED`. Aggregates ignore nulls, and an empty frame gives
    null or a count of 0. Rows whose `order_by` is null form a frame of their own. `df` is read twice.
    """
    start, end = frame
    if not -UNBOUNDED <= start <= end <= UNBOUNDED:
        raise ValueError(f"A frame must not end before it starts: {frame}")
    keyed = df.withColumn("_at", order_by.cast("long"))
    join_key = F.struct(*partition_by, "_at").alias("_point")
    point_aggs = (agg.of(agg.value).alias(name) for name, agg in aggregates.items())
    points = materialize(
        keyed.groupBy(*partition_by, "_at").agg(F.struct(*point_aggs).alias("_own"))
    )

    scans = {name: agg.scan(F.col("_own")[name]) for name, agg in aggregates.items()}
    scanned = ordered.with_running_values(
        _build_scan_steps(points, start, end),
        [*partition_by, "_direction", "_block"],
        ["_step", "_is_probe"],
        scans,
    )
    # A frame that aligns exactly with a block is covered by both scans, so keep only one to avoid double counting.
    partials = scanned.where(
        f"_is_probe AND (_direction < 0 OR _at + {start}L < _block)"
    )
    final_aggs = (
        agg.finish(agg.of(F.col(name))).alias(name) for name, agg in aggregates.items()
    )
    frames = partials.groupBy(join_key).agg(*final_aggs)
    return skew_safe_join(keyed.select("*", join_key), frames, "_point").select(
        *df.columns, *aggregates
    )


def _build_scan_steps(points: DataFrame, start: int, end: int) -> DataFrame:
    """Expand each point into two steps per scan direction: a row with its `_own` aggregates and a probe without."""
    steps = points.selectExpr(
        "*",
        f"""stack(4, -1, _at, false, -1, _at + {start}L, true, 1, _at, false, 1, _at + {end}L, true)
            AS (_direction, _step, _is_probe)""",
    )
    return steps.withColumns(
        {
            "_block": F.expr(f"_step - pmod(_step, {end - start + 1}L)"),
            "_step": F.expr("_step * _direction"),
            "_own": F.expr("if(_is_probe, NULL, _own)"),
        }
    )
