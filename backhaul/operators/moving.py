"""Skew-safe lag/lead values and sliding window aggregates.

Rows are indexed within their group and split into equal-sized slices. Rows that a slice references in other slices
are replicated into it. Each task therefore holds only a few slices' worth of rows, regardless of skew or offset size.

Spark recomputes a sliding frame for every row. This module splits each group into blocks as wide as the frame, so
each frame is a suffix of one block plus a prefix of the next (van Herk, 1992; Gil and Werman, 1993). Two running
aggregates then give the result in constant time per row, even for non-invertible aggregates such as min and max.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from backhaul.operators import ordered
from backhaul.scratch import checkpoint

SLICE_ROWS = 2**16
UNBOUNDED = 2**60


@dataclass(frozen=True)
class _SliceContext:
    """A slice's `window` and the inclusive frame bounds `start` and `end`, as offsets from the current row."""

    window: WindowSpec
    start: int
    end: int

    @property
    def width(self) -> int:
        return self.end - self.start + 1

    @property
    def first_place(self) -> Column:
        return F.greatest(F.col("_place") + self.start, F.lit(0))

    @property
    def last_place(self) -> Column:
        return F.least(F.col("_place") + self.end, F.col("_size") - 1)

    def at(self, value: Column, row_offset: int) -> Column:
        """Return the value at `row_offset` from the current row, clamped to the group's first or last row."""
        offset_value = F.last(value).over(
            self.window.rangeBetween(Window.unboundedPreceding, row_offset)
        )
        first_value = F.first(value).over(
            self.window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        return (
            F.when(F.col("_place") < -row_offset, first_value).otherwise(offset_value)
            if row_offset < 0
            else offset_value
        )

    def in_frame(self, value: Column) -> Column:
        return F.when(self.first_place <= self.last_place, value)


@dataclass(frozen=True)
class MovingFunction:
    """A window function that `compute` evaluates at the frame bounds or at the row offset `places`.

    If `scan` is set, `compute` also receives that aggregate over each row's block prefix and block suffix.
    """

    compute: Callable[..., Column]
    places: int | None = None
    scan: ordered.RunningFunction | None = None


def offset(value: Column, row_offset: int, default: object = None) -> MovingFunction:
    """Return the value at `row_offset` (lead if positive, lag if negative), or `default` if there is no such row."""
    in_bounds = (F.col("_place") + row_offset).between(0, F.col("_size") - 1)
    return MovingFunction(
        lambda ctx: F.when(in_bounds, ctx.at(value, row_offset)).otherwise(default),
        row_offset,
    )


def frame_first(value: Column) -> MovingFunction:
    """Return the value in the frame's first row, even if it is null."""
    return MovingFunction(lambda ctx: ctx.in_frame(ctx.at(value, ctx.start)))


def frame_last(value: Column) -> MovingFunction:
    """Return the value in the frame's last row, even if it is null."""
    return MovingFunction(lambda ctx: ctx.in_frame(ctx.at(value, ctx.end)))


def _floor_div(dividend: Column, divisor: int) -> Column:
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )


def _moving_aggregate(
    scan: ordered.RunningFunction, empty: object = None
) -> MovingFunction:
    def compute(
        ctx: _SliceContext, block_prefix: Column, block_suffix: Column
    ) -> Column:
        head = ctx.at(block_suffix, ctx.start)
        tail = ctx.at(block_prefix, ctx.end)
        last_block_start = ctx.last_place - ctx.last_place % ctx.width
        result = F.when(ctx.first_place < last_block_start, scan.merge(tail, head))
        result = result.when(ctx.first_place == last_block_start, tail).otherwise(head)
        return ctx.in_frame(result).otherwise(empty)

    return MovingFunction(compute, scan=scan)


def frame_count(value: Column) -> MovingFunction:
    """Count the non-null values in the frame."""
    return _moving_aggregate(ordered.total(value.isNotNull().cast("long")), empty=0)


def frame_total(value: Column) -> MovingFunction:
    return _moving_aggregate(ordered.total(value))


def frame_min(value: Column) -> MovingFunction:
    return _moving_aggregate(ordered.smallest(value))


def frame_max(value: Column) -> MovingFunction:
    return _moving_aggregate(ordered.largest(value))


def with_moving_values(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[Column | str],
    values: Mapping[str, MovingFunction],
    frame: tuple[int, int] = (0, 0),
    drop_copies: bool = False,
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Add a column per moving function in `values`, partitioned and ordered as in `ordered.with_running_values`.

    `frame` holds inclusive offsets from the current row, so (-2, 1) spans four rows. Either bound may be `-UNBOUNDED`
    or `UNBOUNDED`. Frames are clipped to the group. Aggregates skip nulls; an empty frame gives null or a count of 0.
    """
    if not -UNBOUNDED <= frame[0] <= frame[1] <= UNBOUNDED:
        raise ValueError(f"A frame must not end before it starts: {frame}")
    ctx = _SliceContext(
        Window.partitionBy(*partition_by, "_home").orderBy("_place"), *frame
    )
    counts = {"_place": ordered.row_count(), "_size": ordered.group_size()}
    indexed_df = ordered.with_running_values(
        df, partition_by, order_by, counts, drop_copies
    ).withColumn("_place", F.col("_place") - 1)
    indexed_df = indexed_df.withColumn("_block", _floor_div(F.col("_place"), ctx.width))

    scans = {name: func.scan for name, func in values.items() if func.scan}
    scan_orders = (
        {"_behind": -F.col("_place"), "_ahead": F.col("_place")} if scans else {}
    )
    # Blocks wider than a slice must be scanned across tasks, before boundary rows are replicated.
    is_wide = ctx.width > slice_rows
    for direction, sort_key in scan_orders.items() if is_wide else ():
        block_scans = {f"{direction}_{name}": scan for name, scan in scans.items()}
        indexed_df = ordered.with_running_values(
            checkpoint(indexed_df), [*partition_by, "_block"], [sort_key], block_scans
        )
    row_offsets = {
        row_offset
        for func in values.values()
        for row_offset in (frame if func.places is None else [func.places])
    }
    sliced_df = replicate_boundary_rows(
        indexed_df, row_offsets, slice_rows
    ).repartition(*partition_by, "_home")
    for direction, sort_key in () if is_wide else scan_orders.items():
        block_window = Window.partitionBy(*partition_by, "_home", "_block").orderBy(
            sort_key
        )
        sliced_df = sliced_df.withColumns(
            {
                f"{direction}_{name}": scan.within(block_window)
                for name, scan in scans.items()
            }
        )

    result_cols = {
        name: func.compute(
            ctx,
            *((F.col(f"_ahead_{name}"), F.col(f"_behind_{name}")) if func.scan else ()),
        )
        for name, func in values.items()
    }
    is_original_row = F.col("_home") == _floor_div(F.col("_place"), slice_rows)
    return (
        sliced_df.withColumns(result_cols)
        .where(is_original_row)
        .select(*df.columns, *values)
    )


def replicate_boundary_rows(
    indexed_df: DataFrame, row_offsets: set[int], slice_rows: int
) -> DataFrame:
    """Replicate each row to every slice (`_home`) that references it, given its index `_place` and group `_size`.

    Offsets are clamped to the group, so the first and last rows also go to every slice with an offset beyond them.
    """
    row_index = F.col("_place")
    last_index = F.col("_size") - 1
    last_slice = _floor_div(last_index, slice_rows)
    slice_ids = F.array(
        *(
            _floor_div(row_index - row_offset, slice_rows)
            for row_offset in sorted({0, *row_offsets})
        )
    )
    slice_range = F.sequence(
        F.greatest(F.array_min(slice_ids), F.lit(0)),
        F.least(F.array_max(slice_ids), last_slice),
    )
    target_slices = F.when(
        (row_index == 0) | (row_index == last_index), slice_range
    ).otherwise(F.array_distinct(slice_ids))
    return indexed_df.withColumn("_home", F.explode(target_slices)).where(
        F.col("_home").between(0, last_slice)
    )
