"""Compare moving window functions with Python list slices and Spark's built-in window functions."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from backhaul.operators import moving
from backhaul.plans.web.traffic import moving_response_sizes
from tests.support import assert_rows, at, physical_plan, collect_rows

RNG = random.Random(0)
ROWS = [
    (
        RNG.choice(["hot", "hot", "hot", None, f"g{RNG.randrange(40)}"]),
        row_id,
        RNG.choice([None, *range(-9, 9)]),
    )
    for row_id in range(600)
]
SCHEMA = "name string, id long, amount long"
AMOUNT = "amount"
FRAME_VALUES = (
    moving.frame_first,
    moving.frame_last,
    moving.frame_count,
    moving.frame_total,
    moving.frame_min,
    moving.frame_max,
)


def expected_row_frames(start: int, end: int):
    groups = defaultdict(list)
    for row in ROWS:
        groups[row[0]].append(row)
    for group in groups.values():
        for index, row in enumerate(group):
            frame = [
                amount
                for *_, amount in group[max(index + start, 0) : max(index + end + 1, 0)]
            ] or [None]
            non_null = [amount for amount in frame if amount is not None]
            yield *row, frame[0], frame[-1], len(non_null), *(
                agg(non_null) if non_null else None for agg in (sum, min, max)
            )


@pytest.mark.parametrize(
    "frame",
    [
        (0, 0),
        (-5, 2),
        (-15, 0),
        (3, 9),
        (-70, -66),
        (-50, 20),
        (-moving.UNBOUNDED, 1),
        (40, moving.UNBOUNDED),
    ],
)
def test_frames_narrower_and_wider_than_a_slice(spark, frame):
    aggregates = {agg.__name__: agg(F.col(AMOUNT)) for agg in FRAME_VALUES}
    result_df = moving.with_moving_values(
        spark.createDataFrame(ROWS, SCHEMA),
        ["name"],
        ["id"],
        aggregates,
        frame,
        slice_rows=16,
    )
    assert_rows(result_df, expected_row_frames(*frame))


def test_offsets_within_and_across_slices_match_builtin_lead(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    offsets = (0, 1, -3, 16, -17, 100, -333, 10_000)
    values = {
        f"at_{offset}": moving.offset(F.col(AMOUNT), offset, 99) for offset in offsets
    }
    lead_cols = (
        F.lead(AMOUNT, offset, 99).over(Window.partitionBy("name").orderBy("id"))
        for offset in offsets
    )
    expected = collect_rows(df.withColumns(dict(zip(values, lead_cols))))
    assert_rows(
        moving.with_moving_values(df, ["name"], ["id"], values, slice_rows=16), expected
    )


@pytest.mark.parametrize("reaches, most", [({-5, 3}, 108), ({-4_000, 2_550}, 302)])
def test_slice_size_is_bounded_for_hot_key(spark, reaches, most):
    df = spark.range(10_000).selectExpr("id AS _place", "10000L AS _size")
    assert (
        moving.replicate_boundary_rows(df, reaches, 100)
        .groupBy("_home")
        .count()
        .agg(F.max("count"))
        .first()[0]
        <= most
    )


def test_window_frames_are_not_recomputed_per_row(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    aggregates = {"least": moving.frame_min(F.col(AMOUNT))}
    frames = physical_plan(
        moving.with_moving_values(df, ["name"], ["id"], aggregates, (-200, 20))
    ).split("specifiedwindowframe(")[1:]
    assert frames and all(
        frame.split(", ")[1].startswith("unboundedpreceding") for frame in frames
    )


def test_moving_response_sizes_respects_parameters_and_does_not_overflow(spark, tables):
    max_long = 2**63 - 1
    sizes = enumerate([max_long, max_long, None])
    requests = [
        {"request_id": i, "ts": at(0), "url": f"/a?{i}", "bytes_sent": size}
        for i, size in sizes
    ]
    tables.add("http_requests", requests)
    result_df = moving_response_sizes(
        spark, tables.path, offset=2, default=0, before=1, after=0
    )
    expected = [(0, None, max_long), (0, 0, 2 * max_long), (max_long, 0, max_long)]
    assert_rows(
        result_df.select("earlier_bytes", "later_bytes", "moving_total"), expected
    )
