"""Tests for sliding window aggregates against a brute-force reference implementation."""

import random

import pytest
from pyspark.sql import functions as F

from backhaul.operators import sliding
from backhaul.operators.moving import UNBOUNDED
from backhaul.plans.web.audits import request_bursts
from tests.support import assert_rows, at, physical_plan

RNG = random.Random(0)
ROWS = [
    (
        RNG.choice(["hot", "hot", "hot", None, f"g{RNG.randrange(20)}"]),
        RNG.choice([None, 7, 7, *RNG.sample(range(-150, 150), 12)]),
        key,
        RNG.choice([None, *range(-9, 9)]),
    )
    for key in range(500)
]
SCHEMA = "name string, moment long, id long, amount long"


def expected_range_frames(start: int, end: int):
    def is_in_frame(current: int | None, other: int | None) -> bool:
        return (
            current == other
            if None in (current, other)
            else start <= other - current <= end
        )

    for row in ROWS:
        frame_rows = sorted(
            other
            for other in ROWS
            if other[0] == row[0] and is_in_frame(row[1], other[1])
        )
        amounts = [amount for *_, amount in frame_rows] or [None]
        non_null = [amount for amount in amounts if amount is not None]
        positive_count = sum(amount > 0 for amount in non_null)
        yield *row, amounts[0], amounts[-1], positive_count, *(
            agg(non_null) if non_null else None for agg in (sum, min, max)
        )


@pytest.mark.parametrize(
    "frame",
    [(0, 0), (-9, 0), (-5, 2), (3, 40), (-70, -66), (-UNBOUNDED, 1), (0, UNBOUNDED)],
)
def test_range_frames_handle_ties_gaps_and_nulls(spark, frame):
    amount = F.col("amount")
    aggregates = {
        agg.__name__: agg(amount, ["id"]) for agg in (sliding.first, sliding.last)
    }
    aggregates["positive"] = sliding.count_if(amount > 0)
    aggregates |= {
        agg.__name__: agg(amount)
        for agg in (sliding.total, sliding.smallest, sliding.largest)
    }
    result_df = sliding.with_sliding_values(
        spark.createDataFrame(ROWS, SCHEMA),
        ["name"],
        F.col("moment"),
        aggregates,
        frame,
    )
    assert_rows(result_df, expected_range_frames(*frame))


def test_wide_frame_on_hot_key_is_sliced_and_aggregated_incrementally(spark):
    df = spark.range(20_000).withColumn("name", F.lit("hot"))
    result_df = sliding.with_sliding_values(
        df,
        ["name"],
        F.col("id"),
        {"least": sliding.smallest(F.col("id"))},
        (-15_000, 0),
    )
    frames = physical_plan(result_df).split("specifiedwindowframe(")[1:]
    assert "_slice" in physical_plan(result_df)
    assert frames and all(
        frame.split(", ")[1].startswith("unboundedpreceding") for frame in frames
    )
    assert_rows(
        result_df, [(key, "hot", max(key - 15_000, 0)) for key in range(20_000)]
    )


def test_rejects_frame_with_end_before_start(spark):
    with pytest.raises(ValueError, match="must not end"):
        sliding.with_sliding_values(spark.range(1), [], F.col("id"), {}, (1, 0))


def test_request_bursts_uses_inclusive_bounds_and_deduplicates_requests(spark, tables):
    max_long = 2**63 - 1
    seconds_by_id = {1: 1_799, 2: 1_801, 3: 1_801, 4: 1_801.000001}
    requests = [
        {"request_id": key, "ts": at(second), "bytes_sent": max_long}
        for key, second in seconds_by_id.items()
    ]
    tables.add("http_requests", requests * 2)
    result_df = request_bursts(spark, tables.path, seconds=2, limit=2)
    assert_rows(
        result_df.select(
            "request_id", "recent_bytes", "first_request_id", "over_limit"
        ),
        [
            (1, max_long, 1, False),
            (2, 3 * max_long, 1, True),
            (3, 3 * max_long, 1, True),
            (4, 3 * max_long, 2, True),
        ],
    )
