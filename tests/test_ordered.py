"""Check that sliced windows match Spark's built-in windows while distributing hot keys across tasks."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from backhaul.operators import ordered
from tests.support import assert_rows, physical_plan, collect_rows, settings


@pytest.fixture
def skewed(spark):
    """Return skewed rows: a third share one key and a sixth have a null key. `rare` is null across entire slices."""
    return spark.range(3000, numPartitions=4).selectExpr(
        "id",
        "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 6 != 1 THEN string(id % 211) END AS key",
        "string(hash(id) % 7) AS label",
        "IF(id % 5 = 0, NULL, hash(id) % 100) AS amount",
        "IF(id % 900 = 300, id, NULL) AS rare",
    )


def test_running_values_match_builtin_window_functions(skewed):
    amount = F.col("amount")
    window = Window.partitionBy("key").orderBy("label", "id")
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    cases = {
        "number": (ordered.row_count(), F.row_number().over(window)),
        "total": (ordered.total(amount), F.sum(amount).over(window)),
        "low": (ordered.smallest(amount), F.min(amount).over(window)),
        "high": (ordered.largest(amount), F.max(amount).over(window)),
        "lag": (ordered.previous(amount), F.lag(amount).over(window)),
        "lead": (ordered.next_value(amount), F.lead(amount).over(window)),
        "first": (ordered.opening(amount), F.first(amount).over(unbounded_window)),
        "last": (ordered.last_value(amount), F.last(amount).over(unbounded_window)),
        "as_of": (
            ordered.last_before(F.col("rare")),
            F.last("rare", True).over(preceding_window),
        ),
    }
    values = {name: sliced for name, (sliced, _) in cases.items()}
    result_df = ordered.with_running_values(
        skewed.union(skewed.limit(500)),
        ["key"],
        ["label", "id"],
        values,
        drop_copies=True,
    )
    assert_rows(
        result_df,
        collect_rows(
            skewed.withColumns({name: builtin for name, (_, builtin) in cases.items()})
        ),
    )


@pytest.mark.parametrize(
    "order", ["id", "TIMESTAMP_NTZ '2022-01-01' + id DIV 3 * INTERVAL 1 MICROSECOND"]
)
def test_hot_key_is_distributed_across_tasks(spark, skewed, order):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered_df = ordered.with_running_values(
            skewed, ["key"], [F.expr(order)], {"number": ordered.row_count()}
        )
        hot_key_df = numbered_df.withColumn("task", F.spark_partition_id()).where(
            "key = 'hot' AND number > 0"
        )
        rows_per_task = [
            row["count"] for row in hot_key_df.groupBy("task").count().collect()
        ]
    assert (
        sum(rows_per_task) == 1000
        and len(rows_per_task) >= 4
        and max(rows_per_task) < 500
    )


def test_uniform_keys_use_builtin_window_without_join(spark):
    uniform_df = spark.range(3000).selectExpr("id", "id % 500 AS key")
    assert "Join" not in physical_plan(
        ordered.with_running_values(
            uniform_df, ["key"], ["id"], {"number": ordered.row_count()}
        )
    )


def test_rows_are_numbered_across_partitions(spark, skewed):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered_df = ordered.number_rows(skewed, [F.desc("amount"), "id"])
    assert numbered_df.rdd.getNumPartitions() == 8
    position = F.row_number().over(Window.orderBy(F.desc("amount"), "id"))
    assert collect_rows(numbered_df) == collect_rows(
        skewed.withColumn("position", position)
    )


@pytest.mark.parametrize(
    "skip, limit", [(0, 0), (3, 2), (10_500, 3), (10_998, 5), (10_997, None)]
)
def test_pagination_applies_offset_and_limit(spark, skip, limit):
    expected = [(11_000 - position, position) for position in range(1, 11_001)][skip:][
        :limit
    ]
    assert_rows(
        ordered.page(spark.range(11_000), [F.desc("id")], skip, limit), expected
    )


def test_top_n_prunes_before_shuffle_or_falls_back_to_slicing(spark, skewed):
    pruned_df = ordered.top_n_per_group(skewed, ["key"], ["id"], 20, "place")
    assert "Partial" in physical_plan(pruned_df)
    with settings(spark, {"spark.sql.optimizer.windowGroupLimitThreshold": "5"}):
        assert_rows(
            ordered.top_n_per_group(skewed, ["key"], ["id"], 20, "place"),
            collect_rows(pruned_df),
        )
