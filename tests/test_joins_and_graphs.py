import random

import pytest
from pyspark.sql import functions as F

from backhaul.operators import graphs
from backhaul.operators.joins import skew_safe_join, not_in, outer_join
from backhaul.operators.sieve import BloomFilter, anti_join_keys
from backhaul.scratch import BucketedTable
from tests.support import (
    assert_rows,
    executed_plans,
    physical_plan,
    collect_rows,
    settings,
)

LOW_SKEW_THRESHOLD_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


def test_skew_join_splits_hot_key_between_aggregations_on_join_key(spark):
    df = spark.range(60_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS text"
    )
    with settings(spark, LOW_SKEW_THRESHOLD_CONF):
        result_df = (
            skew_safe_join(df, df.groupBy("key").count(), "key")
            .groupBy("key")
            .agg(F.max("text"), F.sum("count"))
        )
        assert len(result_df.collect()) == 40_001
    assert "skew=true" in physical_plan(result_df)


def test_rejects_mismatched_join_key_types(spark):
    with pytest.raises(TypeError, match="id"):
        skew_safe_join(spark.range(1), spark.sql("SELECT 0 AS id"), "id")


@pytest.mark.parametrize("how", ["left", "right", "full"])
def test_outer_join_matches_builtin_join(spark, how):
    parents_df = spark.sql("SELECT * FROM VALUES (1, 'a'), (2, 'b') AS t(key, parent)")
    children_df = spark.sql(
        "SELECT * FROM VALUES (1, 'x'), (1, 'x'), (3, 'y'), (NULL, 'z') AS t(key, child)"
    )
    result_df = outer_join(parents_df, children_df, "key", how).select(
        "key", "parent", "child"
    )
    assert_rows(result_df, collect_rows(parents_df.join(children_df, "key", how)))


@pytest.mark.parametrize(
    "listed, expected", [("", [1, 2, None]), ("1, 1", [2]), ("1, NULL", [])]
)
def test_null_aware_not_in_follows_sql_semantics(spark, listed, expected):
    df = spark.sql("SELECT explode(array(1, 2, NULL)) AS key")
    keys_df = spark.sql(f"SELECT explode(CAST(array({listed}) AS ARRAY<INT>)) AS key")
    assert_rows(
        not_in(df, keys_df, "key", null_aware=True), [(key,) for key in expected]
    )


def test_undersized_bloom_filter_has_no_false_negatives(spark):
    df = spark.range(1_000)
    keys_df = spark.range(0, 1_000, 10)
    bloom = BloomFilter(keys_df, words=2)
    passed_ids, rejected_ids = (
        {row.id for row in part.collect()}
        for part in (bloom.passed(df), bloom.stopped(df))
    )
    assert (
        passed_ids > set(range(0, 1_000, 10))
        and rejected_ids == set(range(1_000)) - passed_ids != set()
    )
    assert_rows(
        anti_join_keys(df, keys_df), [(key,) for key in range(1_000) if key % 10]
    )


def test_connected_components_of_shuffled_path_star_and_cycle(spark):
    path = random.Random(2).sample(range(40), 40)
    edges = [
        *zip(path, path[1:]),
        *((99, leaf) for leaf in range(50, 99)),
        (100, 101),
        (101, 102),
        (102, 100),
        (7, 7),
    ]
    expected = [
        *((node, 0) for node in range(1, 40)),
        *((node, 50) for node in range(51, 100)),
        (101, 100),
        (102, 100),
    ]
    assert_rows(
        graphs.find_connected_components(
            spark.createDataFrame(edges, "a long, b long")
        ),
        expected,
    )


def test_expand_frontier_does_not_shuffle_edges_or_visited_nodes(spark):
    edges_df = spark.range(100).selectExpr("id AS node", "id + 1 AS target")
    frontier_df = spark.range(3).toDF("node")
    with (
        settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}),
        BucketedTable(edges_df, ["node"]) as edges_table,
        BucketedTable(frontier_df, ["node"]) as visited_table,
    ):
        next_frontier_df = graphs.expand_frontier(
            edges_table.read(), frontier_df, visited_table.read()
        )
        plan = physical_plan(next_frontier_df)
        assert_rows(next_frontier_df, [(3,)])
    assert (plan.count("Bucketed: true"), plan.count("Exchange")) == (2, 2)
    assert not [
        table
        for table in spark.catalog.listTables()
        if table.name.startswith("backhaul_scratch")
    ]


def test_shortest_paths_handle_long_cycles(spark):
    edges_df = (
        spark.range(20)
        .selectExpr("id AS node", "(id + 1) % 20 AS target")
        .union(spark.sql("SELECT 50L, 51L"))
    )
    sources_df = spark.sql(
        "SELECT * FROM VALUES ('ring', 3L), ('pair', 50L) AS t(search, node)"
    )
    expected = [("ring", (3 + depth) % 20, depth) for depth in range(20)] + [
        ("pair", 50, 0),
        ("pair", 51, 1),
    ]
    assert_rows(graphs.find_shortest_paths(edges_df, sources_df), expected)


def test_shortest_paths_on_long_pagination_chain_take_bounded_iterations(
    spark, monkeypatch
):
    monkeypatch.setattr(graphs, "SHALLOW_LEVELS", 2)
    pages = random.Random(0).sample(range(1, 10**6), 5_000)
    links = [
        (0, pages[0]),
        (pages[100], pages[150]),
        *zip(pages, pages[1:]),
        *zip(pages[1:], pages),
    ]
    links += [link for page in pages for link in ((page, 0), (page, -page))]
    edges_df = spark.createDataFrame(links, "node long, target long")
    sources_df = spark.range(1).toDF("node")
    with executed_plans(spark) as plans:
        result_df = graphs.find_shortest_paths(edges_df, sources_df)
    depths = {
        page: min(index + 1, 102 + abs(index - 150)) for index, page in enumerate(pages)
    }
    assert_rows(
        result_df,
        [
            (0, 0),
            *depths.items(),
            *((-page, depth + 1) for page, depth in depths.items()),
        ],
    )
    assert sum("InsertInto" in plan for plan in plans) < 60


def test_path_doubling_matches_bfs_depths_for_independent_searches(spark, monkeypatch):
    rng = random.Random(1)
    edges = [(node, node + rng.randint(-3, 5)) for node in range(40) for _ in range(3)]
    edges_df = spark.createDataFrame(edges, "node long, target long")
    sources_df = spark.range(0, 40, 13).selectExpr("id", "id AS node")
    bfs_rows = graphs.find_shortest_paths(edges_df, sources_df).collect()
    monkeypatch.setattr(graphs, "SHALLOW_LEVELS", 1)
    assert_rows(graphs.find_shortest_paths(edges_df, sources_df), bfs_rows)
