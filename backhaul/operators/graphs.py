"""Shortest paths and connected components of graphs that are too large for one machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backhaul.operators.joins import skew_safe_join, union_all
from backhaul.scratch import BucketedTable, materialize

SHALLOW_LEVELS = 24


def expand_frontier(
    edges_df: DataFrame, frontier_df: DataFrame, visited_df: DataFrame
) -> DataFrame:
    """Return the distinct unvisited neighbours of each search's frontier."""
    neighbours_df = (
        frontier_df.join(edges_df, "node")
        .drop("node")
        .withColumnRenamed("target", "node")
    )
    return (
        neighbours_df.select(*frontier_df.columns)
        .distinct()
        .join(visited_df, frontier_df.columns, "left_anti")
    )


def find_shortest_paths(edges_df: DataFrame, sources_df: DataFrame) -> DataFrame:
    """Return every `node` reachable from the distinct source nodes, with its minimum `depth` (0 for sources).

    `edges_df` has the columns `node` and `target`. Extra columns in `sources_df` identify independent breadth-first
    searches, which run together with no depth limit. Edges and visited nodes are written once, bucketed by join key,
    so each level shuffles only its frontier and candidates. Depths beyond `SHALLOW_LEVELS` use pointer jumping.
    """
    key = sources_df.columns
    with (
        BucketedTable(edges_df, ["node"]) as edges_table,
        BucketedTable(
            sources_df.withColumn("depth", F.lit(0)), key, partition_by=["depth"]
        ) as visited_table,
    ):
        for depth in range(SHALLOW_LEVELS):
            visited_df = visited_table.read()
            frontier_df = visited_df.where(F.col("depth") == depth).select(*key)
            if frontier_df.isEmpty():
                return visited_table.files()
            visited_table.append(
                expand_frontier(edges_table.read(), frontier_df, visited_df).withColumn(
                    "depth", F.lit(depth + 1)
                )
            )
        return _finish_by_pointer_jumping(
            edges_table.read(), visited_table.files(), key
        )


def _double_jumps(jumps_df: DataFrame) -> DataFrame:
    """Double the jump length. Keep up to two jumps per target, since a chain can be traversed in both directions."""
    two_hop_df = skew_safe_join(
        jumps_df.selectExpr("node AS middle", "target"),
        jumps_df.selectExpr("node", "target AS middle"),
        "middle",
    )
    return _prune_jumps(two_hop_df.where("node != target"))


def _prune_jumps(jumps_df: DataFrame) -> DataFrame:
    min_max_nodes = F.array_distinct(F.array(F.min("node"), F.max("node"))).alias(
        "ends"
    )
    return materialize(
        jumps_df.groupBy("target")
        .agg(min_max_nodes)
        .select(F.explode("ends").alias("node"), "target")
    )


def _finish_by_pointer_jumping(
    edges_df: DataFrame, visited_df: DataFrame, key: list[str]
) -> DataFrame:
    """Continue the search from the deepest level of `visited_df`, doubling the jump length each iteration.

    Each jump represents a real walk, so it can overestimate a depth but never underestimate it. Relaxing the
    original edges corrects overestimates, and the search ends when no depth improves.
    """

    def get_candidate_depths(
        nodes_df: DataFrame, hops_df: DataFrame, hop_length: int
    ) -> DataFrame:
        updates = {"node": F.col("target"), "depth": F.col("depth") + hop_length}
        return nodes_df.join(hops_df, "node").withColumns(updates).select(*key, "depth")

    is_frontier = F.col("depth") == SHALLOW_LEVELS
    single_hop_df = _prune_jumps(edges_df)
    reached_df = improved_df = visited_df.where(is_frontier)
    visited_df = visited_df.where(~is_frontier)
    jumps_df = single_hop_df
    jump_length = 1
    while True:
        candidates_df = (
            get_candidate_depths(improved_df, edges_df, 1)
            .union(get_candidate_depths(reached_df, jumps_df, jump_length))
            .join(visited_df, key, "left_anti")
        )
        combined_df = union_all(
            [candidates_df, reached_df.withColumn("known", F.col("depth"))]
        )
        merged_df = materialize(
            combined_df.groupBy(*key).agg(
                F.min("depth").alias("depth"), F.min("known").alias("known")
            )
        )
        reached_df = merged_df.drop("known")
        improved_df = merged_df.where("depth IS DISTINCT FROM known")
        if improved_df.isEmpty():
            return visited_df.unionByName(reached_df)
        # Jumps longer than the number of reached nodes give no further speedup, so reset to single hops.
        jumps_df, jump_length = (
            (_double_jumps(jumps_df), 2 * jump_length)
            if jump_length < reached_df.count()
            else (single_hop_df, 1)
        )


def _orient_edges_descending(links: DataFrame) -> DataFrame:
    src_col, dst_col = links.columns
    oriented_df = links.where(F.col(src_col) != F.col(dst_col)).select(
        F.greatest(src_col, dst_col), F.least(src_col, dst_col)
    )
    return oriented_df.toDF("id", "lower")


def find_connected_components(links: DataFrame) -> DataFrame:
    """Label each `id` in the two-column edge list `links` with its `component`, the smallest id connected to it.

    The smallest id of each component is omitted. In each iteration, a node picks its smallest neighbour as its parent,
    shortcuts to its grandparent, and moves its other edges to its parent (Liu and Tarjan, 2019). Path lengths halve,
    so the iteration count is logarithmic in the diameter. No task ever holds all neighbours of a node.
    """
    edges_df = materialize(_orient_edges_descending(links))
    while True:
        parents_df = edges_df.groupBy("id").agg(F.min("lower").alias("parent"))
        joined_df = skew_safe_join(
            skew_safe_join(edges_df, parents_df, "id"),
            parents_df.toDF("lower", "above"),
            "lower",
            "left",
        )
        rewired_df = joined_df.selectExpr(
            "if(lower = parent, id, parent) AS one",
            "coalesce(above, lower) AS other",
            "lower != parent OR above IS NOT NULL AS moved",
        )
        # An edge that closed a cycle remains as a self-loop for one iteration so the convergence check sees the change.
        next_edges_df = materialize(
            rewired_df.groupBy(
                F.greatest("one", "other").alias("id"),
                F.least("one", "other").alias("lower"),
            ).agg(F.max("moved").alias("moved"))
        )
        edges_df = next_edges_df.where("id != lower").drop("moved")
        if next_edges_df.where("moved").isEmpty():
            return edges_df.toDF("id", "component")
