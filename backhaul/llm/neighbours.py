"""Exact top-k inner product search using a Voronoi-partitioned kNN join (Lu, Shen, Chen and Ooi, 2012).

Vectors are lifted onto a sphere with one extra dimension, where a larger inner product means a smaller distance.
Pivots partition the sphere into Voronoi cells. Per-cell statistics give an upper bound on the distance from any query
in a cell to its k-th neighbour, which is used to prune candidates. Query cells are packed into groups, each group
receives only its candidate rows, and bounded-size blocks are scored with matrix multiplication.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from backhaul.llm import arrays
from backhaul.llm.batches import add_columns
from backhaul.operators.ordered import top_n_per_group
from backhaul.scratch import checkpoint
from backhaul.session import get_shuffle_partitions

# Allow for rounding error in distances so that rows tied with the k-th neighbour are not pruned.
_TOLERANCE = 1e-6
_ROWS_PER_PIVOT = 128
_SAMPLE_PER_PIVOT = 16
_TILE_SCORES = 2**21
# Number of rings (histogram bins) per unit of distance in each cell's distance histogram.
_NUM_RINGS = 256
_BLOCK_BYTES = 32 * 2**20
_MIN_BLOCK_ROWS = 1_024
_MAX_SCORE = 2**63 - 1


def quantize(vector: Column, scale: int) -> Column:
    """Quantize each component x to floor(scale * x). Return null for a null vector or a null or non-finite component."""
    doubles = vector.cast("array<double>")
    is_finite = F.forall(doubles, lambda component: F.abs(component) < float("inf"))
    return F.when(
        is_finite, F.transform(doubles, lambda component: F.floor(scale * component))
    )


def _pairwise_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    squared_distances = (
        (left**2).sum(axis=1)[:, None] + (right**2).sum(axis=1) - 2 * left @ right.T
    )
    return np.sqrt(np.maximum(squared_distances, 0))


@dataclass(frozen=True)
class _VectorSpace:
    """A space of vectors with up to `width` dimensions. `radius` is the largest L2 norm of any data vector."""

    width: int
    radius: float

    def matrix(self, vectors: pa.Array) -> np.ndarray:
        components, offsets = arrays.flatten_lists(vectors)
        matrix = np.zeros((len(vectors), self.width), np.int64)
        matrix[np.arange(self.width) < np.diff(offsets)[:, None]] = components
        return matrix

    def lift(self, vectors: pa.Array, as_queries: bool) -> np.ndarray:
        """Lift vectors so the squared distance from query q to data x is a constant minus 2 * dot(q, x) / (|q| * radius)."""
        points = self.matrix(vectors).astype(np.float64)
        norms = np.linalg.norm(points, axis=1, keepdims=True)
        if as_queries:
            return np.hstack((points / np.maximum(norms, 1), np.zeros_like(norms)))
        return (
            np.hstack((points, np.sqrt(np.maximum(self.radius**2 - norms**2, 0))))
            / self.radius
        )

    def place(
        self, pivots: np.ndarray, as_queries: bool, vectors: pa.Array
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of each vector's nearest pivot and the distance to it."""
        distances = _pairwise_distances(self.lift(vectors, as_queries), pivots)
        return distances.argmin(axis=1), distances.min(axis=1)


def _prepare_vectors(
    df: DataFrame, id_col: str, vector_col: str
) -> tuple[DataFrame, int, int, float]:
    """Return the valid rows (`id`, `vector`, unique `row` id) and their count, maximum dimension and maximum norm."""
    projected = df.select(
        F.col(id_col).alias("id"),
        F.col(vector_col).cast("array<bigint>").alias("vector"),
    )
    valid_rows = projected.where(
        "id IS NOT NULL AND forall(vector, component -> component IS NOT NULL)"
    )
    vectors = checkpoint(valid_rows.withColumn("row", F.monotonically_increasing_id()))
    norm = F.expr(
        "sqrt(aggregate(vector, 0D, (total, component) -> total + pow(component, 2)))"
    )
    return (
        vectors,
        *vectors.agg(F.count("*"), F.max(F.size("vector")), F.max(norm)).first(),
    )


def _choose_pivots(data: DataFrame, space: _VectorSpace, num_pivots: int) -> np.ndarray:
    """Choose pivots with a few k-means iterations on a sample. Pivot quality affects pruning but not correctness."""
    sample = (
        data.orderBy(F.xxhash64("id"), "id")
        .limit(num_pivots * _SAMPLE_PER_PIVOT)
        .toArrow()
    )
    points = space.lift(sample["vector"].combine_chunks(), as_queries=False)
    pivots = points[:num_pivots]
    for _ in range(4):
        tiles = np.array_split(points, _SAMPLE_PER_PIVOT)
        nearest = np.concatenate(
            [_pairwise_distances(tile, pivots).argmin(axis=1) for tile in tiles]
        )
        pivots = np.array(
            [points[nearest == cell].mean(axis=0) for cell in np.unique(nearest)]
        )
    return pivots


def _compute_cell_stats(
    placed: DataFrame, num_cells: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each cell's row count and radius (the maximum distance from its pivot)."""
    counts = np.zeros(num_cells, np.int64)
    radii = np.zeros(num_cells)
    for cell, count, radius in (
        placed.groupBy("cell").agg(F.count("*"), F.max("distance")).collect()
    ):
        counts[cell], radii[cell] = count, radius
    return counts, radii


def _compute_pruning_bounds(
    data: DataFrame, pivot_distances: np.ndarray, query_radii: np.ndarray, k: int
) -> np.ndarray:
    """For each (query cell, data cell) pair, return the minimum distance of a candidate row from its own pivot."""
    # A query's own id may be among its nearest neighbours, so count each id once and require k + 1 of them.
    bin_key = F.ceil(F.col("distance") * _NUM_RINGS) * len(pivot_distances) + F.col(
        "cell"
    )
    id_bins = data.groupBy("id").agg(F.min(bin_key).alias("spot"))
    histogram = id_bins.groupBy("spot").count().toArrow()
    (ring, cell), id_counts = (
        np.divmod(histogram["spot"].to_numpy(), len(pivot_distances)),
        histogram["count"].to_numpy(),
    )
    if id_counts.sum() <= k:
        return np.full(pivot_distances.shape, -np.inf)

    def compute_kth_bound(distances: np.ndarray) -> float:
        bounds = distances[cell] + ring / _NUM_RINGS
        nearest = np.argpartition(bounds, min(k, len(bounds) - 1))[: k + 1]
        nearest = nearest[np.argsort(bounds[nearest])]
        return bounds[nearest[np.searchsorted(np.cumsum(id_counts[nearest]), k + 1)]]

    search_radii = query_radii + np.array(
        [compute_kth_bound(distances) for distances in pivot_distances]
    )
    return pivot_distances - (query_radii + search_radii + _TOLERANCE)[:, None]


def _group_query_cells(
    pivot_distances: np.ndarray, query_counts: np.ndarray, block_rows: int
) -> Iterator[np.ndarray]:
    """Yield block-sized groups of neighbouring query cells to avoid replicating data rows for every cell."""
    pending = np.flatnonzero(query_counts)
    while len(pending):
        pending = pending[
            np.argsort(pivot_distances[pending[0], pending], kind="stable")
        ]
        group_size = max(
            1,
            np.searchsorted(np.cumsum(query_counts[pending]), block_rows, side="right"),
        )
        yield pending[:group_size]
        pending = pending[group_size:]


def _top_k_indices(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of each row's k highest scores, breaking ties by lowest column index."""
    k = min(k, scores.shape[1])
    kth_score = np.partition(scores, -k, axis=1)[:, [-k]]
    is_above = scores > kth_score
    is_tied = scores == kth_score
    remaining_slots = k - is_above.sum(axis=1, keepdims=True)
    return np.nonzero(
        is_above
        | (is_tied & (np.cumsum(is_tied, axis=1, dtype=np.int32) <= remaining_slots))
    )


def _compute_inner_products(
    queries: np.ndarray, candidates: np.ndarray, limit: float
) -> np.ndarray:
    """Compute exact inner products, given an upper bound `limit`. Results that overflow int64 saturate at +/-`_MAX_SCORE`."""
    float_scores = queries.astype(np.float64) @ candidates.astype(
        np.float64, copy=False
    )
    if limit < 2.0**52:
        return float_scores.astype(np.int64)
    int_scores = queries @ candidates
    return np.where(
        np.abs(float_scores - int_scores) < 2.0**63,
        int_scores,
        np.sign(float_scores).astype(np.int64) * _MAX_SCORE,
    )


def _search_block(
    queries: pa.Table,
    data: pa.Table,
    space: _VectorSpace,
    least: np.ndarray,
    k: int,
    limit: float,
) -> pa.Table:
    """Return each query's top k matches among its cell's candidates in one block. Self-matches rank last."""
    data = data.sort_by("id")
    query_matrix, data_matrix = (
        space.matrix(side["vector"].combine_chunks()) for side in (queries, data)
    )
    data_matrix = data_matrix.astype(np.float64) if limit < 2.0**52 else data_matrix
    query_cell = queries["cell"].to_numpy()
    data_cell = data["cell"].to_numpy()
    distance = data["distance"].to_numpy()
    query_id = queries["id"].to_numpy()
    data_id = data["id"].to_numpy()
    matches = [np.zeros((3, 0), np.int64)]
    for cell in np.unique(query_cell):
        member_idx = np.flatnonzero(query_cell == cell)
        candidate_idx = np.flatnonzero(distance >= least[cell, data_cell])
        candidates = data_matrix[candidate_idx].T
        for tile in (
            np.array_split(
                member_idx, 1 + len(member_idx) * len(candidate_idx) // _TILE_SCORES
            )
            if len(candidate_idx)
            else ()
        ):
            scores = _compute_inner_products(query_matrix[tile], candidates, limit)
            scores[query_id[tile, None] == data_id[candidate_idx]] = -_MAX_SCORE - 1
            row, column = _top_k_indices(scores, k)
            matches.append(
                np.stack((tile[row], candidate_idx[column], scores[row, column]))
            )
    query_idx, match_idx, score = np.hstack(matches)
    pairs = (
        queries.select(["row", "id"])
        .take(query_idx)
        .rename_columns(["row", "query_id"])
    )
    return pairs.append_column("match_id", data["id"].take(match_idx)).append_column(
        "score", pa.array(score)
    )


def top_k_join(
    queries: DataFrame,
    data: DataFrame,
    k: int,
    *,
    id_col: str = "vec_id",
    vector_col: str = "vector",
    max_pivots: int = 1024,
    query_block: int | None = None,
    data_block: int | None = None,
) -> DataFrame:
    """Return each query's top `k` rows of `data` by inner product, as `query_id`, `rank`, `match_id` and `score`.

    Vectors hold integers, so scores are exact. Ties are broken by smallest id, and a query never matches its own id.
    Rows with a null id, vector or component are excluded. Shorter vectors are zero-padded. Rows with duplicate ids are
    treated as separate queries or candidates. Other columns are ignored, and the result is empty if either input is
    empty. Overflow raises an error only if a returned score needs more than 64 bits.

    Pivots are chosen from a sample of at most 16 rows per pivot. Each block compares `query_block` queries with
    `data_block` data rows. Both default to 32 MiB worth of rows, with smaller data blocks if needed to use all cores.
    Neither the pivots nor the block sizes affect the result.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = data.sparkSession
    queries, query_rows, query_width, max_query_norm = _prepare_vectors(
        queries, id_col, vector_col
    )
    data, data_rows, data_width, max_data_norm = _prepare_vectors(
        data, id_col, vector_col
    )
    query_type, match_type = (
        side.schema["id"].dataType.simpleString() for side in (queries, data)
    )
    if not query_rows or not data_rows:
        return spark.createDataFrame(
            [], f"query_id {query_type}, rank int, match_id {match_type}, score long"
        )

    space = _VectorSpace(max(query_width, data_width), max(max_data_norm, 1.0))
    pivots = _choose_pivots(
        data, space, min(max_pivots, 1 + data_rows // _ROWS_PER_PIVOT)
    )
    queries, data = (
        checkpoint(
            add_columns(
                side,
                F.col("vector"),
                "cell int, distance double",
                partial(space.place, pivots, as_queries),
            )
        )
        for side, as_queries in ((queries, True), (data, False))
    )
    (query_counts, query_radii), (data_counts, data_radii) = _compute_cell_stats(
        queries, len(pivots)
    ), _compute_cell_stats(data, len(pivots))
    pivot_distances = _pairwise_distances(pivots, pivots)
    pruning_bounds = _compute_pruning_bounds(data, pivot_distances, query_radii, k)

    # Groups with too many queries or data rows for one task are hash-partitioned by id into a grid of blocks.
    block_rows = max(1, _BLOCK_BYTES // (8 * (space.width + k)))
    cores = spark.sparkContext.defaultParallelism
    query_block = query_block or block_rows
    data_block = data_block or min(
        block_rows, max(_MIN_BLOCK_ROWS, data_rows // (2 * cores))
    )
    query_routes, data_routes = [], []
    for group, cells in enumerate(
        _group_query_cells(pivot_distances, query_counts, query_block)
    ):
        group_bounds = pruning_bounds[cells].min(axis=0)
        candidate_cells = np.flatnonzero(
            (data_radii >= group_bounds) & (data_counts > 0)
        )
        grid = (
            group,
            -(-query_counts[cells].sum() // query_block),
            -(-data_counts[candidate_cells].sum() // data_block),
        )
        query_routes.append(_build_routing_table(cells, np.zeros(len(cells)), grid))
        data_routes.append(
            _build_routing_table(candidate_cells, group_bounds[candidate_cells], grid)
        )
    routed_queries = _replicate(
        queries, pa.concat_tables(query_routes), own="query", every="data"
    )
    routed_data = _replicate(
        data, pa.concat_tables(data_routes), own="data", every="query"
    )

    broadcast_bounds = spark.sparkContext.broadcast(pruning_bounds)
    block_keys = ("group", "query_block", "data_block")
    num_partitions = max(get_shuffle_partitions(spark), 4 * cores)
    routed_queries, routed_data = (
        side.repartition(num_partitions, *block_keys).groupBy(*block_keys)
        for side in (routed_queries, routed_data)
    )
    matches = routed_queries.cogroup(routed_data).applyInArrow(
        lambda left, right: _search_block(
            left,
            right,
            space,
            broadcast_bounds.value,
            k,
            max_query_norm * max_data_norm,
        ),
        f"row long, query_id {query_type}, match_id {match_type}, score long",
    )
    ranked = top_n_per_group(
        matches.where("query_id != match_id"),
        ["row"],
        [-F.col("score"), "match_id"],
        k,
        "rank",
    )
    score = F.when(F.abs("score") < _MAX_SCORE, F.col("score")).otherwise(
        F.raise_error("A score exceeds 64 bits")
    )
    return ranked.select(
        "query_id", F.col("rank").cast("int"), "match_id", score.alias("score")
    )


def _build_routing_table(
    cells: np.ndarray, least: np.ndarray, grid: tuple[int, int, int]
) -> pa.Table:
    """Build a table that routes rows in `cells` to one group if their pivot distance is at least `least`."""
    constants = zip(("group", "query_blocks", "data_blocks"), grid)
    return pa.table(
        {"cell": cells, "least": least}
        | {name: np.full(len(cells), value) for name, value in constants}
    )


def _replicate(placed: DataFrame, routes: pa.Table, own: str, every: str) -> DataFrame:
    """Replicate each row to every group it is routed to, once per block on the other side of the join."""
    # The routing table is small enough to broadcast: it has at most one route per pair of pivots.
    routed = placed.join(
        F.broadcast(placed.sparkSession.createDataFrame(routes)), "cell"
    ).where("distance >= least")
    return routed.selectExpr(
        *placed.columns,
        "group",
        f"pmod(xxhash64(id), {own}_blocks) AS {own}_block",
        f"explode(sequence(0L, {every}_blocks - 1)) AS {every}_block",
    )
