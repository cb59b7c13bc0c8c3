"""Compute pairwise overlaps between two bounded-size blocks of weighted sets without enumerating the pairs."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from backhaul.llm import arrays

# For parts that occur in more sets than this, matrix multiplication is cheaper than an inverted-index lookup.
_RARE_PART_THRESHOLD = 8
_TILE_COLUMNS = 512


def compute_overlap_weights(left: pa.Table, right: pa.Table) -> np.ndarray:
    """Return a matrix of the summed `weights` of the `parts` shared by each pair of `left` and `right` rows."""
    (left_parts, left_offsets), (weights, _) = (
        arrays.flatten_lists(left[name].combine_chunks())
        for name in ("parts", "weights")
    )
    right_parts, right_offsets = arrays.flatten_lists(right["parts"].combine_chunks())
    left_order = np.argsort(left_parts)
    right_order = np.argsort(right_parts)
    left_parts, weights, left_rows = (
        left_parts[left_order],
        weights[left_order],
        arrays.get_sequence_indices(left_offsets)[left_order],
    )
    right_parts, right_rows = (
        right_parts[right_order],
        arrays.get_sequence_indices(right_offsets)[right_order],
    )
    match_ranges = np.stack(
        [np.searchsorted(right_parts, left_parts, side) for side in ("left", "right")],
        axis=1,
    )
    is_rare = match_ranges[:, 1] - match_ranges[:, 0] <= _RARE_PART_THRESHOLD

    overlap = np.zeros((len(left), len(right)))
    right_idx, match_offsets = arrays.gather(
        match_ranges.ravel(), 2 * np.flatnonzero(is_rare)
    )
    left_idx = np.flatnonzero(is_rare)[arrays.get_sequence_indices(match_offsets)]
    np.add.at(overlap, (left_rows[left_idx], right_rows[right_idx]), weights[left_idx])

    frequent_parts = arrays.sorted_unique(left_parts[~is_rare])
    for start in range(0, len(frequent_parts), _TILE_COLUMNS):
        columns = frequent_parts[start : start + _TILE_COLUMNS]
        right_indicator = _to_dense(
            columns,
            len(right),
            right_parts,
            right_rows,
            np.broadcast_to(1, len(right_parts)),
        )
        overlap += (
            _to_dense(columns, len(left), left_parts, left_rows, weights)
            @ right_indicator.T
        )
    return overlap.astype(np.int64)


def _to_dense(
    columns: np.ndarray,
    num_rows: int,
    parts: np.ndarray,
    rows: np.ndarray,
    values: np.ndarray,
) -> np.ndarray:
    """Convert the given columns of a sparse matrix to a dense array. Entries must be sorted by `parts`."""
    entry_idx = np.arange(
        np.searchsorted(parts, columns[0]), np.searchsorted(parts, columns[-1], "right")
    )
    column_idx = np.searchsorted(columns, parts[entry_idx])
    is_selected = columns[column_idx] == parts[entry_idx]
    matrix = np.zeros((num_rows, len(columns)))
    matrix[rows[entry_idx[is_selected]], column_idx[is_selected]] = values[
        entry_idx[is_selected]
    ]
    return matrix


def find_spanning_edges(is_linked: np.ndarray) -> Iterator[tuple[int, int]]:
    """Yield the (row, column) edges of a spanning forest of the bipartite graph defined by `is_linked`."""
    tree_ids = np.full(is_linked.shape[1], -1)
    for row in np.flatnonzero(is_linked.any(axis=1)):
        columns = np.flatnonzero(is_linked[row])
        unvisited, visited = (
            columns[tree_ids[columns] < 0],
            columns[tree_ids[columns] >= 0],
        )
        adjacent_trees, first_idx = np.unique(tree_ids[visited], return_index=True)
        yield from ((row, column) for column in (*unvisited, *visited[first_idx]))
        tree_ids[np.isin(tree_ids, adjacent_trees)] = tree_ids[unvisited] = row
