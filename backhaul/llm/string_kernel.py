"""Gap-weighted subsequence kernel for short strings (Lodhi et al., 2002).

Similarity is based on shared subsequences. An occurrence's weight decays with each skipped character, which makes
the kernel robust to insertions and deletions. Only the shortest-span occurrence of each subsequence is counted, so
repeats add no weight. Gap length is unbounded, so the cost is O(n^4) in the string length. Strings that share too
few characters with the landmarks to match any of them are skipped.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from backhaul.llm import arrays

SUBSEQUENCE_LENGTH = 4
# An occurrence's weight is multiplied by this factor for each skipped character.
GAP_DECAY = 0.8
# The kernel is raised to this power, which keeps chance overlaps from adding up.
DEGREE = 2
# Subsequences are hashed to this many bits.
HASH_BITS = 22
# With fewer insertions than this, short subsequences are still enough to identify a string.
WHOLE_SUBSEQUENCE_MIN_GAPS = 2

_BLOCK_STRINGS = 2**8
_BLOCK_SUBSEQUENCES = 2**15
_UPPER_BOUND_GROUPS = 8
# Keeps the upper bound above the exact sum despite float32 rounding error.
_UPPER_BOUND_SAFETY_FACTOR = 1.001


@cache
def _build_subsequence_patterns(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return all position combinations for a string of this length, shortest span first, and their weights.

    The weights are normalized so that a string's feature vector has unit norm, or less if it repeats a subsequence.
    """
    patterns = sorted(
        combinations(range(length), SUBSEQUENCE_LENGTH),
        key=lambda pattern: pattern[-1] - pattern[0],
    )
    positions = np.array(patterns, np.intp).reshape(-1, SUBSEQUENCE_LENGTH)
    decays = GAP_DECAY ** (positions[:, -1] - positions[:, 0] + 1 - SUBSEQUENCE_LENGTH)
    return positions, decays / np.sqrt(max(decays @ decays, 1))


@dataclass(frozen=True)
class SubsequenceOccurrences:
    """Subsequence hashes of equal-length `strings`, with shape (n_patterns, n_strings), and each pattern's `weight`."""

    strings: np.ndarray
    subsequence: np.ndarray
    weight: np.ndarray

    def where(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the index into `strings`, hash and weight of the shortest-span occurrences selected by `mask`."""
        flat_idx = np.flatnonzero(mask)
        pattern_idx = flat_idx // len(self.strings)
        hashes = self.subsequence.take(flat_idx)
        string_idx = flat_idx - pattern_idx * len(self.strings)
        pattern_bits = len(self.weight).bit_length()
        keys = np.sort((string_idx << HASH_BITS | hashes) << pattern_bits | pattern_idx)
        keys = keys[arrays.changes(keys >> pattern_bits)]
        return (
            keys >> (HASH_BITS + pattern_bits),
            (keys >> pattern_bits) & (2**HASH_BITS - 1),
            self.weight[keys & (2**pattern_bits - 1)],
        )


def _add_boundary_markers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Pad each string with a space on both sides and return the code points and offsets."""
    return arrays.to_code_points(pc.binary_join_element_wise(" ", strings, " ", ""))


def occurrences(strings: pa.Array) -> Iterator[SubsequenceOccurrences]:
    """Yield the hashed subsequences of all strings in blocks. Boundary markers count as characters."""
    code_points, offsets = _add_boundary_markers(strings)
    lengths = np.diff(offsets)
    for length in np.unique(lengths).tolist():
        string_idx, (positions, weights) = np.flatnonzero(
            lengths == length
        ), _build_subsequence_patterns(length)
        hashes_by_slot = [
            code_points[offsets[string_idx] + np.arange(length)[:, None]].astype(
                np.uint64
            )
        ]
        for _ in range(SUBSEQUENCE_LENGTH):
            hashes_by_slot.append(arrays.mix(hashes_by_slot[-1]))
        hashes_by_slot = [
            (hashes >> np.uint64(64 - HASH_BITS)).astype(np.int32)
            for hashes in hashes_by_slot[1:]
        ]

        block_size = min(
            _BLOCK_STRINGS, 1 + _BLOCK_SUBSEQUENCES // max(len(positions), 1)
        )
        for start in range(0, len(string_idx), block_size):
            block = string_idx[start : start + block_size]
            subsequence_hashes = np.zeros((len(positions), len(block)), np.int32)
            for slot_hashes, slot_positions in zip(hashes_by_slot, positions.T):
                subsequence_hashes ^= slot_hashes[
                    slot_positions, start : start + block_size
                ]
            yield SubsequenceOccurrences(block, subsequence_hashes, weights)


class LandmarkIndex:
    """An inverted index from subsequences to landmark strings, used to compare a string with all landmarks at once."""

    def __init__(self, strings: pa.Array):
        self.strings = strings
        entries = [
            (block.strings, *block.where(block.subsequence >= 0))
            for block in occurrences(strings)
        ]
        hashes = np.concatenate([block_hashes for _, _, block_hashes, _ in entries])
        order = np.argsort(hashes, kind="stable")
        self._landmark = np.concatenate(
            [block[string_idx] for block, string_idx, _, _ in entries]
        )[order]
        self._weight = np.concatenate([weights for _, _, _, weights in entries])[order]
        starts = np.flatnonzero(arrays.changes(hashes[order]))
        # Posting list 0 is an empty sentinel for subsequences that occur in no landmark.
        self._bounds = np.concatenate(([0], starts, [len(order)]))
        self._list = np.zeros(2**HASH_BITS, np.min_scalar_type(len(starts) + 1))
        self._list[hashes[order][starts]] = np.arange(1, len(starts) + 1)
        self._alphabet = np.union1d(arrays.to_code_points(strings)[0], [ord(" ")])

    def __len__(self) -> int:
        return len(self.strings)

    def _may_match(self, strings: pa.Array) -> np.ndarray:
        """Flag strings with enough characters in the landmark alphabet, counting boundary markers, for a subsequence."""
        code_points, offsets = arrays.to_code_points(strings)
        return (
            np.diff(
                arrays.lengths_to_offsets(np.isin(code_points, self._alphabet))[offsets]
            )
            + 2
            >= SUBSEQUENCE_LENGTH
        )

    def _fill(
        self,
        result: np.ndarray,
        strings: pa.Array,
        reduce_fn: Callable[[np.ndarray], np.ndarray],
    ) -> np.ndarray:
        """Apply `reduce_fn` to each kernel matrix block and write to the matching rows of the zero-initialized `result`."""
        candidate_idx = np.flatnonzero(self._may_match(strings))
        for block in occurrences(strings.take(candidate_idx)):
            string_idx, hashes, weights = block.where(
                self._list.take(block.subsequence) > 0
            )
            postings, offsets = arrays.gather(self._bounds, self._list[hashes])
            posting_counts = np.diff(offsets)
            flat_idx = self._landmark.take(postings)
            terms = self._weight.take(postings)
            flat_idx += np.repeat(string_idx * len(self), posting_counts)
            terms *= np.repeat(weights, posting_counts)
            products = np.bincount(flat_idx, terms, len(block.strings) * len(self))
            products **= DEGREE
            result[candidate_idx[block.strings]] = reduce_fn(
                products.reshape(-1, len(self))
            )
        return result

    def kernel(self, strings: pa.Array) -> np.ndarray:
        """Return the kernel matrix, with shape (n_strings, n_landmarks)."""
        return self._fill(
            np.zeros((len(strings), len(self)), np.float32),
            strings,
            lambda values: values,
        )

    def weighted_sum(self, strings: pa.Array, weights: np.ndarray) -> np.ndarray:
        """Multiply the kernel matrix by per-landmark weights without materializing the full matrix."""
        return self._fill(
            np.zeros(len(strings)), strings, lambda values: values @ weights
        )

    def ceiling(self, strings: pa.Array, weights: np.ndarray) -> np.ndarray:
        """Return an upper bound on `weighted_sum` using one lookup per subsequence, regardless of posting list length.

        Restricted to positive weights, the sum is a power of a norm, so the triangle inequality bounds it. The bound
        is tight for similar landmarks, so it is computed over a few alphabetical groups of equal total weight.
        """
        weights = np.maximum(weights, 0)
        order = pc.sort_indices(self.strings).to_numpy()
        weight_cdf = np.cumsum(weights[order]) / (weights.sum() or 1)
        group_idx = np.minimum(
            weight_cdf * _UPPER_BOUND_GROUPS, _UPPER_BOUND_GROUPS - 1
        ).astype(np.intp)[np.argsort(order)]
        power_sums = np.zeros((len(self._bounds) - 1, _UPPER_BOUND_GROUPS))
        cell_idx = arrays.get_sequence_indices(self._bounds), group_idx[self._landmark]
        np.add.at(power_sums, cell_idx, weights[self._landmark] * self._weight**DEGREE)
        norms = (_UPPER_BOUND_SAFETY_FACTOR * power_sums ** (1 / DEGREE)).astype(
            np.float32
        )

        norm_sums = np.zeros((len(strings), _UPPER_BOUND_GROUPS))
        candidate_idx = np.flatnonzero(self._may_match(strings))
        for block in occurrences(strings.take(candidate_idx)):
            block_norms = norms.take(self._list.take(block.subsequence), axis=0)
            norm_sums[candidate_idx[block.strings]] = np.tensordot(
                block.weight.astype(np.float32), block_norms, 1
            )
        return np.sum(norm_sums**DEGREE, axis=1)

    def nearest(self, strings: pa.Array) -> np.ndarray:
        """Return each string's maximum kernel value over all landmarks."""
        return self._fill(
            np.zeros(len(strings)), strings, lambda values: values.max(axis=1)
        )

    def nystrom_map(self) -> np.ndarray:
        """Return the Nystrom projection from kernel rows to vectors whose inner products approximate the kernel."""
        eigenvalues, eigenvectors = np.linalg.eigh(
            self.kernel(self.strings).astype(np.float64)
        )
        is_stable = eigenvalues > 1e-4
        return eigenvectors[:, is_stable] / np.sqrt(eigenvalues[is_stable])


class WholeSubsequences:
    """Additional kernel features that match each of `strings` in full, with boundary markers, as a subsequence.

    Insertions dilute a string's short subsequences with new ones, but the original string remains a subsequence.
    A feature is 1 at `WHOLE_SUBSEQUENCE_MIN_GAPS` skipped characters and decays like the kernel with each extra one.
    """

    def __init__(self, strings: pa.Array):
        self.strings = strings
        self._codes, self._bounds = _add_boundary_markers(strings)
        endpoint_keys = _encode_first_and_last_chars(self._codes, self._bounds)
        self._by_ends = np.argsort(endpoint_keys)
        self._ends = np.sort(endpoint_keys)

    def _found(self, strings: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the string indices, feature indices and values of the feature matrix's nonzero entries."""
        code_points, offsets = _add_boundary_markers(strings)
        endpoint_keys = _encode_first_and_last_chars(code_points, offsets)
        ranges = np.stack(
            [
                np.searchsorted(self._ends, endpoint_keys, side)
                for side in ("left", "right")
            ],
            axis=1,
        )
        candidate_idx, candidate_offsets = arrays.gather(
            ranges.ravel(), 2 * np.arange(len(strings))
        )
        string_idx, feature_idx = (
            arrays.get_sequence_indices(candidate_offsets),
            self._by_ends[candidate_idx],
        )
        gaps = np.diff(offsets)[string_idx] - np.diff(self._bounds)[feature_idx]
        string_idx, feature_idx, gaps = (
            array[gaps >= WHOLE_SUBSEQUENCE_MIN_GAPS]
            for array in (string_idx, feature_idx, gaps)
        )

        string_pos = offsets[string_idx]
        string_end = offsets[string_idx + 1] - 1
        feature_pos = self._bounds[feature_idx]
        feature_end = self._bounds[feature_idx + 1] - 1
        while (string_pos < string_end).any():
            feature_pos += (
                (string_pos < string_end)
                & (feature_pos < feature_end)
                & (code_points[string_pos] == self._codes[feature_pos])
            )
            string_pos += string_pos < string_end
        is_match = feature_pos == feature_end
        return (
            string_idx[is_match],
            feature_idx[is_match],
            GAP_DECAY ** (DEGREE * (gaps[is_match] - WHOLE_SUBSEQUENCE_MIN_GAPS)),
        )

    def features(self, strings: pa.Array) -> np.ndarray:
        """Return the feature matrix, with shape (n_strings, n_features)."""
        string_idx, feature_idx, values = self._found(strings)
        matrix = np.zeros((len(strings), len(self.strings)), np.float32)
        matrix[string_idx, feature_idx] = values
        return matrix

    def weighted_sum(self, strings: pa.Array, weights: np.ndarray) -> np.ndarray:
        """Multiply the feature matrix by per-feature weights."""
        string_idx, feature_idx, values = self._found(strings)
        return np.bincount(string_idx, values * weights[feature_idx], len(strings))


def _encode_first_and_last_chars(
    code_points: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Pack each string's first and last character into one integer, skipping the `_add_boundary_markers` padding."""
    return (
        code_points[offsets[:-1] + 1].astype(np.int64) << 32
        | code_points[offsets[1:] - 2]
    )
