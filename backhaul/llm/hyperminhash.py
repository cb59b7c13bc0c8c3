"""HyperMinHash sketches of sets of 64-bit hashes (Yu and Weber, 2020).

Each element maps to one bucket. A bucket's register encodes its minimum hash in a 16-bit floating-point format:
the leading zero count plus one, followed by the bits after the leading one. An empty bucket is stored as 0.
"""

import math
from dataclasses import dataclass

import numpy as np

from backhaul.llm import arrays

MANTISSA_BITS = 10

_VALUE_BITS = 52


@dataclass(frozen=True)
class Sketcher:
    """Builds HyperMinHash sketches with `bands * rows` registers."""

    bands: int
    rows: int

    @classmethod
    def for_threshold(cls, threshold: float, false_negative_rate: float) -> "Sketcher":
        """Choose LSH bands and rows to meet `false_negative_rate` for sets with Jaccard similarity `threshold`."""
        threshold = min(threshold, 0.9)
        rows = max(1, math.floor(math.log(0.2) / math.log(threshold)))
        return cls(
            math.ceil(math.log(false_negative_rate) / math.log(1 - threshold**rows)),
            rows,
        )

    @property
    def buckets(self) -> int:
        return self.bands * self.rows

    def registers(self, elements: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute one row of registers per set."""
        bucket = (
            (elements >> np.uint64(32)) * np.uint64(self.buckets) >> np.uint64(32)
        ).view(np.int64)
        value = (arrays.mix(elements) >> np.uint64(64 - _VALUE_BITS)).view(np.int64)
        min_hashes = np.full((len(offsets) - 1) * self.buckets, 2**_VALUE_BITS)
        np.minimum.at(
            min_hashes,
            arrays.get_sequence_indices(offsets) * self.buckets + bucket,
            value,
        )
        fraction, bit_length = np.frexp(np.maximum(min_hashes, 1))
        mantissa = ((2 * fraction - 1) * 2**MANTISSA_BITS).astype(np.int32)
        return (
            ((_VALUE_BITS + 1 - bit_length) << MANTISSA_BITS | mantissa)
            .astype("<u2")
            .reshape(-1, self.buckets)
        )

    def band_keys(self, registers: np.ndarray) -> np.ndarray:
        """Compute one 64-bit LSH key per sketch and band.

        Sketches are densified: each empty bucket copies the first non-empty register in its own pseudorandom order.
        Registers then match as often for small sets as for large ones, and small sets do not collide on empty bands.
        """
        ranks = (
            arrays.mix(np.arange(self.buckets**2, dtype=np.uint64))
            .astype(np.uint32)
            .reshape(self.buckets, -1)
        )
        priorities = ranks << 16 | np.arange(self.buckets, dtype=np.uint32)[:, None]
        dense = registers.astype(np.uint64)
        for sketch_index in np.flatnonzero(
            registers.any(axis=1) & ~registers.all(axis=1)
        ):
            sketch = registers[sketch_index]
            source_buckets = priorities[sketch > 0].min(axis=0) & 0xFFFF
            dense[sketch_index] = np.where(
                sketch > 0, sketch, sketch[source_buckets] | (source_buckets + 1) << 16
            )
        keys = np.arange(self.bands, dtype=np.uint64) << np.uint64(40)
        for row in range(self.rows):
            keys = arrays.mix(keys + dense[:, row :: self.rows])
        return keys.view(np.int64)

    def expected_collisions(
        self, sizes: np.ndarray, other_sizes: np.ndarray
    ) -> np.ndarray:
        """Return the expected number of register collisions between disjoint sets of the given sizes."""
        log_survival = np.log1p(-(0.5 ** np.arange(_VALUE_BITS + 1)) / self.buckets)
        probs, other_probs = (
            np.diff(np.exp(np.outer(counts, log_survival)))
            for counts in (sizes, other_sizes)
        )
        return self.buckets * (probs * other_probs).sum(axis=1) / 2**MANTISSA_BITS

    def jaccard(
        self,
        registers: np.ndarray,
        other_registers: np.ndarray,
        sizes: np.ndarray,
        other_sizes: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each pair's collision-corrected Jaccard estimate and the number of buckets filled in either sketch."""
        num_matches = ((registers == other_registers) & (registers > 0)).sum(axis=1)
        num_filled = np.maximum(((registers | other_registers) > 0).sum(axis=1), 1)
        return (
            np.maximum(num_matches - self.expected_collisions(sizes, other_sizes), 0)
            / num_filled,
            num_filled,
        )
