"""Assign keys to weighted options, minimizing reassignment when the weights change."""

import math
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

_FRACTION_BITS = 52


def weighted_choice(key: Column, weights: Mapping[str, float]) -> Column:
    """Select an option for a key using weighted rendezvous hashing (Schindelhauer and Schomaker, 2005).

    Each option gets an exponentially distributed score with its weight as the rate, and the lowest score is selected,
    so keys are distributed in proportion to weight. The underlying hash depends only on the key and option, so raising
    a weight only moves keys to that option, and lowering it only moves keys away from it.
    """
    if not all(0 <= weight < math.inf for weight in weights.values()) or not any(
        weights.values()
    ):
        raise ValueError(
            f"Weights must be finite and not negative, and one must be positive: {dict(weights)}"
        )

    def compute_score(option: str) -> Column:
        hash_value = (
            F.shiftrightunsigned(F.xxhash64(key, F.lit(option)), 64 - _FRACTION_BITS)
            + 0.5
        )
        return -F.ln(hash_value / 2**_FRACTION_BITS) / weights[option]

    scores = (
        F.struct(compute_score(name), F.lit(name).alias("option"))
        for name, weight in weights.items()
        if weight
    )
    return F.array_min(F.array(*scores))["option"]
