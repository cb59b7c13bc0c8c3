"""Prefilter with a Bloom filter to avoid shuffling wide rows when only a few of them can match in a join."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backhaul.functions.reuse import make_temp_column_name
from backhaul.scratch import checkpoint

# Maximum number of 64-bit words in the bitmap table, regardless of the number of keys.
BITMAP_WORDS = 2**20

_BITMAP_TASKS = 16


class BloomFilter:
    """A single-hash Bloom filter over the only column of `keys`, built and applied using only SQL functions.

    There are no false negatives, even for null keys. The false positive rate rises with the number of keys, so a
    very large key set increases the shuffle size while the broadcast size stays bounded.
    """

    def __init__(self, keys: DataFrame, words: int = BITMAP_WORDS):
        (key,) = keys.columns
        bit_index = F.pmod(F.xxhash64(key), F.lit(64 * words))
        self._word = F.shiftright(bit_index, 6)
        self._bit = (bit_index % 64).cast("int")
        mask = F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), self._bit))
        self._bitmap = checkpoint(
            keys.groupBy(self._word).agg(mask).coalesce(_BITMAP_TASKS)
        )

    def passed(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key may be in the key set."""
        return self._sift(df, "left_semi")

    def stopped(self, df: DataFrame) -> DataFrame:
        """Return the rows that `passed` excludes. Their keys are definitely not in the key set."""
        return self._sift(df, "left_anti")

    def _sift(self, df: DataFrame, how: str) -> DataFrame:
        word_col = make_temp_column_name(df, "bitmap_word")
        mask_col = make_temp_column_name(df, "bitmap_mask")
        is_set = (self._word == F.col(word_col)) & (F.bit_get(mask_col, self._bit) == 1)
        return df.join(F.broadcast(self._bitmap.toDF(word_col, mask_col)), is_set, how)


def anti_join_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Anti-join `df` on the only column of `keys`, shuffling only the rows that pass the Bloom filter."""
    (key,) = keys.columns
    bloom_filter = BloomFilter(keys)
    right_key = make_temp_column_name(df, "listed")
    unmatched = bloom_filter.passed(df).join(
        keys.toDF(right_key), F.col(key) == F.col(right_key), "left_anti"
    )
    return bloom_filter.stopped(df).union(unmatched)
