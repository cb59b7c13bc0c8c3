"""Joins and per-key aggregations that handle data skew."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def skew_safe_join(
    left_df: DataFrame, right_df: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join two DataFrames so that adaptive query execution (AQE) can always split skewed partitions.

    Spark splits a skewed join only if both sides come directly from a shuffle and no later step relies on
    the join's partitioning. A join next to a `groupBy` on the same key violates both conditions. Adding the
    key's hash to the join keys gives the join its own partitioning. Spark still broadcasts a side whose
    measured size is small enough.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    if mismatched_keys := {
        name
        for name, _ in set(left_df.dtypes) ^ set(right_df.dtypes)
        if name in join_keys
    }:
        raise TypeError(
            f"Both sides need the same type of {', '.join(sorted(mismatched_keys))}, or equal keys hash differently"
        )
    key_hash = F.xxhash64(*join_keys)
    joined_df = left_df.withColumn("_key_hash", key_hash).join(
        right_df.withColumn("_key_hash", key_hash), ["_key_hash", *join_keys], how
    )
    return joined_df.drop("_key_hash")


def flag_matches(df: DataFrame, keys_df: DataFrame, flag_column: str) -> DataFrame:
    """Add a boolean `flag_column` marking rows whose key is in `keys_df`, which must not contain duplicates."""
    flagged_df = skew_safe_join(
        df, keys_df.withColumn(flag_column, F.lit(True)), keys_df.columns, "left"
    )
    return flagged_df.select(
        *df.columns, F.col(flag_column).isNotNull().alias(flag_column)
    )


def flag_duplicates(
    df: DataFrame, columns: Sequence[str], flag_column: str
) -> DataFrame:
    """Add a boolean `flag_column` marking rows that have the same non-null values in `columns` as another row."""
    duplicate_keys_df = (
        df.groupBy(*columns).agg(F.count("*").alias("_rows")).where("_rows > 1")
    )
    return flag_matches(df, duplicate_keys_df.drop("_rows"), flag_column)


def outer_join(
    parent_df: DataFrame, child_df: DataFrame, join_key: str, how: str
) -> DataFrame:
    """Perform a one-to-many 'left', 'right' or 'full' outer join. `join_key` must be unique in `parent_df`.

    Spark cannot split a skewed partition in a full join, or on the nullable side of an outer join. Instead,
    children are joined to their parent, and unmatched parents are appended separately.
    """
    if how not in ("left", "right", "full"):
        raise ValueError(f"how must be 'left', 'right' or 'full', not {how!r}")
    joined_df = skew_safe_join(
        child_df, parent_df, join_key, "inner" if how == "left" else "left"
    )
    if how == "right":
        return joined_df
    unmatched_parents_df = parent_df.join(
        child_df.select(join_key).distinct(), join_key, "left_anti"
    )
    return joined_df.unionByName(unmatched_parents_df, allowMissingColumns=True)


def not_in(
    df: DataFrame, keys_df: DataFrame, join_key: str, null_aware: bool = False
) -> DataFrame:
    """Return rows whose `join_key` is not in `keys_df`. If `null_aware`, nulls follow SQL NOT IN semantics."""
    unmatched_df = skew_safe_join(
        df, keys_df.select(join_key).distinct(), join_key, "left_anti"
    )
    if not null_aware:
        return unmatched_df
    # Spark's NOT IN broadcasts all keys regardless of size. Two EXISTS subqueries give the same result.
    has_no_null_keys = ~keys_df.where(F.col(join_key).isNull()).exists()
    return unmatched_df.where(
        has_no_null_keys & (F.col(join_key).isNotNull() | ~keys_df.exists())
    )


def get_latest_per_key(
    df: DataFrame, key_columns: Sequence[str], order_column: str
) -> DataFrame:
    """Return the row with the highest `order_column` per key. Spark shuffles only each task's top-ranked rows."""
    row_number = F.row_number().over(
        Window.partitionBy(*key_columns).orderBy(F.desc(order_column))
    )
    return df.withColumn("_recency", row_number).where("_recency = 1").drop("_recency")


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
