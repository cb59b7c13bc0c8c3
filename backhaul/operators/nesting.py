"""Embed related rows as nested struct and array columns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backhaul.operators.joins import skew_safe_join


def embed_one(
    df: DataFrame,
    foreign_key: str,
    related_df: DataFrame,
    related_key: str,
    output_col: str,
) -> DataFrame:
    """Add the struct `output_col`: the `related_df` row whose unique `related_key` equals `foreign_key`, or null."""
    lookup_df = related_df.select(
        F.col(related_key).alias(foreign_key),
        F.struct(*related_df.columns).alias(output_col),
    )
    return skew_safe_join(df, lookup_df, foreign_key, "left").select(
        *df.columns, output_col
    )


def embed_many(
    df: DataFrame,
    parent_key: str,
    children_df: DataFrame,
    foreign_key: str,
    output_col: str,
) -> DataFrame:
    """Add the array `output_col`: child rows whose `foreign_key` equals `parent_key`, sorted by their other columns.

    The array is stored in a single row, so each parent's children must fit in memory.
    """
    child_struct = F.struct(
        *(field for field in children_df.columns if field != foreign_key)
    )
    grouped_df = children_df.groupBy(F.col(foreign_key).alias(parent_key)).agg(
        F.sort_array(F.collect_list(child_struct)).alias(output_col)
    )
    return df.join(grouped_df, parent_key, "left").select(
        *df.columns, F.coalesce(output_col, F.array()).alias(output_col)
    )
