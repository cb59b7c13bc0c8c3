"""Helpers to evaluate an expensive expression once per row, however often it is referenced."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def with_computed(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Like `withColumn`, but downstream filters reuse the value instead of recomputing it."""
    return df.withColumn(name, F.explode(F.array(value)))


def make_temp_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that doesn't collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name
