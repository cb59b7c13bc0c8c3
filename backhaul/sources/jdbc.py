"""Parallel JDBC reads and writes for relational database tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

WRITE_BATCH_SIZE = 10_000


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    key: str,
    num_partitions: int,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a table in parallel, range-partitioned on the integer column `key` with one connection per partition.

    The first and last partitions are open-ended, so the bounds never exclude rows. `table` and `key` are
    interpolated into SQL unescaped and must come from trusted configuration.
    """
    options = {"fetchsize": str(WRITE_BATCH_SIZE), **(properties or {})}
    bounds_query = (
        f"(SELECT MIN({key}) AS lowest, MAX({key}) AS highest FROM {table}) bounds"
    )
    min_key, max_key = spark.read.jdbc(url, bounds_query, properties=options).first()
    if min_key is None:
        return spark.read.jdbc(url, table, properties=options)
    return spark.read.jdbc(
        url,
        table,
        column=key,
        lowerBound=min_key,
        upperBound=max_key,
        numPartitions=num_partitions,
        properties=options,
    )


def write_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    num_partitions: int,
    properties: Mapping[str, str] | None = None,
) -> None:
    """Write `df` to a new table using at most `num_partitions` concurrent connections. Fails if the table exists."""
    options = {
        "batchsize": str(WRITE_BATCH_SIZE),
        "numPartitions": str(num_partitions),
        **(properties or {}),
    }
    df.write.jdbc(url, table, mode="errorifexists", properties=options)
