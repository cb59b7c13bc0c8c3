"""Corpus table readers and settings shared by the queries and the pipeline."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from backhaul.operators.ordered import number_rows
from backhaul.sources.tables import repartition_if_small, table_path


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of a corpus table, such as `documents` or `benchmark`."""
    return spark.read.parquet(table_path(data_dir, name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `documents` table, repartitioning small inputs so that even a single file uses all cores."""
    return repartition_if_small(read_corpus_table(spark, data_dir, "documents"))


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether the CRC-32 of `doc_id` as a string, modulo `num_folds`, equals `fold`. Null ids match no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def build_ramp_schedules(docs: DataFrame) -> DataFrame:
    """Build a linear weight schedule for each `source`, starting from a uniform mix.

    Mean weights cycle through 1, 2, 3 across the sources, sorted by code point with nulls last.
    """
    sources_df = number_rows(
        docs.select("source").distinct(), [F.col("source").asc_nulls_last()]
    )
    mean_weight = (F.col("position") - 1) % 3 + 1
    return sources_df.select(
        "source", F.array(F.lit(1.0), 2.0 * mean_weight - 1).alias("weights")
    )
