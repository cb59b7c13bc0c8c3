"""Read and write datasets of UTF-8 text lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from backhaul.operators import ordered
from backhaul.operators.joins import skew_safe_join
from backhaul.scratch import materialize
from backhaul.sources import outputs

_LINE_SCHEMA = StructType([StructField("line", StringType())])


def _write_lines(lines: DataFrame, path: str, compression: str) -> None:
    # Readers strip a byte order mark (BOM) at the start of a file. Prepend an empty line to preserve it.
    line = F.col("line")
    bom_safe_line = F.when(
        line.startswith("\ufeff"), F.concat(F.lit("\n"), line)
    ).otherwise(line)
    lines.select(bom_safe_line).write.mode("append").text(path, compression=compression)


def overwrite_lines(lines: DataFrame, dataset: str, compression: str = "none") -> None:
    """Atomically overwrite the dataset with the non-empty values of the `line` column."""
    with outputs.new_version(lines.sparkSession, dataset, _LINE_SCHEMA) as version_dir:
        _write_lines(lines, version_dir, compression)


def append_lines(lines: DataFrame, dataset: str, compression: str = "none") -> None:
    """Append lines to the dataset, creating it if it does not exist."""
    if outputs.is_published(lines.sparkSession, dataset):
        _write_lines(
            lines,
            outputs.get_current_version_path(lines.sparkSession, dataset),
            compression,
        )
    else:
        overwrite_lines(lines, dataset, compression)


def read_lines(spark: SparkSession, dataset: str) -> DataFrame:
    return (
        spark.read.text(outputs.get_current_version_path(spark, dataset))
        .toDF("line")
        .where("line != ''")
    )


def read_json_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or compressed JSON Lines files as a document collection. IDs are unique but not in file order."""
    lines = spark.read.text(path, recursiveFileLookup=True).where("trim(value) != ''")
    return lines.select(
        F.monotonically_increasing_id().alias("doc_id"),
        F.make_valid_utf8("value").alias("doc"),
    )


def read_json_lines_in_order(spark: SparkSession, path: str) -> DataFrame:
    """Like `read_json_lines`, but assign IDs from 1 in file path and line order. This materializes the lines once.

    IDs are already consecutive within each file split, so only the splits need to be sorted.
    """
    split_key = F.struct("_metadata.file_path", "_metadata.file_block_start")
    lines = materialize(read_json_lines(spark, path).withColumn("piece", split_key))
    splits = lines.groupBy("piece").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("lines")
    )
    splits = materialize(splits.withColumn("dataset", F.lit(0)))
    running_totals = ordered.with_running_values(
        splits, ["dataset"], ["piece"], {"through": ordered.total(F.col("lines"))}
    )
    id_offsets = running_totals.selectExpr(
        "piece", "through - lines + 1 - first_id AS shift"
    )
    return skew_safe_join(lines, id_offsets, "piece").selectExpr(
        "doc_id + shift AS doc_id", "doc"
    )
