"""Reconstruct file trees from a write log. `file_id` increases over time, and null content marks a deletion."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from backhaul.functions import paths
from backhaul.operators import ordered
from backhaul.operators.joins import get_latest_per_key

_CHANGE_TYPE_SQL = """CASE WHEN before IS NULL THEN IF(digest IS NULL, NULL, 'created') WHEN digest IS NULL THEN 'deleted'
                 WHEN digest = before THEN 'touched' ELSE 'changed' END"""


def summarize_content() -> list[Column]:
    """Return the `size_bytes` and `content_md5` expressions for the `content` column."""
    return [
        F.length("content").cast("long").alias("size_bytes"),
        F.md5("content").alias("content_md5"),
    ]


def with_normalized_paths(writes_df: DataFrame) -> DataFrame:
    return writes_df.withColumn("file_path", paths.normalize(F.col("file_path")))


def get_current_files(writes_df: DataFrame, *columns: str) -> DataFrame:
    """Return `file_path` and `columns` from the latest write to each file, excluding deleted files.

    Expects paths normalized by `with_normalized_paths`. The first of `columns` must be null for a deletion.
    """
    latest_df = get_latest_per_key(
        writes_df.select("file_id", "file_path", *columns), ["file_path"], "file_id"
    )
    return latest_df.where(F.col(columns[0]).isNotNull()).drop("file_id")


def summarize_paths(writes_df: DataFrame, base_path: str = "/") -> DataFrame:
    """Return the latest write, write count and number of distinct raw paths for each normalized `clean_path`."""
    raw_paths_df = writes_df.groupBy("file_path").agg(
        F.max("file_id").alias("last_id"),
        F.max_by(F.col("content").isNull(), "file_id").alias("deleted"),
        F.count("*").alias("writes"),
    )
    summary_df = raw_paths_df.groupBy(
        paths.resolve(F.lit(base_path), F.col("file_path")).alias("clean_path")
    ).agg(
        F.max("last_id").alias("file_id"),
        F.max_by("deleted", "last_id").alias("deleted"),
        F.sum("writes").alias("writes"),
        F.count("*").alias("spellings"),
    )
    return summary_df.withColumn("extension", paths.extension(F.col("clean_path")))


def build_inventory(files_df: DataFrame) -> DataFrame:
    """Return one row per current file and ancestor directory, with totals rolled up over each subtree.

    Files are pre-aggregated by directory, so only directory rows are exploded to their ancestors.
    """
    entries_df = files_df.where("file_path != '/'").selectExpr(
        "file_path AS entry_path",
        "'file' AS kind",
        "1L AS files",
        "size_bytes",
        "modified_at",
    )
    agg_exprs = [
        F.sum("files").alias("files"),
        F.sum("size_bytes").alias("size_bytes"),
        F.max("modified_at").alias("modified_at"),
    ]
    directories_df = (
        entries_df.groupBy(paths.parent(F.col("entry_path")).alias("directory"))
        .agg(*agg_exprs)
        .withColumn(
            "entry_path", F.explode(paths.self_and_ancestors(F.col("directory")))
        )
        .groupBy("entry_path")
        .agg(*agg_exprs)
    )
    return entries_df.unionByName(directories_df.withColumn("kind", F.lit("directory")))


def with_digests(writes_df: DataFrame) -> DataFrame:
    """Normalize paths and replace each write's content with its SHA-256 `digest`."""
    return with_normalized_paths(writes_df).select(
        "file_id",
        "file_path",
        "modified_at",
        F.unhex(F.sha2("content", 256)).alias("digest"),
    )


def derive_change_events(writes_df: DataFrame) -> DataFrame:
    """Classify each write from `with_digests` as 'created', 'changed', 'touched' or 'deleted'.

    Deleting a nonexistent file gives a null `event`. `before` is the previous digest at the same path.
    """
    lagged_df = ordered.with_running_values(
        writes_df,
        ["file_path"],
        ["file_id"],
        {"before": ordered.previous(F.col("digest"))},
    )
    return lagged_df.selectExpr(
        "file_id", "file_path", f"{_CHANGE_TYPE_SQL} AS event", "modified_at", "before"
    )


def compare_trees(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the files 'created', 'changed' or 'deleted' between two snapshots with a `digest` per path."""
    joined_df = old_df.selectExpr("file_path", "digest AS before").join(
        new_df, "file_path", "full"
    )
    return joined_df.where("before IS DISTINCT FROM digest").selectExpr(
        "file_path", f"{_CHANGE_TYPE_SQL} AS event"
    )
