"""Jobs that inventory a file store and track its changes.

If `folder` is set, a job reads the files under `data_dir` instead of the `stored_files` table.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backhaul.functions import paths
from backhaul.functions.text import ascii_lower, to_base64
from backhaul.functions.times import moment
from backhaul.operators import file_trees
from backhaul.operators.joins import skew_safe_join
from backhaul.plans import job
from backhaul.scratch import checkpoint, resolve_output_folder
from backhaul.session import get_shuffle_partitions
from backhaul.sources.files import read_file_content, list_folder, read_files
from backhaul.sources.outputs import is_published, publish, read_published
from backhaul.sources.tables import read_table, stream_table
from backhaul.streaming.corrections import update_file_events
from backhaul.streaming.runner import MAX_FILES, run_foreach_batch
from backhaul.streaming.tables import Journal, KeyedTable, key_bucket


@job
def file_inventory(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    folder: bool = False,
) -> DataFrame:
    """Build an inventory of a file tree, similar to a disk usage report.

    Returns one row per existing file and per ancestor directory, with the count, total size and latest modification
    time of the files at or below that path.
    """
    writes = file_trees.with_normalized_paths(read_files(spark, data_dir, folder))
    files = file_trees.get_current_files(writes, "size_bytes", "modified_at")
    return publish(
        file_trees.build_inventory(files),
        f"{resolve_output_folder(spark, out_dir)}/inventory",
    )


@job
def dedupe_paths(spark: SparkSession, data_dir: str, *, base: str = "/") -> DataFrame:
    """Deduplicate file writes by normalized path.

    Returns one row per normalized path: its latest write, whether that was a delete, the number of writes and path
    variants, and its extension. Relative paths are resolved against the `base` directory.
    """
    return file_trees.summarize_paths(read_table(spark, data_dir, "stored_files"), base)


@job
def watch_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    max_files: int = MAX_FILES,
) -> DataFrame:
    """Convert the stream of file writes into a log of file change events.

    Each write is classified as 'created', 'changed', 'deleted', or 'touched' if the content is unchanged. Deleting a
    nonexistent file emits no event.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    journal = Journal(spark, f"{out_dir}/writes", "file_id", key_bucket("file_path"))
    states = KeyedTable(
        spark, f"{out_dir}/states", ["file_path"], found_by=["file_path"]
    )
    events = KeyedTable(spark, f"{out_dir}/events", ["file_id"], found_by=["file_id"])
    writes = file_trees.with_digests(
        stream_table(spark, data_dir, "stored_files", max_files)
    )
    run_foreach_batch(
        writes,
        out_dir,
        lambda df, batch: update_file_events(df, batch, journal, states, events),
    )
    return events.read().drop("before")


def _snapshot_folder(
    spark: SparkSession, root: str, previous: DataFrame | None
) -> DataFrame:
    """List a folder's files with digests, reusing those in `previous` when size and modification time are unchanged."""
    join_keys = ["file_path", "size_bytes", "modified_at"]
    files = list_folder(spark, root)
    snapshot = (
        files.withColumn("digest", F.lit(None))
        if previous is None
        else checkpoint(files.join(previous, join_keys, "left"))
    )
    files_to_hash = snapshot.where("digest IS NULL").repartition(
        get_shuffle_partitions(spark), "file_path"
    )
    digest = F.unhex(F.sha2(read_file_content(spark, root, F.col("file_path")), 256))
    return files_to_hash.withColumn("digest", digest).unionByName(
        snapshot.where("digest IS NOT NULL")
    )


@job
def file_tree_diff(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    since: datetime = datetime(2022, 1, 16),
    folder: bool = False,
) -> DataFrame:
    """List the files created, changed or deleted since the previous run. The first run uses `since` as its baseline.

    A file stream only detects new files, so use this job to monitor a folder for modifications and deletions.
    After the first run, only files whose size or modification time has changed are read.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    snapshot_path = f"{out_dir}/tree"
    is_before_cutoff = F.col("modified_at") < moment(since)
    previous = (
        read_published(spark, snapshot_path)
        if is_published(spark, snapshot_path)
        else None
    )
    if folder:
        current = checkpoint(_snapshot_folder(spark, data_dir, previous))
        baseline = current.where(is_before_cutoff)
    else:
        writes = file_trees.with_digests(read_files(spark, data_dir))
        current = checkpoint(file_trees.get_current_files(writes, "digest"))
        baseline = file_trees.get_current_files(
            writes.where(is_before_cutoff), "digest"
        )
    # Publish the changes before updating the snapshot, so a failure between the two writes loses no changes.
    changes = publish(
        file_trees.compare_trees(baseline if previous is None else previous, current),
        f"{out_dir}/changes",
    )
    publish(current, snapshot_path)
    return changes


@job
def file_checksums(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    folder: bool = False,
) -> DataFrame:
    """Compute checksums for every file version, to verify copies and find duplicates.

    Writes MD5, SHA-1, SHA-256 and CRC-32, plus the number of versions with identical content. Content is read once
    and never shuffled; duplicates are identified by SHA-256.
    """
    files = read_files(spark, data_dir, folder).where("size_bytes IS NOT NULL")
    checksums = checkpoint(
        files.selectExpr(
            "file_id",
            "md5(content) AS md5_hex",
            "sha1(content) AS sha1_hex",
            "sha2(content, 256) AS sha256_hex",
            "crc32(content) AS crc32_value",
        )
    )
    with_counts = skew_safe_join(
        checksums,
        checksums.groupBy("sha256_hex").agg(F.count("*").alias("copies")),
        "sha256_hex",
    )
    return publish(
        with_counts.select(*checksums.columns, "copies"),
        f"{resolve_output_folder(spark, out_dir)}/checksums",
    )


@job
def ingest_blobs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    folder: bool = False,
) -> DataFrame:
    """Ingest files into an object table with their binary content and metadata.

    Returns one row per file version, with a MIME type inferred from the file extension. Images are also returned as
    embeddable data URIs.
    """
    name = paths.file_name(F.col("file_path"))
    mime_type = paths.media_type(
        ascii_lower(name), paths.MEDIA_TYPES, "application/octet-stream"
    )
    objects = (
        read_files(spark, data_dir, folder)
        .where("size_bytes IS NOT NULL")
        .select(
            "file_id",
            name.alias("file_name"),
            mime_type.alias("mime_type"),
            "size_bytes",
            "file_path",
            "content",
        )
    )
    data_uri = F.concat(
        F.lit("data:"), "mime_type", F.lit(";base64,"), to_base64(F.col("content"))
    )
    published = publish(objects, f"{resolve_output_folder(spark, out_dir)}/objects")
    is_image = F.col("mime_type").startswith("image/")
    return published.withColumn("data_uri", F.when(is_image, data_uri)).drop(
        "file_path", "content"
    )
