"""Incrementally read lines appended to plain text files.

Spark's streaming file source processes each file once and misses later appends. This module tracks, per file, the end
offset of the last complete line and a fingerprint of the file's first bytes and those just before that offset. A
mismatch means the file was truncated or replaced (e.g. by log rotation), so it is reread in full as a new generation.
"""

import hashlib
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backhaul.functions.pieces import flat_map
from backhaul.scratch import materialize
from backhaul.session import get_shuffle_partitions
from backhaul.sources.files import Folder, list_folder
from backhaul.sources.folders import resolve_uri
from backhaul.sources.lines import RANGE_BYTES, split_into_line_ranges, read_ranges

FILE_OFFSET_SCHEMA = "file_path string, stamp string, generation long, read_bytes long, read_lines long, seal string"

_FINGERPRINT_BYTES = 2**12
_SEARCH_BYTES = 2**16


def _compute_fingerprint(file: pa.NativeFile, offset: int) -> str:
    size = min(offset, _FINGERPRINT_BYTES)
    return hashlib.sha256(
        file.read_at(size, 0) + file.read_at(size, offset - size)
    ).hexdigest()


def _find_last_line_end(file: pa.NativeFile, start: int, stop: int) -> int:
    """Return the offset just past the last line feed in [start, stop), or `start` if there is none."""
    while stop > start:
        block_start = max(start, stop - _SEARCH_BYTES)
        if (
            newline_index := file.read_at(stop - block_start, block_start).rfind(b"\n")
        ) >= 0:
            return block_start + newline_index + 1
        stop = block_start
    return start


def _advance(location: str, files: pa.RecordBatch) -> Iterator[tuple]:
    """Yield each file's next offset record and the `start` offset of its new lines, which are not yet counted."""
    folder = Folder(location)
    for path, stamp, generation, start, line_count, fingerprint, size in zip(
        *files.to_pydict().values()
    ):
        with folder.open(path) as file:
            if (
                fingerprint is None
                or size < start
                or _compute_fingerprint(file, start) != fingerprint
            ):
                generation, start, line_count = (generation or 0) + 1, 0, 0
            stop = _find_last_line_end(file, start, size)
            yield path, stamp, generation, stop, line_count, _compute_fingerprint(
                file, stop
            ), start


def read_new_lines(
    root: str, offsets_df: DataFrame, suffix: str = "", range_bytes: int = RANGE_BYTES
) -> tuple[DataFrame, DataFrame]:
    """Return the complete lines past `offsets_df` in files under `root` ending in `suffix`, and the updated offsets.

    Lines follow `read_numbered_lines`, plus the file's 1-based `generation`. An unterminated last line may still be
    in progress and is deferred to a later read. Files are identified by path and are not opened if their size and
    modification time are unchanged. Offsets of missing files are retained in case they reappear.
    """
    spark = offsets_df.sparkSession
    location = resolve_uri(spark, root)
    files_df = list_folder(spark, root).where(F.col("file_path").endswith(suffix))
    current_df = files_df.withColumn(
        "stamp", F.concat_ws(" ", "size_bytes", F.col("modified_at").cast("string"))
    )
    joined_df = current_df.join(
        offsets_df.withColumnRenamed("stamp", "known_stamp"), "file_path", "left"
    )
    changed_df = joined_df.where("stamp IS DISTINCT FROM known_stamp").select(
        *offsets_df.columns, "size_bytes"
    )
    repartitioned_df = changed_df.repartition(get_shuffle_partitions(spark))
    new_offsets_df = materialize(
        flat_map(
            repartitioned_df,
            partial(_advance, location),
            f"{FILE_OFFSET_SCHEMA}, start long",
        )
    )

    unread_df = new_offsets_df.selectExpr(
        "generation AS file_id", "file_path", "read_bytes AS size_bytes", "start"
    )
    ranges_df = split_into_line_ranges(unread_df, location, range_bytes, F.col("start"))
    numbered_df = ranges_df.join(
        new_offsets_df.select("file_path", "read_lines"), "file_path"
    )
    lines_df = read_ranges(
        numbered_df.withColumn("first_line", F.expr("read_lines + first_line")),
        location,
    )

    counts_df = new_offsets_df.join(
        ranges_df.groupBy("file_path").agg(F.sum("lines").alias("lines")),
        "file_path",
        "left",
    )
    updated_df = counts_df.withColumn(
        "read_lines", F.expr("read_lines + coalesce(lines, 0)")
    ).select(*offsets_df.columns)
    unchanged_df = offsets_df.join(new_offsets_df, "file_path", "left_anti")
    return lines_df.withColumnRenamed("file_id", "generation"), updated_df.unionByName(
        unchanged_df
    )
