"""Read plain text files of any size in parallel, with line numbers and byte offsets.

Spark's text source also splits files, but it exposes neither value and strips the byte order mark. This module splits
files into byte ranges and assigns each line to the range containing its first byte. The first pass counts lines per
range. The second pass numbers lines from the running totals of those counts, which avoids shuffling the lines.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from backhaul.functions.pieces import BATCH_ROWS, flat_map
from backhaul.operators import ordered
from backhaul.scratch import materialize
from backhaul.session import get_shuffle_partitions
from backhaul.sources import folders
from backhaul.sources.files import Folder, list_folder

RANGE_BYTES = 16 * 2**20

_READ_AHEAD_BYTES = 2**16
_RANGE_SCHEMA = "file_id long, file_path string, size_bytes long, start long, stop long"
_LINE_COLUMN_TYPES = {
    "file_id": "long",
    "file_path": "string",
    "line_no": "long",
    "byte_offset": "long",
    "content": "binary",
}


def _read_preceding_bytes(file: pa.NativeFile, start: int, stop: int) -> bytes:
    """Read the range shifted back one byte, so each LF marks a line start. An LF is prepended at offset 0."""
    return (
        file.read_at(stop - start, start - 1)
        if start
        else b"\n" + file.read_at(stop - 1, 0)
    )


def _read_rest_of_line(file: pa.NativeFile, offset: int, size: int) -> Iterator[bytes]:
    while block := file.read_at(min(_READ_AHEAD_BYTES, size - offset), offset):
        text, line_feed, _ = block.partition(b"\n")
        yield text + line_feed
        offset = size if line_feed else offset + len(block)


def _count_lines(location: str, ranges: pa.RecordBatch) -> Iterator[tuple]:
    folder = Folder(location)
    for file_id, path, size, start, stop in zip(*ranges.to_pydict().values()):
        with folder.open(path) as file:
            yield file_id, path, size, start, stop, _read_preceding_bytes(
                file, start, stop
            ).count(b"\n")


def _read_lines(
    location: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    folder = Folder(location)
    ranges = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    for file_id, path, size, start, stop, first_line in ranges:
        with folder.open(path) as file:
            preceding_bytes = _read_preceding_bytes(file, start, stop)
            data = b"".join(
                [preceding_bytes, *_read_rest_of_line(file, stop - 1, size)]
            )
        offsets = np.append(
            np.flatnonzero(np.frombuffer(preceding_bytes, np.uint8) == ord("\n")) + 1,
            len(data),
        )
        lines = pa.Array.from_buffers(
            pa.large_binary(),
            len(offsets) - 1,
            [None, *map(pa.py_buffer, (offsets, data))],
        )
        for batch_start in range(0, len(lines), BATCH_ROWS):
            indices = np.arange(batch_start, min(batch_start + BATCH_ROWS, len(lines)))
            content = lines.slice(batch_start, BATCH_ROWS).cast(pa.binary())
            file_columns = (pa.repeat(value, len(indices)) for value in (file_id, path))
            yield pa.record_batch(
                [
                    *file_columns,
                    first_line + indices,
                    start - 1 + offsets[indices],
                    content,
                ],
                list(_LINE_COLUMN_TYPES),
            )


def split_into_line_ranges(
    files_df: DataFrame,
    location: str,
    range_bytes: int = RANGE_BYTES,
    start: Column | int = 0,
) -> DataFrame:
    """Split the listed files under `location` into byte ranges, each with a `lines` count and `first_line` number.

    Ranges and line numbering begin at byte offset `start`.
    """
    if range_bytes < 1:
        raise ValueError("range_bytes must be at least 1")
    start_offsets = F.explode(
        F.sequence(F.lit(start), F.col("size_bytes") - 1, F.lit(range_bytes))
    ).alias("start")
    ranges_df = (
        files_df.where(F.col("size_bytes") > start)
        .select("file_id", "file_path", "size_bytes", start_offsets)
        .withColumn("stop", F.least(F.col("start") + range_bytes, "size_bytes"))
        .repartition(get_shuffle_partitions(files_df.sparkSession))
    )
    counts_df = materialize(
        flat_map(
            ranges_df, partial(_count_lines, location), f"{_RANGE_SCHEMA}, lines long"
        )
    )
    totals_df = ordered.with_running_values(
        counts_df, ["file_path"], ["start"], {"through": ordered.total(F.col("lines"))}
    )
    return totals_df.where("lines > 0").selectExpr(
        *ranges_df.columns, "lines", "through - lines + 1 AS first_line"
    )


def read_ranges(ranges: DataFrame, location: str) -> DataFrame:
    """Read lines starting in `ranges` (from `split_into_line_ranges`) as `read_numbered_lines` rows plus `file_id`."""
    ranges = ranges.select(
        "file_id", "file_path", "size_bytes", "start", "stop", "first_line"
    )
    repartitioned_df = ranges.repartition(get_shuffle_partitions(ranges.sparkSession))
    lines_df = repartitioned_df.mapInArrow(
        partial(_read_lines, location),
        ", ".join(map(" ".join, _LINE_COLUMN_TYPES.items())),
    )
    eol_length_sql = "CASE WHEN endswith(content, X'0D0A') THEN 2 WHEN endswith(content, X'0A') THEN 1 ELSE 0 END"
    return lines_df.withColumn(
        "content", F.expr(f"substring(content, 1, length(content) - {eol_length_sql})")
    )


def read_numbered_lines(
    spark: SparkSession, path: str, suffix: str = "", range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Read all lines of a file, or of the files under a directory whose names end with `suffix`.

    Each row has the directory-relative `file_path`, a 1-based `line_no`, a 0-based `byte_offset` and the line's bytes
    as `content`. Only the LF or CRLF terminator is stripped. Empty lines are numbered and returned. Bytes appended
    to a file after it was listed are not read.
    """
    location = folders.resolve_uri(spark, path)
    if folders.is_file(spark, path):
        location, _, name = location.rpartition("/")
        size = F.lit(folders.size_in_bytes(spark, path)).cast("long")
        file_columns = {"file_path": F.lit(f"/{name}"), "size_bytes": size}
        files_df = spark.range(1).withColumns(file_columns)
    else:
        files_df = list_folder(spark, path).where(F.col("file_path").endswith(suffix))
    ranges_df = split_into_line_ranges(
        files_df.withColumn("file_id", F.xxhash64("file_path")), location, range_bytes
    )
    return read_ranges(ranges_df, location).drop("file_id")
