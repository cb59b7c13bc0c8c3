"""Read files into DataFrames and write rows as files. Listing, reading and writing all run on the executors.

Spark's `binaryFile` source skips empty files and names starting with '.' or '_', and Spark's writers cannot
set output file names. Tasks therefore use Arrow file systems (local or mounted, HDFS, S3, GCS) directly.
"""

import io
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from typing import BinaryIO
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from backhaul.functions import paths
from backhaul.functions.pieces import flat_map, iter_bounded_batches
from backhaul.operators.joins import union_all
from backhaul.operators.ordered import number_rows
from backhaul.scratch import checkpoint
from backhaul.session import get_shuffle_partitions
from backhaul.sources.folders import resolve_uri
from backhaul.sources.tables import read_table, repartition_if_small

_ENTRY_SCHEMA = (
    "file_path string, is_directory boolean, size_bytes long, modified_at timestamp_ntz"
)
_ENTRY_ARROW_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "is_directory": pa.bool_(),
        "size_bytes": pa.int64(),
        "modified_at": pa.timestamp("us"),
    }
)


class Folder:
    """Executor-side access to a directory URI from `resolve_uri`. Paths are relative to it and start with '/'."""

    def __init__(self, location: str):
        if location.startswith("file:"):
            self.system = fs.LocalFileSystem()
            self.root = location.removeprefix("file:").rstrip("/")
        else:
            scheme, authority = urlsplit(location)[:2]
            path = quote(location.removeprefix(f"{scheme}://{authority}").rstrip("/"))
            self.system, self.root = fs.FileSystem.from_uri(
                f"{scheme.replace('s3a', 's3')}://{authority}{path}"
            )

    def entries(self, directory: str) -> list[dict]:
        return [
            {
                "file_path": f"{directory}/{entry.base_name}",
                "is_directory": not entry.is_file,
                "size_bytes": entry.size,
                "modified_at": entry.mtime,
            }
            for entry in self.system.get_file_info(
                fs.FileSelector(self.root + directory)
            )
            if entry.type in (fs.FileType.File, fs.FileType.Directory)
        ]

    def open(self, path: str) -> pa.NativeFile:
        return self.system.open_input_file(self.root + path)

    def read(self, path: str) -> bytes:
        with self.open(path) as file:
            return file.read()

    @contextmanager
    def create(self, path: str) -> Iterator[pa.NativeFile]:
        """Write to a temporary file and rename it on success, so task failures and retries are safe."""
        directory, _, name = (self.root + path).rpartition("/")
        temp_path = f"{directory}/.{uuid.uuid4().hex}.draft"
        self.system.create_dir(directory)
        try:
            with self.system.open_output_stream(temp_path, compression=None) as file:
                yield file
        except BaseException:
            self.system.delete_file(temp_path)
            raise
        self.system.move(temp_path, f"{directory}/{name}")


def list_folder(spark: SparkSession, root: str) -> DataFrame:
    """Recursively list files under `root` with their size and modification time. Each level is listed in parallel."""
    location = resolve_uri(spark, root)

    def list_directories(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        folder = Folder(location)
        for batch in batches:
            for directory in batch["file_path"].to_pylist():
                yield pa.RecordBatch.from_pylist(
                    folder.entries(directory), _ENTRY_ARROW_SCHEMA
                )

    directories_df = spark.range(1).selectExpr("'' AS file_path")
    files_by_level = []
    while not directories_df.isEmpty():
        repartitioned_df = directories_df.repartition(
            get_shuffle_partitions(spark), "file_path"
        )
        entries_df = checkpoint(
            repartitioned_df.mapInArrow(list_directories, _ENTRY_SCHEMA)
        )
        files_by_level.append(entries_df.where("NOT is_directory").drop("is_directory"))
        directories_df = entries_df.where("is_directory").select("file_path")
    return union_all(files_by_level)


def read_file_content(spark: SparkSession, root: str, path: Column) -> Column:
    """Return a binary column with the content of the file at `path` under `root`."""
    location = resolve_uri(spark, root)

    @F.arrow_udf("binary")
    def read(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        folder = Folder(location)
        for batch in batches:
            for contents in iter_bounded_batches(
                (folder.read(path),) for path in batch.to_pylist()
            ):
                yield pa.array([content for (content,) in contents], pa.binary())

    return read(paths.normalize(path))


def read_files(
    spark: SparkSession,
    data_dir: str,
    from_folder: bool = False,
    endings: Sequence[str] = (),
) -> DataFrame:
    """Read the `stored_files` table or, if `from_folder` is set, the files under `data_dir` with the same columns.

    Adds `size_bytes`, which in folder mode is available without reading file content. If `endings` is given, only
    files with one of those suffixes (case-insensitive) are returned, and deleted files are excluded.
    """
    predicate = F.lit(True)
    if endings:
        predicate = F.col("size_bytes").isNotNull() & paths.has_suffix(
            F.col("file_path"), *endings
        )
    if from_folder:
        files_df = number_rows(
            list_folder(spark, data_dir), ["file_path"], "file_id"
        ).where(predicate)
        repartitioned_df = files_df.repartition(
            get_shuffle_partitions(spark), "file_id"
        )
        content = read_file_content(spark, data_dir, F.col("file_path"))
        return repartitioned_df.withColumns(
            {"charset": F.lit(None).cast("string"), "content": content}
        )
    stored_df = read_table(spark, data_dir, "stored_files").withColumn(
        "size_bytes", F.length("content").cast("long")
    )
    return repartition_if_small(stored_df.where(predicate)) if endings else stored_df


def scan_files(
    spark: SparkSession,
    data_dir: str,
    from_folder: bool,
    endings: Sequence[str],
    scan_fn: Callable[[int, str, BinaryIO], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Apply `scan_fn(file_id, file_path, file)` to each file from `read_files`, prepending `file_id` to output rows.

    In folder mode, files are streamed from storage, so they can be of any size.
    """
    location = resolve_uri(spark, data_dir) if from_folder else None
    return scan_listed_files(
        read_files(spark, data_dir, from_folder, endings), location, scan_fn, schema
    )


def scan_listed_files(
    files_df: DataFrame,
    location: str | None,
    scan_fn: Callable[[int, str, BinaryIO], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Like `scan_files`, for a subset of `read_files` rows. Reads from `location` if given, else from `content`."""

    def scan_batch(batch: pa.RecordBatch) -> Iterator[tuple]:
        folder = location and Folder(location)
        for index, (file_id, path) in enumerate(
            zip(batch["file_id"].to_pylist(), batch["file_path"].to_pylist())
        ):
            with (
                folder.open(path)
                if folder
                else io.BytesIO(batch["content"][index].as_py())
            ) as file:
                yield from ((file_id, *row) for row in scan_fn(file_id, path, file))

    files_df = files_df.select(
        "file_id", "file_path", *([] if location else ["content"])
    )
    return flat_map(files_df, scan_batch, f"file_id long, {schema}")


def save_files(df: DataFrame, root: str, path_column: str) -> DataFrame:
    """Write each row's `content` to its path under `root`, normalizing paths to prevent directory traversal.

    Returns `df` without `content`. Files are written lazily, when the result is evaluated. Paths must be unique.
    """
    location = resolve_uri(df.sparkSession, root, create=True)
    output_schema = df.drop("content").schema

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        folder = Folder(location)
        for batch in batches:
            for path, content in zip(batch["_path"].to_pylist(), batch["content"]):
                with folder.create(path) as file:
                    file.write(content.as_buffer())
            yield batch.select(output_schema.names)

    return df.withColumn("_path", paths.normalize(F.col(path_column))).mapInArrow(
        write_batches, output_schema
    )
