"""An append-only Parquet table with one subdirectory per append.

Each append is staged in a hidden directory and committed by an atomic rename; existing files are never modified.
Processed requests and the next ID are derived from the rows, with no separate state, so an interrupted run can be
safely retried in any session.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from backhaul.operators.changes import generate_ids
from backhaul.sources import folders

_PARTITION_COLUMN = "append_no"


class AppendLog:
    """A snapshot of the appends under `path` at construction time, plus any made through this instance."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self._names = [
            name
            for name in folders.list_names(spark, path)
            if name.startswith(f"{_PARTITION_COLUMN}=")
        ]

    def __len__(self) -> int:
        return len(self._names)

    @contextmanager
    def new(self) -> Iterator[str]:
        """Yield a staging directory and commit it as the next append on success. Fails on a write conflict."""
        staging_dir = f"{self.path}/_staged-{uuid.uuid4().hex}"
        partition = f"{_PARTITION_COLUMN}={len(self):010d}"
        yield staging_dir
        folders.move(self.spark, staging_dir, f"{self.path}/{partition}")
        self._names.append(partition)

    def read(
        self, schema: StructType | str, subfolder: str = "", only_last: bool = False
    ) -> DataFrame:
        """Read all appends or only the latest, optionally from a subdirectory of each."""
        partitions = self._names[-1:] if only_last else self._names
        if not partitions:
            return self.spark.createDataFrame([], schema).limit(0)
        return self.spark.read.schema(schema).parquet(
            *(f"{self.path}/{name}/{subfolder}" for name in partitions)
        )


class AppendOnlyTable:
    """A snapshot of the table at `path` at construction time, plus any appends made through this instance.

    `request_column` holds an integer ID. An append fails if another writer has appended since, preventing duplicate IDs.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, request_column: str
    ):
        self.schema = schema.toNullable()
        self.request_column = request_column
        self._appends = AppendLog(spark, path)

    def exists(self) -> bool:
        return bool(self._appends)

    def read(self) -> DataFrame:
        return self._appends.read(self.schema)

    def unseen(self, requests_df: DataFrame) -> DataFrame:
        """Return distinct requests not yet in the table. Parquet statistics prune data outside their ID range."""
        request_id = F.col(self.request_column)
        min_id, max_id = requests_df.agg(F.min(request_id), F.max(request_id)).first()
        existing_df = (
            self.read().where(request_id.between(min_id, max_id)).select(request_id)
        )
        return requests_df.distinct().join(
            existing_df, self.request_column, "left_anti"
        )

    def append(self, df: DataFrame) -> None:
        """Append rows as is, filling missing columns with nulls."""
        with self._appends.new() as staging_dir:
            df.to(self.schema).write.parquet(staging_dir)

    def insert(self, requests_df: DataFrame, id_column: str) -> None:
        """Append `unseen` requests in order, assigning consecutive `id_column` values after the current maximum."""
        if not requests_df.isEmpty():
            # IDs increase monotonically, so the latest append contains the maximum.
            latest_df = self._appends.read(self.schema, only_last=True)
            self.append(
                generate_ids(requests_df, id_column, self.request_column, latest_df)
            )
