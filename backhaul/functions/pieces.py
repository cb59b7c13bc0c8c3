"""Utilities for processing arbitrarily large data in bounded batches within a Spark task."""

from collections import deque
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BLOCK_BYTES = 2**20
BATCH_BYTES = 32 * 2**20
BATCH_ROWS = 10_000


def iter_bounded_batches(
    rows: Iterable[tuple], batch_bytes: int | None = None
) -> Iterator[list[tuple]]:
    """Batch rows for Spark by approximate byte size and row count, even if the output is much larger than the input."""
    batch, size = [], 0
    for row in rows:
        batch.append(row)
        size += sum(len(value) for value in row if isinstance(value, (bytes, str)))
        if size >= (batch_bytes or BATCH_BYTES) or len(batch) == BATCH_ROWS:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[tuple]],
    schema: StructType | str,
) -> DataFrame:
    """Apply `func` to each partition's Arrow batches and return the resulting tuples as a DataFrame with `schema`."""
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for output_rows in iter_bounded_batches(func(batches)):
            yield pa.record_batch(list(zip(*output_rows)), schema=arrow_schema)

    return df.mapInArrow(process_partition, spark_schema)


def flat_map(
    df: DataFrame, func: Callable[[pa.RecordBatch], Iterable[tuple]], schema: str
) -> DataFrame:
    """Like `map_partitions`, but apply `func` to one Arrow batch at a time."""
    return map_partitions(
        df, lambda batches: chain.from_iterable(map(func, batches)), schema
    )


def read_atomically[Piece](
    read: Callable[[], Iterator[Piece]], held: int
) -> Iterable[Piece]:
    """Return the items from `read()` only after a full pass succeeds, so read errors are raised before any output.

    If there are more than `held` items, validate them in a first pass and read them again instead of buffering them.
    """
    items = read()
    buffered = list(islice(items, held + 1))
    if len(buffered) <= held:
        return buffered
    deque(items, maxlen=0)
    return read()
