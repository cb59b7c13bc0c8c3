"""Run streaming queries with a Parquet file sink or a `foreachBatch` function."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from backhaul.sources import folders

MAX_FILES = 1_000
TRIGGER_INTERVAL_KEY = "spark.backhaul.triggerInterval"


def get_trigger_interval(spark: SparkSession) -> str | None:
    """Return the processing-time trigger interval, or None if queries should stop after processing the backlog."""
    return spark.conf.get(TRIGGER_INTERVAL_KEY, None)


@contextmanager
def running_query(
    spark: SparkSession, writer: DataStreamWriter, state: str
) -> Iterator[StreamingQuery]:
    """Start a query that resumes from the checkpoint directory `state`, and stop it when the context exits.

    By default the query terminates once the backlog is processed. If the session sets
    `spark.backhaul.triggerInterval` (such as '1 minute'), it keeps polling at that interval instead.
    """
    interval = get_trigger_interval(spark)
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    query = writer.option("checkpointLocation", state).start()
    try:
        yield query
    finally:
        query.stop()


def append_to_table(
    stream: DataFrame,
    out_dir: str,
    name: str,
    partition_by: Sequence[str] = (),
    fed_by: StreamingQuery | None = None,
) -> DataFrame:
    """Write a stream to `<out_dir>/<name>` through Spark's file sink, exactly once, and return the table."""
    spark = stream.sparkSession
    table_path = f"{out_dir}/{name}"
    _run_query(
        spark,
        stream.writeStream.format("parquet")
        .option("path", table_path)
        .partitionBy(*partition_by),
        out_dir,
        fed_by,
    )
    return spark.read.schema(stream.schema).parquet(table_path)


def run_foreach_batch(
    stream: DataFrame,
    out_dir: str,
    process_batch: Callable[[DataFrame, int], None],
    fed_by: StreamingQuery | None = None,
) -> None:
    """Call `process_batch(batch_df, batch_id)` with each micro-batch's new rows, or an aggregation's updated rows.

    Batch IDs start at 1. A batch is committed only after the function returns; if interrupted, it is replayed with
    the same rows and ID. A stream that has never received data gets an empty batch 0 so that its tables are created.
    """
    spark = stream.sparkSession
    writer = stream.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, index: process_batch(batch_df, index + 1)
    )
    _run_query(spark, writer, out_dir, fed_by)
    if not folders.list_names(spark, f"{out_dir}/checkpoint/commits"):
        process_batch(spark.createDataFrame([], stream.schema).limit(0), 0)


def _run_query(
    spark: SparkSession,
    writer: DataStreamWriter,
    out_dir: str,
    fed_by: StreamingQuery | None,
) -> None:
    """Run a query from `<out_dir>/checkpoint`, propagating any failure of the upstream query `fed_by`."""
    checkpoint_dir = f"{out_dir}/checkpoint"
    _validate_checkpoint(spark, out_dir, checkpoint_dir)
    with running_query(spark, writer, checkpoint_dir) as query:
        while not query.awaitTermination(1):
            if fed_by and (upstream_error := fed_by.exception()):
                raise upstream_error


def _validate_checkpoint(spark: SparkSession, out_dir: str, state: str) -> None:
    """Raise if existing output has lost its checkpoint, since batch IDs would restart and appear already written."""
    marker_path = f"{out_dir}/_stream"
    if not folders.exists(spark, marker_path):
        folders.make_folder(spark, state)
        folders.write_text(
            spark,
            marker_path,
            "The tables here are valid only together with the checkpoint beside them.\n",
        )
    elif not folders.exists(spark, state):
        raise FileNotFoundError(
            f"{state} is missing; restore it or start again in a new output folder"
        )
