"""Rate-limit a stream by spooling it through a directory of Parquet segments."""

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from backhaul.sources import folders
from backhaul.streaming.runner import running_query, get_trigger_interval

BATCH_LIMIT = 1_000_000
SEGMENT_MESSAGES = 1_000_000
MIN_SEGMENT_MESSAGES = 5_000


@contextmanager
def limited(
    messages: DataFrame, out_dir: str, batch_limit: int, min_batches: int = 1
) -> Iterator[tuple[DataFrame, StreamingQuery]]:
    """Yield the stream limited to `batch_limit` rows per micro-batch, along with its producer query.

    A file source always reads whole files, however large, so messages are first appended exactly once to
    `<out_dir>/spool` in segments of bounded size. With the `availableNow` trigger, each batch is also capped at
    1/`min_batches` of the spooled segments, so an interruption does not lose all progress on a small backlog.
    """
    if min(batch_limit, min_batches) < 1:
        raise ValueError("batch_limit and min_batches must be at least 1")
    spark = messages.sparkSession
    spool_dir = f"{out_dir}/spool/segments"
    # Use one segment per core in each batch, unless that would make the segments too small or too large.
    parallelism = min(
        spark.sparkContext.defaultParallelism, batch_limit // MIN_SEGMENT_MESSAGES
    )
    segments_per_batch = max(parallelism, math.ceil(batch_limit / SEGMENT_MESSAGES))

    folders.make_folder(spark, spool_dir)
    writer = messages.writeStream.format("parquet").options(
        path=spool_dir, maxRecordsPerFile=batch_limit // segments_per_batch
    )
    with running_query(spark, writer, f"{out_dir}/spool/checkpoint") as producer:
        producer.processAllAvailable()
        if min_batches > 1 and not get_trigger_interval(spark):
            segment_count = sum(
                name.endswith(".parquet")
                for name in folders.list_names(spark, spool_dir)
            )
            segments_per_batch = max(
                1, min(segments_per_batch, segment_count // min_batches)
            )
        yield spark.readStream.schema(messages.schema).option(
            "maxFilesPerTrigger", segments_per_batch
        ).parquet(spool_dir), producer
