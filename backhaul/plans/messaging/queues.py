"""Store and route published messages. Duplicate messages in the log are processed only once."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backhaul.functions.paths import to_safe_filename
from backhaul.operators import routing
from backhaul.plans import job
from backhaul.scratch import resolve_output_folder
from backhaul.sources.tables import read_table, stream_table
from backhaul.streaming.queues import BATCH_LIMIT, limited
from backhaul.streaming.runner import MAX_FILES, append_to_table


@job
def drain_queue(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    batch_limit: int = BATCH_LIMIT,
    min_batches: int = 4,
) -> DataFrame:
    """Consume the messages sent to a queue through the default exchange, in bounded batches.

    Each message is stored once with its body unchanged; returns the body sizes and digests. A batch holds at most
    `batch_limit` messages, regardless of the backlog. An initial backlog below that limit is still split into at least
    `min_batches` batches, as far as its segments allow, and each batch is committed separately.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    is_default_exchange = F.col("exchange_name") == routing.DEFAULT_EXCHANGE
    messages = stream_table(spark, data_dir, "mq_messages", MAX_FILES).where(
        is_default_exchange
    )
    deduplicated = messages.selectExpr(
        "seq", "routing_key AS queue_name", "ts", "body"
    ).dropDuplicates(["seq"])
    with limited(deduplicated, out_dir, batch_limit, min_batches) as (
        batches,
        producer,
    ):
        stored = append_to_table(batches, out_dir, "messages", fed_by=producer)
    return stored.selectExpr(
        "seq",
        "queue_name",
        "ts",
        "bigint(length(body)) AS body_bytes",
        "md5(body) AS body_md5",
    )


def _deliver_messages(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    max_files: int,
    exchange_types: Sequence[str],
) -> DataFrame:
    """Route the message stream and store each delivery with its body, partitioned by queue."""
    messages = stream_table(spark, data_dir, "mq_messages", max_files)
    routed = routing.route(
        messages, read_table(spark, data_dir, "mq_bindings"), exchange_types
    ).dropDuplicates(["seq"])
    exploded = routed.select(*messages.columns, F.explode("queues").alias("queue_name"))
    with_partition_key = exploded.withColumn(
        "queue", to_safe_filename(F.col("queue_name"))
    )
    deliveries = append_to_table(
        with_partition_key,
        resolve_output_folder(spark, out_dir),
        "deliveries",
        ["queue"],
    )
    return deliveries.select("seq", "queue_name", "exchange_name", "routing_key")


@job
def route_direct(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    max_files: int = MAX_FILES,
) -> DataFrame:
    """Route the message stream through the direct exchanges.

    A queue receives a message if its binding key equals the routing key. Returns one row per message and queue, even
    if multiple bindings match.
    """
    return _deliver_messages(spark, data_dir, out_dir, max_files, ["direct"])


@job
def route_fanout(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    max_files: int = MAX_FILES,
) -> DataFrame:
    """Route the message stream through the fanout exchanges.

    Every queue bound to the exchange receives the message, regardless of routing key. Returns one row per message
    and queue.
    """
    return _deliver_messages(spark, data_dir, out_dir, max_files, ["fanout"])


@job
def route_topic(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    max_files: int = MAX_FILES,
) -> DataFrame:
    """Route the message stream through the topic exchanges.

    Keys are dot-separated words; in a binding, `*` matches one word and `#` matches zero or more. Returns one row per
    message and queue.
    """
    return _deliver_messages(spark, data_dir, out_dir, max_files, ["topic"])


@job
def route_headers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    max_files: int = MAX_FILES,
) -> DataFrame:
    """Route the message stream through the headers exchanges.

    A queue receives a message whose headers include all the name-value pairs of its binding. Returns one row per
    message and queue.
    """
    return _deliver_messages(spark, data_dir, out_dir, max_files, ["headers"])


@job
def route_messages(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    max_files: int = MAX_FILES,
) -> DataFrame:
    """Route the message stream through all four exchange types in a single pass.

    Returns one row per message and bound queue. Messages sent to the default exchange are handled by `drain_queue`.
    """
    return _deliver_messages(
        spark, data_dir, out_dir, max_files, routing.EXCHANGE_TYPES
    )


@job
def exchange_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report message fan-out and the number of unroutable messages per exchange and day.

    `deliveries` sums the number of distinct queues that each message reaches. A message sent to the default exchange
    counts as one delivery.
    """
    return routing.build_delivery_report(
        read_table(spark, data_dir, "mq_messages"),
        read_table(spark, data_dir, "mq_bindings"),
    )
