"""Route messages to queues by their exchange's bindings.

Direct bindings are matched with an equi-join on exchange and routing key. Other binding types are collected into one
array per exchange, which is filtered within each message row. The bindings table is small, so Spark broadcasts it and
routing does not shuffle the messages.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backhaul.functions.patterns import topic_regex, normalize_topic_key
from backhaul.functions.reuse import with_computed

EXCHANGE_TYPES = ("direct", "fanout", "topic", "headers")

# The default exchange delivers each message to the single queue named by its routing key.
DEFAULT_EXCHANGE = ""

# Checking for a pattern's literal words is far cheaper than compiling the regex, and rules out most keys.
_MATCHING_QUEUES_SQL = """
    filter(rules, rule -> CASE rule.exchange_type
        WHEN 'fanout' THEN true
        WHEN 'topic' THEN forall(rule.plain_words, word -> contains(subject, word))
            AND regexp_like(subject, rule.topic_regex)
        WHEN 'headers' THEN forall(coalesce(rule.headers, array()), bound ->
            exists(headers, sent -> sent.name = bound.name AND sent.value = bound.value))
    END).queue_name
"""


def _with_queues(
    messages: DataFrame, bindings: DataFrame, exchange_types: Sequence[str]
) -> DataFrame:
    """Add each message's distinct destination `queues`. The array size is bounded by the number of bindings."""
    if unknown_types := set(exchange_types) - set(EXCHANGE_TYPES):
        raise ValueError(f"Unknown exchange types: {sorted(unknown_types)}")
    df, queue_arrays = messages, []
    if "direct" in exchange_types:
        direct = bindings.where("exchange_type = 'direct'").withColumnRenamed(
            "binding_key", "routing_key"
        )
        by_key = direct.groupBy("exchange_name", "routing_key").agg(
            F.collect_set("queue_name").alias("by_key")
        )
        df = df.join(by_key, ["exchange_name", "routing_key"], "left")
        queue_arrays.append(F.col("by_key"))
    if other_types := set(exchange_types) - {"direct"}:
        literals = F.expr(
            r"array_except(split(binding_key, '\\.'), array('*', '#')) AS plain_words"
        )
        pattern = topic_regex(F.col("binding_key")).alias("topic_regex")
        rules = F.collect_list(
            F.struct("exchange_type", "queue_name", "headers", literals, pattern)
        ).alias("rules")
        by_exchange = (
            bindings.where(F.col("exchange_type").isin(other_types))
            .groupBy("exchange_name")
            .agg(rules)
        )
        df = df.join(by_exchange, "exchange_name", "left")
        df = df.withColumn("subject", normalize_topic_key(F.col("routing_key")))
        queue_arrays.append(F.expr(_MATCHING_QUEUES_SQL))
    queues = F.array_distinct(
        F.flatten(F.array_compact(F.array(*queue_arrays).cast("array<array<string>>")))
    )
    return with_computed(df, "queues", F.sort_array(queues)).select(
        *messages.columns, "queues"
    )


def route(
    messages: DataFrame,
    bindings: DataFrame,
    exchange_types: Sequence[str] = EXCHANGE_TYPES,
) -> DataFrame:
    """Return the messages routable through bindings of the given types, each with its distinct `queues`."""
    return _with_queues(messages, bindings, exchange_types).where("size(queues) > 0")


def build_delivery_report(messages: DataFrame, bindings: DataFrame) -> DataFrame:
    """Count messages, deliveries and unroutable messages per exchange and day. A duplicate `seq` counts once."""
    routing_columns = ["exchange_name", "routing_key", "headers"]
    message_counts = (
        messages.select("seq", F.col("ts").cast("date").alias("day"), *routing_columns)
        .distinct()
        .groupBy("day", *routing_columns)
        .agg(F.count("*").alias("sent"))
    )
    queue_count = F.when(F.col("exchange_name") == DEFAULT_EXCHANGE, 1).otherwise(
        F.size("queues")
    )
    return (
        _with_queues(message_counts, bindings, EXCHANGE_TYPES)
        .groupBy("exchange_name", "day")
        .agg(
            F.sum("sent").alias("messages"),
            F.sum(F.col("sent") * queue_count).alias("deliveries"),
            F.sum(F.when(queue_count == 0, F.col("sent")).otherwise(0)).alias(
                "unroutable"
            ),
        )
    )
