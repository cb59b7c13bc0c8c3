"""Declared schemas of the input tables, with batch and streaming readers."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from backhaul.operators.migrations import is_widening
from backhaul.sources.jdbc import read_jdbc

_ROW_GROUP_BYTES = 128 * 2**20
_MIN_TASK_BYTES = 2 * 2**20

_HEADERS_TYPE = "array<struct<name:string,value:string>>"

SCHEMAS = {
    "shop_customers": "id bigint, name string",
    "shop_orders": "id bigint, customer_id bigint, order_date date, total_amount decimal(10,2)",
    "shop_order_items": "id bigint, order_id bigint, product_name string, quantity int, price decimal(10,2)",
    "shop_changes": """
        seq bigint, ts timestamp_ntz, op string, customer_id bigint, order_id bigint,
        new_customer_id bigint, name string, order_date date, total_amount decimal(10,2)""",
    "person_docs": "doc_id bigint, doc string",
    "http_requests": """
        request_id bigint, ts timestamp_ntz, client_id string, remote_addr string, remote_user string,
        http_method string, url string, http_version string, status int, bytes_sent bigint, referer string,
        user_agent string, version_tag string, ret_code int, content_type string, content_encoding string,
        body binary""",
    "mq_messages": f"""
        seq bigint, ts timestamp_ntz, exchange_name string, routing_key string, headers {_HEADERS_TYPE},
        body binary""",
    "mq_bindings": f"""
        binding_id bigint, exchange_name string, exchange_type string, queue_name string,
        binding_key string, headers {_HEADERS_TYPE}""",
    "kv_commands": """
        seq bigint, ts timestamp_ntz, db int, command string, key_name string, member_name string,
        text_value string, score double, amount bigint, new_key string""",
    "registry_events": "seq bigint, ts timestamp_ntz, op string, entry_key string, entry_value string",
    "crawled_pages": "fetch_id bigint, fetched_at timestamp_ntz, url string, status int, html string",
    "stored_files": "file_id bigint, modified_at timestamp_ntz, file_path string, charset string, content binary",
    "nation": "n_nationkey int, n_name string",
    "supplier": "s_suppkey bigint, s_name string, s_nationkey int",
    "part": "p_partkey bigint, p_name string",
    "orders": "o_orderkey bigint, o_orderpriority string",
    "lineitem": "l_orderkey bigint, l_partkey bigint",
    "events": "event_id bigint, value double",
    "documents": "doc_id bigint, text string",
    "conversations": "conv_id bigint, text string",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table's Parquet file or directory, `<data_dir>/<name>.parquet`."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_validated_table(
    spark: SparkSession,
    source: str,
    name: str,
    schema: str | None = None,
    connections: int = 10,
    jdbc_properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a table's declared columns, raising ValueError if any is missing or has an incompatible type.

    `source` is a directory of tables or a `jdbc:` URL. JDBC reads are partitioned by the first column. Pass `schema`
    for a table that is not in `SCHEMAS`.
    """
    expected_schema = StructType.fromDDL(schema or SCHEMAS[name])
    if source.startswith("jdbc:"):
        df = read_jdbc(
            spark, source, name, expected_schema.names[0], connections, jdbc_properties
        )
        df = df.toDF(*(column.lower() for column in df.columns))
    else:
        df = spark.read.parquet(table_path(source, name))
    actual_types = {field.name: field.dataType for field in df.schema}
    invalid_fields = [
        field
        for field in expected_schema
        if field.name not in actual_types
        or not is_widening(actual_types[field.name], field.dataType)
    ]
    if invalid_fields:
        raise ValueError(
            f"{name} lacks the declared columns {', '.join(field.simpleString() for field in invalid_fields)}"
        )
    return df.select(
        *(
            df[field.name].cast(field.dataType).alias(field.name)
            for field in expected_schema
        )
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, max_files: int
) -> DataFrame:
    """Read a table's files as they arrive, at most `max_files` per micro-batch."""
    # The file source requires a directory or a glob. The braces make a glob that also matches a single file.
    pattern = f"{data_dir.rstrip('/')}/{{{name}}}.parquet"
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxFilesPerTrigger", max_files)
        .parquet(pattern)
    )


def _is_small(df: DataFrame, bytes_per_core: int) -> bool:
    """Return whether `df` has fewer input files than cores and an estimated size per core below `bytes_per_core`."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    jdf = df._jdf
    if len(jdf.inputFiles()) >= cores:
        return False
    return (
        jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        < cores * bytes_per_core
    )


def repartition_if_small(df: DataFrame, *partition_cols: str) -> DataFrame:
    """Repartition a small DataFrame across all cores, optionally by `partition_cols`, before expensive per-row work.

    A larger DataFrame already has enough parallelism and is returned unchanged to avoid a shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(cores, *partition_cols)
        if _is_small(df, _ROW_GROUP_BYTES)
        else df
    )


def cluster_if_small(df: DataFrame, column: str) -> DataFrame:
    """Rebalance a small DataFrame by `column` before a partitioned write to avoid producing many small files.

    As in `repartition_if_small`, a larger DataFrame is unchanged: its tasks have enough rows per output partition.
    """
    return df.hint("rebalance", column) if _is_small(df, _MIN_TASK_BYTES) else df
