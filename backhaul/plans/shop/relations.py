"""Reports across related tables: joins, membership tests, unions and nesting."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backhaul.operators.joins import (
    flag_matches,
    skew_safe_join,
    not_in,
    outer_join,
    union_all,
)
from backhaul.operators.nesting import embed_many, embed_one
from backhaul.plans import job
from backhaul.plans.shop.model import read_queued_requests, read_shop
from backhaul.scratch import resolve_output_folder
from backhaul.sources.tables import read_table
from backhaul.sources.text import overwrite_lines, read_lines


@job
def suppliers_by_nation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join nations to their suppliers (one-to-many).

    Suppliers without a matching nation and nations without suppliers are excluded.
    """
    suppliers = read_table(spark, data_dir, "supplier").withColumnRenamed(
        "s_nationkey", "n_nationkey"
    )
    joined = skew_safe_join(
        suppliers, read_table(spark, data_dir, "nation"), "n_nationkey"
    )
    return joined.select("s_suppkey", "s_name", "n_nationkey", "n_name")


@job
def parts_of_orders(
    spark: SparkSession, data_dir: str, *, labels: Mapping[str, str] | None = None
) -> DataFrame:
    """Join orders to parts through a bridge table (many-to-many).

    Returns one row per bridge row whose order and part exist, including duplicates. `labels` maps output columns to
    display names, which may contain non-ASCII characters.
    """
    bridge = read_table(spark, data_dir, "lineitem").selectExpr(
        "l_orderkey AS order_key", "l_partkey AS part_key"
    )
    orders = read_table(spark, data_dir, "orders").selectExpr(
        "o_orderkey AS order_key", "o_orderpriority AS order_priority"
    )
    parts = read_table(spark, data_dir, "part").selectExpr(
        "p_partkey AS part_key", "p_name AS part_name"
    )
    joined = skew_safe_join(
        skew_safe_join(bridge, orders, "order_key"), parts, "part_key"
    )
    return joined.select(
        "order_key", "order_priority", "part_key", "part_name"
    ).withColumnsRenamed(dict(labels or {}))


@job
def customer_order_outer_join(
    spark: SparkSession, data_dir: str, *, how: str = "full"
) -> DataFrame:
    """Outer join customers to orders and flag unmatched rows.

    `how` keeps customers without orders ('left'), orders without a customer ('right') or both ('full'). `side`
    gives each row's match status.
    """
    customers = read_table(spark, data_dir, "shop_customers").selectExpr(
        "id AS customer_id", "id AS known_id", "name"
    )
    orders = read_table(spark, data_dir, "shop_orders").select(
        "id", "customer_id", "total_amount"
    )
    return outer_join(customers, orders, "customer_id", how).selectExpr(
        "known_id AS customer_id",
        "name AS customer_name",
        "id AS order_id",
        "total_amount",
        "CASE WHEN known_id IS NULL THEN 'order_only' WHEN id IS NULL THEN 'customer_only' ELSE 'both' END AS side",
    )


@job
def customer_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify customers by whether they have orders and whether they have a queued delete request.

    Returns one row per membership test and matching customer. 'not_deleted' ignores delete requests with a null id.
    'not_deleted_strict' follows SQL NOT IN semantics, where a single null id means no customer matches.
    """
    customers = read_table(spark, data_dir, "shop_customers").selectExpr(
        "id AS customer_id"
    )
    buyers = read_table(spark, data_dir, "shop_orders").select("customer_id").distinct()
    delete_requests = read_queued_requests(spark, data_dir, "delete_customer").select(
        "customer_id"
    )
    labeled_results = [
        (
            flag_matches(customers, buyers, "buyer"),
            F.expr("IF(buyer, 'with_orders', 'without_orders')"),
        ),
        (not_in(customers, delete_requests, "customer_id"), F.lit("not_deleted")),
        (
            not_in(customers, delete_requests, "customer_id", null_aware=True),
            F.lit("not_deleted_strict"),
        ),
    ]
    return union_all(
        [
            df.select(label.alias("test_name"), "customer_id")
            for df, label in labeled_results
        ]
    )


@job
def union_customer_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the names of existing customers with those in queued save requests.

    Rows with `union_kind` 'all' keep duplicates. Rows with 'distinct' are deduplicated, with null counted as a
    value.
    """
    existing_names = read_table(spark, data_dir, "shop_customers").select("name")
    names = existing_names.union(
        read_queued_requests(spark, data_dir, "save_customer").select("name")
    )
    return names.selectExpr("'all' AS union_kind", "name").union(
        names.distinct().selectExpr("'distinct'", "name")
    )


@job
def nest_order_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denormalize each order into a nested document containing its customer and order lines.

    `customer` is null if the customer is missing. `order_lines` is sorted by line id, and empty for an order
    without lines.
    """
    customers, orders, items = read_shop(spark, data_dir)
    with_customer = embed_one(orders, "customer_id", customers, "id", "customer")
    nested = embed_many(with_customer, "id", items, "order_id", "order_lines")
    return nested.selectExpr(
        "id AS order_id", "order_date", "total_amount", "customer", "order_lines"
    )


@job
def export_order_json(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    compression: str = "gzip",
) -> DataFrame:
    """Export the nested orders as compressed JSON Lines for downstream systems.

    Returns each order's `document` as read back from the output. Null fields are included, and amounts keep their
    decimal precision.
    """
    output_path = f"{resolve_output_folder(spark, out_dir)}/order_documents"
    json_line = F.to_json(F.struct("*"), {"ignoreNullFields": "false"})
    overwrite_lines(
        nest_order_documents(spark, data_dir).select(json_line.alias("line")),
        output_path,
        compression,
    )
    order_id = F.get_json_object("line", "$.order_id").cast("long")
    return read_lines(spark, output_path).select(
        order_id.alias("order_id"), F.col("line").alias("document")
    )
