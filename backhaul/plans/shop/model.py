"""The shop's three tables and their constraints."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from backhaul.functions.labels import first_matching_label
from backhaul.operators.constraints import TableSpec
from backhaul.sources.tables import read_table

MAX_NAME_LENGTH = 255

CUSTOMERS = TableSpec(
    "shop_customers", not_null=["name"], max_lengths={"name": MAX_NAME_LENGTH}
)
ORDERS = TableSpec(
    "shop_orders",
    not_null=["customer_id", "order_date", "total_amount"],
    parents={"customer_id": CUSTOMERS},
)
ITEMS = TableSpec(
    "shop_order_items",
    not_null=["order_id", "product_name", "quantity", "price"],
    max_lengths={"product_name": MAX_NAME_LENGTH},
    parents={"order_id": ORDERS},
)
SHOP_TABLE_SPECS = (CUSTOMERS, ORDERS, ITEMS)


def read_shop(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the customers, orders and order lines, in that order."""
    return [read_table(spark, data_dir, spec.name) for spec in SHOP_TABLE_SPECS]


def read_queued_requests(spark: SparkSession, data_dir: str, op: str) -> DataFrame:
    """Read the queued write requests for operation `op`. The change log may contain duplicates."""
    return read_table(spark, data_dir, "shop_changes").where(F.col("op") == op)


def get_name_error(name: Column) -> Column:
    """Return the validation error for a customer name, or null if it is valid."""
    return first_matching_label(
        {"missing_name": name.isNull(), "too_long": F.length(name) > MAX_NAME_LENGTH}
    )
