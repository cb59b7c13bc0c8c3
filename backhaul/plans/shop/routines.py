"""A temporary view and two SQL routines that any query in the session can reference by name.

The routines are SQL functions, which Spark inlines: calling one for every row becomes a single join.
"""

from pyspark.sql import DataFrame, SparkSession

from backhaul.operators.sales import join_customer_names
from backhaul.plans import job
from backhaul.sources.tables import read_table

VIEW_NAME = "customer_orders"

_CUSTOMER_ORDERS_ROUTINE = """
    CREATE OR REPLACE TEMPORARY FUNCTION get_customer_orders(wanted_customer BIGINT)
    RETURNS TABLE (order_id BIGINT, order_date DATE, total_amount DECIMAL(10,2))
    RETURN SELECT id, order_date, total_amount FROM backhaul_orders WHERE customer_id = wanted_customer
"""

_ORDER_TOTAL_ROUTINE = """
    CREATE OR REPLACE TEMPORARY FUNCTION get_order_total(wanted_order BIGINT)
    RETURNS DECIMAL(10,2)
    RETURN SELECT try_cast(sum(quantity * price) AS DECIMAL(10,2))
           FROM backhaul_order_items WHERE order_id = wanted_order
"""


def create_view(customers: DataFrame, orders: DataFrame) -> None:
    """Create or replace the view `customer_orders`. Dependent views pick up the new definition."""
    df = join_customer_names(customers, orders).select(
        "customer_name", "order_id", "order_date", "total_amount"
    )
    df.createOrReplaceTempView(VIEW_NAME)


def drop_view(spark: SparkSession) -> None:
    """Drop the view without affecting the underlying tables."""
    spark.catalog.dropTempView(VIEW_NAME)


def define_get_customer_orders(orders: DataFrame) -> None:
    """Define the table function `get_customer_orders(customer id)` over `orders`."""
    orders.createOrReplaceTempView("backhaul_orders")
    orders.sparkSession.sql(_CUSTOMER_ORDERS_ROUTINE)


def define_get_order_total(items: DataFrame) -> None:
    """Define `get_order_total(order id)` over `items`. It returns null if there are no lines or the sum overflows."""
    items.createOrReplaceTempView("backhaul_order_items")
    items.sparkSession.sql(_ORDER_TOTAL_ROUTINE)


@job
def customer_orders_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the view `customer_orders` for downstream queries and return its rows.

    The view has one row per order whose customer exists, with the customer's name. `drop_view` removes it.
    """
    create_view(
        read_table(spark, data_dir, "shop_customers"),
        read_table(spark, data_dir, "shop_orders"),
    )
    return spark.table(VIEW_NAME)


@job
def orders_of_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Define the SQL routine `get_customer_orders` and apply it to all customers.

    Returns one row per order whose customer exists.
    """
    define_get_customer_orders(read_table(spark, data_dir, "shop_orders"))
    return spark.sql(
        "SELECT c.id AS customer_id, o.* FROM {customers} c, LATERAL get_customer_orders(c.id) o",
        customers=read_table(spark, data_dir, "shop_customers"),
    )


@job
def order_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Define the SQL function `get_order_total` and use it to reconcile stored totals with the order lines.

    Returns one row per order. `line_total` and `agrees` are null if the order has no lines or their sum overflows.
    """
    define_get_order_total(read_table(spark, data_dir, "shop_order_items"))
    totals = read_table(spark, data_dir, "shop_orders").selectExpr(
        "id AS order_id",
        "total_amount AS stored_total",
        "get_order_total(id) AS line_total",
    )
    return totals.selectExpr("*", "stored_total = line_total AS agrees")
