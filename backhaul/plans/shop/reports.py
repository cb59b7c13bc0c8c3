"""Sales reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backhaul.operators import sales
from backhaul.operators.ordered import number_rows
from backhaul.plans import job
from backhaul.plans.shop.model import read_shop
from backhaul.sources.tables import read_table


@job
def revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's share of total revenue.

    Returns one row per existing customer with orders. The denominator covers all orders, including orphaned ones,
    and the share is null if they sum to zero.
    """
    return sales.compute_revenue_shares(
        read_table(spark, data_dir, "shop_customers"),
        read_table(spark, data_dir, "shop_orders"),
    )


@job
def customer_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank customers by total spend.

    Returns one row per existing customer with orders; customers with the same name are not merged. `position` starts
    at 1 and is ordered by total descending, with ties broken by id.
    """
    totals = sales.compute_customer_totals(
        read_table(spark, data_dir, "shop_customers"),
        read_table(spark, data_dir, "shop_orders"),
    )
    return number_rows(totals, [F.desc("total_amount"), "customer_id"])


@job
def order_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join customers, orders and order lines into a sorted order details report.

    Returns one row per line whose order and customer exist. `position` is ordered by customer name (by code point),
    order date and line id.
    """
    return sales.get_sorted_order_lines(*read_shop(spark, data_dir))


@job
def order_details_by_name_prefix(
    spark: SparkSession, data_dir: str, *, pattern: str = "张%"
) -> DataFrame:
    """Filter order details to customers whose name matches a LIKE pattern.

    Rows and positions are as in `order_details`. Names are not trimmed. The pattern is bound as a value, so it is
    safe from SQL injection.
    """
    customers, orders, items = read_shop(spark, data_dir)
    return sales.get_sorted_order_lines(
        customers.where(F.col("name").like(pattern)), orders, items
    )


@job
def order_details_by_date_range(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date = date(2022, 1, 1),
    last_day: date = date(2022, 1, 3)
) -> DataFrame:
    """Filter order details to orders placed between `first_day` and `last_day`, inclusive.

    Rows and positions are as in `order_details`.
    """
    customers, orders, items = read_shop(spark, data_dir)
    return sales.get_sorted_order_lines(
        customers, orders.where(F.col("order_date").between(first_day, last_day)), items
    )


@job
def top_buyers(
    spark: SparkSession, data_dir: str, *, keyword: str = "鞋", limit: int = 3
) -> DataFrame:
    """Return the top buyers of products whose name contains `keyword`, and the products they bought.

    Customers with the same name are merged. An order's total is counted once per matching line, and
    `total_quantity` counts those lines, not units. Ties are broken by name.
    """
    customers, orders, items = read_shop(spark, data_dir)
    return sales.get_top_buyers(
        customers, orders, items.where(F.col("product_name").contains(keyword)), limit
    )


@job
def product_sales_summary(
    spark: SparkSession, data_dir: str, *, more_lines_than: int = 5
) -> DataFrame:
    """Summarize sales of frequently ordered products.

    Returns one row per exact product name with more than `more_lines_than` lines: line count, units, revenue, and
    the minimum, maximum and mean unit price. Product returns count as negative sales.
    """
    summary = sales.summarize_products(read_table(spark, data_dir, "shop_order_items"))
    return summary.where(F.col("line_count") > more_lines_than)


@job
def product_rank_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by units sold within each month.

    Returns one row per month and product. `sales_rank` leaves gaps after ties, `sales_dense_rank` doesn't, and
    `position` breaks ties by name.
    """
    return sales.rank_products_by_month(
        read_table(spark, data_dir, "shop_orders"),
        read_table(spark, data_dir, "shop_order_items"),
    )


@job
def customer_order_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each order with values from its customer's order history.

    The window is ordered by date, then id. Each row includes the amounts of the previous, next, first and last
    orders, and the days since the previous order.
    """
    return sales.build_order_history(read_table(spark, data_dir, "shop_orders"))


@job
def customer_running_totals(
    spark: SparkSession, data_dir: str, *, days: int = 30
) -> DataFrame:
    """Compute running and rolling aggregates of each customer's order amounts.

    Each order gets the running count, sum, minimum, maximum and mean, plus a rolling sum over the `days` days ending
    on its order date, including all orders on that date.
    """
    return sales.compute_running_totals(
        read_table(spark, data_dir, "shop_orders"), days
    )
