"""Sales reports over customers, orders and order lines."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from backhaul.functions.times import format_year_month
from backhaul.operators import ordered
from backhaul.operators.joins import skew_safe_join
from backhaul.scratch import checkpoint


def select_customer_names(customers: DataFrame) -> DataFrame:
    return customers.selectExpr("id AS customer_id", "name AS customer_name")


def join_customer_names(
    customers: DataFrame, orders: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add `customer_name` to the orders and rename their `id` to `order_id`."""
    return skew_safe_join(
        orders.withColumnRenamed("id", "order_id"),
        select_customer_names(customers),
        "customer_id",
        how,
    )


def compute_customer_totals(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Sum order amounts for each customer with orders. Aggregating first avoids join skew from large customers."""
    totals = orders.groupBy("customer_id").agg(
        F.sum("total_amount").alias("total_amount")
    )
    return select_customer_names(customers).join(totals, "customer_id")


def compute_revenue_shares(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Return each customer's total and share of overall revenue, which includes orders from unknown customers."""
    total_revenue = orders.agg(F.sum("total_amount").cast("double")).scalar()
    share = F.try_divide(F.col("total_amount").cast("double"), total_revenue)
    return compute_customer_totals(customers, orders).withColumn("revenue_share", share)


def order_lines(customers: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return the lines with a matching order and customer, adding the order date, order total and customer name."""
    return skew_safe_join(
        items, join_customer_names(customers, orders), "order_id"
    ).selectExpr(
        "id AS item_id",
        "customer_name",
        "order_date",
        "total_amount",
        "product_name",
        "quantity",
        "price",
    )


def get_sorted_order_lines(
    customers: DataFrame, orders: DataFrame, items: DataFrame
) -> DataFrame:
    """Sort `order_lines` by customer name, date and line id, and add the row number as `position`."""
    return ordered.number_rows(
        order_lines(customers, orders, items),
        ["customer_name", "order_date", "item_id"],
    )


def get_top_buyers(
    customers: DataFrame, orders: DataFrame, items: DataFrame, limit: int
) -> DataFrame:
    """Return the customer names with the highest order totals over the given lines, with their product lists.

    An order's total counts once for each of its lines, and `total_quantity` counts lines, not units. Product
    lists are built for the top buyers only, from one row per distinct product.
    """
    per_product = checkpoint(
        order_lines(customers, orders, items)
        .groupBy("customer_name", "product_name")
        .agg(F.sum("total_amount").alias("amount"), F.count("*").alias("lines"))
    )
    buyers = per_product.groupBy("customer_name").agg(
        F.sum("amount").cast("decimal(20,2)").alias("total_amount"),
        F.sum("lines").alias("total_quantity"),
    )
    top_buyers = ordered.page(
        buyers, [F.desc("total_amount"), "customer_name"], 0, limit
    )
    product_names = F.expr(
        "listagg(product_name || repeat('-' || product_name, int(lines - 1)), '-') WITHIN GROUP (ORDER BY product_name)"
    )
    return (
        per_product.join(top_buyers, "customer_name")
        .groupBy(*top_buyers.columns)
        .agg(product_names.alias("product_names"))
        .select(
            "customer_name",
            "total_amount",
            "total_quantity",
            "product_names",
            F.col("position").cast("int"),
        )
    )


def summarize_products(items: DataFrame) -> DataFrame:
    """Compute the line count, units, revenue and price statistics for each product."""
    return items.groupBy("product_name").agg(
        F.count("*").alias("line_count"),
        F.sum("quantity").alias("units"),
        F.sum(F.col("quantity") * F.col("price")).alias("revenue"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        (F.sum("price").cast("double") / F.count("price")).alias("avg_price"),
    )


def rank_products_by_month(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Rank products by units sold per month, returning rank, dense rank and row number (ties broken by name)."""
    months = orders.select(
        F.col("id").alias("order_id"),
        format_year_month(F.col("order_date")).alias("order_month"),
    )
    units = (
        skew_safe_join(items, months, "order_id")
        .groupBy("order_month", "product_name")
        .agg(F.sum("quantity").alias("units"))
    )
    return ordered.rank_rows(
        units, ["order_month"], "units", ["product_name"]
    ).selectExpr(
        "order_month",
        "product_name",
        "units",
        "int(rank) AS sales_rank",
        "int(dense_rank) AS sales_dense_rank",
        "int(position) AS position",
    )


def _with_customer_running_values(
    orders: DataFrame, functions: dict[str, ordered.RunningFunction]
) -> DataFrame:
    return ordered.with_running_values(
        orders.withColumnRenamed("id", "order_id"),
        ["customer_id"],
        ["order_date", "order_id"],
        functions,
    )


def build_order_history(orders: DataFrame) -> DataFrame:
    """Return each order with values from the same customer's previous, next, first and last orders."""
    amount = F.col("total_amount")
    running_functions = {
        "previous": ordered.previous(F.struct("total_amount", "order_date")),
        "next_amount": ordered.next_value(amount),
        "first_amount": ordered.opening(amount),
        "last_amount": ordered.last_value(amount),
    }
    return _with_customer_running_values(orders, running_functions).selectExpr(
        "order_id",
        "customer_id",
        "previous.total_amount AS previous_amount",
        "next_amount",
        "datediff(order_date, previous.order_date) AS days_since_previous",
        "first_amount",
        "last_amount",
    )


def compute_running_totals(orders: DataFrame, days: int) -> DataFrame:
    """Return each order with its customer's cumulative aggregates and rolling total over the last `days` days."""
    amount = F.col("total_amount")
    cumulative = _with_customer_running_values(
        orders,
        {
            "running_count": ordered.row_count(),
            "running_total": ordered.total(amount),
            "running_min": ordered.smallest(amount),
            "running_max": ordered.largest(amount),
        },
    )
    # Pre-aggregate to one row per day, so the date range bounds even the largest customer's window partition.
    window = (
        Window.partitionBy("customer_id")
        .orderBy(F.unix_date("order_date"))
        .rangeBetween(1 - days, 0)
    )
    daily = orders.groupBy("customer_id", "order_date").agg(
        F.sum(amount).alias("day_total")
    )
    rolling = daily.select(
        "customer_id",
        "order_date",
        F.sum("day_total").over(window).alias("recent_total"),
    )
    return skew_safe_join(
        cumulative, rolling, ["customer_id", "order_date"]
    ).selectExpr(
        "order_id",
        "customer_id",
        "running_count",
        "CAST(running_total AS DECIMAL(20,2)) AS running_total",
        "running_min",
        "running_max",
        "double(running_total) / running_count AS running_avg",
        f"CAST(recent_total AS DECIMAL(20,2)) AS total_{days}_days",
    )
