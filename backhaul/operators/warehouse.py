"""Warehouse layers and data quality metrics over the shop's raw tables."""

from collections.abc import Mapping, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from backhaul.functions.labels import first_matching_label
from backhaul.functions.times import format_year_month
from backhaul.operators import ordered
from backhaul.operators.constraints import any_of
from backhaul.operators.joins import skew_safe_join, union_all
from backhaul.operators.sales import join_customer_names

LINE_CONTENT_COLUMNS = ["order_id", "product_name", "quantity", "price"]


def _with_duplicates_and_orders(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Left-join lines to orders and add `is_duplicate`: whether an identical line without nulls has a lower id."""
    has_null = any_of([F.col(name).isNull() for name in LINE_CONTENT_COLUMNS])

    def flag_duplicates(df: DataFrame) -> DataFrame:
        return df.withColumn(
            "is_duplicate", ~has_null & (F.col("id") > F.col("first_id"))
        ).drop("first_id")

    if ordered.has_skewed_group(lines, ["order_id"]):
        with_first_id = ordered.with_running_values(
            lines,
            LINE_CONTENT_COLUMNS,
            ["id"],
            {"first_id": ordered.smallest(F.col("id"))},
        )
        return skew_safe_join(
            flag_duplicates(with_first_id), orders, "order_id", "left"
        )
    # Duplicate lines share an `order_id`, so one shuffle and one sort serve both the window and the join.
    first_id = F.min("id").over(Window.partitionBy(*LINE_CONTENT_COLUMNS))
    return flag_duplicates(
        lines.repartition("order_id").withColumn("first_id", first_id)
    ).join(orders, "order_id", "left")


def build_detail_layer(
    customers: DataFrame, orders: DataFrame, items: DataFrame
) -> DataFrame:
    """Enrich every line item with its order date, customer, `amount` and rejection `reason` (null if it is valid)."""
    lines = items.withColumn("product_name", F.trim("product_name"))
    reason = first_matching_label(
        {
            "missing_order": F.col("order_date").isNull(),
            "missing_customer": F.col("customer_name").isNull(),
            "zero_quantity": F.col("quantity") == 0,
            "duplicate": F.col("is_duplicate"),
        }
    )
    return _with_duplicates_and_orders(
        lines, join_customer_names(customers, orders, "left")
    ).select(
        *items.columns,
        "order_date",
        "customer_id",
        "customer_name",
        (F.col("quantity") * F.col("price")).alias("amount"),
        format_year_month(F.col("order_date")).alias("order_month"),
        reason.alias("reason"),
    )


def build_summary_layer(detail: DataFrame) -> DataFrame:
    """Aggregate line count, units and amount by day and product."""
    return detail.groupBy("order_month", "order_date", "product_name").agg(
        F.count("*").alias("line_count"),
        F.sum("quantity").alias("units"),
        F.sum("amount").alias("amount"),
    )


def monthly_report(detail: DataFrame, summary: DataFrame) -> DataFrame:
    """Return each month's totals and top product by revenue. Only the distinct counts need the detail layer."""
    sums = [F.sum(name).alias(name) for name in ("line_count", "units", "amount")]
    product_totals = summary.groupBy("order_month", "product_name").agg(*sums)
    top_product = F.min(F.struct(-F.col("amount"), "product_name"))["product_name"]
    monthly_totals = product_totals.groupBy("order_month").agg(
        *sums, top_product.alias("top_product")
    )
    orders_per_customer = detail.groupBy("order_month", "customer_id").agg(
        F.count_distinct("order_id").alias("orders")
    )
    counts = orders_per_customer.groupBy("order_month").agg(
        F.sum("orders").alias("order_count"), F.count("*").alias("customer_count")
    )
    return counts.join(monthly_totals, "order_month").selectExpr(
        *counts.columns,
        "line_count",
        "units",
        "CAST(amount AS DECIMAL(31,2)) AS revenue",
        "top_product",
    )


class QualityRule(NamedTuple):
    """A data quality rule. `checked` and `passed` are SQL aggregates over the table named by `subject`."""

    dimension: str
    subject: str
    checked: str
    passed: str


def build_quality_tables(
    customers: DataFrame, orders: DataFrame, items: DataFrame, today: date
) -> dict[str, DataFrame]:
    """Build the tables that data quality rules run against.

    'orders' adds `customer_name` and `line_total`, each null if there is no match, and `age_days`. 'lines' has one
    row per distinct line, with its occurrence count in `copies`.
    """
    totals = items.groupBy("order_id").agg(
        F.sum(F.col("quantity") * F.col("price")).alias("line_total")
    )
    enriched = join_customer_names(customers, orders, "left").join(
        totals, "order_id", "left"
    )
    return {
        "customers": customers,
        "orders": enriched.withColumn(
            "age_days", F.datediff(F.lit(today), "order_date")
        ),
        "lines": items.groupBy(*LINE_CONTENT_COLUMNS).agg(F.count("*").alias("copies")),
    }


def measure_quality(
    tables: Mapping[str, DataFrame], rules: Sequence[Sequence[str]]
) -> DataFrame:
    """Return one row per rule with its counts and `pass_rate`. All rules for a table are evaluated in one pass."""
    metrics_by_table: dict[str, list] = {}
    for dimension, table_name, checked, passed in rules:
        counts = (
            F.expr(f"bigint(coalesce({sql}, 0))").alias(name)
            for name, sql in (("checked", checked), ("passed", passed))
        )
        metrics_by_table.setdefault(table_name, []).append(
            F.struct(F.lit(dimension).alias("dimension"), *counts)
        )
    results = [
        tables[name].agg(F.array(*metrics).alias("rules")).select(F.inline("rules"))
        for name, metrics in metrics_by_table.items()
    ]
    return union_all(results).withColumn("pass_rate", F.try_divide("passed", "checked"))
