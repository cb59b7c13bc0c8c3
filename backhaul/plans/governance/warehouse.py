"""Data quality, warehouse layers and customer profiles for the shop."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backhaul.operators import warehouse
from backhaul.operators.histories import build_value_history
from backhaul.operators.segments import learn_segments, build_purchase_profiles
from backhaul.operators.warehouse import QualityRule
from backhaul.plans import job
from backhaul.plans.shop.model import SHOP_TABLE_SPECS, get_name_error, read_shop
from backhaul.scratch import resolve_output_folder
from backhaul.sources.outputs import (
    accepted,
    publish,
    publish_with_quarantine,
    write_report,
)
from backhaul.sources.tables import read_table, table_path

SHOP_QUALITY = (
    QualityRule("completeness", "orders", "count(*)", "count(line_total)"),
    QualityRule(
        "accuracy", "orders", "count(line_total)", "count_if(total_amount = line_total)"
    ),
    QualityRule("consistency", "orders", "count(*)", "count(customer_name)"),
    QualityRule(
        "timeliness", "orders", "count(*)", "count_if(age_days BETWEEN 0 AND 90)"
    ),
    QualityRule("uniqueness", "lines", "sum(copies)", "count(*)"),
    QualityRule(
        "validity",
        "lines",
        "sum(copies)",
        "sum(copies) FILTER (WHERE quantity > 0 AND price > 0)",
    ),
)


@job
def quality_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    rules: Sequence[Sequence[str]] = SHOP_QUALITY,
    today: date = date(2022, 2, 1),
) -> DataFrame:
    """Evaluate data quality rules against the shop tables.

    Returns one row per rule, with the rows checked, the rows passed and the pass rate. The default rules cover
    completeness, accuracy, consistency, timeliness, uniqueness and validity.
    """
    tables = warehouse.build_quality_tables(*read_shop(spark, data_dir), today)
    return publish(
        warehouse.measure_quality(tables, rules),
        f"{resolve_output_folder(spark, out_dir)}/quality",
    )


@job
def build_customer_dimension(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build an SCD Type 2 customer dimension for point-in-time joins from facts to customer names.

    Returns one row per continuous period in which a customer existed under one name, derived from the stored customers
    and the queued saves and deletes. The stored version has a null `valid_from`; a current version has null `valid_to`
    and `ended_by`. The full history is replaced atomically, so a rerun accounts for late-arriving changes.
    """
    customers = read_table(spark, data_dir, "shop_customers").withColumnRenamed(
        "id", "customer_id"
    )
    is_valid_save = (F.col("op") == "save_customer") & get_name_error(
        F.col("name")
    ).isNull()
    changes = (
        read_table(spark, data_dir, "shop_changes")
        .where(
            F.col("customer_id").isNotNull()
            & (is_valid_save | (F.col("op") == "delete_customer"))
        )
        .select(
            "customer_id",
            "seq",
            "ts",
            F.when(is_valid_save, F.col("name")).alias("name"),
        )
    )
    history = build_value_history(
        changes.unionByName(customers, allowMissingColumns=True), "customer_id", "name"
    )
    ended_by = F.expr(
        "CASE WHEN next_value IS NOT NULL THEN 'rename' WHEN valid_to IS NOT NULL THEN 'delete' END"
    )
    dimension = history.withColumn("ended_by", ended_by).drop("next_value")
    return publish(
        dimension, f"{resolve_output_folder(spark, out_dir)}/customer_dimension"
    )


@job
def build_sales_layers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Transform the raw shop tables into detail, summary and report layers.

    The input tables form the raw layer and are not modified. The detail layer quarantines order lines that are
    orphaned, have no quantity or are duplicates, and records the reason. The summary layer aggregates by day and
    product. Returns the monthly report.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    order_lines = warehouse.build_detail_layer(*read_shop(spark, data_dir)).hint(
        "rebalance", "order_month"
    )
    detail = accepted(
        publish_with_quarantine(
            order_lines, f"{out_dir}/detail", "reason", ["order_month"]
        )
    )
    summary = publish(warehouse.build_summary_layer(detail), f"{out_dir}/summary")
    monthly_report = publish(
        warehouse.monthly_report(detail, summary), f"{out_dir}/monthly_report"
    )
    write_report(
        spark,
        out_dir,
        raw_layer=[table_path(data_dir, spec.name) for spec in SHOP_TABLE_SPECS],
    )
    return monthly_report


@job
def customer_segments(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    segments: int = 5,
    today: date = date(2022, 2, 1),
    seed: int = 0,
) -> DataFrame:
    """Segment customers by purchasing behavior, for targeting and profiling.

    Returns one row per known customer with orders. Segments come from k-means clustering on RFM features: days since
    the last order, order count and total spend.
    """
    profiles = build_purchase_profiles(
        read_table(spark, data_dir, "shop_customers"),
        read_table(spark, data_dir, "shop_orders"),
        today,
    )
    return publish(
        learn_segments(profiles, segments, seed),
        f"{resolve_output_folder(spark, out_dir)}/profiles",
    )
