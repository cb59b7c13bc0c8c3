"""Apply queued write requests to the shop tables.

The input tables are never modified. Each job publishes its updated tables under `out_dir`, each one atomically, so
an interrupted run leaves either the old or the new table and a rerun never applies a request twice.
"""

import uuid
from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from backhaul.functions.labels import first_matching_label
from backhaul.operators import changes, shop_replay
from backhaul.operators.joins import flag_matches, union_all
from backhaul.plans import command, job
from backhaul.plans.shop.model import (
    SHOP_TABLE_SPECS,
    get_name_error,
    read_queued_requests,
)
from backhaul.scratch import checkpoint, materialize, resolve_output_folder
from backhaul.sources.appends import AppendOnlyTable
from backhaul.sources.jdbc import write_jdbc
from backhaul.sources.outputs import (
    accepted,
    read_latest_report,
    publish,
    publish_all,
    publish_with_quarantine,
    write_report,
)
from backhaul.sources.stored import read_stored
from backhaul.sources.tables import (
    SCHEMAS,
    read_validated_table,
    read_table,
    stream_table,
)
from backhaul.streaming.latest import stream_latest_records
from backhaul.streaming.queues import BATCH_LIMIT, limited
from backhaul.streaming.runner import MAX_FILES, run_foreach_batch
from backhaul.streaming.tables import KeyedTable


@job
def insert_customers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Insert customers from the queued save requests that have no id.

    Ids are assigned sequentially in request order. Requests whose name is missing or too long are quarantined and do
    not consume an id. Returns the full table, with `source_seq` set on new rows.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    customers = read_table(spark, data_dir, "shop_customers")
    requests = (
        read_queued_requests(spark, data_dir, "save_customer")
        .where("customer_id IS NULL")
        .selectExpr("name", "seq AS source_seq")
        .distinct()
        .withColumn("reason", get_name_error(F.col("name")))
    )
    new_customers = changes.generate_ids(
        requests.where("reason IS NULL"), "id", "source_seq", customers
    )
    validated = union_all(
        [customers, new_customers, requests.where("reason IS NOT NULL")]
    )
    published = accepted(
        publish_with_quarantine(validated, f"{out_dir}/shop_customers", "reason")
    )
    inserted_count, last_id = (
        published.where("source_seq IS NOT NULL")
        .selectExpr("count(*)", "max(id)")
        .first()
    )
    write_report(spark, out_dir, inserted=inserted_count, last_insert_id=last_id)
    return published.select("id", "name", "source_seq")


@command
def append_orders(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    *,
    batch: str | DataFrame,
    batch_no: int | None = None,
) -> DataFrame:
    """Append one batch of new orders to `<out_dir>/shop_orders` without rewriting existing rows.

    `batch` is a DataFrame or table path of queued writes; only order saves without an id are processed. The target is
    initialized from the shop's orders. Requests that were already inserted are skipped, so batches may overlap and an
    interrupted run can be retried. The rest get sequential ids in request order, except those with a missing field or
    an unknown customer, which go to `<out_dir>/quarantine`. `batch_no` defaults to that of the last completed run plus
    one. Returns the full table, with `batch_no` and `source_seq` set on new rows.
    """
    batch = read_stored(spark, batch) if isinstance(batch, str) else batch
    batch_no = (
        read_latest_report(spark, out_dir).get("batch_no", 0) + 1
        if batch_no is None
        else batch_no
    )
    schema = StructType.fromDDL(
        f"{SCHEMAS['shop_orders']}, batch_no int, source_seq bigint"
    )
    orders = AppendOnlyTable(spark, f"{out_dir}/shop_orders", schema, "source_seq")
    if not orders.exists():
        orders.append(read_table(spark, data_dir, "shop_orders"))

    required_cols = ("customer_id", "order_date", "total_amount")
    requests = batch.where("op = 'save_order' AND order_id IS NULL").selectExpr(
        "seq AS source_seq", *required_cols
    )
    customers = read_table(spark, data_dir, "shop_customers").selectExpr(
        "id AS customer_id"
    )
    error_conditions = {
        f"missing_{name}": F.col(name).isNull() for name in required_cols
    } | {"unknown_customer": ~F.col("known")}
    validated = flag_matches(orders.unseen(requests), customers, "known")
    validated = validated.withColumns(
        {"batch_no": F.lit(batch_no), "reason": first_matching_label(error_conditions)}
    )
    validated = materialize(validated.drop("known"))

    quarantine = AppendOnlyTable(
        spark, f"{out_dir}/quarantine", validated.schema, "source_seq"
    )
    quarantine.append(quarantine.unseen(validated.where("reason IS NOT NULL")))
    orders.insert(validated.where("reason IS NULL"), "id")
    inserted_count, last_id = (
        orders.read()
        .where(F.col("batch_no") == batch_no)
        .selectExpr("count(*)", "max(id)")
        .first()
    )
    write_report(
        spark,
        out_dir,
        batch_no=batch_no,
        inserted=inserted_count,
        last_insert_id=last_id,
    )
    return orders.read()


@job
def upsert_orders(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the queued order saves, updating existing ids and inserting the rest.

    Each field takes the latest value provided. A new order requires all fields and is assigned the next id if it has
    none. Returns the full table with each row's `outcome`.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    orders = read_table(spark, data_dir, "shop_orders")
    requests = (
        read_queued_requests(spark, data_dir, "save_order")
        .withColumnRenamed("order_id", "id")
        .select("seq", *orders.columns)
    )
    validated = publish_with_quarantine(
        changes.upsert(orders, requests, "id", "seq"),
        f"{out_dir}/shop_orders",
        "reason",
    )
    counts = validated.selectExpr(
        "count_if(outcome = 'inserted' AND reason IS NULL) AS inserted",
        "count_if(outcome = 'updated') AS updated",
        "count(reason) AS rejected",
    )
    write_report(spark, out_dir, **counts.first().asDict())
    return accepted(validated).select(*orders.columns, "outcome")


@job
def discount_customer_orders(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    customer_name: str = "蔺槐渚",
    factor: Decimal = Decimal("0.9"),
) -> DataFrame:
    """Apply a discount to all orders of the customers named `customer_name`.

    Totals are multiplied by `factor` and rounded to cents, with ties rounded away from zero. Returns the full table,
    with the affected orders flagged as `discounted`.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    matching_customers = read_table(spark, data_dir, "shop_customers").where(
        F.col("name") == customer_name
    )
    orders = flag_matches(
        read_table(spark, data_dir, "shop_orders"),
        matching_customers.selectExpr("id AS customer_id"),
        "discounted",
    )
    updated = changes.update_where(
        orders, F.col("discounted"), {"total_amount": F.col("total_amount") * factor}
    )
    published = publish(updated, f"{out_dir}/shop_orders")
    write_report(spark, out_dir, affected=published.where("discounted").count())
    return published


@job
def cascade_delete(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    rules: tuple[str, ...] = changes.DELETE_RULES,
) -> DataFrame:
    """Apply the queued customer and order deletes while preserving referential integrity.

    The 'cascade' rule deletes child rows with their parent, and 'set_null' keeps them with a null foreign key. Writes
    all three tables for each rule and returns the ids and parent ids of the remaining rows.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    tables = {
        spec.name: read_table(spark, data_dir, spec.name) for spec in SHOP_TABLE_SPECS
    }
    delete_keys = {
        "shop_customers": read_queued_requests(
            spark, data_dir, "delete_customer"
        ).select("customer_id"),
        "shop_orders": read_queued_requests(spark, data_dir, "delete_order").select(
            "order_id"
        ),
    }
    results = {
        f"{rule}/{name}": df
        for rule in rules
        for name, df in changes.delete_with_children(
            tables, SHOP_TABLE_SPECS, delete_keys, rule
        ).items()
    }
    published = publish_all(results, out_dir)

    row_counts = _count_rows_by_table(tables | published)
    write_report(
        spark,
        out_dir,
        **{
            rule: {
                name: row_counts[name] - row_counts[f"{rule}/{name}"] for name in tables
            }
            for rule in rules
        },
    )
    remaining_dfs = [
        published[f"{rule}/{spec.name}"].select(
            F.lit(rule).alias("rule"),
            F.lit(spec.name).alias("table_name"),
            "id",
            *(F.col(column).alias("parent_id") for column in spec.parents),
        )
        for rule in rules
        for spec in SHOP_TABLE_SPECS
    ]
    return union_all(remaining_dfs)


def _count_rows_by_table(tables: dict[str, DataFrame]) -> dict[str, int]:
    table_names = union_all(
        [df.select(F.lit(name).alias("name")) for name, df in tables.items()]
    )
    return dict.fromkeys(tables, 0) | dict(
        table_names.groupBy("name").count().collect()
    )


@job
def cascade_renumber(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply the queued customer id changes and cascade them to the orders.

    A request is rejected if its old id does not exist, its new id is already in use, or another request has the same
    old or new id. Returns every customer and order with its resulting customer id.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    customers = read_table(spark, data_dir, "shop_customers")
    requests = read_queued_requests(spark, data_dir, "renumber_customer").selectExpr(
        "customer_id AS old_key", "new_customer_id AS new_key"
    )
    validated = changes.validate_key_changes(requests, customers.select("id"))
    key_changes = accepted(
        publish_with_quarantine(validated, f"{out_dir}/requests", "reason")
    )
    published = publish_all(
        {
            "shop_customers": changes.apply_key_changes(
                customers.withColumn("original_id", F.col("id")), "id", key_changes
            ),
            "shop_orders": changes.apply_key_changes(
                read_table(spark, data_dir, "shop_orders"), "customer_id", key_changes
            ),
        },
        out_dir,
    )
    return (
        published["shop_customers"]
        .selectExpr(
            "'shop_customers' AS table_name",
            "original_id",
            "id AS customer_id",
            "changed",
        )
        .union(
            published["shop_orders"].selectExpr(
                "'shop_orders'", "id", "customer_id", "changed"
            )
        )
    )


@job
def replay_shop_writes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    jdbc_target: str | None = None,
    connections: int = 10,
    jdbc_properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Replay all queued writes in order, enforcing key constraints and cascades on each one as a database would.

    An order save requires its customer to exist at that point in the queue. Deleting a customer cascades to its
    current orders and their line items, and changing a customer id cascades to its orders. Saves without an id are
    assigned ids greater than any in the input. Rejected requests are quarantined with a reason. Returns all rows of
    the three resulting tables.

    `data_dir` is a folder of tables or a `jdbc:` URL. If the `jdbc_target` URL is set, each run also writes the results
    to three new tables in that database, which are listed in the report once fully written.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    table_names = [spec.name for spec in SHOP_TABLE_SPECS]
    inputs = [
        read_validated_table(
            spark,
            data_dir,
            name,
            connections=connections,
            jdbc_properties=jdbc_properties,
        )
        for name in (*table_names, "shop_changes")
    ]
    *tables, requests = shop_replay.replay_requests(
        *inputs, get_name_error(F.col("name"))
    )
    published = publish_all(dict(zip(table_names, tables)), out_dir)
    run_id = uuid.uuid4().hex[:8]
    jdbc_tables = {
        f"{name}_{run_id}": df for name, df in published.items() if jdbc_target
    }
    for name, df in jdbc_tables.items():
        write_jdbc(df, jdbc_target, name, connections, jdbc_properties)

    op_type = F.when(F.col("reason").eqNullSafe("unknown_op"), "other").otherwise(
        F.col("op")
    )
    validated = publish_with_quarantine(requests, f"{out_dir}/requests", "reason")
    counts = (
        validated.groupBy(op_type)
        .agg(F.count_if(F.col("reason").isNull()), F.count("reason"))
        .collect()
    )
    counts_by_op = {
        op: {"applied": applied, "refused": rejected}
        for op, applied, rejected in sorted(counts)
    }
    write_report(
        spark, out_dir, requests=counts_by_op, database_tables=list(jdbc_tables)
    )
    combined = union_all(
        [df.withColumn("table_name", F.lit(name)) for name, df in published.items()]
    )
    parent_id = F.coalesce("customer_id", "order_id").alias("parent_id")
    return combined.select(
        "table_name", "id", parent_id, "name", "order_date", "total_amount"
    )


@job
def stream_customer_changes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    max_files: int = MAX_FILES,
    batch_limit: int = BATCH_LIMIT,
) -> DataFrame:
    """Maintain the customers table from the stream of queued saves and deletes.

    Keeps the change with the highest `seq` per customer and quarantines saves with an invalid name. Deletes are kept
    as tombstones, so a late-arriving older save cannot restore a deleted customer. Requests are read `max_files` files
    at a time, and each micro-batch merges at most `batch_limit` requests.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    customers = KeyedTable(spark, f"{out_dir}/shop_customers", ["id"])
    quarantine = KeyedTable(spark, f"{out_dir}/quarantine", ["last_seq"])
    customers.seed(
        read_table(spark, data_dir, "shop_customers").withColumn(
            "last_seq", F.lit(None).cast("long")
        )
    )
    requests = (
        stream_table(spark, data_dir, "shop_changes", max_files)
        .where("customer_id IS NOT NULL AND op IN ('save_customer', 'delete_customer')")
        .selectExpr(
            "customer_id AS id",
            "name",
            "seq AS last_seq",
            "op = 'delete_customer' AS deleted",
        )
        .withColumn("reason", F.when(~F.col("deleted"), get_name_error(F.col("name"))))
    )
    # Give each rejected request its own key so that it is emitted once and never supersedes another request.
    keyed_requests = requests.withColumn(
        "refused_seq", F.when(F.col("reason").isNotNull(), F.col("last_seq"))
    )

    def merge_batch(batch_df: DataFrame, batch: int) -> None:
        batch_df = checkpoint(batch_df.drop("refused_seq"))
        quarantine.write(batch_df.where("reason IS NOT NULL"), batch)
        customers.write(batch_df.where("reason IS NULL").drop("reason"), batch)

    with limited(keyed_requests, out_dir, batch_limit) as (batches, producer):
        run_foreach_batch(
            stream_latest_records(batches, ["id", "refused_seq"], "last_seq"),
            out_dir,
            merge_batch,
            fed_by=producer,
        )
    return customers.read().select("id", "name", "last_seq")
