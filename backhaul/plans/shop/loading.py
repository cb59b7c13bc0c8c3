"""Create, load, validate, snapshot and migrate the shop's tables."""

import hashlib
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from backhaul.functions.times import format_year_month
from backhaul.operators.constraints import (
    find_orphans,
    find_duplicates,
    validate_rows,
    build_violation_report,
)
from backhaul.operators.joins import union_all
from backhaul.operators.migrations import DeclaredColumn, Migration
from backhaul.plans import command, job
from backhaul.plans.shop.model import (
    MAX_NAME_LENGTH,
    SHOP_TABLE_SPECS,
    read_queued_requests,
    read_shop,
)
from backhaul.scratch import checkpoint, resolve_output_folder
from backhaul.sources import catalog, outputs
from backhaul.sources.databases import get_active_folder, mark_dropped
from backhaul.sources.stored import MigratedTable
from backhaul.sources.tables import (
    SCHEMAS,
    read_validated_table,
    read_table,
    table_path,
)

TITLED_ITEM_COLUMNS = (
    DeclaredColumn("id", "bigint"),
    DeclaredColumn("order_id", "bigint"),
    DeclaredColumn("title", "varchar(64)", renamed_from="product_name"),
    DeclaredColumn("quantity", "bigint"),
    DeclaredColumn("price", "decimal(5,2)"),
    DeclaredColumn("currency", "string", default="CNY"),
)


def _resolve_database_name(out_dir: str, database: str | None) -> str:
    """Return `database`, or a name derived from a hash of `out_dir` so loads to different paths don't collide."""
    return (
        database
        or f"shop_{hashlib.sha256(out_dir.rstrip('/').encode()).hexdigest()[:12]}"
    )


def _register_shop_tables(
    spark: SparkSession, out_dir: str, database: str, create: bool
) -> dict[str, str]:
    """Sync the session catalog with the tables under `out_dir` and return each table's name in the catalog.

    With `create`, missing or dropped tables are created empty.
    """
    catalog.create_database(spark, database, f"{out_dir}/database")
    table_names = {}
    for spec in SHOP_TABLE_SPECS:
        path = f"{out_dir}/tables/{spec.name}"
        catalog.unregister_table(spark, database, spec.name, path)
        if folder := get_active_folder(spark, path, create):
            schema = StructType.fromDDL(SCHEMAS[spec.name])
            table_names[spec.name] = catalog.create_table(
                spark, database, spec, schema, folder
            )
    return table_names


@job
def shop_database_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    database: str | None = None,
) -> DataFrame:
    """Create the shop database and load the rows that satisfy its constraints.

    Returns every input row's outcome: 'loaded', or a quarantine reason such as 'orphan' or 'too_long'. Parent tables
    load first, and a child row must reference a loaded parent. Existing keys are skipped, so a rerun inserts only
    missing rows.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    inputs = {
        spec.name: read_validated_table(spark, data_dir, spec.name)
        for spec in SHOP_TABLE_SPECS
    }
    table_names = _register_shop_tables(
        spark, out_dir, _resolve_database_name(out_dir, database), create=True
    )
    loaded, rejected = {}, {}
    for spec in SHOP_TABLE_SPECS:
        validated = checkpoint(validate_rows(inputs[spec.name], spec, loaded))
        new_rows = validated.where("reason IS NULL").join(
            spark.table(table_names[spec.name]), spec.key, "left_anti"
        )
        new_rows.select(*inputs[spec.name].columns).write.insertInto(
            table_names[spec.name]
        )
        loaded[spec.name] = spark.table(table_names[spec.name])
        rejected[spec.name] = validated.where("reason IS NOT NULL")
    quarantine = outputs.publish_all(rejected, f"{out_dir}/quarantine")
    return union_all(
        [
            df.select(F.lit(name).alias("table_name"), "id", outcome.alias("outcome"))
            for tables, outcome in (
                (loaded, F.lit("loaded")),
                (quarantine, F.col("reason")),
            )
            for name, df in tables.items()
        ]
    )


@command
def list_shop_tables(
    spark: SparkSession, out_dir: str, *, database: str | None = None
) -> DataFrame:
    """List the tables created by `shop_database_load`, excluding dropped ones. Works across sessions."""
    database = _resolve_database_name(out_dir, database)
    _register_shop_tables(spark, out_dir, database, create=False)
    return catalog.list_tables(spark, database)


@command
def drop_shop_tables(
    spark: SparkSession, out_dir: str, *, database: str | None = None
) -> DataFrame:
    """Permanently drop the shop's tables, children first, and list what remains. Their files are never read again."""
    for spec in reversed(SHOP_TABLE_SPECS):
        mark_dropped(spark, f"{out_dir}/tables/{spec.name}")
    return list_shop_tables(spark, out_dir, database=database)


@job
def check_constraints(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Audit the shop's tables and queued writes against their constraints.

    Writes one row per violated constraint and offending id (`seq` for a queued write). The input data is not
    modified.
    """
    customers, orders, items = read_shop(spark, data_dir)
    save_requests = read_queued_requests(spark, data_dir, "save_customer")
    seq_counts = read_table(spark, data_dir, "shop_changes").groupBy("seq").count()
    violations = {
        "change_primary_key": seq_counts.where("count > 1").select("seq"),
        "change_name_not_null": save_requests.where("name IS NULL").select("seq"),
        "change_name_length": save_requests.where(
            F.length("name") > MAX_NAME_LENGTH
        ).select("seq"),
        "change_foreign_key": find_orphans(
            read_queued_requests(spark, data_dir, "save_order"),
            "customer_id",
            customers,
        ).select("seq"),
        "customer_name_unique": find_duplicates(customers, ["name"]).select("id"),
        "order_foreign_key": find_orphans(orders, "customer_id", customers).select(
            "id"
        ),
        "item_foreign_key": find_orphans(items, "order_id", orders).select("id"),
    }
    return outputs.publish(
        build_violation_report(violations),
        f"{resolve_output_folder(spark, out_dir)}/violations",
    )


@job
def export_table_snapshot(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    table: str = "shop_orders",
    schema: str | None = None,
    date_column: str = "order_date",
    month_column: str = "order_month",
    connections: int = 10,
    jdbc_properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Export a snapshot of a live table (orders by default), partitioned by month for analysis.

    `data_dir` is a directory of tables or a `jdbc:` URL, and `schema` declares the columns of a table that has no
    built-in schema. The job fails if the source lacks a declared column. An empty `date_column` leaves the snapshot
    unpartitioned. A rerun overwrites it.
    """
    df = read_validated_table(
        spark, data_dir, table, schema, connections, jdbc_properties
    )
    if date_column:
        df = df.withColumn(month_column, format_year_month(F.col(date_column))).hint(
            "rebalance", month_column
        )
    return outputs.publish(
        df,
        f"{resolve_output_folder(spark, out_dir)}/{table}",
        [month_column] if date_column else [],
    )


def _open_order_items(
    spark: SparkSession, data_dir: str, out_dir: str
) -> MigratedTable:
    return MigratedTable(
        spark, table_path(data_dir, "shop_order_items"), out_dir, "shop_order_items"
    )


@job
def migrate_order_items(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    name: str = "titles_and_currency",
    declared: Sequence[Sequence[object]] = TITLED_ITEM_COLUMNS,
    allow_lossy: bool | None = None,
) -> DataFrame:
    """Idempotently migrate the order lines to a new schema.

    `declared` lists `DeclaredColumn`s or their fields. Potentially lossy changes require `allow_lossy`, which defaults
    to true only for the built-in migration, and `lossy` flags the rows that lost data. A migration whose `name` is
    already in the migration history is skipped. The history is written last and points to the current table, so a
    failure before that write has no effect.
    """
    if allow_lossy is None:
        allow_lossy = declared is TITLED_ITEM_COLUMNS
    migration = Migration.of_columns([DeclaredColumn(*column) for column in declared])
    return _open_order_items(
        spark, data_dir, resolve_output_folder(spark, out_dir)
    ).migrate(name, migration, allow_lossy)


@command
def revert_order_items(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Roll back to the previous table version by removing the latest migration from the history."""
    return _open_order_items(spark, data_dir, out_dir).revert()
