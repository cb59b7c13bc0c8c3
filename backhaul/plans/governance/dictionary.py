"""Manage a catalog of named databases and build their data dictionary."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backhaul.operators.joins import union_all
from backhaul.plans import command, job
from backhaul.scratch import resolve_output_folder
from backhaul.sources.databases import DatabaseCatalog
from backhaul.sources.outputs import publish
from backhaul.sources.tables import table_path

TABLES_BY_DATABASE = {
    "sales": ("shop_customers", "shop_orders", "shop_order_items"),
    "people": ("person_docs",),
    "inbox": ("shop_changes",),
    "staging": ("shop_changes",),
    "spare": (),
}

_DICTIONARY_SCHEMA = """
    database_name string, table_name string, column_name string, position int, data_type string,
    row_count bigint, null_count bigint"""


def _open_databases(spark: SparkSession, out_dir: str) -> DatabaseCatalog:
    return DatabaseCatalog(spark, f"{out_dir.rstrip('/')}/databases")


def _profile_table(df: DataFrame, database: str, table: str) -> DataFrame:
    """Profile a table in a single pass, returning one data dictionary row per column."""
    renamed = df.toDF(*(f"c{position}" for position in range(1, len(df.columns) + 1)))
    row_count = F.count("*")
    column_stats = (
        F.struct(
            *map(
                F.lit,
                (database, table, field.name, position, field.dataType.simpleString()),
            ),
            row_count,
            row_count - F.count(f"c{position}"),
        )
        for position, field in enumerate(df.schema, 1)
    )
    profile = renamed.agg(
        F.array(*column_stats)
        .cast(f"array<struct<{_DICTIONARY_SCHEMA}>>")
        .alias("columns")
    )
    return profile.select(F.inline("columns"))


@job
def catalog_databases(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    layout: Mapping[str, Sequence[str]] = TABLES_BY_DATABASE,
    drop: tuple[str, ...] = ("staging",),
) -> DataFrame:
    """Store input tables in named databases, drop the temporary databases, and write a data dictionary for the rest.

    `layout` maps each database to its tables, which may have any schema. Returns one row per column of every stored
    table, with its data type, the table's row count and the column's null count.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    catalog = _open_databases(spark, out_dir)
    for database, tables in layout.items():
        catalog.store(
            database,
            {name: spark.read.parquet(table_path(data_dir, name)) for name in tables},
        )
    for database in drop:
        catalog.drop(database)
    profiles = [
        _profile_table(catalog.read(*table_ref), *table_ref)
        for table_ref in catalog.tables()
    ]
    return publish(
        union_all(profiles or [spark.createDataFrame([], _DICTIONARY_SCHEMA)]),
        f"{out_dir}/dictionary",
    )


@command
def list_databases(spark: SparkSession, out_dir: str) -> DataFrame:
    """List the databases created by `catalog_databases`, one row per table."""
    return spark.createDataFrame(
        _open_databases(spark, out_dir).tables(),
        "database_name string, table_name string",
    )


@command
def drop_databases(
    spark: SparkSession, out_dir: str, *, names: tuple[str, ...] = ()
) -> DataFrame:
    """Drop the named databases and their tables, and list the remaining ones."""
    for name in names:
        _open_databases(spark, out_dir).drop(name)
    return list_databases(spark, out_dir)
