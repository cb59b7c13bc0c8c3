"""Manage databases and typed tables in the session catalog."""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from backhaul.operators.constraints import TableSpec
from backhaul.sources import folders


def _quote_identifier(*parts: str) -> str:
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def _build_location_clause(spark: SparkSession, path: str) -> str:
    uri = folders.resolve_uri(spark, path, create=True)
    return "LOCATION '" + uri.replace("\\", "\\\\").replace("'", "\\'") + "'"


def create_database(spark: SparkSession, database: str, path: str) -> None:
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)} {_build_location_clause(spark, path)}"
    )


def create_table(
    spark: SparkSession, database: str, spec: TableSpec, schema: StructType, path: str
) -> str:
    """Create an external Parquet table if it does not exist and return its name. Spark enforces varchar lengths."""
    column_types = {field.name: field.dataType.simpleString() for field in schema}
    column_types |= {
        column: f"varchar({max_length})"
        for column, max_length in spec.max_lengths.items()
    }
    columns_ddl = ", ".join(
        f"{_quote_identifier(column)} {data_type}"
        for column, data_type in column_types.items()
    )
    table = _quote_identifier(database, spec.name)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({columns_ddl}) USING parquet {_build_location_clause(spark, path)}"
    )
    spark.catalog.refreshTable(table)
    return table


def list_tables(spark: SparkSession, database: str) -> DataFrame:
    tables_df = spark.sql(f"SHOW TABLES IN {_quote_identifier(database)}")
    return tables_df.where("NOT isTemporary").selectExpr("tableName AS table_name")


def unregister_table(spark: SparkSession, database: str, name: str, root: str) -> None:
    """Drop a table from the catalog if it is an external table located under `root`. Its data files are kept."""
    table = _quote_identifier(database, name)
    if spark.catalog.tableExists(table) and folders.exists(spark, root):
        metadata = json.loads(
            spark.sql(f"DESCRIBE EXTENDED {table} AS JSON").first()[0]
        )
        if metadata["type"] == "EXTERNAL" and metadata["location"].startswith(
            f"{folders.resolve_uri(spark, root)}/"
        ):
            spark.sql(f"DROP TABLE {table}")
