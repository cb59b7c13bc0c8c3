"""Ad hoc queries: equality lookups and parameterized SQL."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from backhaul.operators.finders import find_by
from backhaul.plans import job
from backhaul.sources.tables import SCHEMAS, read_table

SINGLE_UNIT_FILTER = {"quantity": 1}
LARGE_ORDERS_SQL = """
    SELECT customer_id, count(*) AS order_count, count_if(total_amount >= ?) AS large_orders
    FROM {shop_orders} GROUP BY customer_id
"""


@job
def find_rows_by(
    spark: SparkSession,
    data_dir: str,
    *,
    table: str = "shop_order_items",
    where: Mapping[str, object] = SINGLE_UNIT_FILTER,
    sort: tuple[str, ...] = ("-price", "id"),
    skip: int = 0,
    limit: int | None = None,
    required: bool = False,
) -> DataFrame:
    """Look up rows in any input table using equality filters.

    Results are sorted and paginated, and include their `position` and the `total_count` of matches. Prefix a sort key
    with '-' for descending order. Use `limit=1` to fetch a single row, and `required` to fail if there is none.
    """
    return find_by(
        read_table(spark, data_dir, table), where, sort, skip, limit, required
    )


@job
def run_statement(
    spark: SparkSession,
    data_dir: str,
    *,
    statement: str = LARGE_ORDERS_SQL,
    values: Sequence[object] = (1000,),
) -> DataFrame:
    """Run a parameterized SQL query, binding `values` to its `?` placeholders.

    Reference input tables by name in braces. Bound values are never parsed as SQL, so they are safe from SQL injection.
    """
    tables = {
        name: read_table(spark, data_dir, name)
        for name in SCHEMAS
        if f"{{{name}}}" in statement
    }
    return spark.sql(statement, args=list(values), **tables)
