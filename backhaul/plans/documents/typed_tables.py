"""Schema inference, column pruning and schema migration for typed, nested tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from backhaul.functions.labels import first_matching_label
from backhaul.operators import inference
from backhaul.operators.migrations import Migration
from backhaul.plans import command, job
from backhaul.scratch import resolve_output_folder
from backhaul.sources.outputs import (
    accepted,
    publish,
    publish_with_quarantine,
    write_report,
)
from backhaul.sources.stored import MigratedTable, read_stored
from backhaul.sources.tables import SCHEMAS, repartition_if_small, table_path
from backhaul.sources.text import read_json_lines, read_json_lines_in_order

# A field's type change is labeled by the first condition it matches.
TYPE_CHANGES = {
    "added": "previous_type IS NULL",
    "conflict": "field_type = 'mixed'",
    "typed": "previous_type = 'null'",
    "widened": "true",
}


def _read_collection(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return repartition_if_small(
        spark.read.schema(SCHEMAS["person_docs"]).parquet(table_path(data_dir, name))
    )


@job
def load_inferred_documents(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    collection: str = "person_docs",
    json_lines: bool = False,
    max_columns: int = inference.MAX_COLUMNS,
    max_depth: int = inference.MAX_DEPTH,
) -> DataFrame:
    """Load any collection into a typed, nested table, with a schema inferred from all of its documents.

    Writes the `documents` table, quarantining rows that are not JSON objects, and the `fields` table, which describes
    every field; the report includes the schema. Fields with conflicting types are stored as variants, as are objects
    that exceed `max_columns` or `max_depth`. Returns every string, number and boolean read back from the output, keyed
    by JSON pointer; the two limits don't affect that result. With `json_lines`, `data_dir` is a JSON Lines file or
    directory.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    raw_docs = (
        read_json_lines(spark, data_dir)
        if json_lines
        else _read_collection(spark, data_dir, collection)
    )
    fields = publish(inference.infer_field_types(raw_docs), f"{out_dir}/fields")
    layout = inference.choose_layout(fields, max_columns, max_depth)
    table = accepted(
        publish_with_quarantine(
            inference.load(raw_docs, layout), f"{out_dir}/documents", "reason"
        )
    )
    write_report(
        spark,
        out_dir,
        schema=layout.data_type().simpleString(),
        documents=table.count(),
    )
    return inference.extract_leaf_values(table, layout, fields)


@job
def document_schema_history(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    collection: str = "person_docs",
    json_lines: bool = False,
    after: int | None = None,
) -> DataFrame:
    """Trace the evolution of a collection's inferred schema and identify the document that caused each change.

    Documents are considered in id order. A change is `added` (new field), `typed` (previously always null), `widened`
    (from integer to any number) or `conflict` (the column becomes a variant). With `after`, only changes from documents
    with a higher id are returned: the schema drift since an earlier load. With `json_lines`, `data_dir` is a JSON Lines
    file or directory, and ids number the non-empty lines. Writes `schema_history` and reports the counts.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    raw_docs = (
        read_json_lines_in_order(spark, data_dir)
        if json_lines
        else _read_collection(spark, data_dir, collection)
    )
    change = first_matching_label(
        {name: F.expr(condition) for name, condition in TYPE_CHANGES.items()}
    ).alias("change")
    history = inference.build_type_history(raw_docs).where(
        F.lit(True) if after is None else F.col("doc_id") > after
    )
    history = history.select(
        "field_path", "doc_id", change, "previous_type", "field_type", "occurrences"
    )
    history = publish(history, f"{out_dir}/schema_history")
    counts = history.agg(
        *(F.count_if(F.col("change") == name).alias(name) for name in TYPE_CHANGES)
    )
    write_report(spark, out_dir, **counts.first().asDict())
    return history


@command
def read_nested_fields(
    spark: SparkSession, data_dir: str, *, fields: tuple[str, ...] = ()
) -> DataFrame:
    """Read selected fields of the table at `data_dir`, such as `document.students.age`, preserving their nesting.

    Paths traverse arrays, and all other columns are pruned from the scan. A path into a variant returns the whole
    variant. Quarantined rows are excluded.
    """
    if not {"verdict", "reason"} <= set(read_stored(spark, data_dir).columns):
        return read_stored(spark, data_dir, fields)
    return accepted(read_stored(spark, data_dir, fields and (*fields, "verdict")))


@command
def migrate_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    *,
    name: str,
    schema: str,
    renames: Mapping[str, str] | None = None,
    defaults: Mapping[str, object] | None = None,
    allow_lossy: bool = False,
) -> DataFrame:
    """Idempotently migrate the table at `data_dir` to a new `schema`, including nested structs, arrays and maps.

    `renames` maps a target field's dotted path to its stored name, and `defaults` maps a new field's path to its value.
    `varchar(n)` truncates text. Changes that could lose data require `allow_lossy`, and `lossy` flags the rows that
    did. A migration whose `name` is already recorded is skipped, and each new one starts from the latest version.
    """
    migration = Migration(StructType.fromDDL(schema), renames or {}, defaults or {})
    return MigratedTable(spark, data_dir, out_dir).migrate(name, migration, allow_lossy)


@command
def revert_table(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Roll back the latest `migrate_table`, restoring the previous table and migration history."""
    return MigratedTable(spark, data_dir, out_dir).revert()
