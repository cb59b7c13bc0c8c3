"""Load, query, update and reshape the collection of person documents."""

import json
from collections.abc import Callable, Mapping
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from backhaul.functions import json_text, json_values
from backhaul.operators import documents
from backhaul.operators.changes import delete_where, update_where
from backhaul.operators.documents import Field
from backhaul.operators.finders import find_by
from backhaul.plans import job
from backhaul.scratch import checkpoint, resolve_output_folder
from backhaul.sources.outputs import (
    accepted,
    publish,
    publish_with_quarantine,
    write_report,
)
from backhaul.sources.tables import (
    SCHEMAS,
    read_table,
    repartition_if_small,
    table_path,
)
from backhaul.sources.text import read_json_lines

PERSON_SCHEMA = "name string, age double, phone string, hobbies array<string>"
PERSON_DEFAULTS = {"name": "bbb", "hobbies": []}
TEACHER_SCHEMA = """
    id string, name string, age int, subject array<string>,
    students array<struct<id:string, name:string, sex:boolean, age:int>>"""


def _read_collection(
    spark: SparkSession, data_dir: str, mentioning: str | None = None
) -> DataFrame:
    """Read the collection, optionally prefiltered to rows that may contain `mentioning`, literally or escaped."""
    df = read_table(spark, data_dir, "person_docs")
    text = F.col("doc")
    return repartition_if_small(
        df
        if mentioning is None
        else df.where(text.contains(mentioning) | text.contains("\\"))
    )


def _read_searchable_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the collection with `parsed` for `Field` filters and the schema's typed columns for SQL filters."""
    return documents.parse(_read_collection(spark, data_dir)).select(
        "*", *documents.extract_typed_fields(StructType.fromDDL(PERSON_SCHEMA))
    )


def _to_condition(predicate: str | Column) -> Column:
    return F.expr(predicate) if isinstance(predicate, str) else predicate


def build_standard_filters() -> dict[str, Column]:
    """Build the default filters, one of each kind."""
    age, name = Field("age"), Field("name")
    return {
        "eq": age.equals(20),
        "ne": ~age.equals(20),
        "in": age.among(20, 21),
        "lt": age.below(20),
        "lte": age.at_most(20),
        "and": age.at_least(20) & name.matches("dong[0-9]"),
        "or": age.above(20) | name.matches("don"),
        "has": Field("hobbies").has("kites"),
    }


@job
def load_person_documents(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    schema: str = PERSON_SCHEMA,
    json_lines: bool = False,
) -> DataFrame:
    """Load schemaless documents into a typed table.

    Returns one row per input row, with an `outcome`. A field of the wrong type becomes null and marks the row as
    'mistyped'. Text that is not a JSON object is marked 'corrupt' and quarantined. With `json_lines`, `data_dir` is a
    JSON Lines file or directory.
    """
    collection = (
        read_json_lines(spark, data_dir)
        if json_lines
        else _read_collection(spark, data_dir)
    )
    is_corrupt = F.col("outcome") == "corrupt"
    typed = documents.load_typed(collection, StructType.fromDDL(schema))
    typed = typed.withColumns(
        {
            "reason": F.when(is_corrupt, "not_a_json_object"),
            "doc": F.when(is_corrupt, F.col("doc")),
        }
    )
    return publish_with_quarantine(
        typed, f"{resolve_output_folder(spark, out_dir)}/people", "reason"
    ).drop("doc", "reason", "verdict")


@job
def insert_documents(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    collection: str = "person_docs",
    batch: str = "person_docs",
    defaults: Mapping[str, object] = PERSON_DEFAULTS,
    required: tuple[str, ...] = (),
) -> DataFrame:
    """Append the documents in the `batch` table to the `collection` table, with generated ids and defaults.

    New ids are assigned sequentially in order of the original ids, which are kept as `source_id`. `defaulted` lists the
    missing fields that were filled in; all other text is preserved. A row that is not a JSON object, or lacks a
    `required` field, is quarantined without consuming an id. The whole collection is rewritten and returned, so reruns
    are idempotent.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    reader = spark.read.schema(SCHEMAS["person_docs"])
    existing, incoming = (
        reader.parquet(table_path(data_dir, name)) for name in (collection, batch)
    )
    validated = documents.insert(
        existing, repartition_if_small(incoming), defaults, required
    )
    stored = accepted(
        publish_with_quarantine(validated, f"{out_dir}/{collection}", "reason")
    )
    inserted_count, last_id = (
        stored.where("source_id IS NOT NULL")
        .selectExpr("count(*)", "max(doc_id)")
        .first()
    )
    write_report(spark, out_dir, inserted=inserted_count, last_insert_id=last_id)
    name = json_values.get_string_field(F.col("parsed"), "name").alias("name")
    return documents.parse(repartition_if_small(stored)).select(
        "doc_id", "source_id", "defaulted", "doc", name
    )


@job
def find_documents(
    spark: SparkSession,
    data_dir: str,
    *,
    filters: Mapping[str, str | Column] | None = None,
    required: bool = False,
) -> DataFrame:
    """Search the collection with several named filters at once.

    Returns one row per filter and matching document, with the filter's match count and a flag on its lowest id. A
    filter is either built with `Field` or is a SQL predicate over the schema's fields, such as 'age > 20'. If
    `required` is set, a filter with no matches raises an error.
    """
    conditions = {
        name: _to_condition(predicate)
        for name, predicate in (filters or build_standard_filters()).items()
    }
    return documents.find(
        _read_searchable_documents(spark, data_dir), conditions, required
    )


@job
def page_documents(
    spark: SparkSession,
    data_dir: str,
    *,
    sort: tuple[str, ...] = ("-age", "name"),
    skip: int = 1,
    limit: int = 2,
) -> DataFrame:
    """Return one page of a sorted list of people, with the total count.

    A leading '-' makes a sort key descending. Missing and mistyped values sort lowest, and `doc_id` breaks ties.
    """
    pruned_schema = documents.prune_schema(
        StructType.fromDDL(PERSON_SCHEMA),
        ["name", "age", *(key.lstrip("-") for key in sort)],
    )
    people = documents.documents(_read_collection(spark, data_dir)).select(
        "doc_id", *documents.extract_typed_fields(pruned_schema)
    )
    page = find_by(checkpoint(people), {}, [*sort, "doc_id"], skip, limit)
    return page.select("doc_id", "position", "name", "age", "total_count")


def _rewrite_first_match(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    name: str,
    rewrite: Callable[[str], str],
) -> DataFrame:
    """Rewrite the first document matching `name`, publish the collection and summarize the written documents.

    The match is selected from the unmodified input, so a rerun always updates the same document.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    matched_id, text = documents.find_first_match(
        _read_collection(spark, data_dir, mentioning=name), Field("name").equals(name)
    )
    is_match = F.col("doc_id").eqNullSafe(matched_id)
    new_text = F.lit(text and rewrite(text))
    stored = publish(
        update_where(
            read_table(spark, data_dir, "person_docs"), is_match, {"doc": new_text}
        ),
        f"{out_dir}/person_docs",
    )
    write_report(
        spark,
        out_dir,
        matched=int(matched_id is not None),
        changed=int(matched_id is not None),
        doc_id=matched_id,
    )
    parsed = F.col("parsed")
    return documents.documents(repartition_if_small(stored)).select(
        "doc_id",
        json_values.get_string_field(parsed, "name").alias("name"),
        json_values.get_number_field(parsed, "age").alias("age"),
        F.array_join(
            F.sort_array(F.map_keys(json_values.object_to_map(parsed))), ","
        ).alias("field_names"),
        is_match.alias("changed"),
    )


@job
def patch_first_document(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    name: str = "蔺槐渚",
    values: Mapping[str, object] | None = None,
) -> DataFrame:
    """Update selected fields of one person's document and set its `updated_at` timestamp.

    The target is the lowest `doc_id` matching `name`, and the default update sets the age to 30. Returns every
    document's name, age and field names as written.
    """
    updates = {
        **({"age": 30} if values is None else values),
        "updated_at": datetime.now(UTC).isoformat(),
    }
    return _rewrite_first_match(
        spark, data_dir, out_dir, name, lambda text: json_text.set_fields(text, updates)
    )


@job
def replace_first_document(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    name: str = "蔺槐渚",
    document: Mapping[str, object] | None = None,
) -> DataFrame:
    """Replace one person's entire document, keeping its id.

    The target is the lowest `doc_id` matching `name`, and the default document contains only an age of 30. Returns
    every document's name, age and field names as written.
    """
    text = json.dumps(
        {"age": 30} if document is None else dict(document), ensure_ascii=False
    )
    return _rewrite_first_match(spark, data_dir, out_dir, name, lambda _: text)


@job
def delete_documents(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    condition: str | Column = "age > 20",
) -> DataFrame:
    """Write the collection without the documents that match a filter.

    The filter has the same form as in `find_documents`. All other rows, including corrupt ones, are preserved
    unchanged and returned.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    remaining = delete_where(
        _read_searchable_documents(spark, data_dir),
        F.col("parsed").isNotNull() & _to_condition(condition),
    )
    stored = publish(remaining.select("doc_id", "doc"), f"{out_dir}/person_docs")
    write_report(
        spark,
        out_dir,
        deleted=read_table(spark, data_dir, "person_docs").count() - stored.count(),
    )
    return stored


@job
def select_teacher_fields(
    spark: SparkSession,
    data_dir: str,
    *,
    paths: tuple[str, ...] = ("name", "subject", "students.name", "students.age"),
) -> DataFrame:
    """Select the dotted field `paths` from each teacher document.

    A teacher is a document with a `students` array. Arrays keep their length and order, with null for elements of
    the wrong type. A path that is not in the schema raises an error.
    """
    pruned_schema = documents.prune_schema(StructType.fromDDL(TEACHER_SCHEMA), paths)
    candidates = documents.parse(
        _read_collection(spark, data_dir, mentioning="students")
    )
    teachers = candidates.where(
        json_values.elements(Field("students").value).isNotNull()
    )
    return teachers.select("doc_id", *documents.extract_typed_fields(pruned_schema))


@job
def students_by_teacher(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the teachers' `students` arrays into a flat table.

    Returns one row per student object. `position` is its 1-based array index; non-object elements count towards the
    index but produce no row.
    """
    teachers = select_teacher_fields(spark, data_dir, paths=("name", "students"))
    exploded = teachers.select(
        "doc_id", "name", F.posexplode("students").alias("index", "student")
    )
    return exploded.where("student IS NOT NULL").selectExpr(
        "doc_id",
        "index + 1 AS position",
        "name AS teacher_name",
        "student.id AS student_id",
        "student.name AS student_name",
        "student.sex",
        "student.age",
    )


@job
def document_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and types in a schemaless collection.

    Returns one row per field path, such as `students[].age`, and JSON type, with its value count and document
    count.
    """
    return documents.profile_fields(_read_collection(spark, data_dir))
