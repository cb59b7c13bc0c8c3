"""Tests for the change history of inferred schemas. All documents, including malformed ones, are synthetic."""

import gzip
import json

from backhaul.operators import inference
from backhaul.plans.documents.typed_tables import document_schema_history
from backhaul.sources.outputs import read_latest_report
from backhaul.sources.text import read_json_lines_in_order
from tests.models import MODELS
from tests.support import assert_rows, settings
from tests.test_typed_tables import EDGE_CASE_DOCS


def test_each_schema_change_records_its_source_document(spark, tables, out_dir):
    ages = [None, 20, 21, 20.5, 22, "20", "21", True]
    tables.add(
        "person_docs",
        reversed(
            [(doc_id, json.dumps({"age": age})) for doc_id, age in enumerate(ages)]
        ),
    )
    tables.add("person_docs", [(9, '{"a.b": [1, "x"], "a": {"b": []}}')])
    expected = [
        ("$.age", 0, "added", None, "null", 1),
        ("$.age", 1, "typed", "null", "bigint", 3),
        ("$.age", 3, "widened", "bigint", "double", 1),
        ("$.age", 5, "conflict", "double", "mixed", 2),
        ('$["a.b"]', 9, "added", None, "array", 1),
        ('$["a.b"][*]', 9, "added", None, "mixed", 2),
        ("$.a", 9, "added", None, "struct", 1),
        ("$.a.b", 9, "added", None, "array", 1),
    ]
    assert_rows(document_schema_history(spark, tables.path), expected)
    assert_rows(
        document_schema_history(spark, tables.path, out_dir, after=3), expected[3:]
    )
    assert read_latest_report(spark, out_dir) == {
        "added": 4,
        "conflict": 1,
        "typed": 0,
        "widened": 0,
    }


def test_edge_case_field_names_and_values_match_model(spark, tables):
    tables.add("person_docs", enumerate(EDGE_CASE_DOCS))
    assert_rows(
        document_schema_history(spark, tables.path),
        MODELS["document_schema_history"](tables.path),
    )


def test_all_deeply_nested_fields_are_listed_with_bounded_path_length(spark, tables):
    tables.add("person_docs", [(1, '{"a": %s7%s}' % ("[" * 12_000, "]" * 12_000))])
    history_df = document_schema_history(spark, tables.path)
    stats_df = history_df.selectExpr(
        "count(*)", "count_if(field_type = 'bigint')", "max(length(field_path))"
    )
    assert_rows(stats_df, [(12_001, 1, inference.MAX_DISPLAY_PATH_LENGTH + 1)])


def test_json_lines_are_numbered_by_file_and_line_regardless_of_partitioning(
    spark, tmp_path
):
    lines = [json.dumps({"n": i}) for i in range(3_000)]
    (tmp_path / "a.json.gz").write_bytes(gzip.compress("\n".join(lines[:10]).encode()))
    (tmp_path / "b.json").write_text("\n\n".join(lines[10:2_990]))
    (tmp_path / "c.json").write_text("\r\n".join(lines[2_990:]))
    for max_bytes in ("1000", "1g"):
        with settings(
            spark,
            {
                "spark.sql.files.maxPartitionBytes": max_bytes,
                "spark.sql.files.minPartitionNum": "1",
            },
        ):
            assert_rows(
                read_json_lines_in_order(spark, str(tmp_path)), enumerate(lines, 1)
            )
