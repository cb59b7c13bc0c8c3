"""Tests for schema inference, column pruning and nested migrations. All documents, valid or malformed, are synthetic."""

import json
import re

import pytest
from pyspark.sql.types import StructType

from backhaul import cli
from backhaul.operators.migrations import Migration
from backhaul.plans.documents import typed_tables
from backhaul.sources.outputs import (
    read_latest_report,
    iter_committed_versions,
    quarantined,
    read_published,
)
from tests.models import MODELS
from tests.support import assert_rows, physical_plan, collect_rows, settings

EDGE_CASE_DOCS = [
    '{"name": "a", "Name": 1, "": true, "a/b~c.d": 1.5, "`\'\\"": [], "empty": {}, "none": null, "doc_id": "x"}',
    '{"n": 1, "n": 9223372036854775807, "big": 9223372036854775808, "whole": 20.0, "power": 1e2, "_": 1}',
    '{"grid": [[1, null], null, [], [2]], "list": [{"a": 1}, null, {"A": 2}], "odd": [1, "1", {"x": [true, 0.1]}]}',
    '{"either": {"deep": {"k": 1e999}}, "whole": 3, "ids": {"u1": {"n": 1}, "u2": {"n": [1]}}}',
    '{"either": "text", "ids": {"u1": {"n": 2.5}, "u2": {"n": {"m": 2}}, "u3": {"n": 3}}}',
    '{"either": 1e999}',
    '{"cut": ',
    '{"nan": NaN}',
    "[1]",
    None,
]
NESTED_SCHEMA = """id long, home struct<city:string, floor:long>,
    pupils array<struct<name:string, age:long, marks:map<string,long>>>"""
NESTED_ROWS = [
    (1, ("Ulm", None), [("Al", 7, {"art": 1}), None, ("Al", 7, None)]),
    (2, None, None),
    (3, ("Rye", 2), []),
    (4, (None, None), [("Bo😀😀", None, {})]),
    (5, None, [(None, 2**31, None)]),
    (6, None, [(None, None, {"art": 300})]),
]
EVOLVED_NESTED_TABLE = {
    "name": "second",
    "schema": """id long, home struct<land:string, city:string>,
        pupils array<struct<age:int, called:varchar(3), marks:map<string,tinyint>, name:boolean>>""",
    "renames": {"pupils.called": "name"},
    "defaults": {"home.land": "CN", "pupils.name": True},
}


@pytest.fixture
def trees(spark, tmp_path) -> str:
    spark.createDataFrame(NESTED_ROWS, NESTED_SCHEMA).write.parquet(
        str(tmp_path / "trees")
    )
    return str(tmp_path / "trees")


@pytest.mark.parametrize(
    "limits", [{}, {"max_depth": 1}, {"max_columns": 21}, {"max_columns": 3}]
)
def test_inference_preserves_values_with_special_field_names_and_type_conflicts(
    spark, tables, limits
):
    tables.add("person_docs", enumerate(EDGE_CASE_DOCS))
    result_df = typed_tables.load_inferred_documents(spark, tables.path, **limits)
    assert_rows(result_df, MODELS["load_inferred_documents"](tables.path))


def test_inference_preserves_deeply_nested_values(spark, tables):
    nested_docs = [
        '{"a": %s7%s, "b": true}' % ("[" * depth, "]" * depth)
        for depth in (500, 30_000)
    ]
    tables.add(
        "person_docs", [(0, nested_docs[0].replace('"a"', '"c"')), (1, nested_docs[1])]
    )
    result_df = typed_tables.load_inferred_documents(spark, tables.path).select(
        "pointer", "field_type", "number_value"
    )
    leaves = [("/c" + "/0" * 500, "bigint", 7.0), ("/a" + "/0" * 30_000, "bigint", 7.0)]
    assert_rows(result_df, leaves + [("/b", "boolean", None)] * 2)


def test_json_lines_schema_is_inferred_from_all_rows_and_reads_are_pruned(
    spark, tmp_path, out_dir
):
    lines = [
        json.dumps({"id": key, "pets": [{"name": "Rex", "age": 3}]})
        for key in range(5_000)
    ]
    lines += ["{oops", '{"id": "x", "pets": [{"age": 0.5}], "last": true}']
    (tmp_path / "pets.json").write_text("\n".join(lines))
    typed_tables.load_inferred_documents(
        spark, str(tmp_path / "pets.json"), out_dir, json_lines=True
    )
    schema = (
        "struct<id:variant,pets:array<struct<age:double,name:string>>,last:boolean>"
    )
    assert read_latest_report(spark, out_dir) == {"schema": schema, "documents": 5_001}
    assert_rows(
        quarantined(read_published(spark, f"{out_dir}/documents")).select("raw_text"),
        [("{oops",)],
    )
    ages_df = typed_tables.read_nested_fields(
        spark, f"{out_dir}/documents", fields=("document.pets.age",)
    )
    assert (
        "ReadSchema: struct<document:struct<pets:array<struct<age:double>>>>"
        in physical_plan(ages_df)
    )
    assert_rows(ages_df.select("document.pets.age"), [([3.0],)] * 5_000 + [([0.5],)])


def test_nested_read_prunes_unselected_fields_and_preserves_structure(spark, trees):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        pruned_df = typed_tables.read_nested_fields(
            spark, trees, fields=("pupils.age", "home.floor")
        )
        read_schemas = re.findall(r"ReadSchema: (\S+)", physical_plan(pruned_df))
    assert read_schemas == [
        "struct<pupils:array<struct<age:bigint>>,home:struct<floor:bigint>>"
    ]
    expected = [
        (pupils and [pupil and pupil[1:2] for pupil in pupils], home and home[1:])
        for _, home, pupils in NESTED_ROWS
    ]
    assert_rows(pruned_df, expected)
    with pytest.raises(ValueError, match="pupils.height"):
        typed_tables.read_nested_fields(spark, trees, fields=("pupils.height",))


def test_nested_migration_enforces_allow_lossy_and_is_idempotent_and_reversible(
    spark, trees, out_dir
):
    expected_error = (
        "drop home.floor, narrow pupils.age, narrow pupils.called, narrow pupils.marks"
    )
    with pytest.raises(ValueError, match=expected_error):
        typed_tables.migrate_table(spark, trees, out_dir, **EVOLVED_NESTED_TABLE)
    for _ in range(2):
        migrated_df = typed_tables.migrate_table(
            spark, trees, out_dir, allow_lossy=True, **EVOLVED_NESTED_TABLE
        )
    expected = [
        (
            1,
            ("CN", "Ulm"),
            [(7, "Al", [("art", 1)], True), None, (7, "Al", None, True)],
            False,
        ),
        (2, None, None, False),
        (3, ("CN", "Rye"), [], True),
        (4, ("CN", None), [(None, "Bo😀", [], True)], True),
        (5, None, [(None, None, None, True)], True),
        (6, None, [(None, None, [("art", None)], True)], True),
    ]
    assert_rows(migrated_df, expected)
    assert len(list(iter_committed_versions(spark, f"{out_dir}/table"))) == 1
    (entry,) = read_latest_report(spark, out_dir)["migrations"]
    changes = {(change["kind"], change["column"]) for change in entry["changes"]}
    assert changes >= {
        ("add", "home.land"),
        ("rename", "pupils.called"),
        ("add", "pupils.name"),
        ("reorder", "pupils"),
    }
    assert_rows(
        typed_tables.revert_table(spark, trees, out_dir),
        collect_rows(spark.read.parquet(trees)),
    )
    assert read_latest_report(spark, out_dir) == {"migrations": []}


@pytest.mark.parametrize(
    "schema, renames, expected",
    [
        ("pair struct<b:long, a:long>", {}, ((2, 1), False)),
        ("pair struct<a:int, b:int>", {"pair.a": "b", "pair.b": "a"}, ((2, 1), False)),
        (
            "duo struct<c:string, b:int>",
            {"duo": "pair", "duo.c": "a"},
            (("1", 2), False),
        ),
        ("pair string", {}, ('{"a":1,"b":2}', False)),
        ("pair array<int>", {}, (None, True)),
    ],
)
def test_migration_resolves_fields_by_name_not_position(
    spark, schema, renames, expected
):
    df = spark.sql("SELECT named_struct('a', 1, 'b', 2) AS pair")
    assert_rows(
        Migration(StructType.fromDDL(schema), renames).apply(
            df, allow_lossy=expected[-1]
        ),
        [expected],
    )


def test_migration_rejects_unknown_field_paths_and_missing_options(spark):
    with pytest.raises(ValueError, match="pair.c"):
        Migration(StructType.fromDDL("pair struct<a:int>"), defaults={"pair.c": 1})
    with pytest.raises(SystemExit):
        cli.build_parser().parse_args(
            ["migrate_table", "--input", "a", "--output", "b", "--name", "c"]
        )
