import gzip
import json
import random

import pytest

from backhaul.functions import json_text
from backhaul.operators import documents
from backhaul.operators.documents import Field
from backhaul.plans.documents import people
from backhaul.sources.outputs import read_latest_report, quarantined, read_published
from tests.models import documents as model
from tests.support import assert_rows, collect_rows

PEOPLE = {
    1: {
        "name": "lan",
        "age": 20,
        "address": {"floor": [1.5, None, "岚"]},
        "phone": None,
        "big": 10**25,
    },
    2: {"name": "dong", "age": 21},
    3: {"name": "lan", "hobbies": ["kites"]},
}


@pytest.fixture
def collection(tables):
    tables.add(
        "person_docs",
        [(doc_id, json.dumps(person)) for doc_id, person in PEOPLE.items()],
    )
    return tables.path


def read_stored_documents(spark, out_dir) -> dict:
    return {
        doc_id: json.loads(text)
        for doc_id, text in collect_rows(
            read_published(spark, f"{out_dir}/person_docs")
        )
    }


def test_custom_filters_and_required_matches(spark, collection):
    filters = {
        "other_age": ~Field("age").equals(20),
        "late_name": Field("name").above("k") & Field("hobbies").has("kites"),
    }
    expected = [
        ("other_age", 2, 2, True),
        ("other_age", 3, 2, False),
        ("late_name", 3, 1, True),
    ]
    assert_rows(
        people.find_documents(spark, collection, filters=filters, required=True),
        expected,
    )
    with pytest.raises(LookupError, match="age_as_text"):
        people.find_documents(
            spark,
            collection,
            filters={"age_as_text": Field("age").equals("20")},
            required=True,
        )


def test_large_page_follows_global_sort_order(spark, hostile_dir):
    assert_rows(
        people.page_documents(spark, hostile_dir, skip=0, limit=500),
        model.page_documents(hostile_dir, 0, 500),
    )


def test_patch_preserves_undeclared_fields(spark, collection, out_dir):
    people.patch_first_document(
        spark, collection, out_dir, name="lan", values={"age": 30, "tags": ["new"]}
    )
    stored_docs = read_stored_documents(spark, out_dir)
    assert stored_docs[1].pop("updated_at")
    assert stored_docs == PEOPLE | {1: PEOPLE[1] | {"age": 30, "tags": ["new"]}}
    assert read_latest_report(spark, out_dir) == {
        "matched": 1,
        "changed": 1,
        "doc_id": 1,
    }


def test_patch_preserves_numbers_not_representable_as_doubles(spark, tables, out_dir):
    raw_fields = f'"long":{"1234567" * 6},"huge":1e400,"list":[ 0.10 ]'
    tables.add("person_docs", [(1, f'{{"name":"lan",{raw_fields}}}')])
    people.patch_first_document(spark, tables.path, out_dir, name="lan")
    assert raw_fields in read_published(spark, f"{out_dir}/person_docs").first().doc


def test_deeply_nested_and_large_documents_are_not_marked_corrupt(spark, tables):
    extras = [
        "[" * 1_100 + "]" * 1_100,
        '{"a":' * 1_100 + "1" + "}" * 1_100,
        f'"{"x" * 21_000_000}"',
        "9" * 5_000,
    ]
    raw_docs = [f'{{"name":"n","extra":{extra},"age":25}}' for extra in extras]
    # The last document has a deliberate syntax error in its innermost array.
    tables.add(
        "person_docs", list(enumerate([*raw_docs, raw_docs[0].replace("[]", "[,]")]))
    )
    loaded_df = people.load_person_documents(spark, tables.path).select(
        "outcome", "name", "age"
    )
    assert_rows(loaded_df, [("ok", "n", 25.0)] * 4 + [("corrupt", None, None)])
    assert_rows(people.delete_documents(spark, tables.path).select("doc_id"), [(4,)])
    profile_df = people.document_field_profile(spark, tables.path)
    assert_rows(profile_df.where("field_path = 'age'"), [("age", "number", 4, 4)])
    assert spark.conf.get("spark.sql.variant.allowDuplicateKeys") == "false"


def test_iterative_parser_matches_standard_parser():
    rng, valid_count = random.Random(0), 0
    tokens = [*"{}[],: ", '{"a":', '"b":', '"\\u00e9"', '"\\x"']
    tokens += ["1", "-0.5e3", "01", "true", "null", "[]", "{}", "}", "]"]
    for _ in range(60_000):
        text = rng.choice(["%s", '{"k":[%s]}']) % "".join(
            rng.choices(tokens, k=rng.randint(0, 6))
        )
        if model.parse_json(text) is model.INVALID:
            with pytest.raises(ValueError):
                json_text.truncate_to_depth(text, 9)
        else:
            valid_count += json_text.truncate_to_depth(text, 9) == text
            assert sorted(documents._extract_path_types_iteratively(text)) == sorted(
                documents._extract_path_types(text)
            )
    assert valid_count > 5_000


def test_insert_assigns_ids_and_defaults_idempotently_and_quarantines_invalid_documents(
    spark, collection, out_dir
):
    batch = [
        (7, '{"age": 1e400, "name": null}'),
        (8, " { } "),
        (9, "[1]"),
        (5, '{"age":3,"hobbies":1}'),
    ]
    spark.createDataFrame(batch, "doc_id long, doc string").write.parquet(
        f"{collection}/arrivals.parquet"
    )
    for _ in range(2):
        result_df = people.insert_documents(
            spark, collection, out_dir, batch="arrivals", required=("age", "name")
        )
    expected = [
        (4, 5, "name", '{"name": "bbb","age":3,"hobbies":1}', "bbb"),
        (5, 7, "hobbies", '{"hobbies": [],"age": 1e400, "name": null}', None),
    ]
    assert_rows(result_df.where("doc_id > 3"), expected)
    assert read_latest_report(spark, out_dir) == {"inserted": 2, "last_insert_id": 5}
    rejected_df = quarantined(read_published(spark, f"{out_dir}/person_docs")).select(
        "doc", "reason"
    )
    assert_rows(rejected_df, [(" { } ", "missing_age"), ("[1]", "not_a_json_object")])


def test_replace_first_document_is_idempotent(spark, collection, out_dir):
    for _ in range(2):
        people.replace_first_document(spark, collection, out_dir, name="lan")
    assert read_stored_documents(spark, out_dir) == PEOPLE | {1: {"age": 30}}


def test_delete_reports_deleted_count(spark, collection, out_dir):
    assert_rows(
        people.delete_documents(spark, collection, out_dir).select("doc_id"),
        [(1,), (3,)],
    )
    assert read_latest_report(spark, out_dir) == {"deleted": 1}


@pytest.mark.parametrize(
    "path", ["salary", "students.height", "name.first", "Name", "", "students."]
)
def test_rejects_unknown_field_paths(spark, collection, path):
    with pytest.raises(ValueError, match="no field"):
        people.select_teacher_fields(spark, collection, paths=(path,))


def test_loads_json_lines_and_quarantines_corrupt_records_with_raw_text(
    spark, tmp_path, out_dir
):
    # The second line is deliberately truncated.
    (tmp_path / "people.jsonl.gz").write_bytes(
        gzip.compress(b'{"name": "a", "age": "20"}\r\n{"name": \n\n')
    )
    loaded_df = people.load_person_documents(
        spark, str(tmp_path / "people.jsonl.gz"), out_dir, json_lines=True
    )
    assert_rows(
        loaded_df.select("outcome", "name", "age"),
        [("mistyped", "a", None), ("corrupt", None, None)],
    )
    assert_rows(
        quarantined(read_published(spark, f"{out_dir}/people")).select("doc"),
        [('{"name": ',)],
    )
