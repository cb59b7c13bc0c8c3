import re

from pyspark.sql import functions as F

from backhaul.llm import exact_dedup, queries
from tests.llm.support import collect_sorted_by_id, frame
from tests.support import assert_matches_sql, assert_rows, executed_plans, physical_plan

LONG_TEXT = "word " * 400_000
TEXTS = ["a b", "a \t\r\n\x0b\x0cb", " a b", "A b", "a\u00a0b", None, "", "\n", " "]
TEXTS += [LONG_TEXT + "x", LONG_TEXT + "y", LONG_TEXT + " x"]
EXPECTED_GROUPS = [
    (0, 2),
    (0, 2),
    (2, 1),
    (3, 1),
    (4, 1),
    (5, 2),
    (5, 2),
    (7, 2),
    (7, 2),
    (9, 2),
    (10, 1),
    (9, 2),
]


def test_compares_full_text_even_if_all_digests_collide(spark):
    expected = [
        (keep_id, size, keep_id == doc_id)
        for doc_id, (keep_id, size) in enumerate(EXPECTED_GROUPS)
    ]
    for digest in (exact_dedup.sha256, lambda content: F.length(content) % 2):
        result = exact_dedup.find_exact_duplicates(
            frame(spark, TEXTS), digest=digest, salts=2
        )
        assert collect_sorted_by_id(result, "keep_id", "group_size", "kept") == expected


def test_handles_mix_of_colliding_and_non_colliding_digests(spark):
    result = exact_dedup.find_exact_duplicates(
        frame(spark, ["a", "b", "a", "cc", "cc", "ddd"]), digest=F.length
    )
    assert collect_sorted_by_id(result, "keep_id", "group_size") == [
        (0, 2),
        (1, 1),
        (0, 2),
        (3, 2),
        (3, 2),
        (5, 1),
    ]


def test_skewed_group_uses_salted_aggregation_without_python_udfs(spark):
    docs = spark.range(30_000, numPartitions=12).selectExpr(
        "id AS doc_id", "if(id % 3 = 1, 'hot', string(id)) AS text"
    )
    with executed_plans(spark) as plans:
        result = exact_dedup.find_exact_duplicates(docs, salts=4)
    assert any("salt" in plan for plan in plans) and "content" not in physical_plan(
        result
    )
    assert not re.search(
        "Python|Arrow|Pandas|Window|collect_", " ".join([*plans, physical_plan(result)])
    )
    group_stats = result.groupBy("group_size", "kept").agg(
        F.count("*"), F.min("keep_id")
    )
    assert_rows(
        group_stats,
        [(1, True, 20_000, 0), (10_000, True, 1, 1), (10_000, False, 9_999, 1)],
    )


def test_keeps_one_unmodified_row_per_group_with_duplicate_and_null_ids(spark):
    rows = [
        (2, "a  b", "x"),
        (2, "a  b", "x"),
        (3, "a b", "y"),
        (None, "a b", "z"),
        (None, "c", None),
        (4, None, "w"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, digest string")
    assert_rows(exact_dedup.drop_exact_copies(docs), [rows[0], *rows[4:]])
    result = exact_dedup.find_exact_duplicates(docs).drop("digest")
    duplicates = [
        (2, 2, 4, True),
        (2, 2, 4, True),
        (3, 2, 4, False),
        (None, 2, 4, False),
    ]
    assert_rows(result, [*duplicates, (None, None, 1, True), (4, 4, 1, True)])


def test_tie_breaking_is_independent_of_input_order(spark):
    rows = [(1, "a" + " " * spaces + "b", {"spaces": spaces}) for spaces in range(1, 7)]
    schema = "doc_id long, text string, rank map<string,int>"
    results = [
        exact_dedup.drop_exact_copies(spark.createDataFrame(data, schema)).collect()
        for data in (rows, rows[::-1])
    ]
    assert (
        results[0] == results[1]
        and len(results[0]) == 1
        and tuple(results[0][0]) in rows
    )


def test_query_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        queries.exact_duplicates,
        queries.exact_duplicates(spark, sample_dir),
        sample_dir,
    )
