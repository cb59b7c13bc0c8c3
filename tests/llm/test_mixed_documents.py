"""Test the training order of mixed documents against a reference that sorts full rows. All texts are synthetic."""

import random
import re
from collections import Counter

import pytest

from backhaul.llm import curriculum
from backhaul.llm.corpus import build_ramp_schedules
from tests.llm.support import generate_prose
from tests.support import collect_rows, settings

RNG = random.Random(0)
SCHEMA = "doc_id long, source string, text string"
SOURCES = ["hot"] * 6 + ["a", "b", None]
ROWS = [
    (i, RNG.choice([*SOURCES, f"lone{i}"]), generate_prose(RNG, RNG.randrange(40)))
    for i in range(900)
]


def mixed(docs):
    return curriculum.mix_documents(
        docs, build_ramp_schedules(docs), curriculum.word_count("text")
    )


def collect_in_training_order(docs) -> list[tuple]:
    plan_df = curriculum.plan_mix(
        docs.withColumn("size", curriculum.word_count("text")),
        build_ramp_schedules(docs),
    )
    return collect_rows(
        curriculum.expand_to_training_order(plan_df).select(*docs.columns)
    )


@pytest.mark.parametrize(("broadcast_limit", "shuffles"), [("10MB", 1), ("-1", 2)])
def test_order_matches_mix_plan_and_texts_are_shuffled_once_with_broadcast_join(
    spark, capsys, broadcast_limit, shuffles
):
    docs = spark.createDataFrame(ROWS, SCHEMA).checkpoint(eager=False)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        result_df = mixed(docs)
        result_df.explain("formatted")
        assert collect_rows(result_df) == collect_in_training_order(docs)
    assert (
        len(re.findall(r"\) Exchange\nInput .*\brow#", capsys.readouterr().out))
        == shuffles
    )


def test_duplicate_rows_and_rows_with_equal_id_and_size_are_not_deduplicated(spark):
    tied_rows = [(None, "tied", f"text {i}") for i in range(30)]
    docs = spark.createDataFrame(
        [
            *ROWS[:200],
            *[(7, "hot", "said again")] * 400,
            *tied_rows,
            (None, None, None),
        ],
        SCHEMA,
    )
    actual = collect_rows(mixed(docs))
    expected = collect_in_training_order(docs)
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert Counter(actual) == Counter(expected) and all(
        actual.count(row) == 3 for row in tied_rows
    )
