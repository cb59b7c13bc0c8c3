import itertools
import random
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from backhaul.llm import curriculum, queries
from tests.llm.support import stored, split_words, write_corpus
from tests.support import settings

DOCS = "doc_id long, source string, size long"
SCHEDULES = "source string, weights array<double>"


def expected_targets(sizes: Counter) -> dict:
    """Allocate the total size by weight, iteratively capping each source at three times its own size."""
    weights = {
        name: index % 3 + 1
        for index, name in enumerate(
            sorted(sizes, key=lambda name: (name is None, name))
        )
    }
    capped = {}
    while True:
        uncapped = {
            name: weight for name, weight in weights.items() if name not in capped
        }
        scale = Fraction(sizes.total() - sum(capped.values()), sum(uncapped.values()))
        over_cap = [
            name
            for name, weight in uncapped.items()
            if scale * weight > 3 * sizes[name]
        ]
        if not over_cap:
            return capped | {
                name: float(scale * weight) for name, weight in uncapped.items()
            }
        capped[over_cap[0]] = 3 * sizes[over_cap[0]]


def test_sampled_source_size_is_within_half_a_document_of_target(
    spark, sample_dir, tmp_path
):
    rng = random.Random(0)
    counts = {"big": 300, "B": 3, "é": 25, "🙂": 12, "\uffff": 40, "": 20, None: 30}
    sources = [name for name, count in counts.items() for _ in range(count)]
    rows = [
        (doc_id, "w\t" * rng.randint(0, 30), None, name)
        for doc_id, name in enumerate(sources)
    ]
    rows += [
        (-1, None, None, "silent"),
        (-2, " ", None, "big"),
        (None, "a b", None, "big"),
        rows[0],
    ]
    for data_dir in (sample_dir, write_corpus(tmp_path, documents=rows)):
        docs, sizes, sampled_sizes = stored(data_dir, "documents"), Counter(), Counter()
        for doc in docs:
            sizes[doc["source"]] += len(split_words(doc["text"]))
        targets, docs_by_id = expected_targets(sizes), {
            doc["doc_id"]: doc for doc in docs
        }
        actual = queries.source_mix(spark, data_dir).collect()
        assert Counter(row.doc_id for row in actual) == Counter(
            doc["doc_id"] for doc in docs
        )
        for row in actual:
            source = docs_by_id[row.doc_id]["source"]
            assert (row.size, row.source_size) == (
                len(split_words(docs_by_id[row.doc_id]["text"])),
                sizes[source],
            )
            assert row.target == pytest.approx(targets[source]) and row.taken in [
                row.size * n for n in range(4)
            ]
            sampled_sizes[source] += row.taken
        for source, target in targets.items():
            max_doc_size = max(
                row.size for row in actual if docs_by_id[row.doc_id]["source"] == source
            )
            assert abs(sampled_sizes[source] - target) <= max_doc_size / 2


def test_training_order_follows_schedules_regardless_of_partitioning(spark):
    cdfs = {
        "rising": lambda time: time**2,
        "falling": lambda time: 2 * time - time**2,
        "flat": lambda time: time,
        "late": lambda time: max(0, 2 * time - 1) ** 2,
    }
    weights = {
        "rising": [0.0, 2.0],
        "falling": [2.0, 0.0],
        "flat": [1.0],
        "late": [None, -1.0, 4.0],
        "absent": [9.0],
    }
    schedules = spark.createDataFrame(list(weights.items()), SCHEDULES)
    docs = spark.createDataFrame(
        [(doc_id, [*cdfs, "unscheduled"][doc_id % 5], 10) for doc_id in range(1_000)],
        DOCS,
    )

    mix_plan = curriculum.plan_mix(docs, schedules, budget_share=1.6)
    ordered = curriculum.expand_to_training_order(mix_plan, step_col="step").collect()
    assert [row.step for row in ordered] == list(range(1, 1_601))
    assert Counter((row.source, row.epoch) for row in ordered) == dict.fromkeys(
        itertools.product(cdfs, (0, 1)), 200
    )
    source_counts = Counter()
    for prev_row, row in zip([ordered[0], *ordered], ordered):
        assert prev_row.position <= row.position
        assert 400 * cdfs[row.source](row.position) == pytest.approx(
            source_counts[row.source] + 0.5
        )
        source_counts[row.source] += 1

    repartitioned = curriculum.expand_to_training_order(
        curriculum.plan_mix(docs.repartition(3), schedules, budget_share=1.6)
    ).collect()
    assert [row.doc_id for row in repartitioned] == [row.doc_id for row in ordered]


def test_skewed_source_is_balanced_and_positions_are_independent_of_partition_count(
    spark,
):
    docs = spark.range(6_000, numPartitions=2).selectExpr(
        "id AS doc_id", "'hot' AS source", "id % 7 AS size"
    )
    schedules = spark.sql("SELECT 'hot' AS source, array(1D, 3D) AS weights")
    positions = []
    for num_partitions in (2, 32):
        conf = {
            "spark.sql.shuffle.partitions": str(num_partitions),
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
        with settings(spark, conf):
            rows = (
                curriculum.plan_mix(docs, schedules)
                .withColumn("task", F.spark_partition_id())
                .collect()
            )
        partition_sizes = Counter(row.task for row in rows)
        assert (
            len(partition_sizes) == num_partitions
            and max(partition_sizes.values()) < 3 * len(rows) / num_partitions
        )
        positions.append({row.doc_id: row.positions for row in rows})
    assert positions[0] == positions[1]
