import random

import pytest
from pyspark.errors import PySparkException

from backhaul.llm import neighbours, queries
from tests.llm.support import write_corpus
from tests.support import assert_matches_sql, assert_rows

SCHEMA = "vec_id long, vector array<long>"


def brute_force_knn(
    query_rows: list[tuple], data_rows: list[tuple], k: int
) -> list[tuple]:
    results = []
    for query_id, query in query_rows:
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in data_rows
            if vec_id != query_id
        ]
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        ]
    return results


def search(spark, query_rows: list[tuple], data_rows: list[tuple], k: int, **options):
    return neighbours.top_k_join(
        *(spark.createDataFrame(rows, SCHEMA) for rows in (query_rows, data_rows)),
        k,
        **options,
    )


def test_handles_ties_skew_and_unequal_norms_across_blocks(spark):
    rng = random.Random(0)
    vectors = [
        [rng.randint(-3, 3) * rng.choice([1, 1, 5]) for _ in range(4)]
        for _ in range(800)
    ]
    vectors += [[9, 9, -9, 9]] * 400 + [[0, 0, 0, 0]] * 20
    rng.shuffle(vectors)
    rows = list(enumerate(vectors))
    assert_rows(
        search(spark, rows[::7], rows, 5, query_block=40, data_block=300),
        brute_force_knn(rows[::7], rows, 5),
    )


def test_clustered_rows_are_replicated_only_to_candidate_groups(spark, monkeypatch):
    rng = random.Random(1)
    rows = [
        (i, [1_000 * (axis == i % 8) + rng.randint(-5, 5) for axis in range(8)])
        for i in range(4_000)
    ]
    original_replicate = neighbours._replicate
    replicas = {}
    monkeypatch.setattr(
        neighbours,
        "_replicate",
        lambda *args, own, every: replicas.setdefault(
            own, original_replicate(*args, own, every)
        ),
    )
    assert_rows(
        search(spark, rows[::25], rows, 3, query_block=20),
        brute_force_knn(rows[::25], rows, 3),
    )
    assert replicas["query"].select("group").distinct().count() >= 8
    assert replicas["data"].count() < 3 * len(rows)


def test_edge_case_rows_and_scores_beyond_double_precision(spark):
    valid_rows = [
        (1, [2**30 + 1, 1]),
        (2, [2**30 + 1]),
        (3, []),
        (4, [2**30 + 1, 1, 5]),
    ]
    valid_rows += [valid_rows[0], (2, [2**30 + 2])]
    rows = [*valid_rows, (None, [1]), (5, None), (6, [1, None])]
    assert_rows(
        search(spark, rows, rows, 20), brute_force_knn(valid_rows, valid_rows, 20)
    )
    with pytest.raises(PySparkException, match="64 bits"):
        search(spark, [(1, [2**40])], [(2, [2**40])], 1).collect()


def test_duplicate_self_matches_do_not_displace_candidates(spark):
    rows = [
        *[(0, [90, 1])] * 300,
        *((i, [i % 50 - 40, i % 7]) for i in range(1, 400)),
        (1, [57, 0]),
    ]
    assert_rows(
        search(spark, rows[298:302], rows, 3), brute_force_knn(rows[298:302], rows, 3)
    )


def test_large_norm_vector_does_not_raise_if_returned_scores_fit_int64(spark):
    rows = [
        (0, [64 * 10**8, 1]),
        (1, [-64 * 10**8, 0]),
        *((i, [i, 3]) for i in range(2, 9)),
    ]
    assert_rows(search(spark, rows, rows, 2), brute_force_knn(rows, rows, 2))


def test_query_matches_reference_sql(spark, sample_dir, tmp_path):
    edge_cases = [
        (0, [0.5, -0.01]),
        (1, None),
        (2, [float("nan"), 1]),
        (20, [float("inf"), 0]),
        (3, [None, 1]),
        (40, [-1, 1]),
    ]
    for data_dir in (sample_dir, write_corpus(tmp_path, embeddings=edge_cases)):
        assert_matches_sql(
            queries.nearest_embeddings,
            queries.nearest_embeddings(spark, data_dir),
            data_dir,
        )
