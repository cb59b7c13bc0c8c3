"""Test the pipeline end to end, and every query on empty and dirty input tables. All texts are synthetic."""

import random
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pytest

import corpus_pipeline
from backhaul.llm import queries
from backhaul.llm.corpus import read_corpus_table
from backhaul.scratch import materialize
from tests.llm.support import CONFLICTING_COLUMN_NAMES, generate_prose, write_corpus
from tests.support import records, collect_rows, settings

RNG = random.Random(0)
HIGH_QUALITY_DOCS = [
    (doc_id, generate_prose(RNG, 150), "en", ["a", "b", None][doc_id % 3], 1)
    for doc_id in range(60)
]
LOW_QUALITY_DOCS = [
    (doc_id, "BUY!! NOW!! " * (doc_id - 50), "en", "a", None)
    for doc_id in range(60, 90)
]
EMPTY_DOCS = [(90, None, None, None, None), (91, "", "en", "a", 0)]
EXACT_DUPLICATES = [
    HIGH_QUALITY_DOCS[0],
    (92, HIGH_QUALITY_DOCS[1][1].replace(" ", "\n"), None, "b", None),
]
NEAR_DUPLICATES = [(93, HIGH_QUALITY_DOCS[2][1] + " Heon.", "en", "a", None)]
EDGE_CASE_DOCS = [
    (None, generate_prose(RNG, 150), "en", "b", None),
    (94, generate_prose(RNG, 30_000), "en", "a", None),
]
DOCUMENTS = (
    HIGH_QUALITY_DOCS
    + LOW_QUALITY_DOCS
    + EMPTY_DOCS
    + EXACT_DUPLICATES
    + NEAR_DUPLICATES
    + EDGE_CASE_DOCS
)
TABLES = {
    "documents": DOCUMENTS,
    "labels": [
        *((i, int(i < 60), int(i >= 60)) for i in range(90)),
        (0, 1, 0),
        (None, 1, 1),
        (91, None, None),
    ],
    "embeddings": [
        (0, [1.0, 0.5]),
        (1, [0.5, 0.5]),
        (1, [0.5, 0.5]),
        (2, [0.5, 0.5]),
        (None, [1.0]),
        (20, None),
    ],
    "pages": [(0, "http://a.net/x"), (0, "http://a.net/x"), (None, None)],
    "benchmark": [
        (0, HIGH_QUALITY_DOCS[0][1]),
        (0, HIGH_QUALITY_DOCS[0][1]),
        (None, "buy"),
        (1, None),
    ],
    "conversations": [
        (0, 0, "user", "Hi"),
        (0, 0, "user", "Hi"),
        (1, None, None, None),
        (None, 0, "user", "Hi"),
    ],
}
EXPECTED_ROW_COUNTS = {
    queries.document_languages: len(DOCUMENTS),
    queries.token_digests: len(DOCUMENTS),
    queries.toxicity_scores: len(DOCUMENTS),
    queries.quality_scores: len(DOCUMENTS),
    queries.nearest_embeddings: 3,
    queries.url_verdicts: 3,
    queries.exact_duplicates: len(DOCUMENTS),
    queries.secret_spans: len(DOCUMENTS),
    queries.source_mix: len(DOCUMENTS),
    queries.near_duplicates: len(DOCUMENTS),
    queries.benchmark_overlap: len(DOCUMENTS),
    queries.document_manifest: len(DOCUMENTS),
    queries.shared_openings: 4,
}


@pytest.fixture(scope="module")
def corpora(tmp_path_factory) -> dict[str, str]:
    base_dir = tmp_path_factory.mktemp("corpora")
    return {
        "empty": write_corpus(base_dir / "empty"),
        "plain": write_corpus(base_dir / "plain", **TABLES),
        "cluttered": write_corpus(
            base_dir / "cluttered", CONFLICTING_COLUMN_NAMES, **TABLES
        ),
    }


@pytest.mark.parametrize("query", EXPECTED_ROW_COUNTS)
def test_query_handles_nulls_duplicates_empty_tables_and_extra_columns(
    spark, corpora, query
):
    with ThreadPoolExecutor(len(corpora)) as pool:
        empty, baseline, with_extra_columns = pool.map(
            lambda data_dir: Counter(collect_rows(query(spark, data_dir))),
            corpora.values(),
        )
    assert (empty.total(), baseline.total()) == (0, EXPECTED_ROW_COUNTS[query])
    assert with_extra_columns == baseline


def test_each_stage_consumes_previous_stage_output(spark, corpora):
    docs, results = read_corpus_table(spark, corpora["cluttered"], "documents"), {}
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialize(stage(spark, docs, corpora["cluttered"]))
        results[name] = collect_rows(docs)

    def count_expected_rows(rows: list[tuple]) -> Counter:
        return Counter(
            (*row, *["extra"] * len(CONFLICTING_COLUMN_NAMES)) for row in rows
        )

    assert Counter(results["quality"]) == count_expected_rows(
        HIGH_QUALITY_DOCS + EXACT_DUPLICATES + NEAR_DUPLICATES + EDGE_CASE_DOCS
    )
    assert Counter(results["exact_dedup"]) == count_expected_rows(
        HIGH_QUALITY_DOCS + NEAR_DUPLICATES + EDGE_CASE_DOCS
    )
    assert Counter(results["near_dedup"]) == count_expected_rows(
        HIGH_QUALITY_DOCS + EDGE_CASE_DOCS
    )
    # The two small sources are far below their target share, so their documents are upsampled 3x.
    mix_counts = Counter(results["mix"])
    assert (
        mix_counts.keys()
        <= count_expected_rows(HIGH_QUALITY_DOCS + EDGE_CASE_DOCS).keys()
    )
    assert all(
        mix_counts[row] == 3 if row[3] != "a" else mix_counts[row] <= 1
        for row in count_expected_rows(HIGH_QUALITY_DOCS + EDGE_CASE_DOCS)
    )
    assert Counter(row[0] for row in results["bpe"]) == Counter(
        row[0] for row in results["mix"]
    )
    assert all(
        len(row["packed_ids"]) == 4 * row["n_tokens"] > 0 for row in records(docs)
    )


def test_empty_corpus_returns_no_rows(spark, corpora):
    assert corpus_pipeline.run(spark, corpora["empty"]).isEmpty()


def test_encoded_shard_columns_preserve_mix_order(spark, corpora):
    docs = read_corpus_table(spark, corpora["plain"], "documents")
    small_files_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.files.maxRecordsPerFile": "9",
    }
    with settings(spark, small_files_conf):
        mixed_df = corpus_pipeline.mix_sources(spark, docs, corpora["plain"])
        materialized_df = materialize(mixed_df)
    encoded_df = materialize(
        corpus_pipeline.encode_tokens(spark, materialized_df, corpora["plain"])
    )
    assert (
        len({file.split("part-")[1][:5] for file in materialized_df.inputFiles()}) == 8
    )
    assert collect_rows(
        encoded_df.orderBy("shard", "shard_row").select("doc_id")
    ) == collect_rows(mixed_df.select("doc_id"))
