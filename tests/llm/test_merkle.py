"""Test the manifest against an in-memory reference Merkle tree. All documents are synthetic."""

import hashlib
import itertools

import pytest
from pyspark.sql import functions as F

from backhaul.llm import merkle, queries
from tests.llm.support import stored
from tests.support import assert_rows, records, settings

CONTENT = queries.DOCUMENT_CONTENT_COLUMNS
SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def sha256(*texts: str) -> str:
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def leaf_of(row: tuple) -> str:
    return sha256(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def build_reference_tree(digests: list[str]) -> tuple[str, list[list[tuple]]]:
    """Build a ternary Merkle tree and return its root digest and each leaf's inclusion proof."""
    proofs, width = [[] for _ in digests], 1
    while len(digests) > 1:
        groups = list(itertools.batched(digests, 3))
        for leaf_index, proof in enumerate(proofs):
            group_index, position = divmod(leaf_index // width, 3)
            proof.append(
                (
                    "".join(groups[group_index][:position]),
                    "".join(groups[group_index][position + 1 :]),
                )
            )
        digests, width = [sha256(*group) for group in groups], 3 * width
    return digests[0], proofs


def expected_proofs(rows: list[tuple]) -> list[tuple]:
    """Return a (row, leaf, subroot, root, proof) tuple for each row."""
    rows = sorted(
        rows,
        key=lambda row: (
            row[1] is not None,
            row[1],
            row[0] is not None,
            row[0],
            leaf_of(row),
        ),
    )
    groups = [list(group) for _, group in itertools.groupby(rows, lambda row: row[1])]
    subtrees = [
        build_reference_tree([leaf_of(row) for row in group]) for group in groups
    ]
    root, subroot_proofs = build_reference_tree([subroot for subroot, _ in subtrees])
    return [
        (row, leaf_of(row), subroot, root, proof + subroot_proof)
        for group, (subroot, proofs), subroot_proof in zip(
            groups, subtrees, subroot_proofs
        )
        for row, proof in zip(group, proofs)
    ]


def make_source_rows(*sizes: int) -> list[tuple]:
    return [
        (-7 * i, f"s{source}", "en", 1, "x")
        for source, size in enumerate(sizes)
        for i in range(size)
    ]


EDGE_CASE_ROWS = [
    *(
        (doc_id, source, None, None, None)
        for doc_id, source in enumerate([None, "", "Z", "a", "é", "\uffff", "😀", None])
    ),
    (None, "a", "", 0, ""),
    (3, "a", "en", -1, "字\n" * 500_000),
    *[(9, "a", "en", 1, "-")] * 40,
]


@pytest.mark.parametrize(
    "rows",
    [
        make_source_rows(1),
        make_source_rows(9),
        make_source_rows(1, 2, 3, 4, 9, 10, 27, 28, 82, 250),
        EDGE_CASE_ROWS,
    ],
)
def test_roots_and_proofs_match_reference(spark, rows):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        manifest = merkle.build_manifest(spark.createDataFrame(rows, SCHEMA), CONTENT)
        expected = [
            (row[0], *rest, rest[2], True) for row, *rest in expected_proofs(rows)
        ]
        assert_rows(merkle.verify_proofs(merkle.build_proofs(manifest)), expected)
    assert manifest.root() == expected[0][3]


def test_saved_manifest_detects_modified_rows(spark, out_dir):
    docs = spark.range(30).selectExpr(
        "id AS doc_id", "id % 2 AS source", "string(id) AS text"
    )
    merkle.build_manifest(docs, ["doc_id", "text"]).save(out_dir)
    manifest = merkle.Manifest.load(spark, out_dir)
    received_df = docs.replace("4", "four").select(
        "doc_id", merkle.leaf_digest("doc_id", "text").alias("received")
    )
    proofs_df = merkle.build_proofs(manifest, manifest.leaves.where("row.doc_id < 6"))
    result_df = merkle.verify_proofs(
        proofs_df.join(received_df.where("doc_id > 0"), "doc_id", "left"),
        "received",
        manifest.root(),
    )
    assert_rows(
        result_df.select("doc_id", "verified"),
        [(doc_id, doc_id not in (0, 4)) for doc_id in range(6)],
    )
    assert (
        merkle.verify_proofs(proofs_df, root=sha256("another dataset"))
        .where("verified")
        .isEmpty()
    )


def test_diff_manifests_reports_added_removed_and_changed_keys(spark):
    common = [*make_source_rows(5, 2), (None, None, None, None, None)]
    before = [
        *common,
        (1, "s0", "en", 1, "a"),
        (2, "gone", "en", 1, "b"),
        (3, "s0", "en", 1, None),
    ]
    after = [*common, common[-1], (1, "s0", "en", 1, "A"), (2, "new", "en", 1, "b")]
    old, new, empty = (
        merkle.build_manifest(spark.createDataFrame(rows, SCHEMA), CONTENT)
        for rows in (before, after, [])
    )
    moved = [("gone", 2, "removed"), ("new", 2, "added")]
    expected = [
        ("s0", 1, "changed"),
        ("s0", 3, "removed"),
        (None, None, "added"),
        *moved,
    ]
    assert_rows(merkle.diff_manifests(old, new), expected)
    assert_rows(merkle.diff_manifests(old, old), [])
    assert_rows(
        merkle.diff_manifests(empty, old),
        [(source, doc_id, "added") for doc_id, source, *_ in before],
    )


def test_extra_columns_pass_through_without_affecting_digests(spark):
    extra_columns = [
        "row",
        "group",
        "tree",
        "lo",
        "size",
        "position",
        "level",
        "bucket",
        "step",
        "path",
        "leaf",
    ]
    docs = spark.createDataFrame(make_source_rows(2, 1), SCHEMA).withColumns(
        dict.fromkeys(extra_columns, F.lit("extra"))
    )
    proof_rows = records(
        merkle.build_proofs(merkle.build_manifest(docs, CONTENT, keep=extra_columns))
    )
    assert {row["leaf"] for row in proof_rows} == set(
        map(leaf_of, make_source_rows(2, 1))
    )
    assert {row[name] for row in proof_rows for name in extra_columns[:-1]} == {"extra"}


def test_empty_manifest_has_no_root(spark):
    manifest = merkle.build_manifest(spark.createDataFrame([], SCHEMA), CONTENT)
    assert manifest.root() is None
    assert merkle.verify_proofs(merkle.build_proofs(manifest)).isEmpty()


def test_query_matches_reference_on_sample_corpus(spark, sample_dir):
    rows = [
        tuple(row[name] for name in CONTENT) for row in stored(sample_dir, "documents")
    ]
    expected = [(row[0], *rest) for row, *rest in expected_proofs(rows)]
    assert_rows(queries.document_manifest(spark, sample_dir), expected)
