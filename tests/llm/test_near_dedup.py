import random
import string
from collections import defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from backhaul.llm import arrays, near_dedup, overlaps, queries
from backhaul.llm.hyperminhash import Sketcher
from tests.llm.support import collect_sorted_by_id, frame, stored, split_words
from tests.support import assert_rows

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
COLUMNS = ("n_shingles", "component_id", "kept")


def brute_force_dedup(texts: list[str | None]) -> list[tuple]:
    tokenized = [
        split_words((text or "").translate(ASCII_LOWERCASE_TABLE)) for text in texts
    ]
    sets = [
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}
        for words in tokenized
    ]
    inverted_index, component_ids = defaultdict(list), list(range(len(texts)))
    for doc_id, shingles in enumerate(sets):
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    for left, right in {
        pair
        for ids in set(map(tuple, inverted_index.values()))
        for pair in combinations(ids, 2)
    }:
        low, high = sorted((component_ids[left], component_ids[right]))
        if low != high and 100 * len(sets[left] & sets[right]) >= 75 * len(
            sets[left] | sets[right]
        ):
            component_ids = [low if label == high else label for label in component_ids]
    return [
        (len(shingles), label, label == doc_id)
        for doc_id, (shingles, label) in enumerate(zip(sets, component_ids))
    ]


def make_word_sequence(prefix: str, start: int, stop: int) -> str:
    return " ".join(f"{prefix}_{i}" for i in range(start, stop))


def test_threshold_boundaries_transitive_matches_and_extreme_text_lengths(spark):
    texts = [
        None,
        "",
        " ",
        "a b",
        "A\t\nb ",
        "a b c",
        "É",
        "é",
        "x " * 9,
        "x " * 5,
        "x " * 4,
    ]
    for n_shingles in (4, 8, 40, 400):
        texts += [
            make_word_sequence(f"at{n_shingles}", 0, count + 4)
            for count in (n_shingles, n_shingles * 3 // 4)
        ]
        texts += [
            make_word_sequence(f"below{n_shingles}", 0, count + 4)
            for count in (n_shingles + 1, n_shingles * 3 // 4)
        ]
    chain = [
        make_word_sequence("chain", start, start + 104) for start in range(0, 170, 14)
    ]
    random.Random(0).shuffle(chain)
    texts += [
        *chain,
        make_word_sequence("long", 0, 200_000),
        make_word_sequence("long", 0, 190_000),
        make_word_sequence("long", 0, 100_000),
    ]
    assert collect_sorted_by_id(
        near_dedup.find_near_duplicates(frame(spark, texts)), *COLUMNS
    ) == brute_force_dedup(texts)


def test_skewed_buckets_avoid_all_pairs_comparison(spark, monkeypatch):
    rng = random.Random(1)
    passage = make_word_sequence("shared", 0, 100)
    base_words = make_word_sequence("base", 0, 120).split()
    texts = [
        f"{passage} {make_word_sequence(f'own{i}', 0, rng.randint(10, 45))}"
        for i in range(400)
    ] + ["copy " * 3] * 300
    for i in range(300):
        edit_positions = set(rng.sample(range(120), rng.randint(0, 5)))
        texts.append(
            " ".join(
                f"edit{i}" if pos in edit_positions else word
                for pos, word in enumerate(base_words)
            )
        )
    original_confirm = near_dedup._confirm
    pair_counts = []
    monkeypatch.setattr(
        near_dedup,
        "_confirm",
        lambda pairs, *args: pair_counts.append(pairs.distinct().count())
        or original_confirm(pairs, *args),
    )
    assert collect_sorted_by_id(
        near_dedup.find_near_duplicates(frame(spark, texts)), *COLUMNS
    ) == brute_force_dedup(texts)
    assert sum(pair_counts) < 10 * len(texts)


def make_templated_pages(count: int) -> list[str]:
    """Generate pages from a 600-word template with 40 four-valued slots. Pairwise Jaccard similarity is about 0.6."""
    rng = random.Random(count)
    return [
        " ".join(f"w{pos}_{rng.randrange(4) * (pos % 15 == 7)}" for pos in range(600))
        for _ in range(count)
    ]


@pytest.mark.parametrize("block_sets", [2_048, 300])
def test_templated_pages_are_compared_once_without_materializing_pairs(
    spark, monkeypatch, block_sets
):
    texts = make_templated_pages(2_000)
    original_meet = near_dedup._meet
    member_counts = []
    slots = np.array([text.split()[7::15] for text in texts])
    n_differing = 5 * sum(slot[:, None] != slot for slot in slots.T)
    adjacency = 100 * (596 - n_differing) >= 75 * (596 + n_differing)
    component_ids = np.arange(len(texts))
    while (
        component_ids
        != (min_ids := np.where(adjacency, component_ids, len(texts)).min(axis=1))
    ).any():
        component_ids = min_ids
    monkeypatch.setattr(near_dedup, "_BLOCK_SETS", block_sets)
    monkeypatch.setattr(
        near_dedup,
        "_meet",
        lambda members, *args: member_counts.append(members.count())
        or original_meet(members, *args),
    )
    assert (
        collect_sorted_by_id(
            near_dedup.find_near_duplicates(frame(spark, texts)), "component_id"
        )
        == component_ids.tolist()
    )
    assert (
        len(set(component_ids)) < member_counts[0] <= len(texts)
        and len(member_counts) <= 2
    )


def test_block_comparison_matches_set_intersection():
    rng = random.Random(2)
    sets = [
        {int(rng.paretovariate(0.2)) for _ in range(rng.randint(0, 900))}
        for _ in range(120)
    ]
    table = pa.table({"parts": [[part % 2**62 for part in parts] for parts in sets]})
    table = table.append_column(
        "weights", pa.array([[part % 3 + 1 for part in parts] for parts in sets])
    )
    expected = [
        [sum(part % 3 + 1 for part in left & right) for right in sets[20:]]
        for left in sets[:40]
    ]
    assert overlaps.compute_overlap_weights(table[:40], table[20:]).tolist() == expected
    adjacency = np.array([[1, 1, 0, 0], [0, 0, 1, 0], [0, 0, 0, 0], [1, 1, 1, 0]], bool)
    assert list(overlaps.find_spanning_edges(adjacency)) == [
        (0, 0),
        (0, 1),
        (1, 2),
        (3, 0),
        (3, 2),
    ]


def test_finds_pair_when_neither_document_is_a_bucket_representative(
    spark, monkeypatch
):
    texts = [
        *(make_word_sequence(f"pair{i // 2}", 0, 30 + i % 2) for i in range(40)),
        "leader",
    ]
    monkeypatch.setattr(near_dedup, "_BLOCK_SETS", 1)
    monkeypatch.setattr(
        near_dedup,
        "_shared_buckets",
        lambda sketches: sketches.selectExpr(
            "0L AS bucket", "id", "size", "41 AS count"
        ),
    )
    assert collect_sorted_by_id(
        near_dedup.find_near_duplicates(frame(spark, texts)), *COLUMNS
    ) == brute_force_dedup(texts)


def test_handles_duplicate_rows_and_null_ids(spark):
    text = make_word_sequence("w", 0, 30)
    rows = [(1, text), (2, text + " more")] * 500 + [
        (None, text),
        (3, None),
        (2, "other"),
        (5, "other"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    expected = [(1, 1), (2, 1)] * 500 + [(None, None), (3, 3), (2, 1), (5, 1)]
    assert_rows(
        near_dedup.find_near_duplicates(docs).select("doc_id", "component_id"), expected
    )


def test_query_matches_brute_force(spark, sample_dir):
    texts = [
        row["text"]
        for row in sorted(
            stored(sample_dir, "documents"), key=lambda row: row["doc_id"]
        )
    ]
    assert collect_sorted_by_id(
        queries.near_duplicates(spark, sample_dir), *COLUMNS
    ) == brute_force_dedup(texts)


@pytest.mark.parametrize("shared", [0, 1_000, 1_800])
def test_corrected_jaccard_estimate_is_unbiased(shared):
    sketcher = Sketcher(52, 5)
    n_pairs = 1_000
    size = 2_000
    left, right = np.random.default_rng(0).integers(
        2**64, size=(2, n_pairs, size), dtype=np.uint64
    )
    right[:, :shared] = left[:, :shared]
    sizes = np.full(n_pairs, size)
    registers = [
        sketcher.registers(hashes.ravel(), arrays.lengths_to_offsets(sizes))
        for hashes in (left, right)
    ]
    estimates, _ = sketcher.jaccard(*registers, sizes, sizes)
    assert estimates.mean() == pytest.approx(shared / (2 * size - shared), abs=0.003)
    if not shared:
        collisions = ((registers[0] == registers[1]) & (registers[0] > 0)).sum()
        assert collisions == pytest.approx(
            sketcher.expected_collisions(sizes, sizes).sum(), rel=0.4
        )
