"""Test the prefix trie against a brute-force enumeration of all prefixes. All chat turns are synthetic."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from backhaul.llm import queries
from backhaul.llm.prefix_trie import build_trie, with_terminal_digests
from tests.llm.support import stored, split_words
from tests.support import assert_rows, executed_plans, records

SCHEMA = "conv_id long, turn long, role string, text string"
COLUMNS = (
    "conv_id",
    "depth",
    "parent_conv_id",
    "n_convs",
    "n_children",
    "n_leaves",
    "saved_tokens",
    "ends_sha256",
)


def expected_nodes(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    """Return the expected `COLUMNS` values for each distinct prefix."""
    ids_by_prefix = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    n_children = Counter(prefix[:-1] for prefix in ids_by_prefix if prefix)
    n_leaves = Counter()
    saved_tokens = Counter()
    for prefix, ids in ids_by_prefix.items():
        for depth in range(len(prefix) + 1):
            n_leaves[prefix[:depth]] += not n_children[prefix]
            saved_tokens[prefix[:depth]] += (
                (len(ids) - 1) * len(split_words(prefix[-1][1])) if prefix else 0
            )

    def hash_terminal_ids(prefix: tuple) -> str:
        terminal_ids = [
            str(conv_id)
            for conv_id in ids_by_prefix[prefix]
            if len(conversations[conv_id]) == len(prefix)
        ]
        return hashlib.sha256(",".join(terminal_ids).encode()).hexdigest()

    return [
        (
            ids[0],
            len(prefix),
            ids_by_prefix[prefix[:-1]][0] if prefix else None,
            len(ids),
            n_children[prefix],
            n_leaves[prefix],
            saved_tokens[prefix],
            hash_terminal_ids(prefix),
        )
        for prefix, ids in ids_by_prefix.items()
    ]


def build_test_trie(spark, conversations: dict, **options):
    rows = [
        (conv_id, 2 * i, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    random.Random(0).shuffle(rows)
    conv_ids = spark.createDataFrame(
        [(conv_id,) for conv_id in conversations], "id long"
    )
    return build_trie(spark.createDataFrame(rows, SCHEMA), conv_ids=conv_ids, **options)


@pytest.mark.parametrize("block_turns", [1, 150, 100_000])
def test_trie_is_independent_of_block_size(spark, block_turns):
    rng = random.Random(1)
    choices = [("user", "hi there"), ("user", "hi"), ("use", "rhi"), ("", "")]
    conversations = {
        conv_id: rng.choices(choices, [6, 2, 1, 1], k=rng.randint(0, 7))
        for conv_id in range(-50, 250)
    }
    conversations |= dict.fromkeys(range(900, 1050), choices[:3])
    trie = build_test_trie(spark, conversations, block_turns=block_turns)
    assert_rows(
        with_terminal_digests(trie).select(*COLUMNS), expected_nodes(conversations)
    )
    nodes = {node["node_id"]: node for node in records(trie.nodes)}
    assert all(
        nodes[node["parent_id"]]["depth"] == node["depth"] - 1
        for node in nodes.values()
        if node["depth"]
    )


def test_duplicate_conversations_are_split_into_bounded_chunks(spark):
    trie = build_test_trie(
        spark, dict.fromkeys(range(2_000), [("user", "hi")]), block_turns=100
    )
    chunks = sorted(row["conv_ids"] for row in records(trie.endings))
    assert max(map(len, chunks)) <= 50
    assert [conv_id for chunk in chunks for conv_id in chunk] == list(range(2_000))


def test_pass_count_is_bounded_when_branching_at_every_depth(spark):
    shared_turns = [("user", f"turn {i}") for i in range(200)]
    conversations = {
        depth: [*shared_turns[:depth], ("user", "bye")] for depth in range(200)
    }
    conversations |= {1_000 + depth: shared_turns[:depth] for depth in range(200)}
    with executed_plans(spark) as plans:
        trie = build_test_trie(spark, conversations, block_turns=2_000)
    assert sum("MapInArrow" in plan for plan in plans) <= 4
    assert_rows(
        with_terminal_digests(trie).select(*COLUMNS), expected_nodes(conversations)
    )


def test_handles_nulls_ties_duplicates_long_texts_and_extra_columns(spark):
    long_text = "word " * 400_000
    rows = [
        (1, 5, None, None),
        (1, None, "user", long_text),
        (2, 0, "user", long_text),
        (2, 1, "", ""),
    ]
    rows += [
        (3, 0, "user", long_text + "!"),
        (4, 0, "user", "a b"),
        (4, 0, "user", "a b"),
        (None, 0, "user", "lost"),
    ]
    rows += [
        (5, 0, "user", "x"),
        (5, 0, "user", "y"),
        (6, 0, "user", "y"),
        (6, 0, "user", "x"),
    ]
    extra_columns = dict.fromkeys(
        ["place", "digest", "words", "turns", "node", "depth"], F.lit("extra")
    )
    conversations = {3: [("user", long_text + "!")], 4: [("user", "a b")] * 2}
    conversations |= dict.fromkeys([1, 2], [("user", long_text), ("", "")])
    conversations |= dict.fromkeys([5, 6], [("user", "x"), ("user", "y")])
    trie = build_trie(spark.createDataFrame(rows, SCHEMA).withColumns(extra_columns))
    assert_rows(
        with_terminal_digests(trie).select(*COLUMNS), expected_nodes(conversations)
    )


@pytest.mark.parametrize("conversations", [{}, {7: []}])
def test_handles_input_without_turns(spark, conversations):
    assert_rows(
        with_terminal_digests(build_test_trie(spark, conversations)).select(*COLUMNS),
        expected_nodes(conversations),
    )


def test_query_matches_reference_on_sample_corpus(spark, sample_dir):
    conversations = defaultdict(list)
    for row in sorted(stored(sample_dir, "conversations"), key=lambda row: row["turn"]):
        conversations[row["conv_id"]].append((row["role"], row["text"]))
    expected = [node[:-1] for node in expected_nodes(conversations)]
    assert_rows(
        queries.shared_openings(spark, sample_dir).select(*COLUMNS[:-1]), expected
    )
