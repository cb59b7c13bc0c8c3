"""Build a prefix trie over conversation turns and count the words that prefix caching would save.

The trie is built by bottom-up reduction. Starting at the maximum depth, the conversations that end at each depth are
merged with the aggregates from the level below. Each group is a node; its last turn is dropped, and it is regrouped
at the parent level, propagating its subtree totals.

Shuffling once per depth would cost hundreds of shuffles for a single long conversation. Instead, conversations are
range-partitioned by their turns, and each contiguous block is reduced across all depths at once. Only nodes on a
block's first and last path can have members in other blocks. These nodes stay open, and the two boundary paths are
reduced with those of other blocks in the next pass. A common prefix is therefore spread over many tasks, and the
number of passes does not grow with depth.
"""

import hashlib
import itertools
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from backhaul.llm.batches import text_of
from backhaul.llm.curriculum import word_count
from backhaul.operators.joins import skew_safe_join, union_all
from backhaul.scratch import materialize
from backhaul.session import get_shuffle_partitions

BLOCK_TURNS = 50_000

# A block emits at most two boundary paths, so this minimum ensures that each pass at least halves the path count.
_MIN_BLOCK_PATHS = 8
_DIGEST_BYTES = 16
_DIGESTS_PER_BATCH = 10_000


class _Tally(NamedTuple):
    """Partial aggregate for the node at `depth`, over its finalized children and the conversations that end at it."""

    depth: int
    conv_id: int
    n_convs: int
    n_children: int = 0
    n_leaves: int = 0
    saved_tokens: int = 0

    def plus(self, other: "_Tally") -> "_Tally":
        return _Tally(
            self.depth,
            min(self.conv_id, other.conv_id),
            *map(sum, zip(self[2:], other[2:])),
        )


_COUNTS_SCHEMA = ", ".join(f"{name}:long" for name in _Tally._fields)
_REDUCED_SCHEMA = f"""
    node struct<node_id:binary, parent_id:binary, words:long, {_COUNTS_SCHEMA}, parent_conv_id:long>,
    ending struct<node_id:binary, conv_ids:array<long>>,
    strand struct<turns:array<binary>, conv_id:long, words:array<long>, tallies:array<struct<{_COUNTS_SCHEMA}>>>"""


class _TriePath:
    """A sequence of turns with the partial aggregates of its open nodes, or an input conversation if `tallies` is None."""

    def __init__(
        self,
        turns: list[bytes],
        conv_id: int,
        words: list[int],
        tallies: list[dict] | None = None,
    ):
        self.turns = turns
        self.conv_id = conv_id
        self.words = words
        self.is_conversation = tallies is None
        self.tallies = (
            [_Tally(len(turns), conv_id, 1)]
            if tallies is None
            else [_Tally(**fields) for fields in tallies]
        )
        self.node_ids = [bytes(_DIGEST_BYTES)]
        for turn in turns:
            self.node_ids.append(xxhash.xxh3_128_digest(self.node_ids[-1] + turn))


def _reduce_block(
    block: list[_TriePath], is_final_pass: bool
) -> dict[str, list[tuple]]:
    """Reduce a block of sorted paths to rows keyed by `_REDUCED_SCHEMA` column. The final pass leaves no open nodes."""
    boundary_paths = {} if is_final_pass else {block[0]: [], block[-1]: []}
    open_nodes = {
        node_id: tallies
        for path, tallies in boundary_paths.items()
        for node_id in path.node_ids
    }
    pending_by_depth = defaultdict(list)
    endings = defaultdict(list)
    finalized = {}
    for path in block:
        for tally in path.tallies:
            pending_by_depth[tally.depth].append((path, tally))
        if path.is_conversation:
            endings[path.node_ids[-1]].append(path.conv_id)

    for depth in range(max(pending_by_depth), -1, -1):
        level = {}
        for path, tally in pending_by_depth.pop(depth, ()):
            node_id = path.node_ids[depth]
            level[node_id] = path, (
                tally.plus(level[node_id][1]) if node_id in level else tally
            )
        for node_id, (path, tally) in level.items():
            if node_id in open_nodes:
                open_nodes[node_id].append(tally)
                continue
            parent_id, words = (
                (path.node_ids[depth - 1], path.words[depth - 1])
                if depth
                else (None, 0)
            )
            subtree_totals = (
                tally.n_leaves or 1,
                tally.saved_tokens + (tally.n_convs - 1) * words,
            )
            finalized[node_id] = parent_id, words, _Tally(*tally[:4], *subtree_totals)
            pending_by_depth[depth - 1].append(
                (
                    path,
                    _Tally(depth - 1, tally.conv_id, tally.n_convs, 1, *subtree_totals),
                )
            )

    return {
        "node": [
            (
                node_id,
                parent_id,
                words,
                *tally,
                finalized[parent_id][2].conv_id if parent_id in finalized else None,
            )
            for node_id, (parent_id, words, tally) in finalized.items()
        ],
        "ending": list(endings.items()),
        "strand": [
            (path.turns, path.conv_id, path.words, tallies)
            for path, tallies in boundary_paths.items()
            if tallies
        ],
    }


def _blocks(
    paths: Iterable[_TriePath], block_turns: float
) -> Iterator[list[_TriePath]]:
    block, n_turns = [], 0
    for path in paths:
        if n_turns >= block_turns and len(block) >= _MIN_BLOCK_PATHS:
            yield block
            block, n_turns = [], 0
        block.append(path)
        n_turns += len(path.node_ids)
    if block:
        yield block


def _iter_records(
    batches: Iterator[pa.RecordBatch], chunk_size: int = 256
) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), chunk_size):
            yield from batch.slice(start, chunk_size).to_pylist()


def _run_reduce_pass(paths: DataFrame, block_turns: int) -> tuple[DataFrame, bool]:
    """Reduce each block of `paths`. Return the `_REDUCED_SCHEMA` rows and whether all paths fit in a single block."""
    n_paths, n_turns = paths.selectExpr(
        "count(*)", "coalesce(sum(size(words) + 1), 0)"
    ).first()
    is_final_pass = n_turns <= block_turns or n_paths <= _MIN_BLOCK_PATHS
    schema = to_arrow_schema(StructType.fromDDL(_REDUCED_SCHEMA))

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(
            (_TriePath(**row) for row in _iter_records(batches)), block_turns
        ):
            for kind, rows in _reduce_block(block, is_final_pass).items():
                if rows:
                    columns = [
                        rows if name == kind else [None] * len(rows)
                        for name in schema.names
                    ]
                    yield pa.record_batch(columns, schema)

    n_partitions = min(
        get_shuffle_partitions(paths.sparkSession),
        -(-n_turns // block_turns),
        n_paths // _MIN_BLOCK_PATHS,
    )
    partitioned = (
        paths.repartition(1)
        if is_final_pass
        else paths.repartitionByRange(n_partitions, "turns", "conv_id")
    )
    return (
        materialize(
            partitioned.sortWithinPartitions("turns", "conv_id").mapInArrow(
                reduce_partition, _REDUCED_SCHEMA
            )
        ),
        is_final_pass,
    )


@dataclass(frozen=True)
class Trie:
    """The distinct prefixes of a set of conversations, starting from an empty root at depth 0.

    Each row of `nodes` has a `node_id`, `parent_id`, `depth`, `n_children` and the word count of its last turn
    (`words`). `n_convs` is the number of conversations that share the prefix, `conv_id` is their minimum id, and
    `parent_conv_id` is the parent's `conv_id`. `n_leaves` and `saved_tokens` cover the subtree including the node
    itself; `saved_tokens` is the number of words saved by processing each node only once. `endings` lists the
    `conv_ids` that end at each `node_id`, in ascending, non-overlapping runs of bounded length.
    """

    nodes: DataFrame
    endings: DataFrame


def build_trie(
    turns: DataFrame,
    *,
    conv_ids: DataFrame | None = None,
    id_col: str = "conv_id",
    order_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    block_turns: int = BLOCK_TURNS,
) -> Trie:
    """Build a prefix trie from one row per conversation turn. Turns are equal if their role and text match.

    Turns are ordered by `order_col`, nulls first, with ties broken by digest. Duplicate rows count as separate turns.
    A null role or text is treated as empty. Rows with a null `id_col` (an integer column) are dropped, and other
    columns are ignored. Ids that appear only in the single-column `conv_ids` DataFrame are empty conversations, which
    end at the root. If there are no conversations, the trie has no nodes, not even a root.

    Each text is reduced to a 128-bit digest and a word count before any shuffle. A conversation must fit in one row
    in that form. Each task holds about `block_turns` turns in memory at a time; this does not affect the result.
    """
    normalized = turns.select(
        F.col(id_col).cast("long").alias("conv_id"),
        F.col(order_col).alias("place"),
        text_of(role_col).alias("role"),
        text_of(text_col).alias("text"),
    )
    digest = F.substring(
        F.unhex(F.sha2(F.concat_ws(":", F.length("role"), "role", "text"), 256)),
        1,
        _DIGEST_BYTES,
    )
    turn = F.struct("place", digest.alias("digest"), word_count("text").alias("words"))
    hashed = normalized.select("conv_id", turn.alias("turn"))
    if conv_ids is not None:
        hashed = union_all([hashed, conv_ids.toDF("conv_id")])
    conversations = (
        hashed.where("conv_id IS NOT NULL")
        .groupBy("conv_id")
        .agg(F.collect_list("turn").alias("turn"))
    )
    sorted_turns = conversations.select("conv_id", F.sort_array("turn").alias("turn"))
    paths = materialize(
        sorted_turns.selectExpr("turn.digest AS turns", "conv_id", "turn.words")
    )

    pass_results, is_final_pass = [], False
    while not is_final_pass:
        reduced, is_final_pass = _run_reduce_pass(paths, block_turns)
        pass_results.append(reduced)
        paths = _select_kind(reduced, "strand")

    nodes = _select_kind(union_all(pass_results), "node")
    if pass_results[1:]:
        later_pass_nodes = _select_kind(union_all(pass_results[1:]), "node")
        parents = later_pass_nodes.selectExpr(
            "node_id AS parent_id", "conv_id AS parent_conv_id"
        )
        had_open_parent = F.expr("parent_conv_id IS NULL AND depth > 0")
        backfilled = skew_safe_join(
            nodes.where(had_open_parent).drop("parent_conv_id"), parents, "parent_id"
        )
        nodes = nodes.where(~had_open_parent).unionByName(backfilled)
    return Trie(nodes, _select_kind(pass_results[0], "ending"))


def _select_kind(reduced: DataFrame, kind: str) -> DataFrame:
    return reduced.where(F.col(kind).isNotNull()).select(f"{kind}.*")


def _hash_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_digests() -> Iterator[dict]:
        for node_id, runs in itertools.groupby(
            _iter_records(batches), itemgetter("node_id")
        ):
            digest = hashlib.sha256(next(runs)["ids"])
            for run in runs:
                digest.update(b"," + run["ids"])
            yield {"node_id": node_id, "ends_sha256": digest.hexdigest()}

    return map(
        pa.RecordBatch.from_pylist,
        itertools.batched(iter_digests(), _DIGESTS_PER_BATCH),
    )


def with_terminal_digests(trie: Trie) -> DataFrame:
    """Add `ends_sha256` to each node: the digest of the ascending, comma-separated conversation ids that end there.

    SHA-256 cannot be computed in parallel, so each node's runs are streamed in order rather than collected in memory.
    """
    ids = F.array_join(F.col("conv_ids").cast("array<string>"), ",").cast("binary")
    runs = trie.endings.select(
        "node_id", F.get("conv_ids", 0).alias("first"), ids.alias("ids")
    )
    sorted_runs = runs.repartition("node_id").sortWithinPartitions("node_id", "first")
    digests = sorted_runs.mapInArrow(_hash_runs, "node_id binary, ends_sha256 string")
    return trie.nodes.join(digests, "node_id", "left").fillna(
        {"ends_sha256": hashlib.sha256().hexdigest()}
    )
