"""Find passages in a corpus that match a benchmark's questions or answers.

Texts are tokenized into words: runs of ASCII letters, ASCII digits and non-ASCII characters, with A-Z lowercased.
All word n-grams of the benchmark texts are compiled into one Aho-Corasick automaton. The automaton is broadcast,
and each document is scanned once without a shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from backhaul.functions.reuse import make_temp_column_name
from backhaul.llm import arrays
from backhaul.llm.automaton import STATE_BYTES, Automaton
from backhaul.llm.batches import add_columns, text_of
from backhaul.operators import ordered
from backhaul.operators.joins import skew_safe_join, union_all
from backhaul.scratch import materialize

WINDOW_WORDS = 10
AUTOMATON_BYTES = 128 * 2**20

_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_BYTE_NORMALIZATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0 for byte in range(256)
).lower()
_PASSAGES_SCHEMA = "array<struct<first_word:long, end_word:long, start:long, end:long>>"
_CONTAMINATION_SCHEMA = (
    f"n_words long, passages {_PASSAGES_SCHEMA}, item_ids array<string>"
)


@dataclass(frozen=True)
class _Words:
    """Normalized `words` for a batch of texts, with their original byte offsets in `starts` and `stops`."""

    words: pa.Array
    bounds: np.ndarray
    starts: np.ndarray
    stops: np.ndarray

    @classmethod
    def of(cls, data: np.ndarray, text_offsets: np.ndarray) -> "_Words":
        normalized = np.frombuffer(
            data.tobytes().translate(_BYTE_NORMALIZATION_TABLE), np.uint8
        )
        is_word_byte = normalized > 0
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
        continues_word[text_offsets] = False
        starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        stops = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        words = arrays.to_binary_array(
            normalized[is_word_byte], arrays.lengths_to_offsets(stops - starts)
        )
        return cls(words, np.searchsorted(starts, text_offsets), starts, stops)


def _deduplicate_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(arrays.sorted_unique(first.astype(np.int64) << 32 | second), 2**32)


def _merge_ranges(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent ranges."""
    starts, stops = np.sort(starts), np.sort(stops)
    gaps = np.ones(len(starts) + 1, bool)
    gaps[1:-1] = starts[1:] > stops[:-1]
    return starts[gaps[:-1]], stops[gaps[1:]]


class _BenchmarkScanner:
    """Scans texts with an automaton built from a table of `item_id` and `text`, mapping terminal states to items."""

    def __init__(self, items: pa.Table, window: int):
        items = items.sort_by("item_id")
        tokens = _Words.of(*arrays.flatten_bytes(items["text"].combine_chunks()))
        words = tokens.words.dictionary_encode()
        ids = items["item_id"].combine_chunks().dictionary_encode()
        self.vocabulary = words.dictionary
        self.item_ids = ids.dictionary
        text_indices = arrays.get_sequence_indices(tokens.bounds)
        lengths = np.minimum(np.diff(tokens.bounds), window)[text_indices]
        starts = np.flatnonzero(
            np.arange(len(text_indices)) + lengths <= tokens.bounds[text_indices + 1]
        )
        self.automaton = Automaton(
            words.indices.to_numpy() + 1, starts, lengths[starts]
        )
        self.states, self.items = _deduplicate_pairs(
            self.automaton.ends, ids.indices.to_numpy()[text_indices[starts]]
        )

    def __call__(self, texts: pa.Array) -> list:
        data, text_offsets = arrays.flatten_bytes(texts)
        tokens = _Words.of(data, text_offsets)
        text_indices = np.arange(len(texts) + 1)
        symbols = (
            pc.index_in(tokens.words, self.vocabulary).fill_null(-1).to_numpy() + 1
        )
        # Insert an out-of-vocabulary symbol after each text so matches cannot cross text boundaries.
        starts, stops, states = self.automaton.matches(
            np.insert(symbols, tokens.bounds[1:], 0)
        )
        position_to_text = arrays.get_sequence_indices(tokens.bounds + text_indices)

        first_words, end_words = _merge_ranges(starts, stops)
        matched_texts = position_to_text[first_words]
        first_words, end_words = first_words - matched_texts, end_words - matched_texts
        continuation_offsets = np.flatnonzero(data & 0xC0 == 0x80)
        text_start, start, end = (
            offsets - np.searchsorted(continuation_offsets, offsets)
            for offsets in (
                text_offsets[matched_texts],
                tokens.starts[first_words],
                tokens.stops[end_words - 1],
            )
        )
        spans = [
            first_words - tokens.bounds[matched_texts],
            end_words - tokens.bounds[matched_texts],
            start - text_start,
            end - text_start,
        ]
        passages = pa.StructArray.from_arrays(
            spans, ["first_word", "end_word", "start", "end"]
        )

        match_text_indices, item_indices = self._items_of(
            position_to_text[starts], states
        )
        return [
            np.diff(tokens.bounds),
            arrays.to_list_array(
                passages, np.searchsorted(matched_texts, text_indices)
            ),
            arrays.to_list_array(
                self.item_ids.take(item_indices),
                np.searchsorted(match_text_indices, text_indices),
            ),
        ]

    def _items_of(
        self, text_indices: np.ndarray, states: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Map (text, terminal state) pairs to distinct (text, item) pairs."""
        text_indices, states = _deduplicate_pairs(text_indices, states)
        ranges = np.searchsorted(
            self.states, np.stack((states, states + 1), axis=1).ravel()
        )
        indices, offsets = arrays.gather(ranges, 2 * np.arange(len(states)))
        return _deduplicate_pairs(
            text_indices[arrays.get_sequence_indices(offsets)], self.items[indices]
        )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_cols: Sequence[str] = ("text",),
    window: int = WINDOW_WORDS,
    automaton_bytes: int = AUTOMATON_BYTES,
) -> DataFrame:
    """Add each document's `n_words`, contaminated `passages`, their word count `n_hit`, and matching `item_ids`.

    Each benchmark column in `item_text_cols`, such as a question or an answer, is split into n-grams of `window`
    words; a shorter text forms a single n-gram. A passage is a maximal run of words covered by matching n-grams. It
    holds zero-based, end-exclusive word and code point offsets into the original text. `item_ids` are cast to
    strings, deduplicated and sorted.

    A null text has no words, and a text without words matches nothing. A null item id is treated as the empty string,
    and rows with the same id count as one item. Duplicate documents each get a result. An empty benchmark produces
    no matches. Texts are never truncated.

    The automaton's size is estimated before the benchmark is collected. If it exceeds `automaton_bytes`, the items
    are split into partitions of that size (plus one text) and the corpus is scanned once for each, with equal results.
    """
    if min(window, automaton_bytes) < 1:
        raise ValueError("window and automaton_bytes must be at least 1")
    texts = F.explode(F.array(*map(text_of, item_text_cols))).alias("text")
    # Each n-gram needs about two extra states' worth of memory to record its terminal state and item.
    estimated_bytes = _word_count(F.col("text")) * (
        window + 2
    ) * STATE_BYTES + F.octet_length(F.concat("item_id", "text"))
    items = benchmark.select(text_of(item_col).alias("item_id"), texts).where(
        F.col("text").rlike(_WORD)
    )
    if (items.agg(F.sum(estimated_bytes)).first()[0] or 0) <= automaton_bytes:
        scanned = add_columns(
            docs,
            text_of(text_col),
            _CONTAMINATION_SCHEMA,
            _BenchmarkScanner(items.toArrow(), window),
        )
    else:
        scanned = _scan_by_partition(
            docs,
            text_of(text_col),
            _partition_items(items, estimated_bytes, automaton_bytes),
            window,
        )
    n_hit = F.aggregate(
        "passages",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span.end_word - span.first_word,
    )
    return scanned.withColumn("n_hit", n_hit)


def _word_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(_WORD)).cast("long")


def _partition_items(items: DataFrame, size: Column, partition_bytes: int) -> DataFrame:
    """Deduplicate the items and assign each a partition number, `part`, by cumulative size."""
    sized_items = materialize(
        items.distinct().withColumns({"size": size, "suite": F.lit(0)})
    )
    running_totals = ordered.with_running_values(
        sized_items,
        ["suite"],
        ["item_id", F.md5("text")],
        {"through": ordered.total(F.col("size"))},
    )
    return materialize(
        running_totals.selectExpr(
            "item_id", "text", f"(through - size) div {partition_bytes} AS part"
        )
    )


def _scan_by_partition(
    docs: DataFrame, text: Column, items: DataFrame, window: int
) -> DataFrame:
    """Add the `_CONTAMINATION_SCHEMA` columns by merging each benchmark partition's matches per distinct text."""
    digest_col = make_temp_column_name(docs, "text_digest")
    hits_col = make_temp_column_name(docs, "hits")
    keyed_docs = docs.withColumn(digest_col, F.unhex(F.sha2(text, 256)))
    scans = []
    for (partition_id,) in items.select("part").distinct().collect():
        scanner = _BenchmarkScanner(
            items.where(F.col("part") == partition_id).toArrow(), window
        )
        matches = add_columns(keyed_docs, text, _CONTAMINATION_SCHEMA, scanner).where(
            "size(passages) > 0"
        )
        scans.append(
            materialize(matches.select(digest_col, "passages", "item_ids").distinct())
        )
    passages, item_ids = (
        F.sort_array(F.flatten(F.collect_list(name)))
        for name in ("passages", "item_ids")
    )
    merged_hits = F.struct(
        _merge_passages(passages).alias("passages"),
        F.array_distinct(item_ids).alias("item_ids"),
    )
    joined = skew_safe_join(
        keyed_docs,
        union_all(scans).groupBy(digest_col).agg(merged_hits.alias(hits_col)),
        digest_col,
        "left",
    )
    array_cols = {
        name: F.coalesce(F.col(hits_col)[name], F.array())
        for name in ("passages", "item_ids")
    }
    return joined.withColumns({"n_words": _word_count(text), **array_cols}).drop(
        digest_col, hits_col
    )


def _merge_passages(passages: Column) -> Column:
    """Merge overlapping or adjacent passages in a sorted array."""

    def merge_span(acc: Column, span: Column) -> Column:
        last = acc["last"]
        extended = last.withField("end_word", F.greatest(last.end_word, span.end_word))
        extended = extended.withField("end", F.greatest(last.end, span.end))
        return F.when(
            span.first_word <= last.end_word, acc.withField("last", extended)
        ).otherwise(
            F.struct(
                F.array_append(acc["done"], last).alias("done"), span.alias("last")
            )
        )

    empty = F.array().cast(_PASSAGES_SCHEMA)
    initial = F.struct(empty.alias("done"), F.get(empty, 0).alias("last"))
    return F.aggregate(
        passages,
        initial,
        merge_span,
        lambda acc: F.array_compact(F.array_append(acc.done, acc.last)),
    )


def redact_passages(text_col: str = "text", marker: str = "") -> Column:
    """Replace each passage found by `find_contamination` with `marker`. Null text stays null."""
    text = F.make_valid_utf8(text_col)
    starts = F.array_prepend(F.col("passages.end"), 0)
    stops = F.array_append(F.col("passages.start"), F.length(text))
    clean_segments = F.zip_with(
        starts, stops, lambda start, stop: F.substring(text, start + 1, stop - start)
    )
    return F.when(text.isNotNull(), F.array_join(clean_segments, marker))
