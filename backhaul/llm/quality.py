"""Document quality scoring with attention-based multiple-instance learning.

Each document is a bag of passages, labelled only at the document level. Passages are encoded with word, word-shape
and repetition features. Gated attention learns a weight for each passage, and the pooled representation is scored.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from backhaul.llm import arrays, attention
from backhaul.llm.batches import add_columns, iter_chunks, text_of
from backhaul.llm.training import sample_labelled_documents

PASSAGE_WORDS = 64

_LENGTH_BUCKETS = 12
_SHAPE_BUCKETS = 64
_WORD_BUCKETS = 64
_WORD_FEATURE_PATTERNS = (
    r"^\p{Lu}",
    r"\p{Lu}{2}",
    r"\pN",
    r"^\PL+$",
    r"[.?!]$",
    r"[,;:]$",
    r"[^\pL\pN]{2}",
)


def _categorical_features(
    distinct_words: pa.Array, hashes: np.ndarray
) -> list[tuple[np.ndarray, int]]:
    """Return `(bucket_ids, n_buckets)` for word length, word shape (`Word,` becomes `Aa,`) and word hash."""
    shapes = distinct_words
    for pattern, replacement in (
        (r"[\p{Ll}\p{Lo}\pM]+", "a"),
        (r"\p{Lu}+", "A"),
        (r"\pN+", "0"),
    ):
        shapes = pc.replace_substring_regex(shapes, pattern, replacement)
    shapes = shapes.dictionary_encode()
    shape_hashes = arrays.hash_strings(shapes.dictionary)[shapes.indices.to_numpy()]
    return [
        (
            np.clip(pc.utf8_length(distinct_words).to_numpy(), 1, _LENGTH_BUCKETS) - 1,
            _LENGTH_BUCKETS,
        ),
        ((shape_hashes % np.uint64(_SHAPE_BUCKETS)).astype(np.int32), _SHAPE_BUCKETS),
        ((hashes % np.uint64(_WORD_BUCKETS)).astype(np.int32), _WORD_BUCKETS),
    ]


def _repetition_features(
    hashes: np.ndarray, text: np.ndarray, passage_idx: np.ndarray
) -> list[np.ndarray]:
    """Flag words that repeat the previous word, repeat within their passage, or end a trigram repeated in their text."""
    word_keys = arrays.mix(hashes + text.astype(np.uint64))
    trigram_keys = np.arange(len(hashes), dtype=np.uint64)
    trigram_hashes = arrays.mix(arrays.mix(word_keys[:-2] + hashes[1:-1]) + hashes[2:])
    trigram_keys[2:] = np.where(text[2:] == text[:-2], trigram_hashes, trigram_keys[2:])
    return [
        ~arrays.changes(word_keys),
        arrays.is_duplicate(hashes + passage_idx.astype(np.uint64)),
        arrays.is_duplicate(trigram_keys),
    ]


def encode_passages(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Split each text evenly into passages. Return one feature row per passage and the passage count per text."""
    words = arrays.Words.of(texts)
    lengths = np.diff(words.bounds)
    text_idx = arrays.get_sequence_indices(words.bounds)
    counts = -(-lengths // PASSAGE_WORDS)
    positions = np.arange(len(text_idx)) - words.bounds[text_idx]
    passage_idx = (
        arrays.lengths_to_offsets(counts)[text_idx]
        + positions * counts[text_idx] // lengths[text_idx]
    )
    n_passages = counts.sum()

    hashes = arrays.hash_strings(pc.utf8_lower(words.distinct))
    pattern_masks = (
        pc.match_substring_regex(words.distinct, pattern).to_numpy(zero_copy_only=False)
        for pattern in _WORD_FEATURE_PATTERNS
    )
    flags = [mask[words.index] for mask in pattern_masks] + _repetition_features(
        hashes[words.index], text_idx, passage_idx
    )
    feature_counts = [
        np.bincount(passage_idx[flag], minlength=n_passages)[:, None] for flag in flags
    ]
    for bucket_ids, n_buckets in _categorical_features(words.distinct, hashes):
        bucket_counts = np.bincount(
            passage_idx * n_buckets + bucket_ids[words.index],
            minlength=n_passages * n_buckets,
        )
        feature_counts.append(bucket_counts.reshape(n_passages, n_buckets))
    # Smooth the denominator so that very short passages don't get extreme frequencies.
    smoothed_lengths = np.bincount(passage_idx, minlength=n_passages)[:, None] + 4
    return (
        np.hstack(feature_counts, dtype=np.float32)
        / smoothed_lengths.astype(np.float32),
        counts,
    )


@dataclass(frozen=True)
class QualityModel:
    """A trained attention network, or a constant score if the training data did not contain both classes."""

    weights: attention.Weights | None
    constant: float = 1.0

    def score(self, texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Return each text's probability of being high quality and the attention weights of its passages."""
        passages, counts = encode_passages(texts)
        scores = np.zeros(len(texts))
        nonzero_counts = counts[counts > 0]
        if self.weights is None:
            scores[counts > 0], attention_weights = self.constant, np.repeat(
                1 / nonzero_counts, nonzero_counts
            )
        else:
            output = attention.forward(
                self.weights, passages, arrays.lengths_to_offsets(nonzero_counts)
            )
            # Round because the floating-point error of matrix products varies with batch size.
            scores[counts > 0], attention_weights = (
                output.probability.round(9),
                output.attention,
            )
        return scores, arrays.to_list_array(
            attention_weights.astype(np.float32), arrays.lengths_to_offsets(counts)
        )


def fit_on_texts(
    texts: pa.Array, is_high_quality: np.ndarray, seed: int = 0
) -> QualityModel:
    """Fit on labelled texts in memory. Texts without words are ignored."""
    if not len(texts):
        return QualityModel(None)
    passages, counts = map(
        np.concatenate, zip(*map(encode_passages, iter_chunks(texts)))
    )
    labels = is_high_quality[counts > 0]
    if labels.all() or not labels.any():
        return QualityModel(None, float(labels.all()))
    return QualityModel(
        attention.train(
            passages, arrays.lengths_to_offsets(counts[counts > 0]), labels, seed=seed
        )
    )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    label_col: str = "quality",
    id_col: str = "doc_id",
    text_col: str = "text",
    max_documents: int = 4_000,
    max_bytes: int = 12 * 2**20,
    seed: int = 0,
) -> QualityModel:
    """Fit on a sample of the labelled documents, bounded by `max_documents` and `max_bytes`. Label 1 is high quality.

    If the sample has only one class, the model always predicts it. If the sample is empty, it predicts high quality.
    """
    sample = sample_labelled_documents(
        docs, labels, label_col, max_documents, max_bytes, id_col, text_col
    )
    return fit_on_texts(*sample, seed)


def score_quality(
    docs: DataFrame, model: QualityModel, *, text_col: str = "text"
) -> DataFrame:
    """Add `score`, the probability that a text is high quality, and `attention`, the weight of each of its passages.

    Long texts are not truncated. A text that is null or has no words has no passages and scores 0.
    Duplicate rows get identical results, empty input gives empty output, and no shuffle is needed.
    """
    return add_columns(
        docs, text_of(text_col), "score double, attention array<float>", model.score
    )
