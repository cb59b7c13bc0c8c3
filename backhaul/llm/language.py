"""Language identification by multinomial naive Bayes over hashed character n-grams.

A batch of texts is represented as the product of two sparse matrices: texts by distinct words, and distinct words
by n-gram buckets. Training sums that product per language over the whole corpus. Scoring multiplies it by the
broadcast matrix of log-probabilities, so each word's n-grams are looked up once per batch.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backhaul.llm.arrays import Words, to_code_points, mix, get_sequence_indices
from backhaul.llm.batches import add_columns, iter_chunks, text_of

UNDETERMINED = "und"

# Limit on languages times buckets. Bounds the size of the collected counts and the broadcast matrix.
MAX_MODEL_CELLS = 2**25


@dataclass(frozen=True)
class NgramHasher:
    """Hashes n-grams of length 1 to `longest` from a word's lowercased letters, padded with a space on each side."""

    longest: int = 4
    buckets: int = 2**17

    def entries(self, words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the word indices and hash buckets of all n-gram occurrences, one n-gram length at a time."""
        letters = pc.utf8_trim(
            pc.replace_substring_regex(pc.utf8_lower(words), r"[^\pL\pM]+", " "), " "
        )
        code_points, offsets = to_code_points(
            pc.replace_substring_regex(letters, "^.+$", r" \0 ")
        )
        word_indices = get_sequence_indices(offsets)
        hashes = np.zeros(len(code_points), np.uint64)
        for shift in range(min(self.longest, len(code_points))):
            hashes = mix(hashes[: len(code_points) - shift] + code_points[shift:])
            within_word = word_indices[: len(hashes)] == word_indices[shift:]
            yield word_indices[shift:][within_word], (
                hashes[within_word] % np.uint64(self.buckets)
            ).astype(np.intp)

    def count(self, texts: pa.Array) -> np.ndarray:
        """Count n-gram occurrences per bucket across all texts."""
        counts = np.zeros(self.buckets)
        for chunk in iter_chunks(texts):
            words = Words.of(chunk)
            word_counts = np.bincount(words.index, minlength=len(words.distinct))
            for word_indices, bucket_indices in self.entries(words.distinct):
                counts += np.bincount(
                    bucket_indices, word_counts[word_indices], self.buckets
                )
        return counts.astype(np.int64)


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes model with a log prior and per-bucket log-probabilities for each language, in sorted order."""

    hasher: NgramHasher
    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    def log_joint(self, texts: pa.Array) -> np.ndarray:
        """Return the joint log-probabilities as an array of shape (languages, texts)."""
        words = Words.of(texts)
        word_scores = np.zeros((len(self.languages), len(words.distinct)))
        for word_indices, bucket_indices in self.hasher.entries(words.distinct):
            for scores, log_probability in zip(word_scores, self.log_probabilities):
                scores += np.bincount(
                    word_indices, log_probability[bucket_indices], len(scores)
                )
        text_indices = get_sequence_indices(words.bounds)
        text_scores = np.array(
            [
                np.bincount(text_indices, scores[words.index], len(texts))
                for scores in word_scores
            ]
        )
        return text_scores + self.log_priors[:, None]

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the most likely language and its posterior probability for each text."""
        if not self.languages:
            return np.full(len(texts), UNDETERMINED, object), np.zeros(len(texts))
        log_joint = self.log_joint(texts)
        predictions = np.array(self.languages, object)[log_joint.argmax(axis=0)]
        posterior = 1 / np.exp(log_joint - log_joint.max(axis=0)).sum(axis=0)
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        return np.where(has_letter, predictions, UNDETERMINED), np.where(
            has_letter, posterior, 0.0
        )


def _count_ngrams(
    labelled: DataFrame, languages: tuple[str, ...], hasher: NgramHasher
) -> np.ndarray:
    """Count n-grams by language and bucket. Each task pre-aggregates its rows before the shuffle."""
    language_to_index = {language: index for index, language in enumerate(languages)}

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(language_to_index), hasher.buckets), np.int64)
        for batch in batches:
            for language in batch["language"].unique():
                texts = batch["text"].filter(pc.equal(batch["language"], language))
                totals[language_to_index[language.as_py()]] += hasher.count(texts)
        cells = np.flatnonzero(totals)
        yield pa.record_batch({"cell": cells, "uses": totals.ravel()[cells]})

    partial_counts = labelled.mapInArrow(count_partition, "cell long, uses long")
    cell_totals = (
        partial_counts.groupBy("cell").agg(F.sum("uses").alias("uses")).toArrow()
    )
    counts = np.zeros((len(languages), hasher.buckets))
    counts.ravel()[cell_totals["cell"].to_numpy()] = cell_totals["uses"].to_numpy()
    return counts


def fit_language_model(
    docs: DataFrame,
    *,
    text_col: str = "text",
    language_col: str = "lang",
    hasher: NgramHasher = NgramHasher(),
    smoothing: float = 0.1,
) -> LanguageModel:
    """Fit a model on the full text of every labelled row. Duplicate rows are each counted; null texts are skipped."""
    labelled = docs.where(
        F.col(language_col).isNotNull() & F.col(text_col).isNotNull()
    ).select(
        F.col(language_col).cast("string").alias("language"),
        text_of(text_col).alias("text"),
    )
    max_languages = MAX_MODEL_CELLS // hasher.buckets
    language_counts = (
        labelled.groupBy("language")
        .count()
        .orderBy("language")
        .limit(max_languages + 1)
        .collect()
    )
    if len(language_counts) > max_languages:
        raise ValueError(
            f"{language_col} has more than {max_languages} values; use fewer buckets to tell so many apart"
        )
    if not language_counts:
        return LanguageModel(
            hasher, (), np.zeros(0), np.zeros((0, hasher.buckets), np.float32)
        )

    languages, doc_counts = zip(*language_counts)
    counts = _count_ngrams(labelled, languages, hasher)
    # Buckets unseen in training carry no signal. Smoothing them would favour the language with the least text.
    seen = counts.any(axis=0)
    smoothed = counts[:, seen] + smoothing
    log_probabilities = np.zeros(counts.shape, np.float32)
    log_probabilities[:, seen] = np.log(smoothed / smoothed.sum(axis=1, keepdims=True))
    return LanguageModel(
        hasher,
        languages,
        np.log(np.array(doc_counts) / sum(doc_counts)),
        log_probabilities,
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, *, text_col: str = "text"
) -> DataFrame:
    """Add `lang_pred`, the most likely language of each full text, and `score`, its probability, without a shuffle.

    Texts that are null or have no letters get `und` and 0, as do all texts if the model was fitted on empty input.
    Ties go to the first language in sort order. Duplicate rows get the same result; empty input gives empty output.
    """
    return add_columns(
        docs, text_of(text_col), "lang_pred string, score double", model.predict
    )
