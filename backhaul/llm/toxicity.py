"""Toxicity scoring with a sentence-level support vector machine (SVM) and a subsequence string kernel.

The kernel of two sentences is the sum of the string kernel over all pairs of their terms. A few hundred landmark
terms define its Nyström approximation, in which the SVM is linear. A sentence's margin is then a sum over its
terms, so a task computes the kernel at most once per distinct term, and skips it when an upper bound shows that a
sentence is clean. The count and fraction of toxic sentences that make a document toxic are also learned from labels.
"""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from backhaul.llm import arrays
from backhaul.llm.batches import add_columns, text_of
from backhaul.llm.string_kernel import LandmarkIndex, WholeSubsequences
from backhaul.llm.training import sample_labelled_documents

# Longer words are split into overlapping terms, and longer sentences into multiple sentences.
TERM_LETTERS = 16
SENTENCE_TERMS = 24
MAX_SENTENCES = 3_000

_MIN_SPELLED_OUT_LETTERS = 4
_STEM_LENGTHS = (4, 6)
_MAX_VOTE_WEIGHT = 3.0
# Assumed frequency of an insult in clean texts, relative to any other term.
_BENIGN_USAGE_RATE = 0.25
# Prior log-odds against a term being an insult, which its observed counts must outweigh.
_CONFIDENT_TERM_SCORE = 9.0
_TRAINING_PASSES = 2
# Data augmentation: each toxic example also yields variants of its insult with this many noise characters inserted.
_OBFUSCATION_CHAR_COUNTS = (1, 3)
_CLEAN_MARGIN = -0.25
_MARGIN_TO_LOG_ODDS = 3.0
_TERM_CACHE_SIZE = 2**19


@dataclass(frozen=True)
class Lexicon:
    """The `insults` a model has learned, and their substrings that occur as `ordinary` words in clean texts."""

    insults: tuple[str, ...] = ()
    ordinary: tuple[str, ...] = ()

    @classmethod
    def of(cls, insults: list[str], clean_terms: pa.Array) -> "Lexicon":
        substrings = [
            insult[start:end]
            for insult in insults
            for start, end in combinations(range(len(insult) + 1), 2)
        ]
        return cls(
            tuple(insults),
            tuple(
                clean_terms.filter(
                    _lookup_indices(clean_terms, substrings) >= 0
                ).to_pylist()
            ),
        )


def _lookup_indices(words: pa.Array, among: Sequence[str]) -> np.ndarray:
    """Return the index of each word in `among`, or -1 if it is missing."""
    return pc.index_in(words, pa.array(among, words.type)).fill_null(-1).to_numpy()


def _normalize_elongated_words(tokens: pa.Array, lexicon: Lexicon) -> pa.Array:
    """Map words with three identical letters in a row to the matching insult, or else collapse those runs."""
    code_points, offsets = arrays.to_code_points(tokens)
    triples = np.flatnonzero(
        (code_points[:-2] == code_points[1:-1]) & (code_points[:-2] == code_points[2:])
    )
    token_ids = np.searchsorted(offsets, triples, "right") - 1
    is_elongated = (
        np.bincount(
            token_ids[triples + 2 < offsets[token_ids + 1]], minlength=len(tokens)
        )
        > 0
    )
    insult_lookup = {
        re.sub(r"(.)\1+", r"\1", insult): insult for insult in reversed(lexicon.insults)
    }
    normalized = [
        insult_lookup.get(re.sub(r"(.)\1+", r"\1", token))
        or re.sub(r"(.)\1{2,}", r"\1", token)
        for token in tokens.filter(is_elongated).to_pylist()
    ]
    return pc.replace_with_mask(
        tokens, pa.array(is_elongated), pa.array(normalized, tokens.type)
    )


def _merge_split_words(
    tokens: pa.Array,
    token_ids: np.ndarray,
    is_sentence_start: np.ndarray,
    lexicon: Lexicon,
) -> tuple[pa.Array, np.ndarray]:
    """Where consecutive tokens in a sentence spell an insult, as in `wo rd`, replace the first with that insult.

    Sequences made up entirely of ordinary words, such as `worth less`, are left unchanged.
    """
    prefixes = [
        insult[:end] for insult in lexicon.insults for end in range(1, len(insult))
    ]
    positions = np.flatnonzero((pc.binary_length(tokens).to_numpy() > 0)[token_ids])
    word_ids = token_ids[positions]
    sentence_ids = np.append(np.cumsum(is_sentence_start)[positions], -1)
    is_unknown = _lookup_indices(tokens, lexicon.ordinary) < 0
    token_ids = token_ids.copy()
    starts = np.flatnonzero((_lookup_indices(tokens, prefixes) >= 0)[word_ids])
    span_length = 1
    candidates = tokens.take(word_ids[starts])
    has_unknown = is_unknown[word_ids[starts]]
    while (
        can_extend := (_lookup_indices(candidates, prefixes) >= 0)
        & (sentence_ids[starts + span_length] == sentence_ids[starts])
    ).any():
        starts = starts[can_extend]
        next_ids = word_ids[starts + span_length]
        candidates = pc.binary_join_element_wise(
            candidates.filter(can_extend), tokens.take(next_ids), ""
        )
        has_unknown = has_unknown[can_extend] | is_unknown[next_ids]
        insult_ids = _lookup_indices(candidates, lexicon.insults)
        is_match = has_unknown & (insult_ids >= 0)
        token_ids[positions[starts[is_match]]] = len(tokens) + insult_ids[is_match]
        span_length += 1
    return pa.concat_arrays([tokens, pa.array(lexicon.insults, tokens.type)]), token_ids


def _merge_spelled_out_words(
    tokens: pa.Array, token_ids: np.ndarray, is_text_start: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Replace the first token in a run of single letters, such as `w o r d`, with the word the run spells."""
    is_single_letter = (pc.utf8_length(tokens).to_numpy() == 1)[token_ids]
    run_offsets = np.append(
        np.flatnonzero(arrays.changes(is_single_letter) | is_text_start), len(token_ids)
    )
    letter_runs = np.flatnonzero(
        is_single_letter[run_offsets[:-1]]
        & (np.diff(run_offsets) >= _MIN_SPELLED_OUT_LETTERS)
    )
    positions, offsets = arrays.gather(run_offsets, letter_runs)
    merged_words = pc.binary_join(
        arrays.to_list_array(tokens.take(token_ids[positions]), offsets),
        pa.scalar("", tokens.type),
    )
    token_ids = token_ids.copy()
    token_ids[run_offsets[letter_runs]] = len(tokens) + np.arange(len(letter_runs))
    return pa.concat_arrays([tokens, merged_words]), token_ids


def _split_into_terms(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the terms and each word's offsets into them. Long words become sliding windows with 50% overlap."""
    lengths = pc.utf8_length(words).to_numpy()
    stride = TERM_LETTERS // 2
    offsets = arrays.lengths_to_offsets(
        np.where(lengths > 0, np.maximum(1, (lengths - 1) // stride), 0)
    )
    indices = arrays.get_sequence_indices(offsets)
    is_long = lengths > TERM_LETTERS
    windows = [
        word[start : start + TERM_LETTERS]
        for word in words.filter(is_long).to_pylist()
        for start in range(0, len(word) - stride, stride)
    ]
    indices[is_long[indices]] = len(words) + np.arange(len(windows))
    return (
        pa.concat_arrays([words, pa.array(windows, words.type)])
        .take(indices)
        .cast(pa.string()),
        offsets,
    )


@dataclass(frozen=True)
class Sentences:
    """Tokenized sentences. `index` lists each sentence's distinct `terms`, and `text` is its source text's index."""

    terms: pa.Array
    index: np.ndarray
    bounds: np.ndarray
    text: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, lexicon: Lexicon = Lexicon()) -> "Sentences":
        """Tokenize texts into sentences of lowercase, letter-only terms, ignoring punctuation inside words."""
        words = arrays.Words.of(texts)
        text_ids = arrays.get_sequence_indices(words.bounds).astype(np.int32)
        is_start = arrays.changes(text_ids)
        tokens = pc.replace_substring_regex(
            pc.utf8_lower(words.distinct), r"[^\pL\pM]+", ""
        )
        tokens, token_ids = _merge_spelled_out_words(
            _normalize_elongated_words(tokens, lexicon), words.index, is_start
        )
        ends_sentence = pc.match_substring_regex(
            words.distinct, r"[.!?。！？]$"
        ).to_numpy(zero_copy_only=False)
        is_start[1:] |= ends_sentence[words.index[:-1]]
        tokens, token_ids = _merge_split_words(tokens, token_ids, is_start, lexicon)

        windows, window_offsets = _split_into_terms(tokens)
        positions, word_offsets = arrays.gather(window_offsets, token_ids)
        word_indices = arrays.get_sequence_indices(word_offsets)
        sentence_starts = arrays.find_run_starts(
            arrays.changes(np.cumsum(is_start, dtype=np.int32)[word_indices])
        )
        is_start = (
            np.arange(len(word_indices)) - sentence_starts
        ) % SENTENCE_TERMS == 0

        terms = windows.dictionary_encode()
        pairs = arrays.sorted_unique(
            (np.cumsum(is_start) - 1) << 32 | terms.indices.to_numpy()[positions]
        )
        offsets = np.append(np.flatnonzero(arrays.changes(pairs >> 32)), len(pairs))
        return cls(
            terms.dictionary,
            pairs.astype(np.int32),
            offsets,
            text_ids[word_indices[is_start]],
        )

    def reduce(self, operation: np.ufunc, term_values: np.ndarray) -> np.ndarray:
        """Aggregate per-term values into one value per sentence."""
        return operation.reduceat(term_values[self.index], self.bounds[:-1])

    def kernel(
        self, sentence_ids: np.ndarray, term_kernel: Callable[[pa.Array], np.ndarray]
    ) -> np.ndarray:
        """Compute the kernel matrix of the given sentences by summing `term_kernel` over their terms."""
        positions, offsets = arrays.gather(self.bounds, sentence_ids)
        term_ids, inverse = np.unique(self.index[positions], return_inverse=True)
        term_matrix = term_kernel(self.terms.take(term_ids))
        lengths = np.diff(offsets)
        matrix = np.zeros((len(sentence_ids), term_matrix.shape[1]), np.float32)
        for i in range(lengths.max(initial=0)):
            matrix[lengths > i] += term_matrix[inverse[offsets[:-1][lengths > i] + i]]
        return matrix


class SentenceClassifier:
    """A sentence-level SVM whose margin is positive for toxic sentences.

    The margin is the sum of `bias`, the `landmarks` kernel times `weights`, and the `wholes` features times
    `whole_weights`.
    """

    def __init__(
        self,
        landmarks: LandmarkIndex,
        weights: np.ndarray,
        subsequences: WholeSubsequences,
        subsequence_weights: np.ndarray,
        bias: float,
    ):
        self.landmarks = landmarks
        self.weights = weights
        self.bias = bias
        self.wholes = subsequences
        self.whole_weights = subsequence_weights
        self._terms = pa.array([], pa.string())
        self._sums = np.zeros(0)
        self._is_exact = np.zeros(0, bool)

    def margins(self, sentences: Sentences) -> np.ndarray:
        return self.bias + sentences.reduce(
            np.add, self._added_by(sentences.terms, self.landmarks.weighted_sum)
        )

    def _added_by(
        self,
        terms: pa.Array,
        landmark_scorer: Callable[[pa.Array, np.ndarray], np.ndarray],
    ) -> np.ndarray:
        return landmark_scorer(terms, self.weights) + self.wholes.weighted_sum(
            terms, self.whole_weights
        )

    def margins_from(self, floor: float, sentences: Sentences) -> np.ndarray:
        """Return the sentence margins, clipped to a minimum of `floor`.

        A new term starts with only an upper bound on its contribution. Its exact kernel is computed once it appears
        in a sentence whose upper bound exceeds the floor. Bounds and exact values are cached for the first terms seen.
        """
        # Build the hash table on the chunk's distinct terms, which are far fewer than the cached ones.
        matches = _lookup_indices(self._terms, sentences.terms)
        cache_idx = np.full(len(sentences.terms), -1)
        cache_idx[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        new_terms = sentences.terms.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self._terms) + np.arange(len(new_terms))
        scores = np.concatenate(
            (self._sums, self._added_by(new_terms, self.landmarks.ceiling))
        )
        is_exact = np.pad(self._is_exact, (0, len(new_terms)))

        candidate_ids = np.flatnonzero(
            self.bias + sentences.reduce(np.add, scores[cache_idx]) > floor
        )
        rescore_ids = arrays.sorted_unique(
            sentences.index[arrays.gather(sentences.bounds, candidate_ids)[0]]
        )
        rescore_ids = rescore_ids[~is_exact[cache_idx[rescore_ids]]]
        scores[cache_idx[rescore_ids]] = self._added_by(
            sentences.terms.take(rescore_ids), self.landmarks.weighted_sum
        )
        is_exact[cache_idx[rescore_ids]] = True

        if len(scores) <= _TERM_CACHE_SIZE:
            self._terms = pa.concat_arrays([self._terms, new_terms])
        self._sums, self._is_exact = (
            scores[: len(self._terms)],
            is_exact[: len(self._terms)],
        )
        return np.maximum(
            floor, self.bias + sentences.reduce(np.add, scores[cache_idx])
        )


def _compute_document_features(
    margins: np.ndarray, text: np.ndarray, num_texts: int
) -> np.ndarray:
    """Build features from each text's count and fraction of toxic sentences. Those inside the margin count in part."""
    toxic_counts = np.bincount(
        text, np.interp(margins, (_CLEAN_MARGIN, 1), (0, 1)), num_texts
    )
    return np.column_stack(
        (
            np.log1p(toxic_counts),
            np.sqrt(
                toxic_counts / np.maximum(np.bincount(text, minlength=num_texts), 1)
            ),
        )
    )


@dataclass(frozen=True)
class ToxicityModel:
    """A sentence classifier and a linear model that maps document features to a document-level margin."""

    machine: SentenceClassifier | None
    slopes: np.ndarray
    offset: float
    lexicon: Lexicon = Lexicon()

    def score(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's toxicity score, from 0 to 1, and its number of toxic sentences."""
        sentences = Sentences.of(texts, self.lexicon)
        if self.machine:
            margins = self.machine.margins_from(_CLEAN_MARGIN, sentences)
        else:
            margins = np.full(len(sentences.text), self.offset)
        log_odds = _MARGIN_TO_LOG_ODDS * (
            _compute_document_features(margins, sentences.text, len(texts))
            @ self.slopes
            + self.offset
        )
        has_sentences = np.bincount(sentences.text, minlength=len(texts)) > 0
        return has_sentences * arrays.sigmoid(log_odds), np.bincount(
            sentences.text[margins >= 0], minlength=len(texts)
        )


def fit_linear_svm(
    features: np.ndarray, is_positive: np.ndarray, cost: float
) -> tuple[np.ndarray, float]:
    """Return the weights and bias that minimise `|weights|² / 2 + cost * sum(hinge²)`, using primal Newton steps."""
    signed_features = (
        np.column_stack((features, np.ones(len(features))))
        * np.where(is_positive, 1, -1)[:, None]
    )
    penalty = np.append(np.ones(features.shape[1]), 1e-6) / (2 * cost)

    def objective(coefs: np.ndarray) -> float:
        return penalty @ coefs**2 + np.sum(
            np.maximum(0, 1 - signed_features @ coefs) ** 2
        )

    coefs = np.zeros(signed_features.shape[1])
    for _ in range(100):
        support_vectors = signed_features[signed_features @ coefs < 1]
        step = (
            np.linalg.solve(
                support_vectors.T @ support_vectors + np.diag(penalty),
                support_vectors.sum(axis=0),
            )
            - coefs
        )
        candidate = min(
            (coefs + step / 2**halvings for halvings in range(8)), key=objective
        )
        if objective(candidate) > objective(coefs) * (1 - 1e-6):
            break
        coefs = candidate
    return coefs[:-1], float(coefs[-1])


def _document_frequencies(sentences: Sentences, mask: np.ndarray) -> np.ndarray:
    """Count the texts that contain each term in a sentence selected by `mask`.

    Duplicate sentences are ignored, as are near-duplicate texts, which tend to share their minimum sentence hash.
    """
    sentence_hashes = sentences.reduce(
        np.add, arrays.mix(np.arange(len(sentences.terms), dtype=np.uint64))
    )
    text_starts = np.flatnonzero(arrays.changes(sentences.text[mask]))
    unique_text_starts = text_starts[
        ~arrays.is_duplicate(np.minimum.reduceat(sentence_hashes[mask], text_starts))
    ]
    mask = np.isin(sentences.text, sentences.text[mask][unique_text_starts])
    unique_sentence_ids = np.flatnonzero(mask)[
        np.unique(sentence_hashes[mask], return_index=True)[1]
    ]
    positions, offsets = arrays.gather(sentences.bounds, unique_sentence_ids)
    text_ids = np.repeat(
        sentences.text[unique_sentence_ids].astype(np.int64), np.diff(offsets)
    )
    pairs = arrays.sorted_unique(text_ids << 32 | sentences.index[positions])
    return np.bincount(pairs.astype(np.int32), minlength=len(sentences.terms))


def _score_terms(
    terms: pa.Array, toxic_counts: np.ndarray, clean_counts: np.ndarray
) -> np.ndarray:
    """Return the log-likelihood ratio of each term being an insult versus being randomly distributed across texts.

    Other terms with the same stem each add a capped vote, so that rare variants of an insult reinforce each other.
    """
    base_rate = toxic_counts.sum() / (toxic_counts.sum() + clean_counts.sum())
    insult_rate = 1 - (1 - base_rate) * _BENIGN_USAGE_RATE
    log_ratios = toxic_counts * np.log(insult_rate / base_rate) + clean_counts * np.log(
        _BENIGN_USAGE_RATE
    )
    votes = np.minimum(log_ratios, _MAX_VOTE_WEIGHT)
    stem_support = np.zeros(len(terms))
    for stem_length in _STEM_LENGTHS:
        stem_ids = (
            pc.utf8_slice_codeunits(terms, 0, stem_length)
            .dictionary_encode()
            .indices.to_numpy()
        )
        stem_support = np.maximum(
            stem_support,
            np.bincount(stem_ids, votes)[stem_ids] - votes - _MAX_VOTE_WEIGHT,
        )
    return log_ratios + np.minimum(stem_support, _CONFIDENT_TERM_SCORE - 1)


def _top_k_indices(values: np.ndarray, among: np.ndarray, k: int) -> np.ndarray:
    return among[np.argsort(-values[among], kind="stable")[:k]]


def _choose_landmarks(
    terms: pa.Array, insult_ids: np.ndarray, benign_ids: np.ndarray, count: int
) -> LandmarkIndex:
    """Select the likely insults as landmarks, along with the most similar benign terms as hard negatives."""
    similarity = LandmarkIndex(terms.take(insult_ids)).nearest(terms)
    hard_negatives = _top_k_indices(
        similarity, np.setdiff1d(benign_ids, insult_ids), count - len(insult_ids)
    )
    return LandmarkIndex(terms.take(np.concatenate((insult_ids, hard_negatives))))


def _obfuscate_terms(
    sentences: Sentences, toxic: np.ndarray, term_scores: np.ndarray, num_chars: int
) -> pa.Array:
    """Return each toxic sentence's top-scoring term with `num_chars` underscores inserted at varying positions."""
    variants = []
    for i, sentence_id in enumerate(toxic):
        term_ids = sentences.index[
            sentences.bounds[sentence_id] : sentences.bounds[sentence_id + 1]
        ]
        term = sentences.terms[term_ids[term_scores[term_ids].argmax()]].as_py()
        for _ in range(num_chars):
            position = 1 + i % max(1, len(term) - 1)
            term = f"{term[:position]}_{term[position:]}"
        variants.append(term)
    return pa.array(variants, pa.string())


def _fit_sentence_classifier(
    sentences: Sentences,
    in_toxic_text: np.ndarray,
    num_landmarks: int,
    cost: float,
    max_sentences: int,
) -> tuple[SentenceClassifier, Lexicon]:
    """Derive sentence labels from the text labels and fit the SVM on them.

    Every sentence of a clean text is clean. A sentence of a toxic text is toxic if it is the only sentence or contains
    a likely insult, and is otherwise excluded. Obfuscated insults are added as positive examples. Clean sentences are
    plentiful, so each pass uses hard negative mining to add those with the highest margins.
    """
    clean_counts = _document_frequencies(sentences, ~in_toxic_text)
    term_scores = _score_terms(
        sentences.terms, _document_frequencies(sentences, in_toxic_text), clean_counts
    )
    threshold = min(
        _CONFIDENT_TERM_SCORE, term_scores.max() - abs(term_scores.max()) * 2 / 3
    )
    insult_ids = _top_k_indices(
        term_scores,
        np.flatnonzero(term_scores >= threshold),
        max(1, num_landmarks // 2),
    )
    landmarks = _choose_landmarks(
        sentences.terms, insult_ids, np.flatnonzero(clean_counts), num_landmarks
    )
    insults = sentences.terms.take(insult_ids)
    projection = landmarks.nystrom_map()
    subsequences = WholeSubsequences(insults)

    def featurize(terms: pa.Array) -> np.ndarray:
        return np.hstack(
            (landmarks.kernel(terms) @ projection, subsequences.features(terms))
        )

    is_only_sentence = (np.bincount(sentences.text) == 1)[sentences.text]
    toxic_ids = np.flatnonzero(
        in_toxic_text
        & (is_only_sentence | (sentences.reduce(np.maximum, term_scores) >= threshold))
    )
    toxic_ids = toxic_ids[:: 1 + len(toxic_ids) // max_sentences]
    augmented = (
        featurize(_obfuscate_terms(sentences, toxic_ids, term_scores, num_chars))
        for num_chars in _OBFUSCATION_CHAR_COUNTS
    )
    positives = np.vstack((sentences.kernel(toxic_ids, featurize), *augmented))
    # Treat sentences that resemble no landmark, such as those in another language, as clean.
    zero_negatives = np.zeros((len(toxic_ids), positives.shape[1]))

    classifier = SentenceClassifier(
        LandmarkIndex(insults),
        np.ones(len(insults)),
        subsequences,
        np.ones(len(insults)),
        0.0,
    )
    clean_ids = np.zeros(0, np.int64)
    for _ in range(_TRAINING_PASSES):
        hard_negatives = _top_k_indices(
            classifier.margins(sentences), np.flatnonzero(~in_toxic_text), max_sentences
        )
        clean_ids = np.union1d(clean_ids, hard_negatives)
        features = np.vstack(
            (positives, sentences.kernel(clean_ids, featurize), zero_negatives)
        )
        weights, bias = fit_linear_svm(
            features, np.arange(len(features)) < len(positives), cost
        )
        nystrom_weights, subsequence_weights = np.split(weights, [projection.shape[1]])
        classifier = SentenceClassifier(
            landmarks,
            projection @ nystrom_weights,
            subsequences,
            subsequence_weights,
            bias,
        )
    return classifier, Lexicon.of(
        insults.to_pylist(), sentences.terms.filter(clean_counts > 0)
    )


def fit_on_texts(
    texts: pa.Array,
    is_toxic: np.ndarray,
    landmarks: int = 384,
    cost: float = 1.0,
    max_sentences: int = MAX_SENTENCES,
) -> ToxicityModel:
    """Fit a toxicity model in memory on labelled sentences or longer texts."""
    sentences = Sentences.of(texts)
    in_toxic_text = is_toxic[sentences.text]
    if in_toxic_text.all() or not in_toxic_text.any():
        return ToxicityModel(None, np.zeros(2), 1.0 if in_toxic_text.any() else -1.0)
    classifier, lexicon = _fit_sentence_classifier(
        sentences, in_toxic_text, landmarks, cost, max_sentences
    )
    sentences = Sentences.of(texts, lexicon)
    doc_features = _compute_document_features(
        classifier.margins_from(_CLEAN_MARGIN, sentences), sentences.text, len(texts)
    )
    return ToxicityModel(
        classifier, *fit_linear_svm(doc_features, is_toxic, cost), lexicon
    )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    label_col: str = "toxic",
    id_col: str = "doc_id",
    text_col: str = "text",
    max_documents: int = 3_000,
    max_bytes: int = 6 * 2**20,
    max_sentences: int = MAX_SENTENCES,
    landmarks: int = 384,
) -> ToxicityModel:
    """Fit a model on a sample of the labelled sentences or documents, limited by `max_documents` and `max_bytes`.

    The SVM trains on at most `max_sentences` evenly spaced toxic sentences from the sample, and each of its two
    passes adds up to that many clean ones. Half of the `landmarks` go to the top-scoring terms, which caps the number
    of insults learned. No other limits apply, and scoring processes every sentence of every text.

    If only one class is present, the model always predicts it. With no examples, it predicts every text as clean.
    """
    sample = sample_labelled_documents(
        docs, labels, label_col, max_documents, max_bytes, id_col, text_col
    )
    return fit_on_texts(*sample, landmarks, max_sentences=max_sentences)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, *, text_col: str = "text"
) -> DataFrame:
    """Add a `score` column (0 to 1, at least 0.5 for a toxic text) and a `toxic_sentences` count.

    Texts are never truncated. A text that is null or has no letters scores 0. Duplicate rows get identical results,
    empty input gives empty output, and no shuffle is needed.
    """
    return add_columns(
        docs,
        text_of(text_col),
        "score double, toxic_sentences long",
        model.score,
        stays_loaded=True,
    )
