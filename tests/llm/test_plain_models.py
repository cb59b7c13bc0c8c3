"""Test classifier queries end to end against per-document Python reference implementations. All texts are synthetic."""

import math
import random
import re
import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import combinations, groupby

import numpy as np
import pytest
import regex
import xxhash

from backhaul.llm import arrays, language, quality, queries, string_kernel, toxicity
from backhaul.llm.corpus import in_fold, read_corpus_table
from tests.llm.support import (
    SYLLABLES,
    collect_sorted_by_id,
    generate_prose,
    expected_whole_word_feature,
    split_words,
    write_corpus,
)

RNG = random.Random(0)
INSULTS = ("blockhead", "nincompoop", "dimwit")
CLEAN_SAMPLES = [
    (generate_prose(RNG, RNG.choice([1, 2, 20, 150]), lang), lang)
    for lang in [*SYLLABLES, "en"] * 20
]
TOXIC_SAMPLES = [
    (f"{generate_prose(RNG, 12)[:-1]} {insult} {generate_prose(RNG, 4)}", "en")
    for insult in INSULTS * 15
]
LOW_QUALITY_SAMPLES = [
    (f"{generate_prose(RNG, 70)} {'BUY!! NOW!! 24/7, ' * count}", None)
    for count in range(10, 30)
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " \n",
    "12 + 3",
    "Then dimxwit. Then dimxwit!",
    "thenhe" * 9,
    generate_prose(RNG, 80).replace(".", ""),
    "e",
]
EDGE_CASE_TEXTS += ["Then dxixmwxit.", "Bxlxoxcxkxhead hean."]
LABELLED_SAMPLES = CLEAN_SAMPLES + TOXIC_SAMPLES + LOW_QUALITY_SAMPLES
DOCUMENTS = [
    (doc_id, *row)
    for doc_id, row in enumerate(
        [
            *LABELLED_SAMPLES,
            CLEAN_SAMPLES[0],
            *((text, "de") for text in EDGE_CASE_TEXTS),
        ]
    )
]
TEXTS = [text for _, text, _ in DOCUMENTS]


@pytest.fixture(scope="module")
def corpus(tmp_path_factory) -> str:
    labels = [
        (doc_id, int(row not in LOW_QUALITY_SAMPLES), int(row in TOXIC_SAMPLES))
        for doc_id, row in enumerate(LABELLED_SAMPLES)
    ]
    return write_corpus(
        tmp_path_factory.mktemp("corpus"), documents=DOCUMENTS, labels=labels
    )


def sigmoid(value):
    return 1 / (1 + np.exp(-value))


@cache
def scrambled(value: int) -> int:
    return int(arrays.mix(np.array([value % 2**64], np.uint64))[0])


def ngram_buckets(text: str | None) -> list[int]:
    hasher, buckets = language.NgramHasher(), []
    for word in split_words(text):
        letters = " ".join(regex.findall(r"[\pL\pM]+", word.lower()))
        padded = f" {letters} " if letters else ""
        for start in range(len(padded)):
            hashed = 0
            for character in padded[start : start + hasher.longest]:
                hashed = scrambled(hashed + ord(character))
                buckets.append(hashed % hasher.buckets)
    return buckets


def test_language_predictions_match_reference_naive_bayes(spark, corpus):
    bucket_counts = defaultdict(Counter)
    doc_counts = Counter()
    for doc_id, text, lang in DOCUMENTS:
        if None not in (text, lang) and zlib.crc32(b"%d" % doc_id) % 4 != 2:
            bucket_counts[lang].update(ngram_buckets(text))
            doc_counts[lang] += 1
    vocab = set().union(*bucket_counts.values())
    totals = {
        lang: freqs.total() + 0.1 * len(vocab) for lang, freqs in bucket_counts.items()
    }

    def predict(text: str | None) -> tuple:
        if not regex.search(r"\pL", text or ""):
            return "und", 0.0
        in_vocab = [bucket for bucket in ngram_buckets(text) if bucket in vocab]
        log_joint = {
            lang: math.log(doc_counts[lang])
            + sum(math.log((freqs[bucket] + 0.1) / totals[lang]) for bucket in in_vocab)
            for lang, freqs in sorted(bucket_counts.items())
        }
        best = max(log_joint, key=log_joint.get)
        return best, pytest.approx(
            1 / sum(math.exp(value - log_joint[best]) for value in log_joint.values()),
            abs=1e-5,
        )

    assert collect_sorted_by_id(
        queries.document_languages(spark, corpus), "lang_pred", "score"
    ) == list(map(predict, TEXTS))


@cache
def subsequence_weights(term: str) -> Counter:
    """Return the normalized weight of each hashed subsequence, using its occurrence with the shortest span."""
    padded, weights, squared_norm = f" {term} ", Counter(), 0.0
    for positions in combinations(range(len(padded)), string_kernel.SUBSEQUENCE_LENGTH):
        hashed, weight = 0, string_kernel.GAP_DECAY ** (
            positions[-1] - positions[0] + 1 - len(positions)
        )
        for n_rounds, pos in enumerate(positions, 1):
            code = ord(padded[pos])
            for _ in range(n_rounds):
                code = scrambled(code)
            hashed ^= code >> (64 - string_kernel.HASH_BITS)
        weights[hashed] = max(weights[hashed], weight)
        squared_norm += weight**2
    return Counter(
        {hashed: weight / squared_norm**0.5 for hashed, weight in weights.items()}
    )


def extract_sentence_terms(text: str | None) -> list[set[str]]:
    """Return the set of terms in each sentence. Assumes the text has no elongated, split or spelled-out words."""
    sentences = [[]]
    width = toxicity.TERM_LETTERS
    max_terms = toxicity.SENTENCE_TERMS
    for word in split_words(text):
        if letters := regex.sub(r"[^\pL\pM]", "", word.lower()):
            starts = range(0, max(1, len(letters) - width // 2), width // 2)
            sentences[-1] += [letters[start : start + width] for start in starts]
        if re.search(r"[.!?]$", word):
            sentences.append([])
    return [
        set(terms[start : start + max_terms])
        for terms in sentences
        for start in range(0, len(terms), max_terms)
    ]


def test_toxicity_scores_match_reference_string_kernel(spark, corpus):
    docs, labels = (
        read_corpus_table(spark, corpus, name) for name in ("documents", "labels")
    )
    model = toxicity.fit_toxicity_model(docs, labels.where(~in_fold(0, 5)))
    landmarks = list(
        map(subsequence_weights, model.machine.landmarks.strings.to_pylist())
    )

    @cache
    def score_term(term: str) -> float:
        weights = subsequence_weights(term)
        dot_products = [
            sum(
                weights[key] * landmark[key] for key in weights.keys() & landmark.keys()
            )
            for landmark in landmarks
        ]
        whole_word_score = [
            expected_whole_word_feature(insult, term)
            for insult in model.lexicon.insults
        ] @ model.machine.whole_weights
        return (
            np.array(dot_products) ** string_kernel.DEGREE @ model.machine.weights
            + whole_word_score
        )

    def score_document(text: str | None) -> float:
        margins = [
            model.machine.bias + sum(map(score_term, terms))
            for terms in extract_sentence_terms(text)
        ]
        if not margins:
            return 0.0
        soft_count = sum(min(1, max(0, (margin + 0.25) / 1.25)) for margin in margins)
        return sigmoid(
            3
            * (
                model.slopes
                @ [math.log1p(soft_count), math.sqrt(soft_count / len(margins))]
                + model.offset
            )
        )

    expected = list(map(score_document, TEXTS))
    assert collect_sorted_by_id(
        queries.toxicity_scores(spark, corpus), "score"
    ) == pytest.approx(expected, abs=1e-6)
    assert [value >= 0.5 for value in expected[: len(LABELLED_SAMPLES)]] == [
        row in TOXIC_SAMPLES for row in LABELLED_SAMPLES
    ]


def word_features(words: list[str], pos: int, passage_start: int) -> list[bool]:
    word, lowered = words[pos], [word.lower() for word in words[: pos + 1]]
    patterns = (
        r"^\p{Lu}",
        r"\p{Lu}{2}",
        r"\pN",
        r"^\PL+$",
        r"[.?!]$",
        r"[,;:]$",
        r"[^\pL\pN]{2}",
    )
    trigrams = list(zip(lowered, lowered[1:], lowered[2:]))
    repetition_flags = [
        lowered[-1] in lowered[-2:-1],
        lowered[-1] in lowered[passage_start:-1],
        bool(trigrams) and trigrams[-1] in trigrams[:-1],
    ]
    shape = regex.sub(
        r"\pN+",
        "0",
        regex.sub(r"\p{Lu}+", "A", regex.sub(r"[\p{Ll}\p{Lo}\pM]+", "a", word)),
    )
    hashed = (
        (xxhash.xxh3_64_intdigest(form.encode()) % 64, 64)
        for form in (shape, lowered[-1])
    )
    one_hot = [
        bucket == active
        for active, count in [(min(len(word), 12) - 1, 12), *hashed]
        for bucket in range(count)
    ]
    return [
        *(bool(regex.search(pattern, word)) for pattern in patterns),
        *repetition_flags,
        *one_hot,
    ]


def test_quality_scores_match_reference_gated_attention(spark, corpus):
    weights = queries.train_corpus_quality_model(spark, corpus).weights

    def score_document(text: str | None) -> float:
        words, hidden = split_words(text), []
        if not words:
            return 0.0
        n_passages = math.ceil(len(words) / quality.PASSAGE_WORDS)
        for _, group in groupby(
            range(len(words)), lambda pos: pos * n_passages // len(words)
        ):
            positions = list(group)
            features = np.sum(
                [word_features(words, pos, positions[0]) for pos in positions], axis=0
            ) / (len(positions) + 4)
            hidden.append(np.tanh(features @ weights.encoder + weights.encoder_bias))
        gated = (
            np.tanh(passage @ weights.content) * sigmoid(passage @ weights.gate)
            for passage in hidden
        )
        pooled = np.average(
            hidden,
            axis=0,
            weights=[math.exp(passage @ weights.focus) for passage in gated],
        )
        return sigmoid(pooled @ weights.output + weights.output_bias[0])

    expected = list(map(score_document, TEXTS))
    assert collect_sorted_by_id(
        queries.quality_scores(spark, corpus), "score"
    ) == pytest.approx(expected, abs=1e-6)
    assert [value < 0.5 for value in expected[: len(LABELLED_SAMPLES)]] == [
        row in LOW_QUALITY_SAMPLES for row in LABELLED_SAMPLES
    ]
