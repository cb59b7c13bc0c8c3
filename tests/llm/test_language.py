import math
import random
import zlib
from collections import Counter

import pyarrow as pa
import pytest

from backhaul.llm import language, queries
from tests.llm.support import (
    SYLLABLES,
    collect_sorted_by_id,
    frame,
    generate_prose,
    stored,
    write_corpus,
)

RNG = random.Random(0)
TRAINING_SAMPLES = [
    (generate_prose(RNG, 60, name), name)
    for name in [*SYLLABLES, "en"]
    for _ in range(3)
]


def ngrams(text: str) -> list[str]:
    padded = [f" {word.lower().strip('.')} " for word in text.split()]
    return [
        word[start : start + n]
        for word in padded
        for n in range(1, 5)
        for start in range(len(word) - n + 1)
    ]


@pytest.fixture(scope="module")
def model(spark):
    train_df = spark.createDataFrame(
        [*TRAINING_SAMPLES, (None, "xx"), ("unlabelled", None)],
        "text string, lang string",
    )
    return language.fit_language_model(
        train_df, hasher=language.NgramHasher(buckets=2**23)
    )


def test_model_matches_reference_naive_bayes(model):
    counts = {lang: Counter() for lang in sorted(SYLLABLES)}
    for text, lang in TRAINING_SAMPLES:
        counts[lang].update(ngrams(text))
    vocab, text = set().union(*counts.values()), "Theron schung стно qqq"
    expected = [
        math.log(
            sum(label == lang for _, label in TRAINING_SAMPLES) / len(TRAINING_SAMPLES)
        )
        + sum(
            math.log((freqs[gram] + 0.1) / (freqs.total() + 0.1 * len(vocab)))
            for gram in ngrams(text)
            if gram in vocab
        )
        for lang, freqs in counts.items()
    ]
    assert model.languages == tuple(counts)
    assert model.log_joint(pa.array([text]))[:, 0] == pytest.approx(expected, rel=1e-4)


def test_texts_without_letters_are_undetermined_and_long_texts_are_not_truncated(
    spark, model
):
    mostly_german = (
        generate_prose(RNG, 2_000) + " " + generate_prose(RNG, 9_000, "de") * 60
    )
    texts = [None, "", " \n", "12 + 3 = 15!", "СТНО", "СТНО", mostly_german]
    actual = collect_sorted_by_id(
        language.identify_languages(frame(spark, texts), model), "lang_pred", "score"
    )
    assert actual[:4] == [("und", 0.0)] * 4
    assert [lang for lang, _ in actual[4:]] == ["ru", "ru", "de"] and all(
        0.5 < score <= 1 for _, score in actual[4:]
    )


def test_ties_resolve_to_first_language_alphabetically(spark):
    docs = spark.createDataFrame(
        [(0, "same", "b"), (1, "same", "a")], "doc_id long, text string, lang string"
    )
    result_df = language.identify_languages(docs, language.fit_language_model(docs))
    assert collect_sorted_by_id(result_df, "lang_pred", "score") == [("a", 0.5)] * 2


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    rows = [
        (doc_id, "word", "secret" if zlib.crc32(b"%d" % doc_id) % 4 == 2 else "en")
        for doc_id in range(20)
    ]
    result_df = queries.document_languages(
        spark, write_corpus(tmp_path, documents=rows)
    )
    assert collect_sorted_by_id(result_df, "held_out", "lang_pred") == [
        (lang == "secret", "en") for _, _, lang in rows
    ]


def test_held_out_accuracy(spark, sample_dir):
    labels = {row["doc_id"]: row["lang"] for row in stored(sample_dir, "documents")}
    held_out = queries.document_languages(spark, sample_dir).where("held_out").collect()
    assert (
        sum(row.lang_pred == labels[row.doc_id] for row in held_out)
        >= 0.96 * len(held_out)
        > 0
    )
