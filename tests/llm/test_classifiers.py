"""Tests for toxicity and quality scoring. The insults and junk text are synthetic."""

import random
import string
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from backhaul.llm import attention, quality, queries, string_kernel, toxicity
from backhaul.llm.training import sample_labelled_documents
from tests.llm.support import (
    collect_sorted_by_id,
    frame,
    generate_prose,
    stored,
    expected_whole_word_feature,
    write_corpus,
)

RNG = random.Random(0)
INSULTS = ("blockhead", "nincompoop", "dimwit")


def subsequence_features(word: str) -> Counter:
    """Compute the string kernel's reference feature vector by enumerating subsequences."""
    padded, vector, sum_squares = f" {word} ", Counter(), 0.0
    for indices in combinations(range(len(padded)), string_kernel.SUBSEQUENCE_LENGTH):
        gaps = indices[-1] - indices[0] + 1 - len(indices)
        vector |= Counter(
            {"".join(padded[index] for index in indices): string_kernel.GAP_DECAY**gaps}
        )
        sum_squares += string_kernel.GAP_DECAY ** (2 * gaps)
    return Counter({key: weight / sum_squares**0.5 for key, weight in vector.items()})


def test_string_kernel_matches_reference_and_nystrom_reconstruction():
    words = ["dimwit", "dim_wit", "dimmwit", "witness", "banana", "ab", "a", "größe"]
    expected = [
        [
            sum(
                weight * subsequence_features(other)[key]
                for key, weight in subsequence_features(word).items()
            )
            for other in words
        ]
        for word in words
    ]
    landmarks = string_kernel.LandmarkIndex(pa.array(words))
    kernel = landmarks.kernel(pa.array(words))
    assert kernel == pytest.approx(np.array(expected) ** string_kernel.DEGREE, abs=1e-6)
    projected = kernel @ landmarks.nystrom_map()
    assert projected @ projected.T == pytest.approx(kernel, abs=1e-4)


def test_subsequence_matches_across_long_gaps():
    expected = (
        subsequence_features("ab")[" ab "] * subsequence_features("acdefghijb")[" ab "]
    ) ** string_kernel.DEGREE
    actual = string_kernel.LandmarkIndex(pa.array(["ab"])).nearest(
        pa.array(["acdefghijb"])
    )
    assert expected > 0 and actual == pytest.approx([expected])


def test_unseen_script_has_zero_similarity_to_landmarks():
    rng = random.Random(0)
    landmarks = string_kernel.LandmarkIndex(pa.array(["ab", *INSULTS]))
    cjk_terms = [
        "".join(chr(0x4E00 + rng.randrange(9_000)) for _ in range(16))
        for _ in range(500)
    ]
    similarities = landmarks.nearest(pa.array([*cjk_terms, "", "字a字b字"]))
    assert not similarities[:-1].any() and similarities[-1] > 0


def test_whole_subsequence_features_match_reference():
    rng = random.Random(0)
    words = ["".join(rng.choices("ab字", k=rng.randint(1, 5))) for _ in range(30)]
    terms = ["".join(rng.choices("ab字", k=rng.randrange(12))) for _ in range(500)]
    expected = np.array(
        [[expected_whole_word_feature(word, term) for word in words] for term in terms]
    )
    featurizer = string_kernel.WholeSubsequences(pa.array(words))
    assert expected.any() and featurizer.features(pa.array(terms)) == pytest.approx(
        expected
    )
    assert featurizer.weighted_sum(pa.array(terms), np.arange(30.0)) == pytest.approx(
        expected @ np.arange(30)
    )


def test_linear_svm_finds_maximum_margin():
    points = np.array([[0.0, 0], [-3, 5], [2, 0], [7, 1]])
    weights, bias = toxicity.fit_linear_svm(
        points, np.array([False, False, True, True]), cost=1e5
    )
    assert (*weights, bias) == pytest.approx((1, 0, -1), abs=1e-3)


@pytest.fixture(scope="module")
def toxicity_model(spark):
    clean = [generate_prose(RNG, 8) for _ in range(300)]
    toxic = [
        f"{generate_prose(RNG, 3)[:-1]} {insult} {generate_prose(RNG, 4)}"
        for insult in INSULTS * 40
    ]
    labels = spark.createDataFrame(
        [(doc_id, int(doc_id >= 300)) for doc_id in range(420)],
        "doc_id long, toxic int",
    )
    return toxicity.fit_toxicity_model(frame(spark, clean + toxic), labels)


def test_detects_obfuscated_insults_without_false_positives(spark, toxicity_model):
    obfuscated = [
        "DIMWIT",
        "d.i.m.w.i.t",
        "b l o c k h e a d",
        "blocxkhead",
        "nincommpoop",
        "ninc0mpoop",
        "dim-wit!",
    ]
    texts = [f"Then {word} hean." for word in obfuscated] + [
        generate_prose(RNG, 30) for _ in range(50)
    ]
    scores = collect_sorted_by_id(
        toxicity.score_toxicity(frame(spark, texts), toxicity_model), "score"
    )
    assert [score >= 0.5 for score in scores] == [True] * len(obfuscated) + [False] * 50


@pytest.mark.parametrize("letters", [2, 3])
def test_detects_insults_with_multiple_inserted_letters(spark, toxicity_model, letters):
    rng, texts = random.Random(letters), []
    for word in INSULTS * 20:
        for letter in rng.choices(string.ascii_lowercase, k=letters):
            index = rng.randrange(1, len(word))
            word = word[:index] + letter + word[index:]
        texts.append(f"Then {word} hean.")
    assert (
        min(
            collect_sorted_by_id(
                toxicity.score_toxicity(frame(spark, texts), toxicity_model), "score"
            )
        )
        >= 0.5
    )


def test_detects_elongated_and_split_insults(spark, toxicity_model):
    # These misspellings are synthetic.
    obfuscated = [
        "diiiiimwiiiiit",
        f"bl{'o' * 40}ckhead",
        "nincompooooop",
        "dim wit",
        "blo ck - he ad",
        "diiiim wit",
    ]
    texts = [f"Then {word} hean." for word in obfuscated] + [
        "Then dim. Wit hean.",
        "Theeeeen dim",
        "wit hean.",
    ]
    scores = collect_sorted_by_id(
        toxicity.score_toxicity(frame(spark, texts).coalesce(1), toxicity_model),
        "score",
    )
    assert [score >= 0.5 for score in scores] == [True] * len(obfuscated) + [False] * 3


def test_ordinary_words_are_not_joined_into_an_insult():
    lexicon = toxicity.Lexicon.of(["blockhead"], pa.array(["block", "head"]))
    tokenized = [
        toxicity.Sentences.of(pa.array([text]), lexicon)
        for text in ("block head", "bloc khead")
    ]
    assert [
        "blockhead" in doc.terms.take(doc.index).to_pylist() for doc in tokenized
    ] == [False, True]


def test_toxicity_of_empty_duplicate_and_very_long_texts(spark, toxicity_model):
    long_text = generate_prose(RNG, 9_000) + " "
    texts = [
        None,
        "",
        "1 2 3",
        "dimwit",
        "dimwit",
        long_text * 60 + "Thin dimwit. " * 9,
        long_text * 60,
        "x" * 300_000,
    ]
    actual = collect_sorted_by_id(
        toxicity.score_toxicity(frame(spark, texts), toxicity_model),
        "score",
        "toxic_sentences",
    )
    assert actual[:3] == [(0.0, 0)] * 3 and actual[3] == actual[4]
    assert [(score >= 0.5, count) for score, count in actual[4:]] == [
        (True, 1),
        (True, 9),
        (False, 0),
        (False, 0),
    ]


def test_attention_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = attention.init_weights(3, 4, rng)
    instances = rng.normal(size=(7, 3))
    offsets = np.array([0, 1, 4, 7])
    labels = np.array([1.0, 0, 1])

    def compute_loss() -> float:
        probability = attention.forward(weights, instances, offsets).probability
        return -np.mean(np.log(np.where(labels, probability, 1 - probability)))

    for params, gradients in zip(
        weights, attention.compute_gradients(weights, instances, offsets, labels)
    ):
        for index in np.ndindex(params.shape):
            base_loss = compute_loss()
            params[index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradients[index], abs=1e-5
            )
            params[index] -= 1e-7


def make_text_with_junk(num_passages: int, junk_index: int | None) -> str:
    junk = "BUY!! NOW!! " * (quality.PASSAGE_WORDS // 2)
    return " ".join(
        junk if i == junk_index else generate_prose(RNG, quality.PASSAGE_WORDS)
        for i in range(num_passages)
    )


def test_attention_identifies_single_junk_passage(spark):
    training_texts = [
        make_text_with_junk(6, doc_id % 6 if doc_id < 60 else None)
        for doc_id in range(120)
    ]
    labels = spark.createDataFrame(
        [(doc_id, int(doc_id >= 60)) for doc_id in range(120)],
        "doc_id long, quality int",
    )
    model = quality.fit_quality_model(frame(spark, training_texts), labels)

    clean_text = make_text_with_junk(8, None)
    long_text = (make_text_with_junk(100, None) + " ") * 100 + make_text_with_junk(1, 0)
    texts = [
        make_text_with_junk(8, 5),
        clean_text,
        clean_text,
        long_text,
        None,
        "",
        " \n",
    ]
    actual = collect_sorted_by_id(
        quality.score_quality(frame(spark, texts), model), "score", "attention"
    )
    assert actual[0][0] < 0.5 <= actual[1][0] == actual[2][0]
    assert np.argmax(actual[0][1]) == 5 and sum(actual[0][1]) == pytest.approx(1)
    assert np.argmax(actual[3][1]) == 10_000
    assert actual[4:] == [(0.0, [])] * 3


@pytest.mark.parametrize("module", [toxicity, quality])
@pytest.mark.parametrize("label", [False, True])
def test_model_trained_on_single_class_predicts_that_class(module, label):
    model = module.fit_on_texts(
        pa.array(["one text", "another"]), np.array([label, label])
    )
    assert (model.score(pa.array(["anything"]))[0][0] >= 0.5) == label


def test_sampling_respects_limits_and_ignores_invalid_labels(spark):
    docs = frame(
        spark, [f"{i:03d}" + "x" * (5_000 if i % 10 == 0 else 65) for i in range(200)]
    )
    invalid_labels = [(1, 0), (2, None), (4, 7), (None, 1), (999, 1)]
    labels = spark.createDataFrame(
        [*((i, i % 2) for i in [1, *range(5, 200)]), *invalid_labels],
        "doc_id long, y int",
    )
    texts, is_positive = sample_labelled_documents(
        docs, labels, "y", 60, 4_000, "doc_id", "text"
    )
    assert [
        int(text[:3]) % 2 == 1 for text in texts.to_pylist()
    ] == is_positive.tolist() and is_positive.sum() == len(is_positive) / 2 == 20
    assert (
        sample_labelled_documents(
            docs.repartition(3), labels, "y", 60, 4_000, "doc_id", "text"
        )[0]
        == texts
    )
    all_texts, _ = sample_labelled_documents(
        docs, labels, "y", 1_000, 10**6, "doc_id", "text"
    )
    assert [int(text[:3]) for text in all_texts.to_pylist()] == list(range(5, 200))


@pytest.mark.parametrize(
    ("query", "folds", "remainder"),
    [(queries.toxicity_scores, 5, 0), (queries.quality_scores, 3, 1)],
)
def test_held_out_labels_do_not_leak_into_training(
    spark, tmp_path, query, folds, remainder
):
    held_out_mask = [
        zlib.crc32(b"%d" % doc_id) % folds == remainder for doc_id in range(40)
    ]
    data_dir = write_corpus(
        tmp_path,
        documents=[
            (i, "dimwit dimwit" if held_out else generate_prose(RNG, 9))
            for i, held_out in enumerate(held_out_mask)
        ],
        labels=[
            (i, int(held_out), int(held_out))
            for i, held_out in enumerate(held_out_mask)
        ],
    )
    assert collect_sorted_by_id(query(spark, data_dir), "held_out", "predicted") == [
        (held_out, 0) for held_out in held_out_mask
    ]


@pytest.mark.parametrize(
    ("query", "label"),
    [(queries.toxicity_scores, "toxic"), (queries.quality_scores, "quality")],
)
def test_held_out_accuracy(spark, sample_dir, query, label):
    true_labels = {row["doc_id"]: row[label] for row in stored(sample_dir, "labels")}
    held_out = query(spark, sample_dir).where("held_out").collect()
    confusion_matrix = Counter(
        (true_labels[row.doc_id], row.predicted)
        for row in held_out
        if row.doc_id in true_labels
    )
    assert (
        confusion_matrix[0, 0] + confusion_matrix[1, 1]
        >= 0.95 * confusion_matrix.total()
    )
    assert (
        confusion_matrix[0, 0] > 3 * confusion_matrix[0, 1]
        and confusion_matrix[1, 1] > 3 * confusion_matrix[1, 0]
    )
