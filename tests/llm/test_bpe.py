import itertools
import os
import random
import struct
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from backhaul.llm import bpe, queries
from tests.llm.support import collect_sorted_by_id, frame, stored

RNG = random.Random(0)
EDGE_CASE_TEXTS = [
    "",
    " ",
    "ends in spaces  ",
    "b",
    "It's they'LL we've  'd\n\n x\t\ty \u00a0 z\u2003 \x1c\x00 1990s",
    "a  <|endoftext|> x\n <|endoftext|><|endoftext|>y<|endoftext",
    "naïve Привет мир 漢字かな 🙂🙂 e\u0301",
    "b" + "a" * 5_001 + " x" + "=" * 3_003,
    "".join(RNG.choices("abcdefghijklmnopqrstuvwxyz", k=50_000)),
    "".join(RNG.choices(["-", "--", "=" * 70, ".", "*" * 33], k=3_000)),
]
TEXT_FRAGMENTS = [
    *"aeth1'.<\n\r\té漢🙂\u00a0\u3000\x85",
    " ",
    " ",
    "'s",
    "ing",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary.load()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], bpe.DEFAULT_VOCABULARY))
    )


def reference_token_ids(tokenizer, texts) -> list[list[int]]:
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join),
        min_size=1,
        max_size=6,
    )
)
def test_batch_encoding_matches_reference_tokenizer(vocabulary, library, texts):
    ids = vocabulary.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == reference_token_ids(library, texts)
    assert vocabulary.decode(ids).to_pylist() == texts


def test_character_classes_match_reference_tokenizer(vocabulary, library):
    characters = [
        chr(code)
        for code in (
            *range(0xD800),
            *range(0xE000, 0x20000),
            *range(0x2A000, 0x34000, 7),
        )
    ]
    texts = [
        "".join(f"{character}'s" for character in batch)
        for batch in itertools.batched(characters, 500)
    ]
    assert vocabulary.encode(pa.array(texts)).to_pylist() == reference_token_ids(
        library, texts
    )


def test_edge_case_texts_round_trip(spark, vocabulary, library):
    texts = [None, *EDGE_CASE_TEXTS, "b"]
    actual = collect_sorted_by_id(
        bpe.decode(bpe.encode(frame(spark, texts), vocabulary), vocabulary),
        "token_ids",
        "decoded",
    )
    assert actual == list(
        zip(reference_token_ids(library, texts), [text or "" for text in texts])
    )


def test_decoding_truncated_characters_and_unknown_ids_matches_reference_tokenizer(
    spark, vocabulary, library
):
    id_lists = [
        reference_token_ids(library, ["🙂漢"])[0][1:-1],
        [64, 99_999, 50_256],
        [],
    ]
    df = spark.createDataFrame(
        [*enumerate([*id_lists, None, [None, -1, 64]])],
        "doc_id long, token_ids array<int>",
    )
    expected = [library.decode(ids, skip_special_tokens=False) for ids in id_lists]
    assert collect_sorted_by_id(bpe.decode(df, vocabulary), "decoded") == [
        *expected,
        "",
        "a",
    ]


def test_rejects_unsupported_vocabulary():
    with pytest.raises(ValueError, match="normalizer"):
        bpe.Vocabulary.load(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_token_digests_match_reference_tokenizer(spark, sample_dir, library):
    texts = [
        row["text"]
        for row in sorted(
            stored(sample_dir, "documents"), key=lambda row: row["doc_id"]
        )
    ]
    expected = [
        (
            len(ids),
            sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )
        for ids, text in zip(reference_token_ids(library, texts), texts)
    ]
    assert (
        collect_sorted_by_id(
            queries.token_digests(spark, sample_dir),
            "n_tokens",
            "ids_sha256",
            "decoded_sha256",
        )
        == expected
    )
