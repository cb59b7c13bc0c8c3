"""Test secret scanning. All keys, tokens and passwords in this file are fake."""

import hashlib
import math
import random
import re
import string
from collections import Counter

from backhaul.llm import queries, secrets
from backhaul.llm.corpus import read_corpus_table
from tests.llm.support import collect_sorted_by_id, frame, stored, write_corpus
from tests.support import physical_plan

RNG = random.Random(0)
ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
KINDS = [
    "assign",
    "access",
    "hex",
    *(char_class.kind for char_class in secrets.CLASSES),
]


def key(alphabet: str, length: int) -> str:
    return "".join(RNG.choices(alphabet, k=length))


def find_pattern_spans(text: str) -> list[tuple]:
    return [
        *(
            ("assign", *match.span())
            for match in re.finditer(ASSIGNMENT_PATTERN, text, re.I | re.A)
            if len(match[2]) >= 12
        ),
        *(
            ("access", *match.span())
            for match in re.finditer("AKIA[A-Z0-9]+", text)
            if len(match[0]) >= 18
        ),
        *(
            ("hex", *match.span())
            for match in re.finditer("[0-9a-f]+", text)
            if len(match[0]) >= 16
        ),
    ]


def find_entropy_spans(text: str) -> list[tuple]:
    """Find high-entropy spans, recomputing Shannon entropy from scratch for each sliding window."""
    spans = []
    for candidate in re.finditer("[A-Za-z0-9+/_-]{20,}", text):
        for char_class in (
            [] if re.search("(?i)example", candidate[0]) else secrets.CLASSES
        ):
            mask = [" "] * len(candidate[0])
            for run in re.finditer(
                f"[{re.escape(char_class.alphabet)}]+", candidate[0]
            ):
                is_mixed = re.search("[0-9]", run[0]) and re.search("[A-Za-z]", run[0])
                size, min_bits = char_class.window, char_class.min_bits
                is_upper = [letter.isupper() for letter in run[0] if letter.isalpha()]
                if (
                    char_class.mixed_case
                    and is_upper
                    and 0.25 <= sum(is_upper) / len(is_upper) <= 0.75
                ):
                    is_mixed, (size, min_bits) = True, char_class.mixed_case
                for start in (
                    range(run.start(), run.end() - size + 1) if is_mixed else ()
                ):
                    probabilities = [
                        count / size
                        for count in Counter(
                            candidate[0][start : start + size]
                        ).values()
                    ]
                    if -sum(p * math.log2(p) for p in probabilities) >= min_bits:
                        mask[start : start + size] = "x" * size
            matches = re.finditer("x+", "".join(mask))
            spans += [
                (
                    char_class.kind,
                    *(candidate.start() + offset for offset in match.span()),
                )
                for match in matches
            ]
    return spans


def listed(spans: list[tuple]) -> str:
    sorted_spans = sorted(spans, key=lambda span: (span[1], KINDS.index(span[0])))
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in sorted_spans)


def expected_row(text: str | None) -> tuple:
    pattern_spans = find_pattern_spans(text or "")
    counts = (sum(span[0] == kind for span in pattern_spans) for kind in KINDS[:3])
    return (
        *counts,
        hashlib.sha256(listed(pattern_spans).encode()).hexdigest(),
        listed(pattern_spans + find_entropy_spans(text or "")),
    )


def test_spans_match_reference_scanner(spark, sample_dir, tmp_path):
    alphanumeric = string.ascii_letters + string.digits
    hex_digits = "0123456789abcdef"
    texts = [
        None,
        "",
        f'🙂é API_KEY\' : "{key(alphanumeric, 12)}" passwd={key(alphanumeric, 11)} ſecret={key(alphanumeric, 14)}',
        f"token=secret: {key(alphanumeric, 15)}",
        f"AKIA{'Z' * 13} AKIAAKIA{'7' * 10} xAKIA{key('ABCDEFGHJKLMNPQRSTUVWXYZ234567', 16)}",
        f"{key(hex_digits, 15)} {key(hex_digits, 16)}G{key(hex_digits, 64)}",
        f"{key(alphanumeric, 40)}{'a' * 60}{key(alphanumeric, 30)}{'ab' * 30}{key(hex_digits, 30)} EXAMPLE{key(alphanumeric, 30)}",
        "plain words " * 100_000 + f"password={key(hex_digits, 24)}",
        " ".join(key(hex_digits, 16) for _ in range(5_000)),
        " ".join(
            key(RNG.choice([alphanumeric, hex_digits, "ab1"]), RNG.randint(15, 45))
            for _ in range(100)
        ),
        *(row["text"] for row in stored(sample_dir, "documents")),
    ]
    result_df = queries.secret_spans(
        spark, write_corpus(tmp_path, documents=list(enumerate(texts)))
    )
    assert collect_sorted_by_id(
        result_df, "n_assign", "n_access", "n_hex", "base_sha256", "spans"
    ) == list(map(expected_row, texts))
    assert not re.search("Python|Arrow|Pandas", physical_plan(result_df))
    assert "Exchange" not in physical_plan(
        secrets.find_secrets(read_corpus_table(spark, sample_dir, "documents"))
    )


def test_long_token_is_scanned_without_truncation(spark):
    rng = random.Random(1)
    alphabet = string.ascii_letters + string.digits + "+/"
    text = ("aA" * 50).join(
        "".join(rng.choices(alphabet, k=length)) for length in (60_000, 40)
    )
    spans = (
        secrets.find_secrets(frame(spark, [text]))
        .selectExpr("inline(secrets)")
        .collect()
    )
    assert listed(spans) == expected_row(text)[-1] and max(
        span.end for span in spans
    ) == len(text)


def test_detects_short_keys_and_keys_without_digits(spark):
    # These are fake keys, used only for testing.
    keys = [
        *("q7Zk2Lw9Xb4Rt1Vy8Nc3Hs6"[:length] for length in range(20, 24)),
        "qZkLwXbRtVyNcHsJdPmGfUaE",
    ]
    non_secrets = [
        "q7Zk2Lw9Xb4Rt1Vy8Nc",
        "getElementsByTagName",
        "Unternehmensbewertung",
        "docs/getting-started/index",
    ]
    actual = collect_sorted_by_id(
        secrets.find_secrets(
            frame(spark, [f"use {text} here" for text in keys + non_secrets])
        ),
        "secrets",
    )
    expected_spans = [
        [{"kind": "entropy_base64", "start": 4, "end": 4 + len(text)}] for text in keys
    ]
    assert actual == expected_spans + [[]] * len(non_secrets)


def test_allow_list_suppresses_only_entropy_spans(spark):
    texts = [
        "q7Zk2Lw9Xb4Rt1Vy8Nc3Hs6Jd5",
        "sha256-q7Zk2Lw9Xb4Rt1Vy8Nc3Hs6Jd5",
        "3f9a1c7e-5b2d-4e80-96af-0d1c2b3a4e57 Donaudampfschifffahrtsgesellschaft",
        "sha1-3f9a1c7e5b2d4e8096af0d1c",
    ]
    kinds = [
        [span["kind"] for span in spans]
        for spans in collect_sorted_by_id(
            secrets.find_secrets(frame(spark, texts)), "secrets"
        )
    ]
    assert kinds == [["entropy_base64"], [], [], ["hex"]]
    assert collect_sorted_by_id(
        secrets.find_secrets(frame(spark, texts), allow_list=()), "secrets"
    )[1]
