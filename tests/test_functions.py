"""Test column expressions against known values, and wildcard routing against a reference matcher."""

import itertools
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from backhaul.functions import codecs, paths, patterns, text, times, urls, versions
from backhaul.functions.digests import hmac_sha256
from tests.support import assert_rows, at, collect_rows


def values(spark, *columns: Column) -> tuple:
    return collect_rows(
        spark.range(1).select(
            *(column.alias(f"c{index}") for index, column in enumerate(columns))
        )
    )[0]


def test_hmac_matches_rfc_4231_test_vector(spark):
    digest = hmac_sha256(F.lit("what do ya want for nothing?"), "Jefe")
    assert values(spark, digest) == (
        "5bdcc146bf60754e6a042426089575c75a003f089d2739839dec58b964ec3843",
    )


def test_path_normalization_resolution_and_extensions(spark):
    normalized = (
        paths.normalize(F.lit(path))
        for path in ("a//b/../c/", "../..", "/a/.b/..c", "/a/b")
    )
    assert values(spark, *normalized) == ("/a/c", "/", "/a/.b/..c", "/a/b")
    resolved = (
        paths.resolve(F.lit("/home/me"), F.lit(path)) for path in ("../you", "/etc")
    )
    assert values(spark, *resolved) == ("/home/you", "/etc")
    extensions = (
        paths.extension(F.lit(path))
        for path in ("/a.tar.GZ", "/a.d/.profile", "/a.", "/..a")
    )
    assert values(spark, *extensions) == (".GZ", "", ".", ".a")


def test_relative_url_resolves_against_bare_path_or_host(spark):
    resolved = (
        urls.resolve(F.lit(base), F.lit("c"))
        for base in ("/a/b", "http://host", "http://host?q=/")
    )
    assert values(spark, *resolved) == ("/a/c", "http://host/c", "http://host/c")


def test_character_codes_are_utf8_bytes_and_base64_has_no_line_breaks(spark):
    code = text.first_code(F.lit("😀a"))
    assert values(spark, code, text.code_to_character(code)) == (0xF09F9880, "😀")
    assert values(spark, text.to_base64(F.lit(bytes(120)))) == ("A" * 160,)


def test_time_functions_ignore_session_timezone_and_floor_pre_epoch_values(spark):
    dst_gap_ts = times.moment(at(3600.9))
    assert values(
        spark, times.format_time_of_day(dst_gap_ts), times.hour_start(dst_gap_ts)
    ) == ("02:30:00", at(1800))
    pre_epoch_ts = datetime(
        1970, 1, 1, 7, 59, 59, 999_999, timezone(timedelta(hours=8))
    )
    assert values(spark, times.epoch_millis(times.moment(pre_epoch_ts))) == (-1,)


def test_versions_sort_numerically_with_betas_before_releases(spark):
    ascending = [
        "0.9.9",
        "0.10.0",
        "1.0.0-beta.2",
        "1.0.0-beta.10",
        "1.0.0",
        "1.0.1-beta.0",
        "1" + "0" * 30 + ".0.0",
    ]
    keys = values(spark, *(versions.sort_key(F.lit(version)) for version in ascending))
    assert list(keys) == sorted(set(keys))


def test_latin1_round_trips_all_byte_values(spark):
    all_bytes = bytes(range(256))
    assert values(
        spark, codecs.encode_latin1(codecs.decode_latin1(F.lit(all_bytes)))
    ) == (all_bytes,)


def words_match(pattern: list[str], key: list[str]) -> bool:
    if pattern[:1] == ["#"]:
        return any(
            words_match(pattern[1:], key[offset:]) for offset in range(len(key) + 1)
        )
    if not pattern or not key:
        return pattern == key
    return pattern[0] in ("*", key[0]) and words_match(pattern[1:], key[1:])


def test_topic_regex_matches_reference_for_all_short_patterns(spark):
    def generate_topics(*words: str) -> set[str]:
        return {
            ".".join(segments)
            for length in range(4)
            for segments in itertools.product(words, repeat=length)
        }

    def split(topic: str) -> list[str]:
        return topic.split(".") if topic else []

    pairs = list(
        itertools.product(
            generate_topics("a", "", "*", "#", "a*"),
            generate_topics("a", "", "aa", "#"),
        )
    )
    is_match = F.regexp_like(
        patterns.normalize_topic_key(F.col("key")),
        patterns.topic_regex(F.col("pattern")),
    )
    matched_df = spark.createDataFrame(pairs, "pattern string, key string").where(
        is_match
    )
    assert_rows(
        matched_df,
        [
            (pattern, key)
            for pattern, key in pairs
            if words_match(split(pattern), split(key))
        ],
    )
