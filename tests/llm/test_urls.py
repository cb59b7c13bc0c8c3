"""Tests for URL rules and path templates. All sites are fictional."""

import random

import pytest
from pyspark.sql import functions as F

from backhaul.llm import queries, urls
from tests.llm.support import collect_sorted_by_id, write_corpus
from tests.support import collect_rows

URL_RULE_CASES = {
    "https://WWW.Example.NET/en/1?x=/y": (
        "www.example.net",
        "/en/1",
        "example.net/en/",
        "allow",
    ),
    "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
    "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
    "http://a.example.com/de/x#y": (
        "a.example.com",
        "/de/x",
        "example.com/de/",
        "block",
    ),
    "http://casino.org/fr/": ("casino.org", "/fr/", "org/fr/", "allow"),
    "http://planet/": ("planet", "/", None, "allow"),
    "http://b.net?to=http://c.net/": ("b.net", "", None, "allow"),
    "x://Ünï.COM:80/a\nb": ("Ünï.com:80", "/a\nb", None, "allow"),
    "example.net/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
    "http://deep.com" + "/a" * 50_000: ("deep.com", "/a" * 50_000, None, "allow"),
}


def test_longest_matching_rule_takes_precedence(spark, tmp_path):
    result_df = queries.url_verdicts(
        spark, write_corpus(tmp_path, pages=list(enumerate(URL_RULE_CASES)))
    )
    assert collect_sorted_by_id(
        result_df, "host", "path", "rule", "verdict", key="page_id"
    ) == list(URL_RULE_CASES.values())


def test_templates_generalise_to_unlabelled_urls(spark):
    names = [first + second for first in "klmnopqr" for second in "stuvwxyz"]
    labelled = [
        *((f"http://a.test/user/{name}/ads", True) for name in names),
        *((f"http://a.test/user/{name}/posts", False) for name in names),
        *((f"http://a.test/news/{number}.html", number == 0) for number in range(20)),
        # Neither branch has enough labels to be blocked unless the two are merged.
        *(
            (f"http://a.test/{branch}/{number}", True)
            for branch in ("deal", "promo")
            for number in range(2)
        ),
        ("http://b.test/once", True),
    ]
    unlabelled = {
        "http://a.test/user/newcomer/ads": ("/user/*/ads", "block"),
        "http://a.test/user/newcomer/posts": ("/user/*/posts", "allow"),
        "http://a.test/user/ks/posts/2024/05": ("/user/*/posts/**", "allow"),
        "http://a.test/news/777.html": ("/news/{n}.html", "allow"),
        "http://a.test/promo/99": ("/{deal|promo}/{n}", "block"),
        "http://a.test/user/trusted/ads": ("/user/*/ads", "allow"),
        "http://a.test/unknown/0123456789abcdef": ("/unknown/{id}", "allow"),
        "http://b.test/promo/99": ("/promo/{n}", "allow"),
        "http://b.test/once": ("/once", "allow"),
    }
    pages_df = spark.createDataFrame(
        [*labelled, *((url, None) for url in unlabelled)], "url string, bad boolean"
    )
    classified_rows = urls.classify_urls(
        pages_df, [urls.Rule("allow", "a.test", "/user/trusted/")], F.col("bad")
    ).collect()
    assert len(classified_rows) == len(labelled) + len(unlabelled)
    assert {
        row.url: (row.template, row.verdict)
        for row in classified_rows
        if row.bad is None
    } == unlabelled


def test_rule_rejects_unknown_verdict():
    with pytest.raises(ValueError, match="deny"):
        urls.Rule("deny", "a.test")


def test_sibling_paths_are_classified_separately_at_any_depth(spark, tmp_path):
    expected = {}
    for depth in (3, 4, 6, 300):
        for spam_count, clean_count in ((10, 90), (90, 10)):
            host, prefix = f"http://d{depth}s{spam_count}.test", "/shop" * (depth - 1)
            for branch, count, verdict in (
                ("casino", spam_count, "block"),
                ("books", clean_count, "allow"),
            ):
                path = f"{prefix}/{branch}"
                expected |= {
                    f"{host}{path}/{number}": (f"{path}/**", verdict)
                    for number in range(count)
                }
    result_df = queries.url_verdicts(
        spark, write_corpus(tmp_path, pages=list(enumerate(expected)))
    )
    assert collect_sorted_by_id(
        result_df, "template", "verdict", key="page_id"
    ) == list(expected.values())


def test_wildcards_and_merges_apply_to_deep_paths(spark):
    names = [first + second for first in "klmnopqr" for second in "stuvwxyz"]
    long_path = "/z" * 20_000
    labelled = [
        *(
            (f"/user/{name}/{page}", page != "posts")
            for name in names
            for page in ("ads", "promo", "posts")
        ),
        *((f"/only/ads/{number}", True) for number in range(9)),
        *((f"{long_path}/{page}", page == "ads") for page in ("ads", "posts") * 4),
    ]
    unlabelled = {
        "": ("", "allow"),
        "/user": ("/user", "allow"),
        "/user/newcomer/ads": ("/user/*/{ads|promo}", "block"),
        "/user/newcomer/posts": ("/user/*/posts", "allow"),
        "/only/unseen/1": ("/only/unseen/**", "allow"),
        f"{long_path}/ads": (f"{long_path}/ads", "block"),
    }
    rows = [
        (f"http://a.test/a/b/c{tail}", tail, is_bad)
        for tail, is_bad in (*labelled, *dict.fromkeys(unlabelled).items())
    ]
    classified_df = urls.classify_urls(
        spark.createDataFrame(rows, "url string, tail string, bad boolean"),
        is_bad=F.col("bad"),
    )
    assert classified_df.count() == len(rows)
    unlabelled_rows = classified_df.where("bad IS NULL").collect()
    assert {
        row.tail: (row.template.removeprefix("/a/b/c"), row.verdict)
        for row in unlabelled_rows
    } == unlabelled


def collect_verdicts(spark, labelled: list[tuple]) -> dict[str, str]:
    pages_df = spark.createDataFrame(labelled, "url string, bad boolean")
    return dict(
        collect_rows(
            urls.classify_urls(pages_df, is_bad=F.col("bad")).select("url", "verdict")
        )
    )


def digits_to_letters(number: int) -> str:
    return str(number).translate(str.maketrans("0123456789", "klmnopqrst"))


def test_wildcards_and_merges_preserve_branches_with_different_labels(spark):
    labelled = [
        (f"http://n.test/f/{1 + i % 2}/{digits_to_letters(i)}", i % 2 == 0)
        for i in range(400)
    ]
    for num_sections in (31, 32, 1_000):
        labelled += [
            (f"http://s{num_sections}.test/casino/{i}", True) for i in range(100)
        ]
        labelled += [
            (
                f"http://s{num_sections}.test/{digits_to_letters(i % num_sections)}/{i}",
                False,
            )
            for i in range(4_000)
        ]
    rate_sweep = [
        (f"http://g.test/{digits_to_letters(bad_count)}/{i}", i < bad_count)
        for bad_count in range(11)
        for i in range(10)
    ]
    verdicts = collect_verdicts(spark, labelled + rate_sweep)
    assert [
        url
        for url, is_bad in labelled + rate_sweep[:10] + rate_sweep[-10:]
        if (verdicts[url] == "block") != is_bad
    ] == []


def test_held_out_urls_meet_minimum_recall_per_class(spark):
    rng, ground_truth = random.Random(0), {}
    for i in range(6_000):
        host = rng.randrange(3)
        shop = rng.randrange(4)
        section = rng.randrange(40)
        is_bad = section % 9 == host or (shop == 3 and section < 3)
        ground_truth[
            f"http://h{host}.test/{digits_to_letters(section)}/{shop}/{digits_to_letters(i)}"
        ] = is_bad
    # Flip one label in thirty to add noise, and hold out every fourth label.
    labels = [
        (url, None if i % 4 == 0 else true_label != (i % 30 == 1))
        for i, (url, true_label) in enumerate(ground_truth.items())
    ]
    verdicts = collect_verdicts(spark, labels)
    for is_bad, min_recall in ((True, 0.85), (False, 0.99)):
        predictions = [
            verdicts[url] == "block"
            for url, label in labels
            if label is None and ground_truth[url] == is_bad
        ]
        assert predictions.count(is_bad) >= min_recall * len(predictions)
