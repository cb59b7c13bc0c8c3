"""Tests for HTML parsing, URL resolution, payloads and traffic estimates. Malformed pages and bodies are synthetic."""

import gzip
import math
import re
from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import date, timedelta
from pathlib import Path

from pyspark.sql import functions as F

from backhaul.functions import codecs
from backhaul.functions.html_elements import elements
from backhaul.functions.urls import resolve
from backhaul.operators import scraping
from backhaul.operators.bundles import build_bundles
from backhaul.operators.page_records import (
    RecordSpec,
    Selector,
    ValueSpec,
    extract_records,
)
from backhaul.plans.web import access_logs, crawls, payloads, traffic
from backhaul.sources.outputs import quarantined, read_published
from backhaul.sources.tables import read_table
from tests.support import (
    assert_rows,
    at,
    executed_plans,
    read_distinct_sorted_rows,
    physical_plan,
    collect_rows,
)

# Examples from RFC 3986, section 5.4, resolved against the base http://a/b/c/d;p?q, followed by extra edge cases.
URL_RESOLUTION_CASES = {
    "g:h": "g:h",
    "g": "http://a/b/c/g",
    "./g/.": "http://a/b/c/g/",
    "//g": "http://g",
    "?y": "http://a/b/c/d;p?y",
    "#s": "http://a/b/c/d;p?q#s",
    "": "http://a/b/c/d;p?q",
    ".": "http://a/b/c/",
    "..": "http://a/b/",
    "../..": "http://a/",
    "../../../../g": "http://a/g",
    "/../g": "http://a/g",
    "g..": "http://a/b/c/g..",
    "g;x=1/../y": "http://a/b/c/y",
    "g?y/../x": "http://a/b/c/g?y/../x",
    "x//y/./z?#": "http://a/b/c/x//y/z?#",
    " https://o/p/../q\n": "https://o/q",
    "http://[::1": None,
    None: None,
}

# Maps each HTML page to the expected (text, href) of every element with class x, as parsed by a browser.
HTML_PARSING_CASES = {
    "<ul><li class=x>a<ul><li>b</ul>c<li class=x>d</ul>e": [("abc", None), ("d", None)],
    "<p class=x>a<div>b</div>": [("a", None)],
    "<span class=x>a<div>b</span>c</div>d</span>e": [("abcd", None)],
    "<div class=x>a</p></b><br/>b<div/>c</div>d</div>e": [("abcd", None)],
    "<table><tr><td class=x>a<td>b<tr><td class=x>c</table>d": [
        ("a", None),
        ("c", None),
    ],
    "<A CLASS='y x' class=z HREF=?a=1&region=2&amp;b&copy=3>1<a class=x href>2": [
        ("1", "?a=1&region=2&b&copy=3"),
        ("2", ""),
    ],
    '<a title="a > b" class="x" href=\'"\'>1 < 2 &lt\r\n</a>': [("1 < 2 <\n", '"')],
    "<textarea><i class=x></textarea><!--><b class=x>a<!-- <i class=x> --></b><!-- <i class=x>": [
        ("a", None)
    ],
    "<div class=x><SCRIPT>'</div>&amp;'</Script >a</body></html>b": [
        ("'</div>&amp;'ab", None)
    ],
    '<![if x]><?php ?><b class=x>a<i class="x': [("a", None)],
    "<div>" * 5000 + "<font>" * 600 + "<b class=x>a<i class=X>b": [("ab", None)],
    f"<b class=x>&#{'9' * 5000};&#{'0' * 5000}65;": [("\ufffdA", None)],
    "<svg><title/></svg><a class=x href=h>a</a>": [("a", "h")],
    "<h1 class=x>A<h2>B</h2><p>rest": [("A", None)],
    "<b class=x>A<p>B</b>C</p><div>footer</div>": [("A", None), ("B", None)],
    "<p><b class=x>A<p>B</b>C<table><tr><td><i class=x>D<td>E</table>": [
        ("A", None),
        ("B", None),
        ("D", None),
    ],
    "<div class=x>a<template><template></template><b class=x>x</b></template>b</div>": [
        ("ab", None)
    ],
    "<div class=x><textarea>a &amp; <b></textarea></div>": [("a & <b>", None)],
    "<b class='y\u00a0x'>a</b><b class='y\fx'>b": [("b", None)],
    "<p class=x href=a\u00a0b></ p><script></ script></script x>c</p x='>'>d": [
        ("</ script>c", "a\u00a0b")
    ],
    "<div class=x><button>a</div>b": [("a", None)],
    "<div class=x><td>a</div>b<tr class=x>": [("a", None)],
    "<table><caption class=x>A<tr><td>B": [("A", None)],
    "<table><thead class=x><tr><th>A<tbody><tr><td>B": [("A", None)],
    "<div class=x><a class=x href=h>A<p><i>B</a>C</p>D</div>": [
        ("ABCD", None),
        ("A", "h"),
        ("B", "h"),
    ],
    "<b class=x><<!-- -->i>&am<![x]>p;</": [("<i>&amp;</", None)],
    "": [],
}


def test_resolves_urls_per_rfc_3986(spark):
    links_df = spark.createDataFrame(
        [(link,) for link in URL_RESOLUTION_CASES], "link string"
    )
    assert_rows(
        links_df.withColumn("url", resolve(F.lit("http://a/b/c/d;p?q"), F.col("link"))),
        URL_RESOLUTION_CASES.items(),
    )


def test_parses_malformed_html_like_a_browser(spark):
    pages_df = spark.createDataFrame(
        [(html,) for html in HTML_PARSING_CASES], "html string"
    )
    record_spec = RecordSpec(
        Selector(css_class="x"),
        {"text": ValueSpec(), "href": ValueSpec(attribute="href")},
    )
    assert_rows(
        extract_records(pages_df, ["html"], found=record_spec),
        HTML_PARSING_CASES.items(),
    )


def test_selectors_respect_ancestor_sibling_position_and_record_scope(spark):
    html = "<ul id=a><li><b>1</b><b>2</b><li>none<li><ul><li><b>3</ul></ul><ul id=a><li><b>4</b></ul><li><b>5"
    items_spec = RecordSpec(
        Selector("li", inside=Selector(element_id="a", first=True)),
        {"bold": ValueSpec(Selector("b"))},
    )
    second_last_spec = RecordSpec(
        Selector(inside=Selector("li"), from_end=2), {"text": ValueSpec()}
    )
    pages_df = spark.createDataFrame([(1, html), (2, None)], "id int, html string")
    records_df = extract_records(
        pages_df, ["id"], items=items_spec, second_last=second_last_spec
    )
    assert_rows(
        records_df, [(1, [("1",), (None,), ("3",), ("3",)], [("1",)]), (2, [], [])]
    )


def test_parser_output_grows_linearly_with_unclosed_formatting_tags(spark):
    pages = [
        "".join(f"<p><font id={element_id}>x" for element_id in range(2_000)),
        f"<p><a href={'h' * 20_000}>" + "<p>x" * 5_000,
    ]
    elements_df = spark.createDataFrame(list(zip(pages)), "html string").select(
        "html", elements(F.col("html")).alias("all")
    )
    sizes_df = elements_df.select(
        F.length("html"), F.size("all"), F.length(F.to_json("all.attributes"))
    )
    for html_length, element_count, attributes_length in collect_rows(sizes_df):
        assert element_count < html_length and attributes_length < 10 * html_length


def test_parses_pages_once_and_filters_elements_before_shuffle(spark, hostile_dir):
    pages_df = scraping.get_latest_pages(
        read_table(spark, hostile_dir, "crawled_pages")
    )
    plan_above_udf, _ = physical_plan(
        extract_records(pages_df, ["url"], pager=scraping.LAST_PAGE_NUMBER)
    ).split("ArrowEvalPython")
    assert (
        "Filter" in plan_above_udf.split("Exchange")[1]
        and plan_above_udf.count("Exchange") == 1
    )


def test_reports_uncrawled_pages_as_missing(spark, tables, out_dir):
    search_url = "https://a.example/?q=x"
    listing_html = "<div id=topic_list><a class=topic_title href=/gone#top></a></div>"
    pagination_html = "<div class=options-pages><a>2000000000</a><a>next</a></div>"
    pages = {
        search_url: listing_html + pagination_html,
        f"{search_url}&page=2": "",
        f"{search_url}&page=3": "",
    }
    tables.add(
        "crawled_pages",
        [
            (page_id, at(0), url, 200, html)
            for page_id, (url, html) in enumerate(pages.items())
        ],
    )
    crawls.scrape_job_listings(spark, tables.path, f"{out_dir}/jobs")
    assert_rows(
        read_published(spark, f"{out_dir}/jobs/missing_pages"),
        [(search_url, 1, 1), (search_url, 4, 2_000_000_000)],
    )
    crawls.scrape_topic_details(spark, tables.path, f"{out_dir}/topics")
    assert_rows(
        read_published(spark, f"{out_dir}/topics/missing_pages"),
        [("https://a.example/gone",)],
    )


def test_oversized_and_corrupt_bodies_report_distinct_errors(
    spark, tables, monkeypatch
):
    monkeypatch.setattr(codecs, "MAX_VALUE_BYTES", 100)
    bodies = [
        gzip.compress(b"a" * 100),
        gzip.compress(b"a" * 101),
        gzip.compress(b"a" * 101)[:-1],
    ]
    headers = {"content_type": "text/plain", "content_encoding": "gzip"}
    tables.add(
        "http_requests",
        [
            {"request_id": request_id, "body": body, **headers}
            for request_id, body in enumerate(bodies)
        ],
    )
    errors_df = payloads.decode_request_bodies(spark, tables.path).select(
        "request_id", "error"
    )
    assert_rows(errors_df, enumerate([None, "too_large", "encoding"]))


def test_build_bundles_filters_file_contents_before_shuffle(spark, hostile_dir):
    stored_files_df = read_table(spark, hostile_dir, "stored_files")
    with executed_plans(spark) as plans:
        bundles_df = build_bundles(
            spark.sql("SELECT '/a/??../b.js' AS url"), stored_files_df
        )
    shuffle_inputs = re.findall(r"\) Exchange\nInput (.*)", "".join(plans))
    assert shuffle_inputs and not any(
        "content" in columns for columns in shuffle_inputs
    )
    assert re.search(
        r"LeftSemi.*bitmap_mask(?s:(?!Exchange).)*FileScan .*content",
        physical_plan(bundles_df),
    )


def test_load_access_logs_aggregates_daily_traffic_and_quarantines_invalid_input(
    spark, tables, out_dir
):
    line = b'::1 - - [01/Jan/2022:07:59:59 +0800] "GET / HTTP/2.0" 200 5 "-" "-"\n'
    logs = {
        "/a.log": line + b"junk",
        "/b.log.gz": gzip.compress(line),
        "/c.log.gz": line,
    }
    tables.add(
        "stored_files",
        [
            (file_id, at(0), path, None, content)
            for file_id, (path, content) in enumerate(logs.items())
        ],
    )
    access_logs.load_access_logs(spark, tables.path, out_dir)
    assert_rows(
        read_published(spark, f"{out_dir}/daily_traffic"), [(date(2021, 12, 31), 2, 10)]
    )
    quarantined_df = quarantined(read_published(spark, f"{out_dir}/requests")).select(
        "file_id", "reason", "line"
    )
    assert_rows(
        quarantined_df, [(0, "invalid_line", "junk"), (2, "undecodable_file", None)]
    )


def make_post_request(request_id: int, url: str, **fields) -> dict:
    return {
        "request_id": request_id,
        "ts": at(0),
        "http_method": "POST",
        "url": url,
        "http_version": "1.1",
        **fields,
    }


def test_quarantines_undecodable_body(spark, tables, out_dir):
    tables.add(
        "http_requests",
        [
            make_post_request(
                1,
                "/",
                content_type="text/plain",
                content_encoding="gzip",
                body=b"plain",
            )
        ],
    )
    payloads.decode_request_bodies(spark, tables.path, out_dir)
    assert_rows(
        quarantined(read_published(spark, f"{out_dir}/bodies")).select("error", "body"),
        [("encoding", b"plain")],
    )


def test_store_uploads_keeps_latest_upload_per_millisecond(spark, tables, out_dir):
    body_template = b'--b\r\nContent-Disposition: form-data; name="logo"; filename="../x"\r\n\r\n%d\xff\r\n--b--'
    content_type = "multipart/form-data; boundary=b"
    tables.add(
        "http_requests",
        [
            make_post_request(
                request_id,
                "/upload",
                content_type=content_type,
                body=body_template % request_id,
            )
            for request_id in (2, 1)
        ],
    )
    for _ in range(2):
        assert payloads.store_uploads(spark, tables.path, out_dir).count() == 2
    assert {
        file.name: file.read_bytes() for file in Path(out_dir, "upload").iterdir()
    } == {"logo-1647135000000": b"2\xff"}


def test_attribute_routes_applies_custom_location_rules(spark, tables):
    tables.add(
        "http_requests",
        [
            make_post_request(1, "/a/b"),
            make_post_request(2, "/A"),
            make_post_request(3, "/a.png"),
        ],
    )
    rules = [(7, "prefix", "/a"), (8, "prefix", "/a/"), (9, "pattern", r"\.png$")]
    assert_rows(
        traffic.attribute_routes(spark, tables.path, rules=rules).drop("url_path"),
        [(1, 8), (2, None), (3, 9)],
    )


def test_approx_visitor_counts_are_within_tolerance(
    spark, sample_dir, hostile_dir, tables
):
    tables.add("http_requests", [make_post_request(1, "/")])
    for data_dir in (sample_dir, hostile_dir, tables.path):
        visitors_by_day = defaultdict(set)
        for request in read_distinct_sorted_rows(data_dir, "http_requests"):
            visitors_by_day[request["ts"].date()] |= {request["client_id"]} - {None}
        estimates = collect_rows(traffic.approx_active_visitors(spark, data_dir))
        assert sorted(day for day, _, _ in estimates) == sorted(visitors_by_day)
        for day, daily_estimate, weekly_estimate in estimates:
            weekly_visitors = set().union(
                *(
                    visitors_by_day.get(day - timedelta(days_ago), ())
                    for days_ago in range(7)
                )
            )
            assert math.isclose(
                daily_estimate, len(visitors_by_day[day]), rel_tol=0.03
            ) and math.isclose(weekly_estimate, len(weekly_visitors), rel_tol=0.03)


def test_approx_response_size_quantiles_are_within_tolerance(spark, sample_dir):
    sizes_by_day = defaultdict(list)
    for request in read_distinct_sorted_rows(sample_dir, "http_requests"):
        if request["bytes_sent"] is not None:
            sizes_by_day[request["ts"].date()].append(request["bytes_sent"])
    for day, response_count, *estimates in collect_rows(
        traffic.approx_response_sizes(spark, sample_dir)
    ):
        sorted_sizes = sorted(sizes_by_day.pop(day))
        assert response_count == len(sorted_sizes)
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates):
            rank_tolerance = 0.005 * response_count + 1
            assert estimate in sorted_sizes
            min_rank = bisect_left(sorted_sizes, estimate) + 1
            max_rank = bisect_right(sorted_sizes, estimate)
            assert (
                min_rank - rank_tolerance
                <= quantile * response_count
                <= max_rank + rank_tolerance
            )
    assert not sizes_by_day


def test_rollout_preserves_version_tags_and_grows_monotonically(spark, sample_dir):
    tag_by_client = {}
    for request in read_distinct_sorted_rows(sample_dir, "http_requests"):
        if request["client_id"] is not None and (
            request["version_tag"] is not None
            or request["client_id"] not in tag_by_client
        ):
            tag_by_client[request["client_id"]] = request["version_tag"]
    rows = collect_rows(traffic.assign_cohorts(spark, sample_dir))
    assert len(rows) == 4 * len(tag_by_client)
    assert all(
        tag == tag_by_client[client_id] and tag in (None, version)
        for client_id, _, tag, version in rows
    )
    untagged_count = list(tag_by_client.values()).count(None)
    previous_cohort = set()
    for percent in (5, 10, 50, 100):
        v2_cohort = {row[0] for row in rows if row[1:] == (percent, None, "v2")}
        fraction = percent / 100
        assert v2_cohort >= previous_cohort and abs(
            len(v2_cohort) - untagged_count * fraction
        ) <= 4 * math.sqrt(untagged_count * fraction * (1 - fraction))
        previous_cohort = v2_cohort
