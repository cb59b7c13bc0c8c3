"""Tests for routing rule audits, request log quality monitoring and weighted traffic splitting."""

import itertools
import math
import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from backhaul.operators import route_rules
from backhaul.plans.web import audits, traffic
from backhaul.sources.outputs import read_latest_report, read_published
from tests.support import assert_rows, at, executed_plans, records

SECONDS_PER_DAY = 86_400


def make_requests(urls):
    return [
        {"request_id": key, "ts": at(key), "url": url} for key, url in enumerate(urls)
    ]


def make_rules_df(spark, rules):
    return spark.createDataFrame(
        pa.table(list(zip(*rules)), ["rule_kind", "rule_text"])
    )


def test_large_rule_table_matches_by_precedence_without_nested_loop_join(
    spark, tables, out_dir, monkeypatch
):
    rng = random.Random(0)

    def random_path(max_length: int) -> str:
        return "".join(
            rng.choices("/ab字.%", k=rng.randint(max_length - 5, max_length))
        )

    rules = {
        (kind, random_path(12))
        for kind in ("exact", "priority", "prefix")
        for _ in range(35_000)
    }
    rules |= {("prefix", random_path(8)) for _ in range(500)}
    rules |= {("pattern", f"^{text}$") for text in (r".*\.A", "ab.*", "a.b.*")}
    texts = {
        kind: {text for rule_kind, text in rules if rule_kind == kind}
        for kind in route_rules.RULE_KINDS
    }
    urls = [
        *(random_path(12) for _ in range(2_000)),
        *sorted(texts["exact"])[::500],
        "",
        "x.a\n",
    ]

    def match_rule(url: str) -> tuple:
        prefixes = [url[:length] for length in range(len(url), -1, -1)]
        patterns = sorted(
            text for text in texts["pattern"] if re.fullmatch(text, url, re.IGNORECASE)
        )
        ranked = zip(route_rules.RULE_KINDS, ([url], prefixes, patterns, prefixes))
        return next(
            (
                (kind, text)
                for kind, options in ranked
                for text in options
                if text in texts[kind]
            ),
            (None, None),
        )

    monkeypatch.setattr(route_rules, "PATTERNS_PER_PASS", 2)
    tables.add("http_requests", make_requests(f"{url}?q" for url in urls) * 2)
    with executed_plans(spark) as plans:
        audit_df = audits.audit_rule_table(
            spark, tables.path, out_dir, rules=make_rules_df(spark, sorted(rules))
        )
    assert not re.search("CartesianProduct|NestedLoopJoin", "".join(plans))
    requests_df = read_published(spark, f"{out_dir}/requests").select(
        "url_path", "rule_kind", "rule_text"
    )
    assert_rows(requests_df, [(url, *match_rule(url)) for url in urls])
    hits = Counter(map(match_rule, urls))
    assert len(rules) > 100_000 and {kind for kind, _ in hits} == {
        *route_rules.RULE_KINDS,
        None,
    }
    assert_rows(
        audit_df.select("rule_kind", "rule_text", "requests"),
        [(*rule, hits[rule]) for rule in rules],
    )
    assert read_latest_report(spark, out_dir)["unmatched_requests"] == hits[None, None]


def test_patterns_respect_rule_order_and_case_sensitivity(spark, tables, tmp_path):
    rules = [("pattern", "a", 2, False), ("pattern", "b", 1, True)]
    schema = (
        "rule_kind string, rule_text string, rule_order int, case_sensitive boolean"
    )
    spark.createDataFrame(rules, schema).write.parquet(str(tmp_path / "rules"))
    tables.add("http_requests", make_requests(["/ab", "/AB", "/AB", "/a"]))
    audit_df = audits.audit_rule_table(
        spark, tables.path, rules=str(tmp_path / "rules")
    )
    assert_rows(
        audit_df, [("pattern", "a", 3, 2, at(3)), ("pattern", "b", 1, 1, at(0))]
    )
    with pytest.raises(ValueError, match="suffix"):
        audits.audit_rule_table(
            spark, tables.path, rules=make_rules_df(spark, [("suffix", "a")])
        )


def test_zero_volume_day_and_null_rate_spike_trigger_alerts(spark, tables, out_dir):
    days = [0, 0, 1, 1, 3, 3]
    rows = [
        {"request_id": key, "ts": at(SECONDS_PER_DAY * day), "referer": ""}
        for key, day in enumerate(days)
    ]
    rows[-1]["referer"] = None
    tables.add("http_requests", rows)
    audits.monitor_request_quality(
        spark, tables.path, out_dir, watched=("referer",), baseline_days=3, limit=0.9
    )
    alerts_df = read_published(spark, f"{out_dir}/alerts")
    assert_rows(
        alerts_df,
        [
            (at(2 * SECONDS_PER_DAY).date(), "volume", 0.0, 2.0),
            (at(3 * SECONDS_PER_DAY).date(), "null_referer", 0.5, 0.0),
        ],
    )
    assert read_published(spark, f"{out_dir}/metrics").count() == 4 * 3


def test_traffic_split_follows_weights_with_minimal_reassignment(spark, tables):
    clients = [{"request_id": key, "client_id": f"c{key}"} for key in range(20_000)]
    tags_newest_first = enumerate([None, "v1", "v2"], 1)
    tagged_requests = [
        {"request_id": -key, "client_id": "tagged", "version_tag": tag}
        for key, tag in tags_newest_first
    ]
    tables.add("http_requests", [*clients, *tagged_requests, {"request_id": -9}])
    rows = records(traffic.split_traffic_by_weight(spark, tables.path))
    pinned = {(row["stage"], row["assigned_version"]) for row in rows if row["pinned"]}
    assert pinned == {(1, "v1"), (2, "v1"), (3, "v1")}
    stages = [
        (
            weights,
            {
                row["client_id"]: row["assigned_version"]
                for row in rows
                if row["stage"] == stage
            },
        )
        for stage, weights in enumerate(traffic.ROLLOUT_STAGES, 1)
    ]
    for weights, assignments in stages:
        counts = Counter(assignments.values())
        assert len(assignments) == 20_001 and counts.keys() == weights.keys()
        for version, weight in weights.items():
            expected = len(assignments) * weight / sum(weights.values())
            assert abs(counts[version] - expected) < 4 * math.sqrt(expected)
    for (old_weights, old), (new_weights, new) in itertools.pairwise(stages):
        for source, target in {
            (old[client], new[client]) for client in old if old[client] != new[client]
        }:
            assert new_weights.get(source, 0) < old_weights[source] or new_weights[
                target
            ] > old_weights.get(target, 0)


@pytest.mark.parametrize(
    "stages", [[], [{"v1": 0}], [{"v1": 2, "v2": -1}], [{"v1": math.nan}]]
)
def test_rejects_invalid_weights(spark, empty_dir, stages):
    with pytest.raises(ValueError):
        traffic.split_traffic_by_weight(spark, empty_dir, stages=stages)
