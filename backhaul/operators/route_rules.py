"""Match URL paths against an arbitrarily large table of reverse proxy location rules.

Testing every path against every prefix would require a nested loop join. There are few distinct prefix lengths, so
each distinct path is instead truncated to each of those lengths and equi-joined to the prefixes.

A rule has a `rule_kind` and a `rule_text`. Patterns may also have a `rule_order` and be `case_sensitive`.
"""

import itertools
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backhaul.operators.joins import skew_safe_join, union_all
from backhaul.operators.sieve import BloomFilter
from backhaul.scratch import materialize

# Ordered by precedence, highest first.
RULE_KINDS = ("exact", "priority", "pattern", "prefix")
PATTERNS_PER_PASS = 200


def deduplicate_rules(rules: DataFrame) -> DataFrame:
    """Return one row per kind and text, with all four rule columns. Raise on null text or an unknown kind."""
    optional = {"rule_order": F.lit(None).cast("long"), "case_sensitive": F.lit(False)}
    optional |= {name: F.col(name) for name in optional if name in rules.columns}
    deduped = rules.groupBy("rule_kind", "rule_text").agg(
        *(F.min(col).alias(name) for name, col in optional.items())
    )
    deduped = materialize(deduped)
    is_valid = F.col("rule_kind").isin(*RULE_KINDS) & F.col("rule_text").isNotNull()
    if invalid_rule := deduped.where(~is_valid.eqNullSafe(True)).first():
        raise ValueError(
            f"A rule needs a text and a kind among {RULE_KINDS}, not {invalid_rule[:2]}"
        )
    return deduped


def _match_by_prefix(paths: DataFrame, prefix_rules: DataFrame) -> DataFrame:
    # Prefixes of n distinct lengths total at least n^2 / 2 characters, so this list is short.
    lengths = prefix_rules.agg(F.collect_set(F.length("rule_text"))).scalar()
    exploded = paths.withColumn("lengths", lengths).select(
        "url_path", F.explode("lengths").alias("length")
    )
    candidates = exploded.where("length <= length(url_path)").selectExpr(
        "url_path", "left(url_path, length) AS rule_text", "-length AS rank"
    )
    # Most candidate prefixes match no rule, so the Bloom filter drops them before the shuffle.
    return skew_safe_join(
        BloomFilter(prefix_rules.select("rule_text")).passed(candidates),
        prefix_rules,
        "rule_text",
    )


def _as_regex(text: str, case_sensitive: bool | None) -> str:
    """Build a regex whose trailing '$' matches only at the end of the path, not before a final line feed."""
    return ("(?d)" if case_sensitive else "(?di)") + re.sub(
        r"(?<!\\)((?:\\\\)*)\$\Z", r"\1\\z", text
    )


def _match_by_pattern(paths: DataFrame, pattern_rules: DataFrame) -> list[DataFrame]:
    """Find each path's first matching pattern. A join cannot do this, so each bounded batch becomes one expression."""
    sorted_rules = pattern_rules.orderBy(
        F.asc_nulls_last("rule_order"), "rule_text"
    ).toLocalIterator()
    matches = []
    for rank, batch in enumerate(itertools.batched(sorted_rules, PATTERNS_PER_PASS)):
        conditions = (
            F.col("url_path").rlike(_as_regex(rule.rule_text, rule.case_sensitive))
            for rule in batch
        )
        first_match = F.coalesce(
            *(
                F.when(condition, rule.rule_text)
                for condition, rule in zip(conditions, batch)
            )
        )
        evaluated = materialize(
            paths.select("url_path", first_match.alias("rule_text"))
        )
        matches.append(
            evaluated.dropna().withColumns(
                {"rule_kind": F.lit("pattern"), "rank": F.lit(rank)}
            )
        )
        paths = evaluated.where("rule_text IS NULL")
    return matches


def find_best_matching_rules(paths: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the `rule_kind` and `rule_text` of the best matching rule, if any, for each distinct `url_path`.

    Precedence is an 'exact' match, then the longest 'priority' prefix, then the first 'pattern' by order and text,
    then the longest 'prefix'. A prefix may end within a path segment. `rules` must come from `deduplicate_rules`.
    `paths` is read several times.
    """
    kind = F.col("rule_kind")
    rule_keys = rules.select("rule_kind", "rule_text")
    exact_matches = paths.join(
        rule_keys.where(kind == "exact"), F.col("url_path") == F.col("rule_text")
    )
    prefix_matches = _match_by_prefix(
        paths, rule_keys.where(kind.isin("priority", "prefix"))
    )
    matches = union_all(
        [
            exact_matches,
            prefix_matches,
            *_match_by_pattern(paths, rules.where(kind == "pattern")),
        ]
    )
    precedence = F.struct(
        F.array_position(F.lit(list(RULE_KINDS)), kind),
        "rank",
        "rule_kind",
        "rule_text",
    )
    best_matches = matches.groupBy("url_path").agg(F.min(precedence).alias("winner"))
    return best_matches.select("url_path", "winner.rule_kind", "winner.rule_text")


def attribute(requests: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the `rule_kind` and `rule_text` of the best match for each request's `url_path`, or null if unmatched."""
    paths = materialize(requests.select("url_path").distinct())
    return skew_safe_join(
        requests,
        materialize(find_best_matching_rules(paths, rules)),
        "url_path",
        "left",
    )


def summarize_rule_traffic(
    attributed_requests: DataFrame, rules: DataFrame
) -> DataFrame:
    """Return each rule's request count, distinct path count and `last_hit`, including unused rules."""
    key_columns = ["rule_kind", "rule_text"]
    traffic = attributed_requests.groupBy(*key_columns).agg(
        F.count("*").alias("requests"),
        F.count_distinct("url_path").alias("paths"),
        F.max("ts").alias("last_hit"),
    )
    return (
        rules.select(*key_columns)
        .join(traffic, key_columns, "left")
        .fillna(0, ["requests", "paths"])
    )
