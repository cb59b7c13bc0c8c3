"""Match request paths to reverse proxy location rules."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

# Evaluation order for each rule kind, lowest first.
_PRECEDENCE = {
    "exact": 0,
    "priority_prefix": 1,
    "pattern": 2,
    "pattern_any_case": 2,
    "prefix": 3,
}


class LocationRule(NamedTuple):
    rule_id: int
    kind: str
    text: str


def _matches_rule(path: Column, rule: LocationRule) -> Column:
    if rule.kind == "exact":
        return path == rule.text
    if rule.kind.endswith("prefix"):
        return path.startswith(rule.text)
    return path.rlike(
        ("(?di)" if rule.kind == "pattern_any_case" else "(?d)") + rule.text
    )


def select_location_rule(path: Column, rules: Sequence[tuple[int, str, str]]) -> Column:
    """Return the ID of the highest-precedence matching rule, or null if none match.

    Precedence is exact match, longest priority prefix, pattern with the lowest ID, then longest plain prefix.
    The rules are compiled into a single expression to avoid joining them to the requests.
    """
    rules = [LocationRule(*rule) for rule in rules]
    if unknown_kinds := {rule.kind for rule in rules} - set(_PRECEDENCE):
        raise ValueError(f"Unknown kinds of rule: {sorted(unknown_kinds)}")
    rules.sort(
        key=lambda rule: (
            _PRECEDENCE[rule.kind],
            -len(rule.text) * rule.kind.endswith("prefix"),
            rule.rule_id,
        )
    )
    return F.coalesce(
        *(F.when(_matches_rule(path, rule), rule.rule_id) for rule in rules),
        F.lit(None).cast("int"),
    )
