"""Parse X.Y.Z and X.Y.Z-beta.N versions into string sort keys, and version ranges into intervals of those keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from backhaul.functions.reuse import let

_NUMBER = "(?:0|[1-9][0-9]*+)"
_VERSION = rf"{_NUMBER}\.{_NUMBER}\.{_NUMBER}(?:-beta\.{_NUMBER})?"
_OPERATOR = "(?:<=|>=|<|>|~|\\^)?"
_RANGE = rf"\A *{_OPERATOR}{_VERSION}(?:(?: *\|\| *| +){_OPERATOR}{_VERSION})*+ *\z"

# Sorts after every key character, so `prefix + _UPPER_BOUND_SENTINEL` is a tight upper bound for keys with that prefix.
_UPPER_BOUND_SENTINEL = "~"


def is_version(text: Column) -> Column:
    return text.rlike(rf"\A{_VERSION}\z")


def is_beta(version: Column) -> Column:
    return version.contains("beta")


def _numeric_sort_keys(version: Column) -> Column:
    """Prefix each numeric component with its length, so numbers of any size sort correctly as strings."""
    numbers = F.regexp_extract_all(version, F.lit("[0-9]+"), 0)
    return F.transform(
        numbers,
        lambda number: F.concat(
            F.lpad(F.length(number).cast("string"), 4, "0"), number
        ),
    )


def _key(numbers: Column) -> Column:
    stage = F.coalesce(F.concat(F.lit("b"), F.get(numbers, 3)), F.lit("s"))
    return F.concat(numbers[0], numbers[1], numbers[2], stage)


def sort_key(version: Column) -> Column:
    """Return a string key that sorts versions numerically, with betas before their stable release."""
    return let(_numeric_sort_keys(version), _key)


def _condition_bounds(condition: Column) -> Column:
    operator = F.regexp_extract(condition, rf"\A{_OPERATOR}", 0)

    def build_bounds(numbers: Column) -> Column:
        key = _key(numbers)
        minor_prefix = F.concat(numbers[0], numbers[1])
        low = (
            F.when(operator.startswith("<"), "")
            .when(operator == ">", F.concat(key, F.lit(_UPPER_BOUND_SENTINEL)))
            .otherwise(key)
        )
        high_prefix = (
            F.when(operator.startswith(">"), "")
            .when((operator == "~") | condition.startswith("^0."), minor_prefix)
            .when(operator == "^", numbers[0])
            .otherwise(key)
        )
        high = F.when(operator == "<", key).otherwise(
            F.concat(high_prefix, F.lit(_UPPER_BOUND_SENTINEL))
        )
        return F.struct(
            low.alias("low"),
            high.alias("high"),
            ((operator == "") & is_beta(condition)).alias("beta"),
        )

    return let(_numeric_sort_keys(condition), build_bounds)


def _make_interval(low: Column, high: Column, beta: Column) -> Column:
    return F.struct(low.alias("low"), high.alias("high"), beta.alias("beta"))


def _alternative_bounds(alternative: Column) -> Column:
    intervals = F.transform(
        F.array_remove(F.split(alternative, " "), ""), _condition_bounds
    )
    return let(
        intervals,
        lambda bounds: _make_interval(
            F.array_max(bounds["low"]),
            F.array_min(bounds["high"]),
            F.array_min(bounds["beta"]),
        ),
    )


def parse_version_range(version_range: Column) -> Column:
    """Parse a range into one `(low, high, beta)` interval per alternative, each matching `low <= sort_key < high`.

    The `beta` flag selects beta or stable versions. 'latest' matches every stable version and 'beta' every beta.
    In any other range, a beta only matches an exact pin. An unrecognized range returns null.
    """
    unbounded = F.array(
        _make_interval(F.lit(""), F.lit(_UPPER_BOUND_SENTINEL), version_range == "beta")
    )
    alternatives = F.transform(F.split(version_range, r"\|\|"), _alternative_bounds)
    return F.when(version_range.isin("latest", "beta"), unbounded).when(
        version_range.rlike(_RANGE), alternatives
    )
