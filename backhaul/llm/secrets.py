"""Secret scanning with regex patterns and sliding-window Shannon entropy, using only built-in SQL functions.

Every long run of key-like characters is a candidate unless it matches the allow list. For each character class, a
window slides over the candidate's runs of that class. The window tracks a count per character and the sum of
`count * log2(count)`, and each step updates only the terms for the outgoing and incoming characters.
"""

import math
import re
import string
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from backhaul.functions.reuse import let
from backhaul.llm.batches import text_of


@dataclass(frozen=True)
class SecretPattern:
    """A regex for one kind of secret. A match is reported if its capture `group` has at least `min_length` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0


@dataclass(frozen=True)
class CharacterClass:
    """An alphabet in which `window` consecutive characters are flagged if they have at least `min_bits` of entropy.

    `mixed_case` overrides `(window, min_bits)` for runs in which each case makes up at least a quarter of the letters.
    This is rare in words and names, so such runs use a lower entropy threshold and need not contain a digit.
    """

    kind: str
    alphabet: str
    window: int
    min_bits: float
    mixed_case: tuple[int, float] | None = None

    @property
    def shortest_run(self) -> int:
        return min(self.window, self.mixed_case[0]) if self.mixed_case else self.window


_ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""

PATTERNS = (
    SecretPattern("assign", _ASSIGNMENT, group=2, min_length=12),
    SecretPattern("access", "AKIA[A-Z0-9]{14,}"),
    SecretPattern("hex", "[0-9a-f]{16,}"),
)

# Each threshold is one to two standard deviations below the entropy of a random window. The mixed-case threshold is
# lower, and accepts every sub-window of a longer window that meets the class's default threshold.
CLASSES = (
    CharacterClass("entropy_hex", string.hexdigits, 20, 3.0),
    CharacterClass("entropy_base32", string.ascii_uppercase + string.digits, 20, 3.6),
    CharacterClass(
        "entropy_base64",
        string.ascii_letters + string.digits + "+/_-",
        24,
        4.05,
        mixed_case=(20, 3.6),
    ),
)

# High-entropy false positives: UUIDs, integrity hashes, placeholders and sequential letters or digits.
ALLOW_LIST = (
    r"^\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}$",
    r"^sha(1|256|384|512)-",
    r"(?i)example|placeholder|changeme",
    r"(?i)abcdefghij|0123456789",
)

# Sums of count * log2(count) are stored as fixed-point integers at this scale to avoid accumulating rounding error.
_UNITS_PER_BIT = 2**30
_SPANS_SCHEMA = "array<struct<start:int,end:int>>"


def _prefix_sums(values: Column) -> Column:
    """Compute the inclusive prefix sums of an array with a Hillis-Steele scan, doubling the stride at each step."""

    def add_shifted(sums: Column, stride: Column) -> Column:
        return F.transform(
            sums, lambda x, i: x + F.coalesce(F.get(sums, i - stride), F.lit(0))
        )

    strides = F.filter(
        F.lit([2**power for power in range(31)]), lambda stride: stride < F.size(values)
    )
    return F.aggregate(strides, values, add_shifted)


def _find_matches(text: Column, pattern: str) -> Column:
    """Return the `value`, `start` and `end` of the leftmost non-overlapping matches, which must never be empty."""

    def add_offsets(values: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(values))
        ends = let(
            F.zip_with(
                gaps, values, lambda gap, value: F.length(gap) + F.length(value)
            ),
            _prefix_sums,
        )
        return F.zip_with(
            values,
            F.when(F.size(values) > 0, ends).otherwise(F.array()),
            lambda value, end: F.struct(
                value.alias("value"),
                (end - F.length(value)).alias("start"),
                end.alias("end"),
            ),
        )

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), add_offsets)


def _make_span(start: Column, end: Column) -> Column:
    return F.struct(start.alias("start"), end.alias("end"))


def _find_pattern_spans(text: Column, rule: SecretPattern) -> Column:
    def is_long_enough(match: Column) -> Column:
        return (
            F.length(F.regexp_extract(match["value"], rule.pattern, rule.group))
            >= rule.min_length
        )

    matches = F.filter(_find_matches(text, rule.pattern), is_long_enough)
    return F.transform(matches, lambda match: _make_span(match["start"], match["end"]))


def _merge_high_entropy_windows(
    run: Column, offset: Column, char_class: CharacterClass
) -> Column:
    """Merge overlapping or adjacent high-entropy windows of `run` into spans, shifted by `offset`."""
    window = char_class.window
    terms = [
        round(count * math.log2(max(count, 1)) * _UNITS_PER_BIT)
        for count in range(window + 1)
    ]
    term_deltas = F.lit(
        [after - before for before, after in zip(terms, terms[1:])]
    ).cast("array<bigint>")
    # The entropy of a full window is log2(window) - total / window.
    max_total = round(
        (math.log2(window) - char_class.min_bits) * window * _UNITS_PER_BIT
    )

    def update_histogram(histogram: Column, symbol: Column, delta: int) -> Column:
        counts = F.transform(
            histogram["counts"],
            lambda count, i: F.when(i == symbol, count + delta).otherwise(count),
        )
        total = (
            histogram["total"]
            + delta * term_deltas[histogram["counts"][symbol] + min(delta, 0)]
        )
        return F.when(symbol.isNull(), histogram).otherwise(
            F.struct(counts.alias("counts"), total.alias("total"))
        )

    def flush_open_span(state: Column) -> Column:
        return F.concat(state["spans"], F.array_compact(F.array(state["open"])))

    def slide_window(state: Column, step: Column) -> Column:
        def update_spans(histogram: Column) -> Column:
            is_high_entropy = (step["read"] >= window) & (
                histogram["total"] <= max_total
            )
            start = offset + step["read"] - window
            end = offset + step["read"]
            extends_span = F.coalesce(state["open"]["end"] >= start, F.lit(False))
            span = _make_span(
                F.when(extends_span, state["open"]["start"]).otherwise(start), end
            )
            return F.struct(
                histogram.alias("tally"),
                F.when(is_high_entropy, span).otherwise(state["open"]).alias("open"),
                F.when(is_high_entropy & ~extends_span, flush_open_span(state))
                .otherwise(state["spans"])
                .alias("spans"),
            )

        after_eviction = update_histogram(state["tally"], step["leaves"], -1)
        return let(
            let(
                after_eviction,
                lambda histogram: update_histogram(histogram, step["enters"], 1),
            ),
            update_spans,
        )

    def build_steps(symbols: Column) -> Column:
        return F.transform(
            symbols,
            lambda symbol, i: F.struct(
                (i + 1).alias("read"),
                symbol.alias("enters"),
                F.get(symbols, i - window).alias("leaves"),
            ),
        )

    symbols = F.transform(
        F.split(run, ""), lambda char: F.position(char, F.lit(char_class.alphabet)) - 1
    )
    empty_histogram = F.struct(
        F.lit([0] * len(char_class.alphabet)).alias("counts"),
        F.lit(0).cast("long").alias("total"),
    )
    empty_spans = F.array().cast(_SPANS_SCHEMA)
    initial_state = F.struct(
        empty_histogram.alias("tally"),
        F.get(empty_spans, 0).alias("open"),
        empty_spans.alias("spans"),
    )
    return F.aggregate(
        let(symbols, build_steps), initial_state, slide_window, flush_open_span
    )


def _build_run_pattern(alphabet: str, min_length: int) -> str:
    return f"[{re.escape(alphabet)}]{{{min_length},}}"


def _is_mixed_case(run: Column) -> Column:
    n_upper, n_lower = (
        F.regexp_count(run, F.lit(pattern)) for pattern in ("[A-Z]", "[a-z]")
    )
    return 4 * F.least(n_upper, n_lower) >= F.greatest(n_upper + n_lower, F.lit(1))


def _find_run_spans(run: Column, offset: Column, char_class: CharacterClass) -> Column:
    # Generated keys mix letters with digits, or uppercase with lowercase; long words and long numbers do not.
    spans = F.when(
        run.rlike("[0-9]") & run.rlike("[A-Za-z]"),
        _merge_high_entropy_windows(run, offset, char_class),
    )
    if char_class.mixed_case:
        window, min_bits = char_class.mixed_case
        mixed_case_spans = _merge_high_entropy_windows(
            run, offset, replace(char_class, window=window, min_bits=min_bits)
        )
        spans = F.when(_is_mixed_case(run), mixed_case_spans).otherwise(spans)
    return F.coalesce(spans, F.array().cast(_SPANS_SCHEMA))


def _find_entropy_spans(candidates: Column, char_class: CharacterClass) -> Column:
    def scan_candidate(candidate: Column) -> Column:
        runs = _find_matches(
            candidate["value"],
            _build_run_pattern(char_class.alphabet, char_class.shortest_run),
        )
        offset = candidate["start"]
        return F.flatten(
            F.transform(
                runs,
                lambda run: _find_run_spans(
                    run["value"], offset + run["start"], char_class
                ),
            )
        )

    return F.flatten(F.transform(candidates, scan_candidate))


def _find_candidates(
    text: Column, classes: Sequence[CharacterClass], allow_list: Sequence[str]
) -> Column:
    alphabet = "".join(
        sorted({char for char_class in classes for char in char_class.alphabet})
    )
    matches = _find_matches(
        text,
        _build_run_pattern(
            alphabet, min(char_class.shortest_run for char_class in classes)
        ),
    )
    allow_pattern = "|".join(f"(?:{pattern})" for pattern in allow_list)
    return (
        F.filter(matches, lambda match: ~match["value"].rlike(allow_pattern))
        if allow_list
        else matches
    )


def _with_rank(spans: Column, rank: int) -> Column:
    return F.transform(
        spans,
        lambda span: F.struct(span["start"], F.lit(rank).alias("rank"), span["end"]),
    )


def find_secrets(
    docs: DataFrame,
    *,
    text_col: str = "text",
    patterns: Sequence[SecretPattern] = PATTERNS,
    classes: Sequence[CharacterClass] = CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Add `secrets`: the `kind`, `start` and exclusive `end`, in code points, of every span detected in the full text.

    A pattern's span covers its full match. Candidates that contain a match for an `allow_list` regex are excluded
    from entropy detection, but matches of `patterns` are always reported. Spans are sorted by start, with ties broken
    by the order of `patterns` and then `classes`. Null or empty texts have no spans. Duplicate rows get identical
    results, empty input gives empty output, and no shuffle is needed.
    """
    kinds = F.lit([rule.kind for rule in (*patterns, *classes)])

    def scan_entropy(candidates: Column) -> Column:
        ranked_classes = enumerate(classes, len(patterns))
        return F.concat(
            *(
                _with_rank(_find_entropy_spans(candidates, char_class), rank)
                for rank, char_class in ranked_classes
            )
        )

    def scan_text(text: Column) -> Column:
        span_arrays = [
            _with_rank(_find_pattern_spans(text, rule), rank)
            for rank, rule in enumerate(patterns)
        ]
        if classes:
            span_arrays.append(
                let(_find_candidates(text, classes, allow_list), scan_entropy)
            )
        return F.transform(
            F.sort_array(F.concat(*span_arrays)),
            lambda span: F.struct(
                kinds[span["rank"]].alias("kind"), span["start"], span["end"]
            ),
        )

    return docs.withColumn("secrets", let(text_of(text_col), scan_text))
