"""Extract structured records from HTML pages.

Pages are exploded into one row per element. Selectors become filters, containment is checked with a running maximum
of the enclosing elements' end positions, and the first descendant is the next match in document order. Only candidate
elements are shuffled, and the page text is shuffled only if a record needs it.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from html.entities import html5
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from backhaul.functions.html_elements import elements
from backhaul.operators.constraints import any_of


@dataclass(frozen=True)
class Selector:
    """Selects elements by tag, class and id.

    `inside` requires a matching ancestor, `from_end` requires a position counted from the last sibling, and `first`
    keeps only the first match. As in CSS, these conditions are evaluated against the whole page.
    """

    tag: str | None = None
    css_class: str | None = None
    element_id: str | None = None
    inside: "Selector | None" = None
    from_end: int | None = None
    first: bool = False


@dataclass(frozen=True)
class ValueSpec:
    """Extracts an `attribute` (the full text if unset) from a record's element or its first descendant matching `of`."""

    of: Selector | None = None
    attribute: str | None = None


@dataclass(frozen=True)
class RecordSpec:
    """Defines one record of named values per element that matches `each`, in document order."""

    each: Selector
    values: Mapping[str, ValueSpec]


def may_contain_names(html: Column, names: Sequence[str]) -> Column:
    """Build a prefilter that is false only if no class or id on the page can be in `names`, even if entity-encoded."""
    characters = set("".join(names))
    decimal_codes, hex_codes = (
        "|".join(format(ord(char), base) for char in sorted(characters))
        for base in "dx"
    )
    named_entities = (
        entity for entity, text in html5.items() if set(text) <= characters
    )
    may_match = html.rlike(
        f"&(?i:{'|'.join([f'#0*(?:{decimal_codes})', f'#x0*(?:{hex_codes})', *named_entities])})"
    )
    for name in names:
        may_match = html.contains(name) | may_match
    return may_match


def _iter_selector_chain(selector: Selector | None) -> Iterator[Selector]:
    """Yield the ancestor selectors, outermost first, followed by `selector` itself."""
    if selector:
        yield from _iter_selector_chain(selector.inside)
        yield selector


def _matches_selector(selector: Selector) -> Column:
    """Return whether an element matches `selector`, ignoring its `inside` and `first` conditions."""
    attributes = F.col("attributes")
    conditions = [F.col("parent").isNotNull()]
    if selector.tag:
        conditions.append(F.col("tag") == selector.tag)
    if selector.element_id:
        conditions.append(attributes["id"] == selector.element_id)
    if class_name := selector.css_class:
        class_attr = attributes["class"]
        class_names = F.split(F.translate(class_attr, "\t\n\f\r", "    "), " ")
        conditions.append(
            class_attr.contains(class_name) & F.array_contains(class_names, class_name)
        )
    if selector.from_end:
        conditions.append(F.col("from_end") == selector.from_end)
    return reduce(and_, conditions)


def _find_candidate_elements(
    pages_df: DataFrame, key_cols: Sequence[str], flag_cols: Mapping[Selector, str]
) -> DataFrame:
    """Return each page's root element and the elements that may match a selector, with a flag column per selector."""
    elements_df = pages_df.select(*key_cols, F.inline(elements(F.col("html"))))
    elements_df = elements_df.where(
        any_of([F.col("parent").isNull(), *map(_matches_selector, flag_cols)])
    )
    preceding_window = (
        Window.partitionBy(*key_cols)
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    for selector, flag_col in flag_cols.items():
        matches = _matches_selector(selector)
        if selector.inside:
            matches &= F.max(
                F.when(F.col(flag_cols[selector.inside]), F.col("end"))
            ).over(preceding_window) > F.col("start")
        elements_df = elements_df.withColumn(flag_col, matches)
        if selector.first:
            elements_df = elements_df.withColumn(
                flag_col,
                F.col(flag_col) & (F.count_if(flag_col).over(preceding_window) == 0),
            )
    return elements_df


def extract_records(
    pages_df: DataFrame, key_cols: Sequence[str], **record_specs: RecordSpec
) -> DataFrame:
    """Return each page's `key_cols` and, for each named spec, an array of the records extracted from its `html`.

    `key_cols` must uniquely identify a page. Missing values are null.
    """
    requested_selectors = [record_spec.each for record_spec in record_specs.values()]
    requested_selectors += [
        value_spec.of
        for record_spec in record_specs.values()
        for value_spec in record_spec.values.values()
    ]
    selectors = dict.fromkeys(
        scope
        for selector in requested_selectors
        for scope in _iter_selector_chain(selector)
    )
    flag_cols = {
        selector: f"matches_{index}" for index, selector in enumerate(selectors)
    }
    following_window = (
        Window.partitionBy(*key_cols)
        .orderBy(F.desc("start"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def locate_value(value_spec: ValueSpec) -> Column:
        """Return an attribute value or text offsets. Nested elements share text, so its extraction is deferred."""
        raw_value = (
            F.col("attributes")[value_spec.attribute]
            if value_spec.attribute
            else F.struct("text_start", "text_end")
        )
        if not value_spec.of:
            return raw_value
        next_match = F.last(
            F.when(
                F.col(flag_cols[value_spec.of]),
                F.struct("start", raw_value.alias("found")),
            ),
            True,
        ).over(following_window)
        return F.when(next_match["start"] < F.col("end"), next_match["found"])

    def build_record(record_spec: RecordSpec) -> Column:
        values = F.struct(
            *(
                locate_value(value_spec).alias(name)
                for name, value_spec in record_spec.values.items()
            )
        )
        return F.when(
            F.col(flag_cols[record_spec.each]),
            F.struct("start", values.alias("values")),
        )

    def resolve_value(raw_value: Column, value_spec: ValueSpec) -> Column:
        if value_spec.attribute:
            return raw_value
        return F.substring(
            "page_text",
            raw_value.text_start + 1,
            raw_value.text_end - raw_value.text_start,
        ).cast("string")

    def resolve_records(name: str) -> Column:
        value_specs = record_specs[name].values.items()
        return F.transform(
            name,
            lambda record: F.struct(
                *(
                    resolve_value(record[field], spec).alias(field)
                    for field, spec in value_specs
                )
            ),
        )

    records_df = _find_candidate_elements(pages_df, key_cols, flag_cols).withColumns(
        {name: build_record(spec) for name, spec in record_specs.items()}
    )
    sorted_records = (
        F.sort_array(F.collect_list(name))["values"].alias(name)
        for name in record_specs
    )
    grouped_df = records_df.groupBy(*key_cols).agg(
        F.first("page_text", True).alias("page_text"), *sorted_records
    )
    return grouped_df.select(
        *key_cols, *(resolve_records(name).alias(name) for name in record_specs)
    )
