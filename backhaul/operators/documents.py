"""Query and change a collection of `(doc_id, doc)` rows, where `doc` is JSON text and any field may be absent.

A document is a row whose text is a JSON object. Values are never converted: a field of an unexpected type
counts as absent.
"""

import json
from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from backhaul.functions import json_text, json_values
from backhaul.functions.labels import all_matching_labels, first_matching_label
from backhaul.functions.reuse import with_computed
from backhaul.operators.changes import generate_ids
from backhaul.operators.joins import union_all
from backhaul.scratch import checkpoint

_VALUE_TYPES = {
    bool: BooleanType(),
    int: DoubleType(),
    float: DoubleType(),
    str: StringType(),
}
_JSON_TYPES = {
    bool: "boolean",
    float: "number",
    str: "string",
    type(None): "null",
    list: "array",
    dict: "object",
}
_JSON_TYPES_BY_FIRST_CHAR = {
    "t": "boolean",
    "f": "boolean",
    '"': "string",
    "n": "null",
    "[": "array",
    "{": "object",
}


def parse(collection: DataFrame, text: str = "doc") -> DataFrame:
    """Add `parsed`: the row's document as a variant, or null if its text is no JSON object."""
    rows = json_values.with_parsed_json(collection, "parsed", F.col(text))
    value = F.col("parsed")
    return with_computed(rows, "parsed", F.when(json_values.is_object(value), value))


def documents(collection: DataFrame) -> DataFrame:
    """The rows that hold a document, with it as `parsed`."""
    return parse(collection).where("parsed IS NOT NULL")


def extract_typed_fields(schema: StructType) -> list[Column]:
    """The fields of `parsed` that `schema` declares, as columns of the declared types."""
    return [
        json_values.conform_to_type(Field(member.name).value, member.dataType).alias(
            member.name
        )
        for member in schema
    ]


@dataclass(frozen=True)
class Field:
    """Builds filters on a top-level field of `parsed`. They are never null, so `~`, `&` and `|` combine them."""

    name: str

    @property
    def value(self) -> Column:
        return json_values.field(F.col("parsed"), self.name)

    def _test(self, example: object, test: Callable[[Column], Column]) -> Column:
        return test(
            json_values.conform_to_type(self.value, _VALUE_TYPES[type(example)])
        ).eqNullSafe(True)

    def equals(self, wanted: object) -> Column:
        return self._test(wanted, lambda value: value == wanted)

    def among(self, *wanted: object) -> Column:
        return self._test(wanted[0], lambda value: value.isin(*wanted))

    def below(self, bound: object) -> Column:
        return self._test(bound, lambda value: value < bound)

    def at_most(self, bound: object) -> Column:
        return self._test(bound, lambda value: value <= bound)

    def above(self, bound: object) -> Column:
        return self._test(bound, lambda value: value > bound)

    def at_least(self, bound: object) -> Column:
        return self._test(bound, lambda value: value >= bound)

    def matches(self, regex: str) -> Column:
        """Whether the field is a string that contains a match."""
        return self._test(regex, lambda value: value.rlike(regex))

    def has(self, wanted: object) -> Column:
        """Whether the field is `wanted`, or an array with that element."""
        values = json_values.conform_to_type(
            self.value, ArrayType(_VALUE_TYPES[type(wanted)])
        )
        return self.equals(wanted) | F.array_contains(values, wanted).eqNullSafe(True)


def load_typed(collection: DataFrame, schema: StructType) -> DataFrame:
    """Each row with its declared fields and an `outcome`: 'corrupt', 'mistyped' or 'ok'.

    A field that doesn't wholly fit its type is null and leaves the others intact.
    """
    checks = {
        f"_fits_{member.name}": json_values.conforms_to_type(
            Field(member.name).value, member.dataType
        )
        for member in schema
    }
    values = [
        F.when(F.col(check), value).alias(name)
        for check, value, name in zip(
            checks, extract_typed_fields(schema), schema.names
        )
    ]
    outcome = (
        F.when(F.col("parsed").isNull(), "corrupt")
        .when(F.array_min(F.array(*checks)), "ok")
        .otherwise("mistyped")
    )
    return (
        parse(collection)
        .withColumns(checks)
        .select("doc_id", "doc", outcome.alias("outcome"), *values)
    )


def find(
    parsed: DataFrame, filters: Mapping[str, Column], required: bool = False
) -> DataFrame:
    """One row per filter and matching document, with the filter's `match_count` and whether it `is_first`.

    All filters share one pass over the rows from `parse`. If `required`, a filter without a match is an error.
    """
    matched = F.explode(all_matching_labels(filters)).alias("filter_name")
    matches = checkpoint(parsed.where("parsed IS NOT NULL").select(matched, "doc_id"))
    totals = matches.groupBy("filter_name").agg(
        F.count("*").alias("match_count"), F.min("doc_id").alias("first_id")
    )
    if required and (
        unmatched := set(filters) - {row.filter_name for row in totals.collect()}
    ):
        raise LookupError(f"No document matches {', '.join(sorted(unmatched))}")
    # There is one row of totals per filter.
    joined = matches.join(F.broadcast(totals), "filter_name")
    return joined.selectExpr(
        "filter_name", "doc_id", "match_count", "doc_id = first_id AS is_first"
    )


def find_first_match(
    collection: DataFrame, condition: Column
) -> tuple[int | None, str | None]:
    """The id and text of the document with the lowest `doc_id` among those that match."""
    return tuple(
        documents(collection)
        .where(condition)
        .agg(F.min("doc_id"), F.min_by("doc", "doc_id"))
        .first()
    )


def insert(
    collection: DataFrame,
    batch: DataFrame,
    defaults: Mapping[str, object],
    required: Sequence[str] = (),
) -> DataFrame:
    """The collection followed by the batch, whose documents get the next ids in the order of their `source_id`.

    Absent top-level fields of `defaults` are spliced into a document's text, which otherwise stays as it is, and
    are named in `defaulted`. A row that is no document, or still lacks a `required` field, has a `reason` and no id.
    """
    absent = {
        name: Field(name).value.isNull() for name in sorted({*defaults, *required})
    }
    faults = {"not_a_json_object": F.col("parsed").isNull()}
    faults |= {
        f"missing_{name}": absent[name] for name in required if name not in defaults
    }
    members = (
        F.when(
            absent[name],
            json.dumps({name: value}, ensure_ascii=False, allow_nan=False)[1:-1],
        )
        for name, value in defaults.items()
    )
    names = (
        F.when(is_absent, name)
        for name, is_absent in absent.items()
        if name in defaults
    )
    screened = checkpoint(
        parse(batch).select(
            F.col("doc_id").alias("source_id"),
            F.concat_ws(",", *names).alias("defaulted"),
            F.concat_ws(",", *members).alias("members"),
            "doc",
            first_matching_label(faults).alias("reason"),
        )
    )
    rest = F.substr("doc", F.instr("doc", "{") + 1)
    comma = F.when((F.col("members") == "") | rest.rlike(r"\A\s*+\}"), "").otherwise(
        ","
    )
    completed = screened.where("reason IS NULL").withColumn(
        "doc", F.concat(F.lit("{"), "members", comma, rest)
    )
    rejected = screened.where("reason IS NOT NULL").drop("defaulted")
    return union_all(
        [
            collection,
            generate_ids(completed, "doc_id", "source_id", collection),
            rejected,
        ]
    ).drop("members")


def prune_schema(schema: StructType, paths: Sequence[str]) -> StructType:
    """The part of `schema` that the dotted `paths` ask for, in the same shape.

    Arrays are looked through. A variant has no declared parts, so a path into one asks for all of it.
    """
    return _prune_type(schema, [path.split(".") for path in paths], 0)


def _prune_type(declared: DataType, paths: list[list[str]], depth: int) -> DataType:
    if isinstance(declared, ArrayType):
        return ArrayType(_prune_type(declared.elementType, paths, depth))
    if isinstance(declared, VariantType):
        return declared
    below: dict[str, list] = {}
    for path in (path for path in paths if len(path) > depth):
        if not isinstance(declared, StructType) or path[depth] not in declared.names:
            raise ValueError(f"The schema has no field {'.'.join(path)!r}")
        below.setdefault(path[depth], []).append(path)
    members = [
        StructField(name, _prune_type(declared[name].dataType, longer, depth + 1))
        for name, longer in below.items()
    ]
    return (
        declared if any(len(path) == depth for path in paths) else StructType(members)
    )


def _reject_json_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def _extract_path_types_iteratively(text: str) -> list[tuple[str, str]]:
    """Like `_paths_and_types`, by a slower parser that does not recurse."""
    try:
        *found, (_, outermost) = (
            (
                "".join("[]" if name is None else f".{name}" for name in path)[1:],
                text[start],
            )
            for path, start, _ in json_text.walk(text)
        )
    except ValueError:
        return []
    return [
        (path, _JSON_TYPES_BY_FIRST_CHAR.get(opening, "number"))
        for path, opening in found
        if outermost == "{"
    ]


def _extract_path_types(text: str) -> list[tuple[str, str]]:
    """The path and JSON type of every value in a document, at any depth."""
    try:
        document = json.loads(
            text, parse_int=float, parse_constant=_reject_json_constant
        )
    except RecursionError:
        return _extract_path_types_iteratively(text)
    except ValueError:
        return []
    pending = list(document.items()) if isinstance(document, dict) else []
    found = []
    while pending:
        path, value = pending.pop()
        found.append((path, _JSON_TYPES[type(value)]))
        if isinstance(value, dict):
            pending += [(f"{path}.{name}", member) for name, member in value.items()]
        elif isinstance(value, list):
            pending += [(f"{path}[]", element) for element in value]
    return found


def _count_fields(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        occurrences, holders = Counter(), Counter()
        for text in batch["doc"].to_pylist():
            found = _extract_path_types(text)
            occurrences.update(found)
            holders.update(set(found))
        if occurrences:
            yield pa.record_batch(
                {
                    "field_path": [
                        path.encode(errors="replace").decode()
                        for path, _ in occurrences
                    ],
                    "json_type": [json_type for _, json_type in occurrences],
                    "occurrences": list(occurrences.values()),
                    "documents": [holders[key] for key in occurrences],
                }
            )


def profile_fields(collection: DataFrame) -> DataFrame:
    """How often each field path occurs with each JSON type, and in how many documents.

    No expression can descend to an unknown depth, so tasks walk their documents in Python. They count as they
    go, and only the counts are shuffled.
    """
    texts = collection.select("doc").dropna()
    counts = texts.mapInArrow(
        _count_fields,
        "field_path string, json_type string, occurrences long, documents long",
    )
    totals = (F.sum(name).alias(name) for name in ("occurrences", "documents"))
    return counts.groupBy("field_path", "json_type").agg(*totals)
