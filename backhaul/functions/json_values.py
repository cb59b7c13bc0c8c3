"""Strictly typed JSON accessors built on Spark's variant type.

Spark's getters coerce types, so the string "20" can be read as a number. These return null on a type mismatch.
"""

import json
import sys
from functools import reduce
from operator import and_

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructType,
    VariantType,
)
from pyspark.sql.variant_utils import VariantBuilder

from backhaul.functions import json_text
from backhaul.functions.reuse import let, with_computed

# Spark cannot nest expressions this deeply, so no schema reaches this depth. Deeper values are validated but not typed.
_MAX_TYPED_DEPTH = 200

# The variant types accepted for each scalar column type.
_VARIANT_TYPES = {
    StringType(): ["STRING"],
    BooleanType(): ["BOOLEAN"],
    IntegerType(): ["BIGINT"],
    LongType(): ["BIGINT"],
    DoubleType(): ["BIGINT", "DECIMAL", "DOUBLE"],
}


def _parse_in_jvm(text: Column) -> Column:
    """Parse text as a variant, returning null unless it is exactly one JSON value within the built-in parser's limits.

    The built-in ignores trailing content after a complete value. To detect it, the text is wrapped in an array with
    its checksum as a sentinel, and is valid only if the second parsed element equals that checksum.
    """
    checksum = F.xxhash64(text)
    pair = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(","), checksum.cast("string"), F.lit("]"))
    )
    return let(
        pair,
        lambda parsed: F.when(
            F.try_variant_get(parsed, "$[1]", "long") == checksum,
            F.variant_get(parsed, "$[0]", "variant"),
        ),
    )


class _LargeVariantBuilder(VariantBuilder):
    """Variant builder that always uses four-byte offsets. PySpark's builder is limited to three bytes (16 MiB)."""

    def _get_integer_size(self, value: int) -> int:
        return 4


def _parse_in_python(text: bytes | None) -> dict | None:
    if text is None:
        return None
    try:
        truncated = json_text.truncate_to_depth(
            text.decode(errors="replace"), _MAX_TYPED_DEPTH
        )
    except ValueError:
        return None
    try:
        value, metadata = _LargeVariantBuilder(sys.maxsize).build(truncated)
    except UnicodeError:
        # Replace unpaired surrogate escapes with '?' to match the JVM.
        return _parse_in_python(
            json.dumps(json.loads(truncated), ensure_ascii=False).encode(
                errors="replace"
            )
        )
    return {"value": value, "metadata": metadata}


def with_parsed_json(df: DataFrame, name: str, text: Column) -> DataFrame:
    """Add a variant column `name` parsed from `text`. It is null unless the text is exactly one JSON value.

    The JVM parser handles nearly all input, but rejects valid JSON with very deep nesting, very long strings or
    numbers, or duplicate keys. Only rejected input falls back to Python, which keeps a duplicate key's last value.
    """

    @F.arrow_udf(VariantType())
    def parse_fallback_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(_parse_in_python, texts.to_numpy(zero_copy_only=False)),
            to_arrow_type(VariantType()),
        )

    rejected = F.when(F.col(name).isNull(), text.cast("binary"))
    return with_computed(df, name, _parse_in_jvm(text)).withColumn(
        name, F.coalesce(name, parse_fallback_udf(rejected))
    )


def may_not_round_trip(text: Column, value: Column) -> Column:
    """Flag variants from `with_parsed_json` whose original values `to_json` may not restore. Allows false positives.

    The deepest levels may have been truncated, and numbers outside the double range are serialized as strings.
    """
    is_deep = (
        F.regexp_count(text, F.lit(r"[\[{]")) > _MAX_TYPED_DEPTH
    ) & _parse_in_jvm(text).isNull()
    return is_deep | (
        text.rlike(r"\d(?:[eE]\+?\d{3}|\d{200})")
        & F.to_json(value).contains('Infinity"')
    )


def is_object(value: Column) -> Column:
    return F.try_variant_get(value, "$", "struct<>").isNotNull()


def field(value: Column, name: str) -> Column:
    """Return an object's field as a variant: SQL null if it is missing, variant null if it is JSON null."""
    quote = '"' if "'" in name else "'"
    return F.try_variant_get(value, f"$[{quote}{name}{quote}]", "variant")


def object_to_map(value: Column) -> Column:
    """Return a JSON object as a map of variants, or null for other types."""
    return F.try_variant_get(value, "$", "map<string,variant>")


def elements(value: Column) -> Column:
    """Return a JSON array as an array of variants, or null for other types."""
    return F.try_variant_get(value, "$", "array<variant>")


def conform_to_type(value: Column, data_type: DataType) -> Column:
    """Recursively cast a variant to `data_type`, replacing values of a mismatched JSON type with null."""
    if isinstance(data_type, ArrayType):
        return F.transform(
            elements(value),
            lambda element: conform_to_type(element, data_type.elementType),
        )
    if isinstance(data_type, StructType):
        members = (
            conform_to_type(field(value, member.name), member.dataType).alias(
                member.name
            )
            for member in data_type
        )
        return F.when(is_object(value), F.struct(*members))
    variant_type = F.substring_index(F.schema_of_variant(value), "(", 1)
    return F.when(
        variant_type.isin(_VARIANT_TYPES[data_type]),
        F.try_variant_get(value, "$", data_type.simpleString()),
    )


def conforms_to_type(value: Column, data_type: DataType) -> Column:
    """Check that `conform_to_type` would not null out any value. Missing values and JSON nulls match every type."""
    if isinstance(data_type, ArrayType):
        is_valid = F.forall(
            elements(value),
            lambda element: conforms_to_type(element, data_type.elementType),
        ).eqNullSafe(True)
    elif isinstance(data_type, StructType):
        is_valid = reduce(
            and_,
            (
                conforms_to_type(field(value, member.name), member.dataType)
                for member in data_type
            ),
            is_object(value),
        )
    else:
        is_valid = conform_to_type(value, data_type).isNotNull()
    return value.isNull() | F.is_variant_null(value) | is_valid


def get_string_field(value: Column, name: str) -> Column:
    return conform_to_type(field(value, name), StringType())


def get_number_field(value: Column, name: str) -> Column:
    return conform_to_type(field(value, name), DoubleType())
