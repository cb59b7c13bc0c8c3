"""Load a collection of `(doc_id, doc)` rows into typed, nested columns without a declared schema.

`infer_field_types` merges the JSON types of all values into a DataFrame with one row per field, for any number of fields.
`choose_layout` selects a bounded number of those fields as columns, `load` casts every document to that layout, and
`extract_leaf_values` flattens the result. Fields without a dedicated column are stored as variants, so no value is lost.
`build_type_history` reports which document caused each change in a field's type.

Spark's built-in inference is unsuitable: its JSON reader coerces conflicting values to strings, and
`schema_of_variant_agg` aggregates all fields into a single value of unbounded size.
"""

import hashlib
import json
import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from backhaul.functions import json_text, json_values
from backhaul.functions.labels import first_matching_label
from backhaul.functions.pieces import flat_map
from backhaul.operators import documents
from backhaul.operators.joins import skew_safe_join, union_all

MAX_COLUMNS = 1_000
MAX_DEPTH = 16
MAX_DISPLAY_PATH_LENGTH = 1_000

ROOT_FIELD_ID = ""

# A field's type is the first of these that is compatible with all of its values, or 'mixed' if none is.
_ALLOWED_TYPE_MASKS = {
    "null": 0,
    "struct": 1,
    "array": 2,
    "string": 4,
    "boolean": 8,
    "bigint": 16,
    "double": 16 | 32,
}
_TYPE_BITS = {type(None): 0, dict: 1, list: 2, str: 4, bool: 8, int: 16, float: 32}
_SCALAR_TYPES = {
    "string": StringType(),
    "boolean": BooleanType(),
    "bigint": LongType(),
    "double": DoubleType(),
}
_VALUE_COLUMNS = {
    "string": "text_value",
    "double": "number_value",
    "boolean": "boolean_value",
}


def _parse_json_int(digits: str) -> int | float:
    return (
        number
        if len(digits) <= 20 and -(2**63) <= (number := int(digits)) < 2**63
        else float(digits)
    )


def _decode_json_texts(texts: pa.Array) -> Iterator[object]:
    """Decode JSON strings of any depth, yielding None for invalid JSON. Integers beyond 64 bits become floats."""
    decode = json.JSONDecoder(parse_int=_parse_json_int, parse_constant=int).decode

    def decode_iteratively(text: str) -> object:
        entries_by_depth = defaultdict(list)
        for path, start, end in json_text.walk(text):
            members = entries_by_depth.pop(len(path) + 1, [])
            if text[start] in "{[":
                value = (
                    dict(members)
                    if text[start] == "{"
                    else [member for _, member in members]
                )
            else:
                value = decode(text[start:end])
            entries_by_depth[len(path)].append((path[-1] if path else None, value))
        return value

    for text in texts.cast(pa.large_binary()).to_pylist():
        try:
            try:
                yield decode(text.decode(errors="replace"))
            except RecursionError:
                yield decode_iteratively(text.decode(errors="replace"))
        except ValueError:
            yield None


def _replace_lone_surrogates(text: str) -> str:
    """Replace unpaired surrogates with '?' to match JVM behavior."""
    return text.encode(errors="replace").decode()


def _make_field_id(parent_id: str, name: str | None) -> str:
    """Return the ID of an object field, or of array elements if `name` is None. Unlike a path, it has a fixed length."""
    segment = "[]" if name is None else f".{_replace_lone_surrogates(name)}"
    return hashlib.blake2b((parent_id + segment).encode(), digest_size=12).hexdigest()


def _encode_pointer_segment(name: str | int) -> str:
    return "/" + _replace_lone_surrogates(str(name)).replace("~", "~0").replace(
        "/", "~1"
    )


def _summarize_batch_fields(batch: pa.RecordBatch) -> Iterator[tuple]:
    """Traverse a batch's documents and yield each field's type mask and occurrence count."""
    stack = [
        (
            ROOT_FIELD_ID,
            None,
            None,
            0,
            [
                value
                for value in _decode_json_texts(batch["doc"])
                if type(value) is dict
            ],
        )
    ]
    while stack:
        field_id, parent_id, name, depth, values = stack.pop()
        types, values_by_key = set(map(type, values)), defaultdict(list)
        yield field_id, parent_id, name, depth, sum(
            _TYPE_BITS[value_type] for value_type in types
        ), len(values)
        for value in values if types & {dict, list} else ():
            if type(value) is list:
                values_by_key[None] += value
            elif type(value) is dict:
                for key, member in value.items():
                    values_by_key[key].append(member)
        for key, child_values in values_by_key.items():
            stack.append(
                (
                    _make_field_id(field_id, key),
                    field_id,
                    key and _replace_lone_surrogates(key),
                    depth + 1,
                    child_values,
                )
            )


def infer_field_types(collection_df: DataFrame) -> DataFrame:
    """Return one row per field with its `field_id`, `parent_id`, `name`, `depth`, `field_type` and `occurrences`.

    Names are case-sensitive, and an array's elements count as one unnamed field. Nulls are compatible with every type.
    64-bit integers are inferred as 'bigint' and widen to 'double' alongside other numbers. Other conflicts give 'mixed'.
    """
    schema = "field_id string, parent_id string, name string, depth int, kinds int, occurrences long"
    batch_stats_df = flat_map(
        collection_df.select("doc").dropna(), _summarize_batch_fields, schema
    )
    field_stats_df = batch_stats_df.groupBy(
        "field_id", "parent_id", "name", "depth"
    ).agg(F.bit_or("kinds").alias("kinds"), F.sum("occurrences").alias("occurrences"))
    return _with_field_type(field_stats_df)


def _with_field_type(fields_df: DataFrame) -> DataFrame:
    compatible_type = first_matching_label(
        {
            name: F.col("kinds").bitwiseOR(mask) == mask
            for name, mask in _ALLOWED_TYPE_MASKS.items()
        }
    )
    return fields_df.withColumn(
        "field_type", F.coalesce(compatible_type, F.lit("mixed"))
    ).drop("kinds")


def _build_field_path(path: str, name: str | None) -> str:
    if name is None:
        path += "[*]"
    else:
        path += (
            f".{name}"
            if re.fullmatch(r"\w+", name)
            else f"[{json.dumps(_replace_lone_surrogates(name), ensure_ascii=False)}]"
        )
    return (
        path
        if len(path) <= MAX_DISPLAY_PATH_LENGTH
        else f"…{path[-MAX_DISPLAY_PATH_LENGTH:]}"
    )


def _summarize_batch_types(batch: pa.RecordBatch) -> Iterator[tuple]:
    """Yield the lowest `doc_id` and the occurrence count for each field and JSON type in a batch."""
    decoded = zip(batch["doc_id"].to_pylist(), _decode_json_texts(batch["doc"]))
    stack = [
        (
            ROOT_FIELD_ID,
            "$",
            [(doc_id, value) for doc_id, value in decoded if type(value) is dict],
        )
    ]
    while stack:
        field_id, path, values = stack.pop()
        doc_ids_by_type, values_by_key = defaultdict(list), defaultdict(list)
        for doc_id, value in values:
            doc_ids_by_type[_TYPE_BITS[type(value)]].append(doc_id)
            if type(value) is list:
                values_by_key[None] += [(doc_id, element) for element in value]
            elif type(value) is dict:
                for key, member in value.items():
                    values_by_key[key].append((doc_id, member))
        yield from (
            (field_id, path, type_bit, min(ids), len(ids))
            for type_bit, ids in doc_ids_by_type.items()
            if field_id != ROOT_FIELD_ID
        )
        stack += [
            (_make_field_id(field_id, key), _build_field_path(path, key), child_values)
            for key, child_values in values_by_key.items()
        ]


def build_type_history(collection_df: DataFrame) -> DataFrame:
    """Return each type change `infer_field_types` would report if documents were added one at a time in `doc_id` order.

    Each row has the field's JSONPath as `field_path` (left-truncated if too long), the `doc_id` that caused the change,
    the `previous_type` and the new `field_type`. `occurrences` counts the field's values, across all documents, of the
    JSON types that this document introduced for the field. This distinguishes an outlier from schema drift.
    """
    schema = (
        "field_id string, field_path string, kinds int, doc_id long, occurrences long"
    )
    batch_stats_df = flat_map(
        collection_df.select("doc_id", "doc").dropna(), _summarize_batch_types, schema
    )
    field_columns = ["field_id", "field_path"]
    occurrences = F.sum("occurrences").alias("occurrences")
    first_seen_df = batch_stats_df.groupBy(*field_columns, "kinds").agg(
        F.min("doc_id").alias("doc_id"), occurrences
    )
    # From here on a field has at most one row per JSON type.
    new_types_df = (
        first_seen_df.repartition("field_id")
        .groupBy(*field_columns, "doc_id")
        .agg(F.bit_or("kinds").alias("kinds"), occurrences)
    )
    field_window = Window.partitionBy("field_id").orderBy("doc_id")
    history_df = _with_field_type(
        new_types_df.withColumn("kinds", F.bit_or("kinds").over(field_window))
    )
    history_df = history_df.withColumn(
        "previous_type", F.lag("field_type").over(field_window)
    )
    return history_df.where("field_type IS DISTINCT FROM previous_type")


@dataclass(frozen=True)
class Layout:
    """A field's storage layout. A struct or array is shredded into its `members` or stored as one variant ('folded')."""

    field_id: str
    field_type: str
    members: dict[str | None, "Layout"]

    @property
    def storage(self) -> str:
        """The storage mode: 'typed' for a scalar column, 'mixed' or 'folded' for a variant."""
        return {"mixed": "mixed", "struct": "folded", "array": "folded"}.get(
            self.field_type, "typed"
        )

    def uses(self, storage: str) -> bool:
        if not self.members:
            return self.storage == storage
        return any(member.uses(storage) for member in self.members.values())

    def column_names(self) -> dict[str, str]:
        """Map struct field names to sanitized, case-insensitively unique column names, as Parquet tables require."""
        names, used_names = {}, set()
        for name in sorted(
            self.members, key=lambda name: not re.fullmatch(r"\w+", name)
        ):
            column = re.sub(r"\W|^$", "_", name)
            while column.upper().lower() in used_names:
                column += "_"
            used_names.add(column.upper().lower())
            names[name] = column
        return names

    def data_type(self, json_names: bool = False) -> DataType:
        """Return the Spark type, with `json_name` metadata on renamed fields, or with the original names if `json_names`."""
        if not self.members:
            return (
                _SCALAR_TYPES.get(self.field_type, StringType())
                if self.storage == "typed"
                else VariantType()
            )
        if self.field_type == "array":
            return ArrayType(self.members[None].data_type(json_names))
        columns, fields = self.column_names(), []
        for name, member in self.members.items():
            column = name if json_names else columns[name]
            metadata = {} if column == name else {"json_name": name}
            fields.append(
                StructField(column, member.data_type(json_names), metadata=metadata)
            )
        return StructType(fields)


def choose_layout(
    fields_df: DataFrame, max_columns: int = MAX_COLUMNS, max_depth: int = MAX_DEPTH
) -> Layout:
    """Build a layout from the output of `infer_field_types`, with the most frequent fields first.

    An object is stored as a single variant if its fields are deeper than `max_depth`, or are not all among the
    `max_columns` most frequent. This typically applies to objects with dynamic keys, such as IDs.
    """
    candidates_df = fields_df.where(F.col("depth").between(1, max_depth))
    parent_stats_df = candidates_df.groupBy("parent_id").agg(
        F.count("*").alias("siblings"), F.max("occurrences").alias("use")
    )
    eligible_df = skew_safe_join(
        candidates_df,
        parent_stats_df.where(F.col("siblings") <= max_columns),
        "parent_id",
    )
    selected_by_parent: dict[str, list[Row]] = defaultdict(list)
    sort_order = F.desc("use"), "parent_id", F.desc("occurrences"), "name"
    for field in eligible_df.orderBy(*sort_order).limit(max_columns).collect():
        selected_by_parent[field.parent_id].append(field)

    def build_layout(field_id: str, field_type: str) -> Layout:
        children = selected_by_parent[field_id]
        should_shred = (
            field_type in ("struct", "array")
            and children
            and len(children) == children[0].siblings
        )
        members = {
            member["name"]: build_layout(member.field_id, member.field_type)
            for member in children
            if should_shred
        }
        return Layout(field_id, field_type, members)

    return build_layout(ROOT_FIELD_ID, "struct")


def load(collection_df: DataFrame, layout: Layout) -> DataFrame:
    """Return each row's `doc_id` and typed `document`, or its `raw_text` and rejection `reason` if it is invalid.

    Documents that may not round-trip through a variant, such as deeply nested ones, also keep their `raw_text`.
    """
    text, parsed = F.col("doc"), F.col("parsed")
    is_document = parsed.isNotNull()
    typed_document = parsed.cast(layout.data_type(json_names=True)).cast(
        layout.data_type()
    )
    return documents.parse(collection_df).select(
        "doc_id",
        typed_document.alias("document"),
        F.when(~is_document | json_values.may_not_round_trip(text, parsed), text).alias(
            "raw_text"
        ),
        F.when(~is_document, "not_a_json_object").alias("reason"),
    )


def _build_storage_entries(
    value: Column, layout: Layout, pointer: Column, storage: str, to_columns: Callable
) -> Column:
    """Build an array with the `pointer` and `to_columns(value, layout)` of every value in the given storage mode."""
    if not layout.members:
        return F.when(
            value.isNotNull(),
            F.array(F.struct(pointer.alias("pointer"), *to_columns(value, layout))),
        )

    def build_child_entries(
        member: Column, name: str | None, segment: Column
    ) -> Column:
        return _build_storage_entries(
            member,
            layout.members[name],
            F.concat(pointer, segment),
            storage,
            to_columns,
        )

    if layout.field_type == "array":
        entries = F.transform(
            value,
            lambda element, index: build_child_entries(
                element, None, F.concat(F.lit("/"), index)
            ),
        )
    else:
        names = [
            pair
            for pair in layout.column_names().items()
            if layout.members[pair[0]].uses(storage)
        ]
        entries = F.array(
            *(
                build_child_entries(
                    value[column], name, F.lit(_encode_pointer_segment(name))
                )
                for name, column in names
            )
        )
    return F.flatten(F.array_compact(entries))


def _to_leaf_columns(value: Column, layout: Layout) -> list[Column]:
    value_by_type = {layout.field_type.replace("bigint", "double"): value}
    value_columns = (
        F.lit(value_by_type.get(sql_type)).cast(sql_type).alias(name)
        for sql_type, name in _VALUE_COLUMNS.items()
    )
    return [F.lit(layout.field_type).alias("field_type"), *value_columns]


def _to_json_columns(value: Column, layout: Layout) -> list[Column]:
    return [F.lit(layout.field_id).alias("field_id"), F.to_json(value).alias("json")]


def _flatten_json(json_df: DataFrame, with_lineage: bool) -> DataFrame:
    """Flatten `json` to one row per leaf, optionally with the `lineage` of field IDs from `field_id` down to the leaf."""

    def iter_leaves(batch: pa.RecordBatch) -> Iterator[tuple]:
        roots = zip(
            *(batch[name].to_pylist() for name in ("doc_id", "pointer", "field_id")),
            _decode_json_texts(batch["json"]),
        )
        for doc_id, pointer, field_id, root_value in roots:
            stack = [(0, pointer, field_id, root_value)]
            segments = []
            lineage = []
            while stack:
                depth, segment, field_id, value = stack.pop()
                segments[depth:], lineage[depth:], value_type = (
                    [segment],
                    [field_id],
                    type(value),
                )
                if value_type in (dict, list):
                    for key, member in (
                        value.items() if value_type is dict else enumerate(value)
                    ):
                        member_id = (
                            _make_field_id(
                                field_id, key if value_type is dict else None
                            )
                            if with_lineage
                            else None
                        )
                        stack.append(
                            (depth + 1, _encode_pointer_segment(key), member_id, member)
                        )
                elif value is not None:
                    text = (
                        _replace_lone_surrogates(value) if value_type is str else None
                    )
                    boolean = value if value_type is bool else None
                    number = float(value) if value_type in (int, float) else None
                    yield doc_id, "".join(segments), (
                        lineage[:] if with_lineage else None
                    ), text, number, boolean

    value_schema = ", ".join(
        f"{name} {sql_type}" for sql_type, name in _VALUE_COLUMNS.items()
    )
    return flat_map(
        json_df,
        iter_leaves,
        f"doc_id long, pointer string, lineage array<string>, {value_schema}",
    )


def extract_leaf_values(
    loaded_df: DataFrame, layout: Layout, fields_df: DataFrame
) -> DataFrame:
    """Return one row per string, number and boolean in the documents from `load`, regardless of storage mode.

    Each row has the `doc_id`, the value's JSON `pointer`, its `field_type` (also 'mixed' if nested in a mixed field),
    and the value in one of `text_value`, `number_value` and `boolean_value`.
    """

    def select_by_storage(storage: str, to_columns: Callable) -> list[DataFrame]:
        if not layout.uses(storage):
            return []
        entries = _build_storage_entries(
            F.col("document"), layout, F.lit(""), storage, to_columns
        )
        return [loaded_df.where("raw_text IS NULL").select("doc_id", F.inline(entries))]

    mixed_dfs = [
        _flatten_json(df, False).withColumn("field_type", F.lit("mixed"))
        for df in select_by_storage("mixed", _to_json_columns)
    ]
    raw_json_df = loaded_df.selectExpr(
        "doc_id", "'' AS pointer", f"'{ROOT_FIELD_ID}' AS field_id", "raw_text AS json"
    ).dropna()
    leaves_df = _flatten_json(
        union_all([raw_json_df, *select_by_storage("folded", _to_json_columns)]), True
    )
    # Only the last row of each leaf's exploded lineage carries its pointer and value.
    lineage_df = leaves_df.select(
        "*",
        F.md5("pointer").alias("leaf"),
        F.posexplode("lineage").alias("link", "field_id"),
    )
    leaf_struct = F.when(
        F.col("link") == F.size("lineage") - 1,
        F.struct("pointer", *_VALUE_COLUMNS.values()),
    )
    typed_lineage_df = skew_safe_join(
        lineage_df.select("doc_id", "leaf", "field_id", leaf_struct.alias("own")),
        fields_df,
        "field_id",
    )
    field_type_sql = "if(any(field_type = 'mixed'), 'mixed', max(field_type) FILTER (WHERE own IS NOT NULL)) AS field_type"
    folded_df = typed_lineage_df.groupBy("doc_id", "leaf").agg(
        F.max("own").alias("own"), F.expr(field_type_sql)
    )
    all_leaves_df = union_all(
        [
            *select_by_storage("typed", _to_leaf_columns),
            *mixed_dfs,
            folded_df.select("doc_id", "field_type", "own.*"),
        ]
    )
    return all_leaves_df.select(
        "doc_id", "pointer", "field_type", *_VALUE_COLUMNS.values()
    )
