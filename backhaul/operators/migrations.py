"""Compare a table's schema with a target schema, and migrate its rows to match.

Fields are matched by name at every depth, through structs, arrays and map values. A plain cast would match
struct fields by position. A field is identified by its dotted path in the target schema, such as `students.age`.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    MapType,
    StringType,
    StructType,
    VarcharType,
)

from backhaul.operators.constraints import any_of

# Within each chain, a type can be widened losslessly to any later type.
_WIDENINGS = (
    ("tinyint", "smallint", "int", "bigint"),
    ("tinyint", "smallint", "int", "double"),
    ("float", "double"),
    ("date", "timestamp_ntz"),
)
_CONTAINER_TYPES = (StructType, ArrayType, MapType)


class DeclaredColumn(NamedTuple):
    """A column of the target schema. It is backfilled with `default` if missing from the source table."""

    name: str
    sql_type: str
    renamed_from: str | None = None
    default: object = None


@dataclass(frozen=True)
class SchemaChange:
    """One difference between the schemas: 'add', 'drop', 'rename', 'reorder', 'widen' or 'narrow'."""

    kind: str
    column: str
    detail: str = ""

    @property
    def lossy(self) -> bool:
        return self.kind in ("drop", "narrow")


def is_widening(source: DataType, target: DataType) -> bool:
    """Return whether `target` equals `source`, or is a numeric or datetime type that can represent all of its values."""
    if isinstance(source, DecimalType) and isinstance(target, DecimalType):
        return (
            target.scale >= source.scale
            and target.precision - target.scale >= source.precision - source.scale
        )
    source_name = source.simpleString()
    target_name = target.simpleString()
    return source_name == target_name or any(
        source_name in chain and target_name in chain[chain.index(source_name) :]
        for chain in _WIDENINGS
    )


class _FieldMigration(NamedTuple):
    """A field's migration plan: its own and nested `changes`, a `convert` function and a data loss check (`loses`)."""

    changes: list[SchemaChange]
    convert: Callable[[Column], Column] = lambda value: value
    loses: Callable[[Column], Column] = lambda value: F.lit(False)


@dataclass(frozen=True)
class Migration:
    """A migration to a target `schema`. Keyed by path, `renames` gives source field names and `defaults` fills new fields."""

    schema: StructType
    renames: Mapping[str, str] = field(default_factory=dict)
    defaults: Mapping[str, object] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if unknown_paths := {*self.renames, *self.defaults} - set(
            _iter_field_paths(self.schema)
        ):
            raise ValueError(
                f"The declared schema has no field {', '.join(sorted(unknown_paths))}"
            )

    @classmethod
    def of_columns(cls, columns: Sequence[DeclaredColumn]) -> "Migration":
        return cls(
            StructType.fromDDL(
                ", ".join(f"`{column.name}` {column.sql_type}" for column in columns)
            ),
            {
                column.name: column.renamed_from
                for column in columns
                if column.renamed_from
            },
            {column.name: column.default for column in columns},
        )

    def changes(self, source_schema: StructType) -> list[SchemaChange]:
        """Return the changes needed to migrate `source_schema` to the target schema."""
        return self._rewrite(source_schema, self.schema, "").changes

    def apply(self, df: DataFrame, allow_lossy: bool = False) -> DataFrame:
        """Migrate `df` to the target schema in one projection, adding a `lossy` flag for rows that lost data.

        Strings that are too long are truncated, and other values that cannot be cast become null. Null structs stay null,
        and arrays keep their length and order. Potentially lossy changes raise ValueError unless `allow_lossy` is set.
        """
        plan = self._rewrite(df.schema, self.schema, "")
        if (
            lossy_changes := [change for change in plan.changes if change.lossy]
        ) and not allow_lossy:
            raise ValueError(
                "Lossy changes are not allowed: "
                + ", ".join(f"{c.kind} {c.column}" for c in lossy_changes)
            )
        row = F.col("row")
        is_lossy = plan.loses(row).eqNullSafe(True).alias("lossy")
        migrated_df = df.select(F.struct("*").alias("row")).select(
            plan.convert(row).alias("migrated"), is_lossy
        )
        return migrated_df.select("migrated.*", "lossy")

    def _rewrite(
        self, source: DataType, target: DataType, path: str
    ) -> _FieldMigration:
        match source, target:
            case StructType(), StructType():
                plan = self._rewrite_fields(source, target, path)
            case ArrayType(), ArrayType():
                plan = self._rewrite_elements(source, target, path)
            case MapType(), MapType() if is_widening(source.keyType, target.keyType):
                plan = self._rewrite_entries(source, target, path)
            case _:
                plan = _plan_type_change(source, target, path)
        return plan if plan.changes else _FieldMigration([])

    def _rewrite_elements(
        self, source: ArrayType, target: ArrayType, path: str
    ) -> _FieldMigration:
        changes, convert, loses_data = self._rewrite(
            source.elementType, target.elementType, path
        )
        return _FieldMigration(
            changes,
            lambda values: F.transform(values, convert),
            lambda values: F.exists(values, loses_data),
        )

    def _rewrite_entries(
        self, source: MapType, target: MapType, path: str
    ) -> _FieldMigration:
        key_plan = _plan_type_change(source.keyType, target.keyType, path)
        value_plan = self._rewrite(source.valueType, target.valueType, path)

        def convert(entries: Column) -> Column:
            converted = F.transform_values(
                entries, lambda _, value: value_plan.convert(value)
            )
            return F.transform_keys(converted, lambda key, _: key_plan.convert(key))

        changes = key_plan.changes + value_plan.changes
        return _FieldMigration(
            changes,
            convert,
            lambda entries: F.exists(F.map_values(entries), value_plan.loses),
        )

    def _rewrite_fields(
        self, source: StructType, target: StructType, path: str
    ) -> _FieldMigration:
        prefix = f"{path}." if path else ""
        renamed = {
            name: old_name
            for name in target.names
            if (old_name := self.renames.get(prefix + name)) in source.names
        }
        source_names = {
            name: name for name in source.names if name not in renamed.values()
        } | renamed
        changes, field_plans = [], {}
        for member in target:
            source_name = source_names.get(member.name)
            member_path = prefix + member.name
            if source_name is None:
                changes.append(
                    SchemaChange("add", member_path, member.dataType.simpleString())
                )
                continue
            if source_name != member.name:
                changes.append(
                    SchemaChange("rename", member_path, f"from {source_name}")
                )
            field_plans[member.name] = self._rewrite(
                source[source_name].dataType, member.dataType, member_path
            )
            changes += field_plans[member.name].changes
        retained_names = [source_names[name] for name in field_plans]
        if retained_names != sorted(retained_names, key=source.names.index):
            changes.append(SchemaChange("reorder", path, ", ".join(target.names)))
        dropped_names = [name for name in source.names if name not in retained_names]

        def convert(value: Column) -> Column:
            members = {
                name: plan.convert(value[source_names[name]])
                for name, plan in field_plans.items()
            }
            for new_field in (
                member for member in target if member.name not in field_plans
            ):
                members[new_field.name] = _cast_value(
                    F.lit(self.defaults.get(prefix + new_field.name)),
                    new_field.dataType,
                )
            return F.when(
                value.isNotNull(),
                F.struct(*(members[name].alias(name) for name in target.names)),
            )

        def loses_data(value: Column) -> Column:
            loss_conditions = [
                plan.loses(value[source_names[name]])
                for name, plan in field_plans.items()
            ]
            return any_of(
                [*loss_conditions, *(value[name].isNotNull() for name in dropped_names)]
            )

        return _FieldMigration(
            changes + [SchemaChange("drop", prefix + name) for name in dropped_names],
            convert,
            loses_data,
        )


def _iter_field_paths(data_type: DataType, prefix: str = "") -> Iterator[str]:
    match data_type:
        case ArrayType(elementType=inner_type) | MapType(valueType=inner_type):
            yield from _iter_field_paths(inner_type, prefix)
        case StructType():
            for member in data_type:
                yield prefix + member.name
                yield from _iter_field_paths(member.dataType, f"{prefix}{member.name}.")


def _cast_value(value: Column, target: DataType) -> Column:
    if isinstance(target, VarcharType):
        return F.substring(value.cast("string"), 1, target.length)
    return value.try_cast(target)


def _plan_type_change(source: DataType, target: DataType, path: str) -> _FieldMigration:
    """Plan a scalar or structural type change. Complex values become JSON for a string target, and null otherwise."""
    if source == target:
        return _FieldMigration([])
    is_lossless = is_widening(source, target) or target == StringType()
    changes = [
        SchemaChange(
            "widen" if is_lossless else "narrow",
            path,
            f"{source.simpleString()} to {target.simpleString()}",
        )
    ]
    if is_lossless:
        is_nested = isinstance(source, _CONTAINER_TYPES)
        return _FieldMigration(
            changes, lambda value: F.to_json(value) if is_nested else value.cast(target)
        )
    if isinstance(source, _CONTAINER_TYPES) or isinstance(target, _CONTAINER_TYPES):
        return _FieldMigration(
            changes,
            lambda value: _cast_value(F.lit(None), target),
            lambda value: value.isNotNull(),
        )
    return _FieldMigration(
        changes,
        lambda value: _cast_value(value, target),
        lambda value: ~_cast_value(value, target).try_cast(source).eqNullSafe(value),
    )
