"""Validate primary key, not-null, length and foreign key constraints across whole tables."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from backhaul.functions.labels import first_matching_label
from backhaul.operators.joins import flag_matches, flag_duplicates, not_in, union_all


@dataclass(frozen=True)
class TableSpec:
    """Table constraints: primary key, not-null columns, max string lengths and each foreign key's parent table."""

    name: str
    key: str = "id"
    not_null: Sequence[str] = ()
    max_lengths: Mapping[str, int] = field(default_factory=dict)
    parents: Mapping[str, "TableSpec"] = field(default_factory=dict)


def any_of(conditions: Sequence[Column]) -> Column:
    return reduce(or_, conditions, F.lit(False))


def find_duplicates(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return all rows that share their values in `columns` with another row."""
    return (
        flag_duplicates(df, columns, "_repeated").where("_repeated").drop("_repeated")
    )


def find_orphans(
    df: DataFrame, foreign_key: str, parent_df: DataFrame, parent_key: str = "id"
) -> DataFrame:
    """Return rows whose `foreign_key` references a missing parent. Null foreign keys are ignored."""
    return not_in(
        df.where(F.col(foreign_key).isNotNull()),
        parent_df.select(F.col(parent_key).alias(foreign_key)),
        foreign_key,
    )


def build_violation_report(violations: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per `rule` and `row_id`, given a single-column DataFrame of violating ids for each rule."""
    labelled_dfs = [
        ids_df.toDF("row_id").select(F.lit(rule).alias("rule"), "row_id")
        for rule, ids_df in violations.items()
    ]
    return union_all(labelled_dfs).distinct()


def validate_rows(
    df: DataFrame, spec: TableSpec, parent_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Add a `reason` column naming the first constraint each row violates, or null if the row is valid."""
    flagged_df = flag_duplicates(df, [spec.key], "_repeated")
    for column, parent in spec.parents.items():
        flagged_df = flag_matches(
            flagged_df,
            parent_tables[parent.name].select(F.col(parent.key).alias(column)),
            f"_has_{column}",
        )
    reason = first_matching_label(
        {
            "missing_value": any_of(
                [F.col(column).isNull() for column in (spec.key, *spec.not_null)]
            ),
            "duplicate_key": F.col("_repeated"),
            "orphan": any_of(
                [
                    F.col(column).isNotNull() & ~F.col(f"_has_{column}")
                    for column in spec.parents
                ]
            ),
            "too_long": any_of(
                [
                    F.length(column) > max_length
                    for column, max_length in spec.max_lengths.items()
                ]
            ),
        }
    )
    return flagged_df.select(*df.columns, reason.alias("reason"))
