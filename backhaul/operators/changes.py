"""Bulk inserts, updates, deletes and merges.

Each operation returns a new table without modifying its input, so retrying after an interruption gives the
same result instead of applying a change twice.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from backhaul.functions.labels import first_matching_label
from backhaul.operators.constraints import TableSpec, any_of
from backhaul.operators.joins import (
    flag_matches,
    flag_duplicates,
    skew_safe_join,
    union_all,
)
from backhaul.operators.ordered import number_rows

DELETE_RULES = ("cascade", "set_null")


def generate_ids(
    df: DataFrame, key: str, order_col: str, existing_df: DataFrame
) -> DataFrame:
    """Set `key` to sequential ids ordered by `order_col`, starting after the max in `existing_df`, or at 1."""
    max_id = existing_df.agg(F.coalesce(F.max(key), F.lit(0))).scalar()
    return (
        number_rows(df, [order_col], "_number")
        .withColumn(key, max_id + F.col("_number"))
        .drop("_number")
    )


def update_where(
    df: DataFrame, condition: Column, assignments: Mapping[str, Column]
) -> DataFrame:
    """Update matching rows. Each assignment is evaluated on the original row and cast to its column's type."""
    return df.withColumns(
        {
            name: F.when(condition, value.cast(df.schema[name].dataType)).otherwise(
                F.col(name)
            )
            for name, value in assignments.items()
        }
    )


def delete_where(df: DataFrame, condition: Column) -> DataFrame:
    """Delete rows where `condition` is true. Rows where it is null are kept."""
    return df.where(~condition.eqNullSafe(True))


def upsert(
    target_df: DataFrame, updates_df: DataFrame, key: str, order_col: str
) -> DataFrame:
    """Upsert partial records into `target_df`.

    `updates_df` has the target's columns plus `order_col`; a null means the field was not provided. For each
    key, every field takes its latest non-null value. Records without a key are inserted with a generated one.

    The result adds `outcome` ('kept', 'updated' or 'inserted') and the latest update's `order_col`. Inserts
    with a missing field are returned with the `reason` 'incomplete' and should be treated as rejected.
    """
    value_cols = [name for name in target_df.columns if name != key]
    is_incomplete = any_of([F.col(name).isNull() for name in value_cols])
    latest_values = [
        F.max_by(name, F.when(F.col(name).isNotNull(), F.col(order_col))).alias(name)
        for name in value_cols
    ]
    latest_df = (
        updates_df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.max(order_col).alias(order_col), *latest_values)
    )

    outcome = (
        F.when(F.col(order_col).isNull(), "kept")
        .when(F.col("_stored"), "updated")
        .otherwise("inserted")
    )
    merged_df = (
        target_df.withColumn("_stored", F.lit(True))
        .alias("old")
        .join(latest_df.alias("new"), key, "full")
        .select(
            key,
            *(
                F.coalesce(f"new.{name}", f"old.{name}").alias(name)
                for name in value_cols
            ),
            order_col,
            outcome.alias("outcome"),
        )
    )

    null_key_df = (
        updates_df.where(F.col(key).isNull())
        .distinct()
        .withColumn("outcome", F.lit("inserted"))
    )
    used_keys_df = target_df.select(key).union(
        latest_df.where(~is_incomplete).select(key)
    )
    generated_df = generate_ids(
        null_key_df.where(~is_incomplete), key, order_col, used_keys_df
    )
    reason = F.when(is_incomplete & (F.col("outcome") == "inserted"), "incomplete")
    return union_all(
        [merged_df, generated_df, null_key_df.where(is_incomplete)]
    ).withColumn("reason", reason)


def delete_with_children(
    tables: Mapping[str, DataFrame],
    specs: Sequence[TableSpec],
    delete_keys: Mapping[str, DataFrame],
    rule: str,
) -> dict[str, DataFrame]:
    """Delete the rows in `delete_keys` (one key column per table) and propagate through foreign keys.

    'cascade' also deletes child rows; 'set_null' keeps them and nulls their foreign key. Keys that match no
    existing row do not affect child tables. `specs` must list parents before children.
    """
    if rule not in DELETE_RULES:
        raise ValueError(f"rule must be one of {DELETE_RULES}, not {rule!r}")
    deleted_ids, updated_tables = {}, {}
    for spec in specs:
        df, delete_conditions = tables[spec.name], []
        if spec.name in delete_keys:
            df = flag_matches(
                df, delete_keys[spec.name].toDF(spec.key).distinct(), "_listed"
            )
            delete_conditions.append(F.col("_listed"))
        for column, parent in spec.parents.items():
            df = flag_matches(
                df, deleted_ids[parent.name].toDF(column), f"_lost_{column}"
            )
            if rule == "cascade":
                delete_conditions.append(F.col(f"_lost_{column}"))
            else:
                df = update_where(df, F.col(f"_lost_{column}"), {column: F.lit(None)})
        deleted_ids[spec.name] = df.where(any_of(delete_conditions)).select(spec.key)
        updated_tables[spec.name] = delete_where(df, any_of(delete_conditions)).select(
            *tables[spec.name].columns
        )
    return updated_tables


def validate_key_changes(requests_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Validate distinct `(old_key, new_key)` requests against a table's existing keys and add `reason`.

    Requests with a null reason can be applied together without violating key uniqueness.
    """
    requests_df = requests_df.distinct()
    flagged_df = flag_duplicates(
        flag_duplicates(requests_df.dropna(), ["old_key"], "_same_old"),
        ["new_key"],
        "_same_new",
    )
    flagged_df = flag_matches(
        flag_matches(flagged_df, keys_df.toDF("old_key"), "_known"),
        keys_df.toDF("new_key"),
        "_taken",
    )
    reason = first_matching_label(
        {
            "unknown_key": ~F.col("_known"),
            "key_taken": F.col("_taken"),
            "competing_request": F.col("_same_old") | F.col("_same_new"),
        }
    )
    null_key_df = requests_df.where("old_key IS NULL OR new_key IS NULL").withColumn(
        "reason", F.lit("missing_key")
    )
    return flagged_df.select("old_key", "new_key", reason.alias("reason")).unionByName(
        null_key_df
    )


def apply_key_changes(df: DataFrame, column: str, changes_df: DataFrame) -> DataFrame:
    """Replace `old_key` with `new_key` in a primary or foreign key column and add a `changed` flag."""
    joined_df = skew_safe_join(
        df, changes_df.select(F.col("old_key").alias(column), "new_key"), column, "left"
    )
    updated_df = joined_df.withColumn(column, F.coalesce("new_key", column))
    return updated_df.select(*df.columns, F.col("new_key").isNotNull().alias("changed"))
