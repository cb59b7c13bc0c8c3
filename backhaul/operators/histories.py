"""Slowly changing dimensions (SCD Type 2): track the validity interval of each value of a key."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backhaul.operators import ordered
from backhaul.scratch import checkpoint


def build_value_history(states_df: DataFrame, key: str, value_col: str) -> DataFrame:
    """Build an SCD Type 2 history with one row per version of each key.

    `value_col` holds the key's value after each event, or null if the key does not exist at that point.
    `states_df` also has `seq` and `ts`, which are null for a key's initial state. Each version has a `version_no`,
    `valid_from` and `valid_to` (the `ts` of its opening and closing events), and the `next_value` that replaced it.
    """
    lagged_df = ordered.with_running_values(
        states_df,
        [key],
        ["seq"],
        {"before": ordered.previous(F.col(value_col))},
        drop_copies=True,
    )
    changes_df = checkpoint(
        lagged_df.where(~F.col(value_col).eqNullSafe(F.col("before")))
    )
    intervals_df = ordered.with_running_values(
        changes_df,
        [key],
        ["seq"],
        {
            "version_no": ordered.total(F.col(value_col).isNotNull().cast("long")),
            "valid_to": ordered.next_value(F.col("ts")),
            "next_value": ordered.next_value(F.col(value_col)),
        },
    )
    versions_df = intervals_df.where(F.col(value_col).isNotNull()).withColumnRenamed(
        "ts", "valid_from"
    )
    return versions_df.select(
        key, "version_no", value_col, "valid_from", "valid_to", "next_value"
    )
