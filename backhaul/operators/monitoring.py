"""Daily data quality metrics for a log, with alerts on deviations from a rolling baseline."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from backhaul.scratch import checkpoint

# Prevents floating-point error from triggering an alert exactly at the threshold.
_TOLERANCE = 1e-9


def compute_daily_metrics(
    log_df: DataFrame,
    id_column: str,
    time_column: str,
    monitored_columns: Sequence[str],
) -> DataFrame:
    """Compute a `metric_value` per `metric` and `log_date` for every day in the log's date range.

    Rows with the same ID are duplicates. 'volume' is the daily distinct row count, 'repeat_rate' is the duplicate rate,
    and 'null_<column>' is the null rate among distinct rows for each of `monitored_columns`. Days without rows have
    a volume of 0 and null rates.
    """
    null_flags = {f"null_{name}": F.col(name).isNull() for name in monitored_columns}
    log_date = F.col(time_column).cast("date").alias("log_date")
    deduplicated_df = log_df.groupBy(
        id_column, log_date, *(flag.alias(name) for name, flag in null_flags.items())
    ).count()
    distinct_count = F.count("*")
    total_count = F.sum("count")
    metrics = {
        "volume": distinct_count.cast("double"),
        "repeat_rate": (total_count - distinct_count) / total_count,
    }
    metrics |= {name: F.count_if(name) / distinct_count for name in null_flags}
    daily_df = checkpoint(
        deduplicated_df.groupBy("log_date").agg(
            *(value.alias(name) for name, value in metrics.items())
        )
    )
    date_range_df = daily_df.agg(
        F.sequence(F.min("log_date"), F.max("log_date")).alias("dates")
    )
    gap_filled_df = (
        date_range_df.select(F.explode("dates").alias("log_date"))
        .join(daily_df, "log_date", "left")
        .fillna({"volume": 0})
    )
    return gap_filled_df.unpivot("log_date", list(metrics), "metric", "metric_value")


def with_alerts(
    metrics_df: DataFrame, baseline_days: int, threshold: float
) -> DataFrame:
    """Add each metric's `baseline` (its median over the preceding `baseline_days` days) and an `alert` flag.

    `alert` is true if the value deviates by more than `threshold` times the baseline, and false if either one is null.
    """
    if baseline_days < 1 or threshold < 0:
        raise ValueError(
            "baseline_days must be at least 1, and limit must not be negative"
        )
    # Each window partition has one row per calendar day, regardless of the size of the log.
    baseline_window = (
        Window.partitionBy("metric")
        .orderBy(F.unix_date("log_date"))
        .rangeBetween(-baseline_days, -1)
    )
    history_df = metrics_df.withColumn(
        "_earlier", F.sort_array(F.collect_list("metric_value").over(baseline_window))
    )
    median = F.expr(
        "(get(_earlier, int((size(_earlier) - 1) / 2)) + get(_earlier, int(size(_earlier) / 2))) / 2"
    )
    exceeds_threshold = (
        F.abs(F.col("metric_value") - median) > threshold * median + _TOLERANCE
    )
    return history_df.withColumns(
        {"baseline": median, "alert": exceeds_threshold.eqNullSafe(True)}
    ).drop("_earlier")
