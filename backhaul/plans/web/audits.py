"""Monitor the request log's data quality and audit the reverse proxy's rules against it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backhaul.functions import urls
from backhaul.functions.times import epoch_micros
from backhaul.operators import monitoring, route_rules, sliding
from backhaul.plans import command, job
from backhaul.scratch import materialize, resolve_output_folder
from backhaul.sources.outputs import publish, write_report
from backhaul.sources.stored import read_stored
from backhaul.sources.tables import read_table


@job
def monitor_request_quality(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    watched: tuple[str, ...] = ("client_id", "remote_addr", "status"),
    baseline_days: int = 7,
    limit: float = 0.5,
) -> DataFrame:
    """Alert when the request log's daily volume, duplicate rate or null rates deviate from their baseline.

    Returns one row per day and metric, including days without requests. The baseline is the metric's median over the
    preceding `baseline_days`, and a deviation of more than `limit` times the baseline triggers an alert. Writes the
    `metrics` and `alerts` tables.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    metrics = monitoring.compute_daily_metrics(
        read_table(spark, data_dir, "http_requests"), "request_id", "ts", watched
    )
    history = publish(
        monitoring.with_alerts(metrics, baseline_days, limit), f"{out_dir}/metrics"
    )
    write_report(
        spark,
        out_dir,
        alerts=publish(
            history.where("alert").drop("alert"), f"{out_dir}/alerts"
        ).count(),
    )
    return history


@job
def request_bursts(
    spark: SparkSession, data_dir: str, *, seconds: float = 60, limit: int = 10
) -> DataFrame:
    """Compute sliding-window request metrics per remote address to simulate a rate limit.

    Each request's window covers the requests from the same address, from `seconds` earlier through its own timestamp.
    Returns the window's request count, failure count (status 400 or higher), total and maximum response size, and first
    request id. A request is `over_limit` if the count exceeds `limit`. Requests with a null address form one group.
    """
    requests = read_table(spark, data_dir, "http_requests")
    requests = materialize(
        requests.select(
            "request_id", "remote_addr", "ts", "status", "bytes_sent"
        ).distinct()
    )
    aggregations = {
        "recent_requests": sliding.count_if(F.lit(True)),
        "recent_failures": sliding.count_if(F.col("status") >= 400),
        "recent_bytes": sliding.total(F.col("bytes_sent").cast("decimal(28,0)")),
        "largest_bytes": sliding.largest(F.col("bytes_sent")),
        "first_request_id": sliding.first(F.col("request_id"), ["request_id"]),
    }
    windowed = sliding.with_sliding_values(
        requests,
        ["remote_addr"],
        epoch_micros(F.col("ts")),
        aggregations,
        (-round(seconds * 10**6), 0),
    )
    return windowed.drop("status", "bytes_sent").withColumn(
        "over_limit", F.col("recent_requests") > limit
    )


@command
def audit_rule_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    rules: str | DataFrame,
) -> DataFrame:
    """Summarize traffic per location rule and identify unused rules, for a rule table of any size.

    `rules` is a DataFrame or table path with `rule_kind` and `rule_text` columns; see `find_best_matching_rules` for
    rule precedence. Writes the `requests` table, with each request's matching rule, and the `rules` table, which is
    also returned. The report includes the number of unmatched requests.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    rules = route_rules.deduplicate_rules(
        read_stored(spark, rules) if isinstance(rules, str) else rules
    )
    url_path = urls.url_path(F.col("url")).alias("url_path")
    requests = (
        read_table(spark, data_dir, "http_requests")
        .select("request_id", "ts", url_path)
        .distinct()
    )
    attributed = publish(route_rules.attribute(requests, rules), f"{out_dir}/requests")
    traffic = publish(
        route_rules.summarize_rule_traffic(attributed, rules), f"{out_dir}/rules"
    )
    unmatched_count = attributed.where("rule_kind IS NULL").count()
    unused_count = traffic.where("requests = 0").count()
    write_report(
        spark, out_dir, unmatched_requests=unmatched_count, unused_rules=unused_count
    )
    return traffic
