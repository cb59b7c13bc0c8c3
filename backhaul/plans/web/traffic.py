"""Traffic analysis and gradual rollouts. Duplicate requests in the log are counted once."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from backhaul.functions import urls
from backhaul.functions.locations import LocationRule, select_location_rule
from backhaul.functions.reuse import with_computed
from backhaul.functions.times import hour_start
from backhaul.operators import moving, traffic
from backhaul.operators.sessions import (
    SESSION_SECONDS,
    build_sessions,
    extract_client_actions,
)
from backhaul.plans import job
from backhaul.scratch import resolve_output_folder
from backhaul.sources.outputs import publish
from backhaul.sources.tables import read_table, stream_table
from backhaul.streaming.corrections import recompute_affected_windows
from backhaul.streaming.runner import MAX_FILES, run_foreach_batch
from backhaul.streaming.tables import Journal, KeyedTable, day_of

LOCATION_RULES = (
    LocationRule(1, "exact", "/health"),
    LocationRule(2, "priority_prefix", "/doc"),
    LocationRule(3, "priority_prefix", "/docu"),
    LocationRule(4, "priority_prefix", "/api/analysis/"),
    LocationRule(5, "pattern_any_case", r"\.(manifest|appcache|html?|xml|json)$"),
    LocationRule(6, "pattern_any_case", r"\.(css|js)$"),
    LocationRule(7, "pattern", r"^.+\..+$"),
    LocationRule(8, "prefix", "/"),
    LocationRule(9, "prefix", "/static/"),
)

# Successive stages increase the weight of v2, add v4 and retire v1.
ROLLOUT_STAGES = (
    {"v1": 90, "v2": 5, "v3": 5},
    {"v1": 90, "v2": 50, "v3": 5},
    {"v1": 90, "v2": 50, "v3": 5, "v4": 10},
    {"v2": 50, "v3": 5, "v4": 10},
)

REQUEST_FILTERS = {
    "equal": "http_method = 'POST' AND status = 200",
    "range": "status >= 400 AND status < 500",
    "or": "status <> 200 OR bytes_sent > 10000",
    "not": "NOT bytes_sent <= 1000",
    "xor": "(status = 200) <> (version_tag = 'v2')",
    "in": "status IN (301, 302, 304)",
    "not_in": "status NOT IN (200, 304)",
    "like": "referer RLIKE '(?i)shop[.]'",
    "regex": "url RLIKE '[?&]page=[0-9]{2}'",
    "null": "remote_user IS NULL",
    "not_null": "referer IS NOT NULL",
    "null_safe": "content_type <=> content_encoding",
}


@job
def request_filter_counts(
    spark: SparkSession, data_dir: str, *, filters: Mapping[str, str] = REQUEST_FILTERS
) -> DataFrame:
    """Count the requests matching each named SQL condition in a single pass.

    Returns one row per condition, even if it has no matches. A condition that evaluates to null does not match.
    """
    conditions = {name: F.expr(condition) for name, condition in filters.items()}
    return traffic.count_matches(
        read_table(spark, data_dir, "http_requests"), conditions
    )


@job
def attribute_routes(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: Sequence[tuple[int, str, str]] = LOCATION_RULES,
) -> DataFrame:
    """Match each request to the reverse proxy location rule that handled it.

    Each rule is an `(id, kind, text)` tuple matched against the URL without its query string; see
    `select_location_rule` for rule precedence. `rule_id` is null if no rule matches.
    """
    requests = read_table(spark, data_dir, "http_requests")
    request_paths = requests.select(
        "request_id", urls.url_path(F.col("url")).alias("url_path")
    ).distinct()
    return request_paths.withColumn(
        "rule_id", select_location_rule(F.col("url_path"), rules)
    )


@job
def url_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse referer URLs into their components.

    Returns one row per distinct referer, with its components, the normalized URL (lowercase scheme and host) and its
    request count. URLs are not validated or decoded.
    """
    requests = read_table(spark, data_dir, "http_requests").where("referer IS NOT NULL")
    referers = requests.groupBy("referer").agg(
        F.count_distinct("request_id").alias("requests")
    )
    url_fields = urls.extract_url_fields(F.col("parts"))
    return (
        with_computed(referers, "parts", urls.split_url(F.col("referer")))
        .withColumns(url_fields)
        .select("referer", *url_fields, "requests")
    )


@job
def approx_active_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of daily and weekly active visitors.

    Returns one row per day with requests; the weekly window covers that day and the previous six. The estimates use
    sketches, with a typical error below 1%.
    """
    return traffic.estimate_active_visitors(
        read_table(spark, data_dir, "http_requests")
    )


@job
def approx_response_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily response size percentiles.

    Returns the exact count of responses with a non-null size and the approximate 50th, 95th and 99th percentiles.
    """
    return traffic.summarize_response_sizes(
        read_table(spark, data_dir, "http_requests")
    )


@job
def moving_response_sizes(
    spark: SparkSession,
    data_dir: str,
    *,
    offset: int = 25,
    default: int = -1,
    before: int = 200,
    after: int = 20,
) -> DataFrame:
    """Compute moving response size statistics, partitioned by URL path and ordered by time.

    Returns the lag and lead sizes at `offset` rows, or `default` where no such row exists. For the window frame from
    `before` rows preceding through `after` rows following, also returns the first and last size and the count, sum,
    minimum, maximum and average of the non-null sizes.
    """
    requests = read_table(spark, data_dir, "http_requests")
    requests = requests.select(
        "request_id", urls.url_path(F.col("url")).alias("url_path"), "bytes_sent", "ts"
    )
    size = F.col("bytes_sent")
    window_exprs = {
        "earlier_bytes": moving.offset(size, -offset, default),
        "later_bytes": moving.offset(size, offset, default),
        "first_bytes": moving.frame_first(size),
        "last_bytes": moving.frame_last(size),
        "moving_count": moving.frame_count(size),
        "moving_total": moving.frame_total(size.cast("decimal(28,0)")),
        "moving_min": moving.frame_min(size),
        "moving_max": moving.frame_max(size),
    }
    windowed = moving.with_moving_values(
        requests,
        ["url_path"],
        ["ts", "request_id"],
        window_exprs,
        (-before, after),
        drop_copies=True,
    )
    return windowed.withColumn(
        "moving_avg", F.expr("try_divide(double(moving_total), moving_count)")
    ).drop("ts")


@job
def assign_cohorts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    stages: tuple[int, ...] = (5, 10, 50, 100),
    old: str = "v1",
    new: str = "v2",
) -> DataFrame:
    """Assign each visitor a version at every stage of a gradual rollout.

    Returns one row per client and rollout percentage. Clients that already have a version tag keep it. The rest are
    bucketed by a hash of their id, so no client reverts to the old version as the percentage increases.
    """
    assignments = traffic.assign_versions(
        read_table(spark, data_dir, "http_requests"), stages, old, new
    )
    return publish(assignments, f"{resolve_output_folder(spark, out_dir)}/assignments")


@job
def split_traffic_by_weight(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    stages: Sequence[Mapping[str, float]] = ROLLOUT_STAGES,
) -> DataFrame:
    """Split visitors across any number of versions by weight at every stage of a rollout.

    Returns one row per client and stage. A tagged client keeps its version while that version has a positive weight.
    Other assignments depend only on the client id and the weights: increasing a weight only moves clients to that
    version, and decreasing one only moves clients away from it.
    """
    assignments = traffic.split_by_weight(
        read_table(spark, data_dir, "http_requests"), stages
    )
    return publish(assignments, f"{resolve_output_folder(spark, out_dir)}/assignments")


def _stream_running_totals(
    requests: DataFrame,
    out_dir: str | None,
    key_cols: Sequence[str],
    *aggregations: Column,
) -> DataFrame:
    """Aggregate deduplicated requests per key in Spark's state store and write the totals each micro-batch updates."""
    out_dir = resolve_output_folder(requests.sparkSession, out_dir)
    totals = KeyedTable(requests.sparkSession, f"{out_dir}/totals", key_cols)
    run_foreach_batch(
        requests.dropDuplicates(["request_id"]).groupBy(*key_cols).agg(*aggregations),
        out_dir,
        totals.write,
    )
    return totals.read()


@job
def hit_counter(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    max_files: int = MAX_FILES,
) -> DataFrame:
    """Maintain a running hit count per URL path from the request stream.

    The path is the raw URL without its query string. After each micro-batch, the updated totals of the affected paths
    are published.
    """
    requests = stream_table(spark, data_dir, "http_requests", max_files)
    hits = requests.select("request_id", urls.url_path(F.col("url")).alias("url_path"))
    return _stream_running_totals(
        hits, out_dir, ["url_path"], F.count("*").alias("hits")
    )


@job
def rollout_health_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    max_files: int = MAX_FILES,
) -> DataFrame:
    """Maintain hourly request, error and byte counts per version to detect an unhealthy rollout.

    Untagged requests are grouped under 'none', and a status of 500 or higher counts as an error. A late-arriving
    request updates the hour of its event time.
    """
    requests = stream_table(spark, data_dir, "http_requests", max_files).select(
        "request_id",
        hour_start(F.col("ts")).alias("hour_start"),
        "version_tag",
        "status",
        "bytes_sent",
    )
    hourly_totals = _stream_running_totals(
        requests.fillna({"version_tag": "none", "bytes_sent": 0}),
        out_dir,
        ["hour_start", "version_tag"],
        F.count("*").alias("requests"),
        F.count_if(F.col("status") >= 500).alias("errors"),
        F.sum("bytes_sent").alias("bytes_sent"),
    )
    return hourly_totals.selectExpr(
        "hour_start",
        "version_tag",
        "requests",
        "errors",
        "errors / requests AS error_rate",
        "bytes_sent",
    )


@job
def login_sessions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    max_seconds: float = SESSION_SECONDS,
    max_files: int = MAX_FILES,
) -> DataFrame:
    """Maintain a table of login sessions from the request stream.

    Returns one row per successful login, with the session's request count. A session ends at the client's logout or
    next login, or `max_seconds` after it started. An open session is stored as if it will time out and is recomputed
    when more of its requests arrive.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    journal = Journal(spark, f"{out_dir}/requests", "request_id", day_of("ts"))
    sessions = KeyedTable(spark, f"{out_dir}/sessions", ["login_request_id"])

    def update_sessions(actions: DataFrame, batch_id: int) -> None:
        recompute_affected_windows(
            actions,
            batch_id,
            journal,
            sessions,
            compute=lambda history: build_sessions(history, max_seconds),
            group="client_id",
            result_time="started_at",
            reach_seconds=max_seconds,
        )

    run_foreach_batch(
        extract_client_actions(
            stream_table(spark, data_dir, "http_requests", max_files)
        ),
        out_dir,
        update_sessions,
    )
    return sessions.read()
