"""Login sessions, derived from a request log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backhaul.functions.labels import first_matching_label
from backhaul.functions.times import seconds_to_interval
from backhaul.operators import ordered

SESSION_SECONDS = 3600


def extract_client_actions(requests: DataFrame) -> DataFrame:
    """Return requests that have a client id, with `action` set to 'login' or 'logout' if one succeeded, else null."""
    is_login = F.expr("url = '/login' AND ret_code = 0")
    action = first_matching_label(
        {"login": is_login, "logout": F.expr("url = '/logout' AND ret_code IS NULL")}
    )
    return requests.where("client_id IS NOT NULL").select(
        "request_id",
        "ts",
        "client_id",
        action.alias("action"),
        F.when(is_login, F.col("remote_user")).alias("remote_user"),
    )


def build_sessions(
    actions: DataFrame, max_seconds: float = SESSION_SECONDS
) -> DataFrame:
    """Build one session per login from the deduplicated output of `extract_client_actions`.

    A session ends at the client's next login or logout, or `max_seconds` after it began; activity doesn't extend it.
    """
    max_age = seconds_to_interval(max_seconds)
    boundary = F.when(
        F.col("action").isNotNull(),
        F.struct("action", "request_id", "ts", "remote_user"),
    )
    linked = ordered.with_running_values(
        actions,
        ["client_id"],
        ["ts", "request_id"],
        {"opened": ordered.last_before(boundary)},
    )

    # A login starts a new session but, like any request, is also assigned to the session that is already open.
    session_requests = linked.withColumn(
        "login", F.explode(F.array(boundary, "opened"))
    ).where(
        (F.col("login.action") == "login") & (F.col("ts") < F.col("login.ts") + max_age)
    )
    ends_session = "action IS NOT NULL AND request_id != login.request_id"
    sessions = session_requests.groupBy(
        F.col("login.request_id").alias("login_request_id"),
        "client_id",
        F.col("login.remote_user").alias("remote_user"),
        F.col("login.ts").alias("started_at"),
    ).agg(
        F.expr(f"min(ts) FILTER (WHERE {ends_session}) AS closed_at"),
        F.expr(f"bool_or(action = 'login') FILTER (WHERE {ends_session}) AS by_login"),
        F.expr("count_if(action IS NULL) AS requests"),
    )
    return sessions.select(
        "login_request_id",
        "client_id",
        "remote_user",
        "started_at",
        F.coalesce("closed_at", F.col("started_at") + max_age).alias("ended_at"),
        F.expr(
            "CASE WHEN by_login THEN 'relogin' WHEN NOT by_login THEN 'logout' ELSE 'expired' END AS end_reason"
        ),
        "requests",
    )
