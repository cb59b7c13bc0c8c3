"""Replay the shop's queued writes as a batch, with the same result as applying them sequentially.

Customers have no dependencies, so they are resolved first. The only inherently sequential part is deciding whether a
renumbering succeeds, which has the semantics of a rename without overwrite (RENAMENX). Each id's timeline then shows
whether a customer exists at any step, and what happens to an order assigned to it at that step. Given that, an order's
own timeline determines the outcome of all its requests, and a line item is kept unless its order was ever deleted.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from backhaul.functions.labels import first_matching_label
from backhaul.operators import ordered
from backhaul.operators.changes import generate_ids
from backhaul.operators.joins import flag_matches, skew_safe_join, union_all
from backhaul.operators.renames import find_successful_moves
from backhaul.scratch import checkpoint, materialize

CUSTOMER_OPS = ("save_customer", "delete_customer", "renumber_customer")
ORDER_OPS = ("save_order", "delete_order")

_ORDER_FIELDS = ("final_id", "order_date", "total_amount")
_IS_COMPLETE = (
    "customer_id IS NOT NULL AND order_date IS NOT NULL AND total_amount IS NOT NULL"
)


class ReplayResult(NamedTuple):
    """The three tables after the replay, and each request with its rejection `reason` (null if it was applied)."""

    customers: DataFrame
    orders: DataFrame
    items: DataFrame
    requests: DataFrame


def _build_customer_timeline(customers: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the requests for each customer id, with whether it `existed` just before and a running `departures` count.

    A departure is a successful deletion or renumbering. The timeline also has a row for each stored customer and an
    'arrival' row for the target id of each successful renumbering.
    """
    stored = customers.selectExpr(
        "0L AS step", "'stored' AS op", "id AS customer_id", "name"
    )
    customer_events = union_all(
        [stored, requests.where("customer_id IS NOT NULL AND op != 'delete_order'")]
    )
    commands = customer_events.where("op != 'save_order'").selectExpr(
        "step AS seq",
        "0 AS db",
        "decode(op, 'delete_customer', 'DEL', 'renumber_customer', 'RENAMENX', 'SET') AS command",
        "string(customer_id) AS key_name",
        "string(new_customer_id) AS new_key",
        "bigint(NULL) AS amount",
    )
    events = flag_matches(
        customer_events, find_successful_moves(commands).toDF("step"), "moved"
    )
    events = checkpoint(
        events.select("step", "op", "customer_id", "new_customer_id", "name", "moved")
    )
    arrivals = events.where("moved").selectExpr(
        "step", "'arrival' AS op", "new_customer_id AS customer_id"
    )

    exists_after = F.expr(
        """CASE WHEN op IN ('stored', 'save_customer', 'arrival') THEN true
                WHEN moved OR op = 'delete_customer' THEN false END"""
    )
    previous_state = {"before": ordered.last_before(exists_after)}
    flagged = ordered.with_running_values(
        union_all([events, arrivals]), ["customer_id"], ["step"], previous_state
    ).selectExpr(
        "*",
        "before <=> true AS existed",
        "(before AND (moved OR op = 'delete_customer')) <=> true AS departs",
    )
    running_counts = {"departures": ordered.total(F.col("departs").cast("long"))}
    return checkpoint(
        ordered.with_running_values(
            checkpoint(flagged), ["customer_id"], ["step"], running_counts
        )
    )


def _resolve_customer_outcomes(timeline: DataFrame) -> DataFrame:
    """Resolve each ended interval to the customer's `final_id`, or to the step of its deletion (`deleted_at`).

    An interval is the period in which a customer holds an id, keyed by the id and its number of prior departures.
    Chains of renumberings are resolved by pointer jumping: each iteration doubles the number of hops followed.
    """
    interval_key = ["customer_id", "departures"]
    arrivals = timeline.where("op = 'arrival'").select(
        "step", F.struct(*interval_key).alias("next")
    )
    outcomes = (
        timeline.where("departs")
        .join(arrivals, "step", "left")
        .selectExpr(
            "struct(customer_id, departures - 1 AS departures) AS stay",
            "struct(next, next.customer_id AS final_id, if(moved, NULL, step) AS deleted_at) AS fate",
        )
    )
    while (
        not (outcomes := materialize(outcomes)).where("fate.next IS NOT NULL").isEmpty()
    ):
        joined = skew_safe_join(
            outcomes.selectExpr("*", "fate.next"),
            outcomes.toDF("next", "later"),
            "next",
            "left",
        )
        final_outcome = F.col("fate").withField(
            "next", F.lit(None).cast(arrivals.schema["next"].dataType)
        )
        outcomes = joined.select(
            "stay", F.coalesce("later", final_outcome).alias("fate")
        )
    return outcomes.selectExpr("stay.*", "fate.final_id", "fate.deleted_at")


def _with_customer_outcomes(timeline: DataFrame) -> DataFrame:
    """Add the `final_id` or the `deleted_at` step of the customer that holds the id after each event."""
    joined = skew_safe_join(
        timeline,
        _resolve_customer_outcomes(timeline),
        ["customer_id", "departures"],
        "left",
    )
    return checkpoint(
        joined.withColumn(
            "final_id",
            F.expr("if(deleted_at IS NULL, nvl(final_id, customer_id), NULL)"),
        )
    )


def _link_order_events(events: DataFrame) -> DataFrame:
    """Return each order event with the deletion step it sets (`ends`), the previous one (`end_before`) and `next_step`.

    A complete stored order with no other events is flagged as `untouched`.
    """
    step = F.col("step")
    order_events = events.selectExpr(
        "order_id",
        "step",
        *_ORDER_FIELDS,
        f"op != 'delete_order' AND {_IS_COMPLETE} AS is_complete",
        # The array distinguishes clearing the deletion step ([NULL]) from leaving it unchanged (NULL).
        "if(op = 'delete_order', array(step), if(customer_id IS NULL, NULL, array(deleted_at))) AS ends",
    )
    window_functions = {
        "end_before": ordered.last_before(F.col("ends")),
        "prior_step": ordered.previous(step),
        "next_step": ordered.next_value(step),
    }
    linked = ordered.with_running_values(
        checkpoint(order_events), ["order_id"], ["step"], window_functions
    )
    is_untouched = F.expr(
        "step = 0 AND is_complete AND prior_step IS NULL AND next_step IS NULL"
    )
    return checkpoint(linked.withColumn("untouched", is_untouched).drop("prior_step"))


def _order_timeline(linked: DataFrame) -> DataFrame:
    """Flag whether each order event was `applied`, and whether the order `survives` to the next event or the end.

    A complete save is an upsert, so the order always exists afterwards. It exists until it is deleted, or until its
    most recently assigned customer is deleted; partial saves and deletions after that are rejected.
    """
    step = F.col("step")
    latest_steps = {
        "created": ordered.largest(F.when(F.col("is_complete"), step)),
        "found_gone": ordered.largest(F.when(F.col("end_before")[0] < step, step)),
    }
    ends_at = F.coalesce("ends", "end_before")[0]
    timeline = ordered.with_running_values(
        linked, ["order_id"], ["step"], latest_steps
    ).withColumns(
        {
            "applied": F.expr("(created >= nvl(found_gone, 0)) <=> true"),
            "survives": ends_at.isNull()
            | (ends_at > F.col("next_step")).eqNullSafe(True),
        }
    )
    return checkpoint(timeline)


def _last_non_null(name: str) -> Column:
    return F.max_by(name, F.when(F.col(name).isNotNull(), F.col("step"))).alias(name)


def _union_ids(*sources: tuple[DataFrame, str]) -> DataFrame:
    return union_all([df.select(F.col(name).alias("id")) for df, name in sources])


def replay_requests(
    customers: DataFrame,
    orders: DataFrame,
    items: DataFrame,
    queue: DataFrame,
    name_error: Column,
) -> ReplayResult:
    """Deduplicate `queue` and apply its requests in `seq` order. `name_error` is the validation error for `name`."""
    op = F.col("op")
    error_conditions = {
        "unknown_op": ~op.isin(*CUSTOMER_OPS, *ORDER_OPS),
        "missing_id": F.expr(
            """op = 'delete_order' AND order_id IS NULL OR op = 'delete_customer' AND customer_id IS NULL
            OR op = 'renumber_customer' AND (customer_id IS NULL OR new_customer_id IS NULL)"""
        ),
        "incomplete": F.expr(
            f"op = 'save_order' AND order_id IS NULL AND NOT ({_IS_COMPLETE})"
        ),
    }
    validation_error = F.coalesce(
        first_matching_label(error_conditions),
        F.when(op == "save_customer", name_error),
    )
    # Steps start at 1, reserving 0 for the stored rows regardless of the values in `seq`.
    requests = ordered.number_rows(queue.distinct(), ["seq"], "step").withColumn(
        "fault", validation_error
    )
    valid_requests = requests.where("fault IS NULL")

    timeline = _with_customer_outcomes(
        _build_customer_timeline(customers, valid_requests)
    )
    customer_versions = timeline.where(
        "op IN ('stored', 'save_customer') AND final_id IS NOT NULL"
    )
    remaining_customers = customer_versions.groupBy(F.col("final_id").alias("id")).agg(
        _last_non_null("name")
    )
    used_ids = _union_ids(
        (customers, "id"),
        (orders, "customer_id"),
        (queue, "customer_id"),
        (queue, "new_customer_id"),
    )
    new_customers = generate_ids(
        valid_requests.where("op = 'save_customer' AND customer_id IS NULL"),
        "id",
        "step",
        used_ids,
    )

    order_customers = timeline.where("op = 'save_order'").select(
        "step", "existed", "final_id", "deleted_at"
    )
    order_requests = (
        valid_requests.where(op.isin(*ORDER_OPS))
        .join(order_customers, "step", "left")
        .where("existed IS NOT false")
    )
    moved_or_deleted = timeline.where("departures = 0 AND NOT final_id <=> customer_id")
    id_mapping = moved_or_deleted.select(
        "customer_id", "final_id", "deleted_at"
    ).distinct()
    stored = (
        skew_safe_join(orders, id_mapping, "customer_id", "left")
        .withColumnRenamed("id", "order_id")
        .withColumns(
            {
                "step": F.lit(0),
                "op": F.lit("stored"),
                "final_id": F.coalesce("final_id", "customer_id"),
            }
        )
    )
    linked = _link_order_events(
        union_all([stored, order_requests.where("order_id IS NOT NULL")])
    )
    history = _order_timeline(linked.where("NOT untouched"))
    replayed = (
        history.where("applied")
        .groupBy("order_id")
        .agg(
            *map(_last_non_null, _ORDER_FIELDS),
            F.expr("any(survives AND next_step IS NULL) AS remains"),
            F.expr("any(NOT survives) AS was_removed"),
        )
    )
    # An untouched order has no history to replay: it is kept unless its customer is deleted.
    untouched = linked.where("untouched").selectExpr(
        "order_id",
        *_ORDER_FIELDS,
        "ends[0] IS NULL AS remains",
        "ends[0] IS NOT NULL AS was_removed",
    )
    outcomes = union_all([replayed, untouched])
    used_ids = _union_ids((orders, "id"), (items, "order_id"), (queue, "order_id"))
    new_orders = generate_ids(
        order_requests.where("order_id IS NULL"), "id", "step", used_ids
    ).where("deleted_at IS NULL")
    remaining_orders = outcomes.where("remains").withColumnRenamed("order_id", "id")
    deleted_order_ids = outcomes.where("was_removed").select("order_id")

    rejections = timeline.where(
        "op IN ('delete_customer', 'renumber_customer', 'save_order')"
    ).selectExpr(
        "step",
        """CASE WHEN NOT existed THEN 'unknown_customer'
                WHEN op = 'renumber_customer' AND NOT moved THEN 'id_taken' END AS refusal""",
    )
    rejections = rejections.dropna().union(
        history.where("NOT applied").selectExpr("step", "'unknown_order'")
    )
    return ReplayResult(
        union_all([remaining_customers, new_customers]).select(*customers.columns),
        union_all([remaining_orders, new_orders])
        .withColumn("customer_id", F.col("final_id"))
        .select(*orders.columns),
        skew_safe_join(items, deleted_order_ids, "order_id", "left_anti").select(
            *items.columns
        ),
        requests.join(rejections, "step", "left").select(
            *queue.columns, F.coalesce("fault", "refusal").alias("reason")
        ),
    )
