"""Tests for the shop jobs, using seed data small enough to compute the expected results by hand."""

import random
import re
from datetime import UTC, date, datetime
from decimal import Decimal
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrameWriter

from backhaul.operators import shop_replay
from backhaul.operators.changes import delete_with_children
from backhaul.operators.constraints import validate_rows
from backhaul.plans.shop import (
    columns,
    loading,
    lookups,
    relations,
    reports,
    routines,
    writes,
)
from backhaul.plans.shop.model import CUSTOMERS, SHOP_TABLE_SPECS, read_shop
from backhaul.sources import tables as sources
from backhaul.sources.jdbc import read_jdbc
from backhaul.sources.outputs import (
    read_latest_report,
    iter_committed_versions,
    quarantined,
    read_published,
)
from tests.models import shop as model
from tests.support import assert_rows, at, physical_plan, records, collect_rows

# (order ID, product, quantity, price)
ORDER_LINES = [
    *[
        (1, "跑鞋", 1, 100),
        (1, "凉鞋", 2, 50),
        (1, "帽子", 2, 50),
        (2, "跑鞋", 3, 100),
        (2, "凉鞋", 4, 50),
    ],
    *[
        (2, "外套", 3, 100),
        (3, "跑鞋", 5, 100),
        (3, "凉鞋", 6, 50),
        (3, "帽子", 4, 50),
        (4, "跑鞋", 7, 100),
    ],
    *[
        (4, "外套", 5, 100),
        (5, "凉鞋", 10, 50),
        (5, "跑鞋", 1, 100),
        (5, "外套", 7, 100),
    ],
]


@pytest.fixture
def shop(tables):
    """Seed 20 customers. Customers 3 and 13 share a name, and the first five have two orders each."""
    names = {
        1: "张岚",
        2: "李澄",
        3: "蔺槐渚",
        13: "蔺槐渚",
        14: "张翎",
        15: "李砚",
        20: "张屿",
    }
    tables.add(
        "shop_customers",
        [(key, names.get(key, f"Customer {key}")) for key in range(1, 21)],
    )
    tables.add(
        "shop_orders",
        [
            (key, (key + 1) // 2, date(2022, 1, key), Decimal(100 * key))
            for key in range(1, 11)
        ],
    )
    tables.add(
        "shop_order_items",
        [(key, *line[:3], Decimal(line[3])) for key, line in enumerate(ORDER_LINES, 1)],
    )
    return tables


def queue(tables, op: str, *requests: dict) -> None:
    tables.add(
        "shop_changes",
        [
            {"seq": seq, "ts": at(seq), "op": op, **fields}
            for seq, fields in enumerate(requests)
        ],
    )


def test_customer_revenue_ranking_and_share(spark, shop):
    ranked_df = reports.customer_revenue(spark, shop.path).select(
        "position", "customer_id", "total_amount"
    )
    assert collect_rows(ranked_df) == [
        (1, 5, 1900),
        (2, 4, 1500),
        (3, 3, 1100),
        (4, 2, 700),
        (5, 1, 300),
    ]
    shares_df = reports.revenue_share(spark, shop.path).select("revenue_share")
    assert_rows(shares_df, [(total / 5500,) for total in (300, 700, 1100, 1500, 1900)])


def test_top_buyers_counts_order_once_per_line_item_and_breaks_ties_by_name(
    spark, shop
):
    expected = [
        ("李澄", 1000, 3, "凉鞋-跑鞋-跑鞋", 1),
        ("蔺槐渚", 1000, 2, "凉鞋-跑鞋", 2),
        ("张岚", 600, 4, "凉鞋-凉鞋-跑鞋-跑鞋", 3),
    ]
    assert_rows(reports.top_buyers(spark, shop.path), expected)


def test_bound_parameters_prevent_sql_injection(spark, shop):
    injection = "%' OR '1' = '1"
    query = "SELECT id FROM {shop_customers} WHERE name LIKE ?"
    assert reports.order_details_by_name_prefix(
        spark, shop.path, pattern=injection
    ).isEmpty()
    assert lookups.run_statement(
        spark, shop.path, statement=query, values=[injection]
    ).isEmpty()
    assert_rows(
        lookups.run_statement(spark, shop.path, statement=query, values=["李%"]),
        [(2,), (15,)],
    )


def test_scans_use_predicate_pushdown_and_column_pruning(spark, shop):
    query_options = {
        "statement": "SELECT id FROM {shop_customers} WHERE name LIKE ?",
        "values": ["李%"],
    }
    assert "StringStartsWith(name" in physical_plan(
        lookups.run_statement(spark, shop.path, **query_options)
    )
    assert "order_date" not in physical_plan(reports.revenue_share(spark, shop.path))


def test_required_lookup_returns_row_or_raises(spark, shop):
    lookup_options = {
        "table": "shop_orders",
        "sort": ("-total_amount", "id"),
        "limit": 1,
        "required": True,
    }
    result_df = lookups.find_rows_by(
        spark, shop.path, where={"customer_id": 3}, **lookup_options
    )
    assert_rows(result_df.select("id", "position", "total_count"), [(6, 1, 2)])
    with pytest.raises(LookupError):
        lookups.find_rows_by(
            spark, shop.path, where={"customer_id": 13}, **lookup_options
        )


def test_sql_functions_are_callable_by_name(spark, shop):
    _, orders_df, items_df = read_shop(spark, shop.path)
    routines.define_get_order_total(items_df)
    routines.define_get_customer_orders(orders_df)
    assert_rows(
        spark.sql("SELECT get_order_total(5) AS known, get_order_total(6) AS unknown"),
        [(1300, None)],
    )
    assert_rows(spark.sql("SELECT order_id FROM get_customer_orders(3)"), [(5,), (6,)])
    assert spark.sql("SELECT * FROM get_customer_orders(NULL)").isEmpty()


def test_views_can_be_nested_and_dropped(spark, shop):
    routines.customer_orders_view(spark, shop.path)
    spark.sql(
        "CREATE OR REPLACE TEMP VIEW big_orders AS SELECT order_id FROM customer_orders WHERE total_amount > 800"
    )
    assert_rows(spark.table("big_orders"), [(9,), (10,)])
    routines.drop_view(spark)
    assert not spark.catalog.tableExists("customer_orders")


def test_column_aliases_support_unicode(spark, sample_dir):
    aliased_df = relations.parts_of_orders(
        spark, sample_dir, labels={"part_name": "零件 名称"}
    )
    assert aliased_df.columns == [
        "order_key",
        "order_priority",
        "part_key",
        "零件 名称",
    ]


def test_order_discount_is_idempotent(spark, shop, out_dir):
    for _ in range(2):
        result_df = writes.discount_customer_orders(spark, shop.path, out_dir)
    assert_rows(
        result_df.where("discounted").select("id", "total_amount"), [(5, 450), (6, 540)]
    )
    assert read_latest_report(spark, out_dir) == {"affected": 2}


def test_insert_reports_generated_ids_and_quarantines_invalid_names(
    spark, shop, out_dir
):
    queue(
        shop,
        "save_customer",
        {"name": ""},
        {"name": None},
        {"name": "x" * 256},
        {"name": "张岚"},
    )
    for _ in range(2):
        result_df = writes.insert_customers(spark, shop.path, out_dir)
    assert_rows(result_df.where("id > 20"), [(21, "", 0), (22, "张岚", 3)])
    assert read_latest_report(spark, out_dir) == {"inserted": 2, "last_insert_id": 22}
    rejected_df = quarantined(read_published(spark, f"{out_dir}/shop_customers"))
    assert_rows(
        rejected_df.select("source_seq", "reason"),
        [(1, "missing_name"), (2, "too_long")],
    )


def test_rejected_upsert_does_not_consume_an_id(spark, shop, out_dir):
    valid_order = {
        "customer_id": 1,
        "order_date": date(2022, 2, 2),
        "total_amount": Decimal(5),
    }
    queue(
        shop,
        "save_order",
        {"order_id": 1},
        {"order_id": 99, "customer_id": 1},
        {"order_id": 40, **valid_order},
        valid_order,
        {},
    )
    merged_df = writes.upsert_orders(spark, shop.path, out_dir).where(
        "outcome != 'kept'"
    )
    assert_rows(
        merged_df.select("id", "outcome"),
        [(1, "updated"), (40, "inserted"), (41, "inserted")],
    )
    assert read_latest_report(spark, out_dir) == {
        "inserted": 2,
        "updated": 1,
        "rejected": 2,
    }


def test_delete_cascades_and_is_idempotent(spark, shop, out_dir):
    queue(shop, "delete_customer", {"customer_id": 1})
    writes.cascade_delete(spark, shop.path, out_dir, rules=("cascade",))
    assert read_latest_report(spark, out_dir) == {
        "cascade": {"shop_customers": 1, "shop_orders": 2, "shop_order_items": 6}
    }
    first_run = {
        spec.name: read_published(spark, f"{out_dir}/cascade/{spec.name}")
        for spec in SHOP_TABLE_SPECS
    }
    second_run = delete_with_children(
        first_run, SHOP_TABLE_SPECS, {"shop_customers": spark.range(1, 2)}, "cascade"
    )
    assert [df.count() for df in second_run.values()] == [19, 8, 8]


def test_cascade_renumber_reports_rejection_reasons(spark, shop, out_dir):
    key_updates = [(1, 101), (2, 3), (77, 102), (4, 103), (5, 103), (6, None)]
    queue(
        shop,
        "renumber_customer",
        *({"customer_id": old, "new_customer_id": new} for old, new in key_updates),
    )
    assert (
        writes.cascade_renumber(spark, shop.path, out_dir)
        .where("changed AND customer_id = 101")
        .count()
        == 3
    )
    reasons = [
        (2, "key_taken"),
        (77, "unknown_key"),
        (4, "competing_request"),
        (5, "competing_request"),
        (6, "missing_key"),
    ]
    assert_rows(
        quarantined(read_published(spark, f"{out_dir}/requests")).select(
            "old_key", "reason"
        ),
        reasons,
    )


def test_reload_adds_only_new_rows_and_tables_can_be_dropped(
    spark, shop, out_dir, empty_dir
):
    loading.shop_database_load(spark, shop.path, out_dir)
    shop.add("shop_customers", [(21, "late")])
    outcomes_df = loading.shop_database_load(spark, shop.path, out_dir)
    assert_rows(outcomes_df.groupBy("outcome").count(), [("loaded", 21 + 10 + 14)])
    assert_rows(
        loading.list_shop_tables(spark, out_dir),
        [(spec.name,) for spec in SHOP_TABLE_SPECS],
    )
    # Use a different database name to simulate a new session, where the tables are not yet in the catalog.
    assert loading.list_shop_tables(spark, out_dir, database="before_drop").count() == 3
    assert loading.drop_shop_tables(spark, out_dir).isEmpty()
    assert loading.list_shop_tables(spark, out_dir, database="after_drop").isEmpty()
    assert loading.shop_database_load(spark, empty_dir, out_dir).isEmpty()


def test_writes_with_overlapping_keys_match_sequential_replay(
    spark, shop, out_dir, monkeypatch
):
    rng, jdbc_tables = random.Random(0), []
    monkeypatch.setattr(
        DataFrameWriter,
        "jdbc",
        lambda writer, url, table, **options: jdbc_tables.append(table),
    )
    op_weights = {
        "save_order": 12,
        "save_customer": 5,
        "renumber_customer": 4,
        "delete_customer": 1,
        "delete_order": 1,
    }
    shop.add(
        "shop_orders",
        [(key, key, date(2022, 1, 1), Decimal(1)) for key in range(21, 30)],
    )
    shop.add(
        "shop_order_items",
        [(100 + key, key, "orphan", 1, Decimal(1)) for key in range(11, 90)],
    )

    def maybe_null(value):
        return value if rng.random() < 0.8 else None

    ids = [
        (rng.randint(1, 35), rng.randint(1, 80), rng.randint(1, 40)) for _ in range(600)
    ]
    requests = [
        (*row, f"name {seq}", at(86_400 * seq).date(), Decimal(seq))
        for seq, row in enumerate(ids)
    ]
    ops = [
        "unheard_of",
        *rng.choices(list(op_weights), op_weights.values(), k=len(requests)),
    ]
    shop.add(
        "shop_changes",
        [
            (seq - 9, at(0), ops[seq], *map(maybe_null, row))
            for seq, row in enumerate(requests)
        ],
    )
    result_df = writes.replay_shop_writes(
        spark, shop.path, out_dir, jdbc_target="jdbc:stub"
    )
    assert_rows(result_df, model.replay_shop_writes(shop.path))
    applied = model.Shop(shop.path).applied
    assert_rows(
        read_published(spark, f"{out_dir}/requests").selectExpr(
            "seq", "reason IS NULL"
        ),
        applied.items(),
    )
    assert read_latest_report(spark, out_dir)["database_tables"] == jdbc_tables and len(
        jdbc_tables
    ) == len(SHOP_TABLE_SPECS)
    counts_by_op = read_latest_report(spark, out_dir)["requests"]
    assert sum(counts["applied"] for counts in counts_by_op.values()) == sum(
        applied.values()
    )


def test_replay_skips_unreferenced_orders_and_handles_edge_cases(
    spark, tables, monkeypatch
):
    day = date(2022, 1, 1)
    amount = Decimal(1)
    replayed_dfs = []
    original_timeline = shop_replay._order_timeline
    monkeypatch.setattr(
        shop_replay,
        "_order_timeline",
        lambda df: replayed_dfs.append(df) or original_timeline(df),
    )
    tables.add(
        "shop_customers", [(1, "stays"), (2, "is deleted"), (3, "is renumbered")]
    )
    # Order 4 is an orphan, 5 is referenced by a request, 6 is duplicated, and 7 and 8 have null fields.
    order_keys = [
        (1, 1),
        (2, 2),
        (3, 3),
        (4, 40),
        (5, 1),
        (6, 1),
        (6, 1),
        (7, None),
        (None, 1),
    ]
    tables.add(
        "shop_orders",
        [
            *((key, customer_id, day, amount) for key, customer_id in order_keys),
            (8, 2, None, amount),
        ],
    )
    lines = [(1, 1), (1, 1), (2, 2), (3, None), (7, 7), (8, 8)]
    tables.add("shop_order_items", [(*line, "hat", 1, amount) for line in lines])
    requests = [
        {"op": "delete_customer", "customer_id": 2},
        {"op": "renumber_customer", "customer_id": 3, "new_customer_id": 30},
        {"op": "save_order", "order_id": 5, "customer_id": 30},
    ]
    tables.add(
        "shop_changes",
        [
            {"seq": seq, "ts": at(seq), **request}
            for seq, request in enumerate(requests)
        ],
    )
    result_df = writes.replay_shop_writes(spark, tables.path).select(
        "table_name", "id", "parent_id"
    )
    expected = {
        "shop_customers": [(1, None), (30, None)],
        "shop_orders": [(1, 1), (3, 30), (4, 40), (5, 30), (6, 1), (None, 1)],
        "shop_order_items": [line for line in lines if line != (2, 2)],
    }
    assert_rows(
        result_df, [(name, *row) for name, rows in expected.items() for row in rows]
    )
    assert_rows(replayed_dfs[0].select("order_id").distinct(), zip([5, 6, 7, 8]))


def test_parses_only_valid_dates_and_times(spark, tables):
    expected = {
        "2022-03-13T02:30:00.999999": (
            datetime(2022, 3, 13, 2, 30, 0, 999_999),
            date(2022, 3, 13),
            "02:30:00",
        ),
        "2020-02-29": (datetime(2020, 2, 29), date(2020, 2, 29), "00:00:00"),
    }
    invalid = [
        "2022-02-29",
        "2022-13-01",
        "2022-01-01 24:00:00",
        "2022-01-01 10:00:60",
        "2022-1-1",
        "2022-01-01\n",
    ]
    expected |= dict.fromkeys([*invalid, None], (None, None, None))
    spark.createDataFrame(list(zip(expected)), "day string").write.parquet(
        f"{tables.path}/notes.parquet"
    )
    result_df = columns.parse_date_column(
        spark, tables.path, table="notes", column="day"
    )
    assert_rows(result_df, [(text, *values) for text, values in expected.items()])


def test_snapshot_supports_arbitrary_jdbc_table(spark, monkeypatch):
    jdbc_calls = []
    source_df = spark.sql("SELECT 1 AS SKU, 'a' AS NAME")
    monkeypatch.setattr(
        sources, "read_jdbc", lambda *args: jdbc_calls.append(args[1:4]) or source_df
    )
    options = {"table": "parts", "schema": "sku long, name string", "date_column": ""}
    parts_df = loading.export_table_snapshot(spark, "jdbc:stub", **options)
    assert_rows(parts_df, [(1, "a")])
    assert jdbc_calls == [("jdbc:stub", "parts", "sku")]


def test_validation_flags_duplicate_keys_and_missing_values(spark):
    df = spark.sql(
        "SELECT * FROM VALUES (1, 'a'), (1, 'b'), (2, NULL), (NULL, 'c'), (3, 'd') AS t(id, name)"
    )
    expected = [
        (1, "duplicate_key"),
        (1, "duplicate_key"),
        (2, "missing_value"),
        (None, "missing_value"),
        (3, None),
    ]
    assert_rows(validate_rows(df, CUSTOMERS, {}).select("id", "reason"), expected)


def test_snapshot_rejects_schema_mismatch(spark, tables):
    spark.range(1).selectExpr("id", "1.5D AS total_amount").write.parquet(
        f"{tables.path}/shop_orders.parquet"
    )
    with pytest.raises(ValueError, match="customer_id.*order_date.*total_amount"):
        loading.export_table_snapshot(spark, tables.path)


def test_snapshot_widens_source_column_types(spark, tables):
    source_query = "SELECT 1 AS id, 2S AS customer_id, DATE '2022-01-31' AS order_date, 9.5 AS total_amount, 'x' AS other"
    spark.sql(source_query).write.parquet(f"{tables.path}/shop_orders.parquet")
    snapshot_df = loading.export_table_snapshot(spark, tables.path)
    assert [data_type for _, data_type in snapshot_df.dtypes] == [
        "bigint",
        "bigint",
        "date",
        "decimal(10,2)",
        "string",
    ]
    assert_rows(snapshot_df, [(1, 2, date(2022, 1, 31), Decimal("9.50"), "2022-01")])


@pytest.mark.parametrize(
    "bounds, connections", [((-5, 2**62), 4), ((None, None), None)]
)
def test_jdbc_read_is_partitioned_by_key(bounds, connections):
    def fake_jdbc(url, table, **options):
        return SimpleNamespace(first=lambda: bounds, options=options)

    result = read_jdbc(
        SimpleNamespace(read=SimpleNamespace(jdbc=fake_jdbc)),
        "jdbc:stub",
        "orders",
        "id",
        4,
    )
    assert tuple(
        map(result.options.get, ("lowerBound", "upperBound", "numPartitions"))
    ) == (*bounds, connections)


def test_migrations_enforce_allow_lossy_and_are_idempotent_and_reversible(
    spark, shop, out_dir
):
    with pytest.raises(ValueError, match="narrow title, narrow price"):
        loading.migrate_order_items(spark, shop.path, out_dir, allow_lossy=False)
    for _ in range(2):
        migrated_df = loading.migrate_order_items(spark, shop.path, out_dir)
    assert [
        version
        for version, _ in iter_committed_versions(spark, f"{out_dir}/shop_order_items")
    ] == [1]

    custom_migration = {"name": "ids", "declared": [["id", "bigint"]]}
    with pytest.raises(ValueError, match="drop"):
        loading.migrate_order_items(spark, shop.path, out_dir, **custom_migration)
    ids_df = loading.migrate_order_items(
        spark, shop.path, out_dir, allow_lossy=True, **custom_migration
    )
    assert_rows(ids_df, [(key, True) for key in range(1, 15)])
    assert_rows(
        loading.revert_order_items(spark, shop.path, out_dir), collect_rows(migrated_df)
    )
    assert_rows(
        loading.revert_order_items(spark, shop.path, out_dir),
        collect_rows(read_shop(spark, shop.path)[2]),
    )
    assert read_latest_report(spark, out_dir) == {"migrations": []}


def test_audit_columns_have_unique_ids_and_are_stable_across_actions(spark, sample_dir):
    started_at = datetime.now(UTC).replace(tzinfo=None)
    audited_df = columns.audit_stamp_orders(spark, sample_dir)
    rows = records(audited_df)
    assert_rows(audited_df, rows)
    assert (
        len({row["row_uuid"] for row in rows})
        == len({row["short_id"] for row in rows})
        == len(rows)
    )
    assert all(
        re.fullmatch(r"\w{8}(-\w{4}){3}-\w{12}", row["row_uuid"])
        and 0 <= row["draw"] < 1
        for row in rows
    )
    [(loaded_at, load_date, load_time, *session_info)] = set(
        collect_rows(
            audited_df.drop("id", "total_amount", "row_uuid", "short_id", "draw")
        )
    )
    assert started_at <= loaded_at <= datetime.now(UTC).replace(tzinfo=None)
    assert (load_date, load_time) == (
        loaded_at.date(),
        f"{loaded_at:%H:%M:%S}",
    ) and all(session_info)
