"""Tests for writing order batches to an append-only table."""

from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest

from backhaul.plans.shop import writes
from backhaul.sources import folders
from backhaul.sources.appends import AppendOnlyTable
from backhaul.sources.outputs import read_latest_report
from backhaul.sources.tables import table_path
from tests.support import Tables, assert_rows, at

ORDER = {
    "customer_id": 1,
    "order_date": date(2022, 1, 5),
    "total_amount": Decimal("9.50"),
}
RESULT_COLUMNS = ("id", "batch_no", "source_seq")


@pytest.fixture
def shop(tables) -> str:
    tables.add("shop_customers", [(1, "Ann")])
    tables.add("shop_orders", [{"id": 40, **ORDER}])
    return tables.path


def write_change_batch(data_dir: Path, *requests: int | dict) -> str:
    changes = [
        request if isinstance(request, dict) else {"seq": request}
        for request in requests
    ]
    Tables(data_dir).add(
        "shop_changes",
        [{"ts": at(0), "op": "save_order", **ORDER, **change} for change in changes],
    )
    return table_path(str(data_dir), "shop_changes")


def snapshot_data_files(out_dir: str) -> dict:
    files = Path(out_dir).glob("shop_orders/*/*.parquet")
    return {file: (file.stat().st_mtime_ns, file.read_bytes()) for file in files}


def test_overlapping_batches_get_sequential_ids_without_rewriting_files(
    spark, shop, tmp_path, out_dir
):
    invalid = [{"seq": 2, "customer_id": 7}, {"seq": 3, "order_date": None}]
    first_batch = write_change_batch(
        tmp_path / "first", 9, 5, 5, *invalid, {"seq": 4, "order_id": 40}
    )
    writes.append_orders(spark, shop, out_dir, batch=first_batch)
    assert read_latest_report(spark, out_dir) == {
        "batch_no": 1,
        "inserted": 2,
        "last_insert_id": 42,
    }
    before = snapshot_data_files(out_dir)
    writes.append_orders(
        spark.newSession(),
        shop,
        out_dir,
        batch=write_change_batch(tmp_path / "second", 9, 1, *invalid),
    )
    assert before.items() < (after := snapshot_data_files(out_dir)).items()
    writes.append_orders(spark, shop, out_dir, batch=first_batch)
    assert snapshot_data_files(out_dir) == after
    assert read_latest_report(spark, out_dir) == {
        "batch_no": 3,
        "inserted": 0,
        "last_insert_id": None,
    }
    orders_df, quarantine_df = (
        spark.read.parquet(f"{out_dir}/{name}")
        for name in ("shop_orders", "quarantine")
    )
    assert_rows(
        orders_df.select(*RESULT_COLUMNS),
        [(40, None, None), (41, 1, 5), (42, 1, 9), (43, 2, 1)],
    )
    assert_rows(
        quarantine_df.select("source_seq", "reason"),
        [(2, "unknown_customer"), (3, "missing_order_date")],
    )


@pytest.mark.parametrize("stops_at", ["shop_orders/append_no=0000000001", "reports"])
def test_rerun_after_failure_appends_exactly_once(
    spark, shop, tmp_path, out_dir, monkeypatch, stops_at
):
    batch = write_change_batch(tmp_path / "batch", 1, 2)
    original_move = folders.move

    def failing_move(spark, source, target):
        if stops_at in target:
            raise InterruptedError
        original_move(spark, source, target)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(folders, "move", failing_move)
        writes.append_orders(spark, shop, out_dir, batch=batch)
    orders_df = writes.append_orders(spark, shop, out_dir, batch=batch)
    assert_rows(
        orders_df.select(*RESULT_COLUMNS), [(40, None, None), (41, 1, 1), (42, 1, 2)]
    )
    assert read_latest_report(spark, out_dir) == {
        "batch_no": 1,
        "inserted": 2,
        "last_insert_id": 42,
    }


def test_concurrent_writers_do_not_assign_duplicate_ids(spark, out_dir):
    df = spark.range(2).toDF("seq")
    writer, stale_writer = (
        AppendOnlyTable(spark, out_dir, df.withColumn("id", df.seq).schema, "seq")
        for _ in "ab"
    )
    writer.insert(df, "id")
    with pytest.raises(OSError):
        stale_writer.insert(df, "id")
    assert_rows(writer.read(), [(0, 1), (1, 2)])
