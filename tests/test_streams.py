"""Tests that streams recover from a failure at any point and that late data corrects earlier output."""

import itertools
import json
import re
import shutil
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameReader, DataFrameWriter

from backhaul.operators import registry, routing
from backhaul.plans import get_all_jobs
from backhaul.plans.messaging.queues import drain_queue, route_topic
from backhaul.plans.registry.services import expire_leases, lease_alerts, watch_config
from backhaul.plans.shop.writes import stream_customer_changes
from backhaul.plans.web.access_logs import load_access_logs, write_access_logs
from backhaul.sources import folders
from backhaul.sources.outputs import read_latest_report
from backhaul.sources.tables import read_table
from backhaul.streaming.runner import TRIGGER_INTERVAL_KEY
from tests.models import MODELS
from tests.support import (
    assert_matches_sql,
    assert_rows,
    at,
    executed_plans,
    physical_plan,
    settings,
)

INSTANCE = "/services/api/one"


def inject_failure_once(monkeypatch, operation: str, path_substring: str) -> None:
    """Make one file operation fail, as if the application had been killed just before it."""
    original = getattr(folders, operation)
    pending_failures = [True]

    def fail_once(spark, path, *args):
        if path_substring in path and pending_failures:
            raise OSError(f"Simulated stop {pending_failures.pop()}")
        return original(spark, path, *args)

    monkeypatch.setattr(folders, operation, fail_once)


def assert_job_result(name: str, result_df, data_dir: str) -> None:
    if name in MODELS:
        assert_rows(result_df, MODELS[name](data_dir))
    else:
        assert_matches_sql(get_all_jobs()[name], result_df, data_dir)


@pytest.mark.parametrize(
    "name, table, writes",
    [
        ("hit_counter", "totals/changes", 2),
        ("rollout_health_stream", "totals/changes", 3),
        ("stream_customer_changes", "shop_customers/changes", 3),
        ("watch_config", "settings/changes", 2),
        ("login_sessions", "sessions/changes", 1),
        ("watch_service_members", "events", 2),
        ("expire_leases", "leases/changes", 2),
        ("watch_files", "events/changes", 2),
    ],
)
def test_stream_recovers_from_mid_batch_failure(
    spark, hostile_dir, out_dir, monkeypatch, name, table, writes
):
    job = get_all_jobs()[name]
    original_write = DataFrameWriter.parquet
    write_counter = itertools.count(1)
    options = (
        {"batch_limit": 40} if name == "stream_customer_changes" else {"max_files": 1}
    )

    def write_then_fail(writer, path, **kwargs):
        original_write(writer, path, **kwargs)
        if path == f"{out_dir}/{table}" and next(write_counter) == writes:
            raise OSError("Simulated stop")

    monkeypatch.setattr(DataFrameWriter, "parquet", write_then_fail)
    with pytest.raises(StreamingQueryException, match="Simulated stop"):
        job(spark, hostile_dir, out_dir, **options)
    assert_job_result(name, job(spark, hostile_dir, out_dir, **options), hostile_dir)


@pytest.mark.parametrize(
    "name", ["hit_counter", "rollout_health_stream", "watch_config", "route_topic"]
)
def test_state_store_streams_do_not_read_previous_output(
    spark, hostile_dir, out_dir, monkeypatch, name
):
    paths, original_read = [], DataFrameReader.parquet
    monkeypatch.setattr(
        DataFrameReader,
        "parquet",
        lambda reader, path: paths.append(path) or original_read(reader, path),
    )
    get_all_jobs()[name](spark, hostile_dir, out_dir, max_files=1)
    # The output is read only once, to return the result.
    assert sum(path.startswith(out_dir) for path in paths) == 1


def test_routing_broadcast_joins_direct_bindings_without_shuffling_messages(
    spark, hostile_dir
):
    messages_df, bindings_df = (
        read_table(spark, hostile_dir, name) for name in ("mq_messages", "mq_bindings")
    )
    plan = physical_plan(routing.route(messages_df, bindings_df))
    assert re.search(r"BroadcastHashJoin \[exchange_name#\d+, routing_key#\d+\]", plan)
    assert plan.count("FileScan parquet [seq") == 1
    assert "Exchange" not in plan[: plan.index("FileScan parquet [seq")]


@pytest.mark.parametrize("stream", [False, True])
def test_access_logs_recover_from_failure_during_rotation(
    spark, hostile_dir, out_dir, monkeypatch, stream
):
    inject_failure_once(monkeypatch, "move", "log_day=20220314")
    with pytest.raises((OSError, StreamingQueryException), match="Simulated stop"):
        write_access_logs(spark, hostile_dir, out_dir, stream=stream, max_files=1)
    result_df = write_access_logs(
        spark, hostile_dir, out_dir, stream=stream, max_files=1
    )
    assert_matches_sql(write_access_logs, result_df, hostile_dir)
    assert folders.list_names(spark, f"{out_dir}/logs") == [
        "access-20220313.log",
        "access-20220314.log",
    ]
    first_day_rows = result_df.where("log_day = '20220313'").select("line").collect()
    assert_rows(spark.read.text(f"{out_dir}/logs/access-20220313.log"), first_day_rows)
    assert (
        load_access_logs(spark, f"{out_dir}/logs", folder=True).count()
        == result_df.count()
        > len(first_day_rows)
        > 0
    )
    with pytest.raises(ValueError, match="other kind of source"):
        write_access_logs(spark, hostile_dir, out_dir, stream=not stream)


@pytest.mark.parametrize(
    "name, table",
    [("expire_leases", "registry_events"), ("drain_queue", "mq_messages")],
)
def test_stream_starts_with_empty_source_directory(spark, tables, out_dir, name, table):
    job = get_all_jobs()[name]
    (tables.folder / f"{table}.parquet").mkdir(parents=True)
    assert job(spark, tables.path, out_dir).isEmpty()
    tables.add("registry_events", [(1, at(0), "put", INSTANCE)])
    tables.add("mq_messages", [(1, at(0), "", "mail", None, b"")])
    result_df = job(spark, tables.path, out_dir)
    assert result_df.count() == 1
    assert_matches_sql(job, result_df, tables.path)


def test_rejects_output_copied_without_checkpoint(spark, tables, out_dir):
    tables.add("registry_events", [(1, at(1), "put", "/config/a", "")])
    watch_config(spark, tables.path, out_dir)
    copied_dir = shutil.copytree(
        out_dir, f"{out_dir}-copy", ignore=shutil.ignore_patterns("checkpoint")
    )
    with pytest.raises(FileNotFoundError, match="checkpoint is missing"):
        watch_config(spark, tables.path, copied_dir)


def test_single_file_backlog_respects_batch_limit(spark, tables, out_dir):
    tables.add(
        "mq_messages",
        [(seq % 7, at(0), "", "mail", None, bytes([255, seq % 7])) for seq in range(9)],
    )
    drain_queue(spark, tables.path, out_dir, batch_limit=4)
    logs = sorted(Path(out_dir).glob("messages/_spark_metadata/[0-9]*"))
    batches = [
        [json.loads(line)["path"] for line in log.read_text().splitlines()[1:]]
        for log in logs
    ]
    batch_sizes = [spark.read.parquet(*files).count() for files in batches]
    assert max(batch_sizes) <= 4 and sum(batch_sizes) == 7
    tables.add(
        "mq_messages",
        [(0, at(0), "", "mail", None, b"\xff\0"), (7, at(0), "", "", None, b"")],
    )
    assert_matches_sql(
        drain_queue,
        drain_queue(spark, tables.path, out_dir, batch_limit=4),
        tables.path,
    )


def test_backlog_below_batch_limit_is_drained_in_multiple_batches(
    spark, tables, out_dir
):
    tables.add(
        "mq_messages", [(seq, at(0), "", "mail", None, b"body") for seq in range(100)]
    )
    assert_matches_sql(
        drain_queue, drain_queue(spark, tables.path, out_dir), tables.path
    )
    assert len(folders.list_names(spark, f"{out_dir}/checkpoint/commits")) >= 4


def test_find_live_instances_avoids_deduplication_shuffle(spark):
    heartbeats = [
        (1, at(0), "put", "api", "one"),
        (2, at(5), "keepalive", "api", "one"),
        (3, at(6), "put", "api", "two"),
    ]
    edge_cases = [
        (4, at(7), "delete", "api", "two"),
        (5, None, "put", "api", "three"),
        (6, at(8), "put", None, "four"),
    ]
    schema = "seq long, ts timestamp_ntz, op string, service string, instance string"
    events_df = spark.createDataFrame((heartbeats + edge_cases) * 2, schema)
    probes = [
        (7, at(6), "api"),
        (8, at(14), "api"),
        (9, at(15), "api"),
        (10, None, "api"),
        (11, at(9), None),
    ]
    with executed_plans(spark) as plans:
        live_df = registry.find_live_instances(
            events_df,
            spark.createDataFrame(probes, events_df["seq", "ts", "service"].schema),
            10,
        )
        assert_rows(
            live_df.select("seq", "instance"), [(7, "one"), (7, "two"), (8, "one")]
        )
    shuffle_keys = re.findall(r"hashpartitioning\(.*", "\n".join(plans))
    assert shuffle_keys and not any("op#" in key for key in shuffle_keys)


def test_deliveries_are_partitioned_by_queue_and_preserve_bodies(
    spark, tables, out_dir
):
    tables.add(
        "mq_bindings",
        [
            (1, "x", "topic", "first", "aaa.*"),
            (2, "x", "topic", "a/b" + "长" * 300, "#.1"),
        ],
    )
    tables.add(
        "mq_messages",
        [
            (seq, at(0), "x", key, None, key.encode())
            for seq, key in enumerate(["aaa.1", "aaa.2", "1", "aaa"])
        ],
    )
    route_topic(spark, tables.path, out_dir)
    bodies = {
        re.sub("[0-9a-f]{32}", "", folder.name): sorted(
            row.body for row in spark.read.parquet(str(folder)).collect()
        )
        for folder in Path(out_dir).glob("deliveries/queue=*")
    }
    assert bodies == {
        "queue=first": [b"aaa.1", b"aaa.2"],
        "queue=~ab": [b"1", b"aaa.1"],
    }


def test_late_events_merge_and_split_leases(spark, tables, out_dir):
    tables.add(
        "registry_events",
        [(0, at(0), "put", INSTANCE), (20, at(20), "keepalive", INSTANCE)],
    )
    assert_rows(
        expire_leases(spark, tables.path, out_dir),
        [(INSTANCE, at(10), at(0), 1), (INSTANCE, at(30), at(20), 1)],
    )
    tables.add("registry_events", [(10, at(10), "keepalive", INSTANCE)])
    assert_rows(
        expire_leases(spark, tables.path, out_dir), [(INSTANCE, at(30), at(0), 3)]
    )
    tables.add("registry_events", [(5, at(5), "delete", INSTANCE)])
    assert_rows(
        expire_leases(spark, tables.path, out_dir), [(INSTANCE, at(30), at(10), 2)]
    )


def test_alerts_wait_for_late_heartbeats_across_a_restart(spark, tables, out_dir):
    heartbeats = [
        (second, at(second), "keepalive", INSTANCE) for second in range(0, 2001, 10)
    ]
    tables.add("registry_events", [*heartbeats[:-2], heartbeats[-1]])
    assert lease_alerts(spark, tables.path, out_dir, lateness="1 minute").isEmpty()
    tables.add("registry_events", [heartbeats[-2], (3000, at(3000), "put", INSTANCE)])
    assert_rows(
        lease_alerts(spark, tables.path, out_dir, lateness="1 minute"),
        [(INSTANCE, at(2010))],
    )
    assert read_latest_report(spark, out_dir) == {
        "dropped_rows": 0,
        "watermark": f"{at(2940).isoformat()}.000Z",
    }
    tables.add("registry_events", [(505, at(505), "keepalive", INSTANCE)])
    lease_alerts(spark, tables.path, out_dir, lateness="1 minute")
    assert read_latest_report(spark, out_dir)["dropped_rows"] == 1


def test_stream_with_trigger_interval_polls_until_source_fails(spark, tables, out_dir):
    sink_path = f"{out_dir}/messages"

    def wait_for_rows(count: int) -> None:
        deadline = time.monotonic() + 90
        while (
            not Path(sink_path).exists()
            or spark.read.schema("seq long").parquet(sink_path).count() < count
        ):
            assert time.monotonic() < deadline
            time.sleep(0.2)

    tables.add("mq_messages", [(1, at(0), "", "mail", None, b"")])
    with settings(
        spark, {TRIGGER_INTERVAL_KEY: "200 milliseconds"}
    ), ThreadPoolExecutor(1) as pool:
        consumer = pool.submit(drain_queue, spark, tables.path, out_dir)
        try:
            wait_for_rows(1)
            tables.add("mq_messages", [(2, at(0), "", "mail", None, b"")])
            wait_for_rows(2)
            (tables.folder / "mq_messages.parquet" / "broken.parquet").write_text(
                "Deliberately not Parquet"
            )
            with pytest.raises(StreamingQueryException, match="broken.parquet"):
                consumer.result(timeout=90)
        finally:
            for query in spark.streams.active:
                query.stop()
