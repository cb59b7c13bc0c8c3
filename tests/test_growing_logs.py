"""Incremental loading of logs that are still being written. All log lines, including malformed ones, are synthetic."""

import random
from pathlib import Path

import pytest

from backhaul.plans.web.access_logs import follow_plain_logs, load_plain_logs
from backhaul.sources import folders
from backhaul.sources.outputs import read_latest_report, read_published
from tests.support import assert_rows, collect_rows

LOG_LINE_TEMPLATE = (
    '10.0.0.1 - 甲 [03/Jan/2022:10:00:00 +0000] "GET /%s HTTP/1.1" 200 5 "-" "😀"\r\n'
)
LINEAGE_COLUMNS = ("log_name", "generation", "line_no", "url", "load_no")


def requests(paths: str) -> bytes:
    return "".join(LOG_LINE_TEMPLATE % path for path in paths).encode()


def stored_files(out_dir: str) -> dict:
    return {
        file: file.read_bytes()
        for file in Path(out_dir).glob("loads/append_no=*/*/*.parquet")
    }


@pytest.fixture
def logs(tmp_path) -> Path:
    (tmp_path / "logs").mkdir()
    return tmp_path / "logs"


def test_incremental_loads_match_full_load_with_partial_characters_and_line_endings(
    spark, logs, tmp_path, out_dir
):
    content = b"".join(
        random.Random(0).choices(
            [requests("a"), requests("b"), b"\n", b"\xff\n", b"odd\r\r\n"], k=60
        )
    )
    content += b"long" * 40_000 + b"\n"
    previous_files = {}
    for size in (
        content.index("甲".encode(), 500) + 1,
        content.index(b"\r\n", 1_200) + 1,
        -1,
        None,
    ):
        (logs / "a.log").write_bytes(content[:size])
        incremental_df = follow_plain_logs(
            spark.newSession(), str(logs), out_dir, range_bytes=301
        )
        assert (
            previous_files.items() < (previous_files := stored_files(out_dir)).items()
        )
    assert read_latest_report(spark, out_dir) == {
        "load_no": 4,
        "requests": 0,
        "set_aside": 1,
    }
    load_plain_logs(spark, str(logs), str(tmp_path / "whole"))
    full_load_df = read_published(spark, str(tmp_path / "whole" / "requests")).drop(
        "verdict"
    )
    assert_rows(
        incremental_df.select(*full_load_df.columns), collect_rows(full_load_df)
    )


def test_replaced_log_starts_new_generation_and_restored_log_resumes(
    spark, logs, out_dir
):
    for name in ("longer", "shorter", "away", "still"):
        (logs / f"{name}.log").write_bytes(requests("ab"))
    initial_rows = collect_rows(
        follow_plain_logs(spark, str(logs), out_dir).select(*LINEAGE_COLUMNS)
    )
    (logs / "longer.log").write_bytes(requests("acd"))
    (logs / "shorter.log").write_bytes(requests("a"))
    (logs / "away.log").rename(logs / "away.old")
    follow_plain_logs(spark, str(logs), out_dir)
    (logs / "away.log").write_bytes(requests("abe"))
    new_rows = [
        *(
            ("longer.log", 2, line_no, f"/{path}", 2)
            for line_no, path in enumerate("acd", 1)
        ),
        ("shorter.log", 2, 1, "/a", 2),
        ("away.log", 1, 3, "/e", 3),
    ]
    assert len(initial_rows) == 8
    assert_rows(
        follow_plain_logs(spark, str(logs), out_dir).select(*LINEAGE_COLUMNS),
        initial_rows + new_rows,
    )


@pytest.mark.parametrize("stops_at", ["append_no", "reports"])
def test_rerun_after_interruption_loads_each_line_exactly_once(
    spark, logs, out_dir, monkeypatch, stops_at
):
    (logs / "a.log").write_bytes(requests("ab"))
    original_move = folders.move

    def move_or_interrupt(spark, source, target):
        if stops_at in target.removeprefix(out_dir):
            raise InterruptedError
        original_move(spark, source, target)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(folders, "move", move_or_interrupt)
        follow_plain_logs(spark, str(logs), out_dir)
    result_df = follow_plain_logs(spark, str(logs), out_dir)
    assert_rows(
        result_df.select(*LINEAGE_COLUMNS),
        [("a.log", 1, 1, "/a", 1), ("a.log", 1, 2, "/b", 1)],
    )
