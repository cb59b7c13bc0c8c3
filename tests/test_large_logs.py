"""Reading uncompressed logs in byte-range splits. All log lines, including malformed ones, are synthetic."""

import gzip
import random

import pytest
from pyspark.sql import functions as F

from backhaul.plans.web.access_logs import load_access_logs, load_plain_logs
from backhaul.sources.lines import read_numbered_lines
from backhaul.sources.outputs import accepted, quarantined, read_published
from tests.models.files import numbered_lines
from tests.support import assert_rows, collect_rows

LOG_LINE_TEMPLATE = (
    '10.0.0.1 - 甲 [03/Jan/2022:10:00:00 +0000] "GET /%d HTTP/1.1" 200 5 "-" "😀"'
)


@pytest.mark.parametrize("range_bytes", [1, 2, 7, 100, 10**6])
def test_lines_and_line_numbers_are_preserved_for_any_split_size(
    spark, tmp_path, range_bytes
):
    fragments = [b"\n", b"\r\n", b"\r", "字😀".encode(), b"\xff", b"text", b"long" * 40]
    contents = {
        f"/{seed}.log": b"".join(random.Random(seed).choices(fragments, k=40))
        for seed in range(3)
    }
    contents |= {
        "/.a.log": b"\xef\xbb\xbfa\r",
        "/sub/b.log": b"\n\n",
        "/empty.log": b"",
        "/one.log": b"x",
    }
    (tmp_path / "sub").mkdir()
    for path, content in {**contents, "/other.txt": b"x"}.items():
        (tmp_path / path[1:]).write_bytes(content)
    expected = [
        (path, *line)
        for path, content in contents.items()
        for line in numbered_lines(content)
    ]
    assert_rows(
        read_numbered_lines(spark, str(tmp_path), ".log", range_bytes), expected
    )


def test_single_file_is_read_in_parallel_when_line_exceeds_split_size(spark, tmp_path):
    content = b"a\n" * 60_000 + b"b" * 300_000 + b"\r\nc" * 70_000
    (tmp_path / "day").write_bytes(content)
    lines_df = read_numbered_lines(spark, str(tmp_path / "day"), range_bytes=50_000)
    assert lines_df.select(F.spark_partition_id()).distinct().count() > 2
    assert_rows(lines_df, [("/day", *line) for line in numbered_lines(content)])


def test_split_load_matches_whole_file_reader_and_is_idempotent(
    spark, tmp_path, out_dir
):
    log_path = tmp_path / "logs" / "access.log"
    log_path.parent.mkdir()
    content = (
        "\r\n".join(LOG_LINE_TEMPLATE % i for i in range(200)) + "\n\nnonsense\n"
    ).encode()
    log_path.write_bytes(content)
    expected_df = (
        load_access_logs(spark, str(log_path.parent), folder=True)
        .where("valid")
        .drop("file_id")
    )
    log_path.write_bytes(content + b"\xff")
    for _ in range(2):
        load_plain_logs(spark, str(log_path), out_dir, range_bytes=1_000)
    published_df = read_published(spark, f"{out_dir}/requests")
    assert_rows(
        accepted(published_df).select(*expected_df.columns), collect_rows(expected_df)
    )
    assert_rows(
        quarantined(published_df).select(
            "log_name", "line_no", "byte_offset", "content", "reason"
        ),
        [
            ("access.log", 202, len(content) - 9, b"nonsense", "invalid_line"),
            ("access.log", 203, len(content), b"\xff", "undecodable_line"),
        ],
    )


def test_splitting_large_logs_in_folder_preserves_requests_and_quarantine(
    spark, tmp_path
):
    log = (
        "\r\n".join(LOG_LINE_TEMPLATE % i for i in range(300)) + "\n\nnonsense\r\r\n\r"
    ).encode()
    logs = {
        "a.log": log,
        "b.log.gz": gzip.compress(log),
        "c.log": log + b"\xff\n" + log,
        "d.log": b"x",
        "e.LOG": log,
    }
    (tmp_path / "logs").mkdir()
    for name, content in logs.items():
        (tmp_path / "logs" / name).write_bytes(content)

    def load_logs(range_bytes: int):
        output_dir = str(tmp_path / f"ranges-of-{range_bytes}")
        lines_df = load_access_logs(
            spark,
            str(tmp_path / "logs"),
            output_dir,
            folder=True,
            range_bytes=range_bytes,
        )
        return lines_df, *(
            read_published(spark, f"{output_dir}/{table}")
            for table in ("requests", "daily_traffic")
        )

    split_dfs = load_logs(97)
    unsplit_dfs = load_logs(10**6)
    for result_df, expected_df in zip(split_dfs, unsplit_dfs):
        assert result_df.dtypes == expected_df.dtypes
        assert_rows(result_df, collect_rows(expected_df))
    assert split_dfs[0].where("valid").count() == 600
    assert_rows(
        quarantined(split_dfs[1]).where("line_no IS NULL").select("file_id", "reason"),
        [(3, "undecodable_file")],
    )
