"""Write and load access logs in Combined Log Format."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backhaul.operators.access_logs import (
    LOG_BLOCK_SCHEMA,
    LOG_SUFFIXES,
    split_blocks_into_lines,
    log_blocks,
    parse_lines,
)
from backhaul.plans import command, job
from backhaul.scratch import materialize, resolve_output_folder
from backhaul.sources.appends import AppendLog
from backhaul.sources.files import read_files, scan_files, scan_listed_files
from backhaul.sources.folders import resolve_uri
from backhaul.sources.growing_files import FILE_OFFSET_SCHEMA, read_new_lines
from backhaul.sources.lines import (
    RANGE_BYTES,
    split_into_line_ranges,
    read_numbered_lines,
    read_ranges,
)
from backhaul.sources.outputs import (
    accepted,
    publish,
    publish_with_quarantine,
    write_report,
)
from backhaul.sources.tables import cluster_if_small, read_table, stream_table
from backhaul.streaming import rotation
from backhaul.streaming.runner import MAX_FILES


@job
def write_access_logs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    stream: bool = False,
    max_files: int = MAX_FILES,
) -> DataFrame:
    """Write the requests to daily access logs, in batch mode or as a `stream`.

    Each request becomes one Combined Log Format line in `logs/access-YYYYMMDD.log` and is not written again on a
    rerun. Each daily log is a folder of part files that Spark's text reader and `load_access_logs` can read directly.
    Returns all lines, read back from the logs.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    if stream:
        requests = stream_table(spark, data_dir, "http_requests", max_files)
    else:
        requests = read_table(spark, data_dir, "http_requests")
    rotation.append_requests(requests, out_dir)
    return rotation.read_log(spark, out_dir)


@job
def load_access_logs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    folder: bool = False,
    range_bytes: int = RANGE_BYTES,
) -> DataFrame:
    """Parse plain or gzipped access logs from other servers into a request table and daily totals.

    Returns one row per non-empty line, with its timestamp in UTC. Invalid lines and undecodable files are quarantined.
    A rerun overwrites both tables, so no file is counted twice. In `folder` mode, plain logs larger than `range_bytes`
    are split across tasks, with the same result. Gzip is not splittable, so each compressed log is streamed by one task.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    if folder:
        numbered_lines = _read_log_lines(spark, data_dir, range_bytes)
    else:
        numbered_lines = split_blocks_into_lines(
            scan_files(
                spark, data_dir, False, LOG_SUFFIXES, log_blocks, LOG_BLOCK_SCHEMA
            )
        )
    parsed = parse_lines(numbered_lines, "undecodable_file").withColumn(
        "day", F.col("ts").cast("date")
    )
    lines = _publish_requests(cluster_if_small(parsed, "day"), out_dir)
    return lines.where("line_no IS NOT NULL").drop("reason", "line", "day", "verdict")


def _read_log_lines(spark: SparkSession, root: str, range_bytes: int) -> DataFrame:
    """Read the non-empty log lines under `root`, with line numbers. An undecodable file yields one null line."""
    root_uri = resolve_uri(spark, root)
    logs = read_files(spark, root, True, LOG_SUFFIXES).drop("content")
    should_split = F.col("file_path").endswith(".log") & (
        F.col("size_bytes") > range_bytes
    )
    whole_file_lines = split_blocks_into_lines(
        scan_listed_files(
            logs.where(~should_split), root_uri, log_blocks, LOG_BLOCK_SCHEMA
        )
    )
    if logs.where(should_split).isEmpty():
        return whole_file_lines

    def decode_ranges(ranges: DataFrame) -> DataFrame:
        lines = read_ranges(ranges, root_uri).where("length(content) > 0")
        return lines.selectExpr(
            "file_id",
            "int(line_no) AS line_no",
            "try_validate_utf8(string(content)) AS line",
        )

    # A single invalid byte rejects the whole file. Filtering out that file's ranges avoids a line-level join.
    ranges = split_into_line_ranges(logs.where(should_split), root_uri, range_bytes)
    undecodable_files = materialize(
        decode_ranges(ranges).where("line IS NULL").select("file_id").distinct()
    )
    split_file_lines = decode_ranges(
        ranges.join(undecodable_files, "file_id", "left_anti")
    )
    return whole_file_lines.unionByName(split_file_lines).unionByName(
        undecodable_files, allowMissingColumns=True
    )


def _publish_requests(parsed: DataFrame, out_dir: str) -> DataFrame:
    lines = publish_with_quarantine(parsed, f"{out_dir}/requests", "reason", ["day"])
    total_bytes = F.coalesce(F.sum(F.col("bytes_sent").cast("decimal(28,0)")), F.lit(0))
    daily_traffic = (
        accepted(lines)
        .groupBy("day")
        .agg(F.count("*").alias("requests"), total_bytes.alias("bytes_sent"))
    )
    publish(daily_traffic, f"{out_dir}/daily_traffic")
    return lines


@command
def load_plain_logs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    range_bytes: int = RANGE_BYTES,
) -> DataFrame:
    """Parse one plain access log of any size, or all `.log` files under a folder, splitting files across tasks.

    Writes the requests, each with its log name, line number and byte offset, and daily totals. Invalid lines are
    quarantined with their position and raw bytes, so an invalid byte only affects its own line. A rerun overwrites both
    tables. Returns every non-empty line with its position; the text is null unless it is valid UTF-8.
    """
    lines = _with_decoded_text(
        read_numbered_lines(spark, data_dir, ".log", range_bytes)
    )
    _publish_requests(_parse_raw_lines(lines), resolve_output_folder(spark, out_dir))
    return lines.drop("content")


@command
def follow_plain_logs(
    spark: SparkSession, data_dir: str, out_dir: str, *, range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Incrementally parse new lines in the `.log` files under a folder while servers are still writing to them.

    Each run adds a load under `<out_dir>/loads` and commits its `lines` and `positions` atomically, so an interrupted
    run neither loses nor duplicates lines. An incomplete last line is deferred to the next run. A truncated or replaced
    log restarts at line 1 of its next `generation`; one renamed to another `.log` name is treated as a new file.
    Returns the non-empty lines of all loads as typed requests or, if invalid, with their `reason` and raw bytes.
    """
    loads = AppendLog(spark, f"{out_dir}/loads")
    load_no = len(loads) + 1
    previous_offsets = loads.read(FILE_OFFSET_SCHEMA, "positions", only_last=True)
    lines, new_offsets = read_new_lines(data_dir, previous_offsets, ".log", range_bytes)
    parsed = _parse_raw_lines(_with_decoded_text(lines, "generation")).withColumn(
        "load_no", F.lit(load_no)
    )
    with loads.new() as folder:
        parsed.write.parquet(f"{folder}/lines")
        new_offsets.write.parquet(f"{folder}/positions")
    latest_load = loads.read(parsed.schema, "lines", only_last=True)
    valid_count, invalid_count = latest_load.selectExpr(
        "count_if(valid)", "count_if(NOT valid)"
    ).first()
    write_report(
        spark, out_dir, load_no=load_no, requests=valid_count, set_aside=invalid_count
    )
    return loads.read(parsed.schema, "lines")


def _with_decoded_text(lines: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the non-empty lines with their position and decoded text, which is null for invalid UTF-8."""
    return lines.where("length(content) > 0").selectExpr(
        "substring(file_path, 2) AS log_name",
        *extra_cols,
        "line_no",
        "byte_offset",
        "bigint(length(content)) AS line_bytes",
        "try_validate_utf8(string(content)) AS line",
        "content",
    )


def _parse_raw_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into a request and add its `day`. Raw bytes are kept only for invalid lines."""
    return parse_lines(lines, "undecodable_line").withColumns(
        {
            "content": F.when(~F.col("valid"), F.col("content")),
            "day": F.col("ts").cast("date"),
        }
    )
