"""Write an access log with daily rotation, recording each request exactly once.

Each daily log is a directory, `logs/access-YYYYMMDD.log`, of `.log` part files written in parallel. A batch is
fully staged before its files are moved into the daily logs.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backhaul.operators.access_logs import format_log_lines
from backhaul.sources import folders, outputs
from backhaul.streaming.runner import run_foreach_batch

LOGGED_COLUMNS = """
    request_id ts remote_addr remote_user http_method url http_version status bytes_sent referer user_agent
""".split()


def append_requests(requests: DataFrame, out_dir: str) -> None:
    """Append requests that have not been logged yet. A log accepts either batch input or one stream, not both."""
    spark = requests.sparkSession
    requests = requests.select(*LOGGED_COLUMNS)
    inbox_dir = f"{out_dir}/inbox"
    if (
        folders.exists(spark, f"{out_dir}/checkpoint")
        and folders.exists(spark, inbox_dir) == requests.isStreaming
    ):
        raise ValueError(
            f"The log at {out_dir} was started from the other kind of source"
        )
    if not requests.isStreaming:
        # Route batch input through a single stream so that its state deduplicates requests across runs.
        requests.write.parquet(inbox_dir, mode="append")
        requests = spark.readStream.schema(requests.schema).parquet(inbox_dir)
    folders.make_folder(spark, f"{out_dir}/logs")
    lines = format_log_lines(requests.dropDuplicates(["request_id"]))
    run_foreach_batch(
        lines,
        out_dir,
        lambda batch_df, batch_id: _move_staged_parts(
            spark, _stage_batch(batch_df, batch_id, out_dir), batch_id, out_dir
        ),
    )


def _stage_batch(lines: DataFrame, batch_id: int, out_dir: str) -> str:
    """Stage a batch and return its path. Retries reuse the first complete attempt, as some parts may have moved."""
    spark = lines.sparkSession
    staging_root = f"{out_dir}/staged/{batch_id}"
    if outputs.is_published(spark, staging_root):
        # The state store is only updated when the batch is consumed, so force a no-op write.
        lines.write.save(format="noop", mode="append")
    else:
        with outputs.new_version(spark, staging_root, lines.schema) as version_dir:
            lines.hint("rebalance", "log_day").write.partitionBy("log_day").text(
                version_dir
            )
    return outputs.get_current_version_path(spark, staging_root)


def _move_staged_parts(
    spark: SparkSession, staging_dir: str, batch_id: int, out_dir: str
) -> None:
    """Move any remaining staged part files into the daily logs."""
    for partition in (
        name
        for name in folders.list_names(spark, staging_dir)
        if name.startswith("log_day=")
    ):
        daily_log_dir = (
            f"{out_dir}/logs/access-{partition.removeprefix('log_day=')}.log"
        )
        folders.make_folder(spark, daily_log_dir)
        for part_file in folders.list_names(spark, f"{staging_dir}/{partition}"):
            if part_file.endswith(".txt"):
                name = f"batch-{batch_id:06d}-{part_file.removesuffix('.txt')}.log"
                folders.move(
                    spark,
                    f"{staging_dir}/{partition}/{part_file}",
                    f"{daily_log_dir}/{name}",
                )


def read_log(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read every `line` of the daily logs, with `log_day` parsed from the log's directory name."""
    log_day = F.regexp_extract(
        "_metadata.file_path", r"/access-([^/]+)\.log/[^/]+\z", 1
    )
    lines = spark.read.text(f"{out_dir}/logs", recursiveFileLookup=True)
    return lines.select(log_day.alias("log_day"), F.col("value").alias("line"))
