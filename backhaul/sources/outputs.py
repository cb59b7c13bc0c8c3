"""Versioned output tables with atomic overwrites.

Overwriting a Parquet directory clears it first, so a failure can lose both old and new data. Instead, each write
goes to a new version directory, `<table>/v000001-<attempt>/`, and is committed by writing its schema file.
Readers use the latest committed version. Earlier versions are never deleted.
"""

import json
import logging
import re
import uuid
from collections.abc import Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from backhaul.sources import folders

log = logging.getLogger(__name__)

_SCHEMA_FILE = "_schema.json"
_VERSION_NAME_PATTERN = re.compile(r"v(\d+)-[0-9a-f]+")


def iter_committed_versions(
    spark: SparkSession, table: str, before: int | None = None
) -> Iterator[tuple[int, str]]:
    """Yield (number, path) for each committed version, newest first, optionally only those below `before`."""
    matches = filter(
        None, map(_VERSION_NAME_PATTERN.fullmatch, folders.list_names(spark, table))
    )
    for number, name in sorted(
        ((int(match[1]), match[0]) for match in matches), reverse=True
    ):
        if (before is None or number < before) and is_committed(
            spark, f"{table}/{name}"
        ):
            before = number
            yield number, f"{table}/{name}"


def is_committed(spark: SparkSession, version_path: str) -> bool:
    return folders.exists(spark, f"{version_path}/{_SCHEMA_FILE}")


def is_published(spark: SparkSession, table: str) -> bool:
    return any(iter_committed_versions(spark, table))


def get_current_version_path(spark: SparkSession, table: str) -> str:
    """Return the path of the table's latest committed version."""
    for _, version_path in iter_committed_versions(spark, table):
        return version_path
    raise FileNotFoundError(f"Nothing has been published at {table}")


def superseded(spark: SparkSession, table: str) -> list[str]:
    """List the paths of old and uncommitted versions, which readers ignore and the table owner may delete."""
    paths = (
        f"{table}/{name}"
        for name in folders.list_names(spark, table)
        if _VERSION_NAME_PATTERN.fullmatch(name)
    )
    return sorted(set(paths) - {get_current_version_path(spark, table)})


def generate_version_name(number: int) -> str:
    """Generate a unique directory name for one attempt at writing a version."""
    return f"v{number:06d}-{uuid.uuid4().hex[:12]}"


def commit_version(spark: SparkSession, version_path: str, schema: StructType) -> None:
    """Commit a version, making it visible to readers. Does nothing if it is already committed."""
    if not is_committed(spark, version_path):
        folders.write_text(spark, f"{version_path}/{_SCHEMA_FILE}", schema.json())


@contextmanager
def new_version(
    spark: SparkSession, table: str, schema: StructType, number: int | None = None
) -> Iterator[str]:
    """Yield an output directory and, on success, commit it as version `number` (default: the next version)."""
    if number is None:
        number = next(iter_committed_versions(spark, table), [0])[0] + 1
    version_path = f"{table}/{generate_version_name(number)}"
    yield version_path
    commit_version(spark, version_path, schema)


def read_version_schema(spark: SparkSession, version_path: str) -> StructType:
    return StructType.fromJson(
        json.loads(folders.read_text(spark, f"{version_path}/{_SCHEMA_FILE}"))
    )


def read_version(
    spark: SparkSession, version_path: str, schema: StructType | None = None
) -> DataFrame:
    schema = schema or read_version_schema(spark, version_path)
    df = spark.read.schema(schema).parquet(version_path)
    return df if df.columns == schema.names else df.select(*schema.names)


def publish(
    rows: DataFrame,
    table: str,
    partition_by: Sequence[str] = (),
    number: int | None = None,
) -> DataFrame:
    """Write `rows` as a new version of `table` and return a DataFrame that reads that version."""
    spark = rows.sparkSession
    with new_version(spark, table, rows.schema, number) as version_path:
        rows.write.parquet(version_path, partitionBy=list(partition_by) or None)
    return read_version(spark, version_path, rows.schema)


def publish_all(tables: Mapping[str, DataFrame], root: str) -> dict[str, DataFrame]:
    """Publish independent tables to `<root>/<name>` concurrently, so their stages share cluster resources."""
    with ThreadPoolExecutor(len(tables)) as pool:
        futures = {
            name: pool.submit(
                inheritable_thread_target(df.sparkSession)(publish),
                df,
                f"{root}/{name}",
            )
            for name, df in tables.items()
        }
        return {name: future.result() for name, future in futures.items()}


def read_published(spark: SparkSession, table: str) -> DataFrame:
    """Read the current version of a table written by `publish`."""
    return read_version(spark, get_current_version_path(spark, table))


def publish_with_quarantine(
    rows: DataFrame, table: str, reason_column: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Publish `rows` in a single pass, quarantining those where `reason_column` is not null.

    Valid rows go to the `verdict=accepted` partition and the rest to `verdict=quarantined`, so both are
    committed together. Filter the result with `accepted` or `quarantined`.
    """
    verdict = F.when(F.col(reason_column).isNull(), "accepted").otherwise("quarantined")
    return publish(
        rows.withColumn("verdict", verdict), table, ["verdict", *partition_by]
    )


def accepted(df: DataFrame) -> DataFrame:
    return df.where("verdict = 'accepted'").drop("verdict")


def quarantined(df: DataFrame) -> DataFrame:
    return df.where("verdict = 'quarantined'").drop("verdict")


def write_report(spark: SparkSession, out_dir: str, **metrics: object) -> None:
    """Log run metrics, such as row counts, and write them to the next numbered file in `<out_dir>/reports`."""
    report_json = json.dumps(metrics, ensure_ascii=False)
    log.info("%s: %s", out_dir, report_json)
    folders.write_text(
        spark,
        f"{out_dir}/reports/{len(_list_report_names(spark, out_dir)) + 1:06d}.json",
        report_json,
    )


def read_latest_report(spark: SparkSession, out_dir: str) -> dict:
    """Return the latest run report in `out_dir`, or an empty dict if there is none."""
    names = _list_report_names(spark, out_dir)
    return (
        json.loads(folders.read_text(spark, f"{out_dir}/reports/{names[-1]}"))
        if names
        else {}
    )


def _list_report_names(spark: SparkSession, out_dir: str) -> list[str]:
    return [
        name
        for name in folders.list_names(spark, f"{out_dir}/reports")
        if name.endswith(".json")
    ]
