"""Build small input tables, and compare results regardless of row order."""

import itertools
import math
import os
import uuid
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from backhaul.plans import get_expected_sql
from backhaul.sources.tables import SCHEMAS


def at(seconds: float) -> datetime:
    """Return a timestamp `seconds` after a base time 30 minutes before New York's 2022 spring DST transition."""
    return datetime(2022, 3, 13, 1, 30) + timedelta(seconds=seconds)


class Tables:
    """A directory of input tables. Each `add` writes a new Parquet file, and streams read the files in that order."""

    def __init__(self, folder: Path):
        self.folder = folder
        self.path = str(folder)
        self._files = itertools.count(1)

    def add(self, name: str, rows: Iterable[dict | Sequence]) -> None:
        """Append rows given as dicts or as sequences in column order. Omitted columns are null."""
        schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
        records = [
            row if isinstance(row, dict) else dict(zip(schema.names, row))
            for row in rows
        ]
        part_number = next(self._files)
        file = self.folder / f"{name}.parquet" / f"part-{part_number:04d}.parquet"
        file.parent.mkdir(parents=True, exist_ok=True)
        # Write to a temporary file and rename it so a running stream never reads a partial file.
        temp_file = file.with_name("_draft")
        pq.write_table(pa.Table.from_pylist(records, schema), temp_file)
        os.utime(temp_file, (1_700_000_000 + part_number,) * 2)
        temp_file.rename(file)


def read_stored_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def read_distinct_sorted_rows(data_dir: str, name: str) -> list[dict]:
    """Return a table's rows, deduplicated and sorted by the first column."""
    rows_by_key = {
        next(iter(row.values())): row for row in read_stored_rows(data_dir, name)
    }
    return [rows_by_key[key] for key in sorted(rows_by_key)]


def _to_hashable(value):
    if isinstance(value, dict):
        value = list(value.values())
    return (
        tuple(map(_to_hashable, value)) if isinstance(value, (list, tuple)) else value
    )


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples, converting nested structs and arrays to tuples as well."""
    return [_to_hashable(row) for row in records(df)]


def _rows_almost_equal(left: tuple, right: tuple) -> bool:
    return all(
        (
            math.isclose(a, b, rel_tol=1e-12)
            if isinstance(a, float) and isinstance(b, float)
            else a == b
        )
        for a, b in zip(left, right, strict=True)
    )


def _rounded_sort_key(row: tuple) -> list[str]:
    return [f"{value:.6e}" if isinstance(value, float) else str(value) for value in row]


def assert_rows(df: DataFrame, expected_rows: Iterable) -> None:
    """Assert that `df` has exactly the expected rows, in any order. Floats are compared with a relative tolerance."""
    actual = Counter(collect_rows(df))
    expected = Counter(map(_to_hashable, expected_rows))
    extra, missing = (
        sorted(rows.elements(), key=_rounded_sort_key)
        for rows in (actual - expected, expected - actual)
    )
    rows_match = len(extra) == len(missing) and all(
        map(_rows_almost_equal, extra, missing)
    )
    assert (
        rows_match
    ), f"{len(extra)} unexpected, such as {extra[:3]}; {len(missing)} missing, such as {missing[:3]}"


def assert_matches_sql(job, df: DataFrame, data_dir: str) -> None:
    """Assert that `df` has the same columns and rows as the job's reference SQL run on the same tables."""
    assert_matches_statement(get_expected_sql(job), df, data_dir)


def assert_matches_statement(statement: str, df: DataFrame, data_dir: str) -> None:
    with duckdb.connect() as connection:
        for table in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(table / "*.parquet" if table.is_dir() else table)
            ).create_view(table.stem)
        expected = connection.execute(statement)
        assert df.columns == [column[0] for column in expected.description]
        assert_rows(df, expected.fetchall())


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def executed_plans(spark) -> Iterator[list[str]]:
    """Capture the physical plan of every query this thread runs in the block, including writes and checkpoints."""
    sc = spark.sparkContext
    job_description = uuid.uuid4().hex
    plans = []
    status_store = spark._jsparkSession.sharedState().statusStore()
    prior_executions = status_store.executionsList()
    first_execution_id = (
        0 if prior_executions.isEmpty() else prior_executions.last().executionId() + 1
    )
    sc.setJobDescription(job_description)
    try:
        yield plans
    finally:
        sc.setJobDescription(None)
    sc._jsc.sc().listenerBus().waitUntilEmpty(120_000)
    executions = status_store.executionsList().reverseIterator()
    while (
        executions.hasNext()
        and (execution := executions.next()).executionId() >= first_execution_id
    ):
        if execution.description() == job_description:
            plans.append(execution.physicalPlanDescription())


@contextmanager
def settings(spark, values: dict[str, str]):
    """Temporarily override Spark session configuration."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
