"""Job registry. Jobs are functions of `(spark, data_dir, ...)` that read input tables and return a DataFrame.

A job that writes output also takes `out_dir`. If a job's result with default parameters can be expressed in SQL,
`sql/<job>.sql` next to the job's module holds a DuckDB reference query, and the tests compare the job against it.
"""

import importlib
import pkgutil
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

_JOBS: dict[str, Job] = {}
_COMMANDS: dict[str, Job] = {}


def job(function: Job) -> Job:
    """Register `function` as a CLI job under its own name."""
    _JOBS[function.__name__] = function
    return function


def command(function: Job) -> Job:
    """Register a CLI utility command. Unlike a job, it needs a previous job's output or a user-supplied table."""
    _COMMANDS[function.__name__] = function
    return function


def get_all_jobs(with_commands: bool = False) -> dict[str, Job]:
    """Discover and return all jobs, keyed by name."""
    for module in pkgutil.walk_packages(__path__, f"{__name__}."):
        importlib.import_module(module.name)
    return _JOBS | (_COMMANDS if with_commands else {})


def get_expected_sql(function: Job) -> str | None:
    """Return the reference SQL query for a job's result, or None if it has none."""
    sql_file = resources.files(function.__module__) / "sql" / f"{function.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
