"""File-backed objects and databases that support soft deletes and persist across sessions without a server.

Dropping an object writes a tombstone and deletes no files. Recreating it starts a new generation directory.
"""

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from backhaul.sources import folders, outputs

_TOMBSTONE_FILE = "_dropped"


def get_active_folder(
    spark: SparkSession, path: str, create: bool = False
) -> str | None:
    """Return the active generation directory. If there is none, create one when `create` is set, else return None."""
    generations = [
        name
        for name in folders.list_names(spark, path)
        if name.startswith("generation-")
    ]
    if generations and not folders.exists(
        spark, f"{path}/{generations[-1]}/{_TOMBSTONE_FILE}"
    ):
        return f"{path}/{generations[-1]}"
    if not create:
        return None
    generation_dir = f"{path}/generation-{len(generations) + 1:06d}"
    folders.make_folder(spark, generation_dir)
    return generation_dir


def mark_dropped(spark: SparkSession, path: str) -> None:
    """Soft-delete the object at `path`, if it exists."""
    if folder := get_active_folder(spark, path):
        folders.write_text(
            spark,
            f"{folder}/{_TOMBSTONE_FILE}",
            "This folder was dropped and is never read again.\n",
        )


def _validate_name(name: str) -> str:
    if not re.fullmatch(r"[^\W_]\w*", name):
        raise ValueError(
            f"A name has letters, digits and inner underscores, unlike {name!r}"
        )
    return name


class DatabaseCatalog:
    """A catalog of published tables, grouped into databases under a root directory."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def store(self, database: str, tables: Mapping[str, DataFrame]) -> None:
        """Create the database if it does not exist, then create or replace the given tables in it."""
        folder = get_active_folder(
            self.spark, f"{self.root}/{_validate_name(database)}", create=True
        )
        if tables:
            outputs.publish_all(
                {_validate_name(name): df for name, df in tables.items()}, folder
            )

    def drop(self, database: str) -> None:
        mark_dropped(self.spark, f"{self.root}/{_validate_name(database)}")

    def tables(self) -> list[tuple[str, str]]:
        """List all tables as (database, table) pairs."""
        return [
            (database, table)
            for database in folders.list_names(self.spark, self.root)
            if (folder := get_active_folder(self.spark, f"{self.root}/{database}"))
            for table in folders.list_names(self.spark, folder)
            if outputs.is_published(self.spark, f"{folder}/{table}")
        ]

    def read(self, database: str, table: str) -> DataFrame:
        if not (
            folder := get_active_folder(
                self.spark, f"{self.root}/{_validate_name(database)}"
            )
        ):
            raise FileNotFoundError(
                f"There is no database {database!r} under {self.root}"
            )
        return outputs.read_published(self.spark, f"{folder}/{_validate_name(table)}")
