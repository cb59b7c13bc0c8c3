"""Nested column pruning and schema migrations for plain or published Parquet tables."""

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from backhaul.operators.documents import prune_schema
from backhaul.operators.migrations import Migration
from backhaul.sources import outputs


def read_stored(
    spark: SparkSession, table: str, field_paths: Sequence[str] = ()
) -> DataFrame:
    """Read a table, optionally pruned to the dot-separated `field_paths`, which can traverse arrays.

    Array lengths and null structs are preserved. Spark cannot push column pruning through an expression that
    rebuilds an array, so the pruned schema is passed directly to the scan to skip all other leaf columns.
    """
    if outputs.is_published(spark, table):
        data_path = outputs.get_current_version_path(spark, table)
        schema = outputs.read_version_schema(spark, data_path)
    else:
        data_path = table
        schema = spark.read.parquet(table).schema
    return outputs.read_version(
        spark, data_path, prune_schema(schema, field_paths) if field_paths else schema
    )


class MigratedTable:
    """The table at `source` with the migrations logged in `out_dir` applied. Results are stored in `<out_dir>/<name>`.

    The migration history is written last and points to the current version, so an earlier failure has no effect.
    """

    def __init__(
        self, spark: SparkSession, source: str, out_dir: str, name: str = "table"
    ):
        self.spark = spark
        self.source = source
        self.out_dir = out_dir
        self.target = f"{out_dir}/{name}"

    def applied(self) -> list[dict]:
        """Return the migration history, oldest first, with each migration's name, changes and output path."""
        return outputs.read_latest_report(self.spark, self.out_dir).get(
            "migrations", []
        )

    def read(self) -> DataFrame:
        history = self.applied()
        if not history:
            return read_stored(self.spark, self.source)
        return outputs.read_version(self.spark, history[-1]["table"])

    def migrate(
        self, name: str, migration: Migration, allow_lossy: bool = False
    ) -> DataFrame:
        """Rewrite the table with `migration` unless `name` was already applied, and return the current version."""
        history, df = self.applied(), self.read()
        if any(entry["name"] == name for entry in history):
            return df
        df = df.drop("lossy") if history else df
        migrated_df = outputs.publish(migration.apply(df, allow_lossy), self.target)
        changes = [asdict(change) for change in migration.changes(df.schema)]
        entry = {
            "name": name,
            "changes": changes,
            "table": outputs.get_current_version_path(self.spark, self.target),
        }
        outputs.write_report(self.spark, self.out_dir, migrations=[*history, entry])
        return migrated_df

    def revert(self) -> DataFrame:
        """Roll back the latest migration by removing it from the history, making the previous version current."""
        if not (history := self.applied()):
            raise ValueError(f"No migration is on record at {self.out_dir}")
        outputs.write_report(self.spark, self.out_dir, migrations=history[:-1])
        return self.read()
