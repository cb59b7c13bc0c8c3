"""Store intermediate results in the shared checkpoint folder so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from backhaul.session import get_shuffle_partitions

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`.

    Only a single-machine session may leave the setting unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        if (
            current_dir is None
            or configured_dir.split("://")[-1].rstrip("/") not in current_dir
        ):
            sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="backhaul-"))
    return sc.getCheckpointDir()


def resolve_output_folder(spark: SparkSession, out_dir: str | None) -> str:
    """Return a job's output folder: `out_dir` if given, otherwise a unique path under the shared folder."""
    return (
        out_dir.rstrip("/")
        if out_dir
        else f"{get_shared_folder(spark)}/run-{uuid.uuid4().hex}"
    )


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared folder, truncating its lineage."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to the shared folder as Parquet and read it back.

    Unlike a checkpoint, the result supports column pruning and has accurate size statistics. Iterative algorithms need
    those statistics: a checkpoint keeps its plan's size estimate, which each subsequent join multiplies.
    """
    spark = df.sparkSession
    folder = f"{get_shared_folder(spark)}/table-{uuid.uuid4().hex}"
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


class BucketedTable:
    """A scratch table in the shared folder, bucketed by `key` so that joins on that key do not shuffle it.

    Spark only reads bucketing metadata from the catalog, so the table stays registered there until the `with` block
    exits.
    """

    def __init__(
        self, df: DataFrame, key: Sequence[str], partition_by: Sequence[str] = ()
    ):
        self._spark = df.sparkSession
        self._schema = df.schema
        self._key = list(key)
        # Each append writes one file per bucket, so cap the bucket count at what is needed to keep all cores busy.
        self._buckets = min(
            get_shuffle_partitions(self._spark),
            2 * self._spark.sparkContext.defaultParallelism,
        )
        self._name = f"backhaul_scratch_{uuid.uuid4().hex}"
        self._folder = f"{get_shared_folder(self._spark)}/{self._name}"
        writer = (
            df.repartition(self._buckets, *key)
            .write.bucketBy(self._buckets, *key)
            .sortBy(*key)
        )
        writer.saveAsTable(
            self._name,
            "parquet",
            partitionBy=list(partition_by) or None,
            path=self._folder,
        )

    def __enter__(self) -> "BucketedTable":
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._spark.sql(f"DROP TABLE {self._name}")

    def read(self) -> DataFrame:
        return self._spark.table(self._name)

    def append(self, df: DataFrame) -> None:
        df.repartition(self._buckets, *self._key).write.insertInto(self._name)

    def files(self) -> DataFrame:
        """Read the underlying Parquet files directly. They remain readable after the `with` block exits."""
        return self._spark.read.schema(self._schema).parquet(self._folder)
