"""Jobs that resolve package dependencies from the manifests in the file store."""

from pyspark.sql import DataFrame, SparkSession

from backhaul.operators import packages
from backhaul.plans import job
from backhaul.scratch import resolve_output_folder
from backhaul.sources.files import read_files
from backhaul.sources.outputs import accepted, publish_with_quarantine


def _load_manifests(spark: SparkSession, data_dir: str, folder: bool) -> DataFrame:
    return packages.read_manifests(
        read_files(spark, data_dir, folder, endings=[packages.MANIFEST_SUFFIX])
    )


@job
def resolve_dependency_versions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    folder: bool = False,
) -> DataFrame:
    """Resolve each declared dependency to the version that would be installed.

    Returns one row per release and dependency, with the highest released version in its range, or null. Manifests
    that are unreadable or have an invalid version are quarantined.
    """
    releases = publish_with_quarantine(
        _load_manifests(spark, data_dir, folder),
        f"{resolve_output_folder(spark, out_dir)}/releases",
        "reason",
    )
    return packages.resolve_ranges(accepted(releases))


@job
def transitive_dependencies(
    spark: SparkSession, data_dir: str, *, folder: bool = False
) -> DataFrame:
    """List the direct and transitive dependencies of each package.

    Returns one row per package and other package reachable from it, with the length of the shortest dependency
    path. Versions are ignored, and cycles are supported.
    """
    return packages.compute_dependency_closure(_load_manifests(spark, data_dir, folder))
