"""Resolve package dependencies from `package.json` manifests."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from backhaul.functions import json_values, versions
from backhaul.functions.codecs import decode_utf8
from backhaul.functions.labels import first_matching_label
from backhaul.operators import documents, ordered
from backhaul.operators.graphs import find_shortest_paths
from backhaul.operators.joins import skew_safe_join, union_all
from backhaul.scratch import checkpoint

MANIFEST_SUFFIX = "/package.json"


def read_manifests(files_df: DataFrame) -> DataFrame:
    """Parse each manifest's `name`, `version` and `dependencies` map. `reason` is null for valid releases."""
    text_df = files_df.where(F.col("file_path").endswith(MANIFEST_SUFFIX)).withColumn(
        "text", decode_utf8(F.col("content"))
    )
    parsed = F.col("parsed")
    version_ranges = F.transform_values(
        json_values.object_to_map(json_values.field(parsed, "dependencies")),
        lambda _, value: json_values.conform_to_type(value, StringType()),
    )
    manifests_df = documents.parse(text_df, "text").select(
        "file_id",
        "file_path",
        *(
            json_values.get_string_field(parsed, name).alias(name)
            for name in ("name", "version")
        ),
        version_ranges.alias("dependencies"),
    )
    error_conditions = {
        "unreadable": F.col("name").isNull(),
        "invalid_version": ~versions.is_version(F.col("version")).eqNullSafe(True),
    }
    return manifests_df.withColumn("reason", first_matching_label(error_conditions))


def resolve_ranges(releases_df: DataFrame) -> DataFrame:
    """Return each declared dependency with `resolved` set to the highest released version in its range, or null.

    Joining ranges to versions would explode the row count for popular packages. Instead, an as-of lookup on each
    distinct interval's upper bound finds the version just below it, which is the only candidate.
    """
    join_keys = ["dependency", "version_range"]
    declared_df = releases_df.select(
        "file_id", F.explode("dependencies").alias(*join_keys)
    ).dropna()
    intervals_df = (
        declared_df.select(*join_keys)
        .distinct()
        .select(
            *join_keys,
            F.inline(
                F.array_distinct(versions.parse_version_range(F.col("version_range")))
            ),
        )
    )
    version = F.col("version")
    published_df = releases_df.selectExpr("name AS dependency", "version").distinct()
    published_df = published_df.withColumns(
        {"beta": versions.is_beta(version), "at": versions.sort_key(version)}
    )

    combined_df = checkpoint(
        union_all([intervals_df.withColumnRenamed("high", "at"), published_df])
    )
    asof_lookup = {
        "below": ordered.last_before(
            F.when(version.isNotNull(), F.struct("at", "version"))
        )
    }
    candidates_df = ordered.with_running_values(
        combined_df,
        ["dependency", "beta"],
        ["at", "version", "version_range", "low"],
        asof_lookup,
    )
    resolved_df = (
        candidates_df.where("below.at >= low")
        .groupBy(*join_keys)
        .agg(F.max("below")["version"].alias("resolved"))
    )
    return skew_safe_join(declared_df, resolved_df, join_keys, "left").select(
        "file_id", *join_keys, "resolved"
    )


def compute_dependency_closure(manifests_df: DataFrame) -> DataFrame:
    """Return each package's direct and transitive dependencies, excluding itself, with the shortest-path `depth`."""
    dependencies_df = manifests_df.where("name IS NOT NULL").selectExpr(
        "name AS node", "explode(map_keys(dependencies)) AS target"
    )
    dependencies_df = checkpoint(dependencies_df.distinct())
    names_df = dependencies_df.select(
        F.explode(F.array("node", "target")).alias("name")
    ).distinct()
    node_ids_df = checkpoint(
        names_df.withColumn("number", F.monotonically_increasing_id())
    )

    def remap_values(
        df: DataFrame, columns: tuple[str, str], lookup_df: DataFrame
    ) -> DataFrame:
        for column in columns:
            joined_df = skew_safe_join(df, lookup_df.toDF(column, "other"), column)
            df = joined_df.drop(column).withColumnRenamed("other", column)
        return df

    edges_df = checkpoint(
        remap_values(dependencies_df, ("node", "target"), node_ids_df)
    )
    paths_df = find_shortest_paths(
        edges_df, edges_df.selectExpr("node AS package_name", "node").distinct()
    ).where("depth > 0")
    closure_df = remap_values(
        paths_df, ("package_name", "node"), node_ids_df.select("number", "name")
    )
    return closure_df.selectExpr("package_name", "node AS dependency", "depth")
