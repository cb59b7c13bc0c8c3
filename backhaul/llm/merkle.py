"""Build a Merkle manifest for a dataset: a single root digest and an inclusion proof for every row.

Each group of rows has its own tree, and the group subroots are the leaves of a top-level tree. Each node is labelled
with the interval `[lo, hi)` of leaf ranks that it covers. Its ancestors are the nodes whose intervals contain its own,
so finding them takes one bucket lookup per level. Its siblings cover the rest of the parent's interval on either
side. Trees are never traversed or collected on a single machine, and only digests are shuffled.

Digests are SHA-256 hashes in lower-case hex. An internal node hashes the concatenated hex digests of its children.
"""

from bisect import bisect_left
from collections.abc import Sequence
from dataclasses import dataclass, fields

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from backhaul.operators.joins import skew_safe_join, union_all
from backhaul.operators.ordered import number_rows
from backhaul.scratch import materialize, resolve_output_folder
from backhaul.sources.outputs import get_current_version_path, new_version

FAN_OUT = 3

_TOP_TREE_ID = -1
# Proof steps up to and including this level are looked up per leaf. The rest are computed once per node at this level.
_PER_LEAF_LEVELS = 2
_LEAVES_PER_NODE = [min(FAN_OUT**level, 2**62) for level in range(41)]


@dataclass(frozen=True)
class Manifest:
    """The tables that make up a Merkle manifest.

    Attributes:
        leaves: Each leaf's retained columns (`row`), `tree`, rank within that tree (`lo`) and `leaf` digest.
        nodes: Each internal node's `tree`, `level`, `lo`, `hi`, `digest` and `children`.
        groups: Each `group` with its `tree`, `size`, `subroot` and the dataset's `root`.
    """

    leaves: DataFrame
    nodes: DataFrame
    groups: DataFrame

    def root(self) -> str | None:
        """Return the root digest, or None if the dataset is empty."""
        return self.groups.agg(F.max("root")).first()[0]

    def save(self, folder: str) -> None:
        """Write the tables as Parquet and publish all three atomically."""
        with new_version(
            self.leaves.sparkSession, folder, self.leaves.schema
        ) as version_path:
            for name, table in vars(self).items():
                table.write.parquet(f"{version_path}/{name}")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Manifest":
        version_path = get_current_version_path(spark, folder)
        return cls(
            *(
                spark.read.parquet(f"{version_path}/{field.name}")
                for field in fields(cls)
            )
        )


def leaf_digest(*columns: str) -> Column:
    """Hash a row's values, encoding nulls as '-' and all other values as '<UTF-8 byte length>:<text>'."""
    texts = (F.col(name).cast("string") for name in columns)
    encoded = (
        F.coalesce(
            F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")
        )
        for text in texts
    )
    return F.sha2(F.concat(*encoded), 256)


def build_manifest(
    df: DataFrame,
    content_cols: Sequence[str],
    *,
    group: str = "source",
    key: str = "doc_id",
    keep: Sequence[str] = (),
) -> Manifest:
    """Build a manifest over `content_cols`. Leaves retain the `key` and `keep` columns; all others are ignored.

    Leaves are sorted by `key` within each group and subroots by `group`, ascending with nulls first. At each level,
    every `FAN_OUT` consecutive nodes get a parent, as does any remainder, until one node is left. In a single-leaf
    tree, the leaf is the subroot.

    Every row becomes a leaf, including duplicates, and ties on the key are broken by digest. Null is treated as a
    regular group. Null and empty values have different digests. Empty input produces empty tables.
    """
    hashed = df.select(
        F.struct(key, *keep).alias("row"),
        F.struct(F.col(group).alias("name")).alias("group"),
        leaf_digest(*content_cols).alias("leaf"),
        F.monotonically_increasing_id().alias("copy"),
    )
    ranked = number_rows(
        materialize(hashed), ["group", F.col("row")[key], "leaf", "copy"]
    )
    group_ranges = ranked.groupBy("group").agg(
        F.min("position").alias("first"), F.count("*").alias("size")
    )
    groups = materialize(
        number_rows(group_ranges, ["first"]).selectExpr(
            "group", "first", "size", "position - 1 AS tree"
        )
    )
    num_trees, max_leaves = groups.agg(
        F.count("*"), F.coalesce(F.max("size"), F.lit(0))
    ).first()

    leaves = skew_safe_join(ranked, groups, "group").selectExpr(
        "row", "tree", "size", "position - first AS lo", "leaf"
    )
    group_nodes, subroots = _build_trees(leaves, max_leaves)
    top_leaves = subroots.selectExpr(
        f"{_TOP_TREE_ID}L AS tree",
        f"{num_trees}L AS size",
        "tree AS lo",
        "digest AS leaf",
    )
    top_nodes, root = _build_trees(top_leaves, num_trees)
    groups_with_roots = groups.join(subroots.toDF("tree", "subroot"), "tree").select(
        F.col("group.name").alias("group"),
        "tree",
        "size",
        "subroot",
        root.select("digest").scalar().alias("root"),
    )
    return Manifest(
        leaves.drop("size"),
        group_nodes.union(top_nodes),
        materialize(groups_with_roots),
    )


def _bucket_at_level(level: Column) -> Column:
    """Return the index of the node at `level` that covers leaf rank `lo`."""
    return F.call_function(
        "div",
        F.col("lo"),
        F.expr(f"array({', '.join(f'{width}L' for width in _LEAVES_PER_NODE)})")[level],
    )


def _build_trees(leaves: DataFrame, max_leaves: int) -> tuple[DataFrame, DataFrame]:
    """Build trees of at most `max_leaves` leaves. Return the internal nodes and the root `digest` of each `tree`."""
    spark = leaves.sparkSession
    is_root = F.col("hi") - F.col("lo") == F.col("size")
    folder = resolve_output_folder(spark, None)
    level_nodes = leaves = leaves.selectExpr(
        "tree", "size", "lo", "lo + 1 AS hi", "leaf AS digest"
    )
    for level in range(1, max(1, bisect_left(_LEAVES_PER_NODE, max_leaves)) + 1):
        siblings = level_nodes.where(~is_root).groupBy(
            "tree", "size", _bucket_at_level(F.lit(level))
        )
        parents = siblings.agg(
            F.sort_array(F.collect_list(F.struct("lo", "hi", "digest"))).alias(
                "children"
            )
        ).select(
            "tree",
            "size",
            F.array_min("children.lo").alias("lo"),
            F.array_max("children.hi").alias("hi"),
            F.sha2(F.array_join("children.digest", ""), 256).alias("digest"),
            "children",
        )
        parents.write.parquet(f"{folder}/level={level}")
        level_nodes = spark.read.schema(parents.schema).parquet(
            f"{folder}/level={level}"
        )
    nodes = spark.read.schema(level_nodes.withColumn("level", F.lit(0)).schema).parquet(
        folder
    )
    return nodes.drop("size"), materialize(
        union_all([leaves, nodes]).where(is_root).select("tree", "digest")
    )


def _with_proof_step(probes: DataFrame, nodes: DataFrame) -> DataFrame:
    """Add the proof `step` and `bucket` for each probe's `level`. The step is null above the tree's root.

    A step holds the digests of the ancestor's children to the `left` and `right` of leaf rank `lo`.
    """
    join_keys = ["tree", "level", "bucket"]
    bucket = _bucket_at_level(F.col("level")).alias("bucket")
    ancestors = nodes.select(
        F.struct("tree", "level", bucket, "lo", "hi", "children").alias("ancestor")
    )
    ancestor, rank = F.col("ancestor"), F.col("lo")
    join_conditions = [
        *(ancestor[name] == F.col(name) for name in join_keys),
        ancestor.lo <= rank,
        rank < ancestor.hi,
    ]
    left = F.array_join(
        F.filter(ancestor.children, lambda child: child.hi <= rank).digest, ""
    ).alias("left")
    right = F.array_join(
        F.filter(ancestor.children, lambda child: child.lo > rank).digest, ""
    ).alias("right")
    joined = probes.withColumn("bucket", bucket).join(
        ancestors, join_conditions, "left"
    )
    return joined.withColumn(
        "step", F.when(ancestor.isNotNull(), F.struct(left, right))
    ).drop("ancestor")


def _build_proof_paths(
    start_nodes: DataFrame, nodes: DataFrame, base_level: int
) -> DataFrame:
    """Return the `path` of proof steps above `base_level` for each `tree` and `lo` in `start_nodes` that has any."""
    nodes = nodes.where(F.col("level") > base_level)
    levels = F.sequence(
        F.lit(base_level + 1),
        F.lit(nodes.agg(F.max("level")).first()[0] or base_level + 1),
    )
    probes = start_nodes.select("tree", "lo", F.explode(levels).alias("level"))
    steps = (
        _with_proof_step(probes, nodes).where("step IS NOT NULL").groupBy("tree", "lo")
    )
    return steps.agg(
        F.sort_array(F.collect_list(F.struct("level", "step"))).step.alias("path")
    )


def build_proofs(manifest: Manifest, leaves: DataFrame | None = None) -> DataFrame:
    """Return the retained columns plus `leaf`, `subroot`, `root` and `proof` for `leaves` (default: all leaves).

    A proof has one step per level, from the leaf through its subroot to the root. Each step holds the concatenated
    digests of the `left` and `right` siblings. The proof is empty for a single-row dataset.
    """

    def extend_proof(steps: Column) -> Column:
        return F.concat("proof", F.coalesce(steps, F.array()))

    nodes = manifest.nodes
    in_top_tree = F.col("tree") == _TOP_TREE_ID
    proofs = (manifest.leaves if leaves is None else leaves).withColumn(
        "proof", F.array()
    )
    for level in range(1, _PER_LEAF_LEVELS + 1):
        with_step = _with_proof_step(
            proofs.withColumn("level", F.lit(level)),
            nodes.where(F.col("level") == level),
        )
        proofs = with_step.withColumn(
            "proof", extend_proof(F.array_compact(F.array("step")))
        )

    # Append the long shared paths last to avoid shuffling complete proofs.
    shared_paths = _build_proof_paths(
        nodes.where(~in_top_tree & (F.col("level") == _PER_LEAF_LEVELS)),
        nodes,
        _PER_LEAF_LEVELS,
    )
    shared_paths = shared_paths.select(
        "tree", _bucket_at_level(F.lit(_PER_LEAF_LEVELS)).alias("bucket"), "path"
    )
    proofs = (
        proofs.join(shared_paths, ["tree", "bucket"], "left")
        .withColumn("proof", extend_proof(F.col("path")))
        .drop("path")
    )
    top_paths = _build_proof_paths(
        manifest.groups.selectExpr(f"{_TOP_TREE_ID}L AS tree", "tree AS lo"),
        nodes.where(in_top_tree),
        0,
    )
    groups = materialize(
        manifest.groups.join(top_paths.selectExpr("lo AS tree", "path"), "tree", "left")
    )
    proofs = skew_safe_join(proofs, groups, "tree").withColumn(
        "proof", extend_proof(F.col("path"))
    )

    row = F.col("row")
    for name in ("leaf", "subroot", "root", "proof"):
        row = row.withField(name, F.col(name))
    return proofs.select(row.alias("row")).select("row.*")


def verify_proofs(
    proofs: DataFrame, leaf_col: str = "leaf", root: str | None = None
) -> DataFrame:
    """Recompute the root from `leaf_col` and each row's proof, adding `folded_root` and a `verified` flag.

    The result is compared with the trusted `root` if given, otherwise with the row's own `root` column. A null digest
    fails verification.
    """
    computed_root = F.aggregate(
        "proof",
        leaf_col,
        lambda digest, step: F.sha2(F.concat(step.left, digest, step.right), 256),
    )
    is_verified = (
        F.col("folded_root") == (F.col("root") if root is None else root)
    ).eqNullSafe(True)
    return proofs.withColumn("folded_root", computed_root).withColumn(
        "verified", is_verified
    )


def diff_manifests(old: Manifest, new: Manifest) -> DataFrame:
    """Return each `group` and `key` that differs between two manifests of the same columns, without reading the data.

    `change` is 'added' if the key only gained rows, 'removed' if it only lost rows, and 'changed' otherwise. Duplicate
    rows are counted individually, and null groups and keys are treated as regular values. Groups with matching
    subroots are skipped without comparing their leaves.
    """

    def get_subroots(manifest: Manifest) -> DataFrame:
        return manifest.groups.select("tree", F.struct("group", "subroot").alias("top"))

    def get_candidate_leaves(
        manifest: Manifest, other: Manifest, sign: int
    ) -> DataFrame:
        key = F.col("row")[manifest.leaves.schema["row"].dataType.names[0]]
        leaves = skew_safe_join(
            manifest.leaves,
            get_subroots(manifest).join(get_subroots(other), "top", "left_anti"),
            "tree",
        )
        return leaves.select(
            "top.group", key.alias("key"), "leaf", F.lit(sign).alias("surplus")
        )

    leaves = (
        get_candidate_leaves(old, new, -1)
        .union(get_candidate_leaves(new, old, 1))
        .groupBy("group", "key", "leaf")
    )
    unmatched = leaves.agg(F.sum("surplus").alias("surplus")).where("surplus != 0")
    change = (
        F.when(F.min("surplus") > 0, "added")
        .when(F.max("surplus") < 0, "removed")
        .otherwise("changed")
    )
    return unmatched.groupBy("group", "key").agg(change.alias("change"))
