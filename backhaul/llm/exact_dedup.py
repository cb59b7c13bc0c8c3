"""Skew-safe exact deduplication using only Spark SQL functions.

Digests are only used to select candidate duplicates. Candidates go through three aggregations, each grouped on the
full normalized text: a partial aggregation within each task, one per digest and salt, and a final one across salts.
The final task receives one row per salt regardless of group size, and digest collisions never merge distinct texts.
Duplicates within a task are combined before the shuffle.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from backhaul.operators.joins import skew_safe_join
from backhaul.operators.sieve import BloomFilter
from backhaul.scratch import checkpoint, materialize

NUM_SALTS = 64

# Matches any run of ASCII whitespace except a single space, which is already normalized.
_IRREGULAR_WHITESPACE = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"


def normalize_whitespace(text_col: str) -> Column:
    """Collapse each run of ASCII whitespace to a single space. Null becomes the empty string."""
    return F.regexp_replace(
        F.coalesce(F.col(text_col), F.lit("")), _IRREGULAR_WHITESPACE, " "
    )


def sha256(content: Column) -> Column:
    return F.unhex(F.sha2(content, 256))


def _repeated(df: DataFrame) -> DataFrame:
    return df.groupBy("digest").count().where("count > 1").select("digest")


def _build_candidate_filter(digests: DataFrame) -> BloomFilter:
    """Build a Bloom filter on the ids of all rows whose digest occurs more than once."""
    return BloomFilter(
        skew_safe_join(digests, _repeated(digests), "digest", "left_semi").select("id")
    )


def _normalize_and_hash(
    texts: DataFrame, digest: Callable[[Column], Column]
) -> DataFrame:
    """Replace the `text` column with the normalized `content` and its `digest`."""
    return (
        texts.withColumn("content", normalize_whitespace("text"))
        .withColumn("digest", digest(F.col("content")))
        .drop("text")
    )


def _aggregate_by_content(df: DataFrame, salts: int, *agg_exprs: Column) -> DataFrame:
    """Aggregate to one row per distinct `content`. `agg_exprs` must be safe to reapply to their own output."""
    # Each task has a single salt, so Spark's partial aggregation emits one row per content and task.
    salted = df.withColumn("salt", F.spark_partition_id() % salts)
    partial_aggs = salted.groupBy("digest", "salt", "content").agg(*agg_exprs)
    return partial_aggs.groupBy("digest", "content").agg(*agg_exprs)


def _group_duplicates(df: DataFrame, salts: int) -> DataFrame:
    """Return the minimum id and row count for each distinct `content`."""
    singleton_groups = df.selectExpr(
        "digest", "content", "id AS keep_id", "1L AS group_size"
    )
    return _aggregate_by_content(
        singleton_groups,
        salts,
        F.min("keep_id").alias("keep_id"),
        F.sum("group_size").alias("group_size"),
    )


def find_exact_duplicates(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    salts: int = NUM_SALTS,
    digest: Callable[[Column], Column] = sha256,
) -> DataFrame:
    """Return each row's id, its duplicate group's `keep_id` and `group_size`, a `kept` flag and the text's `digest`.

    Full texts are compared after `normalize_whitespace`, so null and empty texts form one group. The smallest id in
    each group is kept, with nulls ordered last. Identical rows are each counted and get the same result.
    Other columns are ignored. Empty input returns an empty DataFrame.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    digests = checkpoint(_normalize_and_hash(texts, digest).drop("content"))
    candidate_filter = _build_candidate_filter(digests)
    candidates = _normalize_and_hash(candidate_filter.passed(texts), digest)
    groups = materialize(_group_duplicates(candidates, salts).drop("content"))

    # A digest with no collisions identifies a single group, so it is sufficient as the join key.
    grouped = skew_safe_join(candidate_filter.passed(digests), groups, "digest")
    collisions = materialize(_repeated(groups))
    if not collisions.isEmpty():
        collision_free_groups = skew_safe_join(
            groups, collisions, "digest", "left_anti"
        )
        colliding_rows = skew_safe_join(candidates, collisions, "digest", "left_semi")
        matched_by_content = skew_safe_join(
            colliding_rows,
            _group_duplicates(colliding_rows, salts),
            ["digest", "content"],
        ).drop("content")
        grouped = skew_safe_join(
            candidate_filter.passed(digests), collision_free_groups, "digest"
        ).unionByName(matched_by_content)

    unique_rows = candidate_filter.stopped(digests).selectExpr(
        "*", "id AS keep_id", "1L AS group_size"
    )
    is_kept = F.col("id").eqNullSafe(F.col("keep_id")).alias("kept")
    return grouped.unionByName(unique_rows).select(
        F.col("id").alias(id_col), "keep_id", "group_size", is_kept, "digest"
    )


def drop_exact_copies(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    salts: int = NUM_SALTS,
) -> DataFrame:
    """Deduplicate `docs`, returning the kept row of each `find_exact_duplicates` group unchanged and exactly once.

    If different rows share the kept id, a hash of the full row breaks the tie deterministically.
    """
    wrapped = docs.select(F.struct("*"), id_col, text_col).toDF("row", "id", "text")
    candidate_filter = _build_candidate_filter(
        checkpoint(_normalize_and_hash(wrapped, sha256).select("id", "digest"))
    )
    rank = F.struct(F.isnull("id"), "id", F.xxhash64(F.col("row").cast("string")))
    ranked = _normalize_and_hash(candidate_filter.passed(wrapped), sha256).withColumn(
        "rank", rank
    )
    deduplicated = _aggregate_by_content(
        ranked, salts, F.min_by("row", "rank").alias("row"), F.min("rank").alias("rank")
    )
    return (
        candidate_filter.stopped(wrapped)
        .select("row.*")
        .union(deduplicated.select("row.*"))
    )
