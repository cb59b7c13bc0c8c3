"""Cluster near-duplicate texts by word shingles, using HyperMinHash to find candidates and full sets to verify them.

1. Sketch each text. Texts with identical shingle sets are linked immediately and reduced to one representative.
2. Assign sketches that match on an entire band of registers to the same LSH bucket.
3. Compare each bucket's members with its most central member only. This resolves most buckets in linear time.
4. Re-bucket the members of buckets that still span multiple components by their rarest shingles. This prefix filter
   has no false negatives, and it eliminates buckets of texts that only share a long passage.
5. Merge heavily overlapping buckets, such as those from one template, and split them into blocks. Each pass compares
   a growing number of blocks with all others until no buckets remain. Sets are shuffled by block, and only links are
   returned.

Step 3 first estimates similarity from the sketches and fetches the full sets only for pairs that may reach the
threshold. Shingles are stored as 64-bit hashes. Buckets are never truncated, so a link can only be missed if the pair
shares no band.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from backhaul.functions.reuse import with_computed
from backhaul.llm import arrays, overlaps
from backhaul.llm.batches import add_columns, text_of
from backhaul.llm.hyperminhash import Sketcher
from backhaul.operators.graphs import find_connected_components
from backhaul.operators.joins import skew_safe_join
from backhaul.operators.sieve import BloomFilter, anti_join_keys
from backhaul.scratch import materialize
from backhaul.session import get_shuffle_partitions

# A pair is pruned without exact verification only if its estimate is this many standard errors below the threshold.
_ESTIMATE_MARGIN = 5.5
_BLOCK_SETS = 2_048
_BLOCK_PARTS = 2**18
_MAX_SPLIT_FACTOR = 16
_ANCHOR_GROWTH = 32
# Comparing this many pairs within a block costs about as much as processing one extra block.
_PAIR_ALLOWANCE = 2**16


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for linking texts whose `words`-word shingle sets have a Jaccard similarity of at least `threshold`.

    `miss_rate` is the probability that a pair exactly at the threshold shares no band. This probability drops quickly
    above the threshold.
    """

    words: int = 5
    threshold: float = 0.75
    miss_rate: float = 1e-6

    def __post_init__(self):
        if self.words < 1 or not 0 < self.threshold <= 1 or not 0 < self.miss_rate < 1:
            raise ValueError(
                "words must be positive, threshold in (0, 1] and miss_rate in (0, 1)"
            )

    @property
    def sketcher(self) -> Sketcher:
        return Sketcher.for_threshold(self.threshold, self.miss_rate)

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct shingle hashes as a flat array with per-text offsets."""
        words = arrays.Words.of(pc.ascii_lower(texts))
        lengths = np.diff(words.bounds)
        # Zero padding between texts completes the single shingle of a text with too few words.
        padded = np.zeros(len(words.index) + self.words * len(texts), np.uint64)
        positions = np.arange(
            len(words.index)
        ) + self.words * arrays.get_sequence_indices(words.bounds)
        padded[positions] = arrays.hash_strings(words.distinct)[words.index]
        hashes = padded
        for shift in range(1, self.words):
            hashes = arrays.mix(hashes[:-1]) + padded[shift:]
        starts = words.bounds[:-1] + self.words * np.arange(len(texts))
        stops = starts + np.maximum(lengths - self.words + 1, np.minimum(lengths, 1))
        sets = [
            arrays.sorted_unique(hashes[start:stop])
            for start, stop in zip(starts, stops)
        ]
        return np.concatenate(sets), arrays.lengths_to_offsets(
            [len(shingles) for shingles in sets]
        )

    def sketch(self, texts: pa.Array) -> tuple:
        """Return each text's shingle count, 128-bit set digest and band keys for candidate generation."""
        shingles, offsets = self.shingle_sets(texts)
        digests = [
            xxhash.xxh3_128_digest(shingles[start:stop])
            for start, stop in zip(offsets, offsets[1:])
        ]
        keys = self.sketcher.band_keys(self.sketcher.registers(shingles, offsets))
        return (
            np.diff(offsets),
            digests,
            arrays.to_list_array(keys.ravel(), np.arange(len(offsets)) * keys.shape[1]),
        )

    def profile(self, texts: pa.Array) -> tuple:
        """Return each text's shingle count, registers and shingle set for candidate verification."""
        shingles, offsets = self.shingle_sets(texts)
        registers = self.sketcher.registers(shingles, offsets)
        packed = arrays.to_binary_array(
            registers.ravel(), np.arange(len(offsets)) * registers.shape[1]
        )
        return (
            np.diff(offsets),
            packed,
            arrays.to_list_array(shingles.view(np.int64), offsets),
        )

    def may_link(
        self,
        registers: pa.Array,
        other_registers: pa.Array,
        sizes: pa.Array,
        other_sizes: pa.Array,
    ) -> pa.Array:
        """Return whether each pair's estimated similarity reaches the threshold, allowing for estimation error."""
        left, right = (
            arrays.flatten_bytes(side)[0].view("<u2").reshape(len(side), -1)
            for side in (registers, other_registers)
        )
        estimate, num_buckets = self.sketcher.jaccard(
            left, right, sizes.to_numpy(), other_sizes.to_numpy()
        )
        std_error = (
            np.sqrt(self.threshold * (1 - self.threshold) / num_buckets)
            + 1 / num_buckets
        )
        return pa.array(estimate >= self.threshold - _ESTIMATE_MARGIN * std_error)

    def is_reached[Longs: (Column, np.ndarray)](
        self, overlap: Longs, size: Longs, other_size: Longs
    ) -> Longs:
        """Return whether two sets with `overlap` shingles in common reach the threshold, using integer arithmetic."""
        ratio = Fraction(self.threshold).limit_denominator(10**6)
        return (
            overlap * ratio.denominator
            >= (size + other_size - overlap) * ratio.numerator
        )


def _with_components(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = skew_safe_join(df.drop("component"), components, "id", "left")
    return joined.withColumn("component", F.coalesce("component", "id"))


def _confirm(
    pairs: DataFrame, profiles: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the candidate id pairs that reach the threshold, shuffling only the profiles they reference."""
    pairs = materialize(pairs.toDF("id", "other_id").distinct())
    if pairs.isEmpty():
        return pairs
    left_profiles = BloomFilter(pairs.select("id")).passed(profiles)
    right_profiles = BloomFilter(pairs.selectExpr("other_id AS id")).passed(profiles)

    def join_profiles(df: DataFrame, col_name: str) -> DataFrame:
        renamed = right_profiles.select("id", "size", col_name).toDF(
            "other_id", "other_size", f"other_{col_name}"
        )
        return skew_safe_join(
            skew_safe_join(df, renamed, "other_id"),
            left_profiles.select("id", "size", col_name),
            "id",
        )

    may_link = F.arrow_udf(lambda *columns: similarity.may_link(*columns), "boolean")
    candidates = join_profiles(pairs, "registers").where(
        may_link("registers", "other_registers", "size", "other_size")
    )
    with_shingles = join_profiles(candidates.select("id", "other_id"), "shingles")
    with_overlap = with_computed(
        with_shingles,
        "shared",
        F.size(F.array_intersect("shingles", "other_shingles")).cast("long"),
    )
    is_linked = similarity.is_reached(*map(F.col, ("shared", "size", "other_size")))
    return materialize(with_overlap.where(is_linked).select("id", "other_id"))


def _shared_buckets(sketches: DataFrame) -> DataFrame:
    """Return the `bucket`, `id`, `size` and bucket `count` for every sketch in a bucket with multiple members."""
    entries = sketches.select(F.explode("bands").alias("bucket"), "id", "size")
    bucket_counts = materialize(entries.groupBy("bucket").count().where("count > 1"))
    return materialize(
        skew_safe_join(
            BloomFilter(bucket_counts.select("bucket")).passed(entries),
            bucket_counts,
            "bucket",
        )
    )


def _build_star_edges(members: DataFrame) -> DataFrame:
    """Pair each member's `id` with its bucket's `leader`, the most central member by total size of its buckets."""
    centrality = members.groupBy("id").agg(F.sum("count").alias("centrality"))
    leader = F.max(F.struct("centrality", "id"))["id"].alias("leader")
    leaders = skew_safe_join(members, centrality, "id").groupBy("bucket").agg(leader)
    return materialize(skew_safe_join(members, leaders, "bucket").where("id != leader"))


def _build_shingle_profiles(
    texts: DataFrame, members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compute `size`, `registers` and `shingles` for the distinct rows in shared buckets without shuffling texts."""
    candidate_texts = BloomFilter(members.select("id")).passed(texts)
    schema = "size long, registers binary, shingles array<long>"
    return materialize(
        add_columns(candidate_texts, text_of("text"), schema, similarity.profile)
        .drop("text")
        .distinct()
    )


def _spans_components() -> Column:
    return F.min("component") < F.max("component")


def _filter_unresolved_buckets(members: DataFrame) -> DataFrame:
    """Return the members of buckets that span multiple components."""
    buckets = members.groupBy("bucket").agg(_spans_components().alias("mixed"))
    return materialize(
        skew_safe_join(members, buckets.where("mixed").drop("mixed"), "bucket")
    )


def _build_cross_component_sets(members: DataFrame, profiles: DataFrame) -> DataFrame:
    """Reduce each member's `set` to the shingles shared with other components, as only those can produce new links.

    Shingles that occur in exactly the same sets are collapsed into one entry of `parts`, with their count as its
    `weight`. Parts are ranked from rare to common, and `remaining` counts the shingles in that part and all later ones.
    """
    ids = members.select("id", "component").distinct()
    sets = skew_safe_join(
        BloomFilter(ids.select("id")).passed(profiles), ids, "id"
    ).withColumn("set", F.xxhash64("id", "shingles"))
    set_cols = ["set", "id", "size", "component"]
    entries = sets.select(*set_cols, F.explode("shingles").alias("shingle"))
    shingle_stats = entries.groupBy("shingle").agg(
        F.count("*"), F.bit_xor("set"), _spans_components()
    )
    shared_shingles = shingle_stats.toDF("shingle", "holders", "bucket", "mixed").where(
        "mixed"
    )
    parts = (
        skew_safe_join(entries, shared_shingles, "shingle")
        .groupBy(*set_cols, "holders", "bucket")
        .agg(F.count("*").alias("weight"))
    )
    remaining = F.sum("weight").over(
        Window.partitionBy("set").orderBy(F.desc("holders"), "bucket")
    )
    parts_agg = F.collect_list(F.struct("bucket", "weight", "remaining")).alias("parts")
    return materialize(
        parts.withColumn("remaining", remaining).groupBy(*set_cols).agg(parts_agg)
    )


def _build_prefix_buckets(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Assign sets to buckets using prefix filtering (Xiao, Wang, Lin and Yu, 2008).

    Each part is a bucket, and any two linked sets from different components share at least one. The overlap of two
    sets is at most the `remaining` count at their first shared part. `load` is the fraction of a block a member uses.
    """
    load = F.least(
        F.greatest(F.size("parts") / _BLOCK_PARTS, F.lit(1 / _BLOCK_SETS)), F.lit(1)
    ).alias("load")
    exploded = sets.withColumn("load", load).select(
        "set", "id", "size", "component", "load", F.inline("parts")
    )
    prefixes = exploded.where(
        similarity.is_reached(*map(F.col, ("remaining", "size", "remaining")))
    )
    with_min_size = skew_safe_join(
        prefixes,
        prefixes.groupBy("bucket").agg(F.min("size").alias("smallest")),
        "bucket",
    )
    candidates = with_min_size.where(
        similarity.is_reached(*map(F.col, ("remaining", "size", "smallest")))
    )
    return candidates.select("bucket", "set", "id", "component", "load")


def _merge_connected_buckets(members: DataFrame) -> DataFrame:
    """Merge buckets connected by shared members, unless merging adds more than `_PAIR_ALLOWANCE` pairs."""
    buckets = members.groupBy("bucket").agg(
        F.min("set").alias("first"), F.count("*").alias("count")
    )
    with_counts = materialize(skew_safe_join(members, buckets, "bucket"))
    regions = find_connected_components(
        with_counts.select("set", "first").distinct()
    ).toDF("set", "region")
    with_regions = skew_safe_join(with_counts, regions, "set", "left").withColumn(
        "region", F.coalesce("region", "set")
    )
    is_dense = (F.count_distinct("set") ** 2 <= F.sum("count") + _PAIR_ALLOWANCE).alias(
        "is_dense"
    )
    with_density = skew_safe_join(
        with_regions, with_regions.groupBy("region").agg(is_dense), "region"
    )
    rebucketed = with_density.withColumn(
        "bucket", F.expr("if(is_dense, region, bucket)")
    )
    return materialize(rebucketed.select(*members.columns).distinct())


def _link_blocks(similarity: SimilarityConfig, cell: pa.Table) -> pa.Table:
    """Return a spanning subset of the links between a cell's two blocks, or within its single block."""
    left, right = (
        cell.filter(pc.equal(cell["block"], cell[side])) for side in ("low", "high")
    )
    left_sizes = left["size"].to_numpy()[:, None]
    right_sizes = right["size"].to_numpy()
    is_linked = similarity.is_reached(
        overlaps.compute_overlap_weights(left, right), left_sizes, right_sizes
    )
    is_linked &= left["component"].to_numpy()[:, None] != right["component"].to_numpy()
    rows, columns = (
        np.array(list(overlaps.find_spanning_edges(is_linked)), np.int64)
        .reshape(-1, 2)
        .T
    )
    return pa.table(
        {"id": left["id"].take(rows), "other_id": right["id"].take(columns)}
    )


def _assign_blocks(members: DataFrame) -> DataFrame:
    """Hash-partition each bucket into as many `blocks` as its load requires, or more to use spare parallelism."""
    partitions_per_block = (
        get_shuffle_partitions(members.sparkSession)
        / members.agg(F.sum("load")).first()[0]
    )
    # A bucket with n blocks produces about n^2 / 2 tasks.
    num_blocks = F.ceil(
        F.sum("load") * min(max(int(partitions_per_block**0.5), 1), _MAX_SPLIT_FACTOR)
    ).alias("blocks")
    with_block_counts = skew_safe_join(
        members, members.groupBy("bucket").agg(num_blocks), "bucket"
    )
    return materialize(
        with_block_counts.withColumn(
            "block", F.pmod(F.xxhash64("set", "blocks"), "blocks")
        )
    )


def _meet(
    members: DataFrame, sets: DataFrame, anchors: int, similarity: SimilarityConfig
) -> DataFrame:
    """Find links by comparing the first `anchors` blocks of each bucket with all its blocks, including themselves."""
    partner = F.explode(
        F.expr(f"sequence(0L, if(block < {anchors}, blocks, {anchors}) - 1)")
    )
    with_parts = skew_safe_join(
        members,
        sets.selectExpr(
            "set", "size", "parts.bucket AS parts", "parts.weight AS weights"
        ),
        "set",
    )
    cells = with_parts.withColumn("partner", partner).withColumns(
        {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
    )
    links = cells.groupBy("bucket", "low", "high").applyInArrow(
        lambda cell: _link_blocks(similarity, cell),
        members.selectExpr("id", "id AS other_id").schema,
    )
    return materialize(links)


def _merge_components(components: DataFrame, links: DataFrame) -> DataFrame:
    """Merge components connected by new `links`. Only the contracted graph of components needs to be searched."""
    source_labelled = _with_components(links, components).selectExpr(
        "other_id AS id", "component AS other"
    )
    merges = find_connected_components(
        _with_components(source_labelled, components).select("component", "other")
    )
    remapped = skew_safe_join(
        components, merges.toDF("component", "merged"), "component", "left"
    )
    return materialize(
        remapped.selectExpr("id", "coalesce(merged, component) AS component").union(
            merges
        )
    )


def _resolve_buckets(
    members: DataFrame,
    components: DataFrame,
    profiles: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Update `components` with all links between members of each unresolved bucket."""
    sets = _build_cross_component_sets(members, profiles)
    anchors = 1
    members = _merge_connected_buckets(
        _filter_unresolved_buckets(_build_prefix_buckets(sets, similarity))
    )
    while not members.isEmpty():
        with_blocks = _assign_blocks(members)
        if not (links := _meet(with_blocks, sets, anchors, similarity)).isEmpty():
            components = _merge_components(components, links)
        # Drop the anchor blocks, which have now been compared with their entire bucket.
        members = with_blocks.where(F.col("block") >= anchors).select(*members.columns)
        if not members.isEmpty():
            members = _filter_unresolved_buckets(_with_components(members, components))
            anchors = anchors * _ANCHOR_GROWTH
    return components


def _find_components(
    texts: DataFrame, sketches: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the `component` of every `id` except the smallest in each component."""
    sketches = sketches.where("id IS NOT NULL AND size > 0")
    representatives = (
        sketches.groupBy("digest")
        .agg(F.min("id").alias("first"), F.max("id").alias("last"))
        .where("first < last")
    )
    duplicates = materialize(
        skew_safe_join(sketches, representatives, "digest")
        .where("id != first")
        .select("id", "digest", "first")
    )
    members = _shared_buckets(
        anti_join_keys(
            sketches.withColumn("copy", F.struct("id", "digest")),
            duplicates.select(F.struct("id", "digest").alias("copy")),
        )
    )
    profiles = _build_shingle_profiles(texts, members, similarity)

    # Each leader is compared with its entire bucket, so only the other members need further comparison.
    star_edges = _build_star_edges(members)
    links = _confirm(star_edges.select("id", "leader"), profiles, similarity)
    components = find_connected_components(
        links.union(duplicates.select("id", "first"))
    )
    members = _filter_unresolved_buckets(
        _with_components(star_edges.drop("leader"), components)
    )
    return (
        components
        if members.isEmpty()
        else _resolve_buckets(members, components, profiles, similarity)
    )


def _sketch_and_cluster(
    docs: DataFrame, id_col: str, text_col: str, similarity: SimilarityConfig
) -> tuple[DataFrame, ...]:
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = "size long, digest binary, bands array<long>"
    sketches = materialize(
        add_columns(texts, text_of("text"), schema, similarity.sketch).drop("text")
    )
    return sketches, _find_components(texts, sketches, similarity)


def find_near_duplicates(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    similarity: SimilarityConfig = SimilarityConfig(),
) -> DataFrame:
    """Cluster near-duplicate documents and return each row's id, `n_shingles`, `component_id` and `kept` flag.

    `component_id` is the smallest id in the row's connected component, and rows with that id are kept.

    Texts are read in full and split on ASCII whitespace, with A-Z lower-cased. A text shorter than one shingle yields
    a single shingle of all its words. Rows with a null id, null text or no words are never linked. Rows with the same
    id share a component. Other columns are ignored, and empty input produces an empty result.
    """
    sketches, components = _sketch_and_cluster(docs, id_col, text_col, similarity)
    labelled = _with_components(sketches.select("id", "size"), components)
    is_representative = F.col("id").eqNullSafe(F.col("component"))
    return labelled.select("id", "size", "component", is_representative).toDF(
        id_col, "n_shingles", "component_id", "kept"
    )


def drop_near_copies(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    similarity: SimilarityConfig = SimilarityConfig(),
) -> DataFrame:
    """Drop near-duplicates, returning the original rows that `find_near_duplicates` marks as `kept`."""
    _, components = _sketch_and_cluster(docs, id_col, text_col, similarity)
    return anti_join_keys(docs, components.select(F.col("id").alias(id_col)))
