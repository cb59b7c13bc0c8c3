"""Build tokenised training data from a raw corpus: filter, deduplicate, mix and encode.

Every stage is a function of `(spark, docs, sf_dir)`, where `docs` is the previous stage's output and `sf_dir` is the
directory of corpus tables. All stages except the last preserve the columns of `docs`.

All columns are nullable, and extra columns pass through unchanged regardless of their names. Text is never truncated.
Duplicate rows count as separate documents until exact deduplication. Empty input produces empty output.
"""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backhaul.llm import bpe, curriculum, exact_dedup, near_dedup, quality, queries
from backhaul.llm.corpus import build_ramp_schedules, read_corpus_table
from backhaul.scratch import materialize

# Captures the task index and the per-task file index from a Spark part file name.
_PART_FILE_PATTERN = r"^part-(\d+)-.*[-.]c(\d+)\."
_FILES_PER_TASK = 10**6


def _wrap_row_in_struct(docs: DataFrame, *columns: str) -> DataFrame:
    """Select `columns` and the full row as a `row` struct, so columns added later cannot overwrite the originals."""
    return docs.select(F.struct("*").alias("row"), *columns)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including those with no words."""
    scored_df = quality.score_quality(
        _wrap_row_in_struct(docs, "text"),
        queries.train_corpus_quality_model(spark, sf_dir),
    )
    return scored_df.where("score >= 0.5").select("row.*")


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate on whitespace-normalised text, keeping the row with the smallest ID. Null text is treated as empty."""
    return exact_dedup.drop_exact_copies(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest ID in each near-duplicate cluster. Documents with no words or no ID are always kept."""
    return near_dedup.drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return documents in training order, repeated as often as the mix samples them. Exclude those with no words."""
    return curriculum.mix_documents(
        docs, build_ramp_schedules(docs), curriculum.word_count("text")
    )


def _with_stored_order(docs: DataFrame) -> DataFrame:
    """Select each row's ID and text, with `shard` and `shard_row` sort keys that restore the write order.

    Spark numbers the part files of a sorted table in order, but does not preserve that order on read.
    """
    try:
        metadata = docs.metadataColumn("_metadata")
    except AnalysisException:
        shard, shard_row = (
            F.spark_partition_id().cast("long"),
            F.monotonically_increasing_id(),
        )
    else:
        task_index, file_index = (
            F.regexp_extract(metadata.file_name, _PART_FILE_PATTERN, group).try_cast(
                "long"
            )
            for group in (1, 2)
        )
        shard, shard_row = (
            F.coalesce(task_index * _FILES_PER_TASK + file_index, F.lit(0)),
            metadata.row_index,
        )
    return docs.select(
        "doc_id", "text", shard.alias("shard"), shard_row.alias("shard_row")
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise each row, returning `packed_ids`, the token count, and digests of the token IDs and decoded text.

    Null text is treated as empty. Sort by `shard` and `shard_row` to restore the training order.
    """
    encoded_df = bpe.pack_and_decode(_with_stored_order(docs), bpe.Vocabulary.load())
    return encoded_df.select(
        "doc_id", *queries.digest_columns(), "packed_ids", "shard", "shard_row"
    )


STAGES = [
    ("quality", keep_good_quality),
    ("exact_dedup", drop_exact_duplicates),
    ("near_dedup", drop_near_duplicates),
    ("mix", mix_sources),
    ("bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output as Parquet in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
