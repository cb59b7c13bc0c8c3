"""Queries that apply each operator to its full input table. Each query takes `(spark, data_dir)`.

Where a result can be expressed in SQL, the tests compare it with the DuckDB reference query in `sql/<query>.sql`.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from backhaul.llm import (
    bpe,
    curriculum,
    decontamination,
    exact_dedup,
    language,
    merkle,
    near_dedup,
    neighbours,
    prefix_trie,
    quality,
    secrets,
    toxicity,
    urls,
)
from backhaul.llm.corpus import (
    in_fold,
    build_ramp_schedules,
    read_corpus_table,
    read_documents,
)
from backhaul.scratch import checkpoint, resolve_output_folder

DOCUMENT_CONTENT_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")

URL_RULES = (
    urls.Rule("block", "net", "/"),
    urls.Rule("allow", "example.net", "/en/"),
    urls.Rule("block", "example.com", "/de/"),
    urls.Rule("allow", "org", "/fr/"),
)

# URLs containing one of these words are labelled as bad when learning path templates.
SPAM_WORDS = (
    "adult",
    "bets",
    "betting",
    "casino",
    "escort",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "xxx",
)


def _select_predictions(scored: DataFrame, held_out: Column) -> DataFrame:
    predicted = (F.col("score") >= 0.5).cast("int")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(2, 4)
    predictions = language.identify_languages(
        docs, language.fit_language_model(docs.where(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def token_digests(
    spark: SparkSession, data_dir: str, *, vocabulary: str | None = None
) -> DataFrame:
    """Encode and decode each document; return its token count and the SHA-256 of its token ids and decoded text."""
    tokenized = bpe.pack_and_decode(
        read_documents(spark, data_dir), bpe.Vocabulary.load(vocabulary)
    )
    return tokenized.select("doc_id", *digest_columns())


def digest_columns() -> list[Column]:
    """Derive `n_tokens`, `ids_sha256` and `decoded_sha256` from the columns added by `bpe.pack_and_decode`."""
    return [
        F.expr("length(packed_ids) div 4").alias("n_tokens"),
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    ]


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, holding out a fifth of the labels from training."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(0, 5)
    model = toxicity.fit_toxicity_model(
        docs, read_corpus_table(spark, data_dir, "labels").where(~held_out)
    )
    return _select_predictions(toxicity.score_toxicity(docs, model), held_out)


def train_corpus_quality_model(
    spark: SparkSession, data_dir: str
) -> quality.QualityModel:
    """Train a quality model on the corpus, holding out a third of the labels."""
    labels = read_corpus_table(spark, data_dir, "labels").where(~in_fold(1, 3))
    return quality.fit_quality_model(
        read_corpus_table(spark, data_dir, "documents"), labels
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for quality, holding out a third of the labels from training."""
    scored = quality.score_quality(
        read_documents(spark, data_dir), train_corpus_quality_model(spark, data_dir)
    )
    return _select_predictions(scored, in_fold(1, 3))


def nearest_embeddings(spark: SparkSession, data_dir: str, *, k: int = 20) -> DataFrame:
    """Find the top `k` other embeddings by inner product for each embedding whose id is divisible by 20.

    Components are first quantized to floor(64 * x), so that scores are exact integers.
    """
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", neighbours.quantize(F.col("embedding"), 64).alias("vector")
    )
    matches = neighbours.top_k_join(vectors.where("vec_id % 20 = 0"), vectors, k)
    return matches.withColumnRenamed("match_id", "vec_id")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL using the longest matching rule, falling back to its path template.

    Pages are unlabelled, so a URL is labelled as bad if a rule blocks it or it contains a spam word.
    """
    has_spam_word = F.col("url").rlike(
        f"(?i)(?<![a-z])({'|'.join(SPAM_WORDS)})(?![a-z])"
    )
    classified = urls.classify_urls(
        read_corpus_table(spark, data_dir, "pages"), URL_RULES, has_spam_word
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "template", "purity"
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose texts are identical after whitespace normalization, and flag the one to keep per group."""
    duplicate_groups = exact_dedup.find_exact_duplicates(
        read_documents(spark, data_dir)
    )
    return duplicate_groups.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as `kind:start:end`, with counts and a digest of the regex pattern matches."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    kinds = [pattern.kind for pattern in secrets.PATTERNS]
    return secrets.find_secrets(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a data mix the size of the corpus; return each document's sampled word count and first training step."""
    docs = read_documents(spark, data_dir)
    doc_sizes = checkpoint(
        docs.select("doc_id", "source", curriculum.word_count("text").alias("size"))
    )
    mix_plan = checkpoint(
        curriculum.plan_mix(doc_sizes, build_ramp_schedules(doc_sizes)).withColumn(
            "copies", F.size("positions")
        )
    )
    first_copies = curriculum.expand_to_training_order(
        mix_plan, step_col="first_step"
    ).where("epoch = 0")
    all_docs = first_copies.unionByName(
        mix_plan.where("copies = 0"), allowMissingColumns=True
    )
    return all_docs.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "first_step",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using a Jaccard similarity threshold of 0.75 over five-word shingles."""
    return near_dedup.find_near_duplicates(read_documents(spark, data_dir))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word 10-gram overlap with the benchmark: matched word count, matched items and spans."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return decontamination.find_contamination(
        read_documents(spark, data_dir), benchmark
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.array_join(
            F.transform(
                "passages", lambda span: F.concat_ws(":", span.start, span.end)
            ),
            ",",
        ).alias("spans"),
    )


def document_manifest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the documents' Merkle manifest, with one tree per source, and return each document's inclusion proof."""
    manifest_dir = f"{resolve_output_folder(spark, out_dir)}/manifest"
    merkle.build_manifest(
        read_documents(spark, data_dir), DOCUMENT_CONTENT_COLUMNS
    ).save(manifest_dir)
    return merkle.build_proofs(merkle.Manifest.load(spark, manifest_dir))


def shared_openings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct conversation prefix with its conversation count and the words that caching would save."""
    return prefix_trie.build_trie(
        read_corpus_table(spark, data_dir, "conversations")
    ).nodes
