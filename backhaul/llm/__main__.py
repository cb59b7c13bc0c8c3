"""CLI entry point: `python -m backhaul.llm QUERY --input DIR [--output DIR]`."""

from backhaul.cli import main
from backhaul.llm import queries

QUERIES = (
    queries.document_languages,
    queries.token_digests,
    queries.toxicity_scores,
    queries.quality_scores,
    queries.nearest_embeddings,
    queries.url_verdicts,
    queries.exact_duplicates,
    queries.secret_spans,
    queries.source_mix,
    queries.near_duplicates,
    queries.benchmark_overlap,
    queries.document_manifest,
    queries.shared_openings,
)

if __name__ == "__main__":
    main(jobs={query.__name__: query for query in QUERIES})
