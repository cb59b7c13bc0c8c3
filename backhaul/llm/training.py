"""Deterministic, size-limited sampling of labelled documents for classifier training."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backhaul.llm.batches import text_of
from backhaul.scratch import checkpoint

_ROW_BYTES = 32


def sample_labelled_documents(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_documents: int,
    max_bytes: int,
    id_col: str,
    text_col: str,
) -> tuple[pa.Array, np.ndarray]:
    """Sample full texts and their binary labels. Each class gets at most half of `max_documents` and `max_bytes`.

    Documents are sampled by a hash of their id, so the result is independent of partitioning and row order, and
    no text is shuffled. Null ids, labels other than 0 and 1, and ids with conflicting labels are excluded.
    """
    doc_id = F.col(id_col).alias("id")
    label = F.col(label_col).cast("double").alias("label")
    mean_labels = checkpoint(
        labels.select(doc_id, label)
        .where("label IN (0, 1)")
        .groupBy("id")
        .agg(F.avg("label").alias("label"))
        .join(docs.select(doc_id).distinct(), "id", "left_semi")
    )
    sort_keys = [F.xxhash64("id"), "id"]
    negatives, positives = (
        mean_labels.where(F.col("label") == value)
        .orderBy(*sort_keys)
        .limit(max_documents // 2)
        for value in (0, 1)
    )
    candidates = checkpoint(
        docs.select(doc_id, text_of(text_col).alias("text")).join(
            F.broadcast(negatives.union(positives)), "id"
        )
    )

    doc_sizes = candidates.groupBy("id", "label").agg(
        F.sum(F.octet_length("text") + _ROW_BYTES)
    )
    remaining_bytes = [max_bytes // 2] * 2
    selected_ids = []
    for candidate_id, label_value, size in (
        doc_sizes.orderBy(*sort_keys).limit(max_documents).collect()
    ):
        if size <= remaining_bytes[int(label_value)]:
            remaining_bytes[int(label_value)] -= size
            selected_ids.append(candidate_id)
    if not selected_ids:
        return pa.array([], pa.string()), np.zeros(0, bool)
    selected_ids_df = docs.sparkSession.createDataFrame(pa.table({"id": selected_ids}))
    sample = (
        candidates.join(F.broadcast(selected_ids_df), "id")
        .toArrow()
        .sort_by([("id", "ascending"), ("text", "ascending")])
    )
    return sample["text"].combine_chunks(), sample["label"].to_numpy() == 1
