"""Labelled examples for the classifiers: a deterministic holdout split and a size-limited training sample."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    xxhash64,
)

from quantloom.llm.batches import sanitize_text
from quantloom.runtime import checkpointed


@dataclass(frozen=True)
class SampleLimits:
    """Per-class limits on the training data collected to fit a binary classifier."""

    rows: int = 4000
    text_bytes: int = 16 << 20


def in_fold(doc_id: Column, fold: int, n_folds: int) -> Column:
    """Return whether the CRC-32 of the id as a string, modulo ``n_folds``, equals ``fold``. Null ids are in no fold."""
    return coalesce(
        crc32(doc_id.cast("string").cast("binary")) % n_folds == fold, lit(False)
    )


def collect_training_sample(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    limits: SampleLimits,
    id_col: str,
    text_col: str,
) -> tuple[pa.Array, np.ndarray]:
    """Collect full texts and their labels, sampled by id hash so the result is stable across runs and partitionings.

    Rows with a null id or a label other than 0 or 1 are ignored. Texts are deduplicated within each label.
    """
    labelled_ids = labels.select(
        labels[id_col].alias("id"), labels[label_col].try_cast("int").alias("label")
    )
    labelled_ids, id_hash = labelled_ids.dropna().distinct(), xxhash64("id")
    negatives, positives = (
        labelled_ids.where(col("label") == label).orderBy(id_hash).limit(limits.rows)
        for label in (0, 1)
    )
    candidates = checkpointed(
        docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
        .join(broadcast(negatives.union(positives)), "id")
        .groupBy("label", sanitize_text(col("text")).alias("text"))
        .agg(F.min(xxhash64("id", "text")).alias("draw"))
        .where(octet_length("text") <= limits.text_bytes)
        .coalesce(docs.sparkSession.sparkContext.defaultParallelism)
    )

    within_limits = lit(False)
    for label in (0, 1):
        class_df = candidates.where(col("label") == label).select(
            "draw", octet_length("text")
        )
        hashes, byte_sizes = (
            np.array(class_df.orderBy("draw").take(limits.rows), np.int64)
            .reshape(-1, 2)
            .T
        )
        selected_hashes = hashes[np.cumsum(byte_sizes) <= limits.text_bytes]
        if len(selected_hashes):
            within_limits |= (col("label") == label) & (
                col("draw") <= selected_hashes[-1].item()
            )
    sample = (
        candidates.where(within_limits)
        .toArrow()
        .sort_by([("draw", "ascending"), ("label", "ascending")])
    )
    return sample["text"].combine_chunks(), sample["label"].to_numpy()


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
