"""Shared training utilities: fold assignment, bounded label sampling and hashed feature counts."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, shiftrightunsigned, xxhash64

from kinroll.llm.batches import flat_map, select_id_and_text, slice_texts, sanitize_text
from kinroll.operators.joins import broadcast_if_small


def assign_fold(n_folds: int) -> Column:
    """Assign each document a fold from the CRC-32 of its id as a string, so other tools can reproduce the split."""
    return crc32(col("doc_id").cast("string").cast("binary")) % n_folds


def hash_to_uniform(*keys: Column | str) -> Column:
    """Hash ``keys`` to a deterministic pseudorandom number strictly between 0 and 1."""
    return (shiftrightunsigned(xxhash64(*keys), 12) + 0.5) / float(1 << 52)


def sample_by_hash(df: DataFrame, size: int, *keys: str) -> DataFrame:
    """Sample about ``size`` rows (all, if there are fewer) of a materialized ``df`` by hashing its unique ``keys``."""
    return df.filter(hash_to_uniform(*keys) * df.count() < size)


def join_labels_to_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Join ``labels`` (unique by ``doc_id``) to their texts, broadcasting if small to avoid shuffling the corpus."""
    return select_id_and_text(docs).join(broadcast_if_small(labels), "doc_id")


def count_features_by_label(
    docs: DataFrame,
    label: Column,
    extract_features: Callable[[pa.Array], Iterable[np.ndarray]],
    n_buckets: int,
) -> dict[str, np.ndarray]:
    """Return the feature counts per hash bucket for each non-null value of ``label``.

    Counts are pre-aggregated within each task. At most ``n_buckets`` counts per label are collected to the driver.
    """

    def count_batch(batch: pa.RecordBatch) -> Iterator[tuple]:
        for label_value in batch["label"].unique():
            texts = batch["text"].filter(pc.equal(batch["label"], label_value))
            totals = np.zeros(n_buckets, np.int64)
            for text_slice in slice_texts(texts):
                for bucket_ids in extract_features(texts[text_slice]):
                    totals += np.bincount(bucket_ids.ravel(), minlength=n_buckets)
            nonzero_buckets = np.flatnonzero(totals)
            yield pa.repeat(label_value, len(nonzero_buckets)), nonzero_buckets, totals[
                nonzero_buckets
            ]

    labelled_df = docs.select(
        label.cast("string").alias("label"), sanitize_text()
    ).dropna()
    partial_counts_df = flat_map(
        labelled_df, count_batch, "label string, bucket int, n long"
    )
    counts_table = (
        partial_counts_df.groupBy("label", "bucket")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    counts = {}
    for label_value in sorted(counts_table["label"].unique().to_pylist()):
        label_rows = counts_table.filter(pc.equal(counts_table["label"], label_value))
        counts[label_value] = np.bincount(
            label_rows["bucket"].to_numpy(), label_rows["n"].to_numpy(), n_buckets
        )
    return counts
