"""Selection of documents that resemble a target corpus by importance resampling (Xie et al., NeurIPS 2023).

Two bag-of-n-grams models are fitted, one to the target and one to the raw corpus. A document's importance
weight is the ratio of its probabilities under them. Adding Gumbel noise to the log weights and taking the
top k samples k documents without replacement in proportion to their weights.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, lit, log

from kinroll.llm.batches import add_computed_columns, select_id_and_text
from kinroll.llm.training import (
    count_features_by_label,
    join_labels_to_texts,
    sample_by_hash,
    hash_to_uniform,
)
from kinroll.llm.words import hash_ngrams, tokenize_alphanumeric
from kinroll.operators.keys import assign_ids
from kinroll.session import materialize


def _extract_hashed_features(
    texts: pa.Array, n_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bucket and text index of every unigram and bigram. Punctuation is kept, as it signals low quality."""
    words = tokenize_alphanumeric(texts, punctuation=True)
    tokens = words.hashes()
    text_indices = words.owners()
    bigrams = hash_ngrams(tokens, text_indices, range(2))
    return (np.concatenate([tokens, bigrams.hashes]) % n_buckets).astype(
        np.intp
    ), np.concatenate([text_indices, bigrams.owners])


def fit_log_ratios(
    target: DataFrame, raw: DataFrame, n_buckets: int = 1 << 16, smoothing: float = 10.0
) -> np.ndarray:
    """Return the log ratio of each bucket's probability in ``target`` to its probability in ``raw``.

    The target model is shrunk towards the raw model by ``smoothing`` pseudo-counts per bucket, so a rare
    bucket or an empty target gives a neutral log ratio.
    """

    def count_ngrams(docs: DataFrame) -> np.ndarray:
        counts_by_label = count_features_by_label(
            docs,
            lit("all"),
            lambda texts: [_extract_hashed_features(texts, n_buckets)[0]],
            n_buckets,
        )
        return counts_by_label.get("all", np.zeros(n_buckets))

    target_counts = count_ngrams(target)
    raw_counts = count_ngrams(raw)
    expected_counts = raw_counts * target_counts.sum() / max(raw_counts.sum(), 1)
    return np.log((target_counts + smoothing) / (expected_counts + smoothing))


def with_importance_weights(docs: DataFrame, log_ratios: np.ndarray) -> DataFrame:
    """Add ``log_weight``, the sum of ``log_ratios`` over the whole text. It is 0 for a text without tokens."""
    log_ratios_bc = docs.sparkSession.sparkContext.broadcast(log_ratios)

    def compute_log_weights(texts: pa.Array) -> tuple:
        buckets, text_indices = _extract_hashed_features(
            texts, len(log_ratios_bc.value)
        )
        return (np.bincount(text_indices, log_ratios_bc.value[buckets], len(texts)),)

    return add_computed_columns(docs, compute_log_weights, "log_weight double")


def importance_resample(
    docs: DataFrame, log_ratios: np.ndarray, k: int, seed: int = 0
) -> DataFrame:
    """Return ``doc_id``, ``log_weight``, ``draw`` and ``selected`` for each row of ``docs``.

    ``draw`` is the row's 1-based rank when sampling without replacement; the first ``k`` rows are
    selected, or all if there are fewer. The noise is a hash of the id and ``seed``, so duplicate rows get
    consecutive ranks. Ranking uses a range-partitioned sort, so ``k`` can be any fraction of the corpus.
    """
    weights = materialize(
        with_importance_weights(select_id_and_text(docs), log_ratios).drop("text")
    )
    gumbel_noise = -log(-log(hash_to_uniform(lit(seed), "doc_id")))
    ranked = assign_ids(
        weights, "draw", [(col("log_weight") + gumbel_noise).desc(), "doc_id"]
    ).rows
    return ranked.select(
        "doc_id", "log_weight", "draw", (col("draw") <= k).alias("selected")
    )


def resample_by_quality(
    docs: DataFrame, labels: DataFrame, max_examples: int = 100_000, seed: int = 0
) -> DataFrame:
    """Resample ``docs`` towards those marked good in ``labels`` (``doc_id``, ``quality``); see ``importance_resample``.

    The target is a sample of about ``max_examples`` good documents, and the raw model is fitted on all documents.
    The fraction selected matches the fraction labelled good. Null labels are ignored, an id with conflicting labels
    is not good, and all documents are selected if there are no labels.
    """
    valid_labels = labels.select("doc_id", col("quality").cast("boolean")).dropna()
    valid_labels = materialize(
        valid_labels.groupBy("doc_id").agg(F.min("quality").alias("good"))
    )
    good_fraction = valid_labels.agg(
        coalesce(avg(col("good").cast("int")), lit(1.0))
    ).first()[0]
    target = join_labels_to_texts(
        docs, sample_by_hash(valid_labels.filter("good"), max_examples, "doc_id")
    )
    return importance_resample(
        docs, fit_log_ratios(target, docs), round(good_fraction * docs.count()), seed
    )
