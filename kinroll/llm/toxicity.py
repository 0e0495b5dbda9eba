"""Detect toxic passages as maximum-scoring segments of token log-odds.

Words that are significantly more frequent in toxic documents are scored by their log-odds under an informative
Dirichlet prior (Monroe, Colaresi and Quinn, 2008); all other words share one small negative score. A linear scan
finds every maximal segment (Ruzzo and Tompa, 1999). In clean text of n words, about K n exp(-lambda S) segments
reach a score S by chance (Karlin and Altschul, 1990), so a long document needs more evidence than a short one.
This distribution, and the logistic link from a document's evidence to a probability, are fitted on out-of-fold
scores.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from math import log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    col,
    count,
    exp,
    explode,
    expm1,
    greatest,
    lit,
    log1p,
    pmod,
    struct,
    transform,
    when,
    zeroifnull,
)

from kinroll.llm.batches import (
    add_computed_columns,
    flat_map,
    quoted_columns_except,
    slice_texts,
    sanitize_text,
)
from kinroll.llm.minhash import Banding, with_band_hashes
from kinroll.llm.training import join_labels_to_texts, sample_by_hash
from kinroll.llm.words import Words, tokenize_alphanumeric, combine_hashes
from kinroll.operators.reshape import union_by_name
from kinroll.session import materialize

_FOLDS = 5
_MIN_RATIO = 3
_NEAR_DUPLICATE_BANDING = Banding(bands=12, rows=6)
_SEGMENTS_SCHEMA = (
    "n_words long, passages array<struct<start: long, end: long, log_odds: double>>"
)

# Out-of-vocabulary words fall back to a prefix of this length, which covers other forms of a known word.
_STEM_BYTES = 6


class Lexicon(NamedTuple):
    """Log-odds for ``terms`` (word and stem hashes), with a ``background`` score for all other words."""

    terms: np.ndarray
    log_odds: np.ndarray
    background: float


class ToxicityModel(NamedTuple):
    """A lexicon, the extreme-value parameters ``scale`` (lambda) and ``log_rate`` (log K), and a logistic link."""

    lexicon: Lexicon
    scale: float
    log_rate: float
    intercept: float = 0.0
    slope: float = 0.0


class _TermCounts(NamedTuple):
    """Terms, their stems' row indices (or -1), document frequencies by fold and class, and totals over all words."""

    terms: np.ndarray
    stem_rows: np.ndarray
    counts: np.ndarray
    totals: np.ndarray


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 100_000,
    max_terms: int = 100_000,
    prior_words: float = 500.0,
    min_llr: float = 9.0,
) -> ToxicityModel:
    """Train on a sample of about ``max_examples`` rows of ``labels`` (``doc_id``, ``toxic``) and their texts.

    Null labels are ignored, an id with conflicting labels is toxic, and near-duplicates count once. The
    lexicon keeps up to ``max_terms`` terms with the highest log-likelihood ratio (LLR) against the null
    hypothesis of equal frequency in both classes, provided it is at least ``min_llr``. The prior has the weight
    of ``prior_words`` words from the pooled classes. Without toxic examples, every text gets the same low score.
    """
    labels_df = labels.select("doc_id", col("toxic").cast("boolean")).dropna()
    labels_df = sample_by_hash(
        materialize(labels_df.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))),
        max_examples,
        "doc_id",
    )
    deduplicated_df = materialize(
        _drop_near_duplicate_examples(join_labels_to_texts(docs, labels_df))
    )
    examples_df = join_labels_to_texts(docs, deduplicated_df).withColumn(
        "fold", pmod(F.hash("doc_id"), lit(_FOLDS))
    )

    term_counts = _count_terms(examples_df, max_terms, min_llr / 2)
    # Build one lexicon per held-out fold, plus a final one from all folds.
    lexicons = [
        _build_lexicon(term_counts, np.arange(_FOLDS) != fold, prior_words, min_llr)
        for fold in range(_FOLDS + 1)
    ]
    scored_df = materialize(
        _with_scored_segments(examples_df, lexicons, col("fold")).select(
            "toxic", "n_words", "passages"
        )
    )
    model = ToxicityModel(
        lexicons[-1], *_fit_extreme_value_distribution(scored_df.filter("NOT toxic"))
    )
    histogram_df = (
        _with_evidence(scored_df, model)
        .groupBy(F.round("evidence", 2), col("toxic").cast("int"))
        .count()
    )
    intercept, slope = _fit_logistic_link(
        np.array(sorted(histogram_df.collect()), float).reshape(-1, 3)
    )
    return model._replace(intercept=intercept, slope=slope)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, significance: float = 0.05
) -> DataFrame:
    """Add ``score``, the probability that the document is toxic, and its significant ``passages``.

    Each passage has code point offsets ``start`` and ``end`` (exclusive), ``log_odds``, and ``e_value``: the
    expected number of passages scoring at least as high in a clean text of the same length. Only passages with
    an ``e_value`` of at most ``significance`` are returned. Texts with no lexicon terms, including empty texts,
    get no passages and the lowest score.
    """
    wrapped_df = docs.select(
        struct(*quoted_columns_except(docs, "score", "passages")).alias("row"),
        sanitize_text(),
    )
    scored_df = _with_evidence(
        _with_scored_segments(wrapped_df, [model.lexicon], lit(0)), model
    )
    return scored_df.select(
        "row.*",
        (1 / (1 + exp(-model.intercept - model.slope * col("evidence")))).alias(
            "score"
        ),
        F.filter(
            transform(
                "passages",
                lambda passage: passage.withField(
                    "e_value", exp(_log_e_value(passage, model))
                ),
            ),
            lambda passage: passage["e_value"] <= significance,
        ).alias("passages"),
    )


def find_maximal_segments(
    lows: list[float], highs: list[float]
) -> list[tuple[int, int, float]]:
    """Return all maximal-scoring segments as (first index, last index, score), in linear time.

    The inputs have one entry per positive score: the cumulative sum of all scores just before it (``lows``)
    and just after it (``highs``).
    """
    segments: list[tuple[int, int, int]] = []
    for last, high in enumerate(highs):
        first, prev_idx = last, len(segments) - 1
        while True:
            while prev_idx >= 0 and lows[segments[prev_idx][0]] >= lows[first]:
                prev_idx = segments[prev_idx][2]
            if prev_idx < 0 or highs[segments[prev_idx][1]] >= high:
                break
            first, _, back_pointer = segments[prev_idx]
            del segments[prev_idx:]
            prev_idx = back_pointer
        segments.append((first, last, prev_idx))
    return [(first, last, highs[last] - lows[first]) for first, last, _ in segments]


def _drop_near_duplicate_examples(examples_df: DataFrame) -> DataFrame:
    """Return the labels of examples that have the smallest id of their class in all of their LSH bands.

    Near-duplicates would otherwise make any rare word look significant.
    """
    bands_df = with_band_hashes(examples_df, 3, _NEAR_DUPLICATE_BANDING).select(
        "doc_id", "toxic", explode("bands").alias("band")
    )
    min_id_counts_df = (
        bands_df.groupBy("toxic", "band")
        .agg(F.min("doc_id").alias("doc_id"))
        .groupBy("doc_id", "toxic")
        .count()
    )
    return min_id_counts_df.filter(col("count") == _NEAR_DUPLICATE_BANDING.bands).drop(
        "count"
    )


def _hash_words_and_stems(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of each word and of its stem."""
    return (
        words.hashes(),
        ~words._replace(
            ends=np.minimum(words.ends, words.starts + _STEM_BYTES)
        ).hashes(),
    )


def _count_terms(examples_df: DataFrame, max_terms: int, min_llr: float) -> _TermCounts:
    """Compute document frequencies, collecting only the candidate toxic words and stems to the driver."""

    def count_batch(batch: pa.RecordBatch) -> Iterator[tuple]:
        cell_idx = 2 * batch["fold"].to_numpy() + batch["toxic"].to_numpy(
            zero_copy_only=False
        )
        for text_slice in slice_texts(batch["text"], 1 << 22):
            words = tokenize_alphanumeric(batch["text"][text_slice])
            (terms, stems), text_idx = _hash_words_and_stems(words), words.owners()
            unique_idx = np.unique(combine_hashes(terms, text_idx), return_index=True)[
                1
            ]
            terms, first_idx, term_idx = np.unique(
                terms[unique_idx], return_index=True, return_inverse=True
            )
            counts = np.bincount(
                term_idx * len(count_cols) + cell_idx[text_slice][text_idx[unique_idx]],
                minlength=len(terms) * len(count_cols),
            )
            yield terms.view(np.int64), stems[unique_idx[first_idx]].view(
                np.int64
            ), *counts.reshape(-1, len(count_cols)).T

    count_cols = [f"n{cell}" for cell in range(2 * _FOLDS)]
    sum_exprs = [zeroifnull(F.sum(name)).alias(name) for name in count_cols]
    partial_counts_df = flat_map(
        examples_df,
        count_batch,
        ", ".join(f"{name} long" for name in ("term", "stem", *count_cols)),
    )
    word_counts_df = materialize(
        partial_counts_df.groupBy("term", "stem").agg(*sum_exprs)
    )
    term_counts_df = union_by_name(
        [
            word_counts_df,
            word_counts_df.groupBy(col("stem").alias("term")).agg(*sum_exprs),
        ]
    ).fillna(0)
    totals = np.array(word_counts_df.agg(*sum_exprs).first(), float).reshape(_FOLDS, 2)

    toxic_rate = float((totals[:, 1].sum() + 1) / (totals.sum() + 2))
    n_clean, n_toxic = (sum(map(col, count_cols[label::2])) for label in (0, 1))
    class_counts = (n_clean, (1 - toxic_rate) * (n_clean + n_toxic)), (
        n_toxic,
        toxic_rate * (n_clean + n_toxic),
    )
    llr = sum(
        observed * F.log(greatest(observed, lit(1)) / expected)
        for observed, expected in class_counts
    )
    candidates_df = term_counts_df.filter(
        (n_toxic > toxic_rate * (n_clean + n_toxic)) & (llr >= min_llr)
    )
    top_terms = candidates_df.orderBy(llr.desc(), "term").limit(max_terms).toArrow()
    cell_counts = np.column_stack(
        [top_terms[name].to_numpy() for name in count_cols]
    ).reshape(-1, _FOLDS, 2)
    stem_rows = (
        pc.index_in(top_terms["stem"], top_terms["term"].combine_chunks())
        .fill_null(-1)
        .to_numpy()
    )
    return _TermCounts(
        top_terms["term"].to_numpy().view(np.uint64), stem_rows, cell_counts, totals
    )


def _build_lexicon(
    term_counts: _TermCounts, fold_mask: np.ndarray, prior_words: float, min_llr: float
) -> Lexicon:
    totals = term_counts.totals[fold_mask].sum(axis=0) + 1

    def score_terms(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each term's smoothed probability per class and the indices of the toxic terms."""
        pooled_probs = counts.sum(axis=1, keepdims=True) / totals.sum()
        llr = (
            counts
            * np.log(np.maximum(counts, 1) / np.maximum(pooled_probs * totals, 1e-9))
        ).sum(axis=1)
        probs = (counts + prior_words * pooled_probs + 0.5) / (totals + prior_words + 1)
        return probs, np.flatnonzero(
            (llr >= min_llr) & (probs[:, 1] >= _MIN_RATIO * probs[:, 0])
        )

    counts = term_counts.counts[:, fold_mask].sum(axis=1)
    # Stems are only a fallback for out-of-vocabulary words, so exclude lexicon words from their counts.
    toxic_word_idx = np.intersect1d(
        score_terms(counts)[1], np.flatnonzero(term_counts.stem_rows >= 0)
    )
    np.subtract.at(
        counts, term_counts.stem_rows[toxic_word_idx], counts[toxic_word_idx]
    )
    probs, toxic_idx = score_terms(counts)
    odds = probs[toxic_idx] / (1 - probs[toxic_idx])
    background_probs = np.maximum(1 - probs[toxic_idx].sum(axis=0), 0.01)
    return Lexicon(
        term_counts.terms[toxic_idx],
        np.log(odds[:, 1] / odds[:, 0]),
        log(background_probs[1] / background_probs[0]),
    )


def _with_scored_segments(
    df: DataFrame, lexicons: list[Lexicon], lexicon_idx_col: Column
) -> DataFrame:
    """Add ``n_words`` and ``passages`` (all maximal segments), using the lexicon selected by ``lexicon_idx_col``."""
    terms = np.unique(np.concatenate([lexicon.terms for lexicon in lexicons]))
    score_table = np.zeros((len(lexicons), len(terms) + 1))
    for row, lexicon in zip(score_table, lexicons):
        row[np.searchsorted(terms, lexicon.terms)] = lexicon.log_odds
    lexicons_bc = df.sparkSession.sparkContext.broadcast(
        (terms, score_table, np.array([x.background for x in lexicons]))
    )

    def score_segments(texts: pa.Array, text_lexicon_idx: pa.Array) -> tuple:
        terms, score_table, backgrounds = lexicons_bc.value
        words = tokenize_alphanumeric(texts)
        text_idx = words.owners()
        lexicon_idx = text_lexicon_idx.to_numpy()[text_idx]
        term_indices = (
            pc.index_in(pa.array(hashes), pa.array(terms)).fill_null(-1).to_numpy()
            for hashes in _hash_words_and_stems(words)
        )
        word_scores, stem_scores = (
            score_table[lexicon_idx, term_idx] for term_idx in term_indices
        )
        scores = np.where(word_scores > 0, word_scores, stem_scores)
        hits = np.flatnonzero(scores > 0)
        starts, ends = (
            words.code_points(byte_offsets[hits], text_idx[hits]).tolist()
            for byte_offsets in (words.starts, words.ends)
        )

        passages = [[] for _ in range(len(texts))]
        for begin, stop in pairwise(
            [*np.unique(text_idx[hits], return_index=True)[1], len(hits)]
        ):
            text_hits = hits[begin:stop]
            row_idx = text_idx[hits[begin]]
            highs = np.cumsum(scores[text_hits]) + backgrounds[
                lexicon_idx[text_hits]
            ] * (text_hits - text_hits[0] - np.arange(len(text_hits)))
            segments = find_maximal_segments(
                (highs - scores[text_hits]).tolist(), highs.tolist()
            )
            passages[row_idx] = [
                (starts[begin + first], ends[begin + last], total)
                for first, last, total in segments
            ]
        return words.counts(), passages

    return add_computed_columns(
        df, score_segments, _SEGMENTS_SCHEMA, "text", lexicon_idx_col
    )


def _fit_extreme_value_distribution(clean_df: DataFrame) -> tuple[float, float]:
    """Estimate lambda and log K by peaks over threshold, using the mean clean segment score as the threshold.

    Lambda is capped at 1, its value for exact log-odds, since estimation error only makes the tail heavier. A
    pseudocount of one peak keeps both estimates defined when the clean texts have no peaks.
    """
    segments_df = clean_df.select(
        explode("passages.log_odds").alias("score")
    ).selectExpr("CAST(score AS DECIMAL(20, 6))")
    threshold = float(segments_df.agg(avg("score")).first()[0] or 0)
    n_peaks, peak_sum = (
        segments_df.filter(col("score") >= threshold)
        .agg(count("*"), F.sum("score"))
        .first()
    )
    scale = min((n_peaks + 1) / (float(peak_sum or 0) - n_peaks * threshold + 1), 1.0)
    return scale, scale * threshold + log(
        (n_peaks + 1) / ((clean_df.agg(F.sum("n_words")).first()[0] or 0) + 1)
    )


def _log_e_value(passage: Column, model: ToxicityModel) -> Column:
    return model.log_rate + F.log("n_words") - model.scale * passage["log_odds"]


def _with_evidence(scored_df: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``evidence``: log1p of the sum of the passages' negative log p-values."""

    def neg_log_p_value(passage: Column) -> Column:
        log_e = _log_e_value(passage, model)
        return when(log_e < -20, -log_e).otherwise(-F.log(-expm1(-exp(log_e))))

    total = aggregate(
        "passages", lit(0.0), lambda acc, passage: acc + neg_log_p_value(passage)
    )
    return scored_df.withColumn("evidence", log1p(total))


def _fit_logistic_link(histogram: np.ndarray) -> tuple[float, float]:
    """Fit the intercept and slope to (evidence, label, count) rows, using Newton's method with a weak prior."""
    features = np.column_stack([np.ones(len(histogram)), histogram[:, 0]])
    labels = histogram[:, 1]
    counts = histogram[:, 2]
    prior, precision = np.array([-3.0, 2.0]), 0.1
    weights = np.zeros(2)
    for _ in range(200):
        probs = 1 / (1 + np.exp(-features @ weights))
        gradient = features.T @ (counts * (labels - probs)) - precision * (
            weights - prior
        )
        hessian = features.T * (
            counts * probs * (1 - probs)
        ) @ features + precision * np.eye(2)
        weights += 0.5 * np.linalg.solve(hessian, gradient)
    return float(weights[0]), float(max(weights[1], 0))
