"""Finding personal data by weak supervision (Ratner et al., NeurIPS 2016), without any labelled example.

Patterns propose spans, and regex, gazetteer and context labelers vote on each. Expectation-maximisation
estimates every labeler's reliability from how the votes agree over the whole corpus (Dawid and Skene, 1979).
The resulting soft labels train a logistic regression that also sees a span's shape and neighbouring words,
and so decides spans on which the labelers are silent.

Training and applying are one pass each and shuffle no text. Only counts of vote patterns and a bounded sample
of feature rows are collected.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from kinroll.llm.batches import (
    add_computed_columns,
    flat_map,
    slice_texts,
    sanitize_text,
)
from kinroll.llm.labelers import KINDS, LABELERS, Span, find_spans
from kinroll.llm.training import sample_by_hash
from kinroll.operators.reshape import alias_columns
from kinroll.session import materialize

# Patterns are compiled anew for each slice, so slices are larger than usual.
_SLICE_BYTES = 1 << 20
_BUCKETS = 1 << 16
_FEATURES = 6
_EPOCHS = 100
_SHAPE_RUN_PATTERN = regex.compile(r"(?P<A>\p{Lu}+)|(?P<a>\p{L}+)|(?P<d>\p{N}+)")
_SPANS_SCHEMA = "spans array<struct<kind: string, start: long, end: long, base: boolean, probability: double>>"

# Before the corpus is seen, each labeler is taken to have been right in 16 of 20 votes.
_PRIOR_RIGHT, _PRIOR_VOTES = 16, 20


class SpanClassifier(NamedTuple):
    """Each labeler's estimated reliability, and the regression's weights for the votes and the hashed features."""

    reliabilities: dict[str, float]
    vote_weights: np.ndarray
    feature_weights: np.ndarray

    def probabilities(self, votes: np.ndarray, features: np.ndarray) -> np.ndarray:
        return _sigmoid(
            votes @ self.vote_weights + self.feature_weights[features].sum(axis=1)
        )


def train_span_classifier(
    docs: DataFrame, max_examples: int = 100_000
) -> SpanClassifier:
    """Estimate reliabilities from all proposed spans, and fit the classifier on about ``max_examples`` distinct ones.

    A corpus without any leaves a vote of equally reliable labelers.
    """

    def describe(batch: pa.RecordBatch) -> Iterator[tuple]:
        for part in slice_texts(batch["text"], _SLICE_BYTES):
            spans = [span for _, span in find_spans(batch["text"][part])]
            votes, features = _featurize_spans(spans)
            yield votes.tolist(), features.tolist(), [
                crc32(span.value.encode()) for span in spans
            ]

    described = flat_map(
        docs.select(sanitize_text()),
        describe,
        "votes array<int>, features array<int>, value long",
    )
    # The classifier weighs a description by its different values, so that copies of one text count once.
    sizes = alias_columns(count=count("*"), values=count_distinct("value"))
    examples = materialize(described.groupBy("votes", "features").agg(*sizes))
    patterns = examples.groupBy("votes").agg(F.sum("count").alias("count")).toArrow()
    reliabilities = estimate_reliabilities(
        _to_matrix(patterns["votes"], len(LABELERS)), patterns["count"].to_numpy()
    )

    sample = sample_by_hash(examples, max_examples, "votes", "features").toArrow()
    votes = _to_matrix(sample["votes"], len(LABELERS))
    features = _to_matrix(sample["features"], _FEATURES)
    order = np.lexsort(np.column_stack([votes, features]).T)
    trust = np.log(reliabilities / (1 - reliabilities))
    weights = _fit_logistic_regression(
        votes[order], features[order], sample["values"].to_numpy()[order], trust
    )
    return SpanClassifier(
        {
            labeler.__name__: float(value)
            for labeler, value in zip(LABELERS, reliabilities)
        },
        *weights,
    )


def estimate_reliabilities(
    votes: np.ndarray, counts: np.ndarray, iterations: int = 200
) -> np.ndarray:
    """The chance that each labeler is right when it votes, given how often each row of ``votes`` occurs."""
    reliabilities = np.full(votes.shape[1], _PRIOR_RIGHT / _PRIOR_VOTES)
    for _ in range(iterations):
        personal = _sigmoid(votes @ np.log(reliabilities / (1 - reliabilities)))
        right = (counts * personal) @ (votes > 0) + (counts * (1 - personal)) @ (
            votes < 0
        )
        # The bounds keep each labeler better than chance, and none beyond being outvoted.
        reliabilities = np.clip(
            (right + _PRIOR_RIGHT) / (counts @ (votes != 0) + _PRIOR_VOTES), 0.55, 0.99
        )
    return reliabilities


def find_personal_data(
    docs: DataFrame, classifier: SpanClassifier, threshold: float = 0.7
) -> DataFrame:
    """Add ``spans``, by start and then kind, and ``redacted``, the text with each replaced by its ``[KIND]``.

    A span has a ``kind``, code points ``start`` to ``end`` (exclusive) and the classifier's ``probability``.
    Well-formed emails, IP addresses, card numbers and international phone numbers are ``base`` spans, which are
    always kept and may overlap. Any other is added if it reaches ``threshold`` and lies within no kept span.
    A null text has no spans and stays null.
    """
    reliabilities = classifier.reliabilities
    weights = docs.sparkSession.sparkContext.broadcast(classifier[1:])

    def find(texts: pa.Array, is_null: pa.Array) -> tuple:
        proposed = list(find_spans(texts))
        chances = SpanClassifier(reliabilities, *weights.value).probabilities(
            *_featurize_spans([s for _, s in proposed])
        )
        accepted = defaultdict(list)
        for (row, span), chance in zip(proposed, chances.tolist()):
            if span.is_base() or chance >= threshold:
                accepted[row].append(
                    (span.kind, span.start, span.end, span.is_base(), chance)
                )
        spans = [_drop_nested_spans(accepted.get(row, [])) for row in range(len(texts))]
        rows = zip(texts.to_pylist(), spans, is_null.to_pylist())
        return spans, [
            None if null else _redact_spans(text, found) for text, found, null in rows
        ]

    inputs = sanitize_text(), col("text").isNull()
    return add_computed_columns(
        docs,
        find,
        f"{_SPANS_SCHEMA}, redacted string",
        *inputs,
        slice_bytes=_SLICE_BYTES,
    )


def _featurize_spans(spans: list[Span]) -> tuple[np.ndarray, np.ndarray]:
    """Each span's votes, and the buckets of its features."""
    votes, features = [], []
    for span in spans:
        shape = _SHAPE_RUN_PATTERN.sub(lambda run: run.lastgroup, span.value)[:12]
        neighbours = (
            span.words_before()[-1:],
            span.after.lower().split()[:1],
            span.before[-1:] + span.after[:1],
        )
        traits = (None, shape, min(len(span.value), 64), *neighbours)
        votes.append([labeler(span) for labeler in LABELERS])
        features.append(
            [
                crc32(f"{span.kind} {n} {trait}".encode()) % _BUCKETS
                for n, trait in enumerate(traits)
            ]
        )
    return np.array(votes, int).reshape(-1, len(LABELERS)), np.array(
        features, int
    ).reshape(-1, _FEATURES)


def _fit_logistic_regression(
    votes: np.ndarray, features: np.ndarray, mass: np.ndarray, trust: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Logistic regression, by AdaGrad, on the soft labels that the votes give with the weights ``trust``.

    Each epoch hides a different half of the votes, or the regression would only copy them. Features are
    penalised towards 0 and vote weights towards ``trust``, which is therefore what an unfamiliar span gets.
    """
    voted = votes.any(axis=1)
    votes = votes[voted]
    features = features[voted]
    mass = mass[voted]
    labels = _sigmoid(votes @ trust)
    random = np.random.default_rng(0)
    start = np.append(trust, np.zeros(_BUCKETS))
    penalty = np.append(
        np.full(len(trust), 1 + mass.sum()), np.full(_BUCKETS, 10 + 0.02 * mass.sum())
    )
    weights = start.copy()
    squares = np.ones(len(start))
    for _ in range(_EPOCHS):
        shown = votes * (random.random(votes.shape) < 0.5)
        logits = shown @ weights[: len(trust)] + weights[len(trust) :][features].sum(
            axis=1
        )
        errors = mass * (_sigmoid(logits) - labels)
        gradient = np.append(
            errors @ shown,
            np.bincount(features.ravel(), np.repeat(errors, _FEATURES), _BUCKETS),
        )
        gradient += penalty * (weights - start)
        squares += gradient**2
        weights -= 0.2 * gradient / np.sqrt(squares)
    return weights[: len(trust)], weights[len(trust) :]


def _drop_nested_spans(spans: list[tuple]) -> list[tuple]:
    kept, reach = [], 0
    for span in sorted(spans, key=lambda span: (span[1], -span[2], not span[3])):
        if span[3] or span[2] > reach:
            kept.append(span)
            reach = max(reach, span[2])
    return sorted(kept, key=lambda span: (span[1], KINDS.index(span[0])))


def _redact_spans(text: str, spans: list[tuple]) -> str:
    parts, done = [], 0
    for kind, start, end, *_ in spans:
        if start >= done:
            parts += [text[done:start], f"[{kind.upper()}]"]
        done = max(done, end)
    return "".join(parts) + text[done:]


def _to_matrix(rows: pa.ChunkedArray, width: int) -> np.ndarray:
    return rows.combine_chunks().flatten().to_numpy().reshape(-1, width)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
