"""Language identification by multinomial naive Bayes over hashed character n-grams.

Training aggregates n-gram counts in one pass; scoring is a second pass that broadcasts the log-probability
matrix. No text is shuffled, and the matrix has a fixed size per language.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from kinroll.llm.batches import SLICE_BYTES, add_computed_columns
from kinroll.llm.training import count_features_by_label
from kinroll.llm.words import characters_up_to, decode, odd_multipliers, to_utf8_buffers

UNDETERMINED = "und"

_SPACE_CODE_POINT = np.uint32(0x20)


class CharNgramFeatures(NamedTuple):
    """Feature extractor that hashes n-grams of 1 to ``longest`` characters into ``2 ** bits`` buckets.

    Text is lowercased, and every non-letter is normalized to a space.
    """

    longest: int = 4
    bits: int = 17

    def of(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield sparse features in bounded chunks: buckets by n-gram length and position, and each position's text index."""
        pad_width = self.longest - 1
        multipliers = odd_multipliers(self.longest)
        padded = pc.binary_join_element_wise(
            pc.utf8_lower(texts).cast(pa.string()), " " * pad_width, " "
        )
        code_points = decode(to_utf8_buffers(padded)[0])
        is_letter = np.strings.isalpha(characters_up_to(code_points.max()))
        text_indices = np.repeat(
            np.arange(len(texts), dtype=np.int32), pc.utf8_length(padded).to_numpy()
        )
        code_points = np.concatenate(
            [np.full(pad_width, _SPACE_CODE_POINT), code_points]
        )
        for start in range(0, len(text_indices), SLICE_BYTES):
            chunk = code_points[start : start + SLICE_BYTES + pad_width]
            chunk = np.where(is_letter.take(chunk), chunk, _SPACE_CODE_POINT)
            hashes = accumulate(
                chunk[pad_width - lag : len(chunk) - lag] * multiplier
                for lag, multiplier in enumerate(multipliers)
            )
            buckets = np.array(
                [values >> (32 - self.bits) for values in hashes], np.intp
            )
            yield buckets, text_indices[start : start + SLICE_BYTES]


class LanguageModel(NamedTuple):
    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probabilities: np.ndarray
    features: CharNgramFeatures


def train_language_model(
    docs: DataFrame,
    features: CharNgramFeatures = CharNgramFeatures(),
    smoothing: float = 0.1,
    max_languages: int = 256,
) -> LanguageModel:
    """Train on the ``text`` and ``lang`` columns of all documents with a non-null ``lang``.

    Raises ``ValueError`` if there are more than ``max_languages`` distinct labels, which bounds the matrix size.
    """
    label = col("lang").cast("string")
    docs_per_language = dict(
        docs.filter(label.isNotNull()).groupBy(label).count().take(max_languages + 1)
    )
    if len(docs_per_language) > max_languages:
        raise ValueError(
            f"The lang column has more than {max_languages} different values."
        )
    counts = count_features_by_label(
        docs,
        label,
        lambda texts: (buckets for buckets, _ in features.of(texts)),
        1 << features.bits,
    )

    count_matrix = np.array(list(counts.values())).reshape(
        len(counts), 1 << features.bits
    )
    # Ignore n-grams without letters, so that they do not favour any language.
    blank_buckets = next(features.of(pa.array([""])))[0].ravel()
    count_matrix[:, blank_buckets] = 0
    count_matrix += smoothing
    log_probabilities = np.log(
        count_matrix / count_matrix.sum(axis=1, keepdims=True)
    ).astype(np.float32)
    log_probabilities[:, blank_buckets] = 0
    doc_counts = np.array([docs_per_language[language] for language in counts], float)
    return LanguageModel(
        tuple(counts),
        np.log(doc_counts / doc_counts.sum()),
        log_probabilities,
        features,
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, the most likely language of the whole text, and its probability ``score``.

    Texts that are null or have no letters get ``und`` with score 0, as do all texts if the model has
    no languages. Ties are broken alphabetically.
    """
    log_probs_bc = docs.sparkSession.sparkContext.broadcast(model.log_probabilities)
    languages = np.array(model.languages, object)
    log_priors = model.log_priors
    features = model.features

    def predict(texts: pa.Array) -> tuple:
        if not len(languages):
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        logits = np.repeat(log_priors[:, None], len(texts), axis=1)
        for buckets, text_indices in features.of(texts):
            log_likelihoods = [
                np.bincount(text_indices, row.take(buckets).sum(axis=0), len(texts))
                for row in log_probs_bc.value
            ]
            # Average over n-gram lengths: each covers the same characters, so summing would overstate the evidence.
            logits += np.array(log_likelihoods) / features.longest
        has_letter = pc.match_substring_regex(texts, r"\p{L}").to_numpy(
            zero_copy_only=False
        )
        score = 1 / np.exp(logits - logits.max(axis=0)).sum(axis=0)
        return (
            np.where(has_letter, languages[logits.argmax(axis=0)], UNDETERMINED),
            score * has_letter,
        )

    return add_computed_columns(docs, predict, "lang_pred string, score double")
