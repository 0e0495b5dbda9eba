"""MinHash signatures of word n-gram sets, split into bands for locality-sensitive hashing (Broder, 1997)."""

from __future__ import annotations

from itertools import pairwise
from math import ceil, log1p
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from kinroll.llm.batches import add_computed_columns, build_list_array, slice_texts
from kinroll.llm.words import hash_ngrams, mix64, odd_multipliers, tokenize_whitespace

# A similarity within this tolerance of a threshold counts as meeting it.
FLOAT_TOLERANCE = 1e-12


class Banding(NamedTuple):
    """LSH parameters: two texts are a candidate pair if all ``rows`` MinHash values match in any of ``bands`` bands."""

    bands: int
    rows: int

    def recall(self, similarity: float) -> float:
        return 1 - (1 - similarity**self.rows) ** self.bands


def choose_banding(threshold: float, recall: float, max_hashes: int) -> Banding:
    """Return the most selective banding within ``max_hashes`` that reaches ``recall`` at similarity ``threshold``."""
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("The threshold must lie in (0, 1] and the recall in (0, 1).")
    for rows in range(max_hashes, 0, -1):
        if Banding(max_hashes // rows, rows).recall(threshold) >= recall:
            return Banding(
                (
                    ceil(log1p(-recall) / log1p(-(threshold**rows)))
                    if threshold < 1
                    else 1
                ),
                rows,
            )
    raise ValueError(
        f"{max_hashes} hashes cannot reach a recall of {recall} at a similarity of {threshold}."
    )


def hash_shingles(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all lowercased ``n``-word shingles and each text's offsets into them.

    Words are split on ASCII whitespace. A text with fewer than ``n`` words has one shingle, or none if it has no words.
    """
    words = tokenize_whitespace(pc.utf8_lower(texts))
    word_counts = words.counts()
    padding = np.where(word_counts > 0, np.maximum(n - word_counts, 0), 0)
    tokens = np.insert(words.hashes(), np.repeat(words.bounds[1:], padding), 0)
    shingles = hash_ngrams(
        tokens, np.repeat(np.arange(len(texts)), word_counts + padding), range(n)
    )
    return shingles.hashes, shingles.bounds(len(texts))


def build_shingle_sets(texts: pa.Array, n: int) -> list[np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order. Every text must have at least one word."""
    shingle_sets = []
    for text_slice in slice_texts(texts):
        hashes, offsets = hash_shingles(texts[text_slice], n)
        for start, stop in pairwise(offsets):
            sorted_hashes = np.sort(hashes[start:stop])
            shingle_sets.append(
                sorted_hashes[np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])]
            )
    return shingle_sets


def with_band_hashes(docs: DataFrame, n: int, banding: Banding) -> DataFrame:
    """Add ``n_shingles`` (including duplicates) and ``bands`` (one hash per band, empty for a text without words)."""
    multipliers = odd_multipliers(banding.bands * banding.rows)

    def compute_band_hashes(texts: pa.Array) -> tuple:
        hashes, offsets = hash_shingles(texts, n)
        hashes32 = hashes.astype(np.uint32)
        has_words = np.diff(offsets) > 0
        starts = offsets[:-1][has_words]
        signatures = np.array(
            [
                np.minimum.reduceat(hashes32 * multiplier, starts)
                for multiplier in multipliers
            ]
        )
        band_hashes = mix64(np.arange(1, banding.bands + 1, dtype=np.uint64))[:, None]
        for row in signatures.reshape(banding.rows, banding.bands, len(starts)):
            band_hashes = mix64(band_hashes + row)
        return np.diff(offsets), build_list_array(
            np.append(0, np.cumsum(has_words)) * banding.bands,
            band_hashes.T.ravel().view(np.int64),
        )

    return add_computed_columns(
        docs, compute_band_hashes, "n_shingles long, bands array<long>"
    )
