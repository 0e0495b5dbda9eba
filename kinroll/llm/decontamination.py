"""Detect benchmark contamination in training documents using spaced seeds, which tolerate word substitutions.

A seed is the hash of the words that a mask selects from a window (Ma, Tromp and Li, 2002). The masks are
chosen so that, wherever the substitutions fall in an overlap, at least one mask avoids all of them at some
offset. Corpus seeds are joined to benchmark seeds, and each match is verified word by word.

A size-capped Bloom filter discards most corpus seeds before the join, so only candidate documents are
shuffled. A benchmark too large for the filter raises the false positive rate but does not affect the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    col,
    collect_set,
    count_distinct,
    expr,
    inline,
    monotonically_increasing_id,
    struct,
    zeroifnull,
)

from kinroll.llm.batches import (
    flat_map,
    select_id_and_text,
    build_list_array,
    slice_texts,
)
from kinroll.llm.words import Ngrams, hash_ngrams, tokenize_alphanumeric
from kinroll.operators.joins import broadcast_if_small, lookup_join
from kinroll.session import materialize

_BLOOM_NUM_HASHES = 8
_BITS_PER_SEED = 64
_MOST_FILTER_BITS = 1 << 28


@dataclass(frozen=True)
class SpacedSeeds:
    """Spaced seed configuration. An overlap is ``window`` aligned words with at most ``substitutions`` mismatches.

    In a mask, 1 selects a word and 0 ignores it. Masks that could miss an overlap raise ``ValueError``. An
    item shorter than the window must match exactly and in full. Items with fewer than ``fewest_words`` words
    are too short to indicate contamination and never match.
    """

    window: int = 13
    substitutions: int = 2
    fewest_words: int = 8
    masks: tuple[str, ...] = ("1111111", "1110100111", "11001110101")

    def __post_init__(self) -> None:
        cases = [
            (self.window, substituted)
            for substituted in combinations(range(self.window), self.substitutions)
        ]
        for length, substituted in [*cases, (self.fewest_words, ())]:
            placements = (
                (mask, shift)
                for mask in self.places()
                for shift in range(length - mask[-1])
            )
            if not any(
                all(pos - shift not in mask for pos in substituted)
                for mask, shift in placements
            ):
                raise ValueError(
                    f"No mask fits {length} words of which those at {substituted} are replaced."
                )

    def places(self) -> list[list[int]]:
        return [
            [pos for pos, char in enumerate(mask) if char == "1"] for mask in self.masks
        ]


def find_benchmark_overlaps(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Find every passage in ``docs`` that overlaps an item (``item_id``, ``text``) in ``benchmark``.

    Words are case-insensitive alphanumeric tokens. Returns ``doc_id``, ``item_id``, the passage's word range
    ``start`` to ``end`` (exclusive), its ``item_start`` and ``n_substituted``. All rows of both inputs are
    searched, including duplicates and rows with a null id. The output is deduplicated.
    """
    items = materialize(_compute_seed_hashes(benchmark, "item_id", seeds))
    item_seeds = items.select(
        col("row").alias("item_row"), inline("seeds")
    ).withColumnRenamed("at", "item_at")
    bloom = docs.sparkSession.sparkContext.broadcast(_build_bloom_filter(item_seeds))
    candidates = materialize(_compute_seed_hashes(docs, "doc_id", seeds, bloom))

    hits = lookup_join(
        candidates.select("row", inline("seeds")),
        broadcast_if_small(item_seeds),
        ["seed"],
        "inner",
    )
    alignments = hits.groupBy("row", "item_row").agg(
        collect_set(col("at") - col("item_at")).alias("shifts")
    )
    item_words = items.select(
        col("row").alias("item_row"), "item_id", col("words").alias("item_words")
    )
    pairs = lookup_join(
        lookup_join(alignments, item_words, ["item_row"], "inner"),
        candidates.drop("seeds"),
        ["row"],
        "inner",
    )

    def verify_pairs(batch: pa.RecordBatch) -> Iterator[tuple]:
        overlaps = [
            (pair["doc_id"], pair["item_id"], *passage)
            for pair in batch.to_pylist()
            for shift in pair["shifts"]
            for passage in _find_aligned_overlaps(
                *(np.frombuffer(pair[c], "<u8") for c in ("words", "item_words")),
                shift,
                seeds,
            )
        ]
        if overlaps:
            yield tuple(zip(*overlaps))

    schema = "doc_id long, item_id long, start long, end long, item_start long, n_substituted long"
    return flat_map(pairs, verify_pairs, schema).distinct()


def flag_contaminated(docs: DataFrame, overlaps: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``contaminated`` and ``n_items`` (distinct items overlapping that id) for each row of ``docs``.

    Rows with a null id are indistinguishable, so they all get the same result.
    """
    item_counts = overlaps.groupBy(col("doc_id").alias("leaky")).agg(
        count_distinct(struct("item_id")).alias("n")
    )
    flagged = select_id_and_text(docs).join(
        item_counts, expr("doc_id <=> leaky"), "left"
    )
    return flagged.select(
        "doc_id",
        col("n").isNotNull().alias("contaminated"),
        zeroifnull("n").alias("n_items"),
    )


def drop_contaminated(docs: DataFrame, overlaps: DataFrame) -> DataFrame:
    """Drop the rows of ``docs`` that ``flag_contaminated`` would flag, preserving all columns."""
    contaminated_ids = broadcast_if_small(
        materialize(overlaps.select(col("doc_id").alias("leaky")).distinct())
    )
    return docs.join(
        contaminated_ids,
        docs["doc_id"].eqNullSafe(contaminated_ids["leaky"]),
        "left_anti",
    )


def _compute_seed_hashes(
    rows: DataFrame, id_column: str, seeds: SpacedSeeds, bloom: Broadcast | None = None
) -> DataFrame:
    """Compute a ``row`` id, word hashes and seeds (filtered by ``bloom`` if given), dropping rows with no seeds."""

    def apply_bloom_filter(ngrams: Ngrams) -> Ngrams:
        return (
            ngrams
            if bloom is None
            else ngrams.take(_query_bloom_filter(bloom.value, ngrams.hashes))
        )

    def extract_seeds(batch: pa.RecordBatch) -> Iterator[tuple]:
        for chunk in slice_texts(batch["text"]):
            words = tokenize_alphanumeric(batch["text"][chunk])
            tokens, token_rows = words.hashes(), words.owners()
            by_mask = [
                apply_bloom_filter(hash_ngrams(tokens, token_rows, mask, i))
                for i, mask in enumerate(seeds.places())
            ]
            ngrams = Ngrams(*map(np.concatenate, zip(*by_mask)))
            ngrams = ngrams.take(np.argsort(ngrams.owners, kind="stable"))
            row_indices, offsets = np.unique(ngrams.owners, return_index=True)
            word_hashes = [
                tokens[words.bounds[row] : words.bounds[row + 1]]
                .astype("<u8")
                .tobytes()
                for row in row_indices
            ]
            seed_structs = pa.StructArray.from_arrays(
                [
                    ngrams.hashes.view(np.int64),
                    ngrams.firsts - words.bounds[ngrams.owners],
                ],
                ["seed", "at"],
            )
            yield batch[id_column][chunk].take(
                row_indices
            ), word_hashes, build_list_array(
                np.append(offsets, len(seed_structs)), seed_structs
            )

    schema = f"{id_column} long, words binary, seeds array<struct<seed: long, at: int>>"
    return flat_map(
        select_id_and_text(rows, id_column), extract_seeds, schema
    ).withColumn("row", monotonically_increasing_id())


def _build_bloom_filter(item_seeds: DataFrame) -> np.ndarray:
    """Build a Bloom filter of 64-bit cells, aggregating in Spark so that only the filter is collected to the driver."""
    n_bits = min(
        1 << max(item_seeds.count() * _BITS_PER_SEED, 64).bit_length(),
        _MOST_FILTER_BITS,
    )

    def compute_bitmasks(batch: pa.RecordBatch) -> Iterator[tuple]:
        for hash_index in range(_BLOOM_NUM_HASHES):
            cell, bit = _get_bloom_positions(
                batch["seed"].to_numpy(), hash_index, n_bits
            )
            yield cell, 1 << bit

    bitmasks = flat_map(
        item_seeds.select("seed"), compute_bitmasks, "cell long, bits long"
    )
    merged = bitmasks.groupBy("cell").agg(bit_or("bits").alias("bits")).toArrow()
    cells = np.zeros(n_bits // 64, np.int64)
    cells[merged["cell"].to_numpy()] = merged["bits"].to_numpy()
    return cells


def _get_bloom_positions(
    hashes: np.ndarray, hash_index: int, n_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    hashes = hashes.view(np.int64)
    positions = (hashes + hash_index * (hashes >> 32 | 1) if hash_index else hashes) & (
        n_bits - 1
    )
    return positions >> 6, positions & 63


def _query_bloom_filter(cells: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the indices of the hashes that the Bloom filter may contain."""
    remaining = np.arange(len(hashes))
    for hash_index in range(_BLOOM_NUM_HASHES):
        cell, bit = _get_bloom_positions(hashes, hash_index, 64 * len(cells))
        passed = np.flatnonzero(cells.take(cell) >> bit & 1 == 1)
        hashes = hashes[passed]
        remaining = remaining[passed]
    return remaining


def _find_aligned_overlaps(
    text: np.ndarray, item: np.ndarray, shift: int, seeds: SpacedSeeds
) -> Iterator[tuple[int, ...]]:
    """Align ``item[i]`` with ``text[i + shift]`` and yield the merged overlaps, trimming mismatches at both ends."""
    window, max_mismatches = (
        (seeds.window, seeds.substitutions)
        if len(item) >= seeds.window
        else (len(item), 0)
    )
    low = max(0, -shift)
    high = min(len(item), len(text) - shift)
    if high - low < window or len(item) < seeds.fewest_words:
        return
    mismatches = item[low:high] != text[low + shift : high + shift]
    kernel = np.ones(window, int)
    covered = (
        np.convolve(np.convolve(mismatches, kernel, "valid") <= max_mismatches, kernel)
        > 0
    )
    for run_start, run_end in np.flatnonzero(
        np.diff(covered, prepend=False, append=False)
    ).reshape(-1, 2):
        match_positions = (
            low + run_start + np.flatnonzero(~mismatches[run_start:run_end])
        )
        start = int(match_positions[0])
        end = int(match_positions[-1]) + 1
        yield start + shift, end + shift, start, end - start - len(match_positions)
