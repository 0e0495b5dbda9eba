"""Remove passages that also occur in an earlier document, using difference-cover anchors.

A difference cover modulo a period is a set of residues whose pairwise differences produce every residue.
If two documents share a window of words, some offset within its first ``period`` words is therefore a
cover position in both, and the shorter anchors starting there are equal (Burkhardt and
Kärkkäinen, CPM 2003). Only anchors need to be hashed and shuffled. Anchors shared by several documents are
expanded to the surrounding windows, and only those windows are compared, using 128-bit fingerprints.

There is no pairwise document comparison. Each slice of a task resolves its duplicates locally and emits one
representative (the ``witness`` row) per fingerprint, so even a passage found in a third of the corpus does not
become a hot key. The texts are shuffled once, by id.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations
from math import isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    expr,
    row_number,
    sha2,
    unhex,
    when,
)

from kinroll.llm.batches import (
    add_computed_columns,
    flat_map,
    select_id_and_text,
    build_list_array,
    slice_texts,
)
from kinroll.llm.words import (
    Ngrams,
    Words,
    from_utf8_buffers,
    hash_ngrams,
    tokenize_whitespace,
    combine_hashes,
)
from kinroll.operators.joins import lookup_join

_SLICE_BYTES = 1 << 21

# Anchors only select candidate windows, so collisions from a shorter hash add a little work but never affect results.
_ANCHOR_BITS = 48


def difference_cover(period: int) -> tuple[int, ...]:
    """Return a difference cover modulo ``period``: minimal for short periods, else about 2 * sqrt(period) residues."""
    if period > 24:
        stride = isqrt(period - 1) + 1
        return tuple(
            sorted(
                {
                    *range(stride),
                    *(step * stride % period for step in range(stride + 1)),
                }
            )
        )
    candidates = (
        (0, *rest)
        for size in range(period)
        for rest in combinations(range(1, period), size)
    )
    return next(
        cover
        for cover in candidates
        if len({(a - b) % period for a in cover for b in cover}) == period
    )


def remove_repeated_passages(
    docs: DataFrame, window: int = 13, period: int = 7
) -> DataFrame:
    """Remove every run of ``window`` consecutive words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalization; windows are matched against the
    original input. Repeats within one document are kept, as are texts shorter than a window. ``period`` never
    changes the result: a longer period hashes fewer anchors, but they are shorter and match by chance more often.

    Returns ``doc_id``, ``n_words``, ``n_removed``, ``removed`` (word ranges, end exclusive) and ``text``, in
    which each remaining word keeps its trailing whitespace. Rows with a null id cannot be ordered and are
    dropped. Rows with the same id are deduplicated, keeping the lexicographically greatest text.
    """
    if not 1 <= period <= window:
        raise ValueError("The period must be between 1 and the window.")
    texts_df = _flag_exact_duplicates(_deduplicate_by_id(docs))
    distinct_df = texts_df.filter(~col("is_copy")).drop("is_copy")
    anchored_df = distinct_df.join(
        _find_shared_anchors(distinct_df, window, period), "doc_id"
    )
    flagged_df = texts_df.join(
        _find_repeated_windows(anchored_df, window, period), "doc_id", "left"
    )

    def remove_repeats(
        texts: pa.Array, repeats: pa.ListArray, is_copy: pa.Array
    ) -> tuple:
        words = tokenize_whitespace(texts)
        windows = hash_ngrams(words.hashes(), words.owners(), range(window))
        repeat_starts = (
            words.bounds[pc.list_parent_indices(repeats).to_numpy()]
            + repeats.flatten().to_numpy()
        )
        # ``repeats`` lists only a window's first occurrence in each document, so match the others by hash.
        keys = combine_hashes(windows.hashes, windows.owners)
        is_repeated = _is_in(keys, keys[np.searchsorted(windows.firsts, repeat_starts)])
        is_repeated |= is_copy.to_numpy(zero_copy_only=False)[windows.owners]
        return _remove_words(
            words,
            _get_coverage_mask(windows.firsts[is_repeated], window, len(words.starts)),
        )

    schema = "n_words long, n_removed long, removed array<struct<start: long, end: long>>, text string"
    return add_computed_columns(
        flagged_df, remove_repeats, schema, "text", "repeats", "is_copy"
    ).drop("repeats", "is_copy")


def _deduplicate_by_id(docs: DataFrame) -> DataFrame:
    row_num = row_number().over(Window.partitionBy("doc_id").orderBy(desc("text")))
    return (
        select_id_and_text(docs)
        .filter("doc_id IS NOT NULL")
        .withColumn("turn", row_num)
        .filter("turn = 1")
        .drop("turn")
    )


def _flag_exact_duplicates(texts_df: DataFrame) -> DataFrame:
    """Add ``is_copy`` for exact duplicates of an earlier text. All their windows are repeats, so they need no anchors."""
    digests_df = texts_df.select("doc_id", unhex(sha2("text", 256)).alias("digest"))
    min_ids_df = (
        digests_df.groupBy("digest")
        .agg(F.min("doc_id").alias("first"), count("*").alias("n"))
        .filter("n > 1")
    )
    flags_df = lookup_join(digests_df, min_ids_df, ["digest"], "inner").select(
        "doc_id", expr("doc_id > first").alias("is_copy")
    )
    return texts_df.join(flags_df, "doc_id", "left").fillna({"is_copy": False})


def _find_shared_anchors(texts_df: DataFrame, window: int, period: int) -> DataFrame:
    """Return the ``anchors`` each document shares with another document, omitting documents that share none."""
    cover = difference_cover(period)

    def emit_anchors(batch: pa.RecordBatch) -> tuple:
        words = tokenize_whitespace(batch["text"])
        anchors = _compute_anchors(words, words.hashes(), window, period, cover)
        first_idx, is_representative, is_shared = _find_first_occurrences(anchors)
        return (
            anchors.hashes[first_idx],
            batch["doc_id"].take(anchors.owners[first_idx]),
            is_representative,
            is_shared,
        )

    anchors_df = _flat_map_sorted_slices(
        texts_df,
        emit_anchors,
        "anchor long, doc_id long, witness boolean, shared boolean",
    )
    flagged_df = anchors_df.withColumn(
        "shared",
        col("shared") | (count("*").over(_fingerprint_window_spec("anchor")) > 1),
    )
    return (
        flagged_df.filter("shared")
        .groupBy("doc_id")
        .agg(collect_list("anchor").alias("anchors"))
    )


def _find_repeated_windows(
    anchored_df: DataFrame, window: int, period: int
) -> DataFrame:
    """Expand shared anchors to windows and return ``repeats``, the starts of those found in an earlier document."""
    cover = difference_cover(period)

    def emit_windows(batch: pa.RecordBatch) -> tuple:
        words = tokenize_whitespace(batch["text"])
        anchor_lists = batch["anchors"]
        tokens, text_idx = words.hashes(), words.owners()
        anchors = _compute_anchors(words, tokens, window, period, cover)
        shared_keys = combine_hashes(
            anchor_lists.flatten().to_numpy().view(np.uint64),
            pc.list_parent_indices(anchor_lists).to_numpy(),
        )
        match_starts = anchors.firsts[
            _is_in(combine_hashes(anchors.hashes, anchors.owners), shared_keys)
        ]
        candidate_starts = np.flatnonzero(
            _get_coverage_mask(match_starts - (period - 1), period, len(tokens))
        )
        low, high = (
            hash_ngrams(tokens, text_idx, range(window), seed, firsts=candidate_starts)
            for seed in (0, 1)
        )
        first_idx, is_representative, _ = _find_first_occurrences(low)
        low = low.take(first_idx)
        high = high.take(first_idx)
        starts = low.firsts - words.bounds[low.owners]
        return (
            low.hashes.view(np.int64),
            high.hashes.view(np.int64),
            batch["doc_id"].take(low.owners),
            starts,
            is_representative,
        )

    windows_df = _flat_map_sorted_slices(
        anchored_df,
        emit_windows,
        "low long, high long, doc_id long, start int, witness boolean",
    )
    with_min_id_df = windows_df.withColumn(
        "first", F.min("doc_id").over(_fingerprint_window_spec("low", "high"))
    )
    return (
        with_min_id_df.filter("NOT witness OR doc_id > first")
        .groupBy("doc_id")
        .agg(collect_list("start").alias("repeats"))
    )


def _fingerprint_window_spec(*fingerprint_cols: str) -> WindowSpec:
    """Partition representatives by fingerprint. Other rows are already resolved, so salt them by id to avoid skew."""
    return Window.partitionBy(*fingerprint_cols, when(~col("witness"), col("doc_id")))


def _flat_map_sorted_slices(
    texts_df: DataFrame, func: Callable[[pa.RecordBatch], tuple], schema: str
) -> DataFrame:
    """Apply ``func`` to slices sorted by id, so each representative is its slice's earliest and is stable on retry."""

    def map_slices(batch: pa.RecordBatch) -> Iterator[tuple]:
        return (
            func(batch[text_slice])
            for text_slice in slice_texts(batch["text"], _SLICE_BYTES)
        )

    return flat_map(texts_df.sortWithinPartitions("doc_id"), map_slices, schema)


def _compute_anchors(
    words: Words, tokens: np.ndarray, window: int, period: int, cover: tuple[int, ...]
) -> Ngrams:
    text_idx = words.owners()
    residues = (np.arange(len(tokens)) - words.bounds[text_idx]) % period
    cover_positions = np.flatnonzero(np.isin(np.arange(period), cover)[residues])
    anchors = hash_ngrams(
        tokens, text_idx, range(window - period + 1), firsts=cover_positions
    )
    return anchors._replace(hashes=anchors.hashes >> (64 - _ANCHOR_BITS))


def _find_first_occurrences(
    ngrams: Ngrams,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each hash's first index in each text, whether that is its first text, and whether it is in several."""
    hash_order = np.argsort(ngrams.hashes, kind="stable")
    hashes = ngrams.hashes[hash_order]
    text_idx = ngrams.owners[hash_order]
    is_new_hash = np.diff(hashes, prepend=~hashes[:1]) != 0
    is_new_text = is_new_hash | (np.diff(text_idx, prepend=0) != 0)
    first_idx = hash_order[is_new_text]
    is_representative = is_new_hash[is_new_text]
    is_shared = ~(is_representative & np.roll(is_representative, -1))
    input_order = np.argsort(first_idx)
    return (
        first_idx[input_order],
        is_representative[input_order],
        is_shared[input_order],
    )


def _is_in(hashes: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    return pc.is_in(pa.array(hashes), pa.array(value_set)).to_numpy(
        zero_copy_only=False
    )


def _get_coverage_mask(starts: np.ndarray, length: int, size: int) -> np.ndarray:
    """Return a mask of ``size`` positions that is true within any interval ``[start, start + length)``."""
    start_counts, end_counts = (
        np.bincount(np.clip(edge, 0, size), minlength=size + 1)
        for edge in (starts, starts + length)
    )
    return np.cumsum(start_counts - end_counts)[:size] > 0


def _remove_words(words: Words, remove_mask: np.ndarray) -> tuple:
    """Remove the masked words; return each text's word count, removed count, removed ranges and remaining text."""
    removed_idx = np.flatnonzero(remove_mask)
    text_idx = words.owners()[removed_idx]
    n_texts = len(words.bounds) - 1
    is_span_start = (np.diff(removed_idx, prepend=-2) > 1) | (
        np.diff(text_idx, prepend=-1) > 0
    )
    starts = removed_idx[is_span_start]
    ends = removed_idx[np.roll(is_span_start, -1)] + 1
    span_text_idx = text_idx[is_span_start]
    bounds = np.searchsorted(span_text_idx, np.arange(n_texts + 1))
    spans = pa.StructArray.from_arrays(
        [starts - words.bounds[span_text_idx], ends - words.bounds[span_text_idx]],
        ["start", "end"],
    )

    byte_starts = words.starts[starts]
    byte_ends = np.minimum(
        np.append(words.starts, len(words.data))[ends], words.offsets[span_text_idx + 1]
    )
    edges = np.concatenate(
        [[0], np.column_stack([byte_starts, byte_ends]).ravel(), [len(words.data)]]
    )
    keep_mask = np.repeat(np.arange(len(edges) - 1) % 2 == 0, np.diff(edges))
    offsets = words.offsets - np.append(0, np.cumsum(byte_ends - byte_starts))[bounds]
    remaining_texts = from_utf8_buffers(words.data[keep_mask], offsets)
    return (
        words.counts(),
        np.bincount(text_idx, minlength=n_texts),
        build_list_array(bounds, spans),
        remaining_texts,
    )
