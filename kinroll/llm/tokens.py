"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from kinroll.llm.batches import (
    flat_map_partitions,
    select_id_and_text,
    build_list_array,
    slice_texts,
)
from kinroll.llm.words import (
    characters_up_to,
    from_utf8_buffers,
    concat_ranges,
    to_utf8_buffers,
)

_SLICE_BYTES = 1 << 21
_MOST_REMEMBERED = 1 << 19
_WORDS_PER_CHUNK = 128


def default_tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    capacity: int = 2048,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize each text in full, append ``end_id``, and split only sequences longer than ``capacity``.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length`` and ``ids``
    (unsigned 32-bit, little-endian). Only a document's first piece can be shorter than ``capacity``. Every row
    produces pieces, including duplicates and rows with a null id. An empty text produces just ``end_id``.

    ``tokenizer_file`` must be in the format of the ``tokenizers`` library. It is read on the driver.
    """
    tokenizer_json = Path(tokenizer_file or default_tokenizer_path()).read_text(
        encoding="utf-8"
    )
    wordwise = _tokenizes_word_by_word(json.loads(tokenizer_json))
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def tokenize_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encoder = Encoder(Tokenizer.from_str(tokenizer_bc.value), wordwise)
        for rows in (
            batch[text_slice]
            for batch in batches
            for text_slice in slice_texts(batch["text"], _SLICE_BYTES)
        ):
            ids, bounds = encoder.encode(rows["text"])
            ids = np.insert(ids, bounds[1:], end_id).astype("<u4", copy=False)
            token_counts = np.diff(bounds) + 1
            piece_counts = -(-token_counts // capacity)
            text_idx = np.repeat(np.arange(len(token_counts)), piece_counts)
            piece_idx = concat_ranges(0, piece_counts)
            ends = (
                token_counts[text_idx]
                - (piece_counts[text_idx] - 1 - piece_idx) * capacity
            )
            lengths = np.minimum(ends, capacity)
            packed_ids = from_utf8_buffers(
                ids.view(np.uint8), 4 * np.append(0, np.cumsum(lengths))
            ).view(pa.large_binary())
            yield rows["doc_id"].take(
                text_idx
            ), piece_idx, ends - lengths, lengths, packed_ids

    return flat_map_partitions(
        select_id_and_text(docs),
        tokenize_partition,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def _tokenizes_word_by_word(config: dict) -> bool:
    """Return whether tokens never cross a word boundary, as in byte-level BPE with the standard split pattern."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    added_tokens = config.get("added_tokens") or []
    return (
        {"type": "ByteLevel", "use_regex": True, "add_prefix_space": False}.items()
        <= pre_tokenizer.items()
        and config.get("normalizer") is None
        and all(re.fullmatch("[!-~]+", token["content"]) for token in added_tokens)
        and not any(token["lstrip"] or token["rstrip"] for token in added_tokens)
    )


class Encoder:
    """Encodes texts to the same ids as ``tokenizer``. If ``wordwise``, it caches the ids of each distinct word."""

    def __init__(self, tokenizer: Tokenizer, wordwise: bool) -> None:
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self._wordwise = wordwise
        vocabulary = tokenizer.get_vocab()
        # A byte-level vocabulary represents each byte as one character, so token length equals byte length.
        self._token_bytes = np.bincount(
            list(vocabulary.values()), list(map(len, vocabulary))
        ).astype(np.int64)
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        if not self._wordwise:
            encoded = self._ask_singly(texts)
            return encoded.flatten().to_numpy(), encoded.offsets.to_numpy()
        data, offsets = to_utf8_buffers(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        candidate_starts = np.flatnonzero(_is_word_start(data))
        is_boundary[candidate_starts[_is_word_end(data, candidate_starts)]] = True
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = from_utf8_buffers(data, word_offsets).dictionary_encode()
        encoded = self._recall(words.dictionary).take(words.indices)
        return (
            encoded.flatten().to_numpy(),
            encoded.offsets.to_numpy()[np.searchsorted(word_offsets, offsets)],
        )

    def _recall(self, words: pa.Array) -> pa.ListArray:
        """Return the ids of distinct ``words`` via the cache. Eviction keeps the oldest, which include common words."""
        self._words, self._ids = (
            self._words[:_MOST_REMEMBERED],
            self._ids[:_MOST_REMEMBERED],
        )
        word_idx = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_idx = np.full(len(words), -1)
        cache_idx[word_idx[word_idx >= 0]] = np.flatnonzero(word_idx >= 0)

        data, offsets = to_utf8_buffers(words)
        is_joinable = _is_word_start(data[offsets[:-1]]) & _is_word_end(
            data, offsets[1:]
        )
        joinable_misses = np.flatnonzero((cache_idx < 0) & is_joinable)
        other_misses = np.flatnonzero((cache_idx < 0) & ~is_joinable)
        cache_idx[np.append(joinable_misses, other_misses)] = len(
            self._words
        ) + np.arange(len(joinable_misses) + len(other_misses))
        joinable_misses = words.take(joinable_misses)
        other_misses = words.take(other_misses)
        self._words = pa.concat_arrays([self._words, joinable_misses, other_misses])
        self._ids = pa.concat_arrays(
            [
                self._ids,
                self._ask_joined(joinable_misses),
                self._ask_singly(other_misses),
            ]
        )
        return self._ids.take(cache_idx)

    def _ask_joined(self, words: pa.Array) -> pa.ListArray:
        """Encode words in concatenated chunks, which is much cheaper, then split the ids per word by byte length."""
        data, offsets = to_utf8_buffers(words)
        ids = self._ask_singly(
            from_utf8_buffers(data, np.append(offsets[:-1:_WORDS_PER_CHUNK], len(data)))
        ).flatten()
        return build_list_array(
            np.searchsorted(
                np.cumsum(self._token_bytes[ids.to_numpy()]), offsets, "right"
            ),
            ids,
        )

    def _ask_singly(self, texts: pa.Array) -> pa.ListArray:
        ids = []
        for text_slice in slice_texts(texts, 1 << 14):
            encodings = self._tokenizer.encode_batch_fast(
                texts[text_slice].to_pylist(), add_special_tokens=False
            )
            ids += [encoding.ids for encoding in encodings]
        return build_list_array(
            np.cumsum([0, *map(len, ids)]),
            np.fromiter(chain.from_iterable(ids), np.uint32),
        )


def _is_word_start(data: np.ndarray) -> np.ndarray:
    return (data == 0x20) | (data == 0x0A)


def _is_word_end(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return whether the character before each of ``ends`` is definitely not whitespace, from its last two bytes."""
    non_ascii_chars = characters_up_to(0x3000)[0x80:]
    is_non_space = np.arange(1 << 16) & 0xFF > 0x20
    is_non_space[
        [
            int.from_bytes(space.encode()[-2:])
            for space in non_ascii_chars[np.strings.isspace(non_ascii_chars)]
        ]
    ] = False
    return is_non_space[
        data.take(ends - 2, mode="clip").astype(np.intp) << 8
        | data.take(ends - 1, mode="clip")
    ]
