"""Vectorized tokenization and n-gram hashing for a slice of texts, without creating per-token Python objects."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function on unsigned 64-bit values."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def odd_multipliers(count: int) -> np.ndarray:
    """Return deterministic pseudorandom odd multipliers, each of which permutes the unsigned 32-bit values."""
    return mix64(np.arange(1, count + 1, dtype=np.uint64)).astype(np.uint32) | 1


def combine_hashes(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Combine each hash with an integer value to form a hash of the pair."""
    return hashes + values.astype(np.uint64) * _GOLDEN_GAMMA


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(
        sizes.sum()
    )


class Ngrams(NamedTuple):
    """N-grams in input order: their ``hashes``, first token indices (``firsts``) and text indices (``owners``)."""

    hashes: np.ndarray
    firsts: np.ndarray
    owners: np.ndarray

    def take(self, indices: np.ndarray) -> Ngrams:
        return Ngrams(*(values[indices] for values in self))

    def bounds(self, n_texts: int) -> np.ndarray:
        """Return offsets such that the n-grams of text ``i`` are at ``bounds[i]:bounds[i + 1]``."""
        return np.searchsorted(self.owners, np.arange(n_texts + 1))


def hash_ngrams(
    tokens: np.ndarray,
    text_idx: np.ndarray,
    offsets: Sequence[int],
    seed: int = 0,
    firsts: np.ndarray | None = None,
) -> Ngrams:
    """Hash the tokens at the ascending ``offsets`` of each window that lies within a single text.

    If ``firsts`` is given, only windows starting at those token indices are hashed.
    """
    n_windows = max(len(tokens) - offsets[-1], 0)
    starts = slice(n_windows) if firsts is None else firsts[firsts < n_windows]
    valid_idx = np.flatnonzero(text_idx[starts] == text_idx[offsets[-1] :][starts])
    multiplier = _GOLDEN_GAMMA * (2 * seed + 1) % (1 << 64)
    hashes = tokens[offsets[0] :][starts] + len(offsets)
    for offset in offsets[1:]:
        hashes *= multiplier
        hashes += tokens[offset:][starts]
    firsts = valid_idx if firsts is None else starts[valid_idx]
    return Ngrams(mix64(hashes[valid_idx]), firsts, text_idx[firsts])


class Words(NamedTuple):
    """Words as byte ranges of ``data``. Text ``i`` begins at byte ``offsets[i]`` and at word ``bounds[i]``."""

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all its bytes in 8-byte blocks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        blocks = np.ndarray(len(self.data), "<u8", padded, strides=(1,))

        def hash_blocks(
            positions: np.ndarray, remaining_bytes: np.ndarray
        ) -> np.ndarray:
            return mix64(
                combine_hashes(
                    blocks[positions] & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)],
                    remaining_bytes,
                )
            )

        lengths = self.ends - self.starts
        hashes = hash_blocks(self.starts, lengths)
        long_word_idx = np.flatnonzero(lengths > 8)
        n_extra_blocks = (lengths[long_word_idx] - 1) >> 3
        word_idx = np.repeat(long_word_idx, n_extra_blocks)
        block_offsets = 8 * concat_ranges(1, n_extra_blocks)
        np.add.at(
            hashes,
            word_idx,
            hash_blocks(
                self.starts[word_idx] + block_offsets, lengths[word_idx] - block_offsets
            ),
        )
        return hashes

    def code_points(self, byte_offsets: np.ndarray, text_idx: np.ndarray) -> np.ndarray:
        """Convert byte offsets in ``data`` to code point offsets within the corresponding texts."""
        continuation_idx = np.flatnonzero(self.data & 0xC0 == 0x80)
        text_starts = self.offsets[text_idx]
        return (
            byte_offsets
            - text_starts
            - (
                np.searchsorted(continuation_idx, byte_offsets)
                - np.searchsorted(continuation_idx, text_starts)
            )
        )


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of ``texts`` and the ``len(texts) + 1`` offsets that delimit them."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_utf8_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, buffers)


def decode(data: np.ndarray) -> np.ndarray:
    """Decode UTF-8 bytes to an array of code points."""
    return np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")


def characters_up_to(code_point: int) -> np.ndarray:
    """Return every character from U+0000 through ``code_point``, for building lookup tables."""
    return np.arange(code_point + 1, dtype="<u4").view("<U1")


def tokenize_whitespace(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace, without normalization."""
    data, offsets = to_utf8_buffers(texts)
    return _runs(data, offsets, (data != 0x20) & ((data < 0x09) | (data > 0x0D)))


def tokenize_alphanumeric(texts: pa.Array, punctuation: bool = False) -> Words:
    """Split texts into lowercase runs of Unicode letters and digits, and optionally runs of punctuation and symbols."""
    data, offsets = to_utf8_buffers(pc.utf8_lower(texts))
    non_ascii_idx = np.flatnonzero(data >= 0x80)
    code_points = decode(data[non_ascii_idx])
    characters = characters_up_to(code_points.max(initial=0xFF))
    symbol_mask = ~np.strings.isspace(characters) & punctuation
    class_lookup = np.where(np.strings.isalnum(characters), 2, symbol_mask).astype(
        np.uint8
    )
    char_classes = class_lookup.take(data)
    char_classes[non_ascii_idx] = class_lookup[code_points][
        np.cumsum(data[non_ascii_idx] >= 0xC0) - 1
    ]
    return _runs(data, offsets, char_classes)


def _runs(data: np.ndarray, offsets: np.ndarray, char_classes: np.ndarray) -> Words:
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = char_classes[1:] != char_classes[:-1]
    is_boundary[offsets] = True
    run_offsets = np.flatnonzero(is_boundary)
    word_run_idx = np.flatnonzero(char_classes[run_offsets[:-1]] != 0)
    starts = run_offsets[word_run_idx]
    return Words(
        data,
        offsets,
        starts,
        run_offsets[word_run_idx + 1],
        np.searchsorted(starts, offsets),
    )
