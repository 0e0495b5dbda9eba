import re
from itertools import groupby

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from kinroll.llm.words import (
    Words,
    hash_ngrams,
    tokenize_alphanumeric,
    tokenize_whitespace,
)

TEXT_FRAGMENTS = [
    "a",
    "B",
    "abcdefgh",
    "é",
    "É",
    "🙂",
    "7",
    "_",
    ",",
    " ",
    "\n",
    "\t",
    "\u00a0",
    "\0",
]
TEXTS_STRATEGY = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join),
    min_size=1,
    max_size=8,
)


def make_sliced_array(texts: list[str]) -> pa.Array:
    return pa.array(["before", *texts, "after"])[1:-1]


def decode_words(words: Words) -> list[tuple[int, str]]:
    return [
        (i, words.data[start:end].tobytes().decode())
        for i, start, end in zip(words.owners(), words.starts, words.ends)
    ]


@settings(max_examples=200)
@given(TEXTS_STRATEGY)
def test_whitespace_tokens_match_regex_and_hash_uniquely(texts):
    words = tokenize_whitespace(make_sliced_array(texts))
    expected = [
        (i, match)
        for i, text in enumerate(texts)
        for match in re.finditer(r"[^ \t-\r]+", text)
    ]
    assert decode_words(words) == [(i, match[0]) for i, match in expected]
    assert words.code_points(words.starts, words.owners()).tolist() == [
        match.start() for _, match in expected
    ]
    pairs = set(zip((match[0] for _, match in expected), words.hashes().tolist()))
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({word_hash for _, word_hash in pairs})
    )


@settings(max_examples=200)
@given(TEXTS_STRATEGY, st.booleans())
def test_alphanumeric_tokenizer_splits_on_character_class(texts, include_punctuation):
    def classify_char(char: str) -> int:
        return 2 if char.isalnum() else include_punctuation and not char.isspace()

    expected = [
        (i, "".join(run))
        for i, text in enumerate(texts)
        for key, run in groupby(text.lower(), classify_char)
        if key
    ]
    assert (
        decode_words(
            tokenize_alphanumeric(make_sliced_array(texts), include_punctuation)
        )
        == expected
    )


def test_ngrams_skip_masked_positions_and_respect_document_boundaries():
    words = tokenize_whitespace(pa.array(["a x b", "a y", "b a z b"]))
    ngrams = hash_ngrams(words.hashes(), words.owners(), [0, 2])
    assert (ngrams.firsts.tolist(), ngrams.owners.tolist()) == ([0, 5, 6], [0, 2, 2])
    assert ngrams.hashes[0] == ngrams.hashes[2] != ngrams.hashes[1]
