import random
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from kinroll.llm import tokens
from kinroll.llm.configurations import plan_sequences, solve_packing_lp
from kinroll.llm.packing import assemble_sequences, pack_pieces
from kinroll.llm.tokens import Encoder, default_tokenizer_path, tokenize_into_pieces
from tests.building import collect_sorted, make_df
from tests.llm.corpus import make_documents, prose, add_conflicting_columns

TEXT_FRAGMENTS = [
    "the",
    "é",
    "à",
    "🙂",
    "12",
    "'s",
    "'",
    ".",
    " ",
    "  ",
    "\n",
    "\r",
    "\t",
    "\u00a0",
    "\u2003",
    "\x85",
    "\x1c",
]
TEXT_STRATEGY = st.lists(
    st.sampled_from([*TEXT_FRAGMENTS, "<|endoftext|>", "\0"]), max_size=12
).map("".join)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(default_tokenizer_path())


@pytest.fixture(scope="module")
def encoder(tokenizer):
    return Encoder(tokenizer, wordwise=True)


@settings(max_examples=500)
@given(st.lists(TEXT_STRATEGY, min_size=1, max_size=10))
def test_wordwise_encoding_matches_full_text_encoding(
    tokenizer, encoder, monkeypatch, texts
):
    monkeypatch.setattr(tokens, "_MOST_REMEMBERED", 50)
    token_ids, offsets = encoder.encode(pa.array(texts))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [part.tolist() for part in np.split(token_ids, offsets[1:-1])] == expected


@settings(max_examples=200)
@given(st.lists(st.sampled_from([0, 0, 1, 2, 7, 10**12]), min_size=1, max_size=24))
def test_plan_assigns_each_piece_exactly_once(counts):
    plan = plan_sequences(np.array([0, *counts]))
    assigned_counts = Counter()
    for lengths, n_sequences in plan.items():
        assert sum(lengths) <= len(counts) and n_sequences > 0
        assigned_counts.update(
            {length: n_sequences * count for length, count in Counter(lengths).items()}
        )
    assert assigned_counts == Counter(dict(enumerate(counts, start=1)))


def test_packing_lp_solves_best_fit_decreasing_worst_case():
    # Best-fit decreasing needs 11,000 sequences for these pieces; the optimal packing fills exactly 9,000.
    histogram = np.bincount([51, 27, 26, 23, 23], minlength=101) * 6000
    assert sum(solve_packing_lp(histogram).values()) == pytest.approx(9000, rel=0.01)
    assert plan_sequences(histogram).total() == pytest.approx(9000, rel=0.01)


def test_packs_realistic_histogram_with_minimal_padding():
    rng = random.Random(1)
    lengths = [int(rng.lognormvariate(4.5, 0.6)) % 512 + 1 for _ in range(50_000)]
    assert (
        plan_sequences(np.bincount(lengths, minlength=513) * 10**6).total()
        < 1.001 * sum(lengths) * 10**6 / 512
    )


def test_documents_round_trip_through_packed_sequences(uncoalesced, tokenizer):
    texts = [
        None,
        "",
        " the" * 63,
        " the" * 64,
        *(" ".join(prose(n, n)) for n in [30_000, *range(40)]),
    ]
    pieces_df = tokenize_into_pieces(
        add_conflicting_columns(make_documents(uncoalesced, texts)), capacity=64
    )
    packed_df = pack_pieces(add_conflicting_columns(pieces_df), capacity=64)
    sequence_rows = assemble_sequences(packed_df).collect()
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist() for row in sequence_rows
    }
    assert (
        sorted(sequences) == list(range(len(sequences)))
        and max(map(len, sequences.values())) == 64
    )

    unpacked_ids = [[] for _ in texts]
    for row in packed_df.orderBy("doc_id", "piece").collect():
        assert row.start == len(unpacked_ids[row.doc_id]) and (
            row.piece == 0 or row.length == 64
        )
        unpacked_ids[row.doc_id] += sequences[row.sequence_id][
            row.offset : row.offset + row.length
        ]
    assert unpacked_ids == [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        for text in texts
    ]
    assert sum(map(len, sequences.values())) == sum(map(len, unpacked_ids))


def test_custom_tokenizer_uses_full_text_encoding(spark):
    tokenizer_path = Path(default_tokenizer_path()).with_name("word_bpe_49k.json")
    text = "Two  Words,\nand more"
    (row,) = tokenize_into_pieces(
        make_documents(spark, [text]), str(tokenizer_path), end_id=7
    ).collect()
    expected = (
        Tokenizer.from_file(str(tokenizer_path))
        .encode(text, add_special_tokens=False)
        .ids
    )
    assert np.frombuffer(row.ids, "<u4").tolist() == [*expected, 7]


def test_packs_duplicate_rows_null_ids_and_empty_input(spark):
    packed_df = pack_pieces(
        tokenize_into_pieces(make_documents(spark, ["", "", None], [1, 1, None]))
    )
    assert collect_sorted(packed_df, "doc_id", "sequence_id", "offset") == [
        (None, 0, 0),
        (1, 0, 1),
        (1, 0, 2),
    ]
    assert pack_pieces(tokenize_into_pieces(make_documents(spark, []))).count() == 0


@pytest.mark.parametrize("length", [None, 0, 9])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="between 1 and 8"):
        pack_pieces(
            make_df(spark, "doc_id long, piece int, length long", [(1, 0, length)]),
            capacity=8,
        )
