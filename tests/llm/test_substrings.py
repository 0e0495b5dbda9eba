import random
import re

import pytest

from kinroll.llm.substrings import difference_cover, remove_repeated_passages
from tests.building import collect_sorted
from tests.llm.corpus import (
    collect_by_id,
    make_documents,
    prose,
    add_conflicting_columns,
)


def brute_force(texts: list[list[str]], window: int) -> list[list[str]]:
    seen, deduplicated = set(), []
    for words in texts:
        ngrams = [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]
        removed_indices = {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram in seen
            for offset in range(window)
        }
        deduplicated.append(
            [word for i, word in enumerate(words) if i not in removed_indices]
        )
        seen.update(ngrams)
    return deduplicated


def get_deduplicated_words(docs, **kwargs) -> list[list[str]]:
    return [
        text.split()
        for _, text in collect_sorted(
            remove_repeated_passages(docs, **kwargs), "doc_id", "text"
        )
    ]


@pytest.mark.parametrize("period", [1, 2, 7, 13, 21, 25, 50, 64, 1000])
def test_difference_cover_generates_all_residues(period):
    cover = difference_cover(period)
    assert {(a - b) % period for a in cover for b in cover} == set(
        range(period)
    ) and len(cover) <= 2 * period**0.5 + 2


@pytest.mark.parametrize(("window", "period"), [(13, 7), (13, 13), (9, 1), (11, 3)])
def test_matches_brute_force_on_random_texts(uncoalesced, window, period):
    rng = random.Random(window)
    texts = [rng.choices(["a", "é"], k=rng.randrange(60)) for _ in range(120)]
    actual = get_deduplicated_words(
        make_documents(uncoalesced, texts), window=window, period=period
    )
    assert actual == brute_force(texts, window)


def test_removes_only_full_window_matches_at_every_alignment(uncoalesced):
    cases = [(size, a, b) for size in (12, 13) for a in range(7) for b in range(7)]
    texts = [
        [
            *(f"{case_id}-{side}-{i}" for i in range(prefix_length)),
            *prose(case_id, size),
        ]
        for case_id, (size, *prefix_lengths) in enumerate(cases)
        for side, prefix_length in enumerate(prefix_lengths)
    ]
    assert get_deduplicated_words(make_documents(uncoalesced, texts)) == brute_force(
        texts, 13
    )


def test_handles_skewed_passage_exact_duplicates_and_long_text(uncoalesced):
    hot_passage = prose(-1, 60)
    long_text = prose(-2, 120_000)
    texts = [
        [f"w{n}", *hot_passage] if n % 3 == 0 else prose(n % 500, 20)
        for n in range(1500)
    ]
    texts += [
        long_text,
        long_text[-50:],
        ["it"] * 5000,
        ["so", *["it"] * 300, "so", *["it"] * 12],
    ]
    assert get_deduplicated_words(make_documents(uncoalesced, texts)) == brute_force(
        texts, 13
    )


def test_preserves_whitespace_and_reports_removed_ranges(spark):
    passage = " ".join(prose(1, 13))
    text_with_repeats = f" a\u00a0b\t{re.sub(' ', chr(10), passage)}  c\r\n{passage} "
    row = collect_by_id(
        remove_repeated_passages(
            make_documents(spark, [text_with_repeats, passage], [5, -5])
        )
    )[5]
    assert (row.n_words, row.n_removed, row.removed, row.text) == (
        28,
        26,
        [(1, 14), (15, 28)],
        " a\u00a0b\tc\r\n",
    )


def test_handles_edge_case_rows(spark):
    text = " ".join(prose(1, 13))
    docs = make_documents(
        spark,
        [text, text, text, None, "", "short", "short", text],
        [None, 1, 1, 2, 3, 4, 5, 6],
    )
    actual = collect_sorted(
        remove_repeated_passages(add_conflicting_columns(docs)),
        "doc_id",
        "n_words",
        "n_removed",
        "text",
    )
    unchanged_rows = [
        (1, 13, 0, text),
        (2, 0, 0, ""),
        (3, 0, 0, ""),
        (4, 1, 0, "short"),
        (5, 1, 0, "short"),
    ]
    assert actual == [*unchanged_rows, (6, 13, 13, "")]
    assert get_deduplicated_words(make_documents(spark, [])) == []
