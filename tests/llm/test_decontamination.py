import random
from itertools import combinations

import pytest

from kinroll.llm import decontamination
from kinroll.llm.decontamination import (
    SpacedSeeds,
    find_benchmark_overlaps,
    drop_contaminated,
    flag_contaminated,
)
from tests.building import collect_sorted
from tests.llm.corpus import make_documents, prose, add_conflicting_columns


def make_benchmark(spark, texts, ids=None):
    return add_conflicting_columns(
        make_documents(spark, texts, ids).withColumnRenamed("doc_id", "item_id")
    )


def replace_words(words: list[str], positions) -> list[str]:
    return [
        "zzz" if position in positions else word for position, word in enumerate(words)
    ]


def test_tolerates_any_two_substitutions_but_not_three(spark):
    item = prose(1, 13)
    cases = [*combinations(range(13), 2), *combinations(range(13), 3)]
    docs = make_documents(
        spark, (["x", *replace_words(item, positions), "y"] for positions in cases)
    )
    assert collect_sorted(
        find_benchmark_overlaps(docs, make_benchmark(spark, [item])), "doc_id"
    ) == [(n,) for n in range(78)]


@pytest.mark.parametrize("filter_bits", [1 << 28, 64])
def test_overlaps_match_brute_force_even_with_saturated_filter(
    spark, monkeypatch, filter_bits
):
    monkeypatch.setattr(decontamination, "_MOST_FILTER_BITS", filter_bits)
    rng = random.Random(2)
    texts, items = (
        [rng.choices("abc", k=size) for _ in range(count)]
        for count, size in ((60, 50), (8, 30))
    )
    expected = {
        (doc_id, item_id)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        for i in range(len(text) - 12)
        for j in range(len(item) - 12)
        if sum(x != y for x, y in zip(text[i : i + 13], item[j : j + 13])) <= 2
    }
    overlaps = find_benchmark_overlaps(
        make_documents(spark, texts), make_benchmark(spark, items)
    )
    assert (
        set(collect_sorted(overlaps, "doc_id", "item_id")) == expected
        and 10 < len(expected) < 200
    )


def test_locates_overlap_at_end_of_long_text_ignoring_case_and_punctuation(spark):
    item = prose(3, 40)
    text = [
        *prose(4, 100_000),
        *(f"{word.upper()}!," for word in replace_words(item[10:35], {7, 20})),
    ]
    overlaps = find_benchmark_overlaps(
        make_documents(spark, [text]), make_benchmark(spark, [item])
    )
    assert collect_sorted(overlaps) == [(0, 0, 100_000, 100_025, 10, 2)]


def test_short_items_require_exact_match_and_items_below_min_length_are_ignored(spark):
    short, too_short = prose(5, 9), prose(6, 7)
    docs = make_documents(spark, [["x", *short], replace_words(short, {8}), too_short])
    assert collect_sorted(
        find_benchmark_overlaps(docs, make_benchmark(spark, [short, too_short])),
        "doc_id",
        "item_id",
    ) == [(0, 0)]


def test_handles_null_empty_and_duplicate_rows(spark):
    item = prose(7, 20)
    docs = add_conflicting_columns(
        make_documents(spark, [item, item, None, "", item], [1, 1, 2, 3, None])
    )
    overlaps = find_benchmark_overlaps(
        docs, make_benchmark(spark, [item, item, None, "", item], [1, 1, 2, 3, None])
    )
    expected_flags = [
        (None, True, 2),
        (1, True, 2),
        (1, True, 2),
        (2, False, 0),
        (3, False, 0),
    ]
    assert collect_sorted(flag_contaminated(docs, overlaps)) == expected_flags
    clean_docs = drop_contaminated(docs, overlaps)
    assert (clean_docs.columns, collect_sorted(clean_docs, "doc_id")) == (
        docs.columns,
        [(2,), (3,)],
    )


@pytest.mark.parametrize(("n_docs", "n_items"), [(0, 1), (1, 0)])
def test_empty_corpus_or_benchmark_has_no_overlaps(spark, n_docs, n_items):
    docs = make_documents(spark, [prose(8, 20)] * n_docs)
    items = make_benchmark(spark, [prose(8, 20)] * n_items)
    assert (
        collect_sorted(flag_contaminated(docs, find_benchmark_overlaps(docs, items)))
        == [(0, False, 0)] * n_docs
    )


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="No mask fits"):
        SpacedSeeds(masks=("1111111",))
