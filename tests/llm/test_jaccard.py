import random
from collections import Counter
from itertools import combinations

import pytest

from kinroll.llm import jaccard
from kinroll.llm.crowded_bands import cluster_by_rare_shingles
from kinroll.llm.jaccard import jaccard_join, deduplicate_by_class
from kinroll.llm.minhash import Banding, choose_banding, with_band_hashes
from tests import one_by_one
from tests.building import collect_sorted
from tests.llm.corpus import make_documents, prose, add_conflicting_columns


def brute_force(texts: dict[int, str]) -> list[tuple[int, int, int]]:
    tokens = {doc_id: text.lower().split() for doc_id, text in texts.items()}
    shingles = {
        doc_id: {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        for doc_id, words in tokens.items()
    }
    pairs = combinations(shingles, 2)
    edges = [
        (a, b)
        for a, b in pairs
        if 9 * len(shingles[a] & shingles[b])
        >= 4 * (len(shingles[a]) + len(shingles[b]))
    ]
    component_ids = {
        node: min(component)
        for component in one_by_one.find_connected_components(edges)
        for node in component
    }
    degrees = Counter(node for edge in edges for node in edge)
    return sorted(
        (doc_id, component_ids.get(doc_id, doc_id), degrees[doc_id]) for doc_id in texts
    )


@pytest.fixture(scope="module")
def texts() -> list[str]:
    """Return exact duplicates, loose and tight near-duplicate clusters, a long chain, and texts sharing only a passage."""
    rng = random.Random(1)
    base = prose(1, 150)
    long_text = prose(2, 700)

    def make_variant(n_edits: int) -> list[str]:
        positions = rng.sample(range(len(base)), n_edits)
        return [
            f"x{rng.random()}" if position in positions else word
            for position, word in enumerate(base)
        ]

    groups = [
        [make_variant(rng.randrange(5)) for _ in range(150)],
        [[*prose(3, 200), f"end{n}"] for n in range(100)],
        [long_text[start : start + 104] for start in range(0, 590, 10)],
        [[*prose(4, 60), *prose(100 + n, 5 + n)] for n in range(40)],
        [prose(200 + n % 30, 30) for n in range(50)],
    ]
    corpus = [" ".join(words) for group in groups for words in group]
    return rng.sample(corpus, len(corpus))


@pytest.mark.parametrize("block_size", [768, 16])
def test_classes_and_link_counts_match_brute_force(spark, texts, block_size):
    assert collect_sorted(
        jaccard_join(make_documents(spark, texts), block_size=block_size)
    ) == brute_force(dict(enumerate(texts)))


def test_classes_are_unchanged_when_link_counting_is_disabled(uncoalesced, texts):
    expected = [row[:2] for row in brute_force(dict(enumerate(texts)))]
    assert (
        collect_sorted(
            jaccard_join(make_documents(uncoalesced, texts), count_links=False)
        )
        == expected
    )


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    a = prose(1, 104)
    b = prose(2, 104)
    long_text = prose(3, 100_000)
    docs = make_documents(
        spark,
        [
            a,
            a[:84],
            b,
            b[:83],
            long_text,
            [*long_text, "more"],
            [*long_text[:60_000], *prose(4, 40_000)],
        ],
    )
    assert collect_sorted(jaccard_join(docs)) == [
        (0, 0, 1),
        (1, 0, 1),
        (2, 2, 0),
        (3, 3, 0),
        (4, 4, 1),
        (5, 4, 1),
        (6, 6, 0),
    ]


def test_texts_sharing_only_a_template_are_not_compared(spark, monkeypatch):
    pages = [[*prose(1, 80), *prose(10 + n, 25)] for n in range(900)]
    texts = [
        " ".join(words)
        for words in [*pages, *([*words, "edited"] for words in pages[::9])]
    ]
    original_verify, row_counts = jaccard._verify, []
    monkeypatch.setattr(
        jaccard,
        "_verify",
        lambda df, *args: row_counts.append(df.count()) or original_verify(df, *args),
    )
    assert collect_sorted(
        jaccard_join(make_documents(spark, texts), block_size=2)
    ) == brute_force(dict(enumerate(texts)))
    assert row_counts[0] < 2 * len(texts)


def test_rare_shingle_clustering_groups_pair_exactly_at_threshold(spark):
    a, b = prose(1, 104), prose(2, 104)
    clusters = dict(
        collect_sorted(
            cluster_by_rare_shingles(
                make_documents(spark, [a, a[:84], b, b[:83]]).toDF("node", "text"),
                5,
                0.8,
            )
        )
    )
    assert clusters[0] == clusters[1] and 2 not in clusters


def test_handles_null_empty_and_duplicate_rows(spark):
    rows = {None: "a b", 1: None, 2: "", 3: " ", 4: "a b", 5: "A\n b", 6: "a b c"}
    docs = add_conflicting_columns(
        make_documents(spark, [*rows.values(), "a b"], [*rows, 4])
    )
    classes = jaccard_join(docs)
    assert collect_sorted(classes) == [
        (1, 1, 0),
        (2, 2, 0),
        (3, 3, 0),
        (4, 4, 1),
        (5, 4, 1),
        (6, 6, 0),
    ]
    deduplicated = deduplicate_by_class(docs, classes)
    assert (deduplicated.columns, collect_sorted(deduplicated, "doc_id")) == (
        docs.columns,
        [(1,), (2,), (3,), (4,), (6,)],
    )
    assert collect_sorted(jaccard_join(make_documents(spark, []))) == []


@pytest.mark.parametrize(
    ("threshold", "recall"),
    [(0.8, 0.9999), (0.8, 0.999999), (0.5, 0.99), (0.95, 0.9), (1, 0.9)],
)
def test_banding_meets_target_recall_with_fewest_bands(threshold, recall):
    banding = choose_banding(threshold, recall, 192)
    assert banding.bands * banding.rows <= 192
    assert (
        banding._replace(bands=banding.bands - 1).recall(threshold)
        < recall
        <= banding.recall(threshold)
    )


def test_band_collision_rate_matches_theoretical_recall(spark):
    pairs = [
        text
        for n in range(1000)
        for words in [prose(n, 104)]
        for text in (words, words[:84])
    ]
    bands = [
        bands
        for _, bands in collect_sorted(
            with_band_hashes(make_documents(spark, pairs), 5, Banding(4, 6)),
            "doc_id",
            "bands",
        )
    ]
    collisions = sum(not set(a).isdisjoint(b) for a, b in zip(bands[::2], bands[1::2]))
    assert collisions / 1000 == pytest.approx(Banding(4, 6).recall(0.8), abs=0.04)
