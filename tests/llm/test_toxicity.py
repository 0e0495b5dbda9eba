import random
from itertools import accumulate

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kinroll.llm.toxicity import (
    find_maximal_segments,
    score_toxicity,
    train_toxicity_model,
)
from tests.building import collect_sorted, make_df
from tests.llm.corpus import (
    collect_by_id,
    make_documents,
    prose,
    add_conflicting_columns,
)

# Made-up words stand in for insults.
INSULTS = ["zorx", "quzzle", "wyrtz", "vuxy"]
VOCABULARY = prose(0, 400)


def text(seed: int, n_insults: int = 0, size: int = 120) -> list[str]:
    rng = random.Random(seed)
    words = rng.choices(VOCABULARY, k=size) + rng.choices(INSULTS, k=n_insults)
    return rng.sample(words, len(words))


def train(spark, texts, labels):
    labels_df = make_df(spark, "doc_id long, toxic int", labels)
    return train_toxicity_model(
        add_conflicting_columns(make_documents(spark, texts)),
        add_conflicting_columns(labels_df),
    )


@pytest.fixture(scope="module")
def model(spark):
    """Train on a corpus where some clean texts have one insult and a toxic, rare-topic text has many near-duplicates."""
    texts = [text(n, 5 if n % 5 == 0 else n % 40 == 1) for n in range(600)]
    texts += [[*text(0, 5), "rhubarb", f"copy{n}"] for n in range(100)]
    return train(
        spark,
        texts,
        [(n, int(n % 5 == 0 or n >= 600)) for n in range(700)] + [(1, None), (None, 1)],
    )


def brute_force_segments(
    scores: list[int], low: int, high: int
) -> list[tuple[int, int, int]]:
    """Find maximal segments by taking the highest-scoring one (shortest on ties) and recursing on both sides."""
    candidates = (
        (sum(scores[a:b]), a - b, a, b)
        for a in range(low, high)
        for b in range(a + 1, high + 1)
    )
    total, _, a, b = max(candidates, default=(0, 0, 0, 0))
    return (
        [
            *brute_force_segments(scores, low, a),
            (a, b - 1, total),
            *brute_force_segments(scores, b, high),
        ]
        if total > 0
        else []
    )


@settings(max_examples=500)
@given(st.lists(st.integers(-6, 5), max_size=25))
def test_maximal_segments_match_brute_force(scores):
    prefix_sums = list(accumulate(scores, initial=0))
    positive_indices = [i for i, score in enumerate(scores) if score > 0]
    segments = find_maximal_segments(
        [prefix_sums[i] for i in positive_indices],
        [prefix_sums[i + 1] for i in positive_indices],
    )
    assert [
        (positive_indices[a], positive_indices[b], total) for a, b, total in segments
    ] == brute_force_segments(scores, 0, len(scores))


def test_classifies_unseen_texts(spark, model):
    scored_df = score_toxicity(
        make_documents(spark, (text(1000 + n, 4 * (n % 2)) for n in range(100))), model
    )
    assert [
        score >= 0.3 for _, score in collect_sorted(scored_df, "doc_id", "score")
    ] == [False, True] * 50


def test_near_duplicates_do_not_inflate_rare_word_toxicity(spark, model):
    assert (
        score_toxicity(make_documents(spark, ["rhubarb " * 5]), model).first().score
        < 0.05
    )


def test_locates_toxic_passages_in_long_text_and_ignores_isolated_words(spark, model):
    toxic_text = "Zorx, quzzle é wyrtz vuxy zorx WYRTZ"
    clean_text = " ".join(text(1, size=40_000))
    long_text = (
        f"🙂 {clean_text} {toxic_text} {clean_text} vuxy {clean_text} {toxic_text}"
    )
    rows = collect_by_id(
        score_toxicity(make_documents(spark, [long_text, f"{clean_text} vuxy"]), model)
    )
    assert [long_text[passage.start : passage.end] for passage in rows[0].passages] == [
        toxic_text,
        toxic_text,
    ]
    assert rows[0].score > 0.9 and rows[1].score < 0.1 and rows[1].passages == []


def test_handles_edge_case_rows(spark, model):
    docs = add_conflicting_columns(
        make_documents(
            spark, [None, "", "?!", text(1, 9), text(1, 9)], [1, 2, None, 4, 4]
        )
    )
    scored_df = score_toxicity(docs, model)
    scores = [score for _, score in collect_sorted(scored_df, "doc_id", "score")]
    assert (
        0 < scores[0] == scores[1] == scores[2] < 0.05 and scores[3] == scores[4] > 0.9
    )
    assert (
        sorted(scored_df.columns) == sorted(docs.columns)
        and score_toxicity(docs.limit(0), model).count() == 0
    )


@pytest.mark.parametrize("labels", [[], [(0, 0)]])
def test_scores_are_low_without_toxic_training_examples(spark, labels):
    assert (
        score_toxicity(
            make_documents(spark, [INSULTS]), train(spark, [text(1)], labels)
        )
        .first()
        .score
        < 0.1
    )
