from collections import Counter
from math import exp, log

import pytest

from kinroll.llm.language import (
    CharNgramFeatures,
    identify_languages,
    train_language_model,
)
from tests.building import collect_sorted, make_df
from tests.llm.corpus import make_documents, prose, add_conflicting_columns

ALPHABETS = {"aa": "abcdefgh", "bb": "defghijk", "el": "αβγδεζηθ"}


def make_labelled_documents(spark, rows):
    return add_conflicting_columns(make_df(spark, "text string, lang string", rows))


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (" ".join(prose(n, 50, alphabet)), lang)
        for lang, alphabet in ALPHABETS.items()
        for n in range(20)
    ]
    return train_language_model(
        make_labelled_documents(spark, [*rows, ("xyz", None), (None, "aa")])
    )


def test_identifies_language_of_unseen_texts_case_insensitively(spark, model):
    texts = [
        " ".join(prose(100 + n, 8, alphabet)).upper()
        for alphabet in ALPHABETS.values()
        for n in range(30)
    ]
    predictions = collect_sorted(
        identify_languages(make_documents(spark, texts), model), "doc_id", "lang_pred"
    )
    assert [lang for _, lang in predictions] == [
        lang for lang in ALPHABETS for _ in range(30)
    ]


def test_score_is_naive_bayes_posterior(spark):
    def count_ngrams(text: str) -> Counter:
        return Counter([*text.replace(" ", ""), *zip(f" {text}", f"{text} ")])

    def log_likelihood(counts: Counter) -> float:
        total = counts.total() + 0.1 * 2**20
        return (
            sum(
                n * log((counts[ngram] + 0.1) / total)
                for ngram, n in count_ngrams("ab c").items()
            )
            / 2
        )

    model = train_language_model(
        make_labelled_documents(spark, [("abab a", "x"), ("ab", "x"), ("cb c", "y")]),
        CharNgramFeatures(2, 20),
    )
    odds = 2 * exp(
        log_likelihood(count_ngrams("abab a") + count_ngrams("ab"))
        - log_likelihood(count_ngrams("cb c"))
    )
    (row,) = identify_languages(make_documents(spark, ["ab c"]), model).collect()
    assert (row.lang_pred, row.score) == (
        "x" if odds > 1 else "y",
        pytest.approx(max(odds, 1) / (odds + 1), abs=1e-4),
    )


def test_long_texts_are_not_truncated(spark, model):
    text = [*prose(1, 40_000, ALPHABETS["aa"]), *prose(2, 90_000, ALPHABETS["el"])]
    assert collect_sorted(
        identify_languages(make_documents(spark, [text]), model), "lang_pred"
    ) == [("el",)]


def test_handles_null_empty_non_alphabetic_and_duplicate_rows(spark, model):
    docs = add_conflicting_columns(
        make_documents(
            spark, [None, "", "12 ½ 🙂!", "αβγ δεζ", "αβγ δεζ"], [1, 2, None, 4, 4]
        )
    )
    predictions = identify_languages(docs, model)
    assert sorted(predictions.columns) == sorted(docs.columns)
    undetermined = [(None, "und", 0), (1, "und", 0), (2, "und", 0)]
    assert (
        collect_sorted(predictions, "doc_id", "lang_pred", "score")
        == undetermined + [(4, "el", pytest.approx(1))] * 2
    )
    assert identify_languages(docs.limit(0), model).count() == 0


def test_ties_break_alphabetically_and_untrained_model_returns_undetermined(spark):
    tied = train_language_model(
        make_labelled_documents(spark, [("abc", "y"), ("abc", "x")])
    )
    untrained = train_language_model(make_labelled_documents(spark, []))
    predictions = [
        collect_sorted(
            identify_languages(make_documents(spark, ["abc"]), m), "lang_pred", "score"
        )
        for m in (tied, untrained)
    ]
    assert predictions == [[("x", 0.5)], [("und", 0)]]


def test_rejects_too_many_languages(spark):
    with pytest.raises(ValueError, match="more than 2"):
        train_language_model(
            make_labelled_documents(spark, [("a", lang) for lang in "xyz"]),
            max_languages=2,
        )
