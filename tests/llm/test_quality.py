import re
from collections import Counter
from itertools import pairwise
from math import log

import numpy as np
import pytest

from kinroll.llm.quality import (
    fit_log_ratios,
    importance_resample,
    with_importance_weights,
    resample_by_quality,
)
from tests.building import collect_sorted, make_df
from tests.llm.corpus import make_documents, prose, add_conflicting_columns


def make_labels(spark, rows):
    return add_conflicting_columns(make_df(spark, "doc_id long, quality int", rows))


def test_weights_equal_log_ratio_of_target_and_raw_models(spark):
    def count_ngrams(*texts: str) -> Counter:
        tokenized = [re.findall(r"\w+|[^\w\s]+", text.lower()) for text in texts]
        return Counter(
            ngram for tokens in tokenized for ngram in [*tokens, *pairwise(tokens)]
        )

    texts = [
        "A good text.",
        "a good one",
        "buy$$$ buy$$$ a text",
        " ".join(["a", "text"] * 100_000),
    ]
    target = count_ngrams(*texts[:2])
    raw = count_ngrams(*texts)
    log_ratios = {
        ngram: log((target[ngram] + 1) / (n * target.total() / raw.total() + 1))
        for ngram, n in raw.items()
    }
    fitted = fit_log_ratios(
        make_documents(spark, texts[:2]), make_documents(spark, texts), smoothing=1
    )
    actual = [
        row.log_weight
        for row in with_importance_weights(make_documents(spark, texts), fitted)
        .orderBy("doc_id")
        .collect()
    ]
    assert actual == pytest.approx(
        [
            sum(n * log_ratios[ngram] for ngram, n in count_ngrams(text).items())
            for text in texts
        ]
    )


def test_samples_documents_in_proportion_to_weight(uncoalesced):
    # Each token has weight 3, so a one-word document is three times as likely to be sampled as an empty one.
    docs = make_documents(uncoalesced, ["", "word"] * 10_000)
    log_ratios = np.full(8, log(3))
    resampled_df = importance_resample(docs, log_ratios, k=600)
    selected_ids = collect_sorted(resampled_df.filter("selected"), "doc_id")
    assert collect_sorted(resampled_df, "draw") == [(n,) for n in range(1, 20_001)]
    assert (
        len(selected_ids) == 600
        and 0.69 < sum(doc_id % 2 for (doc_id,) in selected_ids) / 600 < 0.80
    )
    assert (
        collect_sorted(
            importance_resample(docs.repartition(5), log_ratios, k=600).filter(
                "selected"
            ),
            "doc_id",
        )
        == selected_ids
    )
    assert (
        collect_sorted(
            importance_resample(docs, log_ratios, k=600, seed=1).filter("selected"),
            "doc_id",
        )
        != selected_ids
    )


def test_excludes_unlabeled_low_quality_documents(spark):
    texts = [
        prose(n, 80, "abc") if n % 4 else [f"{word}$$$" for word in prose(n, 80, "abc")]
        for n in range(200)
    ]
    resampled_df = resample_by_quality(
        make_documents(spark, texts),
        make_labels(spark, [(n, int(n % 4 > 0)) for n in range(40)]),
    )
    assert collect_sorted(resampled_df.filter("NOT selected"), "doc_id") == [
        (n,) for n in range(0, 200, 4)
    ]


def test_handles_edge_case_rows_and_missing_labels(spark):
    docs = add_conflicting_columns(
        make_documents(spark, [None, "", "a", "a", "b"], [1, 2, 3, 3, None])
    )
    resampled_df = resample_by_quality(docs, make_labels(spark, [(1, None), (None, 1)]))
    assert collect_sorted(resampled_df, "doc_id", "log_weight", "selected") == [
        (n, 0, True) for n in (None, 1, 2, 3, 3)
    ]
    assert (
        resample_by_quality(
            make_documents(spark, []), make_labels(spark, [(1, 1)])
        ).count()
        == 0
    )
