"""Builders for small test corpora. All texts, people, contact details and keys in these tests are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.building import make_df

# Names of the operators' output and intermediate columns, plus one name that needs quoting.
CONFLICTING_COLUMNS = (
    "score spans passages log_weight lang_pred redacted row doc turn node digest leader leaky label fold count host"
    " shard blocks piece length code query bands n_words is_copy a.b"
).split()


def prose(seed: int, n_words: int, alphabet: str = "abcdefghijklmnop") -> list[str]:
    """Generate random words; different seeds rarely produce the same word."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(alphabet, k=rng.randint(2, 11))) for _ in range(n_words)
    ]


def make_documents(
    spark: SparkSession,
    texts: Iterable[str | list[str] | None],
    ids: Iterable | None = None,
) -> DataFrame:
    """Create a documents DataFrame; ``ids`` defaults to sequential ids from 0. A text may be a list of words."""
    texts = [" ".join(text) if isinstance(text, list) else text for text in texts]
    return make_df(
        spark,
        "doc_id long, text string",
        zip(range(len(texts)) if ids is None else ids, texts),
    )


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *(
            lit("other").alias(name)
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        ),
    )


def read_sample_rows(sample_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{sample_dir}/{name}.parquet").to_pylist()


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    return {row[key]: row for row in df.collect()}
