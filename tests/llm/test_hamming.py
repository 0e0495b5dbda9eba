import random

import pytest
from pyspark.sql.functions import col

from kinroll.llm.hamming import find_nearest_codes, sign_code
from tests.building import collect_sorted, make_df
from tests.llm.corpus import add_conflicting_columns


def search(spark, codes, queries, k, **settings):
    dfs = (
        add_conflicting_columns(make_df(spark, "id long, code binary", rows))
        for rows in (codes, queries)
    )
    return collect_sorted(find_nearest_codes(*dfs, k, **settings))


def brute_force(codes, queries, k):
    neighbours = []
    for query_id, query in queries:
        distances = [
            ((int.from_bytes(query) ^ int.from_bytes(code)).bit_count(), code_id)
            for code_id, code in codes
            if code_id != query_id
        ]
        neighbours += [
            (query_id, rank, code_id, distance)
            for rank, (distance, code_id) in enumerate(sorted(distances)[:k], start=1)
        ]
    return neighbours


@pytest.mark.parametrize(
    ("width", "settings"), [(3, {}), (17, dict(shard_rows=70, block_queries=9))]
)
def test_neighbours_match_brute_force_with_ties_and_skewed_codes(
    spark, width, settings
):
    rng = random.Random(width)
    codes = [
        (n, rng.randbytes(width) if n % 3 else b"\x55" * width) for n in range(1500)
    ]
    assert search(spark, codes, codes[::50], 5, **settings) == brute_force(
        codes, codes[::50], 5
    )


def test_handles_edge_case_rows_and_fewer_than_k_codes(spark):
    codes = [
        (1, b"\x00"),
        (1, b"\x00"),
        (2, b"\x01\x03"),
        (2, b"\x0f"),
        (3, None),
        (None, b"\x00"),
        (4, b""),
    ]
    assert search(spark, codes, [(1, b"\x00"), (3, None)], 10) == [
        (1, 1, 4, 0),
        (1, 2, 2, 3),
    ]


def test_empty_codes_or_queries_return_no_rows(spark):
    assert (
        search(spark, [], [(1, b"\x00")], 3)
        == search(spark, [(1, b"\x00")], [], 3)
        == []
    )


def test_sign_code_packs_sign_bits(spark):
    vectors = [[1.0, -1.0, None, 0.0, float("nan"), 2.0, 0.5, 3.0, 9.0], [], None]
    df = make_df(spark, "n int, vector array<float>", enumerate(vectors))
    encoded = df.select("n", sign_code(col("vector")).alias("code"))
    assert collect_sorted(encoded) == [(0, b"\x87\x80"), (1, None), (2, None)]
