"""Tests for the generic operators, using low size thresholds to exercise the code paths for large inputs."""

import random
from datetime import date
from itertools import pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, desc, spark_partition_id

from kinroll.model import ATTENDANCE, CHILDREN
from kinroll.operators.derive import prepare_inserts
from kinroll.operators.distinct import count_rows_and_ids
from kinroll.operators.graphs import connected_components, resolve_claims_in_order
from kinroll.operators.keys import assign_ids, fill_missing_ids, first_per_key
from kinroll.operators.reshape import ones, union_with_label, aggregate_totals
from kinroll.operators.states import with_state_before
from tests import one_by_one
from tests.building import NOW, collect_sorted, make_df


def test_assign_ids_follows_sort_order_across_partitions(uncoalesced):
    df = (
        uncoalesced.range(10_000)
        .select((col("id") * 7919 % 10_000).alias("rank"))
        .repartition(5)
    )
    numbered_df, max_id = assign_ids(df, "row_id", [desc("rank")], after=2**40)
    assert numbered_df.rdd.getNumPartitions() > 1
    assert max_id == 2**40 + 10_000
    assert numbered_df.filter(col("row_id") == max_id - col("rank")).count() == 10_000


def test_fill_missing_ids_keeps_existing_ids_and_assigns_consecutive_new_ids(
    uncoalesced,
):
    df = make_df(
        uncoalesced,
        "name string, row_id long",
        [("a", None), ("b", 3), ("c", None), ("d", 1), ("e", None)],
    )
    numbered_df, max_id = fill_missing_ids(df, "row_id", ["name"], after=7)
    assert (collect_sorted(numbered_df), max_id) == (
        [("a", 8), ("b", 3), ("c", 9), ("d", 1), ("e", 10)],
        10,
    )


def test_first_per_key_keeps_entire_first_row_including_nulls(spark):
    df = make_df(
        spark,
        "key int, place int, value string",
        [(1, 2, "later"), (1, 1, None), (2, 9, "only")],
    )
    assert collect_sorted(first_per_key(df, ["key"], ["place"])) == [
        (1, 1, None),
        (2, 9, "only"),
    ]


def test_distinct_id_count_is_exact_across_long_range(spark):
    ids = [*range(-130, 130), 2**32, 2**63 - 1, -(2**63)]
    df = make_df(
        spark,
        "kind int, id long",
        [*((1, n) for n in [*ids, *ids, None]), (2, None), (None, 63)],
    )
    counts_df = count_rows_and_ids(df.repartition(3), ["kind"], "id", "rows", "ids")
    assert collect_sorted(counts_df) == [
        (None, 1, 1),
        (1, 2 * len(ids) + 1, len(ids)),
        (2, 1, 0),
    ]


def test_union_with_label_aligns_columns_by_name(spark):
    sheet_dfs = {
        "first": make_df(spark, "a int, b int", [(1, 2)]),
        "second": make_df(spark, "c int, a int", [(3, 4)]),
    }
    assert collect_sorted(union_with_label("sheet", sheet_dfs)) == [
        ("first", 1, 2, None),
        ("second", 4, None, 3),
    ]


def test_aggregate_totals_returns_zero_for_empty_inputs(spark):
    assert collect_sorted(
        aggregate_totals([ones(spark.range(3), "some"), ones(spark.range(0), "none")])
    ) == [(3, 0)]


def test_defaults_fill_omitted_columns_but_not_explicit_nulls(spark):
    omitted_df = make_df(spark, "child_id long", [[1]])
    null_df = make_df(spark, "was_present boolean", [[None]])
    assert collect_sorted(
        prepare_inserts(omitted_df, ATTENDANCE, NOW),
        "was_present",
        "created_at",
        "notes",
    ) == [(True, NOW, None)]
    assert collect_sorted(prepare_inserts(null_df, ATTENDANCE, NOW), "was_present") == [
        (None,)
    ]


def test_birth_date_overrides_provided_age_on_insert(spark):
    df = make_df(
        spark,
        "date_of_birth date, age int, gender string",
        [(NOW.date().replace(year=2020), 99, "Female")],
    )
    derived_rows = collect_sorted(
        prepare_inserts(df, CHILDREN, NOW), "age", "age_group", "relationship_to_parent"
    )
    assert derived_rows == [(6, "Primary (6-9 years)", "Daughter")]


@pytest.mark.parametrize("batch_rows", [1, 40, 10_000])
def test_connected_components_on_chain_star_and_random_graphs(spark, batch_rows):
    spark = spark.newSession()
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    rng = random.Random(3)
    chain = list(pairwise(range(300)))
    star = [(1000, leaf) for leaf in range(1001, 1200)]
    edges = (
        chain
        + star
        + [(rng.randrange(2000, 2150), rng.randrange(2000, 2150)) for _ in range(90)]
    )
    components_df = connected_components(make_df(spark, "a long, b long", edges))
    actual = {
        frozenset(nodes)
        for _, nodes in components_df.groupBy("component")
        .agg(collect_list("node"))
        .collect()
    }
    assert actual == one_by_one.find_connected_components(edges)


def test_resolve_claims_accepts_alternate_claims_in_long_conflict_chain(spark):
    chain_df = make_df(
        spark,
        "turn long, a long, b long",
        [(turn, (turn + 1) // 2, turn // 2) for turn in range(330)],
    )
    assert collect_sorted(
        resolve_claims_in_order(chain_df, "turn", ["a", "b"]), "turn"
    ) == [(n,) for n in range(0, 330, 2)]


def test_resolve_claims_matches_sequential_result_with_long_chains_and_hot_key(
    uncoalesced,
):
    claims = [
        (1000 * chain + (link + 1) // 2, 1000 * chain + link // 2)
        for link in range(100)
        for chain in range(200)
    ]
    # The hot key's earliest claim is rejected on its other key, so the hot key is unresolved after the first pass.
    claims += [(-1, 0), *((-1, -n) for n in range(1, 3000))]
    claimed_a, claimed_b, expected = set(), set(), []
    for turn, (a, b) in enumerate(claims):
        if a not in claimed_a and b not in claimed_b:
            claimed_a.add(a), claimed_b.add(b), expected.append((turn,))
    claims_df = make_df(
        uncoalesced,
        "turn long, a long, b long",
        [(turn, *claim) for turn, claim in enumerate(claims)],
    )
    accepted_df = resolve_claims_in_order(claims_df, "turn", ["a", "b"])
    assert collect_sorted(accepted_df, "turn") == expected
    assert (
        accepted_df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
        < len(expected) / 3
    )


@pytest.mark.parametrize("block_rows", [3, 16, 1000])
def test_with_state_before_matches_sequential_replay_per_key(spark, block_rows):
    rng = random.Random(5)
    events = [
        (rng.choice([0, 0, 0, 1, 2, step]), step, rng.sample(range(4), 4))
        for step in range(400)
    ]
    state_by_key, expected = {}, []
    for key, step, transitions in events:
        expected.append((step, state_by_key.get(key, 0)))
        state_by_key[key] = transitions[state_by_key.get(key, 0)]
    events_df = make_df(
        spark, "key long, step long, moves array<int>", rng.sample(events, len(events))
    )
    assert (
        collect_sorted(
            with_state_before(events_df, "key", ["step"], len(events), block_rows),
            "step",
            "state",
        )
        == expected
    )
