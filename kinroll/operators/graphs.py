"""Iterative graph algorithms over rows linked by shared values. Each iteration ends in a checkpoint."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_min,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from kinroll.operators.joins import lookup_join
from kinroll.operators.reshape import union_by_name
from kinroll.session import materialize


def resolve_claims_in_order(
    claims: DataFrame, order_column: str, keys: Sequence[str]
) -> DataFrame:
    """Return the claims granted when each, in order, acquires all its keys unless one is already taken.

    This is a greedy maximal independent set. ``order_column`` must be a unique number, and every claim needs at
    least one non-null key. A claim that is the earliest on all its keys is always granted, and any claim sharing
    a key with it is rejected, so one iteration resolves all such claims in parallel (Blelloch, Fineman and Shun,
    SPAA 2012). Iteration continues while there is a hot key, for at most a logarithmic number of rounds. The
    remaining claims form independent conflict chains (connected components), which are resolved in parallel
    with one sequential scan each.
    """
    pending = claims.select(order_column, *keys)
    granted = []
    while True:
        earliest = _with_earliest_claims(pending, order_column, keys).filter(
            array_min("_firsts") == col(order_column)
        )
        granted.append(materialize(earliest.drop("_firsts")))
        pending = materialize(_drop_conflicting_claims(pending, granted[-1], keys))
        total_key_count, max_key_count = _measure_key_contention(pending, keys)
        if not total_key_count:
            return union_by_name(granted)
        if max_key_count**2 <= total_key_count or 2 ** len(granted) > max_key_count:
            return union_by_name(
                [*granted, _resolve_conflict_chains(pending, order_column, keys)]
            )


def _with_earliest_claims(
    claims: DataFrame, order_column: str, keys: Sequence[str]
) -> DataFrame:
    """Add ``_firsts``: the earliest claim on each key of a claim, or the claim itself where that key is null."""
    joined = claims
    aliases = [f"_first_{key}" for key in keys]
    for key, alias in zip(keys, aliases):
        joined = lookup_join(
            joined,
            claims.filter(col(key).isNotNull())
            .groupBy(key)
            .agg(F.min(order_column).alias(alias)),
            [key],
        )
    return joined.select(
        order_column,
        *keys,
        array(*(coalesce(alias, order_column) for alias in aliases)).alias("_firsts"),
    )


def _drop_conflicting_claims(
    claims: DataFrame, granted: DataFrame, keys: Sequence[str]
) -> DataFrame:
    for key in keys:
        claims = lookup_join(claims, granted.select(key).dropna(), [key], "left_anti")
    return claims


def _measure_key_contention(claims: DataFrame, keys: Sequence[str]) -> tuple[int, int]:
    """Return the total number of non-null key occurrences and the count of the most frequent key value."""
    key_hashes = array_compact(
        array(*(when(col(key).isNotNull(), xxhash64(lit(key), key)) for key in keys))
    )
    counts = claims.select(explode(key_hashes).alias("key")).groupBy("key").count()
    return tuple(
        value or 0 for value in counts.agg(F.sum("count"), F.max("count")).first()
    )


def _resolve_conflict_chains(
    claims: DataFrame, order_column: str, keys: Sequence[str]
) -> DataFrame:
    def filter_granted_claims(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        current_chain, taken_keys = None, set()
        for batch in batches:
            granted_mask = []
            for claim in batch.to_pylist():
                if claim["_chain"] != current_chain:
                    current_chain, taken_keys = claim["_chain"], set()
                claim_keys = {
                    (key, claim[key]) for key in keys if claim[key] is not None
                }
                granted_mask.append(taken_keys.isdisjoint(claim_keys))
                if granted_mask[-1]:
                    taken_keys |= claim_keys
            yield batch.filter(pa.array(granted_mask, pa.bool_()))

    edges = _with_earliest_claims(claims, order_column, keys).select(
        order_column, explode("_firsts")
    )
    with_chain = claims.join(
        connected_components(edges).toDF(order_column, "_chain"), order_column
    )
    sorted_claims = with_chain.repartition("_chain").sortWithinPartitions(
        "_chain", order_column
    )
    return materialize(
        sorted_claims.mapInArrow(filter_granted_claims, with_chain.schema).drop(
            "_chain"
        )
    )


def connected_components(edges: DataFrame, depth: int = 0) -> DataFrame:
    """Label each ``node`` of the undirected ``edges`` (two id columns) with a representative of its ``component``.

    Every node is merged into the lowest-ranked node reachable within any one Arrow batch of edges. Ranking by id
    collapses a star centred on a low id in one iteration. Every third iteration ranks by hash instead, which
    shrinks any graph by a constant factor on average, so even a path needs only a logarithmic number of
    iterations (randomised contraction: Bögeholz, Brand and Todor, ICDE 2020).
    """

    def find_local_components(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, ranks = np.array(
                [column.to_numpy() for column in batch.columns]
            ).reshape(2, -1)
            _, first_indices, endpoints = np.unique(
                ranks, return_index=True, return_inverse=True
            )
            roots = np.arange(len(first_indices))
            endpoints = endpoints.reshape(2, -1)
            while (endpoints[0] != endpoints[1]).any():
                np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
                while (roots != roots[roots]).any():
                    roots = roots[roots]
                endpoints = roots[endpoints]
            yield pa.record_batch(
                {"node": ids[first_indices], "near": ids[first_indices[roots]]}
            )

    def node_rank(node_column: str) -> Column:
        return xxhash64(lit(depth), node_column) if depth % 3 == 2 else col(node_column)

    endpoints = [col(name).cast("long") for name in ("node", "other")]
    edges = (
        edges.toDF("node", "other")
        .select(least(*endpoints).alias("low"), greatest(*endpoints).alias("high"))
        .distinct()
    )
    ranked = edges.sortWithinPartitions("low").withColumns(
        {"low_rank": node_rank("low"), "high_rank": node_rank("high")}
    )
    local_components = materialize(
        ranked.mapInArrow(find_local_components, "node long, near long")
    )
    components = local_components.groupBy("node").agg(
        min_by("near", node_rank("near")).alias("component")
    )
    # A node has at most one row per batch, so this join is not skewed.
    contracted_edges = materialize(
        local_components.join(components, "node")
        .filter("near != component")
        .select("near", "component")
    )
    if contracted_edges.isEmpty():
        return components
    relabelled = lookup_join(
        components,
        connected_components(contracted_edges, depth + 1).toDF("component", "coarser"),
        ["component"],
    )
    return relabelled.select(
        "node", coalesce("coarser", "component").alias("component")
    )
