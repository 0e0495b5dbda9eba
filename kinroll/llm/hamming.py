"""Exact k-nearest-neighbour search over binary codes by multi-index hashing (Norouzi, Punjani and Fleet, CVPR 2012).

Codes are split into m segments, each with its own hash table. A code that differs from the query by more than
r bits in every segment is at least m(r + 1) bits away. Each pass therefore probes the segment values exactly r
bits from the query's, verifies the candidates, and finalizes the queries whose k-th distance is below that bound.

Hash tables are built per shard of bounded size, but the k-th distance is merged across all shards after every
pass. A larger dataset has closer neighbours, so every shard terminates earlier.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import ceil, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    count,
    explode,
    floor,
    get,
    length,
    lit,
    lpad,
    nanvl,
    pmod,
    rpad,
    sequence,
    size,
    transform,
    unhex,
    when,
    xxhash64,
)

from kinroll.llm.batches import ddl_to_arrow_schema, slice_by_size
from kinroll.llm.words import concat_ranges
from kinroll.operators.joins import lookup_join
from kinroll.operators.reshape import union_by_name
from kinroll.session import materialize

_NEIGHBOR_SCHEMA = "query binary, neighbor_id long, distance int"
_LOOKUP_BATCH_SIZE = 1 << 19


def sign_code(vector: Column) -> Column:
    """Binarize a vector to one bit per component, set if it is positive. Returns null for a null or empty vector."""

    def encode_byte(byte_index: Column) -> Column:
        components = (
            nanvl(get(vector, byte_index * 8 + bit), lit(0.0)) for bit in range(8)
        )
        value = sum(
            when(component > 0, 0x80 >> bit).otherwise(0)
            for bit, component in enumerate(components)
        )
        return lpad(F.hex(value), 2, "0")

    byte_indices = sequence(lit(0), floor((size(vector) - 1) / 8).cast("int"))
    return when(
        size(vector) > 0, unhex(array_join(transform(byte_indices, encode_byte), ""))
    )


def find_nearest_codes(
    codes: DataFrame,
    queries: DataFrame,
    k: int = 10,
    shard_rows: int = 1 << 19,
    block_queries: int = 1 << 17,
) -> DataFrame:
    """Find the ``k`` nearest ``codes`` to each query by Hamming distance. Both inputs have ``id`` and ``code`` columns.

    Returns ``query_id``, ``rank`` (1-based), ``neighbor_id`` and ``distance``. Ties are broken by lowest id,
    self-matches are excluded, and a query gets fewer than ``k`` rows if there are too few codes. Rows with a null
    id or code are ignored, duplicate ids keep their lowest code, and shorter codes are zero-padded. Each task
    holds about ``shard_rows`` codes and ``block_queries`` queries; neither setting affects the result.
    """
    codes, queries = (materialize(_deduplicate_codes(df)) for df in (codes, queries))
    n_bytes = max(codes.union(queries).agg(F.max(length("code"))).first()[0] or 0, 1)
    codes, queries = (
        df.withColumn("code", rpad("code", n_bytes, lit(b"\0")))
        for df in (codes, queries)
    )
    # Keep k + 1 because one may be the query itself. Among identical codes, only the lowest ids can be neighbours.
    codes = materialize(_top_k_per_key(codes, "code", k + 1, "id"))
    n_codes = codes.count()
    n_shards = max(
        ceil(n_codes / shard_rows),
        min(codes.sparkSession.sparkContext.defaultParallelism, n_codes),
        1,
    )
    n_segments = ceil(
        8 * n_bytes / min(max(round(log2(n_codes / n_shards + 1)), 8), 20)
    )
    sharded_codes = codes.withColumn(
        "shard", pmod(xxhash64("id"), lit(n_shards)).cast("int")
    )

    top_k = codes.sparkSession.createDataFrame([], _NEIGHBOR_SCHEMA)
    pending = queries.select(col("code").alias("query")).distinct()
    finalized = [top_k]
    radius = 0
    while n_codes and (n_pending := pending.count()):
        n_blocks = ceil(n_pending / block_queries)
        query_blocks = pending.withColumn(
            "block", pmod(xxhash64("query"), lit(n_blocks)).cast("int")
        )
        cogrouped = _replicate_and_group(sharded_codes, "block", n_blocks).cogroup(
            _replicate_and_group(query_blocks, "shard", n_shards)
        )
        candidates = cogrouped.applyInArrow(
            _make_search_fn(n_segments, radius, k + 1), _NEIGHBOR_SCHEMA
        )

        query_window = Window.partitionBy("query")
        within_bound = F.max("distance").over(query_window) < n_segments * (radius + 1)
        is_final = within_bound & (count("*").over(query_window) == min(k + 1, n_codes))
        merged = _top_k_per_key(
            top_k.union(candidates), "query", k + 1, "distance", "neighbor_id"
        )
        merged = materialize(merged.withColumn("proven", is_final))
        finalized.append(merged.filter("proven").drop("proven"))
        top_k = merged.filter("NOT proven").drop("proven")
        pending = materialize(pending.join(finalized[-1], "query", "left_anti"))
        radius = radius + 1

    neighbors = lookup_join(
        queries.toDF("query_id", "query"), union_by_name(finalized), ["query"], "inner"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("distance", "neighbor_id")
    )
    ranked = (
        neighbors.filter("query_id != neighbor_id")
        .withColumn("rank", rank)
        .filter(col("rank") <= k)
    )
    return ranked.select("query_id", "rank", "neighbor_id", "distance")


def _deduplicate_codes(df: DataFrame) -> DataFrame:
    return (
        df.select(col("id").cast("long"), "code")
        .dropna()
        .groupBy("id")
        .agg(F.min("code").alias("code"))
    )


def _top_k_per_key(df: DataFrame, key: str, k: int, *order_by: str) -> DataFrame:
    """Return the first ``k`` rows per key. Spark also applies the limit within each task before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(key).orderBy(*order_by))
    return df.withColumn("turn", row_number).filter(col("turn") <= k).drop("turn")


def _replicate_and_group(df: DataFrame, column: str, n_replicas: int) -> GroupedData:
    return df.withColumn(
        column, explode(sequence(lit(0), lit(n_replicas - 1)))
    ).groupBy("shard", "block")


def _make_search_fn(
    n_segments: int, radius: int, k: int
) -> Callable[[pa.Table, pa.Table], pa.Table]:
    schema = ddl_to_arrow_schema(_NEIGHBOR_SCHEMA)

    def search(shard: pa.Table, block: pa.Table) -> pa.Table:
        """Return each query's ``k`` nearest codes among those whose closest segment is exactly ``radius`` bits away."""
        if not (len(shard) and len(block)):
            return schema.empty_table()
        shard = shard.sort_by("id")
        (code_segments, widths), (query_segments, _) = _split_into_segments(
            shard["code"], n_segments
        ), _split_into_segments(block["query"], n_segments)
        # Pack distance and row index into one integer sort key that matches the result order.
        sentinel = (sum(widths) + 1) * len(shard)
        top_k = np.full((len(block), k), sentinel)
        for segment, n_bits in enumerate(widths):
            for query_idx, code_idx in _find_matches_at_radius(
                code_segments[segment], query_segments[segment], n_bits, radius
            ):
                segment_distances = np.bitwise_count(
                    code_segments.take(code_idx, axis=1)
                    ^ query_segments.take(query_idx, axis=1)
                )
                sort_keys = (
                    segment_distances.sum(axis=0, dtype=np.int64) * len(shard)
                    + code_idx
                )
                # Accept a code only in its first closest segment, to avoid duplicates within and across passes.
                is_new = (segment_distances.argmin(axis=0) == segment) & (
                    sort_keys < top_k[query_idx, -1]
                )
                _merge_top_k(top_k, query_idx[is_new], sort_keys[is_new], sentinel)
        query_idx, rank = np.nonzero(top_k < sentinel)
        distance, code_idx = np.divmod(top_k[query_idx, rank], len(shard))
        columns = [
            block["query"].take(query_idx),
            shard["id"].take(code_idx),
            distance.astype(np.int32),
        ]
        return pa.table(columns, names=schema.names)

    return search


def _split_into_segments(
    codes: pa.ChunkedArray, n_segments: int
) -> tuple[np.ndarray, list[int]]:
    """Return the segment values of each code and the segment widths in bits."""
    packed = np.frombuffer(b"".join(codes.to_pylist()), np.uint8).reshape(
        len(codes), -1
    )
    bit_positions = np.array_split(np.arange(8 * packed.shape[1]), n_segments)
    values = np.zeros((n_segments, len(codes)), np.uint32)
    for segment, bits in enumerate(bit_positions):
        for bit in bits.tolist():
            values[segment] = (
                values[segment] << 1 | packed[:, bit >> 3] >> (bit & 7) & 1
            )
    return values, [len(bits) for bits in bit_positions]


def _find_matches_at_radius(
    code_values: np.ndarray, query_values: np.ndarray, n_bits: int, radius: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield bounded batches of (query indices, code indices) whose values differ in exactly ``radius`` bits."""
    sorted_idx = np.argsort(code_values)
    bucket_sizes = np.bincount(code_values, minlength=1 << n_bits)
    bucket_offsets = np.cumsum(bucket_sizes) - bucket_sizes
    xor_masks = np.flatnonzero(np.bitwise_count(np.arange(1 << n_bits)) == radius)
    for query_slice in slice_by_size(
        np.full(len(query_values), len(xor_masks)), _LOOKUP_BATCH_SIZE
    ):
        buckets = (query_values[query_slice, None] ^ xor_masks).ravel()
        query_idx = np.repeat(
            np.arange(query_slice.start, query_slice.stop), len(xor_masks)
        )
        for chunk in slice_by_size(bucket_sizes[buckets], _LOOKUP_BATCH_SIZE):
            match_counts = bucket_sizes[buckets[chunk]]
            yield np.repeat(query_idx[chunk], match_counts), sorted_idx[
                concat_ranges(bucket_offsets[buckets[chunk]], match_counts)
            ]


def _merge_top_k(
    top_k: np.ndarray, query_idx: np.ndarray, sort_keys: np.ndarray, sentinel: int
) -> None:
    """Merge ``sort_keys`` into ``top_k`` in place, keeping the k smallest keys per query."""
    affected, k = np.unique(query_idx), top_k.shape[1]
    existing = affected[:, None] * (sentinel + 1) + top_k[affected]
    merged = np.sort(
        np.concatenate([existing.ravel(), query_idx * (sentinel + 1) + sort_keys])
    )
    top_k[affected] = merged[
        np.searchsorted(merged, affected * (sentinel + 1))[:, None] + np.arange(k)
    ] % (sentinel + 1)
