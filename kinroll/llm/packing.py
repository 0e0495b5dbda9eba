"""Bin packing of tokenized pieces into as few training sequences as possible, without splitting them further.

Spark computes a histogram of piece lengths, and the packing plan is built from that alone. Pieces of equal length
are interchangeable, so the n-th piece in length order is assigned the n-th slot of the plan. Pieces are
ranked with a range-partitioned sort, which avoids skew by spreading even the most common length over many tasks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_sort,
    arrow_udf,
    col,
    collect_list,
    concat,
    inline,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from kinroll.llm.configurations import PackingPlan, plan_sequences
from kinroll.operators.keys import assign_ids
from kinroll.session import make_scratch_path


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Assign each piece (``doc_id``, ``piece``, ``length``) a ``sequence_id`` and an ``offset`` within that sequence.

    Sequences are numbered from 0 and have no gaps. Pieces of equal length are placed in order of id and piece
    number, and duplicate rows each get their own slot. Raises ``ValueError`` if a length is null or not between
    1 and ``capacity``.
    """
    spark = pieces.sparkSession
    staging_path = make_scratch_path(pieces.sparkSession, "pieces")
    # Stage as Parquet so that column pruning lets counting and ranking read three small columns and skip the token ids.
    nested = pieces.drop("sequence_id", "offset").select(struct("*").alias("row"))
    nested.withColumn("key", monotonically_increasing_id()).write.parquet(
        staging_path, compression="zstd"
    )
    staged = spark.read.parquet(staging_path)
    length_or_zero = when(
        col("row.length").between(1, capacity), col("row.length")
    ).otherwise(0)
    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in staged.groupBy(length_or_zero).count().collect():
        histogram[length] = count
    if histogram[0]:
        raise ValueError(
            f"{histogram[0]} pieces do not have a length between 1 and {capacity}."
        )
    placement_runs_bc = spark.sparkContext.broadcast(
        _compute_placement_runs(plan_sequences(histogram))
    )

    @arrow_udf("sequence_id long, offset long")
    def assign_slots(ranks: pa.Array) -> pa.Array:
        first_ranks, first_sequence_ids, offsets = placement_runs_bc.value
        run_indices = np.searchsorted(first_ranks, ranks.to_numpy(), "right") - 1
        sequence_ids = (
            first_sequence_ids[run_indices]
            + ranks.to_numpy()
            - first_ranks[run_indices]
        )
        return pa.StructArray.from_arrays(
            [sequence_ids, offsets[run_indices]], ["sequence_id", "offset"]
        )

    sort_keys = staged.select("row.length", "row.doc_id", "row.piece", "key")
    placements = assign_ids(sort_keys, "turn", sort_keys.columns, after=-1).rows.select(
        "key", inline(array(assign_slots("turn")))
    )
    return staged.join(placements, "key").select("row.*", "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its concatenated ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    sorted_pieces = array_sort(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def _compute_placement_runs(
    plan: PackingPlan,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Run-length encode the plan's slots in piece length order, returning each run's first rank, first sequence id and offset."""
    runs, first_sequence_id = [], 0
    for lengths, count in sorted(plan.items()):
        offsets = np.cumsum(lengths) - lengths
        runs += [
            (length, first_sequence_id, offset, count)
            for length, offset in zip(lengths, offsets.tolist())
        ]
        first_sequence_id += count
    _, first_sequence_ids, offsets, counts = (
        np.array(sorted(runs), np.int64).reshape(-1, 4).T
    )
    return np.cumsum(counts) - counts, first_sequence_ids, offsets
