"""Deduplication by key and assignment of consecutive surrogate ids."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    from_json,
    get,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from kinroll.session import materialize

# ``monotonically_increasing_id`` stores the row index within a partition in its low 33 bits.
_ROW_INDEX_MASK = (1 << 33) - 1


class IdAssignment(NamedTuple):
    """Rows with their assigned ids, and the high-water mark from which the next batch continues."""

    rows: DataFrame
    highest_id: int


def first_per_key(
    df: DataFrame,
    key_columns: Sequence[str],
    order_by: Sequence[str],
    *aggregates: Column,
) -> DataFrame:
    """Deduplicate on ``key_columns``, keeping the first row by ``order_by`` and adding any extra ``aggregates``.

    Partial aggregation runs before the shuffle, so a hot key contributes only one row per task.
    """
    other_columns = [
        name for name in df.columns if name not in (*key_columns, *order_by)
    ]
    first_rows = df.groupBy(*key_columns).agg(
        F.min(struct(*order_by, *other_columns)).alias("_first"), *aggregates
    )
    return first_rows.select("*", "_first.*").drop("_first")


def lowest_id_per_key(
    df: DataFrame, key_columns: Sequence[str], id_column: str
) -> DataFrame:
    """Return the lowest id for each key, which identifies the canonical row among duplicates."""
    return df.groupBy(*key_columns).agg(F.min(id_column).alias(id_column))


def assign_ids(
    df: DataFrame, id_column: str, order_by: Sequence[str | Column], after: int = 0
) -> IdAssignment:
    """Assign ids ``after + 1``, ``after + 2``, ... by ``order_by``, which must have no ties.

    Rows are range-partitioned and numbered within each partition; only the partition sizes are collected to the
    driver. The rows are checkpointed first, so that ids stay stable if an executor is lost.
    """
    sorted_df = (
        df.drop(id_column).repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    )
    row_number = monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK) + 1
    indexed = materialize(
        sorted_df.withColumns({"_range": spark_partition_id(), "_place": row_number})
    )

    partition_sizes = dict(indexed.groupBy("_range").count().collect())
    offsets = list(
        accumulate(
            (
                partition_sizes.get(i, 0)
                for i in range(max(partition_sizes, default=0) + 1)
            ),
            initial=after,
        )
    )
    offset = get(from_json(lit(str(offsets)), "array<long>"), col("_range"))
    with_ids = indexed.select((offset + col("_place")).alias(id_column), "*")
    return IdAssignment(with_ids.drop("_range", "_place"), offsets[-1])


def fill_missing_ids(
    df: DataFrame, id_column: str, order_by: Sequence[str], after: int
) -> IdAssignment:
    """Apply :func:`assign_ids` to rows whose ``id_column`` is null. Other rows keep their ids and are not sorted."""
    df = materialize(df)
    new_rows, highest_id = assign_ids(
        df.filter(isnull(id_column)), id_column, order_by, after
    )
    return IdAssignment(
        df.filter(isnotnull(id_column)).unionByName(new_rows), highest_id
    )


def match_or_assign_ids(
    incoming: DataFrame,
    stored: DataFrame,
    key_columns: Sequence[str],
    id_column: str,
    order_by: Sequence[str],
    after: int,
    drop: Sequence[str] = (),
) -> IdAssignment:
    """Give each ``incoming`` row (one per key) the lowest stored id for its key, or a new id if there is none.

    Both sides of the join are unique on the key, so it cannot be skewed. The columns in ``drop`` are needed only
    for matching, and are dropped before the new rows are sorted.
    """
    matched = incoming.join(
        lowest_id_per_key(stored, key_columns, id_column), list(key_columns), "left"
    )
    return fill_missing_ids(matched.drop(*drop), id_column, order_by, after)
