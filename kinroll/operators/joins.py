"""Skew-tolerant joins and size-based join hints."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, xxhash64

MAX_BROADCAST_ROWS = 1_000_000
MAX_HASH_JOIN_PARTITION_ROWS = 250_000


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "left",
    by_hash: bool = False,
) -> DataFrame:
    """Join ``df``, which may be skewed, to ``lookup_df``, which must be unique on ``join_keys``.

    Spark broadcasts ``lookup_df`` if it is small enough. Otherwise adaptive query execution (AQE) splits
    skewed partitions across tasks, but only if the join has its own shuffles: when an adjacent aggregation
    shares its partitioning, a hot key silently stays in one task. Adding the key's hash as an extra join
    column gives the join a partitioning that no other operator shares. The hash comes first, so that the
    join sorts on a number even for string keys.

    ``by_hash`` joins on the hash alone, so that ``df`` is shuffled without its key columns. This is correct only
    if every row has a match and ``lookup_df`` passes :func:`has_distinct_hashes`.
    """
    key_hash = xxhash64(
        *(
            col(name).try_cast(lookup_df.schema[name].dataType.simpleString())
            for name in join_keys
        )
    )
    df, lookup_df = df.withColumn("_route", key_hash), lookup_df.withColumn(
        "_route", key_hash
    )
    joined = (
        df.drop(*join_keys).join(lookup_df, "_route", how)
        if by_hash
        else df.join(lookup_df, ["_route", *join_keys], how)
    )
    return joined.drop("_route")


def has_distinct_hashes(df: DataFrame, join_keys: Sequence[str]) -> bool:
    """Check that the key hash used by :func:`lookup_join` is unique across rows. Only the hashes are shuffled."""
    return df.groupBy(xxhash64(*join_keys)).count().filter("count > 1").count() == 0


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` has at most ``MAX_BROADCAST_ROWS`` rows.

    Triggers a count and assumes narrow, fixed-width rows. Spark overestimates the size of a join result, and
    would otherwise shuffle a whole table to match a handful of ids.
    """
    return broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def hint_hash_join_if_small(df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join if ``df`` averages at most ``MAX_HASH_JOIN_PARTITION_ROWS`` rows per shuffle partition.

    Triggers a count and assumes narrow rows with unique keys. A hash join avoids sorting the other side, but
    unlike a sort, its hash table cannot spill to disk.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        df.hint("shuffle_hash")
        if df.count() <= MAX_HASH_JOIN_PARTITION_ROWS * num_partitions
        else df
    )
