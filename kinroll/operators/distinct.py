"""Exact distinct counts that use bitmaps to avoid shuffling one row per id."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_count, bit_or, col, count, expr

from kinroll.functions.numbers import total


def count_rows_and_ids(
    df: DataFrame,
    by: Sequence[str],
    id_column: str,
    row_count_alias: str,
    id_count_alias: str,
) -> DataFrame:
    """Count the rows and the distinct non-null integer ids in each group.

    Ids are bucketed into 64-bit bitmaps, with one bit per id. The register assigns ids consecutively, so
    each task shuffles few bitmaps; sparse ids cost one row each, as in a plain distinct count.
    """
    id_sql = f"CAST(`{id_column}` AS BIGINT)"
    bucket = expr(f"shiftright({id_sql}, 6)")
    bit_mask = expr(f"shiftleft(1L, CAST({id_sql} & 63 AS INT))")
    bitmaps = df.groupBy(*by, bucket).agg(
        count("*").alias("_rows"), bit_or(bit_mask).alias("_ids")
    )
    return bitmaps.groupBy(*by).agg(
        total(col("_rows")).alias(row_count_alias),
        total(bit_count("_ids")).alias(id_count_alias),
    )
