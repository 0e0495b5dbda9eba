"""Performance helpers that optimize a job's I/O and computation without changing its results."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, explode, expr, inline, lit, struct, unix_date


def repartition_small_scan(df: DataFrame, *key_cols: str) -> DataFrame:
    """Repartition a file scan by a unique key if it has fewer partitions than cores. Large inputs are unchanged."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or df.rdd.getNumPartitions() >= parallelism:
        return df
    return df.repartition(parallelism, *key_cols)


def add_pushdown_barrier(df: DataFrame) -> DataFrame:
    """Block predicate pushdown so that expensive columns are evaluated only once per row.

    Spark pushes a filter below a projection by inlining the full expression of each referenced column.
    It cannot push filters on a generator's output, and this generator returns each input row unchanged.
    """
    return df.select(inline(array(struct("*"))))


class BatchDates(NamedTuple):
    """The distinct dates in a batch's ``column``, as epoch ``days``. Dates are low-cardinality, so safe to collect."""

    column: str
    days: Sequence[int]

    @classmethod
    def of(cls, batch: DataFrame, column: str) -> BatchDates:
        return cls(
            column,
            [
                day
                for (day,) in batch.select(unix_date(column))
                .dropna()
                .distinct()
                .collect()
            ],
        )

    def condition(self) -> Column:
        """Return a predicate matching these dates, so that a scan can skip all other stored data.

        Uses an IN list rather than a range, so one late-arriving row does not force a scan of every week since.
        """
        return (
            expr(f"`{self.column}` IN ({self._listed()})") if self.days else lit(False)
        )

    def rows(self, spark: SparkSession) -> DataFrame:
        """Return one row per date, for partition pruning without rescanning the batch."""
        dates = expr(f"CAST(array({self._listed()}) AS ARRAY<DATE>)")
        return spark.range(0, 1, 1, 1).select(explode(dates).alias(self.column))

    def _listed(self) -> str:
        return ", ".join(f"date_from_unix_date({day})" for day in self.days)
