"""Helpers for unpivoting wide rows, and for unioning or aggregating multiple DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, struct
from pyspark.sql.types import StructType

from kinroll.functions.numbers import total
from kinroll.model import SLOTS


def alias_columns(**values: Column) -> list[Column]:
    """Alias each column to its keyword name, for use in ``select`` or ``agg``."""
    return [value.alias(name) for name, value in values.items()]


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return (
        spark.range(0)
        .selectExpr(
            f"inline(array(CAST(NULL AS STRUCT<{schema.toNullable().toDDL()}>)))"
        )
        .limit(0)
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(
    label_column: str, dfs: Mapping[str, DataFrame] | Mapping[int, DataFrame]
) -> DataFrame:
    """Like :func:`union_by_name`, prepending a ``label_column`` that holds each DataFrame's key in ``dfs``."""
    return union_by_name(
        df.select(lit(label).alias(label_column), "*") for label, df in dfs.items()
    )


def unpivot_slots(
    rows: DataFrame,
    keep_columns: Sequence[str],
    templates: Mapping[str, str],
    slots: Sequence[int] = SLOTS,
) -> DataFrame:
    """Unpivot wide rows into one row per slot, with ``keep_columns``, ``slot`` and one column per template.

    For example, ``{"age": "child{n}_age"}`` unpivots ``child1_age``, ``child2_age`` and so on into ``age``.
    """

    def build_slot_struct(slot: int) -> Column:
        slot_columns = {
            name: col(template.format(n=slot)) for name, template in templates.items()
        }
        return struct(*alias_columns(slot=lit(slot), **slot_columns))

    return rows.select(*keep_columns, inline(array(*map(build_slot_struct, slots))))


def aggregate_totals(dfs: Iterable[DataFrame], by: Sequence[str] = ()) -> DataFrame:
    """Sum each numeric or boolean column of several DataFrames in a single aggregation, counting true as 1.

    Without ``by`` the result is a single row, which is all zeros if the inputs are empty.
    """
    unioned = union_by_name(
        df.selectExpr(
            *by,
            *(
                f"CAST({name} AS BIGINT) AS {name}"
                for name in df.columns
                if name not in by
            ),
        )
        for df in dfs
    )
    return unioned.groupBy(*by).agg(
        *(total(col(name)).alias(name) for name in unioned.columns[len(by) :])
    )


def ones(rows: DataFrame, counter: str, by: Sequence[str] = ()) -> DataFrame:
    """Build an input for :func:`aggregate_totals` that counts ``rows`` in a column named ``counter``."""
    return rows.select(*by, lit(1).alias(counter))
