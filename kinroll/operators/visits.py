"""Matching of incoming visits, keyed by child, service and date, against stored attendance."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, every, isnull, lit, when

from kinroll.model import ATTENDANCE, VISIT_KEY
from kinroll.operators.constraints import build_column_rules, with_foreign_key_check
from kinroll.operators.joins import lookup_join
from kinroll.operators.keys import IdAssignment, fill_missing_ids, first_per_key
from kinroll.operators.reshape import alias_columns


def validate_visits(lines: DataFrame, children: DataFrame) -> DataFrame:
    """Add rejection ``reasons`` for lines with an invalid visit key or an unknown child."""
    return with_foreign_key_check(
        lines, build_column_rules(ATTENDANCE, VISIT_KEY), children.select("child_id")
    )


def resolve_visits(
    lines: DataFrame, attendance: DataFrame, order_by: Sequence[str], max_id: int
) -> IdAssignment:
    """Return one row per distinct visit in ``lines``, with its ``attendance_id`` and ``outcome``.

    A new visit is ``inserted``. An existing one is ``confirmed`` if already present, and ``marked`` otherwise.
    """
    deduplicated_df = first_per_key(
        lines.select(*VISIT_KEY, *order_by), VISIT_KEY, order_by
    )
    agg_exprs = alias_columns(
        attendance_id=F.min("attendance_id"),
        _present=every(col("was_present").eqNullSafe(True)),
    )
    joined_df = deduplicated_df.join(
        attendance.groupBy(*VISIT_KEY).agg(*agg_exprs), list(VISIT_KEY), "left"
    )
    outcome = (
        when(isnull("_present"), "inserted")
        .when(col("_present"), "confirmed")
        .otherwise("marked")
    )
    return fill_missing_ids(
        joined_df.withColumn("outcome", outcome).drop("_present"),
        "attendance_id",
        order_by,
        max_id,
    )


def mark_visits_present(attendance: DataFrame, visits: DataFrame) -> DataFrame:
    """Return the stored rows to update for ``marked`` visits, with only ``was_present`` changed to true."""
    not_present_df = attendance.filter(~col("was_present") | isnull("was_present"))
    marked_df = lookup_join(
        not_present_df,
        visits.filter(col("outcome") == "marked"),
        VISIT_KEY,
        "left_semi",
    )
    return marked_df.withColumn("was_present", lit(True))
