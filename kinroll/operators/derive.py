"""Default values and derived columns that are populated on every insert or update."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from kinroll.functions.children import age_group, fill_relationship, completed_years
from kinroll.functions.dates import run_timestamp
from kinroll.model import CHILDREN, Table


def derive_child_fields(children: DataFrame) -> DataFrame:
    """Derive each child's age, age group and relationship as of its ``updated_at``.

    A birth date overrides the stated age. If both are null, the existing age group is kept.
    """
    with_age = children.withColumn(
        "age", coalesce(completed_years("date_of_birth", "updated_at"), "age")
    )
    return with_age.withColumns(
        {
            "age_group": when(col("age").isNull(), col("age_group")).otherwise(
                age_group("age")
            ),
            "relationship_to_parent": fill_relationship(
                col("relationship_to_parent"), col("gender")
            ),
        }
    )


def prepare_inserts(
    df: DataFrame, table: Table, run_time: datetime | Column
) -> DataFrame:
    """Conform new rows to the schema of ``table``. Missing columns get defaults; explicit nulls are preserved."""
    now, true = run_timestamp(run_time), lit(True)
    defaults = {
        "created_at": now,
        "updated_at": now,
        "is_active": true,
        "was_present": true,
    }
    missing_columns = {
        field.name: (
            defaults[field.name]
            if field.name in defaults
            else lit(None).cast(field.dataType)
        )
        for field in table.schema
        if field.name not in df.columns
    }
    return _conform_to_table(df.withColumns(missing_columns), table)


def prepare_updates(df: DataFrame, table: Table, run_time: datetime) -> DataFrame:
    """Conform updated parents or children to the schema of ``table``. Even a no-op update sets ``updated_at``."""
    return _conform_to_table(
        df.withColumn("updated_at", run_timestamp(run_time)), table
    )


def _conform_to_table(df: DataFrame, table: Table) -> DataFrame:
    return (derive_child_fields(df) if table is CHILDREN else df).select(
        *table.schema.names
    )
