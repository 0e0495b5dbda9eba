"""Readers for a data directory containing one ``<name>.parquet`` per table in ``layouts.SCHEMAS``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kinroll.model import TABLES, Tables
from kinroll.sources.layouts import SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, which avoids a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def read_stored(spark: SparkSession, data_dir: str) -> Tables:
    """Read the stored parents, children and attendance tables."""
    return Tables(*(read_table(spark, data_dir, table.name) for table in TABLES))


def read_staged(spark: SparkSession, data_dir: str) -> Tables:
    """Read the manually maintained records that are staged for import."""
    return Tables(
        *(read_table(spark, data_dir, f"staged_{table.name}") for table in TABLES)
    )
