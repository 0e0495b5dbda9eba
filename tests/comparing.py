"""Helpers for comparing a DataFrame with DuckDB's result on the same data directory."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Mapping
from functools import partial
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from kinroll.session import run_concurrently
from kinroll.sources.layouts import SCHEMAS


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                connection.execute(
                    f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
                )
        return connection.sql(sql).to_arrow_table()


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    """Return a table's rows sorted by its first column."""
    return run_sql(data_dir, f"FROM {name} ORDER BY 1").to_pylist()


def _multiset(rows: list[dict], columns: list[str]) -> Counter:
    return Counter(
        tuple(
            round(row[c], 8) if isinstance(row[c], float) else row[c] for c in columns
        )
        for row in rows
    )


def assert_same_rows(actual: DataFrame | pa.Table, expected: list[dict]) -> None:
    """Assert that the rows match on the columns of ``actual``, ignoring row order."""
    actual = actual.toArrow() if isinstance(actual, DataFrame) else actual
    actual_counts, expected_counts = (
        _multiset(rows, actual.column_names) for rows in (actual.to_pylist(), expected)
    )
    extra = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert (
        not extra and not missing
    ), f"{len(extra)} surplus: {extra[:3]}; {len(missing)} missing: {missing[:3]}"


def assert_matches_sql(actual: DataFrame | pa.Table, data_dir: str, sql: str) -> None:
    actual, expected = (
        actual.toArrow() if isinstance(actual, DataFrame) else actual
    ), run_sql(data_dir, sql)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_same_rows(actual, expected.to_pylist())


def assert_query_matches_sql(
    spark: SparkSession, query: Callable, data_dirs: Mapping[str, str], sql: str
) -> None:
    """Compare a query with its reference SQL on several data directories concurrently, each in its own session."""

    def compare(label: str) -> None:
        try:
            assert_matches_sql(
                query(spark.newSession(), data_dirs[label]), data_dirs[label], sql
            )
        except Exception as error:
            error.add_note(f"on the {label} tables")
            raise

    run_concurrently(spark, *(partial(compare, label) for label in data_dirs))
