"""Default dates and shared helpers for the queries."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit

from kinroll.model import TABLES, Table
from kinroll.operators.reshape import ones, union_with_label, aggregate_totals
from kinroll.operators.tuning import repartition_small_scan
from kinroll.session import make_scratch_path
from kinroll.sources.parquet import read_table, table_path
from kinroll.sources.register import create_register_from_parquet
from kinroll.sources.store import Snapshot, Store

RUN_TIME = datetime(2026, 3, 1, 18)
RUN_DATE = RUN_TIME.date()
FORECAST_CUT_OFF = date(2026, 2, 1)
SHEETS_DATE = date(2026, 1, 26)


def create_scratch_register(
    spark: SparkSession, data_dir: str, *tables: Table
) -> Store:
    """Create a scratch register from the given tables in ``data_dir`` (all by default), without copying data."""
    paths = {table: table_path(data_dir, table.name) for table in tables or TABLES}
    return create_register_from_parquet(
        spark, make_scratch_path(spark, "register"), paths
    )


def create_scratch_store(spark: SparkSession, label: str) -> Store:
    """Create an empty store in the shared scratch directory."""
    return Store(spark, make_scratch_path(spark, label))


def form_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(
        read_table(spark, data_dir, "form_responses"), "response_id"
    )


def make_row_reader(snapshot: Snapshot) -> Callable[[Table], DataFrame]:
    """Return a reader of a table's rows in ``snapshot``, for :func:`count_rows_by_table`."""
    return lambda table: snapshot.read(table.name)


def make_id_reader(snapshot: Snapshot) -> Callable[[Table], DataFrame]:
    """Return a reader of a table's distinct ids in ``snapshot``, for :func:`count_rows_by_table`."""
    return lambda table: snapshot.read(table.name).select(table.id_column).distinct()


def count_rows_by_table(**readers: Callable[[Table], DataFrame]) -> DataFrame:
    """Return one row per register table, with one column per keyword counting the rows its reader returns."""
    count_dfs = [
        union_with_label(
            "table_name",
            {table.name: ones(reader(table), count_col) for table in TABLES},
        )
        for count_col, reader in readers.items()
    ]
    table_names = explode(lit([table.name for table in TABLES])).alias("table_name")
    return aggregate_totals(
        [*count_dfs, count_dfs[0].sparkSession.range(0, 1, 1, 1).select(table_names)],
        by=["table_name"],
    )
