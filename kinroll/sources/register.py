"""Register storage: three Parquet tables, their id high-water marks and the quarantine, in one store."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from kinroll.model import ATTENDANCE, CHILDREN, PARENTS, TABLES, Table, Tables
from kinroll.operators.reshape import union_by_name
from kinroll.sources.csv_files import CsvExport
from kinroll.sources.store import (
    Transaction,
    Snapshot,
    Store,
    partition_by_id_range,
    partition_by_week,
)

PARTITIONING = {
    PARENTS: partition_by_id_range("parent_id"),
    CHILDREN: partition_by_id_range("child_id"),
    ATTENDANCE: partition_by_week("attendance_date"),
}


def stage_table_reset(register: Store) -> Transaction:
    """Return an uncommitted transaction that drops and recreates the three tables, restarting ids at 1."""
    txn = register.current().draft()
    for table in TABLES:
        txn.declare(table.name, table.schema, PARTITIONING[table]).mark(
            {table.id_column: 0}
        )
    return txn


def create_register(spark: SparkSession, root: str) -> Store:
    """Create an empty register at ``root``. Any existing tables remain only in earlier versions."""
    register = Store(spark, root)
    stage_table_reset(register).publish()
    return register


def create_register_from_parquet(
    spark: SparkSession, root: str, paths: Mapping[Table, str]
) -> Store:
    """Create a register from existing Parquet tables, partitioned or not, without modifying them.

    Each is read in place until its first update, delete or compaction copies it into the register's partitions.
    """
    register = Store(spark, root)
    snapshot = register.current()
    if snapshot.version:
        raise FileExistsError(f"{root} already holds a register")
    txn = snapshot.draft()
    for table in TABLES:
        txn.declare(table.name, table.schema, PARTITIONING[table])
    for table, path in paths.items():
        txn.adopt(table.name, path)
    txn.publish()
    return register


def read_register_tables(source: Snapshot | CsvExport) -> Tables:
    """Read the three tables from a register snapshot or a CSV export."""
    return Tables(*(source.read(table.name) for table in TABLES))


def scan_max_ids(table_dfs: Mapping[Table, DataFrame]) -> dict[str, int]:
    """Return the maximum value of each table's id column, or 0 for an empty table."""
    ids_df = union_by_name(
        df.select(table.id_column) for table, df in table_dfs.items()
    )
    return (
        ids_df.agg(
            *(coalesce(F.max(name), lit(0)).alias(name) for name in ids_df.columns)
        )
        .first()
        .asDict()
    )


def highest_ids(snapshot: Snapshot, *tables: Table) -> dict[str, int]:
    """Return the highest id ever assigned in each of ``tables``, including deleted rows, keyed by id column.

    Jobs commit these high-water marks with the tables. Only an external table needs a scan, until its first change.
    """
    to_scan = {
        table: snapshot.read(table.name)
        for table in tables
        if table.id_column not in snapshot.marks
    }
    max_ids = {**snapshot.marks, **(scan_max_ids(to_scan) if to_scan else {})}
    return {table.id_column: max_ids[table.id_column] for table in tables}
