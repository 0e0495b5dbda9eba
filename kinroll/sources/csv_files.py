"""Lossless export and import of CSV files with a fixed schema."""

from __future__ import annotations

import uuid
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    input_file_block_start,
    min_by,
    monotonically_increasing_id,
)
from pyspark.sql.types import StructField, StructType

from kinroll.model import ATTENDANCE, TABLES, TEXT, Table, Tables
from kinroll.operators.keys import assign_ids
from kinroll.operators.reshape import empty_dataframe, union_by_name
from kinroll.session import run_concurrently
from kinroll.sources.files import HadoopDirectory, file_path, plain_path, read_paths

UNREADABLE_LINE = "unreadable_line"

READ_OPTIONS = {
    "header": True,
    "enforceSchema": False,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "multiLine": True,
    # With line ending auto-detection, the parser would also normalize line endings inside quoted fields.
    "lineSep": "\n",
    "columnNameOfCorruptRecord": UNREADABLE_LINE,
    # Use a sentinel absent from real data, so only an unquoted empty field is null and "" stays an empty string.
    "nullValue": "\0null\0",
}
WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    # Multiline CSV files are not splittable, so cap their size.
    "maxRecordsPerFile": 2_000_000,
}


@dataclass(frozen=True)
class CsvExport:
    """Datasets exported as CSV to ``<folder>/<name>/``. Valid until the next export to that directory."""

    spark: SparkSession
    folder: HadoopDirectory
    schemas: Mapping[str, StructType]

    def path(self, name: str) -> str | None:
        return f"{self.folder.path}/{name}" if self.folder.has(name) else None

    def read(self, name: str) -> DataFrame:
        schema, path = self.schemas[name], self.path(name)
        return (
            self.spark.read.load(path, "csv", schema, **READ_OPTIONS)
            if path
            else empty_dataframe(self.spark, schema)
        )


def export_csv(
    datasets: Mapping[str, DataFrame],
    output_dir: str,
    omit_if_empty: Collection[str] = (),
) -> CsvExport:
    """Overwrite ``<output_dir>/<name>/`` with each dataset, as plain CSV that any tool can read.

    All datasets are staged before any is moved into place, so a failed write leaves the previous export intact.
    Replaced data is archived under ``<output_dir>/_runs/``.
    """
    spark = next(iter(datasets.values())).sparkSession
    target = HadoopDirectory(spark, output_dir)
    run_dir = f"_runs/{datetime.now():%Y%m%d-%H%M%S}-{uuid.uuid4().hex[:8]}"
    to_write = {
        name: df
        for name, df in datasets.items()
        if name not in omit_if_empty or not df.isEmpty()
    }
    write_actions = (
        partial(
            df.write.save, f"{target.path}/{run_dir}/{name}", "csv", **WRITE_OPTIONS
        )
        for name, df in to_write.items()
    )
    run_concurrently(spark, *write_actions)
    for name in datasets:
        if target.has(name):
            target.move(name, f"{run_dir}/replaced/{name}")
        if name in to_write:
            target.move(f"{run_dir}/{name}", name)
    return CsvExport(spark, target, {name: df.schema for name, df in datasets.items()})


def export_tables(
    tables: Tables, output_dir: str, **extra_datasets: DataFrame
) -> CsvExport:
    """Export the three tables and any ``extra_datasets``. Attendance is omitted if it is empty."""
    return export_csv(
        tables._asdict() | extra_datasets, output_dir, omit_if_empty=[ATTENDANCE.name]
    )


def read_import_files(
    spark: SparkSession,
    input_dir: str,
    schemas: Mapping[str, StructType],
    splittable: bool = False,
) -> Tables:
    """Read the CSV files for the three tables of an import, using ``schemas``.

    ``input_dir`` contains ``<table>.csv`` or ``<table>/`` for each table; attendance is optional. A file without a
    header raises ``ValueError``. If the schema has no ``line_id``, one is assigned in file order. The raw text of
    a malformed record is kept in ``unreadable_line``. Set ``splittable`` only if no field contains a line break;
    it lets multiple tasks parse one file.
    """
    directory = HadoopDirectory(spark, input_dir)
    options = READ_OPTIONS | {"multiLine": not splittable}

    def read_csv_table(table: Table) -> DataFrame:
        schema = StructType([*schemas[table.name], StructField(UNREADABLE_LINE, TEXT)])
        paths = [
            f"{directory.path}/{name}"
            for name in (f"{table.name}.csv", table.name)
            if directory.has(name)
        ]
        paths_by_line_sep = _group_by_line_ending(spark, paths)
        if not paths_by_line_sep and table is not ATTENDANCE:
            raise FileNotFoundError(f"{input_dir} holds no file for {table.name}")
        # A task reads its file split sequentially, so the generated id preserves row order within the split.
        position_cols = {
            "_part": input_file_block_start(),
            "_row": monotonically_increasing_id(),
        }
        df = union_by_name(
            read_paths(
                spark, group_paths, "csv", schema, **options | {"lineSep": line_sep}
            ).withColumns(position_cols)
            for line_sep, group_paths in (paths_by_line_sep or {"\n": []}).items()
        ).hint("rebalance")
        if "line_id" not in schema.names:
            df = assign_ids(df, "line_id", ["path", *position_cols]).rows
        return df.drop("path", *position_cols)

    return Tables(
        *run_concurrently(spark, *(partial(read_csv_table, table) for table in TABLES))
    )


def _group_by_line_ending(
    spark: SparkSession, paths: list[str]
) -> dict[str, list[str]]:
    """Group the files in ``paths`` by the line ending (LF or CRLF) of their header."""
    if not paths:
        return {}
    text_df = spark.read.text(paths, lineSep="\n")
    lines = text_df.filter("_metadata.file_block_start = 0").filter(
        col("value").rlike(r"\S")
    )
    lines = lines.select(
        file_path(), monotonically_increasing_id().alias("row"), "value"
    )
    has_crlf = dict(
        lines.groupBy("path").agg(min_by(col("value").endswith("\r"), "row")).collect()
    )
    groups = {}
    for path in map(plain_path, text_df.inputFiles()):
        if path not in has_crlf:
            raise ValueError(f"{path} has no header")
        groups.setdefault("\r\n" if has_crlf[path] else "\n", []).append(path)
    return groups
