"""Readers for historical service sheets, stored as .xlsx workbooks or as one CSV file per sheet."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_replace, struct
from pyspark.sql.types import ArrayType, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from kinroll.model import INT, TEXT, columns
from kinroll.operators.joins import broadcast_if_small, lookup_join
from kinroll.operators.tuning import repartition_small_scan
from kinroll.session import materialize
from kinroll.sources import xlsx
from kinroll.sources.headers import (
    csv_records,
    field_columns,
    landed_contents,
    landed_paths,
)
from kinroll.sources.layouts import SHEET_FIELDS

# Pickle the decoder by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(xlsx)

_DECODED_SCHEMA = columns(
    sheet_index=INT, row_index=INT, sheet_name=TEXT, cells=ArrayType(TEXT), problem=TEXT
)


def workbook_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the ``.xlsx`` files in a directory."""
    return landed_contents(spark, input_dir, "xlsx")


def decode_workbooks(files_df: DataFrame, fill_absent: bool = True) -> DataFrame:
    """Decode the workbooks in ``content`` once, for :func:`sheet_rows` and :func:`unreadable_files`.

    A workbook is a zip archive, so the file is the unit of parallelism. A corrupt file is reported in ``problem``
    without failing the job, and :func:`sheet_rows` drops all of its rows. With ``fill_absent``, a child's
    gender defaults to ``Unknown`` if the sheet has no such column.
    """
    metadata_schema = files_df.drop("content").schema
    schema = StructType(metadata_schema.fields + _DECODED_SCHEMA.fields)
    arrow_schema = to_arrow_schema(schema)
    headers = [field.headers for field in SHEET_FIELDS]
    decoded_cols = _DECODED_SCHEMA.names

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.to_pylist():
                rows = (
                    file | dict(zip(decoded_cols, row))
                    for row in xlsx.iter_data_rows(file.pop("content"), headers)
                )
                try:
                    for chunk in batched(rows, 10_000):
                        yield pa.RecordBatch.from_pylist(list(chunk), arrow_schema)
                except xlsx.WORKBOOK_READ_ERRORS as error:
                    error_message = f"{type(error).__name__}: {error}"
                    yield pa.RecordBatch.from_pylist(
                        [file | {"problem": error_message}], arrow_schema
                    )

    decoded_df = repartition_small_scan(files_df, *metadata_schema.names).mapInArrow(
        decode_batches, schema
    )
    return materialize(
        decoded_df.select("*", *field_columns(SHEET_FIELDS, fill_absent)).drop("cells")
    )


def sheet_rows(decoded_df: DataFrame) -> DataFrame:
    """Return the rows of all readable workbooks as one wide table of strings, with file, sheet and row number."""
    corrupt_files = unreadable_files(decoded_df).drop("problem")
    rows_df = (
        decoded_df.where(col("problem").isNull())
        .drop("problem")
        .withColumn("_file", struct(*corrupt_files.columns))
    )
    # Corruption may be detected only after some rows of a large file have been emitted, so anti-join them out.
    corrupt_files = broadcast_if_small(corrupt_files.select(struct("*").alias("_file")))
    return lookup_join(rows_df, corrupt_files, ["_file"], "left_anti").drop("_file")


def unreadable_files(decoded_df: DataFrame) -> DataFrame:
    """Return the files that could not be decoded, with the error message in ``problem``."""
    field_names = (field.name for field in SHEET_FIELDS)
    return decoded_df.where(col("problem").isNotNull()).drop(
        "sheet_index", "row_index", "sheet_name", *field_names
    )


def read_sheet_csvs(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read sheets saved as ``<service name>.csv`` into one wide table, aligning columns by header."""
    df = csv_records(landed_paths(spark, input_dir, "csv"), SHEET_FIELDS)
    return df.withColumn("sheet_name", regexp_replace("file_name", r"(?i)\.csv\z", ""))
