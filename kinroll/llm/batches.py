"""Arrow helpers for running NumPy code over a DataFrame's text in slices of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, inline, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Intermediate arrays are tens of times larger than the input text; at this size they fit in the CPU cache.
SLICE_BYTES = 1 << 18

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 1 << 22


def sanitize_text(name: str = "text") -> Column:
    """Return a text column as valid UTF-8, with nulls replaced by empty strings."""
    return make_valid_utf8(coalesce(col(name).cast("string"), lit(""))).alias(name)


def select_id_and_text(docs: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Select only the id and text, to avoid name collisions with an operator's internal columns."""
    return docs.select(col(id_column).cast("long").alias(id_column), sanitize_text())


def quoted_columns_except(df: DataFrame, *excluded: str) -> list[str]:
    """Return the columns of ``df`` not in ``excluded``, backtick-quoted so that any name can be selected."""
    return [
        "`" + name.replace("`", "``") + "`"
        for name in df.columns
        if name.lower() not in excluded
    ]


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Split items into consecutive slices, each totaling at most ``max_size`` excluding its last item."""
    offsets = np.cumsum(sizes) - sizes
    starts = np.flatnonzero(np.diff(offsets // max_size, prepend=-1)).tolist()
    return (slice(start, stop) for start, stop in pairwise([*starts, len(sizes)]))


def slice_texts(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    return slice_by_size(pc.binary_length(texts).to_numpy(), max_bytes)


def ddl_to_arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def build_record_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from Arrow arrays, NumPy arrays or lists, cast to the types in ``schema``."""
    arrays = [
        (
            values.cast(data_type)
            if isinstance(values, pa.Array)
            else pa.array(values, data_type)
        )
        for values, data_type in zip(columns, schema.types, strict=True)
    ]
    return pa.record_batch(arrays, schema=schema)


def add_computed_columns(
    df: DataFrame,
    compute: Callable[..., Sequence],
    output_ddl: str,
    *inputs: Column | str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns defined by ``output_ddl`` to every row, without a shuffle.

    ``compute`` takes a slice of each of ``inputs`` and returns the values of each output column. The first input
    is the text column that determines slice boundaries; by default it is the only input.
    """
    schema = ddl_to_arrow_schema(output_ddl)

    def compute_batch(*arrays: pa.Array) -> pa.Array:
        chunks = (
            compute(*(array[row_slice] for array in arrays))
            for row_slice in slice_texts(arrays[0], slice_bytes)
        )
        result = pa.concat_arrays(
            [build_record_batch(chunk, schema).to_struct_array() for chunk in chunks]
        )
        _release_unused_memory()
        return result

    output_struct = arrow_udf(compute_batch, StructType.fromDDL(output_ddl))(
        *(inputs or [sanitize_text()])
    )
    # Spark does not push filters on generated columns below a generator, so the UDF runs only once per row.
    return _limit_arrow_batch_size(df).select(
        *quoted_columns_except(df, *schema.names), inline(F.array(output_struct))
    )


def flat_map(
    df: DataFrame,
    compute: Callable[[pa.RecordBatch], Iterable[Sequence]],
    output_ddl: str,
) -> DataFrame:
    """Map each Arrow batch to any number of rows; ``compute`` yields chunks of columns matching ``output_ddl``."""
    return flat_map_partitions(
        df, lambda batches: chain.from_iterable(map(compute, batches)), output_ddl
    )


def flat_map_partitions(
    df: DataFrame,
    compute: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    output_ddl: str,
) -> DataFrame:
    """Like :func:`flat_map`, for a function that keeps state across the batches of a partition."""
    schema = ddl_to_arrow_schema(output_ddl)

    def compute_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from (build_record_batch(chunk, schema) for chunk in compute(batches))
        _release_unused_memory()

    return _limit_arrow_batch_size(df).mapInArrow(compute_partition, output_ddl)


def _limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Cap the session's Arrow batch size unless already configured. Each batch has several copies in off-heap memory."""
    if df.sparkSession.conf.get(_BATCH_SETTING, None) is None:
        df.sparkSession.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    return df


def _release_unused_memory() -> None:
    """Release memory retained by allocators, which an idle worker would count against its executor in later stages."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def build_list_array(
    offsets: np.ndarray, values: np.ndarray | pa.Array
) -> pa.ListArray:
    """Build a list array with one list for each range of ``values`` between consecutive ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
