"""Atomic commits across multiple Parquet datasets.

Spark's file writers can neither commit two tables atomically nor overwrite a table that the same job is
reading. Each run therefore writes to a new directory and then commits a versioned manifest that lists the
directories of each partition of each dataset. Readers use the latest manifest, so they see all of a run or none
of it. Files are never deleted or modified in place. A store supports only one writer at a time.

    <root>/_versions/0000000002.json
    <root>/0000000002-5f3a9c1e/<dataset>/_partition=2930/part-...
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Callable, Iterable, Mapping
from dataclasses import asdict, dataclass, field, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull
from pyspark.sql.types import IntegralType, StructType

from kinroll.operators.joins import broadcast_if_small, lookup_join
from kinroll.operators.reshape import empty_dataframe, union_by_name
from kinroll.session import run_concurrently, materialize
from kinroll.sources.files import HadoopDirectory

_log = logging.getLogger(__name__)

ProgressCallback = Callable[[str], None]

# A partitioning is a SQL expression that computes a row's partition id.
UNPARTITIONED = "0"
_PARTITION_COLUMN = "_partition"


def partition_by_week(date_column: str) -> str:
    """Return a partition expression with one partition per week, Monday to Sunday."""
    return f"coalesce(floor((unix_date(`{date_column}`) + 3) / 7), 0)"


def partition_by_id_range(id_column: str, range_size: int = 1 << 22) -> str:
    """Return a partition expression with one partition per ``range_size`` consecutive ids."""
    return f"coalesce(`{id_column}` DIV {range_size}, 0)"


@dataclass(frozen=True)
class Dataset:
    """A dataset's manifest entry. Its data is in ``partitions`` and an optional external table, ``adopted``."""

    schema: dict
    partitioning: str = UNPARTITIONED
    partitions: Mapping[str, list[str]] = field(default_factory=dict)
    adopted: str | None = None


class Store:
    """A directory of datasets that are versioned and committed together."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.manifests = HadoopDirectory(spark, f"{root}/_versions")
        self.root = self.manifests.path.removesuffix("/_versions")

    def current(self) -> Snapshot:
        """Return the latest committed snapshot, or an empty one if nothing has been committed."""
        if not (version := self._last_version()):
            return Snapshot(self)
        manifest = json.loads(self.manifests.read_text(_manifest_name(version)))
        datasets = {
            name: Dataset(**dataset) for name, dataset in manifest["datasets"].items()
        }
        return Snapshot(self, version, datasets, manifest["marks"])

    def _last_version(self) -> int:
        """Find the latest version by exponential search, listing the manifests only if the first is missing.

        The search relies on version numbers being contiguous.
        """
        version, step = 0, 1
        while step:
            if self.manifests.has(_manifest_name(version + step)):
                version, step = version + step, 2 * step
            else:
                step //= 2
        return version or max(
            (
                int(name.removesuffix(".json"))
                for name in self.manifests.names("*.json")
            ),
            default=0,
        )


def _manifest_name(version: int) -> str:
    return f"{version:010d}.json"


@dataclass(frozen=True)
class Snapshot:
    """A committed version of a store. It is immutable, so DataFrames read from it stay valid after later commits.

    ``marks`` are high-water marks committed with the data, such as the highest assigned id.
    """

    store: Store
    version: int = 0
    datasets: Mapping[str, Dataset] = field(default_factory=dict)
    marks: Mapping[str, int] = field(default_factory=dict)

    def __contains__(self, name: str) -> bool:
        return name in self.datasets

    def schema(self, name: str) -> StructType:
        if name not in self:
            raise LookupError(f"{self.store.root} holds no dataset called {name!r}")
        return StructType.fromJson(self.datasets[name].schema)

    def read(self, name: str, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read a dataset, optionally pruned to ``partitions``. An external table is always read in full."""
        schema = self.schema(name)
        dataset = self.datasets[name]
        spark = self.store.spark
        # An external table may have its own partition columns, so it needs a separate scan.
        path_groups = [dataset.adopted] if dataset.adopted else [], self.folders(
            name, partitions
        )
        dfs = [
            spark.read.schema(schema).parquet(*paths).select(*schema.names)
            for paths in path_groups
            if paths
        ]
        return union_by_name(dfs) if dfs else empty_dataframe(spark, schema)

    def folders(self, name: str, partitions: Iterable[str] | None = None) -> list[str]:
        runs_by_partition = self.datasets[name].partitions
        return [
            f"{self.store.root}/{run_id}/{name}/{_PARTITION_COLUMN}={partition_id}"
            for partition_id in (
                runs_by_partition if partitions is None else partitions
            )
            for run_id in runs_by_partition[partition_id]
        ]

    def partitions_of(self, name: str, df: DataFrame) -> list[str]:
        """Return the ids of the dataset's existing partitions that the rows of ``df`` map to."""
        dataset = self.datasets[name]
        if not dataset.partitions or dataset.partitioning == UNPARTITIONED:
            return list(dataset.partitions)
        partition_ids = df.selectExpr(f"{dataset.partitioning} AS n").filter(
            f"n IN ({', '.join(dataset.partitions)})"
        )
        return [str(row.n) for row in partition_ids.distinct().collect()]

    def read_around(self, name: str, df: DataFrame) -> DataFrame:
        """Read a dataset pruned to the partitions that ``df`` maps to. An external table is read in full."""
        return self.read(name, self.partitions_of(name, df))

    def draft(self) -> Transaction:
        return Transaction(self)


class Transaction:
    """Staged changes for the next version. They are invisible to readers until :meth:`publish` commits them."""

    def __init__(self, base: Snapshot):
        self._base = base
        self._run = f"{base.version + 1:010d}-{uuid.uuid4().hex[:8]}"
        self._datasets = dict(base.datasets)
        self._marks = dict(base.marks)
        self._pending: dict[str, list[DataFrame]] = {}
        self._removed: dict[str, list[DataFrame]] = {}
        self._scattered: set[str] = set()

    def declare(
        self, name: str, schema: StructType, partitioning: str = UNPARTITIONED
    ) -> Transaction:
        """Create an empty dataset, replacing any existing one with the same name."""
        self._datasets[name] = Dataset(schema.jsonValue(), partitioning)
        self._pending.pop(name, None)
        self._removed.pop(name, None)
        return self

    def adopt(self, name: str, path: str) -> Transaction:
        """Attach an external table to a declared dataset. It is read in place until the first delete."""
        self._datasets[name] = replace(
            self._datasets[name],
            adopted=HadoopDirectory(self._base.store.spark, path).path,
        )
        return self

    def append(
        self,
        name: str,
        df: DataFrame,
        partitioning: str = UNPARTITIONED,
        clustered: bool = False,
    ) -> Transaction:
        """Append rows without rewriting existing data. New columns extend the schema and are null in existing rows.

        ``partitioning`` applies only if the dataset is new. Set ``clustered`` if each task holds rows for only a
        few partitions; they are then written without a shuffle, as one file per task and partition.
        """
        dataset = self._datasets.get(name) or Dataset(
            df.schema.jsonValue(), partitioning
        )
        existing_schema = StructType.fromJson(dataset.schema)
        new_fields = [
            column for column in df.schema if column.name not in existing_schema.names
        ]
        self._datasets[name] = replace(
            dataset, schema=StructType(existing_schema.fields + new_fields).jsonValue()
        )
        self._pending.setdefault(name, []).append(df)
        if not clustered:
            self._scattered.add(name)
        return self

    def append_unseen(self, name: str, df: DataFrame, by: str) -> Transaction:
        """Append only the rows that are not already in the dataset, so that reruns are idempotent.

        Only existing rows whose ``by`` column is null or within its range in ``df`` are compared. If ``by`` is an
        integer id, it is also used to partition a new dataset.
        """
        if name in self._base and set(df.columns) <= set(self._base.schema(name).names):
            df = materialize(df)
            range_filter = isnull(by) | col(by).between(
                *df.agg(F.min(by), F.max(by)).first()
            )
            existing_df = self._base.read_around(name, self._in_shape(name, [df]))
            df = df.subtract(existing_df.filter(range_filter).select(*df.columns))
        is_id = isinstance(df.schema[by].dataType, IntegralType)
        return self.append(
            name, df, partition_by_id_range(by) if is_id else UNPARTITIONED
        )

    def replace(self, name: str, df: DataFrame) -> Transaction:
        """Overwrite the dataset with ``df``."""
        partitioning = (
            self._datasets[name].partitioning
            if name in self._datasets
            else UNPARTITIONED
        )
        return self.declare(name, df.schema, partitioning).append(name, df)

    def remove(self, name: str, keys: DataFrame) -> Transaction:
        """Delete existing rows that match ``keys`` by rewriting their partitions. Staged appends are not affected."""
        self._removed.setdefault(name, []).append(keys)
        self._pending.setdefault(name, [])
        self._scattered.add(name)
        return self

    def mark(self, marks: Mapping[str, int]) -> Transaction:
        """Record high-water marks with this version; later versions inherit them."""
        self._marks.update(marks)
        return self

    def write(
        self, name: str, on_written: ProgressCallback | None = None
    ) -> Transaction:
        """Write a dataset ahead of :meth:`publish`. This transaction must not modify it afterwards."""
        self._datasets[name] = self._write(name, on_written)
        del self._pending[name]
        return self

    def publish(self, on_written: ProgressCallback | None = None) -> Snapshot:
        """Write the pending datasets, calling ``on_written`` after each one, then commit atomically."""
        store = self._base.store
        version = self._base.version + 1
        run_concurrently(
            store.spark,
            *(partial(self.write, name, on_written) for name in self._pending),
        )
        datasets = dict(self._datasets)
        manifest = {
            "datasets": {name: asdict(dataset) for name, dataset in datasets.items()},
            "marks": self._marks,
        }
        store.manifests.create_text(_manifest_name(version), json.dumps(manifest))
        _log.info("Published version %d of %s", version, store.root)
        return Snapshot(store, version, datasets, self._marks)

    def _in_shape(self, name: str, dfs: list[DataFrame]) -> DataFrame:
        return union_by_name(
            [
                empty_dataframe(
                    self._base.store.spark,
                    StructType.fromJson(self._datasets[name].schema),
                ),
                *dfs,
            ]
        )

    def _write(self, name: str, on_written: ProgressCallback | None) -> Dataset:
        dataset, dfs, store = (
            self._datasets[name],
            self._pending[name],
            self._base.store,
        )
        if (
            name in self._removed
            and not (keys := union_by_name(self._removed[name])).isEmpty()
        ):
            affected_ids = self._base.partitions_of(name, keys)
            dfs = [
                lookup_join(
                    self._base.read(name, affected_ids),
                    broadcast_if_small(keys),
                    keys.columns,
                    "left_anti",
                ),
                *dfs,
            ]
            unchanged_partitions = {
                part_id: dataset.partitions[part_id]
                for part_id in dataset.partitions.keys() - affected_ids
            }
            dataset = replace(dataset, partitions=unchanged_partitions, adopted=None)

        df = self._in_shape(name, dfs).withColumn(
            _PARTITION_COLUMN, expr(dataset.partitioning)
        )
        if dataset.partitioning != UNPARTITIONED and name in self._scattered:
            # With AQE, a small partition is written as one file and a large one is split across tasks.
            df = df.hint("rebalance", _PARTITION_COLUMN)
        output_dir = HadoopDirectory(store.spark, f"{store.root}/{self._run}/{name}")
        df.write.parquet(output_dir.path, partitionBy=_PARTITION_COLUMN)
        if on_written:
            on_written(name)
        written_ids = (
            entry.removeprefix(f"{_PARTITION_COLUMN}=")
            for entry in output_dir.names(f"{_PARTITION_COLUMN}=*")
        )
        updated_partitions = {
            part_id: [*dataset.partitions.get(part_id, []), self._run]
            for part_id in written_ids
        }
        return replace(dataset, partitions={**dataset.partitions, **updated_partitions})
