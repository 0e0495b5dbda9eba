"""Exactly-once writes of streaming micro-batches to a store."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from kinroll.sources.layouts import SCHEMAS
from kinroll.sources.store import Transaction, Snapshot, Store

# Called once per micro-batch to get the processing timestamp for its rows.
Clock = Callable[[], datetime]


def read_landing_stream(
    spark: SparkSession, landing_dir: str, table_name: str
) -> DataFrame:
    """Stream the Parquet files that arrive in ``landing_dir``, using the declared schema of ``table_name``."""
    return spark.readStream.schema(SCHEMAS[table_name]).parquet(landing_dir)


def start_micro_batch_query(
    stream_df: DataFrame,
    store: Store,
    checkpoint_dir: str,
    stage_batch: Callable[[Snapshot, DataFrame], Transaction],
    trigger_interval: str | None = None,
    on_published: Callable[[Snapshot], object] | None = None,
) -> StreamingQuery:
    """Commit ``stage_batch(snapshot, batch_df)`` for each micro-batch, resuming from ``checkpoint_dir``.

    Without a ``trigger_interval``, the query processes the available data and stops. The batch id is committed
    atomically with the batch's changes, so a batch that Spark replays after a crash is skipped.
    ``on_published`` receives the snapshot after every batch, even a skipped one, as the crash may have preceded the call.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Key on the query id: a new checkpoint gets a new query id and restarts its batch ids.
        mark_key = f"stream {batch_df.sparkSession.sparkContext.getLocalProperty('sql.streaming.queryId')}"
        snapshot = store.current()
        if snapshot.marks.get(mark_key, -1) < batch_id:
            snapshot = (
                stage_batch(snapshot, batch_df).mark({mark_key: batch_id}).publish()
            )
        if on_published:
            on_published(snapshot)

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        stream_df.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**trigger)
        .start()
    )
