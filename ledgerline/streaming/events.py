"""Streaming raw site events into a table keyed by event id.

Events are re-sent under the same id and arrive in any order, so the table
keeps, per id, the delivery with the latest ``_loaded_at``.  The table lies in
buckets by id, and a micro-batch reads and writes only the buckets of its events.
A batch is stored under its epoch number, so a replay changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators.merge import latest_per_key
from ledgerline.sources.schemas import EVENTS
from ledgerline.sources.store import BucketTable

EVENT_COLUMNS = [f.name for f in EVENTS.fields]


class EventTable:
    """Latest delivery per event id."""

    def __init__(self, spark: SparkSession, root: str, buckets: int | None = None):
        self.spark = spark
        self.events = BucketTable(spark, f"{root.rstrip('/')}/events", "id", buckets)

    def process_batch(self, batch: DataFrame, epoch_id: int) -> None:
        if not self.events.exists():
            self.events.publish(self.spark.createDataFrame([], EVENTS))
        rows = batch.select(*EVENT_COLUMNS)
        # Version 1 is the empty table.
        self.events.change(rows, lambda stored: latest_per_key(stored.unionByName(rows), "id", ["_loaded_at"]), epoch_id + 2)

    def current(self) -> DataFrame:
        """One row per id: the delivery with the latest ``_loaded_at``."""
        return self.events.read() if self.events.exists() else self.spark.createDataFrame([], EVENTS)


def start_event_stream(spark: SparkSession, source_path: str, table: EventTable, checkpoint: str,
                       max_files_per_trigger: int | None = None):
    """Start the stream over parquet event files; drains what is there and stops."""
    reader = spark.readStream.schema(EVENTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return (
        reader.parquet(source_path).writeStream.foreachBatch(table.process_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
