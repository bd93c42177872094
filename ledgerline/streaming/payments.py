"""Continuous payment rollup over the payment change feed.

Payments are revised in place (a status flips, an amount or order changes),
so a streaming ``sum`` would count a revision twice.  This job keeps three
tables and recomputes per micro-batch only the orders the batch touched:

* ``owners``: the order and load time of every payment, by payment id.  It says
  which feed rows are newer than what is known, and which order a payment leaves.
* ``payments``: current payments by order.  A payment that left its order
  stays there as a row marked gone.
* ``rollup``: the totals by order; an order left without payments is marked.

All lie in buckets by a hash of their key.  A micro-batch reads and writes only
the buckets of its payments and their orders, so its cost follows the batch, not
the tables.  It goes on from the state before its epoch and stores each table
under the epoch's number, so replaying it changes nothing, wherever it stopped.
There is no event-time watermark, so rows of any age apply.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.merge import latest_per_key, merge_upsert
from ledgerline.plans.incremental import ROLLUP_COLUMNS, rollup_query
from ledgerline.session import run_dir
from ledgerline.sources.schemas import PAYMENTS
from ledgerline.sources.store import BucketTable

PAYMENT_COLUMNS = [f.name for f in PAYMENTS.fields]
_GONE = "__gone"
_WAS, _KNOWN_AT = "__was", "__known_at"


class PaymentRollupState:
    """The tables of the continuous rollup, under one folder."""

    def __init__(self, spark: SparkSession, root: str, buckets: int | None = None):
        root = root.rstrip("/")
        self.spark = spark
        self.owners = BucketTable(spark, f"{root}/owners", "id", buckets)
        self.payments = BucketTable(spark, f"{root}/payments", "orderid", buckets)
        self.rollup = BucketTable(spark, f"{root}/rollup", "order_id", buckets)

    def initialize(self, starting_payments: DataFrame) -> None:
        """Store the starting state as version 1 of each table (once)."""
        if self.rollup.exists():
            return  # written last
        # Stored, as all three tables derive from them; copies of a row need no step of their own.
        images = self._stored(latest_per_key(starting_payments.select(*PAYMENT_COLUMNS), "id", ["_batched_at"]))
        for table, rows in (
            (self.owners, images.select("id", "orderid", "_batched_at")),
            (self.payments, images.where("orderid is not null").withColumn(_GONE, F.lit(False))),
            (self.rollup, rollup_query(images).withColumn(_GONE, F.lit(False))),
        ):
            if not table.exists():
                table.publish(rows)

    def current_rollup(self) -> DataFrame:
        """The rollup as of the last complete batch: one row per order."""
        return self.rollup.read().where(~F.col(_GONE)).select(*ROLLUP_COLUMNS)

    def process_batch(self, batch: DataFrame, epoch_id: int) -> None:
        """Apply one micro-batch of feed rows (safe to replay)."""
        version = epoch_id + 2
        if self.rollup.versions()[-1] >= version:
            return  # the rollup is written last
        fresh = self._newer(latest_per_key(batch.select(*PAYMENT_COLUMNS), "id", ["_batched_at"]), version)
        left = fresh.where(F.col(_WAS).isNotNull() & ~F.col(_WAS).eqNullSafe(F.col("orderid"))).select(
            "id", F.col(_WAS).alias("orderid"), F.lit(True).alias(_GONE))
        changes = fresh.where("orderid is not null").select(*PAYMENT_COLUMNS, F.lit(False).alias(_GONE)).unionByName(
            left, allowMissingColumns=True)
        orders = changes.select("orderid").distinct()
        self.payments.change(orders, lambda stored: merge_upsert(stored, changes, ["orderid", "id"]), version)
        self.owners.change(fresh, lambda stored: merge_upsert(stored, fresh, "id"), version)

        touched = orders.withColumnRenamed("orderid", "order_id")
        theirs = self.payments.read(buckets=self.payments.touched(orders)).where(~F.col(_GONE)).join(orders, "orderid", "left_semi")
        totals = touched.join(rollup_query(theirs).withColumn(_GONE, F.lit(False)), "order_id", "left").fillna(True, [_GONE])
        self.rollup.change(touched, lambda stored: merge_upsert(stored, totals, "order_id"), version)

    def _newer(self, feed: DataFrame, version: int) -> DataFrame:
        """Feed rows at least as late as the known image, with the order it was on; stored, as all else derives from them."""
        before = max(n for n in self.owners.versions() if n < version)
        known = self.owners.read(before, self.owners.touched(feed)).select(
            "id", F.col("orderid").alias(_WAS), F.col("_batched_at").alias(_KNOWN_AT))
        fresh = feed.join(known, "id", "left").where(F.col(_KNOWN_AT).isNull() | (F.col("_batched_at") >= F.col(_KNOWN_AT)))
        return self._stored(fresh)

    def _stored(self, rows: DataFrame) -> DataFrame:
        path = run_dir(self.spark, "payment-batch")
        rows.write.parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)


def start_payment_rollup_stream(spark: SparkSession, feed_path: str, state: PaymentRollupState,
                                checkpoint: str, max_files_per_trigger: int | None = None):
    """Start the continuous job over parquet files of feed rows; returns the query.

    Uses ``trigger(availableNow=True)``: each start drains what has arrived and
    stops, which is how a scheduled run resumes from its checkpoint.
    """
    reader = spark.readStream.schema(PAYMENTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(feed_path)
    return (
        stream.writeStream.foreachBatch(state.process_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
