"""Catching up on missed nights of the payment rollup.

The payment feed of many nights lies waiting.  Each night is taken in by an incremental run of its
own, as if it had run on time, and leaves its own version of the rollup, with the night that last
changed each order.

Running the nights one by one over the payments table would read all payments every night.  What
the nights can touch is therefore set apart first.  An order is touched only by a payment loaded at
or after the rollup's mark, and the mark never falls: an order that is recomputed holds such a
payment itself.  So the orders that have one, in the extract or anywhere in the feed, are the only
ones any night recomputes, and only payments that belong to them at some time matter.

A night touches few orders, but some in every part of the rollup.  It therefore stores only their
rows, and neither moves nor rewrites the others.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.operators import merge
from ledgerline.plans.incremental import ROLLUP_KEY, recompute_touched, stage, stage_updates, touched_orders
from ledgerline.session import run_dir
from ledgerline.sources.store import BucketTable

CHANGED_ON = "changed_on"


def payment_periods(rollup: DataFrame, payments: DataFrame, payment_updates: DataFrame,
                    first: dt.date, nights: int) -> DataFrame:
    """Images of the payments that some night can touch, each with the nights it is the current one.

    ``from_night`` is 0 for the extract and 1 for the feed rows of ``first``; earlier feed rows count
    as the first night's and later ones as the last night's.  ``until_night`` is the night that
    replaces the image, NULL if none does.
    """
    loaded_on = F.date_diff(F.col("_batched_at").cast("date"), F.lit(first)) + 1
    images = payments.withColumn("from_night", F.lit(0)).unionByName(
        payment_updates.withColumn("from_night", F.greatest(F.lit(1), F.least(F.lit(nights), loaded_on))))
    mark = merge.high_water_mark(rollup, "_batched_at")
    late = images.where((F.col("_batched_at") >= mark) & F.col("orderid").isNotNull())
    ids = images.join(late.select("orderid").distinct(), "orderid", "left_semi").select("id").distinct()
    nightly = merge.latest_per_key(images.join(ids, "id", "left_semi"), ["id", "from_night"], ["_batched_at"])

    # A night's rows are later than those of the nights before, but the extract may be later than the feed.
    of_payment = Window.partitionBy("id")
    extracted = F.max(F.when(F.col("from_night") == 0, F.col("_batched_at"))).over(of_payment)
    return (
        nightly.withColumn("extracted_at", extracted)
        .where((F.col("from_night") == 0) | F.col("extracted_at").isNull() | (F.col("_batched_at") >= F.col("extracted_at")))
        .withColumn("until_night", F.lead("from_night").over(of_payment.orderBy("from_night")))
        .drop("extracted_at")
    )


def catch_up_rollup(table: BucketTable, payments: DataFrame, payment_updates: DataFrame,
                    first: dt.date, nights: int) -> DataFrame:
    """Run the rollup once for each night from ``first`` on; returns the rows after the last.

    ``table`` holds as its first version the rollup over the extract ``payments``, with an empty
    ``changed_on``.  Night n publishes version n + 1.  A catch-up that was stopped goes on after the
    last night it completed.
    """
    spark = table.spark
    done = table.versions()[-1] - 1
    if done >= nights:
        return table.read()
    path = run_dir(spark, "payment_periods")
    payment_periods(table.stored(), payments, payment_updates, first, nights).write.parquet(path)
    periods = spark.read.parquet(path)
    for night in range(done + 1, nights + 1):
        current = (F.col("from_night") <= night) & (F.col("until_night").isNull() | (F.col("until_night") > night))
        source = periods.where(current).drop("from_night", "until_night")
        # A recomputed row is never earlier than the one it replaces, so replaced rows do not raise the mark.
        rollup = table.stored()
        touched = stage(touched_orders(rollup, source).withColumnRenamed("order_id", "orderid"))
        updates = stage_updates(recompute_touched(rollup, source.join(touched, "orderid", "left_semi")), "recomputed orders")
        day = F.lit(first + dt.timedelta(days=night - 1))
        table.change_rows(updates, lambda rows: merge.merge_upsert_dated(rows, updates, ROLLUP_KEY, CHANGED_ON, day), night + 1)
    return table.read()
