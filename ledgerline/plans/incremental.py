"""Incremental maintenance of the payment rollup and the raw event table.

The payment rollup is keyed by order.  An incremental run:

1. reads the stored rollup's current version and its mark, the latest
   ``_batched_at`` it holds (1900-01-01 when empty);
2. finds the orders touched since the mark, ``>=`` so boundary rows are
   redone and a rerun changes nothing, with no status filter, so a payment
   flipping to 'fail' dirties its order;
3. re-aggregates the *whole* payment history of those orders;
4. stages those rows, refuses NULL or repeated order ids, and merges them in
   as the next version.  In a :class:`BucketTable` only the buckets of touched
   orders are read and written.

Known blind spots, shared with every mark-based load: source deletes, updates
that keep an old load time, and a payment moved off an order that has no
other touched payment.  A full refresh absorbs them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators import merge
from ledgerline.plans.marts import order_payments, settled
from ledgerline.plans.staging import stg_payments
from ledgerline.session import run_dir
from ledgerline.sources.store import AppendTable, BucketTable, VersionedTable

ROLLUP_KEY = "order_id"
ROLLUP_COLUMNS = ["order_id", "payment_finalized_date", "total_order_amount", "_batched_at"]


def payments_after_batch(payments: DataFrame, payment_updates: DataFrame) -> DataFrame:
    """Raw payments as they stand after the change feed: latest image per id."""
    return merge.apply_change_feed(payments, payment_updates, "id", "_batched_at")


def take_in_payments(table: BucketTable, payment_updates: DataFrame, extract: DataFrame) -> DataFrame:
    """Merge the change feed into the stored payments, or ``extract`` if none are stored, and return them.

    As in :func:`payments_after_batch`, the latest image of a payment counts, the feed's when two
    are as late.  Only buckets that the feed touches are read and written.
    """
    if not table.exists():
        table.publish(payments_after_batch(extract, payment_updates))
        return table.read()
    feed = merge.latest_per_key(payment_updates, "id", ["_batched_at"])
    table.change(feed, lambda stored: payments_after_batch(stored, feed).select(*stored.columns))
    return table.read()


def rollup_query(payment_images: DataFrame, with_payment_count: bool = False) -> DataFrame:
    """The rollup's query over raw payments, one row each; optionally with ``n_payments``.

    ``n_payments`` counts the order's payments, any status.
    """
    staged = stg_payments(payment_images)
    if not with_payment_count:
        return order_payments(staged, with_copies=False)
    ok = settled()
    return (
        staged.filter(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.max(F.when(ok, F.col("payment_created_at"))).alias("payment_finalized_date"),
            F.sum(F.when(ok, F.col("payment_amount"))).cast("decimal(28,2)").alias("total_order_amount"),
            F.max("_batched_at").alias("_batched_at"),
            F.count("payment_id").alias("n_payments"),
        )
    )


def touched_orders(target: DataFrame, source_payments: DataFrame) -> DataFrame:
    """Distinct non-NULL order ids of payments loaded at or after the target's mark."""
    mark = merge.high_water_mark(target, "_batched_at")
    return (
        source_payments.filter(F.col("_batched_at") >= mark)
        .filter(F.col("orderid").isNotNull())
        .select(F.col("orderid").alias("order_id"))
        .distinct()
    )


def recompute_touched(target: DataFrame, source_payments: DataFrame,
                      with_payment_count: bool = False) -> DataFrame:
    """Rollup rows of the touched orders over their whole payment history.

    An order is touched when the latest load time of its payments, which the rollup has, reaches the
    mark.  So payments are totalled where they lie, and need not move to meet a list of orders.
    """
    mark = merge.high_water_mark(target, "_batched_at")
    return rollup_query(source_payments, with_payment_count).where(F.col("_batched_at") >= mark)


def stage(df: DataFrame) -> DataFrame:
    """``df`` written once, as a table of this run."""
    path = run_dir(df.sparkSession, "staged")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stage_updates(df: DataFrame, what: str) -> DataFrame:
    """Write merge rows once, as a table of this run, and validate their keys."""
    staged = stage(df)
    merge.assert_no_null_keys(staged, ROLLUP_KEY, what)
    merge.assert_unique_keys(staged, ROLLUP_KEY, what)
    return staged


def run_payment_rollup(table: VersionedTable, source_payments: DataFrame, *,
                       full_refresh: bool = False, on_schema_change: str = "ignore",
                       with_payment_count: bool = False) -> DataFrame:
    """One scheduled run of the payment rollup; returns the published rows.

    ``source_payments`` holds one row for each payment, as
    :func:`payments_after_batch` returns them.

    Builds in full when the table is missing or ``full_refresh`` is asked
    for; otherwise merges the touched orders.  The previous version is kept
    until the new one is complete.
    """
    if full_refresh or not table.exists():
        rows = rollup_query(source_payments, with_payment_count)
        if table.exists():
            table.insert_overwrite(rows)
        else:
            table.publish(rows)
        return table.read()

    current = table.read()
    updates = stage_updates(
        recompute_touched(current, source_payments, with_payment_count), "recomputed orders"
    )
    target_cols, update_cols = merge.align_schema(current.schema, updates, on_schema_change)
    table.merge(updates.select(*update_cols), ROLLUP_KEY, target_cols)
    return table.read()


def full_refresh_rollup(table: VersionedTable, source_payments: DataFrame) -> DataFrame:
    """Replace every row of the stored rollup at once from the current source."""
    return run_payment_rollup(table, source_payments, full_refresh=True)


# Event loads ---------------------------------------------------------------

EVENT_KEY = "id"


def append_events(table: AppendTable, source_events: DataFrame) -> DataFrame:
    """Keyless append of events that occurred after the table's mark.

    Late arrivals that occurred at or before the mark are missed; that is the
    price of a keyless load.  Returns all stored rows.
    """
    current = table.read()
    table.append(merge.append_new(current, source_events, "occurred_at"))
    return table.read()


def lookback_load_events(table: VersionedTable, source_events: DataFrame,
                         lookback: dt.timedelta = dt.timedelta(days=3)) -> DataFrame:
    """Keyed load with a trailing lookback: late and re-sent events replace older copies."""
    current = table.read()
    table.publish(
        merge.merge_lookback(current, source_events, EVENT_KEY, "occurred_at", "_loaded_at", lookback)
    )
    return table.read()
