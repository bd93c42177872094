"""The payment change feed: taking it in through a quality gate, and what it did to the books.

Rows of the feed that are equal in id and load time are copies of one delivery.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.money import cents_to_dollars
from ledgerline.operators.merge import latest_per_key
from ledgerline.plans.incremental import payments_after_batch
from ledgerline.plans.marts import settled
from ledgerline.plans.reports import month_of
from ledgerline.sources.store import AppendTable, VersionedTable

PAYMENT_STATUSES = ("success", "fail")
PAYMENT_METHODS = ("bank_transfer", "coupon", "credit_card", "gift_card")

#: What the gate adds to a row of the feed.
VERDICT_COLUMNS = ["outcome", "bad_status", "bad_method"]


def _outside(column: str, accepted: tuple[str, ...]) -> Column:
    """A value that is present and not exactly one of the accepted ones."""
    return F.coalesce(~F.col(column).isin(*accepted), F.lit(False))


def judge_feed(feed: DataFrame) -> DataFrame:
    """Every delivery of the feed once, with what becomes of it and why.

    A status or method outside the accepted values quarantines a row; NULL passes.  The latest
    sound row of each payment is ``merged`` and its earlier ones are ``superseded``, whatever
    unsound rows say later.
    """
    rows = feed.distinct().withColumns({
        "bad_status": _outside("status", PAYMENT_STATUSES), "bad_method": _outside("paymentmethod", PAYMENT_METHODS)})
    bad = F.col("bad_status") | F.col("bad_method")
    # A grouped maximum and a join: a payment revised very often is not gathered in one window.
    latest = rows.where(~bad).groupBy("id").agg(F.max("_batched_at").alias("__latest"))
    outcome = F.when(bad, "quarantined").when(F.col("_batched_at") == F.col("__latest"), "merged").otherwise("superseded")
    return rows.join(latest, "id", "left").withColumn("outcome", outcome).select(*feed.columns, *VERDICT_COLUMNS)


def take_in_checked(payments: VersionedTable, quarantine: AppendTable, verdicts: VersionedTable, feed: DataFrame) -> DataFrame:
    """Merge the sound rows of the feed into ``payments`` and add the others to ``quarantine``.

    The feed is judged once and stored in ``verdicts``, which both writes read and which is
    returned.  Quarantined rows keep all their columns and gain the reasons.  Their batch has the
    number of the verdicts, so a run can be traced from either table.
    """
    number = verdicts.publish(judge_feed(feed))
    judged = verdicts.read(number)
    quarantine.append(judged.where("outcome = 'quarantined'").drop("outcome"), number)
    payments.merge(judged.where("outcome = 'merged'").drop(*VERDICT_COLUMNS), "id")
    return judged


def payment_reconciliation(orders: DataFrame, payments: DataFrame, payment_updates: DataFrame) -> DataFrame:
    """Orders that do not settle with the payments as they stand after the feed.

    ``unknown_order``: payments name an order that the shop lacks, or none at all.  ``unpaid``: an
    order without payments.  ``not_refunded``: a returned order whose payments still add up to
    more than zero.  Failed payments do not count.
    """
    paid = payments_after_batch(payments, payment_updates).where(settled("status")).groupBy(F.col("orderid")).agg(
        F.count(F.lit(1)).alias("n_payments"), F.sum(cents_to_dollars("amount")).cast("decimal(38,2)").alias("total_amount"))
    known = orders.dropDuplicates(["id"]).select("id", F.col("status").alias("order_status"))
    issue = (F.when(F.col("id").isNull(), "unknown_order")
             .when(F.col("n_payments").isNull(), "unpaid")
             .when((F.col("order_status") == "returned") & (F.col("total_amount") > 0), "not_refunded"))
    return known.join(paid, F.col("id") == F.col("orderid"), "full").withColumn("issue", issue).where("issue is not null").select(
        F.coalesce("id", "orderid").alias("order_id"), "issue", "order_status",
        F.coalesce("n_payments", F.lit(0)).cast("long").alias("n_payments"), "total_amount")


def revenue_restatements(payments: DataFrame, payment_updates: DataFrame) -> DataFrame:
    """How the revenue of each sales month changed in each month of loading.

    A payment's last image of a loading month replaces the one it had before: its old amount leaves
    its old sales month and the new amount enters the new one.  Added up by sales and loading month
    these differences are a small table, whose running sums are the revenue as it was known.
    """
    images = payments.withColumn("__feed", F.lit(0)).unionByName(payment_updates.withColumn("__feed", F.lit(1)))
    images = images.select("id", "status", "amount", "created", "_batched_at", "__feed",
                           month_of(F.col("_batched_at").cast("date")).alias("load_month"))
    # At most one row for each payment and month goes on, however often it was revised.
    last = latest_per_key(images, ["id", "load_month"], ["_batched_at", "__feed"])
    counts = (F.col("status") == "success") & F.col("created").isNotNull() & F.col("amount").isNotNull()
    entry = F.when(counts, F.struct(month_of("created").alias("sales_month"), cents_to_dollars("amount").cast("decimal(38,2)").alias("revenue")))
    booked = last.select("id", "load_month", entry.alias("now"))
    booked = booked.withColumn("before", F.lag("now").over(Window.partitionBy("id").orderBy("load_month")))
    taken_back = F.struct(F.col("before.sales_month").alias("sales_month"), (-F.col("before.revenue")).cast("decimal(38,2)").alias("revenue"))
    changes = booked.select("load_month", F.inline(F.array("now", taken_back))).where("sales_month is not null")
    changed = changes.groupBy("sales_month", "load_month").agg(F.sum("revenue").cast("decimal(38,2)").alias("change")).where("change <> 0")
    after = F.sum("change").over(Window.partitionBy("sales_month").orderBy("load_month")).cast("decimal(38,2)")
    return changed.withColumn("revenue_after", after).select(
        "sales_month", "load_month", (F.col("revenue_after") - F.col("change")).cast("decimal(38,2)").alias("revenue_before"), "revenue_after")
