"""The shop's jobs as functions of ``(spark, source_dir)``.

Each function reads the raw tables of ``source_dir`` (one parquet table per
name), runs one job and returns its result as a DataFrame.  Jobs that publish
tables write them under a fresh folder of the session's working folder
(:func:`ledgerline.session.run_dir`) and return the published rows.

Run parameters that a scheduler would pass (the run time ``now``, key ranges)
are module constants here so that reruns repeat exactly.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions import calendar
from ledgerline.functions.money import cents_to_dollars_rounded
from ledgerline.functions.scalars import safe_divide, timestamp_literal
from ledgerline.operators import audit, history, merge, quality
from ledgerline.operators.python_model import python_model
from ledgerline.operators.sequence import global_sequence, ordered_prefix
from ledgerline.plans import build, catch_up, checks, incremental, marts, payment_feed, reports, snapshots, staging
from ledgerline.session import run_dir
from ledgerline.sources.store import AppendTable, BucketTable, HistoryTable, VersionedTable, materialize_table
from ledgerline.sources.tables import Sources, stream_path
from ledgerline.streaming.events import EventTable, start_event_stream
from ledgerline.streaming.payments import PaymentRollupState, start_payment_rollup_stream

# Run times of the scheduled jobs.
SNAPSHOT_NOW = dt.datetime(2026, 1, 5, 6, 0, 0)
FRESHNESS_NOW = dt.datetime(2026, 1, 5, 12, 0, 0)
FIRST_MISSED_NIGHT, MISSED_NIGHTS = dt.date(2026, 1, 1), 60
PAYMENT_FIX_RUN = dt.datetime(2026, 3, 1, 0, 0, 0)
# First day of the year that orders are forecast for.
FORECAST_START = dt.date(2025, 1, 1)
# Key range listed by the history report.
HISTORY_RANGE = (100, 104)
# Rows shown by the preview.
PREVIEW_ROWS = 100


# Staging -------------------------------------------------------------------

def stg_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged customers, published as a view recomputed on each read."""
    from ledgerline.sources.store import materialize_view
    return materialize_view(staging.stg_customers(Sources(spark, source_dir).customers), "stg_customers")


def stg_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged orders, row for row, published as a view."""
    from ledgerline.sources.store import materialize_view
    return materialize_view(staging.stg_orders(Sources(spark, source_dir).orders), "stg_orders")


def stg_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged payments in dollars, row for row, published as a view."""
    from ledgerline.sources.store import materialize_view
    return materialize_view(staging.stg_payments(Sources(spark, source_dir).payments), "stg_payments")


# Marts ---------------------------------------------------------------------

def _rollup(s: Sources) -> DataFrame:
    return marts.order_payments(staging.stg_payments(s.payments))


def _published(spark: SparkSession, job: str, rows: DataFrame) -> DataFrame:
    """``rows`` written as the job's table, and read back from it."""
    return materialize_table(rows, VersionedTable(spark, run_dir(spark, job)))


def int_order_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """The payment rollup, written as a table keyed by order id."""
    return _published(spark, "int_order_payments", _rollup(Sources(spark, source_dir)))


def _orders(s: Sources) -> DataFrame:
    return marts.fct_orders(staging.stg_orders(s.orders), _rollup(s))


def _first_orders(s: Sources) -> DataFrame:
    return marts.add_first_orders(marts.order_totals(staging.stg_orders(s.orders), _rollup(s)))


def _customers(s: Sources) -> DataFrame:
    # Orders and totals need no sequence columns.
    return marts.dim_customers(staging.stg_customers(s.customers), marts.order_totals(staging.stg_orders(s.orders), _rollup(s)))


def _customer_orders(s: Sources) -> DataFrame:
    return marts.fct_customer_orders(_orders(s), staging.stg_customers(s.customers))


def _legacy_orders(s: Sources) -> DataFrame:
    return marts.customer_orders_legacy(s.customers, s.orders, s.payments)


def fct_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """The order fact, rebuilt in full and written as a table."""
    return _published(spark, "fct_orders", _orders(Sources(spark, source_dir)))


def dim_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """The customer dimension, written as a table."""
    return _published(spark, "dim_customers", _customers(Sources(spark, source_dir)))


def fct_customer_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """The final customer-order fact, written as a table."""
    return _published(spark, "fct_customer_orders", _customer_orders(Sources(spark, source_dir)))


def customer_orders_legacy(spark: SparkSession, source_dir: str) -> DataFrame:
    """The legacy customer-order query, written as a table."""
    return _published(spark, "customer_orders_legacy", _legacy_orders(Sources(spark, source_dir)))


def total_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.total_revenue(staging.stg_payments(Sources(spark, source_dir).payments))


def transaction_seq(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gapless global numbering of distinct order ids."""
    ids = Sources(spark, source_dir).orders.select(F.col("id").alias("order_id")).distinct()
    return global_sequence(ids, ["order_id"], "transaction_seq")


def filtered_payment_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.filtered_payment_totals(staging.stg_payments(Sources(spark, source_dir).payments))


def customer_order_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Sources(spark, source_dir)
    return marts.customer_order_counts(s.customers, s.orders)


def legacy_running_clv(spark: SparkSession, source_dir: str) -> DataFrame:
    """Legacy lifetime value: paid totals of the customer's orders with id up to this one.

    Stated as a triangular self-join; computed as a running sum by id, which
    gives the same numbers without pairing every order with every earlier one.
    """
    s = Sources(spark, source_dir)
    orders = s.orders.dropDuplicates(["id"]).select(
        F.col("id").alias("order_id"), F.col("user_id").alias("customer_id"))
    paid = marts.filtered_payment_totals(staging.stg_payments(s.payments))
    x = global_sequence(orders.join(paid, "order_id", "left"), ["order_id"], "__at")
    x = ordered_prefix(x, ["customer_id"], ["__at"], running_sums={"__clv": "total_amount_paid"})
    return x.select(
        "order_id",
        F.when(F.col("customer_id").isNotNull(), F.col("__clv")).cast("decimal(38,2)").alias("clv_bad"),
    )


def average_order_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lifetime value per order of each customer; NULL when there are no orders."""
    dim = _customers(Sources(spark, source_dir))
    value = safe_divide(F.col("lifetime_value"), F.col("number_of_orders").cast("decimal(20,0)"))
    return dim.select("customer_id", F.round(value, 6).cast("decimal(38,6)").alias("average_order_value"))


def exclude_employee_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """The customer dimension without staff accounts.

    The staff list is a short seed; its distinct account ids meet the
    dimension in an anti join that adaptive execution broadcasts.
    """
    s = Sources(spark, source_dir)
    staff = s.employees.filter(F.col("customer_id").isNotNull()).select("customer_id").distinct()
    return _customers(s).join(staff, "customer_id", "left_anti")


def preview_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first rows of the final fact by order id.

    Only the orders of these rows' customers are computed.  Numbered by order
    id, the first orders of all are 1, 2, 3 and so on.
    """
    s = Sources(spark, source_dir)
    orders = marts.distinct_orders(staging.stg_orders(s.orders))
    first = orders.select("order_id", "customer_id").orderBy("order_id").limit(PREVIEW_ROWS)
    customers = first.select(F.col("customer_id").alias("shown")).distinct()
    theirs = orders.join(customers, F.col("customer_id").eqNullSafe(F.col("shown")), "left_semi")
    # Payments are totalled before they meet orders: one order may hold a tenth of them.
    facts = marts.fct_orders(theirs, _rollup(s))
    shown = marts.fct_customer_orders(facts, staging.stg_customers(s.customers)).orderBy("order_id").limit(PREVIEW_ROWS)
    position = F.row_number().over(Window.orderBy("order_id")).cast("long")
    return shown.withColumn("transaction_seq", position).orderBy("order_id")


def payment_dollars_rounded(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payment amounts in whole dollars, rounded half away from zero."""
    return Sources(spark, source_dir).payments.select(
        F.col("id").alias("payment_id"),
        cents_to_dollars_rounded("amount", 0).alias("amount_dollars"),
    )


def monthly_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales of every month, from orders, their totals and which are a customer's first."""
    return reports.monthly_sales(_first_orders(Sources(spark, source_dir)))


def customer_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Retention and spending by month of the first order, staff left out."""
    s = Sources(spark, source_dir)
    return reports.customer_cohorts(_first_orders(s), s.employees)


def order_status_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders in each status at the end of every day of the stored history."""
    return reports.order_status_daily(Sources(spark, source_dir).order_history)


def checkout_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers who viewed a product in each week, and how far they went within seven days."""
    return reports.checkout_funnel(Sources(spark, source_dir).events)


def customer_order_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders that each customer is expected to place in the coming year."""
    return reports.customer_order_forecast(Sources(spark, source_dir).orders, FORECAST_START)


def build_marts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The daily build; returns the final fact as written (the check report is stored beside it)."""
    result = build.build_marts(spark, Sources(spark, source_dir), run_dir(spark, "build_marts"))
    return result.fct_customer_orders


def build_check_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Failures and status of every declared check, as the daily build stores them."""
    return build.build_marts(spark, Sources(spark, source_dir), run_dir(spark, "build_check_report")).check_report


def check_report_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which data checks got better or worse when the latest payment batch came in.

    The first build stores its report in a folder of reports; the update adds its own there, and
    the two are compared as stored.
    """
    s = Sources(spark, source_dir)
    folder = run_dir(spark, "check_report_changes")
    reports_dir = f"{folder}/reports"
    first = build.build_marts(spark, s, f"{folder}/marts", reports_dir)
    build.update_marts(s, first.tables, s.employees)
    return build.latest_report_changes(spark, reports_dir)


# Payment changes -------------------------------------------------------------

def merge_upsert_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Upsert the latest feed image of each payment into the payments table."""
    s = Sources(spark, source_dir)
    target = s.payments.dropDuplicates(["id"])
    updates = merge.latest_per_key(s.payment_updates, "id", ["_batched_at"])
    table = VersionedTable(spark, run_dir(spark, "merge_upsert_payments"))
    table.publish(merge.merge_upsert(target, updates, "id", validate=True))
    return table.read()


def payment_feed_intake(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge sound feed rows into the payments table, quarantine the others, and say what became of each."""
    s = Sources(spark, source_dir)
    folder = run_dir(spark, "payment_feed_intake")
    payments = BucketTable(spark, f"{folder}/payments", "id")
    payments.publish(s.payments.dropDuplicates(["id"]))
    verdicts = payment_feed.take_in_checked(
        payments, AppendTable(spark, f"{folder}/quarantine"), VersionedTable(spark, f"{folder}/verdicts"), s.payment_updates)
    return verdicts.select("id", "_batched_at", *payment_feed.VERDICT_COLUMNS)


def payment_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders that do not settle with the processor's payments after the latest batch."""
    s = Sources(spark, source_dir)
    return payment_feed.payment_reconciliation(s.orders, s.payments, s.payment_updates)


def revenue_restatements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Changes that late and revised payments made to revenue already reported."""
    s = Sources(spark, source_dir)
    return payment_feed.revenue_restatements(s.payments, s.payment_updates)


def insert_if_absent(spark: SparkSession, source_dir: str) -> DataFrame:
    """Add feed payments whose id the table lacks; existing ids keep their row."""
    s = Sources(spark, source_dir)
    target = s.payments.dropDuplicates(["id"])
    new = merge.latest_per_key(s.payment_updates, "id", ["_batched_at"])
    return merge.insert_if_absent(target, new, "id")


def update_where(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flag every 97th successful payment as failed, stamped with the run time."""
    payments = Sources(spark, source_dir).payments
    cond = (F.col("id") % 97 == 0) & (F.col("status") == F.lit("success"))
    return merge.update_where(payments, cond, {
        "status": F.lit("fail"),
        "_batched_at": timestamp_literal(PAYMENT_FIX_RUN),
    })


def delete_where(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delete payments whose status is exactly 'fail'."""
    return merge.delete_where(Sources(spark, source_dir).payments, F.col("status") == F.lit("fail"))


def touched_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders the latest payment batch dirtied, against the rollup over the extract."""
    s = Sources(spark, source_dir)
    # The rollup's mark is the latest load time of all payments that name an order.
    loaded = s.payments.filter(F.col("orderid").isNotNull())
    return incremental.touched_orders(loaded, incremental.payments_after_batch(s.payments, s.payment_updates))


def payment_catch_up(spark: SparkSession, source_dir: str) -> DataFrame:
    """Take the payment feed into the rollup over the extract night by night; which night last changed each order."""
    s = Sources(spark, source_dir)
    table = BucketTable(spark, run_dir(spark, "payment_catch_up"), incremental.ROLLUP_KEY)
    table.publish(marts.order_payments(staging.stg_payments(s.payments)).withColumn(
        catch_up.CHANGED_ON, F.lit(None).cast("date")))
    return catch_up.catch_up_rollup(table, s.payments, s.payment_updates, FIRST_MISSED_NIGHT, MISSED_NIGHTS)


def stream_payment_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Drain the payment feed as a stream onto the extract and return the rollup."""
    s = Sources(spark, source_dir)
    folder = run_dir(spark, "stream_payment_rollup")
    state = PaymentRollupState(spark, f"{folder}/state")
    state.initialize(s.payments)
    query = start_payment_rollup_stream(
        spark, stream_path(source_dir, "payment_updates"), state, f"{folder}/checkpoint")
    query.awaitTermination()
    return state.current_rollup()


# Snapshots -------------------------------------------------------------------

def _history_table(spark: SparkSession, job: str) -> HistoryTable:
    return HistoryTable(spark, run_dir(spark, job))


def snapshot_initial_load(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Sources(spark, source_dir)
    return snapshots.run_order_snapshot(_history_table(spark, "orders_snapshot"), s.orders, SNAPSHOT_NOW)


def orders_snapshot_run(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Sources(spark, source_dir)
    return snapshots.run_order_snapshot(
        _history_table(spark, "orders_snapshot"), s.orders, SNAPSHOT_NOW, history=s.order_history)


def scd2_check_all_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Sources(spark, source_dir)
    return snapshots.run_order_snapshot(
        _history_table(spark, "orders_snapshot_all_columns"), s.orders, SNAPSHOT_NOW,
        history=s.order_history, check_cols="all")


def scd2_deletes_invalidate(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Sources(spark, source_dir)
    return snapshots.run_order_snapshot(
        _history_table(spark, "orders_snapshot_invalidate"), s.orders, SNAPSHOT_NOW,
        history=s.order_history, hard_deletes="invalidate")


def scd2_deletes_new_record(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Sources(spark, source_dir)
    return snapshots.run_order_snapshot(
        _history_table(spark, "orders_snapshot_tombstones"), s.orders, SNAPSHOT_NOW,
        history=s.order_history, hard_deletes="new_record")


def scd2_timestamp(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Sources(spark, source_dir)
    return snapshots.run_order_snapshot(
        _history_table(spark, "orders_snapshot_timestamp"), s.orders, SNAPSHOT_NOW,
        history=s.order_history, strategy="timestamp")


def scd2_current_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return history.current_rows(Sources(spark, source_dir).order_history)


def scd2_history(spark: SparkSession, source_dir: str) -> DataFrame:
    lo, hi = HISTORY_RANGE
    return history.history_between(Sources(spark, source_dir).order_history, "id", lo, hi)


def scd2_time_in_status(spark: SparkSession, source_dir: str) -> DataFrame:
    return history.time_in_status(Sources(spark, source_dir).order_history, "id", "status")


# Checks ------------------------------------------------------------------------

def check_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_unique(Sources(spark, source_dir).orders, "id")


def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_not_null(Sources(spark, source_dir).orders, "user_id")


def check_accepted_values(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_accepted_values(Sources(spark, source_dir).orders, "status", checks.ORDER_STATUSES)


def check_relationships(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Sources(spark, source_dir)
    return quality.check_relationships(s.orders, "user_id", s.customers, "id")


def check_payment_total(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.payment_total_violations(staging.stg_payments(Sources(spark, source_dir).payments))


def check_no_leading_space(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_no_leading_space(Sources(spark, source_dir).employees, "email").select(
        "employee_id", "email")


def check_employee_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Sources(spark, source_dir)
    return checks.employee_checks(s.employees, s.customers)


def check_suite_severity(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Sources(spark, source_dir)
    return checks.source_suite(s.orders, s.customers, s.payments)


def source_freshness_run(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Sources(spark, source_dir)
    return quality.freshness([
        quality.FreshnessRule("orders", s.orders, "_etl_loaded_at",
                              dt.timedelta(hours=24), dt.timedelta(hours=48)),
        quality.FreshnessRule("payments", s.payments, "_batched_at",
                              dt.timedelta(hours=12), dt.timedelta(hours=24)),
    ], FRESHNESS_NOW)


# Audits ------------------------------------------------------------------------

def _audit_pair(spark: SparkSession, source_dir: str):
    s = Sources(spark, source_dir)
    return _legacy_orders(s), _customer_orders(s)


def audit_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows of the legacy query and the final fact, counted where their joins are done.

    The sequence columns of both neither add nor drop rows, and are not computed.
    """
    s = Sources(spark, source_dir)
    orders = marts.order_totals(staging.stg_orders(s.orders), _rollup(s))
    customers = staging.stg_customers(s.customers).select("customer_id")
    return audit.row_counts({
        "customer_orders_legacy": marts.legacy_order_rows(s.customers, s.orders, s.payments),
        "fct_customer_orders": orders.join(customers, "customer_id", "left"),
    })


def audit_all_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    a, b = _audit_pair(spark, source_dir)
    return audit.compare_all_columns(a, b, "order_id")


def audit_equality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders that differ between the two facts; parts of the keys with equal checksums are not compared by row."""
    a, b = _audit_pair(spark, source_dir)
    stored = _published(spark, "audit_a", a), _published(spark, "audit_b", b.select(*a.columns))
    return audit.multiset_difference(*audit.differing_parts(*stored, "order_id"), "a", "b")


# Calendars ---------------------------------------------------------------------

def date_spine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every day from the first to the last order date."""
    return calendar.spine_between(Sources(spark, source_dir).orders, "order_date")


def flag_order_holidays(spark: SparkSession, source_dir: str) -> DataFrame:
    orders = Sources(spark, source_dir).orders.dropDuplicates(["id"]).select(
        F.col("id").alias("order_id"), "order_date")
    return calendar.flag_holidays(orders, "order_date")


def holiday_spine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every day of the order history with its holiday flag, from a Python model.

    The flag is computed by a pandas function on each batch of the spine, on
    the executors, the way a team ships a model written in Python.
    """
    spine = calendar.spine_between(Sources(spark, source_dir).orders, "order_date")
    flag = calendar.pandas_holiday_rule()

    def add_flag(batch):
        return batch.assign(is_holiday=flag(batch["date_day"]))

    return python_model(spine, add_flag, "date_day date, is_holiday boolean")


# Streams -----------------------------------------------------------------------

def stream_event_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Drain raw events as a stream into the keyed event table and return it."""
    folder = run_dir(spark, "stream_event_upsert")
    table = EventTable(spark, f"{folder}/events")
    query = start_event_stream(spark, stream_path(source_dir, "shop_events"), table, f"{folder}/checkpoint")
    query.awaitTermination()
    return table.current()
