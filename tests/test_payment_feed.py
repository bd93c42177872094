"""The feed's quality gate, the checkout funnel and report comparison on rows made up for these tests."""

import datetime as dt
from decimal import Decimal

import pytest

from ledgerline.operators.merge import latest_per_key, merge_upsert
from ledgerline.plans import build, checks, incremental, payment_feed, reports
from ledgerline.plans import queries as q
from ledgerline.sources.schemas import SOURCE_SCHEMAS
from ledgerline.sources.store import AppendTable, BucketTable, VersionedTable
from ledgerline.sources.tables import Sources
from tests.oracle import assert_same_rows, spark_rows

DAY = dt.date(2025, 1, 5)


def _at(day, hour=0, month=1):
    return dt.datetime(2025, month, day, hour)


def _payments(spark, rows):
    return spark.createDataFrame(rows, SOURCE_SCHEMAS["payments"])


@pytest.fixture
def gate(spark, tmp_path):
    payments = BucketTable(spark, f"{tmp_path}/payments", "id", buckets=4)
    return payments, AppendTable(spark, f"{tmp_path}/quarantine"), VersionedTable(spark, f"{tmp_path}/verdicts")


def test_unsound_rows_are_quarantined(spark, gate):
    payments, quarantine, _ = gate
    # An unknown status already stored is not judged.
    payments.publish(_payments(spark, [(1, 1, "coupon", "success", 100, DAY, _at(9)), (2, 1, "cash", "lost", 5, DAY, _at(1))]))
    feed = _payments(spark, [
        (1, 1, "coupon", "fail", 100, DAY, _at(2)), (1, 1, "coupon", "fail", 100, DAY, _at(2)), (1, 1, "coupon", "success", 90, DAY, _at(1)),
        (1, 1, "coupon", "FAIL", 80, DAY, _at(3)), (3, None, None, None, None, None, _at(1)), (4, 2, "gift card", "Success", 1, DAY, _at(1))])
    got = {(r.id, r._batched_at.day): (r.outcome, r.bad_status, r.bad_method) for r in payment_feed.take_in_checked(*gate, feed).collect()}
    assert got == {
        (1, 2): ("merged", False, False), (1, 1): ("superseded", False, False), (1, 3): ("quarantined", True, False),
        (3, 1): ("merged", False, False), (4, 1): ("quarantined", True, True)}
    assert {(r.id, r.status, r.amount) for r in payments.read().collect()} == {(1, "fail", 100), (2, "lost", 5), (3, None, None)}
    assert {(r.id, r.paymentmethod, r.bad_status, r.bad_method) for r in quarantine.read().collect()} == {
        (1, "coupon", True, False), (4, "gift card", True, True)}


def test_an_empty_feed_changes_nothing(spark, gate):
    payments, quarantine, _ = gate
    payments.publish(_payments(spark, [(1, 1, "coupon", "success", 100, DAY, _at(1))]))
    assert payment_feed.take_in_checked(*gate, _payments(spark, [])).count() == 0
    assert payments.read().count() == 1 and quarantine.read().count() == 0


def test_stored_payments_equal_a_plain_merge(spark, gate, odd):
    s = Sources(spark, odd)
    payments, _, _ = gate
    before = s.payments.distinct()
    payments.publish(before)
    payment_feed.take_in_checked(*gate, s.payment_updates)
    sound = s.payment_updates.where(
        "coalesce(status in ('success', 'fail'), true)"
        " and coalesce(paymentmethod in ('bank_transfer', 'coupon', 'credit_card', 'gift_card'), true)")
    assert_same_rows(spark_rows(payments.read()), spark_rows(merge_upsert(before, latest_per_key(sound, "id", ["_batched_at"]), "id")))


def test_moved_and_failed_payments_restate_revenue(spark):
    february = dt.date(2025, 2, 3)
    base = _payments(spark, [(1, 1, "coupon", "success", 1000, DAY, _at(6)), (2, 1, "coupon", "success", 500, DAY, _at(6)),
                             (3, 1, "coupon", "success", None, DAY, _at(6))])
    feed = _payments(spark, [(1, 1, "coupon", "success", 1000, february, _at(4, month=3)),  # moved to February in March
                             (2, 1, "coupon", "fail", 500, DAY, _at(4, month=3)), (2, 1, "coupon", "success", 500, DAY, _at(5, month=3)),
                             (2, 1, "coupon", "fail", 500, DAY, _at(1, month=5))])
    got = sorted((r.sales_month.month, r.load_month.month, r.revenue_before, r.revenue_after)
                 for r in payment_feed.revenue_restatements(base, feed).collect())
    assert got == [(1, 1, Decimal(0), Decimal(15)), (1, 3, Decimal(15), Decimal(5)), (1, 5, Decimal(5), Decimal(0)),
                   (2, 3, Decimal(0), Decimal(10))]


def test_funnel_steps_are_in_order_and_in_time(spark):
    steps = ["product_view", "add_to_cart", "checkout_started", "order_placed", "payment_submitted"]
    rows = [(1, s, _at(12, 23)) for s in steps]  # all at once, late on a Sunday
    rows += [(2, "product_view", _at(6)), (2, "checkout_started", _at(7)), (2, "add_to_cart", _at(8))]  # checked out too early
    rows += [(3, "product_view", _at(10)), (3, "add_to_cart", _at(16, 23)), (3, "checkout_started", _at(17))]  # a week later is too late
    rows += [(4, "Product_View", _at(6)), (None, "product_view", _at(6)), (5, "add_to_cart", _at(6))]  # nobody enters
    # The second delivery of this view moves it to the next week.
    events = [(i, c, t, at, at, None) for i, (c, t, at) in enumerate(rows)] + [(99, 6, "product_view", _at(6), _at(6), None),
                                                                             (99, 6, "product_view", _at(13), _at(14), None)]
    got = {tuple(r) for r in reports.checkout_funnel(spark.createDataFrame(events, SOURCE_SCHEMAS["shop_events"])).collect()}
    assert got == {(dt.date(2025, 1, 6), 3, 3, 1, 1, 1), (dt.date(2025, 1, 13), 1, 0, 0, 0, 0)}


def test_report_changes_name_better_and_worse(spark):
    schema = "relation_name string, column_name string, check_name string, failures long, status string"
    before = spark.createDataFrame([("t", c, "unique", n, "") for c, n in [("a", 1), ("b", 2), ("c", 3), ("gone", 1)]], schema)
    after = spark.createDataFrame([("t", c, "unique", n, "") for c, n in [("a", 1), ("b", 1), ("c", 4), ("new", 2)]], schema)
    got = {r.column_name: (r.failures_before, r.failures_after, r.change) for r in checks.report_changes(before, after).collect()}
    assert got == {"a": (1, 1, "same"), "b": (2, 1, "better"), "c": (3, 4, "worse"), "gone": (1, None, "better"), "new": (None, 2, "worse")}


def test_reports_of_two_builds_are_compared_as_stored(spark, odd, tmp_path):
    with pytest.raises(ValueError, match="holds 0 check reports"):
        build.latest_report_changes(spark, f"{tmp_path}/none")
    got = {tuple(r)[:3]: r for r in q.check_report_changes(spark, odd).collect()}
    first = {tuple(r)[:3]: r.failures for r in q.build_check_report(spark, odd).collect()}
    assert {k: r.failures_before for k, r in got.items()} == first
    # Payments are one row each once the feed is taken in, so repeated ids are gone.
    repeated = got["stg_payments", "payment_id", "unique"]
    assert repeated.failures_before > 0 and repeated.failures_after == 0 and repeated.change == "better"


def test_first_night_writes_the_payments_once(spark, odd, tmp_path):
    s = Sources(spark, odd)
    table = BucketTable(spark, str(tmp_path / "payments"), "id", buckets=4)
    got = incremental.take_in_payments(table, s.payment_updates, s.payments)
    assert table.versions() == [1]
    assert {tuple(r) for r in got.collect()} == {tuple(r) for r in incremental.payments_after_batch(s.payments, s.payment_updates).collect()}
    assert incremental.take_in_payments(table, s.payment_updates, s.payments).count() == got.count()
