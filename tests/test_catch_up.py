"""Catching up night by night equals running every night over all payments."""

import datetime as dt
from decimal import Decimal

from ledgerline.plans import catch_up, incremental, marts
from ledgerline.plans.staging import stg_payments
from ledgerline.sources.store import BucketTable
from ledgerline.sources.tables import Sources

DAY = dt.date(2026, 1, 1)
PAYMENT = "id long, orderid long, paymentmethod string, status string, amount long, created date, _batched_at timestamp_ntz"


def roll_up(rows):
    ok = [r for r in rows if r["status"] is not None and r["status"] != "fail"]
    created = [r["created"] for r in ok if r["created"] is not None]
    amounts = [r["amount"] for r in ok if r["amount"] is not None]
    return (max(created, default=None), Decimal(sum(amounts)) / 100 if amounts else None, max(r["_batched_at"] for r in rows))


def by_order(payments):
    orders = {}
    for r in payments:
        if r["orderid"] is not None:
            orders.setdefault(r["orderid"], []).append(r)
    return orders


def night_by_night(payments, updates, nights):
    """Every night in plain Python, over all payments taken in so far."""
    source = {r["id"]: r for r in payments}
    target = {o: (roll_up(rows), None) for o, rows in by_order(source.values()).items()}
    for night in range(1, nights + 1):
        for r in updates:
            arrives = min(max((r["_batched_at"].date() - DAY).days + 1, 1), nights)
            if arrives == night and (r["id"] not in source or r["_batched_at"] >= source[r["id"]]["_batched_at"]):
                source[r["id"]] = r
        mark = max((row[2] for row, _ in target.values()), default=dt.datetime(1900, 1, 1))
        for order, rows in by_order(source.values()).items():
            if max(r["_batched_at"] for r in rows) >= mark:
                new = roll_up(rows)
                if order not in target or target[order][0] != new:
                    target[order] = (new, DAY + dt.timedelta(days=night - 1))
    return {(o, *row, changed) for o, (row, changed) in target.items()}


def dicts(df):
    return [r.asDict() for r in df.collect()]


def stored_rollup(spark, path, payments):
    table = BucketTable(spark, path, incremental.ROLLUP_KEY, buckets=4)
    table.publish(marts.order_payments(stg_payments(payments)).selectExpr("*", "cast(null as date) as changed_on"))
    return table


def test_worked_nights(spark, tmp_path):
    def at(day, hour=1):
        return dt.datetime(2026, 1, day, hour)

    def pay(number, order, amount, loaded, status="success"):
        return (number, order, "card", status, amount, DAY, loaded)

    old = dt.datetime(2025, 12, 31)
    payments = spark.createDataFrame([
        pay(1, 10, 500, old), pay(2, 10, 300, old), pay(3, 20, 700, old), pay(4, 30, 900, dt.datetime(2025, 12, 1)),
        pay(5, None, 100, old), pay(6, 40, 100, dt.datetime(2025, 12, 2))], PAYMENT)
    updates = spark.createDataFrame([
        pay(1, 10, 500, at(1)),                       # sent again: only the load time is new
        pay(11, 60, 5, at(1, 2)),                     # the mark of the next night
        pay(2, 30, 300, at(2)),                       # moves to order 30; order 10 keeps its stale total
        pay(7, 10, 50, at(3)),                        # touches order 10, whose total is mended
        pay(3, 20, 700, at(3), "fail"), pay(3, 20, 710, at(3, 5)),
        pay(6, 40, 999, dt.datetime(2025, 12, 3)),    # loaded before the mark: missed
        pay(8, None, 1, at(4)), pay(9, 50, 5, at(9))], PAYMENT)
    table = stored_rollup(spark, str(tmp_path / "rollup"), payments)
    got = {tuple(r) for r in catch_up.catch_up_rollup(table, payments, updates, DAY, 5).collect()}
    assert got == night_by_night(dicts(payments), dicts(updates), 5)
    rows = {r[0]: r for r in got}
    assert rows[10][2:] == (Decimal("5.50"), at(3), dt.date(2026, 1, 3))
    assert rows[40][2] == Decimal("1.00") and rows[40][4] is None
    assert rows[50][4] == dt.date(2026, 1, 5)
    assert table.versions() == [1, 2, 3, 4, 5, 6]
    assert {r.order_id: r.total_order_amount for r in table.read(3).collect()}[10] == Decimal("8.00")


def test_stopped_catch_up_goes_on(spark, sf001, tmp_path):
    s = Sources(spark, sf001)
    table = stored_rollup(spark, str(tmp_path / "rollup"), s.payments)
    whole = stored_rollup(spark, str(tmp_path / "whole"), s.payments)
    in_time = s.payment_updates.where("_batched_at < timestamp_ntz '2026-01-03'")
    catch_up.catch_up_rollup(table, s.payments, in_time, DAY, 2)
    got = catch_up.catch_up_rollup(table, s.payments, s.payment_updates, DAY, 4)
    want = catch_up.catch_up_rollup(whole, s.payments, s.payment_updates, DAY, 4)
    assert {tuple(r) for r in got.collect()} == {tuple(r) for r in want.collect()}
    assert table.versions() == whole.versions()


def test_odd_feed_equals_plain_runs(spark, odd, tmp_path):
    s = Sources(spark, odd)
    table = stored_rollup(spark, str(tmp_path / "rollup"), s.payments)
    got = [tuple(r) for r in catch_up.catch_up_rollup(table, s.payments, s.payment_updates, DAY, 6).collect()]
    want = night_by_night(dicts(s.payments), dicts(s.payment_updates), 6)
    assert len(got) == len(want) and set(got) == want


def test_a_night_stores_only_the_orders_it_touches(spark, tmp_path):
    old = dt.datetime(2025, 12, 31)
    payments = spark.range(1, 2001).selectExpr(
        "id", "id as orderid", "'card' as paymentmethod", "'success' as status", "100L as amount", "date '2025-12-01' as created",
        "timestamp_ntz '2025-12-01' + make_dt_interval(0, 0, 0, id) as _batched_at")
    updates = spark.createDataFrame([
        (n, n, "card", "success", 5, DAY, old + dt.timedelta(days=1 + n % 2, hours=n)) for n in range(1, 9)], PAYMENT)
    table = stored_rollup(spark, str(tmp_path / "rollup"), payments)
    got = catch_up.catch_up_rollup(table, payments, updates, DAY, 2)
    assert {tuple(r) for r in got.collect()} == night_by_night(dicts(payments), dicts(updates), 2)
    stored = {r[0]: r[1] for r in table.stored().groupBy(table.STATE).count().collect()}
    assert stored[0] == 2000 and max(n for state, n in stored.items() if state) <= 5
