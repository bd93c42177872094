"""Marts, an incremental batch, snapshots and the check report on rows worked out by hand (made up for these tests)."""

import datetime as dt
from decimal import Decimal

import pytest

from ledgerline.operators import history as h
from ledgerline.operators.merge import assert_unique_keys
from ledgerline.plans import build, incremental, marts, queries, snapshots
from ledgerline.plans.staging import stg_payments
from ledgerline.sources.schemas import SOURCE_SCHEMAS
from ledgerline.sources.store import VersionedTable
from ledgerline.sources.tables import Sources, table_path


def _day(text):
    return dt.date.fromisoformat(text)


def _loaded(text):
    return dt.datetime.fromisoformat(text) + dt.timedelta(days=1)


ORDERS = [(i, c, _day(d), s, _loaded(d)) for i, c, d, s in [
    (1, 1, "2018-01-01", "returned"), (2, 2, "2018-01-02", "completed"), (3, 2, "2018-01-02", "shipped"),
    (4, 3, "2018-02-10", "completed"), (5, 3, "2018-01-15", "return_pending"), (6, 6, "2018-01-20", "placed"),
    (25, 1, "2018-01-25", "completed"), (100, 1, "2025-02-15", "placed")]]
PAYMENTS = [(i, o, m, s, a, _day(d), _loaded(d)) for i, o, m, s, a, d in [
    (1, 1, "credit_card", "success", 1000, "2018-01-01"), (2, 2, "credit_card", "success", 2000, "2018-01-02"),
    (3, 3, "coupon", "success", 100, "2018-01-02"), (4, 4, "bank_transfer", "fail", 2500, "2018-02-12"),
    (5, 4, "bank_transfer", "success", 2500, "2018-02-10"), (6, 5, "gift_card", "success", 1700, "2018-01-15"),
    (7, 6, "credit_card", "fail", 600, "2018-01-20"), (33, 25, "bank_transfer", "success", 1600, "2018-01-25"),
    (34, 25, "credit_card", "success", 4200, "2018-01-25")]]
CUSTOMERS = [(i, "Ada", "L.") for i in (1, 2, 3, 6, 8, 9)]
STAFF = [(1, " ada@shop.example", 6), (2, "bo@shop.example", 77)]
LATER = dt.datetime(2026, 9, 1)


@pytest.fixture
def shop(spark, tmp_path):
    """A folder of raw tables with the rows above."""
    rows = {"shop_orders": ORDERS, "payments": PAYMENTS, "shop_customers": CUSTOMERS, "employees": STAFF}
    for name, values in rows.items():
        spark.createDataFrame(values, SOURCE_SCHEMAS[name]).write.parquet(table_path(str(tmp_path), name))
    return str(tmp_path)


def _money(x):
    return None if x is None else Decimal(x).quantize(Decimal("0.01"))


def test_order_facts(spark, shop):
    columns = ["order_id", "transaction_seq", "customer_sales_seq", "nvsr", "running_clv", "fdos"]
    expected = [
        (1, "10", 1, 1, "new", "10", "2018-01-01"), (2, "20", 2, 1, "new", "20", "2018-01-02"),
        (3, "1", 3, 2, "return", "21", "2018-01-02"), (4, "25", 4, 1, "return", "42", "2018-01-15"),
        (5, "17", 5, 2, "new", "17", "2018-01-15"), (6, None, 6, 1, "new", None, "2018-01-20"),
        (25, "58", 7, 2, "return", "68", "2018-01-01"), (100, None, 8, 3, "return", "68", "2018-01-01")]
    got = queries.fct_orders(spark, shop).orderBy("order_id").select("total_order_amount", *columns).collect()
    assert [(r.order_id, r[0], *r[2:]) for r in got] == [
        (i, _money(total), seq, own, kind, _money(clv), _day(first)) for i, total, seq, own, kind, clv, first in expected]
    legacy = queries.customer_orders_legacy(spark, shop).orderBy("order_id").collect()
    assert [r.nvsr for r in legacy] == ["new", "new", "new", "return", "new", "new", "return", "return"]
    assert [r.running_clv for r in legacy] == [_money(x) for x in ("10", "20", "21", "25", "42", None, "68", "68")]


def test_customers_revenue_and_preview(spark, shop):
    got = {r.customer_id: (r.number_of_orders, int(r.lifetime_value)) for r in queries.dim_customers(spark, shop).collect()}
    assert got == {1: (3, 68), 2: (2, 21), 3: (2, 42), 6: (1, 0), 8: (0, 0), 9: (0, 0)}
    assert queries.total_revenue(spark, shop).first()[0] == _money("131")
    shown = queries.preview_orders(spark, shop).collect()
    assert shown == queries.fct_customer_orders(spark, shop).orderBy("order_id").collect()


def test_incremental_batch(spark, tmp_path):
    def payments(rows):
        return spark.createDataFrame(rows, SOURCE_SCHEMAS["payments"])

    def totals(df):
        return {r.order_id: r.total_order_amount for r in df.collect()}

    batch = [(1001, 100, "credit_card", "success", 2500, _day("2025-02-15"), LATER),
             (1002, 1, "coupon", "success", 1500, _day("2026-08-22"), LATER),
             (33, 25, "bank_transfer", "fail", 1600, _day("2018-01-25"), LATER)]
    before = payments(PAYMENTS)
    table = VersionedTable(spark, str(tmp_path / "rollup"))
    start = totals(incremental.run_payment_rollup(table, before))
    after = incremental.payments_after_batch(before, payments(batch))
    expected = start | {100: _money("25"), 1: _money("25"), 25: _money("42")}
    assert totals(incremental.run_payment_rollup(table, after)) == expected
    assert totals(incremental.run_payment_rollup(table, after)) == expected
    # The batch is taken back: only the order with a payment loaded since is recomputed.
    undone = payments([*[p for p in PAYMENTS if p[0] != 33], (33, 25, "bank_transfer", "success", 1600, _day("2018-01-25"), LATER)])
    assert totals(incremental.run_payment_rollup(table, undone)) == expected | {25: _money("58")}
    assert totals(incremental.full_refresh_rollup(table, undone)) == start
    assert table.versions() == [1, 2, 3, 4, 5]
    assert totals(table.read(1)) == start


def _orders(spark, rows, time):
    return spark.createDataFrame([(i, 1, _day("2026-08-20"), s, time) for i, s in rows], SOURCE_SCHEMAS["shop_orders"])


def _versions(df):
    return sorted((r.id, r.status, r.valid_from, r.valid_to) for r in df.collect())


def test_scheduled_snapshots_keep_earlier_versions(spark, tmp_path):
    t1, t2, t3 = (dt.datetime(2026, 8, 20, 14, m) for m in (36, 37, 38))
    table = VersionedTable(spark, str(tmp_path / "history"))
    placed = _orders(spark, [(i, "placed") for i in range(100, 105)], t1)
    shipped = _orders(spark, [(i, "shipped") for i in range(100, 104)] + [(104, "placed")], t2)
    first = _versions(snapshots.run_order_snapshot(table, placed, t1))
    second = snapshots.run_order_snapshot(table, shipped, t2)
    assert _versions(second) == sorted(
        [(i, "placed", t1, t2) for i in range(100, 104)] + [(i, "shipped", t2, h.FAR_FUTURE) for i in range(100, 104)]
        + [(104, "placed", t1, h.FAR_FUTURE)])
    assert _versions(table.read(1)) == first
    gone = shipped.where("id < 104")
    sizes = {mode: (out.count(), h.current_rows(out).count()) for mode in h.HARD_DELETE_MODES
             for out in [snapshots.snapshot_orders(second, gone, t3, hard_deletes=mode)]}
    assert sizes == {"ignore": (9, 5), "invalidate": (9, 4), "new_record": (10, 5)}
    moved = VersionedTable(spark, str(tmp_path / "moved"))
    snapshots.run_order_snapshot(moved, gone, t3, history=second)
    assert _versions(moved.read(1)) == _versions(second) and moved.versions() == [1, 2]


def test_backfill_equals_one_snapshot_after_the_other(spark, tmp_path):
    times = [dt.datetime(2025, m, 1, 6) for m in range(1, 7)]
    archive = [
        [(1, "placed"), (2, "placed"), (3, None)], [(1, "shipped"), (3, None)], [(1, "shipped"), (2, "placed"), (3, "placed")],
        [],  # an extract without rows closes everything
        [(1, "shipped"), (2, "placed")], [(1, "placed"), (2, "placed"), (4, "placed")]]
    table = VersionedTable(spark, str(tmp_path / "steps"))
    extracts = None
    for time, rows in zip(times, archive, strict=True):
        orders = _orders(spark, rows, time)
        snapshots.run_order_snapshot(table, orders, time, hard_deletes="invalidate")
        taken = orders.selectExpr("*", f"timestamp_ntz'{time}' as taken_at")
        extracts = taken if extracts is None else extracts.unionByName(taken)
    stored = VersionedTable(spark, str(tmp_path / "backfill"))
    got = snapshots.backfill_order_history(stored, extracts.unionByName(extracts), times)
    assert sorted(map(repr, got.collect())) == sorted(map(repr, table.read().select(got.columns).collect()))
    again = snapshots.run_order_snapshot(stored, _orders(spark, archive[-1], times[-1]), dt.datetime(2025, 7, 1))
    assert again.count() == got.count()


def test_backfill_refuses_differing_rows_of_one_extract(spark):
    times = [dt.datetime(2025, m, 1, 6) for m in (1, 2)]
    extracts = _orders(spark, [(1, "placed")], times[0]).union(_orders(spark, [(1, "shipped")], times[0])).selectExpr(
        "*", f"timestamp_ntz'{times[0]}' as taken_at")
    with pytest.raises(ValueError, match="archived extracts"):
        h.backfill(extracts, "id", "taken_at", times, ["status"])


def test_check_report_counts_faults(spark, shop):
    folder = f"{shop}/build"
    result = build.build_marts(spark, Sources(spark, shop), folder)
    failing = {tuple(r)[:4] for r in result.check_report.where("status = 'error'").collect()}
    assert failing == {("employees", "customer_id", "relationships", 1)}
    bad = [(101, 1, None, "PLACED", LATER), (102, 50, _day("2025-01-01"), None, LATER)]
    refunds = [(50, 2, "coupon", "success", -9000, _day("2025-01-01"), LATER)]
    faulty = Sources(spark, shop)
    faults = {"shop_orders": [*ORDERS, ORDERS[0], *bad], "payments": PAYMENTS + refunds}
    faulty.read = lambda name: (spark.createDataFrame(faults[name], SOURCE_SCHEMAS[name]) if name in faults
                                else Sources(spark, shop).read(name))
    build.build_marts(spark, faulty, folder)
    stored = build.build_tables(spark, folder)["check_results"]
    failing = {tuple(r)[:4] for r in stored.read().where("status = 'error'").collect()}
    facts = {(f, c, k, 1) for f in ("fct_orders", "fct_customer_orders") for c, k in [
        ("order_placed_at", "not_null"), ("order_status", "accepted_values"), ("customer_id", "relationships")]}
    assert failing == facts | {
        ("employees", "customer_id", "relationships", 1), ("stg_orders", "order_id", "unique", 1),
        ("stg_orders", "order_status", "accepted_values", 1), ("stg_orders", "customer_id", "relationships", 1),
        ("stg_payments", "payment_amount", "payment_total", 1)}
    assert stored.versions() == [1, 2]


def test_interrupted_write_is_retried_beside_its_files(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "t"))
    table.publish(spark.range(3))
    (tmp_path / "t" / "v=000002").mkdir()
    (tmp_path / "t" / "v=000002" / "part-0.parquet").write_bytes(b"half a file, made up for this test")
    assert table.versions() == [1]
    table.publish(spark.range(5))
    assert table.versions() == [1, 2] and table.read().count() == 5


def test_repeated_rollup_keys_are_refused(spark):
    rows = marts.order_payments(stg_payments(spark.createDataFrame(PAYMENTS, SOURCE_SCHEMAS["payments"])))
    with pytest.raises(ValueError, match="repeated"):
        assert_unique_keys(rows.unionByName(rows), "order_id")


def _final_plan(df, capsys):
    df.collect()
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out.split("== Initial Plan ==")[0]


def test_shuffles_of_refresh_and_snapshot(spark, capsys):
    payments = spark.createDataFrame(PAYMENTS, SOURCE_SCHEMAS["payments"])
    refresh = _final_plan(incremental.rollup_query(incremental.payments_after_batch(payments, payments)), capsys)
    assert refresh.count("Exchange hashpartitioning") == 2
    orders = spark.createDataFrame(ORDERS, SOURCE_SCHEMAS["shop_orders"])
    for mode in h.HARD_DELETE_MODES:
        after = snapshots.snapshot_orders(h.initial_snapshot(orders, "id", LATER), orders, LATER, hard_deletes=mode)
        assert _final_plan(after, capsys).count("FullOuter") == 1
