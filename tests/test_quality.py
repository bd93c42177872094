"""Data checks, severities and freshness on small built tables."""

import datetime as dt

from pyspark.sql import functions as F

from ledgerline.operators import quality as qc


def test_generic_checks(spark):
    orders = spark.createDataFrame(
        [(1, 10, "placed"), (1, 10, "placed"), (2, None, "Shipped"), (3, 99, None), (None, 11, "returned")],
        "id long, user_id long, status string")
    customers = spark.createDataFrame([(10,), (11,)], "id long")
    assert [tuple(r) for r in qc.check_unique(orders, "id").collect()] == [(1, 2)]
    assert [r.id for r in qc.check_not_null(orders, "user_id").collect()] == [2]
    bad = {r[0] for r in qc.check_accepted_values(orders, "status", ["placed", "returned"]).collect()}
    assert bad == {"Shipped"}
    orphans = [r[0] for r in qc.check_relationships(orders, "user_id", customers, "id").collect()]
    assert orphans == [99]


def test_leading_space(spark):
    staff = spark.createDataFrame([(1, " a@x"), (2, "b@x"), (3, "\tc@x")], "employee_id long, email string")
    assert sorted(r.employee_id for r in qc.check_no_leading_space(staff, "email").collect()) == [1, 3]


def test_severity_thresholds(spark):
    def n(k):
        return spark.range(1).select(F.lit(k).alias("failures"))
    report = qc.run_checks([
        qc.Check("none", n(0)),
        qc.Check("few", n(5), warn_if="> 0", error_if="> 10"),
        qc.Check("many", n(50), warn_if="> 0", error_if="> 10"),
        qc.Check("soft", n(50), severity="warn"),
    ])
    assert {r.check_name: r.status for r in report.collect()} == {
        "none": "pass", "few": "warn", "many": "error", "soft": "warn"}


def test_freshness(spark):
    now = dt.datetime(2026, 1, 5, 12, 0, 0)
    schema = "loaded timestamp"
    fresh = spark.createDataFrame([(now - dt.timedelta(hours=1),), (None,)], schema)
    old = spark.createDataFrame([(now - dt.timedelta(hours=30),)], schema)
    empty = spark.createDataFrame([], schema)
    got = qc.freshness([
        qc.FreshnessRule("fresh", fresh, "loaded", dt.timedelta(hours=24), dt.timedelta(hours=48)),
        qc.FreshnessRule("old", old, "loaded", dt.timedelta(hours=24), dt.timedelta(hours=48)),
        qc.FreshnessRule("empty", empty, "loaded", dt.timedelta(hours=24), dt.timedelta(hours=48)),
    ], now)
    rows = {r.source_name: (r.age_seconds, r.status) for r in got.collect()}
    assert rows == {"fresh": (3600, "pass"), "old": (30 * 3600, "warn"), "empty": (None, "error")}
