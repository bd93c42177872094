"""Python models: batch-wise pandas transforms on executors."""

import datetime as dt

import pandas as pd

from ledgerline.functions.calendar import date_spine, flag_holidays, is_holiday_pandas
from ledgerline.operators.python_model import python_model
from ledgerline.plans import queries as q
from ledgerline.sources.tables import Sources


def _flag(batch):
    return batch.assign(py=is_holiday_pandas(batch["d"]))


def test_pandas_rules_equal_column_rules(spark):
    days = date_spine(spark, dt.date(2015, 12, 1), dt.date(2031, 1, 31), column="d")
    nulls = spark.createDataFrame([(None,)], "d date")
    both = flag_holidays(python_model(days.unionByName(nulls), _flag, "d date, py boolean"), "d", out="jvm")
    rows = both.collect()
    assert len(rows) == (dt.date(2031, 1, 31) - dt.date(2015, 12, 1)).days + 2
    for r in rows:
        assert r.py == r.jvm, r.d
    assert sum(1 for r in rows if r.py) > 15 * 11


def test_model_sees_every_row_once_in_small_batches(spark):
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    spark.conf.set(key, "7")
    try:
        src = spark.range(0, 1000, numPartitions=3).withColumnRenamed("id", "n")
        out = python_model(src, lambda b: b.assign(sq=b["n"] * b["n"]), "n long, sq long")
        got = sorted((r.n, r.sq) for r in out.collect())
    finally:
        spark.conf.unset(key)
    assert got == [(n, n * n) for n in range(1000)]


def test_model_may_drop_and_add_rows(spark):
    src = spark.createDataFrame([(1, "a"), (2, None), (3, "c")], "k int, v string")
    out = python_model(src, lambda b: b[b["v"].notna()].assign(w=lambda x: x["v"] + "!"), "k int, v string, w string")
    assert sorted(tuple(r) for r in out.collect()) == [(1, "a", "a!"), (3, "c", "c!")]


def test_is_holiday_pandas_handles_missing_dates():
    s = pd.Series([dt.date(2024, 7, 4), None, dt.date(2024, 7, 5)])
    got = is_holiday_pandas(s).tolist()
    assert got[0] is True and got[2] is False and pd.isna(got[1])


def test_holiday_spine_covers_the_order_history(spark, odd):
    spine = q.holiday_spine(spark, odd)
    orders = Sources(spark, odd).orders
    lo, hi = orders.selectExpr("min(order_date)", "max(order_date)").first()
    rows = spine.collect()
    assert len(rows) == (hi - lo).days + 1
    assert {r.date_day for r in rows} == {lo + dt.timedelta(days=i) for i in range((hi - lo).days + 1)}
    assert all(r.is_holiday is not None for r in rows)
