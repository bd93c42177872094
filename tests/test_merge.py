"""Row-change operators on small built tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import merge

SCHEMA = "id long, status string, amount long, loaded timestamp"
T0 = dt.datetime(2025, 1, 1)
T1 = dt.datetime(2025, 2, 1)
T2 = dt.datetime(2025, 3, 1)


def _target(spark):
    return spark.createDataFrame(
        [(1, "success", 100, T0), (2, "fail", None, T0), (3, None, 5, T0), (None, "success", 7, T0)], SCHEMA)


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_merge_upsert_replaces_whole_rows(spark):
    updates = spark.createDataFrame([(2, "success", 40, T1), (4, None, None, T1), (3, None, None, T1)], SCHEMA)
    got = _sorted(merge.merge_upsert(_target(spark), updates, "id", validate=True))
    assert got == _sorted(spark.createDataFrame(
        [(1, "success", 100, T0), (2, "success", 40, T1), (3, None, None, T1), (4, None, None, T1),
         (None, "success", 7, T0)], SCHEMA))


def test_merge_upsert_rejects_bad_keys(spark):
    dup = spark.createDataFrame([(2, "a", 1, T1), (2, "b", 2, T1)], SCHEMA)
    with pytest.raises(ValueError):
        merge.merge_upsert(_target(spark), dup, "id", validate=True)
    null = spark.createDataFrame([(None, "a", 1, T1)], SCHEMA)
    with pytest.raises(ValueError):
        merge.merge_upsert(_target(spark), null, "id", validate=True)


def test_latest_per_key_and_change_feed(spark):
    feed = spark.createDataFrame(
        [(1, "fail", 100, T1), (1, "success", 90, T2), (1, "success", 90, T2), (5, "success", 1, T0)], SCHEMA)
    latest = {r.id: (r.status, r.amount) for r in merge.latest_per_key(feed, "id", ["loaded"]).collect()}
    assert latest == {1: ("success", 90), 5: ("success", 1)}
    state = merge.apply_change_feed(_target(spark), feed, "id", "loaded")
    got = {r.id: r.amount for r in state.collect() if r.id is not None}
    assert got == {1: 90, 2: None, 3: 5, 5: 1}


def test_insert_if_absent_is_repeatable(spark):
    rows = spark.createDataFrame([(1, "x", 0, T1), (9, "success", 3, T1)], SCHEMA)
    once = merge.insert_if_absent(_target(spark), rows, "id")
    twice = merge.insert_if_absent(once, rows, "id")
    assert _sorted(once) == _sorted(twice)
    assert once.count() == 5
    assert once.filter(F.col("id") == 1).first().status == "success"


def test_update_and_delete_where_treat_null_as_false(spark):
    t = _target(spark)
    cond = F.col("status") == F.lit("success")
    updated = merge.update_where(t, cond, {"status": F.lit("fail"), "amount": F.col("amount") * 2})
    assert _sorted(updated) == _sorted(spark.createDataFrame(
        [(1, "fail", 200, T0), (2, "fail", None, T0), (3, None, 5, T0), (None, "fail", 14, T0)], SCHEMA))
    kept = merge.delete_where(t, F.col("status") == F.lit("fail"))
    assert sorted(r.id for r in kept.collect() if r.id is not None) == [1, 3]
    assert kept.count() == 3


def test_insert_with_defaults(spark):
    rows = spark.createDataFrame([(8, "success", None), (8, "success", None)], "id long, status string, amount long")
    got = merge.insert_with_defaults(_target(spark), rows, {"loaded": T2})
    new = got.filter(F.col("id") == 8).collect()
    assert len(new) == 2 and all(r.loaded == T2 and r.amount is None for r in new)


def test_append_new_and_lookback(spark):
    target = spark.createDataFrame([(1, "a", 1, T1)], SCHEMA)
    source = spark.createDataFrame([(1, "b", 1, T0), (2, "c", 2, T2)], SCHEMA)
    assert [r.id for r in merge.append_new(target, source, "loaded").collect()] == [2]
    empty = spark.createDataFrame([], SCHEMA)
    assert merge.append_new(empty, source, "loaded").count() == 2
    events = "id long, happened timestamp, loaded timestamp, kind string"
    tgt = spark.createDataFrame([(1, T1, T1, "view"), (2, T0, T0, "view")], events)
    late = spark.createDataFrame(
        [(1, T1, T2, "click"), (3, T1 - dt.timedelta(days=2), T2, "view"),
         (4, T1 - dt.timedelta(days=9), T2, "view")], events)
    out = merge.merge_lookback(tgt, late, "id", "happened", "loaded", dt.timedelta(days=3))
    assert sorted((r.id, r.kind) for r in out.collect()) == [(1, "click"), (2, "view"), (3, "view")]


def test_align_schema_modes(spark):
    stored = spark.createDataFrame([(1, "a")], "id long, old string").schema
    rows = spark.createDataFrame([(2, 5)], "id int, extra long")
    for mode, names in [("ignore", ["id", "old"]), ("append_new_columns", ["id", "old", "extra"]),
                        ("sync_all_columns", ["id", "extra"])]:
        tcols, rcols = merge.align_schema(stored, rows, mode)
        assert rows.select(*rcols).columns == names
    with pytest.raises(ValueError):
        merge.align_schema(stored, rows, "fail")
