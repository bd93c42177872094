"""Type-2 snapshots over two and three runs of a small source."""

import datetime as dt

import pytest

from ledgerline.operators import history as h

FAR = h.FAR_FUTURE
R1 = dt.datetime(2025, 1, 1)
R2 = dt.datetime(2025, 1, 2)
R3 = dt.datetime(2025, 1, 3)
SRC = "id long, status string, loaded timestamp"


def _src(spark, rows):
    return spark.createDataFrame(rows, SRC)


def _versions(df):
    cols = ["id", "status", "valid_from", "valid_to"] + (["is_deleted"] if "is_deleted" in df.columns else [])
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


def _first(spark):
    rows = [(1, "placed", R1), (2, "placed", R1), (3, None, R1), (3, None, R1)]
    return h.initial_snapshot(_src(spark, rows), "id", R1)


def test_initial_snapshot_removes_copies(spark):
    assert _versions(_first(spark)) == sorted([(1, "placed", R1, FAR), (2, "placed", R1, FAR), (3, None, R1, FAR)], key=repr)


def test_check_strategy_closes_changed_and_keeps_vanished(spark):
    second = _src(spark, [(1, "shipped", R2), (3, None, R2), (4, "placed", R2)])
    got = h.snapshot(_first(spark), second, "id", R2, check_cols=["status"])
    assert _versions(got) == sorted([
        (1, "placed", R1, R2), (1, "shipped", R2, FAR), (2, "placed", R1, FAR),
        (3, None, R1, FAR), (4, "placed", R2, FAR)], key=repr)
    # The load time alone changed for id 3; checking all columns sees it.
    every = h.snapshot(_first(spark), second, "id", R2, check_cols="all")
    assert (3, None, R2, FAR) in _versions(every)


def test_deletes_invalidate_and_tombstones(spark):
    second = _src(spark, [(1, "placed", R1), (3, None, R1)])
    inv = h.snapshot(_first(spark), second, "id", R2, check_cols=["status"], hard_deletes="invalidate")
    assert (2, "placed", R1, R2) in _versions(inv)
    stones = h.snapshot(_first(spark), second, "id", R2, check_cols=["status"], hard_deletes="new_record")
    assert (2, "placed", R1, R2, False) in _versions(stones)
    assert (2, "placed", R2, FAR, True) in _versions(stones)
    # A third run without id 2 writes no second tombstone; its return opens a normal version.
    third = h.snapshot(stones, second, "id", R3, check_cols=["status"], hard_deletes="new_record")
    assert _versions(third) == _versions(stones)
    back = _src(spark, [(1, "placed", R1), (2, "placed", R3), (3, None, R1)])
    returned = h.snapshot(stones, back, "id", R3, check_cols=["status"], hard_deletes="new_record")
    assert (2, "placed", R2, R3, True) in _versions(returned)
    assert (2, "placed", R3, FAR, False) in _versions(returned)


def test_timestamp_strategy(spark):
    second = _src(spark, [(1, "placed", R3), (2, "shipped", R1), (5, "placed", R2)])
    got = h.snapshot(_first(spark), second, "id", R3, strategy="timestamp", updated_at="loaded")
    v = _versions(got)
    assert (1, "placed", R1, R3) in v and (1, "placed", R3, FAR) in v
    assert (2, "placed", R1, FAR) in v
    assert (5, "placed", R2, FAR) in v


def test_repeated_source_key_is_refused(spark):
    bad = _src(spark, [(1, "a", R2), (1, "b", R2)])
    with pytest.raises(ValueError):
        h.snapshot(_first(spark), bad, "id", R2).collect()


def test_time_in_status_runs(spark):
    hist = spark.createDataFrame([
        (1, "placed", R1, R2), (1, "placed", R2, R3), (1, "shipped", R3, FAR),
        (2, None, R1, R3), (2, "placed", R3, FAR),
    ], "id long, status string, valid_from timestamp, valid_to timestamp")
    got = {r.status: (r.stays, r.avg_hours, r.max_hours) for r in h.time_in_status(hist, "id").collect()}
    assert got == {"placed": (1, 48.0, 48.0), None: (1, 48.0, 48.0)}
