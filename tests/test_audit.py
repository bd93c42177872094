"""Reconciliation of two relations on built rows."""

from ledgerline.operators import audit

SCHEMA = "k long, v string, w long"


def test_compare_all_columns(spark):
    a = spark.createDataFrame([(1, "x", 1), (2, None, 2), (3, "y", None), (4, "z", 4)], SCHEMA)
    b = spark.createDataFrame([(1, "x", 1), (2, "q", 2), (3, None, 9), (5, "z", 5)], SCHEMA)
    got = {r.column_name: tuple(r)[1:] for r in audit.compare_all_columns(a, b, "k").collect()}
    # perfect, null_in_a, null_in_b, missing_from_a, missing_from_b, conflicting
    assert got["k"] == (3, 0, 0, 1, 1, 0)
    assert got["v"] == (1, 1, 1, 1, 1, 0)
    assert got["w"] == (2, 1, 0, 1, 1, 0)


def test_multiset_difference_counts_copies(spark):
    a = spark.createDataFrame([(1, "x", 1), (1, "x", 1), (1, "x", 1), (2, None, None)], SCHEMA)
    b = spark.createDataFrame([(1, "x", 1), (2, None, None), (3, "n", 3)], SCHEMA)
    got = sorted(tuple(r) for r in audit.multiset_difference(a, b).collect())
    assert got == [(1, "x", 1, "a"), (1, "x", 1, "a"), (3, "n", 3, "b")]
    assert audit.multiset_difference(a, a).count() == 0


def test_row_counts(spark):
    a = spark.createDataFrame([(1, "x", 1)], SCHEMA)
    b = spark.createDataFrame([(1, "x", 1), (1, "x", 1)], SCHEMA)
    assert {tuple(r) for r in audit.row_counts({"a": a, "b": b}).collect()} == {("a", 1), ("b", 2)}


def test_only_differing_parts_are_compared(spark):
    rows = [(k, f"v{k}", k % 7) for k in range(2000)]
    a = spark.createDataFrame(rows + [(3000, None, 5), (3001, "x", 1), (3001, "x", 1), (None, "n", 1)], SCHEMA)
    b = spark.createDataFrame(rows[:-1] + [(1999, None, 3), (3000, "5", None), (3001, "x", 1), (None, "n", 1)], SCHEMA)
    left, right = audit.differing_parts(a, b, "k")
    assert left.count() + right.count() < 12
    got = [tuple(r) for r in audit.multiset_difference(left, right).collect()]
    want = [tuple(r) for r in audit.multiset_difference(a, b).collect()]
    assert sorted(got, key=str) == sorted(want, key=str) and len(got) == 5
    assert all(df.count() == 0 for df in audit.differing_parts(a, a, "k"))


def test_place_of_nulls_counts(spark):
    schema = "k long, v long, w long"
    a = spark.createDataFrame([(1, None, 5)], schema)
    b = spark.createDataFrame([(1, 5, None)], schema)
    assert [df.count() for df in audit.differing_parts(a, b, "k")] == [1, 1]
