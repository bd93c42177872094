"""Ordered prefix statistics against plain window functions on built rows."""

import datetime as dt
import random
import re

from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerline.operators import sequence
from ledgerline.operators.sequence import Prefix, global_sequence, ordered_prefix, ordered_prefixes
from tests.oracle import assert_same_rows, spark_rows


def _rows():
    # One hot customer (1) with most rows, a few cold ones, a NULL customer,
    # NULL dates, NULL amounts and negative amounts.
    rows = []
    for i in range(1, 61):
        day = None if i % 17 == 0 else dt.date(2020, 1, 1) + dt.timedelta(days=(i * 7) % 40)
        amount = None if i % 11 == 0 else (i * 13) % 50 - 10
        rows.append((i, 1, day, amount))
    rows += [
        (100, 2, dt.date(2021, 5, 1), 5),
        (101, 2, dt.date(2021, 4, 1), None),
        (102, 3, None, 7),
        (103, None, dt.date(2020, 2, 2), 3),
        (104, None, dt.date(2020, 2, 1), 4),
        (105, 4, dt.date(2020, 1, 1), None),
    ]
    return rows


def _frame(spark):
    return spark.createDataFrame(_rows(), "order_id long, customer_id long, day date, amount long")


def _expected(df):
    by_id = Window.partitionBy("customer_id").orderBy("order_id")
    by_day = Window.partitionBy("customer_id").orderBy(F.asc_nulls_last("day"), "order_id")
    running = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.select(
        "order_id",
        F.row_number().over(Window.orderBy("order_id")).cast("long"),
        F.row_number().over(by_id).cast("long"),
        F.row_number().over(by_day).cast("long"),
        F.sum("amount").over(running),
        F.min("day").over(Window.partitionBy("customer_id")),
    )


def _actual(df, segment_rows):
    x = global_sequence(df, ["order_id"], "seq", segment_rows=segment_rows)
    x = ordered_prefix(x, ["customer_id"], ["order_id"], position="pos_id", segment_rows=segment_rows)
    x = ordered_prefix(
        x, ["customer_id"], ["day", "order_id"], position="pos_day",
        running_sums={"run": "amount"}, group_mins={"first_day": "day"}, segment_rows=segment_rows,
    )
    return x.select("order_id", "seq", "pos_id", "pos_day", "run", "first_day")


def test_prefix_matches_window_without_splitting(spark):
    df = _frame(spark)
    assert_same_rows(spark_rows(_actual(df, 10_000)), spark_rows(_expected(df)), "unsplit")


def test_prefix_matches_window_with_hot_groups_split(spark):
    df = _frame(spark)
    for segment_rows in (1, 3, 7, 25):
        assert_same_rows(spark_rows(_actual(df, segment_rows)), spark_rows(_expected(df)), f"split {segment_rows}")


def test_segment_size_from_session_setting(spark, tiny_segments):
    df = _frame(spark)
    x = global_sequence(df, ["order_id"], "seq")
    got = sorted(r.seq for r in x.collect())
    assert got == list(range(1, len(_rows()) + 1))


def test_global_sequence_on_timestamps_is_gapless(spark):
    base = dt.datetime(2024, 3, 1, 12, 0, 0)
    rows = [(i, base + dt.timedelta(seconds=(i * 37) % 101)) for i in range(50)]
    df = spark.createDataFrame(rows, "id long, ts timestamp")
    x = global_sequence(df, ["ts", "id"], "n", segment_rows=4).collect()
    ordered = sorted(rows, key=lambda r: (r[1], r[0]))
    assert [r.id for r in sorted(x, key=lambda r: r.n)] == [r[0] for r in ordered]
    assert sorted(r.n for r in x) == list(range(1, 51))


def test_empty_input(spark):
    df = spark.createDataFrame([], "order_id long, customer_id long, day date, amount long")
    assert _actual(df, 3).count() == 0


def _actual_together(df, segment_rows):
    x = ordered_prefixes(df, [
        Prefix([], ["order_id"], position="seq"),
        Prefix(["customer_id"], ["order_id"], position="pos_id"),
        Prefix(["customer_id"], ["day", "order_id"], position="pos_day",
               running_sums={"run": "amount"}, group_mins={"first_day": "day"}),
    ], segment_rows=segment_rows)
    return x.select("order_id", "seq", "pos_id", "pos_day", "run", "first_day")


def test_orderings_planned_together_match_window(spark):
    df = _frame(spark)
    for segment_rows in (1, 2, 7, 10_000):
        assert_same_rows(spark_rows(_actual_together(df, segment_rows)), spark_rows(_expected(df)),
                         f"together {segment_rows}")


def _largest_range(df, order_by, width):
    ranges = F.struct(*[c.alias(f"r{i}") for i, c in enumerate(sequence._ranges(df, order_by, width))])
    return df.groupBy(ranges.alias("r")).count().agg(F.max("count")).first()[0]


def test_one_outlying_key_does_not_widen_ranges(spark):
    df = spark.createDataFrame([(i,) for i in range(1, 1000)] + [(10**12,)], "id long")
    assert _largest_range(df, ["id"], 100) == 100
    seq = global_sequence(df, ["id"], "n", segment_rows=100)
    got = sorted((r.id, r.n) for r in seq.collect())
    assert got == [(k, i + 1) for i, k in enumerate(sorted([*range(1, 1000), 10**12]))]


def test_plan_does_not_depend_on_size(spark, capsys):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")

    def shape(n):
        rows = spark.range(n).select(F.col("id").alias("order_id"), (F.col("id") % 3).alias("customer_id"))
        capsys.readouterr()
        ordered_prefix(rows, ["customer_id"], ["order_id"], position="n").explain()
        return re.findall(r"[-+] \*?(?:\(\d+\) )?(\w+)", capsys.readouterr().out)

    try:
        assert shape(10) == shape(50_000_000) and "Window" in shape(10)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_wall_clock_order_holds_across_a_clock_change(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        start = dt.datetime(2024, 3, 9, 12)
        rows = [(i, start + dt.timedelta(minutes=37 * i)) for i in range(60)]
        df = spark.createDataFrame(rows, "id long, ts timestamp_ntz")
        got = global_sequence(df, ["ts", "id"], "n", segment_rows=4).collect()
        assert sorted((r.id, r.n) for r in got) == [(i, i + 1) for i in range(60)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_outlier_in_a_hot_group(spark):
    rows = [(i, 1) for i in range(1, 300)] + [(10**12, 1)] + [(1000 + i, 2) for i in range(5)]
    df = spark.createDataFrame(rows, "order_id long, customer_id long")
    x = ordered_prefix(df, ["customer_id"], ["order_id"], position="pos", segment_rows=30)
    want = df.select("order_id", F.row_number().over(
        Window.partitionBy("customer_id").orderBy("order_id")).cast("long"))
    assert_same_rows(spark_rows(x.select("order_id", "pos")), spark_rows(want), "outlier")


def test_rows_bunched_on_one_leading_key_are_split(spark):
    # Customer 1: 300 orders on one day, a few on other days, and NULL days;
    # the global ordering is bunched the same way.
    day = dt.date(2021, 3, 3)
    rows = [(i, 1, day, i % 7 - 2) for i in range(1, 301)]
    rows += [(400, 1, dt.date(2021, 1, 1), 5), (401, 1, dt.date(2021, 9, 9), None),
             (402, 1, None, 3), (403, 1, None, 1), (500, 2, day, 4), (501, None, day, 2)]
    df = spark.createDataFrame(rows, "order_id long, customer_id long, day date, amount long")
    assert _largest_range(df, ["day", "order_id"], 30) == 30

    by_day = Window.partitionBy("customer_id").orderBy(F.asc_nulls_last("day"), "order_id")
    want = df.select(
        "order_id",
        F.row_number().over(by_day).cast("long"),
        F.sum("amount").over(by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
        F.min("day").over(Window.partitionBy("customer_id")),
        F.row_number().over(Window.orderBy(F.asc_nulls_last("day"), "order_id")).cast("long"),
    )
    got = ordered_prefixes(df, [
        Prefix(["customer_id"], ["day", "order_id"], "pos", {"run": "amount"}, {"first": "day"}),
        Prefix([], ["day", "order_id"], "seq"),
    ], segment_rows=30)
    assert_same_rows(spark_rows(got.select("order_id", "pos", "run", "first", "seq")),
                     spark_rows(want), "bunched")


def test_bunched_long_keys_beyond_double_precision_keep_their_order(spark):
    # Two leading keys that round to the same double must not be merged
    # into one bunched value.
    big = 2**60
    rows = [(big, i) for i in range(1, 41)] + [(big + 1, i) for i in range(1, 41)]
    df = spark.createDataFrame(rows, "k long, id long")
    got = global_sequence(df, ["k", "id"], "n", segment_rows=10)
    want = sorted(rows)
    assert sorted((r.n, r.k, r.id) for r in got.collect()) == [(i + 1, k, j) for i, (k, j) in enumerate(want)]


def test_ids_spread_over_64_bits(spark):
    """Sparse ids are dealt evenly, and no window takes all rows or one range for each."""
    rng = random.Random(1)
    ids = list({rng.randrange(-(2**63), 2**63) for _ in range(3000)})
    df = spark.createDataFrame([(i,) for i in ids] + [(None,)], "id long")
    seq = global_sequence(df, ["id"], "n", segment_rows=100)
    assert sorted((r.n, r.id) for r in seq.collect())[:-1] == [(k + 1, i) for k, i in enumerate(sorted(ids))]
    assert seq.where("id is null").first().n == len(ids) + 1
    sizes = [r["count"] for r in seq.groupBy(F.input_file_name()).count().collect()]
    assert len(sizes) > 20 and max(sizes) < 400


def test_small_groups_share_an_exchange_and_large_ones_are_cut(spark):
    # Groups of 1 to 40 rows, of which those above 10 are large; group 0 is NULL.
    df = spark.range(40).selectExpr("explode(sequence(0L, id)) as at", "nullif(id, 0) as g").selectExpr(
        "g", "g * 100 + at as id", "date_add(date '2025-01-01', cast(at * 7 % 5 as int)) as day", "if(at % 3 = 0, null, at) as x")
    got = ordered_prefixes(df, [
        Prefix(["g"], ["id"], position="n"),
        Prefix(["g"], ["day", "id"], position="m", running_sums={"s": "x"}, group_mins={"first": "day"}),
    ], segment_rows=100)
    want = df.selectExpr(
        "*", "cast(row_number() over (partition by g order by id) as long) as n",
        "cast(row_number() over (partition by g order by day, id) as long) as m",
        "sum(x) over (partition by g order by day, id rows unbounded preceding) as s", "min(day) over (partition by g) as first")
    assert got.schema.simpleString() == want.schema.simpleString()
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))
    small = got._jdf.queryExecution().executedPlan().toString().split("Union")[1].split("LeftSemi")[0]
    assert small.count("hashpartitioning(g#") == 1
