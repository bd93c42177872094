"""Published tables, working folders, and results that do not depend on the session's time zone."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerline import session
from ledgerline.functions.scalars import register_safe_divide
from ledgerline.operators import quality
from ledgerline.operators.merge import merge_upsert
from ledgerline.plans import marts
from ledgerline.plans import queries as q
from ledgerline.plans.snapshots import run_order_snapshot
from ledgerline.sources.schemas import ORDERS
from ledgerline.sources.seeds import read_seed
from ledgerline.sources.store import BucketTable, HistoryTable, VersionedTable
from tests.oracle import spark_rows


@pytest.fixture
def new_york(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield
    spark.conf.set("spark.sql.session.timeZone", "UTC")


@pytest.mark.parametrize("job", ["fct_orders", "dim_customers", "fct_customer_orders", "customer_orders_legacy"])
def test_marts_are_written_as_tables(spark, sf001, job):
    first, second = getattr(q, job)(spark, sf001), getattr(q, job)(spark, sf001)
    files = [set(df.inputFiles()) for df in (first, second)]
    assert all(f"/{job}/" in path for path in files[0] | files[1])
    assert not files[0] & files[1]
    assert first.count() == second.count() > 0


def test_versions_and_retry_after_a_failed_write(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "t"))
    assert table.publish(spark.range(3)) == 1
    with pytest.raises(Exception):
        table.publish(spark.range(3).select(F.raise_error(F.lit("stop")).alias("id")))
    assert table.versions() == [1] and table.read().count() == 3
    assert table.publish(spark.range(5)) == 2
    assert (table.read().count(), table.read(1).count()) == (5, 3)


def test_a_merge_touches_only_its_buckets(spark, tmp_path):
    table = BucketTable(spark, str(tmp_path / "t"), "id", buckets=64)
    rows = spark.range(1000).withColumn("x", F.lit(0))
    assert table.publish(rows) == 1 and len(table.folders()) == 64
    before = table.folders()
    updates = spark.createDataFrame([(5, 1), (2000, 1)], "id long, x int")
    read = table.read(buckets=table.touched(updates))
    assert 0 < read.count() < 60 and len({f.rsplit("/", 2)[1] for f in read.inputFiles()}) == 2
    assert table.merge(updates, "id") == 2
    assert sum(path != before[b] for b, path in table.folders().items()) == 2
    assert (table.read().count(), table.read().agg(F.sum("x")).first()[0]) == (1001, 2)
    assert table.read(1).count() == 1000 and table.read(1).where("x > 0").isEmpty()
    # A change under a number that is complete is not made again.
    assert table.change(updates, lambda stored: stored.limit(0), version=2) == 2 and table.read().count() == 1001


def test_a_new_column_rewrites_no_old_rows(spark, tmp_path):
    table = BucketTable(spark, str(tmp_path / "t"), "id", buckets=8)
    table.publish(spark.range(100))
    added = spark.createDataFrame([(5, "new")], "id long, note string")
    table.merge(added, "id", [F.col("id"), F.lit(None).cast("string").alias("note")])
    assert table.read().columns == ["id", "note"] and table.read(1).columns == ["id"]
    assert [tuple(r) for r in table.read().where("note is not null").collect()] == [(5, "new")]
    assert sum("full=000001" in p for p in table.folders().values()) == 7
    table.merge(spark.createDataFrame([("7", "typed")], "id string, note string"), "id", [F.col("id").cast("string"), F.col("note")])
    assert table.read().count() == 100 and dict(table.read().dtypes)["id"] == "string"


def test_an_empty_bucket_table_keeps_its_columns(spark, tmp_path):
    table = BucketTable(spark, str(tmp_path / "t"), "id")
    table.publish(spark.range(0))
    assert table.read().columns == ["id"] and table.merge(spark.range(0), "id") == 1
    table.merge(spark.range(3), "id")
    assert table.read().count() == 3


@pytest.mark.parametrize("hard_deletes", ["ignore", "invalidate", "new_record"])
def test_closed_versions_are_written_once(spark, tmp_path, hard_deletes):
    """Runs over the same sources give the same history as rewriting it whole, and every state stays."""
    day = lambda n: dt.datetime(2025, 1, n)
    sources = [[(1, "placed"), (2, "placed"), (3, "placed")], [(1, "shipped"), (2, "placed"), (4, "placed")],
               [(1, "returned"), (2, "placed"), (3, "placed"), (4, "placed")], [(1, "returned"), (2, "placed")]]
    table, whole = HistoryTable(spark, str(tmp_path / "h")), VersionedTable(spark, str(tmp_path / "w"))
    states = []
    for n, rows in enumerate(sources, 1):
        orders = spark.createDataFrame([(i, 7, day(1).date(), status, day(n)) for i, status in rows], ORDERS)
        got, want = (run_order_snapshot(t, orders, day(n), hard_deletes=hard_deletes) for t in (table, whole))
        assert sorted(spark_rows(got), key=str) == sorted(spark_rows(want), key=str)
        states.append(sorted(spark_rows(got), key=str))
    assert [sorted(spark_rows(table.read(n)), key=str) for n in table.versions()] == states
    closed = [f for f in table.read().inputFiles() if "__part=closed" in f]
    runs = [spark.read.parquet(f).agg(F.min("valid_to"), F.max("valid_to")).first() for f in closed]
    assert len(runs) >= 2 and all(first == last for first, last in runs)
    assert table.open_rows().count() == table.read().where("valid_to > '9999-01-01'").count()


def test_hours_in_status_do_not_follow_the_time_zone(spark, sf001, new_york):
    there = sorted(spark_rows(q.scd2_time_in_status(spark, sf001)), key=str)
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert there == sorted(spark_rows(q.scd2_time_in_status(spark, sf001)), key=str)


def test_age_across_a_clock_change(spark, new_york):
    rows = spark.createDataFrame([(dt.datetime(2024, 3, 9, 12),)], "at timestamp_ntz")
    rule = quality.FreshnessRule("s", rows, "at", dt.timedelta(hours=24), dt.timedelta(hours=48))
    row = quality.freshness([rule], dt.datetime(2024, 3, 10, 12)).first()
    assert (row.age_seconds, row.status) == (86_400, "pass")


def test_a_cluster_needs_a_shared_folder(monkeypatch):
    class Nothing:
        master = "spark://cluster:7077"
        get = staticmethod(lambda key, default=None: default)
        getCheckpointDir = staticmethod(lambda: None)

    Nothing.conf = Nothing.sparkContext = Nothing
    with pytest.raises(RuntimeError, match="all machines share"):
        session.work_dir(Nothing)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_a_bad_number_stops_a_seed(spark, tmp_path, ansi):
    path = tmp_path / "seed.csv"
    path.write_text("id,email\n 1 , a@b\nabc,c@d\n")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        with pytest.raises(Exception):
            read_seed(spark, str(path), spark.createDataFrame([], "id long, email string").schema).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")


def test_safe_divide_in_sql(spark):
    register_safe_divide(spark)
    row = spark.sql("select safe_divide(1, 4), safe_divide(1, 0), safe_divide(null, 2)").first()
    assert [x if x is None else float(x) for x in row] == [0.25, None, None]


def test_listings_come_in_order(spark, sf01):
    ids = [r.order_id for r in q.preview_orders(spark, sf01).collect()]
    assert ids == sorted(ids) and len(ids) == 100
    versions = [(r.id, r.valid_from) for r in q.scd2_history(spark, sf01).collect()]
    assert versions == sorted(versions) and versions


def test_changed_rows_are_stored_alone_until_folders_change(spark, tmp_path):
    table = BucketTable(spark, str(tmp_path / "t"), "id", buckets=4)
    table.publish(spark.range(100).withColumn("x", F.lit(0)))
    for version, ids in ((2, [1, 2, 200]), (3, [2]), (4, [])):
        rows = spark.createDataFrame([(i, version) for i in ids], "id long, x int")
        assert table.change_rows(rows, lambda old, rows=rows: merge_upsert(old, rows, "id")) == version
    # A state that is complete is not written again.
    assert table.change_rows(table.read(), lambda old: old.limit(0), version=2) == 2
    assert table.versions() == [1, 2, 3, 4] and table.stored().count() == 104

    def changed(version=None):
        return {tuple(r) for r in table.read(version).where("x > 0").collect()}

    assert (changed(1), changed(2), changed()) == (set(), {(1, 2), (2, 2), (200, 2)}, {(1, 2), (2, 3), (200, 2)})
    here = table.touched(spark.createDataFrame([(200,)], "id long"))
    assert {r.id for r in table.read(buckets=here).collect()} == {r.id for r in table.read().where(table._part().isin(here)).collect()}
    assert table.merge(spark.createDataFrame([(2, 5)], "id long, x int"), "id") == 5
    assert changed() == {(1, 2), (2, 5), (200, 2)} and table.read().count() == table.stored().count() == 101
    assert changed(4) == {(1, 2), (2, 3), (200, 2)}


def test_preview_totals_payments_before_they_meet_orders(spark, sf001, monkeypatch):
    """A join on the order would gather all payments of a large order in one task."""
    rollups, fct_orders = [], marts.fct_orders
    monkeypatch.setattr(marts, "fct_orders", lambda orders, rollup: rollups.append(rollup) or fct_orders(orders, rollup))
    assert q.preview_orders(spark, sf001).count() == 100
    plan = rollups[0]._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate" in plan and "Join" not in plan
