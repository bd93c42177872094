"""Streaming jobs against batch computations of the same state.

The feeds are split into several files and read one file per micro-batch,
so state carries across batches; a second start over the same checkpoint
must change nothing, and a later file must apply on top.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerline.operators.merge import apply_change_feed, latest_per_key
from ledgerline.plans.incremental import rollup_query
from ledgerline.sources.schemas import EVENTS, PAYMENTS
from ledgerline.streaming.events import EventTable, start_event_stream
from ledgerline.streaming.payments import PaymentRollupState, start_payment_rollup_stream
from tests.oracle import assert_same_rows, spark_rows

D = dt.date(2025, 1, 1)
T0 = dt.datetime(2025, 1, 1)


def _t(hours):
    return T0 + dt.timedelta(hours=hours)


def _write_files(spark, rows, schema, folder, files):
    for i, chunk in enumerate(rows[j::files] for j in range(files)):
        spark.createDataFrame(chunk, schema).coalesce(1).write.parquet(f"{folder}/part{i}")


def _drain(query):
    query.awaitTermination()


@pytest.mark.parametrize("buckets", [1, 64])
def test_payment_rollup_stream(spark, tmp_path, buckets):
    start = [
        (1, 10, "credit_card", "success", 500, D, _t(0)),
        (2, 10, "coupon", "fail", 300, D, _t(0)),
        (3, 11, "gift_card", "success", 200, D, _t(0)),
        (3, 11, "gift_card", "success", 200, D, _t(0)),
        (4, None, None, None, None, None, _t(0)),
    ]
    feed = [
        (2, 10, "coupon", "success", 300, D, _t(1)),      # status flipped
        (3, 12, "gift_card", "success", 200, D, _t(2)),   # moved to another order
        (5, 13, "bank_transfer", "success", -50, D, _t(1)),  # new, a refund
        (5, 13, "bank_transfer", "success", -50, D, _t(1)),  # re-delivered copy
        (1, 10, "credit_card", "success", 500, D, _t(3)),  # only re-stamped
        (6, 14, "credit_card", "success", 100, D, _t(-5)),  # stamp older than the extract
    ]
    later = [(5, 13, "bank_transfer", "fail", -50, D, _t(9))]
    feed_dir = str(tmp_path / "feed")
    _write_files(spark, feed, PAYMENTS, feed_dir, 3)
    state = PaymentRollupState(spark, str(tmp_path / "state"), buckets=buckets)
    state.initialize(spark.createDataFrame(start, PAYMENTS))
    ckpt = str(tmp_path / "ckpt")
    _drain(start_payment_rollup_stream(spark, f"{feed_dir}/*", state, ckpt, max_files_per_trigger=1))
    _drain(start_payment_rollup_stream(spark, f"{feed_dir}/*", state, ckpt, max_files_per_trigger=1))

    def expected(all_feed):
        images = apply_change_feed(
            spark.createDataFrame(start, PAYMENTS), spark.createDataFrame(all_feed, PAYMENTS), "id", "_batched_at")
        return spark_rows(rollup_query(images))

    assert_same_rows(spark_rows(state.current_rollup()), expected(feed), "after feed")
    spark.createDataFrame(later, PAYMENTS).coalesce(1).write.parquet(f"{feed_dir}/part9")
    _drain(start_payment_rollup_stream(spark, f"{feed_dir}/*", state, ckpt, max_files_per_trigger=1))
    assert_same_rows(spark_rows(state.current_rollup()), expected(feed + later), "after later file")
    # One more batch after the three of the feed; it was about one payment and one order.
    assert state.rollup.versions() == [1, 2, 3, 4, 5]
    last = [p for t in (state.owners, state.payments, state.rollup) for p in t.folders().values() if "part=000005" in p]
    assert len(last) == 3


def test_replay_after_a_stop_between_tables(spark, tmp_path, monkeypatch):
    """A batch that stopped before its rollup was stored is finished by its replay, and not applied twice."""
    state = PaymentRollupState(spark, str(tmp_path))
    state.initialize(spark.createDataFrame([(1, 10, None, "success", 500, D, _t(0)), (2, 10, None, "success", 100, D, _t(0))], PAYMENTS))
    batch = spark.createDataFrame([(1, 11, None, "success", 700, D, _t(1)), (2, None, None, "success", 100, D, _t(1))], PAYMENTS)
    with monkeypatch.context() as stopped:
        stopped.setattr(state.rollup, "change", None)
        with pytest.raises(TypeError):
            state.process_batch(batch, 0)
    assert [r.order_id for r in state.current_rollup().collect()] == [10]
    for _ in range(2):
        state.process_batch(batch, 0)
        assert [(r.order_id, str(r.total_order_amount)) for r in state.current_rollup().collect()] == [(11, "7.00")]


def test_event_upsert_stream(spark, tmp_path):
    rows = [
        (1, 7, "page_view", _t(0), _t(0), '{"path": "/"}'),
        (2, None, "search", _t(1), _t(1), None),
        (1, 7, "product_view", _t(0), _t(5), '{"path": "/p"}'),  # sent again under the same id
        (3, 7, "Page_View", _t(2), _t(200), ""),  # days late
        (2, None, "search", _t(1), _t(1), None),
    ]
    src = str(tmp_path / "events")
    _write_files(spark, rows, EVENTS, src, 2)
    table = EventTable(spark, str(tmp_path / "table"))
    ckpt = str(tmp_path / "ckpt")
    _drain(start_event_stream(spark, f"{src}/*", table, ckpt, max_files_per_trigger=1))
    _drain(start_event_stream(spark, f"{src}/*", table, ckpt, max_files_per_trigger=1))
    expected = latest_per_key(spark.createDataFrame(rows, EVENTS).distinct(), "id", ["_loaded_at"])
    assert_same_rows(spark_rows(table.current()), spark_rows(expected), "events")
    assert table.current().filter(F.col("id") == 1).first().event_type == "product_view"
