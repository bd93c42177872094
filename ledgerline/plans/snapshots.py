"""Scheduled type-2 snapshots of the orders source.

The orders source is overwritten in place by its extract, so only the stored
history remembers how an order looked before.  Every run compares the open
versions with the source, stores the new open ones and adds those it closed.
Versions that were closed before stay as they are, so a run costs as much as the
source, however long the history; the state after every run stays readable.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame

from ledgerline.operators import history as h
from ledgerline.sources.store import HistoryTable, VersionedTable

ORDER_KEY = "id"
# The load time is not a business change, so the default check leaves it out.
ORDER_CHECK_COLUMNS = ("id", "user_id", "order_date", "status")


def snapshot_orders(history: DataFrame, orders: DataFrame, now: dt.datetime, *,
                    check_cols=ORDER_CHECK_COLUMNS, strategy: str = "check",
                    hard_deletes: str = "ignore") -> DataFrame:
    """The order history after one run over the current orders source."""
    return h.snapshot(
        history, orders, ORDER_KEY, now,
        check_cols=check_cols, strategy=strategy,
        updated_at="_etl_loaded_at" if strategy == "timestamp" else None,
        hard_deletes=hard_deletes,
    )


def run_order_snapshot(table: VersionedTable, orders: DataFrame, now: dt.datetime,
                       history: DataFrame | None = None, **options) -> DataFrame:
    """Publish the next history version and return it; earlier versions stay.

    ``history`` is a history kept elsewhere so far: it becomes the first
    version of a table that has none.  With no history at all the run is a
    first load.
    """
    if not table.exists():
        table.publish(history if history is not None else h.initial_snapshot(orders, ORDER_KEY, now))
        if history is None:
            return table.read()
    if isinstance(table, HistoryTable):
        table.add_run(snapshot_orders(table.open_rows(), orders, now, **options))
    else:
        table.publish(snapshot_orders(table.read(), orders, now, **options))
    return table.read()


def backfill_order_history(table: VersionedTable, extracts: DataFrame, times: Sequence[dt.datetime]) -> DataFrame:
    """Store the history of archived order extracts (column ``taken_at``), for scheduled runs to go on from."""
    changes = [c for c in ORDER_CHECK_COLUMNS if c != ORDER_KEY]
    table.publish(h.backfill(extracts, ORDER_KEY, "taken_at", times, changes))
    return table.read()
