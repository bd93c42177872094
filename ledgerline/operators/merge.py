"""Row-change operators that return a table's next state.

Each function is pure: it takes the current rows and returns the next rows as
a DataFrame.  Storing them is a separate step
(:class:`ledgerline.sources.store.VersionedTable`).  Keys are lists of column
names; NULL keys never match, as in SQL.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.scalars import EPOCH_FLOOR, timestamp_literal

_PRIORITY = "__change_priority"


def _keys(key: str | Sequence[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def high_water_mark(target: DataFrame, column: str, floor: dt.datetime = EPOCH_FLOOR) -> Column:
    """The latest ``column`` in ``target``, or ``floor`` when it is empty.

    Returned as an uncorrelated scalar subquery: Spark evaluates it once and
    the comparison that uses it can reach the scan of the other table.
    """
    return target.agg(F.coalesce(F.max(column), timestamp_literal(floor)).alias("mark")).scalar()


def latest_per_key(df: DataFrame, key: str | Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the row with the greatest ``order`` values.

    Done as a ``max_by`` aggregation, which combines map-side, so a key with
    millions of revisions does not gather into one task.  Rows that tie on
    ``order`` must be copies of each other.
    """
    keys = _keys(key)
    others = [c for c in df.columns if c not in keys]
    picked = F.max_by(F.struct(*[F.col(c) for c in others]), F.struct(*[F.col(c) for c in order]))
    return (
        df.groupBy(*keys)
        .agg(picked.alias("__latest"))
        .select(*keys, *[F.col(f"__latest.{c}").alias(c) for c in others])
        .select(*df.columns)
    )


def apply_change_feed(base: DataFrame, feed: DataFrame, key: str | Sequence[str],
                      loaded_at: str) -> DataFrame:
    """The state after a change feed: per key, the latest image by ``loaded_at``.

    Rows of one input that tie must be copies; between inputs the feed's row
    wins.  Keys absent from the feed keep their base row.
    """
    both = base.withColumn(_PRIORITY, F.lit(0)).unionByName(feed.withColumn(_PRIORITY, F.lit(1)))
    return latest_per_key(both, key, [loaded_at, _PRIORITY]).drop(_PRIORITY)


def assert_no_null_keys(df: DataFrame, key: str | Sequence[str], what: str = "rows") -> None:
    """Raise if some row has a NULL key (runs one filtered scan, stopping at the first)."""
    keys = _keys(key)
    bad = F.lit(False)
    for k in keys:
        bad = bad | F.col(k).isNull()
    if df.filter(bad).limit(1).count():
        raise ValueError(f"NULL key {keys} among {what}")


def assert_unique_keys(df: DataFrame, key: str | Sequence[str], what: str = "rows") -> None:
    """Raise if some key occurs on more than one row (runs one aggregation job)."""
    keys = _keys(key)
    dup = df.groupBy(*keys).count().filter(F.col("count") > 1).limit(1).collect()
    if dup:
        raise ValueError(f"key {keys} repeated among {what}: {dup[0].asDict()}")


def merge_upsert(target: DataFrame, updates: DataFrame, key: str | Sequence[str],
                 validate: bool = False) -> DataFrame:
    """Replace matched rows whole (NULLs included), insert the rest, delete nothing.

    Expressed as an anti join plus a union: the target rows whose key is
    updated are dropped and every update row is added.  With ``validate``,
    NULL or repeated keys among the updates raise before anything is built
    (two small jobs over the updates).
    """
    keys = _keys(key)
    if validate:
        assert_no_null_keys(updates, keys, "merge updates")
        assert_unique_keys(updates, keys, "merge updates")
    kept = target.join(updates.select(*keys), keys, "left_anti")
    return kept.unionByName(updates.select(*target.columns))


def merge_upsert_dated(target: DataFrame, updates: DataFrame, key: str | Sequence[str],
                       changed_column: str, changed: Column) -> DataFrame:
    """:func:`merge_upsert` that sets ``changed_column`` on the rows it adds or really changes.

    An update equal to the stored row, NULLs included, leaves the column as it was.  ``updates``
    lack the column, and their keys are unique and non-NULL.
    """
    keys = _keys(key)
    values = F.struct(*[F.col(c) for c in target.columns if c not in keys and c != changed_column])
    old = target.select(*keys, values.alias("__old"), F.col(changed_column).alias("__changed"))
    both = old.join(updates.select(*keys, values.alias("__new")), keys, "full")
    same = F.col("__new").isNull() | F.col("__new").eqNullSafe(F.col("__old"))
    return (
        both.withColumn("__row", F.coalesce("__new", "__old"))
        .withColumn(changed_column, F.when(same, F.col("__changed")).otherwise(changed))
        .select(*[F.col(c if c in keys or c == changed_column else f"__row.{c}").alias(c) for c in target.columns])
    )


def insert_if_absent(target: DataFrame, rows: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Add the rows whose key the target lacks; rerunning adds nothing."""
    keys = _keys(key)
    new = rows.join(target.select(*keys), keys, "left_anti")
    return target.unionByName(new.select(*target.columns))


def update_where(target: DataFrame, condition: Column, assignments: Mapping[str, Column]) -> DataFrame:
    """Set columns on rows where ``condition`` is true.

    All assignments read the old row.  A NULL condition changes nothing.
    """
    cond = F.coalesce(condition, F.lit(False))
    changed = {
        name: F.when(cond, value.cast(target.schema[name].dataType)).otherwise(F.col(name))
        for name, value in assignments.items()
    }
    return target.withColumns(changed)


def delete_where(target: DataFrame, condition: Column) -> DataFrame:
    """Remove rows where ``condition`` is true; a NULL condition keeps the row."""
    return target.filter(~F.coalesce(condition, F.lit(False)))


def insert_with_defaults(target: DataFrame, rows: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Append ``rows``; a column they lack takes its default.

    A column that is present keeps its values, NULLs included.  Duplicate keys
    are kept: this is an append, not a merge.
    """
    fill = {}
    for field in target.schema.fields:
        if field.name in rows.columns:
            continue
        if field.name not in defaults:
            fill[field.name] = F.lit(None).cast(field.dataType)
        else:
            value = defaults[field.name]
            lit = value if isinstance(value, Column) else F.lit(
                value.isoformat(sep=" ") if isinstance(value, dt.datetime) else value
            )
            fill[field.name] = lit.cast(field.dataType)
    completed = rows.withColumns(fill) if fill else rows
    return target.unionByName(completed.select(*target.columns))


def append_new(target: DataFrame, source: DataFrame, loaded_at: str,
               mark_column: str | None = None) -> DataFrame:
    """Source rows strictly newer than the target's mark (keyless append)."""
    mark = high_water_mark(target, mark_column or loaded_at)
    return source.filter(F.col(loaded_at) > mark)


def merge_lookback(target: DataFrame, source: DataFrame, key: str | Sequence[str],
                   event_time: str, loaded_at: str, lookback: dt.timedelta) -> DataFrame:
    """Keyed load that re-reads a trailing window to catch late rows.

    Source rows with ``event_time`` after the target's mark minus
    ``lookback`` are reduced to the latest delivery per key (by
    ``loaded_at``) and upserted.
    """
    mark = high_water_mark(target, event_time)
    recent = source.filter(F.col(event_time) > mark - F.lit(lookback))
    return merge_upsert(target, latest_per_key(recent, key, [loaded_at]), key)


SCHEMA_CHANGE_MODES = ("ignore", "fail", "append_new_columns", "sync_all_columns")


def align_schema(target_schema: T.StructType, rows: DataFrame, on_schema_change: str = "ignore"):
    """Reconcile new rows with a stored table's columns.

    Returns ``(target_select, rows_select)``: column expressions to apply to the
    stored rows and to the new rows so both have the resulting schema.

    ``ignore`` keeps the stored columns (new ones are dropped, missing ones
    NULL).  ``fail`` raises when the columns differ.  ``append_new_columns``
    adds new columns as NULL on stored rows.  ``sync_all_columns`` makes the
    stored columns follow the rows: new ones added, removed ones dropped,
    changed types cast.
    """
    if on_schema_change not in SCHEMA_CHANGE_MODES:
        raise ValueError(f"on_schema_change must be one of {SCHEMA_CHANGE_MODES}")
    old = {f.name: f.dataType for f in target_schema.fields}
    new = {f.name: f.dataType for f in rows.schema.fields}
    if on_schema_change == "fail" and old != new:
        raise ValueError(f"schema changed: stored {sorted(old)} vs rows {sorted(new)}")
    if on_schema_change in ("ignore", "fail"):
        result = [(n, t) for n, t in old.items()]
    elif on_schema_change == "append_new_columns":
        result = list(old.items()) + [(n, t) for n, t in new.items() if n not in old]
    else:
        result = [(n, t) for n, t in new.items()]
    target_cols = [
        (F.col(n).cast(t) if n in old else F.lit(None).cast(t)).alias(n) for n, t in result
    ]
    row_cols = [
        (F.col(n).cast(t) if n in new else F.lit(None).cast(t)).alias(n) for n, t in result
    ]
    return target_cols, row_cols
