"""Type-2 history (slowly changing dimensions) on DataFrames.

A history table holds the source columns plus ``valid_from`` and
``valid_to``; an open version has ``valid_to`` equal to a far-future
sentinel (9999-12-31 00:00:00).  Intervals are half-open: a closed version's
``valid_to`` equals its successor's ``valid_from``.

A snapshot run compares the open versions with the current source in one full
outer join on the key, so the history is shuffled once and closed versions
pass straight through.  The source must hold one row per key; a key with
differing rows is an error.  Each key is assumed to have at most one open
version, which every run preserves.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.scalars import FAR_FUTURE, timestamp_literal
from ledgerline.operators.merge import assert_unique_keys
from ledgerline.operators.sequence import Prefix, ordered_prefixes
from ledgerline.session import run_dir

VALID_FROM = "valid_from"
VALID_TO = "valid_to"
IS_DELETED = "is_deleted"
HARD_DELETE_MODES = ("ignore", "invalidate", "new_record")


def _keys(key: str | Sequence[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def is_open(sentinel: dt.datetime = FAR_FUTURE) -> Column:
    return F.col(VALID_TO).eqNullSafe(timestamp_literal(sentinel))


def current_rows(history: DataFrame, sentinel: dt.datetime = FAR_FUTURE) -> DataFrame:
    """The open versions (``valid_to`` equal to the sentinel)."""
    return history.filter(is_open(sentinel))


def history_between(history: DataFrame, key: str, lo, hi) -> DataFrame:
    """Versions of keys in ``[lo, hi]``, sorted by key then ``valid_from``."""
    return history.filter(F.col(key).between(lo, hi)).orderBy(
        F.asc_nulls_last(key), F.asc_nulls_last(VALID_FROM)
    )


def initial_snapshot(source: DataFrame, key: str | Sequence[str], now: dt.datetime,
                     sentinel: dt.datetime = FAR_FUTURE) -> DataFrame:
    """First run: every distinct source row becomes version one."""
    rows = source.distinct()
    assert_unique_keys(rows, _keys(key), "snapshot source")
    return rows.select(
        *source.columns,
        timestamp_literal(now).alias(VALID_FROM),
        timestamp_literal(sentinel).alias(VALID_TO),
    )


def _changed(check_cols: Sequence[str]) -> Column:
    diff = F.lit(False)
    for c in check_cols:
        diff = diff | ~F.col(f"o.{c}").eqNullSafe(F.col(f"s.{c}"))
    return diff


def snapshot(
    history: DataFrame,
    source: DataFrame,
    key: str | Sequence[str],
    now: dt.datetime,
    *,
    check_cols: Sequence[str] | str = "all",
    strategy: str = "check",
    updated_at: str | None = None,
    hard_deletes: str = "ignore",
    sentinel: dt.datetime = FAR_FUTURE,
) -> DataFrame:
    """The history after one snapshot run.

    ``strategy="check"``: a key changes when any of ``check_cols`` differs
    null-safely from its open version ("all" means every source column); the
    open version closes at ``now`` and a new one opens at ``now``.

    ``strategy="timestamp"``: a key changes when the source's ``updated_at`` is
    later than the open version's; the old version closes and the new one
    opens at that time.  A new key opens at its own ``updated_at``.

    A key without an open version opens one.  A key missing from the source:
    ``ignore`` keeps it open, ``invalidate`` closes it at ``now``,
    ``new_record`` closes it and adds an open tombstone copy with
    ``is_deleted`` true (written once; a returning key opens a normal
    version).
    """
    keys = _keys(key)
    if hard_deletes not in HARD_DELETE_MODES:
        raise ValueError(f"hard_deletes must be one of {HARD_DELETE_MODES}")
    if strategy not in ("check", "timestamp"):
        raise ValueError("strategy must be 'check' or 'timestamp'")
    if strategy == "timestamp" and not updated_at:
        raise ValueError("the timestamp strategy needs updated_at")
    src_cols = list(source.columns)
    checked = src_cols if check_cols == "all" else list(check_cols)
    tombstones = hard_deletes == "new_record"

    assert_unique_keys(source.distinct(), keys, "snapshot source")
    # Rows of one key are copies by now; keeping one of each shuffles on the join's key.
    src = source.dropDuplicates(keys)

    hist = history
    if tombstones and IS_DELETED not in hist.columns:
        hist = hist.withColumn(IS_DELETED, F.lit(False))
    hist = hist.select(*src_cols, VALID_FROM, VALID_TO, *([IS_DELETED] if tombstones else []))

    cond = [F.col(f"o.{k}") == F.col(f"s.{k}") for k in keys]
    cmp = current_rows(hist, sentinel).alias("o").join(src.alias("s"), cond, "full")
    has_open = F.col(f"o.{keys[0]}").isNotNull()
    has_src = F.col(f"s.{keys[0]}").isNotNull()
    was_deleted = F.coalesce(F.col(f"o.{IS_DELETED}"), F.lit(False)) if tombstones else F.lit(False)
    now_lit = timestamp_literal(now)

    if strategy == "check":
        differs, change_time = _changed(checked), now_lit
    else:
        differs = F.coalesce(F.col(f"s.{updated_at}") > F.col(f"o.{updated_at}"), F.lit(False))
        change_time = F.col(f"s.{updated_at}")
    changed = has_open & has_src & (differs | was_deleted)
    vanished = has_open & ~has_src & ~was_deleted
    closes_deleted = vanished if hard_deletes != "ignore" else F.lit(False)

    def version(side: str, valid_from: Column, valid_to: Column, deleted: Column) -> Column:
        values = [F.col(f"{side}.{c}") for c in src_cols] + [valid_from, valid_to] + ([deleted] if tombstones else [])
        return F.struct(*[v.cast(f.dataType).alias(f.name) for v, f in zip(values, hist.schema.fields, strict=True)])

    ends = F.when(changed, change_time).when(closes_deleted, now_lit).otherwise(F.col(f"o.{VALID_TO}"))
    far = timestamp_literal(sentinel)
    versions = [
        F.when(has_open, version("o", F.col(f"o.{VALID_FROM}"), ends, was_deleted)),
        F.when(has_src & (~has_open | changed), version("s", change_time, far, F.lit(False))),
    ]
    if tombstones:
        versions.append(F.when(vanished, version("o", now_lit, far, F.lit(True))))
    return hist.filter(~is_open(sentinel)).unionByName(cmp.select(F.inline(F.array_compact(F.array(*versions)))))


def backfill(extracts: DataFrame, key: str, taken_at: str, times: Sequence[dt.datetime],
             check_cols: Sequence[str], sentinel: dt.datetime = FAR_FUTURE) -> DataFrame:
    """The history that snapshots of an archive of full extracts would have built, in one pass.

    ``extracts`` holds the rows of every extract with the time it was taken;
    ``times`` are the times of all extracts, those without rows included.  A
    version opens where a key was missing from the extract before or differs
    from it in ``check_cols``, and closes at the next extract where it is
    missing or changed.  A key has at most one row in an extract (differing
    rows are an error).

    Most rows only repeat the extract before.  Equal rows therefore become one
    image with a bit for each extract that holds it, which combines before it
    moves; everything else works on the stays of these images.
    """
    columns = [c for c in extracts.columns if c != taken_at]
    ordered = sorted(times)
    # Extracts are numbered from 1, so that the bits before the first and after the last are never set.
    words = [f"__held{w}" for w in range((len(ordered) + 1) // 64 + 1)]
    bits = [[1 << n % 64 if n // 64 == w else 0 for w in range(len(words))] for n in range(1, len(ordered) + 1)]
    calendar = extracts.sparkSession.createDataFrame(
        [(t, *[b - (b >> 63 << 64) for b in row]) for t, row in zip(ordered, bits, strict=True)],
        f"{taken_at} timestamp_ntz, " + ", ".join(f"{w} long" for w in words))
    rows = extracts.join(F.broadcast(calendar), taken_at, "left")
    assert_unique_keys(rows.where(F.col(words[0]).isNull()).select(*extracts.columns).distinct(), [key, taken_at], "archived extracts")
    images = rows.where(F.col(words[0]).isNotNull()).groupBy(*columns).agg(*[F.bit_or(w).alias(w) for w in words])
    path = run_dir(extracts.sparkSession, "extract-images")
    images.write.parquet(path)
    images = extracts.sparkSession.read.schema(images.schema).parquet(path)
    _assert_one_image(images, key, words)

    def held(number: Column) -> Column:
        return F.getbit(F.get(F.array(*words), F.floor(number / 64).cast("int")), number % 64) == 1

    numbers = F.sequence(F.lit(1), F.lit(len(ordered)))
    stays = images.select(*columns, F.inline(F.arrays_zip(
        F.filter(numbers, lambda n: held(n) & ~held(n - 1)).alias("__first"),
        F.filter(numbers, lambda n: held(n) & ~held(n + 1)).alias("__last"))))
    by_time = Window.partitionBy(key).orderBy("__first")
    same = F.lag("__last").over(by_time).eqNullSafe(F.col("__first") - 1)
    for c in check_cols:
        same = same & F.lag(c).over(by_time).eqNullSafe(F.col(c))
    runs = stays.withColumn("__opens", (~same).cast("int")).withColumn("__run", F.sum("__opens").over(by_time))
    opening = F.min_by(F.struct(*[c for c in columns if c != key]), "__first").alias("__opening")
    moments = F.array(*[timestamp_literal(t) for t in [*ordered, sentinel]])
    return (
        runs.groupBy(key, "__run")
        .agg(opening, F.min("__first").alias("__first"), F.max("__last").alias("__last"))
        .select(*[F.col(c) if c == key else F.col(f"__opening.{c}") for c in columns],
                F.element_at(moments, F.col("__first")).alias(VALID_FROM), F.element_at(moments, F.col("__last") + 1).alias(VALID_TO))
    )


def _assert_one_image(images: DataFrame, key: str, words: Sequence[str]) -> None:
    """Raise if two images of a key are held by the same extract."""
    held = sum(F.bit_count(w) for w in words)
    together = images.groupBy(key).agg(F.sum(held).alias("rows"), *[F.bit_or(w).alias(w) for w in words])
    repeated = together.where(F.col("rows") > held).select(key).limit(1).collect()
    if repeated:
        raise ValueError(f"key {[key]} repeated within archived extracts: {repeated[0].asDict()}")


def time_in_status(history: DataFrame, key: str, state: str = "status",
                   sentinel: dt.datetime = FAR_FUTURE) -> DataFrame:
    """How long keys stayed in each state, from their closed stays.

    A stay is a maximal run of consecutive versions (by ``valid_from``) with
    the same state; NULL is a state of its own.  Runs are found with two row
    numbers (overall, and within the state), whose difference is constant
    along a run; both come from :func:`ordered_prefixes`, so a key with a huge
    number of versions is still split across tasks.  A stay is closed when
    its last version is closed; its length is that ``valid_to`` minus the
    first ``valid_from``, in hours.
    """
    h = history.select(key, state, VALID_FROM, VALID_TO)
    h = ordered_prefixes(h, [
        Prefix([key], [VALID_FROM], position="__rn_all"),
        Prefix([key, state], [VALID_FROM], position="__rn_state"),
    ])
    stays = (
        h.withColumn("__run", F.col("__rn_all") - F.col("__rn_state"))
        .groupBy(key, state, "__run")
        .agg(
            F.min(VALID_FROM).alias("__start"),
            F.max_by(F.col(VALID_TO), F.col(VALID_FROM)).alias("__end"),
        )
        .filter(~F.col("__end").eqNullSafe(timestamp_literal(sentinel)))
        .withColumn(
            "__hours",
            (F.col("__end") - F.col("__start")).cast("interval second").cast("decimal(18,6)").cast("double") / F.lit(3600.0),
        )
    )
    return stays.groupBy(state).agg(
        F.count(F.lit(1)).alias("stays"),
        F.avg("__hours").alias("avg_hours"),
        F.max("__hours").alias("max_hours"),
    )
