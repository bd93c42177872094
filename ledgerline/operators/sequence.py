"""Ordered prefix statistics that stay distributed when one group is huge.

``row_number()``, running sums and first values over ``partition by g order
by k`` put every row of a group into one task, and with no ``partition by``
Spark moves the whole table into a single partition.  When one customer holds
a third of all orders, or the sequence is global, that task becomes the job.

:func:`ordered_prefixes` cuts every group into ranges of its sort key instead:

1. A row's range follows from its own sort keys: the day of a date or a
   timestamp, and an interval of fixed width of a number.  Days are exact, so a
   number that follows a date cuts each day again.  A range of unique whole
   numbers holds no more rows than it is wide, however large the group is.
2. A window partitioned by group and range numbers and sums the rows inside it.
3. A grouped count gives the totals of every range.  Their running sums over a
   group's ranges are what comes before each range, and are added to its rows.

Most groups are small, and cutting them would only add ranges of a row or two.
Groups of at most a tenth of a range's rows therefore stay whole: all orderings
over the same groups then share one exchange, and only larger groups are cut.

The plan is the same for every input: nothing is probed while it is built, and
no size switches anything.  NULL sort keys sort last, in a range of their own.
Sparse keys, such as ids spread over 64 bits, would make a range of every row.
:func:`global_sequence` numbers rows without ranges of keys, so order by its
numbers instead: they are dense, and follow the same order.
The order must be total within a group for positions to be repeatable; put a
unique column last.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.session import run_dir

RANGE_WIDTH_CONF = "ledgerline.sequence.rowsPerSegment"
DEFAULT_RANGE_WIDTH = 1_000_000
DAY_MICROS = 86_400_000_000
_PLACE, _RANGE, _START, _GROUP = "__place", "__range", "__start", "__group"


def range_width(df: DataFrame, override: int | None = None) -> int:
    """Width of the ranges of numeric keys: the argument, or else the session's setting."""
    width = int(override if override is not None else df.sparkSession.conf.get(RANGE_WIDTH_CONF, str(DEFAULT_RANGE_WIDTH)))
    if width < 1:
        raise ValueError("rows per segment must be positive")
    return width


def _ranges(df: DataFrame, order_by: Sequence[str], width: int) -> list[Column]:
    """The range of each leading sort key; later keys count while the earlier ranges are single values."""
    found = []
    for name in order_by:
        dtype, c = df.schema[name].dataType, F.col(name)
        if isinstance(dtype, T.DateType):
            found.append(_last_if_null(F.unix_date(c).cast("long")))
            continue
        if isinstance(dtype, T.TimestampNTZType):
            found.append(_last_if_null(F.unix_date(c.cast("date")).cast("long")))
        elif isinstance(dtype, T.TimestampType):
            found.append(_last_if_null(F.floor(F.unix_micros(c) / DAY_MICROS).cast("long")))
        elif isinstance(dtype, T.NumericType):
            found.append(_last_if_null(F.floor(c / F.lit(width))))
        elif not found:
            raise TypeError(f"cannot cut {name!r} of type {dtype.simpleString()} into ranges")
        break
    return found


def _last_if_null(value: Column) -> Column:
    return F.struct(value.isNull().alias("missing"), value.alias("value"))


@dataclass(frozen=True)
class Prefix:
    """One ordering, ``partition by partition_by order by order_by``, and what to compute along it.

    ``position``: name of a 1-based row number in that order (a long).
    ``running_sums``: output name -> column; the sum of the non-NULL values at
    or before the row, NULL until the first one.
    ``group_mins``: output name -> column; the minimum over the whole group.

    NULL partition values form one group, as in a window.  Sort keys are
    ascending with NULLs last.  Columns named here are columns of the input.
    """

    partition_by: Sequence[str]
    order_by: Sequence[str]
    position: str | None = None
    running_sums: Mapping[str, str] = field(default_factory=dict)
    group_mins: Mapping[str, str] = field(default_factory=dict)


def _before(segments: DataFrame, tag: str, p: Prefix) -> DataFrame:
    """What precedes each range within its group, and the minima of the whole group."""
    totals = segments.groupBy(tag).agg(
        F.count(F.lit(1)).alias("n"),
        *[F.sum(source).alias(f"sum_{o}") for o, source in p.running_sums.items()],
        *[F.min(source).alias(f"min_{o}") for o, source in p.group_mins.items()])
    group = Window.partitionBy(F.col(tag)["group"])
    earlier = group.orderBy(tag).rowsBetween(Window.unboundedPreceding, -1)
    return totals.select(
        tag, F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias(f"{tag}_n"),
        *[F.sum(f"sum_{o}").over(earlier).alias(f"{tag}_sum_{o}") for o in p.running_sums],
        *[F.min(f"min_{o}").over(group).alias(f"{tag}_min_{o}") for o in p.group_mins])


def ordered_prefixes(df: DataFrame, prefixes: Sequence[Prefix], *,
                     segment_rows: int | None = None) -> DataFrame:
    """Add the statistics of several orderings of ``df`` in one plan.

    Small groups cost one exchange for all orderings that share them, and a sort
    for each.  ``df`` is read several times, so store it if it is costly.
    """
    width = range_width(df, segment_rows)
    for p in prefixes:
        if not p.order_by:
            raise ValueError("order_by must name at least one column")
        _ranges(df, p.order_by, width)
    groups = {tuple(p.partition_by) for p in prefixes}
    if len(groups) != 1 or groups == {()}:
        return _cut_prefixes(df, prefixes, width)
    # In a struct, NULLs equal each other.
    group = F.struct(*groups.pop()).alias(_GROUP)
    large = F.broadcast(df.groupBy(group).count().where(F.col("count") > width // 10).select(_GROUP))
    rows = df.withColumn(_GROUP, group)
    small = _whole_prefixes(rows.join(large, _GROUP, "left_anti").drop(_GROUP), prefixes)
    return small.unionByName(_cut_prefixes(rows.join(large, _GROUP, "left_semi").drop(_GROUP), prefixes, width))


def _whole_prefixes(df: DataFrame, prefixes: Sequence[Prefix]) -> DataFrame:
    """The statistics of groups that each fit a task."""
    added = []
    for p in prefixes:
        group = Window.partitionBy(*p.partition_by)
        inside = group.orderBy(*[F.asc_nulls_last(c) for c in p.order_by])
        up_to = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        if p.position:
            added.append(F.row_number().over(inside).cast("long").alias(p.position))
        added += [F.sum(source).over(up_to).alias(o) for o, source in p.running_sums.items()]
        added += [F.min(source).over(group).alias(o) for o, source in p.group_mins.items()]
    return df.select("*", *added)


def _cut_prefixes(df: DataFrame, prefixes: Sequence[Prefix], width: int) -> DataFrame:
    """The statistics of groups of any size.

    Each ordering costs one exchange and one sort of the rows, and a grouped
    count whose totals join back on the keys the rows are already dealt by.
    """
    rows, added = df, []
    for i, p in enumerate(prefixes):
        group = F.struct(*[F.col(c) for c in p.partition_by]) if p.partition_by else F.lit(0)
        cuts = [c.alias(f"r{k}") for k, c in enumerate(_ranges(df, p.order_by, width))]
        rows = rows.withColumn(f"__seq{i}", F.struct(group.alias("group"), *cuts))
    out = rows
    for i, p in enumerate(prefixes):
        tag = f"__seq{i}"
        inside = Window.partitionBy(tag).orderBy(*[F.asc_nulls_last(c) for c in p.order_by])
        up_to = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        own = [F.row_number().over(inside).alias(f"{tag}_at")] if p.position else []
        own += [F.sum(source).over(up_to).alias(f"{tag}_upto_{o}") for o, source in p.running_sums.items()]
        out = out.select("*", *own).join(_before(rows, tag, p), tag)
        if p.position:
            added.append((F.col(f"{tag}_at") + F.col(f"{tag}_n")).cast("long").alias(p.position))
        for o in p.running_sums:
            here, earlier = F.col(f"{tag}_upto_{o}"), F.col(f"{tag}_sum_{o}")
            total = F.coalesce(here + earlier, here, earlier)
            added.append(total.cast(out.schema[f"{tag}_upto_{o}"].dataType).alias(o))
        added += [F.col(f"{tag}_min_{o}").alias(o) for o in p.group_mins]
    return out.select(*[F.col(c) for c in df.columns], *added)


def ordered_prefix(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[str],
    *,
    position: str | None = None,
    running_sums: Mapping[str, str] | None = None,
    group_mins: Mapping[str, str] | None = None,
    segment_rows: int | None = None,
) -> DataFrame:
    """Add prefix statistics over one ordering; see :class:`Prefix`."""
    spec = Prefix(list(partition_by), list(order_by), position, dict(running_sums or {}), dict(group_mins or {}))
    return ordered_prefixes(df, [spec], segment_rows=segment_rows)


def global_sequence(df: DataFrame, order_by: Sequence[str], name: str,
                    segment_rows: int | None = None) -> DataFrame:
    """Number all rows 1..N in ``order_by`` order (NULLs last), gapless, as a long.

    Equal to ``row_number() over (order by ...)`` without gathering the table
    into one partition.  Rows are exchanged once, by ranges of the keys that
    Spark draws from a sample, and stored in order with their place in their
    range; what comes before a range is one number for each.  Ranges hold about
    the same number of rows however the keys are spread, unless rows tie on all
    of them.  The result reads the stored rows, so they are computed only once.
    ``segment_rows`` asks for ranges of about that many rows.
    """
    spark, order = df.sparkSession, [F.asc_nulls_last(c) for c in order_by]
    ranges = (-(-df.count() // segment_rows) or 1,) if segment_rows else ()
    path = run_dir(spark, "sequence")
    # The upper bits of this id are the range's number, the lower 33 the row's place in it.
    dealt = df.repartitionByRange(*ranges, *order).sortWithinPartitions(*order).withColumn(_PLACE, F.monotonically_increasing_id())
    dealt.write.parquet(path)
    rows = spark.read.schema(dealt.schema).parquet(path)
    part = F.shiftright(_PLACE, 33)
    counts = sorted(tuple(r) for r in rows.groupBy(part.alias("part")).count().collect())
    before = list(accumulate((n for _, n in counts), initial=1))
    starts = spark.createDataFrame([(k, b) for (k, _), b in zip(counts, before)], f"{_RANGE} long, {_START} long")
    numbered = rows.withColumn(_RANGE, part).join(F.broadcast(starts), _RANGE)
    return numbered.select(*df.columns, (F.col(_PLACE).bitwiseAND((1 << 33) - 1) + F.col(_START)).alias(name))
