"""Calendars: a daily date spine and US federal holiday flags.

Holidays are a table of rules evaluated as one column expression on the date
itself, so flagging a fact table needs no join, no lookup table and no Python
per row; the work stays inside whole-stage code generation.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.scalars import as_column

# dayofweek(): Sunday = 1 ... Saturday = 7.
MONDAY, THURSDAY, FRIDAY, SATURDAY, SUNDAY = 2, 5, 6, 7, 1


@dataclass(frozen=True)
class FixedDate:
    """A holiday on the same month and day every year, from ``since`` on."""

    name: str
    month: int
    day: int
    since: int | None = None


@dataclass(frozen=True)
class NthWeekday:
    """The ``n``-th given weekday of a month (n = -1 for the last one)."""

    name: str
    month: int
    weekday: int
    n: int


# US federal holidays: fixed dates are also observed on the Friday before a
# Saturday and the Monday after a Sunday.
US_FEDERAL_HOLIDAYS = (
    FixedDate("New Year's Day", 1, 1),
    NthWeekday("Birthday of Martin Luther King, Jr.", 1, MONDAY, 3),
    NthWeekday("Washington's Birthday", 2, MONDAY, 3),
    NthWeekday("Memorial Day", 5, MONDAY, -1),
    FixedDate("Juneteenth National Independence Day", 6, 19, since=2021),
    FixedDate("Independence Day", 7, 4),
    NthWeekday("Labor Day", 9, MONDAY, 1),
    NthWeekday("Columbus Day", 10, MONDAY, 2),
    FixedDate("Veterans Day", 11, 11),
    NthWeekday("Thanksgiving Day", 11, THURSDAY, 4),
    FixedDate("Christmas Day", 12, 25),
)


def _is_fixed(d: Column, rules) -> Column:
    hit = F.lit(False)
    for r in rules:
        if isinstance(r, FixedDate):
            cond = (F.month(d) == r.month) & (F.dayofmonth(d) == r.day)
            if r.since is not None:
                cond = cond & (F.year(d) >= r.since)
            hit = hit | cond
    return hit


def is_holiday(date: Column | str, rules=US_FEDERAL_HOLIDAYS, observed: bool = True) -> Column:
    """True when ``date`` is a holiday (or, with ``observed``, its observed day).

    NULL for a NULL date.  Observed days cross year ends: a New Year's Day on
    a Saturday is observed on the Friday before, in the previous year.
    """
    d = as_column(date)
    hit = _is_fixed(d, rules)
    if observed:
        hit = hit | ((F.dayofweek(d) == FRIDAY) & _is_fixed(F.date_add(d, 1), rules))
        hit = hit | ((F.dayofweek(d) == MONDAY) & _is_fixed(F.date_sub(d, 1), rules))
    for r in rules:
        if isinstance(r, NthWeekday):
            base = (F.month(d) == r.month) & (F.dayofweek(d) == r.weekday)
            if r.n == -1:
                week = F.month(F.date_add(d, 7)) != r.month
            else:
                week = F.floor((F.dayofmonth(d) - 1) / 7) == (r.n - 1)
            hit = hit | (base & week)
    return F.when(d.isNull(), F.lit(None).cast("boolean")).otherwise(hit)


def flag_holidays(df: DataFrame, date_col: str, out: str = "is_holiday",
                  calendar: DataFrame | None = None, calendar_date: str = "date_day") -> DataFrame:
    """Add a holiday flag for ``date_col``.

    By default the US federal rules are evaluated per row.  A ``calendar`` of
    holiday dates may be given instead; it is joined by date after being
    reduced to distinct dates (a calendar has a bounded number of rows per
    year, so adaptive execution broadcasts it).
    """
    if calendar is None:
        return df.withColumn(out, is_holiday(date_col))
    days = calendar.select(F.col(calendar_date).alias("__holiday")).distinct()
    joined = df.join(days, F.col(date_col) == F.col("__holiday"), "left")
    flag = F.when(F.col(date_col).isNull(), F.lit(None).cast("boolean")).otherwise(F.col("__holiday").isNotNull())
    return joined.withColumn(out, flag).drop("__holiday")


def date_spine(spark: SparkSession, start: dt.date, end: dt.date, include_end: bool = True,
               column: str = "date_day", num_partitions: int | None = None) -> DataFrame:
    """One row per day from ``start`` to ``end``; reversed bounds give no rows.

    Generated with ``spark.range``, so a long span is split across tasks.
    """
    days = (end - start).days + (1 if include_end else 0)
    days = max(days, 0)
    return spark.range(0, days, numPartitions=num_partitions).select(
        F.date_add(F.lit(start.isoformat()).cast("date"), F.col("id").cast("int")).alias(column)
    )


def spine_between(df: DataFrame, date_col: str, column: str = "date_day") -> DataFrame:
    """A daily spine from the earliest to the latest non-NULL ``date_col``.

    The two bounds are read with one small aggregation; no rows when every
    date is NULL.
    """
    bounds = df.agg(F.min(date_col).alias("lo"), F.max(date_col).alias("hi")).collect()[0]
    spark = df.sparkSession
    if bounds["lo"] is None:
        return spark.range(0).select(F.lit(None).cast("date").alias(column))
    return date_spine(spark, bounds["lo"], bounds["hi"], include_end=True, column=column)


def holiday_calendar(spark: SparkSession, first_year: int, last_year: int,
                     rules=US_FEDERAL_HOLIDAYS, observed: bool = True) -> DataFrame:
    """Holiday dates (``date_day``) of the given years, from the rules."""
    start = dt.date(first_year, 1, 1) - dt.timedelta(days=1)
    end = dt.date(last_year, 12, 31) + dt.timedelta(days=1)
    spine = date_spine(spark, start, end)
    flagged = spine.filter(is_holiday("date_day", rules, observed))
    return flagged.filter(
        (F.year("date_day") >= first_year) & (F.year("date_day") <= last_year)
    )


def pandas_holiday_rule(rules=US_FEDERAL_HOLIDAYS, observed: bool = True):
    """A pandas function of a date series that applies the rules of :func:`is_holiday`.

    For Python models that flag holidays batch by batch.  The rules are
    captured as plain tuples, so the returned function needs only pandas
    where it runs.  It returns a nullable boolean series, missing where the
    date is missing.
    """
    # pandas weekdays run Monday = 0 ... Sunday = 6.
    fixed_rules = tuple((r.month, r.day, r.since) for r in rules if isinstance(r, FixedDate))
    nth_rules = tuple((r.month, (r.weekday + 5) % 7, r.n) for r in rules if isinstance(r, NthWeekday))

    def flag(dates):
        import pandas as pd

        d = pd.to_datetime(dates)
        one_day = pd.Timedelta(days=1)

        def fixed(x):
            hit = pd.Series(False, index=x.index)
            for month, day, since in fixed_rules:
                cond = (x.dt.month == month) & (x.dt.day == day)
                if since is not None:
                    cond &= x.dt.year >= since
                hit |= cond
            return hit

        weekday = d.dt.weekday
        hit = fixed(d)
        if observed:
            hit |= (weekday == 4) & fixed(d + one_day)
            hit |= (weekday == 0) & fixed(d - one_day)
        for month, wd, n in nth_rules:
            base = (d.dt.month == month) & (weekday == wd)
            if n == -1:
                week = (d + pd.Timedelta(days=7)).dt.month != month
            else:
                week = (d.dt.day - 1) // 7 == (n - 1)
            hit |= base & week
        return hit.astype("boolean").mask(d.isna())

    return flag


def is_holiday_pandas(dates: pd.Series, rules=US_FEDERAL_HOLIDAYS, observed: bool = True) -> pd.Series:
    """:func:`pandas_holiday_rule` applied to one series."""
    return pandas_holiday_rule(rules, observed)(dates)
