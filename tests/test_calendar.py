"""Calendar functions against day-by-day Python computations."""

import datetime as dt

from pyspark.sql import functions as F

from ledgerline.functions.calendar import date_spine, flag_holidays, holiday_calendar, spine_between


def _nth_weekday(year, month, weekday, n):
    # weekday: Monday = 0 ... Sunday = 6, as in Python.
    if n > 0:
        d = dt.date(year, month, 1)
        while d.weekday() != weekday:
            d += dt.timedelta(days=1)
        return d + dt.timedelta(weeks=n - 1)
    d = dt.date(year + (month == 12), month % 12 + 1, 1) - dt.timedelta(days=1)
    while d.weekday() != weekday:
        d -= dt.timedelta(days=1)
    return d


def _python_holidays(year):
    fixed = [dt.date(year, 1, 1), dt.date(year, 7, 4), dt.date(year, 11, 11), dt.date(year, 12, 25)]
    if year >= 2021:
        fixed.append(dt.date(year, 6, 19))
    days = set(fixed)
    for d in fixed:
        if d.weekday() == 5:
            days.add(d - dt.timedelta(days=1))
        if d.weekday() == 6:
            days.add(d + dt.timedelta(days=1))
    days |= {
        _nth_weekday(year, 1, 0, 3), _nth_weekday(year, 2, 0, 3), _nth_weekday(year, 5, 0, -1),
        _nth_weekday(year, 9, 0, 1), _nth_weekday(year, 10, 0, 2), _nth_weekday(year, 11, 3, 4),
    }
    return days


def test_holiday_flags_match_python_rules(spark):
    spine = date_spine(spark, dt.date(2017, 12, 1), dt.date(2028, 1, 31))
    flagged = {r.date_day: r.is_holiday for r in flag_holidays(spine, "date_day").collect()}
    expected = set()
    for year in range(2017, 2030):
        expected |= _python_holidays(year)
    for day, flag in flagged.items():
        assert flag == (day in expected), day


def test_observed_new_year_crosses_year_end(spark):
    # 2022-01-01 is a Saturday, observed on Friday 2021-12-31.
    df = spark.createDataFrame([(dt.date(2021, 12, 31),), (dt.date(2021, 12, 30),), (None,)], "d date")
    got = {r.d: r.is_holiday for r in flag_holidays(df, "d").collect()}
    assert got == {dt.date(2021, 12, 31): True, dt.date(2021, 12, 30): False, None: None}


def test_calendar_join_agrees_with_rules(spark):
    days = date_spine(spark, dt.date(2019, 1, 1), dt.date(2024, 12, 31), column="d")
    cal = holiday_calendar(spark, 2019, 2024)
    by_rule = flag_holidays(days, "d").collect()
    by_join = flag_holidays(days, "d", calendar=cal).collect()
    assert sorted(by_rule) == sorted(by_join)


def test_spine_bounds(spark):
    spine = date_spine(spark, dt.date(2024, 1, 1), dt.date(2024, 12, 31))
    assert spine.count() == 366
    assert date_spine(spark, dt.date(2024, 1, 1), dt.date(2024, 1, 1), include_end=False).count() == 0
    assert date_spine(spark, dt.date(2024, 2, 1), dt.date(2024, 1, 1)).count() == 0
    df = spark.createDataFrame([(dt.date(2020, 3, 1),), (None,), (dt.date(2020, 2, 27),)], "d date")
    assert [r.date_day for r in spine_between(df, "d").orderBy("date_day").collect()] == [
        dt.date(2020, 2, 27), dt.date(2020, 2, 28), dt.date(2020, 2, 29), dt.date(2020, 3, 1)]
    empty = spark.createDataFrame([(None,)], "d date")
    assert spine_between(empty, "d").count() == 0
    assert spine.agg(F.countDistinct("date_day")).first()[0] == 366
