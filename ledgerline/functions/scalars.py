"""Scalar helpers: null-safe division, defaults, casts, run-time stamps."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def as_column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Ordinary division that gives NULL for a zero or NULL denominator.

    The fraction is kept (decimal operands divide in decimal).
    """
    return F.try_divide(as_column(numerator), as_column(denominator))


def register_safe_divide(spark: SparkSession) -> None:
    """Make ``safe_divide(numerator, denominator)`` callable from Spark SQL.

    A SQL function body is inlined by the analyzer, so it stays inside
    whole-stage code generation, unlike a Python UDF.
    """
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION safe_divide("
        "numerator DECIMAL(38,6), denominator DECIMAL(38,6)) "
        "RETURNS DECIMAL(38,6) RETURN try_divide(numerator, denominator)"
    )


def timestamp_literal(value: dt.datetime | str) -> Column:
    """A timestamp without time zone, as a literal.

    A bare ``F.lit(datetime)`` is a zoned timestamp; going through the ISO text
    keeps the wall-clock value exact.
    """
    if isinstance(value, dt.datetime):
        value = value.isoformat(sep=" ")
    return F.lit(value).cast("timestamp_ntz")


# Open type-2 versions and "never" bounds use this timestamp.
FAR_FUTURE = dt.datetime(9999, 12, 31)
# High-water mark of an empty table.
EPOCH_FLOOR = dt.datetime(1900, 1, 1)
