"""Data-quality checks that return violating rows, and suites that grade them.

A check passes when it returns no rows.  Counting checks aggregate before any
shuffle (map-side partial counts), so a value carried by a third of all rows
costs one partial row per task, not one task holding the third.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.scalars import timestamp_literal

# Leading white space: Unicode White_Space, i.e. the separator categories
# (Zs, Zl, Zp) plus tab, line feed, vertical tab, form feed, carriage return
# and next line.
LEADING_SPACE_PATTERN = r"^[\p{Z}\t\n\x0B\f\r\x{85}]"


def check_unique(df: DataFrame, column: str, count_name: str = "n_records") -> DataFrame:
    """Non-NULL values found on more than one row, with their row counts."""
    return (
        df.filter(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias(count_name))
        .filter(F.col(count_name) > 1)
    )


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is NULL, as stored."""
    return df.filter(F.col(column).isNull())


def check_accepted_values(df: DataFrame, column: str, values: Sequence[str],
                          count_name: str = "n_records") -> DataFrame:
    """Non-NULL values outside ``values`` (exact comparison), with row counts."""
    return (
        df.filter(F.col(column).isNotNull() & ~F.col(column).isin(list(values)))
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias(count_name))
    )


def check_relationships(df: DataFrame, column: str, parent: DataFrame, field: str,
                        count_name: str = "n_records") -> DataFrame:
    """Non-NULL foreign keys with no parent row, with the rows carrying each.

    Child values are counted first, so only distinct values meet the parent
    in the anti join.
    """
    values = (
        df.filter(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias(count_name))
    )
    parents = parent.select(F.col(field).alias(column)).filter(F.col(column).isNotNull())
    return values.join(parents, column, "left_anti")


def check_no_leading_space(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` starts with white space; NULL passes."""
    return df.filter(F.col(column).rlike(LEADING_SPACE_PATTERN))


# Grading ------------------------------------------------------------------

_COMPARISONS = {
    ">": lambda c, v: c > v, ">=": lambda c, v: c >= v, "<": lambda c, v: c < v,
    "<=": lambda c, v: c <= v, "=": lambda c, v: c == v, "==": lambda c, v: c == v,
    "!=": lambda c, v: c != v, "<>": lambda c, v: c != v,
}


def _threshold(expr: str, failures: Column) -> Column:
    """A threshold such as ``'> 100'`` applied to the failure count."""
    parts = expr.split()
    if len(parts) != 2 or parts[0] not in _COMPARISONS:
        raise ValueError(f"threshold must look like '> 0', got {expr!r}")
    return _COMPARISONS[parts[0]](failures, int(parts[1]))


@dataclass(frozen=True)
class Check:
    """A named failure count with its severity and thresholds.

    ``failures`` is a one-row DataFrame with a single numeric column.  The
    status is 'error' when severity is 'error' and ``error_if`` holds, else
    'warn' when ``warn_if`` holds, else 'pass'.
    """

    name: str
    failures: DataFrame
    severity: str = "error"
    warn_if: str = "> 0"
    error_if: str = "> 0"


def count_rows(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("failures"))


def sum_column(df: DataFrame, column: str) -> DataFrame:
    return df.agg(F.coalesce(F.sum(column), F.lit(0)).alias("failures"))


def run_checks(checks: Iterable[Check]) -> DataFrame:
    """One row per check: ``check_name, failures, status``."""
    parts = []
    for check in checks:
        if check.severity not in ("error", "warn"):
            raise ValueError("severity must be 'error' or 'warn'")
        failures = F.col("failures").cast("long")
        status = (
            F.when(F.lit(check.severity == "error") & _threshold(check.error_if, failures), F.lit("error"))
            .when(_threshold(check.warn_if, failures), F.lit("warn"))
            .otherwise(F.lit("pass"))
        )
        parts.append(
            check.failures.select(F.col(check.failures.columns[0]).cast("long").alias("failures")).select(
                F.lit(check.name).alias("check_name"), failures.alias("failures"), status.alias("status")
            )
        )
    if not parts:
        raise ValueError("no checks given")
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


# Freshness ----------------------------------------------------------------

@dataclass(frozen=True)
class FreshnessRule:
    """A source, its load-time column and its age limits."""

    source_name: str
    rows: DataFrame
    loaded_at: str
    warn_after: dt.timedelta
    error_after: dt.timedelta


def freshness(rules: Iterable[FreshnessRule], now: dt.datetime) -> DataFrame:
    """``source_name, max_loaded_at, age_seconds, status`` per source.

    The age is ``now`` minus the newest non-NULL load time in whole seconds,
    rounded down.  A limit trips only when the age exceeds it.  A source with
    no load time at all is an error.
    """
    now_lit = timestamp_literal(now)
    parts = []
    for rule in rules:
        newest = rule.rows.agg(F.max(rule.loaded_at).cast("timestamp_ntz").alias("max_loaded_at"))
        # Wall-clock times are subtracted as they are: a session's time zone must not stretch an age.
        age = F.floor((now_lit - F.col("max_loaded_at")).cast("interval second").cast("decimal(18,6)")).cast("long")
        warn_s = int(rule.warn_after.total_seconds())
        error_s = int(rule.error_after.total_seconds())
        parts.append(
            newest.select(
                F.lit(rule.source_name).alias("source_name"),
                "max_loaded_at",
                age.alias("age_seconds"),
            ).withColumn(
                "status",
                F.when(F.col("age_seconds").isNull(), F.lit("error"))
                .when(F.col("age_seconds") > error_s, F.lit("error"))
                .when(F.col("age_seconds") > warn_s, F.lit("warn"))
                .otherwise(F.lit("pass")),
            )
        )
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result
