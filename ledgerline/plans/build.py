"""The daily and the nightly build: payment rollup, facts, dimension, checks.

Staging is published as views, recomputed on each read.  The rollup and the
marts are written as tables, each read back from storage by the models that
use it: the order fact feeds both the dimension and the final fact, and is
computed once.  Windowed facts are rebuilt in full every run.  Checks are
reported as a table of failure counts; a failing check removes no rows.  Reports go to a folder
that the caller may name, one version for each build, so later builds can be compared with them.

:func:`build_marts` computes everything from the raw tables.
:func:`nightly_build` continues from the tables of the run before.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ledgerline.plans import checks, incremental, marts, snapshots, staging
from ledgerline.sources.schemas import EMPLOYEES
from ledgerline.sources.seeds import load_seed
from ledgerline.sources.store import BucketTable, HistoryTable, VersionedTable, materialize_table, materialize_view
from ledgerline.sources.tables import Sources

TABLES = ("payments", "employees", "order_history", "int_order_payments", "fct_orders", "dim_customers",
          "fct_customer_orders", "check_results")

# Tables that nightly changes are merged into, with their keys.
MERGED = {"payments": "id", "int_order_payments": "order_id"}


@dataclass
class BuildResult:
    fct_customer_orders: DataFrame
    check_report: DataFrame
    tables: dict[str, VersionedTable]


def build_tables(spark: SparkSession, folder: str, report_dir: str | None = None) -> dict[str, VersionedTable]:
    """The tables that builds into ``folder`` read and write; check reports lie in ``report_dir`` if it is given."""
    folder = folder.rstrip("/")
    tables = {name: VersionedTable(spark, f"{folder}/{name}") for name in TABLES}
    tables["check_results"] = VersionedTable(spark, report_dir or f"{folder}/check_results")
    tables["order_history"] = HistoryTable(spark, f"{folder}/order_history")
    return tables | {name: BucketTable(spark, f"{folder}/{name}", key) for name, key in MERGED.items()}


def _publish(sources: Sources, payments: DataFrame, rollup: DataFrame, employees: DataFrame,
             tables: dict[str, VersionedTable], negative_totals: DataFrame) -> BuildResult:
    """Write the facts and the dimension over a stored rollup, then check every relation as written."""
    stg_c = materialize_view(staging.stg_customers(sources.customers), "stg_customers")
    stg_o = materialize_view(staging.stg_orders(sources.orders), "stg_orders")
    stg_p = materialize_view(staging.stg_payments(payments), "stg_payments")
    fct_orders = materialize_table(marts.fct_orders(stg_o, rollup), tables["fct_orders"])
    dim = materialize_table(marts.dim_customers(stg_c, fct_orders), tables["dim_customers"])
    final = materialize_table(marts.fct_customer_orders(fct_orders, dim), tables["fct_customer_orders"])
    suites = checks.mart_checks(sources.customers, employees, stg_c, stg_o, stg_p, rollup, fct_orders, dim, final, negative_totals)
    report = materialize_table(checks.check_report(suites), tables["check_results"])
    return BuildResult(fct_customer_orders=final, check_report=report, tables=tables)


def build_marts(spark: SparkSession, sources: Sources, out_dir: str, report_dir: str | None = None) -> BuildResult:
    """Run the whole build into ``out_dir`` and return the final fact and the report."""
    tables = build_tables(spark, out_dir, report_dir)
    # Stored once for the rollup and the check of totals, as copies of payments are costly to find.
    totals = incremental.stage(marts.payment_totals(staging.stg_payments(sources.payments)))
    rollup = materialize_table(marts.rollup_of(totals), tables["int_order_payments"])
    return _publish(sources, sources.payments, rollup, sources.employees, tables, checks.negative_totals(totals))


def update_marts(sources: Sources, tables: dict[str, VersionedTable], employees: DataFrame) -> BuildResult:
    """Take the payment change feed into the tables of an earlier build, then rebuild and check the marts.

    The feed is merged into the stored payments (the extract, on the first night) and the orders it
    touched into the stored rollup.
    """
    payments = incremental.take_in_payments(tables["payments"], sources.payment_updates, sources.payments)
    rollup = incremental.run_payment_rollup(tables["int_order_payments"], payments)
    negative_totals = checks.payment_total_violations(staging.stg_payments(payments), with_copies=False)
    return _publish(sources, payments, rollup, employees, tables, negative_totals)


def nightly_build(spark: SparkSession, sources: Sources, folder: str, staff_csv: str, now: dt.datetime,
                  report_dir: str | None = None) -> BuildResult:
    """One night's run on the tables stored in ``folder``; running it again changes nothing.

    Snapshots orders into the stored history, reloads the staff seed from ``staff_csv`` and updates
    the marts (:func:`update_marts`).
    """
    tables = build_tables(spark, folder, report_dir)
    snapshots.run_order_snapshot(tables["order_history"], sources.orders, now)
    return update_marts(sources, tables, load_seed(spark, staff_csv, EMPLOYEES, tables["employees"]))


def latest_report_changes(spark: SparkSession, report_dir: str) -> DataFrame:
    """The newest check report in ``report_dir`` compared with the one before it."""
    reports = VersionedTable(spark, report_dir)
    stored = reports.versions()
    if len(stored) < 2:
        raise ValueError(f"{report_dir} holds {len(stored)} check reports; two are needed to compare")
    before, after = stored[-2:]
    return checks.report_changes(reports.read(before), reports.read(after))
