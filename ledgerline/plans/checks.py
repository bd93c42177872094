"""The shop's declared checks and the suites that report them.

Failure counts follow the usual meaning of each test: ``unique`` counts
values found on more than one row, ``not_null`` counts rows with a NULL,
``accepted_values`` and ``relationships`` count offending rows.  Row-level
counts on one table (not-null and accepted values) share a single
aggregation over that table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.operators import quality
from ledgerline.plans.marts import payment_totals
from ledgerline.plans.staging import stg_payments

ORDER_STATUSES = ("placed", "shipped", "completed", "return_pending", "returned")
NVSR_VALUES = ("new", "return")


@dataclass
class TableChecks:
    """The checks declared on one relation."""

    name: str
    rows: DataFrame
    unique: Sequence[str] = ()
    not_null: Sequence[str] = ()
    accepted_values: Mapping[str, Sequence[str]] = field(default_factory=dict)
    relationships: Mapping[str, tuple[DataFrame, str]] = field(default_factory=dict)
    #: Further checks: column and name of each, with the rows that violate it.
    violations: Mapping[tuple[str, str], DataFrame] = field(default_factory=dict)

    def failure_counts(self) -> DataFrame:
        """``relation_name, column_name, check_name, failures`` for every check on this relation."""
        def named(column: str, check: str, failures: Column) -> list[Column]:
            return [F.lit(self.name).alias("relation_name"), F.lit(column).alias("column_name"),
                    F.lit(check).alias("check_name"), failures.cast("long").alias("failures")]

        def counted(rows: DataFrame, column: str, check: str) -> DataFrame:
            return rows.agg(F.count(F.lit(1)).alias("n")).select(*named(column, check, F.col("n")))

        row_level = [(c, "not_null", F.col(c).isNull()) for c in self.not_null]
        row_level += [(c, "accepted_values", F.col(c).isNotNull() & ~F.col(c).isin(list(values)))
                      for c, values in self.accepted_values.items()]
        parts = []
        if row_level:
            totals = self.rows.agg(*[F.count_if(bad).alias(f"__f{i}") for i, (_, _, bad) in enumerate(row_level)])
            parts.append(totals.select(F.inline(F.array(*[
                F.struct(*named(c, check, F.col(f"__f{i}"))) for i, (c, check, _) in enumerate(row_level)]))))
        parts += [counted(quality.check_unique(self.rows, c), c, "unique") for c in self.unique]
        for c, (parent, parent_field) in self.relationships.items():
            orphans = quality.check_relationships(self.rows, c, parent, parent_field)
            parts.append(quality.sum_column(orphans, "n_records").select(*named(c, "relationships", F.col("failures"))))
        parts += [counted(rows, c, check) for (c, check), rows in self.violations.items()]
        return reduce(DataFrame.unionByName, parts)


def check_report(suites: Sequence[TableChecks]) -> DataFrame:
    """All failure counts of several relations, graded (error when above 0)."""
    counts = reduce(DataFrame.unionByName, [s.failure_counts() for s in suites])
    return counts.withColumn(
        "status", F.when(F.col("failures") > 0, F.lit("error")).otherwise(F.lit("pass"))
    )


def report_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Which checks got better or worse from one report to another; every check has a row.

    A check that only one report has counts NULL failures in the other, which compare as none.
    """
    key = ["relation_name", "column_name", "check_name"]
    old = before.select(*key, F.col("failures").alias("failures_before"))
    new = after.select(*key, F.col("failures").alias("failures_after"))
    rise = F.coalesce("failures_after", F.lit(0)) - F.coalesce("failures_before", F.lit(0))
    change = F.when(rise > 0, "worse").when(rise < 0, "better").otherwise("same")
    return old.join(new, key, "full").select(*key, "failures_before", "failures_after", change.alias("change"))


def mart_checks(customers: DataFrame, employees: DataFrame, stg_customers: DataFrame, stg_orders: DataFrame,
                staged_payments: DataFrame, order_payments: DataFrame, fct_orders: DataFrame,
                dim_customers: DataFrame, fct_customer_orders: DataFrame, negative_totals: DataFrame) -> list[TableChecks]:
    """The checks declared on the raw customers, the staff seed, the staged tables and the marts.

    ``negative_totals`` are the orders that :func:`payment_total_violations` finds in the staged payments.
    """
    fact_not_null = ["order_id", "customer_id", "order_placed_at", "transaction_seq",
                     "customer_sales_seq", "nvsr", "fdos"]
    fact_values = {"order_status": ORDER_STATUSES, "nvsr": NVSR_VALUES}
    known_customer = {"customer_id": (stg_customers, "customer_id")}
    return [
        TableChecks("shop_customers", customers, unique=["id"], not_null=["id"]),
        TableChecks("employees", employees, unique=employees.columns, not_null=employees.columns,
                    relationships=known_customer),
        TableChecks("stg_customers", stg_customers, unique=["customer_id"], not_null=["customer_id"]),
        TableChecks("stg_orders", stg_orders, unique=["order_id"], not_null=["order_id"],
                    accepted_values={"order_status": ORDER_STATUSES}, relationships=known_customer),
        TableChecks("stg_payments", staged_payments, unique=["payment_id"], not_null=["payment_id"],
                    violations={("payment_amount", "payment_total"): negative_totals}),
        TableChecks("int_order_payments", order_payments, unique=["order_id"],
                    not_null=["order_id", "_batched_at"]),
        TableChecks("dim_customers", dim_customers, unique=["customer_id"],
                    not_null=["customer_id", "number_of_orders", "lifetime_value"]),
        TableChecks("fct_orders", fct_orders, unique=["order_id", "transaction_seq"],
                    not_null=fact_not_null, accepted_values=fact_values, relationships=known_customer),
        TableChecks("fct_customer_orders", fct_customer_orders, unique=["order_id", "transaction_seq"],
                    not_null=fact_not_null, accepted_values=fact_values,
                    relationships={"customer_id": (dim_customers, "customer_id")}),
    ]


def employee_checks(employees: DataFrame, customers: DataFrame) -> DataFrame:
    """The seed's seven declared checks: ``check_name, failures``."""
    columns = ["employee_id", "email", "customer_id"]
    suite = TableChecks("employees", employees, unique=columns, not_null=columns,
                        relationships={"customer_id": (customers, "id")})
    return suite.failure_counts().select(F.concat_ws("_", "check_name", "column_name").alias("check_name"), "failures")


def source_suite(orders: DataFrame, customers: DataFrame, payments: DataFrame) -> DataFrame:
    """The graded source suite: ``check_name, failures, status``."""
    checks = [
        quality.Check("unique_orders_id", quality.count_rows(quality.check_unique(orders, "id"))),
        quality.Check("not_null_orders_user_id",
                      quality.count_rows(quality.check_not_null(orders, "user_id")), severity="warn"),
        quality.Check("accepted_values_orders_status",
                      quality.sum_column(quality.check_accepted_values(orders, "status", ORDER_STATUSES),
                                         "n_records"),
                      severity="error", error_if="> 100", warn_if="> 0"),
        quality.Check("relationships_orders_user_id",
                      quality.sum_column(quality.check_relationships(orders, "user_id", customers, "id"),
                                         "n_records")),
        quality.Check("unique_payments_id", quality.count_rows(quality.check_unique(payments, "id"))),
        quality.Check("payment_total_not_negative",
                      quality.count_rows(payment_total_violations(stg_payments(payments)))),
    ]
    return quality.run_checks(checks)


def payment_total_violations(staged_payments: DataFrame, with_copies: bool = True) -> DataFrame:
    """Orders whose payments (every status, copies counted once) add up to less than zero dollars."""
    return negative_totals(payment_totals(staged_payments, with_copies))


def negative_totals(totals: DataFrame) -> DataFrame:
    """The rows of :func:`ledgerline.plans.marts.payment_totals` below zero dollars."""
    return totals.select("order_id", "total_amount").filter(F.col("total_amount") < 0)
