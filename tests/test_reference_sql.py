"""Each job against the plain SQL kept beside it, run on DuckDB.

The SQL states what a job returns over the raw tables; the job computes it
with Spark.  Both run on the smallest scale and on the folder of odd rows
(NULLs, repeated rows, repeated keys).
"""

import pytest

from ledgerline.plans import queries as q
from ledgerline.plans.reference import available, reference_sql
from tests.oracle import assert_same_rows, duckdb_rows, spark_rows

# Jobs whose reference SQL carries another name.
SQL_NAME = {
    "build_marts": "fct_customer_orders",
    "int_order_payments": "order_payments",
}

JOBS = sorted(name for name in set(available()) | set(SQL_NAME) if hasattr(q, name))


def test_every_reference_has_a_job():
    names = {SQL_NAME.get(j, j) for j in JOBS}
    assert set(available()) <= names


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("job", JOBS)
def test_job_matches_reference(spark, request, folder, job):
    data = request.getfixturevalue(folder)
    actual = spark_rows(getattr(q, job)(spark, data))
    expected = duckdb_rows(reference_sql(SQL_NAME.get(job, job)), data)
    assert_same_rows(actual, expected, job)


# Jobs built on ordered sequences, rerun with tiny segments so that every
# customer with a few orders, and the global sequence, take the split path.
SEQUENCE_JOBS = ["fct_orders", "fct_customer_orders", "customer_orders_legacy", "transaction_seq",
                 "legacy_running_clv", "scd2_time_in_status"]
