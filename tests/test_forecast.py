"""The order forecast against what customers did in the year it could not see."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerline.plans import queries as q
from ledgerline.plans.reports import customer_order_forecast
from ledgerline.sources.tables import Sources

START = dt.date(2025, 1, 1)


def test_forecast_beats_last_years_count(spark, sf01):
    orders = Sources(spark, sf01).orders.dropDuplicates(["id"]).groupBy(F.col("user_id").alias("customer_id")).agg(
        F.count_if(F.year("order_date") == 2025).alias("placed"), F.count_if(F.year("order_date") == 2024).alias("before"))
    rows = q.customer_order_forecast(spark, sf01).join(orders, "customer_id").collect()
    error = sum((r.expected_orders - r.placed) ** 2 for r in rows)
    assert error <= 0.9 * sum((r.before - r.placed) ** 2 for r in rows)


def test_later_orders_change_nothing(spark, odd):
    orders = Sources(spark, odd).orders
    seen = sorted(map(tuple, customer_order_forecast(orders, START).collect()))
    blind = sorted(map(tuple, customer_order_forecast(orders.where(F.col("order_date") < F.lit(START)), START).collect()))
    assert [r[:2] for r in seen] == [r[:2] for r in blind]
    assert [r[2] for r in seen] == pytest.approx([r[2] for r in blind]) and all(r[2] >= 0 for r in seen)


def test_one_customer_keeps_the_average(spark):
    rows = [(i, 1, dt.date(2020 + i, 3, 1)) for i in range(5)] + [(4, 1, dt.date(2024, 3, 1)), (9, None, START), (10, 2, None)]
    orders = spark.createDataFrame(rows, "id long, user_id long, order_date date")
    assert [tuple(r) for r in customer_order_forecast(orders, START).collect()] == [(1, 5, 1.0)]
    assert customer_order_forecast(orders.limit(0), START).count() == 0
