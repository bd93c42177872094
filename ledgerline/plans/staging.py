"""Staging: rename raw columns row for row; values stay as stored."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.money import cents_to_dollars


def stg_customers(raw_customers: DataFrame) -> DataFrame:
    return raw_customers.select(
        F.col("id").alias("customer_id"),
        F.col("first_name").alias("customer_first_name"),
        F.col("last_name").alias("customer_last_name"),
    )


def stg_orders(raw_orders: DataFrame) -> DataFrame:
    return raw_orders.select(
        F.col("id").alias("order_id"),
        F.col("user_id").alias("customer_id"),
        F.col("order_date").alias("order_placed_at"),
        F.col("status").alias("order_status"),
        F.col("_etl_loaded_at"),
    )


def stg_payments(raw_payments: DataFrame) -> DataFrame:
    """Payments in dollars; failed payments are kept."""
    return raw_payments.select(
        F.col("orderid").alias("order_id"),
        F.col("id").alias("payment_id"),
        F.col("paymentmethod").alias("payment_method"),
        F.col("status").alias("payment_status"),
        cents_to_dollars("amount").alias("payment_amount"),
        F.col("created").alias("payment_created_at"),
        F.col("_batched_at"),
    )
