"""Order and customer marts.

Lineage::

    stg_payments ──> order_payments (rollup) ──┐
    stg_orders ────> distinct orders ──────────┴─> fct_orders ──> dim_customers
                                                        └──────────> fct_customer_orders
    raw tables ──> customer_orders_legacy (older rules, kept for the audit)

Shuffle plan of the order fact: payments are de-duplicated (hash on the whole
row) and rolled up per order with map-side partial aggregation, so the house
account's standing order collapses before it moves.  Orders are de-duplicated
by id, which hash-partitions them on the join key of the rollup, so that join
adds no exchange.  The global ordering by id is one exchange of the orders, and
the two orderings of each customer's orders share another.  The global numbers come
first: they store the joined orders, which are not derived again, and are dense,
so a customer too large for one task is split evenly by
:func:`ledgerline.operators.sequence.ordered_prefixes` however ids are spread.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.sequence import Prefix, global_sequence, ordered_prefixes

CUSTOMER_ORDER_COLUMNS = [
    "order_id", "customer_id", "order_placed_at", "order_status", "total_amount_paid",
    "payment_finalized_date", "customer_first_name", "customer_last_name", "transaction_seq",
    "customer_sales_seq", "nvsr", "running_clv", "fdos",
]

def settled(status: Column | str = "payment_status") -> Column:
    """A payment that has not failed: status present and not exactly 'fail'.

    'FAIL' and 'pending' count as settled; a NULL status does not.
    """
    s = F.col(status) if isinstance(status, str) else status
    return s.isNotNull() & (s != F.lit("fail"))


def distinct_orders(stg_orders: DataFrame) -> DataFrame:
    """One row per order id.

    Rows that share an id are identical copies of one extract row, so keeping
    one per id equals ``distinct()`` while partitioning on the join key.
    """
    return stg_orders.dropDuplicates(["order_id"])


def order_payments(stg_payments: DataFrame, with_copies: bool = True) -> DataFrame:
    """Payment rollup per order (the incremental model's query).

    ``with_copies=False`` says that every payment is on one row already, which
    saves a shuffle.  Over distinct payments with an order id: total and latest date of settled
    payments, and the latest load time of all payments, failed ones included.
    An order whose payments all failed keeps a row with NULL total and date.
    """
    return rollup_of(payment_totals(stg_payments, with_copies))


def rollup_of(totals: DataFrame) -> DataFrame:
    """The rollup from :func:`payment_totals`."""
    return totals.filter(F.col("order_id").isNotNull()).drop("total_amount")


def payment_totals(stg_payments: DataFrame, with_copies: bool = True) -> DataFrame:
    """The rollup's columns, and the total over payments of every status; payments without an order have a row too."""
    ok = settled()
    return (
        (stg_payments.distinct() if with_copies else stg_payments)
        .groupBy("order_id")
        .agg(
            F.max(F.when(ok, F.col("payment_created_at"))).alias("payment_finalized_date"),
            F.sum(F.when(ok, F.col("payment_amount"))).cast("decimal(28,2)").alias("total_order_amount"),
            F.max("_batched_at").alias("_batched_at"),
            F.sum("payment_amount").cast("decimal(28,2)").alias("total_amount"),
        )
    )


def filtered_payment_totals(stg_payments: DataFrame) -> DataFrame:
    """Legacy totals: drop failed payments first, then total per order.

    An order whose payments all failed has no row at all.
    """
    return (
        stg_payments.distinct()
        .filter(F.col("order_id").isNotNull() & settled())
        .groupBy("order_id")
        .agg(
            F.max("payment_created_at").alias("payment_finalized_date"),
            F.sum("payment_amount").cast("decimal(28,2)").alias("total_amount_paid"),
        )
    )


def total_revenue(stg_payments: DataFrame) -> DataFrame:
    """One row: dollars over distinct payments whose status is exactly 'success'."""
    return (
        stg_payments.distinct()
        .filter(F.col("payment_status") == F.lit("success"))
        .agg(F.sum("payment_amount").cast("decimal(28,2)").alias("total_revenue"))
    )


def order_totals(stg_orders: DataFrame, payments_rollup: DataFrame) -> DataFrame:
    """Distinct orders with their payment total; NULL where nothing is paid."""
    return distinct_orders(stg_orders).join(payments_rollup, "order_id", "left").select(
        "order_id", "customer_id", "order_placed_at", "order_status",
        "total_order_amount", "payment_finalized_date",
    )


def add_order_sequences(orders: DataFrame) -> DataFrame:
    """The five sequence and lifetime-value columns of the order fact.

    transaction_seq: 1..N over all orders by id.  customer_sales_seq: 1..n in
    the customer by id.  In the customer's order by date (NULL last) then id:
    nvsr is 'new' for the first order, running_clv the running paid total
    (NULL before the first paid order), fdos the earliest date.  NULL
    customers form one customer.
    """
    x = ordered_prefixes(global_sequence(orders, ["order_id"], "transaction_seq"), [
        Prefix(["customer_id"], ["transaction_seq"], position="customer_sales_seq"),
        Prefix(
            ["customer_id"], ["order_placed_at", "transaction_seq"],
            position="__pos_by_date",
            running_sums={"running_clv": "total_order_amount"},
            group_mins={"fdos": "order_placed_at"},
        ),
    ])
    return x.select(
        "order_id", "customer_id", "order_placed_at", "order_status", "total_order_amount",
        "payment_finalized_date", "transaction_seq", "customer_sales_seq",
        F.when(F.col("__pos_by_date") == 1, F.lit("new")).otherwise(F.lit("return")).alias("nvsr"),
        "fdos",
        F.col("running_clv").cast("decimal(38,2)").alias("running_clv"),
    )


def add_first_orders(orders: DataFrame) -> DataFrame:
    """``nvsr`` and ``fdos`` of the order fact alone, for reports that need no sequence.

    A customer's first order (by date, NULL last, then id) is a grouped minimum, which
    combines before it moves; no rows are sorted.
    """
    place = F.struct(F.col("order_placed_at").isNull(), "order_placed_at", "order_id")
    first = orders.groupBy(F.struct("customer_id").alias("__customer")).agg(F.min(place)["order_id"].alias("__first"), F.min("order_placed_at").alias("fdos"))
    return orders.withColumn("__customer", F.struct("customer_id")).join(first, "__customer").select(
        *orders.columns, F.when(F.col("order_id") == F.col("__first"), "new").otherwise("return").alias("nvsr"), "fdos")


def fct_orders(stg_orders: DataFrame, payments_rollup: DataFrame) -> DataFrame:
    """Every order with its payment total and sequence columns."""
    return add_order_sequences(order_totals(stg_orders, payments_rollup))


def dim_customers(stg_customers: DataFrame, order_facts: DataFrame) -> DataFrame:
    """Every customer with first and last order date, order count and value.

    ``order_facts`` is the order fact or any relation with the same orders,
    customers, dates and totals.  Orders of a NULL or unknown customer count
    for nobody; a customer without orders has 0 orders and 0 value.
    """
    stats = (
        order_facts.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.min("order_placed_at").alias("first_order_date"),
            F.max("order_placed_at").alias("most_recent_order_date"),
            F.count(F.lit(1)).alias("number_of_orders"),
            F.sum("total_order_amount").alias("lifetime_value"),
        )
    )
    return stg_customers.join(stats, "customer_id", "left").select(
        "customer_id", "customer_first_name", "customer_last_name", "first_order_date",
        "most_recent_order_date",
        F.coalesce(F.col("number_of_orders"), F.lit(0)).cast("long").alias("number_of_orders"),
        F.coalesce(F.col("lifetime_value"), F.lit(0)).cast("decimal(38,2)").alias("lifetime_value"),
    )


def fct_customer_orders(order_facts: DataFrame, customers: DataFrame) -> DataFrame:
    """The order fact with customer names.

    ``customers`` is the customer dimension or the staged customers (the
    dimension's names are the staged names).  An order of a NULL or unknown
    customer keeps its row with NULL names.
    """
    names = customers.select("customer_id", "customer_first_name", "customer_last_name")
    return (
        order_facts.join(names, "customer_id", "left")
        .withColumnRenamed("total_order_amount", "total_amount_paid")
        .select(*CUSTOMER_ORDER_COLUMNS)
    )


def legacy_order_rows(raw_customers: DataFrame, raw_orders: DataFrame, raw_payments: DataFrame) -> DataFrame:
    """The rows of the legacy query before its sequence and lifetime-value columns, which add and drop none."""
    from ledgerline.plans.staging import stg_payments

    orders = raw_orders.dropDuplicates(["id"]).select(
        F.col("id").alias("order_id"), F.col("user_id").alias("customer_id"),
        F.col("order_date").alias("order_placed_at"), F.col("status").alias("order_status"),
    )
    paid = filtered_payment_totals(stg_payments(raw_payments))
    customers = raw_customers.select(
        F.col("id").alias("customer_id"),
        F.col("first_name").alias("customer_first_name"),
        F.col("last_name").alias("customer_last_name"),
        F.lit(True).alias("__known"),
    )
    return orders.join(paid, "order_id", "left").join(customers, "customer_id", "left")


def customer_orders_legacy(raw_customers: DataFrame, raw_orders: DataFrame,
                           raw_payments: DataFrame) -> DataFrame:
    """The legacy customer-order query, with its own rules.

    Totals come from :func:`filtered_payment_totals`.  fdos is the customer's
    earliest order date, but only for customers present in the customer
    table.  Every order on that first date is 'new'.  running_clv accumulates
    by order id alone and is NULL for a NULL customer.
    """
    x = legacy_order_rows(raw_customers, raw_orders, raw_payments)
    x = ordered_prefixes(global_sequence(x, ["order_id"], "transaction_seq"), [
        Prefix(
            ["customer_id"], ["transaction_seq"],
            position="customer_sales_seq",
            running_sums={"__clv": "total_amount_paid"},
            group_mins={"__first_date": "order_placed_at"},
        ),
    ])
    fdos = F.when(F.col("__known"), F.col("__first_date"))
    return x.select(
        "order_id", "customer_id", "order_placed_at", "order_status", "total_amount_paid",
        "payment_finalized_date", "customer_first_name", "customer_last_name",
        "transaction_seq", "customer_sales_seq",
        F.when(F.col("order_placed_at") == fdos, F.lit("new")).otherwise(F.lit("return")).alias("nvsr"),
        F.when(F.col("customer_id").isNotNull(), F.col("__clv")).cast("decimal(38,2)").alias("running_clv"),
        fdos.alias("fdos"),
    )


def customer_order_counts(raw_customers: DataFrame, raw_orders: DataFrame) -> DataFrame:
    """Per customer: distinct orders, first and latest order date; 0 and NULL without orders."""
    stats = (
        raw_orders.filter(F.col("user_id").isNotNull())
        .groupBy(F.col("user_id").alias("customer_id"))
        .agg(
            F.count_distinct("id").alias("number_of_orders"),
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("most_recent_order_date"),
        )
    )
    return raw_customers.select(F.col("id").alias("customer_id")).join(
        stats, "customer_id", "left"
    ).select(
        "customer_id",
        F.coalesce(F.col("number_of_orders"), F.lit(0)).cast("long").alias("number_of_orders"),
        "first_order_date", "most_recent_order_date",
    )
