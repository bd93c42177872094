"""Reports on the order fact, the stored order history and the site's events."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.scalars import register_safe_divide
from ledgerline.operators.merge import latest_per_key


def month_of(day: str) -> Column:
    return F.trunc(day, "month")


def monthly_sales(order_facts: DataFrame) -> DataFrame:
    """Orders, revenue, average order value and growth of every month, those without orders included."""
    register_safe_divide(order_facts.sparkSession)
    dated = order_facts.where("order_placed_at is not null").withColumn("month", month_of("order_placed_at"))
    sums = dated.groupBy("month").agg(
        F.count_if(F.col("nvsr") == "new").alias("new_orders"), F.count_if(F.col("nvsr") == "return").alias("return_orders"),
        F.sum("total_order_amount").alias("revenue"))
    months = sums.agg(F.min("month").alias("a"), F.max("month").alias("b")).where("a is not null").select(
        F.explode(F.sequence("a", "b", F.expr("interval 1 month"))).alias("month"))
    none = F.lit(0)
    filled = months.join(sums, "month", "left").select(
        "month", F.coalesce("new_orders", none).cast("long").alias("new_orders"), F.coalesce("return_orders", none).cast("long").alias("return_orders"),
        F.coalesce("revenue", none).cast("decimal(38,2)").alias("revenue"))
    # One row a month: a century is 1,200 rows.
    before = filled.withColumn("before", F.lag("revenue").over(Window.orderBy("month")))
    return before.selectExpr("month", "new_orders", "return_orders", "revenue",
                             "safe_divide(revenue, new_orders + return_orders) as average_order_value",
                             "safe_divide(revenue - before, before) as revenue_growth")


def customer_cohorts(order_facts: DataFrame, employees: DataFrame) -> DataFrame:
    """How many customers of each first-order month order again in later months, and what they spend."""
    staff = employees.where("customer_id is not null").select("customer_id").distinct()
    orders = order_facts.where("customer_id is not null and order_placed_at is not null").join(staff, "customer_id", "left_anti").select(
        "customer_id", "total_order_amount", month_of("fdos").alias("cohort_month"), month_of("order_placed_at").alias("month"))
    since = F.months_between("month", "cohort_month").cast("long")
    # First one row for each customer and month, so a busy account is summed up before it moves.
    active = orders.groupBy("cohort_month", since.alias("months_since"), "customer_id").agg(
        F.count("*").alias("n"), F.sum("total_order_amount").alias("paid"))
    cells = active.groupBy("cohort_month", "months_since").agg(
        F.count("*").alias("active_customers"), F.sum("n").alias("n_orders"),
        F.coalesce(F.sum("paid"), F.lit(0)).cast("decimal(38,2)").alias("revenue"))
    # Every customer is active in the month of the first order.
    sizes = cells.where("months_since = 0").select("cohort_month", F.col("active_customers").alias("cohort_size"))
    share = F.round(F.col("active_customers").cast("decimal(20,0)") / F.col("cohort_size").cast("decimal(20,0)"), 6).cast("decimal(38,6)")
    return cells.join(sizes, "cohort_month").select(
        "cohort_month", "months_since", "cohort_size", "active_customers", "n_orders", "revenue", share.alias("retention"))


def order_status_daily(history: DataFrame) -> DataFrame:
    """How many versions of each status were in force at the end of each day.

    Every version adds one on the first day whose closing midnight it reaches and takes it away
    when it ends, so the counts are running sums over days, not a join of days and versions.
    """
    closing = lambda at: F.when(at == F.date_trunc("day", at).cast("timestamp_ntz"), F.date_sub(at.cast("date"), 1)).otherwise(at.cast("date"))
    first, last = closing(F.col("valid_from")), closing(F.col("valid_to"))
    changes = history.select("status", F.inline(F.array(F.struct(first.alias("day"), F.lit(1).alias("n")), F.struct(last.alias("day"), F.lit(-1).alias("n")))))
    first_day, last_day = history.agg(F.min(F.col("valid_from").cast("date")), F.max(F.col("valid_from").cast("date"))).first()
    # A version that opens at the first day's own midnight counts from that day on.
    changes = changes.select("status", F.greatest("day", F.lit(first_day).cast("date")).alias("day"), "n")
    sums = changes.groupBy("status", "day").agg(F.sum("n").alias("n"))
    days = F.sequence(F.lit(first_day).cast("date"), F.lit(last_day).cast("date"))
    grid = history.select("status").distinct().select("status", F.explode(days).alias("day"))
    running = Window.partitionBy("status").orderBy("day")
    return grid.join(sums, ["status", "day"], "left").select("day", "status", F.coalesce(F.sum("n").over(running), F.lit(0)).cast("long").alias("n_orders"))


#: Steps of the checkout funnel after the product view, with the event that reaches each.
FUNNEL_STEPS = {"carted": "add_to_cart", "checked_out": "checkout_started", "ordered": "order_placed", "paid": "payment_submitted"}
FUNNEL_DAYS = 7


def checkout_funnel(events: DataFrame) -> DataFrame:
    """How many customers who viewed a product in a week reached each later step within seven days.

    The latest delivery of every event counts.  A customer enters a week (Monday to Sunday) with
    their first product view in it, and takes each step at its first event at or after the one
    before.  Such an event lies in the week of the view or the next, so every event is dealt to
    these two weeks and the steps are joins by customer and week, not ranges of time.
    """
    columns = ["id", "customer_id", "event_type", "occurred_at", "_loaded_at"]
    latest = latest_per_key(events.select(*columns), "id", ["_loaded_at"]).where("customer_id is not null")
    week = F.trunc(F.col("occurred_at").cast("date"), "week")
    key = ["customer_id", "week"]
    reached = latest.where(F.col("event_type") == "product_view").groupBy("customer_id", week.alias("week")).agg(
        F.min("occurred_at").alias("viewed"))
    before = "viewed"
    for step, event in FUNNEL_STEPS.items():
        happened = latest.where(F.col("event_type") == event).select(
            F.col("customer_id").alias("__customer"), F.explode(F.array(week, F.date_sub(week, 7))).alias("__week"), F.col("occurred_at").alias("__at"))
        in_time = (F.col("__at") >= F.col(before)) & (F.col("__at") < F.col("viewed") + F.expr(f"interval {24 * FUNNEL_DAYS} hours"))
        same = (F.col("customer_id") == F.col("__customer")) & (F.col("week") == F.col("__week"))
        # Steps reached so far are equal on all rows of a customer's week.
        so_far = [F.min(c).alias(c) for c in reached.columns if c not in key]
        reached = reached.join(happened, same & in_time, "left").groupBy(*key).agg(*so_far, F.min("__at").alias(step))
        before = step
    return reached.groupBy("week").agg(*[F.count(step).alias(step) for step in ["viewed", *FUNNEL_STEPS]])


def customer_order_forecast(orders: DataFrame, start: dt.date, years: int = 5) -> DataFrame:
    """How many orders each customer is expected to place in the year from ``start``.

    A line through the customers, fitted a year earlier: what they ordered in the last known year
    against their yearly average of the ``years`` before.  The same line then takes the average of
    the latest years forward.  Orders from ``start`` on are not read.  Without customers to learn
    from, or when all of them are alike, the average itself is the forecast.
    """
    known = orders.where((F.col("order_date") < F.lit(start)) & F.col("user_id").isNotNull()).dropDuplicates(["id"])
    learned_at = F.add_months(F.lit(start), -12)

    def yearly(until: Column) -> Column:
        day = F.col("order_date")
        return F.count_if((day < until) & (day >= F.add_months(until, -12 * years))) / F.lit(float(years))

    past = known.groupBy(F.col("user_id").alias("customer_id")).agg(
        F.count("*").alias("past_orders"), yearly(F.lit(start)).alias("rate"), yearly(learned_at).alias("rate_before"),
        F.count_if(F.col("order_date") >= learned_at).cast("double").alias("last_year"), F.min("order_date").alias("first_order"))
    line = past.where(F.col("first_order") < learned_at).agg(F.struct(
        F.regr_slope("last_year", "rate_before").alias("slope"), F.regr_intercept("last_year", "rate_before").alias("base")).alias("line")).scalar()
    fitted = past.withColumn("line", line)
    expected = F.coalesce(F.col("line.slope") * F.col("rate") + F.col("line.base"), "rate")
    return fitted.select("customer_id", "past_orders", F.greatest(expected, F.lit(0.0)).alias("expected_orders"))
