"""Order cadence and lifetime value of each customer.

Lines are pre-aggregated per order before joining to orders, and orders per customer before joining
to the customer master, so both joins are one-to-one regardless of order or customer size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfpulse.functions.cadence import (
    interval_bucket,
    mean_order_interval,
    order_summary_aggs,
    yearly_frequency,
)
from shelfpulse.functions.dates import order_date
from shelfpulse.functions.numbers import as_double, line_net_amount

METRIC_COLUMNS = (
    "avg_days_between_orders",
    "purchase_freq_per_year",
    "lifetime_value",
    "interval_bucket",
)


def order_totals(lines: DataFrame) -> DataFrame:
    """Return ``o_orderkey, line_count, net`` for every order key that has lines."""
    return lines.groupBy(F.col("l_orderkey").alias("o_orderkey")).agg(
        F.count("*").alias("line_count"), F.sum(line_net_amount()).alias("net")
    )


def orders_with_totals(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Add ``line_count`` and ``net`` to each order; both are null for orders without lines."""
    return orders.join(order_totals(lines), "o_orderkey", "left")


def dated_orders(orders: DataFrame) -> DataFrame:
    """Filter to orders with a non-null customer key and order date."""
    return orders.filter(
        F.col("o_custkey").isNotNull() & F.col("o_orderdate").isNotNull()
    )


def join_known_customers(
    df: DataFrame, customers: DataFrame, *attributes: str
) -> DataFrame:
    """Inner join to ``customers``, adding ``attributes``; ``o_custkey`` becomes ``c_custkey``."""
    # An inner join stays after the aggregate; a semi join would be pushed down to the raw orders.
    renamed_df = df.withColumnRenamed("o_custkey", "c_custkey")
    return renamed_df.join(customers.select("c_custkey", *attributes), "c_custkey")


def customer_activity(
    orders: DataFrame, lines: DataFrame, customers: DataFrame, *attributes: str
) -> DataFrame:
    """Aggregate orders per known customer: order summary, ``line_count`` and exact ``net``."""
    per_customer = orders_with_totals(orders, lines).groupBy("o_custkey")
    activity = per_customer.agg(
        *order_summary_aggs(order_date()),
        F.sum("line_count").alias("line_count"),
        F.sum("net").alias("net"),
    )
    return join_known_customers(activity, customers, *attributes)


def compute_metrics_from_activity(activity: DataFrame) -> DataFrame:
    """Return ``c_custkey`` and the :data:`METRIC_COLUMNS` for customers with at least one line."""
    return activity.filter(F.col("line_count") > 0).select(
        "c_custkey",
        mean_order_interval().alias("avg_days_between_orders"),
        yearly_frequency().alias("purchase_freq_per_year"),
        as_double("net").alias("lifetime_value"),
        interval_bucket(mean_order_interval()).alias("interval_bucket"),
    )


def customer_metrics(
    orders: DataFrame, lines: DataFrame, customers: DataFrame
) -> DataFrame:
    """Compute mean order interval, yearly frequency, lifetime value and bucket in a single pass.

    Only customers with an order line are returned; orders without lines still affect the cadence.
    """
    return compute_metrics_from_activity(customer_activity(orders, lines, customers))


def lifetime_value(
    orders: DataFrame, lines: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return ``c_custkey, lifetime_value``: total net spend, null if no line has a net amount."""
    return customer_metrics(orders, lines, customers).select(
        "c_custkey", "lifetime_value"
    )


def customer_cadence(orders: DataFrame) -> DataFrame:
    """Compute cadence from orders alone. Orders with a null customer key are grouped in one row."""
    summaries = orders.groupBy("o_custkey").agg(*order_summary_aggs(order_date()))
    return summaries.select(
        "o_custkey",
        mean_order_interval().alias("avg_days_between_orders"),
        "first_order",
        "last_order",
        "order_count",
        yearly_frequency().alias("purchase_freq_per_year"),
    )


def order_days(orders: DataFrame) -> DataFrame:
    """Return ``orders``, ``opening_order`` and ``prev_day`` per customer and order ``day``.

    The window runs over days, not orders, so its partition size is bounded by the calendar length
    even for the highest-volume customer.
    """
    per_day = dated_orders(orders).groupBy("o_custkey", order_date().alias("day"))
    daily_orders = per_day.agg(
        F.count("*").alias("orders"), F.min("o_orderkey").alias("opening_order")
    )
    customer_window = Window.partitionBy("o_custkey").orderBy("day")
    return daily_orders.withColumn("prev_day", F.lag("day").over(customer_window))


def compute_order_intervals(orders: DataFrame) -> DataFrame:
    """Return each order with the customer's previous order date and the interval in days.

    Only a customer's first order of the day is compared with an earlier date; the day's other
    orders have an interval of 0. The result is joined back on the order key, which cannot be skewed.
    """
    first_daily_orders = order_days(orders).select("opening_order", "prev_day")
    prev_date = F.when(F.col("opening_order").isNull(), order_date()).otherwise(
        F.col("prev_day")
    )
    return (
        orders.filter(F.col("o_custkey").isNotNull())
        .join(first_daily_orders, F.col("o_orderkey") == F.col("opening_order"), "left")
        .select(
            "o_orderkey",
            "o_custkey",
            order_date().alias("o_orderdate"),
            prev_date.alias("prev_date"),
            F.datediff(order_date(), prev_date).alias("interval_days"),
        )
    )
