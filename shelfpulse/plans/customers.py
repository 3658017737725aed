"""Queries on customer cadence and value."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfpulse.functions.numbers import as_double
from shelfpulse.operators import customer_views, customers
from shelfpulse.operators.calendar import Calendar
from shelfpulse.operators.demand import product_demand
from shelfpulse.sources.tables import TPCH, WHOLESALE, Sources, TableNames, read_table


def _read_inputs(
    spark: SparkSession, data_dir: str, names: TableNames = WHOLESALE
) -> list[DataFrame]:
    return Sources.in_folder(spark, data_dir, names).for_customers()


def order_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order with the number of days since the customer's previous order."""
    return customers.compute_order_intervals(Sources.in_folder(spark, data_dir).orders)


def customer_cadence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's mean order interval and yearly purchase frequency."""
    return customers.customer_cadence(Sources.in_folder(spark, data_dir).orders)


def order_net(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the net amount of each TPC-H order after discounts."""
    totals = customers.order_totals(Sources.in_folder(spark, data_dir, TPCH).lines)
    return totals.select("o_orderkey", as_double("net")).toDF("l_orderkey", "order_net")


def customer_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's net spend across all orders."""
    return customers.lifetime_value(*_read_inputs(spark, data_dir))


def customer_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's mean order interval, frequency, lifetime value and interval bucket."""
    return customers.customer_metrics(*_read_inputs(spark, data_dir))


def tpch_customer_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute customer metrics on TPC-H tables (dates as timestamps, amounts as doubles)."""
    return customers.customer_metrics(*_read_inputs(spark, data_dir, TPCH))


def bucket_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customer transitions between interval buckets from one year end to the next."""
    return customer_views.bucket_migration(Sources.in_folder(spark, data_dir).orders)


def overdue_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers inactive for over twice their mean order interval, with lifetime value."""
    return customer_views.overdue_customers(*_read_inputs(spark, data_dir))


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return customer_views.rfm_scores(*_read_inputs(spark, data_dir))


def cohort_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention and cumulative value per customer for each first-order-month cohort."""
    return customer_views.cohort_value(*_read_inputs(spark, data_dir))


def top_customers_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each market segment's top ten customers by lifetime value, with their segment share."""
    return customer_views.top_customers(*_read_inputs(spark, data_dir))


def value_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up TPC-H customer lifetime value by nation and region."""
    geo_tables = [read_table(spark, data_dir, name) for name in ("nation", "region")]
    return customer_views.value_by_region(
        *_read_inputs(spark, data_dir, TPCH), *geo_tables
    )


def spend_by_demand_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate spend by customer interval bucket and product demand class."""
    orders, lines, products, customers_df = (
        Sources.in_folder(spark, data_dir).tables().values()
    )
    demand = product_demand(lines, products, Calendar.of_orders(orders))
    return customer_views.spend_by_demand_class(orders, lines, customers_df, demand)
