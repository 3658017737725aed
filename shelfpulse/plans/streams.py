"""Queries that run a streaming job over a table's files and return its persisted output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfpulse.functions.numbers import as_double
from shelfpulse.operators.calendar import Calendar
from shelfpulse.plans.history import CUSTOMERS
from shelfpulse.sources.scratch import generate_scratch_path
from shelfpulse.sources.tables import LINE_KEY, Sources
from shelfpulse.streaming.customers import CadenceJob, LifetimeValueJob
from shelfpulse.streaming.history import ExtractHistoryJob
from shelfpulse.streaming.lines import (
    REQUIRED_COLUMNS,
    BronzeLinesJob,
    DailyTotalsJob,
    DemandClassificationJob,
    LineValidationJob,
)
from shelfpulse.streaming.runner import Streams


def stream_bronze_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the line item stream into bronze exactly once and report totals per load date."""
    job = BronzeLinesJob(spark, generate_scratch_path(spark, "bronze_lines"))
    job.run(Streams(spark, data_dir).lines)
    return job.daily_intake()


def stream_line_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each distinct line item record as accepted or with its first null required column."""
    job = LineValidationJob(spark, generate_scratch_path(spark, "line_checks"))
    job.run(Streams(spark, data_dir).lines)
    return job.read().select(*LINE_KEY, *REQUIRED_COLUMNS, "verdict")


def stream_daily_part_qty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain daily product totals from streamed line items, restating past days for late data."""
    job = DailyTotalsJob(spark, generate_scratch_path(spark, "daily_totals"))
    job.run(Streams(spark, data_dir).lines)
    return job.read().withColumn("qty", as_double("qty"))


def stream_product_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each product's demand class from the line item stream."""
    static_sources = Sources.in_folder(spark, data_dir)
    job = DemandClassificationJob(spark, generate_scratch_path(spark, "demand_classes"))
    job.run(
        Streams(spark, data_dir).lines,
        static_sources.products,
        Calendar.of_orders(static_sources.orders),
    )
    return job.read()


def stream_customer_cadence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each customer's order intervals and interval bucket, handling out-of-order data."""
    job = CadenceJob(spark, generate_scratch_path(spark, "cadence"))
    job.run(Streams(spark, data_dir).orders)
    return job.read()


def stream_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain lifetime value from the order and line item streams, regardless of arrival order."""
    streams = Streams(spark, data_dir)
    customers = Sources.in_folder(spark, data_dir).customers
    job = LifetimeValueJob(spark, generate_scratch_path(spark, "lifetime_values"))
    job.run(streams.orders, streams.lines, customers)
    return job.read()


def stream_scd2_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD2 customer history from streamed extracts, ordering late rows by event time."""
    job = ExtractHistoryJob(
        spark, generate_scratch_path(spark, "extract_history"), CUSTOMERS
    )
    job.run(Streams(spark, data_dir).customer_extracts)
    return job.read()
