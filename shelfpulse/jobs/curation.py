"""Product and customer curation jobs that load history tables from the source tables."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from shelfpulse.functions.demand import DEFAULT_THRESHOLDS, DemandThresholds
from shelfpulse.jobs.history import HistoryTable
from shelfpulse.operators.calendar import Calendar
from shelfpulse.operators.customers import METRIC_COLUMNS, customer_metrics
from shelfpulse.operators.demand import DEMAND_COLUMNS, product_demand
from shelfpulse.operators.scd2 import HistorySpec, MergeMode
from shelfpulse.sources.catalog import ensure_database
from shelfpulse.sources.tables import Sources

PRODUCT_HISTORY = "product_demand_scd"
CUSTOMER_HISTORY = "customer_metrics_scd"


def product_history(
    spark: SparkSession,
    database: str,
    mode: MergeMode = MergeMode.FULL,
    path: str | None = None,
    adopt_files: bool = True,
) -> HistoryTable:
    """Return the product demand history table, creating ``database`` if needed."""
    ensure_database(spark, database)
    spec = HistorySpec(["partkey"], DEMAND_COLUMNS, mode)
    return HistoryTable(spark, f"{database}.{PRODUCT_HISTORY}", spec, path, adopt_files)


def customer_history(
    spark: SparkSession,
    database: str,
    mode: MergeMode = MergeMode.FULL,
    path: str | None = None,
    adopt_files: bool = True,
) -> HistoryTable:
    """Return the customer metrics history table, creating ``database`` if needed."""
    ensure_database(spark, database)
    spec = HistorySpec(["c_custkey"], METRIC_COLUMNS, mode)
    return HistoryTable(
        spark, f"{database}.{CUSTOMER_HISTORY}", spec, path, adopt_files
    )


def product_result(
    sources: Sources,
    calendar_end: date | None = None,
    thresholds: DemandThresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Compute the demand class of every product over the order calendar."""
    orders, lines, products = sources.for_demand()
    return product_demand(
        lines, products, Calendar.of_orders(orders, calendar_end), thresholds
    )


def customer_result(sources: Sources) -> DataFrame:
    """Compute metrics for every customer with at least one purchase."""
    return customer_metrics(*sources.for_customers())


def curate_products(
    sources: Sources,
    history: HistoryTable,
    run_time: datetime | None = None,
    calendar_end: date | None = None,
    thresholds: DemandThresholds = DEFAULT_THRESHOLDS,
) -> bool:
    """Compute and load product demand classes; return ``False`` if the run was already applied."""
    if run_time is not None and history.has_applied(run_time):
        return False
    return history.load(product_result(sources, calendar_end, thresholds), run_time)


def curate_customers(
    sources: Sources, history: HistoryTable, run_time: datetime | None = None
) -> bool:
    """Compute and load customer metrics; return ``False`` if the run was already applied."""
    return history.load(customer_result(sources), run_time)
