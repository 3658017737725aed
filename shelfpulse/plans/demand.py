"""Queries on product demand."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfpulse.functions.dates import order_date, ship_date
from shelfpulse.functions.demand import DemandThresholds
from shelfpulse.functions.numbers import as_double
from shelfpulse.operators import (
    calendar,
    demand,
    demand_views,
    forecasting,
    inventory,
    restocking,
)
from shelfpulse.operators.calendar import Calendar
from shelfpulse.sources.tables import TPCH, WHOLESALE, Sources, TableNames

# Candidate upper limits on days between sales for the Smooth class; the product job uses 50.
SMOOTH_INTERVALS = (7, 14, 30, 50, 90, 180)


def _read_inputs(
    spark: SparkSession, data_dir: str, names: TableNames = WHOLESALE
) -> tuple[DataFrame, DataFrame, Calendar]:
    """Return the line items, the product master and a calendar spanning the order dates."""
    orders, lines, products = Sources.in_folder(spark, data_dir, names).for_demand()
    return lines, products, Calendar.of_orders(orders)


def order_date_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last order dates and the number of calendar days they span."""
    return calendar.date_bounds(Sources.in_folder(spark, data_dir).orders, order_date())


def calendar_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every date from the first to the last TPC-H order (order dates are timestamps)."""
    return calendar.calendar_days(
        Sources.in_folder(spark, data_dir, TPCH).orders, order_date()
    )


def daily_part_qty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum shipped quantity by product and day, without filtering."""
    totals = demand.aggregate_daily_quantity(Sources.in_folder(spark, data_dir).lines)
    return totals.select("partkey", "day", as_double("qty")).toDF(
        "l_partkey", "l_shipdate", "qty"
    )


def part_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a dense daily series per product, zero-filling days without shipments."""
    return demand.build_dense_series(*_read_inputs(spark, data_dir))


def product_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute demand statistics over the ship date range, so late shipments are included."""
    sources = Sources.in_folder(spark, data_dir)
    ship_calendar = Calendar.spanning(sources.lines, ship_date())
    return demand.compute_demand_statistics(
        sources.lines, sources.products, ship_calendar
    )


def product_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's average demand interval (ADI), CV^2, mean demand and demand class."""
    return demand.product_demand(*_read_inputs(spark, data_dir))


def tpch_product_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute product demand on TPC-H tables (dates as timestamps, quantities as doubles)."""
    return demand.product_demand(*_read_inputs(spark, data_dir, TPCH))


def demand_class_standard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify products into the standard ADI/CV^2 quadrants, using only demand days for CV^2."""
    return demand_views.classify_standard(*_read_inputs(spark, data_dir))


def demand_class_by_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each product at weekly and monthly grain to find where its demand is regular."""
    return demand_views.classify_by_grain(*_read_inputs(spark, data_dir))


def demand_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute statistics on demand rolled up by brand, by manufacturer and overall."""
    return demand_views.rollup_demand(*_read_inputs(spark, data_dir))


def demand_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each product's demand within every customer segment that buys it."""
    orders, lines, products, customers = (
        Sources.in_folder(spark, data_dir).tables().values()
    )
    order_calendar = Calendar.of_orders(orders)
    return demand_views.classify_by_segment(
        orders, lines, products, customers, order_calendar
    )


def demand_class_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count year-over-year product transitions between demand classes."""
    return demand_views.count_class_transitions(*_read_inputs(spark, data_dir))


def demand_border_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute product count and quantity per demand class for each candidate Smooth threshold."""
    candidates = [DemandThresholds(days + 1, days) for days in SMOOTH_INTERVALS]
    sweep = demand_views.sweep_thresholds(*_read_inputs(spark, data_dir), candidates)
    return sweep.drop("adi", "cv2")


def demand_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each product's zero-demand periods, which reveal dead stock that averages hide."""
    return inventory.dry_spells(*_read_inputs(spark, data_dir))


def lead_time_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's reorder point for a 28-day lead time and a 95% service level."""
    return inventory.compute_lead_time_demand(*_read_inputs(spark, data_dir))


def demand_spike_trimming(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's baseline demand after removing days with outlier spikes."""
    return inventory.trim_spikes(*_read_inputs(spark, data_dir))


def abc_demand_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ABC revenue tiers with demand classes to identify valuable, hard-to-plan products."""
    return inventory.assign_revenue_tiers(*_read_inputs(spark, data_dir))


def restock_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest weekly restocking, reporting lost sales and on-hand inventory per product."""
    return restocking.backtest_restocking(*_read_inputs(spark, data_dir))


def croston_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each product's daily demand rate using Croston's method."""
    return forecasting.forecast_croston(*_read_inputs(spark, data_dir))


def smoothing_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune each product's exponential smoothing factor and forecast the next month."""
    return forecasting.tune_exponential_smoothing(*_read_inputs(spark, data_dir))


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest baseline monthly forecasts and report error metrics per demand class."""
    return forecasting.backtest_forecasts(*_read_inputs(spark, data_dir))
