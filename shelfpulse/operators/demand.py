"""Daily demand series, statistics and classification per product.

Line items are first aggregated by product and day. This spreads a hot product key across the
calendar days and leaves at most one row per product and day for downstream steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfpulse.functions.dates import ship_date
from shelfpulse.functions.demand import (
    DEFAULT_THRESHOLDS,
    DemandThresholds,
    demand_class,
    demand_measures,
    moments,
)
from shelfpulse.functions.numbers import as_double, coalesce_zero
from shelfpulse.operators.calendar import Calendar
from shelfpulse.operators.skew import repartition_by_keys

DEMAND_COLUMNS = ("ADI", "cv2", "avg_qty", "demand_class")


def aggregate_daily_quantity(lines: DataFrame) -> DataFrame:
    """Sum quantity into ``partkey, day, qty`` rows, including null products and days."""
    grouped = lines.groupBy(
        F.col("l_partkey").alias("partkey"), ship_date().alias("day")
    )
    return grouped.agg(F.sum("l_quantity").alias("qty"))


def filter_lines_in_calendar(lines: DataFrame, calendar: Calendar) -> DataFrame:
    """Keep line items with a non-null product key and a ship date within the calendar."""
    return lines.filter(F.col("l_partkey").isNotNull() & calendar.contains(ship_date()))


def aggregate_daily_demand(lines: DataFrame, calendar: Calendar) -> DataFrame:
    """Return the sparse ``partkey, day, qty`` series for calendar days that have line items."""
    return aggregate_daily_quantity(filter_lines_in_calendar(lines, calendar))


def demand_days(lines: DataFrame, calendar: Calendar) -> DataFrame:
    """Return the rows of :func:`aggregate_daily_demand` with a positive net quantity."""
    return aggregate_daily_demand(lines, calendar).filter(F.col("qty") > 0)


def get_product_keys(products: DataFrame, calendar: Calendar) -> DataFrame:
    """Return the ``partkey`` of every product, or no rows if the calendar is empty."""
    return products.select(F.col("p_partkey").alias("partkey")).filter(
        F.lit(calendar.days > 0)
    )


def align_to_product_master(
    metrics: DataFrame, products: DataFrame, calendar: Calendar
) -> DataFrame:
    """Left join per-product metrics onto the product master.

    Unsold products get nulls, and products missing from the master are dropped.
    """
    return get_product_keys(products, calendar).join(metrics, "partkey", "left")


def build_dense_series(
    lines: DataFrame, products: DataFrame, calendar: Calendar
) -> DataFrame:
    """Return ``partkey, date, qty`` for every product and calendar day, filling gaps with 0.

    Each sparse row is exploded into its own day and the gap that follows it. This happens after
    the last shuffle, so the zero-filled rows are never shuffled.
    """
    product_keys = get_product_keys(products, calendar)
    daily_demand = aggregate_daily_demand(lines, calendar).select(
        "partkey",
        calendar.position(F.col("day")).alias("position"),
        as_double("qty").alias("qty"),
    )
    sentinels = product_keys.select(
        "partkey", F.lit(-1).alias("position"), F.lit(0.0).alias("qty")
    )
    time_window = Window.partitionBy("partkey").orderBy("position")
    intervals = repartition_by_keys(
        daily_demand.unionByName(sentinels), "partkey"
    ).withColumns(
        {
            "next_position": F.lead("position", default=calendar.days).over(
                time_window
            ),
            "listed": F.first("position").over(time_window) == -1,
        }
    )
    day_offsets = F.explode(F.sequence("position", F.col("next_position") - 1))
    return (
        intervals.filter("listed")
        .withColumn("offset", day_offsets)
        .filter(F.col("offset") >= 0)
        .select(
            "partkey",
            F.date_add(calendar.first_day, "offset").alias("date"),
            coalesce_zero(
                F.when(F.col("offset") == F.col("position"), F.col("qty"))
            ).alias("qty"),
        )
    )


def compute_product_moments(
    lines: DataFrame, products: DataFrame, calendar: Calendar
) -> DataFrame:
    """Compute the moments of each product's daily demand series."""
    product_moments = (
        aggregate_daily_demand(lines, calendar)
        .groupBy("partkey")
        .agg(*moments(F.col("qty")))
    )
    return align_to_product_master(product_moments, products, calendar)


def compute_demand_statistics(
    lines: DataFrame, products: DataFrame, calendar: Calendar
) -> DataFrame:
    """Compute ``partkey, total_days, nonzero_days, cv2, avg_qty``, including zero-demand days."""
    return (
        compute_product_moments(lines, products, calendar)
        .withColumns(demand_measures(F.lit(calendar.days)))
        .select(
            "partkey",
            F.lit(calendar.days).cast("long").alias("total_days"),
            coalesce_zero("demand_periods").alias("nonzero_days"),
            "cv2",
            "avg_qty",
        )
    )


def classify_demand(
    moments_df: DataFrame,
    calendar: Calendar,
    thresholds: DemandThresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Add the :data:`DEMAND_COLUMNS` to rows that hold the moments of a daily series."""
    num_days = F.lit(calendar.days)
    measures_df = moments_df.withColumns(demand_measures(num_days))
    return measures_df.withColumn("demand_class", demand_class(num_days, thresholds))


def product_demand(
    lines: DataFrame,
    products: DataFrame,
    calendar: Calendar,
    thresholds: DemandThresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Return ``partkey, ADI, cv2, avg_qty, demand_class`` for every product, sold or not."""
    product_moments = compute_product_moments(lines, products, calendar)
    return classify_demand(product_moments, calendar, thresholds).select(
        "partkey", *DEMAND_COLUMNS
    )
