"""Demand pattern breakdowns by time grain, product group, customer segment and year."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfpulse.functions.dates import ship_date
from shelfpulse.functions.demand import (
    DEFAULT_THRESHOLDS,
    LUMPY,
    DemandThresholds,
    demand_class,
    demand_measures,
    moments,
    quadrant_class,
)
from shelfpulse.functions.numbers import as_double, integers, coalesce_zero
from shelfpulse.operators.calendar import Calendar
from shelfpulse.operators.demand import (
    DEMAND_COLUMNS,
    classify_demand,
    aggregate_daily_demand,
    demand_days,
    align_to_product_master,
    get_product_keys,
    compute_product_moments,
    filter_lines_in_calendar,
)
from shelfpulse.operators.skew import HotKeys, repartition_by_keys


def classify_standard(
    lines: DataFrame,
    products: DataFrame,
    calendar: Calendar,
    thresholds: DemandThresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Assign each product its standard ADI/cv2 quadrant, computing cv2 on demand days only."""
    product_moments = (
        demand_days(lines, calendar).groupBy("partkey").agg(*moments(F.col("qty")))
    )
    aligned_moments = align_to_product_master(product_moments, products, calendar)
    return _with_quadrant(aligned_moments, F.lit(calendar.days), thresholds).select(
        "partkey",
        F.col("demand_periods").alias("demand_days"),
        "ADI",
        "cv2",
        "demand_class",
    )


def classify_by_grain(
    lines: DataFrame,
    products: DataFrame,
    calendar: Calendar,
    thresholds: DemandThresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Assign each product its standard ADI/cv2 quadrant at weekly and monthly grain in one scan.

    Weeks start on Monday. Periods only partially covered by the calendar are included.
    """
    period_counts = {"week": calendar.weeks, "month": len(calendar.months)}
    period_structs = [
        F.struct(
            F.lit(index).alias("grain"), F.trunc(ship_date(), grain).alias("period")
        )
        for index, grain in enumerate(period_counts)
    ]
    moment_aggs = [
        F.struct(*moments(F.when(F.col("grain") == index, F.col("qty")))).alias(grain)
        for index, grain in enumerate(period_counts)
    ]
    product_moments = (
        filter_lines_in_calendar(lines, calendar)
        .select(
            F.col("l_partkey").alias("partkey"),
            "l_quantity",
            F.inline(F.array(*period_structs)),
        )
        .groupBy("partkey", "grain", "period")
        .agg(F.sum("l_quantity").alias("qty"))
        .filter(F.col("qty") > 0)
        .groupBy("partkey")
        .agg(*moment_aggs)
    )
    grain_structs = [
        F.struct(
            F.lit(grain).alias("grain"),
            F.lit(count).cast("long").alias("periods"),
            F.col(grain).alias("moments"),
        )
        for grain, count in period_counts.items()
    ]
    grain_moments = (
        align_to_product_master(product_moments, products, calendar)
        .select("partkey", F.inline(F.array(*grain_structs)))
        .select("partkey", "grain", "periods", "moments.*")
    )
    return _with_quadrant(grain_moments, F.col("periods"), thresholds).select(
        "partkey", "grain", "periods", "demand_periods", "ADI", "cv2", "demand_class"
    )


def rollup_demand(
    lines: DataFrame, products: DataFrame, calendar: Calendar
) -> DataFrame:
    """Compute ADI, cv2 and mean of total daily demand per brand, per manufacturer and overall.

    Manufacturer and overall totals are rolled up from daily brand totals to avoid rescanning the
    line items. Products are counted in the same aggregation as rows with a null day, so groups
    with no sales are included.
    """
    group_cols = ["p_mfgr", "p_brand"]
    product_master = products.select(F.col("p_partkey").alias("partkey"), *group_cols)
    product_master = product_master.filter(F.lit(calendar.days > 0))
    sum_aggs = [F.sum("qty").alias("qty"), F.sum("products").alias("products")]
    daily_brand_totals = (
        aggregate_daily_demand(lines, calendar)
        .join(product_master, "partkey")
        .unionByName(
            product_master.withColumn("products", F.lit(1)), allowMissingColumns=True
        )
        .groupBy(*group_cols, "day")
        .agg(*sum_aggs)
    )
    level = (
        F.when(F.grouping("p_mfgr") == 1, "all")
        .when(F.grouping("p_brand") == 1, "maker")
        .otherwise("brand")
    )
    return (
        daily_brand_totals.groupingSets(
            [[*group_cols, "day"], ["p_mfgr", "day"], ["day"]], *group_cols, "day"
        )
        .agg(level.alias("level"), *sum_aggs)
        .groupBy("level", *group_cols)
        .agg(F.sum("products").alias("products"), *moments(F.col("qty")))
        .withColumns(demand_measures(F.lit(calendar.days)))
        .select("level", *group_cols, "products", "ADI", "cv2", "avg_qty")
    )


def classify_by_segment(
    orders: DataFrame,
    lines: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    calendar: Calendar,
    thresholds: DemandThresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Classify demand for each combination of product and market segment that has shipments."""
    hot_customers, hot_orders = HotKeys.find_each(o_custkey=orders, l_orderkey=lines)
    customer_orders = hot_customers.join(
        orders.select("o_orderkey", "o_custkey"), customers, "c_custkey"
    )
    shipped_lines = filter_lines_in_calendar(lines, calendar).select(
        "l_orderkey", "l_partkey", "l_shipdate", "l_quantity"
    )
    segment_moments = (
        hot_orders.join(shipped_lines, customer_orders, "o_orderkey")
        .groupBy(F.col("l_partkey").alias("partkey"), "c_mktsegment", ship_date())
        .agg(F.sum("l_quantity").alias("qty"))
        .groupBy("partkey", "c_mktsegment")
        .agg(*moments(F.col("qty")))
        .join(get_product_keys(products, calendar), "partkey")
    )
    return classify_demand(segment_moments, calendar, thresholds).select(
        "partkey", "c_mktsegment", *DEMAND_COLUMNS
    )


def count_class_transitions(
    lines: DataFrame,
    products: DataFrame,
    calendar: Calendar,
    thresholds: DemandThresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Count products per year-over-year class transition (``to_year, from_class, to_class``).

    Each year is classified on its own calendar days; a year without shipments is lumpy.
    """
    year = F.col("year")
    start_date = F.greatest(F.make_date(year, F.lit(1), F.lit(1)), calendar.first_day)
    end_date = F.least(F.make_date(year, F.lit(12), F.lit(31)), calendar.last_day)
    num_days = F.datediff(end_date, start_date) + 1
    yearly_classes = (
        repartition_by_keys(aggregate_daily_demand(lines, calendar), "partkey")
        .groupBy("partkey", F.year("day").alias("year"))
        .agg(*moments(F.col("qty")))
        .withColumns(demand_measures(num_days))
        .select(
            "partkey", F.struct(year, demand_class(num_days, thresholds)).alias("entry")
        )
        .groupBy("partkey")
        .agg(F.map_from_entries(F.collect_list("entry")).alias("classes"))
    )

    def get_class_for_year(target_year: Column) -> Column:
        return F.coalesce(F.try_element_at("classes", target_year), F.lit(LUMPY))

    transition_years = range(calendar.first.year + 1, calendar.last.year + 1)
    return (
        align_to_product_master(yearly_classes, products, calendar)
        .withColumn("to_year", F.explode(integers(transition_years)))
        .groupBy(
            "to_year",
            get_class_for_year(F.col("to_year") - 1).alias("from_class"),
            get_class_for_year(F.col("to_year")).alias("to_class"),
        )
        .agg(F.count("*").alias("products"))
    )


def sweep_thresholds(
    lines: DataFrame,
    products: DataFrame,
    calendar: Calendar,
    candidates: Sequence[DemandThresholds],
) -> DataFrame:
    """Compute product count and total quantity per class for each set of candidate thresholds.

    The measures do not depend on the thresholds, so all ``candidates`` share one line item scan.
    """
    class_structs = [
        F.struct(
            *[
                as_double(cutoff).alias(name)
                for name, cutoff in asdict(thresholds).items()
            ],
            demand_class(F.lit(calendar.days), thresholds).alias("demand_class"),
        )
        for thresholds in dict.fromkeys(candidates)
    ]
    return (
        classify_demand(compute_product_moments(lines, products, calendar), calendar)
        .select("qty_sum", F.inline(F.array(*class_structs)))
        .groupBy(*asdict(DEFAULT_THRESHOLDS), "demand_class")
        .agg(
            F.count("*").alias("products"),
            as_double(coalesce_zero(F.sum("qty_sum"))).alias("qty"),
        )
    )


def _with_quadrant(
    moments_df: DataFrame, num_periods: Column, thresholds: DemandThresholds
) -> DataFrame:
    """Add ADI, cv2 and the quadrant class from moments computed only over periods with demand."""
    measures = {
        "ADI": demand_measures(num_periods)["ADI"],
        "cv2": demand_measures(F.col("demand_periods"))["cv2"],
        "demand_periods": coalesce_zero("demand_periods"),
    }
    return moments_df.withColumns(measures).withColumn(
        "demand_class", quadrant_class(thresholds)
    )
