"""Distinct counts, percentiles and heavy hitters computed from mergeable summaries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfpulse.functions.dates import order_date, ship_date
from shelfpulse.functions.numbers import as_double
from shelfpulse.operators.customers import customer_activity, dated_orders, order_days
from shelfpulse.operators.skew import HotKeys

PERCENTS = (10, 25, 50, 75, 90, 99)


def buyer_sketches(
    orders: DataFrame, lines: DataFrame, products: DataFrame, precision: int = 14
) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of distinct buyers per ``p_brand`` and order ``month``.

    A sketch has ``2 ** precision`` registers; 14 gives a standard error of 0.8%.
    """
    hot_products, hot_orders = HotKeys.find_each(l_partkey=lines, l_orderkey=lines)
    lines_with_brand = hot_products.join(
        lines.select("l_orderkey", "l_partkey"), products, "p_partkey"
    )
    return (
        hot_orders.join(lines_with_brand, dated_orders(orders), "o_orderkey")
        .groupBy("p_brand", F.trunc(order_date(), "month").alias("month"))
        .agg(F.hll_sketch_agg("o_custkey", precision).alias("sketch"))
    )


def estimate_buyers(sketches: DataFrame) -> DataFrame:
    """Estimate ``buyers`` per brand and ``period``: each month, plus ``all`` from their union."""
    periods = F.array(F.date_format("month", "yyyy-MM"), F.lit("all"))
    return (
        sketches.withColumn("period", F.explode(periods))
        .groupBy("p_brand", "period")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("buyers"))
    )


def estimate_value_percentiles(
    orders: DataFrame,
    lines: DataFrame,
    customers: DataFrame,
    percentiles: Sequence[int] = PERCENTS,
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate lifetime value percentiles per market segment, within ``1 / accuracy`` in rank."""
    estimates = F.percentile_approx(
        as_double("net"), [pct / 100 for pct in percentiles], accuracy
    )
    return (
        customer_activity(orders, lines, customers, "c_mktsegment")
        .filter(F.col("net").isNotNull())
        .groupBy("c_mktsegment")
        .agg(
            F.count("*").alias("customers"),
            F.map_from_arrays(F.lit(list(percentiles)), estimates).alias("estimates"),
        )
        .select("*", F.explode("estimates").alias("pct", "lifetime_value"))
        .select("c_mktsegment", "pct", "customers", "lifetime_value")
    )


def compute_gap_percentiles(
    orders: DataFrame, percentiles: Sequence[int] = PERCENTS
) -> DataFrame:
    """Compute percentiles of the days between a customer's orders, per year of the later order.

    Gaps are whole days, so the histogram size is bounded by the calendar length. The histogram is
    mergeable like a sketch, but exact.
    """

    def build_bucket(gap_days: Column, count: Column) -> Column:
        return F.struct(gap_days.alias("gap_days"), count.cast("long").alias("gaps"))

    between_day_gaps = build_bucket(
        F.datediff("day", "prev_day"), F.col("prev_day").isNotNull()
    )
    same_day_gaps = build_bucket(F.lit(0), F.col("orders") - 1)
    year_window = Window.partitionBy("order_year")
    return (
        order_days(orders)
        .select(
            F.year("day").alias("order_year"),
            F.inline(F.array(between_day_gaps, same_day_gaps)),
        )
        .filter(F.col("gaps") > 0)
        .groupBy("order_year", "gap_days")
        .agg(F.sum("gaps").alias("gaps"))
        .withColumn("reached", F.sum("gaps").over(year_window.orderBy("gap_days")))
        .withColumn("gap_count", F.sum("gaps").over(year_window))
        .withColumn("pct", F.explode(F.lit(list(percentiles))))
        .filter(F.col("reached") * 100 >= F.col("gap_count") * F.col("pct"))
        .groupBy("order_year", "pct", "gap_count")
        .agg(F.min("gap_days").alias("gap_days"))
    )


def find_frequent_products(lines: DataFrame, min_percent: int = 1) -> DataFrame:
    """Return products with at least ``min_percent`` of a ship year's lines, and the year's total.

    At most ``100 / min_percent`` products can qualify per year, so each task emits only that many
    of its largest counts. The returned counts are exact.
    """
    shipped_lines = lines.select(
        F.year(ship_date()).alias("ship_year"), "l_partkey"
    ).dropna()
    counts = shipped_lines.groupBy("ship_year", "l_partkey").agg(
        F.count("*").alias("line_count")
    )
    totals = counts.groupBy("ship_year").agg(F.sum("line_count").alias("year_lines"))
    rank_window = Window.partitionBy("ship_year").orderBy(F.desc("line_count"))
    return (
        counts.withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= 100 // min_percent)
        .join(totals, "ship_year")
        .filter(F.col("line_count") * 100 >= F.col("year_lines") * min_percent)
        .drop("place")
    )
