"""Customer value and order cadence over time and by rank, cohort and region."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfpulse.functions.cadence import (
    active_days,
    merge_order_summary_aggs,
    interval_bucket,
    mean_order_interval,
    order_summary_aggs,
)
from shelfpulse.functions.dates import month_index, month_start, order_date
from shelfpulse.functions.numbers import (
    as_double,
    line_net_amount,
    coalesce_zero,
    safe_divide,
    integer_divide,
)
from shelfpulse.operators.calendar import Calendar
from shelfpulse.operators.customers import (
    customer_activity,
    dated_orders,
    join_known_customers,
    orders_with_totals,
)
from shelfpulse.operators.ordering import with_running_totals
from shelfpulse.operators.skew import HotKeys
from shelfpulse.sources.scratch import staged

UNKNOWN_LOCATION = "UNKNOWN"


def bucket_migration(orders: DataFrame) -> DataFrame:
    """Count customers moving from ``from_bucket`` to ``to_bucket`` by the end of each ``to_year``.

    A bucket reflects all orders up to that year end. New customers start from the bucket ``new``,
    and a customer's bucket is forward-filled through years without orders.
    """
    valid_orders = dated_orders(orders)
    end_year_exclusive = Calendar.of_orders(valid_orders).last.year + 1
    customer_window = Window.partitionBy("o_custkey").orderBy("year")
    to_bucket = F.col("to_bucket")
    from_bucket = F.when(F.col("to_year") == F.col("year"), F.col("earlier")).otherwise(
        to_bucket
    )
    return (
        valid_orders.groupBy("o_custkey", F.year(order_date()).alias("year"))
        .agg(*order_summary_aggs(order_date()))
        .withColumns(
            {
                name: agg_expr.over(customer_window)
                for name, agg_expr in merge_order_summary_aggs().items()
            }
        )
        .withColumn("to_bucket", interval_bucket(mean_order_interval()))
        .withColumns(
            {
                "earlier": F.lag(to_bucket, default="new").over(customer_window),
                "until": F.lead("year", default=end_year_exclusive).over(
                    customer_window
                )
                - 1,
            }
        )
        .withColumn("to_year", F.explode(F.sequence("year", "until")))
        .groupBy("to_year", from_bucket.alias("from_bucket"), to_bucket)
        .agg(F.count("*").alias("customers"))
    )


def overdue_customers(
    orders: DataFrame, lines: DataFrame, customers: DataFrame, max_intervals: int = 2
) -> DataFrame:
    """Return customers inactive for more than ``max_intervals`` times their mean order interval.

    Inactivity is measured as of the latest order date.
    """
    days_inactive = _days_since_last_order(orders)
    is_overdue = (
        days_inactive * (F.col("dated_orders") - 1) > max_intervals * active_days()
    )
    return (
        customer_activity(orders, lines, customers)
        .filter((active_days() > 0) & is_overdue)
        .select(
            "c_custkey",
            "last_order",
            days_inactive.alias("days_silent"),
            mean_order_interval().alias("avg_days_between_orders"),
            as_double("net").alias("lifetime_value"),
        )
    )


def rfm_scores(
    orders: DataFrame, lines: DataFrame, customers: DataFrame, num_quantiles: int = 5
) -> DataFrame:
    """Score recency, frequency and monetary value from 1 to ``num_quantiles`` by percentile rank.

    Only the distinct values of each metric are ranked. This yields the exact lower threshold of
    each score, and those few thresholds are collected and applied to customers without a join.
    """
    rfm_metrics = staged(
        customer_activity(orders, lines, customers)
        .filter(F.col("last_order").isNotNull())
        .select(
            "c_custkey",
            _days_since_last_order(orders).alias("recency_days"),
            "order_count",
            coalesce_zero("net").alias("net_spend"),
        )
    )
    rank_exprs = {
        "r_score": -F.col("recency_days"),
        "f_score": F.col("order_count"),
        "m_score": F.col("net_spend"),
    }
    value_counts = (
        rfm_metrics.unpivot(
            [], [expr.alias(name) for name, expr in rank_exprs.items()], "of", "merit"
        )
        .groupBy("of", "merit")
        .count()
    )
    ranked = with_running_totals(
        value_counts, [F.asc("merit")], {"rivals": F.col("count")}, ["of"]
    )
    score = 1 + integer_divide(
        num_quantiles * F.col("rivals_before"), F.col("rivals_total")
    )
    per_score = ranked.groupBy("of", score.alias("score"))
    thresholds = per_score.agg(F.min("merit").alias("least")).collect()

    def build_score_column(name: str) -> Column:
        metric_thresholds = sorted(
            (row.score, row.least) for row in thresholds if row.of == name
        )
        cases = [
            F.when(rank_exprs[name] >= threshold, level)
            for level, threshold in reversed(metric_thresholds)
        ]
        return F.coalesce(*cases, F.lit(1))

    scores = {name: build_score_column(name) for name in rank_exprs}
    return rfm_metrics.withColumns(scores | {"net_spend": as_double("net_spend")})


def cohort_value(
    orders: DataFrame, lines: DataFrame, customers: DataFrame
) -> DataFrame:
    """Compute retention and cumulative spend per customer by first-order month and cohort age."""
    customer_months = (
        orders_with_totals(dated_orders(orders), lines)
        .groupBy("o_custkey", month_index(order_date()).alias("month"))
        .agg(F.sum("net").alias("net"))
    )
    cohort_activity = staged(
        join_known_customers(customer_months, customers)
        .withColumn("cohort", F.min("month").over(Window.partitionBy("c_custkey")))
        .groupBy("cohort", F.col("month").alias("active_month"))
        .agg(F.count("*").alias("customers"), coalesce_zero(F.sum("net")).alias("net"))
    )
    cohort_window = Window.partitionBy("cohort").orderBy("active_month")
    last_month = cohort_activity.agg(F.max("active_month")).scalar()
    has_orders = F.col("month") == F.col("active_month")
    return (
        cohort_activity.withColumns(
            {
                "cohort_size": F.first("customers").over(cohort_window),
                "net_so_far": F.sum("net").over(cohort_window),
                "until": F.coalesce(
                    F.lead("active_month").over(cohort_window) - 1, last_month
                ),
            }
        )
        .withColumn("month", F.explode(F.sequence("active_month", "until")))
        .select(
            month_start(F.col("cohort")).alias("cohort"),
            (F.col("month") - F.col("cohort")).alias("age_months"),
            "cohort_size",
            coalesce_zero(F.when(has_orders, F.col("customers"))).alias(
                "active_customers"
            ),
            as_double(coalesce_zero(F.when(has_orders, F.col("net")))).alias(
                "net_spend"
            ),
            safe_divide("net_so_far", "cohort_size").alias("value_per_customer"),
        )
    )


def top_customers(
    orders: DataFrame, lines: DataFrame, customers: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` customers per market segment by lifetime value, with segment share.

    Each task keeps only its local top N rows before the shuffle, so no segment is fully sorted.
    """
    customer_values = staged(
        customer_activity(orders, lines, customers, "c_mktsegment")
        .filter(F.col("net").isNotNull())
        .select("c_custkey", "c_mktsegment", "net")
    )
    rank_window = Window.partitionBy("c_mktsegment").orderBy(F.desc("net"), "c_custkey")
    segment_totals = customer_values.groupBy(
        F.col("c_mktsegment").alias("segment")
    ).agg(F.sum("net").alias("total"))
    return (
        customer_values.withColumn("value_rank", F.row_number().over(rank_window))
        .filter(F.col("value_rank") <= top_n)
        .join(segment_totals, F.col("c_mktsegment").eqNullSafe(F.col("segment")))
        .select(
            "c_mktsegment",
            "value_rank",
            "c_custkey",
            as_double("net").alias("lifetime_value"),
            safe_divide("net", "total").alias("segment_share"),
        )
    )


def value_by_region(
    orders: DataFrame,
    lines: DataFrame,
    customers: DataFrame,
    nations: DataFrame,
    regions: DataFrame,
) -> DataFrame:
    """Roll up customer count and total and mean lifetime value by nation, by region and overall."""
    per_nation = (
        customer_activity(orders, lines, customers, "c_nationkey")
        .filter(F.col("line_count") > 0)
        .groupBy("c_nationkey")
        .agg(
            F.count("*").alias("customers"),
            F.count("net").alias("valued"),
            F.sum("net").alias("net"),
        )
    )
    locations = nations.join(
        regions, F.col("n_regionkey") == F.col("r_regionkey"), "left"
    )
    level = (
        F.when(F.grouping("r_name") == 1, "all")
        .when(F.grouping("n_name") == 1, "region")
        .otherwise("nation")
    )
    return (
        per_nation.join(locations, F.col("c_nationkey") == F.col("n_nationkey"), "left")
        .fillna(UNKNOWN_LOCATION, ["r_name", "n_name"])
        .rollup("r_name", "n_name")
        .agg(
            level.alias("level"),
            F.sum("customers").alias("customers"),
            as_double(F.sum("net")).alias("total_value"),
            safe_divide(F.sum("net"), F.sum("valued")).alias("avg_value"),
        )
        .select("level", "r_name", "n_name", "customers", "total_value", "avg_value")
    )


def spend_by_demand_class(
    orders: DataFrame, lines: DataFrame, customers: DataFrame, demand: DataFrame
) -> DataFrame:
    """Aggregate spend by customer interval bucket and product demand class.

    ``demand`` has one ``demand_class`` per ``partkey``. The distinct counts need every line's
    customer and product together, which rules out pre-aggregation, so all three joins are salted.
    """
    summaries = orders.groupBy("o_custkey").agg(*order_summary_aggs(order_date()))
    buckets = join_known_customers(summaries, customers).select(
        "c_custkey", interval_bucket(mean_order_interval()).alias("interval_bucket")
    )
    hot_customers, hot_products, hot_orders = HotKeys.find_each(
        o_custkey=orders, l_partkey=lines, l_orderkey=lines
    )
    orders_with_bucket = hot_customers.join(
        orders.select("o_orderkey", "o_custkey"), buckets, "c_custkey"
    )
    # Stage the lookup table so Spark knows it is small before shuffling the lines for the join.
    demand_classes = staged(demand.select("partkey", "demand_class"))
    sales = hot_products.join(
        lines.select("l_orderkey", "l_partkey", line_net_amount().alias("net")),
        demand_classes,
        "partkey",
    )
    return (
        hot_orders.join(sales, orders_with_bucket, "o_orderkey")
        .groupBy("interval_bucket", "demand_class")
        .agg(
            F.count("*").alias("line_count"),
            F.count_distinct("o_custkey").alias("customers"),
            F.count_distinct("l_partkey").alias("products"),
            as_double(coalesce_zero(F.sum("net"))).alias("net_spend"),
        )
    )


def _days_since_last_order(orders: DataFrame) -> Column:
    """Return the days from a customer's last order to the latest order date in ``orders``."""
    return F.datediff(Calendar.of_orders(orders).last_day, "last_order")
