"""Figures for stock planning: dry spells, reorder points, base demand and revenue tiers.

Windows and arrays here hold one product's *days*, never its lines, so the calendar bounds them.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfpulse.functions.dates import ship_date
from shelfpulse.functions.demand import moments, variance_numerator
from shelfpulse.functions.numbers import (
    as_double,
    line_net_amount,
    coalesce_zero,
    safe_divide,
)
from shelfpulse.operators.calendar import Calendar
from shelfpulse.operators.demand import (
    classify_demand,
    aggregate_daily_demand,
    demand_days,
    align_to_product_master,
)
from shelfpulse.operators.ordering import CUMULATIVE_FRAME, with_running_totals
from shelfpulse.operators.skew import repartition_by_keys


def dry_spells(lines: DataFrame, products: DataFrame, calendar: Calendar) -> DataFrame:
    """Each product's runs of days without demand: how many, the longest, and the one still open."""
    day = F.col("day")
    in_time = Window.partitionBy("partkey").orderBy("day")
    position = calendar.position(day)
    sold = (
        demand_days(lines, calendar)
        .withColumn("waited", position - F.lag(position, default=-1).over(in_time) - 1)
        .groupBy("partkey")
        .agg(
            F.min(day).alias("first_demand"),
            F.max(day).alias("last_demand"),
            F.count_if(F.col("waited") > 0).alias("ended_spells"),
            F.max("waited").alias("longest_ended"),
        )
    )
    trailing = F.coalesce(
        F.datediff(calendar.last_day, "last_demand"), F.lit(calendar.days)
    )
    return align_to_product_master(sold, products, calendar).select(
        "partkey",
        "first_demand",
        "last_demand",
        (coalesce_zero("ended_spells") + (trailing > 0).cast("int")).alias(
            "dry_spells"
        ),
        F.greatest("longest_ended", trailing).alias("longest_dry_days"),
        trailing.alias("trailing_dry_days"),
    )


def compute_lead_time_demand(
    lines: DataFrame,
    products: DataFrame,
    calendar: Calendar,
    lead_days: int = 28,
    service_percent: int = 95,
) -> DataFrame:
    """Mean, peak and reorder point of each product's demand over every past lead time.

    The reorder point is the smallest lead-time total that covers ``service_percent`` of them. A
    total only changes when a shipping day enters or leaves the stretch, so two events per such
    day describe all totals as steps, each weighted by the number of stretches it lasts.
    """
    if lead_days < 1 or not 0 < service_percent <= 100:
        raise ValueError(
            "lead_days must be positive and service_percent between 1 and 100"
        )
    stretches = calendar.days - lead_days + 1
    position = calendar.position(F.col("day"))
    qty = F.col("qty")
    events = F.array(
        F.struct(
            F.greatest(position - lead_days + 1, F.lit(0)).alias("start"),
            qty.alias("step"),
        ),
        F.struct(
            F.least(position + 1, F.lit(stretches)).alias("start"), (-qty).alias("step")
        ),
    )
    in_time = Window.partitionBy("partkey").orderBy("start")
    by_size = (
        Window.partitionBy("partkey").orderBy("total").rowsBetween(*CUMULATIVE_FRAME)
    )
    running_total = as_double(
        F.sum("step").over(in_time.rowsBetween(*CUMULATIVE_FRAME))
    )
    # After the last event the total is 0; that step also takes the stretches before the first.
    first_start = F.min("start").over(in_time.rowsBetween(*CUMULATIVE_FRAME))
    lasts_until = F.coalesce(F.lead("start").over(in_time), stretches + first_start)
    total, weight = F.col("total"), F.col("weight")
    covers = F.col("covered") * 100 >= stretches * service_percent
    sold = (
        repartition_by_keys(
            aggregate_daily_demand(lines, calendar).filter(qty != 0), "partkey"
        )
        .select("partkey", F.inline(events))
        .withColumns({"total": running_total, "weight": lasts_until - F.col("start")})
        .filter(weight > 0)
        .groupBy("partkey", "total")
        .agg(F.sum(weight).alias("weight"))
        .withColumn("covered", F.sum(weight).over(by_size))
        .groupBy("partkey")
        .agg(
            safe_divide(F.sum(total * weight), stretches).alias("mean_qty"),
            F.max(total).alias("max_qty"),
            F.min(F.when(covers, total)).alias("reorder_point"),
            (stretches - F.min(F.when(covers, F.col("covered")))).alias(
                "short_stretches"
            ),
        )
    )
    return align_to_product_master(
        sold, products.filter(F.lit(stretches > 0)), calendar
    ).fillna(0)


def trim_spikes(
    lines: DataFrame,
    products: DataFrame,
    calendar: Calendar,
    deviations: float = 3.0,
    margin: float = 1e-6,
) -> DataFrame:
    """Each product's base demand, after removing bulk days again and again until none stands out.

    A day stands out if it exceeds the mean of the remaining demand days by ``deviations`` sample
    standard deviations plus ``margin``. Only the largest days can go, so one walk down the sorted
    quantities performs every repetition, with no job per repetition and no limit on their number.
    """

    def ceiling(kept: Column) -> Column:
        days, total = kept["days"], kept["total"]
        variance = safe_divide(
            variance_numerator(days, total, kept["squares"]), days * (days - 1)
        )
        spread = F.sqrt(F.greatest(variance, F.lit(0.0)))
        return F.when(days > 1, safe_divide(total, days) + deviations * spread + margin)

    def state(
        days: Column, total: Column, squares: Column, limit: Column, cuts: Column
    ) -> Column:
        fields = {
            "days": days,
            "total": total,
            "squares": squares,
            "limit": limit,
            "cuts": cuts,
        }
        return F.struct(*[value.alias(name) for name, value in fields.items()])

    def visit(kept: Column, qty: Column) -> Column:
        rest = kept["days"] - 1, kept["total"] - qty, kept["squares"] - qty * qty
        return (
            F.when(qty > kept["limit"], state(*rest, kept["limit"], kept["cuts"]))
            .when(qty > ceiling(kept), state(*rest, ceiling(kept), kept["cuts"] + 1))
            .otherwise(kept.withField("limit", F.lit(None).cast("double")))
        )

    def visit_until_settled(kept: Column, qty: Column) -> Column:
        return F.when(kept["limit"].isNull(), kept).otherwise(visit(kept, qty))

    sums = F.col("demand_periods"), F.col("qty_sum"), F.col("qty_squares")
    untrimmed = state(*sums, F.lit(float("inf")), F.lit(0))
    sold = (
        repartition_by_keys(demand_days(lines, calendar), "partkey")
        .groupBy("partkey")
        .agg(
            F.sort_array(F.collect_list("qty"), asc=False).alias("sizes"),
            *moments(F.col("qty")),
        )
        .withColumn("kept", F.aggregate("sizes", untrimmed, visit_until_settled))
    )
    return align_to_product_master(sold, products, calendar).select(
        "partkey",
        coalesce_zero("kept.cuts").alias("rounds"),
        coalesce_zero(F.col("demand_periods") - F.col("kept.days")).alias("spike_days"),
        as_double(coalesce_zero(F.col("qty_sum") - F.col("kept.total"))).alias(
            "spike_qty"
        ),
        coalesce_zero("kept.days").alias("kept_days"),
        safe_divide("kept.total", "kept.days").alias("base_qty"),
    )


def assign_revenue_tiers(
    lines: DataFrame,
    products: DataFrame,
    calendar: Calendar,
    a_share: Decimal = Decimal("0.80"),
    b_share: Decimal = Decimal("0.95"),
) -> DataFrame:
    """Every product's revenue rank and A, B or C tier beside its demand class.

    A product is in tier A while the revenue ranked ahead of it is under ``a_share`` of all
    positive revenue, then in B up to ``b_share``. Revenue counts lines of any date, so it needs no
    calendar; without one, every product is lumpy.
    """
    calendar_day = F.when(calendar.contains(ship_date()), ship_date())
    sold = (
        lines.groupBy(F.col("l_partkey").alias("partkey"), calendar_day.alias("day"))
        .agg(F.sum("l_quantity").alias("qty"), F.sum(line_net_amount()).alias("net"))
        .groupBy("partkey")
        .agg(
            *moments(F.when(F.col("day").isNotNull(), F.col("qty"))),
            F.sum("net").alias("net"),
        )
    )
    listed = products.select(F.col("p_partkey").alias("partkey"))
    classified = classify_demand(listed.join(sold, "partkey", "left"), calendar)
    revenue = F.col("revenue")
    before = F.col("earned_before")
    total = F.col("earned_total")
    ranked = with_running_totals(
        classified.select(
            "partkey", coalesce_zero("net").alias("revenue"), "demand_class"
        ),
        [F.desc("revenue"), F.asc("partkey")],
        {"products": F.lit(1), "earned": F.when(revenue > 0, revenue)},
    )
    tier = (
        F.when(before < total * a_share, "A")
        .when(before < total * b_share, "B")
        .otherwise("C")
    )
    return ranked.select(
        "partkey",
        as_double(revenue).alias("revenue"),
        (F.col("products_before") + 1).alias("revenue_rank"),
        F.when(revenue > 0, safe_divide(before, total)).alias("share_before"),
        tier.alias("abc_class"),
        "demand_class",
    )
