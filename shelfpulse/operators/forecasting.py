"""Classical time series forecasts, computed for all products in parallel.

Each product's series has at most one value per calendar day or month, regardless of sales volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfpulse.functions.dates import month_index, ship_date
from shelfpulse.functions.demand import moments, merge_moment_aggs
from shelfpulse.functions.numbers import (
    as_double,
    evaluate_once,
    integers,
    coalesce_zero,
    safe_divide,
)
from shelfpulse.operators.calendar import Calendar
from shelfpulse.operators.demand import (
    classify_demand,
    aggregate_daily_demand,
    demand_days,
    align_to_product_master,
    filter_lines_in_calendar,
)
from shelfpulse.operators.skew import repartition_by_keys

SMOOTHING_WEIGHTS = tuple(tenths / 10 for tenths in range(1, 10))


def collect_month_map(value_col: str) -> Column:
    """Aggregate one row per ``month`` into a map from month index to ``value_col``."""
    return F.map_from_entries(F.collect_list(F.struct("month", as_double(value_col))))


def densify_month_map(sparse_map: Column | str, months: range) -> Column:
    """Convert a :func:`collect_month_map` result to a zero-filled array over ``months``."""

    def to_dense_array(month_map: Column) -> Column:
        return F.transform(
            integers(months),
            lambda month: coalesce_zero(F.try_element_at(month_map, month)),
        )

    return evaluate_once(sparse_map, to_dense_array)


def forecast_croston(
    lines: DataFrame, products: DataFrame, calendar: Calendar, alpha: float = 0.1
) -> DataFrame:
    """Forecast daily demand using Croston (1972), with and without the Syntetos-Boylan correction.

    Demand size and interval are exponentially smoothed over the demand days. The recurrence is
    unrolled into a weighted sum, where a day's weight decays by a factor of ``1 - alpha`` for each
    later demand day.
    """
    recency_window = Window.partitionBy("partkey").orderBy(F.desc("day"))
    position = calendar.position(F.col("day")) + 1
    prev_position = F.col("previous")
    decay_weight = F.pow(1 - alpha, "later_days") * F.when(
        prev_position.isNull(), 1.0
    ).otherwise(alpha)
    smoothed_demand = (
        demand_days(lines, calendar)
        .withColumns(
            {
                "previous": F.lead(position).over(recency_window),
                "later_days": F.row_number().over(recency_window) - 1,
            }
        )
        .groupBy("partkey")
        .agg(
            F.sum(decay_weight * F.col("qty")).alias("demand_size"),
            F.sum(decay_weight * (position - coalesce_zero(prev_position))).alias(
                "demand_interval"
            ),
        )
    )
    demand_rate = coalesce_zero(safe_divide("demand_size", "demand_interval"))
    return align_to_product_master(smoothed_demand, products, calendar).withColumns(
        {"croston_qty": demand_rate, "corrected_qty": (1 - alpha / 2) * demand_rate}
    )


def tune_exponential_smoothing(
    lines: DataFrame,
    products: DataFrame,
    calendar: Calendar,
    alphas: Sequence[float] = SMOOTHING_WEIGHTS,
) -> DataFrame:
    """Forecast next month's demand by exponential smoothing, tuning ``alpha`` per product.

    The level is initialized from the first full month. The smallest ``alpha`` that minimizes the
    one-step-ahead mean squared error, within floating-point tolerance, is selected.
    """
    months = calendar.whole_months
    alphas = sorted(map(float, alphas))
    min_sse = F.array_min("trials.squares")
    best_fit = F.filter("trials", lambda fit: fit["squares"] <= min_sse * (1 + 1e-9))[0]
    monthly_demand = (
        filter_lines_in_calendar(lines, calendar)
        .groupBy(
            F.col("l_partkey").alias("partkey"), month_index(ship_date()).alias("month")
        )
        .agg(F.sum("l_quantity").alias("qty"))
    )
    product_fits = (
        repartition_by_keys(monthly_demand, "partkey")
        .groupBy("partkey")
        .agg(densify_month_map(collect_month_map("qty"), months).alias("series"))
        .withColumn(
            "trials", _evaluate_smoothing_weights(F.col("series"), len(months), alphas)
        )
        .select("partkey", F.inline(F.array(best_fit)))
    )
    return align_to_product_master(
        product_fits, products.filter(F.lit(len(months) > 1)), calendar
    ).select(
        "partkey",
        F.coalesce("alpha", F.lit(alphas[0])).alias("alpha"),
        F.sqrt(safe_divide(coalesce_zero("squares"), len(months) - 1)).alias("rmse"),
        coalesce_zero("level").alias("forecast_qty"),
    )


def _evaluate_smoothing_weights(
    series: Column, length: int, alphas: list[float]
) -> Column:
    """Return the sum of squared errors (``squares``) and final ``level`` for each ``alpha``.

    Each error is the first difference of the series plus ``1 - alpha`` times the previous error,
    so the level only needs to be computed at the end of the fold.
    """

    def make_state(error: Column, prev_sse: Column) -> Column:
        return F.struct(error.alias("error"), prev_sse.alias("earlier_squares"))

    def compute_sse(state: Column) -> Column:
        return state["earlier_squares"] + state["error"] * state["error"]

    def evaluate_alpha(diffs: Column, alpha: Column) -> Column:
        return F.aggregate(
            diffs,
            make_state(F.lit(0.0), F.lit(0.0)),
            lambda state, diff: make_state(
                diff + (1 - alpha) * state["error"], compute_sse(state)
            ),
            lambda state: F.struct(
                alpha.alias("alpha"),
                compute_sse(state).alias("squares"),
                (F.get(series, length - 1) - (1 - alpha) * state["error"]).alias(
                    "level"
                ),
            ),
        )

    return evaluate_once(
        F.transform(integers(range(1, length)), lambda i: series[i] - series[i - 1]),
        lambda diffs: F.transform(
            F.lit(alphas), lambda alpha: evaluate_alpha(diffs, alpha)
        ),
    )


def backtest_forecasts(
    lines: DataFrame, products: DataFrame, calendar: Calendar
) -> DataFrame:
    """Compute rolling-origin errors of three baseline monthly forecasts per demand class.

    Each full month with twelve months of history is forecast using ``last_month``, ``last_year``
    and ``mean_12``. The demand class and monthly totals come from a single line item scan.
    """
    months = calendar.whole_months
    product_stats = (
        repartition_by_keys(aggregate_daily_demand(lines, calendar), "partkey")
        .groupBy("partkey", month_index("day").alias("month"))
        .agg(*moments(F.col("qty")))
        .groupBy("partkey")
        .agg(*merge_moment_aggs(), collect_month_map("qty_sum").alias("monthly"))
    )

    def get_lagged_qty(lag: int) -> Column:
        return F.get("series", F.col("origin") - lag)

    actual = get_lagged_qty(0)
    baselines = {
        "last_month": get_lagged_qty(1),
        "last_year": get_lagged_qty(12),
        "mean_12": sum(get_lagged_qty(lag) for lag in range(1, 13)) / 12,
    }
    error_metrics = [
        F.struct(
            F.lit(method).alias("method"),
            F.count("*").alias("forecasts"),
            F.avg(method).alias("mae"),
            F.sqrt(F.avg(F.col(method) * F.col(method))).alias("rmse"),
            safe_divide(F.sum(method), F.sum("volume")).alias("wape"),
        )
        for method in baselines
    ]
    return (
        classify_demand(
            align_to_product_master(product_stats, products, calendar), calendar
        )
        .withColumn("series", densify_month_map("monthly", months))
        .withColumn("origin", F.explode(integers(range(12, len(months)))))
        .select(
            "demand_class",
            F.abs(actual).alias("volume"),
            *[
                F.abs(actual - forecast).alias(method)
                for method, forecast in baselines.items()
            ],
        )
        .groupBy("demand_class")
        .agg(F.array(*error_metrics).alias("scores"))
        .select("demand_class", F.inline("scores"))
    )
