"""Models for repeat purchase probability and future customer spend.

Both models are trained as of one horizon before the cutoff: features come from order cadence up to
that date, and labels from the orders between it and the cutoff. Training reads nothing dated on or
after the cutoff. Both are generalized linear models, fitted on all customers with Spark ML.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfpulse.functions.dates import order_date
from shelfpulse.functions.numbers import (
    as_double,
    clipped_log1p,
    coalesce_zero,
    safe_divide,
)
from shelfpulse.models.storage import load_parameters, save_parameters
from shelfpulse.operators.customers import (
    dated_orders,
    join_known_customers,
    orders_with_totals,
)
from shelfpulse.sources import files
from shelfpulse.sources.scratch import workspace

HORIZON_DAYS = 180
# Prior order interval added for every customer, so the mean interval is defined for a single order.
_PRIOR_GAP_DAYS = 90
# Pseudo-count of orders used to shrink a customer's mean order value towards the global mean.
_PRIOR_ORDERS = 3
# Subdirectories of a saved value model.
_ORDER_COUNT = "order_count"
_ORDER_VALUE = "order_value"


def fit_repeat_model(
    orders: DataFrame, cutoff: date, path: str, horizon_days: int = HORIZON_DAYS
) -> None:
    """Fit and save a logistic model of whether a customer orders within the horizon."""
    _fit_glm(orders, cutoff, horizon_days, "binomial", F.col("orders_after") > 0).save(
        path
    )


def score_repeat_model(
    orders: DataFrame, cutoff: date, path: str, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Return each existing customer's reorder ``probability`` and ``ordered_again`` label."""
    scored = GeneralizedLinearRegressionModel.load(path).transform(
        _build_customer_features(orders, cutoff, horizon_days)
    )
    return scored.select(
        "o_custkey",
        F.col("prediction").alias("probability"),
        (F.col("orders_after") > 0).alias("ordered_again"),
    )


def fit_value_model(
    orders: DataFrame,
    lines: DataFrame,
    customers: DataFrame,
    cutoff: date,
    path: str,
    horizon_days: int = HORIZON_DAYS,
) -> None:
    """Fit a Poisson model of order count in the horizon and save it with the mean order value."""
    orders_by_customer = orders_with_totals(
        orders.filter(order_date() < cutoff), lines
    ).groupBy("o_custkey")
    customer_spend = orders_by_customer.agg(
        F.sum("net").alias("spent"), F.count("*").alias("orders")
    )
    mean_value_expr = coalesce_zero(safe_divide(F.sum("spent"), F.sum("orders")))
    mean_order_value = (
        join_known_customers(customer_spend, customers).agg(mean_value_expr).first()[0]
    )
    save_parameters(
        orders.sparkSession,
        files.join(path, _ORDER_VALUE),
        {"typical": mean_order_value},
    )
    count_model = _fit_glm(
        orders, cutoff, horizon_days, "poisson", F.col("orders_after")
    )
    count_model.save(files.join(path, _ORDER_COUNT))


def score_value_model(
    orders: DataFrame,
    lines: DataFrame,
    customers: DataFrame,
    cutoff: date,
    path: str,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Return each existing customer's ``predicted_value`` and ``actual_value`` for the horizon.

    The prediction is the expected order count times the customer's mean order value, which is
    shrunk towards the saved global mean for customers with few orders. It does not depend on
    which other customers are scored.
    """
    in_history, in_horizon = _period_filters(cutoff, horizon_days)
    spend_aggs = [
        as_double(coalesce_zero(F.sum(F.when(in_period, F.col("net"))))).alias(name)
        for name, in_period in (("spent", in_history), ("actual_value", in_horizon))
    ]
    features_df = _build_customer_features(
        orders_with_totals(orders, lines), cutoff, horizon_days, *spend_aggs
    )
    model = GeneralizedLinearRegressionModel.load(files.join(path, _ORDER_COUNT))
    scored = model.transform(join_known_customers(features_df, customers))

    mean_order_value = load_parameters(
        orders.sparkSession, files.join(path, _ORDER_VALUE)
    )["typical"]
    order_value = (F.col("spent") + _PRIOR_ORDERS * mean_order_value) / (
        F.col("orders") + _PRIOR_ORDERS
    )
    return scored.select(
        "c_custkey",
        F.greatest(F.col("prediction") * order_value, F.lit(0.0)).alias(
            "predicted_value"
        ),
        "actual_value",
    )


def _period_filters(cutoff: date, horizon_days: int) -> tuple[Column, Column]:
    horizon_end = cutoff + timedelta(days=horizon_days - 1)
    return order_date() < cutoff, order_date().between(cutoff, horizon_end)


def _feature_columns() -> list[Column]:
    mean_interval = (F.col("age") - F.col("silence") + _PRIOR_GAP_DAYS) / F.col(
        "orders"
    )
    count_cols = ("orders", "orders_last_quarter", "orders_last_year")
    return [
        clipped_log1p(value)
        for value in (
            *count_cols,
            "silence",
            "age",
            mean_interval,
            F.col("silence") / mean_interval,
        )
    ]


def _build_customer_features(
    orders: DataFrame, cutoff: date, horizon_days: int, *extra_aggs: Column
) -> DataFrame:
    """Build ``features`` and ``orders_after`` for customers who ordered before ``cutoff``."""
    in_history, in_horizon = _period_filters(cutoff, horizon_days)
    days_ago = F.when(in_history, F.datediff(F.lit(cutoff), order_date()))
    return (
        dated_orders(orders)
        .filter(in_history | in_horizon)
        .groupBy("o_custkey")
        .agg(
            F.count(days_ago).alias("orders"),
            F.count_if(days_ago <= 90).alias("orders_last_quarter"),
            F.count_if(days_ago <= 365).alias("orders_last_year"),
            F.min(days_ago).alias("silence"),
            F.max(days_ago).alias("age"),
            F.count_if(in_horizon).alias("orders_after"),
            *extra_aggs,
        )
        .filter(F.col("orders") > 0)
        .withColumn("features", array_to_vector(F.array(*_feature_columns())))
    )


def _fit_glm(
    orders: DataFrame, cutoff: date, horizon_days: int, family: str, label: Column
) -> GeneralizedLinearRegressionModel:
    features_df = _build_customer_features(
        orders, cutoff - timedelta(days=horizon_days), horizon_days
    )
    # Downweight high-volume customers so a few large accounts do not dominate the fit.
    weight = F.pow(1 + F.col("orders_last_year"), -0.5)
    examples = features_df.select(
        "features", as_double(label).alias("label"), weight.alias("weight")
    )
    # Low-weight pseudo-observations (labels 0 and 1) keep the fit defined on short or one-class data.
    zero_vector = array_to_vector(F.lit([0.0] * len(_feature_columns())))
    prior_labels = orders.sparkSession.range(2, numPartitions=1)
    prior_examples = prior_labels.select(zero_vector, as_double("id"), F.lit(0.01))
    regression = GeneralizedLinearRegression(
        family=family, weightCol="weight", regParam=1e-4, tol=1e-3
    )
    with workspace(orders.sparkSession) as stage:
        return regression.fit(stage(examples.union(prior_examples)))
