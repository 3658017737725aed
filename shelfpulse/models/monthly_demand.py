"""A global model that forecasts monthly demand for all products a few months ahead.

Most products are too sparse to estimate their own seasonality, so each uses its family's seasonal
profile. Sales over the last month, quarter and year are each deseasonalized and projected to the
target month. The model is a linear combination of those three estimates and a fourth that grows
with the probability of zero sales. The weights minimize absolute error on historical forecasts.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfpulse.functions.dates import (
    month_index,
    month_index_from_date,
    month_start,
    ship_date,
)
from shelfpulse.functions.numbers import as_double, integers, coalesce_zero
from shelfpulse.models.storage import load_parameters, save_parameters
from shelfpulse.operators.forecasting import collect_month_map
from shelfpulse.sources.scratch import Stage, staged, workspace

log = logging.getLogger(__name__)

_LOOKBACK_MONTHS = {"last_month": 1, "last_quarter": 3, "last_year": 12}
_FEATURES = (*_LOOKBACK_MONTHS, "doubtful")
# Errors below this many units get the same weight, which keeps reweighting stable.
_MIN_ERROR = 0.1


@dataclass(frozen=True)
class MonthlyDemandModel:
    """The fitted feature weights and the forecast horizon in months."""

    weights: list[float]
    horizon: int

    @classmethod
    def fit(
        cls,
        sales: DataFrame,
        cutoff: date,
        horizon: int = 3,
        num_origins: int = 4,
        tolerance: float = 1e-3,
        passes: int = 50,
    ) -> MonthlyDemandModel:
        """Fit on ``num_origins`` forecast windows of :func:`monthly_sales` that end by ``cutoff``.

        Uses median regression via iteratively reweighted least squares (IRLS). Each iteration
        builds the 4x4 normal equations in a single aggregation over all products. Stops once the
        relative change in loss is within ``tolerance``, and logs a warning if the fit does not
        converge within ``passes`` iterations.
        """
        if not 1 <= horizon <= 12:
            raise ValueError("the horizon is between 1 and 12 months")
        origins = [
            month_index_from_date(cutoff) - horizon * i
            for i in range(1, num_origins + 1)
        ]
        features = [F.col(name) for name in _FEATURES]
        actual = F.col("actual")
        normal_equations = [
            F.array(
                *[
                    F.sum(row * column / F.col("error"))
                    for column in (*features, actual)
                ]
            )
            for row in features
        ]
        model = cls([0.0] * len(features), horizon)
        error = 1 + F.abs("last_year")
        prev_loss = 0.0
        with workspace(sales.sparkSession) as stage:
            examples = stage(
                _build_examples(sales, origins, horizon, stage).select(
                    *_FEATURES, "actual"
                )
            )
            for _ in range(passes):
                weighted = examples.withColumn("error", error)
                loss, *sums = weighted.agg(
                    coalesce_zero(F.sum("error")), *normal_equations
                ).first()
                if abs(loss - prev_loss) <= tolerance * loss:
                    return model
                sums = np.nan_to_num(np.array(sums, dtype=float))
                weights, *_ = np.linalg.lstsq(sums[:, :-1], sums[:, -1], rcond=1e-10)
                model, prev_loss = cls(weights.tolist(), horizon), loss
                error = F.greatest(
                    F.abs(actual - model._prediction()), F.lit(_MIN_ERROR)
                )
        log.warning("the demand model has not converged after %d passes", passes)
        return model

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> MonthlyDemandModel:
        return cls(**load_parameters(spark, path))

    def save(self, spark: SparkSession, path: str) -> None:
        save_parameters(spark, path, asdict(self))

    def forecast(
        self, sales: DataFrame, products: DataFrame, cutoff: date
    ) -> DataFrame:
        """Return ``forecast_qty`` and ``actual_qty`` per product and month from ``cutoff``."""
        origin = month_index_from_date(cutoff)
        months = F.explode(integers(range(origin, origin + self.horizon)))
        product_months = products.select(
            F.col("p_partkey").alias("partkey"), months.alias("month")
        )
        examples = _build_examples(sales, [origin], self.horizon)
        return product_months.join(examples, ["partkey", "month"], "left").select(
            "partkey",
            month_start(F.col("month")).alias("month_start"),
            coalesce_zero(self._prediction()).alias("forecast_qty"),
            coalesce_zero("actual").alias("actual_qty"),
        )

    def _prediction(self) -> Column:
        """Return the prediction, clipped at 0 unless the last year's net quantity is negative."""
        weighted_sum = sum(
            weight * F.col(name) for weight, name in zip(self.weights, _FEATURES)
        )
        return F.when(F.col("last_year") < 0, weighted_sum).otherwise(
            F.greatest(weighted_sum, F.lit(0.0))
        )


def monthly_sales(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate lines by known product and ship month: ``partkey, family, month, qty, lines``."""
    return (
        lines.dropna(subset="l_shipdate")
        .groupBy(
            F.col("l_partkey").alias("partkey"), month_index(ship_date()).alias("month")
        )
        .agg(
            as_double(coalesce_zero(F.sum("l_quantity"))).alias("qty"),
            F.count("*").alias("lines"),
        )
        .join(products, F.col("partkey") == F.col("p_partkey"))
        .select("partkey", F.col("p_type").alias("family"), "month", "qty", "lines")
    )


def _seasonal_profiles(sales: DataFrame, origins: Sequence[int]) -> DataFrame:
    """Return ``season`` per family and origin: smoothed line counts for the prior 12 months."""

    def smoothed_count(offset: Column) -> Column:
        month = F.col("origin") - 12 + F.pmod(offset, F.lit(12))
        return coalesce_zero(F.try_element_at("monthly", month)) + 1

    profile = F.transform(
        integers(range(12)),
        lambda i: smoothed_count(i - 1) + 2 * smoothed_count(i) + smoothed_count(i + 1),
    )
    return (
        sales.groupBy("family", "month")
        .agg(F.sum("lines").alias("lines"))
        .groupBy("family")
        .agg(collect_month_map("lines").alias("monthly"))
        .withColumn("origin", F.explode(F.lit(list(origins))))
        .select("family", "origin", profile.alias("season"))
    )


def _build_examples(
    sales: DataFrame, origins: Sequence[int], horizon: int, stage: Stage = staged
) -> DataFrame:
    """Build features from only the year before each origin, with ``actual`` per target month."""
    month_offset = F.col("month") - F.col("origin")
    qty = F.col("qty")
    lookback_aggs = [
        F.sum(F.when(month_offset.between(-n, -1), qty)).alias(name)
        for name, n in _LOOKBACK_MONTHS.items()
    ]
    sales_by_origin = (
        sales.withColumn("origin", F.explode(F.lit(list(origins))))
        .filter(month_offset.between(-12, horizon - 1))
        .groupBy("partkey", "family", "origin")
        .agg(
            *lookback_aggs,
            F.sum(F.when(month_offset < 0, F.col("lines"))).alias("lines"),
            F.array(
                *[F.sum(F.when(month_offset == step, qty)) for step in range(horizon)]
            ).alias("next"),
        )
    )
    # Stage the profiles so Spark knows they are small, or it would shuffle all products by family.
    profiles = stage(
        _seasonal_profiles(sales, origins).toDF(
            "season_family", "season_origin", "season"
        )
    )
    join_condition = F.col("family").eqNullSafe(F.col("season_family")) & (
        F.col("origin") == F.col("season_origin")
    )

    def project_to_target(total_col: str, months: int) -> Column:
        lookback_weight = sum(F.get("season", i) for i in range(12 - months, 12))
        return coalesce_zero(total_col) * F.get("season", "step") / lookback_weight

    return (
        sales_by_origin.join(profiles, join_condition)
        .select("*", F.posexplode("next").alias("step", "actual"))
        .select(
            "partkey",
            (F.col("origin") + F.col("step")).alias("month"),
            *[
                project_to_target(name, months).alias(name)
                for name, months in _LOOKBACK_MONTHS.items()
            ],
            (
                project_to_target("last_year", 12)
                * F.exp(-project_to_target("lines", 12))
            ).alias("doubtful"),
            coalesce_zero("actual").alias("actual"),
        )
    )
