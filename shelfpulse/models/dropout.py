"""The BG/NBD model of Fader, Hardie and Lee (2005), with time measured in days.

While active, a customer orders at a rate that is gamma(r, alpha) distributed across customers.
After each repeat order they drop out with a probability that is beta(a, b) distributed.
"""

from __future__ import annotations

import logging
from dataclasses import asdict, dataclass, fields
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfpulse.functions.dates import order_date
from shelfpulse.models.storage import load_parameters, save_parameters
from shelfpulse.operators.calendar import Calendar
from shelfpulse.operators.customers import dated_orders
from shelfpulse.sources.scratch import staged

log = logging.getLogger(__name__)

_LOG_BOUND = 20.0


@dataclass(frozen=True)
class DropoutModel:
    """A BG/NBD model defined by its four fitted parameters."""

    r: float = 1.0
    alpha: float = 1.0
    a: float = 1.0
    b: float = 1.0

    @classmethod
    def fit(
        cls, histories: DataFrame, tolerance: float = 1e-6, passes: int = 200
    ) -> DropoutModel:
        """Maximize the likelihood of all :func:`purchase_histories` by Newton's method.

        Each iteration computes the value, gradient and Hessian in a single aggregation. The
        parameters are optimized in log space to keep them positive, until the expected gain in
        log-likelihood per customer falls below ``tolerance``. Logs a warning if the fit does not
        converge within ``passes`` iterations.
        """
        likelihood = _LogLikelihood(histories)
        if not likelihood.customers:
            return cls()
        log_params = np.log([1.0, likelihood.days_per_repeat, 1.0, 4.0])
        value, gradient, hessian = likelihood.at(log_params)
        trust_radius = 1.0
        for _ in range(passes):
            # Use absolute eigenvalues to get an ascent direction even near a saddle point.
            eigenvalues, eigenvectors = np.linalg.eigh(hessian)
            step = eigenvectors @ (
                eigenvectors.T @ gradient / np.maximum(np.abs(eigenvalues), 1e-9)
            )
            step *= trust_radius / max(np.abs(step).max(), trust_radius)
            if gradient @ step < tolerance:
                break
            candidate = np.clip(log_params + step, -_LOG_BOUND, _LOG_BOUND)
            evaluation = likelihood.at(candidate)
            if evaluation[0] > value:
                log_params, (value, gradient, hessian), trust_radius = (
                    candidate,
                    evaluation,
                    min(2 * trust_radius, 2.0),
                )
            else:
                trust_radius = np.abs(step).max() / 4
        else:
            log.warning("the dropout model has not converged after %d passes", passes)
        return cls(*np.exp(log_params).tolist())

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> DropoutModel:
        return cls(**load_parameters(spark, path))

    def save(self, spark: SparkSession, path: str) -> None:
        save_parameters(spark, path, asdict(self))

    def score(self, histories: DataFrame) -> DataFrame:
        """Add the parameters and ``p_alive``, the probability that the customer is still active."""
        df = histories.withColumns(
            {name: F.lit(value) for name, value in asdict(self).items()}
        )
        return df.withColumn("p_alive", 1 / (1 + F.exp(_dropout_log_odds())))


def purchase_histories(orders: DataFrame) -> DataFrame:
    """Return each customer's BG/NBD frequency, recency and age as of the latest order date."""
    valid_orders = dated_orders(orders)
    first_order_date = F.min("day")
    as_of_date = Calendar.of_orders(valid_orders).last_day
    return (
        valid_orders.select("o_custkey", order_date().alias("day"))
        .distinct()
        .groupBy("o_custkey")
        .agg(
            (F.count("*") - 1).alias("repeat_days"),
            F.datediff(F.max("day"), first_order_date).alias("active_days"),
            F.datediff(as_of_date, first_order_date).alias("age_days"),
        )
    )


class _LogLikelihood:
    """The mean log-likelihood per customer, with its derivatives.

    Identical histories are deduplicated and weighted by customer count. Spark has no gamma
    function, but the gamma terms depend only on the number of repeat days, so they are computed
    on the driver from a histogram whose size is bounded by the calendar length.
    """

    def __init__(self, histories: DataFrame):
        self._patterns = staged(
            histories.groupBy("repeat_days", "active_days", "age_days").count()
        )
        histogram = (
            self._patterns.groupBy("repeat_days")
            .agg(F.sum("count"), F.sum(F.col("count") * F.col("age_days")))
            .collect()
        )
        repeat_days, customer_counts, age_days = (
            np.array(histogram, dtype=np.int64).reshape(-1, 3).T
        )
        self.customers = int(customer_counts.sum())
        self.days_per_repeat = (age_days.sum() + 1) / (
            repeat_days @ customer_counts + 1
        )
        self._repeating_beyond = (
            self.customers - np.bincount(repeat_days, customer_counts).cumsum()
        )
        self._sums = [F.sum(F.col("count") * term) for term in _timing_terms()]

    def at(self, log_params: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the value, gradient and Hessian with respect to the log parameters."""
        parameters = np.exp(log_params)
        scored = DropoutModel(*parameters.tolist()).score(self._patterns)
        sums = np.array(scored.agg(*self._sums).collect()[0])
        upper_triangle = np.zeros((4, 4))
        upper_triangle[np.triu_indices(4)] = sums[5:]

        value, gradient, hessian = self._count_terms(*parameters)
        value += sums[0]
        gradient = (gradient + sums[1:5]) * parameters
        hessian += upper_triangle + np.triu(upper_triangle, 1).T
        hessian = hessian * np.outer(parameters, parameters) + np.diag(gradient)
        return (
            value / self.customers,
            gradient / self.customers,
            hessian / self.customers,
        )

    def _count_terms(
        self, r: float, alpha: float, a: float, b: float
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the value, gradient and Hessian of the count terms, summed over all customers.

        A customer contributes ``r ln(alpha)``, plus ``ln((r+j)(b+j)/(a+b+j))`` per repeat ``j``.
        """
        num_customers = self.customers
        tail_counts = self._repeating_beyond
        value = num_customers * r * np.log(alpha)
        gradient = num_customers * np.array([np.log(alpha), r / alpha, 0, 0])
        hessian = np.zeros((4, 4))
        hessian[:2, :2] = num_customers / alpha * np.array([[0, 1], [1, -r / alpha]])
        for sign, param_mask in (
            (1, [1, 0, 0, 0]),
            (1, [0, 0, 0, 1]),
            (-1, [0, 0, 1, 1]),
        ):
            factors = np.dot(param_mask, [r, alpha, a, b]) + np.arange(len(tail_counts))
            value += sign * tail_counts @ np.log(factors)
            gradient += sign * tail_counts @ (1 / factors) * np.array(param_mask)
            hessian -= (
                sign * tail_counts @ factors**-2 * np.outer(param_mask, param_mask)
            )
        return value, gradient, hessian


def _parameter_columns() -> list[Column]:
    return [F.col(field.name) for field in fields(DropoutModel)]


def _dropout_log_odds() -> Column:
    """Return the log-odds that a customer dropped out after their last order."""
    r, alpha, a, b = _parameter_columns()
    repeat_days = F.col("repeat_days")
    log_rate_ratio = F.log((alpha + F.col("age_days")) / (alpha + F.col("active_days")))
    log_odds = F.when(
        repeat_days > 0,
        F.log(a / (b + (repeat_days - 1))) + (r + repeat_days) * log_rate_ratio,
    )
    return log_odds.otherwise(float("-inf"))


def _timing_terms() -> list[Column]:
    """Return the log-likelihood's timing term, its 4 partials and 10 upper Hessian entries.

    The term is ``-(r + x) ln(alpha + T) + ln(1 + dropout odds)`` for each customer.
    """
    r, alpha, a, b = _parameter_columns()
    p_alive = F.col("p_alive")
    log_odds = _dropout_log_odds()
    p_dropout = 1 - p_alive
    shape = r + F.col("repeat_days")
    rate_if_alive = alpha + F.col("age_days")
    rate_if_dropout = alpha + F.col("active_days")
    posterior_b = b + F.greatest(F.col("repeat_days") - 1, F.lit(0))

    def expectation(func) -> Column:
        return p_alive * func(rate_if_alive) + p_dropout * func(rate_if_dropout)

    value = (
        -shape * F.log(rate_if_alive)
        + F.greatest(log_odds, F.lit(0.0))
        + F.log1p(F.exp(-F.abs(log_odds)))
    )
    mean_inverse_rate = expectation(lambda rate: 1 / rate)
    gradient = [
        -expectation(F.log),
        -shape * mean_inverse_rate,
        p_dropout / a,
        -p_dropout / posterior_b,
    ]
    log_rate_ratio = F.log(rate_if_alive / rate_if_dropout)
    log_odds_gradient = [
        log_rate_ratio,
        shape / rate_if_alive - shape / rate_if_dropout,
        1 / a,
        -1 / posterior_b,
    ]
    curvature_terms = {
        (0, 1): -mean_inverse_rate,
        (1, 1): shape * expectation(lambda rate: 1 / (rate * rate)),
        (2, 2): -p_dropout / (a * a),
        (3, 3): p_dropout / (posterior_b * posterior_b),
    }
    hessian = [
        p_alive * p_dropout * log_odds_gradient[i] * log_odds_gradient[j]
        + curvature_terms.get((i, j), 0)
        for i, j in combinations_with_replacement(range(4), 2)
    ]
    return [value, *gradient, *hessian]
