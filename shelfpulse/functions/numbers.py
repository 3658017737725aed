"""Monetary and general arithmetic helpers.

Sums keep the source data type, so decimal totals are exact regardless of partitioning.
They are cast to double only in ratios and final results.
"""

from __future__ import annotations

from collections.abc import Callable
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F


def line_net_amount() -> Column:
    """Return the line amount after discount and before tax; null if price or discount is null."""
    return F.col("l_extendedprice") * (1 - F.col("l_discount"))


def coalesce_zero(value: Column | str) -> Column:
    """Replace nulls in ``value`` with 0."""
    return F.coalesce(value, F.lit(0))


def as_double(value: Column | str | float) -> Column:
    """Convert a column, column name or number to a double column."""
    return (F.col(value) if isinstance(value, str) else F.lit(value)).cast("double")


def as_fraction(number: float) -> tuple[int, int]:
    """Return the numerator and denominator of a decimal number, e.g. ``(49, 100)`` for 0.49."""
    return Fraction(number).limit_denominator().as_integer_ratio()


def safe_divide(
    dividend: Column | str | float, divisor: Column | str | float
) -> Column:
    """Return the quotient as a double, or null if the divisor is 0."""
    return F.try_divide(as_double(dividend), as_double(divisor))


def integer_divide(dividend: Column, divisor: Column) -> Column:
    """Return the exact integer quotient."""
    return F.call_function("div", dividend, divisor)


def integers(values: range) -> Column:
    """Convert a range to an array column. Unlike plain ``sequence``, this handles empty ranges."""
    if not values:
        return F.array().cast("array<int>")
    return F.sequence(F.lit(values[0]), F.lit(values[-1]), F.lit(values.step))


def evaluate_once(value: Column | str, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once.

    Otherwise Spark may inline ``value`` into a lambda and recompute it for each element.
    """
    return F.transform(F.array(value), func)[0]


def clipped_log1p(value: Column | str) -> Column:
    """Return ``ln(1 + max(value, 0))`` to scale a long-tailed feature for modeling."""
    return F.log1p(F.greatest(as_double(value), F.lit(0.0)))
