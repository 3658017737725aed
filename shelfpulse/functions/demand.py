"""Demand pattern metrics and classification.

A series is classified by its average demand interval (ADI: total periods / periods with demand)
and its squared coefficient of variation (cv2). Both derive from the series' *moments*, three sums
over the periods with shipments. Periods without shipments contribute nothing, so the series never
needs zero-filling, and moments are additive across disjoint parts of a series.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfpulse.functions.numbers import (
    as_double,
    as_fraction,
    coalesce_zero,
    safe_divide,
)

MOMENT_COLUMNS = ("demand_periods", "qty_sum", "qty_squares")

# The demand class labels, as stored in the product history table.
SMOOTH = "Smooth"
INTERMITTENT = "Intermittent"
ERRATIC = "Erratic"
LUMPY = "Lumpy"


@dataclass(frozen=True)
class DemandThresholds:
    """Demand classification thresholds.

    ``adi`` and ``cv2`` are the cut-offs of Syntetos, Boylan and Croston (2005). Daily series that
    include zero-demand days are far noisier than those cut-offs assume, so the product job
    classifies everything within the wider ``smooth_adi`` and ``smooth_cv2`` thresholds as smooth.
    """

    smooth_adi: float = 51
    smooth_cv2: float = 50
    adi: float = 1.32
    cv2: float = 0.49


DEFAULT_THRESHOLDS = DemandThresholds()


def moments(qty: Column) -> list[Column]:
    """Return the aggregate expressions for :data:`MOMENT_COLUMNS`, given one row per period."""
    return [
        F.count_if(qty > 0).alias("demand_periods"),
        F.sum(qty).alias("qty_sum"),
        F.sum(qty * qty).alias("qty_squares"),
    ]


def merge_moment_aggs() -> list[Column]:
    """Return the aggregate expressions that merge a series' moments across disjoint time ranges."""
    return [F.sum(name).alias(name) for name in MOMENT_COLUMNS]


def variance_numerator(periods: Column, total: Column, sum_squares: Column) -> Column:
    """Return the sample variance multiplied by ``periods * (periods - 1)``.

    Subtracts in the sums' native type, so decimals avoid catastrophic cancellation. Falls back to
    doubles only if that type overflows.
    """
    exact = F.try_multiply(periods, sum_squares) - F.try_multiply(total, total)
    approximate = periods * as_double(sum_squares) - F.pow(total, 2)
    return F.greatest(F.coalesce(as_double(exact), approximate), F.lit(0.0))


def squared_cv(periods: Column) -> Column:
    """Return sample variance over squared mean; null with fewer than two periods or a mean of 0."""
    total = F.col("qty_sum")
    numerator = variance_numerator(periods, total, F.col("qty_squares"))
    return safe_divide(numerator * periods, F.pow(total, 2) * (periods - 1))


def demand_measures(periods: Column) -> dict[str, Column]:
    """Return ADI, cv2 and mean quantity over ``periods`` periods, including zero-demand ones."""
    return {
        "ADI": safe_divide(periods, "demand_periods"),
        "cv2": squared_cv(periods),
        "avg_qty": safe_divide(coalesce_zero("qty_sum"), periods),
    }


def demand_class(
    periods: Column, thresholds: DemandThresholds = DEFAULT_THRESHOLDS
) -> Column:
    """Classify a daily series from its moments and measures; lumpy if those are undefined."""
    adi = F.col("ADI")
    quadrant = _quadrant_label(
        adi < thresholds.adi, _compare_cv2(thresholds.cv2, periods) < 0
    )
    is_smooth = (adi < thresholds.smooth_adi) & (
        _compare_cv2(thresholds.smooth_cv2, periods) <= 0
    )
    return (
        F.when(F.col("cv2").isNull(), LUMPY)
        .when(is_smooth, SMOOTH)
        .otherwise(F.coalesce(F.nullif(quadrant, F.lit(SMOOTH)), F.lit(LUMPY)))
    )


def quadrant_class(thresholds: DemandThresholds = DEFAULT_THRESHOLDS) -> Column:
    """Return the standard demand quadrant for ``ADI`` and ``cv2``; null if either is undefined."""
    return _quadrant_label(
        F.col("ADI") < thresholds.adi, F.round("cv2", 9) < thresholds.cv2
    )


def _compare_cv2(threshold: float, periods: Column) -> Column:
    """Return the sign of ``cv2 - threshold``, cross-multiplying the moments to avoid rounding.

    Falls back to the double ``cv2`` column only if the exact arithmetic overflows.
    """
    (numer, denom), count, total = (
        as_fraction(threshold),
        periods.cast("long"),
        F.col("qty_sum"),
    )
    difference = F.try_subtract(
        F.try_multiply(F.col("qty_squares"), count * count * denom),
        F.try_multiply(
            F.try_multiply(total, total), (count - 1) * numer + count * denom
        ),
    )
    return F.coalesce(F.sign(difference), F.sign(F.col("cv2") - threshold))


def _quadrant_label(is_frequent: Column, is_stable: Column) -> Column:
    labels = F.lit([LUMPY, INTERMITTENT, ERRATIC, SMOOTH])
    return F.get(labels, 2 * is_frequent.cast("int") + is_stable.cast("int"))
