"""Customer order frequency metrics.

The intervals between consecutive orders sum to the days between the first and last order. Their
mean therefore needs only two counts and two dates, the customer's *order summary*. Spark computes
it with partial aggregation, without sorting or shuffling a customer's individual orders.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfpulse.functions.numbers import safe_divide, integer_divide

DAYS_PER_YEAR = 365.25

# Interval buckets as stored in the customer history table: (maximum mean interval in days,
# label). The labels contain U+2264 and the non-breaking hyphen U+2011.
INTERVAL_BUCKETS = ((30, "≤30 days"), (90, "31‑90 days"), (180, "91‑180 days"))
LONGEST_INTERVAL_BUCKET = ">180 days"


def order_summary_aggs(order_date: Column) -> list[Column]:
    """Return the aggregate expressions that compute the order summary from orders."""
    return [
        F.count("*").alias("order_count"),
        F.count(order_date).alias("dated_orders"),
        F.min(order_date).alias("first_order"),
        F.max(order_date).alias("last_order"),
    ]


def merge_order_summary_aggs() -> dict[str, Column]:
    """Return the aggregate expressions that merge summaries of disjoint sets of orders."""
    return {
        "order_count": F.sum("order_count"),
        "dated_orders": F.sum("dated_orders"),
        "first_order": F.min("first_order"),
        "last_order": F.max("last_order"),
    }


def active_days() -> Column:
    """Return the number of days between the first and last order."""
    return F.datediff("last_order", "first_order")


def mean_order_interval() -> Column:
    """Return the mean days between consecutive dated orders, or null with fewer than two."""
    return safe_divide(active_days(), F.col("dated_orders") - 1)


def yearly_frequency() -> Column:
    """Return orders per active year, rounded half up to 2 decimals; 0 without a positive span.

    Uses integer arithmetic because doubles may round exact ties down.
    """
    numerator = F.col("order_count") * round(DAYS_PER_YEAR * 100)
    days = active_days()
    return F.when(
        days > 0, integer_divide(2 * numerator + days, 2 * days) / 100
    ).otherwise(0.0)


def interval_bucket(mean_interval: Column) -> Column:
    """Return the bucket label for a mean order interval. Nulls map to the longest bucket."""
    cases = [
        F.when(mean_interval <= max_days, label) for max_days, label in INTERVAL_BUCKETS
    ]
    return F.coalesce(*cases, F.lit(LONGEST_INTERVAL_BUCKET))
