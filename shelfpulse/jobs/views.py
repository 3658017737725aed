"""Catalog views for analysts, with key tests. The views always reflect the current source data.

A catalog stores a view as SQL text, so the two metric models are reimplemented here in Spark SQL.
Their query plans match the operators', and the calendar is a subquery re-evaluated on every read.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shelfpulse.functions.cadence import (
    DAYS_PER_YEAR,
    INTERVAL_BUCKETS,
    LONGEST_INTERVAL_BUCKET,
)
from shelfpulse.functions.demand import (
    DEFAULT_THRESHOLDS,
    ERRATIC,
    INTERMITTENT,
    LUMPY,
    SMOOTH,
    DemandThresholds,
)
from shelfpulse.functions.numbers import as_fraction
from shelfpulse.operators.quality import run_key_tests, union_with_label
from shelfpulse.parallel import run_in_parallel
from shelfpulse.sources.catalog import ensure_database
from shelfpulse.sources.tables import CUSTOMER_VERSIONS, Sources


@dataclass(frozen=True)
class ViewModel:
    """A view definition whose ``key`` is declared unique and non-null."""

    name: str
    key: Sequence[str]
    define: Callable[[Sources], str]

    def publish(self, sources: Sources, database: str) -> None:
        """Create or replace the view in ``database``. No data is materialized."""
        query = self.define(sources)
        sources.spark.sql(f"CREATE OR REPLACE VIEW {database}.{self.name} AS {query}")


def product_demand(
    sources: Sources, borders: DemandThresholds = DEFAULT_THRESHOLDS
) -> str:
    """Return the SQL for each product's demand metrics and class over the order date range."""

    def compare_cv2(threshold: float) -> str:
        numerator, denominator = as_fraction(threshold)
        return f"""coalesce(
            sign(try_subtract(
                try_multiply(squares, days * days * {denominator}),
                try_multiply(try_multiply(total, total), (days - 1) * {numerator} + days * {denominator}))),
            sign(cv2 - {threshold}))"""

    return f"""
        WITH calendar AS (
            SELECT min(date(o_orderdate)) AS first_day, max(date(o_orderdate)) AS last_day,
                   bigint(datediff(last_day, first_day) + 1) AS days
            FROM {sources.sql_name(sources.names.orders)}),
        daily AS (
            SELECT l_partkey, sum(l_quantity) AS qty
            FROM {sources.sql_name(sources.names.lines)}
            WHERE date(l_shipdate) >= (SELECT first_day FROM calendar)
              AND date(l_shipdate) <= (SELECT last_day FROM calendar)
            GROUP BY l_partkey, date(l_shipdate)),
        sold AS (
            SELECT l_partkey, count_if(qty > 0) AS demand_days, sum(qty) AS total,
                   sum(qty * qty) AS squares
            FROM daily GROUP BY l_partkey),
        series AS (
            SELECT p_partkey AS partkey, sold.*, (SELECT days FROM calendar) AS days
            FROM {sources.sql_name(sources.names.products)}
            LEFT JOIN sold ON l_partkey = p_partkey),
        measured AS (
            SELECT *, try_divide(days, demand_days) AS ADI,
                   coalesce(double(try_multiply(days, squares) - try_multiply(total, total)),
                            days * double(squares) - pow(total, 2)) AS scatter,
                   try_divide(greatest(scatter, 0) * days, pow(total, 2) * (days - 1)) AS cv2
            FROM series WHERE days > 0)
        SELECT partkey, ADI, cv2, double(coalesce(total, 0)) / days AS avg_qty,
               CASE WHEN cv2 IS NULL THEN '{LUMPY}'
                    WHEN ADI < {borders.smooth_adi} AND {compare_cv2(borders.smooth_cv2)} <= 0
                        THEN '{SMOOTH}'
                    WHEN ADI >= {borders.adi} AND {compare_cv2(borders.cv2)} < 0
                        THEN '{INTERMITTENT}'
                    WHEN ADI < {borders.adi} AND {compare_cv2(borders.cv2)} >= 0 THEN '{ERRATIC}'
                    ELSE '{LUMPY}' END AS demand_class
        FROM measured"""


def customer_metrics(sources: Sources) -> str:
    """Return the SQL for order cadence metrics and lifetime value of customers with line items."""
    bucket_cases = " ".join(
        f"WHEN gap <= {days} THEN '{label}'" for days, label in INTERVAL_BUCKETS
    )
    scaled_order_count = f"order_count * {round(DAYS_PER_YEAR * 100)}"
    return f"""
        WITH totals AS (
            SELECT l_orderkey, sum(l_extendedprice * (1 - l_discount)) AS net
            FROM {sources.sql_name(sources.names.lines)} GROUP BY l_orderkey),
        activity AS (
            SELECT o_custkey, count(*) AS order_count, count(l_orderkey) AS filled, sum(net) AS net,
                   datediff(max(date(o_orderdate)), min(date(o_orderdate))) AS span,
                   try_divide(span, count(o_orderdate) - 1) AS gap
            FROM {sources.sql_name(sources.names.orders)}
            LEFT JOIN totals ON l_orderkey = o_orderkey GROUP BY o_custkey)
        SELECT c_custkey, gap AS avg_days_between_orders,
               if(span > 0, ((2 * {scaled_order_count} + span) DIV (2 * span)) / 100, 0)
                   AS purchase_freq_per_year,
               double(net) AS lifetime_value,
               CASE {bucket_cases} ELSE '{LONGEST_INTERVAL_BUCKET}' END AS interval_bucket
        FROM activity JOIN {sources.sql_name(sources.names.customers)} ON c_custkey = o_custkey
        WHERE filled > 0"""


def current_customers(sources: Sources) -> str:
    """Return the SQL that selects the current records from the customer history table."""
    return f"SELECT * FROM {sources.sql_name(CUSTOMER_VERSIONS)} WHERE is_current"


METRIC_MODELS = (
    ViewModel("product_demand", ["partkey"], product_demand),
    ViewModel("customer_metrics", ["c_custkey"], customer_metrics),
)
VIEW_MODELS = (
    *METRIC_MODELS,
    ViewModel("current_customers", ["c_custkey"], current_customers),
)


def publish_views(
    sources: Sources, database: str, models: Sequence[ViewModel] = VIEW_MODELS
) -> None:
    """Publish each model as a persistent view, visible to all sessions that share the catalog."""
    ensure_database(sources.spark, database)
    run_in_parallel(
        sources.spark, *[partial(model.publish, sources, database) for model in models]
    )


def run_view_tests(
    spark: SparkSession, database: str, models: Sequence[ViewModel] = VIEW_MODELS
) -> DataFrame:
    """Run ``unique`` and ``not_null`` tests on each published view, continuing past failed tests."""

    def run_model_tests(model: ViewModel) -> tuple[str, DataFrame]:
        return model.name, run_key_tests(
            spark.table(f"{database}.{model.name}"), model.key
        )

    results = run_in_parallel(
        spark, *[partial(run_model_tests, model) for model in models]
    )
    return union_with_label("model", dict(results))
