"""Streaming jobs that update customer metrics from orders and order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfpulse.functions.cadence import (
    merge_order_summary_aggs,
    interval_bucket,
    mean_order_interval,
    order_summary_aggs,
)
from shelfpulse.functions.dates import order_date
from shelfpulse.functions.numbers import as_double
from shelfpulse.jobs.customer_state import CustomerState, build_order_events
from shelfpulse.sources import files
from shelfpulse.sources.upsert import COMPACTION_INTERVAL, MergeOnReadTable
from shelfpulse.streaming.runner import run_idempotent_batches


class CadenceJob:
    """Maintains each customer's order gaps and interval bucket, allowing for out-of-order data.

    A late order splits an existing gap, so computing the longest gap requires all of the customer's
    order dates. They are stored as a set, so state is bounded by the date range, not order count.
    """

    def __init__(
        self, spark: SparkSession, folder: str, fold_every: int = COMPACTION_INTERVAL
    ):
        self.folder = folder
        self.table = MergeOnReadTable(
            spark, files.join(folder, "cadence"), ["o_custkey"], fold_every
        )

    def run(self, orders: DataFrame, every: str | None = None) -> StreamingQuery:
        """Process the available orders, or keep running with trigger interval ``every``."""
        valid_df = orders.select("o_custkey", "o_orderdate").dropna(subset="o_custkey")
        return run_idempotent_batches(valid_df, self._apply, self.folder, every)

    def read(self) -> DataFrame:
        """Return the stored order cadence metrics for each customer."""
        return self.table.read().drop("dated_orders", "days")

    def _apply(self, orders: DataFrame, batch_id: int) -> None:
        order_dates = F.collect_set(order_date()).alias("days")
        updates_df = orders.groupBy("o_custkey").agg(
            *order_summary_aggs(order_date()), order_dates
        )
        self.table.upsert(updates_df, batch_id, self._merge)

    @staticmethod
    def _merge(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        summary_aggs = [
            agg.alias(name) for name, agg in merge_order_summary_aggs().items()
        ]
        order_dates = F.sort_array(F.array_distinct(F.flatten(F.collect_list("days"))))
        gaps = F.transform(
            "days", lambda day, index: F.datediff(day, F.get("days", index - 1))
        )
        same_day_gap = F.when(F.col("dated_orders") > 1, 0)
        return (
            existing_df.select(*updates_df.columns)
            .unionByName(updates_df)
            .groupBy("o_custkey")
            .agg(*summary_aggs, order_dates.alias("days"))
            .withColumns(
                {
                    "avg_days_between_orders": mean_order_interval(),
                    "longest_gap_days": F.coalesce(F.array_max(gaps), same_day_gap),
                    "interval_bucket": interval_bucket(mean_order_interval()),
                }
            )
        )


class LifetimeValueJob:
    """Maintains customer lifetime value from the order and line streams, in any arrival order.

    A stream-stream join without a watermark would keep every line in state indefinitely. Instead,
    both streams feed one query that buffers only per-order totals for lines with no order yet.
    """

    def __init__(
        self, spark: SparkSession, folder: str, fold_every: int = COMPACTION_INTERVAL
    ):
        self.folder = folder
        self.state = CustomerState(spark, folder, fold_every)

    def run(
        self,
        orders: DataFrame,
        lines: DataFrame,
        customers: DataFrame,
        every: str | None = None,
    ) -> StreamingQuery:
        """Process the available orders and lines, or keep running with trigger interval ``every``.

        ``customers`` is a static DataFrame, ingested with the first new batch after each start.
        """
        new_customers = self.state.unlisted(customers)

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            nonlocal new_customers
            if self.state.add(batch_id, batch_df, new_customers):
                new_customers = customers.limit(0)

        return run_idempotent_batches(
            build_order_events(orders, lines), process_batch, self.folder, every
        )

    def read(self) -> DataFrame:
        """Return ``c_custkey, line_count, lifetime_value`` where ``line_count > 0``."""
        customers_with_lines = self.state.activity().filter(F.col("line_count") > 0)
        return customers_with_lines.select(
            "c_custkey", "line_count", as_double("net").alias("lifetime_value")
        )
