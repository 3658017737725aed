"""Incrementally maintained customer metrics for batch and streaming jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfpulse.functions.cadence import merge_order_summary_aggs, order_summary_aggs
from shelfpulse.functions.dates import order_date
from shelfpulse.functions.numbers import line_net_amount
from shelfpulse.operators.customers import compute_metrics_from_activity
from shelfpulse.sources import files
from shelfpulse.sources.scratch import cached
from shelfpulse.sources.upsert import COMPACTION_INTERVAL, MergeOnReadTable
from shelfpulse.sources.versioned import BatchId, VersionedTable

_LINE_SUM_COLUMNS = ("line_count", "net")
_ORDER_COLUMNS = ("o_custkey", "o_orderdate", "placed")


def build_order_events(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Union orders and lines, batch or streaming, into events keyed by ``o_orderkey``."""
    headers = orders.select(
        "o_orderkey", "o_custkey", "o_orderdate", F.lit(True).alias("placed")
    )
    line_items = lines.select(
        F.col("l_orderkey").alias("o_orderkey"),
        F.lit(1).alias("line_count"),
        line_net_amount().alias("net"),
    )
    return headers.unionByName(line_items, allowMissingColumns=True)


class CustomerState:
    """Three state tables in ``folder`` that let orders, lines and customers arrive out of order.

    ``customers`` holds running aggregates for every customer key seen, and whether the key is in
    the customer master yet. ``owners`` maps orders to customers. ``waiting`` buffers the totals of
    lines that arrive before their order, to be joined once it arrives. The last two are
    append-only and grow by one row per order. Each batch writes a table before the tables it is
    computed from, so an interrupted batch can be retried.
    """

    def __init__(
        self, spark: SparkSession, folder: str, fold_every: int = COMPACTION_INTERVAL
    ):
        self.folder = folder
        path = files.join(folder, "customers")
        self._customers = MergeOnReadTable(spark, path, ["c_custkey"], fold_every)
        self._waiting = VersionedTable(spark, files.join(folder, "waiting"))
        self._owners = VersionedTable(spark, files.join(folder, "owners"))

    @property
    def last_batch(self) -> BatchId | None:
        """The latest batch committed to all three tables."""
        latest = self._owners.latest()
        return latest and latest.batch

    def add(self, batch_id: BatchId, events: DataFrame, customers: DataFrame) -> bool:
        """Apply a batch of :func:`build_order_events` output and customer master rows.

        Return ``False`` if the batch is a replay.
        """
        is_new = not self._customers.has_applied(batch_id)
        if self._owners.has_applied(batch_id):
            return is_new
        if self._waiting.latest() is not None:
            matched = self._waiting.read().join(
                events.filter("placed"), "o_orderkey", "left_semi"
            )
            events = events.unionByName(matched, allowMissingColumns=True)
        order_aggs = [F.max(name).alias(name) for name in _ORDER_COLUMNS]

        # A single aggregation matches new orders to their new or buffered lines. Only unmatched
        # lines need a lookup against orders from earlier batches.
        with cached(
            events.groupBy("o_orderkey").agg(*order_aggs, *_line_sum_aggs())
        ) as per_order:
            orders = per_order.filter("placed")
            order_customers = orders.select("o_orderkey", "o_custkey")
            unmatched = per_order.filter(F.col("placed").isNull()).select(
                "o_orderkey", *_LINE_SUM_COLUMNS
            )
            prior_orders = order_customers.limit(0)
            if self._owners.latest() is not None:
                prior_orders = self._owners_around(unmatched)
            with cached(unmatched.join(prior_orders, "o_orderkey")) as late_lines:
                self._customers.upsert(
                    _compute_customer_deltas(orders, late_lines, customers),
                    batch_id,
                    _add_up,
                )
                if not self._waiting.has_applied(batch_id):
                    pending_lines = unmatched.join(
                        late_lines, "o_orderkey", "left_anti"
                    )
                    self._waiting.append(pending_lines.hint("rebalance"), batch_id)
            self._owners.append(order_customers.hint("rebalance"), batch_id)
        return is_new

    def unlisted(self, customers: DataFrame) -> DataFrame:
        """Return the customer master rows that have not been ingested yet."""
        if self._customers.store.latest() is None:
            return customers
        return customers.join(self.activity(), "c_custkey", "left_anti")

    def activity(self) -> DataFrame:
        """Return the order summary, ``line_count`` and exact ``net`` of customers in the master."""
        return self._customers.read().filter("listed").drop("listed")

    def metrics(self) -> DataFrame:
        """Return a snapshot of the current customer metrics, unaffected by later batches."""
        return compute_metrics_from_activity(self.activity())

    def _owners_around(self, order_keys: DataFrame) -> DataFrame:
        """Return the stored order-to-customer mappings within the range of ``order_keys``.

        When keys increase over time, Parquet statistics let the scan skip all but recent files.
        """
        min_key, max_key = order_keys.agg(
            F.min("o_orderkey"), F.max("o_orderkey")
        ).collect()[0]
        return self._owners.read().filter(F.col("o_orderkey").between(min_key, max_key))


def _line_sum_aggs() -> list[Column]:
    return [F.sum(name).alias(name) for name in _LINE_SUM_COLUMNS]


def _compute_customer_deltas(
    orders: DataFrame, late_lines: DataFrame, customers: DataFrame
) -> DataFrame:
    master_keys = customers.select(
        F.col("c_custkey").alias("o_custkey"), F.lit(True).alias("listed")
    )
    partial_aggregates = (
        orders.groupBy("o_custkey")
        .agg(*order_summary_aggs(order_date()), *_line_sum_aggs())
        .unionByName(
            late_lines.select("o_custkey", *_LINE_SUM_COLUMNS), allowMissingColumns=True
        )
        .unionByName(master_keys, allowMissingColumns=True)
        .dropna(subset="o_custkey")
    )
    return _aggregate_by_customer(
        partial_aggregates.withColumnRenamed("o_custkey", "c_custkey")
    )


def _add_up(stored: DataFrame, changes: DataFrame) -> DataFrame:
    return _aggregate_by_customer(stored.unionByName(changes))


def _aggregate_by_customer(partial_aggregates: DataFrame) -> DataFrame:
    summary_aggs = [agg.alias(name) for name, agg in merge_order_summary_aggs().items()]
    in_master = F.bool_or("listed").alias("listed")
    return partial_aggregates.groupBy("c_custkey").agg(
        in_master, *summary_aggs, *_line_sum_aggs()
    )
