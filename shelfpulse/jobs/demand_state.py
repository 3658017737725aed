"""Incrementally maintained product demand state, shared by batch refreshes and streaming jobs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfpulse.functions.dates import month_index
from shelfpulse.functions.demand import (
    DEFAULT_THRESHOLDS,
    MOMENT_COLUMNS,
    DemandThresholds,
    moments,
    merge_moment_aggs,
)
from shelfpulse.functions.numbers import coalesce_zero
from shelfpulse.operators.calendar import EMPTY_CALENDAR, Calendar
from shelfpulse.operators.demand import (
    DEMAND_COLUMNS,
    classify_demand,
    aggregate_daily_quantity,
)
from shelfpulse.sources import files
from shelfpulse.sources.scratch import cached
from shelfpulse.sources.upsert import COMPACTION_INTERVAL, MergeOnReadTable
from shelfpulse.sources.versioned import (
    BatchId,
    VersionedTable,
    assign_partitions,
    collect_partition_values,
)


class DemandState:
    """Two state tables in ``folder``: moments and class per product, and daily totals per batch.

    A late line item can change whether a day has positive demand, so daily totals must be retained.
    Only the days affected by a batch are looked up: their old moments are subtracted from each
    product and their new ones added, which is exact for decimal quantities. Only those days and
    products are written, unless the calendar is extended, which changes every product's metrics.
    Days outside the calendar and products missing from the master data are also retained, because
    both may come into scope later.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        thresholds: DemandThresholds = DEFAULT_THRESHOLDS,
        fold_every: int = COMPACTION_INTERVAL,
    ):
        self.folder, self.thresholds = folder, thresholds
        self._products = MergeOnReadTable(
            spark, files.join(folder, "products"), ["partkey"], fold_every
        )
        self._days = VersionedTable(spark, files.join(folder, "days"))

    @property
    def last_batch(self) -> BatchId | None:
        """The ID of the latest batch committed to both tables."""
        latest = self._days.latest()
        return latest and latest.batch

    @property
    def calendar(self) -> Calendar:
        """The date range over which the stored metrics are computed."""
        latest = self._products.store.latest()
        return (
            Calendar(*map(date.fromisoformat, latest.notes["calendar"]))
            if latest
            else EMPTY_CALENDAR
        )

    def add(
        self,
        batch_id: BatchId,
        lines: DataFrame,
        products: DataFrame,
        calendar: Calendar,
    ) -> bool:
        """Apply new line items and products and extend the calendar; return ``False`` on a replay.

        The products table is derived from the days table and written first, so an interrupted
        batch can be retried.
        """
        is_new = not self._products.has_applied(batch_id)
        calendar = calendar.widened(self.calendar)
        if not self._days.has_applied(batch_id):
            with cached(aggregate_daily_quantity(lines).dropna()) as incoming_days:
                if is_new:
                    self._update_products(batch_id, incoming_days, products, calendar)
                self._days.append(
                    assign_partitions(incoming_days, month_index("day")), batch_id
                )
        return is_new

    def unlisted(self, products: DataFrame) -> DataFrame:
        """Return the product master rows that have not been ingested yet."""
        if self._products.store.latest() is None:
            return products
        listed = self._products.read().filter("listed")
        return products.join(
            listed, F.col("p_partkey") == F.col("partkey"), "left_anti"
        )

    def demand(self) -> DataFrame:
        """Return a snapshot of ``partkey, ADI, cv2, avg_qty, demand_class``.

        Later batches do not affect the result.
        """
        listed = self._products.read().filter(
            F.col("listed") & F.lit(self.calendar.days > 0)
        )
        return listed.select("partkey", *DEMAND_COLUMNS)

    def _update_products(
        self,
        batch_id: BatchId,
        incoming_days: DataFrame,
        products: DataFrame,
        calendar: Calendar,
    ) -> None:
        def apply_deltas(stored: DataFrame, deltas: DataFrame) -> DataFrame:
            grouped = stored.select(*deltas.columns).union(deltas).groupBy("partkey")
            product_moments = grouped.agg(
                F.bool_or("listed").alias("listed"), *merge_moment_aggs()
            )
            return classify_demand(product_moments, calendar, self.thresholds)

        listings = products.select(
            F.col("p_partkey").alias("partkey"), F.lit(True).alias("listed")
        )
        deltas = self._moment_changes(incoming_days, calendar)
        deltas = deltas.unionByName(listings, allowMissingColumns=True)
        bounds = [str(calendar.first), str(calendar.last)]
        if self._products.store.latest() is None or calendar == self.calendar:
            self._products.upsert(deltas, batch_id, apply_deltas, calendar=bounds)
        else:
            self._products.rewrite(
                apply_deltas(self._products.read(), deltas), batch_id, calendar=bounds
            )

    def _moment_changes(
        self, incoming_days: DataFrame, calendar: Calendar
    ) -> DataFrame:
        """Return each product's moment deltas from applying the incoming days and ``calendar``."""
        day = F.col("day")
        previous_calendar = self.calendar
        if self._days.latest() is None:
            days_in_range = incoming_days.filter(calendar.contains(day))
            return days_in_range.groupBy("partkey").agg(*moments(F.col("qty")))

        months = collect_partition_values(incoming_days, month_index("day"))
        if calendar == previous_calendar:
            stored = self._days.read(months).join(
                incoming_days, ["partkey", "day"], "left_semi"
            )
        else:
            added_months = set(calendar.months) - set(previous_calendar.whole_months)
            stored = self._days.read(months | set(map(str, added_months)))
        days = (
            stored.withColumn("before", F.col("qty"))
            .unionByName(incoming_days, allowMissingColumns=True)
            .groupBy("partkey", "day")
            .agg(F.sum("before").alias("before"), F.sum("qty").alias("after"))
        )
        after = moments(F.when(calendar.contains(day), F.col("after")))
        before = moments(F.when(previous_calendar.contains(day), F.col("before")))
        deltas = [
            coalesce_zero(new) - coalesce_zero(old) for new, old in zip(after, before)
        ]
        return days.groupBy("partkey").agg(*deltas).toDF("partkey", *MOMENT_COLUMNS)
