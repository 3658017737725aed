"""Streaming jobs that ingest, validate and aggregate order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfpulse.functions.dates import load_delay_days, month_index, ship_date
from shelfpulse.functions.demand import DEFAULT_THRESHOLDS, DemandThresholds
from shelfpulse.functions.digests import digest
from shelfpulse.functions.numbers import as_double, coalesce_zero
from shelfpulse.jobs.demand_state import DemandState
from shelfpulse.operators.calendar import Calendar
from shelfpulse.operators.quality import ON_TIME_DAYS
from shelfpulse.sources import files, schemas
from shelfpulse.sources.tables import LINE_KEY, LOAD_DATE, LOADED_AT
from shelfpulse.sources.upsert import (
    COMPACTION_INTERVAL,
    UpsertTable,
    month_partition_expr,
)
from shelfpulse.sources.versioned import (
    VersionedTable,
    assign_partitions,
    collect_partition_values,
)
from shelfpulse.streaming.runner import run, run_idempotent_batches

REQUIRED_COLUMNS = (
    "l_partkey",
    "l_shipdate",
    "l_quantity",
    "l_extendedprice",
    "l_discount",
)
ACCEPTED, QUARANTINE = "accepted", "quarantine"


class BronzeLinesJob:
    """Appends raw lines to a bronze table. Spark's file sink guarantees exactly-once writes."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self.path = files.join(folder, "bronze")

    def run(self, lines: DataFrame, every: str | None = None) -> StreamingQuery:
        """Ingest the available lines, or keep running with trigger interval ``every``."""
        writer = lines.writeStream.format("parquet").option("path", self.path)
        return run(writer, self.folder, every)

    def read(self) -> DataFrame:
        """Read the bronze table."""
        return self.spark.read.schema(schemas.LINES).parquet(self.path)

    def daily_intake(self) -> DataFrame:
        """Return the row count, distinct order count and total quantity per ``load_date``."""
        return (
            self.read()
            .groupBy(F.col(LOADED_AT).cast("date").alias("load_date"))
            .agg(
                F.count("*").alias("row_count"),
                F.count_distinct("l_orderkey").alias("order_count"),
                as_double(coalesce_zero(F.sum("l_quantity"))).alias("qty"),
            )
        )


class LineValidationJob:
    """Deduplicates lines and routes them to a silver table or to quarantine.

    Rows that match on everything but ``loaded_at`` are duplicates however far apart they arrive, so
    a watermark could not bound a state store. Instead, each batch appends only the records not yet
    stored. Duplicates share a ship date, so the lookup reads only the line key and digest from the
    batch's ship-month partitions. Quarantine is another partition of the same table, so a batch
    commits to both outputs atomically.
    """

    _IDENTITY = (*LINE_KEY, "digest")

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self.table = VersionedTable(spark, files.join(folder, "checked"))

    def run(self, lines: DataFrame, every: str | None = None) -> StreamingQuery:
        """Validate the available lines, or keep running with trigger interval ``every``."""
        return run_idempotent_batches(lines, self._apply, self.folder, every)

    def read(self) -> DataFrame:
        """Return all records. ``verdict`` is ``accepted`` or the first null required column."""
        return self.table.read().drop("digest")

    def silver(self) -> DataFrame:
        """Return the records that passed validation."""
        month_partitions = self.table.version().slices() - {QUARANTINE}
        return self.table.read(month_partitions).drop("digest", "verdict")

    def quarantine(self) -> DataFrame:
        """Return the records that failed validation, each with its ``reason``."""
        return (
            self.table.read([QUARANTINE])
            .drop("digest")
            .withColumnRenamed("verdict", "reason")
        )

    def _apply(self, lines: DataFrame, batch_id: int) -> None:
        if self.table.has_applied(batch_id):
            return
        first_null_col = F.coalesce(
            *[F.when(F.col(name).isNull(), name) for name in REQUIRED_COLUMNS]
        )
        ship_month = month_index(ship_date()).cast("string")
        partition_expr = F.when(first_null_col.isNull(), ship_month).otherwise(
            QUARANTINE
        )

        content_cols = [
            name for name in lines.columns if name not in (LOADED_AT, LOAD_DATE)
        ]
        deduplicated_df = lines.groupBy(*content_cols).agg(
            F.min(LOADED_AT).alias(LOADED_AT)
        )
        records_df = deduplicated_df.withColumn("digest", digest(*content_cols))
        if self.table.latest() is not None:
            existing_df = self.table.read(
                collect_partition_values(lines, partition_expr)
            )
            records_df = records_df.join(existing_df, list(self._IDENTITY), "left_anti")
        status = F.coalesce(first_null_col, F.lit(ACCEPTED))
        self.table.append(
            assign_partitions(records_df.withColumn("verdict", status), partition_expr),
            batch_id,
        )


class DailyTotalsJob:
    """Maintains quantity, line count and late line count per product and ship date.

    Late lines update the totals for their ship date. The stored table is the only state, and each
    batch rewrites only the affected ship-month partitions.
    """

    _KEY = ("l_partkey", "l_shipdate")
    _SUMS = ("qty", "line_count", "late_lines")

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self.table = UpsertTable(
            spark, files.join(folder, "totals"), month_partition_expr("l_shipdate")
        )

    def run(self, lines: DataFrame, every: str | None = None) -> StreamingQuery:
        """Process the available lines, or keep running with trigger interval ``every``."""
        valid_df = lines.select(*self._KEY, "l_quantity", LOADED_AT).dropna(
            subset=self._KEY
        )
        return run_idempotent_batches(valid_df, self._apply, self.folder, every)

    def read(self) -> DataFrame:
        """Return the stored daily totals."""
        return self.table.read()

    def _apply(self, lines: DataFrame, batch_id: int) -> None:
        totals_df = lines.groupBy(*self._KEY).agg(
            F.sum("l_quantity").alias("qty"),
            F.count("*").alias("line_count"),
            F.count_if(load_delay_days(ship_date()) > ON_TIME_DAYS).alias("late_lines"),
        )
        self.table.upsert(totals_df, batch_id, self._add_up)

    def _add_up(self, existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        grouped = existing_df.unionByName(updates_df).groupBy(*self._KEY)
        return grouped.agg(*[F.sum(name).alias(name) for name in self._SUMS])


class DemandClassificationJob:
    """Updates every product's demand class after each batch of lines."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        thresholds: DemandThresholds = DEFAULT_THRESHOLDS,
        fold_every: int = COMPACTION_INTERVAL,
    ):
        self.folder = folder
        self.state = DemandState(spark, folder, thresholds, fold_every)

    def run(
        self,
        lines: DataFrame,
        products: DataFrame,
        calendar: Calendar,
        every: str | None = None,
    ) -> StreamingQuery:
        """Process the available lines, or keep running with trigger interval ``every``.

        ``products`` is a static DataFrame, ingested with the first new batch after each start.
        """
        new_products = self.state.unlisted(products)

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            nonlocal new_products
            if self.state.add(batch_id, batch_df, new_products, calendar):
                new_products = products.limit(0)

        shipments = lines.select("l_partkey", "l_shipdate", "l_quantity")
        return run_idempotent_batches(shipments, process_batch, self.folder, every)

    def read(self) -> DataFrame:
        """Return the stored demand metrics and classes."""
        return self.state.demand()
