"""Aggregates of a history table's current rows, maintained incrementally from its change feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfpulse.functions.dates import instant
from shelfpulse.functions.numbers import coalesce_zero
from shelfpulse.jobs.history import HistoryTable
from shelfpulse.operators.scd2 import COMMIT_VERSION
from shelfpulse.sources.versioned import SLICE, VersionedTable


class ChangeFeedTotals:
    """Count of current rows and sum of ``amount`` per ``group``, for every history version.

    The history table is scanned once, for the initial totals. The cost of each later version is
    proportional to its changes.
    """

    def __init__(self, history: HistoryTable, path: str, group: str, amount: str):
        self.history = history
        self.group = group
        self.amount = amount
        self._table = VersionedTable(history.spark, path)

    def catch_up(self) -> None:
        """Apply each pending history version exactly once, in a single write."""
        if self._table.latest() is None:
            initial_rows = self.history.current(version=0).withColumn(
                COMMIT_VERSION, F.lit(0)
            )
            self._commit(self._movements(initial_rows, F.lit(1)), range(1))
        versions = range(self._table.version().batch + 1, self.history.version + 1)
        if not versions:
            return
        changes = self.history.changes(versions[0], versions[-1]).filter(
            self.history.spec.current
        )
        sign = F.when(F.col("_change_type") == "update_preimage", -1).otherwise(1)
        previous_totals = self._table.read([str(versions[0] - 1)]).select(
            F.lit(versions[0]).alias(COMMIT_VERSION),
            self.group,
            "current_rows",
            "total",
        )
        self._commit(
            previous_totals.unionByName(self._movements(changes, sign)), versions
        )

    def read(self) -> DataFrame:
        """Return ``version``, ``run_time``, the group column, ``current_rows`` and ``total``."""
        return self._table.read()

    def _movements(self, df: DataFrame, sign: Column) -> DataFrame:
        return df.groupBy(COMMIT_VERSION, self.group).agg(
            F.sum(sign).alias("current_rows"),
            F.sum(sign * coalesce_zero(self.amount)).alias("total"),
        )

    def _commit(self, deltas: DataFrame, versions: range) -> None:
        """Commit running totals, applying each delta to its own version and all later ones."""
        null_timestamp = F.lit(None).cast("timestamp_ntz")
        run_times = [
            instant(ts) if ts else null_timestamp
            for ts in map(self.history.run_time, versions)
        ]
        affected_versions = F.sequence(
            F.col(COMMIT_VERSION).cast("int"), F.lit(versions[-1])
        )
        run_time = F.get(F.array(*run_times), F.col("version") - versions[0])
        totals = (
            deltas.withColumn("version", F.explode(affected_versions))
            .groupBy("version", run_time.alias("run_time"), self.group)
            .agg(
                F.sum("current_rows").alias("current_rows"),
                F.sum("total").alias("total"),
            )
            .filter(F.col("current_rows") > 0)
            .withColumn(SLICE, F.col("version").cast("string"))
        )
        self._table.commit(totals, versions[-1], replaces=())
