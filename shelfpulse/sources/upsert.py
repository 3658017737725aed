"""Copy-on-write and merge-on-read tables that support upserts without a full rewrite."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfpulse.sources.scratch import cached
from shelfpulse.sources.tables import create_empty_df
from shelfpulse.sources.versioned import (
    SLICE,
    VERSION,
    BatchId,
    VersionedTable,
    assign_partitions,
    collect_partition_values,
)

COMPACTION_INTERVAL = 32
_FOLDED, _RECENT = "folded", "recent"

Merge = Callable[[DataFrame, DataFrame], DataFrame]


def month_partition_expr(date_col: str) -> str:
    """Return a SQL expression that partitions by month index, for changes clustered in time."""
    return f"year({date_col}) * 12 + month({date_col}) - 1"


class UpsertTable(VersionedTable):
    """Copy-on-write table for changes that affect few partitions.

    ``slicing`` is a SQL expression on the key that determines each row's partition.
    """

    def __init__(self, spark: SparkSession, path: str, slicing: str):
        super().__init__(spark, path)
        self.slicing = slicing

    def upsert(self, updates_df: DataFrame, batch_id: BatchId, merge_fn: Merge) -> None:
        """Replace the affected partitions with ``merge_fn(existing rows, updates_df)``.

        Batches that have already been applied are skipped.
        """
        if self.has_applied(batch_id):
            return
        partition_expr = F.expr(self.slicing)
        notes = {"slicing": self.slicing}
        latest = self.latest()
        if latest is None:
            merged_df = merge_fn(
                create_empty_df(self.spark, updates_df.schema), updates_df
            )
            self.commit(
                assign_partitions(merged_df, partition_expr), batch_id, notes=notes
            )
            return
        if latest.notes != notes:
            raise ValueError(
                f"{self.path} was written with {latest.notes}, not {notes}"
            )
        with cached(updates_df):
            affected_partitions = collect_partition_values(updates_df, partition_expr)
            merged_df = merge_fn(self.read(affected_partitions), updates_df)
            self.commit(
                assign_partitions(merged_df, partition_expr),
                batch_id,
                replaces=affected_partitions,
                notes=notes,
            )


class MergeOnReadTable:
    """Merge-on-read table for changes spread across the key space. ``keys`` must be non-null.

    Each batch appends a delta with only the rows of the changed keys, and reads return each key's
    rows from its latest batch. The table is compacted every ``fold_every`` batches, which limits
    the number of deltas a read has to merge with the base data.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        fold_every: int = COMPACTION_INTERVAL,
    ):
        self.store = VersionedTable(spark, path)
        self.keys = list(keys)
        self.fold_every = fold_every

    def has_applied(self, batch_id: BatchId) -> bool:
        """Return whether this batch or a later one has been committed."""
        return self.store.has_applied(batch_id)

    def read(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally filtered to the keys in ``keys_df``."""
        version = self.store.version()

        def read_partition(partition: str) -> DataFrame:
            folders = [
                folder for folder in version.folders if folder.slice == partition
            ]
            df = self.store.read_folders(folders, version.schema)
            return df if keys_df is None else df.join(keys_df, self.keys, "left_semi")

        df = read_partition(_FOLDED)
        if _RECENT in version.slices():
            delta_df = read_partition(_RECENT)
            latest_versions_df = delta_df.groupBy(*self.keys).agg(
                F.max(VERSION).alias(VERSION)
            )
            df = df.join(latest_versions_df, self.keys, "left_anti").unionByName(
                delta_df.join(latest_versions_df, [*self.keys, VERSION], "left_semi")
            )
        return df.select(*version.schema.names)

    def upsert(
        self, updates_df: DataFrame, batch_id: BatchId, merge_fn: Merge, **notes
    ) -> None:
        """Replace the rows of the changed keys with ``merge_fn(existing rows, updates_df)``.

        Batches that have already been applied are skipped.
        """
        if self.store.latest() is None:
            self.replace(
                merge_fn(
                    create_empty_df(self.store.spark, updates_df.schema), updates_df
                ),
                batch_id,
                **notes,
            )
        elif not self.has_applied(batch_id):
            with cached(updates_df):
                self.replace(
                    merge_fn(self.read(updates_df), updates_df), batch_id, **notes
                )

    def replace(self, df: DataFrame, batch_id: BatchId, **notes) -> None:
        """Replace all rows for the keys in ``df``, compacting the table when due."""
        latest = self.store.latest()
        if latest is None:
            self.rewrite(df, batch_id, **notes)
        elif len(latest.folders) >= self.fold_every:
            with cached(df):
                unchanged_df = self.read().join(
                    df.select(*self.keys), self.keys, "left_anti"
                )
                self.rewrite(unchanged_df.unionByName(df), batch_id, **notes)
        else:
            df = df.withColumn(SLICE, F.lit(_RECENT))
            self.store.commit(df, batch_id, replaces=(), notes=notes)

    def rewrite(self, df: DataFrame, batch_id: BatchId, **notes) -> None:
        """Replace the entire table with ``df``."""
        df = df.withColumn(SLICE, F.lit(_FOLDED))
        self.store.commit(df, batch_id, replaces=(_FOLDED, _RECENT), notes=notes)
