"""Validate periodic extracts and merge them incrementally into a history table."""

from __future__ import annotations

import json
import logging
from collections.abc import Iterable, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfpulse.functions.dates import instant, sortable
from shelfpulse.functions.digests import digest, group_checksum
from shelfpulse.jobs.history import HistoryTable
from shelfpulse.operators.extracts import (
    EXTRACT_TS,
    REASON,
    deduplicate_extracts,
    with_rejection_reason,
)
from shelfpulse.operators.scd2 import HistorySpec, MergeMode, open_versions
from shelfpulse.parallel import run_in_parallel
from shelfpulse.sources import files
from shelfpulse.sources.scratch import Stage, workspace
from shelfpulse.sources.tables import LOADED_AT
from shelfpulse.sources.versioned import (
    PARTITION_SCHEMA,
    PartitionFolder,
    Version,
    VersionedTable,
    assign_partitions,
    collect_partition_values,
)

log = logging.getLogger(__name__)

ACCEPTED, QUARANTINED = "accepted", "quarantined"
_DIGEST_COLUMN = "_digest"


def validate_extracts(
    extracts: DataFrame, spec: HistorySpec, folder: str
) -> tuple[DataFrame, DataFrame]:
    """Write and return the accepted rows, deduplicated by extract and key, and the quarantined rows.

    They are written to ``<folder>/accepted`` and ``<folder>/quarantined``. Revalidating an extract
    replaces only that extract's partitions.
    """
    spark = extracts.sparkSession
    partitions = collect_partition_values(extracts, _format_extract_time())

    def write_partitions(name: str, df: DataFrame) -> DataFrame:
        table = VersionedTable(spark, files.join(folder, name))
        table.commit(assign_partitions(df, _format_extract_time()), replaces=partitions)
        return table.read(partitions)

    with workspace(spark) as stage:
        validated = with_rejection_reason(extracts, spec, stage=stage)
        is_valid = F.col(REASON).isNull()
        accepted = deduplicate_extracts(validated.filter(is_valid).drop(REASON), spec)
        return write_partitions(ACCEPTED, accepted), write_partitions(
            QUARANTINED, validated.filter(~is_valid)
        )


class ExtractMerger:
    """Merges extract rows into ``table`` as they arrive, accounting for every row.

    A run first records new rows in a ledger under ``folder``, either as accepted or with a
    rejection reason, and then merges the accepted rows: one version per extract, oldest first.
    A late row of an applied extract is merged at its extract time, unless its key was already
    accepted at that time or later, in which case it is rejected as ``superseded``. The same reason
    applies to all rows up to a run time loaded outside this merger, and to late snapshot rows,
    whose keys cannot be evaluated independently.
    """

    def __init__(self, table: HistoryTable, folder: str):
        self.table, self.spark = table, table.spark
        self._ledger = VersionedTable(self.spark, files.join(folder, "ledger"))
        self._reports = files.join(folder, "runs")

    def run(self, extracts: DataFrame) -> list[datetime]:
        """Resume any interrupted run, ingest new rows, and return the merged extract times.

        ``extracts`` may include previously ingested rows. A new extract becomes a version even if
        all its rows are rejected. If there are no extracts, a missing table is created empty.
        """
        merged_times = self._finish(self._ledger.latest()) + self._finish(
            self._admit(extracts)
        )
        if not self.table.exists():
            self.table.seed(
                open_versions(self._sources([], []), self.table.spec, datetime.min)
            )
        return merged_times

    def quarantine(self) -> DataFrame:
        """Return all rejected rows with their ``reason``."""
        partitions = {
            name
            for name in self._ledger.version().slices()
            if name.startswith(QUARANTINED)
        }
        return self._ledger.read(partitions).drop(_DIGEST_COLUMN)

    def report(self) -> DataFrame:
        """Return ``received``, ``accepted`` and ``quarantined`` counts per completed ``run``."""
        schema = f"run long, received long, {ACCEPTED} long, {QUARANTINED} long"
        return self.spark.read.json(self._reports, schema, pathGlobFilter="*.json")

    def _admit(self, extracts: DataFrame) -> Version | None:
        """Record new rows in the ledger, checking only extracts whose checksum has changed."""
        latest, table = self._ledger.latest(), self.table
        stored_checksums = latest.notes["contents"] if latest else {}
        columns = sorted(extracts.columns)
        checksums = extracts.groupBy(_time()).agg(group_checksum(*columns)).collect()
        checksums = {sortable(time): checksum for time, checksum in checksums}
        changed_times = sorted(
            time
            for time, checksum in checksums.items()
            if stored_checksums.get(time) != checksum
        )
        if latest and not changed_times:
            return None

        # At or before the watermark, the ledger cannot tell which keys were merged into the table.
        last_run_time = table.run_time() and sortable(table.run_time())
        in_sync = latest and table.version == latest.notes["version"] + len(
            latest.notes["times"]
        )
        can_check_per_key = in_sync and table.spec.mode is not MergeMode.SNAPSHOT
        watermark = latest.notes["floor"] if can_check_per_key else last_run_time

        df = extracts.filter(
            F.col(EXTRACT_TS).isin([_timestamp_literal(time) for time in changed_times])
        )
        with workspace(self.spark) as stage:
            df, times = self._unseen(
                df.withColumn(_DIGEST_COLUMN, digest(*columns)), changed_times, stage
            )
            later_times = [
                time for time in stored_checksums if times and time >= times[0]
            ]
            validated = self._judged(df, watermark, later_times, stage)
            status = F.when(F.col(REASON).isNull(), ACCEPTED).otherwise(QUARANTINED)
            metadata = {
                "contents": stored_checksums | checksums,
                "floor": watermark,
                "version": table.version,
                "times": [
                    time for time in times if watermark is None or time > watermark
                ],
            }
            entries = assign_partitions(
                validated, F.concat_ws("-", status, _format_extract_time())
            )
            return self._ledger.commit(entries, replaces=(), notes=metadata)

    def _unseen(
        self, df: DataFrame, times: list[str], stage: Stage
    ) -> tuple[DataFrame, list[str]]:
        """Return the rows not yet in the ledger and their distinct extract times."""
        latest = self._ledger.latest()
        existing_partitions = latest and latest.slices() & _partition_names(
            times, ACCEPTED, QUARANTINED
        )
        if not existing_partitions:
            return df, times
        seen_digests = (
            self._ledger.read(existing_partitions).select(_DIGEST_COLUMN).distinct()
        )
        df = stage(df.join(seen_digests, _DIGEST_COLUMN, "left_anti"))
        return df, sorted(
            sortable(row[0]) for row in df.select(_time()).distinct().collect()
        )

    def _judged(
        self, df: DataFrame, watermark: str | None, later_times: list[str], stage: Stage
    ) -> DataFrame:
        """Add rejection reasons, given the watermark and the keys accepted at ``later_times``."""
        spec = self.table.spec
        cutoff = _timestamp_literal(watermark)
        if later_times:
            accepted = self._ledger.read(
                _partition_names(later_times, ACCEPTED)
            ).groupBy(*spec.keys)
            accepted = stage(accepted.agg(F.max(EXTRACT_TS).alias("_newest")))
            df = df.join(accepted, list(spec.keys), "left")
            cutoff = F.greatest("_newest", cutoff)
        return with_rejection_reason(df, spec, F.col(EXTRACT_TS) <= cutoff, stage).drop(
            "_newest"
        )

    def _finish(self, run: Version | None) -> list[datetime]:
        """Merge a run's pending extracts and write the report that marks it as complete."""
        if run is None:
            return []
        report_path = files.join(self._reports, f"{run.number}.json")
        times = self._unmerged(run)
        if not times and files.exists(self.spark, report_path):
            return []
        run_folders = [folder for folder in run.folders if folder.version == run.number]
        counts_df = self._ledger.read_folders(run_folders, run.schema).agg(
            F.count("*").alias("received"),
            F.count_if(F.col(REASON).isNull()).alias(ACCEPTED),
            F.count(REASON).alias(QUARANTINED),
        )
        merge = partial(
            self.table.add_versions, times, partial(self._sources, run_folders)
        )
        counts, _ = run_in_parallel(self.spark, counts_df.first, merge)
        files.create_text(
            self.spark, report_path, json.dumps({"run": run.number} | counts.asDict())
        )
        log.info("%s: run %d counted %s", self.table.name, run.number, counts.asDict())
        return times

    def _unmerged(self, run: Version) -> list[datetime]:
        """Return the times of a run's extracts that have not been merged yet."""
        times = [datetime.fromisoformat(time) for time in run.notes["times"]]
        base_version = run.notes["version"]
        current_version = self.table.version
        merged_times = list(
            map(
                self.table.run_time,
                range(base_version + 1, current_version + 1)[: len(times)],
            )
        )
        if current_version < base_version or merged_times != times[: len(merged_times)]:
            raise ValueError(
                f"{self.table.name} does not match the ledger {self._ledger.path}"
            )
        return times[len(merged_times) :]

    def _sources(
        self, folders: list[PartitionFolder], times: Sequence[datetime]
    ) -> DataFrame:
        """Build the merge source from the accepted rows for ``times`` in one run's ``folders``."""
        spec = self.table.spec
        partitions = _partition_names(map(sortable, times), ACCEPTED)
        folders = [folder for folder in folders if folder.slice in partitions]
        df = self._ledger.read_folders(folders, self._ledger.version().schema)
        df = deduplicate_extracts(
            df.drop(LOADED_AT, REASON, _DIGEST_COLUMN, *PARTITION_SCHEMA.names), spec
        )
        return df.withColumn(spec.start, _time()).drop(EXTRACT_TS)


def _time() -> Column:
    return F.col(EXTRACT_TS).cast("timestamp_ntz")


def _timestamp_literal(time: str | None) -> Column:
    return (
        instant(datetime.fromisoformat(time))
        if time
        else F.lit(None).cast("timestamp_ntz")
    )


def _format_extract_time() -> Column:
    """Format the extract timestamp as digits only, for use in a partition folder name."""
    return F.rpad(F.translate(_time().cast("string"), " -:.", ""), 20, "0")


def _partition_names(times: Iterable[str], *statuses: str) -> set[str]:
    return {
        f"{status}-{''.join(filter(str.isdigit, time))}"
        for time in times
        for status in statuses
    }
