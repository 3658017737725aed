"""Jobs that write or rewrite an entire history table."""

from __future__ import annotations

import hashlib
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfpulse.jobs.history import HistoryTable
from shelfpulse.operators import scd2, timeline
from shelfpulse.operators.extracts import EXTRACT_TS
from shelfpulse.operators.quality import validate_primary_key
from shelfpulse.operators.scd2 import HistorySpec
from shelfpulse.sources import files, swap
from shelfpulse.sources.scratch import workspace
from shelfpulse.sources.versioned import VersionedTable


def backfill_history(snapshots: DataFrame, table: HistoryTable) -> None:
    """Initialize ``table`` from a series of full snapshots, closing keys that drop out of them.

    Merging later snapshots in ``MergeMode.SNAPSHOT`` extends the history with the same semantics.
    """
    if not table.exists():
        last_snapshot_time = snapshots.agg(F.max(EXTRACT_TS)).collect()[0][0]
        with workspace(table.spark) as stage:
            versions = timeline.build_history_from_snapshots(
                snapshots, table.spec, EXTRACT_TS, stage
            )
            table.seed(versions, last_snapshot_time)


def repair_history(
    corrupt_history: DataFrame, table: HistoryTable, quarantine: VersionedTable
) -> None:
    """Initialize ``table`` from a repaired history, quarantining unrepairable rows with a reason.

    Rerunning after a failure writes whichever output is still missing.
    """
    if quarantine.latest() is None:
        quarantine.commit(timeline.find_unrepairable_rows(corrupt_history, table.spec))
    table.seed(timeline.repair(corrupt_history, table.spec))


def merge_into(
    table: str, source: DataFrame, spec: HistorySpec, run_time: datetime
) -> None:
    """Merge ``source`` into a regular catalog table, regardless of which tool created it.

    The table is fully rewritten and keeps its name and schema. A source with null or duplicate
    keys is rejected. The merge is idempotent, so it can be rerun after a failure.
    """
    spark = source.sparkSession
    with workspace(spark) as stage:
        source = stage(source)
        validate_primary_key(source, spec.keys)
        swap.rewrite_table(
            spark, table, lambda target: scd2.merge(target, source, spec, run_time)
        )


def rebuild_history(
    spark: SparkSession, table: str, path: str, spec: HistorySpec, quarantine_path: str
) -> None:
    """Rebuild the Parquet history at ``path`` with only ``spec.compare`` as its attributes.

    Versions that no longer differ are merged, and ``table`` gets the new schema. Rows with a null
    key or an empty validity interval go to a folder under ``quarantine_path``, one per rebuild.
    Rerunning completes an interrupted rebuild and leaves an already rebuilt history unchanged.
    """
    if files.join(quarantine_path, "").startswith(files.join(path, "")):
        raise ValueError("the quarantine must lie outside the history's path")
    swap.finish_swap(spark, path)
    history = spark.read.parquet(path)
    input_hash = hashlib.sha256(
        repr(sorted(history.inputFiles())).encode()
    ).hexdigest()[:16]
    quarantine = VersionedTable(
        spark, files.join(quarantine_path, f"rebuild={input_hash}")
    )
    unrepairable = timeline.find_unrepairable_rows(history, spec)
    if quarantine.latest() is None and not unrepairable.isEmpty():
        quarantine.commit(unrepairable)
    swap.overwrite_table(timeline.merge_intervals(history, spec), table, path)
