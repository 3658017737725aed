"""The bronze layer: raw copies of the source tables."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfpulse.functions.dates import sortable
from shelfpulse.functions.digests import group_checksum
from shelfpulse.operators.ordering import first_per_group
from shelfpulse.parallel import run_in_parallel
from shelfpulse.sources import files
from shelfpulse.sources.catalog import get_default_location, ensure_database
from shelfpulse.sources.scratch import workspace
from shelfpulse.sources.swap import overwrite_table
from shelfpulse.sources.tables import LINE_KEY, LOADED_AT
from shelfpulse.sources.versioned import (
    VersionedTable,
    assign_partitions,
    collect_partition_values,
)

log = logging.getLogger(__name__)

LOADS_PER_COMMIT = 12
_LANDED = "_LANDED"


def ingest_tables(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    database: str,
    location: str | None = None,
    run_time: datetime | None = None,
) -> dict[str, DataFrame]:
    """Copy tables unchanged into ``database``, overwriting earlier copies, and return the copies.

    Each copy is a scan and a write with no shuffle. If ``run_time`` is given, tables already
    ingested by this run or a later one are skipped, so a restart reads the same rows.
    """
    ensure_database(spark, database, location)
    tasks = [
        partial(_ingest_table, df, f"{database}.{name}", run_time)
        for name, df in tables.items()
    ]
    return dict(zip(tables, run_in_parallel(spark, *tasks)))


def _ingest_table(rows: DataFrame, table: str, run_time: datetime | None) -> DataFrame:
    spark = rows.sparkSession
    path = get_default_location(spark, table)
    marker = files.join(path, _LANDED)
    run_ts = run_time and sortable(run_time)
    if (
        run_ts
        and files.exists(spark, marker)
        and files.read_text(spark, marker) >= run_ts
    ):
        if not spark.catalog.tableExists(table):
            spark.catalog.createTable(table, path, "parquet")
        log.info("%s is already landed for the run of %s", table, run_time)
    else:
        overwrite_table(rows, table, path)
        if run_ts:
            files.create_text(spark, marker, run_ts)
        log.info("landed %s in %s", table, path)
    return spark.table(table)


def upsert_line_loads(
    lines: DataFrame, table: VersionedTable, loads_per_commit: int = LOADS_PER_COMMIT
) -> None:
    """Upsert pending loads into ``table``, keeping the latest record for each order line.

    A load is all rows with ``loaded_at`` in one calendar month. The table stores a checksum per
    applied load, so a restart resumes with the missing loads, and a month whose checksum changes
    is reapplied. The latest record is kept regardless of load order, so a backlog is applied in
    batches of ``loads_per_commit``. Larger batches mean fewer rewrites but more rework on failure.
    """
    key_bounds = F.min("l_orderkey").alias("lowest"), F.max("l_orderkey").alias(
        "highest"
    )
    checksum = group_checksum(*LINE_KEY, LOADED_AT).alias("content")
    loads = sorted(
        lines.groupBy(_load_month().alias("month")).agg(checksum, *key_bounds).collect()
    )
    applied = get_applied_loads(table)
    pending = [load for load in loads if applied.get(load.month) != load.content]
    offsets = range(0, len(pending), loads_per_commit)
    batches = [pending[offset : offset + loads_per_commit] for offset in offsets]

    with workspace(lines.sparkSession) as materialize:
        cases = [
            F.when(_load_month().isin([load.month for load in b]), i)
            for i, b in enumerate(batches)
        ]
        backlog = lines.withColumn("_group", F.coalesce(*cases, F.lit(-1))).filter(
            "_group >= 0"
        )
        backlog = materialize(backlog, "_group") if len(batches) > 1 else backlog
        for batch_index, batch in enumerate(batches):
            applied = applied | {load.month: load.content for load in batch}
            key_range = min(load.lowest for load in batch), max(
                load.highest for load in batch
            )
            incoming = backlog.filter(F.col("_group") == batch_index).drop("_group")
            _upsert_lines(incoming, key_range, table, applied)
            log.info(
                "%s: applied %d loads up to %s", table.path, len(batch), batch[-1].month
            )
    if table.latest() is None:
        table.commit(lines.limit(0), notes={"loads": {}})


def get_applied_loads(table: VersionedTable) -> dict[str, str]:
    """Return the checksum of each load applied to a bronze line table, keyed by ``yyyy-MM``."""
    latest = table.latest()
    return dict(latest.notes["loads"]) if latest else {}


def _load_month() -> Column:
    return F.substring_index(F.col(LOADED_AT).cast("date").cast("string"), "-", 2)


def _upsert_lines(
    incoming: DataFrame,
    key_range: tuple[int, int],
    table: VersionedTable,
    loads: dict[str, str],
) -> None:
    """Upsert lines, rewriting only the load-month partitions that contain an incoming key.

    Affected partitions are found by scanning only the key columns within the incoming key range.
    When keys increase over time, Parquet statistics let the scan skip most historical data.
    """
    combined, affected_months = incoming, set()
    if table.latest() is not None:
        existing = table.read().filter(F.col("l_orderkey").between(*key_range))
        incoming_keys = incoming.select(*LINE_KEY).distinct()
        affected_months = collect_partition_values(
            existing.join(incoming_keys, list(LINE_KEY), "left_semi"), _load_month()
        )
        combined = incoming.unionByName(table.read(affected_months))
    latest = first_per_group(combined, LINE_KEY, [F.desc(LOADED_AT)])
    table.commit(
        assign_partitions(latest, _load_month()),
        replaces=affected_months,
        notes={"loads": loads},
    )
