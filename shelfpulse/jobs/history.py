"""A persisted SCD Type 2 history table with a change feed.

A merge writes three partitions in one commit: the current rows it ``kept``, those it ``closed``
and those it ``inserted``. The next merge replaces the kept and inserted rows. Closed rows are never
rewritten, and only a close-only merge reads them, for their keys. A backlog of runs shares one
write and still gets a version per run, because each row records the versions that opened and
closed it. The change feed is derived from those metadata columns.

The active partitions are registered in the catalog as the table ``<name>_store``. Users query
``<name>``, a view that hides the metadata columns and switches to each new write in one statement.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Sequence
from datetime import datetime, timezone
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfpulse.functions.dates import instant, sortable
from shelfpulse.operators import scd2
from shelfpulse.operators.quality import validate_primary_key
from shelfpulse.operators.scd2 import (
    CLOSED,
    INSERTED,
    KEPT,
    OUTCOME,
    MERGE_METADATA_COLUMNS,
)
from shelfpulse.parallel import run_in_parallel
from shelfpulse.sources import catalog, files
from shelfpulse.sources.scratch import workspace
from shelfpulse.sources.swap import move_to_backup
from shelfpulse.sources.versioned import (
    PARTITION_SCHEMA,
    SLICE,
    VERSION,
    PartitionFolder,
    VersionedTable,
)

log = logging.getLogger(__name__)

INHERITED = "inherited"
# Backlog runs per write. A higher value means fewer rewrites but more work lost on failure.
RUNS_PER_WRITE = 12
_CURRENT = (KEPT, INSERTED)
_PAST = (CLOSED, INHERITED)


class HistoryTable:
    """The catalog history table ``name``, stored at ``path`` or else managed by its database.

    If the table is missing from the catalog but its files exist, as after a restart without a
    metastore, it is registered again. With ``adopt_files=False`` the initial load replaces any
    existing files and schema; the old files are backed up next to the path.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        spec: scd2.HistorySpec,
        path: str | None = None,
        adopt_files: bool = True,
        runs_per_write: int = RUNS_PER_WRITE,
    ):
        self.spark = spark
        self.name = name
        self.spec = spec
        self.runs_per_write = runs_per_write
        self._store_name = catalog.add_name_suffix(name, "_store")
        self._managed = path is None
        self._adopts = adopt_files
        path = path or catalog.get_table_location(spark, self._store_name)
        self._store = VersionedTable(spark, path)
        self._registered: set[str] = set()
        self._is_published = False
        latest = self._store.latest()
        if latest is None and self.exists():
            raise ValueError(
                f"{name} is not stored at {path}; use merge_into, or seed from it"
            )
        if latest is not None and (adopt_files or self.exists()):
            self._register(latest.schema)
            self._registered = catalog.list_partitions(spark, self._store_name)
            self._publish()

    def exists(self) -> bool:
        """Return whether the initial load has completed."""
        return self._is_published or self.spark.catalog.tableExists(self.name)

    @property
    def version(self) -> int:
        """The latest version: -1 before the initial load, 0 after it, then incremented per merge."""
        return len(self._runs) - 1

    def run_time(self, version: int | None = None) -> datetime | None:
        """Return a version's run time, by default the latest run time; ``None`` before any run."""
        runs = self._runs if version is None else [self._run(version)]
        latest = max((run["time"] for run in runs if run["time"]), default=None)
        return latest and datetime.fromisoformat(latest)

    def has_applied(self, run_time: datetime) -> bool:
        """Return whether a run at or after ``run_time`` has been applied."""
        latest = self.run_time()
        return latest is not None and latest >= run_time

    def seed(self, history: DataFrame, as_of: datetime | None = None) -> None:
        """Initialize the table with an exact copy of ``history``, unless it already exists.

        Runs up to ``as_of`` are treated as applied.
        """
        if not self.exists():
            outcome = F.when(F.col(self.spec.current), KEPT).otherwise(INHERITED)
            self._create(scd2.with_outcome(history, self.spec, outcome), as_of)

    def load(self, source: DataFrame, run_time: datetime | None = None) -> bool:
        """Merge ``source`` at ``run_time`` (default: UTC now), creating the table if needed.

        Returns ``False`` if the run was skipped because it is already applied. A source with null
        or duplicate keys is rejected before any write.
        """
        run_time = run_time or datetime.now(timezone.utc).replace(tzinfo=None)
        return bool(self.catch_up([run_time], lambda _: source))

    def catch_up(
        self, run_times: Iterable[datetime], get_source: Callable[[datetime], DataFrame]
    ) -> list[datetime]:
        """:meth:`load` the pending runs in ``run_times`` and return their times.

        The sources do not depend on each other or on the table, so they are computed and validated
        in parallel.
        """
        run_times, last_applied = sorted(set(run_times)), self.run_time()
        pending = [ts for ts in run_times if last_applied is None or ts > last_applied]
        if pending != run_times:
            log.info("%s already holds the runs up to %s", self.name, last_applied)

        with workspace(self.spark) as stage:

            def prepare_source(run_time: datetime) -> DataFrame:
                # Stage the source: validation and the merge both read it, and it may be expensive.
                source = stage(get_source(run_time))
                validate_primary_key(source, self.spec.keys)
                return source.withColumn(self.spec.start, instant(run_time))

            def union_sources(times: Sequence[datetime]) -> DataFrame:
                return reduce(
                    DataFrame.unionByName, [sources[pending.index(ts)] for ts in times]
                )

            sources = run_in_parallel(
                self.spark, *[partial(prepare_source, ts) for ts in pending]
            )
            self.add_versions(pending, union_sources)
        return pending

    def add_versions(
        self,
        run_times: Sequence[datetime],
        get_sources: Callable[[Sequence[datetime]], DataFrame],
    ) -> None:
        """Create one version for each of the ascending ``run_times``, without validation.

        ``get_sources`` returns the source rows for a subset of those times, with each row's run
        time in the start column.
        """
        if run_times and not self.exists():
            first, *run_times = run_times
            initial_rows = scd2.open_versions(get_sources([first]), self.spec, first)
            self._create(
                scd2.with_outcome(
                    initial_rows, self.spec, F.lit(INSERTED), opened_in=0
                ),
                first,
            )
        for offset in range(0, len(run_times), self.runs_per_write):
            batch_times = run_times[offset : offset + self.runs_per_write]
            self._merge(get_sources(batch_times), batch_times)

    def read(self, version: int | None = None) -> DataFrame:
        """Return all rows, closed and current, as of ``version`` (default: latest)."""
        if version is None:
            return self.spark.table(self.name)
        self._run(version)
        return scd2.as_of_version(self._store.read(), self.spec, version)

    def current(self, version: int | None = None) -> DataFrame:
        """Return only the current rows. If ``version`` is omitted, no closed rows are scanned."""
        if version is None:
            return self._store.read(_CURRENT).drop(*MERGE_METADATA_COLUMNS)
        return self.read(version).filter(F.col(self.spec.current))

    def changes(self, first: int = 0, last: int | None = None) -> DataFrame:
        """Return the change feed for versions ``first`` to ``last``, with ``_commit_version``.

        Partitions written before ``first`` are pruned, as are the kept rows of its own write.
        """
        latest = self._store.version()
        first_write = (
            self._run(first)["write"] if first <= self.version else latest.number
        )
        folders = [
            folder
            for folder in latest.folders
            if folder.version > first_write
            or folder.version == first_write
            and folder.slice != KEPT
        ]
        df = self._store.read_folders(folders, latest.schema).drop(
            *PARTITION_SCHEMA.names
        )
        return scd2.build_change_feed(
            df, self.spec, first, self.version if last is None else last
        )

    def superseded(self) -> list[str]:
        """Return the folders no longer needed by the change feed or time travel reads."""
        return self._store.superseded()

    @property
    def _runs(self) -> list[dict]:
        """Metadata per version: its run ``time`` and the number of the ``write`` that stored it."""
        return self._store.version().notes["runs"] if self.exists() else []

    def _run(self, version: int) -> dict:
        runs = self._runs
        if not 0 <= version < len(runs):
            raise ValueError(f"{self.name} has no version {version}")
        return runs[version]

    def _create(self, outcomes: DataFrame, run_time: datetime | None) -> None:
        if not self._adopts:
            catalog.unregister_table(self.spark, self._store_name)
            move_to_backup(self.spark, self._store.path)
            self._store = VersionedTable(self.spark, self._store.path)
        self._register(outcomes.drop(OUTCOME).schema.toNullable())
        self._commit(outcomes, [run_time])

    def _merge(self, source: DataFrame, run_times: Sequence[datetime]) -> None:
        current = self._store.read(_CURRENT)
        runs = dict(enumerate(run_times, self.version + 1))
        closed = (
            self._store.read(_PAST)
            if self.spec.mode is scd2.MergeMode.CLOSE_ONLY
            else None
        )
        with workspace(self.spark) as stage:
            self._commit(
                scd2.compute_merge_outcomes(
                    current, closed, source, self.spec, runs, stage
                ),
                run_times,
            )

    def _commit(
        self, outcomes: DataFrame, run_times: Sequence[datetime | None]
    ) -> None:
        runs = self._runs
        write_number = runs[-1]["write"] + 1 if runs else 0
        runs = runs + [
            {"time": ts and sortable(ts), "write": write_number} for ts in run_times
        ]
        df = outcomes.withColumnRenamed(OUTCOME, SLICE)
        self._store.commit(df, replaces=_CURRENT, notes={"runs": runs})
        self._publish()
        log.info(
            "%s: the run of %s is version %d", self.name, run_times[-1], len(runs) - 1
        )

    def _register(self, schema: StructType) -> None:
        # A managed table can only be created in an empty location.
        is_managed = self._managed and not files.list_names(
            self.spark, self._store.path
        )
        location = (
            "" if is_managed else f"LOCATION {catalog.to_sql_literal(self._store.path)}"
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._store_name} ({schema.toDDL()}) USING parquet "
            f"PARTITIONED BY ({PARTITION_SCHEMA.toDDL()}) {location}"
        )
        catalog_schema = (
            self.spark.table(self._store_name).drop(*PARTITION_SCHEMA.names).schema
        )
        if catalog_schema.simpleString() != schema.simpleString():
            raise ValueError(
                f"{self._store_name} has other columns; load with adopt_files=False"
            )

    def _publish(self) -> None:
        """Register new partitions, switch the view to them, and unregister those they replace."""
        version = self._store.version()
        active_partitions = set(map(_partition_path, version.folders))
        catalog.add_partitions(
            self.spark, self._store_name, active_partitions - self._registered
        )
        columns = [
            f"`{name}`"
            for name in version.schema.names
            if name not in MERGE_METADATA_COLUMNS
        ]
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.name} AS SELECT {', '.join(columns)} "
            f"FROM {self._store_name} WHERE {VERSION} = {version.number} "
            f"OR {VERSION} < {version.number} AND {SLICE} IN {_PAST}"
        )
        catalog.unregister_partitions(
            self.spark, self._store_name, self._registered - active_partitions
        )
        self._registered, self._is_published = active_partitions, True


def _partition_path(folder: PartitionFolder) -> str:
    return "/".join(
        f"{name}={value}" for name, value in zip(PARTITION_SCHEMA.names, folder)
    )
