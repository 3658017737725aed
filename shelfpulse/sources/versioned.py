"""Versioned Parquet tables that commit each change to a new folder instead of overwriting data.

Plain Parquet has no MERGE, and overwriting a table in place loses data if the job fails midway.
Each batch is therefore a regular partitioned write to ``<path>/_version=N/_attempt=A/_slice=S/``,
followed by a commit marker that lists the active folders. A partition (``_slice``), such as a ship
month, is the unit that a batch replaces; unaffected partitions are not read or written.

Readers only see folders listed in a marker, so a failed batch leaves the previous version readable.
The marker also records the batch ID, so replayed batches can be skipped. Each attempt writes to its
own folder, isolated from zombie tasks of earlier attempts. Concurrent writers are not supported.
Nothing is overwritten or deleted here; :meth:`VersionedTable.superseded` lists what can be expired.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections import Counter
from collections.abc import Collection, Iterable
from dataclasses import asdict, dataclass
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from shelfpulse.sources import files
from shelfpulse.sources.tables import create_empty_df

log = logging.getLogger(__name__)

VERSION = "_version"
ATTEMPT = "_attempt"
SLICE = "_slice"
PARTITION_SCHEMA = (
    StructType().add(VERSION, LongType()).add(ATTEMPT, "string").add(SLICE, "string")
)
DEFAULT_PARTITION = "all"
_COMMIT_MARKER = "_COMMITTED"

BatchId = int | str


class PartitionFolder(NamedTuple):
    """Identifies the folder written for one version, attempt and partition."""

    version: int
    attempt: str
    slice: str


@dataclass(frozen=True)
class Version:
    """A committed table snapshot, made up of the data in ``folders``.

    ``batch`` is a micro-batch ID or an ISO run timestamp, and increases with each version.
    ``notes`` holds arbitrary job metadata committed with the data.
    """

    number: int
    batch: BatchId
    folders: list[PartitionFolder]
    columns: dict[str, Any]
    notes: dict[str, Any]

    @property
    def schema(self) -> StructType:
        return StructType.fromJson(self.columns)

    def slices(self, since: int = 0) -> set[str]:
        """Return the partitions containing rows written by version ``since`` or later."""
        return {folder.slice for folder in self.folders if folder.version >= since}

    def written(self) -> list[str]:
        """Return the partitions written by this version."""
        return sorted(self.slices(since=self.number))


class VersionedTable:
    """A Parquet table at ``path`` with atomic batch commits."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)
        self._latest: Version | None = None

    def latest(self) -> Version | None:
        """Return the latest committed version, or ``None`` if there are no commits."""
        if self._latest is None:
            candidates = sorted(map(int, self._values_under()), reverse=True)
            version_number = next(
                (n for n in candidates if self._is_committed(n)), None
            )
            if version_number is None:
                return None
            self._latest = self.version(version_number)
        while self._is_committed(self._latest.number + 1):
            self._latest = self.version(self._latest.number + 1)
        return self._latest

    def version(self, version_number: int | None = None) -> Version:
        """Return the given version (default: the latest), or raise ``FileNotFoundError``."""
        if version_number is None:
            if (latest := self.latest()) is None:
                raise FileNotFoundError(f"no table has been written to {self.path}")
            return latest
        if not self._is_committed(version_number):
            raise FileNotFoundError(f"{self.path} has no version {version_number}")
        marker = json.loads(files.read_text(self.spark, self._marker(version_number)))
        return Version(
            **marker
            | {"folders": [PartitionFolder(*values) for values in marker["folders"]]}
        )

    def has_applied(self, batch_id: BatchId) -> bool:
        """Return whether this batch or a later one has been committed."""
        latest = self.latest()
        return latest is not None and latest.batch >= batch_id

    def read(
        self, partitions: Collection[str] | None = None, version: int | None = None
    ) -> DataFrame:
        """Read the table, optionally limited to ``partitions`` or as of an earlier ``version``."""
        snapshot = self.version(version)
        folders = [
            folder
            for folder in snapshot.folders
            if partitions is None or folder.slice in partitions
        ]
        return self.read_folders(folders, snapshot.schema).drop(*PARTITION_SCHEMA.names)

    def read_folders(
        self, folders: Iterable[PartitionFolder], schema: StructType
    ) -> DataFrame:
        """Read the given folders, including the :data:`PARTITION_SCHEMA` columns."""
        schema = StructType([*schema, *PARTITION_SCHEMA])
        paths = [self._path_of(*folder) for folder in folders]
        if not paths:
            return create_empty_df(self.spark, schema)
        return (
            self.spark.read.schema(schema).option("basePath", self.path).parquet(*paths)
        )

    def commit(
        self,
        df: DataFrame,
        batch_id: BatchId | None = None,
        *,
        replaces: Collection[str] | None = None,
        notes: dict[str, Any] | None = None,
    ) -> Version:
        """Commit ``df`` as the next version. ``batch_id`` defaults to the version number.

        The ``_slice`` column (see :func:`assign_partitions`) sets each row's partition; without it
        the table has a single partition. Partitions in ``replaces`` lose their existing rows and
        all others keep them, so an empty collection appends. ``None`` replaces all rows and the
        schema.
        """
        if SLICE not in df.columns:
            df = df.withColumn(SLICE, F.lit(DEFAULT_PARTITION))
        schema = StructType(
            [field for field in df.schema if field.name != SLICE]
        ).toNullable()
        latest = self.latest()
        version_number = 0 if latest is None else latest.number + 1
        retained_folders: list[PartitionFolder] = []
        if latest is not None and replaces is not None:
            if set(schema.names) != set(latest.schema.names):
                raise ValueError(
                    f"{self.path} holds {latest.schema.names}, not {schema.names}"
                )
            schema = latest.schema
            df = df.to(StructType([*schema, StructField(SLICE, StringType())]))
            retained_folders = [
                folder for folder in latest.folders if folder.slice not in replaces
            ]

        attempt_id = uuid.uuid4().hex[:12]
        df.write.partitionBy(SLICE).parquet(self._path_of(version_number, attempt_id))
        new_folders = self._folders_of(version_number, attempt_id)

        batch_id = version_number if batch_id is None else batch_id
        version = Version(
            version_number,
            batch_id,
            retained_folders + new_folders,
            schema.jsonValue(),
            notes or {},
        )
        files.create_text(
            self.spark, self._marker(version_number), json.dumps(asdict(version))
        )
        log.info(
            "%s: wrote %d slices as version %d",
            self.path,
            len(new_folders),
            version_number,
        )
        self._latest = version
        return version

    def append(
        self, df: DataFrame, batch_id: BatchId, max_folders: int = 64
    ) -> Version:
        """Append ``df`` and compact any partition that spans at least ``max_folders`` folders.

        Compaction stops small batches from accumulating files to list and open. Without a
        ``_slice`` column, a new partition starts every ``max_folders`` versions, so each row is
        rewritten at most once.
        """
        latest = self.latest()
        active_folders, version_number = (
            (latest.folders, latest.number + 1) if latest else ([], 0)
        )
        if SLICE not in df.columns:
            df = df.withColumn(SLICE, F.lit(str(version_number // max_folders)))
        folder_counts = Counter(folder.slice for folder in active_folders)
        folders_to_compact = [
            folder
            for folder in active_folders
            if folder_counts[folder.slice] >= max_folders
        ]
        if folders_to_compact:
            df = df.union(
                self.read_folders(folders_to_compact, latest.schema).select(*df.columns)
            )
        return self.commit(
            df, batch_id, replaces={folder.slice for folder in folders_to_compact}
        )

    def superseded(self) -> list[str]:
        """List paths of replaced data and failed attempts that a retention policy can expire."""
        latest = self.version()
        active_folders = set(latest.folders)
        paths = []
        for version_number in range(latest.number + 1):
            for attempt_id in self._values_under(version_number):
                attempt_folders = set(self._folders_of(version_number, attempt_id))
                if attempt_folders & active_folders:
                    paths += [
                        self._path_of(*folder)
                        for folder in sorted(attempt_folders - active_folders)
                    ]
                elif attempt_folders or version_number < latest.number:
                    paths.append(self._path_of(version_number, attempt_id))
        return paths

    def _path_of(self, *values: int | str) -> str:
        """Build a folder path from values of the leading :data:`PARTITION_SCHEMA` columns."""
        return files.join(
            self.path, *[f"{n}={v}" for n, v in zip(PARTITION_SCHEMA.names, values)]
        )

    def _values_under(self, *values: int | str) -> list[str]:
        """List the values of the next partition column under the path for ``values``."""
        prefix = f"{PARTITION_SCHEMA.names[len(values)]}="
        names = files.list_names(self.spark, self._path_of(*values))
        return sorted(
            name.removeprefix(prefix) for name in names if name.startswith(prefix)
        )

    def _folders_of(
        self, version_number: int, attempt_id: str
    ) -> list[PartitionFolder]:
        return [
            PartitionFolder(version_number, attempt_id, name)
            for name in self._values_under(version_number, attempt_id)
        ]

    def _marker(self, version_number: int) -> str:
        return files.join(self._path_of(version_number), _COMMIT_MARKER)

    def _is_committed(self, version_number: int) -> bool:
        return files.exists(self.spark, self._marker(version_number))


def assign_partitions(df: DataFrame, partition_expr: Column) -> DataFrame:
    """Add the ``_slice`` partition column and rebalance by it for writing.

    Partition values must be non-null numbers or path-safe strings. Rebalancing writes a small
    partition as one file and spreads a large one over many tasks.
    """
    return df.withColumn(SLICE, partition_expr.cast("string")).hint("rebalance", SLICE)


def collect_partition_values(df: DataFrame, partition_expr: Column) -> set[str]:
    """Collect the distinct partition values in ``df`` to the driver.

    Partitions are months or buckets, so the result is small regardless of the row count.
    """
    return {
        row[0] for row in df.select(partition_expr.cast("string")).distinct().collect()
    }
