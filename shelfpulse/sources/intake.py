"""Exactly-once incremental ingestion for batch jobs, based on tracking the consumed files.

Progress does not depend on column values, so a row with an incorrect or old ``loaded_at`` is
ingested like any other. Tables must be append-only, with new rows in new files. A rewritten table
is rejected, since its rows would be missed or counted twice.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence
from datetime import datetime
from functools import cache, partial, reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfpulse.functions.dates import instant, sortable
from shelfpulse.sources import files
from shelfpulse.sources.tables import LOADED_AT, Sources
from shelfpulse.sources.versioned import SLICE, Version, VersionedTable

# File listings and row metadata use different numbers of slashes after the URI scheme.
_URI_SCHEME_PATTERN = "^[^/]*:/+"


class IncrementalSource:
    """Reads stored source tables in numbered batches, selecting ``columns`` (keyed by table name).

    Each version of the log table at ``path`` is one batch. It records the files seen so far and
    stores the rows deferred by the cutoff, so later batches need not reread the source files.
    Set ``expiring`` if old files are removed by a retention policy, and never by compaction.
    """

    def __init__(
        self,
        sources: Sources,
        columns: Mapping[str, Sequence[str]],
        path: str,
        expiring: bool = False,
    ):
        self._expiring = expiring
        self._log = VersionedTable(sources.spark, path)
        self._columns = {
            name: [*table_columns, LOADED_AT] for name, table_columns in columns.items()
        }
        self._tables = sources.reopened().tables(*columns)

    def batches(
        self, last_batch_id: int | None, until: datetime | None = None
    ) -> Iterator[tuple[int, dict[str, DataFrame]]]:
        """Yield the batches after ``last_batch_id``: any interrupted one, then one of all new data.

        Rows loaded at or after ``until`` are deferred to a later batch.
        """
        latest = self._log.latest()
        if latest is not None and latest.number != last_batch_id:
            yield latest.number, self._due(latest)

        metadata = {
            "files": self._files_after(latest),
            "until": until and sortable(until),
        }
        if latest is None or metadata != latest.notes:
            deferred_dfs = [
                df.filter(_is_past_cutoff(metadata)).withColumn(SLICE, F.lit(name))
                for name, df in self._unconsumed(latest, metadata).items()
            ]
            union = partial(DataFrame.unionByName, allowMissingColumns=True)
            latest = self._log.commit(reduce(union, deferred_dfs), notes=metadata)
            yield latest.number, self._due(latest)

    def _files_after(self, previous_batch: Version | None) -> dict[str, dict[str, int]]:
        """Return file sizes per table, for current files and those in ``previous_batch``."""
        files_by_table = {}
        get_file_sizes = cache(partial(files.list_sizes, self._log.spark))
        for name, df in self._tables.items():
            current_files = {}
            for uri in df.inputFiles():
                folder, _, file_name = unquote(uri).rpartition("/")
                current_files[re.sub(_URI_SCHEME_PATTERN, "", uri)] = get_file_sizes(
                    folder
                )[file_name]
            seen_files = previous_batch.notes["files"][name] if previous_batch else {}
            files_by_table[name] = (
                seen_files | current_files if self._expiring else current_files
            )
            if changed_files := seen_files.items() - files_by_table[name].items():
                raise ValueError(
                    f"{min(changed_files)[0]} was consumed and has since changed or gone"
                )
        return files_by_table

    def _due(self, batch: Version) -> dict[str, DataFrame]:
        previous_batch = self._log.version(batch.number - 1) if batch.number else None
        unconsumed = self._unconsumed(previous_batch, batch.notes)
        return {
            name: df.filter(~_is_past_cutoff(batch.notes))
            for name, df in unconsumed.items()
        }

    def _unconsumed(
        self, previous_batch: Version | None, metadata: dict
    ) -> dict[str, DataFrame]:
        """Return deferred rows and rows from new files. Spark prunes files by the path filter."""
        tables = {}
        for name, df in self._tables.items():
            seen_files = previous_batch.notes["files"][name] if previous_batch else []
            new_files = sorted(set(metadata["files"][name]).difference(seen_files))
            file_path = F.regexp_replace(
                df.metadataColumn("_metadata")["file_path"], _URI_SCHEME_PATTERN, ""
            )
            tables[name] = df.filter(file_path.isin(new_files)).select(
                *self._columns[name]
            )
            if previous_batch:
                deferred_df = self._log.read([name], previous_batch.number).select(
                    *self._columns[name]
                )
                tables[name] = tables[name].unionByName(deferred_df)
        return tables


def _is_past_cutoff(metadata: dict) -> Column:
    if metadata["until"] is None:
        return F.lit(False)
    return (
        F.col(LOADED_AT) >= instant(datetime.fromisoformat(metadata["until"]))
    ).eqNullSafe(True)
