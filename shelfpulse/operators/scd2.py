"""SCD Type 2 merges: close the versions that differ from the source and insert new ones.

A merge source must have one row per key and no null keys. The history has no such constraints: it
may contain keys with several current rows or none, duplicate rows, and null keys.
"""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from enum import Enum
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from shelfpulse.functions.dates import instant
from shelfpulse.functions.digests import digest
from shelfpulse.sources.scratch import Stage, staged

OUTCOME = "_outcome"
KEPT = "kept"
CLOSED = "closed"
INSERTED = "inserted"
# Merge metadata per row: the merges that opened and closed it, and its end time before closing.
MERGE_METADATA_COLUMNS = OPENED_IN, CLOSED_IN, END_BEFORE_CLOSING = (
    "_opened_in",
    "_closed_in",
    "_end_before",
)
COMMIT_VERSION = "_commit_version"
# Optional history column that records why each version was closed.
END_REASON = "end_reason"
CHANGED, MISSING = "changed", "missing"
_FLOATING_POINT = (DoubleType, FloatType)


class MergeMode(Enum):
    """How a merge handles a key whose values have changed."""

    FULL = "full"
    """Close the current version and open a new one. Comparisons are null-safe."""

    CLOSE_ONLY = "close_only"
    """Close the current version and insert only new keys. Changes to or from null are ignored."""

    SNAPSHOT = "snapshot"
    """Like ``FULL``, but the source is a full snapshot: keys missing from it are also closed."""


@dataclass(frozen=True)
class HistorySpec:
    """Column and merge configuration for a history table.

    Only a difference in a ``compare`` column counts as a change; other columns keep the values of
    the row that opened the version. Floating-point columns are compared at ``compare_scale``
    decimals, so that a different summation order is not detected as a change.
    """

    keys: Sequence[str]
    compare: Sequence[str]
    mode: MergeMode = MergeMode.FULL
    start: str = "_start_ts"
    end: str = "_end_ts"
    current: str = "is_current"
    compare_scale: int = 6

    def __post_init__(self) -> None:
        for columns in (self.keys, self.compare):
            if isinstance(columns, str) or not columns:
                raise ValueError(
                    "keys and compare each take a non-empty list of column names"
                )


def has_key(spec: HistorySpec) -> Column:
    """Return a condition that is true when every business key column is non-null."""
    return reduce(operator.and_, [F.col(key).isNotNull() for key in spec.keys])


def open_versions(
    source: DataFrame, spec: HistorySpec, effective_at: datetime
) -> DataFrame:
    """Build the initial load, with each source row as a current version from ``effective_at``."""
    validity_cols = {
        spec.start: instant(effective_at),
        spec.end: F.lit(None).cast("timestamp_ntz"),
        spec.current: F.lit(True),
    }
    return source.withColumns(validity_cols)


def compute_merge_outcomes(
    current_df: DataFrame,
    closed_df: DataFrame | None,
    sources: DataFrame,
    spec: HistorySpec,
    runs: Mapping[int, datetime],
    stage: Stage = staged,
) -> DataFrame:
    """Apply a series of merges to the current rows; return them and the inserts, with metadata.

    ``runs`` maps consecutive run numbers to ascending merge timestamps, and each source row has
    its run's timestamp in the start column. A key's source rows (at most one per run) are collected
    into an array, so current rows are shuffled once for the whole series, and null-key rows not at
    all. The shuffle is a left join, which adaptive query execution (AQE) splits if the current
    rows are heavily skewed on one key.

    ``closed_df`` holds the previously closed rows, which never change; only a close-only merge
    needs it, for its keys. Stored columns missing from the sources are null in the inserted rows.
    """
    source_by_key = _collect_source_rows_by_key(sources, current_df, spec, runs, stage)
    keyed_df = current_df.filter(has_key(spec)).join(
        source_by_key, list(spec.keys), "left"
    )
    stored_df = current_df.filter(~has_key(spec)).unionByName(
        keyed_df, allowMissingColumns=True
    )
    versions = stored_df.withColumn(OUTCOME, F.lit(KEPT)).unionByName(
        _find_new_versions(source_by_key, current_df, closed_df, spec, min(runs)),
        allowMissingColumns=True,
    )

    first_eligible_run = F.when(
        F.col(OUTCOME) == INSERTED, F.col(OPENED_IN) + 1
    ).otherwise(min(runs))
    target_values = build_comparison_struct(current_df, spec)

    def closes_version(source_row: Column) -> Column:
        source_values = build_comparison_struct(current_df, spec, source_row)
        return (source_row[OPENED_IN] >= first_eligible_run) & _differs(
            target_values, source_values, spec
        )

    closed_in = changed_in = F.get(F.filter("_offers", closes_version), 0)[OPENED_IN]
    if spec.mode is MergeMode.SNAPSHOT:
        present_runs = F.coalesce(F.col("_offers")[OPENED_IN], F.array())
        missing_runs = F.filter(
            F.array_except(F.lit(list(runs)), present_runs),
            lambda run: run >= first_eligible_run,
        )
        closed_in = F.least(changed_in, F.array_min(missing_runs))

    is_closed = F.col(CLOSED_IN).isNotNull()
    closed_at = F.get(_run_timestamps(runs), (F.col(CLOSED_IN) - min(runs)).cast("int"))
    updates = {
        OUTCOME: F.when(is_closed, CLOSED).otherwise(F.col(OUTCOME)),
        END_BEFORE_CLOSING: F.when(is_closed, F.col(spec.end)),
        spec.end: F.coalesce(closed_at, spec.end),
        spec.current: ~is_closed,
    }
    if END_REASON in current_df.columns:
        updates[END_REASON] = F.when(F.col(CLOSED_IN) == changed_in, CHANGED).when(
            is_closed, MISSING
        )
    return (
        versions.withColumn(CLOSED_IN, closed_in).withColumns(updates).drop("_offers")
    )


def build_comparison_struct(
    df: DataFrame, spec: HistorySpec, struct_col: Column | None = None
) -> Column:
    """Build a struct of the compared columns, read from ``struct_col`` if given, else from ``df``.

    Comparing structs makes the field comparisons null-safe.
    """
    float_cols = {
        field.name for field in df.schema if isinstance(field.dataType, _FLOATING_POINT)
    }

    def get_comparison_value(name: str) -> Column:
        value = F.col(name) if struct_col is None else struct_col[name]
        return (
            F.round(value, spec.compare_scale) if name in float_cols else value
        ).alias(name)

    return F.struct(*map(get_comparison_value, spec.compare))


def with_outcome(
    versions: DataFrame,
    spec: HistorySpec,
    outcome: Column,
    opened_in: int | None = None,
) -> DataFrame:
    """Add the columns of :func:`compute_merge_outcomes` to rows that no merge has closed."""
    metadata_cols = {
        OPENED_IN: F.lit(opened_in).cast("long"),
        CLOSED_IN: F.lit(None).cast("long"),
        END_BEFORE_CLOSING: F.lit(None).cast(versions.schema[spec.end].dataType),
    }
    return versions.withColumns({OUTCOME: outcome} | metadata_cols)


def merge(
    history: DataFrame, source: DataFrame, spec: HistorySpec, effective_at: datetime
) -> DataFrame:
    """Merge ``source`` into ``history`` as of ``effective_at`` and return the full history."""
    is_current = F.col(spec.current).eqNullSafe(True)
    closed_df = history.filter(~is_current)
    timestamped_source = source.withColumn(spec.start, instant(effective_at))
    outcomes = compute_merge_outcomes(
        history.filter(is_current),
        closed_df,
        timestamped_source,
        spec,
        {1: effective_at},
    )
    return closed_df.unionByName(outcomes.select(*history.columns))


def build_change_feed(
    history: DataFrame, spec: HistorySpec, first_run: int, last_run: int
) -> DataFrame:
    """Build the change feed for merges ``first_run`` to ``last_run`` from the merge metadata.

    Each change has a ``_change_type`` and a ``_commit_version``. Closing a row emits an
    ``update_preimage`` and an ``update_postimage``; inserting one emits an ``insert`` with the
    row's values at that time.
    """
    version_cols = {
        "insert": OPENED_IN,
        "update_preimage": CLOSED_IN,
        "update_postimage": CLOSED_IN,
    }
    version_by_change_type = F.map_from_arrays(
        F.lit(list(version_cols)), F.array(*version_cols.values())
    )
    changed_in_range = F.col(OPENED_IN).between(first_run, last_run) | F.col(
        CLOSED_IN
    ).between(first_run, last_run)
    changes = (
        history.filter(changed_in_range)
        .select(
            "*", F.explode(version_by_change_type).alias("_change_type", COMMIT_VERSION)
        )
        .filter(F.col(COMMIT_VERSION).between(first_run, last_run))
    )
    return _reopen_rows(changes, spec, F.col("_change_type") != "update_postimage")


def as_of_version(history: DataFrame, spec: HistorySpec, version: int) -> DataFrame:
    """Use the merge metadata to reconstruct the history as of merge number ``version``."""
    existing_df = history.filter(
        F.col(OPENED_IN).isNull() | (F.col(OPENED_IN) <= version)
    )
    return _reopen_rows(existing_df, spec, F.col(CLOSED_IN) > version)


def _reopen_rows(history: DataFrame, spec: HistorySpec, condition: Column) -> DataFrame:
    """Restore rows matching ``condition`` to their state before closing and drop merge metadata."""
    prev_values = {
        spec.end: F.col(END_BEFORE_CLOSING),
        spec.current: True,
        END_REASON: None,
    }
    restored_cols = {
        name: F.when(condition, value).otherwise(F.col(name))
        for name, value in prev_values.items()
        if name in history.columns
    }
    return history.withColumns(restored_cols).drop(*MERGE_METADATA_COLUMNS)


def _run_timestamps(runs: Mapping[int, datetime]) -> Column:
    return F.array(*map(instant, runs.values()))


def _differs(before: Column, after: Column, spec: HistorySpec) -> Column:
    if spec.mode is MergeMode.CLOSE_ONLY:
        return reduce(
            operator.or_, [before[name] != after[name] for name in spec.compare]
        )
    return before != after


def _collect_source_rows_by_key(
    sources: DataFrame,
    current_df: DataFrame,
    spec: HistorySpec,
    runs: Mapping[int, datetime],
    stage: Stage,
) -> DataFrame:
    """Collect each key's source rows into ``_offers``, cast to the stored types, in run order."""
    run = (
        F.array_position(_run_timestamps(runs), F.col(spec.start)) + min(runs) - 1
    ).alias(OPENED_IN)
    payload_cols = [
        F.col(field.name).cast(field.dataType).alias(field.name)
        for field in current_df.schema
        if field.name in sources.columns
        and field.name not in (*spec.keys, spec.end, spec.current)
    ]
    source_row = F.struct(run, *payload_cols)
    if len(runs) == 1:
        return sources.select(*spec.keys, F.array(source_row).alias("_offers"))
    sorted_rows = F.array_sort(
        F.collect_list(source_row),
        lambda left, right: (left[OPENED_IN] - right[OPENED_IN]).cast("int"),
    )
    return stage(sources.groupBy(*spec.keys).agg(sorted_rows.alias("_offers")))


def _find_new_versions(
    source_by_key: DataFrame,
    current_df: DataFrame,
    closed_df: DataFrame | None,
    spec: HistorySpec,
    first_run: int,
) -> DataFrame:
    """Return the source rows that open a new version.

    Once a key's first source row is merged, all its current rows match the latest source row.
    So only the first one needs a lookup against the stored rows, using a hash of its values.
    """
    keys = list(spec.keys)
    source_row = F.col("_offer")
    is_first = F.col("_place") == 0

    def hash_values(row: Column | None) -> Column:
        values = build_comparison_struct(current_df, spec, row)
        return digest(*[values[name] for name in spec.compare]).alias("_digest")

    if spec.mode is MergeMode.CLOSE_ONLY:
        existing_df = current_df.select(*keys).union(closed_df.select(*keys))
        is_new_version = is_first & F.col("_known").isNull()
    else:
        existing_df = current_df.select(*keys, hash_values(None))
        source_by_key = source_by_key.select("*", hash_values(F.col("_offers")[0]))
        prev_row = F.get("_offers", F.col("_place") - 1)
        has_changed = build_comparison_struct(
            current_df, spec, prev_row
        ) != build_comparison_struct(current_df, spec, source_row)
        is_new_version = F.when(is_first, F.col("_known").isNull()).otherwise(
            has_changed
        )
        if spec.mode is MergeMode.SNAPSHOT:
            is_new_version |= source_row[OPENED_IN] > F.coalesce(
                prev_row[OPENED_IN] + 1, F.lit(first_run)
            )
    return (
        source_by_key.join(
            existing_df.distinct().withColumn("_known", F.lit(True)),
            existing_df.columns,
            "left",
        )
        .select("*", F.posexplode("_offers").alias("_place", "_offer"))
        .filter(is_new_version)
        .select(*keys, "_offer.*", "_offers", F.lit(INSERTED).alias(OUTCOME))
    )
