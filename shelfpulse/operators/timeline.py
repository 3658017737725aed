"""Query, audit and rebuild SCD Type 2 history tables.

Each version is valid over the half-open interval [start, end); a null end is open-ended. Per-key
windows are also partitioned by time block, so skewed keys are still processed in parallel.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfpulse.functions.dates import ceil_to_date, instant
from shelfpulse.operators.calendar import Calendar
from shelfpulse.operators.ordering import (
    TIME_BLOCK,
    ascending,
    first_per_group,
    with_preceding_max,
    with_lag_lead,
    with_time_block,
)
from shelfpulse.operators.scd2 import CHANGED, END_REASON, MISSING, HistorySpec, has_key
from shelfpulse.sources.scratch import Stage, staged


def is_empty_interval(spec: HistorySpec) -> Column:
    """Return whether a version's validity interval is empty (end <= start)."""
    return F.coalesce(F.col(spec.end) <= F.col(spec.start), F.lit(False))


def as_of(
    history: DataFrame, spec: HistorySpec, timestamps: Sequence[datetime]
) -> DataFrame:
    """Return each key's valid version, if any, at each timestamp (``as_of``).

    The current flag is ignored because it may be wrong. Overlapping versions are resolved by
    latest start, then by smallest values in the compared columns.
    """
    as_of_ts = F.col("as_of")
    timestamp_array = F.array(*[instant(ts) for ts in sorted(set(timestamps))])
    valid_versions = (
        history.filter(has_key(spec))
        .withColumn("as_of", F.explode(timestamp_array))
        .filter(F.col(spec.start) <= as_of_ts)
        .filter(F.col(spec.end).isNull() | (F.col(spec.end) > as_of_ts))
    )
    precedence = [F.desc(spec.start), *ascending(*spec.compare)]
    latest_versions = first_per_group(valid_versions, ["as_of", *spec.keys], precedence)
    return latest_versions.select("as_of", *spec.keys, *spec.compare, spec.start)


def join_as_of(
    facts: DataFrame,
    fact_keys: Sequence[str],
    fact_date: Column,
    history: DataFrame,
    spec: HistorySpec,
    attributes: Sequence[str],
    block_days: int = 128,
) -> DataFrame:
    """Add ``version_start`` and the ``attributes`` that were valid at 00:00 on each fact's date.

    Each fact is returned exactly once, with nulls if no version was valid. Overlaps are resolved
    as in :func:`as_of`. Intervals are split into date blocks and deduplicated by precedence, and
    each distinct key and date is looked up once within its block. The size of each join group
    therefore depends only on ``block_days``, regardless of how many facts and versions a key has.
    """
    calendar = Calendar.spanning(facts, fact_date)
    keys = [f"_key_{index}" for index in range(len(fact_keys))]

    def block_index(date_col: Column) -> Column:
        return F.floor(calendar.position(date_col) / block_days).cast("int")

    precedence = [F.desc("version_start"), *ascending(*attributes)]
    intervals = history.filter(has_key(spec)).select(
        *[F.col(name).alias(key) for name, key in zip(spec.keys, keys, strict=True)],
        F.greatest(ceil_to_date(F.col(spec.start)), calendar.first_day).alias("_from"),
        F.least(F.date_sub(ceil_to_date(F.col(spec.end)), 1), calendar.last_day).alias(
            "_to"
        ),
        F.col(spec.start).alias("version_start"),
        *attributes,
    )
    blocks = F.explode(
        F.sequence(block_index(F.col("_from")), block_index(F.col("_to")))
    )
    block_start = F.date_add(calendar.first_day, F.col("_block") * block_days)
    bounds = {
        "_from": F.greatest("_from", block_start),
        "_to": F.least("_to", F.date_add(block_start, block_days - 1)),
    }
    segments = (
        intervals.filter("_from <= _to")
        .withColumn("_block", blocks)
        .withColumns(bounds)
    )
    # Force a sort-merge join: Spark's size estimate ignores the explode, so a broadcast is unsafe.
    segments = first_per_group(
        segments, [*keys, "_block", "_from", "_to"], precedence
    ).hint("merge")

    join_cols = {key: F.col(name) for key, name in zip(keys, fact_keys)} | {
        "_day": fact_date
    }
    keyed_facts = facts.withColumns(join_cols)
    valid_versions = (
        keyed_facts.select(*join_cols)
        .distinct()
        .withColumn("_block", block_index(F.col("_day")))
        .join(segments, [*keys, "_block"])
        .filter(F.col("_day").between(F.col("_from"), F.col("_to")))
    )
    latest_versions = first_per_group(
        valid_versions, [*keys, "_block", "_day"], precedence
    )
    enriched_facts = keyed_facts.join(
        latest_versions.hint("merge"), list(join_cols), "left"
    )
    return enriched_facts.select(*facts.columns, "version_start", *attributes)


def audit_history(history: DataFrame, spec: HistorySpec) -> DataFrame:
    """Count versions, current rows, flag errors, empty intervals, overlaps and gaps per key.

    A row counts as an overlap if it starts before the maximum end of the preceding rows, and as a
    gap if it starts after that. A key is ``sound`` if it has one current row and no violations.
    """
    start = F.col(spec.start)
    end = F.col(spec.end)
    is_current = F.col(spec.current)
    is_empty = is_empty_interval(spec)
    max_ts = _max_timestamp()
    counts = {
        "versions": F.count("*"),
        "current_rows": F.count_if(is_current),
        "flag_errors": F.count_if(is_current != end.isNull()),
        "void_rows": F.count_if(is_empty),
    }
    per_start = (
        with_time_block(history.filter(has_key(spec)), spec.start)
        .groupBy(*spec.keys, TIME_BLOCK, spec.start)
        .agg(
            *[count.alias(name) for name, count in counts.items()],
            F.max(F.when(~is_empty, F.coalesce(end, max_ts))).alias("until"),
        )
    )
    with_prev_end = with_preceding_max(
        per_start, spec.keys, [spec.start], F.col(TIME_BLOCK), "until", "reached"
    )
    # When intervals share a start, all but the first count as overlaps.
    n_intervals = F.col("versions") - F.col("void_rows")
    prev_end = F.col("reached")
    overlaps = F.when(start < prev_end, n_intervals).otherwise(
        F.greatest(n_intervals - 1, F.lit(0))
    )
    report = with_prev_end.groupBy(*spec.keys).agg(
        *[F.sum(name).alias(name) for name in counts],
        F.sum(overlaps).alias("overlap_rows"),
        F.count_if((n_intervals > 0) & (start > prev_end)).alias("gap_rows"),
    )
    errors = sum(
        F.col(name) for name in ("flag_errors", "void_rows", "overlap_rows", "gap_rows")
    )
    return report.withColumn("sound", (F.col("current_rows") == 1) & (errors == 0))


def find_unrepairable_rows(history: DataFrame, spec: HistorySpec) -> DataFrame:
    """Return the rows that :func:`repair` drops, each with a rejection ``reason``."""
    reason = F.when(~has_key(spec), "null_key").when(
        is_empty_interval(spec), "void_period"
    )
    return history.withColumn("reason", reason).filter(F.col("reason").isNotNull())


def deduplicate_versions(history: DataFrame, spec: HistorySpec) -> DataFrame:
    """Keep one valid row per key and start, and add its time block.

    Prefers the latest end (open-ended first), then the smallest values in the compared columns.
    """
    valid = with_time_block(
        history.filter(has_key(spec) & ~is_empty_interval(spec)), spec.start
    )
    precedence = [F.desc_nulls_first(spec.end), *ascending(*spec.compare)]
    return first_per_group(valid, [*spec.keys, spec.start], precedence)


def repair(history: DataFrame, spec: HistorySpec) -> DataFrame:
    """Rebuild each key's history as contiguous, distinct versions. Closed keys stay closed."""
    return chain(deduplicate_versions(history, spec), spec)


def chain(states: DataFrame, spec: HistorySpec) -> DataFrame:
    """Collapse consecutive rows with equal values into contiguous versions.

    ``states`` must have one row per key and start, and the column added by :func:`with_time_block`.
    A key's last version takes the end of its last row, or stays open if there is no end column.
    """
    if spec.end not in states.columns:
        states = states.withColumn(
            spec.end, F.lit(None).cast(states.schema[spec.start].dataType)
        )
    start = F.col(spec.start)
    end = F.col(spec.end)
    values = F.struct(*spec.compare)
    is_new_version = F.col("_opens")
    block = F.col(TIME_BLOCK)
    flagged = with_lag_lead(
        states,
        spec.keys,
        spec.start,
        block,
        {"_before": values},
        {"_next_start": start},
    ).withColumn("_opens", ~values.eqNullSafe(F.col("_before")))

    # Keep each key's last row even if unchanged, because it supplies the final version's end.
    boundaries = flagged.filter(is_new_version | F.col("_next_start").isNull())
    boundary = F.when(is_new_version, start).otherwise(end)
    with_next = with_lag_lead(
        boundaries, spec.keys, spec.start, block, following={"_border": boundary}
    )
    version_end = F.when(F.col("_next_start").isNull(), end).otherwise(F.col("_border"))
    return (
        with_next.filter(is_new_version)
        .withColumns({spec.end: version_end, spec.current: version_end.isNull()})
        .drop("_before", "_next_start", "_opens", "_border", TIME_BLOCK)
    )


def merge_intervals(history: DataFrame, spec: HistorySpec) -> DataFrame:
    """Merge overlapping or adjacent intervals that have the same key and compared values.

    Gaps, and overlaps between different values, are preserved. Only the key, compared and validity
    columns are returned. Rows reported by :func:`find_unrepairable_rows` are excluded.
    """
    start = F.col(spec.start)
    max_ts = _max_timestamp()
    block = F.col(TIME_BLOCK)
    group_key = F.struct(*spec.keys, *spec.compare).alias("_same")
    intervals = (
        with_time_block(
            history.filter(has_key(spec) & ~is_empty_interval(spec)), spec.start
        )
        .groupBy(group_key, TIME_BLOCK, spec.start)
        .agg(F.max(F.coalesce(spec.end, max_ts)).alias("_until"))
    )
    with_prev_end = with_preceding_max(
        intervals, ["_same"], [spec.start], block, "_until", "_reached"
    )
    version_starts = with_prev_end.filter(
        F.col("_reached").isNull() | (start > F.col("_reached"))
    )

    # A version ends at the maximum end of the rows before the next version; the last version ends
    # at the group's maximum end.
    lead_cols = {"_end": F.col("_reached")}
    versions = with_lag_lead(
        version_starts, ["_same"], spec.start, block, following=lead_cols
    )
    last_ends = intervals.groupBy("_same").agg(F.max("_until").alias("_last_end"))
    end = F.nullif(F.coalesce("_end", "_last_end"), max_ts)
    return versions.join(last_ends, "_same").select(
        "_same.*", spec.start, end.alias(spec.end), end.isNull().alias(spec.current)
    )


def build_history_from_snapshots(
    snapshots: DataFrame, spec: HistorySpec, ts_col: str, stage: Stage = staged
) -> DataFrame:
    """Build an SCD Type 2 history from full snapshots in one pass, including ``end_reason``.

    A version spans consecutive snapshots that contain its key with the same compared values. It
    ends as ``changed``, or as ``missing`` if the key is absent from the next snapshot. Rows sharing
    a key and snapshot must be exact duplicates. Each window holds at most one row per snapshot.
    """
    ts = F.col(ts_col)
    values = F.struct(*spec.compare)
    timestamps = snapshots.select(ts_col).distinct()
    # Staging gives Spark an accurate size for this small table; otherwise the join would shuffle
    # all rows by snapshot timestamp.
    next_snapshots = stage(
        with_lag_lead(
            timestamps, [], ts_col, ts.cast("date"), following={"_next_snapshot": ts}
        )
    )
    deduplicated = snapshots.select(*spec.keys, ts_col, *spec.compare).distinct()

    window = Window.partitionBy(*spec.keys).orderBy(ts_col)
    next_ts = F.col("_next_snapshot")
    is_unchanged = (F.lag(next_ts).over(window) == ts) & (
        F.lag(values).over(window) == values
    )
    reason = F.when(~F.lead(ts).over(window).eqNullSafe(next_ts), MISSING).when(
        F.lead(values).over(window) != values, CHANGED
    )
    return (
        deduplicated.join(next_snapshots, ts_col)
        .withColumns(
            {"_opened": F.when(is_unchanged, None).otherwise(ts), END_REASON: reason}
        )
        .withColumn("_opened", F.max("_opened").over(window))
        .filter(F.col(END_REASON).isNotNull() | next_ts.isNull())
        .select(
            *spec.keys,
            *spec.compare,
            F.col("_opened").alias(spec.start),
            next_ts.alias(spec.end),
            next_ts.isNull().alias(spec.current),
            END_REASON,
        )
    )


def _max_timestamp() -> Column:
    """Return the sentinel timestamp that replaces a null (open) end in comparisons."""
    return F.lit("+99999-01-01").cast("timestamp_ntz")
