"""Validate and deduplicate raw extracts into merge sources with one row per key.

An extract is the set of rows that share an ``extract_ts``. Within an extract, a key is rejected if
it is null or if its rows conflict in a compared column. Matching rows are deduplicated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfpulse.functions.digests import HASH_HALVES, digest
from shelfpulse.operators.ordering import ascending, first_per_group
from shelfpulse.operators.scd2 import HistorySpec, has_key
from shelfpulse.sources.scratch import Stage, staged
from shelfpulse.sources.tables import LOADED_AT

EXTRACT_TS, REASON = "extract_ts", "reason"
NULL_KEY = "null_key"
SUPERSEDED = "superseded"
CLASH = "clash"


def with_rejection_reason(
    extracts: DataFrame,
    spec: HistorySpec,
    is_superseded: Column | None = None,
    stage: Stage = staged,
) -> DataFrame:
    """Add a rejection ``reason`` column, which is null for accepted rows.

    Conflicts are detected by comparing the min and max digest per extract and key. This allows
    partial aggregation and avoids shuffling text values, so it scales to heavily skewed keys.
    """
    group_cols = [EXTRACT_TS, *spec.keys]
    row_digest = digest(*spec.compare)
    high_differs, low_differs = (
        F.min(row_digest[half]) < F.max(row_digest[half]) for half in HASH_HALVES
    )
    conflict_flags = (
        extracts.filter(has_key(spec))
        .groupBy(*group_cols)
        .agg((high_differs | low_differs).alias("_clashes"))
    )
    reason = F.when(~has_key(spec), NULL_KEY)
    if is_superseded is not None:
        reason = reason.when(is_superseded, SUPERSEDED)
    reason = reason.when(F.col("_clashes"), CLASH).alias(REASON)
    flagged_extracts = extracts.join(
        stage(conflict_flags.filter("_clashes")), group_cols, "left"
    )
    return flagged_extracts.select(*extracts.columns, reason)


def deduplicate_extracts(accepted: DataFrame, spec: HistorySpec) -> DataFrame:
    """Keep the first row per extract and key, in ascending order of the non-compared columns."""
    group_cols = [EXTRACT_TS, *spec.keys]
    tiebreak_cols = [
        name for name in accepted.columns if name not in (*spec.keys, *spec.compare)
    ]
    return first_per_group(accepted, group_cols, ascending(*tiebreak_cols))


def get_latest_accepted(extracts: DataFrame, spec: HistorySpec) -> DataFrame:
    """Return each key's row from the latest extract in which it passed validation."""
    accepted = (
        with_rejection_reason(extracts, spec)
        .filter(F.col(REASON).isNull())
        .drop(REASON)
    )
    return first_per_group(accepted, spec.keys, [F.desc(EXTRACT_TS)])


def get_latest_delivered(extracts: DataFrame, spec: HistorySpec) -> DataFrame:
    """Return the latest row per non-null key by extract time, then load time.

    Ties are broken by the compared columns in ascending order.
    """
    recency_order = [
        F.desc(name) for name in (EXTRACT_TS, LOADED_AT) if name in extracts.columns
    ]
    order_by = [*recency_order, *ascending(*spec.compare)]
    return first_per_group(extracts.filter(has_key(spec)), spec.keys, order_by)


def build_validation_report(
    received: DataFrame, accepted: DataFrame, rejected: DataFrame
) -> DataFrame:
    """Count the received, null-key, conflicting, duplicate and accepted rows per extract."""
    statuses = (
        rejected.select(EXTRACT_TS, F.col(REASON).alias("fate"))
        .union(received.select(EXTRACT_TS, F.lit("received")))
        .union(accepted.select(EXTRACT_TS, F.lit("accepted")))
    )
    status = F.col("fate")
    return statuses.groupBy(EXTRACT_TS).agg(
        F.count_if(status == "received").alias("received"),
        F.count_if(status == NULL_KEY).alias("null_key_rows"),
        F.count_if(status == CLASH).alias("clashing_rows"),
        F.sum(F.when(status == "received", 1).otherwise(-1)).alias("repeated_rows"),
        F.count_if(status == "accepted").alias("accepted"),
    )
