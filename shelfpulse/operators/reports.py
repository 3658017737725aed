"""Summary reports on SCD Type 2 history tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from shelfpulse.functions.rules import normalize_code
from shelfpulse.operators.ordering import TIME_BLOCK, ascending, with_lag_lead
from shelfpulse.operators.scd2 import HistorySpec, build_comparison_struct, has_key
from shelfpulse.operators.timeline import deduplicate_versions


def count_by_label(df: DataFrame, label: str) -> DataFrame:
    """Count the rows for each value of ``label``."""
    return df.groupBy(label).agg(F.count("*").alias("row_count"))


def histogram(df: DataFrame, label: str, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` most frequent values of ``label``, by descending ``row_count``."""
    return count_by_label(df, label).orderBy(F.desc("row_count"), label).limit(top_n)


def get_label_changes(
    change_feed: DataFrame, spec: HistorySpec, label: str
) -> DataFrame:
    """Return the keys in a change feed whose ``label`` differs between the closed and new version.

    Most new versions only change a numeric value. Label changes are the ones that need review.
    """
    change_type = F.col("_change_type")
    is_closed = change_type == "update_postimage"
    is_inserted = change_type == "insert"
    return (
        change_feed.groupBy(*spec.keys, "_commit_version")
        .agg(
            F.max(F.when(is_inserted, F.col(spec.start))).alias("changed_at"),
            F.max(F.when(is_closed, F.col(label))).alias(f"previous_{label}"),
            F.max(F.when(is_inserted, F.col(label))).alias(label),
        )
        .filter(F.col(label) != F.col(f"previous_{label}"))
        .drop("_commit_version")
    )


def summarize_attribute_changes(history: DataFrame, spec: HistorySpec) -> DataFrame:
    """Count the changes between consecutive versions, per year and compared ``attribute``.

    Of those ``changes``, ``sole_changes`` affected no other attribute, ``null_changes`` went to or
    from null, and ``cosmetic_changes`` affected only case or surrounding whitespace. They show how
    many versions could be avoided by normalizing the attribute or excluding it from comparison.
    """
    start = F.col(spec.start)
    values = F.col("_values")
    prev_values = F.col("_before")
    change_flags = {
        name: ~values[name].eqNullSafe(prev_values[name]) for name in spec.compare
    }

    def build_change_struct(name: str) -> Column:
        old, new = prev_values[name], values[name]
        is_string = isinstance(history.schema[name].dataType, StringType)
        return F.struct(
            F.lit(name).alias("attribute"),
            change_flags[name].alias("differs"),
            (old.isNull() | new.isNull()).alias("with_null"),
            (
                normalize_code(old) == normalize_code(new)
                if is_string
                else F.lit(False)
            ).alias("cosmetic"),
        )

    versions = deduplicate_versions(history, spec).withColumn(
        "_values", build_comparison_struct(history, spec)
    )
    return (
        with_lag_lead(
            versions, spec.keys, spec.start, F.col(TIME_BLOCK), {"_before": values}
        )
        .filter(prev_values.isNotNull())
        .select(
            F.year(start).alias("change_year"),
            sum(flag.cast("int") for flag in change_flags.values()).alias(
                "differences"
            ),
            F.inline(F.array(*map(build_change_struct, spec.compare))),
        )
        .filter("differs")
        .groupBy("change_year", "attribute")
        .agg(
            F.count("*").alias("changes"),
            F.count_if(F.col("differences") == 1).alias("sole_changes"),
            F.count_if("with_null").alias("null_changes"),
            F.count_if("cosmetic").alias("cosmetic_changes"),
        )
    )


def detect_drift(history: DataFrame, source: DataFrame, spec: HistorySpec) -> DataFrame:
    """Compare the history's current rows with ``source`` for every key on either side.

    ``source`` must have one row per key. The ``status`` is ``in_step`` if all current rows match,
    ``stale`` if any differs, ``closed`` if the history has only closed rows for the key, ``new``
    if it has none, and ``unlisted`` if the key is missing from the source. After a full merge,
    only ``in_step`` and ``unlisted`` remain.
    """

    def prepare_side(df: DataFrame, **indicators: Column) -> DataFrame:
        keyed_df = df.filter(has_key(spec)).withColumn(
            "_values", build_comparison_struct(df, spec)
        )
        return keyed_df.withColumns(indicators).select(
            *spec.keys, "_values", *indicators
        )

    count_cols = ("stored_rows", "current_rows", "listed")
    stored_df = prepare_side(
        history, stored_rows=F.lit(1), current_rows=F.when(F.col(spec.current), 1)
    )
    current_count = F.col("current_rows")
    source_count = F.col("listed")
    status = (
        F.when(source_count == 0, "unlisted")
        .when(F.col("stored_rows") == 0, "new")
        .when(current_count == 0, "closed")
        .when(F.col("agreeing_rows") < current_count, "stale")
        .otherwise("in_step")
    )
    # Use two aggregations instead of a join, so hot keys are partially aggregated in each task.
    return (
        stored_df.unionByName(
            prepare_side(source, listed=F.lit(1)), allowMissingColumns=True
        )
        .groupBy(*spec.keys, "_values")
        .agg(*[F.count(name).alias(name) for name in count_cols])
        .withColumn("agreeing_rows", current_count * source_count)
        .groupBy(*spec.keys)
        .agg(*[F.sum(name).alias(name) for name in (*count_cols, "agreeing_rows")])
        .select(
            *spec.keys,
            "stored_rows",
            current_count,
            "agreeing_rows",
            status.alias("status"),
        )
    )


def preview_history(
    history: DataFrame, spec: HistorySpec, num_rows: int = 100
) -> DataFrame:
    """Return the first rows by key and time, breaking ties on all other columns for determinism."""
    sort_cols = [*spec.keys, spec.start, spec.end, spec.current]
    tiebreaker_cols = [name for name in history.columns if name not in sort_cols]
    return history.orderBy(*ascending(*sort_cols, *tiebreaker_cols)).limit(num_rows)
