"""Window operations that stay parallel for skewed groups and global orderings.

A plain window sends each group to a single task. These helpers split groups into ordered buckets,
process the buckets independently, and combine only one or two rows per bucket.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from shelfpulse.functions.dates import ntz_epoch_seconds
from shelfpulse.functions.numbers import coalesce_zero
from shelfpulse.operators.skew import get_shuffle_partitions
from shelfpulse.sources.scratch import Stage, staged

# Window frames over all preceding rows, including and excluding the current row.
CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
PRECEDING_FRAME = (Window.unboundedPreceding, -1)

TIME_BLOCK = "_time_block"


def ascending(*columns: str) -> list[Column]:
    """Return ascending sort expressions with nulls last."""
    return [F.asc_nulls_last(column) for column in columns]


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Return the first row of each group, sorted by ``order_by``.

    Spark applies a rank limit in each task before the shuffle, so a hot key shuffles one row per
    task rather than all its rows.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        df.withColumn("_place", row_number).filter(F.col("_place") == 1).drop("_place")
    )


def with_time_block(
    df: DataFrame, timestamp_col: str, buckets: int | None = None
) -> DataFrame:
    """Add :data:`TIME_BLOCK`, which assigns rows to time buckets with roughly equal row counts.

    Bucket boundaries are approximate quantiles of ``timestamp_col``, computed in one pass. Unlike
    fixed hourly or daily buckets, they split a hot key's rows even when the timestamps are tightly
    clustered. ``buckets`` defaults to four per shuffle partition.
    """
    num_buckets = buckets or 4 * get_shuffle_partitions(df)
    has_timezone = isinstance(df.schema[timestamp_col].dataType, TimestampType)
    epoch_seconds = (
        F.col(timestamp_col)
        if has_timezone
        else ntz_epoch_seconds(F.col(timestamp_col))
    )
    epoch_df = df.withColumn("_time", epoch_seconds.cast("double"))
    boundaries = epoch_df.approxQuantile(
        "_time", [n / num_buckets for n in range(1, num_buckets)], 0.5 / num_buckets
    )
    splits = [-math.inf, *sorted(set(boundaries or [0.0])), math.inf]
    buckets = Bucketizer(splits=splits, inputCol="_time", outputCol=TIME_BLOCK)
    return buckets.transform(epoch_df).drop("_time").withMetadata(TIME_BLOCK, {})


def with_lag_lead(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    bucket: Column,
    previous: Mapping[str, Column] | None = None,
    following: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add values from the previous and next row in each group, like ``lag`` and ``lead``.

    ``order_by`` must be unique within a group, and ``bucket`` must be a non-null range bucketing of
    it. Adjacent rows are first looked up within each bucket. A second window over the first and
    last rows of a group's buckets then resolves the lookups that cross bucket boundaries.
    """
    lookups = {name: (F.lag, value) for name, value in (previous or {}).items()}
    lookups |= {name: (F.lead, value) for name, value in (following or {}).items()}
    bucket_window = Window.partitionBy(*keys, "_block").orderBy(order_by)
    boundary_window = Window.partitionBy(*keys, "_inner_block").orderBy(order_by)
    is_interior = F.lag(F.lit(True)).over(bucket_window) & F.lead(F.lit(True)).over(
        bucket_window
    )

    def get_adjacent_value(name: str, window: Window) -> Column:
        # Wrap the value in a struct to distinguish a null value from a missing adjacent row.
        window_fn, value = lookups[name]
        return window_fn(F.struct(value.alias("value"))).over(window)

    return (
        df.withColumn("_block", bucket)
        .withColumns(
            {"_inner_block": F.when(is_interior, F.col("_block"))}
            | {name: get_adjacent_value(name, bucket_window) for name in lookups}
        )
        .withColumns(
            {
                name: F.coalesce(name, get_adjacent_value(name, boundary_window))[
                    "value"
                ]
                for name in lookups
            }
        )
        .drop("_block", "_inner_block")
    )


def with_preceding_max(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    bucket: Column,
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``, the maximum of ``value_col`` over the preceding rows in each group.

    The result is null for a group's first row. ``keys`` must be non-null, and ``bucket`` must be a
    non-null, order-preserving bucketing of the first ``order_by`` column.
    """
    bucketed = df.withColumn("_block", bucket)
    preceding_buckets = (
        Window.partitionBy(*keys).orderBy("_block").rowsBetween(*PRECEDING_FRAME)
    )
    preceding_rows = (
        Window.partitionBy(*keys, "_block")
        .orderBy(*order_by)
        .rowsBetween(*PRECEDING_FRAME)
    )
    preceding_bucket_max = (
        bucketed.groupBy(*keys, "_block")
        .agg(F.max(value_col).alias(value_col))
        .select(
            *keys, "_block", F.max(value_col).over(preceding_buckets).alias("_carried")
        )
    )
    return (
        bucketed.join(preceding_bucket_max, [*keys, "_block"])
        .withColumn(
            output_col, F.greatest("_carried", F.max(value_col).over(preceding_rows))
        )
        .drop("_block", "_carried")
    )


def with_running_totals(
    df: DataFrame,
    order_by: Sequence[Column],
    amounts: Mapping[str, Column],
    keys: Sequence[str] = (),
    stage: Stage = staged,
) -> DataFrame:
    """Add ``<name>_before`` (the sum over preceding rows) and ``<name>_total`` for each amount.

    This ranks a whole table, or a few large groups with non-null ``keys``, without a single-task
    sort. Rows are range partitioned and staged to keep their partition IDs stable. Only the
    subtotals, one row per shuffle partition and group, are accumulated in a single task.
    """
    partitioned = df.repartitionByRange(*keys, *order_by).withColumn(
        "_range", F.spark_partition_id()
    )
    partitioned = stage(partitioned)
    unbounded_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
    subtotal_window = Window.partitionBy(*keys).orderBy("_range")
    preceding_rows = (
        Window.partitionBy(*keys, "_range")
        .orderBy(*order_by)
        .rowsBetween(*PRECEDING_FRAME)
    )

    offsets, running_totals = {}, {}
    for name, amount in amounts.items():
        offsets[f"{name}_before"] = coalesce_zero(
            F.sum(name).over(subtotal_window.rowsBetween(*PRECEDING_FRAME))
        )
        offsets[f"{name}_total"] = F.sum(name).over(
            subtotal_window.rowsBetween(*unbounded_frame)
        )
        running_totals[f"{name}_before"] = F.col(f"{name}_before") + coalesce_zero(
            F.sum(amount).over(preceding_rows)
        )
    subtotals = partitioned.groupBy(*keys, "_range").agg(
        *[F.sum(amount).alias(name) for name, amount in amounts.items()]
    )
    return (
        partitioned.join(
            subtotals.withColumns(offsets).drop(*amounts), [*keys, "_range"]
        )
        .withColumns(running_totals)
        .drop("_range")
    )
