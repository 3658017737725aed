"""Skew handling: salted joins for hot keys and repartitioning for compute-heavy steps."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfpulse.parallel import run_in_parallel

_PROBES_PER_TASK = 200


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the session of ``df``."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` across all shuffle partitions. Rows per key must be bounded.

    Adaptive query execution (AQE) coalesces partitions by size in bytes, which leaves too few
    tasks for a step that explodes rows or is compute-heavy.
    """
    return df.repartition(get_shuffle_partitions(df), *keys)


@dataclass(frozen=True)
class HotKeys:
    """The hot keys in ``column``, each with the number of tasks to spread its rows across.

    They only affect partitioning. A join returns the same rows whichever keys are listed here.
    """

    column: str
    tasks: dict[Any, int]

    @classmethod
    def find(cls, df: DataFrame, column: str, tasks: int | None = None) -> HotKeys:
        """Estimate from a small sample which keys account for over ``1 / tasks`` of the rows.

        ``tasks`` defaults to the number of shuffle partitions. Fewer than ``tasks`` keys can
        exceed the threshold, which bounds the number of hot keys and salts at any table size.
        """
        sample_size = (tasks or get_shuffle_partitions(df)) * _PROBES_PER_TASK
        row_count = max(df.count(), 1)
        rows_per_task = min(row_count, sample_size) * _PROBES_PER_TASK / sample_size
        sample_df = (
            df.select(column).dropna().sample(min(sample_size / row_count, 1.0), seed=0)
        )
        hot_key_counts = (
            sample_df.groupBy(column).count().filter(F.col("count") > rows_per_task)
        )
        return cls(
            column,
            {
                key: math.ceil(count / rows_per_task)
                for key, count in hot_key_counts.collect()
            },
        )

    @classmethod
    def find_each(cls, **dfs_by_column: DataFrame) -> list[HotKeys]:
        """Run :meth:`find` on several columns in parallel, returning results in argument order."""
        spark = next(iter(dfs_by_column.values())).sparkSession
        jobs = [partial(cls.find, df, column) for column, df in dfs_by_column.items()]
        return run_in_parallel(spark, *jobs)

    def attach(
        self, facts: DataFrame, lookup: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """:meth:`join` a ``lookup`` whose join key is also named ``column``, keeping one copy."""
        renamed_lookup = lookup.withColumnRenamed(self.column, "_key")
        return self.join(facts, renamed_lookup, "_key", how).drop("_key")

    def join(
        self, facts: DataFrame, lookup: DataFrame, lookup_key: str, how: str = "inner"
    ) -> DataFrame:
        """Inner or left join ``facts`` to ``lookup`` on ``column == lookup_key``, salting hot keys.

        The salt comes from the input partition ID, which is stable across task retries and can
        spread even exact duplicates. A hot key's lookup row is replicated once per salt.
        """
        join_condition = F.col(self.column) == F.col(lookup_key)
        if not self.tasks:
            return facts.join(lookup, join_condition, how)
        tasks = F.create_map(
            *[F.lit(item) for entry in self.tasks.items() for item in entry]
        )

        def get_salt_count(key_col: str) -> Column:
            return F.when(
                F.col(key_col).isin(list(self.tasks)), tasks[F.col(key_col)]
            ).otherwise(1)

        salted_facts = facts.withColumn(
            "_salt", F.spark_partition_id() % get_salt_count(self.column)
        )
        replicated_lookup = lookup.withColumn(
            "_copy", F.explode(F.sequence(F.lit(0), get_salt_count(lookup_key) - 1))
        )
        joined_df = salted_facts.join(
            replicated_lookup, join_condition & (F.col("_salt") == F.col("_copy")), how
        )
        return joined_df.drop("_salt", "_copy")
