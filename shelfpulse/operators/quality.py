"""Data quality checks and reconciliation of the rows that the metric jobs exclude.

Rows are aggregated by key before any join, so a hot or null key shuffles only one row per task.
"""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfpulse.functions.dates import load_delay_days, ship_date
from shelfpulse.functions.numbers import as_double, line_net_amount, coalesce_zero
from shelfpulse.operators.calendar import Calendar
from shelfpulse.operators.customers import order_totals
from shelfpulse.sources.tables import LINE_KEY, LOADED_AT

ON_TIME_DAYS = 1


class DataQualityError(ValueError):
    """Raised when a blocking data quality check fails."""


def union_with_label(label: str, results: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames with the same schema, adding their names in a leading ``label`` column."""
    labeled_dfs = [
        df.select(F.lit(name).alias(label), "*") for name, df in results.items()
    ]
    return reduce(DataFrame.unionByName, labeled_dfs)


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the non-null keys that occur more than once, with their count in ``n_records``."""
    counts = (
        df.dropna(subset=list(keys)).groupBy(*keys).agg(F.count("*").alias("n_records"))
    )
    return counts.filter(F.col("n_records") > 1)


def count_rule_failures(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Count the rows for which each rule evaluates to false, in a single scan."""
    failures = [
        F.struct(F.lit(name).alias("rule"), F.count_if(~condition).alias("failures"))
        for name, condition in rules.items()
    ]
    return (
        df.agg(F.count("*").alias("row_count"), F.array(*failures).alias("rules"))
        .select("row_count", F.inline("rules"))
        .select("rule", "row_count", "failures", _passed())
    )


def count_nulls(df: DataFrame) -> DataFrame:
    """Run the not-null test on every column."""
    rules = {name: F.isnotnull(name) for name in df.columns}
    return count_rule_failures(df, rules).withColumnRenamed("rule", "column_name")


def run_key_tests(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count the keys that fail ``unique`` and the rows that fail ``not_null``, one row per test."""
    has_null_key = reduce(operator.or_, [F.col(key).isNull() for key in keys])
    record_count = F.col("n_records")
    failures = F.create_map(
        F.lit("unique"),
        F.count_if(~has_null_key & (record_count > 1)),
        F.lit("not_null"),
        coalesce_zero(F.sum(F.when(has_null_key, record_count))),
    )
    return (
        df.groupBy(*keys)
        .agg(F.count("*").alias("n_records"))
        .agg(
            coalesce_zero(F.sum(record_count)).alias("row_count"),
            failures.alias("results"),
        )
        .select("row_count", F.explode("results").alias("test", "failures"))
        .select("test", "row_count", "failures", _passed())
    )


def validate_primary_key(df: DataFrame, keys: Sequence[str]) -> None:
    """Raise :class:`DataQualityError` unless ``keys`` is unique and never null."""
    failed = {
        test.test: test.failures
        for test in run_key_tests(df, keys).collect()
        if test.failures
    }
    if failed:
        raise DataQualityError(f"key ({', '.join(keys)}) failed its tests: {failed}")


def profile_table(df: DataFrame) -> DataFrame:
    """Return a one-row profile counting rows, columns, distinct first-column values and nulls."""
    key = df.columns[0]
    null_count = sum(F.col(name).isNull().cast("int") for name in df.columns)
    per_key = df.groupBy(key).agg(
        F.count("*").alias("_rows"), F.sum(null_count).alias("_nulls")
    )
    return per_key.agg(
        coalesce_zero(F.sum("_rows")).alias("row_count"),
        F.lit(len(df.columns)).alias("column_count"),
        F.count(key).alias("distinct_keys"),
        coalesce_zero(F.sum("_nulls")).alias("null_cells"),
    )


def check_referential_integrity(
    child_df: DataFrame, foreign_key: str, parent_df: DataFrame, parent_key: str
) -> DataFrame:
    """Return one row counting null foreign keys, orphaned children and unreferenced parents."""
    # Union the keys from both sides so that one aggregation counts and matches them.
    all_keys = child_df.select(
        F.col(foreign_key).alias("key"), F.lit(True).alias("is_child")
    ).union(parent_df.select(parent_key, F.lit(False)))
    per_key = all_keys.groupBy("key").agg(
        F.count_if("is_child").alias("children"),
        F.count_if(~F.col("is_child")).alias("parents"),
    )
    has_null_key = F.col("key").isNull()
    child_count = F.col("children")
    is_orphan = ~has_null_key & (F.col("parents") == 0)
    return per_key.agg(
        coalesce_zero(F.sum(child_count)).alias("child_rows"),
        coalesce_zero(F.sum(F.when(has_null_key, child_count))).alias("null_rows"),
        coalesce_zero(F.sum(F.when(is_orphan, child_count))).alias("orphan_rows"),
        F.count_if(is_orphan).alias("orphan_keys"),
        coalesce_zero(
            F.sum(F.when(has_null_key | (child_count == 0), F.col("parents")))
        ).alias("childless_parents"),
    )


def demand_reconciliation(
    lines: DataFrame, products: DataFrame, calendar: Calendar
) -> DataFrame:
    """Summarize lines, products and quantity by ``fate``: counted or the first exclusion reason."""
    day = ship_date()
    date_status = (
        F.when(day.isNull(), "no_ship_date")
        .when(F.lit(calendar.days == 0), "no_calendar")
        .when(day < calendar.first_day, "before_calendar")
        .when(day > calendar.last_day, "after_calendar")
        .otherwise("counted")
    )
    per_product = lines.groupBy("l_partkey", date_status.alias("timing")).agg(
        F.count("*").alias("line_count"), F.sum("l_quantity").alias("qty")
    )
    status = (
        F.when(F.col("l_partkey").isNull(), "no_product")
        .when(F.col("p_partkey").isNull(), "unknown_product")
        .otherwise(F.col("timing"))
    )
    return (
        per_product.join(products, F.col("l_partkey") == F.col("p_partkey"), "left")
        .groupBy(status.alias("fate"))
        .agg(
            F.sum("line_count").alias("line_count"),
            F.count_distinct("l_partkey").alias("products"),
            as_double(coalesce_zero(F.sum("qty"))).alias("qty"),
        )
    )


def reconcile_lifetime_value(
    orders: DataFrame, lines: DataFrame, customers: DataFrame
) -> DataFrame:
    """Summarize orders, lines and net amount by ``fate``: counted or the exclusion reason."""
    sums = [F.sum(name).alias(name) for name in ("orders", "line_count", "net")]
    per_customer = (
        order_totals(lines)
        .join(orders.withColumn("placed", F.lit(True)), "o_orderkey", "left")
        .withColumn("orders", F.lit(1))
        .groupBy("placed", "o_custkey")
        .agg(*sums)
    )
    status = (
        F.when(F.col("placed").isNull(), "unknown_order")
        .when(F.col("o_custkey").isNull(), "no_customer")
        .when(F.col("c_custkey").isNull(), "unknown_customer")
        .otherwise("counted")
    )
    return (
        per_customer.join(customers, F.col("o_custkey") == F.col("c_custkey"), "left")
        .groupBy(status.alias("fate"))
        .agg(*sums)
        .withColumn("net", as_double(coalesce_zero("net")))
    )


def compute_redelivery_impact(lines: DataFrame) -> DataFrame:
    """Compute the rows, quantity and net amount added by duplicate loads, per ship month.

    The metrics count every loaded row. The ``excess`` columns show what deduplicating each line
    to its latest record would remove. A line is assigned to the ship month of that latest record.
    """
    measures = {
        "qty": coalesce_zero("l_quantity"),
        "net": coalesce_zero(line_net_amount()),
    }
    per_line = lines.groupBy(*LINE_KEY).agg(
        F.max_by(F.trunc(ship_date(), "month"), LOADED_AT).alias("month_start"),
        F.count("*").alias("deliveries"),
        *[F.max_by(value, LOADED_AT).alias(name) for name, value in measures.items()],
        *[F.sum(value).alias(f"delivered_{name}") for name, value in measures.items()],
    )
    return per_line.groupBy("month_start").agg(
        F.count("*").alias("line_count"),
        *[as_double(F.sum(name)).alias(name) for name in measures],
        F.sum(F.col("deliveries") - 1).alias("excess_rows"),
        *[
            as_double(F.sum(f"delivered_{name}") - F.sum(name)).alias(f"excess_{name}")
            for name in measures
        ],
    )


def summarize_load_delays(df: DataFrame, business_date: Column) -> DataFrame:
    """Return the late-arriving row count and the mean and maximum delay per business month."""
    delay = load_delay_days(business_date)
    return (
        df.filter(business_date.isNotNull())
        .groupBy(F.trunc(business_date, "month").alias("month_start"))
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(delay > ON_TIME_DAYS).alias("late_rows"),
            F.avg(delay).alias("avg_delay_days"),
            F.max(delay).alias("max_delay_days"),
        )
    )


def _passed() -> Column:
    return (F.col("failures") == 0).alias("passed")
