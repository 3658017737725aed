"""Test that skew-handling operators match standard Spark results and spread work across tasks."""

import random
from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shelfpulse.operators import ordering
from shelfpulse.operators.skew import HotKeys
from shelfpulse.plans import customers, customers_sql, demand, demand_sql
from tests.support import assert_matches_sql, assert_same_rows, get_physical_plan, table


def make_ordered_window():
    return Window.partitionBy("k").orderBy("t")


def block():
    return F.floor(F.col("t") / 10)


@pytest.fixture(scope="module")
def rows(spark):
    rng = random.Random(0)
    skewed_rows = [
        (rng.choice([1, 1, 1, 2, time]), time, rng.choice([None, *range(-3, 40)]))
        for time in rng.sample(range(600), 200)
    ]
    return table(spark, "k INT, t INT, v INT", skewed_rows)


def test_lag_and_lead_match_window_across_blocks(rows):
    v = F.col("v")
    assert_same_rows(
        ordering.with_lag_lead(rows, ["k"], "t", block(), {"before": v}, {"after": v}),
        rows.select(
            "*",
            F.lag(v).over(make_ordered_window()),
            F.lead(v).over(make_ordered_window()),
        ),
    )


def test_preceding_max_matches_window_across_blocks(rows):
    assert_same_rows(
        ordering.with_preceding_max(rows, ["k"], ["t"], block(), "v", "most"),
        rows.select(
            "*",
            F.max("v").over(
                make_ordered_window().rowsBetween(*ordering.PRECEDING_FRAME)
            ),
        ),
    )


def test_time_blocks_split_bursts_and_preserve_order(spark):
    # The session time zone skips the hour after this midnight for daylight saving time.
    midnight = datetime(1994, 10, 16)
    dense_times = [midnight + timedelta(microseconds=step) for step in range(600)]
    sparse_times = [midnight + timedelta(minutes=step) for step in range(-200, 200)]
    df = table(spark, "at TIMESTAMP_NTZ", [(ts,) for ts in dense_times + sparse_times])
    blocks = [
        block for _, block in sorted(ordering.with_time_block(df, "at").collect())
    ]
    assert blocks == sorted(blocks)
    assert max(map(blocks.count, blocks)) < 100


def test_running_totals_match_window_across_ranges(rows, without_broadcasts):
    preceding_sum = F.sum("v").over(
        make_ordered_window().rowsBetween(*ordering.PRECEDING_FRAME)
    )
    assert_same_rows(
        ordering.with_running_totals(rows, [F.asc("t")], {"v": F.col("v")}, ["k"]),
        rows.select(
            "*",
            F.coalesce(preceding_sum, F.lit(0)),
            F.sum("v").over(Window.partitionBy("k")),
        ),
    )


def test_first_per_group_applies_partial_limit_before_shuffle(rows):
    first_rows = ordering.first_per_group(rows.repartition(4), ["k"], [F.asc("t")])
    assert "row_number(), 1, Partial" in get_physical_plan(first_rows)
    assert_same_rows(first_rows.select("k", "t"), rows.groupBy("k").agg(F.min("t")))


def test_salted_join_matches_plain_join_and_distributes_hot_key(
    spark, without_broadcasts
):
    key = F.when(F.col("id") % 3 == 0, 7).when(
        F.col("id") % 50 != 1, F.col("id") % 1000
    )
    facts = spark.range(30_000, numPartitions=12).select("id", key.alias("fk"))
    lookup = spark.range(900).select(F.col("id").alias("pk"))
    hot_keys = HotKeys.find(facts, "fk", tasks=30)
    assert list(hot_keys.tasks) == [7]

    joined = hot_keys.join(facts, lookup, "pk").withColumn(
        "task", F.spark_partition_id()
    )
    assert_same_rows(joined.drop("task"), facts.join(lookup, facts.fk == lookup.pk))
    assert joined.filter("fk = 7").select("task").distinct().count() > 3


@pytest.mark.parametrize("how", ["inner", "left"])
def test_matched_and_unmatched_hot_keys_are_distributed(spark, without_broadcasts, how):
    key = F.when(F.col("id") % 3 < 2, F.col("id") % 3).when(
        F.col("id") % 50 != 2, F.col("id")
    )
    facts = spark.range(6000, numPartitions=12).select(key.alias("k"), "id")
    key_counts = facts.groupBy("k").count().filter("k > 0")
    joined = HotKeys.find(facts, "k", tasks=30).attach(facts, key_counts, how)
    assert_same_rows(joined, facts.join(key_counts, "k", how))
    key_partition_pairs = joined.select("k", F.spark_partition_id()).collect()
    assert max(Counter(key_partition_pairs).values()) <= 1000


def test_hot_key_count_is_not_capped(spark):
    key = F.when(F.col("id") % 4 == 0, -F.col("id")).otherwise(F.col("id") % 301)
    hot_keys = HotKeys.find(
        spark.range(60_000).select(key.alias("fk")), "fk", tasks=1000
    )
    assert hot_keys.tasks == dict.fromkeys(range(301), 3)


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (demand.demand_by_segment, demand_sql.DEMAND_BY_SEGMENT_SQL),
        (customers.spend_by_demand_class, customers_sql.SPEND_BY_DEMAND_CLASS_SQL),
    ],
    ids=["demand", "spend"],
)
def test_salting_preserves_results(
    spark, awkward, without_broadcasts, monkeypatch, query, sql
):
    original_find = HotKeys.find
    detected_hot_keys = []

    def find_with_many_tasks(df, column):
        hot_keys = original_find(df, column, tasks=300)
        detected_hot_keys.append(hot_keys.tasks)
        return hot_keys

    monkeypatch.setattr(HotKeys, "find", find_with_many_tasks)
    assert_matches_sql(query(spark, awkward), sql, awkward)
    assert detected_hot_keys and all(detected_hot_keys)
