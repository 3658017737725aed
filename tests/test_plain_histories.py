"""Tests for merging into and rebuilding history tables stored as plain catalog tables."""

from datetime import datetime

import pytest

from shelfpulse.jobs.rebuild import merge_into, rebuild_history
from shelfpulse.operators.quality import DataQualityError
from shelfpulse.operators.scd2 import HistorySpec
from shelfpulse.sources.catalog import get_table_location
from tests.support import assert_same_rows, stored_rows, table

JAN, FEB, MAR, APR, MAY = (datetime(2024, month, 1) for month in range(1, 6))
SPEC = HistorySpec(["k"], ["v"])
HISTORY_SCHEMA = "k INT, v INT, note STRING, _start_ts TIMESTAMP_NTZ, _end_ts TIMESTAMP_NTZ, is_current BOOLEAN"
STORED_VERSIONS = [
    (1, None, "touches the next", JAN, FEB, False),
    (1, None, "holds the next", FEB, APR, False),
    (1, None, "lies within", MAR, APR, False),
    (1, None, "after a gap", MAY, None, True),
    (2, 20, "open", JAN, None, True),
    (2, 21, "another value", FEB, MAR, False),
    (None, 30, "no key", JAN, None, True),
    (3, 30, "no duration", FEB, FEB, False),
]
COLLAPSED_VERSIONS = [
    (1, None, JAN, APR, False),
    (1, None, MAY, None, True),
    (2, 20, JAN, None, True),
    (2, 21, FEB, MAR, False),
]


@pytest.mark.parametrize(
    ("moves", "layout"), [(1, "parquet"), (2, "orc"), (3, "partitioned")]
)
def test_interrupted_merge_into_plain_table_loses_no_rows(
    spark, database, stop_at_commit, moves, layout
):
    table_name = f"{database}.plain"
    source = table(spark, "k BIGINT, v BIGINT", [(2, 22)])
    options = (
        {"partitionBy": "is_current"} if layout == "partitioned" else {"format": layout}
    )
    table(spark, HISTORY_SCHEMA, STORED_VERSIONS).write.saveAsTable(
        table_name, **options
    )
    original_dtypes = spark.table(table_name).dtypes
    with stop_at_commit(moves, "move"):
        merge_into(table_name, source, SPEC, MAY)
    merge_into(table_name, source, SPEC, MAY)
    changed = [(2, 20, "open", JAN, MAY, False), (2, 22, None, MAY, None, True)]
    assert_same_rows(
        spark.table(table_name), [*STORED_VERSIONS[:4], *changed, *STORED_VERSIONS[5:]]
    )
    assert spark.table(table_name).dtypes == original_dtypes


def test_merge_rejects_views_and_duplicate_source_keys(spark, database):
    table(spark, HISTORY_SCHEMA, STORED_VERSIONS).write.saveAsTable(f"{database}.plain")
    spark.sql(f"CREATE VIEW {database}.shown AS SELECT * FROM {database}.plain")
    with pytest.raises(ValueError, match="not a plain"):
        merge_into(
            f"{database}.shown", table(spark, "k INT, v INT", [(1, 1)]), SPEC, MAY
        )
    with pytest.raises(DataQualityError):
        merge_into(
            f"{database}.plain", table(spark, "k INT, v INT", [(1, 1)] * 2), SPEC, MAY
        )


@pytest.mark.parametrize("moves", [1, 3])
def test_interrupted_rebuild_completes_on_retry_without_stale_rows(
    spark, database, tmp_path, stop_at_commit, moves
):
    table_name = f"{database}.managed"
    table(spark, HISTORY_SCHEMA, STORED_VERSIONS).write.saveAsTable(table_name)
    path = get_table_location(spark, table_name)
    with stop_at_commit(moves, "move"):
        rebuild_history(spark, table_name, path, SPEC, str(tmp_path))
    rebuild_history(spark, table_name, path, SPEC, str(tmp_path))
    assert_same_rows(spark.table(table_name), COLLAPSED_VERSIONS)
    assert_same_rows(spark.read.parquet(path, mergeSchema=True), COLLAPSED_VERSIONS)
    assert stored_rows(tmp_path) == 2


def test_rebuild_rejects_quarantine_inside_history_path(spark, tmp_path):
    with pytest.raises(ValueError, match="outside"):
        rebuild_history(spark, "any", str(tmp_path), SPEC, str(tmp_path / "quarantine"))
