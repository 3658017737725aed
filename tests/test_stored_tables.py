"""Tests for versioned Parquet tables, keyed upserts and the shared scratch directory."""

from datetime import datetime, timedelta
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from shelfpulse.sources import files, scratch
from shelfpulse.sources.tables import filter_by_load_time
from shelfpulse.sources.upsert import MergeOnReadTable, UpsertTable
from shelfpulse.sources.versioned import VersionedTable, assign_partitions
from tests.support import assert_same_rows, get_physical_plan, stored_rows, table


def make_counts_df(spark, *rows):
    return table(spark, "k INT, n BIGINT", rows)


def add_up(stored, changes):
    return stored.unionByName(changes).groupBy("k").agg(F.sum("n").alias("n"))


def test_commit_overwrites_or_appends_and_preserves_old_versions(spark, tmp_path):
    target = VersionedTable(spark, tmp_path)
    assert target.latest() is None
    target.commit(make_counts_df(spark, (1, 1)), 0)
    target.commit(make_counts_df(spark, (2, 2)), 1, replaces=())
    assert_same_rows(target.read(), [(1, 1), (2, 2)])
    target.commit(make_counts_df(spark), 2)
    assert_same_rows(VersionedTable(spark, tmp_path).read(), [])
    assert_same_rows(target.read(version=0), [(1, 1)])
    assert len(target.superseded()) == 2


def test_append_rejects_schema_mismatch(spark, tmp_path):
    target = VersionedTable(spark, tmp_path)
    target.commit(make_counts_df(spark, (1, 1)), 0)
    with pytest.raises(ValueError, match="holds"):
        target.commit(spark.range(1), 1, replaces=())


def test_append_compacts_fragmented_partition(spark, tmp_path):
    target = VersionedTable(spark, tmp_path)
    rows = [(1, 0), (2, 1), (1, 2), (1, 3)]
    for batch_id, row in enumerate(rows):
        target.append(
            assign_partitions(make_counts_df(spark, row), F.col("k")),
            batch_id,
            max_folders=2,
        )
    assert_same_rows(target.read(), rows)
    active_folders = [
        (folder.slice, folder.version) for folder in target.version().folders
    ]
    assert sorted(active_folders) == [("1", 3), ("2", 1)]


def test_unpartitioned_appends_are_compacted_once(spark, tmp_path):
    target = VersionedTable(spark, tmp_path)
    for batch_id in range(5):
        target.append(make_counts_df(spark, (batch_id, 1)), batch_id, max_folders=2)
    assert_same_rows(target.read(), [(batch_id, 1) for batch_id in range(5)])
    assert sorted(folder.version for folder in target.version().folders) == [2, 4, 4]


def test_upsert_rewrites_only_affected_partitions_and_is_idempotent(
    spark, tmp_path, stop_at_commit
):
    totals = UpsertTable(spark, tmp_path, "k % 2")
    totals.upsert(make_counts_df(spark, (1, 1), (2, 1), (3, 1)), 0, add_up)
    with stop_at_commit(1):
        totals.upsert(make_counts_df(spark, (1, 5)), 1, add_up)
    assert_same_rows(totals.read(), [(1, 1), (2, 1), (3, 1)])
    for _ in range(2):
        totals.upsert(make_counts_df(spark, (1, 5)), 1, add_up)
    assert_same_rows(totals.read(), [(1, 6), (2, 1), (3, 1)])
    assert totals.version().written() == ["1"]

    with pytest.raises(ValueError, match="was written with"):
        UpsertTable(spark, tmp_path, "k % 3").upsert(
            make_counts_df(spark, (1, 1)), 2, add_up
        )


def test_merge_on_read_table_writes_deltas_and_compacts_them(spark, tmp_path):
    totals = MergeOnReadTable(spark, tmp_path, ["k"], fold_every=3)
    row_counts = []
    totals.upsert(make_counts_df(spark, *[(key, 1) for key in range(100)]), 0, add_up)
    for batch_id in (1, 2, 2, 3, 4):
        totals.upsert(make_counts_df(spark, (7, 1), (batch_id, 1)), batch_id, add_up)
        row_counts.append(stored_rows(tmp_path))
    assert row_counts == [102, 104, 104, 204, 206]
    assert_same_rows(
        totals.read().filter("n > 1"), [(1, 2), (2, 2), (3, 2), (4, 2), (7, 5)]
    )
    assert totals.read().count() == 100


def test_workspace_cleans_up_only_its_own_staged_files(spark):
    outside_df = scratch.staged(spark.range(5))
    with scratch.workspace(spark) as stage:
        workspace_files = stage(spark.range(5)).inputFiles()
    assert workspace_files and not any(
        files.exists(spark, path) for path in workspace_files
    )
    assert outside_df.count() == 5


def test_uncommitted_files_are_neither_read_nor_deleted(
    spark, tmp_path, stop_at_commit
):
    target = VersionedTable(spark, tmp_path)
    with stop_at_commit(1):
        target.commit(make_counts_df(spark, (1, 1)))
    orphan_files = set(tmp_path.rglob("*.parquet"))
    target.commit(make_counts_df(spark, (2, 2)))
    assert_same_rows(target.read(), [(2, 2)])
    (superseded_dir,) = target.superseded()
    assert orphan_files and orphan_files == set(Path(superseded_dir).rglob("*.parquet"))


def test_load_time_filter_prunes_load_date_partitions(spark, tmp_path):
    times = [datetime(2024, 1, 1) + timedelta(hours=12 * step) for step in range(8)]
    df = table(
        spark, "loaded_at TIMESTAMP_NTZ, load_date DATE", [(t, t.date()) for t in times]
    )
    df.write.partitionBy("load_date").parquet(str(tmp_path / "source"))
    result = filter_by_load_time(
        spark.read.parquet(str(tmp_path / "source")), times[3], times[5]
    )
    assert_same_rows(result.select("loaded_at"), [(times[3],), (times[4],)])
    partition_filters = (
        get_physical_plan(result)
        .partition("PartitionFilters")[2]
        .partition("PushedFilters")[0]
    )
    assert ">= 2024-01-02" in partition_filters and "<= 2024-01-03" in partition_filters


def test_marker_file_is_never_overwritten(spark, tmp_path):
    path = files.join(tmp_path, "marker")
    files.create_text(spark, path, "≤ first")
    with pytest.raises(FileExistsError):
        files.create_text(spark, path, "second")
    assert files.read_text(spark, path) == "≤ first"


def test_staged_data_is_written_to_shared_directory(spark):
    shared_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        shared_dir in path for path in scratch.staged(spark.range(5)).inputFiles()
    )


def test_cluster_requires_shared_directory():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_root(SimpleNamespace(conf={}, sparkContext=context))
