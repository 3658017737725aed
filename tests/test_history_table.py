"""History table tests: initial load, merges, change feed, and recovery from failures at each step."""

import random
from collections import Counter
from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from shelfpulse.jobs.extracts import ExtractMerger, validate_extracts
from shelfpulse.jobs.feed_totals import ChangeFeedTotals
from shelfpulse.jobs.history import HistoryTable
from shelfpulse.jobs.rebuild import backfill_history, repair_history
from shelfpulse.operators.quality import DataQualityError
from shelfpulse.operators.scd2 import HistorySpec, MergeMode
from shelfpulse.plans import history_sql
from shelfpulse.plans.history import CUSTOMERS, OFFERS
from shelfpulse.sources.tables import read_table
from shelfpulse.sources.versioned import VersionedTable
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    fetch_sql_rows,
    stored_rows,
    table,
)

JANUARY, FEBRUARY, MARCH = (datetime(2024, month, 1) for month in (1, 2, 3))
SPEC = HistorySpec(["k"], ["v"])
HISTORY_SCHEMA = (
    "k INT, v INT, _start_ts TIMESTAMP_NTZ, _end_ts TIMESTAMP_NTZ, is_current BOOLEAN"
)
FIRST_LOAD = [(1, 10, JANUARY, None, True), (2, 20, JANUARY, None, True)]
AFTER_MERGE = [
    FIRST_LOAD[0],
    (2, 20, JANUARY, FEBRUARY, False),
    (2, 21, FEBRUARY, None, True),
]


def source(spark, *rows):
    return table(spark, "k INT, v INT", rows)


@pytest.fixture
def history(spark, database):
    history = HistoryTable(spark, f"{database}.prices", SPEC)
    history.load(source(spark, (1, 10), (2, 20)), JANUARY)
    return history


def test_merge_updates_view_and_change_feed_and_preserves_old_versions(spark, history):
    history.load(source(spark, (2, 21)), FEBRUARY)
    assert_same_rows(spark.sql(f"SELECT * FROM {history.name}"), AFTER_MERGE)
    assert_same_rows(history.read(version=0), FIRST_LOAD)
    assert_same_rows(history.current().select("k", "v"), [(1, 10), (2, 21)])
    assert_same_rows(history.changes(0, 0), [(*row, "insert", 0) for row in FIRST_LOAD])
    assert_same_rows(
        history.changes(1),
        [
            (*FIRST_LOAD[1], "update_preimage", 1),
            (*AFTER_MERGE[1], "update_postimage", 1),
            (*AFTER_MERGE[2], "insert", 1),
        ],
    )


def test_rerun_and_unchanged_source_produce_no_changes(spark, history):
    assert not history.load(source(spark, (1, 99)), JANUARY)
    assert history.load(source(spark, (1, 10), (2, 20)), FEBRUARY)
    assert_same_rows(history.read(), FIRST_LOAD)
    assert (history.version, history.changes(1).count()) == (1, 0)


def test_catch_up_computes_only_missing_runs(spark, history, stop_at_commit):
    requested_timestamps = []

    def get_source(run_ts):
        requested_timestamps.append(run_ts)
        return source(spark, (2, 19 + run_ts.month))

    history.runs_per_write = 1
    with stop_at_commit(2):
        history.catch_up([MARCH, JANUARY, FEBRUARY], get_source)
    assert_same_rows(history.read(), AFTER_MERGE)
    assert history.catch_up([MARCH, JANUARY, FEBRUARY], get_source) == [MARCH]
    assert sorted(requested_timestamps) == [FEBRUARY, MARCH, MARCH]
    assert_same_rows(history.current(), [FIRST_LOAD[0], (2, 22, MARCH, None, True)])


def test_merge_does_not_rewrite_closed_rows(spark, history):
    history.load(source(spark, (2, 21)), FEBRUARY)
    closed_files = {path for path in history.read(1).inputFiles() if "closed" in path}
    history.load(source(spark, (1, 11)), MARCH)
    assert closed_files and closed_files < set(history.read(2).inputFiles())
    assert closed_files.isdisjoint(history.current().inputFiles())
    assert not any("closed" in folder for folder in history.superseded())


@pytest.mark.parametrize("rows", [[(3, 1), (3, 1)], [(None, 1)]])
def test_load_rejects_duplicate_or_null_keys(spark, history, rows):
    with pytest.raises(DataQualityError):
        history.load(source(spark, *rows), FEBRUARY)
    assert history.version == 0


def test_interrupted_merge_leaves_table_readable(spark, history, stop_at_commit):
    with stop_at_commit(1):
        history.load(source(spark, (1, 77), (3, 30)), FEBRUARY)
    assert_same_rows(spark.table(history.name), FIRST_LOAD)
    restarted = HistoryTable(spark, history.name, SPEC)
    restarted.load(source(spark, (2, 21)), FEBRUARY)
    assert_same_rows(restarted.read(), AFTER_MERGE)


def test_recovers_from_failure_before_view_is_published(spark, history, monkeypatch):
    monkeypatch.setattr(history, "_publish", lambda: None)
    history.load(source(spark, (2, 21)), FEBRUARY)
    assert_same_rows(spark.table(history.name), FIRST_LOAD)
    assert_same_rows(HistoryTable(spark, history.name, SPEC).read(), AFTER_MERGE)


def test_tables_are_managed_unless_given_a_path(spark, history, database, tmp_path):
    HistoryTable(spark, f"{database}.placed", SPEC, str(tmp_path)).load(
        source(spark), JANUARY
    )
    assert spark.catalog.getTable(f"{history.name}_store").tableType == "MANAGED"
    assert spark.catalog.getTable(f"{database}.placed_store").tableType == "EXTERNAL"


def test_existing_files_are_adopted_or_replaced(spark, database, tmp_path):
    path = str(tmp_path / "with a blank")
    spark.range(3).write.parquet(path)
    HistoryTable(spark, f"{database}.a", SPEC, path).load(
        source(spark, (1, 10), (2, 20)), JANUARY
    )
    assert_same_rows(
        HistoryTable(spark, f"{database}.b", SPEC, path).read(), FIRST_LOAD
    )

    spark.sql(f"DROP VIEW {database}.b")
    recreated = HistoryTable(spark, f"{database}.b", SPEC, path, adopt_files=False)
    recreated.load(table(spark, "k STRING, v STRING", [("x", "y")]), JANUARY)
    assert_same_rows(
        recreated.changes(), [("x", "y", JANUARY, None, True, "insert", 0)]
    )
    assert_same_rows(recreated.read(), [("x", "y", JANUARY, None, True)])
    assert_same_rows(spark.read.parquet(path).select("k", "v"), [("x", "y")])
    assert (stored_rows(path), stored_rows(tmp_path)) == (1, 6)


def test_catalog_table_matches_history_after_many_merges(spark, history):
    scratch_dir = Path(spark.conf.get("spark.checkpoint.dir"), "shelfpulse")
    staging_dirs_before = set(scratch_dir.glob("stage_*"))
    for month in range(2, 8):
        history.load(
            source(spark, (2, month), (month + 1, 0)), datetime(2024, month, 1)
        )
    versions = history.read()
    assert_same_rows(
        spark.table(f"{history.name}_store").select(*versions.columns), versions
    )
    assert versions.count() == 14 and len(history.superseded()) == 11
    assert set(scratch_dir.glob("stage_*")) == staging_dirs_before


@pytest.mark.parametrize("mode", MergeMode)
def test_batched_catch_up_matches_sequential_merges(spark, database, mode):
    rng = random.Random(2)
    timestamps = [datetime(2024, month, 1) for month in range(2, 6)]

    def make_random_rows(keys):
        return [(key, rng.choice([None, 1, 1, 2])) for key in keys]

    seed_rows = [
        (*row, JANUARY, rng.choice([None, MARCH]), rng.random() < 0.8)
        for row in make_random_rows(rng.choices([None, *range(50)], k=70))
    ]
    sources = {
        ts: source(spark, *make_random_rows(rng.sample(range(60), 45)))
        for ts in timestamps
    }

    def build_history(runs_per_write):
        name = f"{database}.by_{runs_per_write}"
        spec = replace(SPEC, mode=mode)
        history = HistoryTable(spark, name, spec, runs_per_write=runs_per_write)
        history.seed(table(spark, HISTORY_SCHEMA, seed_rows))
        history.catch_up(timestamps, sources.get)
        return history

    batched = build_history(4)
    sequential = build_history(1)
    assert_same_rows(batched.read(), sequential.read())
    assert_same_rows(batched.changes(1), sequential.changes(1))
    assert_same_rows(
        batched.changes(2, 3), sequential.changes(1).filter("_commit_version IN (2, 3)")
    )
    assert_same_rows(batched.read(version=0), seed_rows)


def test_rejects_table_created_by_another_writer(spark, database):
    source(spark, (1, 10)).write.saveAsTable(f"{database}.foreign")
    with pytest.raises(ValueError, match="seed"):
        HistoryTable(spark, f"{database}.foreign", SPEC)


def test_extract_merges_and_feed_totals_resume_after_failure(
    spark, awkward, database, tmp_path, stop_at_commit
):
    versions = read_table(spark, awkward, "customer_versions")
    extracts = read_table(spark, awkward, "customer_extracts")

    def run_pipeline():
        history = HistoryTable(
            spark, f"{database}.customers", CUSTOMERS, runs_per_write=2
        )
        history.seed(versions)
        merged_timestamps = ExtractMerger(history, str(tmp_path / "extracts")).run(
            extracts
        )
        totals = ChangeFeedTotals(
            history, str(tmp_path / "totals"), "c_mktsegment", "c_acctbal"
        )
        totals.catch_up()
        return history, merged_timestamps, totals

    # Fail while writing the ledger, the second pair of merges, the report and the later totals.
    for commit_number in (2, 3, 2, 3):
        with stop_at_commit(commit_number):
            run_pipeline()
    history, merged_timestamps, totals = run_pipeline()
    assert (merged_timestamps, history.version) == ([], 4)
    assert_matches_sql(history.read(), history_sql.SCD2_FULL_SQL, awkward)
    actual = (
        totals.read()
        .filter("version > 0")
        .withColumn("total", F.col("total").cast("double"))
    )
    assert_same_rows(
        actual.drop("version"),
        fetch_sql_rows(history_sql.CHANGE_FEED_TOTALS_SQL, awkward),
    )

    replayed = Counter(map(tuple, versions.collect()))
    for *row, change_type, _ in history.changes(1).collect():
        replayed[tuple(row)] += -1 if change_type == "update_preimage" else 1
    assert_same_rows(history.read(), list(replayed.elements()))


def test_feed_totals_update_incrementally(spark, history, tmp_path):
    def refresh_totals():
        job = ChangeFeedTotals(history, str(tmp_path), "k", "v")
        job.catch_up()
        return job.read()

    for run_ts, rows in ((FEBRUARY, [(2, 21)]), (MARCH, [(2, None), (3, 30)])):
        history.load(source(spark, *rows), run_ts)
        refresh_totals()
    assert_same_rows(
        refresh_totals().filter("k > 1").drop("version"),
        [
            (JANUARY, 2, 1, 20),
            (FEBRUARY, 2, 1, 21),
            (MARCH, 2, 1, 0),
            (MARCH, 3, 1, 30),
        ],
    )


def test_validation_stores_accepted_and_quarantined_rows_separately(spark, tmp_path):
    rows = [(1, 10), (1, 10), (2, 20), (2, None), (None, 30)]
    extract_rows = [(*row, JANUARY) for row in rows] + [(2, 20, FEBRUARY)]
    extracts = table(spark, "k INT, v INT, extract_ts TIMESTAMP_NTZ", extract_rows)
    for _ in range(2):
        accepted, quarantined = validate_extracts(extracts, SPEC, str(tmp_path))
    assert_same_rows(accepted, [(1, 10, JANUARY), (2, 20, FEBRUARY)])
    assert_same_rows(
        VersionedTable(spark, tmp_path / "quarantined").read(), quarantined
    )
    assert_same_rows(
        quarantined.select("k", "v", "reason"),
        [(2, 20, "clash"), (2, None, "clash"), (None, 30, "null_key")],
    )


def test_late_extract_rows_are_merged_or_quarantined(spark, database, tmp_path):
    on_time = [
        (1, 10, JANUARY),
        (1, 10, FEBRUARY),
        (2, 20, JANUARY),
        (None, 0, JANUARY),
    ]
    late = [(1, 11, JANUARY), (2, 21, FEBRUARY), (2, 21, FEBRUARY), (3, 30, JANUARY)]
    late += [(4, 40, FEBRUARY), (4, 41, FEBRUARY)]
    rows = [(*row, FEBRUARY) for row in on_time] + [(*row, MARCH) for row in late]
    schema = "k INT, v INT, extract_ts TIMESTAMP_NTZ, loaded_at TIMESTAMP_NTZ"
    merger = ExtractMerger(HistoryTable(spark, f"{database}.t", SPEC), str(tmp_path))
    merger.run(table(spark, schema, rows[: len(on_time)]))
    assert merger.run(table(spark, schema, rows[len(on_time) :])) == [JANUARY, FEBRUARY]
    assert merger.run(table(spark, schema, rows)) == []

    assert_same_rows(merger.table.read(), [*AFTER_MERGE, (3, 30, JANUARY, None, True)])
    assert_same_rows(
        merger.quarantine().select("k", "v", "reason"),
        [
            (None, 0, "null_key"),
            (1, 11, "superseded"),
            (4, 40, "clash"),
            (4, 41, "clash"),
        ],
    )
    assert_same_rows(merger.report(), [(0, 4, 3, 1), (1, 6, 3, 3), (2, 0, 0, 0)])

    mismatched_merger = ExtractMerger(
        HistoryTable(spark, f"{database}.other", SPEC), str(tmp_path)
    )
    with pytest.raises(ValueError, match="does not match the ledger"):
        mismatched_merger.run(table(spark, schema, rows))


def test_snapshot_merges_continue_from_backfill(spark, awkward, database, tmp_path):
    snapshots = read_table(spark, awkward, "supply_extracts").drop("ps_comment")
    offers = HistoryTable(
        spark, f"{database}.offers", replace(OFFERS, mode=MergeMode.SNAPSHOT)
    )
    backfill_history(snapshots.filter("month(extract_ts) < 10"), offers)
    merger = ExtractMerger(offers, str(tmp_path))
    assert len(merger.run(snapshots)) == 2
    assert_same_rows(
        merger.quarantine().drop("reason"), snapshots.filter("month(extract_ts) < 10")
    )
    assert_matches_sql(offers.read(), history_sql.SCD2_RETIRE_MISSING_SQL, awkward)
    closing_change_types = (
        offers.changes(1).filter("end_reason IS NOT NULL").select("_change_type")
    )
    assert_same_rows(closing_change_types.distinct(), [("update_postimage",)])


def test_repair_quarantines_invalid_rows_and_is_restartable(
    spark, database, tmp_path, stop_at_commit
):
    rows = [
        FIRST_LOAD[0],
        (None, 5, JANUARY, None, True),
        (2, 20, FEBRUARY, JANUARY, False),
    ]
    corrupt_df = table(spark, HISTORY_SCHEMA, rows)
    quarantine = VersionedTable(spark, tmp_path)
    with stop_at_commit(2):
        repair_history(
            corrupt_df, HistoryTable(spark, f"{database}.t", SPEC), quarantine
        )
    repair_history(corrupt_df, HistoryTable(spark, f"{database}.t", SPEC), quarantine)
    assert_same_rows(spark.table(f"{database}.t"), rows[:1])
    assert_same_rows(
        quarantine.read(), [(*rows[1], "null_key"), (*rows[2], "void_period")]
    )
