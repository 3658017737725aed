"""Tests for SCD Type 2 merge semantics on DataFrames."""

from dataclasses import replace
from datetime import datetime
from itertools import starmap

import pytest

from shelfpulse.operators import reports, scd2, timeline
from shelfpulse.operators.scd2 import HistorySpec, MergeMode
from shelfpulse.plans.history import CUSTOMERS
from shelfpulse.sources.scratch import staged
from shelfpulse.sources.tables import read_table
from tests.support import assert_same_rows, get_physical_plan, table

LONG_AGO = datetime(2023, 1, 1)
EARLIER = datetime(2023, 6, 1)
JANUARY, FEBRUARY, MARCH = (datetime(2024, month, 1) for month in (1, 2, 3))
SPEC = HistorySpec(["k"], ["v"])
VERSION_COLUMNS_DDL = (
    "_start_ts TIMESTAMP_NTZ, _end_ts TIMESTAMP_NTZ, is_current BOOLEAN"
)

UNCHANGED_ROW = (1, 10, JANUARY, None, True)
CHANGED_ROW = (2, 20, JANUARY, None, True)
NULL_VALUE_ROW = (3, None, JANUARY, None, True)
TARGET_ONLY_ROW = (4, 40, JANUARY, None, True)
EXPIRED_ROW = (6, 60, LONG_AGO, EARLIER, False)
SOURCE_ROWS = [(1, 10), (2, 21), (3, 30), (5, 50), (6, 61)]


def closed(version):
    return (*version[:-2], FEBRUARY, False)


def opened(*values):
    return (*values, FEBRUARY, None, True)


def merged(spark, history, source, spec=SPEC, schema="k INT, v INT", at=FEBRUARY):
    target_df = table(spark, f"{schema}, {VERSION_COLUMNS_DDL}", history)
    return scd2.merge(target_df, table(spark, schema, source), spec, at).collect()


@pytest.mark.parametrize(
    ("mode", "expected"),
    [
        (MergeMode.CLOSE_ONLY, [closed(CHANGED_ROW), NULL_VALUE_ROW, opened(5, 50)]),
        (
            MergeMode.FULL,
            [
                closed(CHANGED_ROW),
                closed(NULL_VALUE_ROW),
                *starmap(opened, SOURCE_ROWS[1:]),
            ],
        ),
    ],
)
def test_merge_applies_changes_and_is_idempotent(spark, mode, expected):
    spec = replace(SPEC, mode=mode)
    result = merged(
        spark,
        [UNCHANGED_ROW, CHANGED_ROW, NULL_VALUE_ROW, TARGET_ONLY_ROW, EXPIRED_ROW],
        SOURCE_ROWS,
        spec,
    )
    assert_same_rows(result, [UNCHANGED_ROW, TARGET_ONLY_ROW, EXPIRED_ROW, *expected])
    assert_same_rows(merged(spark, result, SOURCE_ROWS, spec, at=MARCH), result)


@pytest.mark.parametrize(
    ("mode", "statuses"),
    [
        (None, ["in_step", "stale", "stale", "unlisted", "new", "closed"]),
        (
            MergeMode.CLOSE_ONLY,
            ["in_step", "closed", "stale", "unlisted", "in_step", "closed"],
        ),
        (
            MergeMode.FULL,
            ["in_step", "in_step", "in_step", "unlisted", "in_step", "in_step"],
        ),
    ],
)
def test_drift_report_flags_out_of_sync_keys(spark, mode, statuses):
    rows = [UNCHANGED_ROW, CHANGED_ROW, NULL_VALUE_ROW, TARGET_ONLY_ROW, EXPIRED_ROW]
    if mode is not None:
        rows = merged(spark, rows, SOURCE_ROWS, replace(SPEC, mode=mode))
    history = table(spark, f"k INT, v INT, {VERSION_COLUMNS_DDL}", rows)
    report = reports.detect_drift(
        history, table(spark, "k INT, v INT", SOURCE_ROWS), SPEC
    )
    assert_same_rows(report.select("k", "status"), list(enumerate(statuses, start=1)))


def test_merge_preserves_duplicate_and_null_key_history_rows(spark):
    conflicting = (1, 11, JANUARY, None, True)
    null_key_row = (None, 10, JANUARY, None, True)
    result = merged(
        spark,
        [UNCHANGED_ROW, UNCHANGED_ROW, conflicting, conflicting, null_key_row],
        [(1, 10)],
    )
    assert_same_rows(
        result,
        [
            UNCHANGED_ROW,
            UNCHANGED_ROW,
            closed(conflicting),
            closed(conflicting),
            null_key_row,
        ],
    )


@pytest.mark.parametrize("mode", MergeMode)
def test_merge_ignores_floating_point_noise(spark, mode):
    history = [(1, 0.3, JANUARY, None, True), (2, 0.3, JANUARY, None, True)]
    source = [(1, 0.1 + 0.2), (2, 0.300001)]
    result = merged(spark, history, source, replace(SPEC, mode=mode), "k INT, v DOUBLE")
    assert [row.k for row in result if not row.is_current] == [2]


@pytest.mark.parametrize("mode", MergeMode)
def test_merge_treats_nan_and_signed_zero_as_unchanged(spark, mode):
    history = [(1, float("nan"), JANUARY, None, True), (2, 0.0, JANUARY, None, True)]
    source = [(1, -float("nan")), (2, -0.0)]
    result = merged(spark, history, source, replace(SPEC, mode=mode), "k INT, v DOUBLE")
    assert_same_rows(result, history)


def test_untracked_columns_pass_through_without_creating_versions(spark):
    history = [(1, 10, "old", JANUARY, None, True), (2, 20, "old", JANUARY, None, True)]
    result = merged(
        spark, history, [(1, 10, "new"), (2, 21, "new")], SPEC, "k INT, v INT, c STRING"
    )
    assert_same_rows(result, [history[0], closed(history[1]), opened(2, 21, "new")])


@pytest.mark.parametrize(("keys", "compare"), [("k", ["v"]), (["k"], []), ([], ["v"])])
def test_spec_requires_non_empty_column_lists(keys, compare):
    with pytest.raises(ValueError, match="non-empty list"):
        HistorySpec(keys, compare)


def test_repair_fixes_audit_violations_and_is_idempotent(spark, awkward):
    corrupt_df = read_table(spark, awkward, "customer_versions")
    repaired_df = staged(timeline.repair(corrupt_df, CUSTOMERS))
    has_violations = (
        "flag_errors + void_rows + overlap_rows + gap_rows > 0 OR current_rows > 1"
    )
    assert (
        timeline.audit_history(corrupt_df, CUSTOMERS).filter(has_violations).count() > 0
    )
    assert (
        timeline.audit_history(repaired_df, CUSTOMERS).filter(has_violations).count()
        == 0
    )
    assert_same_rows(timeline.repair(repaired_df, CUSTOMERS), repaired_df)


def test_merge_does_not_use_tracked_columns_as_shuffle_keys(
    spark, awkward, without_broadcasts
):
    history = read_table(spark, awkward, "customer_versions")
    source = read_table(spark, awkward, "src_customers")
    plan = get_physical_plan(scd2.merge(history, source, CUSTOMERS, MARCH))
    exchanges = [node for node in plan.splitlines() if "Exchange" in node]
    assert exchanges and not any(
        name in node for node in exchanges for name in CUSTOMERS.compare
    )
