"""Queries that merge, read, audit and repair the customer and supplier offer SCD2 tables."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfpulse.functions.dates import order_date
from shelfpulse.functions.numbers import as_double
from shelfpulse.jobs import rebuild
from shelfpulse.jobs.extracts import ExtractMerger, validate_extracts
from shelfpulse.jobs.feed_totals import ChangeFeedTotals
from shelfpulse.jobs.history import HistoryTable
from shelfpulse.operators import reports, timeline
from shelfpulse.operators.extracts import (
    EXTRACT_TS,
    get_latest_delivered,
    get_latest_accepted,
    build_validation_report,
)
from shelfpulse.operators.scd2 import HistorySpec, MergeMode
from shelfpulse.plans.warehouse import FINAL_RUN
from shelfpulse.sources.scratch import create_scratch_database, generate_scratch_path
from shelfpulse.sources.swap import overwrite_table
from shelfpulse.sources.tables import (
    CUSTOMER_EXTRACTS,
    CUSTOMER_VERSIONS,
    LOADED_AT,
    SUPPLY_EXTRACTS,
    Sources,
    filter_by_load_time,
    read_table,
)
from shelfpulse.sources.versioned import VersionedTable

CUSTOMERS = HistorySpec(
    ["c_custkey"], ["c_name", "c_address", "c_acctbal", "c_mktsegment"]
)
OFFERS = HistorySpec(["ps_partkey", "ps_suppkey"], ["ps_availqty", "ps_supplycost"])
YEAR_OPENINGS = (datetime(1993, 1, 1), datetime(1994, 1, 1))
DELIVERY_RUNS = (datetime(1994, 9, 15), datetime(1994, 12, 2))
OTHER_NAMES = {"start": "valid_from", "end": "valid_to", "current": "is_active"}


def _create_history_table(
    spark: SparkSession, name: str, spec: HistorySpec
) -> HistoryTable:
    return HistoryTable(
        spark, f"{create_scratch_database(spark, 'history')}.{name}", spec
    )


def _read_customer_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, CUSTOMER_VERSIONS)


def _merge_customer_extracts(
    spark: SparkSession, data_dir: str, mode: MergeMode = MergeMode.FULL
) -> HistoryTable:
    table = _create_history_table(spark, "customers", replace(CUSTOMERS, mode=mode))
    table.seed(_read_customer_versions(spark, data_dir))
    extracts = read_table(spark, data_dir, CUSTOMER_EXTRACTS)
    ExtractMerger(table, generate_scratch_path(spark, "extracts")).run(extracts)
    return table


def scd2_close_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer history after merges that close changed rows and insert only new keys."""
    return _merge_customer_extracts(spark, data_dir, MergeMode.CLOSE_ONLY).read()


def scd2_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer history after merges that insert a new version for every change."""
    return _merge_customer_extracts(spark, data_dir).read()


def scd2_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change feed of rows closed and inserted by each customer history merge."""
    return _merge_customer_extracts(spark, data_dir).changes(first=1)


def change_feed_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute current customer counts and balances per segment and merge from the change feed."""
    history = _merge_customer_extracts(spark, data_dir)
    totals = ChangeFeedTotals(
        history, generate_scratch_path(spark, "totals"), "c_mktsegment", "c_acctbal"
    )
    totals.catch_up()
    return (
        totals.read()
        .filter(F.col("version") > 0)
        .select(
            F.col("run_time").alias("extract_ts"),
            "c_mktsegment",
            "current_rows",
            as_double("total").alias("total_balance"),
        )
    )


def scd2_composite_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the supplier offer history with a composite key and custom SCD2 column names."""
    table = _create_history_table(spark, "offers", replace(OFFERS, **OTHER_NAMES))
    extracts = read_table(spark, data_dir, SUPPLY_EXTRACTS)
    ExtractMerger(table, generate_scratch_path(spark, "extracts")).run(extracts)
    return table.read()


def scd2_retire_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the supplier offer history from full snapshots, closing offers no longer present."""
    table = _create_history_table(
        spark, "offers", replace(OFFERS, mode=MergeMode.SNAPSHOT)
    )
    rebuild.backfill_history(read_table(spark, data_dir, SUPPLY_EXTRACTS), table)
    return table.read()


def extract_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each customer extract and count accepted rows and rejections by reason."""
    extracts = read_table(spark, data_dir, CUSTOMER_EXTRACTS)
    validated = validate_extracts(
        extracts, CUSTOMERS, generate_scratch_path(spark, "extracts")
    )
    return build_validation_report(extracts, *validated)


def history_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic preview: the first 100 customer history rows by key and time."""
    return reports.preview_history(_read_customer_versions(spark, data_dir), CUSTOMERS)


def history_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return snapshots of the customer dimension as of the start of 1993 and 1994."""
    return timeline.as_of(
        _read_customer_versions(spark, data_dir), CUSTOMERS, YEAR_OPENINGS
    )


def orders_as_of_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each order to its customer's market segment as of the order date."""
    orders = Sources.in_folder(spark, data_dir).orders
    return timeline.join_as_of(
        orders.select("o_orderkey", "o_custkey", "o_orderdate"),
        ["o_custkey"],
        order_date(),
        _read_customer_versions(spark, data_dir),
        CUSTOMERS,
        ["c_mktsegment"],
    )


def history_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each customer's history for current row counts, flag errors, gaps and overlaps."""
    return timeline.audit_history(_read_customer_versions(spark, data_dir), CUSTOMERS)


def history_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each customer's stored history with the latest valid extract row."""
    latest_records = get_latest_accepted(
        read_table(spark, data_dir, CUSTOMER_EXTRACTS), CUSTOMERS
    )
    return reports.detect_drift(
        _read_customer_versions(spark, data_dir), latest_records, CUSTOMERS
    )


def history_change_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which attribute changes create new customer versions and how many are cosmetic."""
    return reports.summarize_attribute_changes(
        _read_customer_versions(spark, data_dir), CUSTOMERS
    )


def history_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the customer history so each key has a contiguous sequence of distinct versions."""
    table = _create_history_table(spark, "customers", CUSTOMERS)
    quarantine = VersionedTable(spark, generate_scratch_path(spark, "quarantine"))
    rebuild.repair_history(_read_customer_versions(spark, data_dir), table, quarantine)
    return table.read()


def late_extract_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer history and quarantined rows after three runs with late-arriving data."""
    table = _create_history_table(spark, "customers", CUSTOMERS)
    table.seed(_read_customer_versions(spark, data_dir))
    merger = ExtractMerger(table, generate_scratch_path(spark, "extracts"))
    extracts = read_table(spark, data_dir, CUSTOMER_EXTRACTS)
    for run_time in (*DELIVERY_RUNS, None):
        merger.run(filter_by_load_time(extracts, before=run_time))
    rejected = (
        merger.quarantine()
        .drop(LOADED_AT)
        .withColumnRenamed(EXTRACT_TS, CUSTOMERS.start)
    )
    return table.read().unionByName(rejected, allowMissingColumns=True)


def history_takeover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a close-only merge into a plain catalog table with custom SCD2 column names."""
    spec = replace(CUSTOMERS, mode=MergeMode.CLOSE_ONLY, **OTHER_NAMES)
    column_mapping = {
        getattr(CUSTOMERS, field): name for field, name in OTHER_NAMES.items()
    }
    table = f"{create_scratch_database(spark, 'history')}.customers"
    _read_customer_versions(spark, data_dir).withColumnsRenamed(
        column_mapping
    ).write.saveAsTable(table, "parquet")
    source = get_latest_delivered(read_table(spark, data_dir, CUSTOMER_EXTRACTS), spec)
    rebuild.merge_into(table, source, spec, FINAL_RUN)
    return spark.table(table)


def history_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the customer history in place, tracking only the market segment."""
    table = f"{create_scratch_database(spark, 'history')}.customers"
    path = generate_scratch_path(spark, "customers")
    overwrite_table(_read_customer_versions(spark, data_dir), table, path)
    spec = replace(CUSTOMERS, compare=["c_mktsegment"])
    rebuild.rebuild_history(
        spark, table, path, spec, generate_scratch_path(spark, "quarantine")
    )
    return spark.read.parquet(path)
