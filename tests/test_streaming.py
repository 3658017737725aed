"""Test that streaming jobs match batch results regardless of arrival order, batching or failures."""

import os
import random
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shelfpulse.operators.calendar import Calendar
from shelfpulse.plans import streams_sql
from shelfpulse.plans.history import CUSTOMERS
from shelfpulse.sources import schemas
from shelfpulse.sources.tables import Sources
from shelfpulse.streaming.customers import CadenceJob, LifetimeValueJob
from shelfpulse.streaming.history import ExtractHistoryJob
from shelfpulse.streaming.lines import (
    REQUIRED_COLUMNS,
    BronzeLinesJob,
    DailyTotalsJob,
    DemandClassificationJob,
    LineValidationJob,
)
from shelfpulse.streaming.runner import read_stream
from tests.datasets import generate_edge_case_tables, write_parquet_file
from tests.support import assert_matches_sql, assert_same_rows, stored_rows

SCHEMAS = {
    "src_lineitem": schemas.LINES,
    "src_orders": schemas.ORDERS,
    "customer_extracts": schemas.CUSTOMER_EXTRACTS,
}
NUM_FILES = 3


class MicroBatchFeeder:
    """Feed a table's rows to a stream in random order, one file per micro-batch."""

    def __init__(self, spark, folder, name):
        self.spark = spark
        self.folder = folder / name
        self.name = name
        self.folder.mkdir()
        self.rows = generate_edge_case_tables()[name]
        random.Random(1).shuffle(self.rows)

    def deliver(self, *file_indices):
        for index in file_indices:
            write_parquet_file(
                self.folder / f"{index}.parquet", self.name, self.rows[index::NUM_FILES]
            )
        return read_stream(
            self.spark, str(self.folder), SCHEMAS[self.name], maxFilesPerTrigger=1
        )


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "job")


@pytest.fixture
def lines(spark, tmp_path):
    return MicroBatchFeeder(spark, tmp_path, "src_lineitem")


@pytest.fixture
def orders(spark, tmp_path):
    return MicroBatchFeeder(spark, tmp_path, "src_orders")


def delete_checkpoint_commit(folder, batch_id):
    """Simulate a failure after a batch is written but before Spark commits it to the checkpoint."""
    for name in (f"{batch_id}", f".{batch_id}.crc"):
        path = os.path.join(folder, "checkpoint", "commits", name)
        if os.path.exists(path):
            os.remove(path)


def run_with_replay(run_job, feeder, folder):
    """Run with no input, then with one file, then replay that batch and process the rest."""
    run_job(feeder.deliver())
    run_job(feeder.deliver(0))
    delete_checkpoint_commit(folder, 0)
    run_job(feeder.deliver(1, 2))


def test_bronze_ingests_each_row_exactly_once(spark, awkward, lines, folder):
    run_with_replay(
        lambda stream: BronzeLinesJob(spark, folder).run(stream), lines, folder
    )
    assert_same_rows(
        BronzeLinesJob(spark, folder).read(), Sources.in_folder(spark, awkward).lines
    )


def test_line_validation_emits_each_record_once(
    spark, awkward, lines, folder, without_broadcasts
):
    run_with_replay(
        lambda stream: LineValidationJob(spark, folder).run(stream), lines, folder
    )
    job = LineValidationJob(spark, folder)
    columns = ("l_orderkey", "l_linenumber", *REQUIRED_COLUMNS)
    accepted = job.silver().select(*columns, F.lit("accepted").alias("verdict"))
    result = accepted.union(job.quarantine().select(*columns, "reason"))
    assert_matches_sql(result, streams_sql.STREAM_LINE_CHECKS_SQL, awkward)
    assert len(job.read().inputFiles()) == len(job.table.version().folders)


def test_late_lines_update_daily_totals(spark, awkward, lines, folder):
    run_with_replay(
        lambda stream: DailyTotalsJob(spark, folder).run(stream), lines, folder
    )
    totals = (
        DailyTotalsJob(spark, folder)
        .read()
        .withColumn("qty", F.col("qty").cast("double"))
    )
    assert_matches_sql(totals, streams_sql.STREAM_DAILY_PART_QTY_SQL, awkward)


def test_demand_classification_recovers_from_failure_between_table_commits(
    spark, awkward, lines, folder, stop_at_commit
):
    static = Sources.in_folder(spark, awkward)

    def run_job(stream):
        DemandClassificationJob(spark, folder).run(
            stream, static.products, Calendar.of_orders(static.orders)
        )

    with stop_at_commit(4):
        run_job(lines.deliver(0, 1))
    run_job(lines.deliver(2))
    result = DemandClassificationJob(spark, folder).read()
    assert_matches_sql(result, streams_sql.STREAM_PRODUCT_DEMAND_SQL, awkward)


def test_late_orders_update_customer_cadence(spark, awkward, orders, folder):
    run_with_replay(
        lambda stream: CadenceJob(spark, folder).run(stream), orders, folder
    )
    result = CadenceJob(spark, folder).read()
    assert_matches_sql(result, streams_sql.STREAM_CUSTOMER_CADENCE_SQL, awkward)


def test_lines_are_buffered_until_order_arrives(
    spark, awkward, orders, lines, folder, stop_at_commit
):
    customers = Sources.in_folder(spark, awkward).customers

    def run_job(order_files, line_files):
        job = LifetimeValueJob(spark, folder)
        job.run(orders.deliver(*order_files), lines.deliver(*line_files), customers)
        return job.read()

    assert run_job([], [0]).count() == 0
    with stop_at_commit(2):
        run_job([0, 1], [1])
    assert_matches_sql(
        run_job([2], [2]), streams_sql.STREAM_LIFETIME_VALUE_SQL, awkward
    )


def test_late_extract_rows_are_merged_into_history(
    spark, awkward, tmp_path, folder, stop_at_commit
):
    extracts = MicroBatchFeeder(spark, tmp_path, "customer_extracts")
    with stop_at_commit(4):
        ExtractHistoryJob(spark, folder, CUSTOMERS).run(extracts.deliver(0, 1))
    job = ExtractHistoryJob(spark, folder, CUSTOMERS)
    job.run(extracts.deliver(2))
    assert_matches_sql(job.read(), streams_sql.STREAM_SCD2_HISTORY_SQL, awkward)


def test_job_stays_active_with_processing_time_trigger(spark, awkward, orders, folder):
    job = CadenceJob(spark, folder)
    query = job.run(orders.deliver(0), every="100 milliseconds")
    try:
        query.processAllAvailable()
        assert query.isActive and job.read().count() > 0
    finally:
        query.stop()


def make_daily_increment(keys, day):
    """Build one order, line item and extract row per key for the given day."""
    event_ts = datetime(2024, 1, day)
    event_date = date(2024, 1, day)
    amounts = dict.fromkeys(("l_quantity", "l_extendedprice", "l_discount"), Decimal(1))
    return {
        "src_orders": [
            {
                "o_orderkey": day * 10**6 + key,
                "o_custkey": key,
                "o_orderdate": event_date,
            }
            for key in keys
        ],
        "src_lineitem": [
            amounts
            | {
                "l_orderkey": day * 10**6 + key,
                "l_partkey": key,
                "l_shipdate": event_date,
            }
            for key in keys
        ],
        "customer_extracts": [
            {
                "c_custkey": key,
                "c_name": str(day),
                "extract_ts": event_ts,
                "loaded_at": event_ts,
            }
            for key in keys
        ],
    }


# Rows written per key: one output row or two SCD2 versions, plus one state row for some jobs.
@pytest.mark.parametrize(
    ("job", "rows"), [("cadence", 1), ("value", 2), ("demand", 2), ("history", 3)]
)
def test_small_batch_writes_only_affected_keys(spark, tmp_path, folder, job, rows):
    dimension_df = spark.range(1000)
    january = Calendar(date(2024, 1, 1), date(2024, 1, 31))

    def open_stream(name):
        return read_stream(spark, str(tmp_path / name), SCHEMAS[name])

    job_runners = {
        "cadence": lambda: CadenceJob(spark, folder).run(open_stream("src_orders")),
        "value": lambda: LifetimeValueJob(spark, folder).run(
            open_stream("src_orders"),
            open_stream("src_lineitem"),
            dimension_df.toDF("c_custkey"),
        ),
        "demand": lambda: DemandClassificationJob(spark, folder).run(
            open_stream("src_lineitem"), dimension_df.toDF("p_partkey"), january
        ),
        "history": lambda: ExtractHistoryJob(spark, folder, CUSTOMERS).run(
            open_stream("customer_extracts")
        ),
    }
    row_counts = []
    for day, keys in ((1, range(1000)), (2, range(0, 900, 30))):
        for name, new_rows in make_daily_increment(keys, day).items():
            write_parquet_file(tmp_path / name / f"{day}.parquet", name, new_rows)
        job_runners[job]()
        row_counts.append(stored_rows(folder))
    assert row_counts[1] - row_counts[0] == 30 * rows
