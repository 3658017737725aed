"""Queries that run the warehouse jobs and return their persisted output.

Several replay a schedule: each past run reads the rows loaded before its run time, and the last
run, at ``FINAL_RUN``, reads all rows.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfpulse.functions.numbers import as_double
from shelfpulse.jobs import bronze, curation, gold, incremental, views
from shelfpulse.jobs.customer_state import CustomerState
from shelfpulse.jobs.demand_state import DemandState
from shelfpulse.jobs.history import HistoryTable
from shelfpulse.jobs.medallion import run_medallion
from shelfpulse.jobs.restatement import SalesRestatement
from shelfpulse.operators import quality, reports
from shelfpulse.operators.scd2 import MergeMode
from shelfpulse.parallel import run_in_parallel
from shelfpulse.sources.scratch import (
    create_scratch_database,
    generate_scratch_path,
    generate_unique_name,
)
from shelfpulse.sources.tables import LINE_KEY, WHOLESALE, Sources
from shelfpulse.sources.versioned import VersionedTable

FINAL_RUN = datetime(1995, 4, 1)
YEARLY_RUNS = (datetime(1993, 1, 1), datetime(1994, 1, 1), datetime(1995, 1, 1))
QUARTERLY_RUNS = (datetime(1994, 7, 1), datetime(1994, 10, 1), datetime(1995, 1, 1))
FIRST_REFRESH = datetime(1994, 10, 1)
VIEWS_PUBLISHED = datetime(1994, 7, 1)
TRIAL_CALENDAR_END = date(1992, 1, 5)


def _land_demand_sources(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    names = WHOLESALE.orders, WHOLESALE.lines, WHOLESALE.products
    tables = Sources.in_folder(spark, data_dir).tables(*names)
    return bronze.ingest_tables(
        spark,
        tables,
        generate_unique_name("bronze"),
        generate_scratch_path(spark, "bronze"),
    )


def _replay_runs(
    history: HistoryTable,
    compute_result: Callable[[Sources], DataFrame],
    data_dir: str,
    past_runs: tuple[datetime, ...],
) -> HistoryTable:
    sources = Sources.in_folder(history.spark, data_dir)
    sources_by_run = {run_ts: sources.loaded(before=run_ts) for run_ts in past_runs} | {
        FINAL_RUN: sources
    }
    history.catch_up(
        sources_by_run, lambda run_ts: compute_result(sources_by_run[run_ts])
    )
    return history


def _build_product_history(
    spark: SparkSession, data_dir: str, mode: MergeMode, *past_runs: datetime
) -> HistoryTable:
    database = create_scratch_database(spark, "analytics")
    path = generate_scratch_path(spark, "product_history")
    history = curation.product_history(spark, database, mode, path)
    return _replay_runs(history, curation.product_result, data_dir, past_runs)


def _build_customer_history(
    spark: SparkSession, data_dir: str, mode: MergeMode, *past_runs: datetime
) -> HistoryTable:
    history = curation.customer_history(
        spark, create_scratch_database(spark, "analytics"), mode
    )
    return _replay_runs(history, curation.customer_result, data_dir, past_runs)


def bronze_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest orders, lines and products into bronze, and profile each stored table."""
    bronze_tables = _land_demand_sources(spark, data_dir)
    profiles = {name: quality.profile_table(df) for name, df in bronze_tables.items()}
    return quality.union_with_label("table_name", profiles)


def bronze_line_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record per order line after an initial load and an upsert of later loads."""
    sources = Sources.in_folder(spark, data_dir)
    table = VersionedTable(spark, generate_scratch_path(spark, "bronze_lines"))
    bronze.upsert_line_loads(sources.loaded(before=FIRST_REFRESH).lines, table)
    bronze.upsert_line_loads(sources.lines, table)
    value_columns = (
        "l_partkey",
        "l_quantity",
        "l_extendedprice",
        "l_discount",
        "l_shipdate",
    )
    return table.read().select(*LINE_KEY, *value_columns, "loaded_at")


def silver_demand_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the initial load of the demand history from bronze, with a fixed calendar end date."""
    bronze_sources = Sources.of(spark, _land_demand_sources(spark, data_dir))
    database = create_scratch_database(spark, "silver")
    path = generate_scratch_path(spark, "product_history")
    history = curation.product_history(
        spark, database, MergeMode.CLOSE_ONLY, path, adopt_files=False
    )
    curation.curate_products(bronze_sources, history, FINAL_RUN, TRIAL_CALENDAR_END)
    return history.read()


def product_curation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the demand history after two runs that close changed rows and insert only new keys."""
    return _build_product_history(
        spark, data_dir, MergeMode.CLOSE_ONLY, YEARLY_RUNS[-1]
    ).read()


def customer_curation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the metrics history after two runs that close changed rows and insert only new keys."""
    return _build_customer_history(
        spark, data_dir, MergeMode.CLOSE_ONLY, QUARTERLY_RUNS[0]
    ).read()


def product_demand_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the demand history after yearly runs that add an SCD2 version for every change."""
    return _build_product_history(spark, data_dir, MergeMode.FULL, *YEARLY_RUNS).read()


def customer_metrics_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the metrics history after quarterly runs that add an SCD2 version for every change."""
    return _build_customer_history(
        spark, data_dir, MergeMode.FULL, *QUARTERLY_RUNS
    ).read()


def demand_class_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's demand class changes, read from the change feed."""
    history = _build_product_history(spark, data_dir, MergeMode.FULL, *YEARLY_RUNS)
    return reports.get_label_changes(
        history.changes(first=1), history.spec, "demand_class"
    )


def demand_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct demand classes in the stored product history, including closed rows."""
    return product_curation(spark, data_dir).select("demand_class").distinct()


def bucket_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored customer history rows per interval bucket, largest count first."""
    return reports.histogram(customer_curation(spark, data_dir), "interval_bucket")


def medallion_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline on an empty warehouse and return row counts per table and label."""
    sources = Sources.in_folder(spark, data_dir)
    location = generate_scratch_path(spark, "warehouse")
    return run_medallion(
        spark, sources, generate_unique_name("warehouse"), FINAL_RUN, location
    )


def incremental_product_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh product demand incrementally and return it with the previous demand class."""
    sources = Sources.in_folder(spark, data_dir)
    state = DemandState(spark, generate_scratch_path(spark, "demand_state"))
    incremental.refresh_demand(state, sources, until=FIRST_REFRESH)
    previous_df = state.demand().select(
        "partkey", F.col("demand_class").alias("previous_class")
    )
    incremental.refresh_demand(state, sources)
    return state.demand().join(previous_df, "partkey", "left")


def incremental_customer_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh customer metrics incrementally and return them with the previous bucket and value."""
    sources = Sources.in_folder(spark, data_dir)
    state = CustomerState(spark, generate_scratch_path(spark, "customer_state"))
    incremental.refresh_customers(state, sources, until=FIRST_REFRESH)
    previous_df = state.metrics().select(
        "c_custkey",
        F.col("interval_bucket").alias("previous_bucket"),
        F.col("lifetime_value").alias("previous_value"),
    )
    incremental.refresh_customers(state, sources)
    return state.metrics().join(previous_df, "c_custkey", "left")


def live_model_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot both model views when published, then from a new session after appending rows."""
    sources = Sources.in_folder(spark, data_dir)
    database = create_scratch_database(spark, "models")
    snapshots_path = generate_scratch_path(spark, "readings")

    def snapshot_views(session: SparkSession, label: str) -> None:
        demand = session.table(f"{database}.product_demand")
        metrics = session.table(f"{database}.customer_metrics")
        model_dfs = {
            "product_demand": demand.select("partkey", "avg_qty", "demand_class"),
            "customer_metrics": metrics.select(
                "c_custkey", "lifetime_value", F.lit(None)
            ),
        }
        columns = "model_key", "measure", "demand_class"
        model_dfs = {name: df.toDF(*columns) for name, df in model_dfs.items()}
        snapshot_df = quality.union_with_label(
            "reading", {label: quality.union_with_label("model", model_dfs)}
        )
        snapshot_df.write.mode("append").parquet(snapshots_path)

    bronze.ingest_tables(
        spark, sources.loaded(before=VIEWS_PUBLISHED).tables(), database
    )
    views.publish_views(
        Sources.in_database(spark, database), database, views.METRIC_MODELS
    )
    snapshot_views(spark, "before")
    later_loads = sources.loaded(since=VIEWS_PUBLISHED).tables()
    append_tasks = [
        partial(df.write.insertInto, f"{database}.{name}")
        for name, df in later_loads.items()
    ]
    run_in_parallel(spark, *append_tasks)
    snapshot_views(spark.newSession(), "after")
    return spark.read.parquet(snapshots_path)


def sales_star_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every row of the gold sales fact, with its product, date and customer version."""
    database = generate_unique_name("gold")
    gold.load_star_schema(
        Sources.in_folder(spark, data_dir),
        database,
        generate_scratch_path(spark, "gold"),
    )
    dimension_columns = (
        "partkey",
        "p_brand",
        "order_date",
        "c_custkey",
        "version_start",
        "c_mktsegment",
    )
    measures = "l_quantity", as_double("net").alias("net")
    return gold.read_sales(spark, database).select(
        *LINE_KEY, *dimension_columns, *measures
    )


def sales_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each monthly load's adjustments to previously reported sales, over two refreshes."""
    sources = Sources.in_folder(spark, data_dir)
    sales = SalesRestatement(spark, generate_scratch_path(spark, "monthly_sales"))
    sales.refresh(sources, until=FIRST_REFRESH)
    sales.refresh(sources)
    amount_columns = ("qty", "net", "qty_change", "net_change")
    return sales.adjustments().withColumns(
        {name: as_double(name) for name in amount_columns}
    )
