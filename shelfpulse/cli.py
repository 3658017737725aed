"""Demand classification, customer metrics and SCD Type 2 history tables on Spark."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import SparkSession

from shelfpulse.jobs import bronze, curation, gold, incremental, rebuild, views
from shelfpulse.jobs.customer_state import CustomerState
from shelfpulse.jobs.demand_state import DemandState
from shelfpulse.jobs.extracts import ExtractMerger
from shelfpulse.jobs.history import HistoryTable
from shelfpulse.jobs.medallion import run_medallion, ensure_silver_database
from shelfpulse.jobs.restatement import SalesRestatement
from shelfpulse.operators.calendar import Calendar
from shelfpulse.operators.extracts import EXTRACT_TS, get_latest_delivered
from shelfpulse.operators.reports import count_by_label
from shelfpulse.operators.scd2 import HistorySpec, MergeMode
from shelfpulse.plans.history import CUSTOMERS
from shelfpulse.plans.index import all_queries
from shelfpulse.session import session_builder
from shelfpulse.sources import files
from shelfpulse.sources.tables import TPCH, WHOLESALE, Sources
from shelfpulse.sources.upsert import COMPACTION_INTERVAL
from shelfpulse.sources.versioned import VersionedTable
from shelfpulse.streaming.customers import CadenceJob, LifetimeValueJob
from shelfpulse.streaming.history import ExtractHistoryJob
from shelfpulse.streaming.lines import (
    BronzeLinesJob,
    DailyTotalsJob,
    DemandClassificationJob,
    LineValidationJob,
)
from shelfpulse.streaming.runner import Streams

_LAYOUTS = {"wholesale": WHOLESALE, "tpch": TPCH}
_MODES = [mode.value for mode in MergeMode]
_STREAMING_JOB_NAMES = (
    "bronze",
    "checks",
    "totals",
    "demand",
    "cadence",
    "value",
    "history",
)
_CURATION_JOBS = {
    "demand": (curation.product_history, curation.product_result),
    "customers": (curation.customer_history, curation.customer_result),
}

Options = argparse.Namespace


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command line and run the chosen command."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("shelfpulse").setLevel(logging.INFO)
    options.command(options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="shelfpulse", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable[[Options], None]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser

    run = add_command("run", _run)
    _add_source_options(run)
    _add_warehouse_options(run)
    run.add_argument(
        "--run-time",
        required=True,
        type=datetime.fromisoformat,
        help="stamps the new versions; give the same time again to finish a stopped run",
    )
    run.add_argument(
        "--calendar-end", type=date.fromisoformat, help="last day of demand to count"
    )

    backfill = add_command("backfill", _run_backfill)
    backfill.add_argument("job", choices=_CURATION_JOBS)
    _add_source_options(backfill)
    _add_warehouse_options(backfill)
    backfill.add_argument(
        "--run-times",
        required=True,
        nargs="+",
        type=datetime.fromisoformat,
        help="each run sees the rows loaded before its time",
    )

    test = add_command("test", _run_tests)
    _add_source_options(test)
    model_names = [model.name for model in views.VIEW_MODELS]
    test.add_argument("--models", nargs="+", choices=model_names, default=model_names)
    test.add_argument(
        "--database", default="default", help="where the views are published"
    )

    star = add_command("star", _run_star_load)
    _add_source_options(star)
    star.add_argument(
        "--database", required=True, help="gets the fact and its dimensions"
    )
    star.add_argument(
        "--location", help="folder for that database (default: the warehouse)"
    )

    restate = add_command("restate", _run_restatement)
    _add_source_options(restate)
    restate.add_argument(
        "--folder", required=True, help="holds the totals and their adjustments"
    )
    _add_ingestion_options(restate)

    upsert = add_command("upsert", _run_upsert)
    _add_source_options(upsert)
    upsert.add_argument("--folder", required=True, help="holds the bronze line table")

    refresh = add_command("refresh", _run_refresh)
    refresh.add_argument("job", choices=_CURATION_JOBS)
    _add_source_options(refresh)
    refresh.add_argument(
        "--folder", required=True, help="where this job keeps its state"
    )
    _add_ingestion_options(refresh)
    _add_compaction_option(refresh)

    merge = add_command("merge", _merge)
    merge.add_argument(
        "--extracts", required=True, help="Parquet rows with an extract_ts column"
    )
    _add_history_options(merge)
    merge.add_argument(
        "--folder", required=True, help="holds the history and the quarantine"
    )
    merge.add_argument(
        "--seed", help="catalog table whose rows a new history starts from"
    )

    merge_into = add_command("merge-into", _run_merge_into)
    merge_into.add_argument(
        "--source",
        required=True,
        help="Parquet rows, one per key; of rows with an extract_ts, the last delivered counts",
    )
    _add_history_options(merge_into)
    merge_into.add_argument("--run-time", required=True, type=datetime.fromisoformat)

    rebuild_parser = add_command("rebuild", _run_rebuild)
    _add_history_options(rebuild_parser, modes=False)
    rebuild_parser.add_argument(
        "--path", required=True, help="Parquet folder of the history"
    )
    rebuild_parser.add_argument(
        "--quarantine", required=True, help="folder for the rows set aside"
    )

    stream = add_command("stream", _run_stream)
    stream.add_argument("job", choices=_STREAMING_JOB_NAMES)
    stream.add_argument(
        "--source", required=True, help="folder whose tables receive new files"
    )
    stream.add_argument(
        "--folder", required=True, help="holds this job's checkpoint and tables"
    )
    stream.add_argument(
        "--every", help="keep running, with batches at an interval like '1 hour'"
    )
    _add_compaction_option(stream)

    query = add_command("query", _run_query)
    query.add_argument(
        "name", choices=all_queries(), metavar="name", help="see the list command"
    )
    query.add_argument(
        "--source", required=True, help="folder that holds the source tables"
    )
    query.add_argument(
        "--output", help="write all rows to this new Parquet folder, not the screen"
    )

    add_command("list", _list_queries)
    return parser


def _add_source_options(parser: argparse.ArgumentParser) -> None:
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--source", help="folder that holds <table>.parquet for each source table"
    )
    source.add_argument(
        "--source-database", help="catalog database that holds the source tables"
    )
    parser.add_argument(
        "--layout", choices=_LAYOUTS, default="wholesale", help="table names"
    )


def _add_warehouse_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--database", required=True, help="names <database>_bronze and _silver"
    )
    parser.add_argument(
        "--location", help="folder for both databases (default: the warehouse)"
    )
    parser.add_argument("--mode", choices=_MODES, default=MergeMode.FULL.value)


def _add_ingestion_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--until", type=datetime.fromisoformat, help="leave later loads for later"
    )
    parser.add_argument(
        "--expiring",
        action="store_true",
        help="accept that consumed files have gone; their rows must not be in any new file",
    )


def _add_compaction_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--fold-every",
        type=int,
        default=COMPACTION_INTERVAL,
        help="batches that write only changed keys before a keyed table is written anew",
    )


def _add_history_options(parser: argparse.ArgumentParser, modes: bool = True) -> None:
    parser.add_argument("--table", required=True, help="catalog name of the history")
    parser.add_argument(
        "--keys", required=True, nargs="+", help="columns of the business key"
    )
    parser.add_argument(
        "--compare", required=True, nargs="+", help="columns whose changes count"
    )
    parser.add_argument(
        "--start-column", default=HistorySpec.start, help="when a version begins"
    )
    parser.add_argument("--end-column", default=HistorySpec.end, help="when it ends")
    parser.add_argument(
        "--current-column", default=HistorySpec.current, help="whether it is open"
    )
    parser.set_defaults(mode=MergeMode.FULL.value)
    if modes:
        parser.add_argument("--mode", choices=_MODES)


def _build_history_spec(options: Options) -> HistorySpec:
    scd_columns = options.start_column, options.end_column, options.current_column
    return HistorySpec(
        options.keys, options.compare, MergeMode(options.mode), *scd_columns
    )


def _get_spark_session() -> SparkSession:
    return session_builder().getOrCreate()


def _sources(spark: SparkSession, options: Options) -> Sources:
    table_names = _LAYOUTS[options.layout]
    if options.source:
        return Sources.in_folder(spark, options.source, table_names)
    return Sources.in_database(spark, options.source_database, table_names)


def _run(options: Options) -> None:
    """Ingest the sources into bronze and load both history tables in silver."""
    spark = _get_spark_session()
    report = run_medallion(
        spark,
        _sources(spark, options),
        options.database,
        options.run_time,
        options.location,
        MergeMode(options.mode),
        options.calendar_end,
    )
    report.orderBy("table_name", "label").show(truncate=False)


def _run_backfill(options: Options) -> None:
    """Backfill a silver history table with point-in-time results for past run times."""
    spark = _get_spark_session()
    sources = _sources(spark, options)
    get_history, transform = _CURATION_JOBS[options.job]
    silver_database = ensure_silver_database(spark, options.database, options.location)
    history = get_history(spark, silver_database, MergeMode(options.mode))
    applied = history.catch_up(
        options.run_times, lambda ts: transform(sources.loaded(before=ts))
    )
    print(
        f"applied {len(applied)} runs; {history.name} is at version {history.version}"
    )


def _run_tests(options: Options) -> None:
    """Publish the models as views and test their keys; the exit status is 1 if a test fails."""
    spark = _get_spark_session()
    models = [model for model in views.VIEW_MODELS if model.name in options.models]
    views.publish_views(_sources(spark, options), options.database, models)
    results = views.run_view_tests(spark, options.database, models).collect()
    for result in results:
        status = "passed" if result.passed else f"{result.failures} failures"
        print(f"{result.model:20}{result.test:10}{status}")
    if not all(result.passed for result in results):
        raise SystemExit(1)


def _run_upsert(options: Options) -> None:
    """Upsert pending order line loads into the bronze line table."""
    spark = _get_spark_session()
    table = VersionedTable(spark, options.folder)
    bronze.upsert_line_loads(_sources(spark, options).lines, table)
    print(f"{options.folder} holds {len(bronze.get_applied_loads(table))} loads")


def _run_refresh(options: Options) -> None:
    """Incrementally refresh demand classes or customer metrics from new source files."""
    spark = _get_spark_session()
    sources = _sources(spark, options)
    if options.job == "demand":
        demand_state = DemandState(spark, options.folder)
        incremental.refresh_demand(
            demand_state, sources, options.until, options.expiring
        )
        count_by_label(demand_state.demand(), "demand_class").show()
    else:
        customer_state = CustomerState(spark, options.folder, options.fold_every)
        incremental.refresh_customers(
            customer_state, sources, options.until, options.expiring
        )
        count_by_label(customer_state.metrics(), "interval_bucket").show()


def _run_star_load(options: Options) -> None:
    """Load the sales fact and dimension tables, and check keys and referential integrity."""
    gold.load_star_schema(
        _sources(_get_spark_session(), options), options.database, options.location
    )
    print(
        f"loaded {', '.join([gold.FACT_TABLE, *gold.DIMENSION_TABLES.values()])} in {options.database}"
    )


def _run_restatement(options: Options) -> None:
    """Refresh monthly product sales and record the adjustments from new loads."""
    spark = _get_spark_session()
    sales = SalesRestatement(spark, options.folder)
    sales.refresh(_sources(spark, options), options.until, options.expiring)
    count_by_label(sales.adjustments(), "load_month").orderBy(
        "load_month", ascending=False
    ).show()


def _merge(options: Options) -> None:
    """Validate new extract rows, including late arrivals, and merge them into a history table."""
    spark = _get_spark_session()
    path = files.join(options.folder, "history")
    table = HistoryTable(spark, options.table, _build_history_spec(options), path)
    if options.seed:
        table.seed(spark.table(options.seed))
    merger = ExtractMerger(table, options.folder)
    merged = merger.run(spark.read.parquet(options.extracts))
    merger.report().orderBy("run", ascending=False).show()
    print(
        f"merged {len(merged)} extracts; {options.table} is at version {table.version}"
    )


def _run_merge_into(options: Options) -> None:
    """Merge a source into a history table created by another tool."""
    spec = _build_history_spec(options)
    source = _get_spark_session().read.parquet(options.source)
    if EXTRACT_TS in source.columns:
        source = get_latest_delivered(source, spec)
    rebuild.merge_into(options.table, source, spec, options.run_time)
    print(f"merged {options.source} into {options.table}")


def _run_rebuild(options: Options) -> None:
    """Rebuild a history table in place, keeping only the compared columns as attributes."""
    spec = _build_history_spec(options)
    rebuild.rebuild_history(
        _get_spark_session(), options.table, options.path, spec, options.quarantine
    )
    print(f"rebuilt {options.table} with {', '.join(options.compare)}")


def _run_stream(options: Options) -> None:
    """Run a streaming job over the available files, either once or on a trigger interval."""
    spark = _get_spark_session()
    folder = options.folder
    interval = options.every
    streams = Streams(spark, options.source)
    static = Sources.in_folder(spark, options.source)
    match options.job:
        case "bronze":
            query = BronzeLinesJob(spark, folder).run(streams.lines, interval)
        case "checks":
            query = LineValidationJob(spark, folder).run(streams.lines, interval)
        case "totals":
            query = DailyTotalsJob(spark, folder).run(streams.lines, interval)
        case "demand":
            calendar = Calendar.of_orders(static.orders)
            query = DemandClassificationJob(spark, folder).run(
                streams.lines, static.products, calendar, interval
            )
        case "cadence":
            query = CadenceJob(spark, folder, options.fold_every).run(
                streams.orders, interval
            )
        case "value":
            job = LifetimeValueJob(spark, folder, options.fold_every)
            query = job.run(streams.orders, streams.lines, static.customers, interval)
        case _:
            history_job = ExtractHistoryJob(
                spark, folder, CUSTOMERS, options.fold_every
            )
            query = history_job.run(streams.customer_extracts, interval)
    query.awaitTermination()


def _run_query(options: Options) -> None:
    """Run a predefined query."""
    result = all_queries()[options.name](_get_spark_session(), options.source)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=40)


def _list_queries(_: Options) -> None:
    """List the predefined queries and their descriptions."""
    for name, query in all_queries().items():
        print(f"{name:30}{query.__doc__}")
