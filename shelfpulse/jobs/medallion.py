"""End-to-end batch pipeline: ingest sources into bronze, then load both silver history tables."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfpulse.jobs import curation
from shelfpulse.jobs.bronze import ingest_tables
from shelfpulse.operators.quality import union_with_label
from shelfpulse.operators.reports import count_by_label
from shelfpulse.operators.scd2 import MergeMode
from shelfpulse.parallel import run_in_parallel
from shelfpulse.sources import files
from shelfpulse.sources.catalog import ensure_database, add_name_suffix
from shelfpulse.sources.tables import Sources


def ensure_silver_database(
    spark: SparkSession, database: str, location: str | None = None
) -> str:
    """Create ``<database>_silver`` if it does not exist, and return its name."""
    silver = add_name_suffix(database, "_silver")
    ensure_database(spark, silver, location and files.join(location, "silver"))
    return silver


def run_medallion(
    spark: SparkSession,
    sources: Sources,
    database: str,
    run_time: datetime,
    location: str | None = None,
    mode: MergeMode = MergeMode.FULL,
    calendar_end: date | None = None,
) -> DataFrame:
    """Load ``<database>_bronze`` and ``<database>_silver``, and return their row counts.

    Each result's primary key is validated before loading. ``run_time`` timestamps the new versions
    and identifies the run: rerunning with the same time, after a failure or by mistake, executes
    only the incomplete steps. The report has one ``row_count`` per ``table_name`` and ``label``.
    """
    bronze = add_name_suffix(database, "_bronze")
    bronze_tables = ingest_tables(
        spark,
        sources.tables(),
        bronze,
        location and files.join(location, "bronze"),
        run_time,
    )
    bronze_sources = Sources.of(spark, bronze_tables, sources.names)

    silver = ensure_silver_database(spark, database, location)
    products = curation.product_history(spark, silver, mode)
    customers = curation.customer_history(spark, silver, mode)
    run_in_parallel(
        spark,
        lambda: curation.curate_products(
            bronze_sources, products, run_time, calendar_end
        ),
        lambda: curation.curate_customers(bronze_sources, customers, run_time),
    )

    counts = {
        name: df.agg(F.lit("all"), F.count("*")) for name, df in bronze_tables.items()
    }
    counts[curation.PRODUCT_HISTORY] = count_by_label(products.read(), "demand_class")
    counts[curation.CUSTOMER_HISTORY] = count_by_label(
        customers.read(), "interval_bucket"
    )
    return union_with_label(
        "table_name",
        {name: df.toDF("label", "row_count") for name, df in counts.items()},
    )
