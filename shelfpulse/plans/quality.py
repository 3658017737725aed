"""Data quality queries for the source tables and the published models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfpulse.functions import rules
from shelfpulse.functions.dates import order_date, ship_date
from shelfpulse.jobs import views
from shelfpulse.operators import quality
from shelfpulse.operators.calendar import Calendar
from shelfpulse.sources.tables import CUSTOMER_VERSIONS, Sources


def dq_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate order keys, line item keys and current customer keys."""
    sources = Sources.in_folder(spark, data_dir)

    def find_duplicates(
        df: DataFrame, key_col: str, line_col: str | None = None
    ) -> DataFrame:
        return quality.find_duplicate_keys(
            df, [key_col, line_col] if line_col else [key_col]
        ).select(
            F.col(key_col).alias("key_value"),
            (F.col(line_col) if line_col else F.lit(None).cast("int")).alias(
                "line_number"
            ),
            "n_records",
        )

    current_customers = sources.table(CUSTOMER_VERSIONS).filter("is_current")
    failures = {
        sources.names.orders: find_duplicates(sources.orders, "o_orderkey"),
        sources.names.lines: find_duplicates(
            sources.lines, "l_orderkey", "l_linenumber"
        ),
        CUSTOMER_VERSIONS: find_duplicates(current_customers, "c_custkey"),
    }
    return quality.union_with_label("table_name", failures)


def dq_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the not-null test on every column of the four source tables."""
    tables = Sources.in_folder(spark, data_dir).tables()
    results = {name: quality.count_nulls(df) for name, df in tables.items()}
    return quality.union_with_label("table_name", results)


def dq_value_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count source rows with an unknown code, an incorrect sign or an out-of-range value."""
    sources = Sources.in_folder(spark, data_dir)
    rules_by_table = {
        sources.names.lines: rules.line_rules(),
        sources.names.orders: rules.order_rules(),
        sources.names.customers: rules.customer_rules(),
    }
    tables = sources.tables(*rules_by_table)
    results = {
        name: quality.count_rule_failures(tables[name], table_rules)
        for name, table_rules in rules_by_table.items()
    }
    return quality.union_with_label("table_name", results)


def dq_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows that the metric jobs exclude because of a null or orphaned foreign key."""
    orders, lines, products, customers = (
        Sources.in_folder(spark, data_dir).tables().values()
    )
    relationships = {
        "line_order": (lines, "l_orderkey", orders, "o_orderkey"),
        "line_product": (lines, "l_partkey", products, "p_partkey"),
        "order_customer": (orders, "o_custkey", customers, "c_custkey"),
    }
    results = {
        name: quality.check_referential_integrity(*relationship)
        for name, relationship in relationships.items()
    }
    return quality.union_with_label("link", results)


def demand_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile shipped units with the demand series, grouping exclusions by reason."""
    orders, lines, products = Sources.in_folder(spark, data_dir).for_demand()
    return quality.demand_reconciliation(lines, products, Calendar.of_orders(orders))


def value_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile net spend with customer lifetime value, grouping exclusions by reason."""
    return quality.reconcile_lifetime_value(
        *Sources.in_folder(spark, data_dir).for_customers()
    )


def redelivery_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much duplicate line item records inflate the monthly totals."""
    return quality.compute_redelivery_impact(Sources.in_folder(spark, data_dir).lines)


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize order and line item load delays, which show how far back a run restates metrics."""
    sources = Sources.in_folder(spark, data_dir)
    delays = {
        sources.names.orders: quality.summarize_load_delays(
            sources.orders, order_date()
        ),
        sources.names.lines: quality.summarize_load_delays(sources.lines, ship_date()),
    }
    return quality.union_with_label("table_name", delays)


def model_views_tested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the three models as views in the current database and test their primary keys."""
    database = f"`{spark.catalog.currentDatabase()}`"
    views.publish_views(Sources.in_folder(spark, data_dir), database)
    return views.run_view_tests(spark, database)
