"""The gold layer: the sales star schema as catalog tables, validated after every load."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shelfpulse.operators import star
from shelfpulse.operators.quality import DataQualityError, validate_primary_key
from shelfpulse.parallel import run_in_parallel
from shelfpulse.sources.catalog import get_default_location, ensure_database
from shelfpulse.sources.swap import overwrite_table
from shelfpulse.sources.tables import CUSTOMER_VERSIONS, Sources

FACT_TABLE = "fact_sales"
DIMENSION_TABLES = {
    star.PRODUCT_KEY: "dim_product",
    star.DATE_KEY: "dim_date",
    star.CUSTOMER_KEY: "dim_customer",
}


def load_star_schema(
    sources: Sources, database: str, location: str | None = None
) -> None:
    """Write and validate the fact and dimension tables in ``database``, creating it if needed.

    Reloading the same sources changes no rows or keys, so an interrupted load can be rerun.
    """
    spark = sources.spark
    ensure_database(spark, database, location)
    orders, lines, products = sources.for_demand()
    customer_versions = sources.table(CUSTOMER_VERSIONS)

    def write_table(
        name: str, build: Callable[..., DataFrame], *inputs: DataFrame
    ) -> None:
        table = f"{database}.{name}"
        overwrite_table(build(*inputs), table, get_default_location(spark, table))

    run_in_parallel(
        spark,
        partial(
            write_table,
            FACT_TABLE,
            star.sales_fact,
            lines,
            orders,
            products,
            customer_versions,
        ),
        partial(
            write_table,
            DIMENSION_TABLES[star.PRODUCT_KEY],
            star.product_dimension,
            products,
        ),
        partial(
            write_table, DIMENSION_TABLES[star.DATE_KEY], star.date_dimension, orders
        ),
        partial(
            write_table,
            DIMENSION_TABLES[star.CUSTOMER_KEY],
            star.customer_dimension,
            customer_versions,
        ),
    )
    validate_star_schema(spark, database)


def validate_star_schema(spark: SparkSession, database: str) -> None:
    """Raise :class:`DataQualityError` on null or duplicate dimension keys or orphaned fact rows."""

    def validate_dimension(key: str, name: str) -> None:
        dimension_df = spark.table(f"{database}.{name}")
        validate_primary_key(dimension_df, [key])
        foreign_keys = spark.table(f"{database}.{FACT_TABLE}").select(key).distinct()
        if not foreign_keys.join(dimension_df, key, "left_anti").isEmpty():
            raise DataQualityError(f"{FACT_TABLE} refers to rows that {name} lacks")

    run_in_parallel(
        spark,
        *[
            partial(validate_dimension, *dimension)
            for dimension in DIMENSION_TABLES.items()
        ],
    )


def read_sales(spark: SparkSession, database: str) -> DataFrame:
    """Return the fact table joined to its three dimension tables."""
    sales = spark.table(f"{database}.{FACT_TABLE}")
    for key, name in DIMENSION_TABLES.items():
        sales = sales.join(spark.table(f"{database}.{name}"), key)
    return sales
