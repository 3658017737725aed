"""The source tables, read from a directory of Parquet tables or from a catalog database."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import datetime
from functools import partial
from threading import Lock
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfpulse.functions.dates import date_literal, instant
from shelfpulse.parallel import run_in_parallel
from shelfpulse.sources import files

LOADED_AT = "loaded_at"
# The date of ``loaded_at``. Large source tables should be partitioned by this column.
LOAD_DATE = "load_date"
LINE_KEY = ("l_orderkey", "l_linenumber")


class TableNames(NamedTuple):
    """A source's table names for orders, order lines, product master and customer master."""

    orders: str
    lines: str
    products: str
    customers: str


WHOLESALE = TableNames("src_orders", "src_lineitem", "src_products", "src_customers")
TPCH = TableNames("orders", "lineitem", "part", "customer")

# A stored customer history, and the customer and supplier offer extracts to be merged.
CUSTOMER_VERSIONS = "customer_versions"
CUSTOMER_EXTRACTS = "customer_extracts"
SUPPLY_EXTRACTS = "supply_extracts"


def table_path(folder: str, name: str) -> str:
    """Return a table's path under ``folder``. It may be a single file or a directory."""
    return files.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a Parquet table from ``folder`` using its stored schema."""
    return spark.read.parquet(table_path(folder, name))


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so it can eliminate joins with it."""
    columns = [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(1).select(*columns).limit(0)


def filter_by_load_time(
    df: DataFrame, since: datetime | None = None, before: datetime | None = None
) -> DataFrame:
    """Return the rows with ``loaded_at`` in ``[since, before)``; ``None`` means unbounded.

    Spark's Parquet reader cannot skip row groups on a ``TIMESTAMP_NTZ`` filter. If the table has a
    ``load_date`` column, the bounds are also applied to it to enable partition pruning.
    """
    has_load_date = LOAD_DATE in df.columns
    if since is not None:
        df = df.filter(F.col(LOADED_AT) >= instant(since))
        df = (
            df.filter(F.col(LOAD_DATE) >= date_literal(since.date()))
            if has_load_date
            else df
        )
    if before is not None:
        df = df.filter(F.col(LOADED_AT) < instant(before))
        df = (
            df.filter(F.col(LOAD_DATE) <= date_literal(before.date()))
            if has_load_date
            else df
        )
    return df


class Sources:
    """The four tables that the product and customer jobs read, each opened lazily on first use."""

    def __init__(
        self,
        spark: SparkSession,
        read: Callable[[str], DataFrame],
        names: TableNames = WHOLESALE,
        get_sql_name: Callable[[str], str] | None = None,
    ):
        self.spark, self.names = spark, names
        self._read, self._in_sql = read, get_sql_name
        self._opened: dict[str, DataFrame] = {}
        self._opening: dict[str, Lock] = {}

    @classmethod
    def in_folder(
        cls, spark: SparkSession, folder: str, names: TableNames = WHOLESALE
    ) -> Sources:
        """Create sources from tables stored as ``<folder>/<name>.parquet``."""

        def get_sql_name(name: str) -> str:
            file_system, hadoop_path = files.resolve_hadoop_path(
                spark, table_path(folder, name)
            )
            return f"parquet.`{file_system.makeQualified(hadoop_path).toString().replace('`', '``')}`"

        return cls(
            spark, lambda name: read_table(spark, folder, name), names, get_sql_name
        )

    @classmethod
    def in_database(
        cls, spark: SparkSession, database: str, names: TableNames = WHOLESALE
    ) -> Sources:
        """Create sources from tables in ``database``, which may be given as ``catalog.schema``."""

        def get_sql_name(name: str) -> str:
            return f"{database}.{name}"

        def read(name: str) -> DataFrame:
            spark.catalog.refreshTable(get_sql_name(name))
            return spark.table(get_sql_name(name))

        return cls(spark, read, names, get_sql_name)

    @classmethod
    def of(
        cls,
        spark: SparkSession,
        tables: Mapping[str, DataFrame],
        names: TableNames = WHOLESALE,
    ) -> Sources:
        """Create sources from existing DataFrames, keyed by table name."""
        return cls(spark, lambda name: tables[name], names)

    def table(self, name: str) -> DataFrame:
        """Return a source table by name."""
        with self._opening.setdefault(name, Lock()):
            if name not in self._opened:
                self._opened[name] = self._read(name)
        return self._opened[name]

    def tables(self, *names: str) -> dict[str, DataFrame]:
        """Return tables by name (default: all four), opened in parallel since each lists files."""
        names = names or self.names
        tasks = [partial(self.table, name) for name in names]
        return dict(zip(names, run_in_parallel(self.spark, *tasks)))

    def sql_name(self, name: str) -> str:
        """Return a table's SQL identifier, valid in any session. Only stored tables have one."""
        self._require_stored()
        return self._in_sql(name)

    def reopened(self) -> Sources:
        """Return new sources over the same stored tables, unfiltered, with fresh file listings."""
        self._require_stored()
        return Sources(self.spark, self._read, self.names, self._in_sql)

    def for_demand(self) -> list[DataFrame]:
        """Return the orders, order lines and product master."""
        return list(
            self.tables(
                self.names.orders, self.names.lines, self.names.products
            ).values()
        )

    def for_customers(self) -> list[DataFrame]:
        """Return the orders, order lines and customer master."""
        return list(
            self.tables(
                self.names.orders, self.names.lines, self.names.customers
            ).values()
        )

    @property
    def orders(self) -> DataFrame:
        return self.table(self.names.orders)

    @property
    def lines(self) -> DataFrame:
        return self.table(self.names.lines)

    @property
    def products(self) -> DataFrame:
        return self.table(self.names.products)

    @property
    def customers(self) -> DataFrame:
        return self.table(self.names.customers)

    def loaded(
        self, since: datetime | None = None, before: datetime | None = None
    ) -> Sources:
        """Return these sources with :func:`filter_by_load_time` applied to each table."""
        return Sources(
            self.spark,
            lambda name: filter_by_load_time(self.table(name), since, before),
            self.names,
        )

    def _require_stored(self) -> None:
        if self._in_sql is None:
            raise ValueError(
                "this job needs whole stored tables, from a folder or a database"
            )
