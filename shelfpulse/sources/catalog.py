"""Databases and table locations in the Spark catalog.

Names are SQL identifiers and may be qualified (``catalog.schema.table``) or quoted with backticks.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection
from urllib.parse import unquote

from pyspark.sql import SparkSession

from shelfpulse.sources import files


def to_sql_literal(value: str) -> str:
    """Escape and quote ``value`` as a SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def add_name_suffix(name: str, suffix: str) -> str:
    """Append ``suffix`` to the last part of the identifier ``name``, inside any backticks."""
    return f"{name[:-1]}{suffix}`" if name.endswith("`") else f"{name}{suffix}"


def ensure_database(
    spark: SparkSession, name: str, location: str | None = None
) -> None:
    """Create a database if it does not exist, by default in the warehouse directory."""
    location_clause = f" LOCATION {to_sql_literal(location)}" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name}{location_clause}")


def get_default_location(spark: SparkSession, table: str) -> str:
    """Return a table's default location under its database directory."""
    database, _, name = table.rpartition(".")
    database_uri = spark.catalog.getDatabase(
        database or spark.catalog.currentDatabase()
    ).locationUri
    return files.join(unquote(database_uri), name.strip("`").lower())


def get_table_location(spark: SparkSession, table: str) -> str:
    """Return a table's location, or its default location if it does not exist yet."""
    if not spark.catalog.tableExists(table):
        return get_default_location(spark, table)
    return describe_table(spark, table)["Location"]


def describe_table(spark: SparkSession, table: str) -> dict[str, str]:
    """Return a table's catalog metadata, such as its ``Location``, ``Provider`` and ``Type``."""
    description = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()
    return {row.col_name: row.data_type for row in description}


def unregister_table(spark: SparkSession, table: str) -> None:
    """Drop a table from the catalog, if it exists, without deleting its files."""
    if spark.catalog.tableExists(table):
        _detach_location(spark, table, [""])
        spark.sql(f"DROP TABLE {table}")


def list_partitions(spark: SparkSession, table: str) -> set[str]:
    """Return the registered partitions, each as ``name=value/name=value``."""
    return {row[0] for row in spark.sql(f"SHOW PARTITIONS {table}").collect()}


def add_partitions(
    spark: SparkSession, table: str, partitions: Collection[str]
) -> None:
    """Register existing partition directories in the catalog."""
    if partitions:
        spark.sql(
            f"ALTER TABLE {table} ADD IF NOT EXISTS {' '.join(map(_partition_clause, partitions))}"
        )


def unregister_partitions(
    spark: SparkSession, table: str, partitions: Collection[str]
) -> None:
    """Drop partitions from the catalog without deleting their files."""
    if partitions:
        clauses = list(map(_partition_clause, partitions))
        _detach_location(spark, table, clauses)
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {', '.join(clauses)}")


def _partition_clause(partition: str) -> str:
    pairs = (pair.split("=") for pair in partition.split("/"))
    return f"PARTITION ({', '.join(f'{name} = {to_sql_literal(value)}' for name, value in pairs)})"


def _detach_location(spark: SparkSession, table: str, clauses: list[str]) -> None:
    """Point a managed table or its partitions at an unused path, so DROP deletes no data files."""
    metadata = describe_table(spark, table)
    if metadata["Type"] == "MANAGED":
        unused_location = to_sql_literal(
            f"{files.join(metadata['Location'])}.unused-{uuid.uuid4().hex}"
        )
        for clause in clauses:
            spark.sql(f"ALTER TABLE {table} {clause} SET LOCATION {unused_location}")
