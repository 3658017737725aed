"""In-place table overwrites by directory swap, so that an interruption never loses data.

New files are written to a sibling directory, which is renamed to ``<folder>.ready`` once complete.
The directories are then swapped. The old one is kept as ``<folder>.replaced-<id>`` for the table's
owner to clean up; nothing is deleted.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable
from urllib.parse import unquote, urlparse

from pyspark.sql import DataFrame, SparkSession

from shelfpulse.sources import files
from shelfpulse.sources.catalog import unregister_table, describe_table

log = logging.getLogger(__name__)

_FILE_FORMATS = ("parquet", "orc")


def overwrite_table(df: DataFrame, table: str, path: str) -> DataFrame:
    """Overwrite ``path`` with ``df``, register it as ``table`` and return the new table."""
    spark = df.sparkSession
    _write_and_swap(spark, path, df.write.parquet)
    unregister_table(spark, table)
    return spark.catalog.createTable(table, path, "parquet", df.schema.toNullable())


def rewrite_table(
    spark: SparkSession, table: str, transform: Callable[[DataFrame], DataFrame]
) -> None:
    """Rewrite a catalog table with ``transform``, preserving its name, schema and partitioning."""
    metadata = describe_table(spark, table)
    columns = spark.catalog.listColumns(table)
    file_format = metadata.get("Provider", "").lower()
    path = metadata.get("Location")
    if file_format not in _FILE_FORMATS or any(column.isBucket for column in columns):
        raise ValueError(f"{table} is not a plain Parquet or ORC table")
    partition_columns = [column.name for column in columns if column.isPartition]

    def refresh_table() -> DataFrame:
        if partition_columns:
            spark.sql(f"REPAIR TABLE {table} SYNC PARTITIONS")
        spark.catalog.refreshTable(table)
        return spark.table(table)

    finish_swap(spark, path)
    existing_df = refresh_table()
    if not all(
        _uri_to_path(uri).startswith(_uri_to_path(path))
        for uri in existing_df.inputFiles()
    ):
        raise ValueError(f"{table} has partitions outside {path}")
    updated_df = transform(existing_df).to(existing_df.schema)
    _write_and_swap(
        spark,
        path,
        updated_df.write.format(file_format).partitionBy(*partition_columns).save,
    )
    refresh_table()


def finish_swap(spark: SparkSession, path: str) -> None:
    """Complete any pending or interrupted swap by moving ``<path>.ready`` into place."""
    ready_path = _sibling_path(path, "ready")
    if files.exists(spark, ready_path):
        move_to_backup(spark, path)
        files.move(spark, ready_path, path)


def move_to_backup(spark: SparkSession, path: str) -> None:
    """Move ``path``, if it exists, to a sibling backup path."""
    if files.exists(spark, path):
        backup_path = _sibling_path(path, f"replaced-{uuid.uuid4().hex[:12]}")
        files.move(spark, path, backup_path)
        log.info("the earlier files of %s are now in %s", path, backup_path)


def _write_and_swap(
    spark: SparkSession, path: str, write: Callable[[str], None]
) -> None:
    temp_path = _sibling_path(path, f"draft-{uuid.uuid4().hex[:12]}")
    write(temp_path)
    finish_swap(spark, path)
    files.move(spark, temp_path, _sibling_path(path, "ready"))
    finish_swap(spark, path)


def _sibling_path(path: str, suffix: str) -> str:
    return f"{files.join(path)}.{suffix}"


def _uri_to_path(uri: str) -> str:
    return unquote(urlparse(uri).path)
