"""Working storage in the folder that the cluster shares through ``spark.checkpoint.dir``."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from shelfpulse.sources import files
from shelfpulse.sources.catalog import ensure_database

# A callable with the same signature as :func:`staged`.
Stage = Callable[..., DataFrame]


def get_shared_root(spark: SparkSession) -> str:
    """Return the directory all executors share. Only local mode falls back to a temporary one."""
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if root:
        return root
    if not context.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="shelfpulse-"))
    return context.getCheckpointDir()


def generate_unique_name(prefix: str) -> str:
    """Return a name that is unique across runs and valid for a directory or a database."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def generate_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return an unused directory path in shared storage."""
    return files.join(
        get_shared_root(spark), "shelfpulse", generate_unique_name(prefix)
    )


def create_scratch_database(spark: SparkSession, prefix: str) -> str:
    """Create an empty database in shared storage and return its name."""
    name = generate_unique_name(prefix)
    ensure_database(spark, name, generate_scratch_path(spark, prefix))
    return name


def staged(rows: DataFrame, *by: str) -> DataFrame:
    """Write ``rows`` to shared storage, partitioned by any ``by`` columns, and read them back.

    The result is computed once however often it is used, survives executor loss, and has size
    statistics from which Spark can choose a join strategy.
    """
    return _materialize(rows, generate_scratch_path(rows.sparkSession, "stage"), by)


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Stage]:
    """Yield a function like :func:`staged` whose output is deleted when the context exits.

    All output goes to one directory dedicated to the context, and only that directory is deleted.
    """
    staging_dir = generate_scratch_path(spark, "stage")
    try:
        yield lambda rows, *by: _materialize(
            rows, files.join(staging_dir, generate_unique_name("rows")), by
        )
    finally:
        file_system, hadoop_path = files.resolve_hadoop_path(spark, staging_dir)
        file_system.delete(hadoop_path, True)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within the context. Lineage is kept, so lost partitions are recomputed."""
    if rows.is_cached:
        yield rows
        return
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def _materialize(rows: DataFrame, path: str, by: tuple[str, ...]) -> DataFrame:
    rows.write.partitionBy(*by).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
