"""Helpers for reading Parquet file streams and starting streaming queries.

Each job stores its checkpoint and tables in one folder on shared storage, and resumes from the
checkpoint when restarted with the same folder. No job sets a watermark, because rows can arrive up
to a year late and must not be dropped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from shelfpulse.sources import files, schemas
from shelfpulse.sources.tables import (
    CUSTOMER_EXTRACTS,
    WHOLESALE,
    create_empty_df,
    table_path,
)

_BEFORE_FIRST_BATCH = -1
_BATCH_BYTES_PER_CORE = 512 * 2**20


def read_stream(
    spark: SparkSession, path: str, schema: str, **options: str | int
) -> DataFrame:
    """Read the Parquet folder or single file at ``path`` as a stream.

    ``options`` are passed to Spark's file source. Unless they set a batch size limit, a backlog is
    split into batches sized for the cluster, so little work is lost on failure.
    """
    if "maxFilesPerTrigger" not in options:
        cores = spark.sparkContext.defaultParallelism
        options.setdefault("maxBytesPerTrigger", cores * _BATCH_BYTES_PER_CORE)
    if files.is_file(spark, path):
        # The file source requires a folder or a glob, so build a glob that matches only this file.
        folder, separator, filename = path.rpartition("/")
        path = f"{folder}{separator}{{{filename}}}"
    return spark.readStream.schema(schema).options(**options).parquet(path)


class Streams:
    """Streaming sources for the tables in a data folder that receive new files."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    @property
    def lines(self) -> DataFrame:
        return self._read(WHOLESALE.lines, schemas.LINES)

    @property
    def orders(self) -> DataFrame:
        return self._read(WHOLESALE.orders, schemas.ORDERS)

    @property
    def customer_extracts(self) -> DataFrame:
        return self._read(CUSTOMER_EXTRACTS, schemas.CUSTOMER_EXTRACTS)

    def _read(self, table_name: str, schema: str) -> DataFrame:
        return read_stream(self.spark, table_path(self.folder, table_name), schema)


def run(
    writer: DataStreamWriter, folder: str, every: str | None = None
) -> StreamingQuery:
    """Start the query and block until all available files are processed.

    If ``every`` is set to a trigger interval such as ``"5 minutes"``, return immediately and leave
    the query running instead.
    """
    writer = writer.option("checkpointLocation", files.join(folder, "checkpoint"))
    if every is not None:
        return writer.trigger(processingTime=every).start()
    query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
    return query


def run_idempotent_batches(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    folder: str,
    every: str | None = None,
) -> StreamingQuery:
    """Run a ``foreachBatch`` query via :func:`run`. ``process_batch`` must skip replayed batches."""
    query = run(stream_df.writeStream.foreachBatch(process_batch), folder, every)
    if every is None and not any(
        progress.numInputRows for progress in query.recentProgress
    ):
        # No batch runs without input files, so process an empty one to create the job's tables.
        process_batch(
            create_empty_df(stream_df.sparkSession, stream_df.schema),
            _BEFORE_FIRST_BATCH,
        )
    return query
