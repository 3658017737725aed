"""Save and load fitted model parameters as a single-row Parquet table, also queryable from SQL."""

from __future__ import annotations

from typing import Any

from pyspark.sql import SparkSession
from pyspark.sql import functions as F


def save_parameters(spark: SparkSession, path: str, parameters: dict[str, Any]) -> None:
    """Write each number or nested list of numbers as a column; ``path`` must not exist yet."""
    columns = [F.lit(value).alias(name) for name, value in parameters.items()]
    spark.range(1, numPartitions=1).select(*columns).write.parquet(path)


def load_parameters(spark: SparkSession, path: str) -> dict[str, Any]:
    """Load the parameters written by :func:`save_parameters`."""
    return spark.read.parquet(path).collect()[0].asDict()
