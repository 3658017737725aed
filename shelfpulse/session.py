"""Spark session settings for the CLI. They do not affect results."""

from __future__ import annotations

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    # Jobs repeat the same steps for each run, extract or batch. These two settings cache the
    # generated code for those steps and share it with the sessions cloned by streaming queries.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every column expression slows down planning.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def session_builder() -> SparkSession.Builder:
    """Return a builder with :data:`SETTINGS`. The cluster sets master, memory and directories."""
    return SparkSession.builder.appName("shelfpulse").config(map=SETTINGS)
