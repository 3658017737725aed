"""Demand classification, customer metrics and SCD Type 2 history tables on Spark."""

__version__ = "0.1.0"
