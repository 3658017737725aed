"""Queries that return estimates from sketches and fitted models."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfpulse.models import clusters, purchases
from shelfpulse.models.dropout import DropoutModel, purchase_histories
from shelfpulse.models.monthly_demand import MonthlyDemandModel, monthly_sales
from shelfpulse.operators import sketches
from shelfpulse.operators.calendar import Calendar
from shelfpulse.sources.scratch import generate_scratch_path, staged
from shelfpulse.sources.tables import Sources

CUSTOMER_CUTOFF = date(1994, 7, 1)
DEMAND_CUTOFF = date(1994, 10, 1)


def approx_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers per brand, by month and overall, from stored monthly sketches."""
    sources = Sources.in_folder(spark, data_dir)
    path = generate_scratch_path(spark, "buyer_sketches")
    sketches.buyer_sketches(*sources.for_demand()).write.parquet(path)
    return sketches.estimate_buyers(spark.read.parquet(path))


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate lifetime value percentiles per market segment."""
    return sketches.estimate_value_percentiles(
        *Sources.in_folder(spark, data_dir).for_customers()
    )


def approx_gap_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate yearly order interval percentiles, for evaluating the bucket thresholds."""
    return sketches.compute_gap_percentiles(Sources.in_folder(spark, data_dir).orders)


def approx_heavy_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products that account for at least 1% of a year's line items."""
    return sketches.find_frequent_products(Sources.in_folder(spark, data_dir).lines)


def customer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit five customer clusters on order interval, count and value, instead of fixed buckets."""
    sources = Sources.in_folder(spark, data_dir)
    path = generate_scratch_path(spark, "customer_clusters")
    return clusters.cluster_customers(*sources.for_customers(), path)


def demand_season_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster products into six groups by seasonal demand profile."""
    orders, lines, products = Sources.in_folder(spark, data_dir).for_demand()
    path = generate_scratch_path(spark, "season_clusters")
    return clusters.cluster_seasons(lines, products, Calendar.of_orders(orders), path)


def repeat_purchase_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's repurchase probability and outcome in the 180 days from the cutoff."""
    orders = Sources.in_folder(spark, data_dir).orders
    path = generate_scratch_path(spark, "repeat_model")
    purchases.fit_repeat_model(orders, CUSTOMER_CUTOFF, path)
    return purchases.score_repeat_model(orders, CUSTOMER_CUTOFF, path)


def future_value_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's predicted and actual spend in the 180 days from the cutoff."""
    sources = Sources.in_folder(spark, data_dir)
    path = generate_scratch_path(spark, "value_model")
    purchases.fit_value_model(*sources.for_customers(), CUSTOMER_CUTOFF, path)
    return purchases.score_value_model(*sources.for_customers(), CUSTOMER_CUTOFF, path)


def purchase_dropout_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a BG/NBD model on all customers and score each one's probability of being active."""
    histories = staged(purchase_histories(Sources.in_folder(spark, data_dir).orders))
    model = DropoutModel.fit(histories)
    model.save(spark, generate_scratch_path(spark, "dropout_model"))
    return model.score(histories)


def demand_forecast_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's forecast and actual demand in the three months from the cutoff."""
    sources = Sources.in_folder(spark, data_dir)
    path = generate_scratch_path(spark, "demand_model")
    sales = staged(monthly_sales(sources.lines, sources.products))
    MonthlyDemandModel.fit(sales, DEMAND_CUTOFF).save(spark, path)
    return MonthlyDemandModel.load(spark, path).forecast(
        sales, sources.products, DEMAND_CUTOFF
    )
