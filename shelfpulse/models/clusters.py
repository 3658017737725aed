"""K-means clustering of customers by purchase behavior and of products by seasonality."""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfpulse.functions.cadence import mean_order_interval
from shelfpulse.functions.numbers import clipped_log1p, coalesce_zero, safe_divide
from shelfpulse.models.storage import load_parameters, save_parameters
from shelfpulse.operators.calendar import Calendar
from shelfpulse.operators.customers import customer_activity
from shelfpulse.operators.demand import demand_days, get_product_keys
from shelfpulse.sources.scratch import staged

log = logging.getLogger(__name__)

# K-means converges once no centroid moves more than this fraction of the total standard deviation.
_CONVERGENCE_TOLERANCE = 0.003


@dataclass(frozen=True)
class Clusters:
    """Cluster centroids in scaled feature space, with the per-feature scaling parameters."""

    means: list[float]
    spreads: list[float]
    centres: list[list[float]]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        features: Sequence[Column],
        num_clusters: int,
        standardize: bool = False,
        seed: int = 0,
        passes: int = 100,
    ) -> Clusters:
        """Fit ``num_clusters`` centroids on all rows, or fewer if there are fewer distinct points.

        Logs a warning if k-means does not converge within ``passes`` iterations.
        """
        stddevs = [
            coalesce_zero(F.when(F.min(x) < F.max(x), F.stddev_pop(x)))
            for x in features
        ]
        means = [coalesce_zero(F.avg(x)) for x in features]
        means, stddevs = df.agg(F.array(*means), F.array(*stddevs)).collect()[0]
        zeros = [0.0] * len(features)
        ones = [1.0] * len(features)
        model = (
            cls(means, stddevs, [zeros]) if standardize else cls(zeros, ones, [means])
        )
        if not any(stddevs):
            return model
        points = df.select(
            array_to_vector(F.array(*model.scaled(features))).alias("features")
        )
        total_stddev = math.sqrt(len(features)) if standardize else math.hypot(*stddevs)
        fitted = KMeans(
            k=num_clusters,
            seed=seed,
            maxIter=passes,
            tol=_CONVERGENCE_TOLERANCE * total_stddev,
        ).fit(points)
        if fitted.summary.numIter >= passes:
            log.warning("the clusters have not converged after %d passes", passes)
        return cls(
            model.means,
            model.spreads,
            sorted(c.tolist() for c in fitted.clusterCenters()),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Clusters:
        return cls(**load_parameters(spark, path))

    def save(self, spark: SparkSession, path: str) -> None:
        save_parameters(spark, path, asdict(self))

    def scaled(self, features: Sequence[Column]) -> list[Column]:
        """Apply the model's feature scaling; zero-variance features standardize to 0."""
        scaling = zip(features, self.means, self.spreads, strict=True)
        return [
            coalesce_zero(safe_divide(value - mean, stddev))
            for value, mean, stddev in scaling
        ]

    def nearest(self, features: Sequence[Column]) -> Column:
        """Return the index of the nearest centroid."""
        point = self.scaled(features)
        distances = [
            F.struct(
                sum((x - c) * (x - c) for x, c in zip(point, centroid)).alias(
                    "distance"
                ),
                F.lit(cluster_id).alias("number"),
            )
            for cluster_id, centroid in enumerate(self.centres)
        ]
        return F.array_min(F.array(*distances))["number"]


def cluster_customers(
    orders: DataFrame,
    lines: DataFrame,
    customers: DataFrame,
    model_path: str,
    num_clusters: int = 5,
) -> DataFrame:
    """Cluster repeat customers by mean order interval, order count and lifetime value.

    The features are long-tailed, so they are log-transformed and standardized.
    """
    spark = orders.sparkSession
    log_features = {
        "z_gap": clipped_log1p(mean_order_interval()),
        "z_orders": clipped_log1p("order_count"),
        "z_value": clipped_log1p(coalesce_zero("net")),
    }
    repeat_customers = customer_activity(orders, lines, customers).filter(
        F.col("dated_orders") > 1
    )
    features_df = staged(
        repeat_customers.withColumns(log_features).select("c_custkey", *log_features)
    )
    features = [F.col(name) for name in log_features]
    model = Clusters.fit(features_df, features, num_clusters, standardize=True)
    model.save(spark, model_path)
    z_scores = dict(zip(log_features, model.scaled(features)))
    return features_df.withColumns(z_scores | {"cluster_id": model.nearest(features)})


def cluster_seasons(
    lines: DataFrame,
    products: DataFrame,
    calendar: Calendar,
    model_path: str,
    num_clusters: int = 6,
    min_demand_days: int = 24,
) -> DataFrame:
    """Cluster products with at least ``min_demand_days`` by their monthly demand shares."""
    spark = lines.sparkSession
    month_shares = [
        safe_divide(
            coalesce_zero(F.sum(F.when(F.col("month") == month, F.col("qty")))),
            F.sum("qty"),
        )
        for month in range(1, 13)
    ]
    features_df = staged(
        demand_days(lines, calendar)
        .withColumn("month", F.month("day"))
        .groupBy("partkey")
        .agg(F.count("*").alias("days"), F.array(*month_shares).alias("month_shares"))
        .filter(F.col("days") >= min_demand_days)
        .join(get_product_keys(products, calendar), "partkey")
        .drop("days")
    )
    features = [F.col("month_shares")[month] for month in range(12)]
    model = Clusters.fit(features_df, features, num_clusters)
    model.save(spark, model_path)
    return features_df.withColumn("cluster_id", model.nearest(features))
