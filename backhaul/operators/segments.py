"""Customer segmentation using k-means on recency, frequency and monetary value (RFM)."""

import math
from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from backhaul.scratch import checkpoint

_FEATURE_EXPRESSIONS = (
    "double(recency_days)",
    "ln(1 + order_count)",
    "ln(1 + greatest(total_amount, 0))",
)
_NUM_ATTEMPTS = 10


def build_purchase_profiles(
    customers: DataFrame, orders: DataFrame, as_of_date: date
) -> DataFrame:
    """Compute days since the last order, order count and total spend for each customer with orders."""
    profiles = orders.groupBy("customer_id").agg(
        F.datediff(F.lit(as_of_date), F.max("order_date")).alias("recency_days"),
        F.count("*").alias("order_count"),
        F.sum("total_amount").alias("total_amount"),
    )
    return profiles.join(
        customers.selectExpr("id AS customer_id"), "customer_id", "left_semi"
    )


def _standardize_features(profiles: DataFrame) -> Column:
    """Return an array of features scaled to zero mean and unit variance. Constant features become 0."""
    stats = profiles.selectExpr(
        *(f"struct(avg({expr}), stddev_pop({expr}))" for expr in _FEATURE_EXPRESSIONS)
    ).first()
    scaled = (
        (
            F.lit(0.0)
            if math.isclose(stddev or 0, 0, abs_tol=1e-12)
            else (F.expr(expr) - mean) / stddev
        )
        for expr, (mean, stddev) in zip(_FEATURE_EXPRESSIONS, stats)
    )
    return F.array(*scaled)


def learn_segments(profiles: DataFrame, num_segments: int, seed: int) -> DataFrame:
    """Add a 0-based `segment`, forming `num_segments` non-empty clusters, or one per distinct point if fewer."""
    profiles = checkpoint(profiles)
    points = profiles.withColumn("point", _standardize_features(profiles))
    distinct_points = sorted(
        row.point
        for row in points.select("point").distinct().limit(num_segments + 1).collect()
    )
    if len(distinct_points) <= num_segments:
        position = F.array_position(
            F.lit(distinct_points).cast("array<array<double>>"), F.col("point")
        )
        return points.select(
            *profiles.columns, (position - 1).cast("int").alias("segment")
        )

    vectors = points.withColumn("features", array_to_vector(F.col("point")))
    for attempt in range(_NUM_ATTEMPTS):
        kmeans = KMeans(
            k=num_segments,
            seed=seed + attempt,
            initSteps=2 + 2 * attempt,
            maxIter=100,
            tol=0.01,
        )
        model = kmeans.setPredictionCol("segment").fit(vectors)
        if sum(size > 0 for size in model.summary.clusterSizes) == num_segments:
            return model.transform(vectors).select(*profiles.columns, "segment")
    raise RuntimeError(
        f"k-means left a segment empty in each of {_NUM_ATTEMPTS} attempts"
    )
