"""Segment customers by recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.analytics.customers import filter_customer_sales
from orderloom.models.layout import in_fixed_layout
from orderloom.schemas import MONEY_SUM

SEED = 7

# A standard deviation below this is floating-point noise, so the feature is treated as constant.
_ZERO_SPREAD_TOLERANCE = 1e-12


def customer_segments(orders: DataFrame, num_segments: int = 5) -> DataFrame:
    """Return each customer's RFM metrics and a ``segment`` assigned by k-means on the standardized features."""
    customers = (
        filter_customer_sales(orders)
        .groupBy("customer_id")
        .agg(
            F.unix_date(F.max("order_date")).alias("last_day"),
            F.count("*").alias("order_count"),
            F.coalesce(F.sum("gross_sales"), F.lit(0)).cast(MONEY_SUM).alias("revenue"),
        )
        .transform(in_fixed_layout, "customer_id")
    )
    features = [
        -F.col("last_day"),
        F.ln("order_count"),
        F.log1p(F.greatest("revenue", F.lit(0))),
    ]
    latest_day, means, stddevs = customers.agg(
        F.max("last_day"),
        F.array(*map(F.avg, features)),
        F.array(*map(F.stddev_pop, features)),
    ).first()
    columns = [
        "customer_id",
        (F.lit(latest_day) - F.col("last_day")).alias("recency_days"),
        "order_count",
        "revenue",
    ]
    if latest_day is None:
        return customers.select(*columns, F.lit(0).alias("segment"))

    scaled_features = [
        (feature - mean) / stddev if stddev > _ZERO_SPREAD_TOLERANCE else F.lit(0.0)
        for feature, mean, stddev in zip(features, means, stddevs)
    ]
    vectors = customers.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )
    model = KMeans(
        k=num_segments, seed=SEED, maxIter=40, tol=0.01, predictionCol="segment"
    ).fit(vectors)
    return model.transform(vectors).select(*columns, "segment")
