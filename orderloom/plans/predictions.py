"""ML jobs on the stored tables. Jobs with a cutoff date train only on earlier data, so later data can evaluate them."""

from datetime import date

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession

from orderloom.models import (
    cancellation,
    categories,
    forecast,
    recommendations,
    segments,
)
from orderloom.schemas import LINES, ORDERS
from orderloom.scratch import new_scratch_path
from orderloom.sources.tables import read_table, read_tables

DEFAULT_CUTOFF = date(2026, 4, 1)
DEFAULT_FORECAST_START = date(2026, 5, 1)


def cancellation_risk(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = DEFAULT_CUTOFF,
    model_dir: str | None = None,
) -> DataFrame:
    """Train on the orders before ``cutoff``, save the model to the new ``model_dir``, and score the later ones."""
    orders = read_table(spark, data_dir, ORDERS)
    model_dir = model_dir or new_scratch_path(spark, "cancellation-model")
    cancellation.train(orders, before=cutoff).save(model_dir)
    return cancellation.score(
        LogisticRegressionModel.load(model_dir), orders, since=cutoff
    )


def store_revenue_forecast(
    spark: SparkSession,
    data_dir: str,
    start: date = DEFAULT_FORECAST_START,
    days: int = 14,
) -> DataFrame:
    """Forecast each store's daily revenue from ``start``, and return it alongside the actuals."""
    return forecast.store_revenue_forecast(
        read_table(spark, data_dir, ORDERS), start, days
    )


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers into five segments by recency, frequency and monetary value (RFM)."""
    return segments.customer_segments(read_table(spark, data_dir, ORDERS))


def product_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Recommend the top ten products for each customer, excluding those they bought before ``cutoff``."""
    return recommendations.product_recommendations(
        *read_tables(spark, data_dir, LINES, ORDERS), before=cutoff
    )


def infer_product_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a category for every product, training on the names of labelled products."""
    return categories.infer_product_category(read_table(spark, data_dir, LINES))
