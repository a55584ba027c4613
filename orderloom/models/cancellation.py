"""Predict cancellation probability from features available when an order is placed."""

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.dates import utc_hour
from orderloom.functions.text import is_present

# Feature hashing keeps model size independent of the number of stores and gives unseen values a near-zero weight.
NUM_HASH_FEATURES = 1 << 14
HOURS_PER_SHIFT = 2
TYPICAL_TOTAL = 80.0
TYPICAL_QUANTITY = 3.0

# L2 regularization strength as an equivalent number of orders, so its effect shrinks as the training set grows.
PENALTY_IN_ORDERS = 200


def _was_cancelled() -> Column:
    return F.when(
        F.col("status").isin("Cancelled", "Complete"), F.col("status") == "Cancelled"
    )


def _with_features(orders: DataFrame) -> DataFrame:
    def log_ratio(column: str, baseline: float) -> Column:
        return F.when(
            F.col(column) > 0, F.ln(F.col(column).cast("double") / baseline)
        ).otherwise(0.0)

    derived_features = {
        "shift": F.floor(utc_hour("order_datetime") / HOURS_PER_SHIFT).cast("string"),
        "hour": utc_hour("order_datetime").cast("string"),
        "has_code": is_present("discount_code"),
        "log_total": log_ratio("order_items_total", TYPICAL_TOTAL),
        "log_quantity": log_ratio("item_quantity", TYPICAL_QUANTITY),
    }
    input_columns = [
        "order_type",
        "source",
        "payment_type",
        "store_name",
        *derived_features,
    ]
    hasher = FeatureHasher(
        inputCols=input_columns, outputCol="features", numFeatures=NUM_HASH_FEATURES
    )
    return hasher.transform(orders.withColumns(derived_features))


def train(orders: DataFrame, before: date) -> LogisticRegressionModel:
    """Fit a logistic regression on cancelled and completed orders dated earlier than ``before``."""
    # Add one dummy order per class to keep the log-odds finite when either or both classes are missing.
    dummy_orders = orders.sparkSession.range(0, 1, 1, 1).select(
        F.explode(F.lit(["Cancelled", "Complete"])).alias("status")
    )
    training_data = (
        orders.filter(F.col("order_date") < before)
        .unionByName(dummy_orders, allowMissingColumns=True)
        .withColumn("label", _was_cancelled().cast("double"))
        .filter(F.isnotnull("label"))
    )
    estimator = LogisticRegression(
        regParam=PENALTY_IN_ORDERS / training_data.count(), tol=1e-3, maxIter=50
    )
    return estimator.fit(_with_features(training_data).select("label", "features"))


def score(model: LogisticRegressionModel, orders: DataFrame, since: date) -> DataFrame:
    """Return the predicted ``risk`` and the ``cancelled`` label, if known, for orders on or after ``since``."""
    scored = model.transform(
        _with_features(orders.filter(F.col("order_date") >= since))
    )
    risk = vector_to_array(F.col("probability"))[1]
    return scored.select(
        "order_id", _was_cancelled().alias("cancelled"), risk.alias("risk")
    )
