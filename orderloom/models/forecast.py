"""Forecast daily revenue per store.

Revenue is modelled as order count times average order value. The count is the store's recent daily rate, adjusted
for weekday seasonality and trend across all stores. The value is the store's average, shrunk towards the global
mean when data is sparse. Only aggregations are used, so no store's history is collected on a single machine.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.analytics.sales import DAYS_PER_WEEK, store_sales
from orderloom.schemas import MONEY_SUM
from orderloom.scratch import checkpoint

DAILY_DECAY = 0.97
GROWTH_DAYS = 8 * DAYS_PER_WEEK
PRIOR_ORDERS = 20

# Cap daily average order value at this multiple of the geometric mean, so one wholesale order cannot skew the forecast.
OUTLIER_FACTOR = 4.0

# Revenue is skewed. Its median, which minimizes absolute error, is about half an order below its mean.
MEDIAN_SHORTFALL = 0.5


def store_revenue_forecast(orders: DataFrame, start: date, days: int = 14) -> DataFrame:
    """Return daily ``forecast`` and ``actual`` revenue per store for ``days`` days from ``start``.

    The forecast uses only data from before ``start``.
    """
    end = start + timedelta(days=days - 1)
    daily_sales = checkpoint(
        store_sales(orders)
        .filter(F.col("order_date") <= end)
        .groupBy("store_name", "order_date")
        .agg(
            F.count("*").alias("orders"),
            F.coalesce(F.sum("gross_sales"), F.lit(0)).alias("revenue"),
        )
    )
    history = _clip_outliers(daily_sales.filter(F.col("order_date") < start))
    history = history.withColumn("age", F.datediff(F.lit(start), "order_date"))

    complete_weeks = history.filter(
        F.col("age")
        <= history.agg(F.floor(F.max("age") / DAYS_PER_WEEK) * DAYS_PER_WEEK).scalar()
    )
    extrapolation_days = F.col("mean_age") + F.datediff("forecast_date", F.lit(start))
    expected_orders = (
        F.col("daily_orders")
        * complete_weeks.agg(_weekday_factors()).scalar()[F.weekday("forecast_date")]
        * (1 + history.agg(_daily_growth()).scalar() * extrapolation_days)
    )
    global_order_value = history.agg(F.sum("usual_revenue") / F.sum("orders")).scalar()
    smoothed_order_value = (
        F.col("past_revenue") + PRIOR_ORDERS * global_order_value
    ) / (F.col("past_orders") + PRIOR_ORDERS)

    actuals = daily_sales.filter(F.col("order_date") >= start).withColumnRenamed(
        "order_date", "forecast_date"
    )
    return (
        _estimate_store_levels(history)
        .withColumn("forecast_date", F.explode(F.sequence(F.lit(start), F.lit(end))))
        .join(actuals, ["store_name", "forecast_date"], "left")
        .select(
            "store_name",
            "forecast_date",
            F.coalesce("revenue", F.lit(0)).cast(MONEY_SUM).alias("actual"),
            (
                F.greatest(expected_orders - MEDIAN_SHORTFALL, F.lit(0.0))
                * smoothed_order_value
            ).alias("forecast"),
        )
    )


def _clip_outliers(daily_sales: DataFrame) -> DataFrame:
    """Add ``usual_revenue``: daily revenue with average order value clipped between zero and the outlier cap."""
    avg_order_value = F.greatest(
        F.col("revenue").cast("double") / F.col("orders"), F.lit(0.0)
    )
    geometric_mean = (
        daily_sales.filter(avg_order_value > 0)
        .agg(F.exp(F.avg(F.ln(avg_order_value))))
        .scalar()
    )
    return daily_sales.withColumn(
        "usual_revenue",
        F.least(avg_order_value, OUTLIER_FACTOR * geometric_mean) * F.col("orders"),
    )


def _estimate_store_levels(history: DataFrame) -> DataFrame:
    """Estimate each store's exponentially weighted ``daily_orders`` and the ``mean_age`` of the underlying data."""
    weighted_orders = F.col("orders") * F.pow(DAILY_DECAY, F.col("age") - 1)
    total_weight = (
        1 - F.pow(DAILY_DECAY, F.greatest(F.max("age"), F.lit(DAYS_PER_WEEK)))
    ) / (1 - DAILY_DECAY)
    return history.groupBy("store_name").agg(
        (F.sum(weighted_orders) / total_weight).alias("daily_orders"),
        F.least(F.max("age") / 2, F.lit(1 / (1 - DAILY_DECAY))).alias("mean_age"),
        F.sum("usual_revenue").alias("past_revenue"),
        F.sum("orders").alias("past_orders"),
    )


def _smoothed_order_count(condition: Column) -> Column:
    return (
        F.coalesce(F.sum(F.when(condition, F.col("orders"))), F.lit(0)) + PRIOR_ORDERS
    )


def _weekday_factors() -> Column:
    """Return an aggregate expression for each weekday's orders relative to the daily average, Monday first."""
    weekday_counts = [
        _smoothed_order_count(F.weekday("order_date") == weekday)
        for weekday in range(DAYS_PER_WEEK)
    ]
    mean_count = sum(weekday_counts) / DAYS_PER_WEEK
    return F.array(*(order_count / mean_count for order_count in weekday_counts))


def _daily_growth() -> Column:
    """Return an aggregate expression for the daily order growth rate, or 0 if there is insufficient history."""
    recent_count = _smoothed_order_count(F.col("age") <= GROWTH_DAYS)
    previous_count = _smoothed_order_count(
        F.col("age").between(GROWTH_DAYS + 1, 2 * GROWTH_DAYS)
    )
    growth_rate = (
        (recent_count - previous_count)
        / F.greatest(recent_count, previous_count)
        / GROWTH_DAYS
    )
    return F.when(F.max("age") >= 2 * GROWTH_DAYS, growth_rate).otherwise(0.0)
