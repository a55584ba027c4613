"""Customer analytics: contact coverage, lifetime value, retention and discount code performance.

A walk-in customer can account for much of the order table. To avoid skew, orders are always pre-aggregated to one
row per day or month before any operation over a customer's full history.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderloom.analytics.reports import (
    filter_completed_orders,
    money_sum,
    get_latest_contacts,
)
from orderloom.analytics.sales import STORE_MONTH_KEYS, most_frequent
from orderloom.functions.dates import month_of
from orderloom.functions.text import is_present, null_if_empty, trim_whitespace
from orderloom.operators.joins import join_group_summaries


def filter_customer_sales(orders: DataFrame) -> DataFrame:
    """Return completed orders that have a customer ID and an order date."""
    return filter_completed_orders(orders).filter(
        is_present("customer_id") & F.isnotnull("order_date")
    )


def contact_coverage(orders: DataFrame, contacts: DataFrame) -> DataFrame:
    """Compute email and phone coverage of orders and customers by store and month."""
    order_counts = (
        orders.withColumn("order_month", month_of("order_date"))
        .groupBy(*STORE_MONTH_KEYS, "customer_id")
        .agg(F.count("*").alias("orders"))
    )
    has_email = is_present("email")
    has_phone = is_present("phone")
    has_id = is_present("customer_id")
    return (
        order_counts.join(get_latest_contacts(contacts), "customer_id", "left")
        .groupBy(*STORE_MONTH_KEYS)
        .agg(
            F.sum("orders").alias("total_orders"),
            F.sum(F.when(has_email, F.col("orders")).otherwise(0)).alias(
                "orders_with_email"
            ),
            F.sum(F.when(has_phone, F.col("orders")).otherwise(0)).alias(
                "orders_with_phone"
            ),
            F.count_if(has_id).alias("customers"),
            F.count_if(has_id & (has_email | has_phone)).alias("reachable_customers"),
        )
        .withColumn("reachable_share", F.try_divide("reachable_customers", "customers"))
    )


def customer_lifetime_value(orders: DataFrame, contacts: DataFrame) -> DataFrame:
    """Return one row per customer with total spend, order frequency, most frequent store and contact details."""
    sales = filter_customer_sales(orders)
    daily_sales = sales.groupBy("customer_id", "order_date").agg(
        F.count("*").alias("orders"), F.sum("gross_sales").alias("sales")
    )
    previous_order_date = F.lag("order_date").over(
        Window.partitionBy("customer_id").orderBy("order_date")
    )
    customer_stats = (
        daily_sales.withColumn("gap", F.datediff("order_date", previous_order_date))
        .groupBy("customer_id")
        .agg(
            F.sum("orders").alias("order_count"),
            money_sum("sales").alias("revenue"),
            F.min("order_date").alias("first_order"),
            F.max("order_date").alias("last_order"),
            F.median("gap").alias("median_gap_days"),
        )
    )
    top_stores = (
        sales.groupBy("customer_id", "store_name")
        .count()
        .groupBy("customer_id")
        .agg(most_frequent("store_name", "count").alias("usual_store"))
    )
    return customer_stats.join(top_stores, "customer_id").join(
        get_latest_contacts(contacts), "customer_id", "left"
    )


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute monthly retention and revenue for customer cohorts defined by first order month."""
    monthly_sales = (
        filter_customer_sales(orders)
        .groupBy("customer_id", month_of("order_date").alias("order_month"))
        .agg(F.sum("gross_sales").alias("sales"))
        .withColumn(
            "cohort_month", F.min("order_month").over(Window.partitionBy("customer_id"))
        )
    )
    months_since = (
        F.months_between("order_month", "cohort_month")
        .cast("int")
        .alias("months_since")
    )
    activity = monthly_sales.groupBy("cohort_month", months_since).agg(
        F.count("*").alias("active_customers"), money_sum("sales").alias("revenue")
    )
    # Every customer is active in their cohort's first month, so the maximum active count is the cohort size.
    cohorts = activity.withColumn(
        "cohort_size",
        F.max("active_customers").over(Window.partitionBy("cohort_month")),
    )
    retention = (F.col("active_customers") / F.col("cohort_size")).alias("retention")
    return cohorts.select(
        "cohort_month",
        "months_since",
        "active_customers",
        "cohort_size",
        retention,
        "revenue",
    )


def discount_code_performance(orders: DataFrame) -> DataFrame:
    """Compute revenue, discount cost, and customer acquisition and retention for each discount code.

    Codes are trimmed and compared case-insensitively. Orders without a code are grouped under a null ``code``.
    """
    sales = filter_completed_orders(orders).withColumns(
        {
            "code": null_if_empty(F.upper(trim_whitespace("discount_code"))),
            "customer_id": null_if_empty("customer_id"),
        }
    )
    code_stats = sales.groupBy("code").agg(
        F.count("*").alias("order_count"),
        money_sum("gross_sales").alias("gross_revenue"),
        money_sum("discount_total").alias("total_discounts"),
        F.count_distinct("customer_id").alias("customers"),
    )
    sort_key = F.struct(
        F.isnull("order_datetime").alias("is_undated"), "order_datetime", "id"
    )
    acquisitions = (
        sales.filter(F.isnotnull("customer_id"))
        .groupBy("customer_id")
        .agg(F.min_by("code", sort_key).alias("code"), F.count("*").alias("orders"))
        .groupBy("code")
        .agg(
            F.count("*").alias("new_customers"),
            F.count_if(F.col("orders") > 1).alias("returning_customers"),
        )
    )
    return join_group_summaries(code_stats, acquisitions, ["code"]).fillna(
        0, ["new_customers", "returning_customers"]
    )
