"""Sales and customer reports over the stored tables."""

from pyspark.sql import DataFrame, SparkSession

from orderloom.analytics import baskets, customers, reports, sales, sketches
from orderloom.schemas import CONTACTS, LINES, ORDERS
from orderloom.sources.tables import read_table, read_tables
from orderloom.sources.warehouse import open_warehouse

CUSTOMER_SKETCHES = "daily_customer_sketches"


def orders_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every order with its customer's email and phone."""
    return reports.orders_enriched(*read_tables(spark, data_dir, ORDERS, CONTACTS))


def daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate completed orders, revenue, tax and discounts by day and store."""
    return reports.daily_summary(read_table(spark, data_dir, ORDERS))


def product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders, units, revenue, average price and first and last sale per product."""
    return reports.product_sales(*read_tables(spark, data_dir, LINES, ORDERS))


def items_with_order_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every line item with its order date."""
    return reports.items_with_order_date(*read_tables(spark, data_dir, LINES, ORDERS))


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the daily summary metrics by store and month, with store, month and grand totals."""
    return sales.revenue_rollup(read_table(spark, data_dir, ORDERS))


def store_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled daily revenue per store, with rolling seven-day totals and week-over-week change."""
    return sales.store_revenue_trend(read_table(spark, data_dir, ORDERS))


def brand_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders, units, revenue, share and rank for each brand within each category."""
    return sales.brand_sales(read_table(spark, data_dir, LINES))


def top_products_per_store(
    spark: SparkSession, data_dir: str, top: int = 10
) -> DataFrame:
    """Return the best-selling products per store and month."""
    return sales.top_products_per_store(
        *read_tables(spark, data_dir, LINES, ORDERS), top
    )


def fulfillment_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each store's orders by fulfillment and dispatch outcome, with the most common reason."""
    return sales.fulfillment_outcomes(read_table(spark, data_dir, ORDERS))


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each product's list price history from the prices charged to customers."""
    return sales.product_price_history(*read_tables(spark, data_dir, LINES, ORDERS))


def contact_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orders and customers with an email or phone, by store and month."""
    return customers.contact_coverage(*read_tables(spark, data_dir, ORDERS, CONTACTS))


def customer_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per customer with spend, order frequency, most frequent store and contact details."""
    return customers.customer_lifetime_value(
        *read_tables(spark, data_dir, ORDERS, CONTACTS)
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return retention and spend by month for each monthly customer cohort."""
    return customers.cohort_retention(read_table(spark, data_dir, ORDERS))


def discount_code_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cost, revenue and new customer count per discount code."""
    return customers.discount_code_performance(read_table(spark, data_dir, ORDERS))


def basket_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of products that are bought together, with confidence and lift."""
    return baskets.basket_pairs(read_table(spark, data_dir, LINES))


def frequent_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all frequent product itemsets, as candidates for bundles."""
    return baskets.frequent_baskets(read_table(spark, data_dir, LINES))


def product_copurchase_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's centrality in the co-purchase graph."""
    return baskets.product_copurchase_rank(read_table(spark, data_dir, LINES))


def approx_product_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct order and customer counts per product."""
    return sketches.approx_product_reach(*read_tables(spark, data_dir, LINES, ORDERS))


def approx_store_customers(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Save customer sketches per store and day, and use them to estimate distinct customers at each rollup level."""
    with open_warehouse(spark, root, data_dir).publication() as txn:
        sketches_df = txn.replace(
            CUSTOMER_SKETCHES,
            sketches.daily_customer_sketches(read_table(spark, data_dir, ORDERS)),
        )
    return sketches.approx_store_customers(sketches_df)


def approx_order_value_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate order value percentiles per store and month."""
    return sketches.approx_order_value_percentiles(read_table(spark, data_dir, ORDERS))
