"""Sales by store, brand, product and time.

Time-series windows run over rows already aggregated to one per calendar day, so partition size is bounded by
the date range rather than by order volume.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.analytics.reports import (
    REVENUE_MEASURES,
    build_agg_exprs,
    filter_completed_orders,
    items_with_order_date,
    money_sum,
)
from orderloom.functions.dates import month_of
from orderloom.functions.text import null_if_empty
from orderloom.operators.joins import join_group_summaries
from orderloom.operators.sequences import OrderedGroups
from orderloom.schemas import MONEY_SUM

DAYS_PER_WEEK = 7
STORE_MONTH_KEYS = ("store_name", "order_month")


def store_sales(orders: DataFrame) -> DataFrame:
    """Return completed orders with a non-null store name and order date."""
    return filter_completed_orders(orders).filter(
        F.isnotnull("store_name") & F.isnotnull("order_date")
    )


def most_frequent(value_col: str, count_col: str) -> Column:
    """Aggregate to the non-null ``value_col`` with the highest ``count_col``, breaking ties by ascending value."""
    return F.min_by(
        value_col,
        F.when(
            F.isnotnull(value_col),
            F.struct((-F.col(count_col)).alias("rarity"), value_col),
        ),
    )


def aggregate_by_store_and_month(df: DataFrame, *measures: Column) -> DataFrame:
    """Aggregate ``measures`` at four levels: ``store_month``, ``store``, ``month`` and ``all``."""
    level = F.lit(["store_month", "store", "month", "all"])[F.grouping_id().cast("int")]
    with_month = df.withColumn("order_month", month_of("order_date"))
    cube = with_month.cube(*STORE_MONTH_KEYS).agg(level.alias("level"), *measures)
    return cube.select("level", *(name for name in cube.columns if name != "level"))


def revenue_rollup(orders: DataFrame) -> DataFrame:
    """Aggregate the daily summary measures by store and month, with subtotals and a grand total."""
    # A cube over empty input returns no rows. An all-null row preserves the grand total without affecting any measure.
    placeholder_row = orders.sparkSession.range(0, 1, 1, 1).select()
    sales = filter_completed_orders(orders).unionByName(
        placeholder_row, allowMissingColumns=True
    )
    cube = aggregate_by_store_and_month(
        sales, *build_agg_exprs({**REVENUE_MEASURES, "total_orders": "COUNT(status)"})
    )
    return cube.filter((F.col("total_orders") > 0) | (F.col("level") == "all"))


def store_revenue_trend(orders: DataFrame) -> DataFrame:
    """Return each store's gap-filled daily revenue from first to last sale, with rolling and month-to-date totals."""
    daily_sales = (
        store_sales(orders)
        .groupBy("store_name", F.col("order_date").alias("sold_on"))
        .agg(F.count("*").alias("orders"), F.sum("gross_sales").alias("sales"))
    )
    next_sale_date = F.lead("sold_on").over(
        Window.partitionBy("store_name").orderBy("sold_on")
    )
    is_selling_day = F.col("order_date") == F.col("sold_on")
    gap_filled = (
        daily_sales.withColumn(
            "until", F.coalesce(F.date_sub(next_sale_date, 1), "sold_on")
        )
        .withColumn("order_date", F.explode(F.sequence("sold_on", "until")))
        .select(
            "store_name",
            "order_date",
            F.when(is_selling_day, F.col("orders")).otherwise(0).alias("total_orders"),
            F.coalesce(F.when(is_selling_day, F.col("sales")), F.lit(0))
            .cast(MONEY_SUM)
            .alias("revenue"),
        )
    )

    store_window = Window.partitionBy("store_name").orderBy("order_date")
    windows = {
        "revenue_7d": store_window.rowsBetween(1 - DAYS_PER_WEEK, 0),
        "previous_7d": store_window.rowsBetween(1 - 2 * DAYS_PER_WEEK, -DAYS_PER_WEEK),
        "month_to_date": Window.partitionBy(
            "store_name", month_of("order_date")
        ).orderBy("order_date"),
    }
    totals = {
        name: F.coalesce(F.sum("revenue").over(spec), F.lit(0)).cast(MONEY_SUM)
        for name, spec in windows.items()
    }
    revenue_delta = (F.col("revenue_7d") - F.col("previous_7d")).cast("double")
    week_change = F.try_divide(
        revenue_delta, F.col("previous_7d").cast("double")
    ).alias("week_change")
    return gap_filled.withColumns(totals).select(
        *gap_filled.columns, "revenue_7d", "previous_7d", week_change, "month_to_date"
    )


def brand_sales(line_items: DataFrame) -> DataFrame:
    """Aggregate orders, units and revenue by category and brand, with revenue share and rank within the category."""
    brand_totals = line_items.groupBy("category", "brand").agg(
        F.count_distinct("order_id").alias("order_count"),
        F.count_distinct("product_name").alias("product_count"),
        F.sum("qty").alias("units_sold"),
        money_sum("item_total").alias("total_revenue"),
    )
    by_revenue = OrderedGroups.of(
        brand_totals, ["category"], [F.desc_nulls_last("total_revenue")]
    )
    category_totals = by_revenue.rows.groupBy("category").agg(
        F.sum("total_revenue").cast("double").alias("whole")
    )
    return join_group_summaries(
        by_revenue.with_rank("rank").rows, category_totals, ["category"]
    ).select(
        *brand_totals.columns,
        F.try_divide(F.col("total_revenue").cast("double"), "whole").alias(
            "category_share"
        ),
        F.col("rank").cast("int").alias("revenue_rank"),
    )


def top_products_per_store(
    line_items: DataFrame, orders: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` products by revenue for each store and month.

    Spark also applies the rank limit before the shuffle, so no single task receives all rows of a large store.
    """
    store_orders = store_sales(orders).select(
        "order_id", "store_name", month_of("order_date").alias("order_month")
    )
    product_totals = (
        line_items.filter(F.isnotnull("product_name") & F.isnotnull("item_total"))
        .join(store_orders, "order_id")
        .groupBy(*STORE_MONTH_KEYS, "product_name")
        .agg(
            money_sum("item_total").alias("revenue"),
            F.sum("qty").alias("units_sold"),
            F.count_distinct("order_id").alias("order_count"),
        )
    )
    position = F.row_number().over(
        Window.partitionBy(*STORE_MONTH_KEYS).orderBy(F.desc("revenue"), "product_name")
    )
    return product_totals.select(
        *STORE_MONTH_KEYS,
        position.alias("position"),
        "product_name",
        "revenue",
        "units_sold",
        "order_count",
    ).filter(F.col("position") <= top_n)


def fulfillment_outcomes(orders: DataFrame) -> DataFrame:
    """Aggregate orders by store, order type, fulfillment status and dispatch status, with the most frequent reason."""
    channel_keys = ["store_name", "order_type"]
    outcome_keys = [*channel_keys, "fulfillment_status", "dispatch_status"]
    reason = F.coalesce(
        null_if_empty("dispatch_status_reason"),
        null_if_empty("fulfillment_status_reason"),
    )
    outcome_totals = (
        orders.withColumn("reason", reason)
        .groupBy(*outcome_keys, "reason")
        .agg(F.count("*").alias("orders"), F.sum("gross_sales").alias("sales"))
        .groupBy(*outcome_keys)
        .agg(
            F.sum("orders").alias("order_count"),
            money_sum("sales").alias("gross_sales"),
            most_frequent("reason", "orders").alias("top_reason"),
        )
    )
    channel_totals = orders.groupBy(*channel_keys).agg(F.count("*").alias("all_orders"))
    share = (F.col("order_count") / F.col("all_orders")).alias("order_share")
    return join_group_summaries(outcome_totals, channel_totals, channel_keys).select(
        *outcome_keys, "order_count", "gross_sales", share, "top_reason"
    )


def product_price_history(line_items: DataFrame, orders: DataFrame) -> DataFrame:
    """Return each product's constant-price periods, using the most frequent line item price as the daily price."""
    priced_items = items_with_order_date(line_items, orders).filter(
        F.isnotnull("product_name")
        & F.isnotnull("order_date")
        & (F.col("unit_price") > 0)
    )
    daily_prices = (
        priced_items.groupBy("product_name", "order_date", "unit_price")
        .count()
        .groupBy("product_name", "order_date")
        .agg(F.max(F.struct("count", "unit_price"))["unit_price"].alias("unit_price"))
    )
    product_window = Window.partitionBy("product_name").orderBy("order_date")
    is_price_change = ~F.col("unit_price").eqNullSafe(F.col("price_before"))
    return (
        daily_prices.withColumn(
            "price_before", F.lag("unit_price").over(product_window)
        )
        .withColumn("period", F.count_if(is_price_change).over(product_window))
        .groupBy("product_name", "period")
        .agg(
            F.min("order_date").alias("first_day"),
            F.max("order_date").alias("last_day"),
            F.min("unit_price").alias("unit_price"),
            F.count("*").cast("int").alias("selling_days"),
            F.min_by("price_before", "order_date").alias("previous_price"),
        )
        .drop("period")
    )
