"""The three standard reports, as DataFrames and as SQL view definitions built from the same measures."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.operators.joins import join_salted
from orderloom.operators.sequences import with_global_row_number
from orderloom.schemas import CONTACTS, LINES, MONEY_SUM, ORDERS, SCHEMAS

IS_COMPLETE = "status = 'Complete'"
PRODUCT_KEYS = ("product_name", "brand", "category", "weight")
STORE_DAY_KEYS = ("order_date", "store_name")


def _sum_sql(amount: str) -> str:
    return f"CAST(SUM({amount}) AS DECIMAL(20, 2))"


def _avg_sql(amount: str) -> str:
    # AVG of a decimal keeps only six decimal places, so multiply the exact sum by 1E0 to divide as a double.
    return f"SUM({amount}) * 1E0 / NULLIF(COUNT({amount}), 0)"


REVENUE_MEASURES = {
    "total_orders": "COUNT(*)",
    "gross_revenue": _sum_sql("gross_sales"),
    "items_revenue": _sum_sql("order_items_total"),
    "total_tax": _sum_sql("excise_tax + sales_tax"),
    "total_discounts": _sum_sql("discount_total"),
    "avg_order_value": _avg_sql("gross_sales"),
}

PRODUCT_MEASURES = {
    "order_count": "COUNT(DISTINCT order_id)",
    "units_sold": "SUM(CAST(qty AS BIGINT))",
    "total_revenue": _sum_sql("item_total"),
    "avg_unit_price": _avg_sql("unit_price"),
    "first_sold": "MIN(order_date)",
    "last_sold": "MAX(order_date)",
}

# Sort keys per report: the first is descending with nulls first, the rest are ascending tie-breakers with nulls last.
REPORT_SORT_KEYS = {
    "orders_enriched": ("order_date", "order_id"),
    "daily_summary": STORE_DAY_KEYS,
    "product_sales": ("total_revenue", *PRODUCT_KEYS),
}


def build_agg_exprs(measures: Mapping[str, str]) -> list[Column]:
    return [F.expr(expr).alias(name) for name, expr in measures.items()]


def money_sum(amount: Column | str) -> Column:
    return F.sum(amount).cast(MONEY_SUM)


def filter_completed_orders(orders: DataFrame) -> DataFrame:
    """Return the orders that count toward revenue. The status must match ``Complete`` exactly."""
    return orders.filter(IS_COMPLETE)


def get_latest_contacts(contacts: DataFrame) -> DataFrame:
    """Return each customer's email and phone from the contact row with the highest ID, even if they are null."""
    latest = F.max_by(F.struct("email", "phone"), "id").alias("newest")
    return contacts.groupBy("customer_id").agg(latest).select("customer_id", "newest.*")


def orders_enriched(orders: DataFrame, contacts: DataFrame) -> DataFrame:
    """Return one row per order, enriched with the email and phone from the customer's latest contact row."""
    latest_contacts = get_latest_contacts(contacts)
    return join_salted(orders, latest_contacts, "customer_id", ["id"]).select(
        *orders.columns, "email", "phone"
    )


def daily_summary(orders: DataFrame) -> DataFrame:
    """Summarize completed orders by day and store. Orders where either tax is null are excluded from ``total_tax``."""
    return (
        filter_completed_orders(orders)
        .groupBy(*STORE_DAY_KEYS)
        .agg(*build_agg_exprs(REVENUE_MEASURES))
    )


def items_with_order_date(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Add ``order_date`` to each line, or null if there is no matching order."""
    order_dates = orders.select("order_id", "order_date")
    return lines.join(order_dates, "order_id", "left").select(
        *lines.columns, "order_date"
    )


def product_sales(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute order count, units, revenue, average price and first and last sale per product, across all statuses."""
    return (
        items_with_order_date(lines, orders)
        .groupBy(*PRODUCT_KEYS)
        .agg(*build_agg_exprs(PRODUCT_MEASURES))
    )


def order_overview(
    orders: DataFrame, contacts: DataFrame, lines: DataFrame
) -> DataFrame:
    """Return one summary row per order with its current state, customer contact details and line totals."""
    cols = (
        "order_id",
        "order_uuid",
        "order_date",
        "store_name",
        "status",
        "gross_sales",
        "email",
        "phone",
    )
    totals = lines.groupBy("order_id").agg(
        F.count("*").alias("line_count"), money_sum("item_total").alias("lines_total")
    )
    return (
        orders_enriched(orders, contacts)
        .select(*cols)
        .join(totals, "order_id", "left")
        .fillna(0, ["line_count"])
    )


def sort_report(name: str, report: DataFrame) -> DataFrame:
    """Sort ``report`` by the sort keys for ``name`` and add a 1-based ``position`` column."""
    first_key, *tie_breakers = REPORT_SORT_KEYS[name]
    return with_global_row_number(
        report,
        [F.desc_nulls_first(first_key), *map(F.asc_nulls_last, tie_breakers)],
        "position",
    )


def build_view_definitions(
    table_names: Mapping[str, str] | None = None,
) -> dict[str, str]:
    """Build the standard SQL for each report view. ``table_names`` optionally overrides the source table names."""

    def build_agg_sql(
        keys: tuple[str, ...], measures: Mapping[str, str], source: str
    ) -> str:
        columns = ", ".join(
            [*keys, *(f"{expr} AS {name}" for name, expr in measures.items())]
        )
        return f"SELECT {columns} FROM {source} GROUP BY {', '.join(keys)}"

    orders, contacts, lines = (
        table_names[table] if table_names else table
        for table in (ORDERS, CONTACTS, LINES)
    )
    order_columns = ", ".join(f"o.{name}" for name in SCHEMAS[ORDERS].names)
    latest_contacts_sql = (
        f"SELECT k.customer_id, email, phone FROM {contacts} k "
        f"JOIN (SELECT customer_id, MAX(id) AS id FROM {contacts} GROUP BY customer_id) newest "
        "ON newest.customer_id = k.customer_id AND newest.id = k.id"
    )
    return {
        "orders_enriched": (
            f"SELECT {order_columns}, email, phone "
            f"FROM {orders} o LEFT JOIN ({latest_contacts_sql}) c ON c.customer_id = o.customer_id"
        ),
        "daily_summary": build_agg_sql(
            STORE_DAY_KEYS, REVENUE_MEASURES, f"{orders} WHERE {IS_COMPLETE}"
        ),
        "product_sales": build_agg_sql(
            PRODUCT_KEYS,
            PRODUCT_MEASURES,
            f"{lines} LEFT JOIN {orders} USING (order_id)",
        ),
    }
