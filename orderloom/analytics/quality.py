"""Data quality checks for the three stored tables, which have no foreign keys and come from different sources."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.analytics.reports import money_sum
from orderloom.operators.joins import join_group_summaries
from orderloom.schemas import MONEY_SUM


def order_total_reconciliation(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Reconcile each order's item total and quantity against its lines, reporting the result in ``verdict``."""
    line_totals = (
        lines.filter(F.isnotnull("order_id"))
        .groupBy("order_id")
        .agg(
            F.count("*").alias("lines"),
            money_sum("item_total").alias("lines_total"),
            F.sum("qty").alias("lines_qty"),
        )
    )
    amount_diff = (F.col("lines_total") - F.col("order_items_total")).cast(MONEY_SUM)
    qty_diff = F.col("lines_qty") - F.col("item_quantity")
    verdict = (
        F.when(F.isnull("id"), "no_order")
        .when(F.isnull("lines"), "no_lines")
        .when(amount_diff.isNull() | qty_diff.isNull(), "unknown")
        .when((amount_diff == 0) & (qty_diff == 0), "match")
        .otherwise("mismatch")
    )
    return orders.join(line_totals, "order_id", "full").select(
        "order_id",
        "order_items_total",
        "item_quantity",
        F.coalesce("lines", F.lit(0)).alias("line_count"),
        "lines_total",
        "lines_qty",
        amount_diff.alias("difference"),
        verdict.alias("verdict"),
    )


def superseded_order_lines(lines: DataFrame) -> DataFrame:
    """Return lines superseded by a later write of the same order and product, with the current ID and quantity."""
    item_keys = ["order_uuid", "product_name"]
    synced_lines = lines.dropna(subset=[*item_keys, "synced_at"])
    updated_items = (
        synced_lines.groupBy(*item_keys)
        .agg(
            F.max(F.struct("synced_at", "id", "qty")).alias("current"),
            F.min("synced_at").alias("first_write"),
        )
        .filter(F.col("first_write") < F.col("current.synced_at"))
    )
    return (
        join_group_summaries(synced_lines, updated_items, item_keys, "inner")
        .filter(F.col("synced_at") < F.col("current.synced_at"))
        .selectExpr(
            "id",
            *item_keys,
            "qty",
            "item_total",
            "current.id AS current_id",
            "current.qty AS current_qty"
        )
    )


def _summarize_checks(groups: DataFrame, **checks: tuple[Column, Column]) -> DataFrame:
    """Return one summary row per check. Each check is a (row count, violation condition) pair evaluated per group."""

    def sum_or_zero(row_count: Column) -> Column:
        return F.coalesce(F.sum(row_count), F.lit(0))

    results = [
        F.struct(
            F.lit(name).alias("check_name"),
            sum_or_zero(row_count).alias("checked"),
            sum_or_zero(F.when(is_violation, row_count)).alias("violations"),
        )
        for name, (row_count, is_violation) in checks.items()
    ]
    return groups.agg(F.array(*results).alias("results")).select(F.inline("results"))


def integrity_audit(
    orders: DataFrame, contacts: DataFrame, lines: DataFrame
) -> DataFrame:
    """Run seven referential integrity, uniqueness and completeness checks, counting rows per key before joining."""

    def count_by_key(df: DataFrame, alias: str, *keys: str | Column) -> DataFrame:
        return df.groupBy(*keys).agg(F.count("*").alias(alias))

    order_count = F.col("orders")
    contact_count = F.col("contacts")
    line_count = F.col("lines")
    orders_per_customer = count_by_key(
        orders.dropna(subset="customer_id"), "orders", "customer_id"
    )
    customer_checks = _summarize_checks(
        orders_per_customer.join(
            count_by_key(contacts, "contacts", "customer_id"), "customer_id", "full"
        ),
        order_without_contact=(order_count, contact_count.isNull()),
        contact_without_orders=(contact_count, order_count.isNull()),
    )
    uuid_checks = _summarize_checks(
        count_by_key(orders.dropna(subset="order_uuid"), "orders", "order_uuid"),
        shared_order_uuid=(order_count, order_count > 1),
    )
    order_checks = _summarize_checks(
        orders.join(count_by_key(lines, "lines", "order_id"), "order_id", "left"),
        order_without_lines=(F.lit(1), line_count.isNull()),
        order_without_date=(F.lit(1), F.isnull("order_date")),
    )
    uuids_differ = F.col("line_uuid") != F.col("order_uuid")
    line_checks = _summarize_checks(
        count_by_key(
            lines, "lines", "order_id", F.col("order_uuid").alias("line_uuid")
        ).join(orders, "order_id", "left"),
        line_without_order=(line_count, F.isnull("id")),
        line_uuid_mismatch=(F.when(uuids_differ.isNotNull(), line_count), uuids_differ),
    )
    return customer_checks.union(uuid_checks).union(order_checks).union(line_checks)
