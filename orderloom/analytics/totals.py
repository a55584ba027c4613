"""Control totals for reconciling two copies of the stored tables."""

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.analytics.reports import money_sum
from orderloom.functions.dates import month_of, utc_date
from orderloom.schemas import CONTACTS, LINES, MONEY_SUM, ORDERS, SCHEMAS

_AMOUNT_COLUMNS = {ORDERS: "gross_sales", LINES: "item_total"}
_PAGE_SOURCED_COLUMNS = {ORDERS: "order_uuid", CONTACTS: "email", LINES: "order_id"}


def _aggregate_totals(
    tables: Mapping[str, DataFrame],
    period: Column,
    build_measures: Callable[[str], list[Column]],
) -> DataFrame:
    def aggregate_table(name: str) -> DataFrame:
        amount = (
            money_sum(_AMOUNT_COLUMNS[name])
            if name in _AMOUNT_COLUMNS
            else F.lit(None).cast(MONEY_SUM)
        )
        grouped = tables[name].groupBy(F.lit(name).alias("table_name"), period)
        return grouped.agg(
            F.count("*").alias("row_count"),
            *build_measures(name),
            amount.alias("amount"),
        )

    return reduce(DataFrame.union, map(aggregate_table, tables))


def totals_by_sync_day(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count, non-null count of the page-sourced column and total amount per table and last sync day."""
    sync_day = utc_date("synced_at").alias("sync_day")
    return _aggregate_totals(
        tables,
        sync_day,
        lambda name: [F.count(_PAGE_SOURCED_COLUMNS[name]).alias("filled_count")],
    )


def totals_by_sync_month(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count, id range, null cell count and total amount per table and last sync month."""

    def build_measures(name: str) -> list[Column]:
        null_count_sql = " + ".join(
            f"int({column} IS NULL)" for column in SCHEMAS[name].names
        )
        return [
            F.min("id").alias("min_id"),
            F.max("id").alias("max_id"),
            F.expr(f"sum({null_count_sql}) AS null_cells"),
        ]

    return _aggregate_totals(
        tables, month_of(utc_date("synced_at")).alias("sync_month"), build_measures
    )
