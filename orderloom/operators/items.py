"""Clean item rows from captured pages or from the field collector."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions import displayed
from orderloom.functions.text import empty_if_null, null_if_empty, trim_whitespace

ITEM_POSITION = ("run_id", "seq", "item_pos")


def cleaned_fields(get_field: Callable[[str], Column]) -> list[Column]:
    """Return the seven typed line item columns. ``get_field`` looks up raw text by name, such as ``price_text``."""
    return [
        empty_if_null(trim_whitespace(get_field("name_text"))).alias("product_name"),
        displayed.brand(get_field("brand_text")).alias("brand"),
        empty_if_null(trim_whitespace(get_field("category_text"))).alias("category"),
        null_if_empty(trim_whitespace(get_field("weight_text"))).alias("weight"),
        displayed.money(get_field("price_text")).alias("unit_price"),
        displayed.quantity(get_field("qty_text")).alias("qty"),
        displayed.money(get_field("total_text")).alias("item_total"),
    ]


def clean_items(sightings: DataFrame) -> DataFrame:
    """Convert item sightings to typed line items, dropping rows without a product name but keeping duplicates."""
    cleaned_df = sightings.select(
        *ITEM_POSITION, "order_uuid", "order_id", *cleaned_fields(F.col), "seen_at"
    )
    return cleaned_df.filter(F.col("product_name") != "")


def is_out_of_range() -> Column:
    """Check whether a cleaned line item's price, quantity or total overflowed its column type."""
    return F.isnull("unit_price") | F.isnull("qty") | F.isnull("item_total")


def clean_money_columns(sightings: DataFrame) -> DataFrame:
    """Parse each item's price and total as monetary amounts. The total comes from the source and is never computed."""
    amounts = sightings.select(
        *ITEM_POSITION,
        displayed.money(F.col("price_text")).alias("unit_price"),
        displayed.money(F.col("total_text")).alias("item_total"),
    )
    return amounts.distinct().withColumn(
        "out_of_range", F.isnull("unit_price") | F.isnull("item_total")
    )


def clean_quantities(sightings: DataFrame) -> DataFrame:
    """Parse each item's quantity and flag whether it defaulted to 1."""
    qty_text = F.col("qty_text")
    return sightings.select(
        *ITEM_POSITION,
        displayed.quantity(qty_text).alias("qty"),
        (~displayed.is_non_zero_integer(qty_text)).alias("defaulted"),
    ).distinct()


def clean_item_attributes(sightings: DataFrame) -> DataFrame:
    """Return each named item's cleaned product name, brand, category and weight."""
    attributes = ("product_name", "brand", "category", "weight")
    return clean_items(sightings).select(*ITEM_POSITION, *attributes).distinct()
