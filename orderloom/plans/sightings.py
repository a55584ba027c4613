"""Queries over the field collector's sightings, which contain displayed field values but no raw pages."""

from pyspark.sql import DataFrame, SparkSession

from orderloom.operators import contacts, items, orders, runs
from orderloom.schemas import CONTACTS, ITEM_SIGHTINGS, ORDER_SIGHTINGS
from orderloom.sources.tables import read_table, read_tables


def read_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    return contacts.successful_visits(read_table(spark, data_dir, ORDER_SIGHTINGS))


def clean_money_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse displayed prices and totals as decimal amounts."""
    return items.clean_money_columns(read_table(spark, data_dir, ITEM_SIGHTINGS))


def clean_quantities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse displayed quantities as integers, defaulting to 1."""
    return items.clean_quantities(read_table(spark, data_dir, ITEM_SIGHTINGS))


def clean_item_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned product name, brand, category and weight of each item that has a name."""
    return items.clean_item_attributes(read_table(spark, data_dir, ITEM_SIGHTINGS))


def drop_keyless_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the successful sightings that have both keys required for a merge: order number and UUID."""
    return orders.extract_order_keys(read_visits(spark, data_dir)).distinct()


def known_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the IDs of customers who have a stored email and need no further enrichment."""
    return contacts.known_customers(read_table(spark, data_dir, CONTACTS))


def unknown_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sightings of customers who still need enrichment."""
    return contacts.unknown_customers(
        read_visits(spark, data_dir), read_table(spark, data_dir, CONTACTS)
    )


def first_customer_sighting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sightings to write: the first per customer and run, until one provides an email."""
    return contacts.first_customer_sighting(
        read_visits(spark, data_dir), read_table(spark, data_dir, CONTACTS)
    )


def run_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the counters and failure flag for each field collector run."""
    return runs.run_stats(
        *read_tables(spark, data_dir, ORDER_SIGHTINGS, ITEM_SIGHTINGS, CONTACTS)
    )


def run_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each collector run's visit failure rate and whether that rate marks the run as failed."""
    return runs.run_health(read_table(spark, data_dir, ORDER_SIGHTINGS))
