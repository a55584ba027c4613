"""Jobs that merge one feed into one warehouse table.

Each job writes to the warehouse at ``root``, or to a new one in the shared directory, and returns the updated table.
If the warehouse does not have the table yet, it is seeded from the data directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.operators import orders
from orderloom.operators.groups import replace_groups
from orderloom.operators.items import clean_items
from orderloom.operators.merge import Upsert
from orderloom.plans.ingest import write_contacts, write_lines, write_orders
from orderloom.plans.sightings import read_visits
from orderloom.schemas import CONTACTS, ITEM_SIGHTINGS, LINES, ORDERS, RECORDS
from orderloom.scratch import materialize
from orderloom.sources.tables import read_table, read_tables
from orderloom.sources.warehouse import open_warehouse


def upsert_orders(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Upsert order records: insert new orders, and update only the mutable columns of existing ones."""
    with open_warehouse(spark, root, data_dir, ORDERS).publication() as draft:
        write_orders(draft, read_table(spark, data_dir, RECORDS))
    return draft.read(ORDERS)


def upsert_order_keys(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Attach scraped UUIDs to order numbers, inserting a stub for each order that is not in the table yet."""
    with open_warehouse(spark, root, data_dir, ORDERS).publication() as draft:
        changes = orders.build_key_changes(
            read_visits(spark, data_dir), orders.KEY_POLICY
        )
        Upsert.of(changes, orders.KEY_POLICY).write(draft)
    return draft.read(ORDERS)


def upsert_customers(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Upsert all scraped contacts, keeping the latest non-null value of each field."""
    with open_warehouse(spark, root, data_dir, CONTACTS).publication() as draft:
        write_contacts(draft, read_visits(spark, data_dir))
    return draft.read(CONTACTS)


def upsert_order_items(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Clean scraped items and upsert them into the line table, keyed on order UUID, product and quantity."""
    with open_warehouse(spark, root, data_dir, LINES).publication() as draft:
        write_lines(
            draft, materialize(clean_items(read_table(spark, data_dir, ITEM_SIGHTINGS)))
        )
    return draft.read(LINES)


def repair_stub_orders(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Populate the insert-only columns of stub orders, which upserts never update, and return the former stubs."""
    with open_warehouse(spark, root, data_dir, ORDERS).publication() as draft:
        orders_df = orders.repair_stubs(
            draft.read(ORDERS), read_table(spark, data_dir, RECORDS)
        )
        stubs = draft.replace("stub_repairs", orders_df.filter(F.isnotnull("repaired")))
        repaired_orders = stubs.filter("repaired").drop("repaired")
        replace_groups(
            draft, ORDERS, repaired_orders.select("order_id"), repaired_orders
        )
    return stubs


def stamp_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the surrogate id and sync time that merging the records assigns to each order. Nothing is published."""
    return orders.assign_ids_and_sync_times(
        *read_tables(spark, data_dir, ORDERS, RECORDS)
    )


def order_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inserts, updates and ignored incoming values from merging the records. Nothing is published."""
    return orders.order_change_feed(*read_tables(spark, data_dir, ORDERS, RECORDS))


def attach_raw_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validated and normalised JSON payload of each order record."""
    return orders.attach_raw_payload(read_table(spark, data_dir, RECORDS))
