"""Standalone queries for each step from captured pages to a run's extracted fields."""

from pyspark.sql import DataFrame, SparkSession

from orderloom.concurrency import run_concurrently
from orderloom.operators import pages, runs, worklist
from orderloom.plans.ingest import FAILED_PAGES, read_good_pages
from orderloom.schemas import CAPTURES, RUNS
from orderloom.scratch import checkpoint
from orderloom.sources.tables import read_documents, read_table, read_tables
from orderloom.sources.warehouse import open_warehouse

GOOD_PAGES = "good_pages"


def _read_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_documents(spark, data_dir, CAPTURES)


def _load_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    return worklist.build_worklist(*read_tables(spark, data_dir, RUNS, CAPTURES))


def scan_page_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a capture manifest: which order each capture shows, whether it loaded, and which attempt is used."""
    return pages.capture_manifest(read_table(spark, data_dir, CAPTURES))


def resolve_run_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each run's date window and order cap from its rolling or backfill settings."""
    return runs.resolve_run_windows(read_table(spark, data_dir, RUNS))


def extract_order_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the order links from every list page, numbered in document order."""
    return worklist.order_links(worklist.list_pages(_read_captures(spark, data_dir)))


def distinct_order_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate each run's linked order UUIDs and rank them by first occurrence."""
    return worklist.distinct_order_links(
        worklist.list_pages(_read_captures(spark, data_dir))
    )


def list_page_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pagination log: the number of new orders on each list page, with a running total per run."""
    return worklist.list_page_audit(
        worklist.list_pages(_read_captures(spark, data_dir))
    )


def filter_date_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listed orders that fall in their run's date window or have a null date."""
    return worklist.filter_date_window(_load_worklist(spark, data_dir))


def cap_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's numbered worklist, limited to its order cap."""
    return worklist.cap_orders(_load_worklist(spark, data_dir))


def split_failed_pages(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write each run's good and failed pages to separate tables, and return both with their outcomes."""
    outcomes = checkpoint(worklist.page_outcomes(_load_worklist(spark, data_dir)))
    with open_warehouse(spark, root, data_dir).publication() as draft:
        good_pages, failed_pages = run_concurrently(
            spark,
            lambda: draft.replace(GOOD_PAGES, worklist.filter_good_pages(outcomes)),
            lambda: draft.replace(FAILED_PAGES, worklist.failed_pages(outcomes)),
        )
    return good_pages.union(failed_pages)


def retry_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the linked orders that were never read successfully, with the reason, for the next capture to retry."""
    return worklist.retry_worklist(_load_worklist(spark, data_dir))


def extract_page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the heading, customer name and body text from every detail page."""
    return pages.extract_page_text(_read_captures(spark, data_dir))


def extract_order_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the order number from each detail page's first heading."""
    return pages.extract_order_number(_read_captures(spark, data_dir))


def extract_customer_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the customer's name from each detail page, or an empty string if it is missing."""
    return pages.extract_customer_name(_read_captures(spark, data_dir))


def extract_phone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the customer's phone number and its source (link or text) from each detail page."""
    return pages.extract_phone(_read_captures(spark, data_dir))


def extract_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the customer's email and its source (link or text) from each detail page."""
    return pages.extract_email(_read_captures(spark, data_dir))


def extract_customer_id(
    spark: SparkSession, data_dir: str, id_label: str = pages.DEFAULT_ID_LABEL
) -> DataFrame:
    """Extract the marketplace's customer id from each detail page, locating it by ``id_label``."""
    return pages.extract_customer_id(_read_captures(spark, data_dir), id_label)


def extract_line_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the product rows of every detail page into typed line items."""
    return pages.extract_line_items(_read_captures(spark, data_dir))


def extract_order_details(
    spark: SparkSession, data_dir: str, id_label: str = pages.DEFAULT_ID_LABEL
) -> DataFrame:
    """Parse every detail page into one nested record of order keys, customer and line items."""
    return pages.extract_order_details(_read_captures(spark, data_dir), id_label)


def extraction_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a per-order audit log of the fields extracted from each page that a run processed."""
    return worklist.extraction_audit(
        read_good_pages(spark, data_dir, ["order_id", "customer", "item_count"])
    )
