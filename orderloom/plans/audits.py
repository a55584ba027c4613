"""Collection monitoring and data quality queries."""

from pyspark.sql import DataFrame, SparkSession

from orderloom.analytics import history, identity, monitoring, names, quality
from orderloom.schemas import (
    CAPTURES,
    CONTACTS,
    ITEM_SIGHTINGS,
    LINES,
    ORDERS,
    RECORDS,
    RUNS,
)
from orderloom.sources.tables import read_documents, read_table, read_tables


def order_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each order's status history, which the merged table overwrites."""
    return history.order_status_history(read_table(spark, data_dir, RECORDS))


def late_order_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how long after the order date changes arrive, to check that the lookback window is long enough."""
    return history.late_order_changes(*read_tables(spark, data_dir, RECORDS, ORDERS))


def recapture_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each order's line items between consecutive runs that captured it."""
    return history.recapture_changes(read_table(spark, data_dir, ITEM_SIGHTINGS))


def run_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each account's date ranges that no run covered, for planning backfills."""
    return monitoring.run_coverage_gaps(*read_tables(spark, data_dir, RUNS, CAPTURES))


def extraction_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each field's daily extraction rate on detail pages, to detect layout changes that break a selector."""
    return monitoring.extraction_drift(read_documents(spark, data_dir, CAPTURES))


def markup_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the class names and test ids on detail pages and on those without items, to help find new selectors."""
    return monitoring.markup_profile(read_documents(spark, data_dir, CAPTURES))


def order_total_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each order's item total and quantity with its lines."""
    return quality.order_total_reconciliation(
        *read_tables(spark, data_dir, ORDERS, LINES)
    )


def superseded_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stale order lines that were superseded by a quantity change and inflate product sales."""
    return quality.superseded_order_lines(read_table(spark, data_dir, LINES))


def integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count key and referential integrity violations across the order, contact and line tables."""
    return quality.integrity_audit(
        *read_tables(spark, data_dir, ORDERS, CONTACTS, LINES)
    )


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customer accounts linked by a shared email or phone, directly or transitively."""
    return identity.customer_identity_clusters(read_table(spark, data_dir, CONTACTS))


def similar_product_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate names that probably refer to one product and split its row in the product report."""
    return names.similar_product_names(read_table(spark, data_dir, LINES))
