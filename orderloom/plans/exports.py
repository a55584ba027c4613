"""Validate and load CSV order exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.concurrency import run_concurrently
from orderloom.operators import exports
from orderloom.operators.groups import add_missing
from orderloom.operators.merge import Upsert
from orderloom.operators.orders import ORDER_POLICY
from orderloom.schemas import EXPORTS, LONG, ORDERS, schema_of
from orderloom.scratch import checkpoint, materialize
from orderloom.sources.tables import read_documents
from orderloom.sources.warehouse import Publication, Version, open_warehouse

EXPORT_LEDGER = "export_ledger"
REFUSED_FILES = "refused_files"


def write_exports(draft: Publication, files: DataFrame) -> DataFrame:
    """Upsert the valid ``files`` into the order table, quarantine the rest, and return the new ledger entries.

    Files whose ``file_id`` is already in the ledger are skipped.
    """
    files = files.join(
        _read_ledger_ids(draft, near=files.select("file_id")), "file_id", "left_anti"
    )
    parsed_exports = materialize(exports.parse_exports(files))
    validation_results = exports.validate_files(parsed_exports)
    upsert = Upsert.of(
        exports.build_export_changes(parsed_exports, validation_results), ORDER_POLICY
    )
    existing_orders = draft.read(ORDERS, near=upsert.keys)

    def write_ledger() -> DataFrame:
        ledger = checkpoint(
            exports.export_ledger(validation_results, upsert, existing_orders)
        )
        add_missing(draft, EXPORT_LEDGER, ledger, ["file_id"])
        return ledger

    ledger_entries, *_ = run_concurrently(
        draft.spark,
        write_ledger,
        lambda: draft.append(
            REFUSED_FILES, exports.refused_files(files, validation_results)
        ),
        lambda: upsert.write(draft),
    )
    return ledger_entries


def _read_ledger_ids(version: Version, near: DataFrame | None = None) -> DataFrame:
    return version.read(EXPORT_LEDGER, schema_of(file_id=LONG), near).select("file_id")


def get_max_file_id(version: Version) -> int:
    """Return the highest ``file_id`` in the ledger, or 0 before the first load."""
    return _read_ledger_ids(version).agg(F.max("file_id")).first()[0] or 0


def validate_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each export file, reporting the reason for any rejection."""
    return exports.validate_files(
        exports.parse_exports(read_documents(spark, data_dir, EXPORTS))
    )


def load_order_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all readable exports into records of 29 typed columns, listing the fields that cannot be stored."""
    return exports.extract_export_records(
        exports.parse_exports(read_documents(spark, data_dir, EXPORTS))
    )


def bulk_load_orders(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Load each export file into the order table atomically, and return that table."""
    with open_warehouse(spark, root, data_dir, ORDERS).publication() as draft:
        write_exports(draft, read_documents(spark, data_dir, EXPORTS))
    return draft.read(ORDERS)
