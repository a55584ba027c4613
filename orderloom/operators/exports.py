"""Validate CSV order exports and parse them into typed order records using only Spark expressions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions import csv_text
from orderloom.functions.arrays import matching_condition_names
from orderloom.functions.json_text import is_json
from orderloom.operators.joins import join_group_summaries
from orderloom.operators.merge import Upsert, as_changes
from orderloom.operators.orders import ORDER_POLICY
from orderloom.schemas import ORDER_COLUMNS, TEXT

# The order columns that an export may omit.
OPTIONAL_COLUMNS = (
    "order_uuid",
    "discount_code",
    "customer_notes",
    "last_order_note",
    "last_delivery_note",
    "fulfillment_status",
    "fulfillment_status_reason",
    "dispatch_status",
    "dispatch_status_reason",
    "raw_data",
)
REQUIRED_COLUMNS = sorted(set(ORDER_COLUMNS) - set(OPTIONAL_COLUMNS))

OK = "ok"

_FILE_METADATA_COLUMNS = (
    "file_id",
    "received_at",
    "fault",
    "missing_columns",
    "record_count",
)


def _split_files(files: DataFrame) -> DataFrame:
    """Return each file's metadata, its data ``lines``, and the header indexes (``places``) of the order columns."""
    text = F.col("text")
    lines = F.col("lines")
    header = F.col("header")
    split_df = (
        files.withColumn("text", csv_text.strip_bom(F.col("csv_text")))
        .withColumn("lines", csv_text.split_lines(text))
        .withColumn("header", csv_text.split_cells(F.get(lines, 0)))
    )
    num_columns = F.array_size(header)
    has_valid_header = (num_columns > 0) & (
        F.array_size(F.array_distinct(header)) == num_columns
    )
    is_parseable = F.when(has_valid_header, csv_text.is_well_formed(text, num_columns))
    missing = F.col("missing_columns")
    file_error = (
        F.when(header.isNull(), "empty")
        .when(missing.isNull(), "malformed")
        .when(F.size(missing) > 0, "missing_columns")
    )
    return split_df.withColumn(
        "missing_columns",
        F.when(is_parseable, F.array_except(F.lit(REQUIRED_COLUMNS), header)),
    ).select(
        "file_id",
        "received_at",
        file_error.alias("fault"),
        "missing_columns",
        F.when(missing.isNotNull(), F.size(lines).cast("long") - 1).alias(
            "record_count"
        ),
        F.when(file_error.isNull(), F.slice(lines, 2, F.size(lines))).alias("lines"),
        F.transform(
            F.lit(list(ORDER_COLUMNS)), lambda name: F.array_position(header, name) - 1
        ).alias("places"),
    )


def parse_exports(files: DataFrame) -> DataFrame:
    """Return one typed row per record of each parseable file, with its ``bad_columns`` and file metadata.

    A file without records is represented by one row whose ``row_no`` is null, so that a single pass serves
    both :func:`validate_files` and :func:`extract_export_records`.
    """
    lines_df = _split_files(files).select(
        *_FILE_METADATA_COLUMNS,
        "places",
        F.posexplode_outer("lines").alias("pos", "line"),
    )
    raw_df = lines_df.withColumn(
        "cells", csv_text.split_cells(F.col("line"))
    ).selectExpr(
        *_FILE_METADATA_COLUMNS,
        "bigint(pos) + 1 AS row_no",
        *(
            f"nullif(get(cells, int(places[{index}])), '') AS {name}"
            for index, name in enumerate(ORDER_COLUMNS)
        ),
    )

    typed_columns = {
        name: csv_text.parse_cell(F.col(name), dtype)
        for name, dtype in ORDER_COLUMNS.items()
        if dtype != TEXT
    }
    typed_columns["raw_data"] = F.when(is_json(F.col("raw_data")), F.col("raw_data"))
    invalid_conditions = {
        name: f"{name} IS NOT NULL AND typed_{name} IS NULL" for name in typed_columns
    }
    return raw_df.withColumns(
        {f"typed_{name}": expr for name, expr in typed_columns.items()}
    ).select(
        *_FILE_METADATA_COLUMNS,
        "row_no",
        *(
            F.col(f"typed_{name}").alias(name) if name in typed_columns else name
            for name in ORDER_COLUMNS
        ),
        matching_condition_names(
            {**invalid_conditions, "order_id": "order_id IS NULL"}
        ).alias("bad_columns"),
    )


def extract_export_records(parsed_df: DataFrame) -> DataFrame:
    """Return the records of all parseable files. Invalid values are null and listed by name in ``bad_columns``."""
    return parsed_df.filter(F.isnotnull("row_no")).select(
        "file_id", "row_no", *ORDER_COLUMNS, "bad_columns"
    )


def validate_files(parsed_df: DataFrame) -> DataFrame:
    """Classify each file by first match: ``empty``, ``malformed``, ``missing_columns``, ``bad_records``, ``ok``."""
    is_invalid = F.isnotnull("row_no") & (F.size("bad_columns") > 0)
    file_stats = parsed_df.groupBy(*_FILE_METADATA_COLUMNS).agg(
        F.count_if(is_invalid).alias("bad_count")
    )
    return file_stats.select(
        "file_id",
        F.coalesce(
            "fault", F.when(F.col("bad_count") > 0, "bad_records"), F.lit(OK)
        ).alias("verdict"),
        "missing_columns",
        "record_count",
        F.when(F.isnull("fault"), F.col("bad_count")).alias("bad_count"),
    )


def refused_files(files: DataFrame, validation_results: DataFrame) -> DataFrame:
    """Return the files that failed validation, with their full contents and validation results."""
    return files.join(validation_results.filter(F.col("verdict") != OK), "file_id")


def build_export_changes(
    parsed_df: DataFrame, validation_results: DataFrame
) -> DataFrame:
    """Build order changes from the files that passed validation. One invalid record rejects its whole file."""
    rejected_files = validation_results.filter(F.col("verdict") != OK).select("file_id")
    records = join_group_summaries(
        parsed_df.filter(F.isnotnull("row_no")),
        rejected_files,
        ["file_id"],
        "left_anti",
    )
    return as_changes(
        records, ORDER_POLICY, F.struct("file_id", "row_no"), "received_at"
    )


def export_ledger(
    validation_results: DataFrame, upsert: Upsert, orders: DataFrame
) -> DataFrame:
    """Count how many of each file's records are inserts and updates when ``upsert`` is applied to ``orders``."""
    insert_counts = (
        upsert.new_to(orders)
        .groupBy("position.file_id")
        .agg(F.count("*").alias("inserted"))
    )
    file_stats = validation_results.join(insert_counts, "file_id", "left").fillna(
        0, ["inserted"]
    )
    update_count = F.when(
        F.col("verdict") == OK, F.col("record_count") - F.col("inserted")
    ).otherwise(0)
    return file_stats.select(
        "file_id", "verdict", "inserted", update_count.alias("updated")
    )
