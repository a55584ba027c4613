"""Merge order records and order keys into the order table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.arrays import matching_condition_names
from orderloom.functions.json_text import is_json, normalise_json
from orderloom.functions.text import is_present
from orderloom.operators.merge import MergePolicy, Upsert, as_changes, collapse_changes
from orderloom.operators.sequences import with_global_row_number
from orderloom.schemas import ORDERS

ORDER_POLICY = MergePolicy(
    table=ORDERS,
    key=("order_id",),
    overwrite=(
        "status",
        "fulfillment_status",
        "fulfillment_status_reason",
        "gross_sales",
        "discount_total",
        "raw_data",
        "synced_at",
    ),
    fill=("order_uuid",),
)

# For merging order keys without records. Omits unused columns, as a null takes as much space in a sort as a number.
KEY_POLICY = MergePolicy(
    table=ORDERS,
    key=ORDER_POLICY.key,
    fill=ORDER_POLICY.fill,
    only=("order_id", "order_uuid", "synced_at"),
)

# A run's records are applied before its pages. Otherwise every new order would be inserted as a stub, and its
# insert-only columns would stay null permanently.
_RECORDS_STEP, _KEYS_STEP = 0, 1


def _change_position(step: int) -> Column:
    return F.struct("run_id", F.lit(step).alias("step"), "seq")


def with_rejection_reason(records: DataFrame) -> DataFrame:
    """Add a rejection ``reason``, null for valid records. Validation is skipped if the column already exists."""
    if "reason" in records.columns:
        return records
    raw_data = F.col("raw_data")
    has_invalid_json = raw_data.isNotNull() & ~is_json(raw_data)
    reason = F.when(F.isnull("order_id"), "missing_order_id").when(
        has_invalid_json, "invalid_json"
    )
    return records.withColumn("reason", reason)


def accepted_records(records: DataFrame) -> DataFrame:
    """Return the records that have an order number and whose ``raw_data``, if any, is valid JSON."""
    return with_rejection_reason(records).filter(F.isnull("reason")).drop("reason")


def refused_records(records: DataFrame) -> DataFrame:
    """Return the rejected records, deduplicated, with their ``reason``."""
    return (
        with_rejection_reason(records)
        .filter(F.isnotnull("reason"))
        .dropDuplicates(["run_id", "seq"])
    )


def build_record_changes(records: DataFrame) -> DataFrame:
    return as_changes(
        accepted_records(records),
        ORDER_POLICY,
        _change_position(_RECORDS_STEP),
        "received_at",
    )


def extract_order_keys(visits: DataFrame) -> DataFrame:
    """Return the order keys of the visits that have both an order number and a UUID."""
    visits_with_keys = visits.filter(is_present("order_id") & is_present("order_uuid"))
    return visits_with_keys.select("run_id", "seq", "order_id", "order_uuid", "seen_at")


def build_key_changes(
    visits: DataFrame, policy: MergePolicy = ORDER_POLICY
) -> DataFrame:
    """Build changes that attach each visit's UUID to its order number, or insert a stub."""
    return as_changes(
        extract_order_keys(visits),
        policy,
        _change_position(_KEYS_STEP),
        "seen_at",
        refreshes=False,
    )


def assign_ids_and_sync_times(orders: DataFrame, records: DataFrame) -> DataFrame:
    """Return each order's ``id`` and ``synced_at`` after merging ``records``, plus ``insert_rank`` for new orders."""
    sync_records = records.select(
        "run_id", "seq", "order_id", "raw_data", "received_at"
    )
    upsert = Upsert.of(build_record_changes(sync_records), ORDER_POLICY)
    ranks = with_global_row_number(
        upsert.new_to(orders).select("order_id", "arrival"), ["arrival"], "insert_rank"
    )
    return (
        upsert.apply(orders)
        .join(ranks, "order_id", "left")
        .select("order_id", "id", "insert_rank", "synced_at")
    )


def attach_raw_payload(records: DataFrame) -> DataFrame:
    """Classify each record's JSON payload as ``absent``, ``valid`` or ``invalid``, and normalise it if valid."""
    raw_data = F.col("raw_data")
    json_status = (
        F.when(raw_data.isNull(), "absent")
        .when(is_json(raw_data), "valid")
        .otherwise("invalid")
    )
    validated_df = records.select(
        "run_id", "seq", "order_id", "raw_data", json_status.alias("verdict")
    ).distinct()
    normalised_df = validated_df.withColumn(
        "json", normalise_json(F.when(F.col("verdict") == "valid", raw_data))
    )
    return normalised_df.select(
        "run_id",
        "seq",
        "order_id",
        "verdict",
        "json.key_count",
        F.col("json.text").alias("payload"),
    )


def order_change_feed(orders: DataFrame, records: DataFrame) -> DataFrame:
    """Report how merging ``records`` changes each of their orders, and which latest-record values it ignores."""
    policy = ORDER_POLICY
    collapsed_df = collapse_changes(
        build_record_changes(records).distinct(),
        policy,
        F.count("*").alias("record_count"),
        F.max_by(F.struct(*policy.insert_only), "position").alias("latest"),
    )
    changed_conditions = {
        name: f"NOT new.{name} <=> old.{name}"
        for name in policy.overwrite
        if name != "synced_at"
    }
    changed_conditions |= {
        name: f"NOT coalesce(new.{name}, old.{name}) <=> old.{name}"
        for name in policy.fill
    }
    ignored_conditions = {
        name: f"NOT latest.{name} <=> if(old.id IS NULL, new.{name}, old.{name})"
        for name in policy.insert_only
    }
    changed_columns = matching_condition_names(
        {
            name: f"old.id IS NOT NULL AND {condition}"
            for name, condition in changed_conditions.items()
        }
    )
    change_type = (
        F.when(F.isnull("old.id"), "insert")
        .when(F.size(changed_columns) > 0, "update")
        .otherwise("none")
    )
    return (
        collapsed_df.alias("new")
        .join(orders.alias("old"), "order_id", "left")
        .select(
            "order_id",
            change_type.alias("change"),
            "record_count",
            changed_columns.alias("changed_columns"),
            matching_condition_names(ignored_conditions).alias("ignored_columns"),
            F.col("old.status").alias("old_status"),
            F.col("new.status").alias("new_status"),
            F.col("old.gross_sales").alias("old_gross"),
            F.col("new.gross_sales").alias("new_gross"),
        )
    )


def repair_stubs(orders: DataFrame, records: DataFrame) -> DataFrame:
    """Return the full order table, backfilling each stub's insert-only columns from its first accepted record.

    ``repaired`` indicates whether a stub had such a record. It is null for orders that are not stubs.
    """
    insert_only = ORDER_POLICY.insert_only
    is_stub = " AND ".join(f"{name} IS NULL" for name in insert_only)
    stubs = orders.filter(is_stub)
    first_records = (
        accepted_records(records)
        .groupBy("order_id")
        .agg(F.min_by(F.struct(*insert_only), F.struct("run_id", "seq")).alias("donor"))
    )
    columns = [
        f"donor.{name}" if name in insert_only else name for name in orders.columns
    ]
    repaired_df = stubs.join(first_records, "order_id", "left").select(
        *columns, F.isnotnull("donor").alias("repaired")
    )
    return repaired_df.unionByName(
        orders.filter(f"NOT ({is_stub})"), allowMissingColumns=True
    )
