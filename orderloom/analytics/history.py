"""Change history reconstructed from the source feeds, since the merged tables overwrite earlier values."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderloom.analytics.reports import money_sum
from orderloom.functions.dates import utc_date
from orderloom.functions.text import is_present
from orderloom.operators.items import ITEM_POSITION, clean_items, is_out_of_range
from orderloom.operators.runs import DEFAULT_DAYS_BACK
from orderloom.operators.sequences import OrderedGroups
from orderloom.scratch import checkpoint


def _group_records_by_order(records: DataFrame, *columns: str) -> OrderedGroups:
    valid_records = records.filter(F.isnotnull("order_id")).select(
        "order_id", "run_id", "seq", *columns
    )
    return OrderedGroups.of(valid_records.distinct(), ["order_id"], ["run_id", "seq"])


def order_status_history(records: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history, collapsing an order's consecutive records with the same status into one row."""
    starts_period = F.isnull("before") | ~F.col("before.status").eqNullSafe(
        F.col("status")
    )
    versioned = (
        _group_records_by_order(records, "status", "received_at")
        .with_previous("before", F.struct("status"))
        .with_totals(own_version=starts_period.cast("int"))
    )
    # A record that starts a period also closes the previous one, so assign it to both.
    version = F.col("own_version")
    periods = F.when(
        starts_period & (version > 1), F.array(version - 1, version)
    ).otherwise(F.array(version))
    is_own_version = F.col("version") == version
    return (
        versioned.rows.withColumn("version", F.explode(periods.cast("array<int>")))
        .groupBy("order_id", "version")
        .agg(
            F.max(F.when(is_own_version, F.col("status"))).alias("status"),
            F.count_if(is_own_version).alias("record_count"),
            F.max(F.when(is_own_version & starts_period, F.col("received_at"))).alias(
                "valid_from"
            ),
            F.max(F.when(~is_own_version, F.col("received_at"))).alias("valid_to"),
        )
    )


def late_order_changes(
    records: DataFrame, orders: DataFrame, window_days: int = DEFAULT_DAYS_BACK
) -> DataFrame:
    """Count status and sales changes by days since the order date, flagging arrivals beyond the lookback window."""
    state = F.struct("status", "gross_sales")
    ordered_records = _group_records_by_order(
        records, "status", "gross_sales", "order_date", "received_at"
    )
    previous_state = F.coalesce("recorded", "stored")
    changes_by_age = (
        ordered_records.with_previous("recorded", state)
        .rows.join(orders.select("order_id", state.alias("stored")), "order_id", "left")
        .filter(
            previous_state.isNotNull()
            & ~previous_state.eqNullSafe(state)
            & F.isnotnull("order_date")
        )
        .groupBy(F.datediff(utc_date("received_at"), "order_date").alias("age_days"))
        .agg(
            F.count("*").alias("changes"),
            F.count_distinct("order_id").alias("order_count"),
        )
    )
    # These unpartitioned windows are safe because there is only one row per age in days.
    cumulative_window = Window.orderBy("age_days")
    total_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return changes_by_age.withColumns(
        {
            "cumulative_share": F.sum("changes").over(cumulative_window)
            / F.sum("changes").over(total_window),
            "beyond_window": F.col("age_days") > window_days,
        }
    )


def recapture_changes(captured_items: DataFrame) -> DataFrame:
    """Return the products added, removed or changed between consecutive runs that captured the same order."""
    items = checkpoint(
        clean_items(captured_items.filter(is_present("order_uuid")))
        .filter(~is_out_of_range())
        .select(*ITEM_POSITION, "order_uuid", "product_name", "qty", "item_total")
        .distinct()
    )
    order_runs = OrderedGroups.of(
        items.select("order_uuid", "run_id").distinct(), ["order_uuid"], ["run_id"]
    )
    run_pairs = (
        order_runs.with_previous("previous_run_id", F.col("run_id"))
        .rows.filter(F.isnotnull("previous_run_id"))
        .withColumn("seen_in", F.explode(F.array("previous_run_id", "run_id")))
    )
    is_new = F.col("seen_in") == F.col("run_id")
    compared = (
        items.withColumnRenamed("run_id", "seen_in")
        .join(run_pairs, ["order_uuid", "seen_in"])
        .groupBy("order_uuid", "run_id", "product_name", "previous_run_id")
        .agg(
            F.sum(F.when(~is_new, F.col("qty"))).alias("old_qty"),
            F.sum(F.when(is_new, F.col("qty"))).alias("new_qty"),
            money_sum(F.when(~is_new, F.col("item_total"))).alias("old_total"),
            money_sum(F.when(is_new, F.col("item_total"))).alias("new_total"),
        )
    )
    has_changed = (F.col("old_qty") != F.col("new_qty")) | (
        F.col("old_total") != F.col("new_total")
    )
    change_type = (
        F.when(F.isnull("old_qty"), "added")
        .when(F.isnull("new_qty"), "removed")
        .when(has_changed, "changed")
    )
    key_cols = compared.columns[:4]
    sum_cols = compared.columns[4:]
    return compared.select(*key_cols, change_type.alias("change"), *sum_cols).filter(
        F.isnotnull("change")
    )
