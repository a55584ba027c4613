"""Data collection monitoring: date coverage, page load failures and selector drift."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions.dates import utc_date
from orderloom.operators.pages import (
    DEFAULT_ID_LABEL,
    select_detail_pages,
    digest_pages,
    extract_raw_fields,
    with_capture_metadata,
)
from orderloom.operators.runs import exceeds_error_threshold, valid_windows
from orderloom.operators.sequences import OrderedGroups
from orderloom.operators.worklist import list_pages

BASELINE_DAYS = 7


def run_coverage_gaps(runs: DataFrame, captures: DataFrame) -> DataFrame:
    """Find gaps in each account's date coverage, counting only runs that loaded a list page."""
    listing_runs = (
        captures.filter((F.col("kind") == "list") & F.isnotnull("html"))
        .select("run_id")
        .distinct()
    )
    # Aggregate to one row per account and start date to keep the window partitions below small.
    intervals = (
        valid_windows(runs, "account_name")
        .filter(F.col("days_back") > 0)
        .join(listing_runs, "run_id", "left_semi")
        .groupBy("account_name", "window_start")
        .agg(F.max("window_end").alias("window_end"))
    )
    preceding = (
        Window.partitionBy("account_name")
        .orderBy("window_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    gaps = intervals.select(
        "account_name",
        F.date_add(F.max("window_end").over(preceding), 1).alias("gap_start"),
        F.date_sub("window_start", 1).alias("gap_end"),
    )
    return gaps.withColumn("gap_days", F.datediff("gap_end", "gap_start") + 1).filter(
        F.col("gap_days") > 0
    )


def extraction_drift(
    captures: DataFrame, id_label: str = DEFAULT_ID_LABEL
) -> DataFrame:
    """Count detail pages yielding each field per day, and compare the item extraction rate with the prior week's."""
    pages = digest_pages(
        captures.filter((F.col("kind") == "detail") & F.isnotnull("html")), id_label
    )
    daily_counts = pages.groupBy(utc_date("captured_at").alias("capture_day")).agg(
        F.count("*").alias("pages"),
        F.count("order_id").alias("with_order_id"),
        F.count("customer.customer_id").alias("with_customer_id"),
        F.count("customer.email").alias("with_email"),
        F.count("customer.phone").alias("with_phone"),
        F.count_if(F.col("customer.customer_name") != "").alias("with_name"),
        F.count_if(F.size("line_items") > 0).alias("with_items"),
    )
    # This unpartitioned window is safe because there is only one row per day.
    baseline_window = Window.orderBy(F.unix_date("capture_day")).rangeBetween(
        -BASELINE_DAYS, -1
    )
    return daily_counts.withColumns(
        {
            "item_rate": F.col("with_items") / F.col("pages"),
            "prior_item_rate": F.sum("with_items").over(baseline_window)
            / F.sum("pages").over(baseline_window),
        }
    )


def markup_profile(captures: DataFrame) -> DataFrame:
    """Count occurrences of each CSS class and test ID on all detail pages and on those with no extracted items."""
    pages = extract_raw_fields(
        select_detail_pages(captures, "captured_at"), "markers", "item_names"
    )
    return (
        pages.withColumn(
            "is_itemless", F.forall("item_names.name_text", lambda name: name == "")
        )
        .select("captured_at", "is_itemless", F.inline("markers"))
        .groupBy("tag", "attribute", "marker")
        .agg(
            F.sum("elements").alias("element_count"),
            F.count("*").alias("page_count"),
            F.count_if("is_itemless").alias("itemless_pages"),
            F.min("captured_at").alias("first_seen"),
        )
    )


def get_detail_attempts(captures: DataFrame) -> DataFrame:
    """Return each detail page load attempt with its run, timestamp and ``loaded`` flag."""
    details = captures.filter(F.col("kind") == "detail")
    return details.select("run_id", "captured_at", F.isnotnull("html").alias("loaded"))


def count_loads_by_run(
    attempts: DataFrame, duration: str = "1 hour", slide: str = "15 minutes"
) -> DataFrame:
    """Count successful and failed attempts from :func:`get_detail_attempts` per run and sliding window."""
    return (
        attempts.groupBy("run_id", F.window("captured_at", duration, slide))
        .agg(
            F.count_if("loaded").alias("loaded"),
            F.count_if(~F.col("loaded")).alias("errors"),
        )
        .select(
            "run_id", F.col("window.start").alias("window_start"), "loaded", "errors"
        )
    )


def capture_failures(load_counts: DataFrame, runs: DataFrame) -> DataFrame:
    """Aggregate :func:`count_loads_by_run` by account, flagging windows over the error threshold as ``failing``."""
    return (
        load_counts.join(runs.select("run_id", "account_name"), "run_id", "left")
        .groupBy("account_name", "window_start")
        .agg(F.sum("loaded").alias("loaded"), F.sum("errors").alias("errors"))
        .withColumn("failing", exceeds_error_threshold("errors", "loaded"))
    )


def extract_listed_orders(captures: DataFrame) -> DataFrame:
    """Return the distinct orders on each list page, with the page's capture timestamp."""
    return list_pages(captures, "captured_at").select(
        "capture_id",
        F.explode(F.array_distinct("links")).alias("order_uuid"),
        "run_id",
        F.col("captured_at").alias("listed_at"),
    )


def get_page_loads(captures: DataFrame) -> DataFrame:
    """Return one row per successful load of an order's detail page."""
    loads = with_capture_metadata(captures).filter(
        F.col("loaded") & F.isnotnull("order_uuid")
    )
    return loads.select(
        "capture_id", "run_id", "order_uuid", F.col("captured_at").alias("load_time")
    )


def match_links_to_loads(
    links: DataFrame, loads: DataFrame, timeout: timedelta = timedelta(hours=1)
) -> DataFrame:
    """Match each link to its first page load within ``timeout`` of being listed, or flag it as ``overdue``.

    This is a forward as-of join: links and loads are unioned and sorted latest first, so a link's next load is the
    closest preceding load row. A range join would pair every link of an order with every load.
    """
    events = links.unionByName(loads, allowMissingColumns=True).withColumns(
        {
            "countdown": -F.unix_micros(F.coalesce("listed_at", "load_time")),
            "is_link": F.isnull("load_time"),
        }
    )
    timeline = OrderedGroups.of(
        events, ["run_id", "order_uuid"], ["countdown", "is_link", "capture_id"]
    )
    loaded_at = F.when(
        F.col("next_load") <= F.col("listed_at") + timeout, F.col("next_load")
    )
    return (
        timeline.with_previous("next_load", F.col("load_time"))
        .rows.filter("is_link")
        .select(
            *links.columns,
            loaded_at.alias("loaded_at"),
            loaded_at.isNull().alias("overdue")
        )
    )
