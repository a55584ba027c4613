"""Build each run's worklist of orders, and their outcomes, from list pages.

*List pages* here are rows of ``capture_id``, ``run_id``, ``page_no`` and ``links``. The worklist is built from
those and from detail capture metadata that needs no parsing, so only the pages that a run processes are parsed.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.operators.pages import (
    DEFAULT_ID_LABEL,
    digest_pages,
    linked_order_uuids,
    extract_raw_fields,
    with_capture_metadata,
)
from orderloom.operators.runs import valid_windows
from orderloom.operators.sequences import OrderedGroups
from orderloom.scratch import checkpoint, materialize
from orderloom.sources.tables import repartition_for_parsing

GOOD_OUTCOME = "good"
FAILED_OUTCOMES = ("not_captured", "load_failed")

_OUTCOME_COLUMNS = ("run_id", "seq", "order_uuid", "capture_id", "outcome")


def list_pages(captures: DataFrame, *kept: str) -> DataFrame:
    """Return every list capture with its ``links`` and the extra ``kept`` columns. Failed loads have no links."""
    page_cols = ["capture_id", "run_id", "page_no", *kept]
    pages = extract_raw_fields(
        captures.filter(F.col("kind") == "list").select(*page_cols, "html"), "hrefs"
    )
    return pages.select(*page_cols, linked_order_uuids().alias("links"))


def order_links(pages: DataFrame) -> DataFrame:
    """Explode list pages into one row per order link, with its 1-based position on the page."""
    links = pages.select(
        "capture_id",
        "run_id",
        "page_no",
        F.posexplode_outer("links").alias("pos", "order_uuid"),
    )
    return links.filter(F.isnotnull("pos")).select(
        "capture_id",
        (F.col("pos") + 1).alias("link_pos"),
        "run_id",
        "page_no",
        "order_uuid",
    )


def _deduplicate_links(pages: DataFrame) -> DataFrame:
    sort_key = F.struct(
        F.isnull("page_no").alias("is_unnumbered"), "page_no", "capture_id", "link_pos"
    )
    return (
        order_links(pages)
        .groupBy("run_id", "order_uuid")
        .agg(F.min(sort_key).alias("place"), F.count("*").alias("link_count"))
    )


def distinct_order_links(pages: DataFrame) -> DataFrame:
    """Deduplicate each run's order links and rank them by first occurrence. Unnumbered pages sort last."""
    ranked_links = (
        OrderedGroups.of(_deduplicate_links(pages), ["run_id"], ["place"])
        .with_rank("list_pos")
        .rows
    )
    return ranked_links.select(
        "run_id",
        "order_uuid",
        "list_pos",
        "place.capture_id",
        "place.page_no",
        "place.link_pos",
        "link_count",
    )


def list_page_audit(pages: DataFrame) -> DataFrame:
    """Count each list page's links and the orders new to its run, with a running total of new orders."""
    pages = checkpoint(pages)
    new_order_counts = (
        _deduplicate_links(pages)
        .groupBy("place.capture_id")
        .agg(F.count("*").alias("new_orders"))
    )
    page_stats = (
        pages.select(
            "capture_id",
            "run_id",
            "page_no",
            F.size("links").cast("long").alias("link_count"),
        )
        .join(new_order_counts, "capture_id", "left")
        .fillna(0, ["new_orders"])
    )
    ordered_pages = OrderedGroups.of(
        page_stats, ["run_id"], [F.asc_nulls_last("page_no"), "capture_id"]
    )
    return ordered_pages.with_totals(running_total=F.col("new_orders")).rows


def build_worklist(runs: DataFrame, captures: DataFrame) -> DataFrame:
    """Return one row per run and listed order, with its list position and ``outcome``.

    ``list_pos`` numbers all of a run's orders and ``seq`` those inside its date window, which always includes orders
    with a null date. ``capture_id`` and ``order_date`` come from the run's latest attempt to load the order.
    The outcome is the first match among ``invalid_run``, ``outside_window``, ``over_cap``,
    ``not_captured``, ``load_failed`` and ``good``.
    """
    latest_attempts = (
        with_capture_metadata(captures)
        .filter(F.isnotnull("order_uuid"))
        .groupBy("run_id", "order_uuid")
        .agg(
            F.max("capture_id").alias("capture_id"),
            F.max_by("order_date", "capture_id").alias("order_date"),
            F.max_by("loaded", "capture_id").alias("loaded"),
        )
    )
    in_window = F.isnull("order_date") | F.col("order_date").between(
        F.col("window_start"), F.col("window_end")
    )
    listed_orders = (
        _deduplicate_links(list_pages(repartition_for_parsing(captures)))
        .join(latest_attempts, ["run_id", "order_uuid"], "left")
        .join(valid_windows(runs), "run_id", "left")
        .withColumn("in_window", F.isnotnull("mode") & in_window)
        .select(
            "run_id",
            "order_uuid",
            "place",
            "capture_id",
            "order_date",
            "loaded",
            "in_window",
            "max_orders",
        )
    )
    numbered_orders = OrderedGroups.of(
        listed_orders, ["run_id"], ["place"]
    ).with_totals(list_pos=F.lit(1), seq=F.col("in_window").cast("int"))
    outcome = (
        F.when(F.isnull("max_orders"), "invalid_run")
        .when(~F.col("in_window"), "outside_window")
        .when(F.col("seq") > F.col("max_orders"), "over_cap")
        .when(F.isnull("capture_id"), "not_captured")
        .when(~F.col("loaded"), "load_failed")
        .otherwise(GOOD_OUTCOME)
    )
    seq = F.when(F.col("in_window"), F.col("seq")).alias("seq")
    return numbered_orders.rows.select(
        "run_id",
        "order_uuid",
        "list_pos",
        seq,
        "capture_id",
        "order_date",
        outcome.alias("outcome"),
    )


def filter_date_window(worklist: DataFrame) -> DataFrame:
    """Return the listed orders inside their run's date window."""
    return worklist.filter(F.isnotnull("seq")).select(
        "run_id", "order_uuid", "list_pos", "capture_id", "order_date"
    )


def _filter_attempted(worklist: DataFrame) -> DataFrame:
    return worklist.filter(F.col("outcome").isin(GOOD_OUTCOME, *FAILED_OUTCOMES))


def cap_orders(worklist: DataFrame) -> DataFrame:
    """Return the orders that each run processes: the first ``max_orders`` in its date window."""
    return _filter_attempted(worklist).select("run_id", "order_uuid", "seq", "list_pos")


def page_outcomes(worklist: DataFrame) -> DataFrame:
    """Return the page outcome of each attempted order: ``good`` or the failure reason."""
    return _filter_attempted(worklist).select(*_OUTCOME_COLUMNS)


def extract_visits(
    outcomes: DataFrame,
    captures: DataFrame,
    fields: Sequence[str],
    id_label: str = DEFAULT_ID_LABEL,
) -> DataFrame:
    """Return the good pages in the materialized ``outcomes``, with their parsed ``fields`` and ``seen_at`` time."""
    good_pages = filter_good_pages(outcomes)
    parsed_pages = digest_pages(
        _filter_captures_by_id(repartition_for_parsing(captures), good_pages),
        id_label,
        fields,
    )
    field_cols = ["customer.*" if name == "customer" else name for name in fields]
    return parsed_pages.select(
        "capture_id", *field_cols, F.col("captured_at").alias("seen_at")
    ).join(good_pages, "capture_id")


def _filter_captures_by_id(captures: DataFrame, capture_ids: DataFrame) -> DataFrame:
    """Return the captures whose id is in ``capture_ids``.

    The ids are packed into a bitmap, 64 per row, which is materialized so that Spark knows its size. Spark can then
    broadcast tens of millions of ids, and only has to shuffle the HTML for larger batches.
    """
    word_index = F.shiftright("capture_id", 6).alias("word")
    bit_mask = F.expr("shiftleft(1L, int(capture_id & 63))")
    bitmap = materialize(
        capture_ids.groupBy(word_index).agg(F.bit_or(bit_mask).alias("bits"))
    )
    joined_df = captures.select("*", word_index).join(bitmap, "word")
    return joined_df.filter(F.col("bits").bitwiseAND(bit_mask) != 0).select(
        captures.columns
    )


def filter_good_pages(outcomes: DataFrame) -> DataFrame:
    return outcomes.filter(F.col("outcome") == GOOD_OUTCOME)


def failed_pages(outcomes: DataFrame) -> DataFrame:
    return outcomes.filter(F.col("outcome") != GOOD_OUTCOME).select(*_OUTCOME_COLUMNS)


def extraction_audit(visits: DataFrame) -> DataFrame:
    """Return a per-order audit log of the fields extracted from each good page."""
    return visits.select(
        "run_id",
        "seq",
        "order_uuid",
        "order_id",
        "customer_name",
        F.isnotnull("email").alias("has_email"),
        F.isnotnull("phone").alias("has_phone"),
        "item_count",
    )


def retry_worklist(worklist: DataFrame) -> DataFrame:
    """Return the linked orders that no run read successfully, with the outcome of the latest run to list them."""
    return (
        worklist.groupBy("order_uuid")
        .agg(
            F.count("*").alias("runs_listed"),
            F.max("run_id").alias("last_run_id"),
            F.max_by("outcome", "run_id").alias("reason"),
            F.bool_or(F.col("outcome") == GOOD_OUTCOME).alias("was_read"),
        )
        .filter(~F.col("was_read"))
        .drop("was_read")
    )
