"""Scheduled job that ingests page captures and order records into the order, contact and line tables and a run log.

Any number of runs can be applied in one pass. Changes are ordered by ``run_id`` and ``seq``, so the
result is the same as applying the runs sequentially.
"""

from collections.abc import Iterator, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.concurrency import run_concurrently
from orderloom.functions.dates import month_day_year
from orderloom.operators import arrivals, worklist
from orderloom.operators.contacts import (
    CONTACT_POLICY,
    contact_changes,
    first_customer_sighting,
)
from orderloom.operators.groups import add_missing, replace_groups
from orderloom.operators.lines import LINE_POLICY, line_changes, refused_items
from orderloom.operators.merge import Upsert
from orderloom.operators.orders import (
    ORDER_POLICY,
    with_rejection_reason,
    build_key_changes,
    build_record_changes,
    refused_records,
)
from orderloom.operators.pages import (
    DEFAULT_ID_LABEL,
    EXTRACTED_FIELDS,
    explode_line_items,
)
from orderloom.operators.runs import (
    RUN_LOG_SCHEMA,
    invalid_runs,
    aggregate_run_counters,
    valid_windows,
)
from orderloom.schemas import (
    CAPTURES,
    CONTACTS,
    LINES,
    ORDERS,
    RECORDS,
    RUNS,
    STORED_TABLES,
    empty_table,
)
from orderloom.scratch import checkpoint, materialize, scratch_scope
from orderloom.sources.catalog import Catalog
from orderloom.sources.tables import read_table, read_tables
from orderloom.sources.warehouse import Publication, Version, open_warehouse

PUBLISHED_INPUT = "published_input"
RUN_LOG = "run_log"
INVALID_RUNS = "invalid_runs"
FAILED_PAGES = "failed_pages"
REFUSED_RECORDS = "refused_records"
REFUSED_ITEMS = "refused_items"
REFUSED_INPUT = "refused_input"


def _materialize_page_outcomes(runs: DataFrame, captures: DataFrame) -> DataFrame:
    return materialize(worklist.page_outcomes(worklist.build_worklist(runs, captures)))


def read_good_pages(
    spark: SparkSession, data_dir: str, findings: Sequence[str]
) -> DataFrame:
    """Read the good pages of all runs in ``data_dir`` as visits, extracting the fields named in ``findings``."""
    runs, captures = read_tables(spark, data_dir, RUNS, CAPTURES)
    return worklist.extract_visits(
        _materialize_page_outcomes(runs, captures), captures, findings
    )


def write_orders(
    draft: Publication,
    records: DataFrame,
    visits: DataFrame | None = None,
    logs: str = "",
) -> None:
    """Upsert ``records`` and the order keys from ``visits`` into the order table; quarantine rejected records."""
    records = materialize(with_rejection_reason(records))
    changes = build_record_changes(records)
    if visits is not None:
        changes = changes.union(build_key_changes(visits))
    run_concurrently(
        draft.spark,
        lambda: Upsert.of(changes, ORDER_POLICY).write(draft),
        lambda: draft.append(logs + REFUSED_RECORDS, refused_records(records)),
    )


def write_contacts(draft: Publication, visits: DataFrame) -> None:
    """Upsert the customers from ``visits`` into the contact table."""
    Upsert.of(contact_changes(visits), CONTACT_POLICY).write(draft)


def write_lines(draft: Publication, items: DataFrame, logs: str = "") -> None:
    """Upsert cleaned ``items`` into the line table; quarantine those with an out-of-range numeric value."""
    run_concurrently(
        draft.spark,
        lambda: Upsert.of(line_changes(items), LINE_POLICY).write(draft),
        lambda: draft.append(logs + REFUSED_ITEMS, refused_items(items)),
    )


def write_runs(
    draft: Publication,
    runs: DataFrame,
    captures: DataFrame,
    records: DataFrame,
    id_label: str,
    logs: str = "",
) -> DataFrame:
    """Apply whole runs to the order, contact and line tables, quarantine failures, and return the runs' counters.

    ``logs`` is the name prefix for the log and quarantine tables. The run log keeps each run's latest counters.
    """
    outcomes = _materialize_page_outcomes(runs, captures)
    visits = materialize(
        worklist.extract_visits(outcomes, captures, EXTRACTED_FIELDS, id_label)
    )
    failed_pages = worklist.failed_pages(outcomes)

    def write_contacts_and_run_log() -> DataFrame:
        existing_contacts = draft.read(CONTACTS, near=visits.select("customer_id"))
        contact_updates = checkpoint(first_customer_sighting(visits, existing_contacts))
        return run_concurrently(
            draft.spark,
            lambda: write_run_log(contact_updates),
            lambda: write_contacts(draft, contact_updates),
        )[0]

    def write_run_log(contact_updates: DataFrame) -> DataFrame:
        counters = aggregate_run_counters(
            valid_windows(runs).select("run_id"),
            visits.select(
                "run_id", F.lit(1).alias("orders"), F.size("line_items").alias("items")
            ),
            contact_updates.select("run_id", F.lit(1).alias("customers")),
            failed_pages.select("run_id", F.lit(1).alias("errors")),
        )
        counters = checkpoint(counters)
        replace_groups(draft, logs + RUN_LOG, counters.select("run_id"), counters)
        return counters

    counters, *_ = run_concurrently(
        draft.spark,
        write_contacts_and_run_log,
        lambda: write_orders(draft, records, visits, logs),
        lambda: write_lines(draft, explode_line_items(visits), logs),
        lambda: draft.append(logs + FAILED_PAGES, failed_pages),
    )
    return counters


def find_unpublished_input(
    version: Version, runs: DataFrame, captures: DataFrame, records: DataFrame
) -> DataFrame:
    """Materialize and return the arrivals from the three feeds that are not yet published in ``version``."""
    ready_arrivals = arrivals.get_ready_arrivals(runs, captures, records)
    published_arrivals = version.read(
        PUBLISHED_INPUT, ready_arrivals.schema, near=ready_arrivals.select("run_id")
    )
    return materialize(arrivals.find_new_arrivals(ready_arrivals, published_arrivals))


def record_refused_input(
    draft: Publication, rejected_arrivals: DataFrame, reason: str
) -> None:
    """Log rejected arrivals without applying them. A backfill applies them with the rest of their runs."""
    key_cols = ["run_id", "feed", "number"]
    add_missing(
        draft,
        REFUSED_INPUT,
        rejected_arrivals.select(*key_cols, F.lit(reason).alias("reason")),
        key_cols,
    )


def write_new_input(
    draft: Publication,
    new_arrivals: DataFrame,
    runs: DataFrame,
    captures: DataFrame,
    records: DataFrame,
    id_label: str,
) -> DataFrame:
    """Call :func:`write_runs` for the feeds in ``new_arrivals``, and mark those arrivals as published.

    A run whose pages have not arrived logs zero counters, and is applied when they do. Rows that arrive after the
    rest of their feed are rejected, because they could change which orders the run should have processed.
    """
    # Captures only take effect through their run's settings, so they need no filtering join of their own.
    affected_runs = arrivals.filter_affected_runs(
        runs, new_arrivals, arrivals.SETTINGS, arrivals.PAGES
    )
    counters, *_ = run_concurrently(
        draft.spark,
        lambda: write_runs(
            draft,
            affected_runs,
            captures,
            arrivals.filter_affected_runs(records, new_arrivals, arrivals.RECORDS),
            id_label,
        ),
        lambda: draft.append(
            INVALID_RUNS,
            invalid_runs(
                arrivals.filter_affected_runs(runs, new_arrivals, arrivals.SETTINGS)
            ),
        ),
        lambda: add_missing(
            draft,
            PUBLISHED_INPUT,
            new_arrivals.drop("is_late"),
            ["run_id", "feed", "number"],
        ),
        lambda: record_refused_input(
            draft, new_arrivals.filter("is_late"), "run_already_published"
        ),
    )
    return counters


def _iter_run_range_filters(
    pending_df: DataFrame, max_batches: int
) -> Iterator[Column]:
    """Yield filters that split ``pending_df`` into up to ``max_batches`` consecutive run ranges of similar size."""
    quantiles = [i / max_batches for i in range(1, max_batches + 1)]
    start_id, max_id, boundaries = pending_df.agg(
        F.min("run_id"), F.max("run_id"), F.percentile_approx("run_id", quantiles)
    ).first()
    if start_id is None:
        return
    for end_id in sorted(
        {boundary for boundary in boundaries[:-1] if start_id <= boundary < max_id}
        | {max_id}
    ):
        yield F.col("run_id").between(start_id, end_id)
        start_id = end_id + 1


def ingest(
    catalog: Catalog,
    data_dir: str,
    publications: int = 1,
    id_label: str = DEFAULT_ID_LABEL,
) -> DataFrame:
    """Ingest the input in ``data_dir`` that the catalog's warehouse has not published yet; return the runs' counters.

    The tables and the log of published input are committed atomically, so the job can be safely restarted at any
    point. More ``publications`` lose less work on interruption, but each rewrites the partitions that it touches.
    """
    spark = catalog.spark
    warehouse = catalog.warehouse
    catalog.ensure()
    feeds = read_tables(spark, data_dir, RUNS, CAPTURES, RECORDS)
    counters = [empty_table(spark, RUN_LOG_SCHEMA)]
    with scratch_scope():
        new_arrivals = find_unpublished_input(warehouse.current(), *feeds)
        for in_range in _iter_run_range_filters(new_arrivals, publications):
            with scratch_scope(), warehouse.publication() as draft:
                counters.append(
                    write_new_input(
                        draft,
                        *(df.filter(in_range) for df in (new_arrivals, *feeds)),
                        id_label,
                    )
                )
    return reduce(DataFrame.union, counters)


def ingest_run(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Run the full ingestion pipeline into the warehouse at ``root``, and return the counters of each valid run."""
    return ingest(
        Catalog(open_warehouse(spark, root, data_dir, *STORED_TABLES), database),
        data_dir,
    )


def ingest_order_facts(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Ingest only the order table: upsert records, attach page UUIDs, and insert stubs for missing orders."""
    with open_warehouse(spark, root, data_dir, ORDERS).publication() as draft:
        write_orders(
            draft,
            read_table(spark, data_dir, RECORDS),
            read_good_pages(spark, data_dir, ["order_id"]),
        )
    return draft.read(ORDERS)


def ingest_customer_contacts(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Ingest only the contact table: enrich each customer from pages until they have an email."""
    with open_warehouse(spark, root, data_dir, CONTACTS).publication() as draft:
        visits = materialize(read_good_pages(spark, data_dir, ["customer"]))
        write_contacts(draft, first_customer_sighting(visits, draft.read(CONTACTS)))
    return draft.read(CONTACTS)


def ingest_order_lines(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Ingest only the line table: extract items from pages and merge them across overlapping runs."""
    with open_warehouse(spark, root, data_dir, LINES).publication() as draft:
        write_lines(
            draft,
            materialize(
                explode_line_items(
                    read_good_pages(spark, data_dir, ["order_id", "line_items"])
                )
            ),
        )
    return draft.read(LINES)


def parse_date_window(
    spark: SparkSession, start_date: str, end_date: str
) -> tuple[date, date]:
    """Read two month/day/year bounds by the same rule as a run's own."""
    bounds = (start_date, end_date)
    parsed_dates = (
        spark.range(0, 1, 1, 1)
        .select(*(month_day_year(F.lit(bound).cast("string")) for bound in bounds))
        .first()
    )
    if invalid_bounds := [
        bound for bound, parsed_date in zip(bounds, parsed_dates) if parsed_date is None
    ]:
        raise ValueError(
            f"Not a month/day/year date: {', '.join(map(repr, invalid_bounds))}"
        )
    return tuple(parsed_dates)


def backfill(
    catalog: Catalog,
    data_dir: str,
    first_day: date,
    last_day: date,
    id_label: str = DEFAULT_ID_LABEL,
) -> DataFrame:
    """Apply every run in ``data_dir``, overriding its date window with the given one; return the runs' counters.

    Records dated outside the window are excluded. A backfill therefore neither skips published runs nor marks any as
    published, and it writes separate log tables prefixed with ``backfill_``.
    """
    catalog.ensure()
    runs, captures, records = read_tables(
        catalog.spark, data_dir, RUNS, CAPTURES, RECORDS
    )
    bounds = {"start_date": first_day, "end_date": last_day}
    runs = runs.withColumns(
        {
            name: F.lit(f"{day.month}/{day.day}/{day.year:04}")
            for name, day in bounds.items()
        }
    )
    in_window = F.isnull("order_date") | F.col("order_date").between(
        first_day, last_day
    )
    with scratch_scope(), catalog.warehouse.publication() as draft:
        return write_runs(
            draft, runs, captures, records.filter(in_window), id_label, logs="backfill_"
        )


def ingest_backfill(
    spark: SparkSession,
    data_dir: str,
    start_date: str = "04/01/2026",
    end_date: str = "06/15/2026",
    root: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Backfill a date range, and return the product sales from the resulting tables."""
    date_window = parse_date_window(spark, start_date, end_date)
    catalog = Catalog(open_warehouse(spark, root, data_dir, *STORED_TABLES), database)
    backfill(catalog, data_dir, *date_window)
    return catalog.read("product_sales")
