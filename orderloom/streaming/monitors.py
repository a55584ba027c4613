"""Streaming monitors for page captures and product sales. Input rows may arrive out of order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderloom.analytics import monitoring, sketches
from orderloom.concurrency import run_concurrently
from orderloom.operators.groups import replace_groups, stored_groups
from orderloom.schemas import CAPTURES, LINES, LONG, RUNS, TEXT, schema_of
from orderloom.scratch import materialize
from orderloom.sources.tables import read_table
from orderloom.sources.warehouse import Publication, Version
from orderloom.streaming.deliveries import Deliveries

CAPTURE_FAILURES = "capture_failures"
RUN_LOADS = "loads_by_run"
LINK_MATCHES = "link_matches"
PAGE_LOADS = "page_loads"
PRODUCT_COUNTERS = "product_counters"

_PRODUCT_COUNTER_SCHEMA = schema_of(product_name=TEXT, approx_lines=LONG)
_LINE_COUNT_TABLE = f"{PRODUCT_COUNTERS}/lines"


def stream_capture_failures(
    deliveries: Deliveries, settings_dir: str
) -> StreamingQuery:
    """Count loaded and failed detail pages per account over a one-hour sliding window.

    Counts are pre-aggregated by run to reduce large runs before the join to their accounts in the data directory
    ``settings_dir``. Windows never close, so a capture is counted however late it arrives.
    """
    [captures] = deliveries.read(CAPTURES)

    def process_batch(draft: Publication, attempts: DataFrame) -> None:
        batch_counts = materialize(monitoring.count_loads_by_run(attempts))
        windows = batch_counts.select("window_start").distinct()
        runs = read_table(draft.spark, settings_dir, RUNS)
        run_loads = (
            stored_groups(draft, RUN_LOADS, windows, batch_counts.schema)
            .unionByName(batch_counts)
            .groupBy("run_id", "window_start")
            .agg(F.sum("loaded").alias("loaded"), F.sum("errors").alias("errors"))
        )
        run_concurrently(
            draft.spark,
            lambda: replace_groups(draft, RUN_LOADS, windows, run_loads),
            lambda: replace_groups(
                draft,
                CAPTURE_FAILURES,
                windows,
                monitoring.capture_failures(run_loads, runs),
            ),
        )

    return deliveries.publish(
        CAPTURE_FAILURES, process_batch, monitoring.get_detail_attempts(captures)
    )


def stream_link_matches(deliveries: Deliveries) -> StreamingQuery:
    """Track when each listed order's detail page loaded, marking it overdue until a matching load arrives.

    A stream-stream join would need a watermark to emit unmatched links, and would drop late data.
    Instead, both sides are stored as tables, and only the orders in each micro-batch are joined again.
    """
    [captures] = deliveries.read(CAPTURES)

    def process_batch(draft: Publication, links: DataFrame, loads: DataFrame) -> None:
        join_keys = ["run_id", "order_uuid"]
        affected_keys = materialize(
            links.select(join_keys).union(loads.select(join_keys)).distinct()
        )
        all_links = (
            stored_groups(draft, LINK_MATCHES, affected_keys, links.schema)
            .select(links.columns)
            .union(links)
        )
        all_loads = stored_groups(
            draft, PAGE_LOADS, affected_keys, loads.schema
        ).unionByName(loads)
        run_concurrently(
            draft.spark,
            lambda: replace_groups(draft, PAGE_LOADS, affected_keys, all_loads),
            lambda: replace_groups(
                draft,
                LINK_MATCHES,
                affected_keys,
                monitoring.match_links_to_loads(all_links, all_loads),
            ),
        )

    return deliveries.publish(
        LINK_MATCHES,
        process_batch,
        monitoring.extract_listed_orders(captures),
        monitoring.get_page_loads(captures),
    )


def stream_product_counts(deliveries: Deliveries) -> StreamingQuery:
    """Count order lines by product in a fixed-size sketch, which bounds the state carried between micro-batches."""
    [lines] = deliveries.read(LINES)

    def process_batch(draft: Publication, products: DataFrame) -> None:
        draft.replace(
            PRODUCT_COUNTERS,
            sketches.count_products(
                draft.read(PRODUCT_COUNTERS, _PRODUCT_COUNTER_SCHEMA), products
            ),
        )
        draft.progress[_LINE_COUNT_TABLE] = (
            draft.progress.get(_LINE_COUNT_TABLE, 0) + products.count()
        )

    return deliveries.publish(
        PRODUCT_COUNTERS, process_batch, lines.select("product_name").dropna()
    )


def heavy_hitter_products(version: Version) -> DataFrame:
    """Return the most frequently ordered products counted by :func:`stream_product_counts`."""
    counters = version.read(PRODUCT_COUNTERS, _PRODUCT_COUNTER_SCHEMA)
    return sketches.heavy_hitters(
        counters, total_lines=version.progress.get(_LINE_COUNT_TABLE, 0)
    )
