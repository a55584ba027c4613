"""Streaming upserts that handle late, out-of-order and duplicate rows, and maintain the downstream reports.

For each key, the warehouse stores only the changes that determine its row, such as the first and the last. This
compacted state is unaffected by arrival order or duplicates. There is no watermark, so late data is never dropped.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderloom.analytics import reports
from orderloom.concurrency import run_concurrently
from orderloom.operators.groups import add_missing, replace_groups
from orderloom.operators.items import ITEM_POSITION, clean_items
from orderloom.operators.joins import join_group_summaries
from orderloom.operators.lines import LINE_POLICY, line_changes, refused_items
from orderloom.operators.merge import (
    MergePolicy,
    Upsert,
    compact_changes,
    collapse_changes,
    collapse_compacted_changes,
    get_max_id,
    explode_compacted_changes,
)
from orderloom.operators.orders import (
    ORDER_POLICY,
    with_rejection_reason,
    build_record_changes,
    refused_records,
)
from orderloom.operators.sieve import split_by_bloom_filter
from orderloom.plans.ingest import REFUSED_ITEMS, REFUSED_RECORDS
from orderloom.schemas import ITEM_SIGHTINGS, ORDERS, RECORDS
from orderloom.scratch import materialize
from orderloom.sources.warehouse import Publication
from orderloom.streaming.deliveries import Deliveries
from orderloom.streaming.product_report import follow_lines

DAILY_SUMMARY = "daily_summary"
KEYLESS_ITEMS = "keyless_items"


def _merge_batch(
    draft: Publication,
    policy: MergePolicy,
    changes: DataFrame,
    inserts: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Apply a batch's keyed ``changes`` and keyless ``inserts``, and return the affected rows before and after.

    Rows inserted by the stream are fully rewritten, since a late change may turn out to be the earliest for its key.
    """
    max_id_key = f"{policy.table}/last_id_before_stream"
    state_table = f"{policy.table}_deciding_changes"
    if max_id_key not in draft.progress:
        draft.progress[max_id_key] = get_max_id(draft, policy.table)
    state = draft.revision(
        state_table, changes.select(*policy.key), changes.count(), changes.schema
    )
    all_changes = state.rows.unionByName(
        changes.withColumn("in_batch", F.lit(True)), allowMissingColumns=True
    )
    compacted = materialize(
        compact_changes(all_changes, policy, in_batch=F.bool_or("in_batch"))
    )

    def write_table() -> tuple[DataFrame, DataFrame]:
        pending = collapse_compacted_changes(compacted.filter("in_batch"), policy)
        upsert = Upsert(
            (
                pending
                if inserts is None
                else pending.unionByName(collapse_changes(inserts, policy))
            ),
            policy,
        )
        return upsert.write_and_compare(
            draft, restated_above=draft.progress[max_id_key]
        )

    new_state = explode_compacted_changes(compacted, policy).select(changes.columns)
    return run_concurrently(draft.spark, write_table, lambda: state.replace(new_state))[
        0
    ]


def stream_orders(deliveries: Deliveries, keep_summary: bool = False) -> StreamingQuery:
    """Upsert order records into the order table, and maintain the daily summary if ``keep_summary`` is set.

    An existing summary is always maintained. Only the days and stores affected by a batch are re-aggregated.
    """

    def merge_and_summarize(draft: Publication, records: DataFrame) -> None:
        before, after = _merge_batch(draft, ORDER_POLICY, build_record_changes(records))
        if DAILY_SUMMARY in draft.tables:
            store_days = materialize(
                reports.filter_completed_orders(before.unionByName(after))
                .select(*reports.STORE_DAY_KEYS)
                .distinct()
            )
            replace_groups(
                draft,
                DAILY_SUMMARY,
                store_days,
                _summarize_store_days(draft, store_days),
            )
        elif keep_summary:
            draft.replace(
                DAILY_SUMMARY,
                reports.daily_summary(draft.read(ORDERS)),
                reports.STORE_DAY_KEYS[:1],
            )

    def process_batch(draft: Publication, records: DataFrame) -> None:
        run_concurrently(
            draft.spark,
            lambda: merge_and_summarize(draft, records),
            lambda: add_missing(
                draft, REFUSED_RECORDS, refused_records(records), ["run_id", "seq"]
            ),
        )

    return deliveries.publish(
        "orders", process_batch, with_rejection_reason(*deliveries.read(RECORDS))
    )


def _summarize_store_days(draft: Publication, store_days: DataFrame) -> DataFrame:
    """Compute the daily summary for ``store_days``. Filter and aggregate before joining to avoid shuffling orders."""
    orders, _ = split_by_bloom_filter(
        draft.read(ORDERS, near=store_days), store_days, store_days.count()
    )
    return join_group_summaries(
        reports.daily_summary(orders), store_days, reports.STORE_DAY_KEYS, "left_semi"
    )


def stream_items(deliveries: Deliveries) -> StreamingQuery:
    """Maintain the line table and the product report from raw item sightings.

    An order's date reflects the order table as of the last update to that order's lines for the product.
    """
    [sightings] = deliveries.read(ITEM_SIGHTINGS)

    def process_batch(draft: Publication, items: DataFrame) -> None:
        # Lines with a null UUID never match on the merge key, so they must be deduplicated before the merge.
        keyed = items.filter(F.isnotnull("order_uuid"))
        keyless = items.filter(F.isnull("order_uuid"))
        positions = keyless.select(*ITEM_POSITION).distinct()
        unseen = keyless.join(
            draft.read(KEYLESS_ITEMS, positions.schema, near=positions),
            positions.columns,
            "left_anti",
        )
        run_concurrently(
            draft.spark,
            lambda: follow_lines(
                draft,
                *_merge_batch(
                    draft, LINE_POLICY, line_changes(keyed), line_changes(unseen)
                ),
            ),
            lambda: add_missing(draft, KEYLESS_ITEMS, positions, ITEM_POSITION),
            lambda: add_missing(
                draft, REFUSED_ITEMS, refused_items(items), ITEM_POSITION
            ),
        )

    return deliveries.publish("items", process_batch, clean_items(sightings))
