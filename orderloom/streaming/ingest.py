"""Streaming versions of the batch loads, for input that arrives complete and in order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderloom.operators.arrivals import PAGES, get_feed_arrivals
from orderloom.operators.pages import DEFAULT_ID_LABEL
from orderloom.plans.exports import write_exports
from orderloom.plans.ingest import (
    record_refused_input,
    find_unpublished_input,
    write_new_input,
)
from orderloom.schemas import CAPTURES, EXPORTS, RECORDS, RUNS
from orderloom.scratch import materialize
from orderloom.sources.catalog import Catalog
from orderloom.sources.tables import read_table
from orderloom.sources.warehouse import Publication
from orderloom.streaming.deliveries import Deliveries


def stream_runs(
    deliveries: Deliveries,
    settings_dir: str,
    id_label: str = DEFAULT_ID_LABEL,
    database: str | None = None,
) -> StreamingQuery:
    """Update the three tables and their views as each run's pages and records arrive, in ``run_id`` order.

    Run settings are reloaded from the data directory ``settings_dir`` for each micro-batch. There is no
    watermark: a repeated order is treated as an update however late it arrives. Redelivered runs are skipped.
    Pages of a run without settings are recorded as rejected, and are processed if redelivered once settings exist.
    """
    Catalog(deliveries.warehouse, database).ensure()

    def process_batch(
        draft: Publication, captures: DataFrame, records: DataFrame
    ) -> None:
        run_ids = captures.select("run_id").union(records.select("run_id")).distinct()
        runs = materialize(
            read_table(draft.spark, settings_dir, RUNS).join(
                run_ids, "run_id", "left_semi"
            )
        )
        write_new_input(
            draft,
            find_unpublished_input(draft, runs, captures, records),
            runs,
            captures,
            records,
            id_label,
        )
        pages = get_feed_arrivals(captures, PAGES, F.col("capture_id"))
        record_refused_input(
            draft, pages.join(runs, "run_id", "left_anti"), "run_without_settings"
        )

    return deliveries.publish(
        "runs", process_batch, *deliveries.read(CAPTURES, RECORDS)
    )


def stream_exports(deliveries: Deliveries) -> StreamingQuery:
    """Load CSV exports as they arrive, in ``file_id`` order, and record each file's result in a ledger."""
    return deliveries.publish("exports", write_exports, *deliveries.read(EXPORTS))
