"""Streaming results match the batch jobs however the input is split, and replaying a batch is idempotent."""

import random
from collections import Counter
from datetime import date
from decimal import Decimal
from functools import partial
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from orderloom.plans.sql import load_sql
from orderloom.schemas import (
    CAPTURES,
    CONTACTS,
    EXPORTS,
    ITEM_SIGHTINGS,
    LINES,
    ORDER_SIGHTINGS,
    ORDERS,
    RECORDS,
    STORED_TABLES,
)
from orderloom.sources.files import table_path
from orderloom.sources.warehouse import Warehouse
from orderloom.streaming import enrichment, ingest, merges, monitors
from orderloom.streaming.deliveries import Deliveries
from tests.brute_force import streams
from tests.brute_force.exports import load_exports
from tests.brute_force.ingestion import ingestion_of
from tests.support import (
    Data,
    create_arrow_table,
    assert_merged,
    assert_rows_equal,
    at,
    collect_by_key,
    collect_rows,
    make_uuid,
)


class StreamingEnvironment:
    """A landing directory and a warehouse seeded with the stored tables of ``data``."""

    def __init__(self, spark, data, folder):
        self.data = data
        self.folder = folder
        self.landed = 0
        # Keep folders small so that every batch exercises folder pruning.
        self.warehouse = Warehouse(spark, folder / "warehouse", rows_per_folder=50)
        self.warehouse.start_from(data, *STORED_TABLES)
        (folder / "landing").mkdir()
        self.deliveries = Deliveries(str(folder / "landing"), self.warehouse)

    def land(self, **tables):
        self.landed += 1
        staging_dir = self.folder / f"delivery-{self.landed}"
        staging_dir.mkdir()
        for table, rows in tables.items():
            pq.write_table(
                create_arrow_table(table, rows), table_path(staging_dir, table)
            )
        staging_dir.rename(self.folder / "landing" / staging_dir.name)

    def run(self, start_stream):
        query = start_stream(self.deliveries)
        query.awaitTermination()
        assert not any(progress.stateOperators for progress in query.recentProgress)
        return self.warehouse.current()

    def deliver_shuffled(self, table, start_stream, parts=2):
        """Split ``table`` into random deliveries, run the stream after each, and return the resulting versions."""
        rows = random.Random(5).sample(
            self.data.rows(table), len(self.data.rows(table))
        )
        versions = []
        for part_index in range(parts):
            self.land(**{table: rows[part_index::parts]})
            versions.append(self.run(start_stream))
        return versions

    def assert_replay_changes_nothing(self, start_stream):
        """Assert that replaying the last micro-batch publishes no new version.

        Deleting the last checkpoint commit simulates a crash right after publishing.
        """
        [commits_dir] = (self.folder / "warehouse" / "_streams").glob("*/commits")
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        for path in (
            commits_dir / str(last_batch_id),
            commits_dir / f".{last_batch_id}.crc",
        ):
            path.unlink(missing_ok=True)
        version_before = self.warehouse.current().number
        assert self.run(start_stream).number == version_before
        assert (commits_dir / str(last_batch_id)).exists()


@pytest.fixture
def site(spark, data_folder, tmp_path):
    return StreamingEnvironment(spark, data_folder("awkward1"), tmp_path)


def test_stream_runs_matches_batch(site):
    data = site.data
    start_stream = partial(ingest.stream_runs, settings_dir=site.data)
    # Run 6 is delivered twice.
    for run_ids in (range(7), range(6, 14)):
        feeds = {table: data.rows(table) for table in (CAPTURES, RECORDS)}
        site.land(
            **{
                table: [row for row in rows if row["run_id"] in run_ids]
                for table, rows in feeds.items()
            }
        )
        version = site.run(start_stream)
    expected = ingestion_of(data)
    for table in STORED_TABLES:
        assert_merged(
            version.read(table), expected.tables.rows(table), data.rows(table)
        )
    assert_rows_equal(version.read("run_log"), expected.counters)
    site.assert_replay_changes_nothing(start_stream)


def test_stream_exports_matches_batch(site):
    files = site.data.rows(EXPORTS)
    # Three files are delivered twice.
    for batch in (files[:9], files[6:]):
        site.land(export_files=batch)
        version = site.run(ingest.stream_exports)
    expected_orders, expected_ledger = load_exports(site.data)
    assert_merged(version.read(ORDERS), expected_orders, site.data.rows(ORDERS))
    assert_rows_equal(version.read("export_ledger"), expected_ledger)
    site.assert_replay_changes_nothing(ingest.stream_exports)


def test_stream_orders_upserts_orders_and_updates_daily_summary(site):
    data = site.data
    start_stream = partial(merges.stream_orders, keep_summary=True)
    first, *_, last = site.deliver_shuffled(RECORDS, start_stream, parts=3)
    assert_merged(
        last.read(ORDERS), data.sql(load_sql("upsert_orders")), data.rows(ORDERS)
    )
    assert (
        collect_by_key(first.read(ORDERS), "order_id", "id").items()
        <= collect_by_key(last.read(ORDERS), "order_id", "id").items()
    )
    assert_rows_equal(
        last.read("daily_summary"),
        data.sql(load_sql("daily_summary", order_facts="upsert_orders")),
    )

    record_keys = {(row["run_id"], row["seq"]) for row in data.rows(RECORDS)}
    assert last.read("refused_records").count() == len(record_keys) - len(
        data.sql(load_sql("accepted_records"))
    )
    site.assert_replay_changes_nothing(start_stream)


def test_stream_items_upserts_lines_and_updates_product_sales(site):
    data = site.data
    *_, last = site.deliver_shuffled(ITEM_SIGHTINGS, merges.stream_items)
    assert_merged(
        last.read(LINES), data.sql(load_sql("upsert_order_items")), data.rows(LINES)
    )
    assert_rows_equal(
        last.read("product_sales"),
        data.sql(load_sql("product_sales", order_lines="upsert_order_items")),
    )
    rejected = [
        item
        for item in data.sql(load_sql("cleaned_items"))
        if item["product_name"] and not item["is_usable"]
    ]
    assert last.read("refused_items").count() == len(rejected)


def test_stream_enrichment_matches_batch_and_preserves_contact_ids(site):
    first, *_, last = site.deliver_shuffled(
        ORDER_SIGHTINGS, enrichment.stream_enrichment, parts=3
    )
    assert_rows_equal(
        enrichment.enriched_customers(last), streams.enriched_customers(site.data)
    )
    first_ids, last_ids = (
        collect_by_key(version.read(CONTACTS), "customer_id", "id")
        for version in (first, last)
    )
    assert first_ids.items() <= last_ids.items()


def test_stream_capture_failures_matches_batch(site):
    *_, last = site.deliver_shuffled(
        CAPTURES, partial(monitors.stream_capture_failures, settings_dir=site.data)
    )
    assert_rows_equal(
        last.read("capture_failures"), streams.capture_failures(site.data)
    )


def test_running_stream_does_not_drop_late_data(site):
    deliveries = Deliveries(
        site.deliveries.landing, site.warehouse, every="200 milliseconds"
    )
    query = monitors.stream_capture_failures(deliveries, site.data)
    try:
        for day in (20, 21, 1):
            site.land(
                page_captures=[
                    {
                        "run_id": 1,
                        "kind": "detail",
                        "captured_at": at(f"2026-05-{day:02} 12:00"),
                    }
                ]
            )
            query.processAllAvailable()
    finally:
        query.stop()
    assert {
        row["window_start"].day
        for row in collect_rows(site.warehouse.read("capture_failures"))
    } == {1, 20, 21}


def test_stream_link_matches_output_matches_batch(site):
    *_, last = site.deliver_shuffled(CAPTURES, monitors.stream_link_matches)
    assert_rows_equal(last.read("link_matches"), streams.link_matches(site.data))


def test_missing_checkpoint_fails_instead_of_skipping_batches(site):
    with site.warehouse.publication() as draft:
        draft.progress["exports"] = 7
    site.land(export_files=[])
    with pytest.raises(StreamingQueryException, match="lost its saved progress"):
        site.run(ingest.stream_exports)


def test_detects_checkpoint_loss_after_first_batch(site):
    site.land(order_lines=[{"product_name": "Tea"}])
    site.run(monitors.stream_product_counts)
    (site.folder / "warehouse" / "_streams").rename(site.folder / "mislaid")
    site.land(order_lines=[{"product_name": "Coffee"}])
    with pytest.raises(StreamingQueryException, match="lost its saved progress"):
        site.run(monitors.stream_product_counts)


def test_small_delivery_prunes_folders_by_key(spark, tmp_path):
    keys = [
        {"id": i, "order_id": f"{i:03}", "order_uuid": make_uuid(i)} for i in range(200)
    ]
    order_defaults = {"status": "Complete", "gross_sales": Decimal(1)}
    orders = [
        {**key, **order_defaults, "order_date": date(2026, 1, 1 + key["id"] // 10)}
        for key in keys
    ]
    lines = [
        {
            **key,
            "product_name": "Tea",
            "category": "",
            "qty": 1,
            "item_total": Decimal(1),
        }
        for key in keys
    ]
    env = StreamingEnvironment(
        spark,
        Data.write(tmp_path / "data", order_facts=orders, order_lines=lines),
        tmp_path,
    )

    def ingest_order_update(run_id: int):
        base_record = {"run_id": run_id, "seq": 1, **keys[run_id]}
        item = {**base_record, "item_pos": 1, "name_text": "Tea", "total_text": "3"}
        env.land(
            order_records=[
                {**base_record, **order_defaults, "gross_sales": Decimal(3)}
            ],
            item_sightings=[item],
        )
        env.run(partial(merges.stream_orders, keep_summary=True))
        return env.run(merges.stream_items)

    # Corrupt every folder except the first, so that the test fails if any of them is read.
    first = ingest_order_update(1)
    for table in (ORDERS, LINES, "product_sales_by_order"):
        assert len(first.folders(table)) > 3
        for folder in first.folders(table)[1:]:
            [file] = Path(urlparse(folder["path"]).path).glob("*.parquet")
            file.write_text("unreadable")
    last = ingest_order_update(2)
    assert (
        collect_by_key(last.read("daily_summary"), "order_date", "gross_revenue")[
            date(2026, 1, 1)
        ]
        == 14
    )
    assert collect_by_key(
        last.read("product_sales"), "product_name", "order_count", "total_revenue"
    ) == {"Tea": (200, 204)}


def test_finds_heavy_hitters_when_cardinality_exceeds_counter_limit(site):
    lines = [{"product_name": f"rare {i}"} for i in range(9_000)] + [
        {"product_name": None}
    ] * 500
    lines += [
        {"product_name": name} for name in Counter(hot=900, warm=51, cool=29).elements()
    ]
    exact_counts = Counter(
        line["product_name"] for line in lines if line["product_name"]
    )
    for batch in (lines[::2], lines[1::2]):
        site.land(order_lines=batch)
        version = site.run(monitors.stream_product_counts)
        assert version.read("product_counters").count() <= 2_000

    heavy_hitters = collect_rows(monitors.heavy_hitter_products(version))
    assert {row["product_name"] for row in heavy_hitters} == {"hot", "warm"}
    for row in heavy_hitters:
        assert row["total_lines"] == exact_counts.total()
        assert (
            0
            <= exact_counts[row["product_name"]] - row["approx_lines"]
            <= exact_counts.total() / 2_001
        )
