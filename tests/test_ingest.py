"""Test the scheduled ingestion job against a run-by-run reference implementation, including failures and reruns."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from orderloom.functions import markup
from orderloom.functions.json_text import is_json
from orderloom.operators import orders
from orderloom.plans import collection, ingest, merges
from orderloom.plans.sql import load_sql
from orderloom.schemas import CAPTURES, CONTACTS, LINES, ORDERS, RECORDS, STORED_TABLES
from orderloom.sources.warehouse import Warehouse
from tests.brute_force.ingestion import Ingestion, ingestion_of
from tests.support import (
    Data,
    assert_merged,
    assert_rows_equal,
    collect_by_key,
    collect_rows,
)


def assert_ingested(read_table, data, expected: Ingestion):
    for table in STORED_TABLES:
        assert_merged(read_table(table), expected.tables.rows(table), data.rows(table))


def places(rows) -> list[tuple]:
    return sorted((row["run_id"], row["seq"]) for row in collect_rows(rows))


def test_records_are_validated_once_for_merge_and_quarantine(
    spark, data_folder, tmp_path, monkeypatch
):
    validation_calls = []
    monkeypatch.setattr(
        orders, "is_json", lambda text: validation_calls.append(text) or is_json(text)
    )
    merges.upsert_orders(spark, data_folder("awkward1"), tmp_path)
    assert len(validation_calls) == 1
    assert "invalid_json" in {
        row["reason"]
        for row in collect_rows(Warehouse(spark, tmp_path).read("refused_records"))
    }


@pytest.mark.parametrize(
    "table, job",
    [
        (ORDERS, ingest.ingest_order_facts),
        (CONTACTS, ingest.ingest_customer_contacts),
        (LINES, ingest.ingest_order_lines),
    ],
)
def test_single_table_ingestion_matches_reference(spark, data, table, job):
    assert_merged(
        job(spark, data), ingestion_of(data).tables.rows(table), data.rows(table)
    )


def test_backfill_is_idempotent(spark, data_folder, tmp_path):
    data = data_folder("awkward1")
    expected = Ingestion(data, window=(date(2026, 4, 1), date(2026, 4, 20)))
    expected_data = Data.write(
        tmp_path / "expected",
        **{table: expected.tables.rows(table) for table in STORED_TABLES}
    )
    for _ in range(2):
        report_df = ingest.ingest_backfill(
            spark, data, "4/1/2026", "04/20/2026", tmp_path / "warehouse"
        )
        assert_rows_equal(report_df, expected_data.sql(load_sql("product_sales")))
        lines_df = Warehouse(spark, tmp_path / "warehouse").read(LINES)
        assert_merged(lines_df, expected.tables.rows(LINES), data.rows(LINES))


@pytest.mark.parametrize(
    "bound", ["2026-04-01", "2/30/2026", " 4/1/2026", "4/1/26", ""]
)
def test_backfill_rejects_invalid_date_bound_before_writing(
    spark, data_folder, tmp_path, bound
):
    with pytest.raises(ValueError, match="month/day/year"):
        ingest.ingest_backfill(
            spark, data_folder("awkward1"), bound, "4/20/2026", tmp_path
        )
    assert not list(tmp_path.iterdir())


class FailingWarehouse(Warehouse):
    """Warehouse that fails writes to the order lines table once any runs have been published."""

    def write_folder(self, table, version, df):
        if table == LINES and ingest.PUBLISHED_INPUT in self.current().tables:
            raise OSError("no space left")
        return super().write_folder(table, version, df)


@pytest.mark.parametrize("job", [ingest.ingest_run, collection.extraction_audit])
def test_only_list_pages_and_good_pages_are_parsed(
    spark, data_folder, monkeypatch, job
):
    data = data_folder("awkward1")
    parsed_ids = []
    original_probe_pages = markup.probe_pages

    def probe_pages_spy(pages_df, **extractors):
        parsed_ids.extend(collect_by_key(pages_df, "capture_id"))
        return original_probe_pages(pages_df, **extractors)

    monkeypatch.setattr(markup, "probe_pages", probe_pages_spy)
    job(spark, data)
    worklist = ingestion_of(data).work
    assert {"outside_window", "over_cap"} <= {order["outcome"] for order in worklist}
    good_page_ids = [
        order["page"]["capture_id"] for order in worklist if order["outcome"] == "good"
    ]
    list_page_ids = [
        page["capture_id"] for page in data.rows(CAPTURES) if page["kind"] == "list"
    ]
    assert sorted(parsed_ids) == sorted(good_page_ids + list_page_ids)
