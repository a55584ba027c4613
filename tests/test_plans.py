"""What the physical plans must look like for the jobs to scale."""

import re

import pytest

from orderloom.plans import audits, collection, exports, merges, reports, sightings
from tests.support import assert_rows_equal, collect_rows


@pytest.fixture
def plan_of(cluster_like, data_folder, capsys):
    def explained(query) -> str:
        query(cluster_like, data_folder("awkward1")).explain("formatted")
        return capsys.readouterr().out

    return explained


def steps(plan: str, name: str) -> list[str]:
    """The descriptions of the plan's steps of one kind."""
    return re.findall(rf"^\(\d+\) {name}\b.*?(?=\n\n)", plan, re.DOTALL | re.MULTILINE)


def test_the_daily_summary_filters_and_prunes_in_the_scan_and_shuffles_once(plan_of):
    plan = plan_of(reports.daily_summary)
    [scan] = steps(plan, "Scan")
    assert "EqualTo(status,Complete)" in scan and "raw_data" not in scan
    assert len(steps(plan, "Exchange")) == 1


@pytest.mark.parametrize(
    "query",
    [reports.orders_enriched, reports.product_sales, sightings.unknown_customers],
)
def test_no_growing_table_is_broadcast_unchecked(plan_of, query):
    assert "Broadcast" not in plan_of(query)


@pytest.mark.parametrize(
    "query",
    [
        exports.load_order_records,
        merges.order_change_feed,
        sightings.clean_money_columns,
    ],
)
def test_files_documents_and_numbers_are_read_without_python(plan_of, query):
    assert not re.search("Python|Arrow|Pandas", plan_of(query))


@pytest.mark.parametrize(
    "query",
    [
        collection.extract_order_links,
        collection.extract_line_items,
        collection.extract_order_details,
        audits.extraction_drift,
        audits.markup_profile,
    ],
)
def test_pages_are_parsed_once(plan_of, query):
    assert len(steps(plan_of(query), "MapInArrow")) == 1


def test_the_top_products_are_cut_before_their_shuffle(plan_of):
    assert any(
        "Partial" in step
        for step in steps(plan_of(reports.top_products_per_store), "WindowGroupLimit")
    )


@pytest.mark.parametrize(
    "query", [collection.cap_orders, audits.order_status_history, merges.stamp_rows]
)
def test_results_outlive_everything_that_executors_held(
    cluster_like, data_folder, query
):
    result = query(cluster_like, data_folder("awkward1"))
    before = collect_rows(result)

    context = cluster_like.sparkContext._jsc
    environment = context.sc().env()
    environment.mapOutputTracker().removeOutputsOnExecutor(environment.executorId())
    for cached in context.getPersistentRDDs().values():
        cached.unpersist(True)
    assert_rows_equal(result, before)
