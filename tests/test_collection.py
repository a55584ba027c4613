"""Full-table tests for extracting per-run results from captured pages, against brute-force implementations."""

from collections import defaultdict
from datetime import timedelta

import pytest

from orderloom.plans import audits, collection
from orderloom.schemas import CAPTURES
from orderloom.sources.warehouse import Warehouse
from tests.brute_force.ingestion import ingestion_of
from tests.brute_force.pages import (
    extract_customer,
    fields_of,
    extract_linked_uuids,
    parse_nodes,
    extract_order_uuid,
)
from tests.support import assert_rows_equal


def parse_detail_pages(data):
    pages = [capture for capture in data.rows(CAPTURES) if capture["kind"] == "detail"]
    return [
        (page, fields_of(page["html"])) for page in pages if page["html"] is not None
    ]


def only(rows, *columns):
    return [{name: row[name] for name in columns} for row in rows]


def get_processed_orders(data):
    return [
        order
        for order in ingestion_of(data).work
        if order["outcome"] in ("good", "not_captured", "load_failed")
    ]


def test_order_links(spark, data):
    expected = [
        {**page, "link_pos": position, "order_uuid": uuid}
        for page in data.rows(CAPTURES)
        if page["kind"] == "list"
        for position, uuid in enumerate(extract_linked_uuids(page["html"]), 1)
    ]
    expected = only(
        expected, "capture_id", "link_pos", "run_id", "page_no", "order_uuid"
    )
    assert_rows_equal(collection.extract_order_links(spark, data), expected)


def test_distinct_order_links(spark, data):
    assert_rows_equal(
        collection.distinct_order_links(spark, data),
        [order["link"] for order in ingestion_of(data).work],
    )


def test_list_page_audit(spark, data):
    assert_rows_equal(
        collection.list_page_audit(spark, data), ingestion_of(data).paging
    )


def test_date_window(spark, data):
    orders_in_window = [order for order in ingestion_of(data).work if order["seq"]]
    expected = only(
        orders_in_window, "run_id", "order_uuid", "list_pos", "capture_id", "order_date"
    )
    assert_rows_equal(collection.filter_date_window(spark, data), expected)


def test_cap_orders(spark, data):
    assert_rows_equal(
        collection.cap_orders(spark, data),
        only(get_processed_orders(data), "run_id", "order_uuid", "seq", "list_pos"),
    )


def test_failed_pages_are_written_to_separate_table(spark, data, tmp_path):
    expected = only(
        get_processed_orders(data),
        "run_id",
        "seq",
        "order_uuid",
        "capture_id",
        "outcome",
    )
    assert_rows_equal(collection.split_failed_pages(spark, data, tmp_path), expected)
    failed_orders = [order for order in expected if order["outcome"] != "good"]
    assert_rows_equal(Warehouse(spark, tmp_path).read("failed_pages"), failed_orders)


def test_retry_worklist(spark, data):
    listings_by_uuid = defaultdict(list)
    for order in ingestion_of(data).work:
        listings_by_uuid[order["order_uuid"]].append(order)
    expected = [
        {
            "order_uuid": uuid,
            "runs_listed": len(listings),
            "last_run_id": listings[-1]["run_id"],
            "reason": listings[-1]["outcome"],
        }
        for uuid, listings in listings_by_uuid.items()
        if all(order["outcome"] != "good" for order in listings)
    ]
    assert_rows_equal(collection.retry_worklist(spark, data), expected)


def test_extraction_audit(spark, data):
    def build_audit_row(order):
        fields = fields_of(order["page"]["html"])
        return {
            **{name: order[name] for name in ("run_id", "seq", "order_uuid")},
            **{name: fields[name] for name in ("order_id", "customer_name")},
            **{
                f"has_{name}": fields[name][0] is not None
                for name in ("email", "phone")
            },
            "item_count": len(fields["line_items"]),
        }

    expected = [
        build_audit_row(order)
        for order in get_processed_orders(data)
        if order["outcome"] == "good"
    ]
    assert_rows_equal(collection.extraction_audit(spark, data), expected)


@pytest.mark.parametrize(
    "query, columns",
    [
        (collection.extract_page_text, ["heading", "customer_name", "body_text"]),
        (collection.extract_order_number, ["order_id"]),
        (collection.extract_customer_name, ["customer_name"]),
    ],
)
def test_page_text(spark, data, query, columns):
    expected = only(
        [page | fields for page, fields in parse_detail_pages(data)],
        "capture_id",
        *columns,
    )
    assert_rows_equal(query(spark, data), expected)


@pytest.mark.parametrize("name", ["phone", "email", "customer_id"])
def test_contact_fields(spark, data, name):
    expected = [
        {
            "capture_id": page["capture_id"],
            name: fields[name][0],
            "found_by": fields[name][1],
        }
        for page, fields in parse_detail_pages(data)
    ]
    assert_rows_equal(getattr(collection, f"extract_{name}")(spark, data), expected)


def test_line_items(spark, data):
    expected = [
        {
            "capture_id": page["capture_id"],
            "order_uuid": extract_order_uuid(page["url"]),
            "order_id": fields["order_id"],
        }
        | {"item_pos": position, **item}
        for page, fields in parse_detail_pages(data)
        for position, item in enumerate(fields["line_items"], 1)
    ]
    assert_rows_equal(collection.extract_line_items(spark, data), expected)


def test_order_details(spark, data):
    def extract_details(page):
        if page["html"] is None:
            return {
                "error": "load_failed",
                "order_key": None,
                "customer": None,
                "line_items": None,
            }
        fields = fields_of(page["html"])
        order_key = {
            "order_uuid": extract_order_uuid(page["url"]),
            "order_id": fields["order_id"],
        }
        details = {
            "order_key": order_key,
            "customer": extract_customer(fields),
            "line_items": fields["line_items"],
        }
        return {"error": None, **details}

    pages = [capture for capture in data.rows(CAPTURES) if capture["kind"] == "detail"]
    expected = [
        {
            "capture_id": page["capture_id"],
            "run_id": page["run_id"],
            **extract_details(page),
        }
        for page in pages
    ]
    assert_rows_equal(collection.extract_order_details(spark, data), expected)


def test_extraction_drift(spark, data):
    pages_by_day = defaultdict(list)
    for page, fields in parse_detail_pages(data):
        pages_by_day[page["captured_at"].date()].append(
            fields | extract_customer(fields)
        )

    def compute_item_rate(pages):
        return (
            sum(bool(page["line_items"]) for page in pages) / len(pages)
            if pages
            else None
        )

    metric_fields = {
        "order_id": "order_id",
        "customer_id": "customer_id",
        "email": "email",
        "phone": "phone",
    }
    metric_fields |= {"name": "customer_name", "items": "line_items"}
    expected = [
        {
            "capture_day": day,
            "pages": len(pages),
            **{
                f"with_{metric}": sum(bool(page[field]) for page in pages)
                for metric, field in metric_fields.items()
            },
            "item_rate": compute_item_rate(pages),
            "prior_item_rate": compute_item_rate(
                [
                    page
                    for days_ago in range(1, 8)
                    for page in pages_by_day.get(day - timedelta(days_ago), [])
                ]
            ),
        }
        for day, pages in pages_by_day.items()
    ]
    assert_rows_equal(audits.extraction_drift(spark, data), expected)


def test_markup_profile(spark, data):
    occurrences = defaultdict(list)
    for page, fields in parse_detail_pages(data):
        page_info = (page["captured_at"], page["capture_id"], not fields["line_items"])
        for node in parse_nodes(page["html"]):
            markers = {("class", token) for token in node["class"].split()}
            markers |= {
                (name, node[name])
                for name in ("data-test-id", "data-testid")
                if node[name]
            }
            for marker in markers:
                occurrences[node.tag, *marker].append(page_info)
    expected = [
        {
            **dict(zip(("tag", "attribute", "marker"), key)),
            "element_count": len(pages),
            "page_count": len(set(pages)),
            "itemless_pages": sum(is_itemless for _, _, is_itemless in set(pages)),
            "first_seen": min(pages)[0],
        }
        for key, pages in occurrences.items()
    ]
    assert_rows_equal(audits.markup_profile(spark, data), expected)
