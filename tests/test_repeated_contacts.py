"""Test that multiple contact rows per customer do not duplicate orders. Emails and phone numbers are synthetic."""

from datetime import date

import pytest

from orderloom.analytics.reports import build_view_definitions
from orderloom.plans import reports
from orderloom.plans.sql import load_sql
from orderloom.schemas import STORED_TABLES
from orderloom.sources.files import table_path
from tests.support import Data, assert_rows_equal, collect_by_key

ORDER_DEFAULTS = {
    "status": "Complete",
    "order_date": date(2026, 1, 5),
    "store_name": "North",
}
ORDERS = [
    {"id": 1, "order_id": "1", "customer_id": "7", **ORDER_DEFAULTS},
    {"id": 2, "order_id": "1", "customer_id": "7", **ORDER_DEFAULTS},
    {"id": 3, "order_id": "3", "customer_id": "8", **ORDER_DEFAULTS},
    {"id": 4, "order_id": "4", "customer_id": "07", **ORDER_DEFAULTS},
    {"id": 5, "order_id": "5", "customer_id": None, **ORDER_DEFAULTS},
]
CONTACTS = [
    {"id": 10, "customer_id": "7", "email": "old@example.com", "phone": "555-0100"},
    {"id": 30, "customer_id": "7", "email": None, "phone": "555-0102"},
    {"id": 20, "customer_id": "7", "email": "later@example.com", "phone": "555-0101"},
    {"id": 15, "customer_id": "8", "email": "only@example.com", "phone": None},
]
EXPECTED_CONTACTS = {
    1: (None, "555-0102"),
    2: (None, "555-0102"),
    3: ("only@example.com", None),
    4: (None, None),
    5: (None, None),
}


@pytest.fixture
def shop(tmp_path):
    return Data.write(tmp_path, order_facts=ORDERS, customer_contacts=CONTACTS)


def test_report_and_view_use_email_and_phone_from_highest_contact_id(spark, shop):
    table_refs = {
        table: f"parquet.`{table_path(shop, table)}`" for table in STORED_TABLES
    }
    for enriched_df in (
        reports.orders_enriched(spark, shop),
        spark.sql(build_view_definitions(table_refs)["orders_enriched"]),
    ):
        assert collect_by_key(enriched_df, "id", "email", "phone") == EXPECTED_CONTACTS


@pytest.mark.parametrize(
    "query",
    [
        reports.orders_enriched,
        reports.contact_coverage,
        reports.customer_lifetime_value,
    ],
)
def test_orders_and_customers_are_not_double_counted(cluster_like, shop, query):
    assert_rows_equal(query(cluster_like, shop), shop.sql(load_sql(query.__name__)))
