"""Test that sketch-based estimates are within tolerance of the exact values."""

from bisect import bisect_left, bisect_right

from orderloom.plans import reports
from orderloom.plans.sql import load_sql
from orderloom.sources.warehouse import Warehouse
from tests.support import collect_by_key, collect_rows


def assert_close(estimate_exact_pairs: list[tuple[int, int]]):
    errors = [
        (abs(estimate - exact), exact) for estimate, exact in estimate_exact_pairs
    ]
    assert all(
        error <= max(0.2 * exact, 3) and (exact or not error) for error, exact in errors
    )
    assert sum(error <= max(0.05 * exact, 2) for error, exact in errors) >= 0.99 * len(
        errors
    )


def index_by_group(rows, *group_columns) -> dict:
    return {
        tuple(row[column] for column in group_columns): row
        for row in collect_rows(rows)
    }


def test_product_reach(spark, data):
    exact = data.sql(
        """SELECT product_name, count(*) AS lines, count(DISTINCT order_id) AS orders,
                  count(DISTINCT nullif(customer_id, '')) AS customers
           FROM order_lines LEFT JOIN order_facts USING (order_id)
           WHERE product_name IS NOT NULL GROUP BY ALL"""
    )
    approx = collect_by_key(reports.approx_product_reach(spark, data), "product_name")
    assert collect_by_key(
        approx.values(), "product_name", "line_count"
    ) == collect_by_key(exact, "product_name", "lines")
    for measure in ("orders", "customers"):
        assert_close(
            [
                (approx[row["product_name"]][f"approx_{measure}"], row[measure])
                for row in exact
            ]
        )


def test_store_customers(spark, data, tmp_path):
    exact = data.sql(
        f"""SELECT store_name, order_month, count(*) AS orders, count(DISTINCT customer_id) AS customers,
                   ['store_month', 'store', 'month', 'all'][grouping(store_name, order_month) + 1] AS level
            FROM ({load_sql("store_sales")}) WHERE customer_id <> ''
            GROUP BY CUBE (store_name, order_month) HAVING count(*) > 0"""
    )
    group_columns = ("level", "store_name", "order_month")
    approx, exact = index_by_group(
        reports.approx_store_customers(spark, data, tmp_path), *group_columns
    ), index_by_group(exact, *group_columns)
    assert approx.keys() == exact.keys()
    assert all(
        approx[group]["total_orders"] == row["orders"] for group, row in exact.items()
    )
    assert_close(
        [
            (approx[group]["approx_customers"], row["customers"])
            for group, row in exact.items()
        ]
    )
    assert (
        Warehouse(spark, tmp_path)
        .read("daily_customer_sketches")
        .filter("length(customers) > 9000")
        .isEmpty()
    )


def test_order_value_percentiles(spark, data):
    exact = data.sql(
        """SELECT store_name, CAST(date_trunc('month', order_date) AS DATE) AS order_month,
                  list(gross_sales ORDER BY gross_sales) AS amounts
           FROM order_facts WHERE status = 'Complete' AND gross_sales IS NOT NULL GROUP BY ALL"""
    )
    group_columns = ("store_name", "order_month")
    approx = index_by_group(
        reports.approx_order_value_percentiles(spark, data), *group_columns
    )
    exact = index_by_group(exact, *group_columns)
    assert approx.keys() == exact.keys()
    for group, row in approx.items():
        amounts = exact[group]["amounts"]
        assert row["order_count"] == len(amounts)
        for column, quantile in {"p50": 0.5, "p90": 0.9, "p99": 0.99}.items():
            ranks = range(
                bisect_left(amounts, row[column]) + 1,
                bisect_right(amounts, row[column]) + 1,
            )
            assert any(
                abs(rank - quantile * len(amounts)) <= 0.005 * len(amounts) + 1
                for rank in ranks
            )
