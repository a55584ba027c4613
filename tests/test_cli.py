"""End-to-end CLI tests, from an empty warehouse to a report. The pages and orders are synthetic."""

import os
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from orderloom import cli
from orderloom.operators.exports import REQUIRED_COLUMNS
from orderloom.schemas import ORDERS
from orderloom.sources.warehouse import Warehouse
from tests.support import (
    Data,
    assert_rows_equal,
    at,
    create_df,
    collect_by_key,
    make_uuid,
)


def run(*args) -> int:
    return cli.main([str(arg) for arg in args])


@pytest.fixture
def failing_run(tmp_path) -> Data:
    """Write a landing batch with a single run that captured only one of its two orders."""
    list_html = "".join(f"<a href=/orders/{make_uuid(number)}>" for number in (1, 2))
    detail_html = "<h1>Order #7</h1><div class=order-item><h3>Tea</h3><i class=total>$4.50</i></div>"
    captures = [
        {"capture_id": 1, "kind": "list", "url": "/orders", "html": list_html},
        {
            "capture_id": 2,
            "kind": "detail",
            "url": f"/orders/{make_uuid(1)}",
            "html": detail_html,
        },
    ]
    return Data.write(
        tmp_path / "landing" / "first",
        ingest_runs=[{"run_id": 1, "started_at": at("2026-06-01 06:00")}],
        page_captures=[
            {**capture, "run_id": 1, "captured_at": at("2026-06-01 06:01")}
            for capture in captures
        ],
    )


def test_stream_runs_reports_failure_and_refreshes_views(spark, failing_run, tmp_path):
    path_args = [
        "--data",
        failing_run,
        "--landing",
        tmp_path / "landing",
        "--warehouse",
        tmp_path / "warehouse",
    ]
    assert (
        run("stream", "runs", *path_args, "--database", "streamed")
        == cli.EXIT_RUNS_FAILED
    )
    assert collect_by_key(
        spark.table("streamed.product_sales"), "product_name", "order_count"
    ) == {"Tea": 1}
    assert run("stream", "runs", *path_args, "--database", "streamed") == 0


def test_ingest_reports_failed_run_after_committing_writes(
    spark, failing_run, tmp_path, capsys
):
    data = failing_run
    warehouse_path = tmp_path / "warehouse"
    assert (
        run(
            "ingest",
            "--data",
            data,
            "--warehouse",
            warehouse_path,
            "--database",
            "shop",
        )
        == cli.EXIT_RUNS_FAILED
    )
    assert (
        "orders: 1, customers: 0, items: 1, skipped: 1, errors: 1"
        in capsys.readouterr().out
    )
    assert collect_by_key(
        spark.table("shop.order_facts"), "order_id", "order_uuid"
    ) == {"7": make_uuid(1)}
    assert (
        run(
            "ingest",
            "--data",
            data,
            "--warehouse",
            warehouse_path,
            "--database",
            "shop",
        )
        == 0
    )

    assert (
        run(
            "query",
            "product_sales",
            "--data",
            warehouse_path,
            "--output",
            tmp_path / "report",
        )
        == 0
    )
    report = pq.read_table(tmp_path / "report").to_pylist()
    assert collect_by_key(report, "product_name", "total_revenue") == {
        "Tea": Decimal("4.50")
    }


def test_backfill_with_invalid_date_writes_nothing(spark, data_folder, tmp_path):
    assert (
        run(
            "backfill",
            "soon",
            "4/1/2026",
            "--data",
            data_folder("empty"),
            "--warehouse",
            tmp_path,
        )
        == os.EX_USAGE
    )
    assert not list(tmp_path.iterdir())


def test_compaction_preserves_rows_and_sort_order(cluster_like, data_folder, tmp_path):
    data = data_folder("awkward1")
    with Warehouse(
        cluster_like, tmp_path, rows_per_folder=5
    ).publication() as transaction:
        assert (
            len(
                transaction.replace(
                    ORDERS, create_df(cluster_like, ORDERS, data.rows(ORDERS))
                ).inputFiles()
            )
            > 1
        )
    assert (
        run("publish", "--compact", "--warehouse", tmp_path, "--database", "compacted")
        == 0
    )
    compacted_df = cluster_like.table("compacted.order_facts")
    assert_rows_equal(compacted_df, data.rows(ORDERS))
    order_ids = list(collect_by_key(compacted_df, "order_id"))
    assert len(compacted_df.inputFiles()) == 1 and order_ids == sorted(order_ids)


def test_stream_processes_landing_files(spark, data_folder, tmp_path):
    Data.write(
        tmp_path / "landing" / "first", order_lines=[{"id": 1, "product_name": "Tea"}]
    )
    path_args = [
        "--data",
        data_folder("empty"),
        "--landing",
        tmp_path / "landing",
        "--warehouse",
        tmp_path / "warehouse",
    ]
    assert run("stream", "product-counts", *path_args) == 0
    counters_df = Warehouse(spark, tmp_path / "warehouse").read("product_counters")
    assert collect_by_key(counters_df, "product_name", "approx_lines") == {"Tea": 1}


def test_csv_files_are_loaded_in_name_order(spark, tmp_path):
    exports_path = tmp_path / "exports"
    exports_path.mkdir()
    for name, order_id, status in [
        ("b", "1", "Complete"),
        ("a", "1", "Pending"),
        ("c", "", "Cancelled"),
    ]:
        cells = (
            {"order_id": order_id, "status": status}.get(column, "")
            for column in REQUIRED_COLUMNS
        )
        (exports_path / f"{name}.csv").write_text(
            f"{','.join(REQUIRED_COLUMNS)}\n{','.join(cells)}\n"
        )

    assert (
        run(
            "load-csv",
            exports_path,
            "--warehouse",
            tmp_path / "warehouse",
            "--database",
            "loaded",
        )
        == 0
    )
    assert collect_by_key(
        spark.table("loaded.daily_summary"), "store_name", "total_orders"
    ) == {None: 1}
    warehouse = Warehouse(spark, tmp_path / "warehouse")
    assert collect_by_key(warehouse.read(ORDERS), "order_id", "status") == {
        "1": "Complete"
    }
    assert collect_by_key(
        warehouse.read("refused_files"), "file_name", "file_id", "verdict"
    ) == {"c.csv": (3, "bad_records")}
