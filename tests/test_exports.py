"""Tests for loading CSV order exports. The malformed files and cells are synthetic."""

from datetime import date
from decimal import Decimal

from orderloom.operators.exports import (
    REQUIRED_COLUMNS,
    extract_export_records,
    validate_files,
    parse_exports,
)
from orderloom.plans import exports
from orderloom.schemas import EXPORTS, ORDERS
from orderloom.sources.warehouse import Warehouse
from tests.brute_force.exports import load_exports, read_export
from tests.support import (
    assert_merged,
    assert_rows_equal,
    at,
    create_df,
    collect_by_key,
    collect_rows,
)

HEADER = ",".join(REQUIRED_COLUMNS)


def line(**cells: str) -> str:
    return ",".join(
        {"order_id": "1", **cells}.get(name, "") for name in REQUIRED_COLUMNS
    )


def parse_export_texts(spark, *csv_texts):
    files = (
        {"file_id": file_id, "csv_text": csv_text}
        for file_id, csv_text in enumerate(csv_texts)
    )
    return parse_exports(create_df(spark, EXPORTS, files))


def test_validate_export_files(spark, data):
    assert_rows_equal(
        exports.validate_export_files(spark, data),
        [read_export(file)[0] for file in data.rows(EXPORTS)],
    )


def test_load_order_records(spark, data):
    expected = [
        record for file in data.rows(EXPORTS) for record in read_export(file)[1]
    ]
    assert_rows_equal(exports.load_order_records(spark, data), expected)


def test_bulk_load(spark, data, tmp_path):
    expected_orders, expected_ledger = load_exports(data)
    assert_merged(
        exports.bulk_load_orders(spark, data, tmp_path),
        expected_orders,
        data.rows(ORDERS),
    )
    warehouse = Warehouse(spark, tmp_path)
    assert_rows_equal(warehouse.read("export_ledger"), expected_ledger)
    rejected_files = [entry for entry in expected_ledger if entry["verdict"] != "ok"]
    assert collect_by_key(
        warehouse.read("refused_files"), "file_id", "verdict"
    ) == collect_by_key(rejected_files, "file_id", "verdict")


def test_file_validation_edge_cases(spark):
    cases = [
        (None, "empty", None),
        ("\N{BYTE ORDER MARK}\r\n\n", "empty", None),
        (HEADER, "ok", 0),
        (f"\N{BYTE ORDER MARK}\n{HEADER}\r\n\r\n{line()}\n{line()}", "ok", 2),
        (f"{HEADER},extra\n{line()},\n", "ok", 1),
        (f"{HEADER},status\n", "malformed", None),
        (f"{HEADER}\n{line()},\n", "malformed", None),
        (f"{HEADER}\n \n", "malformed", None),
        (HEADER + "\n" + line(status='a"b'), "malformed", None),
        (HEADER + "\n" + line(status='"a"b'), "malformed", None),
        (HEADER + "\n" + line(store_name='"open'), "malformed", None),
        ('"', "malformed", None),
        (f"{HEADER.upper()}\n{line()}", "missing_columns", 1),
        ('order_id\n""\n', "missing_columns", 1),
        (HEADER + "\n" + line(order_id='""'), "bad_records", 1),
    ]
    actual = collect_by_key(
        validate_files(parse_export_texts(spark, *(case[0] for case in cases))),
        "file_id",
        "verdict",
        "record_count",
    )
    assert [(case[0], *actual[file_id]) for file_id, case in enumerate(cases)] == cases


def test_cell_parsing_edge_cases(spark):
    cases = [
        ("status", '" a,""b""\r\n\\"', ' a,"b"\r\n\\'),
        ("status", '""""', '"'),
        ("order_date", "2024-02-29", date(2024, 2, 29)),
        ("order_date", "2026-02-29", None),
        ("order_date", "2026-2-1", None),
        ("order_date", '"2026-02-01\n"', None),
        ("order_datetime", "2026-05-01 10:00:00", at("2026-05-01 10:00")),
        (
            "order_datetime",
            "2026-05-01T10:00:00.25-08:00",
            at("2026-05-01 18:00:00.25"),
        ),
        (
            "order_datetime",
            "2026-05-01T10:00:00.123456789Z",
            at("2026-05-01 10:00:00.123456"),
        ),
        ("order_datetime", "2026-05-01 24:00:00", None),
        ("order_datetime", "2026-05-01", None),
        ("item_quantity", "-2147483648", -(2**31)),
        ("item_quantity", "2147483648", None),
        ("item_quantity", " 2", None),
        ("sales_tax", "-1.005", Decimal("-1.01")),
        ("sales_tax", "+99999999.994", Decimal("99999999.99")),
        ("sales_tax", "99999999.995", None),
        ("sales_tax", "1e2", None),
    ]
    csv_text = "\n".join(
        [HEADER, *(line(**{column: cell}) for column, cell, _ in cases)]
    )
    records = collect_by_key(
        extract_export_records(parse_export_texts(spark, csv_text)), "row_no"
    )
    for row_no, (column, cell, expected) in enumerate(cases, 1):
        assert (cell, records[row_no][column]) == (cell, expected)
        assert records[row_no]["bad_columns"] == ([column] if expected is None else [])


def test_large_files_and_cells_are_not_truncated(spark):
    long_value = 'a "b",\n' * 50_000
    quoted = '"' + long_value.replace('"', '""') + '"'
    records = collect_rows(
        extract_export_records(
            parse_export_texts(
                spark, "\n".join([HEADER, *[line()] * 5_000, line(status=quoted)])
            )
        )
    )
    assert len(records) == 5_001
    assert records[-1]["status"] == long_value
