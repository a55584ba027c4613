"""Reference implementation of CSV export loading, using the standard library."""

import csv
import io
import re
from datetime import UTC, date, datetime

from orderloom.operators.exports import OPTIONAL_COLUMNS
from orderloom.schemas import (
    DATE,
    EXPORTS,
    TIMESTAMP,
    INT,
    MONEY,
    ORDER_COLUMNS,
    ORDERS,
)
from tests.brute_force.pages import cents
from tests.brute_force.tables import Tables, is_json
from tests.support import Data

csv.field_size_limit(1 << 30)


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


_PARSERS = {
    DATE: (r"\d{4}-\d\d-\d\d", date.fromisoformat),
    TIMESTAMP: (
        r"\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?",
        _parse_timestamp,
    ),
    INT: (
        r"[+-]?\d+",
        lambda text: int(text) if -(2**31) <= int(text) < 2**31 else None,
    ),
    MONEY: (r"[+-]?(\d+\.?\d*|\.\d+)", cents),
}


def _parse_cell(column: str, cell: str):
    if ORDER_COLUMNS[column] not in _PARSERS:
        return None if column == "raw_data" and not is_json(cell) else cell
    pattern, parse = _PARSERS[ORDER_COLUMNS[column]]
    try:
        return parse(cell) if re.fullmatch(pattern, cell, re.ASCII) else None
    except ValueError:
        return None


def _parse_record(cells: dict) -> dict:
    record = {
        name: _parse_cell(name, cells[name]) if cells.get(name) else None
        for name in ORDER_COLUMNS
    }
    bad_columns = [
        name
        for name, value in record.items()
        if value is None and (cells.get(name) or name == "order_id")
    ]
    return {**record, "bad_columns": sorted(bad_columns)}


def read_export(file: dict) -> tuple[dict, list[dict]]:
    """Parse an export file and return its validation result and records."""
    result = {
        "file_id": file["file_id"],
        "missing_columns": None,
        "record_count": None,
        "bad_count": None,
    }
    buffer = io.StringIO(
        (file["csv_text"] or "").removeprefix("\N{BYTE ORDER MARK}"), newline=""
    )
    try:
        rows = [row for row in csv.reader(buffer, strict=True) if row]
    except csv.Error:
        return {**result, "verdict": "malformed"}, []
    if not rows:
        return {**result, "verdict": "empty"}, []
    header, *rows = rows
    if len(set(header)) < len(header) or any(len(row) != len(header) for row in rows):
        return {**result, "verdict": "malformed"}, []

    result.update(
        missing_columns=sorted(set(ORDER_COLUMNS) - {*OPTIONAL_COLUMNS, *header}),
        record_count=len(rows),
    )
    if result["missing_columns"]:
        return {**result, "verdict": "missing_columns"}, []
    records = [
        {
            "file_id": file["file_id"],
            "row_no": row_no,
            **_parse_record(dict(zip(header, row))),
        }
        for row_no, row in enumerate(rows, 1)
    ]
    bad_count = sum(bool(record["bad_columns"]) for record in records)
    return {
        **result,
        "verdict": "bad_records" if bad_count else "ok",
        "bad_count": bad_count,
    }, records


def load_exports(data: Data) -> tuple[list[dict], list[dict]]:
    """Load all exports and return the resulting order table and the ledger."""
    tables, ledger = Tables(data.rows(ORDERS)), []
    for file in sorted(data.rows(EXPORTS), key=lambda file: file["file_id"]):
        result, records = read_export(file)
        entry = {
            "file_id": file["file_id"],
            "verdict": result["verdict"],
            "inserted": 0,
            "updated": 0,
        }
        for record in records if result["verdict"] == "ok" else []:
            entry[
                "updated" if tables.has_order(record["order_id"]) else "inserted"
            ] += 1
            tables.apply_record(record, file["received_at"])
        ledger.append(entry)
    return tables.rows(ORDERS), ledger
