"""In-memory model of the three stored tables that applies one change at a time. New rows are not assigned an id."""

import json
from collections import defaultdict
from decimal import Decimal

from orderloom.schemas import CONTACTS, LINES, ORDERS, SCHEMAS

_ORDER_UPDATE_COLUMNS = "status fulfillment_status fulfillment_status_reason gross_sales discount_total raw_data".split()
_LINE_UPDATE_COLUMNS = ("brand", "category", "unit_price", "item_total")


def parse_exact_json(text: str):
    def reject_constant(constant: str):
        raise ValueError(constant)

    return json.loads(text, parse_float=Decimal, parse_constant=reject_constant)


def is_json(text: str) -> bool:
    try:
        parse_exact_json(text)
    except ValueError:
        return False
    return True


def _new_row(table: str, values: dict) -> dict:
    return {name: values.get(name) for name in SCHEMAS[table].names}


def _line_key(line: dict) -> tuple:
    return line["order_uuid"], line["product_name"], line["qty"]


class Tables:
    def __init__(self, orders=(), contacts=(), lines=()):
        self._orders = {row["order_id"]: _new_row(ORDERS, row) for row in orders}
        self._contacts = {
            row["customer_id"]: _new_row(CONTACTS, row) for row in contacts
        }
        self._lines = defaultdict(list)
        for line in lines:
            line = _new_row(LINES, line)
            self._lines[_line_key(line)].append(line)

    def rows(self, table: str) -> list[dict]:
        lines = (line for group in self._lines.values() for line in group)
        return list(
            {
                ORDERS: self._orders.values(),
                CONTACTS: self._contacts.values(),
                LINES: lines,
            }[table]
        )

    def has_order(self, order_id: str) -> bool:
        return order_id in self._orders

    def has_email(self, customer_id: str) -> bool:
        return self._contacts.get(customer_id, {}).get("email") is not None

    def apply_record(self, record: dict, now) -> None:
        record = _new_row(ORDERS, record)
        if record["order_id"] is None or not (
            record["raw_data"] is None or is_json(record["raw_data"])
        ):
            return
        order = self._orders.setdefault(record["order_id"], record)
        order.update(
            {name: record[name] for name in _ORDER_UPDATE_COLUMNS}, synced_at=now
        )
        if record["order_uuid"] is not None:
            order["order_uuid"] = record["order_uuid"]

    def apply_key(self, order_id: str, order_uuid: str, now) -> None:
        stub = _new_row(ORDERS, {"order_id": order_id, "synced_at": now})
        self._orders.setdefault(order_id, stub)["order_uuid"] = order_uuid

    def apply_contact(self, contact: dict, now) -> None:
        stored = self._contacts.setdefault(
            contact["customer_id"], _new_row(CONTACTS, contact)
        )
        stored.update(
            {name: contact[name] for name in stored if contact.get(name) is not None},
            synced_at=now,
        )

    def apply_line(self, line: dict, now) -> None:
        line = _new_row(LINES, {**line, "synced_at": now})
        matching_lines = self._lines[_line_key(line)]
        if None in _line_key(line) or not matching_lines:
            matching_lines.append(line)
            return
        for stored in matching_lines:
            stored.update(
                {name: line[name] for name in _LINE_UPDATE_COLUMNS}, synced_at=now
            )
