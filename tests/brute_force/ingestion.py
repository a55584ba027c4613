"""Reference implementation of the scheduled ingestion job that processes runs and pages sequentially."""

from collections import Counter, defaultdict
from datetime import date
from functools import cache

from orderloom.plans.sql import load_sql
from orderloom.schemas import CAPTURES, RECORDS, RUNS, STORED_TABLES
from tests.brute_force.pages import (
    extract_customer,
    fields_of,
    extract_linked_uuids,
    extract_order_uuid,
)
from tests.brute_force.tables import Tables
from tests.support import Data


class Ingestion:
    """Expected ``paging``, ``work``, ``counters`` and ``tables`` after all runs, or after a backfill of ``window``."""

    def __init__(self, data: Data, window: tuple[date, date] | None = None):
        self.tables = Tables(*map(data.rows, STORED_TABLES))
        self.paging, self.work, self.counters = [], [], []

        records = {(row["run_id"], row["seq"]): row for row in data.rows(RECORDS)}
        if window:
            default_cap = 5000 if (window[1] - window[0]).days >= 7 else 1000
            caps = {run["run_id"]: run["max_orders"] for run in data.rows(RUNS)}
            settings = {
                run_id: (*window, default_cap if cap is None else cap)
                for run_id, cap in caps.items()
            }
            records = {
                key: row
                for key, row in records.items()
                if _in_date_range(row["order_date"], *window)
            }
        else:
            valid_runs = [
                run
                for run in data.sql(load_sql("resolve_run_windows"))
                if run["mode"] != "invalid"
            ]
            settings = {
                run["run_id"]: (
                    run["window_start"],
                    run["window_end"],
                    run["max_orders"],
                )
                for run in valid_runs
            }

        records_by_run = defaultdict(list)
        captures_by_run = defaultdict(list)
        for key in sorted(records):
            records_by_run[key[0]].append(records[key])
        for capture in sorted(
            data.rows(CAPTURES), key=lambda capture: capture["capture_id"]
        ):
            captures_by_run[capture["run_id"]].append(capture)

        for run_id in sorted({*settings, *records_by_run, *captures_by_run}):
            for record in records_by_run[run_id]:
                self.tables.apply_record(record, record["received_at"])
            work_items = self._page_through(captures_by_run[run_id])
            _assign_outcomes(work_items, captures_by_run[run_id], settings.get(run_id))
            self.work += work_items
            if run_id in settings:
                self._read_pages(run_id, work_items)

    def _page_through(self, captures: list[dict]) -> list[dict]:
        orders = {}
        pages = [capture for capture in captures if capture["kind"] == "list"]
        for page in sorted(
            pages, key=lambda page: (page["page_no"] is None, page["page_no"] or 0)
        ):
            page_keys = {
                name: page[name] for name in ("capture_id", "run_id", "page_no")
            }
            links = extract_linked_uuids(page["html"])
            prev_count = len(orders)
            for link_pos, uuid in enumerate(links, 1):
                first_link = {
                    **page_keys,
                    "order_uuid": uuid,
                    "link_pos": link_pos,
                    "list_pos": len(orders) + 1,
                }
                orders.setdefault(uuid, {**first_link, "link_count": 0})[
                    "link_count"
                ] += 1
            self.paging.append(
                {
                    **page_keys,
                    "link_count": len(links),
                    "new_orders": len(orders) - prev_count,
                    "running_total": len(orders),
                }
            )
        return [{"link": link, **link} for link in orders.values()]

    def _read_pages(self, run_id: int, work_items: list[dict]) -> None:
        written_customers, item_count = set(), 0
        for order in work_items:
            if order["outcome"] != "good":
                continue
            fields = fields_of(order["page"]["html"])
            captured_at = order["page"]["captured_at"]
            keys = {"order_uuid": order["order_uuid"], "order_id": fields["order_id"]}
            if keys["order_id"]:
                self.tables.apply_key(**keys, now=captured_at)
            customer_id = fields["customer_id"][0]
            if not (
                customer_id is None
                or customer_id in written_customers
                or self.tables.has_email(customer_id)
            ):
                self.tables.apply_contact(extract_customer(fields), captured_at)
                written_customers.add(customer_id)
            for item in fields["line_items"]:
                item_count += 1
                if None not in (item["unit_price"], item["qty"], item["item_total"]):
                    self.tables.apply_line({**keys, **item}, captured_at)

        outcomes = Counter(order["outcome"] for order in work_items)
        success_count = outcomes["good"]
        error_count = outcomes["not_captured"] + outcomes["load_failed"]
        self.counters.append(
            {
                "run_id": run_id,
                "orders": success_count,
                "customers": len(written_customers),
                "items": item_count,
                "skipped": success_count - len(written_customers),
                "errors": error_count,
                "failed": error_count > success_count / 2,
            }
        )


def _in_date_range(day: date | None, start_date: date, end_date: date) -> bool:
    return day is None or start_date <= day <= end_date


def _assign_outcomes(
    work_items: list[dict],
    captures: list[dict],
    settings: tuple[date, date, int] | None,
) -> None:
    last_attempts = {
        extract_order_uuid(capture["url"]): capture
        for capture in captures
        if capture["kind"] == "detail"
    }
    seq = 0
    for order in work_items:
        page = last_attempts.get(order["order_uuid"], {})
        order.update(
            page=page,
            capture_id=page.get("capture_id"),
            order_date=page.get("order_date"),
            seq=None,
        )
        if settings is None:
            order["outcome"] = "invalid_run"
        elif not _in_date_range(order["order_date"], *settings[:2]):
            order["outcome"] = "outside_window"
        else:
            order["seq"] = seq = seq + 1
            load_status = (
                "not_captured"
                if not page
                else "load_failed" if page["html"] is None else "good"
            )
            order["outcome"] = "over_cap" if seq > settings[2] else load_status


@cache
def ingestion_of(data: Data) -> Ingestion:
    return Ingestion(data)
