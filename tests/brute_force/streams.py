"""Reference implementations that compute the expected final output of the streaming jobs."""

from collections import Counter, defaultdict
from datetime import timedelta

from orderloom.plans.sql import load_sql
from orderloom.schemas import CAPTURES, CONTACTS, RUNS
from tests.brute_force.pages import extract_linked_uuids, extract_order_uuid
from tests.brute_force.tables import Tables
from tests.support import Data


def enriched_customers(data: Data) -> list[dict]:
    tables = Tables(contacts=data.rows(CONTACTS))
    writes = Counter()
    for sighting in sorted(
        data.sql(load_sql("first_customer_sighting")), key=lambda row: row["run_id"]
    ):
        tables.apply_contact(sighting, sighting["seen_at"])
        writes[sighting["customer_id"]] += 1
    return [
        {name: value for name, value in contact.items() if name != "id"}
        | {"writes": writes[contact["customer_id"]]}
        for contact in tables.rows(CONTACTS)
    ]


def capture_failures(data: Data) -> list[dict]:
    accounts = {run["run_id"]: run["account_name"] for run in data.rows(RUNS)}
    window_counts = defaultdict(Counter)
    for capture in data.rows(CAPTURES):
        if capture["kind"] == "detail":
            captured_at = capture["captured_at"]
            latest_window_start = captured_at.replace(
                minute=captured_at.minute // 15 * 15, second=0, microsecond=0
            )
            for offset in range(4):
                window_key = accounts.get(
                    capture["run_id"]
                ), latest_window_start - timedelta(minutes=15 * offset)
                window_counts[window_key][
                    "errors" if capture["html"] is None else "loaded"
                ] += 1
    return [
        {
            "account_name": account,
            "window_start": start,
            "loaded": counts["loaded"],
            "errors": counts["errors"],
            "failing": counts["errors"] > counts["loaded"] / 2,
        }
        for (account, start), counts in window_counts.items()
    ]


def link_matches(data: Data) -> list[dict]:
    load_times = defaultdict(list)
    for capture in data.rows(CAPTURES):
        if capture["kind"] == "detail" and capture["html"] is not None:
            load_times[capture["run_id"], extract_order_uuid(capture["url"])].append(
                capture["captured_at"]
            )

    def match_link(page: dict, uuid: str) -> dict:
        listed_at = page["captured_at"]
        matches = [
            ts
            for ts in load_times[page["run_id"], uuid]
            if listed_at <= ts <= listed_at + timedelta(hours=1)
        ]
        link = {
            "capture_id": page["capture_id"],
            "order_uuid": uuid,
            "run_id": page["run_id"],
            "listed_at": listed_at,
        }
        return link | {"loaded_at": min(matches, default=None), "overdue": not matches}

    pages = [capture for capture in data.rows(CAPTURES) if capture["kind"] == "list"]
    return [
        match_link(page, uuid)
        for page in pages
        for uuid in set(extract_linked_uuids(page["html"]))
    ]
