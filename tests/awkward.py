"""Generate a small edge-case dataset with frequent key collisions, a hot key, nulls, ties and duplicates.

All data is synthetic, including the contacts and malformed documents.
"""

import csv
import io
import random
from datetime import date, timedelta
from decimal import Decimal

from orderloom.schemas import MONEY, ORDER_COLUMNS
from tests.support import Data, at, make_uuid

NBSP = "\N{NO-BREAK SPACE}"

ORDER_IDS = ["7", "007", "", *map(str, range(100, 130))]
CUSTOMERS = ["1000001", "", None, *(f"20000{number:02}" for number in range(12))]
UUIDS = [make_uuid(number) for number in range(24)]
PRODUCTS = [
    "Green Tea",
    "green  tea",
    "Mint",
    "Açaí 🙂",
    "Ｚ",
    "🙂",
    "",
    None,
    *"ABCDEF",
]
EMAILS = [
    None,
    "",
    "help@example.com",
    f" HELP@example.com{NBSP}",
    "nobody",
    *(f"c{n}@example.com" for n in range(5)),
]
PHONES = [
    None,
    "",
    "12345",
    "202-555-0100",
    "+1 (202) 555-0100",
    *(f"202 555 011{n}" for n in range(4)),
]
AMOUNTS = [
    Decimal("10.00"),
    None,
    Decimal("0.00"),
    Decimal("-10.00"),
    Decimal("3.33"),
    Decimal("99999999.99"),
]
AMOUNT_STRINGS = [
    "$5",
    None,
    "",
    f"{NBSP}$1,200.505 ",
    "(4.50)",
    "2.5e1",
    "-.75",
    "12,50",
    "100000000",
]
QUANTITY_STRINGS = ["1", None, "2", " +02 ", "0", "-1", "x2", "2.0", "2147483648"]
VALID_JSON_DOCUMENTS = [
    None,
    '{"a": 1, "a": [2, 1e400]}',
    '{ "b": null, "a": "x" }',
    "null",
    "[1]",
]
JSON_DOCUMENTS = [*VALID_JSON_DOCUMENTS, "{'a': 1}", "[1,]", "{} x", ""]
LABELS = ["a", "B", "", None]
STATUSES = ["Complete", "Complete", "complete", "Pending", "Cancelled", None]


class _DataGenerator(random.Random):
    def pick(self, values):
        """Return the first of ``values`` a third of the time, and a uniformly random one otherwise."""
        return values[0] if self.random() < 1 / 3 else self.choice(values)

    def day(self):
        return self.choice(
            [None, *(date(2026, 3, 26) + timedelta(days) for days in range(0, 45, 2))]
        )

    def instant(self):
        return at("2026-04-30 23:00") + timedelta(
            days=self.choice([0, 0, 0, 3, 9]), minutes=15 * self.randrange(9)
        )

    def repeated(self, rows):
        rows = rows + self.choices(rows, k=len(rows) // 4)
        self.shuffle(rows)
        return rows

    def order(self, order_id):
        order = {
            name: self.pick(AMOUNTS if dtype == MONEY else LABELS)
            for name, dtype in ORDER_COLUMNS.items()
        }
        return order | {
            "order_id": order_id,
            "order_uuid": self.pick([None, *UUIDS]),
            "order_datetime": self.pick([self.instant(), None]),
            "order_date": self.day(),
            "status": self.pick(STATUSES),
            "customer_id": self.pick(CUSTOMERS),
            "item_quantity": self.choice([None, 1, 2]),
            "discount_code": self.choice([None, "", "leaf", f" LEAF{NBSP}", "x"]),
            "raw_data": self.pick(JSON_DOCUMENTS),
        }

    def contact(self, customer_id):
        choices = {"customer_name": ["Sam", "", None], "email": EMAILS, "phone": PHONES}
        return {"customer_id": customer_id} | {
            name: self.pick(values) for name, values in choices.items()
        }

    def line(self):
        return {
            "order_uuid": self.pick([*UUIDS[:6], "", None]),
            "order_id": self.pick([*ORDER_IDS[:24], None]),
            "product_name": self.pick(PRODUCTS),
            "brand": self.pick(["Acme", "Best", "", None]),
            "category": self.pick(["Tea", "Herbs", "", None]),
            "weight": self.pick(["1 g", None]),
            "unit_price": self.pick(AMOUNTS),
            "qty": self.pick([1, 2, -1, None]),
            "item_total": self.pick(AMOUNTS),
        }

    def shown_item(self):
        return {
            "name_text": self.pick([f" Green Tea{NBSP}", NBSP, *PRODUCTS]),
            "brand_text": self.pick(["by Acme", "by Tolby Fields", "by", " ", None]),
            "category_text": self.pick(["Tea", None]),
            "weight_text": self.pick(["1 g", "2 g", ""]),
            "price_text": self.pick(AMOUNT_STRINGS),
            "qty_text": self.pick(QUANTITY_STRINGS),
            "total_text": self.pick(AMOUNT_STRINGS),
        }

    def item_row(self):
        classes = (
            "product-name",
            "brand",
            "category",
            "weight",
            "unit-price",
            "qty",
            "total",
        )
        fields = zip(classes, self.shown_item().values())
        return "<li class=OrderItem>" + " ".join(
            f'<span class="{name}">{text or ""}</span>' for name, text in fields
        )

    def detail_page(self):
        contact = {
            name: value or ""
            for name, value in self.contact(self.pick(CUSTOMERS)).items()
        }
        items = (self.item_row() for _ in range(self.randrange(4)))
        return (
            f"<body><h1>Order #{self.pick(ORDER_IDS)}</h1> <h2>{contact['customer_name']}</h2>"
            f" <a href='mailto:{contact['email']}'>Mail</a> <i>{contact['phone']}</i>"
            f" <div><b>CUSTID</b> <span>{contact['customer_id']}</span></div>"
            f" <ul class={self.choice(['order-items', 'basket'])}>{''.join(items)}</ul></body>"
        )

    def captures(self, run_id):
        for _ in range(self.randrange(1, 5)):
            links = "".join(
                f'<a href="/orders/{self.pick(UUIDS)}">Order</a>'
                for _ in range(self.randrange(12))
            )
            page = {
                "kind": "list",
                "page_no": self.choice([1, 2, 2, None]),
                "url": "/orders",
            }
            yield {
                **page,
                "run_id": run_id,
                "html": self.choice([links, links, links, None]),
            }
        for _ in range(self.randrange(10, 40)):
            page = {
                "kind": self.choice(["detail"] * 9 + ["Detail"]),
                "url": f"/orders/{self.choice([*UUIDS, 'new'])}",
            }
            html = self.choice([self.detail_page()] * 6 + ["", None])
            yield {
                **page,
                "run_id": run_id,
                "html": html,
                "order_date": self.choice([None, self.day()]),
            }

    def export(self):
        header = self.sample(list(ORDER_COLUMNS), self.choice([29, 29, 29, 28]))
        rows = [
            self.order(self.pick(ORDER_IDS[3:]))
            | {"raw_data": self.pick(VALID_JSON_DOCUMENTS)}
            for _ in range(self.randrange(6))
        ]
        for row in rows:
            row["customer_notes"] = self.choice(['say "hi",\r\nthen\\', None])
            row.update(
                self.choice(
                    [{}] * 20
                    + [
                        {"order_id": ""},
                        {"order_date": "2026-02-30"},
                        {"sales_tax": "$1"},
                    ]
                )
            )
        buffer = io.StringIO()
        writer = csv.DictWriter(
            buffer,
            header,
            extrasaction="ignore",
            lineterminator=self.choice(["\r\n", "\r\n\n"]),
        )
        writer.writeheader()
        writer.writerows(rows)
        text = buffer.getvalue()
        return self.choice(
            [text] * 6
            + [
                f"\N{BYTE ORDER MARK}{text}",
                f'{text}"cut off',
                f"{text}1,2",
                "\n",
                None,
            ]
        )

    def stored(self, rows):
        return [
            {**row, "id": 3 * index + 5, "synced_at": self.pick([self.instant(), None])}
            for index, row in enumerate(rows)
        ]


def generate_edge_case_data(data_dir, seed: int = 1) -> Data:
    gen = _DataGenerator(seed)
    date_ranges = [("4/1/2026", "04/30/2026"), (None, None), ("", "5/1/2026")]
    date_ranges += [("5/1/2026", "4/1/2026"), ("2/30/2026", "4/1/2026")]
    runs = [
        {
            "run_id": run_id,
            "account_name": gen.pick(["north", "North"]),
            "started_at": gen.instant() + timedelta(days=gen.choice([-20, 0, 20])),
            **dict(
                zip(("start_date", "end_date"), date_ranges[run_id % len(date_ranges)])
            ),
            "days_back": gen.choice([None, 0, 3, 30]),
            "max_orders": gen.choice([None, None, None, 4, 0]),
        }
        for run_id in range(1, 13)
    ]
    positions = [
        (run_id, seq) for run_id in range(14) for seq in range(50 if run_id == 5 else 8)
    ]
    sightings = [
        {
            "run_id": run_id,
            "seq": seq,
            "order_uuid": gen.pick([*UUIDS[:6], "", None]),
            "order_id": gen.pick([*ORDER_IDS, None]),
            **gen.contact(gen.pick(CUSTOMERS)),
            "error": gen.choice([None, None, None, "timeout", ""]),
            "seen_at": gen.instant(),
        }
        for run_id, seq in positions
    ]
    items = [
        sighting | gen.shown_item() | {"item_pos": pos}
        for sighting in sightings
        for pos in range(gen.randrange(4))
    ]
    records = [
        gen.order(gen.pick([*reversed(ORDER_IDS), None]))
        | {"run_id": run_id, "seq": seq, "received_at": gen.instant()}
        for run_id, seq in positions
    ]
    captures = [capture for run_id in range(2, 14) for capture in gen.captures(run_id)]
    gen.shuffle(captures)
    stubs = [
        {"order_id": order_id, "status": gen.pick([None, "Complete"])}
        for order_id in ORDER_IDS[18:22]
    ]
    contacts = [
        {"customer_id": CUSTOMERS[0]},
        *map(gen.contact, ["", *CUSTOMERS[3:11], "no orders"]),
    ]
    return Data.write(
        data_dir,
        ingest_runs=runs,
        page_captures=[
            capture | {"capture_id": index, "captured_at": gen.instant()}
            for index, capture in enumerate(captures)
        ],
        order_records=gen.repeated(records),
        export_files=[
            {
                "file_id": file_id,
                "file_name": "orders.csv",
                "received_at": gen.instant(),
                "csv_text": gen.export(),
            }
            for file_id in range(40)
        ],
        order_sightings=gen.repeated(sightings),
        item_sightings=gen.repeated(items),
        order_facts=gen.stored(
            [*map(gen.order, ORDER_IDS[:18]), *stubs, {"order_id": "no records"}]
        ),
        customer_contacts=gen.stored(contacts),
        order_lines=gen.stored(gen.line() for _ in range(160)),
    )
