"""Reference implementation of page field extraction, using a tree built with the standard library's HTML parser."""

import re
from dataclasses import dataclass, field
from decimal import ROUND_HALF_UP, Decimal
from functools import cache
from html.parser import HTMLParser

_VOID_TAGS = {"br", "hr", "img", "input", "link", "meta"}
_ORDER_UUID_PATTERN = re.compile(
    r"/orders/([0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12})"
)


@dataclass(eq=False)
class Node:
    tag: str
    attributes: dict
    parent: "Node | None" = None
    content: list = field(default_factory=list)

    def __getitem__(self, name: str) -> str:
        return self.attributes.get(name) or ""

    @property
    def children(self) -> list["Node"]:
        return [part for part in self.content if isinstance(part, Node)]

    @property
    def text(self) -> str:
        return self._raw_text().strip()

    @property
    def hidden(self) -> bool:
        style = self["style"].lower().replace(" ", "")
        is_hidden = (
            "hidden" in self.attributes
            or "display:none" in style
            or "visibility:hidden" in style
        )
        return is_hidden or (self.parent is not None and self.parent.hidden)

    def _raw_text(self) -> str:
        return "".join(
            part if isinstance(part, str) else part._raw_text() for part in self.content
        )

    def inside(self) -> list["Node"]:
        return [node for child in self.children for node in (child, *child.inside())]


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.root = self.current = Node("", {})

    def handle_starttag(self, tag, attributes):
        if tag == self.current.tag == "li":
            self.current = self.current.parent
        node = Node(tag, dict(reversed(attributes)), self.current)
        self.current.content.append(node)
        if tag not in _VOID_TAGS:
            self.current = node

    def handle_endtag(self, tag):
        node = self.current
        while node and node.tag != tag:
            node = node.parent
        if node:
            self.current = node.parent

    def handle_data(self, text):
        self.current.content.append(text)


def parse_nodes(html: str) -> list[Node]:
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.root.inside()


def extract_order_uuid(url: str) -> str | None:
    return next(iter(_ORDER_UUID_PATTERN.findall(url)), None)


def extract_linked_uuids(html: str | None) -> list[str]:
    return [
        uuid
        for node in parse_nodes(html or "")
        if node.tag == "a" and (uuid := extract_order_uuid(node["href"]))
    ]


def cents(number: str) -> Decimal | None:
    if abs(Decimal(number)) >= Decimal("99999999.995"):
        return None
    return Decimal(number).quantize(Decimal("0.01"), ROUND_HALF_UP) + 0


def _parse_amount(text: str) -> Decimal | None:
    number = re.sub("[$,]", "", text).strip()
    return cents(
        number
        if re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", number, re.ASCII)
        else "0"
    )


def _parse_quantity(text: str) -> int | None:
    quantity = int(text) if re.fullmatch(r"[+-]?0*[1-9][0-9]*", text) else 1
    return quantity if -(2**31) <= quantity < 2**31 else None


def _first_text(nodes) -> str:
    return next((node.text for node in nodes), "")


def _parse_line_item(row: Node) -> dict:
    def find_text(test_id: str, class_substring: str | None, tags=()) -> str:
        return _first_text(
            node
            for node in row.inside()
            if test_id in (node["data-test-id"], *node["class"].split())
            or (class_substring and class_substring in node["class"])
            or node.tag in tags
        )

    brand_text = find_text("brand", "brand")
    return {
        "product_name": find_text("product-name", None, ("h3", "h4", "strong")),
        "brand": "".join(brand_text.split("by ")).strip() if brand_text else None,
        "category": find_text("category", "category"),
        "weight": find_text("weight", "weight") or None,
        "unit_price": _parse_amount(find_text("unit-price", "price")),
        "qty": _parse_quantity(find_text("qty", "quantity")),
        "item_total": _parse_amount(find_text("total", "total")),
    }


def _coalesce_with_source(**sources: str | None) -> tuple[str | None, str | None]:
    return next(
        ((value, source) for source, value in sources.items() if value), (None, None)
    )


@cache
def fields_of(html: str) -> dict:
    """Extract all detail page fields. ``phone``, ``email`` and ``customer_id`` are ``(value, source)`` pairs."""
    nodes = parse_nodes(html)
    body = next((node for node in nodes if node.tag == "body"), Node("body", {}))
    heading = _first_text(node for node in nodes if node.tag == "h1")

    def find_first_match(pattern: str, text: str) -> str | None:
        return next(iter(re.findall(pattern, text)), None)

    def extract_contact(scheme: str, pattern: str):
        links = (node["href"] for node in nodes if node.tag == "a" and not node.hidden)
        link = next((href for href in links if href.startswith(scheme)), "")
        return _coalesce_with_source(
            link=link.replace(scheme, "").strip(),
            text=find_first_match(pattern, body.text),
        )

    def extract_customer_id():
        for node in body.inside():
            is_innermost = node.text == "CUSTID" and all(
                child.text != "CUSTID" for child in node.children
            )
            if is_innermost and not node.hidden and node.tag != "script":
                siblings = node.parent.children
                return _coalesce_with_source(
                    value=_first_text(
                        other
                        for other in nodes
                        if other["data-test-id"] == "custid-value"
                    ),
                    sibling=_first_text(siblings[siblings.index(node) + 1 :]),
                    text=find_first_match(r"CUSTID\D{0,10}(\d{7,12})", body.text),
                )
        return None, None

    def is_item_row(node: Node) -> bool:
        has_class = re.search("order-item|OrderItem", node["class"]) is not None
        return has_class or "order-item" in (node["data-test-id"], node["data-testid"])

    return {
        "heading": heading,
        "order_id": find_first_match(r"#(\d+)", heading),
        "customer_name": _first_text(
            node
            for node in nodes
            if node.tag == "h2" or node["data-test-id"] == "dc-name"
        ),
        "body_text": body.text,
        "phone": extract_contact("tel:", r"\(?\d{3}\)?[\s\-]\d{3}[\s\-]\d{4}"),
        "email": extract_contact(
            "mailto:", r"[a-zA-Z0-9._%+\-]+@[a-zA-Z0-9.\-]+\.[a-zA-Z]{2,}"
        ),
        "customer_id": extract_customer_id(),
        "line_items": [
            item
            for item in map(_parse_line_item, filter(is_item_row, nodes))
            if item["product_name"]
        ],
    }


def extract_customer(fields: dict) -> dict:
    return {
        "customer_id": fields["customer_id"][0],
        "customer_name": fields["customer_name"],
        "phone": fields["phone"][0],
        "email": fields["email"][0],
    }
