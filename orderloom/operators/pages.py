"""Extract order links, order keys, contacts and line items from captured console pages.

Every page is parsed in the task that reads it, so only extracted values are shuffled.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions import markup
from orderloom.functions.markup import any_of
from orderloom.functions.text import first_match, null_if_empty, trim_whitespace
from orderloom.operators.items import cleaned_fields

DEFAULT_ID_LABEL = "CUSTID"

# Patterns for the console's keys and contacts. (?U) makes the digit and whitespace classes Unicode-aware.
ORDER_UUID_PATTERN = (
    r"/orders/([0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12})"
)
ORDER_NUMBER_PATTERN = r"(?U)#(\d+)"
PHONE_PATTERN = r"(?U)\(?\d{3}\)?[\s\-]\d{3}[\s\-]\d{4}"
EMAIL_PATTERN = r"[a-zA-Z0-9._%+\-]+@[a-zA-Z0-9.\-]+\.[a-zA-Z]{2,}"
ID_AFTER_LABEL_PATTERN = r"(?U)\D{0,10}(\d{7,12})"

# Selectors for each field across the console's layouts. The first element that matches any alternative is used.
HEADING_SELECTOR = any_of(tags=("h1",))
CUSTOMER_NAME_SELECTOR = any_of(test_id="dc-name", tags=("h2",))
ITEM_ROW_SELECTOR = any_of(
    test_id="order-item", testid="order-item", class_parts=("order-item", "OrderItem")
)
ITEM_FIELD_SELECTORS = {
    "name_text": any_of(
        test_id="product-name", class_token="product-name", tags=("h3", "h4", "strong")
    ),
    "brand_text": any_of(test_id="brand", class_parts=("brand",)),
    "category_text": any_of(test_id="category", class_parts=("category",)),
    "weight_text": any_of(test_id="weight", class_parts=("weight",)),
    "price_text": any_of(test_id="unit-price", class_parts=("price",)),
    "qty_text": any_of(test_id="qty", class_token="qty", class_parts=("quantity",)),
    "total_text": any_of(test_id="total", class_parts=("total",)),
}

# The first email match always begins at the start of a word. Anchoring it keeps the search linear in long encoded blobs.
_AT_WORD_START = r"(?<![a-zA-Z0-9._%+\-])"

_CAPTURE_METADATA_COLUMNS = (
    "capture_id",
    "run_id",
    "order_uuid",
    "captured_at",
    "loaded",
)

_PROBES_BY_FIELD = {
    "order_id": ("heading",),
    "customer": (
        "id_value",
        "after_label",
        "customer_name",
        "phone_links",
        "email_links",
        "body_text",
    ),
    "line_items": ("item_rows",),
    "item_count": ("item_names",),
}
EXTRACTED_FIELDS = ("order_id", "customer", "line_items")


def with_capture_metadata(captures: DataFrame) -> DataFrame:
    """Add metadata that needs no HTML parsing: a detail capture's ``order_uuid``, and whether the page ``loaded``."""
    order_uuid = F.when(
        F.col("kind") == "detail", first_match("url", ORDER_UUID_PATTERN, 1)
    )
    return captures.withColumns(
        {"order_uuid": order_uuid, "loaded": F.isnotnull("html")}
    )


def capture_manifest(captures: DataFrame) -> DataFrame:
    """Return one row per capture, marking the last attempt per run and order as ``chosen``, even if it failed."""
    attempts = with_capture_metadata(captures)
    last_attempts = (
        attempts.filter(F.isnotnull("order_uuid"))
        .groupBy("run_id", "order_uuid")
        .agg(F.max("capture_id").alias("capture_id"))
        .select("capture_id", F.lit(True).alias("is_last"))
    )
    attempts_with_size = attempts.withColumn(
        "html_bytes", F.octet_length("html").cast("long")
    )
    return attempts_with_size.join(last_attempts, "capture_id", "left").select(
        "capture_id",
        "run_id",
        "kind",
        "page_no",
        "order_uuid",
        "loaded",
        "html_bytes",
        F.isnotnull("is_last").alias("chosen"),
    )


def extract_raw_fields(
    pages: DataFrame, *probe_names: str, id_label: str = DEFAULT_ID_LABEL
) -> DataFrame:
    """Replace ``html`` with the raw fields in ``probe_names``, which are the inputs to this module's expressions."""
    probes = {
        "heading": markup.first_text(HEADING_SELECTOR),
        "customer_name": markup.first_text(CUSTOMER_NAME_SELECTOR),
        "body_text": markup.first_text(any_of(tags=("body",))),
        "hrefs": markup.extract_hrefs(),
        "phone_links": markup.extract_hrefs("tel:", visible_only=True),
        "email_links": markup.extract_hrefs("mailto:", visible_only=True),
        "id_value": markup.first_text(any_of(test_id=f"{id_label.lower()}-value")),
        "after_label": markup.text_after_label(id_label),
        "item_rows": markup.extract_row_texts(ITEM_ROW_SELECTOR, ITEM_FIELD_SELECTORS),
        "item_names": markup.extract_row_texts(
            ITEM_ROW_SELECTOR, {"name_text": ITEM_FIELD_SELECTORS["name_text"]}
        ),
        "markers": markup.count_markers(),
    }
    return markup.probe_pages(pages, **{name: probes[name] for name in probe_names})


def select_detail_pages(captures: DataFrame, *extra_columns: str) -> DataFrame:
    """Select ``capture_id``, the ``extra_columns`` and ``html`` from the loaded detail pages."""
    pages = with_capture_metadata(captures).filter(
        (F.col("kind") == "detail") & F.col("loaded")
    )
    return pages.select("capture_id", *extra_columns, "html")


def linked_order_uuids() -> Column:
    """Return the order UUIDs that a page links to, in document order, including duplicates."""
    return F.array_remove(
        F.transform(
            "hrefs", lambda href: F.regexp_extract(href, ORDER_UUID_PATTERN, 1)
        ),
        "",
    )


def _order_number() -> Column:
    return first_match("heading", ORDER_NUMBER_PATTERN, 1)


def _filter_named_rows(rows_column: str = "item_rows") -> Column:
    return F.filter(rows_column, lambda row: row["name_text"] != "")


def _line_items() -> Column:
    return F.transform(
        _filter_named_rows(), lambda row: F.struct(*cleaned_fields(row.getField))
    )


def _contact_sources(links_column: str, scheme: str, pattern: str) -> dict[str, Column]:
    link_value = trim_whitespace(
        F.replace(F.get(links_column, 0), F.lit(scheme), F.lit(""))
    )
    return {
        "link": null_if_empty(link_value),
        "text": first_match("body_text", pattern),
    }


def _phone_sources() -> dict[str, Column]:
    return _contact_sources("phone_links", "tel:", PHONE_PATTERN)


def _email_sources() -> dict[str, Column]:
    return _contact_sources("email_links", "mailto:", _AT_WORD_START + EMAIL_PATTERN)


def _customer_id_sources(id_label: str) -> dict[str, Column]:
    sources = {
        "value": null_if_empty("id_value"),
        "sibling": null_if_empty("after_label"),
        "text": first_match("body_text", rf"\Q{id_label}\E{ID_AFTER_LABEL_PATTERN}", 1),
    }
    return {
        name: F.when(F.isnotnull("after_label"), expr) for name, expr in sources.items()
    }


def _customer(id_label: str) -> Column:
    return F.struct(
        F.coalesce(*_customer_id_sources(id_label).values()).alias("customer_id"),
        "customer_name",
        F.coalesce(*_phone_sources().values()).alias("phone"),
        F.coalesce(*_email_sources().values()).alias("email"),
    )


def _coalesce_sources(
    pages: DataFrame, output_column: str, sources: dict[str, Column]
) -> DataFrame:
    candidates = pages.select(
        "capture_id", *(expr.alias(source) for source, expr in sources.items())
    )
    found_by = F.coalesce(*(F.when(F.isnotnull(source), source) for source in sources))
    return candidates.select(
        "capture_id",
        F.coalesce(*sources).alias(output_column),
        found_by.alias("found_by"),
    )


def extract_page_text(captures: DataFrame) -> DataFrame:
    """Extract the heading, customer name and body text of every loaded detail page, using '' for missing values."""
    return extract_raw_fields(
        select_detail_pages(captures), "heading", "customer_name", "body_text"
    )


def extract_customer_name(captures: DataFrame) -> DataFrame:
    """Extract the text of each detail page's first name element, even if hidden, or '' if there is none."""
    return extract_raw_fields(select_detail_pages(captures), "customer_name")


def extract_order_number(captures: DataFrame) -> DataFrame:
    """Extract the digits after the first ``#`` in each detail page's first heading, preserving leading zeros."""
    return extract_raw_fields(select_detail_pages(captures), "heading").select(
        "capture_id", _order_number().alias("order_id")
    )


def extract_phone(captures: DataFrame) -> DataFrame:
    """Extract each detail page's raw phone number from a visible ``tel:`` link, or else the first text match."""
    return _coalesce_sources(
        extract_raw_fields(select_detail_pages(captures), "phone_links", "body_text"),
        "phone",
        _phone_sources(),
    )


def extract_email(captures: DataFrame) -> DataFrame:
    """Extract each detail page's raw email address from a visible ``mailto:`` link, or else the first text match."""
    return _coalesce_sources(
        extract_raw_fields(select_detail_pages(captures), "email_links", "body_text"),
        "email",
        _email_sources(),
    )


def extract_customer_id(
    captures: DataFrame, id_label: str = DEFAULT_ID_LABEL
) -> DataFrame:
    """Extract the customer id from each detail page that shows ``id_label``.

    Uses the text of the value element, falling back to the label's next sibling, then to digits near the label.
    """
    pages = extract_raw_fields(
        select_detail_pages(captures),
        "id_value",
        "after_label",
        "body_text",
        id_label=id_label,
    )
    return _coalesce_sources(pages, "customer_id", _customer_id_sources(id_label))


def extract_line_items(captures: DataFrame) -> DataFrame:
    """Extract typed line items from every loaded detail page. Numbers that overflow their column type are null.

    Rows without a product name are dropped. A wrapper element matching the row selector duplicates its first item.
    """
    pages = extract_raw_fields(
        select_detail_pages(captures, "order_uuid"), "heading", "item_rows"
    )
    items = pages.withColumn("order_id", _order_number()).select(
        "*", F.posexplode(_filter_named_rows()).alias("pos", "shown")
    )
    item_pos = (F.col("pos") + 1).alias("item_pos")
    return items.select(
        "capture_id",
        item_pos,
        "order_uuid",
        "order_id",
        *cleaned_fields(F.col("shown").getField),
    )


def digest_pages(
    captures: DataFrame,
    id_label: str = DEFAULT_ID_LABEL,
    findings: Sequence[str] = EXTRACTED_FIELDS,
) -> DataFrame:
    """Extract the fields in ``findings`` from each detail capture in one pass; null if the page failed to load."""
    field_builders = {
        "order_id": _order_number,
        "customer": partial(_customer, id_label),
        "line_items": _line_items,
        "item_count": lambda: F.size(_filter_named_rows("item_names")),
    }
    probe_names = [probe for field in findings for probe in _PROBES_BY_FIELD[field]]
    pages = with_capture_metadata(captures.filter(F.col("kind") == "detail")).select(
        *_CAPTURE_METADATA_COLUMNS, "html"
    )
    return extract_raw_fields(pages, *probe_names, id_label=id_label).select(
        *_CAPTURE_METADATA_COLUMNS,
        *(
            F.when(F.col("loaded"), field_builders[field]()).alias(field)
            for field in findings
        ),
    )


def explode_line_items(visits: DataFrame) -> DataFrame:
    """Explode each visit's ``line_items`` into rows with the schema of cleaned item sightings."""
    items = visits.select("*", F.posexplode("line_items").alias("pos", "item"))
    item_pos = (F.col("pos") + 1).alias("item_pos")
    return items.select(
        "run_id", "seq", item_pos, "order_uuid", "order_id", "item.*", "seen_at"
    )


def extract_order_details(
    captures: DataFrame, id_label: str = DEFAULT_ID_LABEL
) -> DataFrame:
    """Return one nested record of order keys, customer and line items per detail capture, or its ``error``."""
    loaded = F.col("loaded")
    return digest_pages(captures, id_label).select(
        "capture_id",
        "run_id",
        F.when(~loaded, "load_failed").alias("error"),
        F.when(loaded, F.struct("order_uuid", "order_id")).alias("order_key"),
        "customer",
        "line_items",
    )
