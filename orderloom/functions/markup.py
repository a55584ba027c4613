"""Extract raw strings from an ``html`` column in a single Arrow pass. Further processing is left to Spark."""

import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructField, StructType

from orderloom.functions.html_page import (
    Element,
    Page,
    create_initial_step,
    clear_step_cache,
)
from orderloom.functions.shipping import register_pickle_by_value
from orderloom.session import set_conf_if_missing

register_pickle_by_value(__name__)

Selector = Callable[[Element], bool]

# Bound the size of the tag cache, since some tags, such as order links, never repeat.
PAGES_PER_CHUNK = 2_000
BYTES_PER_CHUNK = 1 << 20

# A worker holds several copies of each Arrow batch, and Spark's default batch size assumes small rows.
_BATCH_BYTES = 8 << 20

_TEST_IDS = ("data-test-id", "data-testid")
_CLASS_TOKEN = re.compile(r"[^ \t\n\f\r]+")


class Extractor(NamedTuple):
    """A value to extract from each page: its Arrow type, required selectors and reader function."""

    data_type: pa.DataType
    selectors: list[Selector]
    read: Callable[[Page], object]


def probe_pages(pages: DataFrame, **probes: Extractor) -> DataFrame:
    """Replace the ``html`` column with one column per extractor. Null pages are read as empty; parsing never fails.

    Spark cannot push filters or column pruning through this step, so apply them first.
    """

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in _split_batch(batch):
                yield _extract_batch(chunk, probes)

    set_conf_if_missing(
        pages.sparkSession, "spark.sql.execution.arrow.maxBytesPerBatch", _BATCH_BYTES
    )
    new_fields = [
        StructField(name, from_arrow_type(extractor.data_type))
        for name, extractor in probes.items()
    ]
    binary_df = pages.withColumn("html", pages["html"].cast("binary"))
    return binary_df.mapInArrow(
        extract_batches, StructType(pages.drop("html").schema.fields + new_fields)
    )


def _split_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Split ``batch`` into chunks, ending each once it reaches ``PAGES_PER_CHUNK`` or ``BYTES_PER_CHUNK``."""
    start = chunk_bytes = 0
    for end, page in enumerate(batch.column("html"), 1):
        chunk_bytes += page.as_buffer().size if page.is_valid else 0
        if chunk_bytes >= BYTES_PER_CHUNK or end in (
            start + PAGES_PER_CHUNK,
            len(batch),
        ):
            yield batch.slice(start, end - start)
            start, chunk_bytes = end, 0


def _extract_batch(
    batch: pa.RecordBatch, probes: Mapping[str, Extractor]
) -> pa.RecordBatch:
    initial_step = create_initial_step(
        list(
            {
                selector
                for extractor in probes.values()
                for selector in extractor.selectors
            }
        )
    )
    pages = (
        Page((html or b"").decode(errors="replace"), initial_step)
        for html in batch.column("html").to_pylist()
    )
    rows = [[extractor.read(page) for extractor in probes.values()] for page in pages]
    clear_step_cache(initial_step)
    result = batch.drop_columns("html")
    for (name, extractor), values in zip(probes.items(), zip(*rows)):
        result = result.append_column(name, pa.array(values, extractor.data_type))
    return result


def any_of(
    tags: tuple[str, ...] = (),
    test_id: str | None = None,
    testid: str | None = None,
    class_token: str | None = None,
    class_parts: tuple[str, ...] = (),
) -> Selector:
    """Build a selector that matches elements meeting at least one of the given conditions.

    ``test_id`` and ``testid`` match ``data-test-id`` and ``data-testid``. ``class_token`` matches a whole class
    name, while ``class_parts`` match substrings of the class attribute.
    """

    def matches(element: Element) -> bool:
        classes = element.attributes.get("class", "")
        return (
            element.name in tags
            or element.attributes.get("data-test-id", "") == test_id
            or element.attributes.get("data-testid", "") == testid
            or (classes != "" and class_token in _CLASS_TOKEN.findall(classes))
            or (classes != "" and any(part in classes for part in class_parts))
        )

    return matches


def first_text(selector: Selector) -> Extractor:
    """Extract the text of the first matching element, or '' if there is none."""
    return Extractor(
        pa.string(),
        [selector],
        lambda page: next(map(page.text, page.places[selector]), ""),
    )


def extract_row_texts(
    row_selector: Selector, fields: Mapping[str, Selector]
) -> Extractor:
    """Extract one struct per matching row, with the text of each field's first matching descendant, or ''."""

    def read_row(page: Page, row_pos: int) -> tuple[str, ...]:
        row_end, texts = page.end(row_pos), []
        for selector in fields.values():
            positions = page.places[selector]
            idx = bisect_right(positions, row_pos)
            texts.append(
                page.text(positions[idx])
                if idx < len(positions) and positions[idx] < row_end
                else ""
            )
        return tuple(texts)

    data_type = pa.list_(pa.struct([(name, pa.string()) for name in fields]))
    return Extractor(
        data_type,
        [row_selector, *fields.values()],
        lambda page: [read_row(page, pos) for pos in page.places[row_selector]],
    )


def extract_hrefs(prefix: str = "", visible_only: bool = False) -> Extractor:
    """Extract each link ``href`` that starts with ``prefix``, in document order."""

    def is_link(element: Element) -> bool:
        is_anchor = element.name == "a" and "href" in element.attributes
        return (
            is_anchor
            and element.attributes["href"].startswith(prefix)
            and not (visible_only and element.hidden)
        )

    def read(page: Page) -> list[str]:
        return [
            page.steps[pos].opened.attributes["href"] for pos in page.places[is_link]
        ]

    return Extractor(pa.list_(pa.string()), [is_link], read)


def text_after_label(label_text: str) -> Extractor:
    """Extract the next sibling's text for the body's first visible matching label: '' if no sibling, null if no label."""
    body_selector = any_of(tags=("body",))

    def read(page: Page) -> str | None:
        for pos in page.saying(label_text):
            label = page.steps[pos].opened
            if (
                not label.hidden
                and label.name != "script"
                and any(start < pos for start in page.places[body_selector])
            ):
                sibling = page.next_sibling(pos)
                return page.text(sibling) if sibling else ""
        return None

    return Extractor(pa.string(), [body_selector], read)


def count_markers() -> Extractor:
    """Count a page's elements by tag and marker (class name or test id)."""

    def has_marker(element: Element) -> bool:
        return any(element.attributes.get(name) for name in ("class", *_TEST_IDS))

    def iter_markers(element: Element) -> Iterator[tuple[str, str, str]]:
        for token in set(_CLASS_TOKEN.findall(element.attributes.get("class", ""))):
            yield element.name, "class", token
        for name in _TEST_IDS:
            if value := element.attributes.get(name):
                yield element.name, name, value

    def read(page: Page) -> list[tuple]:
        counts = Counter(
            marker
            for pos in page.places[has_marker]
            for marker in iter_markers(page.steps[pos].opened)
        )
        return [(*marker, count) for marker, count in counts.items()]

    fields = [
        ("tag", pa.string()),
        ("attribute", pa.string()),
        ("marker", pa.string()),
        ("elements", pa.int64()),
    ]
    return Extractor(pa.list_(pa.struct(fields)), [has_marker], read)
