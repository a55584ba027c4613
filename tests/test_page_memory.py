"""Test that parsing holds only a few pages in memory, regardless of batch size. All pages are synthetic."""

import gc
import tracemalloc

import pyarrow as pa
import pytest

from orderloom.analytics import monitoring
from orderloom.operators import pages, worklist
from orderloom.schemas import CAPTURES
from tests.support import create_df

NUM_PAGES = 400
READERS = {
    "all findings": pages.digest_pages,
    "order keys": lambda captures_df: pages.digest_pages(
        captures_df, findings=["order_id"]
    ),
    "list pages": worklist.list_pages,
    "drift": monitoring.extraction_drift,
    "lines": lambda captures_df: pages.digest_pages(
        captures_df, findings=["order_id", "line_items"]
    ),
    "order number": pages.extract_order_number,
}


def long_page(number: int) -> bytes:
    """Build a 50 kB page consisting mostly of one tag unique to that page."""
    return f'<h1>Order #{number}</h1><div data-state="{number}{"x" * 50_000}"><p>Tea</p></div>'.encode()


@pytest.mark.parametrize("reader", READERS)
def test_peak_memory_does_not_grow_with_batch_size(spark, monkeypatch, reader):
    captures_df = create_df(spark, CAPTURES, [])
    arrow_funcs = []
    original_map_in_arrow = type(captures_df).mapInArrow
    monkeypatch.setattr(
        type(captures_df),
        "mapInArrow",
        lambda *args: arrow_funcs.append(args[1]) or original_map_in_arrow(*args),
    )
    READERS[reader](captures_df)
    [parse_batches] = arrow_funcs
    batch = pa.record_batch(
        {
            "capture_id": range(NUM_PAGES + 1),
            "html": [*map(long_page, range(NUM_PAGES)), None],
        }
    )

    gc.disable()
    tracemalloc.start()
    try:
        parsed_ids = [
            capture_id
            for result in parse_batches([batch])
            for capture_id in result["capture_id"].to_pylist()
        ]
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
        gc.enable()
    assert parsed_ids == list(range(NUM_PAGES + 1))
    assert peak_bytes < batch.nbytes / 3
