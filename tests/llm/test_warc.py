"""Tests for WARC archives: round trips, deterministic output and visibility only after commit."""

import gzip
import hashlib
import re

import pytest
from pyspark.errors import PythonException
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from orderloom.llm import queries, sql
from orderloom.llm.warc import WarcLayout, read_warc, resolve_revisits, write_warc
from tests.llm.support import generate_text, run_duckdb_query, table, with_extra_columns
from tests.support import assert_rows_equal, collect_rows

SMALL_LAYOUT = WarcLayout(min_shards=3, file_bytes=4000)
SCHEMA = "page_id long, url string, html string"

# Synthetic pages. One URL and one payload attempt WARC header injection.
PAGES = [
    *(
        (page_id, f"https://example.org/{page_id}", generate_text(150, page_id))
        for page_id in range(-20, 20)
    ),
    *(
        (page_id, f"https://example.org/{page_id}", generate_text(150, 7))
        for page_id in range(20, 45)
    ),
    (50, "https://example.org/é x\r\nWARC-Type: revisit", "\r\n\r\nWARC/1.1\r\n\x00😀"),
    (51, None, None),
    (52, "", ""),
    *((page_id, "https://example.org/99", "é" * 49 + "x") for page_id in (53, 54)),
    *((page_id, "https://example.org/100", "é" * 50) for page_id in (56, 55, None)),
    *[(57, "https://example.org/twice", generate_text(50, 100))] * 2,
    (57, "https://example.org/other", generate_text(3000, 101)),
]


def read_archives(folder) -> dict[str, bytes]:
    return {path.name: path.read_bytes() for path in sorted(folder.glob("*.warc.gz"))}


@pytest.fixture(scope="module")
def written(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("warc") / "with space"
    pages_df = with_extra_columns(
        table(spark, SCHEMA, PAGES), "key", "shard", "payload", "original"
    )
    return folder, collect_rows(write_warc(pages_df, folder, SMALL_LAYOUT))


def test_round_trip_preserves_all_pages(spark, written):
    expected, first_id_by_payload = [], {}
    for page_id, _, html in sorted(PAGES, key=lambda page: (page[0] is None, page[0])):
        payload = (html or "").encode()
        is_revisit = len(payload) >= 100 and payload in first_id_by_payload
        expected.append(
            {
                "page_id": page_id,
                "payload_bytes": len(payload),
                "payload_digest": hashlib.sha256(payload).hexdigest(),
                "record_type": "revisit" if is_revisit else "response",
                "refers_to": first_id_by_payload[payload] if is_revisit else None,
            }
        )
        first_id_by_payload.setdefault(payload, page_id)
    actual = collect_rows(resolve_revisits(read_warc(spark, written[0])))
    assert_rows_equal(actual, expected, ignore=["url", "file"])
    urls = {row["page_id"]: row["url"] for row in actual}
    assert (urls[50], urls[51]) == (
        "https://example.org/%C3%A9%20x%0D%0AWARC-Type:%20revisit",
        "about:blank",
    )


def test_files_are_sorted_rolled_by_size_and_listed_in_manifest(written):
    folder, manifest = written
    files = read_archives(folder)
    manifest_by_file = {
        entry["file"]: (entry["bytes"], entry["sha256"]) for entry in manifest
    }
    assert manifest_by_file == {
        name: (len(content), hashlib.sha256(content).hexdigest())
        for name, content in files.items()
    }
    assert 1 < len({entry["shard"] for entry in manifest}) < len(files)
    assert all(
        entry["bytes"] <= SMALL_LAYOUT.file_bytes or entry["records"] == 1
        for entry in manifest
    )
    assert not list(folder.glob("_draft*"))

    decompressed = b"".join(map(gzip.decompress, files.values()))
    page_ids = list(map(int, re.findall(rb"\r\nPage-ID: (\S+)", decompressed)))
    assert page_ids == sorted(page[0] for page in PAGES if page[0] is not None)
    record_ids = re.findall(rb"\r\nWARC-Record-ID: (<urn:uuid:\S+>)", decompressed)
    assert len(set(record_ids)) == len(PAGES) + len(files)


def test_retry_after_interruption_writes_identical_bytes(
    cluster_like, written, tmp_path, monkeypatch
):
    pages_df = table(cluster_like, SCHEMA, PAGES[::-1]).repartition(5, F.length("html"))
    original_write = DataFrameWriter.json

    def write_then_interrupt(*args):
        original_write(*args)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(DataFrameWriter, "json", write_then_interrupt)
        write_warc(pages_df, tmp_path, SMALL_LAYOUT)
    with pytest.raises(FileNotFoundError):
        read_warc(cluster_like, tmp_path)

    write_warc(pages_df, tmp_path, SMALL_LAYOUT)
    assert read_archives(tmp_path) == read_archives(written[0])
    with pytest.raises(FileExistsError):
        write_warc(pages_df, tmp_path, SMALL_LAYOUT)


def test_read_fails_on_corrupt_record(spark, tmp_path):
    write_warc(
        table(spark, SCHEMA, [(1, "https://example.org", "<p>intact</p>")]), tmp_path
    )
    [path] = tmp_path.glob("*.warc.gz")
    # Simulate corruption by altering the payload.
    path.write_bytes(
        gzip.compress(gzip.decompress(path.read_bytes()).replace(b"intact", b"broken"))
    )
    with pytest.raises(PythonException, match="is damaged"):
        read_warc(spark, tmp_path).collect()


def test_empty_table_round_trip(spark, tmp_path):
    assert write_warc(table(spark, SCHEMA, []), tmp_path).collect() == []
    assert resolve_revisits(read_warc(spark, tmp_path)).collect() == []


def test_query_matches_reference_sql(spark, corpus):
    assert_rows_equal(
        queries.warc_round_trip(spark, corpus),
        run_duckdb_query(sql.WARC_ROUND_TRIP, corpus),
    )
