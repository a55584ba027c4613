"""Write web pages to sharded WARC archives and read them back.

Output is byte-for-byte deterministic regardless of input partitioning or order. Each task writes to a temporary file
and renames it to a content-addressed name, which makes retried and speculative tasks idempotent. Spark writes a
manifest of the files, and a small commit marker then publishes it. Readers rely only on the committed manifest.
"""

import hashlib
import re
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from orderloom.llm.blocks import BLOCK_BYTES, iter_blocks, sanitize_text
from orderloom.llm.warc_records import (
    PAGE_ID_HEADER,
    CorruptArchiveError,
    build_compressed_record,
    build_http_header,
    extract_http_payload,
    read_records,
    record_id,
    target_uri,
)
from orderloom.operators.joins import join_salted, with_group_aggregates
from orderloom.operators.sequences import with_global_row_number
from orderloom.scratch import materialize
from orderloom.sources.files import Folder

COMMIT_MARKER = "_COMMITTED"

_SAMPLES_PER_SHARD = 64
_MANIFEST_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "shard": pa.int32(),
        "records": pa.int64(),
        "bytes": pa.int64(),
        "sha256": pa.string(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to_record": pa.string(),
        "file": pa.string(),
        "payload": pa.binary(),
    }
)


@dataclass(frozen=True)
class WarcLayout:
    """Sharding and file layout settings for a WARC archive.

    A shard is an ID range with about ``shard_bytes`` of payload, or less if needed to reach ``min_shards``. Files roll
    over before their compressed size exceeds ``file_bytes``. Every record uses ``captured_at`` as its timestamp.
    """

    shard_bytes: int = 4 << 30
    min_shards: int = 12
    file_bytes: int = 256 << 20
    min_revisit_bytes: int = 100
    captured_at: str = "1970-01-01T00:00:00Z"


def write_warc(
    pages: DataFrame, path: str, layout: WarcLayout = WarcLayout()
) -> DataFrame:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``) in ID order and return the manifest.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the first is a response and the rest are revisits.
    ``path`` must be accessible to Spark and to PyArrow on every executor, and must not contain a committed archive.

    Null HTML becomes an empty payload, and a null or empty URL becomes ``about:blank``. Null IDs sort last and are
    read back as null. Duplicate rows each get a record; ties are broken by payload digest, then URL. A record over the
    file size limit gets its own file. Other columns are ignored, and empty input commits an archive with no files.
    """
    spark = pages.sparkSession
    target = Folder(spark, str(path))
    if target.holds(COMMIT_MARKER):
        raise FileExistsError(f"{target.location} already holds an archive")

    records = _with_sort_key(pages)
    index = materialize(
        records.select("key", "url", "digest", F.length("payload").alias("size"))
    )
    boundaries = _compute_shard_boundaries(index, layout)

    @F.arrow_udf("int")
    def assign_shard(keys: pa.Array) -> pa.Array:
        return pa.array(
            np.searchsorted(boundaries, keys.to_numpy(zero_copy_only=False)), pa.int32()
        )

    # Union in the deduplication metadata and sort it just before its record, since a join would reshuffle the payloads.
    combined = records.unionByName(
        _find_duplicate_payloads(index, layout), allowMissingColumns=True
    )
    shards = combined.withColumn("shard", assign_shard("key")).repartitionById(
        len(boundaries) + 1, "shard"
    )
    sorted_shards = shards.sortWithinPartitions("key", F.isnull("original"), "url")
    files = sorted_shards.mapInArrow(
        partial(_write_shards, target.location, layout),
        from_arrow_schema(_MANIFEST_SCHEMA),
    )

    manifest = f"manifest-{uuid.uuid4().hex}"
    target.create()
    files.write.json(f"{target.location}/{manifest}")
    target.write_new(COMMIT_MARKER, manifest)
    return read_manifest(spark, path)


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per committed ``file``, with its ``shard``, page ``records`` count, ``bytes`` and ``sha256``."""
    source = Folder(spark, str(path))
    if not source.holds(COMMIT_MARKER):
        raise FileNotFoundError(f"{source.location} holds no committed archive")
    return spark.read.schema(from_arrow_schema(_MANIFEST_SCHEMA)).json(
        f"{source.location}/{source.read_text(COMMIT_MARKER)}"
    )


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read a committed archive's page records. Revisits have an empty ``payload``. Corrupt files fail the job."""
    files = read_manifest(spark, path)
    read_partition = partial(_read_files, Folder(spark, str(path)).location)
    return files.repartitionByRange(max(files.count(), 1), "file").mapInArrow(
        read_partition, from_arrow_schema(_RECORD_SCHEMA)
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return the size and SHA-256 of each record's full payload, and the page that each revisit ``refers_to``."""
    payload_stats = {
        "payload_bytes": F.length("payload").cast("long"),
        "payload_digest": F.sha2("payload", 256),
    }
    metadata = materialize(records.withColumns(payload_stats).drop("payload"))
    is_revisit = F.col("record_type") == "revisit"
    responses = metadata.filter(~is_revisit)
    originals = responses.select(
        F.col("record_id").alias("refers_to_record"),
        F.col("page_id").alias("refers_to"),
        *payload_stats,
    )
    revisits = join_salted(
        metadata.filter(is_revisit).drop(*payload_stats),
        originals,
        "refers_to_record",
        ["record_id"],
    )
    resolved = responses.unionByName(revisits, allowMissingColumns=True)
    return resolved.select(
        "page_id", *payload_stats, "record_type", "refers_to", "url", "file"
    )


def _with_sort_key(pages: DataFrame) -> DataFrame:
    """Return page records with a string ``key`` that sorts by page ID (nulls last), then by payload digest."""
    records = pages.select(
        F.col("page_id").cast("long"),
        "url",
        sanitize_text("html").cast("binary").alias("payload"),
    )
    unsigned_hex_id = F.lpad(F.hex(F.col("page_id").bitwiseXOR(-(2**63))), 16, "0")
    with_digest = records.withColumn("digest", F.sha2("payload", 256))
    return with_digest.withColumn(
        "key", F.concat(F.coalesce(unsigned_hex_id, F.lit("null")), "digest")
    )


def _compute_shard_boundaries(index: DataFrame, layout: WarcLayout) -> np.ndarray:
    """Return the inclusive upper-bound key of every shard except the last.

    Spark's range partitioner samples differently on each run. This samples deterministically by key hash, with
    probability proportional to record size, and collects only one key per shard to the driver.
    """
    weight = F.col("size").cast("long") + F.length("key")
    total_weight = index.agg(F.sum(weight)).first()[0] or 0
    sample_interval = (
        min(layout.shard_bytes, total_weight // layout.min_shards) // _SAMPLES_PER_SHARD
        + 1
    )
    repeats = F.floor(
        (weight + F.pmod(F.xxhash64("key"), F.lit(sample_interval))) / sample_interval
    ).cast("int")
    sample = with_global_row_number(
        index.select(F.explode(F.array_repeat("key", repeats)).alias("key")),
        ["key"],
        "number",
    )
    boundary_rows = sample.filter(F.col("number") % _SAMPLES_PER_SHARD == 0).collect()
    return np.array(sorted({row.key for row in boundary_rows}), object)


def _find_duplicate_payloads(index: DataFrame, layout: WarcLayout) -> DataFrame:
    """Map the key of each record with a duplicated payload to the key and URL of the ``original``."""
    candidates = index.filter(F.col("size") >= layout.min_revisit_bytes)
    with_counts = with_group_aggregates(
        candidates,
        ["digest"],
        ["key"],
        copies=F.count("*"),
        original=F.min(F.struct("key", "url")),
    )
    return with_counts.filter(F.col("copies") > 1).select("key", "original")


def _resolve_file_system(location: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a Hadoop URI to a PyArrow file system and path."""
    if location.startswith("file:"):
        return pyarrow.fs.LocalFileSystem(), re.sub("^file:/*", "/", location)
    return pyarrow.fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", location))


def _write_shards(
    location: str, layout: WarcLayout, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = (
        row
        for batch in batches
        for block in iter_blocks(batch["payload"])
        for row in batch[block].to_pylist()
    )
    for shard, shard_rows in groupby(rows, itemgetter("shard")):
        entries = _write_files(
            location,
            layout,
            shard,
            _serialize_page_records(shard_rows, layout.captured_at),
        )
        yield pa.RecordBatch.from_pylist(list(entries), _MANIFEST_SCHEMA)


def _serialize_page_records(rows: Iterable[dict], captured_at: str) -> Iterator[bytes]:
    for key, group in groupby(rows, itemgetter("key")):
        original, copy_counter = None, count()
        for row in group:
            if row["original"]:
                original = row["original"]
                continue
            copy_index = next(copy_counter)
            is_revisit = original and (copy_index or original["key"] != key)
            yield _build_page_record(
                row,
                record_id(key, copy_index),
                captured_at,
                original if is_revisit else None,
            )


def _build_page_record(
    page: dict, warc_record_id: str, captured_at: str, original: dict | None
) -> bytes:
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": warc_record_id,
        "WARC-Date": captured_at,
        "WARC-Target-URI": target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        PAGE_ID_HEADER: page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        headers |= {
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            "WARC-Refers-To": record_id(original["key"], 0),
            "WARC-Refers-To-Target-URI": target_uri(original["url"]),
            "WARC-Refers-To-Date": captured_at,
            "WARC-Truncated": "length",
        }
    return build_compressed_record(
        headers,
        build_http_header(len(page["payload"]))
        + (b"" if original else page["payload"]),
    )


def _build_warcinfo_record(shard: int, file_index: int, captured_at: str) -> bytes:
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": record_id("warcinfo", shard, file_index, captured_at),
        "WARC-Date": captured_at,
        "Content-Type": "application/warc-fields",
    }
    return build_compressed_record(
        headers, b"software: orderloom\r\nformat: WARC File Format 1.1\r\n"
    )


def _write_files(
    location: str, layout: WarcLayout, shard: int, records: Iterator[bytes]
) -> Iterator[dict]:
    """Stream a shard's compressed ``records`` to files and yield a manifest row for each file."""
    fs, directory = _resolve_file_system(location)
    record, file_index = next(records, None), 0
    while record:
        temp_path = f"{directory}/_draft-{uuid.uuid4().hex}"
        warcinfo = _build_warcinfo_record(shard, file_index, layout.captured_at)
        digest = hashlib.sha256(warcinfo)
        size = len(warcinfo)
        record_count = 0
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=BLOCK_BYTES
        ) as stream:
            stream.write(warcinfo)
            while record and (
                not record_count or size + len(record) <= layout.file_bytes
            ):
                stream.write(record)
                digest.update(record)
                size, record_count, record = (
                    size + len(record),
                    record_count + 1,
                    next(records, None),
                )
        file_name = (
            f"pages-{shard:06d}-{file_index:05d}-{digest.hexdigest()[:16]}.warc.gz"
        )
        fs.move(temp_path, f"{directory}/{file_name}")
        yield {
            "file": file_name,
            "shard": shard,
            "records": record_count,
            "bytes": size,
            "sha256": digest.hexdigest(),
        }
        file_index += 1


def _read_files(
    location: str, manifest: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for entry in (entry for batch in manifest for entry in batch.to_pylist()):
        for row in _read_file(location, entry):
            rows.append(row)
            buffered_bytes += len(row["payload"]) + len(row["record_id"])
            if buffered_bytes >= BLOCK_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _read_file(location: str, entry: dict) -> Iterator[dict]:
    fs, directory = _resolve_file_system(location)
    record_count = 0
    with fs.open_input_stream(
        f"{directory}/{entry['file']}", compression=None, buffer_size=BLOCK_BYTES
    ) as stream:
        for headers, block in read_records(stream):
            if headers["WARC-Type"] == "warcinfo":
                continue
            record_count += 1
            yield {
                "page_id": (
                    int(headers[PAGE_ID_HEADER]) if PAGE_ID_HEADER in headers else None
                ),
                "url": headers["WARC-Target-URI"],
                "record_type": headers["WARC-Type"],
                "record_id": headers["WARC-Record-ID"],
                "refers_to_record": headers.get("WARC-Refers-To"),
                "file": entry["file"],
                "payload": extract_http_payload(block),
            }
    if record_count != entry["records"]:
        raise CorruptArchiveError(
            f"{entry['file']} has {record_count} of its {entry['records']} records"
        )
