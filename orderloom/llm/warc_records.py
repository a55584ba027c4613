"""Serialize and parse WARC 1.1 records (ISO 28500). Each record is a deterministic gzip member."""

import gzip
import hashlib
import string
import uuid
from collections.abc import Iterator, Mapping
from typing import BinaryIO
from urllib.parse import quote

PAGE_ID_HEADER = "Page-ID"

_VERSION = b"WARC/1.1\r\n"
_BLANK_LINE = b"\r\n\r\n"


class CorruptArchiveError(ValueError):
    """Raised when an archive's contents do not match its headers or manifest."""


def record_id(*key_parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, '/'.join(map(str, key_parts))).urn}>"


def target_uri(url: str | None) -> str:
    """Percent-encode spaces, control characters and non-ASCII characters in ``url`` for use in a header."""
    return quote(url or "about:blank", safe=string.punctuation)


def labelled_digest(content: bytes) -> str:
    return f"sha256:{hashlib.sha256(content).hexdigest()}"


def build_http_header(payload_bytes: int) -> bytes:
    return (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % payload_bytes
    )


def extract_http_payload(block: bytes) -> bytes:
    return block.partition(_BLANK_LINE)[2]


def build_compressed_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Build a gzipped record from ``block`` and the non-null ``headers``, adding the block's digest and length."""
    fields = {
        **headers,
        "WARC-Block-Digest": labelled_digest(block),
        "Content-Length": len(block),
    }
    header_text = "\r\n".join(
        f"{name}: {value}" for name, value in fields.items() if value is not None
    )
    return gzip.compress(
        _VERSION + header_text.encode() + _BLANK_LINE + block + _BLANK_LINE,
        compresslevel=6,
        mtime=0,
    )


def read_records(archive: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's headers and content block, validating its framing and block digest."""
    with gzip.GzipFile(fileobj=archive, mode="rb") as stream:
        while version := stream.readline():
            headers = {}
            while line := stream.readline().strip():
                name, _, value = line.decode().partition(":")
                headers[name] = value.strip()
            block = stream.read(int(headers.get("Content-Length", 0)))
            has_valid_framing = (
                version == _VERSION and stream.read(len(_BLANK_LINE)) == _BLANK_LINE
            )
            if not has_valid_framing or headers.get(
                "WARC-Block-Digest"
            ) != labelled_digest(block):
                raise CorruptArchiveError(
                    f"Record {headers.get('WARC-Record-ID')} is damaged"
                )
            yield headers, block
