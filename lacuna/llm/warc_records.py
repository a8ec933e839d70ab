"""Serialize and parse individual WARC 1.1 (ISO 28500) records."""

from __future__ import annotations

import hashlib
import string
import uuid
from typing import NamedTuple
from urllib.parse import quote

_VERSION = "WARC/1.1"
_BLANK_LINE = b"\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_DIGEST_PREFIX = "sha256:"


class Record(NamedTuple):
    """An archived page. A revisit has no ``payload``; ``refers_to`` is the id of the record that stores it."""

    record_id: str
    record_type: str
    page_id: int | None
    url: str
    payload_digest: str
    refers_to: str | None
    payload: bytes | None


RECORD_SCHEMA = (
    "record_id string, record_type string, page_id long, url string, payload_digest string, refers_to string, "
    "payload binary"
)


def record_id(page_id: int | None, digest: str) -> str:
    """Derive a deterministic id from the page id and payload digest, so a revisit can compute its response's id."""
    return uuid.uuid5(uuid.NAMESPACE_URL, f"{page_id}/{digest}").urn


def serialize_warcinfo(file_name: str, date: str) -> bytes:
    """Serialize the ``warcinfo`` record that starts each file."""
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, file_name).urn}>",
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _serialize_record(
        headers, b"software: lacuna\r\nformat: WARC File Format 1.1\r\n"
    )


def serialize_page(
    warc_id: str,
    page_id: int | None,
    url: str | None,
    date: str,
    digest: str,
    size: int,
    payload: bytes | str,
) -> bytes:
    """Serialize a response if ``payload`` is bytes, or a revisit if it is the id of the record that stores them."""
    is_revisit = isinstance(payload, str)
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": f"<{warc_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", safe=string.punctuation),
        "WARC-Payload-Digest": _DIGEST_PREFIX + digest,
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": f"<{payload}>" if is_revisit else None,
        "Page-ID": page_id,
        "Content-Type": "application/http;msgtype=response",
    }
    return _serialize_record(
        headers,
        _HTTP_HEADER_TEMPLATE.format(size).encode() + (b"" if is_revisit else payload),
    )


def parse_page(record: bytes) -> Record:
    """Parse a response or revisit record. Raise ``ValueError`` on a version, length or payload digest mismatch."""
    header_bytes, _, body = record.partition(_BLANK_LINE)
    version, *lines = header_bytes.decode().split("\r\n")
    headers = dict(line.split(": ", 1) for line in lines)
    length = int(headers.get("Content-Length", -1))
    if version != _VERSION or body[length:] != _BLANK_LINE:
        raise ValueError("not a whole WARC record")
    warc_id = headers["WARC-Record-ID"].strip("<>")
    digest = headers["WARC-Payload-Digest"].removeprefix(_DIGEST_PREFIX)
    payload = (
        body[:length].partition(_BLANK_LINE)[2]
        if headers["WARC-Type"] == "response"
        else None
    )
    if payload is not None and hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(f"the payload of {warc_id} does not have its digest")
    page_id = int(headers["Page-ID"]) if "Page-ID" in headers else None
    refers_to = headers.get("WARC-Refers-To", "").strip("<>") or None
    return Record(
        warc_id,
        headers["WARC-Type"],
        page_id,
        headers["WARC-Target-URI"],
        digest,
        refers_to,
        payload,
    )


def _serialize_record(headers: dict[str, object], block: bytes) -> bytes:
    lines = [
        _VERSION,
        *(f"{name}: {value}" for name, value in headers.items() if value is not None),
    ]
    return (
        "\r\n".join([*lines, f"Content-Length: {len(block)}"]).encode()
        + _BLANK_LINE
        + block
        + _BLANK_LINE
    )
