"""Serialization and parsing of WARC 1.1 records (ISO 28500) for web pages."""

import base64
import hashlib
import string
import uuid
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

_VERSION = "WARC/1.1"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"


class Page(NamedTuple):
    page_id: int | None
    url: str | None


class Capture(NamedTuple):
    """A response or revisit record. For both types, size and digest describe the full payload."""

    page_id: int | None
    url: str
    record_id: str
    record_type: str
    refers_to: int | None
    payload_bytes: int
    payload_digest: str
    payload: bytes | None


def sha1_base32(content: bytes) -> str:
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def build_warcinfo_record(file_name: str, date: str) -> bytes:
    """Build the warcinfo record written at the start of each file."""
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _make_record_id(date, file_name),
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _serialize_record(
        headers, b"software: tallyhouse\r\nformat: WARC File Format 1.1\r\n"
    )


def build_page_record(
    page: Page, payload: bytes, date: str, occurrence: int, original: Page | None
) -> bytes:
    """Build a response record, or a revisit record if ``original`` is given.

    ``occurrence`` distinguishes rows with the same page id and payload. All headers are derived
    from the arguments, so the output is deterministic.
    """
    digest = sha1_base32(payload)
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _make_record_id(date, page.page_id, digest, occurrence),
        "WARC-Date": date,
        "WARC-Target-URI": _format_target_uri(page.url),
        "WARC-Page-ID": page.page_id,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    http_head = _head("HTTP/1.1 200 OK", http_headers)
    if not original:
        return _serialize_record(headers, http_head + payload)
    headers |= {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _make_record_id(date, original.page_id, digest, 0),
        "WARC-Refers-To-Target-URI": _format_target_uri(original.url),
        "WARC-Refers-To-Date": date,
        "WARC-Refers-To-Page-ID": original.page_id,
    }
    return _serialize_record(headers, http_head)


def read_captures(stream: BinaryIO) -> Iterator[Capture]:
    """Yield the response and revisit records from an uncompressed WARC stream.

    Raises:
        ValueError: A record is truncated, or a digest does not match.
    """
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(f"A WARC record cannot start with {version[:20]!r}")
        lines = []
        while line := stream.readline().rstrip(b"\r\n"):
            lines.append(line)
        headers = _parse_headers(lines)
        block = stream.read(int(headers.get("content-length", 0)))
        if stream.read(len(_BLANK_LINE)) != _BLANK_LINE:
            raise ValueError(f"Record {headers.get('warc-record-id')} is cut short")
        _verify_digest(headers, "warc-block-digest", block)
        if headers["warc-type"] in ("response", "revisit"):
            yield _parse_capture(headers, block)


def _parse_capture(headers: dict[str, str], block: bytes) -> Capture:
    def get_int_header(name: str) -> int | None:
        return int(headers[name]) if name in headers else None

    http_head, _, payload = block.partition(_BLANK_LINE)
    if headers["warc-type"] == "response":
        _verify_digest(headers, "warc-payload-digest", payload)
        size = len(payload)
    else:
        payload = None
        size = int(_parse_headers(http_head.split(b"\r\n")[1:])["content-length"])
    return Capture(
        get_int_header("warc-page-id"),
        headers["warc-target-uri"],
        headers["warc-record-id"],
        headers["warc-type"],
        get_int_header("warc-refers-to-page-id"),
        size,
        headers["warc-payload-digest"].removeprefix("sha1:"),
        payload,
    )


def _verify_digest(headers: dict[str, str], name: str, content: bytes) -> None:
    if headers.get(name) != f"sha1:{sha1_base32(content)}":
        raise ValueError(
            f"Record {headers.get('warc-record-id')} does not match its {name}"
        )


def _parse_headers(lines: list[bytes]) -> dict[str, str]:
    parts = (line.decode().partition(":") for line in lines)
    return {name.lower(): value.strip() for name, _, value in parts}


def _serialize_record(headers: Mapping[str, object], block: bytes) -> bytes:
    block_headers = {
        "WARC-Block-Digest": f"sha1:{sha1_base32(block)}",
        "Content-Length": len(block),
    }
    return _head(_VERSION, {**headers, **block_headers}) + block + _BLANK_LINE


def _head(start_line: str, headers: Mapping[str, object]) -> bytes:
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    return "\r\n".join([start_line, *lines]).encode() + _BLANK_LINE


def _make_record_id(*key_parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, '/'.join(map(str, key_parts))).urn}>"


def _format_target_uri(url: str | None) -> str:
    """Percent-encode a URL for the required target URI header, defaulting to ``about:blank``."""
    return quote(url, safe=string.punctuation) if url else "about:blank"
