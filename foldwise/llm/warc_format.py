"""Build and parse WARC 1.1 records (ISO 28500). Each is a separate gzip member, which allows random access."""

import base64
import hashlib
import string
import uuid
import zlib
from urllib.parse import quote

RESPONSE, REVISIT = "response", "revisit"
_GZIP_WBITS = zlib.MAX_WBITS | 16
_BLANK_LINE = b"\r\n\r\n"
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)


class CorruptRecordError(ValueError):
    """Raised when bytes are not one complete record, or a payload does not match its digest."""


def payload_digest(payload: bytes) -> str:
    """Return the SHA-1 digest of a payload in upper-case Base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record_id(*key_parts: object) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, ascii(key_parts))}>"


def _escape_header_uri(url: str | None) -> str:
    """Percent-encode spaces, line breaks and other URL characters that are not allowed in a header."""
    return quote(url, safe=string.punctuation) if url else "about:blank"


def _build_gzip_member(
    headers: dict[str, object], block: bytes, compression_level: int
) -> bytes:
    fields = [
        f"{name}: {value}" for name, value in headers.items() if value is not None
    ]
    header_bytes = "\r\n".join(
        ["WARC/1.1", *fields, f"Content-Length: {len(block)}"]
    ).encode()
    return zlib.compress(
        header_bytes + _BLANK_LINE + block + _BLANK_LINE, compression_level, _GZIP_WBITS
    )


def build_warcinfo_record(file_name: str, date: str, compression_level: int) -> bytes:
    """Build the ``warcinfo`` record that starts a WARC file."""
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(file_name),
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _build_gzip_member(
        headers,
        b"software: foldwise\r\nformat: WARC File Format 1.1\r\n",
        compression_level,
    )


def build_page_record(
    page: dict, digest: str, date: str, compression_level: int
) -> bytes:
    """Build a response record from ``page_id``, ``url`` and ``payload``, or a revisit if the page has an ``original``."""
    payload = page["payload"]
    original = page["original"]
    http_headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}".encode()
    headers = {
        "WARC-Type": REVISIT if original else RESPONSE,
        "WARC-Record-ID": _record_id(page["page_id"], page["url"], digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": _escape_header_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if not original:
        return _build_gzip_member(
            headers, http_headers + _BLANK_LINE + payload, compression_level
        )
    revisit_headers = {
        "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": _record_id(
            original["page_id"], original["url"], digest, date
        ),
        "WARC-Refers-To-Target-URI": _escape_header_uri(original["url"]),
        "WARC-Refers-To-Date": date,
    }
    return _build_gzip_member(
        headers | revisit_headers, http_headers + _BLANK_LINE, compression_level
    )


def parse_record(member: bytes) -> dict:
    """Parse a response or revisit record, verifying a response's payload against its digest."""
    try:
        header_bytes, _, body = zlib.decompress(member, _GZIP_WBITS).partition(
            _BLANK_LINE
        )
        version, *lines = header_bytes.decode().split("\r\n")
        headers = {
            name.lower(): value.strip()
            for name, value in (line.split(":", 1) for line in lines)
        }
        length = int(headers["content-length"])
        record_type = headers["warc-type"]
        digest = headers["warc-payload-digest"].removeprefix("sha1:")
    except (zlib.error, ValueError, KeyError) as error:
        raise CorruptRecordError(f"Not a WARC record: {error!r}") from error
    payload = (
        body[:length].partition(_BLANK_LINE)[2] if record_type == RESPONSE else None
    )
    if not version.startswith("WARC/") or body[length:] != _BLANK_LINE:
        raise CorruptRecordError("The record does not have its declared length.")
    if payload is not None and payload_digest(payload) != digest:
        raise CorruptRecordError("The payload does not match its digest.")
    return {
        "page_id": int(headers["warc-page-id"]) if "warc-page-id" in headers else None,
        "record_id": headers.get("warc-record-id"),
        "record_type": record_type,
        "target_uri": headers.get("warc-target-uri"),
        "refers_to": headers.get("warc-refers-to"),
        "digest": digest,
        "payload": payload,
    }
