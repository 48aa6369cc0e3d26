"""Encode and decode WARC 1.1 records (ISO 28500) as independently readable gzip members."""

import base64
import hashlib
import string
import uuid
import zlib
from typing import NamedTuple
from urllib.parse import quote

RESPONSE, REVISIT = "response", "revisit"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Placeholder for pages without a URL, since the standard requires a target URI.
NO_URL = "about:invalid"

_GZIP_WBITS = zlib.MAX_WBITS | 16
_BLANK_LINE = b"\r\n\r\n"


class Capture(NamedTuple):
    """Identifies a record by its page and its unique location in the archives."""

    page_id: int | None
    url: str | None
    file: str
    offset: int


class Payload(NamedTuple):
    """Page content with its hex SHA-1 digest and byte size. Revisits do not need ``content``."""

    content: bytes
    digest: str
    size: int


class Record(NamedTuple):
    """A decoded record. A revisit stores only the payload digest, not the payload."""

    page_id: int | None
    url: str | None
    record_type: str
    refers_to: int | None
    payload_digest: str
    payload: bytes


def encode_record(
    page: Capture, payload: Payload, original: Capture | None, date: str
) -> bytes:
    """Encode a response record, or a revisit record if ``original`` is given."""
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        b"Content-Length: %d\r\n\r\n%b"
        % (payload.size, b"" if original else payload.content)
    )
    fields = {
        "WARC-Type": REVISIT if original else RESPONSE,
        "WARC-Record-ID": _record_id(page),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_target_uri(page.url),
        "WARC-Payload-Digest": _format_digest(bytes.fromhex(payload.digest)),
        "WARC-Block-Digest": _format_digest(hashlib.sha1(block).digest()),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
        "Page-ID": page.page_id,
    }
    if original:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original),
            "WARC-Refers-To-Target-URI": _encode_target_uri(original.url),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original.page_id,
        }
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines]).encode()
    return zlib.compress(
        header + _BLANK_LINE + block + _BLANK_LINE, level=4, wbits=_GZIP_WBITS
    )


def decode_record(member: bytes) -> Record:
    """Decode a gzip member produced by ``encode_record``. Raises if the record is corrupt."""
    header, _, body = zlib.decompress(member, _GZIP_WBITS).partition(_BLANK_LINE)
    fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
    _, _, payload = body[: int(fields["Content-Length"])].partition(_BLANK_LINE)
    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:"))
    if fields["WARC-Type"] == RESPONSE and hashlib.sha1(payload).digest() != digest:
        raise ValueError(
            f"The payload of {fields['WARC-Record-ID']} does not match its digest."
        )
    page_id, refers_to = (
        int(fields[name]) if name in fields else None
        for name in ("Page-ID", "Refers-To-Page-ID")
    )
    url = None if fields["WARC-Target-URI"] == NO_URL else fields["WARC-Target-URI"]
    return Record(page_id, url, fields["WARC-Type"], refers_to, digest.hex(), payload)


def _encode_target_uri(url: str | None) -> str:
    """Percent-encode spaces, control characters and non-ASCII to prevent header injection."""
    return quote(url, safe=string.punctuation) if url else NO_URL


def _record_id(page: Capture) -> str:
    name = f"{page.file}#{page.offset}"
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, name)}>"


def _format_digest(digest: bytes) -> str:
    return f"sha1:{base64.b32encode(digest).decode()}"
