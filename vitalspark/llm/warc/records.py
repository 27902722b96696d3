"""Encode and decode WARC 1.1 records, compressed individually to support range reads."""

import base64
import hashlib
import zlib
from collections.abc import Mapping
from typing import NamedTuple

from vitalspark.llm.warc.storage import ArchiveError

RESPONSE, REVISIT = "response", "revisit"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE_ID_FIELD = "WARC-Page-ID"

_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC, _GZIP_WINDOW = b"\x1f\x8b", 31


class WarcRecord(NamedTuple):
    """A parsed WARC record. Revisit records have a payload digest but no payload."""

    record_id: str | None
    record_type: str | None
    page_id: int | None
    url: str | None
    date: str | None
    refers_to_record: str | None
    payload_digest: str | None
    payload: bytes | None


RECORD_SCHEMA = (
    "record_id string, record_type string, page_id long, url string, date string, "
    "refers_to_record string, payload_digest string, payload binary"
)


def encode_base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def encode_record(
    headers: Mapping[str, object], block: bytes, gzip_level: int
) -> bytes:
    """Serialize a record as a single gzip member, omitting headers whose value is None."""
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    raw_header = "\r\n".join(
        ["WARC/1.1", *lines, f"Content-Length: {len(block)}"]
    ).encode()
    return zlib.compress(
        raw_header + _BLANK_LINE + block + _BLANK_LINE, gzip_level, _GZIP_WINDOW
    )


def decode_record(data: bytes) -> WarcRecord:
    """Parse a plain or gzipped record and verify its SHA-1 payload digest, if declared."""
    if data.startswith(_GZIP_MAGIC):
        data = gunzip(data)
    raw_header, _, body = data.partition(_BLANK_LINE)
    version, *lines = raw_header.decode(errors="replace").split("\r\n")
    pairs = (line.partition(":") for line in lines)
    headers = {name.lower(): value.strip() for name, _, value in pairs}
    length = headers.get("content-length", "")
    if not (
        version.startswith("WARC/") and length.isdecimal() and int(length) <= len(body)
    ):
        raise ArchiveError("these bytes are not a whole WARC record")

    algorithm, _, digest = headers.get("warc-payload-digest", "").partition(":")
    payload = None
    if headers.get("warc-type") != REVISIT:
        payload = body[: int(length)]
        if headers.get("content-type", "").startswith("application/http"):
            payload = payload.partition(_BLANK_LINE)[2]
        actual_digest = hashlib.sha1(payload).digest()
        if algorithm == "sha1" and digest.upper() not in (
            encode_base32(actual_digest),
            actual_digest.hex().upper(),
        ):
            raise ArchiveError("a payload does not match its digest")
        digest = encode_base32(actual_digest)
    page_id = headers.get(PAGE_ID_FIELD.lower())
    return WarcRecord(
        record_id=headers.get("warc-record-id"),
        record_type=headers.get("warc-type"),
        page_id=int(page_id) if page_id else None,
        url=headers.get("warc-target-uri"),
        date=headers.get("warc-date"),
        refers_to_record=headers.get("warc-refers-to"),
        payload_digest=digest or None,
        payload=payload,
    )


def gunzip(data: bytes) -> bytes:
    try:
        return zlib.decompress(data, _GZIP_WINDOW)
    except zlib.error as error:
        raise ArchiveError(f"a record cannot be decompressed: {error}") from error
