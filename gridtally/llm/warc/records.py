"""Format and parse WARC 1.1 records."""

import hashlib
from collections.abc import Iterator, Mapping

RESPONSE, REVISIT = "response", "revisit"
# Extension fields for the page id and the id of the page that a revisit record refers to.
PAGE_ID = "WARC-Page-ID"
REFERS_TO_PAGE_ID = "WARC-Refers-To-Page-ID"

SIGNATURE = b"WARC/1."
_BLANK_LINE = b"\r\n\r\n"


def format_header(start_line: str, fields: Mapping[str, object]) -> bytes:
    """Format a WARC or HTTP header, omitting fields whose value is None."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([start_line, *lines]).encode() + _BLANK_LINE


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    return (
        format_header("WARC/1.1", {**fields, "Content-Length": len(block)})
        + block
        + _BLANK_LINE
    )


def parse_records(content: bytes) -> Iterator[dict]:
    """Yield the records in a decompressed gzip member. Raises ValueError on malformed content."""
    position = 0
    while position < len(content):
        if not content.startswith(SIGNATURE, position):
            raise ValueError("Not a WARC record.")
        start = content.index(_BLANK_LINE, position) + len(_BLANK_LINE)
        fields = _parse_fields(content[position:start])
        length = _parse_int64(fields.get("content-length"))
        if (
            length is None
            or length < 0
            or not content.startswith(_BLANK_LINE, start + length)
        ):
            raise ValueError("The record does not end where its header says.")
        yield _describe(fields, content[start : start + length])
        position = start + length + len(_BLANK_LINE)


def _describe(fields: dict[str, str], block: bytes) -> dict:
    http_header, payload = b"", block
    if fields.get("content-type", "").startswith("application/http"):
        http_header, _, payload = block.partition(_BLANK_LINE)

    if fields.get("warc-type") == REVISIT:
        algorithm, _, value = fields.get("warc-payload-digest", "").partition(":")
        payload = None
        size = _parse_int64(_parse_fields(http_header).get("content-length"))
        digest = value.lower() if algorithm == "sha256" and len(value) == 64 else None
    else:
        size = len(payload)
        digest = hashlib.sha256(payload).hexdigest()
    return {
        "record_type": fields.get("warc-type"),
        "page_id": _parse_int64(fields.get(PAGE_ID.lower())),
        "refers_to": _parse_int64(fields.get(REFERS_TO_PAGE_ID.lower())),
        "url": fields.get("warc-target-uri"),
        "payload_bytes": size,
        "payload_digest": digest,
        "payload": payload,
        "fields": fields,
    }


def _parse_fields(header: bytes) -> dict[str, str]:
    unfolded = (
        header.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    pairs = (line.partition(":") for line in unfolded.split("\r\n")[1:] if line)
    return {name.lower(): value.strip(" \t") for name, _, value in pairs}


def _parse_int64(text: str | None) -> int | None:
    """Parse a 64-bit integer, returning None if the value is missing, invalid or out of range."""
    try:
        number = int(text)
    except (TypeError, ValueError):
        return None
    return number if -(2**63) <= number < 2**63 else None
