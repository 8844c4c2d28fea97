"""WARC (ISO 28500) record parsing, serialization and conversion from ARC."""

import base64
import hashlib
import re
import string
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import BinaryIO
from urllib.parse import quote

from farehouse.llm.archives.arc import DESCRIPTION_SCHEME, ArcRecord
from farehouse.llm.archives.streams import MAX_LINE_BYTES, CorruptRecord, read_block

_VERSION_LINE = re.compile(rb"WARC/\d\.\d+\r?\n")
_HTTP_RESPONSE = "application/http;msgtype=response"
_HTTP_HEAD_END = re.compile(rb"\n\r?\n")
# Standard profile URI for a revisit whose payload is identical to that of the referenced record.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)


def sha1_label(content: bytes) -> str:
    return f"sha1:{base64.b32encode(hashlib.sha1(content).digest()).decode()}"


@dataclass(frozen=True)
class WarcRecord:
    """Header fields and a content block. The block length and digest are added on serialization."""

    fields: dict[str, str]
    block: bytes

    def get(self, name: str) -> str | None:
        """Look up a header field regardless of its case. ``name`` must be lowercase."""
        return self._by_lower_name.get(name)

    @cached_property
    def _by_lower_name(self) -> dict[str, str]:
        return {name.lower(): value for name, value in self.fields.items()}

    @cached_property
    def http_head(self) -> bytes:
        """The HTTP status line, headers and trailing blank line; empty for non-HTTP blocks."""
        is_http = (self.get("content-type") or "").startswith("application/http")
        return _http_head(self.block) if is_http else b""

    @property
    def payload(self) -> bytes:
        return self.block[len(self.http_head) :]

    def as_revisit(self, record_id: str, url: str, date: str) -> "WarcRecord":
        """Return a revisit record that replaces the payload with a reference to the original."""
        revisit_fields = {
            "WARC-Type": "revisit",
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": record_id,
            "WARC-Refers-To-Target-URI": url,
            "WARC-Refers-To-Date": date,
            "WARC-Truncated": "length",
        }
        return WarcRecord(self.fields | revisit_fields, self.http_head)

    def serialize(self) -> bytes:
        computed = {
            "WARC-Block-Digest": sha1_label(self.block),
            "Content-Length": len(self.block),
        }
        lines = "".join(
            f"{name}: {value}\r\n" for name, value in (self.fields | computed).items()
        )
        return b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (lines.encode(), self.block)


def from_arc(record: ArcRecord, source_uri: str) -> WarcRecord:
    """Convert an ARC record to WARC, deriving the record ID from its ``source_uri``.

    ``filedesc`` records become ``warcinfo``, HTTP and DNS responses become ``response``, and all
    other records, which have no protocol headers, become ``resource``.
    """
    fields = {
        "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, source_uri).urn}>",
        "WARC-Date": record.captured_at.isoformat().replace("+00:00", "Z"),
    }
    if record.url.startswith(DESCRIPTION_SCHEME):
        warcinfo_fields = {
            "WARC-Type": "warcinfo",
            **fields,
            "Content-Type": "text/plain",
        }
        return WarcRecord(warcinfo_fields, record.block)
    head = _http_head(record.block) if record.block.startswith(b"HTTP/") else b""
    fields = {
        "WARC-Type": (
            "response" if head or record.url.startswith("dns:") else "resource"
        ),
        **fields,
        "WARC-Target-URI": _percent_encode(record.url),
        "WARC-IP-Address": _percent_encode(record.ip_address),
        "WARC-Payload-Digest": sha1_label(record.block[len(head) :]),
        "Content-Type": _HTTP_RESPONSE if head else _media_type(record.content_type),
    }
    return WarcRecord(fields, record.block)


def parse_warc(stream: BinaryIO) -> Iterator[WarcRecord | CorruptRecord]:
    """Yield the records of a WARC file, resuming at the next version line after corrupt data."""
    resyncing = False
    while line := stream.readline(MAX_LINE_BYTES):
        if _VERSION_LINE.fullmatch(line):
            yield (record := _parse_record(stream))
            resyncing = isinstance(record, CorruptRecord)
        elif line.strip() and not resyncing:
            resyncing = True
            yield CorruptRecord(f"not the start of a WARC record: {line[:80]!r}")


def _parse_record(stream: BinaryIO) -> WarcRecord | CorruptRecord:
    fields, name = {}, ""
    while (
        line := stream.readline(MAX_LINE_BYTES).decode(errors="replace").rstrip("\r\n")
    ):
        if line[0] in " \t" and fields:
            fields[name] += f" {line.strip()}"
        else:
            name, _, value = line.partition(":")
            fields[name := name.lower()] = value.strip()
    if not re.fullmatch("[0-9]{1,18}", length := fields.get("content-length", "")):
        return CorruptRecord("a WARC record declares no length")
    block = read_block(stream, int(length))
    expected_digest = fields.get("warc-block-digest", "")
    if re.fullmatch(
        "sha1:[A-Z2-7]{32}", expected_digest
    ) and expected_digest != sha1_label(block):
        return CorruptRecord(
            f"record {fields.get('warc-record-id')} does not match its digest"
        )
    return WarcRecord(fields, block)


def _http_head(block: bytes) -> bytes:
    return block[: match.end()] if (match := _HTTP_HEAD_END.search(block)) else block


def _media_type(content_type: str) -> str:
    return (
        _percent_encode(content_type, " ")
        if "/" in content_type
        else "application/octet-stream"
    )


def _percent_encode(value: str, extra_safe_chars: str = "") -> str:
    return quote(
        value, safe=string.punctuation + extra_safe_chars, errors="surrogateescape"
    )
