"""Parser for ARC versions 1 and 2. A record is a header line and a block of the declared length."""

import re
from collections.abc import Iterator
from dataclasses import dataclass, replace
from datetime import UTC, datetime
from typing import BinaryIO

from farehouse.llm.archives.streams import MAX_LINE_BYTES, CorruptRecord, read_block

DESCRIPTION_SCHEME = "filedesc:"

# Fields are space-delimited, but some crawlers also leave spaces in URLs and content types.
_COMMON_FIELDS = r"(?P<url>\S.*?) (?P<ip>\S++) (?P<date>\d{8,17}+) (?P<type>.{0,512})"
_HEADER_LINES = {
    b"1": re.compile(rf"{_COMMON_FIELDS} (?P<length>\d{{1,18}})", re.ASCII),
    # Version 2 adds the result code, checksum, redirect location, offset and file name.
    b"2": re.compile(
        rf"{_COMMON_FIELDS} (?:\d+|-) \S+ \S+ \d+ \S+ (?P<length>\d{{1,18}})", re.ASCII
    ),
}


@dataclass(frozen=True)
class ArcRecord:
    url: str
    ip_address: str
    captured_at: datetime
    content_type: str
    length: int
    block: bytes = b""


def parse_arc(stream: BinaryIO) -> Iterator[ArcRecord | CorruptRecord]:
    """Yield the records of one or more concatenated ARC files, including ``filedesc`` records.

    A ``filedesc`` record declares the version of the headers that follow. If a line is not a valid
    header for that version, yield a ``CorruptRecord`` and resume at the next valid header.
    """
    version, resyncing = None, False
    while line := stream.readline(MAX_LINE_BYTES):
        text = line.decode(errors="surrogateescape").strip("\r\n")
        is_filedesc = text.startswith(DESCRIPTION_SCHEME)
        # The version only appears after the filedesc header, so parse that header as version 1.
        # This works because the length is the last field in both versions.
        if record := _parse_header(text, b"1" if is_filedesc else version):
            block = read_block(stream, record.length)
            resyncing = False
            if is_filedesc:
                version = block.partition(b" ")[0]
            yield replace(record, block=block)
        elif text and not resyncing:
            resyncing = True
            yield CorruptRecord(f"not an ARC header of a known version: {line[:80]!r}")


def _parse_header(line: str, version: bytes | None) -> ArcRecord | None:
    if version not in _HEADER_LINES or not (
        fields := _HEADER_LINES[version].fullmatch(line)
    ):
        return None
    ts = fields["date"].ljust(14, "0")
    try:
        captured_at = datetime.fromisoformat(f"{ts[:8]}T{ts[8:14]}").replace(tzinfo=UTC)
    except ValueError:
        return None
    url, ip_address, content_type, length = fields.group("url", "ip", "type", "length")
    return ArcRecord(url, ip_address, captured_at, content_type, int(length))
