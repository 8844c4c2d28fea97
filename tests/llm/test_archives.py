"""Tests for ARC and WARC handling. All crawl data, including corrupt records, is synthetic."""

import base64
import gzip
import hashlib
import io
import re
from pathlib import Path

import pytest

from farehouse.llm.archives import (
    convert_arc_to_warc,
    read_arc,
    read_warc,
    resolve_revisits,
)
from farehouse.llm.archives.arc import parse_arc
from farehouse.llm.archives.streams import CorruptRecord, read_file
from farehouse.llm.archives.warc import from_arc, parse_warc
from tests.llm.made_up import with_clashing_columns

HTTP_HEADERS = b"HTTP/1.0 200 OK\r\nServer: none\r\n\r\n"
# A payload containing bytes that look like a record terminator and WARC and ARC headers.
EDGE_CASE_PAYLOAD = b"\r\n\r\nWARC/1.1\r\n\nhttp://x.example/ 192.0.2.1 19990101000000 text/html 3\n\x00\xff"


def arc(version: int, *captures: tuple[str, int, bytes]) -> list[bytes]:
    v2_fields = " 200 d41d8cd9 - 1234 old.arc" if version == 2 else ""
    records = [
        ("filedesc://old.arc", 1996, b"%d 0 Test\nURL ...\n" % version),
        *captures,
    ]
    header = "{} 192.0.2.7 {}1104142103 text/html; a=b{} {}\n"
    return [
        header.format(url, year, v2_fields, len(block)).encode() + block + b"\n"
        for url, year, block in records
    ]


def sha1(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


@pytest.mark.parametrize("version", [1, 2])
def test_converts_arc_record_to_warc(version):
    content = b"".join(
        arc(
            version,
            ("http://a.example/two wörds", 1996, HTTP_HEADERS + EDGE_CASE_PAYLOAD),
        )
    )
    _, record = parse_arc(io.BytesIO(content))
    header, _, block = from_arc(record, "somewhere").serialize().partition(b"\r\n\r\n")
    version_line, *lines = header.decode().split("\r\n")
    fields = dict(line.split(": ") for line in lines)
    assert re.fullmatch("<urn:uuid:[0-9a-f-]{36}>", fields.pop("WARC-Record-ID"))
    assert (version_line, block) == (
        "WARC/1.1",
        HTTP_HEADERS + EDGE_CASE_PAYLOAD + b"\r\n\r\n",
    )
    assert fields == {
        "WARC-Type": "response",
        "WARC-Date": "1996-11-04T14:21:03Z",
        "WARC-Target-URI": "http://a.example/two%20w%C3%B6rds",
        "WARC-IP-Address": "192.0.2.7",
        "WARC-Payload-Digest": sha1(EDGE_CASE_PAYLOAD),
        "WARC-Block-Digest": sha1(HTTP_HEADERS + EDGE_CASE_PAYLOAD),
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": str(len(HTTP_HEADERS + EDGE_CASE_PAYLOAD)),
    }


def test_arc_reader_handles_corrupt_records_and_mixed_versions(tmp_path):
    def read_url_prefixes(content: bytes) -> list[str | None]:
        (tmp_path / "crawl").write_bytes(content)
        records = read_file((tmp_path / "crawl").as_uri(), parse_arc)
        return [
            None if isinstance(record, CorruptRecord) else record.url[:5]
            for record in records
        ]

    arc_v1 = arc(1, ("dns:a", 1996, b"x"), ("dns:b", 1996, b""))
    arc_v2 = arc(2, ("dns:c", 1997, b"xyz"))
    malformed = [b"no header\nat all\n", b"dns:z 192.0.2.7 19961399000000 text/dns 0\n"]
    actual = read_url_prefixes(
        b"".join(
            [*arc_v1[:2], *malformed, arc_v1[2], *arc_v2, arc_v1[1], arc_v2[1][:-3]]
        )
    )
    assert actual == ["filed", "dns:a", None, "dns:b", "filed", "dns:c", None, None]
    assert read_url_prefixes(b"".join(map(gzip.compress, arc_v1))[:-30]) == [
        "filed",
        "dns:a",
        None,
    ]
    assert read_url_prefixes(
        arc_v1[0] + b"dns:a 192.0.2.7 19960101 x 999999999999999999\n"
    ) == ["filed", None]


def test_reports_warc_digest_mismatch():
    records = parse_arc(
        io.BytesIO(b"".join(arc(1, ("ftp://a.example/", 1996, b"sound"))))
    )
    warcinfo, resource = (
        from_arc(record, record.url).serialize() for record in records
    )
    corrupt, valid = parse_warc(
        io.BytesIO(resource.replace(b"sound", b"wrong") + warcinfo)
    )
    assert "digest" in corrupt.problem and valid.get("warc-type") == "warcinfo"


def test_directory_conversion_deduplicates_payloads(spark, tmp_path):
    source = tmp_path / "old 100%"
    destination = tmp_path / "new é"
    large_payload = b"large" * 2_000_000
    source.mkdir()
    v1_captures = [
        ("http://late.example/", 1999, HTTP_HEADERS + EDGE_CASE_PAYLOAD),
        ("ftp://file.example/", 1990, EDGE_CASE_PAYLOAD),
    ]
    v1_captures += [("http://empty.example/", 1998, HTTP_HEADERS)] * 2
    v2_captures = [
        ("http://early.example/", 1997, b"HTTP/1.0 200 OK\n\n" + EDGE_CASE_PAYLOAD)
    ]
    v2_captures += [("http://large.example/", 1998, HTTP_HEADERS + large_payload)] * 2
    file_header, *v1_records = arc(1, *v1_captures)
    (source / "a b.arc").write_bytes(b"".join([file_header, b"junk\n", *v1_records]))
    (source / "c.arc.gz").write_bytes(
        b"".join(map(gzip.compress, arc(2, *v2_captures)))
    )

    manifest_df = convert_arc_to_warc(
        spark, str(source), str(destination), min_revisit_bytes=1
    )
    assert [row[2:5] for row in sorted(manifest_df.collect())] == [(5, 1, 1), (4, 1, 0)]
    records_df = with_clashing_columns(
        read_warc(spark, str(destination)), "count original"
    )
    rows = resolve_revisits(records_df, "url").orderBy("file", "ordinal").collect()
    assert [
        (row.record_type, row.original, row.payload) for row in rows if row.url
    ] == [
        ("revisit", ("http://early.example/",), None),
        ("resource", None, EDGE_CASE_PAYLOAD),
        ("response", None, b""),
        ("response", None, b""),
        ("response", None, EDGE_CASE_PAYLOAD),
        ("revisit", ("http://large.example/",), None),
        ("response", None, large_payload),
    ]
    preserved_cols = ["record_id", "url", "date", "payload_digest", "http_head"]
    arc_rows = (
        read_arc(spark, str(source))
        .filter("problem IS NULL")
        .select(preserved_cols)
        .collect()
    )
    assert sorted(arc_rows) == sorted(
        tuple(row[name] for name in preserved_cols) for row in rows
    )
    assert len({row.record_id for row in rows}) == 9
    output_files = sorted(Path(destination).iterdir())
    assert [gzip.decompress(file.read_bytes())[:8] for file in output_files] == [
        b"WARC/1.1"
    ] * 2
    with pytest.raises(FileExistsError):
        convert_arc_to_warc(spark, str(source), str(destination))


def test_handles_empty_directory(spark, tmp_path):
    (tmp_path / "old").mkdir()
    assert (
        convert_arc_to_warc(
            spark, str(tmp_path / "old"), str(tmp_path / "new")
        ).collect()
        == []
    )
    assert read_warc(spark, str(tmp_path / "new")).collect() == []
