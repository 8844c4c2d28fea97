"""Spark jobs that process directories of web archives.

Archives are not splittable, so the unit of work is one file. Files are streamed, so a task only
buffers a few megabytes of records or a single large record.
"""

import re
from collections.abc import Callable, Iterator
from functools import partial

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    struct,
    to_timestamp,
    unix_seconds,
)

from farehouse.llm.archives.arc import parse_arc
from farehouse.llm.archives.streams import (
    CorruptRecord,
    gzip_member,
    new_file,
    read_file,
)
from farehouse.llm.archives.warc import WarcRecord, from_arc, parse_warc, sha1_label
from farehouse.llm.frames import join_skewed, unique_column_name
from farehouse.llm.workers import map_batches, map_groups
from farehouse.runtime import materialize
from farehouse.sources.folders import Folder

Reader = Callable[[str], Iterator[WarcRecord | CorruptRecord]]

_BATCH_BYTES, _BATCH_ROWS = 8 * 1024 * 1024, 5000
# Columns that map directly to WARC header fields.
_WARC_FIELD_BY_COLUMN = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "url": "warc-target-uri",
    "date": "warc-date",
    "ip_address": "warc-ip-address",
    "content_type": "content-type",
    "refers_to": "warc-refers-to",
    "payload_digest": "warc-payload-digest",
}
_RECORD_SCHEMA = pa.schema(
    {"file": pa.string(), "ordinal": pa.int64()}
    | dict.fromkeys(_WARC_FIELD_BY_COLUMN, pa.string())
    | {"http_head": pa.string(), "payload_bytes": pa.int64(), "payload": pa.binary()}
    | {"problem": pa.string()}
)
# Columns that a revisit record uses to reference its original.
_REFERENCE_COLUMNS = ("record_id", "url", "date")
_MANIFEST_SCHEMA = pa.schema(
    dict.fromkeys(["source", "archive"], pa.string())
    | dict.fromkeys(["records", "revisits", "damaged", "bytes"], pa.int64())
)


def read_warc(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Read plain or gzipped WARC files from a path or glob, returning one row per record.

    Each row has the source ``file``, the record's ``ordinal`` in that file, the main WARC fields,
    the ``http_head``, and the ``payload`` (null unless ``payloads``) with its size and digest.
    Revisits have a digest but no payload or size. An unreadable byte range or a digest mismatch
    produces one row with the error in ``problem``. An empty directory returns no rows.
    """
    return _scan_archives(spark, path, partial(read_file, parse=parse_warc), payloads)


def read_arc(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Read ARC files like ``read_warc``, converting each record to its WARC equivalent."""
    return _scan_archives(spark, path, _converted_records, payloads)


def convert_arc_to_warc(
    spark: SparkSession,
    source: str,
    destination: str,
    *,
    min_revisit_bytes: int = 0,
    preference: Column | None = None,
    gzip_level: int = 1,
) -> DataFrame:
    """Convert each ARC file to a gzipped WARC file, deduplicating payloads across all files.

    Among responses with identical payloads of at least ``min_revisit_bytes`` (including empty
    payloads by default), the one with the highest ``preference`` is kept and the rest become
    revisits of it. ``preference`` is an expression over the ``read_arc`` columns; the default keeps
    the earliest capture. Nulls rank lowest. For tied or duplicate records, the last by file and
    ordinal is kept.

    Only digests are shuffled. Payloads are copied between files without truncation, and corrupt
    byte ranges are skipped and counted. ``destination`` must be new or empty.

    Returns a manifest with one row per file (none for an empty directory): ``source``, ``archive``,
    and counts of ``records``, ``revisits``, ``damaged`` ranges and ``bytes``.
    """
    folder = Folder(spark, destination)
    if folder.names():
        raise FileExistsError(f"{destination} is not empty")
    folder.create()
    if preference is None:
        preference = -unix_seconds(to_timestamp("date"))
    eligible = (col("record_type") == "response") & (
        col("payload_bytes") >= min_revisit_bytes
    )
    index = materialize(
        read_arc(spark, source, payloads=False)
        .filter(eligible)
        .select(
            "payload_digest",
            preference.alias("rank"),
            "file",
            "ordinal",
            *_REFERENCE_COLUMNS,
        )
    )
    files = _files(spark, source)
    plan = _find_revisits(index).unionByName(files, allowMissingColumns=True)
    convert = partial(_convert_file, folder.encoded_uri(), gzip_level)
    return materialize(
        map_groups(
            plan, ["file"], ["ordinal"], convert, _MANIFEST_SCHEMA, files.count()
        )
    )


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Add an ``original`` struct with ``columns`` from the record that each revisit references.

    The selected columns should be narrow. The struct is null for non-revisits and when the
    referenced record is missing. ``records`` must have ``record_id`` and ``refers_to``; it is
    scanned three times, so materialize it first.
    """
    reference_counts = (
        records.filter(isnotnull("refers_to")).groupBy("refers_to").count()
    )
    candidates = records.select(col("record_id").alias("refers_to"), struct(*columns))
    count_col = unique_column_name(records, "count")
    originals = (
        candidates.toDF("refers_to", "original")
        .join(reference_counts, "refers_to")
        .dropDuplicates(["refers_to"])
        .withColumnRenamed("count", count_col)
    )
    resolved = join_skewed(
        records.drop("original"), originals, ["refers_to"], count_col, "left"
    )
    return resolved.drop(count_col)


def _files(spark: SparkSession, path: str) -> DataFrame:
    """List file URIs, distributed across partitions by file size, without reading any content."""
    return (
        spark.read.format("binaryFile")
        .load(path)
        .selectExpr("_metadata.file_path AS file")
    )


def _scan_archives(
    spark: SparkSession, path: str, reader: Reader, payloads: bool
) -> DataFrame:
    return map_batches(
        _files(spark, path),
        partial(_read_record_batches, reader, payloads),
        _RECORD_SCHEMA,
    )


def _read_record_batches(
    reader: Reader, payloads: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for file in (file for batch in batches for file in batch["file"].to_pylist()):
        for ordinal, record in enumerate(reader(file)):
            rows.append(
                {"file": file, "ordinal": ordinal} | _record_to_row(record, payloads)
            )
            buffered_bytes += len(rows[-1].get("payload", b"")) + len(
                rows[-1].get("http_head", "")
            )
            if buffered_bytes >= _BATCH_BYTES or len(rows) == _BATCH_ROWS:
                yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _record_to_row(record: WarcRecord | CorruptRecord, payloads: bool) -> dict:
    if isinstance(record, CorruptRecord):
        return {"problem": record.problem}
    row = {column: record.get(field) for column, field in _WARC_FIELD_BY_COLUMN.items()}
    row["http_head"] = record.http_head.decode("latin-1")
    if row["record_type"] != "revisit":
        payload = record.payload
        row["payload_bytes"] = len(payload)
        row["payload_digest"] = row["payload_digest"] or sha1_label(payload)
        if payloads:
            row["payload"] = payload
    return row


def _converted_records(file: str) -> Iterator[WarcRecord | CorruptRecord]:
    for ordinal, record in enumerate(read_file(file, parse_arc)):
        yield (
            record
            if isinstance(record, CorruptRecord)
            else from_arc(record, f"{file}#{ordinal}")
        )


def _find_revisits(index: DataFrame) -> DataFrame:
    """Return the file and ordinal of each duplicate response, with a reference to its original."""
    preferred = F.max(struct("rank", "file", "ordinal", *_REFERENCE_COLUMNS)).alias(
        "original"
    )
    originals = (
        index.groupBy("payload_digest")
        .agg(preferred, count("*").alias("copies"))
        .filter(col("copies") > 1)
    )
    return (
        join_skewed(index, originals, ["payload_digest"], "copies")
        .filter(col("record_id") != col("original.record_id"))
        .select("file", "ordinal", *(f"original.{name}" for name in _REFERENCE_COLUMNS))
    )


def _convert_file(
    destination: str, gzip_level: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Convert one ARC file and yield its manifest row.

    The first input row identifies the file. The remaining rows are its revisits, sorted by ordinal.
    """
    plan = (row for batch in batches for row in batch.to_pylist())
    source, revisit = next(plan)["file"], next(plan, None)
    stem = re.sub(r"(\.arc)?(\.gz)?$", "", source.rpartition("/")[2])
    archive = (
        f"{destination}/{stem}-{xxhash.xxh3_64_hexdigest(source.encode())}.warc.gz"
    )
    counts = dict.fromkeys(["records", "revisits", "damaged", "bytes"], 0)
    with new_file(archive) as output:
        for ordinal, record in enumerate(_converted_records(source)):
            if isinstance(record, CorruptRecord):
                counts["damaged"] += 1
                continue
            if revisit and revisit["ordinal"] == ordinal:
                record = record.as_revisit(
                    *(revisit[name] for name in _REFERENCE_COLUMNS)
                )
                revisit = next(plan, None)
                counts["revisits"] += 1
            counts["records"] += 1
            counts["bytes"] += output.write(gzip_member(record.serialize(), gzip_level))
    yield pa.RecordBatch.from_pylist(
        [{"source": source, "archive": archive} | counts], _MANIFEST_SCHEMA
    )
