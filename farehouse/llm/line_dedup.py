"""Corpus-wide deduplication of multi-line passages using content-defined chunking.

A rolling hash is computed over each text's line hashes, and a chunk ends wherever it is divisible
by the mean chunk length. Each boundary therefore depends on only a few lines, so a passage is
split at the same positions regardless of what precedes it.

Those boundaries alone would group a passage's first and last lines with unrelated lines, and would
miss short passages entirely. The rolling hashes are therefore counted across the corpus, and a
chunk also ends wherever its occurrences diverge or converge. Only candidate duplicate chunks are
re-read and compared byte by byte.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_except,
    array_join,
    array_prepend,
    array_size,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    flatten,
    get,
    inline,
    lit,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from farehouse.llm.frames import evaluate_once, join_skewed, unique_column_name
from farehouse.llm.workers import map_batches
from farehouse.runtime import broadcast_if_small, materialize, release

BOUNDARY = 0

# The rolling hash is a polynomial in this base, modulo 2 ** 64.
_HASH_BASE = 1_000_000_007
_WINDOW_SCHEMA = pa.schema(
    {
        "doc": pa.struct({"id": pa.int64(), "text_hash": pa.int64()}),
        "start": pa.int32(),
        "end": pa.int32(),
        "hash": pa.int64(),
        "follower": pa.int32(),
    }
)


class Windows(NamedTuple):
    """Rolling hash windows, stored as parallel arrays.

    Each window covers lines ``start`` (inclusive) to ``end`` (exclusive) of the text at index
    ``row``. ``follower`` is a short hash of the next window, or ``BOUNDARY`` where a chunk ends.
    """

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    follower: np.ndarray


@dataclass(frozen=True)
class LineChunker:
    """Hashes sliding windows of ``min_lines`` lines and ends a chunk about every ``mean_lines``.

    Chunks consist of whole windows, so consecutive chunks overlap by ``min_lines - 1`` lines.
    Blank lines are not counted and never begin or end a chunk.
    """

    min_lines: int = 2
    mean_lines: int = 8

    def __post_init__(self):
        if self.min_lines < 2 or self.mean_lines < 1:
            raise ValueError("min_lines must be at least 2 and mean_lines at least 1")

    def line_hash(self, line: bytes) -> int:
        """Hash a line. Collisions cannot cause data loss, as chunks are later compared bytewise."""
        return xxhash.xxh3_64_intdigest(line) >> 1

    def roll(self, texts: Iterable[bytes]) -> Windows:
        """Return all windows of the texts in order, with content-defined boundaries marked."""
        non_blank_lines = (
            (row, line_no, self.line_hash(line))
            for row, text in enumerate(texts)
            for line_no, line in enumerate(text.split(b"\n"))
            if line.strip()
        )
        row, line_no, line_hash = np.fromiter(non_blank_lines, (np.int64, 3)).T
        last_offset = self.min_lines - 1
        starts = np.flatnonzero(row[:-last_offset] == row[last_offset:])
        hashes = line_hash[starts]
        for offset in range(1, self.min_lines):
            hashes = hashes * _HASH_BASE + line_hash[starts + offset]
        ends_chunk = (hashes % self.mean_lines == 0) | (
            np.roll(starts, -1) != starts + 1
        )
        next_hash = np.where(ends_chunk, BOUNDARY, np.roll(hashes, -1) >> 32 | 1)
        return Windows(
            row[starts],
            line_no[starts],
            line_no[starts + last_offset] + 1,
            hashes,
            next_hash,
        )


def remove_repeated_chunks(
    docs: DataFrame,
    chunker: LineChunker = LineChunker(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return every input row with duplicate multi-line chunks removed from its text.

    Each chunk is kept at its first occurrence in the document with the lowest id. Later
    occurrences of ``chunker.min_lines`` or more lines are removed entirely, including interior
    blank lines; isolated duplicate lines are kept. Lines are split on line feeds.
    ``removed_chunks`` lists the removed spans as ``first_line`` (zero-based) and ``n_lines`` in the
    original text, and ``removed_lines`` is their total line count.

    Null, empty and single-line texts are unchanged, and a fully removed text becomes empty.
    Rows with the same id and text count as one document and get the same result. A null id ranks
    lowest, and different texts with the same id are ordered by hash. Texts are never truncated.
    Other columns pass through unless they share a name with an output column, and empty input
    returns no rows.
    """
    doc_key = struct(
        col(id_col).cast("long").alias("id"), xxhash64(text_col).alias("text_hash")
    )
    texts = docs.select(
        doc_key.alias("doc"), col(text_col).cast("string").alias("text")
    )
    binary_texts = texts.withColumn("text", col("text").cast("binary"))
    windows = materialize(
        map_batches(binary_texts, partial(_windows, chunker), _WINDOW_SCHEMA)
    )
    candidates = broadcast_if_small(_find_candidate_chunks(windows))
    release(windows)

    key_col = unique_column_name(docs, "doc")
    spans_col = unique_column_name(docs, "spans")
    removals = broadcast_if_small(
        _verify_duplicate_chunks(texts, candidates).toDF(key_col, spans_col)
    )
    text = col(text_col)
    removed = coalesce(col(spans_col), array())
    output_cols = {
        text_col: when(col(spans_col).isNull(), text).otherwise(
            _remove_spans(text, removed)
        ),
        "removed_lines": aggregate(
            removed, lit(0), lambda acc, span: acc + span["n_lines"]
        ),
        "removed_chunks": removed,
    }
    with_spans = docs.withColumn(key_col, doc_key).join(removals, key_col, "left")
    return with_spans.withColumns(output_cols).drop(key_col, spans_col)


def _windows(
    chunker: LineChunker, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        row_indices, *columns = chunker.roll(
            text.as_py() or b"" for text in batch["text"]
        )
        yield pa.record_batch(
            [batch["doc"].take(row_indices), *columns], schema=_WINDOW_SCHEMA
        )


def _find_candidate_chunks(windows: DataFrame) -> DataFrame:
    """Return, per document, the ``spans`` of chunks whose hashes occur more than once.

    Consecutive windows belong to the same chunk only if they always occur together, so every
    occurrence of a passage is split the same way.
    """
    has_unique_successor = (F.min("follower") == F.max("follower")) & (
        F.min("follower") != BOUNDARY
    )
    duplicate_hashes = (
        windows.groupBy("hash")
        .agg(count("*").alias("copies"), has_unique_successor.alias("goes_on"))
        .filter(col("copies") > 1)
    )

    def is_same_chunk(prev: Column, curr: Column) -> Column:
        return prev["goes_on"] & (prev["copies"] == curr["copies"])

    sorted_windows = sort_array(
        collect_set(struct("start", "end", "copies", "goes_on"))
    )
    return (
        join_skewed(windows, duplicate_hashes, ["hash"], "copies")
        .groupBy("doc")
        .agg(sorted_windows.alias("windows"))
        .select(
            "doc", _merge_adjacent_spans(col("windows"), is_same_chunk).alias("spans")
        )
    )


def _verify_duplicate_chunks(texts: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return each document's merged candidate spans, excluding the first occurrence of each chunk.

    Grouping by content performs the byte comparison. It uses map-side aggregation, so a passage
    that appears in every document is shuffled only once per task.
    """

    def extract_chunks(lines: Column) -> Column:
        def extract_chunk(span: Column) -> Column:
            chunk = F.slice(lines, span["start"] + 1, span["end"] - span["start"])
            non_blank = F.filter(chunk, lambda line: line.rlike(r"\S"))
            return struct(
                span.alias("span"), array_join(non_blank, "\n").alias("content")
            )

        return transform("spans", extract_chunk)

    def to_line_range(span: Column) -> Column:
        length = span["end"] - span["start"]
        return struct(span["start"].alias("first_line"), length.alias("n_lines"))

    first_occurrences = (
        texts.join(candidates, "doc")
        .select("doc", inline(evaluate_once(split("text", "\n"), extract_chunks)))
        .groupBy("content")
        .agg(F.min(struct("doc", "span")).alias("first"))
        .groupBy(col("first.doc").alias("doc"))
        .agg(collect_list("first.span").alias("originals"))
    )
    # array_except runs in linear time on numeric arrays, but in quadratic time on struct arrays.
    starts, ends = (
        array_except(f"spans.{field}", coalesce(f"originals.{field}", array())).alias(
            field
        )
        for field in ("start", "end")
    )
    merged = _merge_adjacent_spans(
        arrays_zip(starts, ends), lambda prev, curr: prev["end"] >= curr["start"]
    )
    return (
        candidates.join(first_occurrences, "doc", "left")
        .filter(size("spans") > zeroifnull(array_size("originals")))
        .select("doc", transform(merged, to_line_range).alias("spans"))
    )


def _merge_adjacent_spans(
    spans: Column, should_merge: Callable[[Column, Column], Column]
) -> Column:
    """Merge neighbours in a sorted array of ``start``/``end`` spans if ``should_merge`` is true."""

    def merge(sorted_spans: Column) -> Column:
        def is_group_start(index: Column) -> Column:
            mergeable = should_merge(
                get(sorted_spans, index - 1), get(sorted_spans, index)
            )
            return ~mergeable.eqNullSafe(True)

        first_spans = F.filter(sorted_spans, lambda _, index: is_group_start(index))
        last_spans = F.filter(sorted_spans, lambda _, index: is_group_start(index + 1))
        return arrays_zip(
            first_spans["start"].alias("start"), last_spans["end"].alias("end")
        )

    return evaluate_once(spans, merge)


def _remove_spans(text: Column, spans: Column) -> Column:
    """Remove the lines covered by ``spans``, which must be sorted and non-overlapping."""

    def get_remaining_lines(lines: Column) -> Column:
        ends = transform(spans, lambda span: span["first_line"] + span["n_lines"])
        starts = array_prepend(ends, 0)
        stops = array_append(spans["first_line"], size(lines))
        return flatten(
            zip_with(starts, stops, lambda a, b: F.slice(lines, a + 1, b - a))
        )

    return array_join(evaluate_once(split(text, "\n"), get_remaining_lines), "\n")
