"""Detect near-duplicate texts with SimHash and an inverted index keyed by byte position and value.

Fingerprints within Hamming distance d match in at least 8 - d of their eight bytes. The index maps
each (position, byte) to a posting list of fingerprints. Scanning those lists counts the matching
bytes per pair; pairs with at least 8 - d become candidates and are verified by Hamming distance.

With a single global index, each posting list would hold 1/256 of the corpus. The index is therefore
sharded by subsets of the bytes, with enough layouts that every pair within the distance shares a
shard. A pair's match count starts from the bytes in its shard key.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    lower,
    lpad,
    map_from_arrays,
    when,
)

from farehouse.llm.arrays import (
    min_component_labels,
    concat_ranges,
    word_aligned_slices,
)
from farehouse.llm.components import EDGE_SCHEMA, connected_components
from farehouse.llm.frames import join_skewed
from farehouse.llm.workers import map_batches, map_texts
from farehouse.runtime import broadcast_if_small, materialize

HASH_SEED = 42
_FINGERPRINT_BYTES = 8
_TALLIES_AT_ONCE = 1_000_000


def simhash_components(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    shard_size: int = 512,
) -> DataFrame:
    """Return the id, hex ``fingerprint``, ``component_id`` and ``kept`` flag for each input row.

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits, with no
    false negatives. ``component_id`` is the minimum id in the connected component, and that
    document is kept. Shards with more than ``shard_size`` fingerprints are split on more bytes.

    Null, empty and whitespace-only texts have fingerprint zero and are matched normally. Duplicate
    rows get the same result. Rows with a null id are never linked, have no component and are kept.
    Texts are never truncated, other columns are ignored, and empty input returns no rows.
    """
    if shingle_words < 1 or not 0 <= max_distance < _FINGERPRINT_BYTES:
        raise ValueError("shingle_words must be positive and max_distance from 0 to 7")
    hash_text = partial(fingerprint, shingle_words=shingle_words)
    bits = map_texts(docs.sparkSession, col(text_col), hash_text, pa.int64())
    fingerprints = materialize(
        docs.select(col(id_col).cast("long").alias("id"), bits.alias("bits"))
    )
    distinct = materialize(
        fingerprints.filter(col("id").isNotNull())
        .groupBy("bits")
        .agg(F.min("id").alias("first_id"), count("*").alias("copies"))
    )
    shards = _shard_fingerprints(distinct, max_distance, shard_size)
    edges = map_batches(shards, partial(_search_shards, max_distance), EDGE_SCHEMA)
    duplicates = (
        distinct.join(connected_components(edges).toDF("bits", "label"), "bits", "left")
        .filter(col("label").isNotNull() | (col("copies") > 1))
        .select("bits", "copies", least("label", "first_id").alias("lowest"))
    )
    component_id = when(col("id").isNotNull(), coalesce("lowest", "id"))
    return join_skewed(fingerprints, duplicates, ["bits"], "copies", "left").select(
        col("id").alias(id_col),
        lpad(lower(F.hex("bits")), 2 * _FINGERPRINT_BYTES, "0").alias("fingerprint"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the documents that ``simhash_components`` marks as kept, with all their columns.

    Documents are identified by id, so rows with the same id are kept or dropped together.
    """
    components = simhash_components(
        docs, shingle_words, max_distance, id_col=id_col, text_col=text_col
    )
    duplicate_ids = broadcast_if_small(components.filter(~col("kept")).select(id_col))
    return docs.join(duplicate_ids, docs[id_col] == duplicate_ids[id_col], "left_anti")


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash of a text as a signed 64-bit integer.

    Each bit is the majority vote of the shingle hashes, with ties resolved to 0. Words are split on
    ASCII whitespace, and only A-Z are lowercased. A text shorter than ``shingle_words`` words is
    treated as a single shingle.
    """
    votes, num_shingles, words = np.zeros(64, np.int64), 0, []
    for chunk in word_aligned_slices(text):
        words += chunk.lower().split()
        if len(words) >= shingle_words:
            votes += _count_bit_votes(
                zip(*(words[start:] for start in range(shingle_words)))
            )
            num_processed = len(words) - shingle_words + 1
            num_shingles, words = num_shingles + num_processed, words[num_processed:]
    if words and not num_shingles:
        votes, num_shingles = _count_bit_votes([words]), 1
    return int.from_bytes(
        np.packbits(2 * votes > num_shingles).tobytes(), "big", signed=True
    )


def _count_bit_votes(shingles: Iterable[Iterable[bytes]]) -> np.ndarray:
    hashes = b"".join(
        map(xxhash.xxh64_digest, map(b" ".join, shingles), repeat(HASH_SEED))
    )
    return (
        np.unpackbits(np.frombuffer(hashes, np.uint8))
        .reshape(-1, 64)
        .sum(0, dtype=np.int32)
    )


def _shard_fingerprints(
    distinct: DataFrame, max_distance: int, shard_size: int
) -> DataFrame:
    """Partition and sort fingerprints by shard: a byte ``mask`` and the masked value, ``key``.

    Oversized shards are replaced by shards keyed on 8 - d bytes, which hold at most 256^d
    fingerprints regardless of the number of near-duplicates.
    """
    fine_layouts = [
        set(layout)
        for layout in combinations(
            range(_FINGERPRINT_BYTES), _FINGERPRINT_BYTES - max_distance
        )
    ]
    layouts = _shard_layouts(max_distance)
    fine_masks = map_from_arrays(
        _layout_masks(layouts),
        array(
            *(
                _layout_masks(filter(layout.issubset, fine_layouts))
                for layout in layouts
            )
        ),
    )
    shard_key = col("bits").bitwiseAND(col("mask"))
    entries = distinct.withColumn("mask", explode(_layout_masks(layouts))).withColumn(
        "key", shard_key
    )
    shard_counts = entries.groupBy("mask", "key").count().filter(col("count") > 1)
    masks = when(col("count") > shard_size, fine_masks[col("mask")]).otherwise(
        array("mask")
    )
    return (
        join_skewed(entries, shard_counts, ["mask", "key"], "count")
        .select("bits", "first_id", explode(masks).alias("mask"))
        .select("mask", shard_key.alias("key"), "bits", "first_id")
        .repartition("mask", "key")
        .distinct()
        .sortWithinPartitions("mask", "key", "bits")
    )


def _shard_layouts(max_distance: int) -> list[set[int]]:
    """Return the sets of byte positions to use as shard keys.

    For any ``max_distance`` positions, at least one set contains none of them.
    """
    num_blocks = min(max_distance + 2, _FINGERPRINT_BYTES)
    blocks = [
        set(range(start, _FINGERPRINT_BYTES, num_blocks)) for start in range(num_blocks)
    ]
    return [
        set().union(*subset)
        for subset in combinations(blocks, num_blocks - max_distance)
    ]


def _layout_masks(layouts: Iterable[set[int]]) -> Column:
    masks = (
        bytes(0xFF * (position in layout) for position in range(_FINGERPRINT_BYTES))
        for layout in layouts
    )
    return array(
        *(lit(int.from_bytes(m, "little", signed=True)).cast("long") for m in masks)
    )


def _search_shards(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Search each batch's complete shards together, buffering the last shard for the next batch."""
    buffer = np.empty((0, 4), np.int64)
    for batch in batches:
        buffer = np.vstack(
            [buffer, np.column_stack([column.to_numpy() for column in batch.columns])]
        )
        is_complete = (buffer[:, :2] != buffer[-1:, :2]).any(axis=1)
        yield _spanning_edges(buffer[is_complete], max_distance)
        buffer = buffer[~is_complete]
    yield _spanning_edges(buffer, max_distance)


def _spanning_edges(entries: np.ndarray, max_distance: int) -> pa.RecordBatch:
    """Return at most one edge per entry, preserving the connectivity of the verified pairs."""
    bits, first_id = entries[:, 2], entries[:, 3]
    root = np.arange(len(entries))
    for left, right in _count_filter(entries, _FINGERPRINT_BYTES - max_distance):
        is_match = (
            np.bitwise_count((bits[left] ^ bits[right]).view(np.uint64)) <= max_distance
        )
        root = min_component_labels(
            len(root), root[left[is_match]], root[right[is_match]]
        )[root]
    edges = pa.record_batch(
        [bits, bits[root], np.minimum(first_id, first_id[root])], schema=EDGE_SCHEMA
    )
    return edges.filter(bits != bits[root])


def _count_filter(
    entries: np.ndarray, min_matches: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of same-shard pairs that match in at least ``min_matches`` byte positions."""
    num_entries = len(entries)
    shard_id = np.cumsum(
        (entries[:, :2] != np.roll(entries[:, :2], 1, axis=0)).any(axis=1)
    )
    is_key_byte = _to_byte_matrix(entries[:, 0]) > 0
    byte_values = _to_byte_matrix(entries[:, 2])
    # Leave at least one required match to the index, so every candidate pair shares a posting list.
    is_precounted = is_key_byte & (np.cumsum(is_key_byte, axis=1) < min_matches)
    required_matches = min_matches - is_precounted.sum(axis=1)

    entry_idx, position = np.nonzero(~is_precounted)
    term = (shard_id[entry_idx] * _FINGERPRINT_BYTES + position) * 256 + byte_values[
        entry_idx, position
    ]
    order = np.argsort(term, kind="stable")
    postings = entry_idx[order]
    next_posting = np.argsort(order) + 1
    num_candidates = np.searchsorted(term[order], term, side="right") - next_posting

    batch_id = (
        np.cumsum(np.bincount(entry_idx, num_candidates, num_entries))
        // _TALLIES_AT_ONCE
    )[entry_idx]
    for probes in np.split(
        np.arange(len(entry_idx)), np.flatnonzero(np.diff(batch_id)) + 1
    ):
        left = np.repeat(entry_idx[probes], num_candidates[probes])
        right = postings[concat_ranges(next_posting[probes], num_candidates[probes])]
        pairs, match_counts = np.unique(left * num_entries + right, return_counts=True)
        yield np.divmod(
            pairs[match_counts >= required_matches[pairs // num_entries]], num_entries
        )


def _to_byte_matrix(numbers: np.ndarray) -> np.ndarray:
    return numbers.astype("<i8").view(np.uint8).reshape(-1, _FINGERPRINT_BYTES)
