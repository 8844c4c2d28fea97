"""Array and byte-string routines for use inside tasks."""

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 18
_WHITE_SPACE = re.compile(rb"\s")


def splitmix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one hash of 64-bit integers: the output function of SplitMix64."""
    bits = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    bits = (bits ^ (bits >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    bits = (bits ^ (bits >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return (bits ^ (bits >> np.uint64(31))).view(np.int64)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The ranges ``start, ..., start + length - 1``, one after another."""
    ends = np.cumsum(lengths)
    return np.arange(lengths.sum()) + np.repeat(starts - (ends - lengths), lengths)


def min_component_labels(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each of ``size`` nodes, the lowest node that the links from left to right lead to."""
    parent = np.arange(size)
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        left, right = parent[left], parent[right]
        apart = left != right
        left, right = left[apart], right[apart]
    return parent


def rebatch(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    """The same rows in blocks of exactly ``rows`` but for the last, however they were batched."""
    held, count = [], 0
    for batch in batches:
        while count + len(batch) >= rows:
            yield pa.concat_batches([*held, batch[: rows - count]])
            batch, held, count = batch[rows - count :], [], 0
        held.append(batch)
        count += len(batch)
    if count:
        yield pa.concat_batches(held)


def word_aligned_slices(text: bytes) -> Iterator[bytes]:
    """A whole text in slices of about ``SLICE_BYTES`` that are cut at ASCII white space."""
    start = 0
    while gap := _WHITE_SPACE.search(text, start + SLICE_BYTES):
        yield text[start : gap.start()]
        start = gap.start()
    yield text[start:]
