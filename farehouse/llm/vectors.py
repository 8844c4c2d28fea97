"""Executor-side matrix helpers for embedding vectors. Vectors must be finite and non-zero."""

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_VALUES_PER_BLOCK = 1 << 20


def rebatch_by_dimension(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split rows into size-bounded batches in which every ``vector`` has the same dimension."""
    for batch in batches:
        lengths = pc.list_value_length(batch["vector"])
        for length in lengths.unique().to_pylist():
            group, batch_size = (
                batch.filter(pc.equal(lengths, length)),
                _VALUES_PER_BLOCK // length + 1,
            )
            yield from (
                group[start : start + batch_size]
                for start in range(0, len(group), batch_size)
            )


def as_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Stack equal-length vectors as doubles, each scaled by a power of two so squares can't overflow."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
    return np.ldexp(matrix, -exponents)


def as_unit_matrix(vectors: pa.ListArray) -> np.ndarray:
    matrix = as_matrix(vectors)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


@lru_cache(maxsize=4)
def random_directions(seed: int, count: int, dimensions: int) -> np.ndarray:
    return np.random.default_rng([seed, count]).standard_normal((count, dimensions))
