"""A forest of random-projection spill trees that needs no training or stored model.

Each node splits its vectors by the sign of their projection onto a random direction, and assigns
vectors near the boundary to both children. A node's direction and child ids are derived from its
id, so any task can route any vector through any tree. Only node sizes need to be aggregated.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, lit, xxhash64

from farehouse.llm.arrays import splitmix64
from farehouse.llm.frames import join_skewed
from farehouse.llm.vectors import (
    as_unit_matrix,
    rebatch_by_dimension,
    random_directions,
)
from farehouse.llm.workers import map_batches
from farehouse.runtime import broadcast_if_small, materialize

_NUM_DIRECTIONS = 2048
# Stop splitting a node that retains more than this fraction of its vectors after a full pass.
_STALLED_SPLIT_RATIO = 0.95
# ``before`` is the size of the node that held the point before the latest pass.
_MEMBER_SCHEMA = pa.schema(
    dict.fromkeys(["point", "before", "node", "depth", "spills"], pa.int64())
)


@dataclass(frozen=True)
class Forest:
    """Spill forest parameters. Increasing ``trees`` or ``spill`` improves recall at a higher cost.

    A vector is assigned to both children when its projection is within ``spill`` times the search
    radius of the boundary, at most ``max_spills`` times per path. Each of up to ``passes`` passes
    computes node sizes and splits nodes larger than ``leaf_size`` by as many levels as their size
    requires. Vectors biased in one direction split unevenly and need the later passes. A tight
    cluster cannot be split and remains one large leaf. Tree depth is limited to ``max_depth``.
    """

    trees: int = 10
    leaf_size: int = 256
    spill: float = 0.25
    max_spills: int = 2
    passes: int = 4
    max_depth: int = 32
    seed: int = 0

    def leaves(self, points: DataFrame, radius: float) -> DataFrame:
        """Return one row for each ``point`` and leaf ``node`` that contains it.

        ``points`` must have a unique ``point``, a finite, nonzero ``vector`` and a ``root``. Only
        points with the same root can share a leaf, and their vectors must have the same dimension.
        ``radius`` is the distance within which unit vectors should rarely be separated.
        """
        root_exprs = (
            "bigint(NULL) AS before",
            "root AS node",
            "0L AS depth",
            "0L AS spills",
        )
        members = points.selectExpr("point", *root_exprs, "vector")
        for pass_index in range(self.passes):
            oversized_nodes = materialize(
                members.filter(col("depth") < self.max_depth)
                .groupBy("node", "before")
                .count()
                .filter(
                    f"count > {self.leaf_size} AND (count > {_STALLED_SPLIT_RATIO} * before) IS NOT TRUE"
                )
                .drop("before")
            )
            if oversized_nodes.isEmpty():
                break
            joined = join_skewed(members, oversized_nodes, ["node"], "count", "left")
            finished = joined.filter("count IS NULL")
            to_split = joined.filter("count IS NOT NULL")
            if pass_index:
                vectors = points.select("point", "vector")
                to_split = broadcast_if_small(to_split).join(vectors, "point")
            else:
                tree_roots = (xxhash64("node", lit(tree)) for tree in range(self.trees))
                to_split = to_split.withColumn("node", explode(array(*tree_roots)))
            reassigned = map_batches(
                to_split, partial(self._split, self.spill * radius), _MEMBER_SCHEMA
            )
            members = materialize(
                finished.select(*_MEMBER_SCHEMA.names).union(reassigned)
            )
        return members.select("point", "node")

    def _split(
        self, margin: float, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        return (self._descend(batch, margin) for batch in rebatch_by_dimension(batches))

    def _descend(self, members: pa.RecordBatch, margin: float) -> pa.RecordBatch:
        vectors = as_unit_matrix(members["vector"])
        directions = random_directions(self.seed, _NUM_DIRECTIONS, vectors.shape[1])
        int_cols = ("point", "count", "node", "depth", "spills")
        point, count, node, depth, spills = (
            members[name].to_numpy() for name in int_cols
        )
        levels = np.ceil(np.log2(count / self.leaf_size)) + 1
        target_depth = np.minimum(depth + levels, self.max_depth)

        paths = np.stack([np.arange(len(point)), node, depth, spills])
        finished_paths = []
        while paths.size:
            row, node, depth, spills = paths
            projection = np.einsum(
                "ij,ij->i", vectors[row], directions[node % _NUM_DIRECTIONS]
            )
            should_spill = (np.abs(projection) < margin) & (spills < self.max_spills)
            near = np.stack(
                [
                    row,
                    splitmix64(node ^ (projection > 0)),
                    depth + 1,
                    spills + should_spill,
                ]
            )
            far = np.stack(
                [
                    row,
                    splitmix64(node ^ (projection <= 0)),
                    depth + 1,
                    spills + should_spill,
                ]
            )
            paths = np.hstack([near, far[:, should_spill]])
            is_finished = paths[2] >= target_depth[paths[0]]
            finished_paths.append(paths[:, is_finished])
            paths = paths[:, ~is_finished]
        row, *path_columns = np.hstack(finished_paths)
        return pa.record_batch(
            [point[row], count[row], *path_columns], schema=_MEMBER_SCHEMA
        )
