"""Similarity search within the leaves of a forest, without materializing every matching pair.

Most vectors have no near-duplicate. Regular leaves therefore compare compact sketches first, and
only the candidate vectors are shuffled to them for the exact cosine check.

An oversized leaf, which may hold a third of all vectors, is compared in tiles of bounded size. Its
vectors within half the threshold angle of its centre form a clique: they are all linked, so their
links are counted without pairwise comparison. A pair that shares several leaves is counted in the
largest one, and the other leaves skip tiles that contain only such pairs.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    get,
    greatest,
    inline,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from farehouse.llm.arrays import min_component_labels
from farehouse.llm.components import EDGE_SCHEMA
from farehouse.llm.frames import join_skewed
from farehouse.llm.vectors import (
    as_matrix,
    as_unit_matrix,
    rebatch_by_dimension,
    random_directions,
)
from farehouse.llm.workers import map_batches, map_groups
from farehouse.runtime import broadcast_if_small, materialize

Batches = Iterator[pa.RecordBatch]

_SKETCH_BITS = 256
_CENTRE_SAMPLE_SIZE = 255
_LEAVES_PER_BATCH = 1024
_ROUNDING_MARGIN = 1e-12

_SKETCH_SCHEMA = pa.schema({"point": pa.int64(), "sketch": pa.binary()})
_MEMBER_SCHEMA = pa.schema(dict.fromkeys(["point", "node", "count"], pa.int64()))
_CENTRE_SCHEMA = pa.schema({"node": pa.int64(), "centre": pa.list_(pa.float64())})
_CLIQUE_SCHEMA = pa.schema(
    dict.fromkeys(["point", "first_id", "copies", "clique"], pa.int64())
)
_SEARCH_RESULT_SCHEMA = EDGE_SCHEMA.append(pa.field("n_links", pa.int64()))


@dataclass(frozen=True)
class LeafSearch:
    """Links vectors whose cosine similarity is at least ``min_cosine``.

    A leaf with more than ``tile_size`` vectors is treated as oversized.
    """

    min_cosine: float
    tile_size: int

    def links(self, points: DataFrame, members: DataFrame) -> DataFrame:
        """Return links spanning the similar pairs; ``n_links`` sums to each ``node``'s degree.

        ``points`` has ``point``, ``vector``, ``copies`` (the number of rows it represents) and
        ``first_id`` (the label for its links). ``members`` maps each point to its leaves.
        """
        leaf_sizes = members.groupBy("node").count().filter(col("count") > 1)
        with_sizes = join_skewed(members, leaf_sizes, ["node"], "count")
        is_oversized = col("count") > self.tile_size
        sketches = map_batches(
            points.select("point", "vector"), _compute_sketches, _SKETCH_SCHEMA
        )
        with_sketches = with_sizes.filter(~is_oversized).join(sketches, "point")
        candidates = map_groups(
            with_sketches, ["node"], [], self._screen, _MEMBER_SCHEMA
        )
        # The collected list is bounded because the forest limits the number of leaves per point.
        largest_first = sort_array(collect_list(struct("count", "node")), asc=False)
        point_leaves = materialize(
            candidates.unionByName(with_sizes.filter(is_oversized))
            .groupBy("point")
            .agg(largest_first.alias("leaves"))
            .join(points.select("point", "first_id", "copies", "vector"), "point")
        )
        cliques = materialize(self._cliques(point_leaves))
        tiles = self._tiles(
            point_leaves.join(cliques.select("point", "clique"), "point", "left")
        )
        tile_links = map_groups(
            tiles, ["node", "low", "high"], [], self._compare, _SEARCH_RESULT_SCHEMA
        )
        return tile_links.union(_edges_within_cliques(cliques))

    def _screen(self, batches: Batches) -> Batches:
        """Yield the leaf members whose sketch is close to another's in Hamming distance.

        Each sketch bit differs between two vectors with probability angle / pi. The cutoff is far
        enough above the mean distance at the threshold angle that fewer than one link in a hundred
        million is missed.
        """
        leaf = pa.concat_batches(list(batches))
        mean_distance = _SKETCH_BITS * math.acos(self.min_cosine) / math.pi
        words = np.frombuffer(b"".join(leaf["sketch"].to_pylist()), np.uint64)
        hamming_distances = np.zeros((len(leaf), len(leaf)), np.uint16)
        for word in words.reshape(len(leaf), -1).T:
            hamming_distances += np.bitwise_count(word[:, None] ^ word)
        is_near = hamming_distances <= int(
            mean_distance + 6 * math.sqrt(mean_distance) + 4
        )
        yield leaf.select(_MEMBER_SCHEMA.names).filter(is_near.sum(axis=1) > 1).cast(
            _MEMBER_SCHEMA
        )

    def _cliques(self, point_leaves: DataFrame) -> DataFrame:
        """Return the points near the centre of their largest leaf, if that leaf is oversized."""
        largest_leaf = point_leaves.select("*", inline(F.slice("leaves", 1, 1))).drop(
            "leaves"
        )
        oversized = largest_leaf.filter(col("count") > self.tile_size)
        sample = oversized.filter(
            pmod(xxhash64("point"), "count") < _CENTRE_SAMPLE_SIZE
        )
        centres = broadcast_if_small(
            map_groups(sample, ["node"], [], _estimate_centre, _CENTRE_SCHEMA)
        )
        with_centres = oversized.join(centres, "node").withColumn(
            "clique", bitwise_not("node")
        )
        return map_batches(with_centres, self._near_centre, _CLIQUE_SCHEMA)

    def _near_centre(self, batches: Batches) -> Batches:
        half_angle_cosine = math.sqrt((1 + self.min_cosine) / 2)
        for batch in rebatch_by_dimension(batches):
            cosines = (
                as_unit_matrix(batch["vector"]) * as_unit_matrix(batch["centre"])
            ).sum(1)
            is_near = cosines > half_angle_cosine + _ROUNDING_MARGIN
            yield batch.select(_CLIQUE_SCHEMA.names).filter(is_near).cast(
                _CLIQUE_SCHEMA
            )

    def _tiles(self, point_leaves: DataFrame) -> DataFrame:
        """Split leaves into slices and assign points to tiles, one per ``low``/``high`` slice pair.

        ``met`` lists a point's larger leaves and its clique. The core of an oversized leaf is its
        largest group of points that already share one of those. Core slices are numbered last and
        are not compared with each other.
        """
        prior_groups = expr(
            "array_compact(array_append(slice(leaves.node, 1, rank), clique))"
        )
        members = point_leaves.select(
            "*", posexplode("leaves").alias("rank", "leaf")
        ).select(
            "point", "first_id", "copies", "vector", "leaf.*", prior_groups.alias("met")
        )
        cores = broadcast_if_small(
            members.filter((col("count") > self.tile_size) & (size("met") > 0))
            .groupBy("node", get("met", 0).alias("core"))
            .agg(count("*").alias("core_size"))
            .groupBy("node")
            .agg(F.max(struct("core_size", "core")).alias("largest"))
            .select("node", "largest.*")
        )
        core_size = zeroifnull("core_size")
        point_hash = xxhash64("point")
        noncore_slices, core_slices = (
            ceil(n / self.tile_size) for n in (col("count") - core_size, core_size)
        )
        in_core = get("met", 0) == col("core")
        slice_id = when(
            in_core, noncore_slices + pmod(point_hash, core_slices)
        ).otherwise(pmod(point_hash, noncore_slices))
        n_tiles = when(in_core, noncore_slices).otherwise(noncore_slices + core_slices)
        tile_keys = {
            "low": least("slice", "against"),
            "high": greatest("slice", "against"),
        }
        return (
            members.join(cores, "node", "left")
            .withColumn("slice", slice_id)
            .withColumn(
                "against", explode(when(n_tiles > 0, sequence(lit(0), n_tiles - 1)))
            )
            .withColumns(tile_keys)
            .drop("count", "core", "core_size", "against")
        )

    def _compare(self, batches: Batches) -> Batches:
        """Yield each linked point's link count in a tile, with one link to its component root."""
        tile = pa.concat_batches(list(batches))
        numeric_cols = ("point", "first_id", "copies", "slice", "low", "high")
        point, first_id, copies, slices, low, high = (
            tile[name].to_numpy() for name in numeric_cols
        )
        left = np.flatnonzero(slices == low)
        right = np.flatnonzero(slices == high)
        vectors = as_matrix(tile["vector"])
        norms = np.linalg.norm(vectors, axis=1)
        cosines = vectors[left] @ vectors[right].T / np.outer(norms[left], norms[right])
        linked = cosines >= self.min_cosine
        if low[0] == high[0]:
            linked = np.triu(linked, 1)
        if not linked.any():
            return

        row_mask = linked.any(axis=1)
        col_mask = linked.any(axis=0)
        left = left[row_mask]
        right = right[col_mask]
        linked = linked[np.ix_(row_mask, col_mask)]
        linked &= ~_pairwise_overlap(tile["met"].take(left), tile["met"].take(right))
        n_links = np.zeros(len(tile), np.int64)
        n_links[left] += linked @ copies[right]
        n_links[right] += copies[left] @ linked
        left_idx, right_idx = np.nonzero(linked)
        root = min_component_labels(len(tile), left[left_idx], right[right_idx])
        output_cols = [
            point,
            point[root],
            np.minimum(first_id, first_id[root]),
            n_links,
        ]
        yield pa.record_batch(output_cols, schema=_SEARCH_RESULT_SCHEMA).filter(
            n_links > 0
        )


def _compute_sketches(batches: Batches) -> Batches:
    """Compute each vector's SimHash sketch from the signs of its random projections."""
    for batch in rebatch_by_dimension(batches):
        vectors = as_matrix(batch["vector"])
        signs = vectors @ random_directions(0, _SKETCH_BITS, vectors.shape[1]).T > 0
        sketches = list(map(bytes, np.packbits(signs, axis=1)))
        yield pa.record_batch([batch["point"], sketches], schema=_SKETCH_SCHEMA)


def _estimate_centre(batches: Batches) -> Batches:
    """Estimate a leaf's centre as a sample median. A poor estimate affects speed, not recall."""
    sample = pa.concat_batches(list(batches))
    centre = np.median(as_unit_matrix(sample["vector"]), axis=0)
    if centre.any():
        yield pa.record_batch([sample["node"][:1], [centre]], schema=_CENTRE_SCHEMA)


def _edges_within_cliques(cliques: DataFrame) -> DataFrame:
    clique_stats = cliques.groupBy("clique").agg(
        F.min("point").alias("hub"),
        F.min("first_id").alias("label"),
        F.sum("copies").alias("size"),
    )
    linked = join_skewed(cliques, clique_stats, ["clique"], "size").filter(
        "size > copies"
    )
    return linked.selectExpr("point", "hub", "label", "size - copies")


def _pairwise_overlap(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Return a boolean matrix marking which pairs of left and right lists share an id."""
    id_lists = pa.concat_arrays([left, right])
    overlap = np.zeros((len(left), len(right)), bool)
    row_idx = pc.list_parent_indices(id_lists).to_numpy()
    ids, col_idx = np.unique(id_lists.flatten().to_numpy(), return_inverse=True)
    for start in range(0, len(ids), _LEAVES_PER_BATCH):
        width = min(_LEAVES_PER_BATCH, len(ids) - start)
        in_batch = (col_idx >= start) & (col_idx < start + width)
        membership = np.zeros((len(id_lists), width), np.float32)
        membership[row_idx[in_batch], col_idx[in_batch] - start] = 1
        overlap |= membership[: len(left)] @ membership[len(left) :].T > 0
    return overlap
