"""Connected components by iterative local contraction.

Each task contracts a bounded block of edges into star graphs. A node that belongs to several stars
connects their roots, and those connections become the edges of the next level. Roots are chosen by
hash, so even a chain of ascending IDs needs only a logarithmic number of levels. Each block emits
one row per node regardless of its degree, so neither high-degree nodes nor giant components create
hot keys.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    explode,
    min_by,
    size,
    struct,
)

from farehouse.llm.arrays import rebatch, min_component_labels, splitmix64
from farehouse.llm.workers import map_batches
from farehouse.runtime import materialize

EDGE_SCHEMA = pa.schema(dict.fromkeys(["node", "other", "label"], pa.int64()))
_STAR_SCHEMA = pa.schema(dict.fromkeys(["node", "root", "rank", "label"], pa.int64()))


def connected_components(edges: DataFrame, block_links: int = 500_000) -> DataFrame:
    """Return each ``node`` in ``edges`` with the minimum edge ``label`` in its component.

    ``edges`` must have the non-null long columns ``node``, ``other`` and ``label``. A task holds at
    most ``block_links`` edges at a time. Every level is materialized to shared storage.
    """
    levels = []
    edges = materialize(edges.select(*EDGE_SCHEMA.names))
    while edge_count := edges.count():
        blocks = edges.coalesce(math.ceil(edge_count / block_links))
        stars = map_batches(blocks, partial(_contract_edges, block_links), _STAR_SCHEMA)
        levels.append(materialize(_stars_by_node(stars)))
        edges = materialize(_edges_between_stars(levels[-1]))

    labels = (levels.pop() if levels else edges).select("node", "label")
    for nodes in reversed(levels):
        parent_labels = labels.toDF("parent", "final")
        labels = nodes.join(parent_labels, "parent", "left").select(
            "node", coalesce("final", "label").alias("label")
        )
    return labels


def _stars_by_node(stars: DataFrame) -> DataFrame:
    """Collect the stars that contain each node. A node belongs to at most one star per block."""
    return stars.groupBy("node").agg(
        min_by("root", "rank").alias("parent"),
        F.min("label").alias("label"),
        collect_set(struct("root", "label")).alias("stars"),
    )


def _edges_between_stars(nodes: DataFrame) -> DataFrame:
    """Build edges between the roots of stars that share a node but differ in root or label."""
    return (
        nodes.filter(size("stars") > 1)
        .select(
            explode("stars.root").alias("node"), col("parent").alias("other"), "label"
        )
        .groupBy("node", "other")
        .agg(F.min("label").alias("label"))
    )


def _contract_edges(
    block_links: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    return map(_contract_to_stars, rebatch(batches, block_links))


def _contract_to_stars(block: pa.RecordBatch) -> pa.RecordBatch:
    node, other, label = (column.to_numpy() for column in block.columns)
    endpoints = np.concatenate([node, other])
    ranks, first_idx, inverse = np.unique(
        splitmix64(endpoints), return_index=True, return_inverse=True
    )
    nodes, (src, dst) = endpoints[first_idx], inverse.reshape(2, -1)
    root = min_component_labels(len(nodes), src, dst)
    min_labels = np.full(len(nodes), label.max())
    np.minimum.at(min_labels, root[src], label)
    return pa.record_batch(
        [nodes, nodes[root], ranks[root], min_labels[root]], schema=_STAR_SCHEMA
    )
