"""Near-duplicate detection by cosine similarity within the leaves of a random-projection forest.

Identical vectors are first collapsed into one weighted point. The forest assigns each point to
several leaves, each leaf is searched for verified links, and the links are grouped into connected
components.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exists,
    first,
    forall,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
    size,
    struct,
    when,
    xxhash64,
)

from farehouse.llm.components import connected_components
from farehouse.llm.frames import join_skewed
from farehouse.llm.leaf_search import LeafSearch
from farehouse.llm.projection_forest import Forest
from farehouse.runtime import materialize


def embedding_components(
    vectors: DataFrame,
    min_cosine: float = 0.98,
    forest: Forest = Forest(),
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str | None = None,
    tile_size: int = 1024,
) -> DataFrame:
    """Return the id, ``n_links``, ``component_id`` and ``kept`` for each input row.

    Two rows are linked if they share a leaf and their cosine similarity, in double precision, is
    at least ``min_cosine``. There are no false positives; recall depends on the forest.
    ``n_links`` counts a row's direct neighbours. The lowest id in each connected component is its
    ``component_id`` and is marked as kept. If ``label_col`` is set, only rows with equal labels
    are compared. Each task compares about ``tile_size`` by ``tile_size`` vectors at a time.

    A row has no links if its id, label or vector is null, or if the vector is empty, zero or
    has a null or non-finite element. Vectors of different dimensions are not compared. Identical
    vectors and duplicate rows are always linked. Other columns are ignored, and empty input
    returns no rows.
    """
    if not -1 <= min_cosine <= 1:
        raise ValueError("min_cosine must be from -1 to 1")
    keyed = _with_vector_keys(vectors, id_col, vector_col, label_col)
    points = materialize(
        keyed.filter(col("key").isNotNull())
        .groupBy("key", "root")
        .agg(first("vector"), F.min("id"), count("*"))
        .toDF("key", "root", "vector", "first_id", "copies")
        .withColumn("point", monotonically_increasing_id())
    )
    members = forest.leaves(points, math.sqrt(2 - 2 * min_cosine))
    links = materialize(LeafSearch(min_cosine, tile_size).links(points, members))

    degrees = links.groupBy(col("node").alias("point")).agg(
        F.sum("n_links").alias("n_links")
    )
    components = connected_components(links.filter("node != other")).toDF(
        "point", "label"
    )
    linked = (
        points.join(degrees.join(components, "point"), "point", "left")
        .withColumn("n_links", coalesce("n_links", lit(0)) + col("copies") - 1)
        .filter(col("n_links") > 0)
        .select("key", "copies", "n_links", least("label", "first_id").alias("lowest"))
    )
    component_id = coalesce("lowest", "id")
    return join_skewed(
        keyed.select("id", "key"), linked, ["key"], "copies", "left"
    ).select(
        col("id").alias(id_col),
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("id")).alias("kept"),
    )


def _with_vector_keys(
    vectors: DataFrame, id_col: str, vector_col: str, label_col: str | None
) -> DataFrame:
    """Add the tree ``root`` and, for valid rows, a 128-bit ``key`` hashed from label and vector."""
    label = col(label_col) if label_col else lit(0)
    columns = {
        "id": col(id_col).cast("long"),
        "vector": col(vector_col),
        "label": label,
    }
    df = vectors.select(*columns.values()).toDF(*columns)
    is_finite = forall("vector", lambda x: F.abs(x) < math.inf)
    is_finite_nonzero = is_finite & exists("vector", lambda x: x != 0)
    is_valid = isnotnull("id") & isnotnull("label") & is_finite_nonzero
    hashes = (
        xxhash64(lit(part), "label", "vector").alias(part) for part in ("high", "low")
    )
    return df.withColumns(
        {
            "key": when(is_valid, struct(*hashes)),
            "root": xxhash64("label", size("vector")),
        }
    )
