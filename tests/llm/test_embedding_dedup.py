import math
from collections import Counter

import numpy as np
import pytest

from farehouse import runtime
from farehouse.llm import frames
from farehouse.llm.embedding_dedup import embedding_components
from farehouse.llm.leaf_search import LeafSearch
from farehouse.llm.projection_forest import Forest
from farehouse.llm.queries import near_duplicate_embeddings
from farehouse.sources.datasets import read_table
from tests.crashes import losing_shuffle_output
from tests.llm.brute_force import components
from tests.llm.made_up import create_dataframe, with_clashing_columns

SCHEMA_DDL = "vec_id long, embedding array<double>, label int"


def rotate_vectors(
    rng: np.random.Generator, vectors: np.ndarray, cosines: np.ndarray
) -> np.ndarray:
    """Return random unit vectors with the given cosine similarities to the input unit vectors."""
    orthogonal = rng.standard_normal(vectors.shape)
    orthogonal = unit(
        orthogonal - vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
    )
    return cosines[:, None] * vectors + np.sqrt(1 - cosines[:, None] ** 2) * orthogonal


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def assert_matches_brute_force(spark, vectors: np.ndarray, labels: np.ndarray) -> None:
    adjacency = (vectors @ vectors.T >= 0.98) & (labels[:, None] == labels)
    component_ids = components(range(len(vectors)), zip(*np.nonzero(adjacency)))
    df = create_dataframe(
        spark, zip(range(len(vectors)), vectors.tolist(), labels.tolist()), SCHEMA_DDL
    )
    result_df = embedding_components(
        df, 0.98, Forest(leaf_size=40), label_col="label", tile_size=90
    )
    expected = [
        (n, adjacency[n].sum() - 1, component_ids[n], component_ids[n] == n)
        for n in range(len(vectors))
    ]
    assert sorted(result_df.collect()) == expected


@pytest.mark.parametrize("broadcast_bytes", [runtime.BROADCAST_BYTES, 0])
def test_pairs_duplicates_and_cluster_match_brute_force(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(runtime, "BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(frames, "HOT_KEYS", 20)
    rng = np.random.default_rng(0)
    originals = unit(rng.standard_normal((400, 24)))
    neighbors = rotate_vectors(rng, originals[:300], rng.uniform(0.97, 0.999, 300))
    cluster = rotate_vectors(
        rng, np.tile(originals[0], (350, 1)), rng.uniform(0.985, 0.999, 350)
    )
    vectors = np.vstack(
        [originals, neighbors, cluster, cluster[:30], np.tile(originals[1], (40, 1))]
    )
    vectors, labels = rng.permutation(vectors), rng.choice(
        2, len(vectors), p=[0.85, 0.15]
    )
    assert_matches_brute_force(spark, vectors, labels)


def test_dense_cluster_and_isolated_vectors_mostly_skip_tiling(spark, monkeypatch):
    rng = np.random.default_rng(2)
    tile_row_counts = []
    original_tiles = LeafSearch._tiles

    def spy_on_tiles(search, assignments_df):
        tiles_df = original_tiles(search, assignments_df)
        tile_row_counts.append(tiles_df.count())
        return tiles_df

    monkeypatch.setattr(LeafSearch, "_tiles", spy_on_tiles)
    isolated = unit(rng.standard_normal((600, 64)))
    cluster = rotate_vectors(
        rng, np.tile(isolated[0], (600, 1)), rng.uniform(0.997, 1, 600)
    )
    assert_matches_brute_force(
        spark, np.vstack([isolated, cluster]), np.repeat([0, 1], 600)
    )
    # Only cluster members in small leaves are tiled. Full tiling would produce over 40,000 rows.
    assert tile_row_counts[0] < 600


def test_query_finds_injected_near_duplicates_in_sample_embeddings(
    spark, sample_dir, tmp_path
):
    rng = np.random.default_rng(3)
    sample = read_table(spark, sample_dir, "embeddings").collect()
    originals = unit(np.array([row.embedding for row in sample]))
    count = len(originals)
    vectors = np.vstack(
        [originals, rotate_vectors(rng, originals, np.full(count, 0.9801))]
    )
    df = create_dataframe(
        spark, [(*row, 7) for row in enumerate(vectors.tolist())], SCHEMA_DDL
    )
    df.write.parquet(str(tmp_path / "embeddings.parquet"))
    with losing_shuffle_output(spark, partitions=8) as faulty_session:
        actual = near_duplicate_embeddings(faulty_session, str(tmp_path)).collect()
    assert sorted(actual) == [(n, 1, n % count, n < count) for n in range(2 * count)]


def test_deep_trees_have_small_leaves_and_colocate_pairs_at_threshold(spark):
    rng = np.random.default_rng(1)
    originals = unit(rng.standard_normal((1500, 32)))
    vectors = np.vstack(
        [originals, rotate_vectors(rng, originals, np.full(1500, 0.98))]
    )
    points_df = create_dataframe(
        spark, enumerate(vectors.tolist()), "point long, vector array<double>"
    )
    members = (
        Forest(leaf_size=4)
        .leaves(points_df.selectExpr("*", "0L AS root"), 0.2)
        .toPandas()
    )
    leaves = members.groupby("point").node.agg(set)
    assert (
        members.node.value_counts().max() < 20 and leaves.map(len).between(10, 40).all()
    )
    assert np.mean([bool(leaves[n] & leaves[n + 1500]) for n in range(1500)]) > 0.995


def test_leaves_stay_small_for_anisotropic_vectors(spark):
    vectors = unit(np.random.default_rng(4).standard_normal((4000, 32)) + 1.5)
    points_df = create_dataframe(
        spark, enumerate(vectors.tolist()), "point long, vector array<double>"
    )
    members = (
        Forest(leaf_size=16)
        .leaves(points_df.selectExpr("*", "0L AS root"), 0.2)
        .toPandas()
    )
    assert members.groupby("node").point.transform("size").mean() < 16


def test_handles_edge_cases_and_column_name_collisions(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 0.0],
    ]
    rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)]
    rows += [(20, [1.0, 0.0], None), (21, [1.0, 0.0], None), (22, [1.0, 0.0], 2)]
    rows += [(23, [1.0, 0.0, 0.0], 1), (24, [-1.0, 0.0], 1), (None, [1.0, 0.0], 1)]
    expected_isolated = [(vec_id, 0, vec_id, True) for vec_id, *_ in rows]
    rows += [(30, [1e300, 0.0], 1), (31, [1e-300, 0.0], 1), *[(32, [1.0, 0.1], 1)] * 2]
    rows += [(40, [1.0] * 20_000, 1), (41, [2.0] * 20_000, 1)]
    df = with_clashing_columns(
        create_dataframe(spark, rows, SCHEMA_DDL), "id key root vector n_links"
    )
    expected_linked = [(30, 3, 30, True), (31, 3, 30, False), *[(32, 3, 30, False)] * 2]
    expected_linked += [(40, 1, 40, True), (41, 1, 40, False)]
    actual = embedding_components(df, label_col="label").collect()
    assert Counter(actual) == Counter(expected_isolated + expected_linked)


def test_handles_empty_input(spark):
    assert embedding_components(create_dataframe(spark, [], SCHEMA_DDL)).collect() == []
