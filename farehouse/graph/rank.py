"""PageRank over the location graph.

Up to normalization, the scores solve ``score = 1 + M @ score``, where ``M`` is the damped
transition matrix of the trips. Power iteration takes around a hundred shuffles when few trips
connect different parts of the city. To speed up convergence, reduced rank extrapolation is applied
every few steps: the iterates are combined using the weights that minimize the residual, which
requires only inner products.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from farehouse.graph.network import bidirectional_edges
from farehouse.runtime import materialize

_STEPS_PER_EXTRAPOLATION = 10
# Assumed relative rounding error of an inner product.
_ROUNDING_EPSILON = 1e-14
_EDGE_COLUMNS = ("location", "peer", "share_out", "share_in")
_REVERSED_EDGE_COLUMNS = (
    "peer AS location",
    "location AS peer",
    "share_in AS share_out",
    "share_out AS share_in",
)


def zone_flow_rank(
    trips: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute the PageRank score of each location, with edges weighted by trips.

    The scores sum to 1, and their L1 error is at most ``tolerance``.
    """
    location_out_degree = "greatest(sum(outbound) OVER (PARTITION BY location), 1)"
    peer_out_degree = "greatest(sum(inbound) OVER (PARTITION BY peer), 1)"
    edges = materialize(bidirectional_edges(trips)).selectExpr(
        "location",
        "peer",
        f"{damping}d * outbound / {location_out_degree} AS share_out",
        f"{damping}d * inbound / {peer_out_degree} AS share_in",
    )
    # Each edge stores its location's score and the residual r0 of the PageRank equation.
    edges = edges.selectExpr("*", "0d AS score", "1d AS r0")
    mean_square = min_mean_square = 1.0
    while 2 * np.sqrt(mean_square) / (1 - damping) > tolerance:
        edges = materialize(_propagate_residuals(edges))
        gram = _inner_products(edges.filter("location = peer"))
        weights = _solve_extrapolation_weights(gram)
        if _mean_square_bound(weights, gram) > min_mean_square / 4:
            # Extrapolation has stalled. Fall back to power iteration, which always converges.
            weights = np.eye(len(weights))[-1]
        edges = _extrapolate_scores(edges, weights)
        mean_square = _mean_square_bound(weights, gram)
        min_mean_square = min(min_mean_square, mean_square)
    scores = edges.filter("location = peer").selectExpr(
        "location AS location_id", "score"
    )
    return scores.withColumn(
        "score", col("score") / scores.agg(F.sum("score")).scalar()
    )


def _propagate_residuals(edges: DataFrame) -> DataFrame:
    """Add the residual after each iteration as columns ``r1``, ``r2``, etc.

    Each iteration reverses every edge, propagating flow from its location to its peer. Only
    self-loops keep their location, so a location's earlier values must be read from its self-loop.
    """
    for step in range(1, _STEPS_PER_EXTRAPOLATION + 1):
        inflow_expr = (
            f"sum(share_out * r{step - 1}) OVER (PARTITION BY peer) AS r{step}"
        )
        residual_cols = (f"r{i}" for i in range(step))
        edges = edges.selectExpr(
            *_REVERSED_EDGE_COLUMNS, "score", *residual_cols, inflow_expr
        )
    return edges


def _inner_products(locations: DataFrame) -> np.ndarray:
    gram = np.zeros((_STEPS_PER_EXTRAPOLATION + 1,) * 2)
    upper = np.triu_indices_from(gram)
    terms = ", ".join(f"r{i} * r{j}" for i, j in zip(*upper, strict=True))
    means = (
        locations.selectExpr(f"posexplode(array({terms}))").groupBy("pos").avg("col")
    )
    for pos, mean in means.collect():
        i, j = upper[0][pos], upper[1][pos]
        gram[i, j] = gram[j, i] = mean
    return gram


def _solve_extrapolation_weights(gram: np.ndarray) -> np.ndarray:
    """Return the weights that minimize the residual, constrained to sum to 1."""
    norms = np.sqrt(gram.diagonal())
    if not norms.all():
        return np.eye(len(norms))[-1]
    scaled = gram / np.outer(norms, norms) + _ROUNDING_EPSILON * np.eye(len(norms))
    weights = np.linalg.solve(scaled, 1 / norms) / norms
    return weights / weights.sum()


def _mean_square_bound(weights: np.ndarray, gram: np.ndarray) -> float:
    """Bound the mean square of the extrapolated residual, allowing for rounding in ``gram``."""
    rounding_error = (
        _ROUNDING_EPSILON * (np.abs(weights) @ np.sqrt(gram.diagonal())) ** 2
    )
    return abs(weights @ gram @ weights) + rounding_error


def _extrapolate_scores(edges: DataFrame, weights: np.ndarray) -> DataFrame:
    """Update the scores and residuals to the weighted combination of the iterates.

    Iterate j is the score plus all residuals before j, so each residual's coefficient in the score
    is the sum of the weights of all later iterates.
    """

    def weighted_sum_sql(coeffs: np.ndarray) -> str:
        return " + ".join(
            f"{coeff!r}d * r{step}" for step, coeff in enumerate(coeffs.tolist())
        )

    return edges.selectExpr(
        *_EDGE_COLUMNS,
        f"score + {weighted_sum_sql(1 - weights.cumsum())} AS score",
        f"sum(if(location = peer, {weighted_sum_sql(weights)}, 0)) OVER (PARTITION BY location) AS r0",
    )
