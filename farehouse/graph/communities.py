"""Community detection of service areas by modularity optimization on the undirected trip graph.

Sweeps alternate between moving individual locations and merging whole communities. Each sweep
applies the best move for every location or community in parallel. Moves that improve modularity
individually can reduce it when combined, so a sweep with insufficient gain is retried with fewer
moves, falling back to the single best move, which always improves it.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from farehouse.graph.network import bidirectional_edges
from farehouse.runtime import materialize


class _Sweep(NamedTuple):
    """A community assignment, its modularity and the candidate moves per location or community."""

    members: DataFrame
    unit: str
    moves: DataFrame
    modularity: float
    best_gain: float
    best_unit: int


def zone_communities(trips: DataFrame, tolerance: float = 0.0009) -> DataFrame:
    """Return each location's weighted ``degree`` and the lowest location ID in its community.

    Stops when no location move or community merge improves modularity by more than ``tolerance``.
    """
    flows = bidirectional_edges(trips).filter("location != peer")
    edges = materialize(
        flows.selectExpr("location", "peer", "outbound + inbound AS weight")
    )
    degrees = edges.groupBy("location").agg(expr("sum(weight) AS degree"))
    members = materialize(
        degrees.selectExpr("*", "location AS community", "degree AS volume")
    )
    total_degree = members.agg(F.sum("degree")).first()[0]
    if total_degree:
        members = _optimize_modularity(edges, members, total_degree, tolerance)
    return members.selectExpr(
        "location AS location_id",
        "degree",
        "min(location) OVER (PARTITION BY community) AS community_id",
    )


def _optimize_modularity(
    edges: DataFrame, members: DataFrame, total_degree: int, tolerance: float
) -> DataFrame:
    sweep = _score_moves(edges, members, total_degree, "location")
    other_unit_converged = False
    while True:
        other_unit = "community" if sweep.unit == "location" else "location"
        if sweep.best_gain > tolerance:
            for move_filter in _candidate_move_filters(sweep):
                candidate = _score_moves(
                    edges, _apply_moves(sweep, move_filter), total_degree, other_unit
                )
                if candidate.modularity > sweep.modularity + sweep.best_gain / 2:
                    break
            sweep, other_unit_converged = candidate, False
        elif other_unit_converged:
            return sweep.members
        else:
            sweep = _score_moves(edges, sweep.members, total_degree, other_unit)
            other_unit_converged = True


def _candidate_move_filters(sweep: _Sweep) -> list[str]:
    """Return SQL predicates that select progressively smaller sets of moves."""
    best_move_filter = f"unit = {sweep.best_unit}"
    sample_filters = [
        f"{best_move_filter} OR is_stable AND pmod(hash(unit, target), {n}) = 0"
        for n in (3, 16)
    ]
    return ["is_stable", *sample_filters, best_move_filter]


def _score_moves(
    edges: DataFrame, members: DataFrame, total_degree: int, unit: str
) -> _Sweep:
    """Find the best ``target`` and its modularity ``gain`` for each location or community.

    A community's volume is the sum of its members' degrees. A move is stable unless it merges a
    whole community into a smaller one, which could be making the opposite move at the same time.
    """
    peers = members.toDF("peer", "peer_degree", "target", "target_volume")
    community_weights = (
        edges.join(members, "location")
        .join(peers, "peer")
        .groupBy(expr(f"{unit} AS unit"), "community", "target")
        .agg(
            expr(f"sum(weight) / {total_degree} AS tie"),
            expr(
                f"max({'degree' if unit == 'location' else 'volume'}) / {total_degree} AS size"
            ),
            expr(f"max(volume) / {total_degree} AS volume"),
            expr(f"max(target_volume) / {total_degree} AS target_volume"),
        )
    )
    is_stable = (
        "size < volume OR array(target_volume, community) > array(volume, target)"
    )
    move = (
        f"struct(tie - size * target_volume AS pull, target, {is_stable} AS is_stable)"
    )
    unit_stats = community_weights.groupBy("unit").agg(
        expr(f"max(if(target != community, {move}, NULL)) AS best"),
        expr("sum(if(target = community, tie, 0)) AS home_tie"),
        expr("max(size) AS size"),
        expr("max(volume) AS volume"),
    )
    removal_cost = "if(size < volume, home_tie - size * (volume - size), 0)"
    moves = materialize(
        unit_stats.selectExpr(
            "unit",
            "best.target",
            "best.is_stable",
            f"coalesce(2 * (best.pull - {removal_cost}), 0) AS gain",
            "home_tie - size * volume AS modularity",
        )
    )
    summary = moves.selectExpr(
        "sum(modularity)", "max(gain)", "max(struct(gain, unit)).unit"
    )
    return _Sweep(members, unit, moves, *summary.first())


def _apply_moves(sweep: _Sweep, move_filter: str) -> DataFrame:
    improving_moves = sweep.moves.filter(f"gain > 0 AND ({move_filter})")
    moves = improving_moves.selectExpr(f"unit AS {sweep.unit}", "target")
    reassigned = sweep.members.join(moves, sweep.unit, "left").selectExpr(
        "location", "degree", "coalesce(target, community) AS community"
    )
    return materialize(
        reassigned.selectExpr(
            "*", "sum(degree) OVER (PARTITION BY community) AS volume"
        )
    )
