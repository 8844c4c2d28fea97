"""All-pairs shortest travel times over routes that meet a minimum trip count."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, floor

from farehouse.functions.times import SECOND, epoch_micros
from farehouse.graph.network import group_by_route
from farehouse.operators.percentiles import low_cardinality_percentiles
from farehouse.runtime import broadcast_if_small, materialize

# Path cost is seconds * _COST_PER_SECOND + hops, so a single min() breaks ties by hop count.
_COST_PER_SECOND = 2**24
_EDGE_KEYS = ["origin", "destination"]


def zone_fastest_paths(trips: DataFrame, min_trips: int = 3) -> DataFrame:
    """Compute the fastest and direct travel times for each reachable pair of locations.

    An edge is a route with at least ``min_trips`` trips, weighted by their median duration in whole
    seconds. Runs Bellman-Ford from all origins at once; each iteration extends only the paths
    improved by the previous one.
    """
    edges = broadcast_if_small(_build_weighted_edges(trips, min_trips))
    next_hops = edges.toDF("via", "destination", "onward_cost")
    num_partitions = trips.sparkSession.sparkContext.defaultParallelism
    best_paths = edges.selectExpr("*", "cost AS direct", "true AS improved")
    while not best_paths.filter("improved").isEmpty():
        # Repartition explicitly because AQE cannot predict the join's fan-out from its input size.
        frontier = best_paths.filter("improved").selectExpr(
            "origin", "destination AS via", "cost"
        )
        extended_paths = (
            frontier.repartition(num_partitions, "origin")
            .join(next_hops, "via")
            .filter("origin != destination")
            .selectExpr(
                *_EDGE_KEYS,
                "cost + onward_cost AS cost",
                "NULL AS direct",
                "NULL AS known",
            )
        )
        best_paths = materialize(
            extended_paths.union(
                best_paths.select(*_EDGE_KEYS, "cost", "direct", "cost")
            )
            .groupBy(_EDGE_KEYS)
            .agg(
                expr("min(cost) AS cost"),
                expr("min(direct) AS direct"),
                expr("NOT min(cost) <=> min(known) AS improved"),
            )
        )
    return best_paths.selectExpr(
        "origin AS origin_id",
        "destination AS destination_id",
        f"cost div {_COST_PER_SECOND} AS fastest_seconds",
        f"int(cost % {_COST_PER_SECOND}) AS links",
        f"direct div {_COST_PER_SECOND} AS direct_seconds",
    )


def _build_weighted_edges(trips: DataFrame, min_trips: int) -> DataFrame:
    duration_micros = epoch_micros("dropoff_datetime") - epoch_micros("pickup_datetime")
    interzone_trips = trips.filter("pickup_location_id != dropoff_location_id")
    # The quality rules cap trip duration, which bounds the cardinality of seconds per route.
    counts = group_by_route(
        interzone_trips.withColumn("seconds", floor(duration_micros / SECOND)),
        "seconds",
    ).count()
    medians = low_cardinality_percentiles(counts, _EDGE_KEYS, "seconds", {"median": 50})
    frequent_routes = medians.filter(f"n >= {min_trips}")
    return frequent_routes.selectExpr(
        *_EDGE_KEYS, f"median * {_COST_PER_SECOND} + 1 AS cost"
    )
