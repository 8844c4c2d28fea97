"""Aggregation of trips into weighted edges between locations."""

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import expr


def group_by_route(trips: DataFrame, *extra_columns: str) -> GroupedData:
    """Group trips by ``origin``, ``destination`` and any extra columns."""
    return trips.groupBy(
        expr("pickup_location_id AS origin"),
        expr("dropoff_location_id AS destination"),
        *extra_columns
    )


def route_counts(trips: DataFrame) -> DataFrame:
    """Count ``trips`` for each ``origin`` and ``destination`` pair."""
    return group_by_route(trips).agg(expr("count(*) AS trips"))


def bidirectional_edges(trips: DataFrame) -> DataFrame:
    """Count ``outbound`` and ``inbound`` trips for each ``location`` and adjacent ``peer``.

    Every pair appears in both directions, and every location has a self-loop, zero-filled if needed.
    """
    expanded_edges = route_counts(trips).selectExpr("""stack(4,
            origin, destination, trips, 0L,
            destination, origin, 0L, trips,
            origin, origin, 0L, 0L,
            destination, destination, 0L, 0L
        ) AS (location, peer, outbound, inbound)""")
    return expanded_edges.groupBy("location", "peer").agg(
        expr("sum(outbound) AS outbound"), expr("sum(inbound) AS inbound")
    )
