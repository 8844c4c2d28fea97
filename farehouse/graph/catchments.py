"""Catchment areas: connected components formed by linking each location to its top destination."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from farehouse.graph.network import route_counts
from farehouse.runtime import materialize


def zone_catchments(trips: DataFrame) -> DataFrame:
    """Return each location's top destination and its connected component over those edges."""
    edges = route_counts(trips).selectExpr(
        "stack(2, origin, destination, trips, destination, destination, 0L)"
        " AS (location_id, destination, trips)"
    )
    sort_key = (
        "if(destination != location_id, struct(-trips AS lead, destination), NULL)"
    )
    locations = materialize(
        edges.groupBy("location_id").agg(
            expr(f"min({sort_key}).destination AS main_destination_id"),
            expr("sum(trips) AS trips"),
        )
    )
    labelled = _label_components(locations)
    catchments = labelled.groupBy("label").agg(
        expr("min(location_id) AS catchment_id"),
        expr("count(*) AS catchment_size"),
        expr("sum(trips) AS catchment_trips"),
    )
    return labelled.join(catchments, "label").drop("label", "trips")


def _label_components(locations: DataFrame) -> DataFrame:
    """Add a ``label`` column identifying each connected component, using pointer jumping.

    Following top destinations always leads to the component's only cycle. Each iteration doubles
    the distance to a location's ``ahead`` pointer and labels it with the ``lowest`` ID on the new
    half of that path, which is in the same component. The labels have converged when both ends of
    every edge match. The number of iterations is logarithmic in the length of the longest path.
    """
    successor = "coalesce(main_destination_id, location_id)"
    pointers = locations.selectExpr(
        "*", f"{successor} AS ahead", f"least(location_id, {successor}) AS lowest"
    )
    while True:
        next_pointers = pointers.selectExpr(
            "location_id AS ahead", "ahead AS further", "lowest AS label"
        )
        pointers = materialize(
            pointers.drop("label")
            .join(next_pointers, "ahead")
            .selectExpr(
                *locations.columns,
                "further AS ahead",
                "least(lowest, label) AS lowest",
                "label",
            )
        )
        target_labels = pointers.selectExpr(
            "location_id AS main_destination_id", "label AS target_label"
        )
        if (
            pointers.join(target_labels, "main_destination_id")
            .filter("label != target_label")
            .isEmpty()
        ):
            return pointers.drop("ahead", "lowest")
