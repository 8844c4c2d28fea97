"""Origin-destination matrix balancing to separate changes in travel patterns from growth."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from farehouse.graph.network import group_by_route
from farehouse.runtime import materialize
from farehouse.schemas import ROUTE_COLUMNS

_PASSES_PER_CHECKPOINT = 5


def flow_matrix_balancing(
    trips: DataFrame, year: int, num_iterations: int = 20
) -> DataFrame:
    """Scale prior-year route counts to a year's location totals by iterative proportional fitting.

    Only routes with trips in both years are included. Each iteration fits the origin totals and
    then the destination totals.
    """
    routes = materialize(
        group_by_route(trips)
        .agg(
            expr(f"count_if(year(fecha) = {year - 1}) AS old"),
            expr(f"count_if(year(fecha) = {year}) AS new"),
        )
        .filter("old > 0 AND new > 0")
    )
    routes = routes.selectExpr("*", "double(old) AS fitted")
    for iteration in range(num_iterations):
        if iteration and iteration % _PASSES_PER_CHECKPOINT == 0:
            routes = materialize(routes)
        for endpoint in ("origin", "destination"):
            factor = f"sum(new) OVER (PARTITION BY {endpoint}) / sum(fitted) OVER (PARTITION BY {endpoint})"
            routes = routes.selectExpr(
                "* EXCEPT (fitted)", f"fitted * ({factor}) AS fitted"
            )
    return routes.toDF(
        *ROUTE_COLUMNS, f"trips_{year - 1}", f"trips_{year}", f"expected_{year}"
    )
