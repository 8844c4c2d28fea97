"""Impute missing values with exact medians."""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, lit

from farehouse.functions.labels import quoted
from farehouse.operators.percentiles import exact_percentiles
from farehouse.operators.rules import DEFAULT_RULES, QualityRules
from farehouse.runtime import broadcast_if_small

_LOSSLESS_DOUBLE_TYPES = {"tinyint", "smallint", "int", "float"}


def compute_upper_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, object]:
    """Compute each numeric column's upper median, omitting columns with only nulls and NaNs."""
    dtypes = dict(df.dtypes)
    columns_by_type = defaultdict(list)
    for name in columns:
        columns_by_type[
            "double" if dtypes[name] in _LOSSLESS_DOUBLE_TYPES else dtypes[name]
        ].append(name)
    medians = {}
    for dtype, names in columns_by_type.items():
        casts = ", ".join(f"cast({quoted(name)} AS {dtype})" for name in names)
        unpivoted_df = df.selectExpr(f"posexplode(array({casts})) AS (place, value)")
        non_missing_df = unpivoted_df.filter("value IS NOT NULL AND NOT isnan(value)")
        counts_df = non_missing_df.groupBy("place", "value").count()
        for row in exact_percentiles(
            counts_df, ["place"], "value", {"median": 50}
        ).collect():
            medians[names[row.place]] = row.median
    return medians


def impute_median(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Fill each column's nulls and NaNs with its upper median (e.g. 3 for 1, 2, 3, 4)."""
    medians = compute_upper_medians(df, columns)
    empty_columns = [name for name in columns if name not in medians]
    if empty_columns and not df.isEmpty():
        raise ValueError(
            f"no value to take a median of in column {', '.join(empty_columns)}"
        )
    imputed_columns = {}
    for name, median in medians.items():
        value_or_null = expr(f"if(isnan({quoted(name)}), NULL, {quoted(name)})")
        imputed_columns[name] = coalesce(
            value_or_null, lit(median).cast(df.schema[name].dataType)
        )
    return df.withColumns(imputed_columns)


def impute_distance_by_route(
    raw_df: DataFrame, rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """Return raw rows without a positive distance, adding ``filled_distance`` and its ``basis``.

    The imputed value is the median valid distance for the trip's ``route``, falling back to its
    ``pickup`` location and then to ``all`` trips.
    """
    valid_df = raw_df.filter(rules.tests()["distance"])
    route_counts_df = valid_df.groupBy(
        "pulocationid", "dolocationid", "trip_distance"
    ).count()
    # Replicate each count across the three aggregation levels, setting unused keys to 0.
    levels_df = route_counts_df.selectExpr(
        "stack(3, 'route', pulocationid, dolocationid, 'pickup', pulocationid, 0L, 'all', 0L, 0L)"
        " AS (basis, pulocationid, dolocationid)",
        "trip_distance",
        "count",
    ).dropna()
    group_by = ["basis", "pulocationid", "dolocationid"]
    counts_df = levels_df.groupBy(*group_by, "trip_distance").agg(
        expr("sum(count) AS count")
    )
    medians_df = broadcast_if_small(
        exact_percentiles(counts_df, group_by, "trip_distance", {"median": 50})
    )

    def select_medians(basis: str, *keys: str) -> DataFrame:
        return medians_df.filter(f"basis = '{basis}'").selectExpr(
            *keys, f"median AS of_{basis}"
        )

    route_keys = ["pulocationid", "dolocationid"]
    return (
        raw_df.filter(
            "trip_distance IS NULL OR isnan(trip_distance) OR trip_distance <= 0"
        )
        .join(select_medians("route", *route_keys), route_keys, "left")
        .join(select_medians("pickup", "pulocationid"), "pulocationid", "left")
        .withColumn("of_all", select_medians("all").scalar())
        .selectExpr(
            *map(quoted, raw_df.columns),
            "coalesce(of_route, of_pickup, of_all) AS filled_distance",
            "CASE WHEN of_route IS NOT NULL THEN 'route' WHEN of_pickup IS NOT NULL THEN 'pickup'"
            " WHEN of_all IS NOT NULL THEN 'all' END AS basis",
        )
    )
