"""Trip segmentation using k-means on log-transformed distance, duration and fare."""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, desc, expr

from farehouse.runtime import create_local_dataframe
from farehouse.schemas import BIGINT, DOUBLE, INT, schema

Centre = tuple[float, ...]

_FEATURE_COLUMNS = ("log_distance", "log_minutes", "log_fare")
_SEGMENT_SCHEMA = schema(
    segment=INT, **dict.fromkeys(_FEATURE_COLUMNS, DOUBLE), trips=BIGINT
)
# At most 95 bins per feature, covering the range allowed by the default quality rules.
_HISTOGRAM_BIN_SQL = "greatest(-24, least(70, floor(10 * {})))"


def trip_segments(
    trips: DataFrame, segments: int = 5, tolerance: float = 0.019
) -> DataFrame:
    """Return the cluster centres in ascending order, with the number of trips assigned to each.

    Lloyd's algorithm iterates over all trips until each centre is within ``tolerance`` of its
    cluster mean. Centres are initialized from a histogram, so one or two iterations usually suffice.
    Fewer than ``segments`` centres are returned only if there are too few distinct trips.
    """
    features_df = trips.selectExpr(
        "ln(trip_distance)", "ln(minutes)", "ln(fare_amount)"
    ).toDF(*_FEATURE_COLUMNS)
    centres = _initialize_centres(features_df, segments)
    cluster_sizes: dict[int, int] = {}
    while centres:
        centres.sort()
        assigned_df = _with_nearest_centre(features_df, centres)
        stats_df = assigned_df.groupBy("nearest").agg(
            count("*"), F.max("gap"), *map(avg, _FEATURE_COLUMNS)
        )
        cluster_stats = sorted(stats_df.collect())
        cluster_sizes = {row[0]: row[1] for row in cluster_stats}
        means = [tuple(row[3:]) for row in cluster_stats]
        if len(cluster_sizes) < len(centres):
            centres = [centres[i] for i in cluster_sizes]
        elif len(centres) < segments and any(row[2] > 0 for row in cluster_stats):
            centres.append(
                tuple(
                    assigned_df.orderBy(desc("gap"), *_FEATURE_COLUMNS)
                    .select(*_FEATURE_COLUMNS)
                    .first()
                )
            )
        elif max(map(math.dist, centres, means)) > tolerance:
            centres = means
        else:
            break
    rows = [(i + 1, *centre, cluster_sizes[i]) for i, centre in enumerate(centres)]
    return create_local_dataframe(trips.sparkSession, rows, _SEGMENT_SCHEMA)


def _initialize_centres(features_df: DataFrame, segments: int) -> list[Centre]:
    """Run weighted k-means on histogram bins, seeded with equal-frequency groups by feature sum."""
    grouped = features_df.groupBy(
        *(expr(_HISTOGRAM_BIN_SQL.format(feature)) for feature in _FEATURE_COLUMNS)
    )
    histogram_df = grouped.agg(
        count("*").alias("trips"),
        *(avg(feature).alias(feature) for feature in _FEATURE_COLUMNS),
    )
    table = histogram_df.toArrow()
    bin_means = np.column_stack(
        [table[feature].to_numpy() for feature in _FEATURE_COLUMNS]
    )
    order = np.argsort(bin_means.sum(axis=1))
    bin_means, counts = bin_means[order], table["trips"].to_numpy()[order]
    labels = (counts.cumsum() - counts) * segments // max(counts.sum(), 1)
    centres = np.empty((0, len(_FEATURE_COLUMNS)))
    while len(bin_means):
        cluster_masks = [labels == label for label in np.unique(labels)]
        means = np.array(
            [np.average(bin_means[mask], 0, counts[mask]) for mask in cluster_masks]
        )
        if means.shape == centres.shape and np.allclose(means, centres):
            break
        centres = means
        labels = np.square(bin_means[:, None] - centres).sum(axis=2).argmin(axis=1)
    return [tuple(centre) for centre in centres.tolist()]


def _with_nearest_centre(
    features_df: DataFrame, centres: Sequence[Centre]
) -> DataFrame:
    """Add the ``nearest`` centre's index (lowest on ties) and its squared distance (``gap``)."""
    distance_exprs = (
        " + ".join(
            f"pow({feature} - {coord!r}d, 2)"
            for feature, coord in zip(_FEATURE_COLUMNS, centre, strict=True)
        )
        for centre in centres
    )
    return features_df.selectExpr(
        "*", f"array({', '.join(distance_exprs)}) AS gaps"
    ).selectExpr(
        *_FEATURE_COLUMNS,
        "array_min(gaps) AS gap",
        "array_position(gaps, array_min(gaps)) - 1 AS nearest",
    )
