"""Build location name history (SCD Type 2) from dated editions of the zone lookup.

Each edition is a full snapshot, effective from its date until the next edition.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    lag,
    lead,
    lit,
    max_by,
    struct,
    when,
)

from farehouse.runtime import broadcast_if_small

ENTRY_COLUMNS = ("edition_date", "locationid", "entry_id", "borough", "zone")
VERSION_COLUMNS = (
    "location_id",
    "version",
    "borough",
    "zone",
    "valid_from",
    "valid_to",
)


def get_latest_entries(editions_df: DataFrame) -> DataFrame:
    """Return the latest entry for each edition and location."""
    latest = F.max(struct(*ENTRY_COLUMNS[2:])).alias("latest")
    return (
        editions_df.groupBy(*ENTRY_COLUMNS[:2])
        .agg(latest)
        .select(*ENTRY_COLUMNS[:2], "latest.*")
    )


def build_location_versions(entries_df: DataFrame) -> DataFrame:
    """Collapse consecutive editions with the same borough and zone into one version of a location.

    Versions are numbered from 1. ``valid_to`` is the date of the first edition after the version,
    or null if there is none. Name comparison is exact and null-safe.
    """
    # One row per edition date, so small enough for a single-partition window and a broadcast.
    edition_dates_df = entries_df.select("edition_date").distinct()
    intervals_df = edition_dates_df.withColumn(
        "until",
        lead("edition_date").over(Window.partitionBy(lit(0)).orderBy("edition_date")),
    )
    window = Window.partitionBy("locationid").orderBy("edition_date")
    attributes = struct("borough", "zone")
    is_same_version = (lag("until").over(window) == col("edition_date")) & (
        lag(attributes).over(window) == attributes
    )
    return (
        entries_df.join(broadcast(intervals_df), "edition_date")
        .withColumn("begins", when(is_same_version, 0).otherwise(1))
        .withColumn("version", F.sum("begins").over(window).cast("int"))
        .groupBy("locationid", "version", "borough", "zone")
        .agg(F.min("edition_date"), max_by("until", "edition_date"))
        .toDF(*VERSION_COLUMNS)
    )


def join_locations_as_of(trips_df: DataFrame, versions_df: DataFrame) -> DataFrame:
    """Add each location's version, borough and zone as of the trip's pickup or dropoff date.

    A location's versions never overlap, so the joins do not duplicate trips. Unmatched locations
    get version 0 and null names.
    """
    versions_df = broadcast_if_small(versions_df.select(*VERSION_COLUMNS))
    for role in ("pickup", "dropoff"):
        aliases = (f"{role}_{column}" for column in VERSION_COLUMNS[1:4])
        day = f"date({role}_datetime)"
        join_condition = f"{role}_location_id = _id AND {day} >= _from AND ({day} < _to OR _to IS NULL)"
        trips_df = (
            trips_df.join(
                versions_df.toDF("_id", *aliases, "_from", "_to"),
                expr(join_condition),
                "left",
            )
            .drop("_id", "_from", "_to")
            .fillna(0, [f"{role}_version"])
        )
    return trips_df


def count_trips_per_version(trips_df: DataFrame, versions_df: DataFrame) -> DataFrame:
    """Count ``pickups`` and ``dropoffs`` for every version, with unmatched ones under version 0."""
    endpoints_df = join_locations_as_of(trips_df, versions_df).selectExpr(
        "stack(2, pickup_location_id, pickup_version, true, dropoff_location_id, dropoff_version,"
        " false) AS (location_id, version, is_pickup)"
    )
    counts_df = endpoints_df.groupBy("location_id", "version").agg(
        expr("count_if(is_pickup) AS pickups"),
        expr("count_if(NOT is_pickup) AS dropoffs"),
    )
    usage_df = versions_df.join(counts_df, ["location_id", "version"], "full")
    return usage_df.fillna(0, ["pickups", "dropoffs"])
