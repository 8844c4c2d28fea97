"""Star schema construction and fact-to-dimension joins."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame

from farehouse.operators.constraints import ForeignKey
from farehouse.operators.dimensions import (
    build_code_dimensions,
    dim_fecha,
    dim_location,
)
from farehouse.operators.fact import fact_viajes
from farehouse.operators.rules import DEFAULT_RULES, QualityRules
from farehouse.period import DEFAULT_CUT_OFF, Period
from farehouse.runtime import broadcast_if_small

# Clean layer tables keyed by name, either stored or computed on the fly.
StarSchema = Mapping[str, DataFrame]


def build_dimensions(
    raw: DataFrame, period: Period, cut_off: datetime | None = DEFAULT_CUT_OFF
) -> dict[str, DataFrame]:
    """Build all five dimensions, keyed by table name."""
    return build_code_dimensions(raw.sparkSession) | {
        "dim_location": dim_location(raw),
        "dim_fecha": dim_fecha(raw, period, cut_off),
    }


def build_star(raw: DataFrame, rules: QualityRules = DEFAULT_RULES) -> StarSchema:
    """Build the clean layer as lazy views over raw rows, for reporting without writing tables."""
    dimensions = build_dimensions(raw, rules.period)
    return {
        "fact_viajes": fact_viajes(raw, dimensions["dim_fecha"], rules)
    } | dimensions


def get_foreign_keys(star: StarSchema) -> dict[str, ForeignKey]:
    """Return the fact table's six foreign keys by constraint name."""
    return {
        "fk_fecha": ForeignKey("fecha_id", star["dim_fecha"], "fecha_id"),
        "fk_vendor": ForeignKey("vendor_id", star["dim_vendor"], "vendor_id"),
        "fk_pickup": ForeignKey(
            "pickup_location_id", star["dim_location"], "location_id"
        ),
        "fk_dropoff": ForeignKey(
            "dropoff_location_id", star["dim_location"], "location_id"
        ),
        "fk_payment": ForeignKey("payment_id", star["dim_payment_type"], "payment_id"),
        "fk_ratecode": ForeignKey("ratecode_id", star["dim_ratecode"], "ratecode_id"),
    }


def star_join(fact: DataFrame, *dimensions: DataFrame) -> DataFrame:
    """Inner join fact rows or aggregates to each dimension on its first column, dropping orphans.

    No join hint is set: Spark broadcasts any dimension below the session's broadcast threshold.
    """
    for dimension in dimensions:
        fact = fact.join(dimension, dimension.columns[0])
    return fact


def join_location_roles(trips: DataFrame, locations: DataFrame) -> DataFrame:
    """Add the pickup and dropoff borough and zone, with nulls for unmatched locations."""
    lookup = broadcast_if_small(locations.select("location_id", "borough", "zone"))
    for role in ("pickup", "dropoff"):
        role_lookup = lookup.toDF(*(f"{role}_{column}" for column in lookup.columns))
        trips = trips.join(role_lookup, f"{role}_location_id", "left")
    return trips


def zones_to_locations(zones: DataFrame) -> DataFrame:
    """Map the published zone lookup to the location dimension's schema."""
    return zones.selectExpr("locationid AS location_id", "borough", "zone")
