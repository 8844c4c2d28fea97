"""Build the five star schema dimensions and extend them while preserving existing keys."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructType

from farehouse import schemas
from farehouse.functions.numbers import code
from farehouse.functions.times import date_parts, is_weekend, weekday
from farehouse.operators.conform import align_to_schema
from farehouse.operators.ordering import assign_calendar_keys
from farehouse.operators.rules import filter_period
from farehouse.period import DEFAULT_CUT_OFF, DEFAULT_PERIOD, Period
from farehouse.runtime import create_local_dataframe

# Labels for the known codes, indexed from 0. Code 0 is also the default for a missing code.
VENDORS = ("Desconocido", "Creative Mobile Technologies", "VeriFone Inc")
PAYMENT_TYPES = (
    "No especificado",
    "Tarjeta de crédito",
    "Efectivo",
    "Sin cargo",
    "Disputa",
    "Desconocido",
    "Viaje cancelado",
)
RATE_CODES = (
    "No especificado",
    "Tarifa estándar NYC",
    "JFK",
    "Newark",
    "Nassau o Westchester",
    "Tarifa negociada",
    "Viaje grupal",
)

# Raw source column for each code dimension.
CODE_COLUMNS = {
    "dim_vendor": "vendorid",
    "dim_payment_type": "payment_type",
    "dim_ratecode": "ratecodeid",
}


def _build_code_dimension(
    spark: SparkSession, labels: Sequence[str], schema: StructType
) -> DataFrame:
    return create_local_dataframe(spark, enumerate(labels), schema).coalesce(1)


def dim_vendor(spark: SparkSession) -> DataFrame:
    """Build the taximeter vendor dimension."""
    return _build_code_dimension(spark, VENDORS, schemas.DIM_VENDOR)


def dim_payment_type(spark: SparkSession) -> DataFrame:
    """Build the payment type dimension."""
    return _build_code_dimension(spark, PAYMENT_TYPES, schemas.DIM_PAYMENT_TYPE)


def dim_ratecode(spark: SparkSession) -> DataFrame:
    """Build the rate code dimension."""
    return _build_code_dimension(spark, RATE_CODES, schemas.DIM_RATECODE)


def build_code_dimensions(spark: SparkSession) -> dict[str, DataFrame]:
    """Build the three static dimensions, keyed by table name."""
    return {
        "dim_vendor": dim_vendor(spark),
        "dim_payment_type": dim_payment_type(spark),
        "dim_ratecode": dim_ratecode(spark),
    }


def count_code_usage(raw: DataFrame, dimensions: dict[str, DataFrame]) -> DataFrame:
    """Count raw rows per code. Unused codes get a count of 0; unknown codes get a null label."""
    codes_df = raw.select(
        *(code(CODE_COLUMNS[name]).alias(name) for name in dimensions)
    )
    usage_df = (
        codes_df.groupBy(*dimensions)
        .count()
        .unpivot("count", list(dimensions), "tabla", "code")
        .filter("code IS NOT NULL")
        .selectExpr("tabla", "code", "string(NULL) AS label", "count")
    )
    for name, dim_df in dimensions.items():
        usage_df = usage_df.union(dim_df.select(lit(name), "*", lit(0)))
    return usage_df.groupBy("tabla", "code").agg(
        expr("max(label) AS label"), expr("sum(count) AS trips")
    )


def dim_location(raw: DataFrame) -> DataFrame:
    """Build the location dimension, without names, from all raw pickups and dropoffs."""
    location_ids_df = raw.selectExpr(
        "explode(array(pulocationid, dolocationid)) AS location_id"
    )
    return align_to_schema(location_ids_df.dropna().distinct(), schemas.DIM_LOCATION)


def get_pickup_dates(
    raw: DataFrame,
    period: Period = DEFAULT_PERIOD,
    cut_off: datetime | None = DEFAULT_CUT_OFF,
) -> DataFrame:
    """Return distinct pickup dates within the period and cut-off, regardless of trip validity."""
    in_period_df = filter_period(raw, period, cut_off=cut_off)
    return in_period_df.selectExpr(f"date({schemas.PICKUP}) AS fecha").distinct()


def add_date_attributes(keys_df: DataFrame) -> DataFrame:
    """Build date dimension rows from ``fecha_id`` and ``fecha``."""
    return keys_df.select("fecha_id", "fecha").withColumns(
        date_parts("fecha")
        | {"dia_semana": weekday("fecha"), "es_finde": is_weekend("fecha")}
    )


def dim_fecha(
    raw: DataFrame,
    period: Period = DEFAULT_PERIOD,
    cut_off: datetime | None = DEFAULT_CUT_OFF,
) -> DataFrame:
    """Build the date dimension from :func:`get_pickup_dates`.

    Keys start at 1 and follow date order. Dates with no trips are omitted.
    """
    keys_df = assign_calendar_keys(get_pickup_dates(raw, period, cut_off), "fecha_id")
    return align_to_schema(add_date_attributes(keys_df), schemas.DIM_FECHA)


def find_missing_members(
    stored_df: DataFrame, incoming_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return one incoming row for each key that is missing from ``stored_df``."""
    return incoming_df.dropDuplicates(list(keys)).join(
        stored_df, list(keys), "left_anti"
    )


def build_missing_date_rows(stored_df: DataFrame, dates_df: DataFrame) -> DataFrame:
    """Build dimension rows for new dates, with keys starting after the highest stored key."""
    keys_df = assign_calendar_keys(
        find_missing_members(stored_df, dates_df, ["fecha"]), "fecha_id", stored_df
    )
    return align_to_schema(add_date_attributes(keys_df), stored_df.schema)


def merge_locations(
    stored_df: DataFrame, raw: DataFrame, zones_df: DataFrame
) -> DataFrame:
    """Upsert locations: add new ones from the raw trips and update names from the zone lookup.

    Names missing from the lookup keep their stored values. ``outcome`` marks each row as
    ``inserted``, ``updated`` or ``unchanged``.
    """
    new_df = find_missing_members(stored_df, dim_location(raw), ["location_id"])
    locations_df = stored_df.withColumn("is_new", lit(False)).unionByName(
        new_df.withColumn("is_new", lit(True)), allowMissingColumns=True
    )
    lookup_df = zones_df.selectExpr(
        "locationid AS location_id", "borough AS listed_borough", "zone AS listed_zone"
    )
    borough = "coalesce(listed_borough, borough)"
    zone = "coalesce(listed_zone, zone)"
    outcome = (
        f"CASE WHEN is_new THEN 'inserted' WHEN {borough} <=> borough AND {zone} <=> zone"
        " THEN 'unchanged' ELSE 'updated' END"
    )
    return (
        locations_df.join(lookup_df, "location_id", "left")
        .withColumns(
            {"borough": expr(borough), "zone": expr(zone), "outcome": expr(outcome)}
        )
        .select(*stored_df.columns, "outcome")
    )
