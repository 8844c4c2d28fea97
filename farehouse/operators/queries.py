"""Predefined queries that each apply one operator to the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from farehouse import schemas
from farehouse.functions.labels import month_label
from farehouse.operators import (
    conform,
    dimensions,
    duplicates,
    fact,
    impute,
    ordering,
    profile,
    reports,
    rules,
    star,
)
from farehouse.period import DEFAULT_PERIOD
from farehouse.schemas import DROPOFF, PICKUP
from farehouse.sources.datasets import (
    FEEDS,
    read_passengers,
    read_raw_trips,
    read_table,
    read_valid_trips,
)

_FILE_MONTH_NAMES = {"_anio": "anio", "_mes": "mes"}


def assign_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive surrogate keys to raw rows in chronological order."""
    order = [PICKUP, DROPOFF, "vendorid", "pulocationid", "dolocationid"]
    raw_df = read_raw_trips(spark, data_dir).select(order)
    return ordering.assign_surrogate_keys(raw_df, "row_id", order)


def drop_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate trips, adding each record's earliest file month and occurrence count."""
    return duplicates.drop_duplicate_rows(read_raw_trips(spark, data_dir))


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values in five raw measures with each column's exact median."""
    measures = [
        "passenger_count",
        "trip_distance",
        "fare_amount",
        "tip_amount",
        "total_amount",
    ]
    raw_df = read_raw_trips(spark, data_dir).select(PICKUP, "pulocationid", *measures)
    return impute.impute_median(raw_df, measures)


def impute_distance_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw rows without a positive distance, imputed with their route's median."""
    imputed_df = impute.impute_distance_by_route(read_raw_trips(spark, data_dir))
    return imputed_df.select(
        PICKUP, "pulocationid", "dolocationid", "filled_distance", "basis"
    )


def raw_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw table's row count, pickup range and key column null counts."""
    return profile.raw_summary(read_raw_trips(spark, data_dir))


def raw_monthly_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw rows per pickup month."""
    return profile.raw_monthly_distribution(read_raw_trips(spark, data_dir))


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the data type and completeness of each trip column per monthly file."""
    profile_df = profile.table_profile(
        read_raw_trips(spark, data_dir), schemas.FILE_MONTH_COLUMNS
    )
    return profile_df.withColumnsRenamed(_FILE_MONTH_NAMES)


def preview_monthly_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five earliest rows of each monthly file."""
    order = [PICKUP, DROPOFF, "pulocationid", "dolocationid", "total_amount"]
    preview_df = ordering.preview_groups(
        _read_raw_without_nans(spark, data_dir), schemas.FILE_MONTH_COLUMNS, order
    )
    return preview_df.select(
        *schemas.FILE_MONTH_COLUMNS, "place", *order
    ).withColumnsRenamed(_FILE_MONTH_NAMES)


def fact_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fact metrics: time range, trip count, revenue, and mean total, duration and distance."""
    raw_df = read_raw_trips(spark, data_dir)
    return reports.fact_metrics(
        fact.summarize_unloaded_fact(raw_df, dimensions.dim_fecha(raw_df))
    )


def orphan_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fact rows whose date, vendor or payment type is missing from its dimension."""
    return reports.orphan_counts(*_build_summary_and_dimensions(spark, data_dir))


def clean_monthly_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fact rows per month."""
    return reports.clean_monthly_distribution(
        *_build_summary_and_dimensions(spark, data_dir)
    )


def vendor_monthly_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trip count and mean total amount for the first twelve (month, vendor) pairs."""
    return reports.vendor_monthly_fares(*_build_summary_and_dimensions(spark, data_dir))


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid trips per month that would violate a foreign key or amount range constraint."""
    stored_dimensions = dimensions.build_code_dimensions(spark) | {
        "dim_fecha": read_table(spark, data_dir, "stored_dates"),
        "dim_location": read_table(spark, data_dir, "stored_locations"),
    }
    return reports.check_constraints(read_raw_trips(spark, data_dir), stored_dimensions)


def align_to_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align the latest feed to the first feed's schema."""
    latest_df = conform.coerce_timestamps(read_table(spark, data_dir, FEEDS[-1]))
    return conform.align_to_schema(
        latest_df, read_table(spark, data_dir, FEEDS[0]).schema
    )


def coerce_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest feed's timestamp strings alongside their parsed values."""
    strings_df = read_table(spark, data_dir, FEEDS[-1]).selectExpr(
        f"{PICKUP} AS pickup_text", PICKUP, f"{DROPOFF} AS dropoff_text", DROPOFF
    )
    return conform.coerce_timestamps(strings_df)


def concat_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all three feeds, keeping every column that appears in any of them."""
    return conform.concat_batches([read_table(spark, data_dir, feed) for feed in FEEDS])


def filter_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw rows picked up in the period, labeled by pickup month regardless of source file."""
    in_period_df = rules.filter_months(
        _read_raw_without_nans(spark, data_dir), DEFAULT_PERIOD
    )
    return in_period_df.withColumn("periodo", month_label(PICKUP))


def filter_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows used to build the date dimension."""
    return rules.filter_period(_read_raw_without_nans(spark, data_dir), DEFAULT_PERIOD)


def filter_valid_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows that pass every quality rule."""
    return conform.nans_to_nulls(
        rules.filter_valid_trips(read_raw_trips(spark, data_dir))
    )


def conform_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dimension keys and integer passenger count for each raw row."""
    keyed_df = fact.conform_keys(read_raw_trips(spark, data_dir))
    return keyed_df.select(
        "vendor_id",
        *schemas.ROUTE_COLUMNS,
        "payment_id",
        "ratecode_id",
        "passenger_count",
    )


def conform_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round raw measures to two decimal places, with null for missing or overflowing values."""
    rounded_df = fact.conform_measures(read_raw_trips(spark, data_dir))
    return rounded_df.select(*schemas.MEASURE_COLUMNS, "duracion_minutos")


def lookup_date_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each raw pickup's key in the stored date dimension, dropping unmatched rows."""
    stored_df = read_table(spark, data_dir, "stored_dates")
    keyed_df = fact.lookup_date_key(
        read_raw_trips(spark, data_dir), stored_df, DEFAULT_PERIOD
    )
    return keyed_df.select(PICKUP, "fecha_id", "periodo")


def star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich fact rows with vendor, payment type and rate code names and the weekend flag."""
    tables = star.build_star(read_raw_trips(spark, data_dir))
    dim_names = ("dim_fecha", "dim_vendor", "dim_payment_type", "dim_ratecode")
    return star.star_join(
        tables["fact_viajes"], *(tables[name] for name in dim_names)
    ).select(
        "pickup_datetime",
        "es_finde",
        "vendor_nombre",
        "payment_nombre",
        "ratecode_descripcion",
        "total_amount",
    )


def join_location_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich valid trips with pickup and dropoff names from the stored location dimension."""
    stored_df = read_table(spark, data_dir, "stored_locations")
    enriched_df = star.join_location_roles(read_valid_trips(spark, data_dir), stored_df)
    location_columns = [
        f"{role}_{column}"
        for role in ("pickup", "dropoff")
        for column in stored_df.columns
    ]
    return enriched_df.select("pickup_datetime", *location_columns)


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """The number of raw rows."""
    return profile.row_count(read_raw_trips(spark, data_dir))


def key_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw row count and null counts for pickup, dropoff, distance and total amount."""
    return profile.key_null_counts(read_raw_trips(spark, data_dir))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing values in each column of the raw table."""
    return profile.null_profile(read_raw_trips(spark, data_dir))


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each of the six star schema tables."""
    return profile.table_counts(star.build_star(read_raw_trips(spark, data_dir)))


def monthly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the fact load and report how many raw rows it would retain per month."""
    raw_df = read_raw_trips(spark, data_dir)
    dates_df = dimensions.dim_fecha(raw_df)
    errors = reports.describe_violations(
        fact.find_out_of_range_months(raw_df, dates_df)
    )
    summary_df = fact.summarize_fact(fact.build_fact_rows(raw_df, dates_df))
    return reports.monthly_retention(
        profile.profile_raw_trips(raw_df), summary_df, DEFAULT_PERIOD, errors
    )


def order_and_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 rows with the lowest total amounts (the largest refunds)."""
    order = ["total_amount", PICKUP, DROPOFF, "vendorid"]
    return ordering.order_and_limit(
        _read_raw_without_nans(spark, data_dir).select(order), order, 100
    )


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five earliest raw rows."""
    raw_df = _read_raw_without_nans(spark, data_dir)
    return ordering.preview(raw_df, order=[PICKUP, *raw_df.drop(PICKUP).columns])


def select_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the six numeric passenger columns, keeping rows with missing values."""
    return conform.select_columns(
        read_passengers(spark, data_dir), schemas.PASSENGER_NUMERIC_COLUMNS
    )


def union_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct routes across the loaded and re-sent files."""
    loaded_df, resent_df = (
        read_table(spark, data_dir, name).select("pulocationid", "dolocationid")
        for name in ("raw_trips", "resent_trips")
    )
    return duplicates.union_distinct(loaded_df, resent_df)


def _read_raw_without_nans(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform.nans_to_nulls(read_raw_trips(spark, data_dir))


def _build_summary_and_dimensions(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, star.StarSchema]:
    raw_df = read_raw_trips(spark, data_dir)
    tables = star.build_dimensions(raw_df, DEFAULT_PERIOD)
    return fact.summarize_unloaded_fact(raw_df, tables["dim_fecha"]), tables
