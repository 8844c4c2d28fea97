"""Predefined queries that run the batch jobs on a data directory, each in a scratch warehouse."""

import threading
import uuid
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from farehouse import schemas
from farehouse.functions.numbers import sum_of_amounts
from farehouse.operators import dimensions, fact, history
from farehouse.operators.profile import (
    group_by_file_month,
    group_by_pickup_month,
    pickup_range_aggregates,
)
from farehouse.period import DEFAULT_PERIOD
from farehouse.plans import (
    clean_model,
    dimension_upkeep,
    load_log,
    publishing,
    reconciliation,
    redelivery,
    screening,
)
from farehouse.plans.load_options import LoadOptions
from farehouse.runtime import create_local_dataframe, new_scratch_path, run_concurrently
from farehouse.sources.datasets import (
    FEED_TO_RAW_NAMES,
    FEEDS,
    read_raw_trips,
    read_table,
    read_valid_trips,
)
from farehouse.sources.files import unsorted_writes
from farehouse.sources.tables import Table
from farehouse.sources.warehouse import Warehouse

# All scratch warehouses publish under the same names in the application's shared catalog.
_catalog_names_lock = threading.Lock()


def clean_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and validate the star schema, and return monthly row retention."""
    return _rebuild_and_get_retention(spark, data_dir, LoadOptions())


def clean_model_strict_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema with key constraints enforced and return monthly row retention."""
    return _rebuild_and_get_retention(spark, data_dir, LoadOptions(enforce_keys=True))


def clean_model_deduplicated_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the deduplicated star schema with no date cutoff and return monthly row retention."""
    return _rebuild_and_get_retention(
        spark, data_dir, LoadOptions(deduplicate=True, cut_off=None)
    )


def fact_viajes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the trip fact table and return its stored rows."""
    warehouse = Warehouse.scratch(spark)
    clean_model.load_fact(warehouse, read_raw_trips(spark, data_dir), DEFAULT_PERIOD)
    return warehouse.fact.read().select(schemas.FACT.names)


def dim_fecha(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension and return its stored rows."""
    dates = dimensions.dim_fecha(read_raw_trips(spark, data_dir))
    return _write_and_read_back(Warehouse.scratch(spark).dim_fecha, dates)


def dim_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the location dimension and return its stored rows."""
    locations = dimensions.dim_location(read_raw_trips(spark, data_dir))
    return _write_and_read_back(Warehouse.scratch(spark).dim_location, locations)


def code_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the three code dimensions and return usage counts per code, including unknown codes."""
    warehouse = Warehouse.scratch(spark)
    code_dims = dimensions.build_code_dimensions(spark)
    stored_dims = run_concurrently(
        spark,
        lambda name: _write_and_read_back(
            warehouse.table(f"clean.{name}"), code_dims[name]
        ),
        code_dims,
    )
    tables = dict(zip(code_dims, stored_dims, strict=True))
    return dimensions.count_code_usage(read_raw_trips(spark, data_dir), tables)


def repair_clean_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair a clean layer that has only the stored dates and locations, and return its counts."""
    warehouse = Warehouse.scratch(spark)
    _store_dates(warehouse, data_dir)
    _store_locations(warehouse, data_dir)
    return dimension_upkeep.repair_clean_model(
        warehouse, read_raw_trips(spark, data_dir)
    )


def dim_fecha_top_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert missing dates into the date dimension and return it with the new dates flagged."""
    warehouse = Warehouse.scratch(spark)
    _store_dates(warehouse, data_dir)
    dates = dimensions.get_pickup_dates(read_raw_trips(spark, data_dir))
    return dimension_upkeep.insert_missing_dates(warehouse, dates)


def insert_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert missing locations without updating existing rows, and return the dimension."""
    warehouse = Warehouse.scratch(spark)
    _store_locations(warehouse, data_dir)
    source_locations = dimensions.dim_location(read_raw_trips(spark, data_dir))
    dimension_upkeep.insert_missing(
        warehouse.dim_location, source_locations, ["location_id"]
    )
    return warehouse.dim_location.read()


def dim_location_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new IDs and zone names into the location dimension and return each row's outcome."""
    warehouse = Warehouse.scratch(spark)
    _store_locations(warehouse, data_dir)
    zones = read_table(spark, data_dir, "zone_lookup")
    return dimension_upkeep.upsert_locations(
        warehouse, read_raw_trips(spark, data_dir), zones
    )


def ingest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's source row count, or an error status if its file is missing."""
    feeds = (
        read_table(spark, data_dir, feed).select(*FEED_TO_RAW_NAMES) for feed in FEEDS
    )
    source_df = reduce(DataFrame.union, feeds).withColumnsRenamed(FEED_TO_RAW_NAMES)
    return load_log.ingest_report(source_df, DEFAULT_PERIOD)


def append_load_log(
    spark: SparkSession, data_dir: str, run_at: datetime = datetime(2025, 3, 1)
) -> DataFrame:
    """Append a load of the source files to the existing load log and return the full log."""
    warehouse = Warehouse.scratch(spark)
    warehouse.load_log.overwrite(read_table(spark, data_dir, "load_log"))
    load_log.append_load_log(warehouse, ingest_report(spark, data_dir), run_at)
    return warehouse.load_log.read()


def adopt_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate a trip table from the session catalog to the raw layer and return a monthly summary."""
    warehouse = Warehouse.scratch(spark)
    database = f"loaded_{uuid.uuid4().hex}"
    table_name = f"{database}.viajes_taxi_amarillo"
    spark.sql(f"CREATE SCHEMA {database} LOCATION '{new_scratch_path(spark)}'")
    writer = read_raw_trips(spark, data_dir).write.partitionBy(
        *schemas.FILE_MONTH_COLUMNS
    )
    with unsorted_writes(spark):
        writer.saveAsTable(table_name, "parquet", path=new_scratch_path(spark))
    warehouse.adopt_raw_trips(table_name)
    spark.sql(f"DROP SCHEMA {database}")
    by_month = group_by_file_month(warehouse.raw_trips.read())
    return by_month.agg(expr("count(*) AS filas"), *pickup_range_aggregates())


def raw_month_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply redelivered files to the raw table and return a monthly summary of the result."""
    warehouse = Warehouse.scratch(spark)
    warehouse.raw_trips.overwrite(read_raw_trips(spark, data_dir))
    redelivery.replace_raw_months(
        warehouse, read_table(spark, data_dir, "resent_trips")
    )
    monthly_summary = group_by_file_month(warehouse.raw_trips.read()).agg(
        expr("count(*) AS filas"),
        *pickup_range_aggregates(),
        sum_of_amounts("total_amount").alias("billed"),
    )
    return redelivery.get_applied_deliveries(warehouse).join(
        monthly_summary, ["anio", "mes"], "right"
    )


def fact_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the fact table, refresh it with redelivered files and return the changes per month."""
    warehouse = _create_loaded_warehouse(spark, data_dir)
    fact_before = warehouse.fact.read()
    redelivery.replace_raw_months(
        warehouse, read_table(spark, data_dir, "resent_trips")
    )
    reloaded_months = redelivery.refresh_fact(warehouse)

    months = create_local_dataframe(
        spark,
        [(str(month), month in reloaded_months) for month in DEFAULT_PERIOD],
        schemas.schema(periodo=schemas.TEXT, reloaded=schemas.BOOLEAN),
    )
    totals_before = fact_before.groupBy("periodo").agg(expr("count(*) AS old"))
    refreshed_by_month = warehouse.fact.read().groupBy("periodo")
    totals_after = refreshed_by_month.agg(
        expr("count(*) AS new"), expr("sum(total_amount) AS billed")
    )
    return (
        months.join(totals_before, "periodo", "left")
        .join(totals_after, "periodo", "left")
        .selectExpr(
            "periodo",
            "coalesce(old, 0) AS trips_before",
            "coalesce(new, 0) AS trips_after",
            "cast(coalesce(billed, 0) AS decimal(20,2)) AS revenue",
            "reloaded",
        )
    )


def validate_clean_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate a layer with only facts, dates and some locations; return row and orphan counts."""
    warehouse = Warehouse.scratch(spark)
    raw = read_raw_trips(spark, data_dir)
    dates = _write_and_read_back(warehouse.dim_fecha, dimensions.dim_fecha(raw))
    warehouse.fact.overwrite(fact.fact_viajes(raw, dates))
    _store_locations(warehouse, data_dir)
    reports = clean_model.validate_clean_model(warehouse, raw, DEFAULT_PERIOD)
    orphans = reports["orphans"].select("check_name", "orphans")
    return reports["table_counts"].union(orphans).toDF("check_name", "filas")


def fact_raw_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile a stale fact table against redelivered raw data and return monthly counts."""
    warehouse = _create_loaded_warehouse(spark, data_dir)
    redelivery.replace_raw_months(
        warehouse, read_table(spark, data_dir, "resent_trips")
    )
    return reconciliation.reconcile_fact(warehouse, DEFAULT_PERIOD)["reconciliation"]


def publish_warehouse_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish, load redelivered files, republish and return the row counts external readers see."""
    warehouse = _create_loaded_warehouse(spark, data_dir)
    with _catalog_names_lock:
        publishing.publish_tables(warehouse)
    redelivery.replace_raw_months(
        warehouse, read_table(spark, data_dir, "resent_trips")
    )
    redelivery.refresh_fact(warehouse)
    warehouse.expire()

    def count_published_rows(table: Table, pickup_col: str) -> DataFrame:
        catalog_df = spark.table(table.name).selectExpr(pickup_col, "true AS by_name")
        parquet_df = spark.read.parquet(publishing.published_folder(table))
        counts = group_by_pickup_month(
            catalog_df.union(parquet_df.selectExpr(pickup_col, "false")), pickup_col
        ).agg(
            expr("count_if(by_name) AS filas_sql"),
            expr("count_if(NOT by_name) AS filas_files"),
        )
        return counts.select(lit(table.name).alias("tabla"), "*")

    with _catalog_names_lock:
        publishing.publish_tables(warehouse)
        raw_counts = count_published_rows(warehouse.raw_trips, schemas.PICKUP)
        return raw_counts.union(count_published_rows(warehouse.fact, "pickup_datetime"))


def dim_location_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the SCD Type 2 history of location names and return each version with its trip count."""
    editions = read_table(spark, data_dir, "zone_editions")
    versions = dimension_upkeep.add_zone_editions(Warehouse.scratch(spark), editions)
    return history.count_trips_per_version(read_valid_trips(spark, data_dir), versions)


def quarantine_rejected_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split raw rows by the quality rules and return the rejected rows with their reasons."""
    rejected = screening.screen_trips(
        Warehouse.scratch(spark), read_raw_trips(spark, data_dir)
    )
    return rejected.select(
        *schemas.FILE_MONTH_COLUMNS,
        "vendorid",
        schemas.PICKUP,
        schemas.DROPOFF,
        "pulocationid",
        "dolocationid",
        "passenger_count",
        "trip_distance",
        "fare_amount",
        "total_amount",
        "reasons",
    )


def _rebuild_and_get_retention(
    spark: SparkSession, data_dir: str, options: LoadOptions
) -> DataFrame:
    raw = read_raw_trips(spark, data_dir)
    return clean_model.rebuild_clean_model(Warehouse.scratch(spark), options, raw)[
        "retention"
    ]


def _create_loaded_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    raw = _write_and_read_back(warehouse.raw_trips, read_raw_trips(spark, data_dir))
    clean_model.load_fact(warehouse, raw, DEFAULT_PERIOD)
    return warehouse


def _write_and_read_back(table: Table, df: DataFrame) -> DataFrame:
    table.overwrite(df)
    return table.read()


def _store_dates(warehouse: Warehouse, data_dir: str) -> None:
    date_keys = read_table(warehouse.spark, data_dir, "stored_dates")
    warehouse.dim_fecha.overwrite(dimensions.add_date_attributes(date_keys))


def _store_locations(warehouse: Warehouse, data_dir: str) -> None:
    warehouse.dim_location.overwrite(
        read_table(warehouse.spark, data_dir, "stored_locations")
    )
