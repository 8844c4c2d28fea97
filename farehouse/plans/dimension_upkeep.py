"""Idempotent maintenance of the dimension tables. Existing keys never change."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from farehouse.operators.conform import align_to_schema
from farehouse.operators.dimensions import (
    build_code_dimensions,
    dim_location,
    merge_locations,
    build_missing_date_rows,
    find_missing_members,
    get_pickup_dates,
)
from farehouse.operators.history import (
    ENTRY_COLUMNS,
    build_location_versions,
    get_latest_entries,
)
from farehouse.operators.profile import profile_raw_trips, table_counts
from farehouse.operators.star import StarSchema
from farehouse.period import DEFAULT_CUT_OFF, DEFAULT_PERIOD, Period
from farehouse.runtime import materialize, run_concurrently
from farehouse.schemas import CLEAN_LAYER, DIM_FECHA, DIM_LOCATION
from farehouse.sources.tables import Table
from farehouse.sources.warehouse import Warehouse

ZONE_EDITIONS_TABLE = "raw.zone_editions"
LOCATION_HISTORY_TABLE = "clean.dim_location_history"


def read_star(warehouse: Warehouse) -> StarSchema:
    """Read the six clean layer tables."""
    return {name: warehouse.table(f"clean.{name}").read() for name in CLEAN_LAYER}


def insert_missing(table: Table, incoming: DataFrame, keys: Sequence[str]) -> None:
    """Append one row per incoming key not already in the table, creating the table if needed."""
    table.create(incoming.schema)
    existing = table.read()
    table.append(
        align_to_schema(find_missing_members(existing, incoming, keys), existing.schema)
    )


def insert_missing_dates(warehouse: Warehouse, dates: DataFrame) -> DataFrame:
    """Insert missing dates into ``dim_fecha`` and return the dimension with an ``is_new`` flag."""
    table = warehouse.dim_fecha
    table.create(DIM_FECHA)
    existing = table.read()
    load = table.stage(build_missing_date_rows(existing, dates))
    table.publish(load)
    return existing.selectExpr("*", "false AS is_new").union(
        load.read().selectExpr("*", "true")
    )


def insert_missing_dimension_members(
    warehouse: Warehouse, raw: DataFrame, dates: DataFrame | None = None
) -> None:
    """Create clean tables as needed, then insert missing codes, locations and any given dates."""
    warehouse.finish_rebuild()
    members = build_code_dimensions(warehouse.spark) | {
        "dim_location": dim_location(raw)
    }

    def create_or_update_table(name: str) -> None:
        table = warehouse.table(f"clean.{name}")
        if name in members:
            insert_missing(table, members[name], members[name].columns[:1])
        elif name == "dim_fecha" and dates is not None:
            insert_missing_dates(warehouse, dates)
        else:
            table.create(CLEAN_LAYER[name])

    list(run_concurrently(warehouse.spark, create_or_update_table, CLEAN_LAYER))


def repair_clean_model(
    warehouse: Warehouse,
    raw: DataFrame,
    period: Period = DEFAULT_PERIOD,
    cut_off: datetime | None = DEFAULT_CUT_OFF,
) -> DataFrame:
    """Repair a partially built clean layer without loading facts. Returns row counts per table."""
    raw_profile = materialize(profile_raw_trips(raw))
    insert_missing_dimension_members(
        warehouse, raw_profile, get_pickup_dates(raw_profile, period, cut_off)
    )
    return table_counts(read_star(warehouse))


def upsert_locations(
    warehouse: Warehouse, raw: DataFrame, zones: DataFrame
) -> DataFrame:
    """Upsert new IDs and published names into ``dim_location``. Returns each row's ``outcome``."""
    warehouse.finish_rebuild()
    table = warehouse.dim_location
    table.create(DIM_LOCATION)
    merged = materialize(merge_locations(table.read(), raw, zones))
    table.overwrite(merged.drop("outcome"))
    return merged


def add_zone_editions(warehouse: Warehouse, editions: DataFrame) -> DataFrame:
    """Merge zone lookup editions into the location name history and return the updated history.

    A late-arriving edition can split or merge existing versions, so all editions are retained and
    the history is recomputed. Duplicate and late editions give the same result as one full load.
    """
    editions_table = warehouse.table(ZONE_EDITIONS_TABLE)
    entries = editions.select(*ENTRY_COLUMNS)
    editions_table.overwrite(
        get_latest_entries(
            entries.union(editions_table.read()) if editions_table.exists() else entries
        )
    )
    history_table = warehouse.table(LOCATION_HISTORY_TABLE)
    history_table.overwrite(build_location_versions(editions_table.read()))
    return history_table.read()
