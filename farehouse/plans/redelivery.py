"""Apply redelivered monthly files incrementally, without a full reload."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from farehouse.functions.times import month_start
from farehouse.operators.conform import conform_trips
from farehouse.operators.dimensions import dim_location
from farehouse.operators.duplicates import get_latest_deliveries, filter_by_deliveries
from farehouse.operators.rules import filter_months
from farehouse.period import Month
from farehouse.plans.clean_model import load_fact
from farehouse.plans.dimension_upkeep import insert_missing
from farehouse.plans.ingestion import read_stored_raw_trips
from farehouse.plans.load_log import append_load_log, resolve_run_time
from farehouse.plans.load_options import (
    LoadOptions,
    resolve_load_options,
    read_stored_options,
)
from farehouse.runtime import create_local_dataframe
from farehouse.schemas import BIGINT, INT, PICKUP, TIMESTAMP_NTZ, schema
from farehouse.sources.tables import Table
from farehouse.sources.warehouse import Warehouse


def get_delivery_timestamps(table: Table) -> dict[Month, datetime]:
    """Return the timestamp of the applied delivery for each redelivered file month of a table."""
    entries = table.notes().get("deliveries", [])
    return {
        Month(year, month): datetime.fromisoformat(ts) for year, month, ts in entries
    }


def build_delivery_metadata(timestamps: dict[Month, datetime]) -> dict:
    """Build the table metadata that :func:`get_delivery_timestamps` reads."""
    return {
        "deliveries": [[*month, ts.isoformat()] for month, ts in timestamps.items()]
    }


def get_applied_deliveries(warehouse: Warehouse) -> DataFrame:
    """Return ``anio``, ``mes`` and ``delivered_at`` for raw months loaded from a redelivered file."""
    rows = [
        (*month, ts)
        for month, ts in get_delivery_timestamps(warehouse.raw_trips).items()
    ]
    return create_local_dataframe(
        warehouse.spark, rows, schema(anio=INT, mes=INT, delivered_at=TIMESTAMP_NTZ)
    )


def replace_raw_months(
    warehouse: Warehouse, deliveries: DataFrame, run_at: datetime | None = None
) -> list[Month]:
    """Overwrite or add each file month from its latest delivery and return the months written.

    The table metadata tracks each month's applied delivery, so one that is not newer is a no-op,
    regardless of arrival order. It also records the fact table's pickup months that gain or lose
    rows, so :func:`refresh_fact` can find them even if this process stops here.
    """
    table = warehouse.raw_trips
    _log_replaced_months(warehouse)
    applied = get_delivery_timestamps(table)
    # Safe to collect: one row per redelivered month.
    latest_deliveries = get_latest_deliveries(deliveries)
    pending = {
        Month(*row[:2]): row
        for row in latest_deliveries.collect()
        if row.delivered_at > applied.get(Month(*row[:2]), datetime.min)
    }
    if not pending:
        return []

    pending_df = create_local_dataframe(
        warehouse.spark, pending.values(), latest_deliveries.schema
    )
    incoming_df = filter_by_deliveries(deliveries, broadcast(pending_df))
    load = table.stage(conform_trips(incoming_df, table.schema()))
    period = read_stored_options(warehouse).rules.period
    affected_df = filter_months(table.read(pending).union(load.read()), period)
    affected_months = {
        f"{day:%Y-%m}"
        for (day,) in affected_df.select(month_start(PICKUP)).distinct().collect()
    }
    applied |= {month: row.delivered_at for month, row in pending.items()}
    row_counts = [[*month, row.filas] for month, row in pending.items()]
    recovery_metadata = {
        "stale_months": sorted(
            affected_months.union(table.notes().get("stale_months", []))
        ),
        "unlogged": {
            "run_at": resolve_run_time(run_at).isoformat(),
            "months": row_counts,
        },
    }
    table.publish(
        load,
        replacing=pending,
        notes=build_delivery_metadata(applied) | recovery_metadata,
    )
    _log_replaced_months(warehouse)
    return sorted(pending)


def refresh_fact(
    warehouse: Warehouse, options: LoadOptions | None = None
) -> list[Month]:
    """Reload only the fact months affected by redelivered files and return those months.

    The reload uses the options the fact table was built with. Conflicting ``options`` are rejected.
    """
    warehouse.finish_rebuild()
    table, options = warehouse.raw_trips, resolve_load_options(warehouse, options)
    stale_months = [
        Month.parse(label) for label in table.notes().get("stale_months", [])
    ]
    months_to_reload = [
        month for month in stale_months if month in options.rules.period
    ]
    redelivered_df = table.read(get_delivery_timestamps(table))
    insert_missing(
        warehouse.dim_location, dim_location(redelivered_df), ["location_id"]
    )
    load_fact(warehouse, read_stored_raw_trips(warehouse), months_to_reload, options)
    table.publish(
        notes={
            "stale_months": [
                str(month) for month in stale_months if month not in months_to_reload
            ]
        }
    )
    return months_to_reload


def _log_replaced_months(warehouse: Warehouse) -> None:
    """Log the months replaced by this run, or by an earlier run that crashed after publishing."""
    if unlogged := warehouse.raw_trips.notes().get("unlogged"):
        counts_schema = schema(anio=INT, mes=INT, filas=BIGINT)
        monthly_counts = create_local_dataframe(
            warehouse.spark, unlogged["months"], counts_schema
        )
        run_at = datetime.fromisoformat(unlogged["run_at"])
        append_load_log(
            warehouse, monthly_counts.selectExpr("*", "'OK' AS estado"), run_at
        )
        warehouse.raw_trips.publish(notes={"unlogged": None})
