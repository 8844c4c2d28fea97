"""Streaming jobs that ingest incoming trips into warehouse tables."""

from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast
from pyspark.sql.streaming import StreamingQuery

from farehouse import schemas
from farehouse.operators.conform import (
    align_to_schema,
    conform_trips,
    with_missing_columns,
)
from farehouse.operators.duplicates import get_latest_deliveries, filter_by_deliveries
from farehouse.operators.rules import (
    DEFAULT_RULES,
    QualityRules,
    filter_valid_trips,
    rejected_trips,
)
from farehouse.period import Month
from farehouse.plans.redelivery import build_delivery_metadata, get_delivery_timestamps
from farehouse.runtime import create_local_dataframe, run_concurrently
from farehouse.sources.warehouse import Warehouse
from farehouse.streaming.batches import (
    Batch,
    get_or_create_monthly_table,
    stage_by_month,
    stage_new_rows,
    start_stream,
)

ACCEPTED_TABLE = "live.accepted_trips"
QUARANTINE_TABLE = "live.rejected_trips"
DISTINCT_TRIPS_TABLE = "live.distinct_trips"
LATEST_DELIVERIES_TABLE = "live.latest_deliveries"

LOCATION_ACTIVITY_SCHEMA = schemas.schema(
    **schemas.get_column_types(schemas.DIM_LOCATION),
    pickups=schemas.BIGINT,
    dropoffs=schemas.BIGINT,
    first_seen=schemas.TIMESTAMP_NTZ,
    last_seen=schemas.TIMESTAMP_NTZ,
)


def with_month_from_file_name(df: DataFrame) -> DataFrame:
    """Add ``_anio`` and ``_mes`` from the last ``YYYY-MM`` in each row's source file path."""
    expr = r"int(regexp_extract(_metadata.file_path, r'.*(?<![^_/])(\d{{4}})-(\d\d)(?![^./])', {}))"
    return df.withColumns(
        {"_anio": F.expr(expr.format(1)), "_mes": F.expr(expr.format(2))}
    )


def ingest_arrivals(
    warehouse: Warehouse, layouts: Sequence[DataFrame], every: str | None = None
) -> StreamingQuery:
    """Append to the raw table from one stream per file layout, each with ``_anio`` and ``_mes``."""
    table = warehouse.raw_trips
    table.create(schemas.RAW)
    stream_df = reduce(
        DataFrame.union, (conform_trips(df, table.schema()) for df in layouts)
    )

    def process_batch(batch: Batch) -> None:
        if batch.is_new_to(table):
            batch.publish(table, table.stage(batch.rows))

    return start_stream(warehouse, "raw_ingestion", stream_df, process_batch, every)


def screen_arrivals(
    warehouse: Warehouse,
    raw: DataFrame,
    rules: QualityRules = DEFAULT_RULES,
    every: str | None = None,
) -> StreamingQuery:
    """Route incoming rows to the accepted or quarantine table, partitioned by pickup month."""
    stream_df = align_to_schema(raw, schemas.RAW)
    filters = {ACCEPTED_TABLE: filter_valid_trips, QUARANTINE_TABLE: rejected_trips}
    tables = {
        name: get_or_create_monthly_table(
            warehouse, name, filters[name](stream_df, rules)
        )
        for name in filters
    }

    def process_batch(batch: Batch) -> None:
        # Each table has its own commit marker, so a failure between the two writes is recoverable.
        def write_to_table(name: str) -> None:
            table = tables[name]
            if batch.is_new_to(table):
                filtered_df = filters[name](batch.rows, rules)
                batch.publish(table, stage_by_month(table, filtered_df, schemas.PICKUP))

        list(run_concurrently(warehouse.spark, write_to_table, tables))

    return start_stream(warehouse, "screening", stream_df, process_batch, every)


def store_distinct_trips(
    warehouse: Warehouse, sources: Sequence[DataFrame], every: str | None = None
) -> StreamingQuery:
    """Append trips deduplicated on all trip columns, regardless of how late duplicates arrive."""
    stream_df = reduce(
        DataFrame.union, (align_to_schema(df, schemas.TRIP) for df in sources)
    )
    table = get_or_create_monthly_table(warehouse, DISTINCT_TRIPS_TABLE, stream_df)

    def process_batch(batch: Batch) -> None:
        if batch.is_new_to(table):
            batch.publish(
                table, *stage_new_rows(table, batch.rows.distinct(), schemas.PICKUP)
            )

    return start_stream(warehouse, "distinct_trips", stream_df, process_batch, every)


def keep_latest_deliveries(
    warehouse: Warehouse, deliveries_df: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Keep only the latest delivery for each file month.

    A newer delivery overwrites its month's partition, additional rows from the current delivery
    are appended, and older deliveries are ignored.
    """
    table = warehouse.table(LATEST_DELIVERIES_TABLE, schemas.FILE_MONTH_COLUMNS)
    table.create(schemas.DELIVERY)

    def process_batch(batch: Batch) -> None:
        if not batch.is_new_to(table):
            return
        ts_by_month = get_delivery_timestamps(table)
        latest_df = get_latest_deliveries(batch.rows)
        accepted, superseded = [], []
        for delivery in latest_df.collect():
            month = Month(*delivery[:2])
            stored_ts = ts_by_month.get(month, datetime.min)
            if delivery.delivered_at >= stored_ts:
                accepted.append(delivery)
            if delivery.delivered_at > stored_ts:
                superseded.append(month)
                ts_by_month[month] = delivery.delivered_at
        keys_df = broadcast(
            create_local_dataframe(warehouse.spark, accepted, latest_df.schema)
        )
        df = filter_by_deliveries(batch.rows, keys_df)
        batch.publish(
            table,
            table.stage(df),
            replacing=superseded,
            notes=build_delivery_metadata(ts_by_month),
        )

    stream_df = align_to_schema(deliveries_df, schemas.DELIVERY)
    return start_stream(warehouse, "latest_deliveries", stream_df, process_batch, every)


def track_locations(
    warehouse: Warehouse, raw: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Upsert locations into ``dim_location`` with trip counts and first/last seen timestamps.

    Incremental loads and upserts preserve these columns. Rebuilding the clean layer resets them.
    """
    warehouse.finish_rebuild()
    table = warehouse.dim_location
    table.create(LOCATION_ACTIVITY_SCHEMA)
    if table.schema().names != LOCATION_ACTIVITY_SCHEMA.names:
        migrated_df = with_missing_columns(table.read(), LOCATION_ACTIVITY_SCHEMA)
        table.overwrite(migrated_df.fillna(0, ["pickups", "dropoffs"]))

    def process_batch(batch: Batch) -> None:
        if not batch.is_new_to(table):
            return
        events_df = batch.rows.selectExpr(
            f"stack(2, pulocationid, 1, {schemas.PICKUP}, dolocationid, 0, {schemas.DROPOFF})"
            " AS (location_id, is_pickup, seen)"
        )
        agg_df = (
            events_df.filter("location_id IS NOT NULL")
            .groupBy("location_id")
            .agg(
                F.expr("sum(is_pickup) AS pickups"),
                F.expr("sum(1 - is_pickup) AS dropoffs"),
                F.expr("min(seen) AS first_seen"),
                F.expr("max(seen) AS last_seen"),
            )
        )
        grouped = (
            table.read()
            .unionByName(agg_df, allowMissingColumns=True)
            .groupBy("location_id")
        )
        merged_df = grouped.agg(
            F.expr("max(borough) AS borough"),
            F.expr("max(zone) AS zone"),
            F.expr("coalesce(sum(pickups), 0) AS pickups"),
            F.expr("coalesce(sum(dropoffs), 0) AS dropoffs"),
            F.expr("min(first_seen) AS first_seen"),
            F.expr("max(last_seen) AS last_seen"),
        )
        batch.publish(table, table.stage(merged_df), replacing=table.partitions())

    return start_stream(warehouse, "locations", raw, process_batch, every)
