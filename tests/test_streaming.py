"""Test streams on out-of-order rows in three micro-batches, restarting after a crash in the second."""

import shutil
import uuid
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import StreamingQueryException

from farehouse import Warehouse, schemas
from farehouse.operators.conform import concat_batches, nans_to_nulls
from farehouse.operators.duplicates import (
    distinct_trips,
    get_latest_deliveries,
    filter_by_deliveries,
)
from farehouse.operators.rules import filter_valid_trips, rejected_trips
from farehouse.plans.dimension_upkeep import upsert_locations
from farehouse.sources.datasets import FEED_TO_RAW_NAMES, FEEDS, read_table
from farehouse.sources.files import stream_files
from farehouse.sources.warehouse import RAW_TRIPS_TABLE
from farehouse.sql_definitions import get_sql_definition
from farehouse.streaming import batches, loading, monitors, queries
from tests.compare import assert_matches_sql, assert_same_rows
from tests.crashes import CrashingWarehouse
from tests.made_up import make_raw_df, make_trip, write_parquet
from tests.monthly_files import write_monthly_file


def _read_normalized_feeds(read):
    return [read(feed).withColumnsRenamed(FEED_TO_RAW_NAMES) for feed in FEEDS]


@pytest.fixture(scope="module")
def table(spark, awkward_dir):
    return lambda name: read_table(spark, awkward_dir, name)


@pytest.fixture(scope="module")
def streamed(spark, awkward_dir, table, tmp_path_factory):
    """Yield a reader for a table's final rows. Each stream crashes just after a commit to force a replay."""

    def read_stream(name):
        return stream_files(
            spark, f"{awkward_dir}/{name}.parquet", table(name).schema, 1
        )

    raw_df = read_stream("raw_trips")
    resent_df = read_stream("resent_trips")
    zones_df = table("zone_lookup")
    stream_factories = {
        RAW_TRIPS_TABLE: lambda target: loading.ingest_arrivals(
            target, _read_normalized_feeds(read_stream)
        ),
        loading.ACCEPTED_TABLE: lambda target: loading.screen_arrivals(target, raw_df),
        loading.DISTINCT_TRIPS_TABLE: lambda target: loading.store_distinct_trips(
            target, [raw_df, resent_df]
        ),
        loading.LATEST_DELIVERIES_TABLE: lambda target: loading.keep_latest_deliveries(
            target, resent_df
        ),
        "clean.dim_location": lambda target: loading.track_locations(target, raw_df),
        monitors.HOURLY_FLOW_TABLE: lambda target: monitors.track_hourly_flow(
            target, raw_df
        ),
        monitors.SLIDING_REVENUE_TABLE: lambda target: monitors.track_sliding_revenue(
            target, raw_df, zones_df
        ),
        monitors.BUSY_SESSIONS_TABLE: lambda target: monitors.track_busy_spells(
            target, raw_df
        ),
        monitors.REVERSAL_ALERTS_TABLE: lambda target: monitors.raise_reversal_alerts(
            target, raw_df
        ),
    }
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("streamed")))
    warehouse.dim_location.overwrite(table("stored_locations"))

    def crash_and_restart(name):
        with pytest.raises(StreamingQueryException, match="Crash"):
            stream_factories[name](
                CrashingWarehouse(warehouse, name, 2, after=True)
            ).awaitTermination()
        stream_factories[name](warehouse).awaitTermination()

    def read_final_table(name, stream_name=None):
        futures[stream_name or name].result()
        return warehouse.table(name).read().drop("fecha", "periodo")

    with ThreadPoolExecutor(5) as pool:
        futures = {
            name: pool.submit(crash_and_restart, name) for name in stream_factories
        }
        yield read_final_table


@pytest.mark.parametrize(
    ("name", "query"),
    [
        ("clean.dim_location", queries.stream_dim_location),
        (monitors.HOURLY_FLOW_TABLE, queries.stream_zone_hourly_flow),
        (monitors.SLIDING_REVENUE_TABLE, queries.stream_borough_sliding_revenue),
        (monitors.BUSY_SESSIONS_TABLE, queries.stream_zone_busy_spells),
        (monitors.REVERSAL_ALERTS_TABLE, queries.stream_reversal_alerts),
    ],
)
def test_streaming_tables_match_batch_results(streamed, awkward_dir, name, query):
    assert_matches_sql(streamed(name), get_sql_definition(query), awkward_dir)


def test_source_rows_are_ingested_exactly_once(streamed, table):
    assert_same_rows(
        streamed(RAW_TRIPS_TABLE),
        concat_batches(_read_normalized_feeds(table), schemas.RAW),
    )


def test_every_row_is_either_accepted_or_rejected(streamed, table):
    raw_df = nans_to_nulls(table("raw_trips"))
    assert_same_rows(streamed(loading.ACCEPTED_TABLE), filter_valid_trips(raw_df))
    assert_same_rows(
        streamed(loading.QUARANTINE_TABLE, loading.ACCEPTED_TABLE),
        rejected_trips(raw_df),
    )


def test_trips_are_deduplicated_across_streams(streamed, table):
    all_trips_df = table("raw_trips").union(table("resent_trips").drop("delivered_at"))
    assert_same_rows(
        streamed(loading.DISTINCT_TRIPS_TABLE), distinct_trips(all_trips_df)
    )


def test_deliveries_spanning_batches_retain_all_rows(streamed, table):
    resent_df = nans_to_nulls(table("resent_trips"))
    expected_df = filter_by_deliveries(resent_df, get_latest_deliveries(resent_df))
    assert_same_rows(streamed(loading.LATEST_DELIVERIES_TABLE), expected_df)


def test_only_newer_delivery_replaces_stored_delivery(spark, warehouse, tmp_path):
    stored_days = []
    for index, day in enumerate([10, 20, 15]):
        row = make_trip(f"2023-01-{day} 08:00:00")
        delivery_rows = [row | {"delivered_at": row[schemas.PICKUP]}]
        write_parquet(
            tmp_path / "in" / f"{index}.parquet", delivery_rows, schemas.DELIVERY
        )
        source_df = stream_files(spark, str(tmp_path / "in"), schemas.DELIVERY)
        loading.keep_latest_deliveries(warehouse, source_df).awaitTermination()
        stored_df = warehouse.table(loading.LATEST_DELIVERIES_TABLE).read()
        stored_days.append([row.delivered_at.day for row in stored_df.collect()])
    assert stored_days == [[10], [20], [20]]


def test_stream_fails_on_table_written_with_different_checkpoint(
    spark, warehouse, tmp_path
):
    write_parquet(tmp_path / "in" / "a.parquet", [make_trip()])
    source_dfs = [stream_files(spark, str(tmp_path / "in"), schemas.RAW)]
    loading.ingest_arrivals(warehouse, source_dfs).awaitTermination()
    shutil.copytree(warehouse.root.child("raw"), tmp_path / "copy" / "raw")
    warehouse_copy = Warehouse(spark, str(tmp_path / "copy"))
    assert warehouse_copy.raw_trips.read().count() == 1
    with pytest.raises(StreamingQueryException, match="lost the checkpoint"):
        loading.ingest_arrivals(warehouse_copy, source_dfs).awaitTermination()


def test_batch_upsert_preserves_location_activity_from_stream(
    spark, warehouse, tmp_path
):
    write_parquet(tmp_path / "in" / "a.parquet", [make_trip()])
    source_df = stream_files(spark, str(tmp_path / "in"), schemas.RAW)
    loading.track_locations(warehouse, source_df).awaitTermination()
    zones_df = make_raw_df(
        spark, [{"locationid": 1, "zone": "Docks"}], schemas.ZONE_LOOKUP
    )
    upsert_locations(
        warehouse, make_raw_df(spark, [make_trip(dolocationid=3)]), zones_df
    )
    stored_df = warehouse.dim_location.read().select("location_id", "zone", "pickups")
    assert sorted(stored_df.collect()) == [
        (1, "Docks", 1),
        (2, None, 0),
        (3, None, None),
    ]


def test_late_trip_merges_sessions_across_month_boundary_in_running_stream(
    spark, warehouse, tmp_path
):
    def process_file(name, *pickups):
        write_parquet(tmp_path / name, [make_trip(pickup) for pickup in pickups])
        (tmp_path / name).rename(tmp_path / "in" / name)
        query.processAllAvailable()
        return [
            row.trips
            for row in warehouse.table(monitors.BUSY_SESSIONS_TABLE).read().collect()
        ]

    (tmp_path / "in").mkdir()
    raw_df = stream_files(spark, str(tmp_path / "in"), schemas.RAW)
    query = monitors.track_busy_spells(warehouse, raw_df, every="100 milliseconds")
    try:
        assert process_file(
            "a.parquet", "2023-01-31 23:45:00", "2023-02-01 00:05:00"
        ) == [1, 1]
        assert process_file("b.parquet", "2023-01-31 23:55:00") == [3]
    finally:
        query.stop()


@pytest.mark.parametrize(
    ("name", "start"),
    [
        (monitors.HOURLY_FLOW_TABLE, monitors.track_hourly_flow),
        (monitors.BUSY_SESSIONS_TABLE, monitors.track_busy_spells),
    ],
)
def test_micro_batch_rewrites_only_affected_partition_and_expires_old_versions(
    spark, warehouse, tmp_path, monkeypatch, name, start
):
    def process_files(*rows_per_file):
        for rows in rows_per_file:
            write_parquet(tmp_path / "in" / f"{uuid.uuid4().hex}.parquet", rows)
        source_df = stream_files(
            spark, str(tmp_path / "in"), schemas.RAW, files_per_batch=1
        )
        start(warehouse, source_df).awaitTermination()
        return set(table.folders())

    monkeypatch.setattr(batches, "KEPT_VERSIONS", 2)
    table = warehouse.table(name)
    folders_before = process_files(
        [make_trip(f"2023-01-{day} 08:00:00") for day in range(10, 20)]
    )
    folders_after = process_files(
        *([make_trip(f"2023-01-12 08:0{minute}:00")] for minute in range(7))
    )
    assert [folder[-10:] for folder in folders_before ^ folders_after] == [
        "2023-01-12"
    ] * 2
    assert len(table.written_folders()) == len(folders_after) + 1
    assert len(warehouse.root.find("live/*/_versions/*.json")) == 2


def test_ingested_rows_are_tagged_with_month_from_file_name(spark, warehouse, tmp_path):
    landing_dir = tmp_path / "since_2020-01"
    landing_dir.mkdir()
    write_monthly_file(landing_dir, 4, 2)
    source_df = loading.with_month_from_file_name(
        stream_files(spark, str(landing_dir), schemas.TRIP)
    )
    loading.ingest_arrivals(warehouse, [source_df]).awaitTermination()
    stored_df = warehouse.raw_trips.read().select("_anio", "_mes", "vendorid")
    assert stored_df.collect() == [(2023, 4, 1)] * 2
