from datetime import date

from farehouse.operators.history import (
    build_location_versions,
    get_latest_entries,
    join_locations_as_of,
)
from farehouse.plans.dimension_upkeep import add_zone_editions
from farehouse.runtime import create_local_dataframe
from tests.compare import assert_same_rows
from tests.made_up import (
    ZONE_SNAPSHOT_SCHEMA,
    generate_zone_snapshots,
    make_trip,
    make_valid_df,
)


def test_history_with_late_and_duplicate_snapshots_matches_full_rebuild(
    spark, warehouse
):
    snapshots_df = create_local_dataframe(
        spark, generate_zone_snapshots(), ZONE_SNAPSHOT_SCHEMA
    )
    for batch_filter in (
        "month(edition_date) != 3",
        "year(edition_date) = 2023",
        "entry_id % 2 = 0",
    ):
        add_zone_editions(warehouse, snapshots_df.filter(batch_filter))
    history_df = add_zone_editions(
        warehouse, snapshots_df.filter("edition_date = DATE '2024-03-01'")
    )
    assert_same_rows(
        history_df, build_location_versions(get_latest_entries(snapshots_df))
    )


def test_as_of_join_resolves_pickup_and_dropoff_versions_independently(spark):
    entries = [
        (1, date(2023, 1, 5), 1, "East", "Docks"),
        (2, date(2023, 2, 1), 1, "East", "Quay"),
    ]
    versions_df = build_location_versions(
        create_local_dataframe(spark, entries, ZONE_SNAPSHOT_SCHEMA)
    )
    rows = [
        make_trip(pickup, dolocationid=1)
        for pickup in ("2023-01-04 23:55:00", "2023-01-31 23:55:00")
    ]
    joined_df = join_locations_as_of(make_valid_df(spark, rows), versions_df).orderBy(
        "pickup_datetime"
    )
    actual_df = joined_df.select(
        "pickup_version", "pickup_zone", "dropoff_version", "dropoff_zone"
    )
    assert actual_df.collect() == [(0, None, 1, "Docks"), (1, "Docks", 2, "Quay")]
