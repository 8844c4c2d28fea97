from pathlib import Path

import pyarrow.parquet as pq

from farehouse import Month, schemas
from farehouse.plans.publishing import publish_tables, published_folder
from farehouse.sources.warehouse import RAW_TRIPS_TABLE
from tests.compare import assert_same_rows
from tests.made_up import make_raw_df, make_trip

JANUARY, FEBRUARY, MARCH = (
    make_trip(f"2023-{month:02d}-05 10:00:00") for month in (1, 2, 3)
)


def test_external_readers_see_current_snapshot_after_each_load(spark, warehouse):
    table = warehouse.raw_trips
    other_session = spark.newSession()
    published_dir = Path(published_folder(table))
    table.overwrite(make_raw_df(spark, [JANUARY, FEBRUARY, MARCH]))
    publish_tables(warehouse)
    assert other_session.table(RAW_TRIPS_TABLE).count() == 3
    january_files = list(published_dir.glob("*/file_mes=1/*.parquet"))

    table.stage(make_raw_df(spark, [JANUARY]))
    staged_february = table.stage(make_raw_df(spark, [FEBRUARY] * 4))
    table.publish(staged_february, replacing=[Month(2023, 2), Month(2023, 3)])
    publish_tables(warehouse)
    assert_same_rows(other_session.table(RAW_TRIPS_TABLE), table.read())
    assert_same_rows(
        spark.read.parquet(str(published_dir)).select(schemas.RAW.names), table.read()
    )
    assert sorted(pq.read_table(published_dir)["_mes"].to_pylist()) == [1, 2, 2, 2, 2]
    assert january_files and all(file.exists() for file in january_files)


def test_published_table_keeps_columns_when_emptied_and_reloaded(spark, warehouse):
    table = warehouse.raw_trips
    for rows in ([JANUARY], [], [MARCH]):
        table.overwrite(make_raw_df(spark, rows))
        publish_tables(warehouse)
        parquet_df = spark.read.parquet(published_folder(table))
        assert_same_rows(parquet_df.select(schemas.RAW.names), table.read())
        assert_same_rows(spark.table(RAW_TRIPS_TABLE), table.read())
