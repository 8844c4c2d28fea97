"""Per-task memory use and read size must stay bounded as the input grows."""

import re
from contextlib import ExitStack
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import input_file_name

from farehouse import Warehouse, shuffles
from farehouse.analytics import queries as analytics
from farehouse.period import DEFAULT_PERIOD
from farehouse.plans import reconciliation
from farehouse.plans.clean_model import load_fact
from farehouse.plans.publishing import publish_tables, published_folder
from farehouse.sources.datasets import read_raw_trips
from farehouse.sources.files import unsorted_writes
from farehouse.sources.queries import sink_csv
from farehouse.sources.tables import Table
from farehouse.sql_definitions import get_sql_definition
from tests.compare import assert_matches_sql
from tests.made_up import make_raw_df, make_trip, write_parquet

TRIPS = [
    make_trip(f"2023-01-10 08:{minute:02d}:00.{tenths}", seconds=300, dolocationid=1)
    for minute in (0, 5, 10)
    for tenths in (0, 2, 7)
]


@pytest.fixture
def copies(tmp_path, monkeypatch):
    """Return a factory for data folders of identical Parquet files, each sized to fill one task."""

    def write_copies(num_files: int) -> str:
        folder = tmp_path / f"copies{num_files}"
        for index in range(num_files):
            write_parquet(
                file := folder / "raw_trips.parquet" / f"{index}.parquet", TRIPS
            )
        monkeypatch.setattr(shuffles, "FILE_BYTES_PER_TASK", file.stat().st_size)
        return str(folder)

    return write_copies


def assert_repartitioned_before_buffering(df, num_partitions: int, capsys) -> None:
    """Assert that no aggregation or sort runs before the first shuffle.

    Every shuffle except the last must also have `num_partitions` partitions.
    """
    df.explain()
    plan = capsys.readouterr().out
    assert not re.search("Aggregate|Sort", plan.rpartition("Exchange")[2])
    partition_counts = re.findall(r"Exchange hashpartitioning\(.*, (\d+)\), \w+,", plan)
    assert set(map(int, partition_counts[1:])) == {num_partitions}


def test_partition_estimate_uses_file_sizes_and_handles_special_characters(
    spark, copies, tmp_path
):
    folder = Path(copies(300)).rename(tmp_path / "100% años + more")
    assert (
        shuffles.estimate_num_partitions(
            spark.read.parquet(f"{folder}/raw_trips.parquet")
        )
        == 300
    )
    assert shuffles.estimate_num_partitions(make_raw_df(spark, TRIPS)) is None


@pytest.mark.parametrize("files", [200, 400])
def test_shareable_trips_scales_partitions_with_input_size(
    spark, copies, capsys, files
):
    assert_repartitioned_before_buffering(
        analytics.shareable_trips(spark, copies(files)), files, capsys
    )


def test_shareable_trips_matches_duplicates_across_input_partitions(spark, copies):
    query = analytics.shareable_trips
    folder = copies(3)
    assert_matches_sql(query(spark, folder), get_sql_definition(query), folder)


MAX_CONCURRENT_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"
TWO_YEAR_TRIPS = [make_trip(f"{month}-10 08:00:00") for month in DEFAULT_PERIOD]


@pytest.fixture
def plain_session(spark):
    """Return a session that uses Spark's default of sorting before partitioned writes."""
    session = spark.newSession()
    session.conf.unset(MAX_CONCURRENT_WRITERS_KEY)
    return session


@pytest.fixture
def open_files(plain_session, monkeypatch) -> dict[str, int]:
    """Record, by Parquet output path, how many files a task may keep open before it sorts."""
    limits_by_path = {}
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, path):
        limits_by_path[path] = int(plain_session.conf.get(MAX_CONCURRENT_WRITERS_KEY))
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return limits_by_path


def test_raw_and_fact_partitions_are_written_without_sorting(plain_session, open_files):
    warehouse = Warehouse.scratch(plain_session)
    warehouse.raw_trips.overwrite(
        make_raw_df(plain_session, TWO_YEAR_TRIPS).coalesce(1)
    )
    load_fact(warehouse, warehouse.raw_trips.read(), DEFAULT_PERIOD)
    writer_limits = [limit for path, limit in open_files.items() if "viajes" in path]
    assert len(writer_limits) == 2 and min(writer_limits) > 24
    assert len(warehouse.fact.partitions()) == warehouse.fact.read().count() == 24
    assert plain_session.conf.get(MAX_CONCURRENT_WRITERS_KEY, None) is None


def test_overlapping_writes_restore_session_config(plain_session):
    with pytest.raises(OSError), ExitStack() as first_write:
        first_write.enter_context(unsorted_writes(plain_session))
        with unsorted_writes(plain_session):
            first_write.close()
            assert int(plain_session.conf.get(MAX_CONCURRENT_WRITERS_KEY)) > 0
            raise OSError
    assert plain_session.conf.get(MAX_CONCURRENT_WRITERS_KEY, None) is None

    plain_session.conf.set(MAX_CONCURRENT_WRITERS_KEY, "0")
    with unsorted_writes(plain_session):
        assert plain_session.conf.get(MAX_CONCURRENT_WRITERS_KEY) == "0"
    assert plain_session.conf.get(MAX_CONCURRENT_WRITERS_KEY, None) == "0"


def assert_round_trip_with_bounded_files(query, spark, folder: Path) -> None:
    """Assert that a single task's output reads back in full, with at most 100,000 rows per file."""
    df = make_raw_df(spark, [make_trip()]).selectExpr(
        "*", "explode(sequence(0, 100000)) AS copy"
    )
    df.drop("copy").coalesce(1).write.parquet(str(folder / "raw_trips.parquet"))
    rows_per_file_df = query(spark, str(folder)).groupBy(input_file_name()).count()
    assert sorted(count for _, count in rows_per_file_df.collect()) == [1, 100_000]


def test_csv_sink_limits_rows_per_file(spark, tmp_path):
    assert_round_trip_with_bounded_files(sink_csv, spark, tmp_path)


@pytest.mark.parametrize("crowd", [2, 1000])
def test_reconciliation_repartitions_trips_before_matching(
    spark, warehouse, copies, monkeypatch, capsys, crowd
):
    load_fact(warehouse, read_raw_trips(spark, copies(3)), DEFAULT_PERIOD)
    warehouse.raw_trips.overwrite(make_raw_df(spark, TRIPS[1:] * 3 + TRIPS[-1:] * 2))
    original_overwrite, plans = Table.overwrite, {}

    def overwrite_spy(table, df):
        df.explain()
        plans[table.name] = capsys.readouterr().out
        original_overwrite(table, df)

    monkeypatch.setattr(Table, "overwrite", overwrite_spy)
    monkeypatch.setattr(reconciliation, "_CROWD", crowd)
    audit = reconciliation.reconcile_fact(warehouse, DEFAULT_PERIOD)
    assert audit["reconciliation"].first() == ("2023-01", 24, 2, 3)
    operators = re.findall(
        r"(?:Aggregate|Exchange).*vendor_id.*", plans["audit.fact_differences"]
    )
    assert "REPARTITION_BY_NUM" in operators[-1]


@pytest.mark.parametrize("files", [200, 400])
def test_wait_for_next_pickup_scales_partitions_with_input_size(
    spark, copies, capsys, files
):
    waits_df = analytics.wait_for_next_pickup(spark, copies(files))
    assert_repartitioned_before_buffering(waits_df, files, capsys)


def test_wait_for_next_pickup_ignores_simultaneous_pickups_across_partitions(
    spark, copies
):
    query = analytics.wait_for_next_pickup
    folder = copies(3)
    assert_matches_sql(query(spark, folder), get_sql_definition(query), folder)


def test_month_partitions_are_published_without_sorting(plain_session, open_files):
    warehouse = Warehouse.scratch(plain_session)
    warehouse.raw_trips.overwrite(make_raw_df(plain_session, TWO_YEAR_TRIPS))
    open_files.clear()
    publish_tables(warehouse)
    assert min(open_files.values()) > 24
    assert (
        plain_session.read.parquet(published_folder(warehouse.raw_trips)).count() == 24
    )
