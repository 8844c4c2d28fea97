from datetime import datetime, timedelta, timezone
from pathlib import Path

import pytest

from farehouse import Period, schemas
from farehouse.plans.ingestion import ingest_raw, load_raw_table
from farehouse.sources.warehouse import RAW_TRIPS_TABLE
from tests.crashes import Crash, CrashingWarehouse
from tests.monthly_files import (
    get_path_template,
    write_monthly_file,
    write_mixed_quality_files,
)

QUARTER = Period.parse("2023-01", "2023-03")


def get_ingested_months(warehouse) -> list[int]:
    return sorted(row["_mes"] for row in warehouse.raw_trips.read().collect())


def test_ingest_reports_failed_months_and_uses_columns_of_first_readable_file(
    warehouse, tmp_path
):
    run_at = datetime(2025, 1, 1, 7, tzinfo=timezone(timedelta(hours=2)))
    half_year = Period.parse("2023-01", "2023-06")
    reports = ingest_raw(
        warehouse, write_mixed_quality_files(tmp_path), half_year, run_at=run_at
    )

    report = reports["ingestion"].collect()
    assert [row.filas for row in report] == [0, 3, 2, 0, 0, 0]
    assert [row.estado for row in report] == [
        "ERROR",
        "OK",
        "OK",
        "ERROR",
        "ERROR",
        "OK",
    ]
    assert all(
        row.validado and (row.detalle is None) == (row.estado == "OK") for row in report
    )
    assert reports["raw_summary"].select("total_filas", "nulos_pickup").first() == (
        5,
        1,
    )

    raw_df = warehouse.raw_trips.read()
    assert (
        raw_df.schema == schemas.RAW
        and raw_df.filter("tip_amount IS NOT NULL").isEmpty()
    )
    columns = ("trip_distance", schemas.PICKUP, "passenger_count", "extra")
    assert sorted(raw_df.filter("_mes = 3").select(*columns).collect()) == [
        (1.5, datetime(2023, 3, 1, 10), 3, None),
        (2.5, None, 4, None),
    ]

    log = sorted(warehouse.load_log.read().collect())
    assert [(row.id, row.mes) for row in log] == [(n, n) for n in range(1, 7)]
    assert {row.ejecutado_en for row in log} == {datetime(2025, 1, 1, 5)}
    assert log[3].estado == "ERROR: file not found"


def test_rerun_overwrites_table_unless_no_rows_are_loaded(warehouse, tmp_path):
    write_monthly_file(tmp_path, 1, 1)
    write_monthly_file(tmp_path, 2, 2)
    write_monthly_file(tmp_path, 3, 0)
    template = get_path_template(tmp_path)
    load_raw_table(warehouse, template, QUARTER)
    load_raw_table(warehouse, template, Period.parse("2023-03", "2023-04"))
    assert get_ingested_months(warehouse) == [1, 2, 2]
    load_raw_table(warehouse, template, Period.parse("2023-02", "2023-02"))
    assert get_ingested_months(warehouse) == [2, 2]
    assert sorted(row.id for row in warehouse.load_log.read().collect()) == list(
        range(1, 7)
    )


def test_resume_after_crash_skips_completed_months(warehouse, tmp_path):
    write_monthly_file(tmp_path, 2, 2)
    write_monthly_file(tmp_path, 3, 3)
    with pytest.raises(Crash):
        load_raw_table(
            CrashingWarehouse(warehouse, RAW_TRIPS_TABLE, 2),
            get_path_template(tmp_path),
            QUARTER,
        )
    assert get_ingested_months(warehouse) == [2, 2]
    published_dirs = set(warehouse.raw_trips.folders())
    # Truncate the unpublished month's files to simulate a crash mid-write.
    (unpublished_dir,) = warehouse.unused_folders()
    for file in Path(unpublished_dir).glob("*.parquet"):
        file.write_bytes(file.read_bytes()[:100])

    write_monthly_file(tmp_path, 1, 1)
    results_df = load_raw_table(
        warehouse, get_path_template(tmp_path), QUARTER, resume=True
    )
    assert [(row.filas, row.run_number) for row in results_df.collect()] == [
        (1, 2),
        (2, 1),
        (3, 2),
    ]
    assert get_ingested_months(warehouse) == [1, 2, 2, 3, 3, 3]
    assert published_dirs < set(warehouse.raw_trips.folders())
    parquet_df = warehouse.spark.read.parquet(
        warehouse.root.child(RAW_TRIPS_TABLE.replace(".", "/"))
    )
    assert parquet_df.count() == 6 and warehouse.unused_folders() == []
    log = sorted(warehouse.load_log.read().collect())
    assert [(row.mes, row.filas) for row in log] == [(1, 0), (2, 2), (1, 1), (3, 3)]
    assert len({row.ejecutado_en for row in log}) == 2
