from dataclasses import replace
from datetime import datetime

import pytest

from farehouse import Month, Period, schemas
from farehouse.operators.constraints import count_violations
from farehouse.operators.rules import QualityRules
from farehouse.operators.star import build_star, get_foreign_keys
from farehouse.plans.clean_model import (
    load_fact,
    rebuild_clean_model,
    validate_clean_model,
)
from farehouse.plans.dimension_upkeep import (
    read_star,
    repair_clean_model,
    upsert_locations,
)
from farehouse.plans.load_options import LoadOptions, read_stored_options
from farehouse.plans.reconciliation import reconcile_fact
from farehouse.plans.redelivery import refresh_fact, replace_raw_months
from farehouse.runtime import create_local_dataframe
from farehouse.sources.warehouse import FACT_TABLE, RAW_TRIPS_TABLE
from tests.crashes import Crash, CrashingWarehouse
from tests.made_up import make_raw_df, make_trip

QUARTER = Period.parse("2023-01", "2023-03")
OPTIONS = LoadOptions(QualityRules(QUARTER))
JANUARY, FEBRUARY, MARCH = (
    make_trip(f"2023-{month:02d}-10 08:00:00") for month in (1, 2, 3)
)


def get_fact_months(warehouse) -> list[int]:
    rows = warehouse.fact.read().collect()
    assert len({row.viaje_id for row in rows}) == len(rows)
    return sorted(row.pickup_datetime.month for row in rows)


def collect_star_tables(warehouse) -> dict[str, set]:
    return {name: set(table.collect()) for name, table in read_star(warehouse).items()}


def make_delivery_df(spark, day: int, rows: list[dict]):
    delivered_rows = [row | {"delivered_at": datetime(2024, 1, day)} for row in rows]
    return make_raw_df(spark, delivered_rows, schemas.DELIVERY)


def test_strict_rebuild_replaces_clean_layer_and_skips_months_with_orphans(
    spark, warehouse
):
    warehouse.raw_trips.overwrite(
        make_raw_df(spark, [JANUARY, FEBRUARY, FEBRUARY | {"vendorid": 6}])
    )
    lenient_reports = rebuild_clean_model(warehouse, OPTIONS)
    assert get_fact_months(warehouse) == [1, 2, 2]
    assert sorted(row.orphans for row in lenient_reports["orphans"].collect()) == [
        0,
        0,
        1,
    ]

    strict_reports = rebuild_clean_model(warehouse, replace(OPTIONS, enforce_keys=True))
    assert get_fact_months(warehouse) == [1]
    assert sorted(strict_reports["retention"].collect()) == [
        ("2023-01", 1, 1, 100.0, "OK", None),
        ("2023-02", 0, 0, 0.0, "ERROR", "fk_vendor broken by 1 of its trips"),
        ("2023-03", 0, 0, 0.0, "SIN DATOS", None),
    ]
    table_schemas = {name: table.schema for name, table in read_star(warehouse).items()}
    assert table_schemas == schemas.CLEAN_LAYER


@pytest.mark.parametrize("last_published", ["clean.dim_fecha", FACT_TABLE])
def test_repair_completes_interrupted_rebuild_without_reloading(
    spark, warehouse, last_published
):
    load_fact(warehouse, make_raw_df(spark, [FEBRUARY]), QUARTER, OPTIONS)
    crashing_warehouse = CrashingWarehouse(
        warehouse, last_published, 1, after=last_published != FACT_TABLE
    )
    with pytest.raises(Crash):
        rebuild_clean_model(
            crashing_warehouse, OPTIONS, make_raw_df(spark, [JANUARY, FEBRUARY])
        )
    # The stale fact row must never be visible once the date keys have been reassigned.
    assert warehouse.dim_fecha.read().count() == 2 and get_fact_months(warehouse) == []

    repair_clean_model(warehouse, make_raw_df(spark, []))
    joined_df = warehouse.fact.read().join(warehouse.dim_fecha.read(), "fecha_id")
    assert sorted((row.periodo, row.mes) for row in joined_df.collect()) == [
        ("2023-01", 1),
        ("2023-02", 2),
    ]


def test_load_includes_last_day_of_period_but_respects_cutoff(spark, warehouse):
    month_ends = ("2023-03-31", "2024-12-31", "2025-01-31")
    raw_df = make_raw_df(spark, [make_trip(f"{day} 18:00:00") for day in month_ends])
    rebuild_clean_model(warehouse, OPTIONS, raw_df)
    assert get_fact_months(warehouse) == [3]
    load_fact(warehouse, raw_df, [Month(2023, 3), Month(2024, 12), Month(2025, 1)])
    assert get_fact_months(warehouse) == [1, 3]
    assert read_stored_options(warehouse).rules.period == Period.parse(
        "2023-01", "2025-01"
    )


def test_validation_backfills_dimensions_and_only_reports_orphans(spark, warehouse):
    raw_df = make_raw_df(spark, [JANUARY | {"vendorid": 6}, FEBRUARY])
    star = build_star(raw_df)
    warehouse.fact.overwrite(star["fact_viajes"])
    warehouse.dim_fecha.overwrite(star["dim_fecha"].filter("mes = 1"))
    folders_before = warehouse.fact.folders() + warehouse.dim_fecha.folders()

    reports = validate_clean_model(warehouse, raw_df, QUARTER)
    assert sorted(row.filas for row in reports["table_counts"].collect()) == [
        1,
        2,
        2,
        3,
        7,
        7,
    ]
    assert [row.orphans for row in reports["orphans"].collect()] == [1, 0, 1]
    assert warehouse.fact.folders() + warehouse.dim_fecha.folders() == folders_before


def test_fact_load_resumes_after_crash_and_is_idempotent(spark, warehouse):
    raw_df = make_raw_df(spark, [JANUARY, JANUARY, FEBRUARY, MARCH])
    with pytest.raises(Crash):
        load_fact(
            CrashingWarehouse(warehouse, FACT_TABLE, 2),
            raw_df,
            QUARTER,
            OPTIONS,
            months_per_commit=1,
        )
    assert get_fact_months(warehouse) == [1, 1]
    committed_folders = set(warehouse.fact.folders())
    dates = warehouse.dim_fecha.read().collect()

    load_fact(warehouse, raw_df, QUARTER, OPTIONS, resume=True)
    assert get_fact_months(warehouse) == [1, 1, 2, 3] and committed_folders < set(
        warehouse.fact.folders()
    )
    assert warehouse.unused_folders() == []
    load_fact(warehouse, raw_df, QUARTER, replace(OPTIONS, enforce_keys=True))
    assert (
        get_fact_months(warehouse) == [1, 1, 2, 3]
        and warehouse.dim_fecha.read().collect() == dates
    )


def test_repair_and_location_upsert_are_idempotent(spark, warehouse):
    raw_df = make_raw_df(spark, [JANUARY])
    zones_df = create_local_dataframe(
        spark, [(1, "North", None, "Core")], schemas.ZONE_LOOKUP
    )
    custom_vendor_df = create_local_dataframe(spark, [(1, "Own")], schemas.DIM_VENDOR)
    warehouse.table("clean.dim_vendor").overwrite(custom_vendor_df)
    repair_clean_model(warehouse, raw_df)
    upsert_locations(warehouse, raw_df, zones_df)
    first_run_tables = collect_star_tables(warehouse)
    assert first_run_tables["dim_vendor"] == {
        (0, "Desconocido"),
        (1, "Own"),
        (2, "VeriFone Inc"),
    }
    assert first_run_tables["dim_location"] == {(1, "North", None), (2, None, None)}

    repair_clean_model(warehouse, raw_df)
    assert (
        upsert_locations(warehouse, raw_df, zones_df)
        .filter("outcome != 'unchanged'")
        .isEmpty()
    )
    assert collect_star_tables(warehouse) == first_run_tables


def test_delivery_is_applied_and_logged_once_and_stale_delivery_is_ignored(
    spark, warehouse
):
    warehouse.raw_trips.overwrite(make_raw_df(spark, [JANUARY, FEBRUARY]))
    january_files = warehouse.raw_trips.read([Month(2023, 1)]).inputFiles()
    latest_df = make_delivery_df(spark, 20, [FEBRUARY] * 3)
    with pytest.raises(Crash):
        replace_raw_months(
            CrashingWarehouse(warehouse, RAW_TRIPS_TABLE, 1, after=True), latest_df
        )
    assert replace_raw_months(warehouse, latest_df) == []
    assert (
        replace_raw_months(warehouse, make_delivery_df(spark, 10, [FEBRUARY] * 2)) == []
    )
    assert warehouse.raw_trips.read().count() == 4
    assert warehouse.raw_trips.read([Month(2023, 1)]).inputFiles() == january_files
    assert [row[2:] for row in warehouse.load_log.read().collect()] == [
        (2023, 2, 3, "OK")
    ]


def test_refresh_reloads_only_months_affected_by_old_or_new_rows(spark, warehouse):
    late_trip = FEBRUARY | {"_mes": 3}
    warehouse.raw_trips.overwrite(make_raw_df(spark, [JANUARY, late_trip, MARCH]))
    load_fact(warehouse, warehouse.raw_trips.read(), QUARTER, OPTIONS)
    january_files = warehouse.fact.read(["2023-01"]).inputFiles()
    dates = set(warehouse.dim_fecha.read().collect())

    redelivered_rows = [MARCH, make_trip("2023-03-02 08:00:00", dolocationid=50)]
    replace_raw_months(warehouse, make_delivery_df(spark, 1, redelivered_rows))
    assert refresh_fact(warehouse, OPTIONS) == [Month(2023, 2), Month(2023, 3)]
    assert get_fact_months(warehouse) == [1, 3, 3]
    assert warehouse.fact.read(["2023-01"]).inputFiles() == january_files
    (new_date,) = set(warehouse.dim_fecha.read().collect()) - dates
    assert (new_date.fecha_id, new_date.dia) == (4, 2)
    assert 50 in {row.location_id for row in warehouse.dim_location.read().collect()}
    assert refresh_fact(warehouse, OPTIONS) == []


def test_refresh_uses_stored_options_and_preserves_referential_integrity(
    spark, warehouse
):
    options = replace(OPTIONS, deduplicate=True, cut_off=None)
    warehouse.raw_trips.overwrite(
        make_raw_df(spark, [JANUARY | {"pulocationid": 70}, MARCH, MARCH])
    )
    load_fact(warehouse, warehouse.raw_trips.read(), QUARTER, options)
    assert read_stored_options(warehouse) == options

    replace_raw_months(
        warehouse, make_delivery_df(spark, 1, [make_trip("2023-03-31 09:00:00")] * 3)
    )
    with pytest.raises(ValueError, match="was built with"):
        refresh_fact(warehouse, OPTIONS)
    assert refresh_fact(warehouse) == [Month(2023, 3)] and get_fact_months(
        warehouse
    ) == [1, 3]
    foreign_keys = get_foreign_keys(read_star(warehouse))
    violations = count_violations(
        warehouse.fact.read(), ["periodo"], foreign_keys
    ).collect()
    assert {row.violations for row in violations} == {0}


def test_reconciliation_reports_missing_and_stale_trips_without_writing(
    spark, warehouse
):
    warehouse.raw_trips.overwrite(make_raw_df(spark, [JANUARY, MARCH, MARCH, MARCH]))
    load_fact(warehouse, warehouse.raw_trips.read(), QUARTER, OPTIONS)
    replace_raw_months(
        warehouse, make_delivery_df(spark, 1, [MARCH, MARCH | {"tip_amount": 4.0}])
    )
    folders_before = warehouse.fact.folders() + warehouse.raw_trips.folders()

    reports = reconcile_fact(warehouse, QUARTER)
    counts_df = reports["reconciliation"].drop("periodo")
    assert counts_df.collect() == [(1, 0, 0), (0, 0, 0), (1, 1, 2)]
    differences_df = reports["differences"].select("tip_amount", "missing", "surplus")
    assert sorted(differences_df.collect()) == [(0, 0, 2), (4, 1, 0)]
    assert warehouse.fact.folders() + warehouse.raw_trips.folders() == folders_before
