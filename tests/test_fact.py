from datetime import date
from decimal import Decimal

import pytest

from farehouse import Period
from farehouse.operators import reports
from farehouse.operators.constraints import require_unique_keys
from farehouse.operators.dimensions import dim_fecha
from farehouse.operators.fact import summarize_fact
from farehouse.operators.rules import QualityRules, filter_valid_trips, rejected_trips
from farehouse.operators.star import build_star
from farehouse.schemas import DROPOFF, PICKUP
from tests.made_up import NAN, make_raw_df, make_trip

BOUNDARY_TRIPS = [
    make_trip(seconds=60),
    make_trip(seconds=18000),
    make_trip(trip_distance=0.1),
    make_trip(trip_distance=200.0),
    make_trip(fare_amount=1.0),
    make_trip(fare_amount=1000.0),
    make_trip(passenger_count=8.0),
    make_trip(total_amount=0.004),
    make_trip("2024-12-31 23:59:59.999999"),
]
OUT_OF_RANGE_CASES = [
    (make_trip("2025-01-01 00:00:00"), "period"),
    (make_trip(seconds=59.999999), "duration"),
    (make_trip(seconds=18000.000001), "duration"),
    (make_trip(seconds=0), "order,duration"),
    (make_trip(**{PICKUP: None}), "period,order,duration"),
    (make_trip(**{DROPOFF: None}), "order,duration"),
    (make_trip(trip_distance=0.099, fare_amount=0.999), "distance,fare"),
    (make_trip(trip_distance=200.004, passenger_count=None), "distance,passengers"),
    (make_trip(total_amount=NAN, fare_amount=NAN), "fare,total"),
    (
        make_trip(pulocationid=None, dolocationid=None),
        "pickup_location,dropoff_location",
    ),
]


def test_rules_accept_boundary_values_and_report_all_failures(spark):
    raw_df = make_raw_df(spark, BOUNDARY_TRIPS + [row for row, _ in OUT_OF_RANGE_CASES])
    assert filter_valid_trips(raw_df).count() == len(BOUNDARY_TRIPS)
    assert [row.reasons for row in rejected_trips(raw_df).collect()] == [
        r for _, r in OUT_OF_RANGE_CASES
    ]


def test_rule_thresholds_are_configurable(spark):
    raw_df = make_raw_df(spark, [make_trip(seconds=30), make_trip(trip_distance=60.0)])
    rejected_df = rejected_trips(
        raw_df, QualityRules(minutes=(0.5, 300), miles=(0, 50))
    )
    assert [row.reasons for row in rejected_df.collect()] == ["distance"]


def test_trip_is_conformed_to_fact_schema(spark):
    overrides = {
        "vendorid": None,
        "ratecodeid": 99.0,
        "passenger_count": 2.5,
        "tip_amount": 1.005,
    }
    row = make_trip(
        "2023-03-12 02:30:00", 2400.3, extra=NAN, mta_tax=-0.005, **overrides
    )
    (fact,) = build_star(make_raw_df(spark, [row]))["fact_viajes"].collect()
    assert (fact.fecha_id, fact.vendor_id, fact.ratecode_id, fact.passenger_count) == (
        1,
        0,
        99,
        2,
    )
    amounts = (fact.tip_amount, fact.extra, fact.mta_tax, fact.duracion_minutos)
    assert amounts == tuple(map(Decimal, ["1.01", "0", "-0.01", "40.01"]))


def test_date_dimension_requires_midnight_pickup_only_on_cutoff_date(spark):
    def get_dates(*pickups, **options):
        raw_df = make_raw_df(spark, [make_trip(pickup) for pickup in pickups])
        return [row.fecha for row in dim_fecha(raw_df, **options).collect()]

    assert get_dates("2024-12-31 00:00:00.000001") == []
    assert get_dates("2024-12-31 00:00:00") == [date(2024, 12, 31)]
    assert get_dates("2024-12-31 10:00:00", cut_off=None) == [date(2024, 12, 31)]
    month_ends = [
        f"{day} 10:00:00" for day in ("2024-11-30", "2024-12-31", "2025-01-31")
    ]
    period = Period.parse("2024-11", "2025-01")
    assert get_dates(*month_ends, period=period) == [
        date(2024, 11, 30),
        date(2025, 1, 31),
    ]


def test_null_and_unknown_keys_are_orphans(spark):
    columns = ("fecha_id", "vendor_id", "payment_id", "viajes")
    summary_df = spark.sql("VALUES (1, 1, 1, 5), (NULL, 6, 1, 1), (9, 1, 1, 1)").toDF(
        *columns
    )
    star = build_star(make_raw_df(spark, [make_trip()]))
    assert sorted(reports.orphan_counts(summary_df, star).collect()) == [
        ("Viajes sin fecha", 2, "ALERTA — 2 huérfanos"),
        ("Viajes sin payment", 0, "OK"),
        ("Viajes sin vendor", 1, "ALERTA — 1 huérfanos"),
    ]


def test_means_are_rounded_once(spark):
    raw_df = make_raw_df(
        spark,
        [make_trip(total_amount=0.01)] * 10_000
        + [make_trip(total_amount=0.001)] * 10_001,
    )
    summary_df = summarize_fact(build_star(raw_df)["fact_viajes"])
    assert reports.fact_metrics(summary_df).first().tarifa_promedio == 0


def test_null_and_duplicate_dimension_keys_are_reported(spark):
    keys_df = spark.sql("VALUES (1, 1, 1), (2, 1, NULL)").toDF(
        "sound", "repeated", "missing"
    )
    with pytest.raises(
        ValueError, match=r"in missing \(1 rows\), repeated \(2 rows\)$"
    ):
        require_unique_keys(dict.fromkeys(keys_df.columns, keys_df))
