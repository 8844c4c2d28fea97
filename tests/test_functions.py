import math
import random
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest

from farehouse import Month, Period
from farehouse.functions import labels, numbers, times
from farehouse.runtime import create_local_dataframe
from farehouse.schemas import BIGINT, DOUBLE, TEXT, TIMESTAMP_NTZ, schema
from tests.made_up import INF, NAN


@pytest.fixture
def apply(spark):
    def evaluate(column, data_type, values):
        df = create_local_dataframe(
            spark, [[value] for value in values], schema(x=data_type)
        )
        return df.select(column).toArrow()[0].to_pylist()

    return evaluate


def test_amounts_match_decimal_rounding_at_and_near_half_cents(apply):
    rng = random.Random(0)
    half_cents = [
        rng.randrange(-(10**digits), 10**digits) / 200 for digits in (3, 5, 8) * 2000
    ]
    values = [
        math.nextafter(x, toward) for x in half_cents for toward in (x, INF, -INF)
    ]
    expected = [
        Decimal(repr(x)).quantize(Decimal("0.01"), ROUND_HALF_UP) for x in values
    ]
    assert apply(numbers.measure("x"), DOUBLE, values) == expected
    assert apply(numbers.cents("x"), DOUBLE, values) == [
        100 * amount for amount in expected
    ]


def test_amounts_handle_overflow_nan_and_null(apply):
    values = [999999.994, 999999.995, -999999.995, INF, -INF, 1e300, NAN, None]
    assert (
        apply(numbers.measure("x"), DOUBLE, values)
        == [Decimal("999999.99")] + [None] * 7
    )
    assert apply(numbers.cents("x"), DOUBLE, values) == [99999999] + [0] * 7
    assert apply(numbers.any_amount_overflows("x"), DOUBLE, values) == [
        False,
        *[True] * 5,
        False,
        None,
    ]


def test_round_numeric_supports_custom_scale_and_large_values(apply):
    values = [1234567.895, -0.05, 2.5, NAN, None]
    expected = {0: "1234568 0 3", 1: "1234567.9 -0.1 2.5", 2: "1234567.90 -0.05 2.50"}
    for scale, rounded in expected.items():
        actual = apply(numbers.round_numeric("x", scale), DOUBLE, values)
        assert actual == [*map(Decimal, rounded.split()), None, None]


def test_codes_round_to_even_and_default_to_zero(apply):
    values = [1.5, 2.5, -0.5, 99.0, 2147483647.5, INF, NAN, None]
    assert apply(numbers.code("x"), DOUBLE, values) == [2, 2, 0, 99, None, None, 0, 0]
    assert apply(numbers.nearest_int("x"), DOUBLE, values) == [2, 2, 0, 99] + [None] * 4


def test_parse_timestamp_accepts_only_valid_complete_timestamps(apply):
    valid = {
        "2023-03-12 02:30:00": datetime(2023, 3, 12, 2, 30),
        "  2024-02-29T23:59:59.5 ": datetime(2024, 2, 29, 23, 59, 59, 500000),
    }
    invalid = [
        "2023",
        "2023-01-01",
        "2023-02-29 10:00:00",
        "2023-01-01 24:00:00",
        "",
        "soon",
        None,
    ]
    invalid += [
        "2023-01-01 10:00:60",
        "2023-01-01 10:00:00Z",
        "0000-01-01 00:00:00",
        "2023-1-1 1:0:0",
    ]
    assert apply(times.parse_timestamp("x"), TEXT, valid) == list(valid.values())
    assert set(apply(times.parse_timestamp("x"), TEXT, invalid)) == {None}


def test_wall_clock_arithmetic_ignores_daylight_saving(apply):
    timestamps = [
        datetime(2023, 3, 12, 2, 30, 0, 1),
        datetime(2023, 11, 5, 1, 30),
        datetime(1969, 12, 31, 23, 59, 59, 999999),
    ]
    expected_micros = [times.to_micros(ts - datetime(1970, 1, 1)) for ts in timestamps]
    assert apply(times.epoch_micros("x"), TIMESTAMP_NTZ, timestamps) == expected_micros
    slots = apply(times.time_slot("x", times.HOUR), TIMESTAMP_NTZ, timestamps)
    hours = [ts.replace(minute=0, second=0, microsecond=0) for ts in timestamps]
    assert apply(times.slot_start("x", times.HOUR), BIGINT, slots) == hours


def test_durations_round_half_away_from_zero(apply):
    start = datetime(2023, 3, 12, 2, 30)
    ends = [
        start + timedelta(seconds=s)
        for s in (100, 0.3, 0.299999, -0.3, -0.299999, 0, 6e7)
    ]
    minutes = apply(
        times.rounded_minutes(f"TIMESTAMP_NTZ '{start}'", "x"), TIMESTAMP_NTZ, ends
    )
    assert minutes == [*map(Decimal, ["1.67", "0.01", "0", "-0.01", "0", "0"]), None]


def test_calendar_functions(apply):
    days = [
        datetime(2023, 1, 1),
        datetime(2024, 2, 29, 23, 59),
        datetime(2023, 12, 30),
        None,
    ]
    assert apply(times.weekday("x"), TIMESTAMP_NTZ, days) == [0, 4, 6, None]
    assert apply(times.is_weekend("x"), TIMESTAMP_NTZ, days) == [
        True,
        False,
        True,
        None,
    ]
    month_ends = apply(times.month_end("x"), TIMESTAMP_NTZ, days[1:3])
    assert month_ends == [date(2024, 3, 1), date(2024, 1, 1)]
    months = apply(labels.month_label("x"), TIMESTAMP_NTZ, days)
    assert months == ["2023-01", "2024-02", "2023-12", None]


def test_orphan_status_uses_thousands_separator(apply):
    expected = ["OK", "ALERTA — 1,234,567 huérfanos"]
    assert apply(labels.orphan_status("x"), BIGINT, [0, 1234567]) == expected


def test_period_spans_year_boundary_and_rejects_reversed_range():
    period = Period.parse("2023-12", "2024-02")
    assert list(map(str, period)) == ["2023-12", "2024-01", "2024-02"]
    assert period.last_day == date(2024, 2, 29)
    with pytest.raises(ValueError, match="after its end"):
        Period(Month(2024, 1), Month(2023, 1))
