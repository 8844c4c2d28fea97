"""Data quality rules for validating trip records."""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame

from farehouse.functions.times import duration_minutes_sql
from farehouse.period import DEFAULT_CUT_OFF, DEFAULT_PERIOD, Month, Period
from farehouse.schemas import DROPOFF, PICKUP

_DURATION_MINUTES_SQL = duration_minutes_sql(PICKUP, DROPOFF)


@dataclass(frozen=True)
class QualityRules:
    """Valid ranges for a trip's unrounded values. Bounds are inclusive."""

    period: Period = DEFAULT_PERIOD
    minutes: tuple[float, float] = (1, 300)
    miles: tuple[float, float] = (0.1, 200)
    fare: tuple[float, float] = (1, 1000)
    passengers: tuple[float, float] = (1, 8)

    def tests(self) -> dict[str, str]:
        """Return a SQL predicate per rule. It must be true to pass, so null and NaN fail."""
        return {
            "period": _time_range_sql(PICKUP, self.period.start, self.period.end),
            "order": f"{DROPOFF} > {PICKUP}",
            "duration": _numeric_range_sql(_DURATION_MINUTES_SQL, *self.minutes),
            "distance": _numeric_range_sql("trip_distance", *self.miles),
            "fare": _numeric_range_sql("fare_amount", *self.fare),
            "total": "total_amount > 0 AND NOT isnan(total_amount)",
            "passengers": _numeric_range_sql("passenger_count", *self.passengers),
            "pickup_location": "pulocationid IS NOT NULL",
            "dropoff_location": "dolocationid IS NOT NULL",
        }

    def all_tests(self) -> str:
        """Return a SQL predicate that is true if a trip passes every rule, else false or null."""
        return " AND ".join(self.tests().values())


DEFAULT_RULES = QualityRules()


def _numeric_range_sql(expr: str, low: float, high: float) -> str:
    return f"{expr} >= double('{low}') AND {expr} <= double('{high}')"


def _time_range_sql(time_col: str, start: date, end: date) -> str:
    return (
        f"{time_col} >= TIMESTAMP_NTZ '{start}' AND {time_col} < TIMESTAMP_NTZ '{end}'"
    )


def filter_months(
    df: DataFrame, months: Iterable[Month], time_col: str = PICKUP
) -> DataFrame:
    """Return rows whose ``time_col`` falls in any of the months, regardless of source file."""
    date_ranges = []
    for month in sorted(set(months)):
        if date_ranges and date_ranges[-1][1] == month.start:
            date_ranges[-1][1] = month.end
        else:
            date_ranges.append([month.start, month.end])
    return df.filter(
        " OR ".join(_time_range_sql(time_col, *bounds) for bounds in date_ranges)
        or "false"
    )


def filter_period(
    df: DataFrame,
    period: Period,
    time_col: str = PICKUP,
    cut_off: datetime | None = DEFAULT_CUT_OFF,
) -> DataFrame:
    """Return rows within the period, excluding those later than ``cut_off`` on that same day."""
    filtered = filter_months(df, period, time_col)
    if cut_off is None:
        return filtered
    day_end = cut_off.date() + timedelta(days=1)
    return filtered.filter(
        f"{time_col} <= TIMESTAMP_NTZ '{cut_off}' OR {time_col} >= TIMESTAMP_NTZ '{day_end}'"
    )


def filter_valid_trips(
    raw: DataFrame, rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """Return the raw rows that pass every rule."""
    return raw.filter(rules.all_tests())


def rejected_trips(raw: DataFrame, rules: QualityRules = DEFAULT_RULES) -> DataFrame:
    """Return the invalid raw rows, with the names of all failed rules in ``reasons``."""
    reasons_sql = ", ".join(
        f"if({predicate}, NULL, '{name}')" for name, predicate in rules.tests().items()
    )
    rejected = raw.filter(f"({rules.all_tests()}) IS NOT TRUE")
    return rejected.selectExpr("*", f"concat_ws(',', {reasons_sql}) AS reasons")


def prepare_valid_trips(
    raw: DataFrame, rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """Return valid trips for analysis, with fact table column names and unrounded values.

    Adds ``fecha`` (pickup date), ``month`` (first day of the pickup month) and ``minutes``
    (duration). Spark prunes any columns that are not used downstream.
    """
    return filter_valid_trips(raw, rules).selectExpr(
        f"* EXCEPT ({PICKUP}, {DROPOFF}, pulocationid, dolocationid)",
        f"{PICKUP} AS pickup_datetime",
        f"{DROPOFF} AS dropoff_datetime",
        "pulocationid AS pickup_location_id",
        "dolocationid AS dropoff_location_id",
        "coalesce(vendorid, 0) AS vendor_id",
        "coalesce(payment_type, 0) AS payment_id",
        f"date({PICKUP}) AS fecha",
        f"trunc(date({PICKUP}), 'month') AS month",
        f"{_DURATION_MINUTES_SQL} AS minutes",
    )
