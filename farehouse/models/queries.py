"""Predefined model training and prediction queries over the tables in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from farehouse.models import (
    anomalies,
    forecast,
    segments,
    survival,
    tariff,
    trip_outcomes,
)
from farehouse.period import DEFAULT_PERIOD
from farehouse.schemas import ROUTE_COLUMNS
from farehouse.sources.datasets import read_passengers, read_raw_trips, read_valid_trips

LAST_QUARTER_START = date(2024, 10, 1)


def fare_tariff_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each month's effective base fare, per-mile rate and per-minute rate."""
    return tariff.fare_tariff_fit(read_valid_trips(spark, data_dir))


def trip_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict durations for the last quarter's trips, training on earlier trips."""
    train_df, test_df = _split(read_valid_trips(spark, data_dir))
    predictions_df = trip_outcomes.predict_duration(
        trip_outcomes.fit_duration_model(train_df), test_df
    )
    return predictions_df.selectExpr(
        "pickup_datetime",
        *ROUTE_COLUMNS,
        "trip_distance",
        "minutes AS actual_minutes",
        "predicted_minutes",
    )


def card_tip_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict tip probability for the last quarter's card trips, training on earlier card trips."""
    train_df, test_df = _split(
        trip_outcomes.filter_card_trips(read_valid_trips(spark, data_dir))
    )
    predictions_df = trip_outcomes.predict_tip(
        trip_outcomes.fit_tip_model(train_df), test_df
    )
    return predictions_df.select(
        "pickup_datetime",
        "dropoff_datetime",
        *ROUTE_COLUMNS,
        "tipped",
        "tip_probability",
    )


def zone_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual daily pickups per location for the last month's first 28 days."""
    trips = read_valid_trips(spark, data_dir)
    return forecast.zone_demand_forecast(trips, DEFAULT_PERIOD.last.start)


def trip_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster trips into five segments by distance, duration and fare."""
    return segments.trip_segments(read_valid_trips(spark, data_dir))


def trip_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every raw trip with its anomaly score relative to its peers and its main signal."""
    return anomalies.trip_anomaly_scores(read_raw_trips(spark, data_dir))


def passenger_survival_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weights of a survival classifier fitted on the numeric passenger columns."""
    return survival.passenger_survival_model(read_passengers(spark, data_dir))


def _split(trips: DataFrame) -> tuple[DataFrame, DataFrame]:
    cutoff = f"TIMESTAMP_NTZ '{LAST_QUARTER_START}'"
    return trips.filter(f"pickup_datetime < {cutoff}"), trips.filter(
        f"pickup_datetime >= {cutoff}"
    )
