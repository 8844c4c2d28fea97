"""Predefined report queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from farehouse.analytics import demand, revenue, routes, sharing, sketches
from farehouse.period import DEFAULT_PERIOD
from farehouse.schemas import TRIP
from farehouse.sources.datasets import read_raw_trips, read_table, read_valid_trips


def borough_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips, revenue and mean duration for each origin-destination borough pair."""
    zones = read_table(spark, data_dir, "zone_lookup")
    return revenue.borough_flow_matrix(read_valid_trips(spark, data_dir), zones)


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up revenue and its main components by year, month, vendor and rate code."""
    return revenue.revenue_rollup(read_valid_trips(spark, data_dir))


def daily_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily trips and revenue, with a 7-day moving average and a year-to-date total."""
    return revenue.daily_revenue_trend(read_valid_trips(spark, data_dir))


def zone_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each pickup location's monthly trips and revenue year over year."""
    return revenue.zone_year_over_year(
        read_valid_trips(spark, data_dir), DEFAULT_PERIOD.last.year
    )


def payment_mix_and_tips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment type's monthly trip share and tip metrics."""
    return revenue.payment_mix_and_tips(read_valid_trips(spark, data_dir))


def weekday_hour_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each location's demand and traffic speed by weekday and hour."""
    return demand.weekday_hour_demand(read_valid_trips(spark, data_dir))


def peak_trips_in_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's peak number of concurrent trips, a lower bound on fleet size."""
    return demand.peak_trips_in_progress(read_valid_trips(spark, data_dir))


def wait_for_next_pickup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean wait from a dropoff to the next pickup at each location, by hour."""
    return demand.wait_for_next_pickup(read_valid_trips(spark, data_dir))


def top_routes_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's ten busiest routes with their rank in the previous month."""
    return routes.top_routes_per_month(read_valid_trips(spark, data_dir))


def route_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact p50, p90 and p99 trip durations per route, for weekdays and weekends."""
    return routes.route_duration_percentiles(read_valid_trips(spark, data_dir))


def shareable_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trips on each route that could have shared a cab with another trip."""
    return sharing.shareable_trips(read_valid_trips(spark, data_dir))


def approx_monthly_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated percentiles of distance, fare and total in each monthly file."""
    return sketches.approx_monthly_quantiles(read_raw_trips(spark, data_dir))


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct values in each trip column."""
    return sketches.approx_distinct_profile(
        read_raw_trips(spark, data_dir).select(TRIP.names)
    )


def approx_rolling_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each day's distinct route count over a trailing 28-day window."""
    return sketches.approx_rolling_routes(read_valid_trips(spark, data_dir))


def approx_heavy_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the routes that account for at least 0.2% of all trips."""
    return sketches.heavy_routes(read_valid_trips(spark, data_dir))
