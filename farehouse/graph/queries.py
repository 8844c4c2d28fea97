"""Predefined graph queries over the trips in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from farehouse.graph import balancing, catchments, communities, paths, rank
from farehouse.period import DEFAULT_PERIOD
from farehouse.sources.datasets import read_valid_trips


def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank locations by their visit probability in a random walk over the trip graph."""
    return rank.zone_flow_rank(read_valid_trips(spark, data_dir))


def zone_fastest_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the travel-time matrix from shortest paths over routes with enough trips."""
    return paths.zone_fastest_paths(read_valid_trips(spark, data_dir))


def zone_catchments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group locations into catchment areas by linking each to its top destination."""
    return catchments.zone_catchments(read_valid_trips(spark, data_dir))


def zone_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect service areas as densely connected communities in the trip graph."""
    return communities.zone_communities(read_valid_trips(spark, data_dir))


def flow_matrix_balancing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each route's final-year trip count with the count expected from growth alone."""
    trips = read_valid_trips(spark, data_dir)
    return balancing.flow_matrix_balancing(trips, DEFAULT_PERIOD.last.year)
