import pytest

from farehouse.operators.impute import impute_distance_by_route, impute_median
from farehouse.operators.ordering import preview
from farehouse.runtime import create_local_dataframe
from farehouse.schemas import BIGINT, DOUBLE, INT, schema
from tests.made_up import NAN, make_raw_df, make_trip


def test_impute_median_uses_upper_median_and_preserves_types(spark):
    large_int = 2**60 + 1
    rows = [
        (1, 1.0, large_int),
        (2, 2.0, large_int),
        (3, 9.0, 1),
        (4, NAN, None),
        (None, None, None),
    ]
    df = create_local_dataframe(spark, rows, schema(even=INT, odd=DOUBLE, exact=BIGINT))
    imputed_df = impute_median(df, df.columns)
    assert imputed_df.dtypes == df.dtypes
    assert imputed_df.collect() == [*rows[:3], (4, 2.0, large_int), (3, 2.0, large_int)]


def test_impute_median_reports_column_with_all_values_missing(spark):
    df = create_local_dataframe(
        spark, [(1.0, NAN), (None, None)], schema(age=DOUBLE, fare=DOUBLE)
    )
    with pytest.raises(ValueError, match="column fare$"):
        impute_median(df, df.columns)


def test_impute_distance_falls_back_from_route_to_pickup_to_all_trips(spark):
    observed = [(1, 2, 1.0), (1, None, 5.0), (3, 4, 9.0), (None, 4, 9.0)]
    missing = [(1, 2, 0.0), (1, None, NAN), (None, 4, None)]
    rows = [
        make_trip(pulocationid=a, dolocationid=b, trip_distance=x)
        for a, b, x in observed + missing
    ]
    imputed_df = preview(
        impute_distance_by_route(make_raw_df(spark, rows)), order=["filled_distance"]
    )
    assert [row[-2:] for row in imputed_df.collect()] == [
        (1.0, "route"),
        (5.0, "pickup"),
        (9.0, "all"),
    ]


def test_impute_distance_returns_null_without_valid_distances(spark):
    imputed_df = impute_distance_by_route(
        make_raw_df(spark, [make_trip(trip_distance=0.0)])
    )
    assert [row[-2:] for row in imputed_df.collect()] == [(None, None)]
