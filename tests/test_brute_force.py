"""Test iterative, approximate and ML queries against brute-force results or holdout trips."""

import math

import numpy as np
import pandas as pd
import pytest

from farehouse.analytics import queries as analytics
from farehouse.audits import queries as audits
from farehouse.graph import queries as graph
from farehouse.models import queries as models
from farehouse.schemas import ROUTE_COLUMNS, TRIP
from tests import brute_force
from tests.compare import select

parametrize_all_datasets = pytest.mark.parametrize(
    "data", ["sample", "awkward", "empty"]
)
parametrize_sample_dataset = pytest.mark.parametrize("data", ["sample"])


def of(query):
    return pytest.mark.parametrize("query", [query])


@pytest.fixture
def rows(result) -> pd.DataFrame:
    return result.to_pandas()


@pytest.fixture
def trips(data_dir) -> pd.DataFrame:
    return select("FROM valid", data_dir)


@parametrize_all_datasets
@of(graph.zone_communities)
def test_communities_are_locally_optimal(rows, trips):
    brute_force.check_communities(rows, trips)


@parametrize_all_datasets
@of(graph.zone_flow_rank)
def test_rank_matches_stationary_distribution(rows, trips):
    brute_force.check_rank(rows, trips)


@parametrize_all_datasets
@of(graph.zone_fastest_paths)
def test_paths_match_floyd_warshall(rows, trips):
    brute_force.check_paths(rows, trips)


@parametrize_all_datasets
@of(graph.flow_matrix_balancing)
def test_balancing_matches_iterative_proportional_fitting(rows, trips):
    year_flags = trips.assign(old=trips.periodo < "2024", new=trips.periodo >= "2024")
    routes = (
        year_flags.groupby(list(ROUTE_COLUMNS))[["old", "new"]]
        .sum()
        .query("old > 0 and new > 0")
    )
    fitted = routes.old.astype(float)
    for endpoint in ROUTE_COLUMNS * 20:
        fitted *= routes.new.groupby(endpoint).transform("sum") / fitted.groupby(
            endpoint
        ).transform("sum")
    expected = routes.assign(fitted=fitted).reset_index()
    np.testing.assert_allclose(
        rows.sort_values(list(ROUTE_COLUMNS)), expected.astype(float), rtol=1e-10
    )


@parametrize_all_datasets
@of(audits.route_fare_clipping)
def test_clipping_matches_brute_force_per_route(rows, trips):
    brute_force.check_clipping(rows, trips)


@parametrize_all_datasets
@of(analytics.approx_monthly_quantiles)
def test_quantile_estimates_are_within_rank_tolerance(rows, data_dir):
    raw_df = select("FROM raw", data_dir)
    long_df = raw_df.melt(
        ["_anio", "_mes"], ["trip_distance", "fare_amount", "total_amount"]
    )
    groups = (
        long_df[np.isfinite(long_df.value)].groupby(["_anio", "_mes", "variable"]).value
    )
    assert len(rows) == 5 * groups.ngroups
    for key, estimates in rows.sort_values("pct").groupby(["anio", "mes", "measure"]):
        values = np.sort(groups.get_group(key))
        n = len(values)
        assert list(estimates.pct) == [1, 25, 50, 75, 99]
        assert (
            estimates.estimate.is_monotonic_increasing
            and (estimates.value_count == n).all()
        )
        for row in estimates.itertuples():
            min_rank = max(math.floor((row.pct / 100 - 0.002) * n), 1)
            max_rank = min(math.ceil((row.pct / 100 + 0.002) * n) + 1, n)
            assert values[min_rank - 1] <= row.estimate <= values[max_rank - 1]


@parametrize_all_datasets
@of(analytics.approx_distinct_profile)
def test_distinct_estimates_are_within_five_percent(rows, data_dir):
    raw_df = select("FROM raw", data_dir)
    assert list(rows.column_name) == TRIP.names
    for row in rows.itertuples():
        column = raw_df[row.column_name]
        assert row.present == column.count()
        assert row.distinct_estimate == pytest.approx(
            column.nunique(), 0.05, min(row.present, 2)
        )


@parametrize_all_datasets
@of(analytics.approx_rolling_routes)
def test_rolling_route_estimates_are_within_five_percent(rows, trips):
    assert sorted(rows.fecha) == sorted(set(trips.fecha))
    days = np.array([day.toordinal() for day in trips.fecha])
    route_ids = trips.groupby(list(ROUTE_COLUMNS)).ngroup().to_numpy()
    for row in rows.itertuples():
        window_routes = route_ids[
            (days <= row.fecha.toordinal()) & (days > row.fecha.toordinal() - 28)
        ]
        assert row.trips_28d == len(window_routes)
        assert row.routes_28d == pytest.approx(
            len(np.unique(window_routes)), rel=0.05, abs=2
        )


@parametrize_all_datasets
@of(models.fare_tariff_fit)
def test_tariff_matches_least_squares(rows, trips):
    brute_force.check_tariff(rows, trips)


@parametrize_all_datasets
@of(models.trip_segments)
def test_centroids_match_segment_means(rows, trips):
    brute_force.check_segments(rows, trips)


@parametrize_all_datasets
@of(models.trip_duration_model)
def test_predicts_valid_duration_for_every_holdout_trip(rows, trips):
    holdout_df = trips[trips.periodo >= "2024-10"]
    assert sorted(rows.actual_minutes) == sorted(holdout_df.minutes)
    assert rows.predicted_minutes.between(1, 300).all()


@parametrize_sample_dataset
@of(models.trip_duration_model)
def test_duration_model_beats_median_baseline_on_holdout(rows, trips):
    median = trips[trips.periodo < "2024-10"].minutes.median()
    mae = (rows.actual_minutes - rows.predicted_minutes).abs().mean()
    assert mae < 0.5 * (rows.actual_minutes - median).abs().mean()


@parametrize_all_datasets
@of(models.card_tip_model)
def test_predicts_tip_probability_for_every_holdout_card_trip(rows, trips):
    holdout_df = trips[(trips.periodo >= "2024-10") & (trips.payment_type == 1)]
    assert (len(rows), rows.tipped.sum()) == (
        len(holdout_df),
        (holdout_df.tip_amount > 0).sum(),
    )
    assert rows.tip_probability.between(0, 1).all()


@parametrize_sample_dataset
@of(models.card_tip_model)
def test_tip_model_auc_exceeds_threshold_on_holdout(rows):
    num_tipped = rows.tipped.sum()
    u_statistic = (
        rows.tip_probability.rank()[rows.tipped].sum()
        - num_tipped * (num_tipped + 1) / 2
    )
    assert u_statistic / (num_tipped * (len(rows) - num_tipped)) > 0.65


@parametrize_all_datasets
@of(models.zone_demand_forecast)
def test_forecast_covers_four_weeks_for_every_known_location(rows, trips):
    known_locations = set(trips[trips.periodo < "2024-12"].pickup_location_id)
    days = pd.date_range("2024-12-01", "2024-12-28").date
    actual = trips.groupby(["pickup_location_id", "fecha"]).size().to_dict()
    expected = {
        (location, day): actual.get((location, day), 0)
        for location in known_locations
        for day in days
    }
    assert rows.set_index(["location_id", "fecha"]).actual_trips.to_dict() == expected
    assert len(rows) == len(expected)
    assert rows.forecast_trips.between(0, np.inf, inclusive="left").all()


@parametrize_sample_dataset
@of(models.zone_demand_forecast)
def test_forecast_beats_seasonal_naive_baseline(rows, trips):
    last_week = trips[
        trips.pickup_datetime.between("2024-11-24", "2024-12-01", inclusive="left")
    ]
    counts = (
        last_week.groupby(["pickup_location_id", last_week.pickup_datetime.dt.weekday])
        .size()
        .to_dict()
    )
    baseline = [
        counts.get((row.location_id, row.fecha.weekday()), 0)
        for row in rows.itertuples()
    ]
    squared_error = np.square(rows.actual_trips - rows.forecast_trips).sum()
    assert squared_error < 0.7 * np.square(rows.actual_trips - baseline).sum()


@parametrize_all_datasets
@of(models.trip_anomaly_scores)
def test_every_raw_row_has_finite_anomaly_score(rows, trips, data_dir):
    assert len(rows) == len(select("SELECT 1 FROM raw_trips", data_dir))
    assert rows.is_valid.sum() == len(trips)
    assert rows.anomaly_score.between(0, np.inf, inclusive="left").all()
    assert rows.unscored.notna().equals(rows.filter(like="_z").isna().any(axis=1))


@parametrize_sample_dataset
@of(models.trip_anomaly_scores)
def test_anomaly_rate_is_low_and_extreme_totals_are_flagged(rows):
    valid_df = rows[rows.is_valid]
    outliers_df = valid_df[valid_df.total_amount >= 1e6]
    assert (
        len(outliers_df)
        and outliers_df.is_anomaly.all()
        and (outliers_df.main_signal == "markup").all()
    )
    assert valid_df.is_anomaly.mean() < 0.02 and valid_df.detour_z.notna().all()


@parametrize_all_datasets
@of(models.passenger_survival_model)
def test_survival_weights_minimize_regularized_loss(rows, data_dir):
    assert list(rows.term) == ["age", "fare", "parch", "pclass", "sibsp", "intercept"]
    passengers = select("FROM passengers", data_dir).assign(intercept=1.0)
    if passengers.empty:
        assert rows.weight.isna().all()
        return
    for term in rows.term:
        non_null_values = np.sort(passengers[term].dropna())
        passengers[term] = passengers[term].fillna(
            non_null_values[len(non_null_values) // 2]
        )
    passengers = passengers[passengers.survived.isin([0, 1])]
    x = passengers[rows.term].to_numpy(float)
    weights = rows.weight.to_numpy()
    penalty_mask = np.array([1, 1, 1, 1, 1, 0])
    probabilities = 1 / (1 + np.exp(-x @ weights))
    gradient = (
        x.T @ (probabilities - passengers.survived.to_numpy()) + penalty_mask * weights
    )
    hessian = (x.T * probabilities * (1 - probabilities)) @ x + np.diag(penalty_mask)
    assert np.abs(np.linalg.solve(hessian, gradient)).max() < 1e-7
