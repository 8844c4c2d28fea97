"""Test iterative graph algorithms and model fitting on degenerate inputs."""

import random
from datetime import date

import pytest

from farehouse.analytics.sharing import shareable_trips
from farehouse.audits.fares import route_fare_clipping
from farehouse.graph.catchments import zone_catchments
from farehouse.graph.communities import zone_communities
from farehouse.graph.paths import zone_fastest_paths
from farehouse.graph.rank import zone_flow_rank
from farehouse.models import trip_outcomes
from farehouse.models.anomalies import trip_anomaly_scores
from farehouse.models.forecast import zone_demand_forecast
from farehouse.models.segments import trip_segments
from farehouse.models.survival import fit_ridge_logistic
from farehouse.models.tariff import fare_tariff_fit
from tests import brute_force
from tests.compare import assert_same_rows
from tests.made_up import (
    generate_overlapping_trips,
    make_raw_df,
    make_trip,
    make_valid_df,
)


def make_trips_for_routes(*routes: tuple[int, int], **overrides) -> list[dict]:
    return [
        make_trip(pulocationid=src, dolocationid=dst, **overrides)
        for src, dst in routes
    ]


@pytest.fixture
def check(spark):
    def run_and_verify(analysis, verify, rows):
        trips_df = make_valid_df(spark, rows)
        result = analysis(trips_df).toArrow().to_pandas()
        verify(result, trips_df.toArrow().to_pandas())
        return result

    return run_and_verify


def test_rank_handles_long_cycle_hub_and_dangling_nodes(check):
    cycle = [(n, (n + 1) % 30) for n in range(30)]
    hub = [(n, 100) for n in range(101, 140)]
    check(
        zone_flow_rank,
        brute_force.check_rank,
        make_trips_for_routes(*cycle, *hub, (101, 0), (200, 200)),
    )


def test_fastest_paths_break_ties_by_fewest_hops(check):
    rows = (
        make_trips_for_routes((1, 2), (2, 3), (3, 4), (4, 5)) * 3
        + make_trips_for_routes((1, 3), seconds=1200.9) * 3
    )
    paths = check(
        zone_fastest_paths,
        brute_force.check_paths,
        rows + make_trips_for_routes((1, 5)) * 2,
    )
    assert paths.query("origin_id == 1 and destination_id == 5").links.item() == 3


def test_catchments_follow_long_chains_into_long_cycles(spark):
    chain = [(n, n + 1) for n in range(20)]
    catchments_df = zone_catchments(
        make_valid_df(
            spark, make_trips_for_routes(*chain, (20, 13), (31, 30), (40, 40))
        )
    )
    sizes = {
        (row.catchment_id, row.catchment_size, row.catchment_trips)
        for row in catchments_df.collect()
    }
    assert sizes == {(0, 21, 21), (30, 2, 1), (40, 1, 1)}


def test_communities_on_symmetric_graphs_do_not_oscillate(check):
    ring = [(n, (n + 1) % 8) for n in range(8)]
    bipartite = [(src, dst) for src in (10, 11, 12) for dst in (20, 21, 22)]
    check(
        zone_communities,
        brute_force.check_communities,
        make_trips_for_routes(*ring, *bipartite),
    )


def test_clipping_stops_after_ten_iterations(check):
    fares = [1.0] * 30 + [1 + 0.002 * 3**power for power in range(12)]
    rows = [make_trip(fare_amount=fare) for fare in fares]
    result = check(route_fare_clipping, brute_force.check_clipping, rows)
    assert (result.rounds.item(), result.kept.item()) == (10, 32)


def test_tariff_handles_exact_fit_collinearity_constant_feature_and_small_sample(check):
    rng = random.Random(0)
    rows = [
        make_trip("2023-04-10 08:00:00", 60 + n * n, trip_distance=1.0 + n)
        for n in range(29)
    ]
    for n in range(1, 41):
        miles = rng.uniform(1, 150)
        seconds = rng.randrange(60, 9000)
        fare = 3 + 2.5 * miles + 0.7 * seconds / 60
        rows += [
            make_trip(
                "2023-01-10 08:00:00", seconds, trip_distance=miles, fare_amount=fare
            ),
            make_trip(
                "2023-02-10 08:00:00", 70 * n, trip_distance=0.3 * n, fare_amount=fare
            ),
            make_trip(
                "2023-03-10 08:00:00", seconds, trip_distance=0.7, fare_amount=fare
            ),
        ]
    fits = check(fare_tariff_fit, brute_force.check_tariff, rows)
    assert list(fits.dropna().periodo) == ["2023-01"]


@pytest.mark.parametrize("distinct", [1, 3, 7])
def test_segments_handle_few_nearly_identical_trips(check, distinct):
    rows = [make_trip(seconds=600 + n) for n in range(distinct)] * 3
    check(trip_segments, brute_force.check_segments, rows)


def test_models_handle_empty_training_set_and_constant_label(spark):
    train_df = trip_outcomes.filter_card_trips(
        make_valid_df(spark, [make_trip(), make_trip()])
    )
    holdout_df = make_valid_df(
        spark, make_trips_for_routes((8, 9), trip_distance=200.0)
    )

    def fit_predict_duration(df):
        model = trip_outcomes.fit_duration_model(df)
        return (
            trip_outcomes.predict_duration(model, holdout_df).first().predicted_minutes
        )

    def fit_predict_tip(df):
        model = trip_outcomes.fit_tip_model(df)
        return trip_outcomes.predict_tip(model, holdout_df).first().tip_probability

    assert (
        fit_predict_duration(train_df.limit(0)),
        fit_predict_duration(train_df),
    ) == (None, 300)
    assert (fit_predict_tip(train_df.limit(0)), fit_predict_tip(train_df)) == (
        0.5,
        0.25,
    )


def test_predictions_have_no_target_leakage(spark):
    rows = generate_overlapping_trips(400, seed=3)
    train_rows = [row for row in rows if row["_anio"] == 2023]
    holdout_trip = make_trip("2024-01-10 08:00:00")
    relabeled_trip = make_trip(
        "2024-01-10 08:00:00", seconds=5000, tip_amount=9.0, total_amount=19.0
    )
    train_df = make_valid_df(spark, train_rows)
    holdout_df = make_valid_df(spark, [holdout_trip, relabeled_trip])

    durations_df = trip_outcomes.predict_duration(
        trip_outcomes.fit_duration_model(train_df), holdout_df
    )
    tip_model = trip_outcomes.fit_tip_model(trip_outcomes.filter_card_trips(train_df))
    assert len({row[-1] for row in durations_df.collect()}) == 1
    assert (
        len(
            {
                row[-1]
                for row in trip_outcomes.predict_tip(tip_model, holdout_df).collect()
            }
        )
        == 1
    )

    forecast_without_holdout, forecast_with_holdout = (
        zone_demand_forecast(trips_df, date(2024, 1, 1)).drop("actual_trips")
        for trips_df in (train_df, train_df.union(holdout_df))
    )
    assert_same_rows(forecast_with_holdout, forecast_without_holdout)


def test_logistic_weights_stay_finite_for_separable_labels_and_constant_features(spark):
    train_df = spark.range(2).selectExpr("1000 * id AS x", "5 AS same", "id AS label")
    slope, constant_weight, intercept = fit_ridge_logistic(
        train_df, ["x", "same"], "label"
    )
    assert (
        0 < slope < 1
        and constant_weight == 0
        and intercept == pytest.approx(-500 * slope)
    )
    assert fit_ridge_logistic(train_df.where("label = 1"), ["x"], "label") is None


def test_injected_outliers_are_flagged_as_anomalies(spark):
    rng = random.Random(0)
    rows = [
        make_trip(seconds=rng.gauss(600, 60), total_amount=rng.uniform(10, 13))
        for _ in range(200)
    ]
    rows += [make_trip(seconds=9000), make_trip(total_amount=400.0)]
    rows += [make_trip(fare_amount=90.0, total_amount=95.0)]
    flagged_df = trip_anomaly_scores(make_raw_df(spark, rows)).where("is_anomaly")
    assert sorted(row.main_signal for row in flagged_df.collect()) == [
        "fare",
        "markup",
        "pace",
    ]


@pytest.mark.parametrize("others", [5, 18])
def test_outlier_without_close_peers_is_flagged(spark, others):
    outlier = make_trip(
        fare_amount=999.0, total_amount=999.0, ratecodeid=5.0, pulocationid=9
    )
    flagged_df = trip_anomaly_scores(
        make_raw_df(spark, [make_trip()] * others + [outlier])
    ).where("is_anomaly")
    assert flagged_df.select("fare_amount", "main_signal").collect() == [(999, "fare")]


def test_trips_marginally_over_seat_capacity_are_not_shareable(spark):
    rows = make_trips_for_routes((1, 2), (3, 4), (3, 4), passenger_count=2.0)
    rows += make_trips_for_routes((1, 2), passenger_count=2.0000000000001)
    result_df = shareable_trips(make_valid_df(spark, rows))
    assert sorted(result_df.collect()) == [(1, 2, 2, 0, 0), (3, 4, 2, 1, 2)]


@pytest.mark.parametrize("seats", [2, 6])
def test_sharing_handles_custom_seat_capacity_and_arbitrary_party_sizes(spark, seats):
    rng = random.Random(seats)
    party_sizes = [
        rng.choice([rng.randint(1, 8), 1, rng.uniform(1, 8)]) * 1.0 for _ in range(200)
    ]
    match_counts = [
        sum(a + b <= seats for b in party_sizes) - (2 * a <= seats) for a in party_sizes
    ]
    trips_df = make_valid_df(
        spark, [make_trip(passenger_count=size) for size in party_sizes]
    )
    expected = (1, 2, 200, sum(match_counts) // 2, sum(map(bool, match_counts)))
    assert shareable_trips(trips_df, seats=seats).collect() == [expected]
