"""Check result ``rows`` against brute-force reference computations over all valid ``trips``."""

import numpy as np
import pandas as pd

from farehouse.schemas import ROUTE_COLUMNS


def _build_flow_matrix(trips: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    ids = np.unique(trips[list(ROUTE_COLUMNS)])
    flows = np.zeros((len(ids), len(ids)))
    np.add.at(
        flows, tuple(np.searchsorted(ids, trips[column]) for column in ROUTE_COLUMNS), 1
    )
    return ids, flows


def check_rank(rows: pd.DataFrame, trips: pd.DataFrame) -> None:
    ids, flows = _build_flow_matrix(trips)
    rows = rows.sort_values("location_id")
    assert list(rows.location_id) == list(ids)
    flows[flows.sum(axis=1) == 0] = 1
    transition_matrix = flows / flows.sum(axis=1, keepdims=True)
    scores = np.linalg.solve(
        np.eye(len(ids)) - 0.85 * transition_matrix.T, np.ones(len(ids))
    )
    assert np.abs(rows.score - scores / scores.sum()).sum() < 1e-9


def check_paths(rows: pd.DataFrame, trips: pd.DataFrame) -> None:
    ids, _ = _build_flow_matrix(trips)
    direct_seconds = np.full((len(ids), len(ids)), np.inf)
    durations = (trips.dropoff_datetime - trips.pickup_datetime) // pd.Timedelta(
        seconds=1
    )
    for route, times in durations.groupby([trips[column] for column in ROUTE_COLUMNS]):
        if len(times) >= 3:
            direct_seconds[tuple(np.searchsorted(ids, route))] = sorted(times)[
                len(times) // 2
            ]
    seconds = direct_seconds.copy()
    hops = np.ones_like(direct_seconds)
    for via in range(len(ids)):
        via_seconds = seconds[:, [via]] + seconds[via]
        via_hops = hops[:, [via]] + hops[via]
        is_shorter = (via_seconds < seconds) | (
            (via_seconds == seconds) & (via_hops < hops)
        )
        seconds = np.where(is_shorter, via_seconds, seconds)
        hops = np.where(is_shorter, via_hops, hops)
    np.fill_diagonal(seconds, np.inf)
    src, dst = np.nonzero(np.isfinite(seconds))
    expected = np.column_stack(
        [
            ids[src],
            ids[dst],
            seconds[src, dst],
            hops[src, dst],
            direct_seconds[src, dst],
        ]
    )
    actual = (
        rows.sort_values(["origin_id", "destination_id"]).astype(float).fillna(np.inf)
    )
    np.testing.assert_array_equal(actual, expected)


def check_communities(rows: pd.DataFrame, trips: pd.DataFrame) -> None:
    ids, flows = _build_flow_matrix(
        trips[trips.pickup_location_id != trips.dropoff_location_id]
    )
    weights = flows + flows.T
    rows = rows.sort_values("location_id")
    assert list(rows.location_id) == list(ids)
    assert list(rows.degree) == list(weights.sum(axis=1))
    assert (
        rows.groupby("community_id").location_id.transform("min") == rows.community_id
    ).all()
    if rows.empty:
        return
    norm_weights = weights / weights.sum()
    modularity_matrix = norm_weights - np.outer(
        norm_weights.sum(axis=1), norm_weights.sum(axis=1)
    )

    def compute_modularity(labels: np.ndarray) -> float:
        return modularity_matrix[labels[:, None] == labels].sum()

    labels = rows.community_id.to_numpy()
    upper_bound = compute_modularity(labels) + 0.001
    move_masks = [ids == node for node in ids] + [
        labels == label for label in set(labels)
    ]
    for target in set(labels):
        assert all(
            compute_modularity(np.where(mask, target, labels)) <= upper_bound
            for mask in move_masks
        )


def check_clipping(rows: pd.DataFrame, trips: pd.DataFrame) -> None:
    expected = []
    for route, group in trips.groupby(list(ROUTE_COLUMNS)).fare_amount:
        fares, passes = group.to_numpy(), 0
        while (
            passes < 10
            and (
                is_outlier := abs(fares - fares.mean()) > 3 * fares.std() + 0.001
            ).any()
        ):
            fares, passes = fares[~is_outlier], passes + 1
        inlier_stats = (len(fares), fares.mean(), fares.min(), fares.max())
        expected.append((*route, len(group), *inlier_stats, passes))
    np.testing.assert_allclose(
        rows.sort_values(list(ROUTE_COLUMNS)), np.reshape(expected, (-1, 8)), 1e-12
    )


def check_tariff(rows: pd.DataFrame, trips: pd.DataFrame) -> None:
    standard_trips = trips[trips.ratecodeid == 1]
    by_month = standard_trips.groupby(
        standard_trips.pickup_datetime.dt.strftime("%Y-%m")
    )
    assert sorted(rows.periodo) == list(by_month.groups)
    for _, row in rows.iterrows():
        month_trips = by_month.get_group(row.periodo)
        x = np.column_stack(
            [np.ones(len(month_trips)), month_trips.trip_distance, month_trips.minutes]
        )
        coeffs, _, rank, _ = np.linalg.lstsq(x, month_trips.fare_amount, rcond=1e-10)
        expected = [
            *coeffs,
            np.sqrt(np.mean(np.square(x @ coeffs - month_trips.fare_amount))),
        ]
        if len(month_trips) < 30 or rank < 3:
            expected = [np.nan] * 4
        np.testing.assert_allclose(
            row[1:].astype(float), [len(month_trips), *expected], 0, 1e-8
        )


def check_segments(rows: pd.DataFrame, trips: pd.DataFrame) -> None:
    points = np.log(trips[["trip_distance", "minutes", "fare_amount"]].to_numpy())
    centroids = rows[["log_distance", "log_minutes", "log_fare"]].to_numpy()
    assert list(rows.segment) == list(
        range(1, min(5, len(np.unique(points, axis=0))) + 1)
    )
    assert centroids.tolist() == sorted(centroids.tolist())
    for index, centroid in enumerate(centroids):
        members = points[
            np.square(points[:, None] - centroids).sum(axis=2).argmin(axis=1) == index
        ]
        assert rows.trips[index] == len(members) > 0
        assert np.linalg.norm(members.mean(axis=0) - centroid) <= 0.02
