"""Test that clustering and forecasting report correct values, beat simple baselines and are deterministic."""

from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridheat.grid import STREET_GRID
from gridheat.operators import clustering, forecasting
from gridheat.plans import maps, trends
from gridheat.plans.inputs import load_pickups, load_points
from gridheat.sources.tables import create_local_df
from tests.support import get_expected_result, run_duckdb, to_tuples

POINTS_SCHEMA = "lon double, lat double"


def compute_squared_distances(points, centers):
    return ((np.asarray(points)[:, None] - np.asarray(centers)[None]) ** 2).sum(axis=2)


def test_pickup_centers(spark, data_dir):
    statement = """WITH $trips SELECT lon, lat FROM points
        WHERE floor(lon / 1e-2) BETWEEN -7450 AND -7370 AND floor(lat / 1e-2) BETWEEN 4050 AND 4090"""
    points = np.array(to_tuples(run_duckdb(data_dir, statement)))
    rows = sorted(to_tuples(maps.pickup_centers(spark, data_dir)))
    centers = [row[1:3] for row in rows]
    assert [row[0] for row in rows] == list(range(1, 21)) and centers == sorted(
        set(centers)
    )

    sq_distances = compute_squared_distances(points, centers)
    for index, (_, lon, lat, n_points, sum_squares) in enumerate(rows):
        in_cluster = sq_distances.argmin(axis=1) == index
        assert n_points == in_cluster.sum() > 0
        assert sum_squares == pytest.approx(
            sq_distances[in_cluster, index].sum(), rel=1e-9, abs=1e-12
        )
        assert np.linalg.norm(points[in_cluster].mean(axis=0) - (lon, lat)) <= 0.001

    top_cells = Counter(map(tuple, np.floor(points / 0.01))).most_common(20)
    baseline_centers = (np.array([cell for cell, _ in top_cells]) + 0.5) * 0.01
    assert (
        sq_distances.min(axis=1).sum()
        < 0.5 * compute_squared_distances(points, baseline_centers).min(axis=1).sum()
    )
    assert (
        sorted(
            to_tuples(
                clustering.cluster_pickups(load_points(spark, data_dir).repartition(7))
            )
        )
        == rows
    )


def test_clustering_uses_sub_cell_resolution_when_few_cells_are_occupied(spark):
    close_across_boundary = [(-73.990001, 40.755), (-73.989999, 40.755)]
    far_apart_in_one_cell = [(-73.9099, 40.7001), (-73.9001, 40.7099)]
    centers = clustering.cluster_pickups(
        create_local_df(
            spark, close_across_boundary + far_apart_in_one_cell, POINTS_SCHEMA
        )
    )
    assert [(row.n_points, row.sum_squares < 1e-11) for row in centers.collect()] == [
        (2, True),
        (1, True),
        (1, True),
    ]


def test_clustering_finds_distant_sparse_cluster_despite_many_denser_cells(spark):
    dense_df = spark.range(45_000).selectExpr(
        "-74.4995D + id % 150 / 1000 AS lon", "40.5005D + id div 300 / 1000 AS lat"
    )
    sparse_df = spark.range(1600).selectExpr(
        "-73.7495D + id % 40 / 1000 AS lon", "40.8505D + id div 40 / 1000 AS lat"
    )
    centers = to_tuples(
        clustering.cluster_pickups(dense_df.union(sparse_df), STREET_GRID, count=2)
    )
    assert [row[3] for row in centers] == [45_000, 1600]
    assert (
        to_tuples(
            clustering.cluster_pickups(
                sparse_df.union(dense_df).repartition(5), STREET_GRID, count=2
            )
        )
        == centers
    )


def test_empty_cluster_is_reseeded_at_farthest_point(spark):
    points_df = create_local_df(
        spark, [(0.0, 0.0), (0.25, 0.0), (1.0, 0.0)], POINTS_SCHEMA
    )
    clusters = clustering.fit_centers(
        points_df, ["lon", "lat"], np.array([[0.0, 0.0], [9.0, 9.0]]), 1e-9
    )
    assert clusters.centers.tolist() == [
        [0.125, 0.0],
        [1.0, 0.0],
    ] and clusters.sizes == [2, 1]


def test_hourly_profile_clusters(spark, data_dir):
    counts = defaultdict(lambda: np.zeros(24))
    for x, y, hour in to_tuples(
        run_duckdb(
            data_dir,
            "WITH $city_pickups SELECT x, y, hour(pickup_ts) FROM city_pickups",
        )
    ):
        counts[x, y][hour] += 1
    rows = sorted(to_tuples(trends.cell_profile_clusters(spark, data_dir)))
    assert [row[:3] for row in rows] == sorted(
        (*cell, n.sum()) for cell, n in counts.items() if n.sum() >= 20
    )

    profiles = np.array([counts[row[:2]] / row[2] for row in rows])
    labels = np.array([row[3] for row in rows]) - 1
    assert set(labels) == set(range(min(4, len(np.unique(profiles, axis=0)))))
    sq_distances = compute_squared_distances(
        profiles,
        [profiles[labels == label].mean(axis=0) for label in sorted(set(labels))],
    )
    assert (sq_distances.argmin(axis=1) == labels).all()
    assert [row[4] for row in rows] == pytest.approx(
        np.sqrt(sq_distances.min(axis=1)), abs=1e-10
    )

    peak_periods = profiles.reshape(-1, 4, 6).sum(axis=2).argmax(axis=1)
    baseline_sse = sum(
        len(group) * group.var(axis=0).sum()
        for group in (profiles[peak_periods == period] for period in set(peak_periods))
    )
    assert sq_distances.min(axis=1).sum() <= baseline_sse
    assert (
        sorted(
            to_tuples(
                clustering.cluster_by_hourly_profile(
                    load_pickups(spark, data_dir).repartition(7)
                )
            )
        )
        == rows
    )


def get_daily_counts(data_dir):
    return {
        row[:3]: row[3]
        for row in to_tuples(get_expected_result(data_dir, "cube_incremental_merge"))
    }


def test_demand_forecast_covers_every_known_cell_and_day(spark, data_dir):
    counts = get_daily_counts(data_dir)
    training_cells = {(x, y) for x, y, day in counts if 2009 <= day.year <= 2011}
    days = [date(2012, 1, 1) + timedelta(offset) for offset in range(366)]
    rows = to_tuples(trends.cell_demand_forecast(spark, data_dir))
    expected = [
        (*cell, day, counts.get((*cell, day), 0))
        for cell in training_cells
        for day in days
    ]
    assert sorted(row[:4] for row in rows) == sorted(expected)
    assert all(0 <= row[4] < float("inf") for row in rows)


def test_demand_forecast_beats_seasonal_naive_baseline(spark, sample_dir):
    counts = get_daily_counts(sample_dir)
    rows = to_tuples(trends.cell_demand_forecast(spark, sample_dir))
    actual, predicted = np.array([row[3:] for row in rows]).T
    last_week = np.array(
        [counts.get((x, y, day - timedelta(7)), 0) for x, y, day, *_ in rows]
    )
    assert ((actual - predicted) ** 2).sum() < 0.7 * ((actual - last_week) ** 2).sum()
    assert predicted.sum() == pytest.approx(actual.sum(), rel=0.1)


def test_hot_cell_forecast_beats_constant_baseline(spark, data_dir):
    statement = "WITH $monthly_map_scores SELECT x, y, g FROM scored WHERE score > 1.96 AND year(g) = 2012"
    rows = to_tuples(trends.hot_cell_forecast(spark, data_dir))
    assert len({row[:3] for row in rows}) == len(rows) == 3321 * 12
    assert {row[:3] for row in rows if row[3]} == set(
        to_tuples(run_duckdb(data_dir, statement))
    )
    is_hot, probability = np.array([row[3:] for row in rows]).T
    assert ((probability >= 0) & (probability <= 1)).all()
    assert ((is_hot - probability) ** 2).mean() <= 0.8 * is_hot.var()


@pytest.mark.parametrize(
    "forecast, when, value",
    [
        (forecasting.forecast_demand, "pickup_date", "predicted"),
        (forecasting.forecast_hot_places, "month_start", "probability"),
    ],
)
def test_forecasts_are_independent_of_future_data_and_row_order(
    spark, sample_dir, forecast, when, value
):
    pickups = load_pickups(spark, sample_dir)
    pickups_before_cutoff = pickups.filter(
        "to_date(pickup_ts) < DATE '2012-06-01'"
    ).repartition(7)
    full_forecast, cutoff_forecast = (
        sorted(
            to_tuples(
                forecast(df)
                .filter(F.col(when) == date(2012, 6, 1))
                .select("x", "y", value)
            )
        )
        for df in (pickups, pickups_before_cutoff)
    )
    assert full_forecast and full_forecast == cutoff_forecast


def test_hot_cell_forecast_raises_if_fit_does_not_converge(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(forecasting, "_NEWTON_STEPS", 2)
    with pytest.raises(RuntimeError, match="did not settle"):
        trends.hot_cell_forecast(spark, awkward_dir)
