"""Test proximity counts against a brute-force pairwise comparison."""

from datetime import datetime, timedelta

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gridheat.operators.kernels import count_within_reach
from gridheat.operators.proximity import count_nearby_pickups, pair_distance_curve
from gridheat.plans import maps
from gridheat.settings import MAX_PARTNERS, ROWS_PER_TASK
from gridheat.sources.tables import create_local_df
from tests.support import assert_same_rows, run_duckdb, to_tuples

PICKUPS_SCHEMA = "trip_id bigint, lon double, lat double, pickup_ts timestamp_ntz"
TOLERANCES = {"lon": 0.001, "lat": 0.001, "second": 300}

# Steps of half the tolerance put many pairs on the boundary, where floating-point rounding determines the match.
events_strategy = st.lists(
    st.tuples(
        st.integers(0, 6).map(lambda step: round(-73.98 + step / 2000, 4)),
        st.integers(0, 6).map(lambda step: round(40.75 + step / 2000, 4)),
        st.integers(0, 6).map(lambda step: step * 150),
        st.integers(1, 5),
    ),
    max_size=40,
).map(lambda rows: np.array(rows, float).reshape(-1, 4))


def compute_proximity_mask(probes, sources):
    return (
        np.abs(probes[:, None, :3] - sources[None, :, :3]) <= list(TOLERANCES.values())
    ).all(axis=2)


@given(events_strategy, events_strategy)
@settings(deadline=None, database=None)
def test_range_counts_match_brute_force(sources, probes):
    weights = sources[:, 3].astype(np.int64)
    points = pa.table(dict(zip(TOLERANCES, sources.T), n_points=weights))
    (actual,) = count_within_reach(
        TOLERANCES, pa.table(dict(zip(TOLERANCES, probes.T))), points
    )
    assert (
        actual.tolist() == (compute_proximity_mask(probes, sources) @ weights).tolist()
    )


def test_counts_nearby_pickups_in_sparse_and_dense_buckets(spark, both_sizes):
    rng = np.random.default_rng(4)
    coords = np.around(rng.normal([-73.98, 40.752], 0.002, (1500, 2)), 4)
    rows = np.column_stack([coords, np.around(rng.normal(0, 600, 1500), -1)])
    rows[:300] = rows[0]
    midnight = datetime(2010, 3, 1)
    pickups = [
        (index, lon, lat, midnight + timedelta(seconds=t))
        for index, (lon, lat, t) in enumerate(rows.tolist())
    ]
    counts_df = count_nearby_pickups(create_local_df(spark, pickups, PICKUPS_SCHEMA))
    expected = enumerate((compute_proximity_mask(rows, rows).sum(axis=1) - 1).tolist())
    assert_same_rows(counts_df.select("trip_id", "n_companions"), expected)


def test_counts_nearby_pickups_across_blocks_with_skew(spark):
    spark = spark.newSession()
    spark.conf.set(ROWS_PER_TASK, 2000)
    spark.conf.set(MAX_PARTNERS, 30)
    rng = np.random.default_rng(5)
    rows = rng.integers(-20, 21, (2500, 3)) * np.array(list(TOLERANCES.values())) / 2
    rows[:500] = 0
    epoch = datetime(1970, 1, 1)
    pickups = [
        (index, lon, lat, epoch + timedelta(seconds=t))
        for index, (lon, lat, t) in enumerate(rows.tolist())
    ]
    counts_df = count_nearby_pickups(create_local_df(spark, pickups, PICKUPS_SCHEMA))
    expected = enumerate((compute_proximity_mask(rows, rows).sum(axis=1) - 1).tolist())
    assert_same_rows(counts_df.select("trip_id", "n_companions"), expected)


def test_counts_nearby_pickups_with_nulls_and_duplicate_ids(spark, both_sizes):
    noon = datetime(2010, 3, 1, 12)
    nearby_rows = [
        (1, -74.0, 40.75, noon),
        (1, -74.0005, 40.75, noon),
        (None, -74.0, 40.75, noon),
    ]
    isolated_rows = [
        (2, 1e300, -1e300, noon),
        (3, -74.0, 40.75, datetime(9999, 12, 31)),
    ]
    invalid_rows = [
        (4, None, 40.75, noon),
        (5, -74.0, None, noon),
        (6, -74.0, 40.75, None),
    ]
    counts_df = count_nearby_pickups(
        create_local_df(
            spark, nearby_rows + isolated_rows + invalid_rows, PICKUPS_SCHEMA
        )
    )
    assert_same_rows(
        counts_df,
        [(*row, 2) for row in nearby_rows] + [(*row, 0) for row in isolated_rows],
    )
    assert (
        count_nearby_pickups(create_local_df(spark, [], PICKUPS_SCHEMA)).collect() == []
    )


def test_pair_distance_curve(spark, data_dir):
    radii = [2, 5, 10, 20, 50, 100]
    count_exprs = ", ".join(
        f"count(*) FILTER (gap <= {factor * radius / 1000})"
        for radius in radii
        for factor in (0.9, 1.1)
    )
    statement = f"""
        WITH $trips,
        kept AS (
          SELECT row_number() OVER () AS id, lon, lat FROM points
          WHERE floor(lon / 1e-2) BETWEEN -7450 AND -7370 AND floor(lat / 1e-2) BETWEEN 4050 AND 4090
        )
        SELECT (SELECT count(*) FROM kept), {count_exprs}
        FROM (
          SELECT sqrt((a.lon - b.lon) * (a.lon - b.lon) + (a.lat - b.lat) * (a.lat - b.lat)) AS gap
          FROM kept AS a JOIN kept AS b ON a.id < b.id
        )
    """
    ((n, *counts),) = to_tuples(run_duckdb(data_dir, statement))
    fraction_bounds = np.array(counts).reshape(-1, 2) / (n * (n - 1) / 2)
    curve = sorted(to_tuples(maps.pair_distance_curve(spark, data_dir)))
    assert [row[:2] for row in curve] == [(radius, n) for radius in radii]
    for (_, _, fraction), (low, high) in zip(curve, fraction_bounds):
        assert low - 1e-12 <= fraction <= high + 1e-12


@pytest.mark.parametrize("copies, expected", [(1, []), (2, [(5, 2, 1.0)])])
def test_pair_distance_curve_requires_at_least_two_points(spark, copies, expected):
    points = create_local_df(spark, [(-74.0, 40.7)] * copies, "lon double, lat double")
    assert to_tuples(pair_distance_curve(points, [5])) == expected
