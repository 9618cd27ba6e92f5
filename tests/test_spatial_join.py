"""Test tiled spatial joins against brute-force comparison of every point with every rectangle."""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from gridheat import hot_zones, parse_points, parse_rectangles
from gridheat.operators.kernels import find_nearest
from gridheat.operators.sites import nearest_sites
from gridheat.operators.spatial_join import TiledRectangles, join_points
from gridheat.operators.zones import with_smallest_zone, with_point_counts
from gridheat.settings import BROADCAST_BYTES, MAX_PARTNERS, ROWS_PER_TASK
from gridheat.sources.tables import create_local_df
from tests.support import assert_same_rows, to_tuples

POINTS_SCHEMA = "point_id bigint, lon double, lat double"
BOUNDS_SCHEMA = "x1 double, y1 double, x2 double, y2 double"


@pytest.fixture(scope="module")
def shapes():
    """Return points, rectangles and their matches at all magnitudes, sharing coordinates to exercise boundaries."""
    rng = random.Random(8)
    values = [
        0.0,
        -0.0,
        5e-324,
        1.7e308,
        -1.7e308,
        2.0**50,
        2.0**50 + 0.25,
        1 / 8192,
        math.nextafter(1 / 8192, 0),
    ]
    values += [rng.uniform(-1, 1) * 10.0 ** rng.randint(-6, 3) for _ in range(25)]
    values.sort()

    def sample_interval():
        start = rng.randrange(len(values))
        return (
            values[start],
            values[min(len(values) - 1, start + rng.choice([-1, 0, 1, 2, 5, 20]))],
        )

    rectangles = [
        (index, x[0], y[0], x[1], y[1])
        for index in range(200)
        for x, y in [(sample_interval(), sample_interval())]
    ]
    points = [
        (index, rng.choice(values), rng.choice(values)) for index in range(400)
    ] + [(-1, 0.0, 0.0)] * 200
    pairs = [
        (p, r)
        for p in points
        for r in rectangles
        if r[1] <= p[1] <= r[3] and r[2] <= p[2] <= r[4]
    ]
    return points, rectangles, pairs


@pytest.fixture
def tables(spark, shapes):
    points, rectangles, _ = shapes
    return create_local_df(spark, points, POINTS_SCHEMA), create_local_df(
        spark, rectangles, f"zone_id bigint, {BOUNDS_SCHEMA}"
    )


def test_hot_zones_match_worked_example(spark):
    points = ["(0,0)", "(1,1)", "(1,1)", "(2,2)", "(3,3)", "(10,10)", "(-1,5)"]
    zones = [
        "0,0,2,2",
        "1,1,1,1",
        "10,10,11,11",
        "2,2,4,4",
        "2,2,4,4",
        "2.0,2,4,4",
        "4,4,0,0",
        "6,6,7,7",
    ]
    counts = hot_zones(
        parse_points(create_local_df(spark, zip(points), "pickup_point string")),
        parse_rectangles(create_local_df(spark, zip(zones), "rectangle string")),
    )
    assert dict(to_tuples(counts)) == {
        "0,0,2,2": 4,
        "1,1,1,1": 2,
        "10,10,11,11": 1,
        "2,2,4,4": 4,
        "2.0,2,4,4": 2,
    }


def test_join_finds_every_pair_once(tables, shapes, both_sizes):
    assert_same_rows(
        join_points(*tables).select("point_id", "zone_id"),
        [(p[0], r[0]) for p, r in shapes[2]],
    )


def test_counts_include_empty_rectangles(tables, shapes, both_sizes):
    counts = Counter(rectangle[0] for _, rectangle in shapes[2])
    result = with_point_counts(tables[1], tables[0]).select("zone_id", "n_points")
    assert_same_rows(
        result, [(rectangle[0], counts[rectangle[0]]) for rectangle in shapes[1]]
    )


def test_number_of_zones_per_point(tables, shapes, both_sizes):
    counts = Counter(point for point, _ in set(shapes[2]))
    assert_same_rows(
        with_smallest_zone(*tables).select("point_id", "n_zones"),
        [(p[0], counts[p]) for p in shapes[0]],
    )


def test_finds_intersecting_rectangle_pairs(tables, shapes, both_sizes):
    valid_rectangles = [r for r in shapes[1] if r[1] <= r[3] and r[2] <= r[4]]
    expected = [
        (a[0], b[0])
        for a, b in combinations(valid_rectangles, 2)
        if a[1] <= b[3] and b[1] <= a[3] and a[2] <= b[4] and b[2] <= a[4]
    ]
    pairs = TiledRectangles(tables[1]).touching_pairs("zone_id")
    assert_same_rows(
        pairs.selectExpr(
            "least(zone_id, other_zone_id)", "greatest(zone_id, other_zone_id)"
        ),
        expected,
    )


@pytest.mark.parametrize(
    "overrides",
    [
        {},
        {BROADCAST_BYTES: -1},
        {BROADCAST_BYTES: -1, ROWS_PER_TASK: 50, MAX_PARTNERS: 3},
    ],
    ids=["few", "many", "crowded"],
)
def test_nearest_sites_handles_densely_overlapping_sites(spark, overrides):
    spark = spark.newSession()
    for key, value in overrides.items():
        spark.conf.set(key, value)
    rng = random.Random(9)

    def sample_coordinate(mean, stddev):
        return round(rng.gauss(mean, stddev), 5)

    corners = [
        (sample_coordinate(-74, 0.0002), sample_coordinate(40.75, 0.0002))
        for _ in range(60)
    ]
    sites = [
        (index, x, y, x + rng.choice([0, 0.0001, 0.0003]), y + 0.0001)
        for index, (x, y) in enumerate(corners)
    ]
    points = [
        (index, sample_coordinate(-74, 0.0006), sample_coordinate(40.75, 0.0006))
        for index in range(1000)
    ]
    expected = []
    for point_id, lon, lat in points:
        offsets = [
            (max(x1 - lon, 0, lon - x2), max(y1 - lat, 0, lat - y2), site)
            for site, x1, y1, x2, y2 in sites
        ]
        squared_distance, site_id = min(
            (dx * dx + dy * dy, site) for dx, dy, site in offsets
        )
        if squared_distance <= 2.5e-7:
            expected.append((point_id, site_id, math.sqrt(squared_distance)))
    result = nearest_sites(
        create_local_df(spark, points, POINTS_SCHEMA),
        create_local_df(spark, sites, f"site_id bigint, {BOUNDS_SCHEMA}"),
    )
    assert_same_rows(result.select("point_id", "site_id", "distance"), expected)


@pytest.mark.parametrize(
    "wide_sites", [[], [(9, -73.5, 40.0, -72.5, 41.0)]], ids=["one size", "two sizes"]
)
@pytest.mark.parametrize(
    "overrides",
    [
        {MAX_PARTNERS: 1},
        {BROADCAST_BYTES: -1},
        {BROADCAST_BYTES: -1, ROWS_PER_TASK: 10},
    ],
    ids=["few but crowded", "many", "several queues"],
)
def test_nearest_sites_handles_duplicate_null_and_out_of_range_rows(
    spark, overrides, wide_sites
):
    spark = spark.newSession()
    for key, value in overrides.items():
        spark.conf.set(key, value)
    base_bounds = (-74.0, 40.75, -73.9998, 40.7502)
    overlapping_bounds = (-73.9999, 40.75, -73.9997, 40.7502)
    sites = [
        (3, *base_bounds),
        (2, *base_bounds),
        (1, *overlapping_bounds),
        (4, 0.0, 0.0, 0.0, 0.0),
        (5, *base_bounds[::-1]),
        (6, *[None] * 4),
    ]
    matched = [
        (1, -74.0, 40.75, 2),
        (1, -73.9999, 40.75, 1),
        (None, -73.9997, 40.75, 1),
        (2, 0.0, 0.0, 4),
    ]
    edge_case_points = [
        (2, -0.0, 0.0),
        (3, None, None),
        (4, 1e300, -1e300),
        (5, -74.0006, 40.75),
        (6, -73.0, 40.5),
    ]
    points = create_local_df(
        spark, [row[:3] for row in matched] * 2 + edge_case_points, POINTS_SCHEMA
    )
    sites = create_local_df(
        spark, sites + wide_sites, f"site_id bigint, {BOUNDS_SCHEMA}"
    )
    expected = matched + [(6, -73.0, 40.5, 9)] * len(wide_sites)
    assert_same_rows(nearest_sites(points, sites), [(*row, 0.0) for row in expected])


@pytest.mark.parametrize("n_points, n_sites", [(0, 1), (1, 0)])
def test_nearest_sites_returns_no_rows_when_either_input_is_empty(
    spark, as_if_large, n_points, n_sites
):
    points = create_local_df(spark, [(1, 0.0, 0.0)] * n_points, POINTS_SCHEMA)
    sites = create_local_df(
        spark, [(1, 0.0, 0.0, 1.0, 1.0)] * n_sites, f"site_id bigint, {BOUNDS_SCHEMA}"
    )
    assert nearest_sites(points, sites).collect() == []


@pytest.mark.parametrize("digits", [1, 3])
def test_pruned_search_matches_brute_force(digits):
    rng = np.random.default_rng(digits)
    lower_bounds = np.around(rng.normal(0, 1, (800, 2)), digits)
    points = np.around(rng.normal(0, 2, (3000, 2)), digits)
    upper_bounds = lower_bounds + np.around(rng.uniform(0, 0.3, (800, 2)), digits)
    site_ids = rng.permutation(800)
    points[:1000] = points[0]
    sites = pa.table(
        [site_ids, *lower_bounds.T, *upper_bounds.T],
        ["site_id", "x1", "y1", "x2", "y2"],
    )
    squared_distances, nearest_ids = find_nearest(
        pa.table(list(points.T), ["lon", "lat"]), sites
    )

    all_squared_distances = (
        (np.clip(points[:, None], lower_bounds, upper_bounds) - points[:, None]) ** 2
    ).sum(axis=2)[:, np.argsort(site_ids)]
    assert (squared_distances == all_squared_distances.min(axis=1)).all() and (
        nearest_ids == all_squared_distances.argmin(axis=1)
    ).all()
