"""Test regions, clusters and outlines against pure-Python flood fill reference implementations."""

import random
import re
from collections import defaultdict
from datetime import date
from itertools import pairwise

import pytest

from gridheat.operators.components import connected_components
from gridheat.operators.regions import region_outlines
from gridheat.plans import maps
from gridheat.sources.tables import create_local_df
from tests.support import (
    around,
    assert_same_rows,
    find_connected_components,
    run_duckdb,
    to_tuples,
)

HOT_PLACES_SCHEMA = "x int, y int, month int, n_points bigint, score double"


def beside(cell):
    x, y = cell
    return [(x - 1, y), (x + 1, y), (x, y - 1), (x, y + 1)]


def parse_polygon_rings(outline):
    """Parse a WKT polygon into rings of cell indices."""
    rings = [ring.split(",") for ring in re.findall(r"\(([^()]+)\)", outline)]
    return [
        [tuple(round(float(value) * 100) for value in point.split()) for point in ring]
        for ring in rings
    ]


def assert_outline_matches_region(outline, region):
    """Assert that rings are closed and simple, only the first is counterclockwise, and they enclose exactly `region`."""
    rings = parse_polygon_rings(outline)
    enclosed_cells = set()
    for index, ring in enumerate(rings):
        assert ring[0] == ring[-1] and len(set(ring)) == len(ring) - 1
        assert (
            sum(x1 * y2 - x2 * y1 for (x1, y1), (x2, y2) in pairwise(ring)) > 0
        ) == (index == 0)
        for (x1, y1), (_, y2) in pairwise(ring):
            enclosed_cells ^= {
                (x, y)
                for x in range(-7450, x1)
                for y in range(min(y1, y2), max(y1, y2))
            }
    assert enclosed_cells == set(region)


@pytest.mark.parametrize("span", [1, 16, 10_000])
def test_connected_components_are_independent_of_partition_span(spark, span):
    rng = random.Random(3)
    edges = [
        (node, node + rng.randint(0, 6)) for node in rng.choices(range(1000), k=700)
    ]
    edges += [(node + 1, node) for node in range(1100, 1900)]
    adjacency = defaultdict(set)
    for a, b in edges:
        adjacency[a].add(b)
        adjacency[b].add(a)
    expected = [
        (node, min(component))
        for component in find_connected_components(adjacency, adjacency.get)
        for node in component
    ]
    assert_same_rows(
        connected_components(
            create_local_df(spark, edges, "a bigint, b bigint"), 2000, span
        ),
        expected,
    )


def test_hot_regions(spark, data_dir):
    cells = run_duckdb(
        data_dir,
        "WITH $calendar_scores SELECT z, x, y, n_points, score FROM scored WHERE score > 2.58",
    )
    hot_cells = {row[:3]: row[3:] for row in to_tuples(cells)}
    expected = []
    for region in find_connected_components(hot_cells):
        z, x, y = min(region)
        counts, scores = zip(*map(hot_cells.get, region))
        expected.append(
            (x, y, z, max(region)[0], len(region), sum(counts), max(scores))
        )
    assert_same_rows(maps.hot_regions(spark, data_dir), expected)


def test_density_clusters(spark, data_dir):
    blocks = {
        row[:2]: row[2:]
        for row in to_tuples(
            run_duckdb(data_dir, "WITH $street_cells FROM street_blocks")
        )
    }
    total = sum(count for count, _ in blocks.values())
    core_cells = [
        cell for cell, (_, density) in blocks.items() if density >= max(5, total / 5000)
    ]
    labels = {
        cell: min(cluster)
        for cluster in find_connected_components(core_cells)
        for cell in cluster
    }
    expected = []
    for cell, (count, _) in blocks.items():
        neighbor_labels = [
            labels[neighbor] for neighbor in around(cell) if neighbor in labels
        ]
        kind = "core" if cell in labels else "border" if neighbor_labels else "noise"
        expected.append(
            (*cell, count, kind, *min(neighbor_labels, default=(None, None)))
        )
    assert {row[3] for row in expected} == {"core", "border", "noise"}
    assert_same_rows(maps.density_clusters(spark, data_dir), expected)


def test_monthly_outlines_enclose_exactly_the_hot_cells(spark, data_dir):
    hot_cells_by_month = defaultdict(dict)
    query = "WITH $monthly_map_scores SELECT g, x, y, n_points FROM scored WHERE score > 1.96"
    for month, x, y, count in to_tuples(run_duckdb(data_dir, query)):
        hot_cells_by_month[month][x, y] = count
    regions = {
        (month, *min(region)): region
        for month in hot_cells_by_month
        for region in find_connected_components(hot_cells_by_month[month], beside)
    }

    rows = maps.hot_region_outlines(spark, data_dir).collect()
    assert sorted(row[:3] for row in rows) == sorted(regions)
    for row in rows:
        region = regions[row[:3]]
        assert (row.n_cells, row.n_points) == (
            len(region),
            sum(map(hot_cells_by_month[row.month_start].get, region)),
        )
        assert_outline_matches_region(row.outline, region)


def test_outline_of_a_ring_has_one_hole(spark):
    cells = [
        (x, y, 1, 1, 2.0) for x, y in around((-7400, 4060)) if (x, y) != (-7400, 4060)
    ]
    (row,) = region_outlines(create_local_df(spark, cells, HOT_PLACES_SCHEMA)).collect()
    assert (row.month_start, row.n_cells, row.n_holes) == (date(2009, 2, 1), 8, 1)
    assert row.outline == (
        "POLYGON ((-74.01 40.59, -73.98 40.59, -73.98 40.62, -74.01 40.62, -74.01 40.59), "
        "(-74.00 40.60, -74.00 40.61, -73.99 40.61, -73.99 40.60, -74.00 40.60))"
    )


def test_outlines_of_irregular_regions_with_islands_and_touching_corners(spark):
    rng = random.Random(5)
    cells = [cell for cell in around((-7400, 4070), 14) if rng.random() < 0.66]
    regions = {
        min(region): region for region in find_connected_components(cells, beside)
    }
    rows = region_outlines(
        create_local_df(
            spark, [(*cell, 0, 1, 2.0) for cell in cells], HOT_PLACES_SCHEMA
        )
    ).collect()
    assert len(rows) == len(regions) and max(row.n_holes for row in rows) > 10
    for row in rows:
        assert_outline_matches_region(row.outline, regions[row.x, row.y])
