"""Test site dissolve against a brute-force reference, and connected components on arbitrary edges."""

import random
from itertools import pairwise

import numpy as np

from gridheat import settings
from gridheat.operators.components import propagate_min_labels
from gridheat.operators.dissolve import dissolve_sites
from gridheat.plans import zones
from gridheat.sources.tables import create_local_df
from tests.support import (
    assert_same_rows,
    find_connected_components,
    run_duckdb,
    to_tuples,
)


def dissolve_brute_force(sites, points):
    valid_sites = [site for site in sites if site[1] <= site[3] and site[2] <= site[4]]
    ids, x1, y1, x2, y2 = map(np.array, zip(*valid_sites))
    lon, lat = np.array(points).T

    def find_intersecting(i):
        return np.flatnonzero(
            (x1 <= x2[i]) & (x1[i] <= x2) & (y1 <= y2[i]) & (y1[i] <= y2)
        ).tolist()

    for component in find_connected_components(range(len(ids)), find_intersecting):
        xs = np.unique([x1[component], x2[component]])
        ys = np.unique([y1[component], y2[component]])
        covered = np.zeros((len(xs) - 1, len(ys) - 1), bool)
        inside = np.zeros(len(lon), bool)
        for i in component:
            covered |= np.outer(
                (x1[i] <= xs[:-1]) & (xs[1:] <= x2[i]),
                (y1[i] <= ys[:-1]) & (ys[1:] <= y2[i]),
            )
            inside |= (x1[i] <= lon) & (lon <= x2[i]) & (y1[i] <= lat) & (lat <= y2[i])
        with np.errstate(over="ignore"):
            area = np.outer(np.diff(xs), np.diff(ys))[covered].sum()
        yield int(ids[component].min()), len(component), *map(
            float, (xs[0], ys[0], xs[-1], ys[-1], area)
        ), int(inside.sum())


def test_dissolve_sites_matches_brute_force(spark, data_dir):
    sites = to_tuples(
        run_duckdb(data_dir, "WITH $sites SELECT site_id, x1, y1, x2, y2 FROM boxes")
    )
    points = to_tuples(run_duckdb(data_dir, "WITH $trips SELECT lon, lat FROM points"))
    assert_same_rows(
        zones.dissolve_sites(spark, data_dir), dissolve_brute_force(sites, points)
    )


def test_dissolves_overlapping_chained_and_degenerate_sites_across_partitions(spark):
    rng = random.Random(0)
    overlapping = [
        (rng.random(), rng.random(), 5 + rng.random(), 5 + rng.random())
        for _ in range(200)
    ]
    chained = [(10 + step, step, 11 + step, step + 1) for step in range(60)]
    corners = [(rng.randrange(60), rng.randrange(60)) for _ in range(300)]
    scattered = [
        (x, y, x + rng.randrange(-1, 4), y + rng.randrange(4)) for x, y in corners
    ]
    sites = [
        (site_id, *bounds)
        for site_id, bounds in enumerate(
            rng.sample(overlapping + chained + scattered * 2, 860)
        )
    ]
    points = [(rng.randrange(140) / 2, rng.randrange(120) / 2) for _ in range(3000)]
    session = spark.newSession()
    session.conf.set(settings.MAX_PARTNERS, "20")
    sites_df = create_local_df(
        session, sites, "site_id bigint, x1 double, y1 double, x2 double, y2 double"
    )
    actual = dissolve_sites(
        sites_df, create_local_df(session, points, "lon double, lat double")
    )
    assert_same_rows(actual, dissolve_brute_force(sites, points))


def test_label_propagation_handles_long_path_and_high_degree_node(spark):
    rng = random.Random(1)
    path = rng.sample(range(1000, 2000), 300)
    edges = [*pairwise(path), *((999, node) for node in range(5, 300)), (3, 3)]
    rng.shuffle(edges)
    labels = dict(
        propagate_min_labels(
            create_local_df(spark, edges, "a bigint, b bigint")
        ).collect()
    )
    assert labels == {
        node: min(path) for node in path if node != min(path)
    } | dict.fromkeys([*range(6, 300), 999], 5)
