"""Test greedy selection algorithms against sequential reference implementations."""

import random
from collections import Counter, defaultdict

from gridheat.operators.sites import greedy_cover
from gridheat.plans import cells, zones
from gridheat.sources.tables import create_local_df
from tests.support import assert_same_rows, get_expected_result, run_duckdb, to_tuples


def compute_greedy_cover(pairs, max_sites):
    """Compute greedy maximum coverage from `pairs`, which has one `(site_id, lon, lat)` per point row in each site."""
    points_by_site = defaultdict(Counter)
    for site_id, *position in pairs:
        points_by_site[site_id][tuple(position)] += 1
    covered, selected, total = set(), [], 0
    for rank in range(1, max_sites + 1):
        gains = {
            site: sum(
                n for point, n in points_by_site[site].items() if point not in covered
            )
            for site in sorted(points_by_site)
        }
        best_site = max(gains, key=gains.get)
        if not gains[best_site]:
            break
        covered |= points_by_site[best_site].keys()
        total += gains[best_site]
        selected.append(
            (
                rank,
                best_site,
                gains[best_site],
                points_by_site[best_site].total(),
                total,
            )
        )
    return selected


def test_site_greedy_cover(spark, data_dir):
    pairs = run_duckdb(
        data_dir,
        "WITH $trips, $sites SELECT site_id, lon, lat FROM boxes JOIN points ON $inside",
    )
    assert_same_rows(
        zones.site_greedy_cover(spark, data_dir),
        compute_greedy_cover(to_tuples(pairs), 20),
    )


def test_greedy_cover_considers_other_sites_when_top_candidates_overlap(
    spark, both_sizes
):
    rng = random.Random(2)
    points = [
        (float(rng.randrange(12)), float(rng.randrange(3))) for _ in range(60)
    ] + [(0.0, 0.0)] * 50
    sites = [(index, -index / 100, -1.0, 1.0, 1.0) for index in range(100)]
    sites += [(100 + index, float(index), 0.0, index + 2.0, 2.0) for index in range(12)]
    pairs = [
        (site, x, y)
        for site, x1, y1, x2, y2 in sites
        for x, y in points
        if x1 <= x <= x2 and y1 <= y <= y2
    ]
    selected_df = greedy_cover(
        create_local_df(spark, points, "lon double, lat double"),
        create_local_df(
            spark, sites, "site_id bigint, x1 double, y1 double, x2 double, y2 double"
        ),
    )
    expected = compute_greedy_cover(pairs, 20)
    assert 1 < len(expected) < 20
    assert_same_rows(selected_df, expected)


def test_separated_hot_cells(spark, data_dir):
    selected = []
    for _, x, y, z, *_, score in sorted(
        to_tuples(get_expected_result(data_dir, "rank_cells"))
    ):
        if len(selected) < 50 and all(
            max(abs(x - c[1]), abs(y - c[2]), abs(z - c[3])) > 2 for c in selected
        ):
            selected.append((len(selected) + 1, x, y, z, score))
    assert_same_rows(cells.separated_hot_cells(spark, data_dir), selected)
