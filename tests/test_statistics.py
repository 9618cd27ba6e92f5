"""Test cell statistics against worked examples and dense NumPy reference implementations that include empty cells."""

import math
from bisect import bisect_right
from collections import defaultdict
from itertools import accumulate, combinations, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridheat.functions.statistics import gi_star_sql, stable_sum, two_sided_tail
from gridheat.grid import Axis, Grid, TimeAxis
from gridheat.operators import scoring
from gridheat.operators.autocorrelation import global_moran
from gridheat.operators.neighbors import join_neighbors
from gridheat.operators.significance import permutation_test, with_significance
from gridheat.operators.sweep import sweep_grids
from gridheat.plans import cells
from gridheat.plans.inputs import load_pickups
from gridheat.sources.tables import create_local_df, read_table
from tests.support import (
    around,
    assert_same_rows,
    get_expected_result,
    run_duckdb,
    to_tuples,
)

CUBE_SCHEMA = "x int, y int, z int, n_points bigint"
SMALL_GRID = Grid(1.0, Axis(0, 3), Axis(0, 3), TimeAxis(1, 3, index=F.dayofmonth))
# In rank order: x, y, z, count, neighborhood sum, neighborhood size, Gi*, Gi* without boundary correction, plain score.
EXPECTED_CELL_STATS = [
    (0, 0, 1, 4, 12, 8, 3.408864, 0.680967, 11.300426),
    (1, 0, 1, 2, 12, 12, 2.480464, 0.680967, 11.300426),
    (1, 1, 1, 1, 12, 18, 1.610270, 0.680967, 11.300426),
    (1, 1, 2, 5, 15, 27, 1.519081, 1.519081, 14.211448),
    (2, 2, 3, 3, 8, 18, 0.465189, -0.436518, 7.419063),
    (3, 0, 3, 1, 1, 8, -0.681773, -2.392116, 0.626678),
    (0, 3, 3, 1, 1, 8, -0.681773, -2.392116, 0.626678),
]


@pytest.fixture
def seven_cells(spark):
    return create_local_df(spark, [row[:4] for row in EXPECTED_CELL_STATS], CUBE_SCHEMA)


def test_ranking_matches_worked_example(seven_cells):
    ranked_df = scoring.rank_cells(seven_cells, SMALL_GRID).orderBy("pos")
    cell_stats = ranked_df.select(
        *seven_cells.columns, "block_points", "block_cells", F.round("score", 6)
    )
    assert to_tuples(cell_stats) == [row[:7] for row in EXPECTED_CELL_STATS]
    assert join_neighbors(seven_cells, SMALL_GRID).count() == 21


@pytest.mark.parametrize(
    "score, column",
    [(scoring.score_without_boundary_correction, 7), (scoring.score_plainly, 8)],
)
def test_alternative_scores_match_worked_example(seven_cells, score, column):
    scored_df = score(seven_cells, SMALL_GRID).select(
        "x", "y", "z", F.round("score", 6)
    )
    assert_same_rows(
        scored_df, [(*row[:3], row[column]) for row in EXPECTED_CELL_STATS]
    )


def test_gi_star_on_a_city_sized_grid(spark):
    expected = {
        4115: 79.39845481859541,
        3995: 77.06821726123778,
        3762: 72.54367267070168,
        3437: 66.23261261952474,
    }
    rows = [(total, 0.9713358782333343, 9.911833856090206) for total in expected]
    blocks = create_local_df(spark, rows, "total bigint, mean double, sd double")
    assert_same_rows(
        blocks.selectExpr("total", gi_star_sql("total", "27", 102_951)),
        expected.items(),
    )


def test_uniform_cube_has_zero_scores_and_null_autocorrelation(spark):
    cube = create_local_df(
        spark,
        [(*cell, 7) for cell in product(range(4), range(4), range(1, 4))],
        CUBE_SCHEMA,
    )
    assert set(to_tuples(scoring.score_cells(cube, SMALL_GRID).select("score"))) == {
        (0.0,)
    }
    assert to_tuples(global_moran(cube, SMALL_GRID)) == [(None, None)]


def test_scoring_does_not_overflow_when_squared_counts_exceed_bigint(seven_cells):
    cube = seven_cells.withColumn("n_points", F.col("n_points") * 10**12)
    scored_df = scoring.score_cells(cube, SMALL_GRID).select(
        "x", "y", "z", F.round("score", 6)
    )
    assert_same_rows(scored_df, [(*row[:3], row[6]) for row in EXPECTED_CELL_STATS])


@pytest.mark.parametrize("steps", [1, 2, 3, 5, 9])
def test_cyclic_axis_of_any_length_counts_each_neighbor_once(spark, steps):
    grid = Grid(
        1.0, Axis(0, 4), Axis(0, 0), TimeAxis(3, 2 + steps, wraps=True, index=F.hour)
    )
    counts = {(x, 0, z): 10 * x + z for x in (0, 1, 4) for z in range(3, 3 + steps)}
    cube = create_local_df(
        spark, [(*cell, count) for cell, count in counts.items()], CUBE_SCHEMA
    )
    expected = []
    for cell in counts:
        neighborhood = {
            (x, y, 3 + (z - 3) % steps)
            for x, y, z in around(cell)
            if 0 <= x <= 4 and y == 0
        }
        expected.append(
            (
                *cell,
                sum(counts.get(neighbor, 0) for neighbor in neighborhood),
                len(neighborhood),
            )
        )
    for scored_df in (
        scoring.score_cells(cube, grid),
        scoring.score_all_cells(cube, grid).filter("n_points > 0"),
    ):
        assert_same_rows(
            scored_df.select("x", "y", "z", "block_points", "block_cells"), expected
        )


def test_grid_sweep_supports_multiple_passes(spark, awkward_dir):
    specs = read_table(spark, awkward_dir, "grid_specs")
    result = sweep_grids(load_pickups(spark, awkward_dir), specs, grids_per_pass=2)
    assert_same_rows(result, get_expected_result(awkward_dir, "hot_cells_grid_sweep"))


def test_global_moran(spark, data_dir):
    cubes = defaultdict(lambda: np.zeros((81, 41, 31)))
    for source_file, x, y, z, count in to_tuples(
        run_duckdb(data_dir, "WITH $file_scores SELECT g, x, y, z, n_points FROM cube")
    ):
        cubes[source_file][x + 7450, y - 4050, z - 1] = count
    expected = []
    for source_file, cube in cubes.items():
        deviations = cube - cube.mean()
        padded = np.pad(deviations, 1, constant_values=np.nan)
        offsets = [
            offset for offset in product(range(3), repeat=3) if offset != (1, 1, 1)
        ]
        neighbor_deviations = np.stack(
            [padded[i : i + 81, j : j + 41, k : k + 31] for i, j, k in offsets]
        )
        denominator = np.isfinite(neighbor_deviations).sum() * (deviations**2).sum()
        moran = cube.size * np.nansum(deviations * neighbor_deviations) / denominator
        geary = (
            (cube.size - 1)
            * np.nansum((deviations - neighbor_deviations) ** 2)
            / (2 * denominator)
        )
        expected.append((source_file, float(moran), float(geary)))
    assert_same_rows(cells.global_moran(spark, data_dir), expected)


def test_normal_tail_probability_is_accurate_to_twelve_digits(spark):
    scores = [0.0, 1e-300, *np.geomspace(1e-6, 9, 300).tolist(), -1.96, 30.0, 1e6]
    df = create_local_df(spark, [(score,) for score in scores], "score double")
    for score, p_value in to_tuples(df.select("score", two_sided_tail(F.col("score")))):
        assert math.isclose(
            p_value, math.erfc(abs(score) / math.sqrt(2)), rel_tol=1e-12
        )


def test_stable_sum_is_accurate_and_order_independent(spark):
    values = np.random.default_rng(1).uniform(-1, 1, 5000).tolist()
    df = create_local_df(spark, [(value,) for value in values], "value double")
    (total,) = {
        df.repartition(n_partitions).agg(stable_sum("value")).first()[0]
        for n_partitions in (1, 3, 7)
    }
    assert total == pytest.approx(math.fsum(values), abs=1e-10)


def test_false_discovery_rate(spark, data_dir, both_sizes):
    scores = {
        row[:3]: row[3] for row in to_tuples(get_expected_result(data_dir, "gi_star"))
    }
    p_values = {
        cell: max(math.erfc(abs(score) / math.sqrt(2)), 1e-15)
        for cell, score in scores.items()
    }
    sorted_p_values = sorted(p_values.values())
    raw_q_values = [
        p * len(sorted_p_values) / bisect_right(sorted_p_values, p)
        for p in reversed(sorted_p_values)
    ]
    q_values = dict(zip(reversed(sorted_p_values), accumulate(raw_q_values, min)))
    expected = []
    for cell, p in p_values.items():
        verdict = (
            "none" if q_values[p] > 0.05 else "hot" if scores[cell] > 0 else "cold"
        )
        expected.append((*cell, scores[cell], p, q_values[p], verdict))
    assert_same_rows(cells.hot_cell_significance(spark, data_dir), expected)


def test_hot_cold_classification_matches_score_sign(spark):
    scored_df = create_local_df(
        spark,
        [(0, 0, 1, -5.0), (1, 0, 1, 0.5), (2, 0, 1, 5.0)],
        "x int, y int, z int, score double",
    )
    assert_same_rows(
        with_significance(scored_df).select("x", "verdict"),
        [(0, "cold"), (1, "none"), (2, "hot")],
    )


def test_permutation_p_values_match_exhaustive_enumeration(spark):
    grid = Grid(1.0, Axis(0, 11), Axis(0, 0))
    counts = [5, 0, 1, 9, 2, 0, 0, 3, 0, 1, 0, 4]
    cube = create_local_df(
        spark,
        [(x, 0, n) for x, n in enumerate(counts) if n],
        "x int, y int, n_points bigint",
    )
    for row in permutation_test(cube, grid).collect():
        other_counts = counts[: row.x] + counts[row.x + 1 :]
        totals = [
            row.n_points + sum(neighbor_counts)
            for neighbor_counts in combinations(
                other_counts, 1 if row.x in (0, 11) else 2
            )
        ]
        assert row.p_value == pytest.approx(
            np.mean(np.array(totals) >= row.block_points), abs=0.02
        )


def test_permutation_p_values_match_independent_simulation(spark, data_dir):
    blocks = {
        row[1:4]: row[4:7]
        for row in to_tuples(get_expected_result(data_dir, "rank_cells"))
    }
    counts = np.zeros(102_951)
    counts[: len(blocks)] = [count for count, _, _ in blocks.values()]
    simulated_totals = np.sort(
        np.random.default_rng(7).choice(counts, (26, 200_000)).cumsum(axis=0), axis=1
    )

    rows = to_tuples(cells.gi_star_permutation(spark, data_dir))
    assert sorted(row[:3] for row in rows) == sorted(blocks)
    for *cell, block_points, p_value in rows:
        count, total, size = blocks[tuple(cell)]
        expected_p = (
            1 - np.searchsorted(simulated_totals[size - 2], total - count) / 200_000
        )
        assert block_points == total and 0 < p_value <= 1
        assert abs(p_value - expected_p) <= 0.001 + 5 * math.sqrt(
            expected_p * (1 - expected_p) / 9999
        )
    assert sorted(to_tuples(cells.gi_star_permutation(spark, data_dir))) == sorted(rows)
