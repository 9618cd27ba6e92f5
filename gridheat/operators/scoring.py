"""Score and rank grid cells using the Getis-Ord Gi* statistic."""

from collections.abc import Sequence
from itertools import pairwise, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridheat.functions.statistics import gi_star_sql, mean_and_sd, ratio_or_zero
from gridheat.grid import MONTH_GRID, Grid
from gridheat.operators.cube import all_cells, count_by_cell, bin_and_filter_points
from gridheat.operators.neighbors import (
    aggregate_neighbors,
    block_size,
    convolve_counts,
    chebyshev_distance,
    with_block_totals,
)
from gridheat.operators.ordering import top_n_per_group, with_row_number

TOP_CELLS = 50


def cell_ranking_order(metric: str = "score") -> list[Column]:
    """Return the sort order for ranking space-time cells, with tie-breakers that make it deterministic."""
    return [F.desc(metric), F.desc("x"), F.asc("y"), F.desc("z")]


def grid_moments(
    cube: DataFrame, grid: Grid = MONTH_GRID, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the cube's `n_points` and `n_occupied`, and the `mean` and population `sd` of all cell counts.

    Empty cells count as zeros, which `avg` and `stddev_pop` on the sparse cube would miss.
    """
    totals = [F.expr("sum(n_points) AS n_points"), F.expr("count(*) AS n_occupied")]
    return cube.groupBy(*by).agg(*totals, *mean_and_sd("n_points", grid.n_cells))


def with_moments(
    cells: DataFrame, cube: DataFrame, grid: Grid, by: Sequence[str] = ()
) -> DataFrame:
    """Add the cube's `mean` and `sd` to each row of `cells`. Both are null for groups without points."""
    moments = grid_moments(cube, grid, by).select(*by, "mean", "sd")
    if by:
        return cells.join(moments, list(by), "left")
    moments_struct = moments.select(F.struct("mean", "sd")).scalar()
    return cells.withColumn("_moments", moments_struct).select(
        *cells.columns, "_moments.*"
    )


def score_cells(
    cube: DataFrame, grid: Grid = MONTH_GRID, by: Sequence[str] = ()
) -> DataFrame:
    """Add each occupied cell's Gi* `score` and its inputs: `block_points`, `block_cells`, `mean` and `sd`."""
    return _score_blocks(with_block_totals(cube, grid, by), cube, grid, by)


def score_all_cells(
    cube: DataFrame,
    grid: Grid = MONTH_GRID,
    by: Sequence[str] = (),
    cells: DataFrame | None = None,
) -> DataFrame:
    """Like `score_cells`, but include empty cells. Scores the given `cells`, or the whole grid by default.

    When `by` is set, `cells` must also contain the grouping columns.
    """
    cells = all_cells(cube.sparkSession, grid) if cells is None else cells
    kernel = dict.fromkeys(product((-1, 0, 1), repeat=len(grid.axes)), 1)
    convolved = convolve_counts(cube, grid, kernel, by).withColumnRenamed(
        "received", "block_points"
    )
    blocks = cells.join(convolved, [*by, *grid.axes], "left").fillna(
        0, ["n_points", "block_points"]
    )
    return _score_blocks(blocks, cube, grid, by)


def score_without_boundary_correction(
    cube: DataFrame, grid: Grid = MONTH_GRID
) -> DataFrame:
    """Add a Gi* `score` that assumes full-size blocks, even at the grid boundary."""
    full_block_size = str(3 ** len(grid.axes))
    blocks = with_moments(with_block_totals(cube, grid), cube, grid)
    return blocks.withColumn(
        "score", F.expr(gi_star_sql("block_points", full_block_size, grid.n_cells))
    )


def score_plainly(cube: DataFrame, grid: Grid = MONTH_GRID) -> DataFrame:
    """Add a simple `score`: the block total standardised by the per-cell mean and standard deviation."""
    blocks = with_moments(with_block_totals(cube, grid), cube, grid)
    return blocks.withColumn(
        "score", ratio_or_zero(F.expr("block_points - mean"), F.col("sd"))
    )


def score_with_decay(
    cube: DataFrame,
    grid: Grid = MONTH_GRID,
    weights: Sequence[float] = (1.0, 0.5, 0.25),
) -> DataFrame:
    """Add `weighted_points` and a Gi* `score`, weighting cells at Chebyshev distance `d` by `weights[d]`."""
    radius = len(weights) - 1
    neighbor_distance = chebyshev_distance(grid)
    # Sum integer counts per distance before weighting so the result does not depend on row order.
    total = sum(
        weight
        * F.sum(
            F.when(neighbor_distance == distance, F.col("neighbor_n_points")).otherwise(
                0
            )
        )
        for distance, weight in enumerate(weights)
    )
    block_sizes = [
        F.lit(0),
        *(block_size(grid, distance) for distance in range(radius + 1)),
    ]
    ring_sizes = [outer - inner for inner, outer in pairwise(block_sizes)]
    weight_sums = {
        "_weights": sum(
            weight * ring_size for weight, ring_size in zip(weights, ring_sizes)
        ),
        "_squares": sum(
            weight**2 * ring_size for weight, ring_size in zip(weights, ring_sizes)
        ),
    }
    totals = aggregate_neighbors(
        cube, grid, [total.alias("weighted_points")], reach=radius
    ).withColumns(weight_sums)
    score = F.expr(gi_star_sql("weighted_points", "_weights", grid.n_cells, "_squares"))
    return (
        with_moments(totals, cube, grid).withColumn("score", score).drop(*weight_sums)
    )


def rank_cells(cube: DataFrame, grid: Grid = MONTH_GRID) -> DataFrame:
    """Return all occupied cells with their score and rank `pos`."""
    return with_row_number(
        score_cells(cube, grid).drop("mean", "sd"), cell_ranking_order()
    )


def top_cells(
    cube: DataFrame,
    grid: Grid = MONTH_GRID,
    top_n: int = TOP_CELLS,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the `top_n` occupied cells by Gi* in each group, with their 1-based rank `pos`."""
    return top_n_per_group(score_cells(cube, grid, by), cell_ranking_order(), top_n, by)


def hot_cells(
    pickups: DataFrame,
    grid: Grid = MONTH_GRID,
    top_n: int = TOP_CELLS,
    by: Sequence[str] = (),
) -> DataFrame:
    """Run the hot-cell analysis: count pickups per cell and return the `top_cells`."""
    return top_cells(count_by_cell(pickups, grid, by), grid, top_n, by)


def pickups_in_hot_cells(
    pickups: DataFrame, grid: Grid = MONTH_GRID, top_n: int = TOP_CELLS
) -> DataFrame:
    """Return the pickups in the hottest cells, each with its cell and that cell's rank `pos`."""
    hottest = hot_cells(pickups, grid, top_n).select("pos", *grid.axes)
    return bin_and_filter_points(pickups, grid).join(
        F.broadcast(hottest), list(grid.axes)
    )


def separated_top_cells(
    cube: DataFrame, grid: Grid = MONTH_GRID, top_n: int = TOP_CELLS, radius: int = 2
) -> DataFrame:
    """Select `top_n` cells by non-maximum suppression, skipping cells within `radius` steps of a selected one.

    Each selected cell accounts for at most `(2 * radius + 1) ** 3` ranked cells. The scan therefore
    ends within `top_n` times that many rows, so only those candidates are collected into an array.
    """
    candidates = top_cells(cube, grid, top_n * (2 * radius + 1) ** 3)
    ranking = candidates.agg(
        F.sort_array(F.collect_list(F.struct("pos", *grid.axes, "score"))).alias(
            "cells"
        )
    )

    def is_near(cell: Column, other: Column) -> Column:
        distances = [
            (F.abs(cell[name] - other[name]), axis) for name, axis in grid.axes.items()
        ]
        return (
            F.greatest(
                *(
                    F.least(d, axis.size - d) if axis.wraps else d
                    for d, axis in distances
                )
            )
            <= radius
        )

    def append_if_eligible(acc: Column, cell: Column) -> Column:
        should_skip = (F.size(acc) == top_n) | F.exists(
            acc, lambda other: is_near(cell, other)
        )
        return F.when(should_skip, acc).otherwise(F.concat(acc, F.array(cell)))

    selected = F.aggregate("cells", F.slice("cells", 1, 0), append_if_eligible)
    return ranking.select(F.posexplode(selected).alias("index", "cell")).selectExpr(
        "bigint(index + 1) AS pos", "cell.x", "cell.y", "cell.z", "cell.score"
    )


def ranking_agreement(
    cube: DataFrame, by: Sequence[str], grid: Grid = MONTH_GRID, top_n: int = TOP_CELLS
) -> DataFrame:
    """Compare each group's top cells by Gi* with its top cells by raw block total.

    `n_shared` counts the cells in both rankings, `n_same_pos` counts those with the same rank in both,
    and `jaccard` is the intersection over union.
    """
    scored = score_cells(cube, grid, by)
    by_score, by_total = (
        top_n_per_group(scored, cell_ranking_order(metric), top_n, by).select(
            *by, *grid.axes, "pos"
        )
        for metric in ("score", "block_points")
    )
    comparison = (
        by_score.union(by_total)
        .groupBy(*by, *grid.axes)
        .agg(
            F.expr("count(*) = 2 AS on_both"), F.expr("min(pos) = max(pos) AS same_pos")
        )
    )
    return comparison.groupBy(*by).agg(
        F.expr("count_if(on_both) AS n_shared"),
        F.expr("count_if(on_both AND same_pos) AS n_same_pos"),
        F.expr("count_if(on_both) / count(*) AS jaccard"),
    )


def _score_blocks(
    blocks: DataFrame, cube: DataFrame, grid: Grid, by: Sequence[str]
) -> DataFrame:
    block_stats = with_moments(
        blocks.withColumn("block_cells", block_size(grid)), cube, grid, by
    )
    return block_stats.withColumn(
        "score", F.expr(gi_star_sql("block_points", "block_cells", grid.n_cells))
    )
