"""Spatial autocorrelation of cell counts: global and local Moran's I, and Geary's C."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridheat.functions.statistics import ratio_or_zero, sum_of_products_sql
from gridheat.grid import MONTH_GRID, Grid
from gridheat.operators.neighbors import block_size, with_block_totals
from gridheat.operators.scoring import with_moments


def local_moran(cube: DataFrame, grid: Grid = MONTH_GRID) -> DataFrame:
    """Compute local Moran's I (Anselin 1995) for each non-empty cell against the mean of its neighbours.

    `quadrant` labels the cell and then its neighbours as high (H) or low (L): HL is a high count among low ones.
    """
    blocks = with_moments(with_block_totals(cube, grid), cube, grid)
    neighbor_mean = ratio_or_zero(
        F.expr("block_points - n_points"), block_size(grid) - 1
    )
    local_i = ratio_or_zero(
        F.expr("(n_points - mean) * (neighbor_mean - mean)"), F.expr("sd * sd")
    )
    quadrant = F.expr(
        "if(n_points > mean, 'H', 'L') || if(neighbor_mean > mean, 'H', 'L')"
    )
    return blocks.withColumn("neighbor_mean", neighbor_mean).select(
        *cube.columns,
        "neighbor_mean",
        local_i.alias("local_i"),
        quadrant.alias("quadrant"),
    )


def global_moran(
    cube: DataFrame, grid: Grid = MONTH_GRID, by: Sequence[str] = ()
) -> DataFrame:
    """Compute `moran_i` and `geary_c` per group over all adjacent cell pairs; both are null at zero variance.

    The pairwise sums are expanded so that every term has a non-empty cell's count as a factor, which avoids
    materializing empty cells.
    """
    factors = {
        "total": "1",
        "squares": "n_points",
        "products": "block_points - n_points",
        "paired_total": "others",
        "paired_squares": "n_points * others",
    }
    aggs = [
        F.expr(f"{sum_of_products_sql('n_points', factor)} AS {name}")
        for name, factor in factors.items()
    ]
    totals = (
        with_block_totals(cube, grid, by)
        .withColumn("others", block_size(grid) - 1)
        .groupBy(*by)
        .agg(*aggs)
    )

    n = float(grid.n_cells)
    n_pairs = float(_count_adjacent_pairs(grid))
    mean = F.col("total") / n
    denominator = n_pairs * (F.col("squares") - mean * F.col("total"))
    covariation = (
        F.col("products") - 2 * mean * F.col("paired_total") + n_pairs * mean * mean
    )
    return totals.select(
        *by,
        F.try_divide(n * covariation, denominator).alias("moran_i"),
        F.try_divide((n - 1) * F.expr("paired_squares - products"), denominator).alias(
            "geary_c"
        ),
    )


def _count_adjacent_pairs(grid: Grid) -> int:
    """Count the ordered pairs of distinct cells that are at most one step apart on every axis."""
    per_axis = (
        axis.size * min(3, axis.size) if axis.wraps else 3 * axis.size - 2
        for axis in grid.axes.values()
    )
    return math.prod(per_axis) - grid.n_cells
