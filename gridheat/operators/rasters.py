"""Heat-map outputs derived from 2D grid counts: pyramids, kernel densities, densest windows and quadtrees."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridheat.grid import STREET_GRID, Axis, Grid
from gridheat.operators.cube import count_by_cell
from gridheat.operators.neighbors import convolve_counts
from gridheat.operators.reuse import with_pushdown_barrier
from gridheat.operators.skew import repartition_evenly

WORLD_GRID = Grid(0.001, Axis(-180_000, 180_000), Axis(-90_000, 90_000))
# A square grid with 2^13 cells of about ten metres per side, anchored at the city's south-west corner.
QUADTREE_GRID = Grid(
    0.0001, Axis(-745_000, -745_000 + 8191), Axis(405_000, 405_000 + 8191)
)


def count_pyramid(cube: DataFrame, max_zoom: int = 10) -> DataFrame:
    """Aggregate counts at each `zoom` from 0 (the input resolution) to `max_zoom`, halving the indices per level.

    `peak_points` is the maximum input cell count within each aggregated cell.
    """
    return (
        cube.selectExpr("*", f"explode(sequence(0, {max_zoom})) AS zoom")
        .groupBy(
            "zoom",
            F.expr("shiftright(x, zoom) AS x"),
            F.expr("shiftright(y, zoom) AS y"),
        )
        .agg(
            F.sum("n_points").alias("n_points"), F.max("n_points").alias("peak_points")
        )
    )


def kernel_density(
    cube: DataFrame, grid: Grid = STREET_GRID, radius: int = 5
) -> DataFrame:
    """Compute the `density` of every cell near a point, using a quartic kernel of `radius` cells and height 1."""
    # Keep weights as integers until the last step so the result does not depend on summation order.
    kernel = {
        (dx, dy): (radius**2 - dx**2 - dy**2) ** 2
        for dx, dy in product(range(-radius, radius + 1), repeat=2)
        if dx**2 + dy**2 < radius**2
    }
    # Nearby cells contribute to the same targets, so co-locate them for partial aggregation before the shuffle.
    patches = cube.selectExpr(
        "*", "shiftright(x, 6) AS patch_x", "shiftright(y, 6) AS patch_y"
    )
    convolved = convolve_counts(
        repartition_evenly(patches, "patch_x", "patch_y"), grid, kernel
    )
    return convolved.selectExpr(
        "x", "y", "n_points", f"received / {radius**4} AS density"
    )


def hottest_window(
    cube: DataFrame, by: Sequence[str], grid: Grid = STREET_GRID, side: int = 10
) -> DataFrame:
    """Find each group's densest `side` x `side` window within the grid, and its `share` of the group's points.

    A window is identified by its lower-left cell `x0`, `y0`. Ties go to the largest `x0`, then the smallest `y0`.
    """
    first_x0 = f"greatest(x - {side - 1}, {grid.x.low})"
    last_x0 = f"least(x, {grid.x.high - side + 1})"
    strips = cube.selectExpr(
        *by, "y", "n_points", f"explode(sequence({first_x0}, {last_x0})) AS x0"
    )
    # Among tied windows, the lowest either has a point in its top row or starts at the grid's bottom edge.
    trailing_window = (
        Window.partitionBy("x0", *by).orderBy("y").rangeBetween(1 - side, 0)
    )
    squares = strips.withColumns(
        {
            "held": F.sum("n_points").over(trailing_window),
            "y0": F.expr(f"greatest(y - {side - 1}, {grid.y.low})"),
        }
    )
    densest = squares.groupBy(*by).agg(
        F.expr("max(struct(held, x0, -y0 AS lowness)) AS best")
    )
    totals = cube.groupBy(*by).agg(F.sum("n_points").alias("total"))
    return densest.join(totals, list(by)).selectExpr(
        *by,
        "best.x0",
        "-best.lowness AS y0",
        "best.held AS n_points",
        "best.held / total AS share",
    )


def quadtree_squares(
    points: DataFrame,
    grid: Grid = QUADTREE_GRID,
    min_points: int = 10,
    share_denominator: int = 1000,
) -> DataFrame:
    """Build a quadtree, splitting squares that exceed both `min_points` and `1 / share_denominator` of all points.

    The grid must be a square whose side is a power of two. Returns the non-empty leaves: the offsets
    `u`, `v` of the lower-left cell from the grid origin, the `side` in cells, and `n_points`.
    """
    root_zoom = grid.x.size.bit_length() - 1
    if not grid.x.size == grid.y.size == 2**root_zoom:
        raise ValueError("A quadtree needs a square grid whose side is a power of two")
    cube = count_by_cell(points, grid).selectExpr(
        f"x - {grid.x.low} AS x", f"y - {grid.y.low} AS y", "n_points"
    )
    squares = with_pushdown_barrier(count_pyramid(cube, root_zoom).drop("peak_points"))
    total = cube.agg(F.sum("n_points")).scalar()
    is_split = F.expr(f"zoom > 0 AND n_points > {min_points}") & (
        F.col("n_points") * share_denominator > total
    )
    # Fewer than `share_denominator` squares are split per zoom. The root is treated as having a split parent.
    parents = squares.filter(is_split).selectExpr(
        "zoom AS parent_zoom", "x AS parent_x", "y AS parent_y"
    )
    is_child = F.expr(
        "zoom + 1 = parent_zoom AND shiftright(x, 1) = parent_x AND shiftright(y, 1) = parent_y"
    )
    return (
        squares.filter(~is_split)
        .join(F.broadcast(parents), is_child, "left")
        .filter(f"parent_zoom IS NOT NULL OR zoom = {root_zoom}")
        .selectExpr(
            "shiftleft(x, zoom) AS u",
            "shiftleft(y, zoom) AS v",
            "shiftleft(1, zoom) AS side",
            "n_points",
        )
    )
