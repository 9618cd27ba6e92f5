"""A space-time permutation scan (Kulldorff et al. 2005) for short, local bursts of pickups."""

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridheat.functions.clock import month_start
from gridheat.grid import CITY_GRID, STUDY_PERIOD, Grid, Period
from gridheat.operators.cube import add_counts, count_by_cell
from gridheat.operators.neighbors import aggregate_neighbors, chebyshev_distance
from gridheat.operators.ordering import top_n_per_group
from gridheat.operators.reuse import with_pushdown_barrier


def find_strongest_bursts(
    pickups: DataFrame,
    grid: Grid = CITY_GRID,
    period: Period = STUDY_PERIOD,
    max_radius: int = 2,
    max_days: int = 3,
) -> DataFrame:
    """Find the space-time window with the most significant excess of pickups in each month.

    A window is centred on a cell with pickups on `start_date`, extends `radius` cells in each direction
    and lasts `n_days`. Its `expected` count is the overall total times its area's share and its days' share of
    all pickups. Windows are ranked by their Poisson log-likelihood ratio `llr`.
    """
    daily_grid = grid.over(period.days)
    cube = count_by_cell(pickups, daily_grid)
    radii = range(max_radius + 1)
    durations = range(1, max_days + 1)
    window_sizes = list(product(radii, durations))

    stack_args = ", ".join(
        f"{radius}, {days}, box_{radius}_{days}, double(area_{radius}) * span_{days} / total"
        for radius, days in window_sizes
    )
    llr = "n_points * ln(n_points / expected) + (total - n_points) * ln((total - n_points) / (total - expected))"
    candidates = (
        _box_totals(cube, daily_grid, radii, durations)
        .join(_area_totals(cube, grid, radii), ["x", "y"])
        .join(F.broadcast(_span_totals(cube, durations)), "z")
        .withColumns(
            {
                "total": cube.agg(F.sum("n_points")).scalar(),
                "start_date": period.date_of_day("z"),
            }
        )
        .withColumn("month_start", month_start("start_date"))
        .selectExpr(
            "*",
            f"stack({len(window_sizes)}, {stack_args}) AS (radius, n_days, n_points, expected)",
        )
        .filter("n_points > expected")
        .selectExpr(
            "month_start",
            "start_date",
            "x",
            "y",
            "radius",
            "n_days",
            "n_points",
            "expected",
            f"{llr} AS llr",
        )
    )
    sort_order = [F.desc("llr"), "radius", "n_days", "start_date", "x", "y"]
    return top_n_per_group(candidates, sort_order, 1, by=["month_start"]).drop("pos")


def _box_totals(
    cube: DataFrame, daily_grid: Grid, radii: range, durations: range
) -> DataFrame:
    """Compute `box_<radius>_<days>` per non-empty cell: the pickup count of each window that starts there."""
    distance = "greatest(abs(x - neighbor_x), abs(y - neighbor_y))"
    aggs = []
    for radius, days in product(radii, durations):
        in_window = (
            f"{distance} <= {radius} AND neighbor_z >= z AND neighbor_z < z + {days}"
        )
        aggs.append(
            F.expr(f"sum(if({in_window}, neighbor_n_points, 0)) AS box_{radius}_{days}")
        )
    return aggregate_neighbors(
        cube, daily_grid, aggs, reach=max(radii[-1], durations[-1] - 1)
    ).drop("n_points")


def _area_totals(cube: DataFrame, grid: Grid, radii: range) -> DataFrame:
    """Compute `area_<radius>` per non-empty spatial cell: the pickup count within each radius over all days."""
    spatial_counts = with_pushdown_barrier(add_counts(cube.drop("z")))
    count = F.col("neighbor_n_points")
    aggs = [
        F.sum(F.when(chebyshev_distance(grid) <= radius, count)).alias(f"area_{radius}")
        for radius in radii
    ]
    return aggregate_neighbors(spatial_counts, grid, aggs, reach=radii[-1]).drop(
        "n_points"
    )


def _span_totals(cube: DataFrame, durations: range) -> DataFrame:
    """Compute `span_<days>` per start day: the grid-wide pickup count over each duration."""
    return (
        add_counts(cube.drop("x", "y"))
        .selectExpr("*", f"explode(sequence(0, {durations[-1] - 1})) AS days_in")
        .groupBy(F.expr("z - days_in AS z"))
        .agg(
            *(
                F.expr(f"sum(if(days_in < {days}, n_points, 0)) AS span_{days}")
                for days in durations
            )
        )
    )
