"""Bin points into grid cells and build the sparse cube of counts that underlies all cell statistics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridheat.functions.geometry import cell_index_sql, contains
from gridheat.grid import CITY_GRID, MONTH_GRID, Grid
from gridheat.operators.reuse import with_pushdown_barrier


def assign_cells(points: DataFrame, grid: Grid = MONTH_GRID) -> DataFrame:
    """Add the cell indices `x`, `y` and, if the grid has a time axis, `z`. Out-of-bounds rows are kept."""
    indices = {
        "x": F.expr(cell_index_sql("lon", grid.cell_size)),
        "y": F.expr(cell_index_sql("lat", grid.cell_size)),
    }
    if grid.z is not None:
        indices["z"] = grid.z.index(F.col("pickup_ts"))
    return points.withColumns(indices)


def in_grid(grid: Grid = MONTH_GRID) -> Column:
    """Return a predicate that checks whether a row's cell is within the grid's bounds."""
    conditions = [
        f"{name} >= {axis.low} AND {name} <= {axis.high}"
        for name, axis in grid.axes.items()
    ]
    return F.expr(" AND ".join(conditions))


def bin_and_filter_points(points: DataFrame, grid: Grid = MONTH_GRID) -> DataFrame:
    """Assign points to cells and drop those outside the grid."""
    # A cell filter cannot be pushed down to a Parquet scan of typed points, but this looser coordinate filter can.
    padded = [
        index * grid.cell_size
        for index in (grid.x.low - 1, grid.y.low - 1, grid.x.high + 2, grid.y.high + 2)
    ]
    return assign_cells(points.filter(contains(padded)), grid).filter(in_grid(grid))


def count_by_cell(
    points: DataFrame,
    grid: Grid = MONTH_GRID,
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Aggregate the points in the grid into a cube. `n_points` is a cell's row count, or the sum of `weight`."""
    total = F.count("*") if weight is None else F.sum(weight)
    return with_pushdown_barrier(
        bin_and_filter_points(points, grid)
        .groupBy(*by, *grid.axes)
        .agg(total.alias("n_points"))
    )


def count_by_cell_and_date(pickups: DataFrame, grid: Grid = CITY_GRID) -> DataFrame:
    """Compute `n_points` per 2D grid cell and `pickup_date`, without restricting the date range."""
    with_date = pickups.withColumn("pickup_date", F.to_date("pickup_ts"))
    return count_by_cell(with_date, grid, by=["pickup_date"]).select(
        "x", "y", "pickup_date", "n_points"
    )


def add_counts(counts: DataFrame) -> DataFrame:
    """Sum `n_points`, grouping by all other columns."""
    keys = [name for name in counts.columns if name != "n_points"]
    return counts.groupBy(*keys).agg(F.sum("n_points").alias("n_points"))


def cell_number(grid: Grid, prefix: str = "") -> Column:
    """Encode the cell in the columns `<prefix>x`, `<prefix>y`, etc. as a linear index from 0 to `n_cells - 1`.

    Cells are numbered in order of `z`, then `x`, then `y`.
    """
    terms = [
        f"(bigint({prefix}{name}) - {grid.axes[name].low}) * {stride}"
        for name, stride in _strides(grid).items()
    ]
    return F.expr(" + ".join(terms))


def decode_cell_number(number_col: str, grid: Grid) -> dict[str, Column]:
    """Invert `cell_number`, returning the index on each axis keyed by axis name."""
    strides = _strides(grid)
    return {
        name: F.expr(
            f"int({number_col} div {strides[name]} % {axis.size} + {axis.low})"
        )
        for name, axis in grid.axes.items()
    }


def all_cells(spark: SparkSession, grid: Grid = MONTH_GRID) -> DataFrame:
    """Generate one row for every cell of the grid."""
    return (
        spark.range(grid.n_cells).withColumns(decode_cell_number("id", grid)).drop("id")
    )


def _strides(grid: Grid) -> dict[str, int]:
    strides = {"x": grid.y.size, "y": 1, "z": grid.x.size * grid.y.size}
    return {name: strides[name] for name in grid.axes}
