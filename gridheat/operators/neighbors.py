"""Neighbourhood operations on a sparse grid. A cell's *block* is itself and the cells at most one step away."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridheat.functions.geometry import cells_within_sql, packed_key_sql
from gridheat.grid import MONTH_GRID, Axis, Grid
from gridheat.operators.cube import in_grid

# Neighbour joins use tiles of 2^2 cells per axis as the join key.
_TILE_BITS = 2


def join_neighbors(
    cells: DataFrame, grid: Grid = MONTH_GRID, by: Sequence[str] = (), reach: int = 1
) -> DataFrame:
    """Join each cell to every cell at most `reach` away on all axes, including itself.

    The neighbour's columns are prefixed with `neighbor_`.
    """
    return _join_on_tiles(cells, grid, by, reach).drop("_tile")


def aggregate_neighbors(
    cells: DataFrame,
    grid: Grid,
    aggregates: Sequence[Column],
    by: Sequence[str] = (),
    reach: int = 1,
) -> DataFrame:
    """Add aggregates over each cell's `join_neighbors` rows, without shuffling the joined pairs."""
    pairs = _join_on_tiles(cells, grid, by, reach)
    return pairs.groupBy("_tile", *cells.columns).agg(*aggregates).drop("_tile")


def with_block_totals(
    cube: DataFrame, grid: Grid = MONTH_GRID, by: Sequence[str] = ()
) -> DataFrame:
    """Add `block_points`, the number of points in each occupied cell's block."""
    return aggregate_neighbors(
        cube, grid, [F.sum("neighbor_n_points").alias("block_points")], by
    )


def block_size(grid: Grid = MONTH_GRID, reach: int = 1) -> Column:
    """Count the grid cells, occupied or not, within `reach` of the row's cell.

    In three dimensions a block has 27 cells in the interior, 18 on a face, 12 on an edge and 8 at a corner.
    """
    spans = [
        (
            str(min(2 * reach + 1, axis.size))
            if axis.wraps
            else cells_within_sql(name, axis.low, axis.high, reach)
        )
        for name, axis in grid.axes.items()
    ]
    return F.expr(" * ".join(spans))


def chebyshev_distance(grid: Grid) -> Column:
    """Return the largest distance along any axis between the two cells of a `join_neighbors` row."""
    distances = []
    for name, axis in grid.axes.items():
        abs_diff = f"abs(bigint({name}) - neighbor_{name})"
        distances.append(
            f"least({abs_diff}, {axis.size} - {abs_diff})" if axis.wraps else abs_diff
        )
    return F.expr(f"greatest({', '.join(distances)})")


def convolve_counts(
    cube: DataFrame,
    grid: Grid,
    kernel: Mapping[tuple[int, ...], int],
    by: Sequence[str] = (),
) -> DataFrame:
    """Convolve the cell counts with a kernel that maps offsets to integer weights.

    Unlike a neighbour join, this includes empty cells. Returns every grid cell the kernel covers, with
    its own `n_points` and the weighted sum `received`. The kernel must include the zero offset.
    """
    axes = grid.axes
    if any(axis.wraps for axis in axes.values()):
        kernel = {
            _wrap_offset(offset, axes.values()): weight
            for offset, weight in kernel.items()
        }
    entries = ", ".join(
        f"struct{(*offset, weight, int(not any(offset)))}"
        for offset, weight in kernel.items()
    )
    offset_columns = ", ".join(f"_d{name}" for name in axes)
    targets = {
        name: F.expr(_shift_index_sql(name, f"_d{name}", axis))
        for name, axis in axes.items()
    }
    return (
        cube.selectExpr(
            "*", f"inline(array({entries})) AS ({offset_columns}, _weight, _is_own)"
        )
        .withColumns(targets)
        .filter(in_grid(grid))
        .groupBy(*by, *(F.expr(f"int({name}) AS {name}") for name in axes))
        .agg(
            F.expr("sum(n_points * _is_own) AS n_points"),
            F.expr("sum(n_points * _weight) AS received"),
        )
    )


def _join_on_tiles(
    cells: DataFrame, grid: Grid, by: Sequence[str], reach: int
) -> DataFrame:
    """Equi-join cells on a tile key, replicating each cell to every tile within `reach`.

    For a three-dimensional block this shuffles 3.4 copies of a cell on average, versus 27 when replicating
    to each neighbour. A tile has a fixed number of cells, so the join key cannot be skewed.
    """
    tile_key = F.expr(
        packed_key_sql(*(f"shiftright({name}, {_TILE_BITS})" for name in grid.axes))
    )
    replicas = cells
    for name, axis in grid.axes.items():
        replicas = replicas.selectExpr(
            "*", f"explode({_neighbor_tiles_sql(name, axis, reach)}) AS _tile_{name}"
        )
    replicas = replicas.selectExpr(
        packed_key_sql(*(f"_tile_{name}" for name in grid.axes)) + " AS _tile",
        *(
            f"`{name}`" if name in by else f"`{name}` AS `neighbor_{name}`"
            for name in cells.columns
        ),
    )
    pairs = cells.withColumn("_tile", tile_key).join(
        replicas.hint("merge"), ["_tile", *by]
    )
    return pairs.filter(chebyshev_distance(grid) <= reach)


def _neighbor_tiles_sql(name: str, axis: Axis, reach: int) -> str:
    tiles = [
        f"shiftright({_shift_index_sql(name, step, axis)}, {_TILE_BITS})"
        for step in range(-reach, reach + 1)
    ]
    return (
        f"array_distinct(array({', '.join(tiles)}))"
        if axis.wraps
        else f"sequence({tiles[0]}, {tiles[-1]})"
    )


def _shift_index_sql(name: str, step: int | str, axis: Axis) -> str:
    shifted = f"bigint({name}) + {step}"
    return (
        f"{axis.low} + pmod({shifted} - {axis.low}, {axis.size})"
        if axis.wraps
        else shifted
    )


def _wrap_offset(offset: tuple[int, ...], axes: Sequence[Axis]) -> tuple[int, ...]:
    """Normalise an offset modulo each wrapping axis, so equivalent offsets on a short axis are deduplicated."""
    return tuple(
        step % axis.size if axis.wraps else step for step, axis in zip(offset, axes)
    )
