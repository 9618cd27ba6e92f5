"""Spatial expressions for planar points, grid cells, and rectangles with bounds `x1`, `y1`, `x2`, `y2`."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

BOUNDS = ("x1", "y1", "x2", "y2")

# Tiles form a hierarchy of squares. The side length is 2^-13 degrees (about 13 metres) at level 0 and grows
# by a factor of 2^3 per level. A rectangle is assigned to the finest level where it spans at most 2^2 tile widths.
_FINEST_TILE_BITS = 13
_LEVEL_BITS = 3
_SPAN_BITS = 2


def contains(
    bounds: Sequence[float] | None = None, lon: str = "lon", lat: str = "lat"
) -> Column:
    """Check whether the row's point lies within `bounds`, which defaults to the row's own rectangle."""
    bound_exprs = (
        BOUNDS if bounds is None else [f"double('{bound}')" for bound in bounds]
    )
    return F.expr(contains_sql(bound_exprs, lon, lat))


def contains_sql(bounds: Sequence[str], lon: str, lat: str) -> str:
    """Build an edge-inclusive point-in-rectangle predicate. Inverted bounds are not reordered and match nothing."""
    x1, y1, x2, y2 = bounds
    return f"({x1} <= {lon} AND {lon} <= {x2} AND {y1} <= {lat} AND {lat} <= {y2})"


def touches(bounds: Sequence[float] | Sequence[Column]) -> Column:
    """Check whether the row's rectangle intersects `bounds`, edges included. Assumes its corners are ordered."""
    x1, y1, x2, y2 = bounds
    return (
        (F.col("x1") <= x2)
        & (F.col("x2") >= x1)
        & (F.col("y1") <= y2)
        & (F.col("y2") >= y1)
    )


def has_ordered_bounds() -> Column:
    """Check whether the row's rectangle has ordered corners and can therefore contain a point."""
    return F.expr("x1 <= x2 AND y1 <= y2")


def area() -> Column:
    """Return the area of the row's rectangle in square degrees."""
    return F.expr("(x2 - x1) * (y2 - y1)")


def cell_index_sql(coordinate: str, cell_size: float) -> str:
    """Return the cell index of a coordinate, clamped to the 32-bit integer range.

    Floating-point division can put a value on a cell boundary in the lower cell: 40.76 / 0.01
    gives 4075.
    """
    index = f"floor({coordinate} / {cell_size}D)"
    int_min = -(2**31)
    int_max = 2**31 - 1
    return f"CASE WHEN {index} < {int_min} THEN {int_min} WHEN {index} > {int_max} THEN {int_max} ELSE int({index}) END"


def cells_within_sql(
    index: str, low: str | int, high: str | int, radius: int = 1
) -> str:
    """Count the cells on the axis `low..high` within `radius` of a cell, including the cell itself."""
    return f"int(least(bigint({index}) - {low}, {radius}) + least({high} - bigint({index}), {radius}) + 1)"


def tile_level_sql(bounds: Sequence[str]) -> str:
    """Return the tile level of a rectangle. Bounds are halved so the extent cannot overflow to infinity."""
    x1, y1, x2, y2 = bounds
    extent_bits = f"log2(greatest({x2} / 2 - {x1} / 2, {y2} / 2 - {y1} / 2)) + 1"
    return f"int(greatest(0, ceil(({extent_bits} + {_FINEST_TILE_BITS - _SPAN_BITS}) / {_LEVEL_BITS})))"


def tile_scale_sql(level: str | int) -> str:
    """Return the tiles per degree at a level. This is a power of two, so scaling a coordinate by it is exact."""
    return f"pow(2, {_FINEST_TILE_BITS} - {_LEVEL_BITS} * ({level}))"


def packed_key_sql(*indices: str) -> str:
    """Pack the low bits of each index into one bigint for use as a cheap join key.

    Nearby indices never collide. Distant ones can, so the join still needs its exact predicate.
    """
    bits = 63 // len(indices)
    parts = [
        f"shiftleft(({index}) & {2**bits - 1}L, {bits * slot})"
        for slot, index in enumerate(indices[::-1])
    ]
    return f"({' | '.join(parts)})"
