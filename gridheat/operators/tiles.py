"""Tiles: the join key that turns a spatial search into an equi-join.

Tiles come in nested levels, and a rectangle is listed on the level where it touches at most five by five
of them. A kerb and a zone that spans the world therefore cost the same, and a point only meets
rectangles that are near it in relation to their own size.

A *listing* is a row that names a tile by its `_level`, `_column` and `_row`, and by their packed key `_tile`.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridheat import settings
from gridheat.functions.geometry import (
    BOUNDS,
    packed_key_sql,
    tile_level_sql,
    tile_scale_sql,
)
from gridheat.operators.crowds import SkewedBuckets
from gridheat.operators.skew import skew_aware_join, fits_broadcast, total_bytes

TILE_COLUMNS = ("_level", "_column", "_row")


def explode_to_tiles(
    rows: DataFrame, bounds: Sequence[str] = BOUNDS, level: str | None = None
) -> DataFrame:
    """A listing for each tile that a row's upright rectangle touches, on its own level or on `level`."""
    x1, y1, x2, y2 = (
        f"floor({bound} * {tile_scale_sql('_level')})" for bound in bounds
    )
    return (
        rows.selectExpr("*", f"{level or tile_level_sql(bounds)} AS _level")
        .selectExpr("*", f"explode(sequence({x1}, {x2})) AS _column")
        .selectExpr("*", f"explode(sequence({y1}, {y2})) AS _row")
        .selectExpr("*", f"{packed_key_sql(*TILE_COLUMNS)} AS _tile")
    )


def tile_key_sql(level: int, lon: str, lat: str) -> str:
    """The key of the tile that holds a point on one level."""
    return packed_key_sql(
        str(level),
        *(f"floor({value} * {tile_scale_sql(level)})" for value in (lon, lat)),
    )


class TileIndex:
    """Listings, measured by one job so that joins with them can be planned safely.

    `levels` are the levels in use and `size` is in bytes. The index `is_small` if it may be broadcast,
    and `is_crowded` if some tile has too many listings to compare a point with each.
    """

    def __init__(self, listings: DataFrame) -> None:
        self.listings = listings
        measures = F.count("*").alias("n"), total_bytes(listings).alias("size")
        tiles = self.listings.groupBy("_level", "_tile").agg(*measures)
        levels, size, most = tiles.selectExpr(
            "collect_set(_level)", "sum(size)", "max(n)"
        ).first()
        self.levels: list[int] = sorted(levels) or [0]
        self.size: int = size or 0
        self.is_small = fits_broadcast(listings, self.size)
        self.is_crowded = (most or 0) > settings.max_partners(listings.sparkSession)

    def split(self) -> tuple["TileIndex", "TileIndex"]:
        """An index of the quiet tiles, and one of the crowded tiles."""
        quiet, crowded = SkewedBuckets(self.listings, "_tile").split(
            self.listings, spread_by=BOUNDS
        )
        return TileIndex(quiet), TileIndex(crowded)

    def locate(
        self, points: DataFrame, lon: str = "lon", lat: str = "lat"
    ) -> DataFrame:
        """Each point once per level in use, with the key `_tile` of its tile there."""
        keys = ", ".join(tile_key_sql(level, lon, lat) for level in self.levels)
        return points.selectExpr("*", f"explode(array({keys})) AS _tile")

    def look_up(
        self, points: DataFrame, lon: str = "lon", lat: str = "lat"
    ) -> DataFrame:
        """Each point with the listings of its tiles, and rarely with those of a far-away tile as well.

        A small index is broadcast, so that points are not shuffled at all. With a large one both sides
        are shuffled, and hot tiles are salted.
        """
        located = self.locate(points, lon, lat)
        listings = self.listings.drop(*TILE_COLUMNS)
        return skew_aware_join(
            located, listings, ["_tile"], [lon, lat], lookup_bytes=self.size
        ).drop("_tile")
