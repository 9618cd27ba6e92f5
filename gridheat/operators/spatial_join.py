"""Spatial range joins between points and rectangles, and of rectangles with each other."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridheat.functions.geometry import (
    BOUNDS,
    contains,
    contains_sql,
    has_ordered_bounds,
    tile_level_sql,
    tile_scale_sql,
    touches,
)
from gridheat.operators.crowds import count_in_boxes
from gridheat.operators.kernels import count_in_rectangles
from gridheat.operators.skew import skew_aware_join, salted_join, repartition_evenly
from gridheat.operators.tiles import (
    TILE_COLUMNS,
    TileIndex,
    explode_to_tiles,
    tile_key_sql,
)
from gridheat.sources.folders import checkpoint

# Matching from lists takes one join per tile level, so it is kept to plans of a sensible length.
_MAX_LIST_JOINS = 12


class TiledRectangles:
    """Rectangles indexed by tile, for any number of joins. Inverted ones and null bounds match nothing.

    Creating the object runs one job over the rectangles.
    """

    def __init__(self, rectangles: DataFrame) -> None:
        self._rectangles = rectangles.filter(has_ordered_bounds())
        self._index = TileIndex(explode_to_tiles(self._rectangles))

    def join_points(
        self, points: DataFrame, lon: str = "lon", lat: str = "lat"
    ) -> DataFrame:
        """One row for each point row and each rectangle row that contains it, with the columns of both.

        A point has one tile per level and a rectangle has one level, so no pair is found twice.
        """
        return self._index.look_up(points, lon, lat).filter(contains(lon=lon, lat=lat))

    def count_points(self, points: DataFrame, weight: str | None = None) -> DataFrame:
        """Rectangle rows with partial counts `n_points`, which add up to the points that each contains.

        `weight` names a column that says how many points a row stands for. On tiles that are crowded
        with rectangles the counts come from range counting, so they take no pairs to find.
        """
        points = points.selectExpr("lon", "lat", f"{weight or '1L'} AS n_points")
        columns = [*self._rectangles.columns, "n_points"]
        if not self._index.is_crowded:
            return self.join_points(points).select(*columns)
        positions = checkpoint(
            points.groupBy("lon", "lat").agg(F.sum("n_points").alias("n_points"))
        )
        quiet, crowded = self._index.split()
        paired = quiet.look_up(positions).filter(contains())
        sides = crowded.listings.drop(*TILE_COLUMNS), crowded.locate(positions)
        limits = {"lon": ("x1 <= {}", "{} <= x2"), "lat": ("y1 <= {}", "{} <= y2")}
        counted = count_in_boxes(*sides, "_tile", limits, count_in_rectangles).filter(
            "_count > 0"
        )
        return paired.select(*columns).union(
            counted.select(*self._rectangles.columns, "_count")
        )

    def with_first_match(
        self,
        points: DataFrame,
        order: Sequence[str],
        lon: str = "lon",
        lat: str = "lat",
    ) -> DataFrame:
        """Add to each point row `n_matches`, the total `copies` of the rectangles that contain it, and `match`.

        `match` is the smallest struct of the `order` columns among those rectangles, or null.
        """
        if self._has_short_lists:
            return self._match_from_lists(points, order, lon, lat)
        pairs = self.join_points(points.select(lon, lat).distinct(), lon, lat)
        first = F.min(F.struct(*order)).alias("match")
        matches = pairs.groupBy(lon, lat).agg(first, F.sum("copies").alias("n_matches"))
        return salted_join(
            points, checkpoint(matches), [lon, lat], points.columns, "left"
        ).fillna(0, ["n_matches"])

    def count_by_depth(self, points: DataFrame, by: str) -> tuple[DataFrame, Column]:
        """Partial counts `n_points` per value of `by` and `depth` above 0, and the number of all points.

        A point's depth is the total `copies` of the rectangles with that value that contain it.
        """
        if self._has_short_lists:
            found, names = self._with_lists(
                points.select("lon", "lat"), [by], "lon", "lat"
            )
            boxes = F.concat(*(F.coalesce(name, F.array()) for name in names)).alias(
                "boxes"
            )
            # Points under the same rectangles are combined before the shuffle.
            covers = found.select(boxes).selectExpr(
                f"boxes.match.{by} AS keys", "boxes.copies"
            )
            groups = covers.groupBy("keys", "copies").agg(
                F.count("*").alias("n_points")
            )
            depth = f"aggregate(zip_with(keys, copies, (key, n) -> if(key <=> {by}, n, 0)), 0L, (a, b) -> a + b)"
            depths = groups.withColumn(
                by, F.explode(F.array_distinct("keys"))
            ).withColumn("depth", F.expr(depth))
        else:
            groups = count_by_position(points)
            depths = (
                self.join_points(groups)
                .groupBy(*groups.columns, by)
                .agg(F.sum("copies").alias("depth"))
            )
        return (
            depths.select(by, "depth", "n_points"),
            groups.agg(F.sum("n_points")).scalar(),
        )

    def touching_pairs(self, key: str, by: Sequence[str] = ()) -> DataFrame:
        """One row for each unordered pair of a group's rectangles that share at least one point.

        `key` must be unique within a group. The second rectangle's columns get the prefix `other_`.
        """
        columns = self._rectangles.columns
        renamed = {name: f"other_{name}" for name in columns if name not in by}
        others = self._index.listings.drop(*TILE_COLUMNS).withColumnsRenamed(renamed)
        # A pair meets on the level of its larger rectangle, where the smaller one touches few tiles too.
        lifted = (
            repartition_evenly(self._rectangles, key)
            .withColumn("_own_level", F.expr(tile_level_sql(BOUNDS)))
            .withColumn("_other_level", F.explode(F.lit(self._index.levels)))
            .filter("_other_level >= _own_level")
        )
        listed = explode_to_tiles(lifted, level="_other_level")
        # Of all tiles that a pair shares, only the one with the overlap's lower left corner reports it.
        scale = tile_scale_sql("_level")
        return (
            skew_aware_join(
                listed, others, ["_tile", *by], [key], lookup_bytes=self._index.size
            )
            .filter(f"_level > _own_level OR {key} < other_{key}")
            .filter(touches([F.col(renamed[bound]) for bound in BOUNDS]))
            .filter(f"_column = floor(greatest(x1, other_x1) * {scale})")
            .filter(f"_row = floor(greatest(y1, other_y1) * {scale})")
            .select(*columns, *renamed.values())
        )

    @property
    def _has_short_lists(self) -> bool:
        return (
            self._index.is_small
            and not self._index.is_crowded
            and len(self._index.levels) <= _MAX_LIST_JOINS
        )

    def _with_lists(
        self, points: DataFrame, order: Sequence[str], lon: str, lat: str
    ) -> tuple[DataFrame, list[str]]:
        """Add a short array per level of the rectangles around each point, without a shuffle; and name the arrays."""
        boxes = F.sort_array(
            F.collect_list(F.struct(F.struct(*order).alias("match"), "copies", *BOUNDS))
        )
        lists = F.broadcast(self._index.listings.groupBy("_tile").agg(boxes))
        names = {level: f"_boxes_{level}" for level in self._index.levels}
        fetched = points
        for level, name in names.items():
            on_tile = F.expr(f"{tile_key_sql(level, lon, lat)} = _tile_{level}")
            fetched = fetched.join(lists.toDF(f"_tile_{level}", name), on_tile, "left")
        inside = contains_sql([f"box.{bound}" for bound in BOUNDS], lon, lat)
        found = fetched.withColumns(
            {
                name: F.expr(f"filter({name}, box -> {inside})")
                for name in names.values()
            }
        )
        return found, list(names.values())

    def _match_from_lists(
        self, points: DataFrame, order: Sequence[str], lon: str, lat: str
    ) -> DataFrame:
        found, names = self._with_lists(points, order, lon, lat)
        first = ", ".join(f"get({name}, 0).match" for name in names)
        count = " + ".join(
            f"coalesce(aggregate({name}.copies, 0L, (a, b) -> a + b), 0)"
            for name in names
        )
        return found.selectExpr(
            *points.columns, f"least({first}, NULL) AS match", f"{count} AS n_matches"
        )


def join_points(points: DataFrame, rectangles: DataFrame) -> DataFrame:
    """The spatial range join: every point row with every rectangle row that contains it."""
    return TiledRectangles(rectangles).join_points(points)


def filter_in_rectangle(points: DataFrame, bounds: Sequence[float]) -> DataFrame:
    """The points within `(x1, y1, x2, y2)`, edges included."""
    return points.filter(contains(bounds))


def count_by_position(points: DataFrame) -> DataFrame:
    """`n_points` per distinct `lon` and `lat`, so that a busy position is joined only once."""
    return points.groupBy("lon", "lat").agg(F.count("*").alias("n_points"))
