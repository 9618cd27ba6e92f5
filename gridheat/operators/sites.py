"""Spatial analyses of sites: small rectangles that, unlike zones, are as numerous as trips."""

from collections.abc import Sequence
from functools import reduce
from itertools import permutations
from operator import or_

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from gridheat.functions.geometry import BOUNDS, contains, tile_level_sql, touches
from gridheat.operators.crowds import ZOrderChunks, fits_single_search
from gridheat.operators.cube import add_counts
from gridheat.operators.kernels import find_nearest
from gridheat.operators.shapes import deduplicate_shapes
from gridheat.operators.spatial_join import (
    TiledRectangles,
    count_by_position,
    join_points,
)
from gridheat.operators.tiles import TILE_COLUMNS, TileIndex, explode_to_tiles
from gridheat.sources.folders import checkpoint, temporary_checkpoints
from gridheat.sources.tables import create_local_df

# Each candidate site takes one bit of a mask, and a positive bigint has 63 bits.
_MAX_CANDIDATES = 63


def site_overlaps(sites: DataFrame) -> DataFrame:
    """Return intersecting pairs `site_a < site_b` with their `shared_area` and `relation`.

    The relation is the first match among `equal`, `nested`, `touch` and `overlap`.
    """
    pairs = TiledRectangles(sites.select("site_id", *BOUNDS)).touching_pairs("site_id")
    intersections = pairs.selectExpr(
        "least(site_id, other_site_id) AS site_a",
        "greatest(site_id, other_site_id) AS site_b",
        "least(x2, other_x2) - greatest(x1, other_x1) AS width",
        "least(y2, other_y2) - greatest(y1, other_y1) AS height",
        "x1 <= other_x1 AND y1 <= other_y1 AND other_x2 <= x2 AND other_y2 <= y2 AS encloses",
        "other_x1 <= x1 AND other_y1 <= y1 AND x2 <= other_x2 AND y2 <= other_y2 AS enclosed",
    )
    relation = """CASE WHEN encloses AND enclosed THEN 'equal'
                       WHEN encloses OR enclosed THEN 'nested'
                       WHEN width = 0 OR height = 0 THEN 'touch'
                       ELSE 'overlap' END"""
    return intersections.selectExpr(
        "site_a", "site_b", f"{relation} AS relation", "width * height AS shared_area"
    )


def nearest_sites(
    points: DataFrame, sites: DataFrame, max_distance: float = 0.0005
) -> DataFrame:
    """Return each distinct point that has a site within `max_distance`, with the nearest `site_id` and `distance`.

    Ties go to the smallest id. The distance is in degrees, and is 0 for points inside the site.
    """
    nearest = _nearest_site_distances(
        points, deduplicate_shapes(sites, "site_id"), max_distance
    )
    return nearest.selectExpr(*points.columns, "site_id", "sqrt(gap) AS distance")


def greedy_cover(points: DataFrame, sites: DataFrame, max_sites: int = 20) -> DataFrame:
    """Greedily select up to `max_sites` sites, each time taking the one that covers the most uncovered points.

    Returns the selection order `pos`, `site_id`, the marginal gain `new_points`, the site's total `n_points`,
    and the running total `covered_points`. Ties go to the smallest id.

    Points are counted once for all sites. Since marginal gains never increase, each pass takes the top
    candidates, computes their overlaps, and selects from them while they provably outrank every other site.
    Between passes, gains are updated only for sites that intersect a newly selected site.
    """
    with temporary_checkpoints(points.sparkSession):
        selected = _select_sites_greedily(points, sites, max_sites)
    schema = "pos bigint, site_id bigint, new_points bigint, n_points bigint, covered_points bigint"
    return create_local_df(points.sparkSession, selected, schema)


def _select_sites_greedily(
    points: DataFrame, sites: DataFrame, max_sites: int
) -> list[tuple[int, ...]]:
    positions = checkpoint(count_by_position(points)).withColumn(
        "uncovered", F.lit(True)
    )
    gain_updates = TiledRectangles(deduplicate_shapes(sites, "site_id")).count_points(
        positions, "n_points"
    )
    selected, covered_points = [], 0
    while True:
        gains = checkpoint(add_counts(gain_updates).filter("n_points > 0"))
        candidates = gains.orderBy(F.desc("n_points"), "site_id").take(_MAX_CANDIDATES)
        if not candidates:
            break
        mask_counts, selected_bounds = _count_by_site_mask(positions, candidates), []
        for bit, new_points in _select_guaranteed_sites(
            candidates, mask_counts, max_sites - len(selected)
        ):
            covered_points += new_points
            n_points = sum(row.n_points for row in mask_counts if row.sites >> bit & 1)
            selected.append(
                (
                    len(selected) + 1,
                    candidates[bit].site_id,
                    new_points,
                    n_points,
                    covered_points,
                )
            )
            selected_bounds.append([candidates[bit][name] for name in BOUNDS])
        if len(selected) == max_sites or len(candidates) < _MAX_CANDIDATES:
            break
        is_covered = reduce(or_, map(contains, selected_bounds))
        affected = TiledRectangles(
            gains.filter(reduce(or_, map(touches, selected_bounds))).drop("n_points")
        )
        losses = affected.count_points(
            positions.filter(F.col("uncovered") & is_covered), "n_points"
        )
        positions = positions.withColumn("uncovered", F.col("uncovered") & ~is_covered)
        gain_updates = gains.union(losses.withColumn("n_points", -F.col("n_points")))
    return selected


def _nearest_site_distances(
    points: DataFrame, shapes: DataFrame, max_distance: float
) -> DataFrame:
    """Return each distinct point with its nearest `site_id` within `max_distance` and the squared distance `gap`."""
    # Pad the search box slightly beyond `max_distance` so that only the exact distance check decides a match.
    search_box = [
        f"({bound} {sign} {1.001 * max_distance}D)"
        for bound, sign in zip(BOUNDS, "--++")
    ]
    in_range = F.col("gap") <= max_distance**2
    index = TileIndex(explode_to_tiles(shapes, search_box))
    if not index.is_small:
        # Points must be shuffled anyway, so searching a few large tiles is cheaper than joining many small ones.
        coarse_level = f"greatest({tile_level_sql(search_box)}, {index.levels[0] + 1})"
        coarse_index = TileIndex(
            explode_to_tiles(checkpoint(shapes), search_box, coarse_level)
        )
        single_search = fits_single_search(coarse_index.listings, "_tile")
        if single_search or not index.is_crowded:
            matches = _distances_by_search(
                coarse_index, checkpoint(points), single_search
            ).filter(in_range)
            # Each point gets one result per level and search batch, so aggregate only if there are several.
            return (
                matches
                if single_search and len(coarse_index.levels) == 1
                else _keep_nearest_site(matches)
            )
    if index.is_crowded:
        points, (non_skewed, skewed) = checkpoint(points.distinct()), index.split()
        skewed_matches = _distances_by_search(
            skewed, points, fits_single_search(skewed.listings, "_tile")
        )
        return _keep_nearest_site(
            _distances_by_join(non_skewed, points)
            .union(skewed_matches)
            .filter(in_range)
        )
    return _keep_nearest_site(
        _distances_by_join(index, points.distinct()).filter(in_range)
    )


def _keep_nearest_site(candidates: DataFrame) -> DataFrame:
    """Keep the row with the smallest `gap` for each distinct point, breaking ties by the smallest `site_id`."""
    point_cols = candidates.drop("gap", "site_id").columns
    return (
        candidates.groupBy(*point_cols)
        .agg(F.expr("min(struct(gap, site_id)) AS best"))
        .select(*point_cols, "best.*")
    )


def _distances_by_join(index: TileIndex, points: DataFrame) -> DataFrame:
    """Join each point to every site in its tiles, adding `site_id` and the squared distance `gap`."""
    return index.look_up(points).select(
        *points.columns, _squared_distance("{}", "{}"), "site_id"
    )


def _distances_by_search(
    index: TileIndex, points: DataFrame, single_search: bool
) -> DataFrame:
    """Like `_distances_by_join`, but for distinct points, pruning almost all but the nearest site per tile.

    A site is sent to a tile's chunk only if its lower distance bound does not exceed any site's upper bound.
    If every tile's sites fit in a single search (`single_search`), sorting the points into compact chunks
    costs more than it saves.
    """
    chunks = ZOrderChunks(
        index.locate(points), "_tile", ["lon", "lat"], compact=not single_search
    )
    sites = index.listings.drop(*TILE_COLUMNS)
    lower, upper = (
        F.struct(_squared_distance(*cols), "site_id")
        for cols in permutations(["_high_{}", "_low_{}"])
    )
    thresholds = chunks.meet(sites).groupBy(*chunks.key).agg(F.min(upper).alias("bar"))
    chunks.annotate(
        thresholds.selectExpr(
            *chunks.key, "bar.gap AS bar_gap", "bar.site_id AS bar_site"
        )
    )
    candidates = chunks.meet(sites).filter(
        lower <= F.expr("struct(bar_gap AS gap, bar_site AS site_id)")
    )
    candidates = candidates.select(*sites.columns, "_piece")
    return chunks.ask_boxes(
        candidates, find_nearest, "gap double, site_id bigint"
    ).drop("_tile")


def _squared_distance(below_template: str, above_template: str) -> Column:
    """Return the squared distance `gap` to a site's bounds.

    `below_template` names the coordinate compared with the lower bound, and `above_template` the one compared
    with the upper bound. Both are column name templates in which `{}` is replaced by `lon` or `lat`.
    """
    dx, dy = (
        F.expr(
            f"greatest({low} - {below_template.format(axis)}, 0D, {above_template.format(axis)} - {high})"
        )
        for axis, low, high in (("lon", "x1", "x2"), ("lat", "y1", "y2"))
    )
    return (dx * dx + dy * dy).alias("gap")


def _count_by_site_mask(positions: DataFrame, candidates: Sequence[Row]) -> list[Row]:
    """Sum `n_points` by the `uncovered` flag and `sites`, the bitmask of candidates that contain the point.

    The candidates' edges divide the plane into at most 64,000 regions, regardless of the number of points.
    """
    boxes = create_local_df(
        positions.sparkSession,
        [
            (1 << bit, *(site[name] for name in BOUNDS))
            for bit, site in enumerate(candidates)
        ],
        "mask bigint, x1 double, y1 double, x2 double, y2 double",
    )
    masked = (
        join_points(positions, boxes)
        .groupBy(*positions.columns)
        .agg(F.bit_or("mask").alias("sites"))
    )
    return (
        masked.groupBy("sites", "uncovered")
        .agg(F.sum("n_points").alias("n_points"))
        .collect()
    )


def _select_guaranteed_sites(
    candidates: Sequence[Row], mask_counts: Sequence[Row], limit: int
) -> list[tuple[int, int]]:
    """Return up to `limit` greedy selections that no other site can outrank, as (candidate index, gain) pairs."""
    last = candidates[-1]
    threshold = (
        (last.n_points, -last.site_id)
        if len(candidates) == _MAX_CANDIDATES
        else (1, -float("inf"))
    )
    uncovered_counts = [
        (row.sites, row.n_points) for row in mask_counts if row.uncovered
    ]
    selected = []
    while len(selected) < limit:
        gain, negated_id, bit = max(
            (
                sum(n for mask, n in uncovered_counts if mask >> bit & 1),
                -site.site_id,
                bit,
            )
            for bit, site in enumerate(candidates)
        )
        if (gain, negated_id) < threshold:
            break
        selected.append((bit, gain))
        uncovered_counts = [
            (mask, n) for mask, n in uncovered_counts if not mask >> bit & 1
        ]
    return selected
