"""Pickup counts per zone, and the reports built on those counts."""

from collections.abc import Sequence
from sys import float_info

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridheat.functions.clock import from_epoch_seconds, to_epoch_seconds
from gridheat.functions.geometry import BOUNDS, area, has_ordered_bounds
from gridheat.functions.statistics import gi_star_sql, mean_and_sd
from gridheat.grid import MONTH_GRID, Grid
from gridheat.operators.cube import add_counts
from gridheat.operators.reuse import with_pushdown_barrier
from gridheat.operators.shapes import deduplicate_shapes, expand_to_duplicate_zones
from gridheat.operators.skew import skew_aware_join, measure_bytes
from gridheat.operators.spatial_join import (
    TiledRectangles,
    count_by_position,
    join_points,
)
from gridheat.sources.folders import checkpoint
from gridheat.sources.tables import create_local_df


def deduplicate_rectangles(zones: DataFrame) -> DataFrame:
    """Return one row per `rectangle` string, with its bounds and its number of occurrences (`copies`)."""
    return zones.groupBy("rectangle", *BOUNDS).agg(F.count("*").alias("copies"))


def hot_zones(points: DataFrame, zones: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Run the hot-zone analysis: return `no_of_points` for each `rectangle` that contains at least one point.

    A point counts in every zone that contains it, and a `rectangle` string that appears twice gets twice the count.
    """
    return count_in_tiled_zones(
        points, TiledRectangles(deduplicate_rectangles(zones)), by
    )


def count_in_tiled_zones(
    points: DataFrame, index: TiledRectangles, by: Sequence[str] = ()
) -> DataFrame:
    """Compute `hot_zones` from a prebuilt index of `deduplicate_rectangles` output, for jobs that reuse the index."""
    if by:
        matches = index.join_points(
            points.selectExpr(*by, "lon", "lat", "1 AS n_points")
        )
    else:
        matches = index.count_points(points)
    return matches.groupBy(*by, "rectangle").agg(
        F.expr("sum(copies * n_points) AS no_of_points")
    )


def with_point_counts(
    zones: DataFrame, points: DataFrame, weight: str | None = None
) -> DataFrame:
    """Add `n_points` to each zone, with 0 for zones that contain no points.

    `weight` names a column holding the number of points a row represents.
    """
    counts = add_counts(
        TiledRectangles(zones.select(*BOUNDS).distinct()).count_points(points, weight)
    )
    return zones.join(with_pushdown_barrier(counts), list(BOUNDS), "left").fillna(
        0, ["n_points"]
    )


def zone_density(points: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute each zone's `n_points`, `area` and `density`, and its `heat_rank` by count within its zone file."""
    zone_counts = with_point_counts(
        zones.select("zone_id", "zone_file", *BOUNDS), points
    )
    # Rank only the few distinct counts, to avoid processing a large zone file in a single task.
    rank_window = Window.partitionBy("zone_file").orderBy(F.desc("n_points"))
    ranks = zone_counts.groupBy("zone_file", "n_points").agg(
        (F.sum(F.count("*")).over(rank_window) - F.count("*") + 1).alias("heat_rank")
    )
    return (
        zone_counts.join(ranks, ["zone_file", "n_points"])
        .withColumn("area", F.when(has_ordered_bounds(), area()))
        .withColumn("density", F.try_divide("n_points", "area"))
        .select("zone_id", "zone_file", "n_points", "area", "density", "heat_rank")
    )


def with_smallest_zone(points: DataFrame, zones: DataFrame) -> DataFrame:
    """Add each point's smallest containing zone (`zone_id`, or null) and number of containing zones (`n_zones`)."""
    matched = _tile_zones_with_area(zones).with_first_match(points, ["area", "zone_id"])
    return matched.selectExpr(*points.columns, "match.zone_id", "n_matches AS n_zones")


def zone_flows(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Count trips (`n_trips`) between the smallest zones containing (`lon`, `lat`) and (`to_lon`, `to_lat`).

    `share` is the fraction of the trips from `from_zone`. Trips with an endpoint outside all zones are excluded.
    """
    index = _tile_zones_with_area(zones)
    routes = trips.select("lon", "lat", "to_lon", "to_lat")
    for zone_col, lon, lat in (
        ("from_zone", "lon", "lat"),
        ("to_zone", "to_lon", "to_lat"),
    ):
        matched = index.with_first_match(routes, ["area", "zone_id"], lon, lat)
        routes = matched.selectExpr(*routes.columns, f"match.zone_id AS {zone_col}")
    flows = with_pushdown_barrier(
        routes.groupBy("from_zone", "to_zone").agg(F.count("*").alias("n_trips"))
    ).dropna()
    departures = flows.groupBy("from_zone").agg(F.sum("n_trips").alias("departures"))
    return flows.join(departures, "from_zone").selectExpr(
        *flows.columns, "n_trips / departures AS share"
    )


def zone_coverage(points: DataFrame, zones: DataFrame) -> DataFrame:
    """Count the points (`n_trips`, `share`) that lie in exactly `depth` zones of each `zone_file`."""
    shapes = zones.groupBy("zone_file", *BOUNDS).agg(F.count("*").alias("copies"))
    depth_counts, total = TiledRectangles(shapes).count_by_depth(points, "zone_file")
    # Count all points at depth 0 for every file, then apply deltas that move covered points to their actual depth.
    baseline = zones.select("zone_file").distinct().select("zone_file", F.lit(0), total)
    deltas = depth_counts.selectExpr(
        "zone_file", "stack(2, depth, n_points, 0L, -n_points) AS (depth, n_trips)"
    )
    return (
        deltas.union(baseline)
        .groupBy("zone_file", "depth")
        .agg(F.sum("n_trips").alias("n_trips"))
        .filter("n_trips > 0")
        .withColumn("share", F.col("n_trips") / total)
    )


def zone_week_profile(pickups: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute each zone's `n_points` and `share` per hour of the week, and its `lift` over the overall share."""
    time_keys = ["day_of_week", "hour_of_day"]
    events = pickups.selectExpr(
        "lon",
        "lat",
        "weekday(pickup_ts) + 1 AS day_of_week",
        "hour(pickup_ts) AS hour_of_day",
    )
    # A sentinel zone with a null ID covers the whole plane, which yields the overall profile in the same pass.
    sentinel_zone = create_local_df(
        zones.sparkSession,
        [(None, -float_info.max, -float_info.max, float_info.max, float_info.max)],
        "zone_id bigint, x1 double, y1 double, x2 double, y2 double",
    )
    shapes = deduplicate_shapes(zones).select("zone_id", *BOUNDS).union(sentinel_zone)
    counts = (
        join_points(events, shapes)
        .groupBy("zone_id", *time_keys)
        .agg(F.count("*").alias("n_points"))
    )
    shares = with_pushdown_barrier(
        counts.withColumn(
            "share",
            F.col("n_points") / F.sum("n_points").over(Window.partitionBy("zone_id")),
        )
    )
    # Safe to broadcast: the overall profile has at most one row for each of the week's 168 hours.
    overall = shares.filter("zone_id IS NULL").selectExpr(
        *time_keys, "share AS overall_share"
    )
    profile = shares.join(F.broadcast(overall), time_keys).selectExpr(
        *shares.columns, "share / overall_share AS lift"
    )
    return expand_to_duplicate_zones(profile, zones)


def zone_peak_window(
    pickups: DataFrame, zones: DataFrame, window_seconds: int = 3600
) -> DataFrame:
    """Find each zone's busiest sliding window: its `window_start` (the earliest pickup on ties) and `peak_points`.

    Pickups are first counted in fixed slots of `window_seconds`. The largest slot count is a lower bound on the peak,
    and a window's count is at most that of its starting slot plus the next. Only the few slots where that sum
    reaches the lower bound are then counted per second, so the result is exact.
    """
    index = TiledRectangles(deduplicate_shapes(zones))
    events = pickups.select(
        "lon", "lat", to_epoch_seconds(F.col("pickup_ts")).alias("second")
    )
    events = events.withColumn("slot", F.expr(f"floor(second / {window_seconds})"))
    candidates = checkpoint(
        _candidate_peak_slots(
            index.join_points(events).groupBy("zone_id", "slot").count()
        )
    )
    size = measure_bytes(candidates)
    pruned = skew_aware_join(
        events,
        candidates.select("slot").distinct(),
        ["slot"],
        events.columns,
        lookup_bytes=size,
    )
    pairs = skew_aware_join(
        index.join_points(pruned),
        candidates,
        ["zone_id", "slot"],
        events.columns,
        lookup_bytes=size,
    )

    # Subtracting two running totals is O(1) per row; a sliding frame would recompute the sum for every window.
    slot_window = Window.partitionBy("zone_id", "first_slot").orderBy("second")
    sum_to_end, sum_before_start = (
        F.coalesce(
            F.sum("count").over(
                slot_window.rangeBetween(Window.unboundedPreceding, frame_end)
            ),
            F.lit(0),
        )
        for frame_end in (window_seconds - 1, -1)
    )
    windows = pairs.groupBy(
        "zone_id", "n_points", "first_slot", "slot", "second"
    ).count()
    windows = windows.withColumn("held", sum_to_end - sum_before_start).filter(
        "slot = first_slot"
    )
    peaks = windows.groupBy("zone_id").agg(
        from_epoch_seconds(F.expr("max_by(second, struct(held, -second))")).alias(
            "window_start"
        ),
        F.max("held").alias("peak_points"),
        F.max("n_points").alias("n_points"),
    )
    return expand_to_duplicate_zones(peaks, zones)


def _candidate_peak_slots(counts: DataFrame) -> DataFrame:
    """Return each `first_slot` where a zone's peak may start, with both `slot`s it spans and the zone's `n_points`."""
    by_zone = Window.partitionBy("zone_id")
    bound = F.sum("count").over(by_zone.orderBy("slot").rangeBetween(0, 1))
    return (
        counts.withColumns(
            {
                "contends": bound >= F.max("count").over(by_zone),
                "n_points": F.sum("count").over(by_zone),
            }
        )
        .filter("contends")
        .selectExpr(
            "zone_id",
            "n_points",
            "slot AS first_slot",
            "explode(array(slot, slot + 1)) AS slot",
        )
    )


def zone_position_counts(points: DataFrame, zones: DataFrame) -> DataFrame:
    """Count the points (`n_points`) and distinct positions (`n_positions`) in each non-empty zone.

    Positions are deduplicated once, before the join fans them out, so the count is exact.
    """
    pairs = join_points(count_by_position(points), deduplicate_shapes(zones))
    counts = pairs.groupBy("zone_id").agg(
        F.sum("n_points").alias("n_points"), F.count("*").alias("n_positions")
    )
    return expand_to_duplicate_zones(counts, zones)


def zone_gi_star(points: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute Gi* for each zone file's distinct rectangles, treating those that overlap or touch as neighbours."""
    key_cols = ["zone_file", "rectangle"]
    shapes = zones.filter(has_ordered_bounds()).select(*key_cols, *BOUNDS).distinct()
    counts = checkpoint(with_point_counts(shapes, points))
    symmetric_pairs_sql = "stack(2, rectangle, other_n_points, other_rectangle, n_points) AS (rectangle, points)"
    neighbor_counts = (
        TiledRectangles(counts)
        .touching_pairs("rectangle", by=["zone_file"])
        .selectExpr("zone_file", symmetric_pairs_sql, "0L AS own_points")
    )
    blocks = (
        neighbor_counts.union(counts.select(*key_cols, "n_points", "n_points"))
        .groupBy(*key_cols)
        .agg(
            F.expr("sum(own_points) AS n_points"),
            F.expr("count(*) AS n_neighbors"),
            F.expr("sum(points) AS total"),
        )
    )
    moments = counts.groupBy("zone_file").agg(
        F.count("*").alias("n_units"), *mean_and_sd("n_points", "count(*)")
    )
    score = F.expr(gi_star_sql("total", "n_neighbors", "n_units"))
    return blocks.join(moments, "zone_file").select(
        *key_cols, "n_points", "n_neighbors", score.alias("score")
    )


def join_cells_to_zones(
    cells: DataFrame, zones: DataFrame, grid: Grid = MONTH_GRID
) -> DataFrame:
    """Left join each cell to every zone that contains its centre. Unmatched cells get a null `zone_id`."""
    cells = checkpoint(cells)
    centres = (
        cells.select("x", "y")
        .distinct()
        .withColumns(
            {
                "lon": (F.col("x") + 0.5) * grid.cell_size,
                "lat": (F.col("y") + 0.5) * grid.cell_size,
            }
        )
    )
    matches = join_points(centres, zones.select("zone_id", *BOUNDS))
    return cells.join(matches, ["x", "y"], "left").select(*cells.columns, "zone_id")


def _tile_zones_with_area(zones: DataFrame) -> TiledRectangles:
    return TiledRectangles(deduplicate_shapes(zones).withColumn("area", area()))
