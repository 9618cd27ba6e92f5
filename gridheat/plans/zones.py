"""Queries on zones and sites."""

from pyspark.sql import DataFrame, SparkSession

from gridheat.functions.geometry import BOUNDS
from gridheat.functions.text import strip_parens_sql
from gridheat.operators import dissolve, scoring, sites, spatial_join, zones
from gridheat.operators.parsing import parse_points
from gridheat.plans.inputs import (
    load_all_zones,
    load_pickups,
    load_points,
    load_routes,
    load_sites,
    load_zones,
)
from gridheat.sources.tables import read_table

DOWNTOWN = (-73.99, 40.73, -73.96, 40.76)


def filter_in_rectangle(
    spark: SparkSession, data_dir: str, bounds: tuple[float, ...] = DOWNTOWN
) -> DataFrame:
    """Return the pickups within a bounding box, including its edges."""
    points_in_bounds = spatial_join.filter_in_rectangle(
        load_points(spark, data_dir), bounds
    )
    return points_in_bounds.select("trip_id", "lon", "lat", "pickup_time")


def join_zone_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spatially join each zone to the pickups it contains."""
    rectangles = load_zones(spark, data_dir).select("zone_id", *BOUNDS)
    points = load_points(spark, data_dir).selectExpr(
        "*", f"{strip_parens_sql('pickup_point')} AS point"
    )
    return spatial_join.join_points(points, rectangles).select(
        "zone_id", "trip_id", "point"
    )


def zone_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zone's pickups per square degree and rank within its file, including empty zones."""
    return zones.zone_density(
        load_points(spark, data_dir), load_all_zones(spark, data_dir)
    )


def trip_smallest_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each trip to its smallest containing zone, to avoid double counting where zones overlap."""
    points = parse_points(read_table(spark, data_dir, "trips"), "keep").select(
        "trip_id", "lon", "lat"
    )
    return zones.with_smallest_zone(points, load_zones(spark, data_dir)).drop(
        "lon", "lat"
    )


def zone_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pickups that match zero, one or multiple zones in each zone file."""
    return zones.zone_coverage(
        load_points(spark, data_dir), load_all_zones(spark, data_dir)
    )


def zone_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips by origin and destination zone."""
    return zones.zone_flows(load_routes(spark, data_dir), load_zones(spark, data_dir))


def zone_week_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each zone's hour-of-week pickup profile with the citywide profile."""
    return zones.zone_week_profile(
        load_pickups(spark, data_dir), load_zones(spark, data_dir)
    )


def zone_peak_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each zone's busiest 60-minute sliding window, for sizing taxi stands."""
    return zones.zone_peak_window(
        load_pickups(spark, data_dir), load_zones(spark, data_dir)
    )


def zone_distinct_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct pickup positions per zone, to distinguish dispersed demand from a single busy point."""
    counts = zones.zone_position_counts(
        load_points(spark, data_dir), load_zones(spark, data_dir)
    )
    return counts.withColumnRenamed("n_positions", "est_positions")


def zone_gi_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Gi* scores for zones instead of grid cells, treating touching zones as neighbors."""
    return zones.zone_gi_star(load_points(spark, data_dir), load_zones(spark, data_dir))


def zones_of_hot_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spatially join the top 50 cells to the zones they fall in."""
    top_cells = scoring.hot_cells(load_pickups(spark, data_dir)).select(
        "pos", "x", "y", "z"
    )
    return zones.join_cells_to_zones(top_cells, load_zones(spark, data_dir))


def hot_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pickups per site (curb or entrance), applying the zone count where both join sides are large."""
    return zones.hot_zones(load_points(spark, data_dir), load_sites(spark, data_dir))


def site_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all pairs of intersecting sites, which can double count a pickup."""
    return sites.site_overlaps(load_sites(spark, data_dir))


def dissolve_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge overlapping and adjacent sites, and compute each union's area and pickups without double counting."""
    return dissolve.dissolve_sites(
        load_sites(spark, data_dir), load_points(spark, data_dir)
    )


def nearest_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each distinct trip's nearest site within about 50 meters, to match pickups just outside a site."""
    points = load_points(spark, data_dir).select("trip_id", "lon", "lat")
    return sites.nearest_sites(points, load_sites(spark, data_dir)).drop("lon", "lat")


def site_greedy_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select 20 sites by greedy maximum coverage, counting pickups in overlapping sites only once."""
    return sites.greedy_cover(load_points(spark, data_dir), load_sites(spark, data_dir))
