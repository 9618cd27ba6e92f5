"""Queries on the spatial distribution of demand: heat maps, regions, clusters and distances between pickups."""

from pyspark.sql import DataFrame, SparkSession

from gridheat.grid import CITY_GRID, STREET_GRID, STUDY_PERIOD
from gridheat.operators import (
    clustering,
    history,
    journeys,
    proximity,
    rasters,
    regions,
)
from gridheat.operators.cube import count_by_cell, bin_and_filter_points
from gridheat.operators.spatial_join import filter_in_rectangle
from gridheat.plans.inputs import load_cube, load_pickups, load_points, load_routes


def count_pyramid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pickups on the world grid at eleven nested resolutions, for zoomable heat maps."""
    valid_points = filter_in_rectangle(
        load_points(spark, data_dir), (-180, -90, 180, 90)
    )
    return rasters.count_pyramid(count_by_cell(valid_points, rasters.WORLD_GRID))


def pickup_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a kernel density estimate of pickups at street-block resolution."""
    return rasters.kernel_density(load_cube(spark, data_dir, STREET_GRID))


def trip_corridors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trips whose straight line from pickup to drop-off crosses each cell."""
    return journeys.count_corridor_trips(load_routes(spark, data_dir))


def hottest_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the cell-sized sliding window with the most pickups per monthly file, regardless of cell boundaries."""
    return rasters.hottest_window(
        load_cube(spark, data_dir, STREET_GRID, ["source_file"]), ["source_file"]
    )


def adaptive_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build square zones with a quadtree: small where pickups are dense and large where they are sparse."""
    return rasters.quadtree_squares(load_points(spark, data_dir))


def hot_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge adjacent hot cells across all years, so that each hot spot is reported once with its time span."""
    grid = CITY_GRID.over(STUDY_PERIOD.days)
    return regions.hot_regions(load_cube(spark, data_dir, grid), grid)


def hot_region_outlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's connected hot cells as WKT polygons with holes, for mapping tools."""
    return regions.region_outlines(
        history.monthly_hot_cells(history.monthly_counts(load_pickups(spark, data_dir)))
    )


def density_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find density-based pickup clusters of arbitrary shape, and label the remaining cells as noise."""
    return regions.density_clusters(load_cube(spark, data_dir, STREET_GRID))


def peak_basins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment the map into watershed basins, one per local maximum of pickup density."""
    return regions.peak_basins(load_cube(spark, data_dir, STREET_GRID))


def close_pickup_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ride-sharing candidates per distinct trip: other pickups within one block and five minutes."""
    trips = bin_and_filter_points(load_pickups(spark, data_dir), CITY_GRID).select(
        "trip_id", "lon", "lat", "pickup_ts"
    )
    nearby_counts = proximity.count_nearby_pickups(trips.distinct())
    return nearby_counts.filter("n_companions > 0").select("trip_id", "n_companions")


def pair_distance_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of pickup pairs within each distance threshold, to show the scale of clustering."""
    return proximity.pair_distance_curve(
        bin_and_filter_points(load_points(spark, data_dir), CITY_GRID)
    )


def pickup_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 20 pickup cluster centers as candidate waiting locations."""
    return clustering.cluster_pickups(load_points(spark, data_dir))
