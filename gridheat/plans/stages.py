"""Standalone queries for each stage of the zone and cell analyses, for inspecting intermediate results."""

from pyspark.sql import DataFrame, SparkSession

from gridheat.functions.geometry import BOUNDS
from gridheat.functions.sql import register_functions
from gridheat.functions.text import strip_parens_sql
from gridheat.grid import CITY_GRID, DAY_OF_MONTH, DAY_OF_YEAR, TimeAxis
from gridheat.jobs.analyses import ZONE_REPORT_SCHEMA, write_zone_report
from gridheat.jobs.sql_analyses import grid_arguments
from gridheat.operators import cube, neighbors, parsing, scoring, zones
from gridheat.operators.ordering import with_row_number
from gridheat.plans.inputs import load_cube, load_pickups, load_points, load_zones
from gridheat.plans.zones import DOWNTOWN
from gridheat.sources import delimited
from gridheat.sources.folders import create_unique_folder
from gridheat.sources.tables import read_table

_TRIP_FUNCTIONS_STATEMENT = """
SELECT *, gi_star(1, block_cells, 1 / :n_cells, sqrt(:n_cells - 1) / :n_cells, :n_cells) AS lone_score
FROM (
  SELECT trip_id,
         strip_parens(pickup_point) AS point,
         rect_contains(:rectangle, pickup_point) AS downtown,
         cell_x(pickup_point) AS x,
         cell_y(pickup_point) AS y,
         cell_z(pickup_time) AS z,
         cells_adjacent(x, y, z, cell_x(dropoff_point), cell_y(dropoff_point), cell_z(dropoff_time)) AS ends_nearby,
         if(x BETWEEN :min_x AND :max_x AND y BETWEEN :min_y AND :max_y AND z > 0, neighborhood_size(x, y, z), 0)
           AS block_cells
  FROM {trips}
)
"""


def scan_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export trips as delimited files, and read their pickup times and points back."""
    export_path = create_unique_folder(spark, "trip-files")
    delimited.write_trip_files(read_table(spark, data_dir, "trips"), export_path)
    return delimited.read_trip_files(spark, export_path).select(
        "pickup_time", "pickup_point"
    )


def scan_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export zones as delimited files, and read their rectangles back. Empty strings are read as null."""
    export_path = create_unique_folder(spark, "zone-files")
    delimited.write_zone_files(read_table(spark, data_dir, "zones"), export_path)
    return delimited.read_zone_files(spark, export_path).select("rectangle")


def clean_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip the parentheses from each trip's pickup point."""
    return read_table(spark, data_dir, "trips").selectExpr(
        "trip_id", f"{strip_parens_sql('pickup_point')} AS point"
    )


def parse_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse pickup points into coordinates, skipping malformed values."""
    return load_points(spark, data_dir).select("trip_id", "lon", "lat")


def parse_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse zone rectangles into bounds, skipping malformed values."""
    return load_zones(spark, data_dir).select("zone_id", "rectangle", *BOUNDS)


def parse_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse pickup times into timestamps, skipping malformed values."""
    return parsing.parse_times(read_table(spark, data_dir, "trips"), "skip").select(
        "trip_id", "pickup_ts"
    )


def bin_space(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a grid column and row to each pickup point, including points outside the study area."""
    return cube.assign_cells(load_points(spark, data_dir), CITY_GRID).select(
        "trip_id", "x", "y"
    )


def bin_day_of_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin pickup times by day of month (1 to 31)."""
    return _bin_time(parse_times(spark, data_dir), DAY_OF_MONTH)


def bin_day_of_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin pickup times by day of year (1 to 366)."""
    return _bin_time(parse_times(spark, data_dir), DAY_OF_YEAR)


def filter_in_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trips included in the cell analysis, with their cell coordinates."""
    return cube.bin_and_filter_points(load_pickups(spark, data_dir)).select(
        "trip_id", "x", "y", "z"
    )


def count_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pickups per zone, without sorting the result."""
    return zones.hot_zones(load_points(spark, data_dir), load_zones(spark, data_dir))


def sort_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the zone counts with row numbers ordered by the rectangle string."""
    return with_row_number(count_by_zone(spark, data_dir), ["rectangle"]).select(
        "pos", "rectangle", "no_of_points"
    )


def sink_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the zone counts as CSV files in parallel, and read them back."""
    output_path = create_unique_folder(spark, "zone-counts")
    delimited.csv_writer(count_by_zone(spark, data_dir)).save(output_path)
    return delimited.read_csv(spark, output_path, ZONE_REPORT_SCHEMA)


def sink_single_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the zone counts to a single sorted file, and return its lines with line numbers."""
    output_path = create_unique_folder(spark, "zone-report")
    write_zone_report(count_by_zone(spark, data_dir), output_path)
    return delimited.with_line_numbers(
        spark.read.schema("line string").text(output_path)
    )


def grid_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean pickup count across all grid cells."""
    return scoring.grid_moments(load_cube(spark, data_dir)).select("mean").fillna(0)


def grid_stddev(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the population standard deviation of pickup counts across all grid cells."""
    return scoring.grid_moments(load_cube(spark, data_dir)).select("sd")


def neighborhood_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the pickup counts in each non-empty cell's neighborhood."""
    return neighbors.with_block_totals(load_cube(spark, data_dir)).drop("n_points")


def neighborhood_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the grid cells in each non-empty cell's neighborhood."""
    return load_cube(spark, data_dir).select(
        "x", "y", "z", neighbors.block_size().alias("block_cells")
    )


def gi_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Getis-Ord Gi* score of each non-empty cell."""
    return scoring.score_cells(load_cube(spark, data_dir)).select(
        "x", "y", "z", "score"
    )


def top_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 cells and their scores without writing a report."""
    return scoring.top_cells(load_cube(spark, data_dir)).select(
        "pos", "x", "y", "z", "score"
    )


def sql_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use the SQL functions to derive each raw trip's cell and flag downtown pickups and adjacent-cell drop-offs.

    `block_cells` is the cell's neighborhood size, and `lone_score` is the cell's Gi* score if this were the only
    trip. Both are 0 outside the grid.
    """
    register_functions(spark)
    sql_args = {"rectangle": ",".join(map(str, DOWNTOWN)), **grid_arguments(CITY_GRID)}
    return spark.sql(
        _TRIP_FUNCTIONS_STATEMENT, sql_args, trips=read_table(spark, data_dir, "trips")
    )


def _bin_time(trips: DataFrame, axis: TimeAxis) -> DataFrame:
    return trips.select("trip_id", axis.index(trips["pickup_ts"]).alias("z"))
