"""Loaders that read and parse the tables in a data directory, dropping malformed rows unless noted otherwise."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from gridheat.grid import MONTH_GRID, Grid
from gridheat.operators.cube import count_by_cell
from gridheat.operators.parsing import parse_pickups, parse_points, parse_rectangles
from gridheat.sources.tables import read_table


def load_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load trips with parsed `lon` and `lat`, without validating the pickup time."""
    return parse_points(read_table(spark, data_dir, "trips"), "skip")


def load_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load trips with parsed `lon`, `lat` and `pickup_ts`."""
    return parse_pickups(read_table(spark, data_dir, "trips"), "skip")


def load_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load trips with parsed pickup (`lon`, `lat`) and drop-off (`to_lon`, `to_lat`) coordinates."""
    return parse_points(
        load_points(spark, data_dir), "skip", "dropoff_point", into=("to_lon", "to_lat")
    )


def load_trip_ends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one row per pickup and per drop-off (`is_dropoff`), with `lon`, `lat` and the event time as `pickup_ts`."""
    expr = "stack(2, false, pickup_point, pickup_time, true, dropoff_point, dropoff_time) AS (is_dropoff, point, time)"
    return parse_pickups(
        read_table(spark, data_dir, "trips").selectExpr(expr), "skip", "point", "time"
    )


def load_cube(
    spark: SparkSession, data_dir: str, grid: Grid = MONTH_GRID, by: Sequence[str] = ()
) -> DataFrame:
    """Load trips and count them per cell. Pickup times are only read if the grid has a time axis."""
    loader = load_points if grid.z is None else load_pickups
    return count_by_cell(loader(spark, data_dir), grid, by)


def load_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load zones with parsed bounds."""
    return parse_rectangles(read_table(spark, data_dir, "zones"), "skip")


def load_all_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load zones with parsed bounds, keeping malformed ones with null bounds for reports that list every zone."""
    return parse_rectangles(read_table(spark, data_dir, "zones"), "keep")


def load_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load sites with parsed bounds."""
    return parse_rectangles(read_table(spark, data_dir, "sites"), "skip")
