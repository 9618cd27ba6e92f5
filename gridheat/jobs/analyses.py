"""File-based hot-zone and hot-cell analyses. Each produces a sorted DataFrame or one sorted, headerless CSV file."""

from pyspark.sql import DataFrame, SparkSession

from gridheat.grid import MONTH_GRID, Grid
from gridheat.operators.cube import count_by_cell
from gridheat.operators.parsing import (
    OnMalformed,
    parse_pickups,
    parse_points,
    parse_rectangles,
)
from gridheat.operators.scoring import (
    TOP_CELLS,
    hot_cells,
    cell_ranking_order,
    score_cells,
)
from gridheat.operators.zones import hot_zones
from gridheat.sources.delimited import (
    Paths,
    read_csv,
    read_trip_files,
    read_zone_files,
    with_line_numbers,
    write_ordered_file,
)

ZONE_REPORT_SCHEMA = "rectangle string, no_of_points bigint"
CELL_REPORT_SCHEMA = "x int, y int, z int"
SCORED_CELL_REPORT_SCHEMA = f"{CELL_REPORT_SCHEMA}, score double"


def analyse_zones(
    spark: SparkSession,
    trip_files: Paths,
    zone_files: Paths,
    on_malformed: OnMalformed = "fail",
) -> DataFrame:
    """Return `rectangle` and `no_of_points` for every zone that contains a pickup, sorted by the rectangle string."""
    return _compute_zone_counts(spark, trip_files, zone_files, on_malformed).orderBy(
        "rectangle"
    )


def analyse_cells(
    spark: SparkSession,
    trip_files: Paths,
    on_malformed: OnMalformed = "fail",
    grid: Grid = MONTH_GRID,
) -> DataFrame:
    """Return `x`, `y` and `z` for every non-empty cell, highest score first. Adding a `limit` avoids a full sort."""
    cube = count_by_cell(
        parse_pickups(read_trip_files(spark, trip_files), on_malformed), grid
    )
    return score_cells(cube, grid).orderBy(*cell_ranking_order()).select("x", "y", "z")


def run_hot_zones(
    spark: SparkSession,
    trip_files: Paths,
    zone_files: Paths,
    output: str,
    on_malformed: OnMalformed = "fail",
) -> None:
    """Write `"rectangle",count` for every zone that contains a pickup, sorted by the rectangle string."""
    write_zone_report(
        _compute_zone_counts(spark, trip_files, zone_files, on_malformed), output
    )


def run_hot_cells(
    spark: SparkSession,
    trip_files: Paths,
    output: str,
    on_malformed: OnMalformed = "fail",
    grid: Grid = MONTH_GRID,
    count: int = TOP_CELLS,
    with_score: bool = False,
) -> None:
    """Write `x,y,z` and optionally the score for the top `count` cells, in descending order of Gi*."""
    pickups = parse_pickups(read_trip_files(spark, trip_files), on_malformed)
    write_cell_report(hot_cells(pickups, grid, count), output, with_score)


def write_zone_report(zone_counts: DataFrame, output: str) -> None:
    """Write the result of `hot_zones` as a CSV report, overwriting `output`."""
    write_ordered_file(
        zone_counts, output, ["rectangle"], ["rectangle", "no_of_points"]
    )


def write_cell_report(cells: DataFrame, output: str, with_score: bool = False) -> None:
    """Write the result of `hot_cells` as a CSV report, overwriting `output`."""
    write_ordered_file(
        cells,
        output,
        ["pos"],
        ["x", "y", "z", "score"] if with_score else ["x", "y", "z"],
    )


def read_zone_report(spark: SparkSession, output: str) -> DataFrame:
    """Read a zone report, adding line numbers as `pos`."""
    return with_line_numbers(read_csv(spark, output, ZONE_REPORT_SCHEMA))


def read_cell_report(
    spark: SparkSession, output: str, with_score: bool = False
) -> DataFrame:
    """Read a cell report, adding line numbers as `pos`."""
    return with_line_numbers(
        read_csv(
            spark,
            output,
            SCORED_CELL_REPORT_SCHEMA if with_score else CELL_REPORT_SCHEMA,
        )
    )


def _compute_zone_counts(
    spark: SparkSession, trip_files: Paths, zone_files: Paths, on_malformed: OnMalformed
) -> DataFrame:
    points = parse_points(read_trip_files(spark, trip_files), on_malformed)
    return hot_zones(
        points, parse_rectangles(read_zone_files(spark, zone_files), on_malformed)
    )
