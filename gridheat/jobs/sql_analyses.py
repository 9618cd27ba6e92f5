"""SQL interface to the hot-zone and hot-cell analyses: queries over raw text tables and per-stage views."""

from pyspark.sql import DataFrame, SparkSession

from gridheat.functions.sql import register_functions
from gridheat.grid import CITY_GRID, DAY_OF_MONTH, MONTH_GRID, Grid
from gridheat.operators.cube import assign_cells, count_by_cell
from gridheat.operators.neighbors import with_block_totals
from gridheat.operators.parsing import parse_pickups, parse_points, parse_rectangles
from gridheat.operators.scoring import TOP_CELLS, cell_ranking_order, score_cells
from gridheat.operators.spatial_join import join_points

HOT_ZONES_STATEMENT = (
    "SELECT rectangle, count(*) AS no_of_points FROM {zone_pickups} GROUP BY rectangle"
)

# `inline(array(...))` prevents Spark from evaluating upstream expressions more than once.
HOT_CELLS_STATEMENT = """
WITH cells AS (
  SELECT inline(array(struct(x, y, z)))
  FROM (SELECT cell_x(pickup_point) AS x, cell_y(pickup_point) AS y, cell_z(pickup_time) AS z FROM {trips})
), cube AS (
  SELECT inline(array(struct(x, y, z, count(*) AS n_points)))
  FROM cells
  WHERE x BETWEEN :min_x AND :max_x AND y BETWEEN :min_y AND :max_y AND z IS NOT NULL
  GROUP BY x, y, z
), moments AS (
  SELECT sum(n_points) / :n_cells AS mean,
         double(sum(CAST(n_points AS DECIMAL(19)) * n_points)) / :n_cells AS mean_square,
         sqrt(greatest(mean_square - mean * mean, 0)) AS sd
  FROM cube
), visitors AS (
  SELECT * FROM cube
  LATERAL VIEW explode(sequence(x - 1, x + 1)) AS visited_x
  LATERAL VIEW explode(sequence(y - 1, y + 1)) AS visited_y
), blocks AS (
  SELECT c.x, c.y, c.z, sum(v.n_points) AS block_points, neighborhood_size(c.x, c.y, c.z) AS block_cells
  FROM cube AS c JOIN visitors AS v ON c.x = v.visited_x AND c.y = v.visited_y
  WHERE cells_adjacent(c.x, c.y, c.z, v.x, v.y, v.z)
  GROUP BY c.x, c.y, c.z
), hottest AS (
  SELECT * EXCEPT (m), gi_star(block_points, block_cells, m.mean, m.sd, :n_cells) AS score
  FROM (SELECT *, (SELECT struct(mean, sd) FROM moments) AS m FROM blocks)
  ORDER BY score DESC, x DESC, y ASC, z DESC
  LIMIT :count
)
SELECT bigint(row_number() OVER (ORDER BY score DESC, x DESC, y ASC, z DESC)) AS pos, * FROM hottest
"""

# Stages in pipeline order, each mapped to the column summed for its control total, if any.
STAGES = {
    "points": None,
    "zones": None,
    "pairs": None,
    "cells": None,
    "cube": "n_points",
    "neighborhoods": "block_points",
    "ranking": None,
}


def zone_pickups(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return `trips JOIN zones ON rect_contains(rectangle, pickup_point)`, with coordinates and bounds added.

    Each string is parsed once, then the tables are equi-joined on tiles. Uses a broadcast join if the zones table
    is small enough, and salts hot tiles otherwise.
    """
    return join_points(parse_points(trips, "skip"), parse_rectangles(zones, "skip"))


def create_zone_pickups_view(
    trips: DataFrame, zones: DataFrame, name: str = "zone_pickups"
) -> None:
    """Register the `zone_pickups` join of raw trips and zones as a temporary view."""
    zone_pickups(trips, zones).createOrReplaceTempView(name)


def query_hot_zones(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Run `HOT_ZONES_STATEMENT` on raw trips and zones to count pickups per zone."""
    register_functions(trips.sparkSession)
    return trips.sparkSession.sql(
        HOT_ZONES_STATEMENT, zone_pickups=zone_pickups(trips, zones.select("rectangle"))
    )


def query_hot_cells(
    trips: DataFrame, grid: Grid = CITY_GRID, top_n: int = TOP_CELLS
) -> DataFrame:
    """Run `HOT_CELLS_STATEMENT` on raw trips to find the `top_n` cells, with day of month as the time axis."""
    register_functions(trips.sparkSession, grid)
    return trips.sparkSession.sql(
        HOT_CELLS_STATEMENT, {**grid_arguments(grid), "count": top_n}, trips=trips
    )


def grid_arguments(grid: Grid) -> dict[str, int]:
    """Return the grid's bounds and its cell count over the day-of-month axis as named SQL parameters."""
    bounds = {
        "min_x": grid.x.low,
        "max_x": grid.x.high,
        "min_y": grid.y.low,
        "max_y": grid.y.high,
    }
    return {**bounds, "n_cells": grid.over(DAY_OF_MONTH).n_cells}


def create_stage_views(
    trips: DataFrame, zones: DataFrame, prefix: str, grid: Grid = MONTH_GRID
) -> None:
    """Create a temporary view `<prefix><stage>` for each of `STAGES`, from raw trips and zones.

    The views are lazy, so a query computes only what it needs. Malformed rows are skipped.
    """
    points = parse_points(trips, "skip")
    rectangles = parse_rectangles(zones, "skip")
    pickups = parse_pickups(trips, "skip")
    cube = count_by_cell(pickups, grid)
    stages = {
        "points": points,
        "zones": rectangles,
        "pairs": join_points(points, rectangles),
        "cells": assign_cells(pickups, grid),
        "cube": cube,
        "neighborhoods": with_block_totals(cube, grid),
        "ranking": score_cells(cube, grid).orderBy(*cell_ranking_order()),
    }
    for stage, df in stages.items():
        df.createOrReplaceTempView(_view_name(prefix, stage))


def get_stage_counts(spark: SparkSession, prefix: str) -> DataFrame:
    """Return `n_rows` and `total` for each stage view, for reconciliation between stages."""
    queries = [
        f"SELECT '{stage}' AS stage, count(*) AS n_rows, "
        f"{f'coalesce(sum({column}), 0)' if column else 'bigint(NULL)'} AS total FROM {_view_name(prefix, stage)}"
        for stage, column in STAGES.items()
    ]
    return spark.sql(" UNION ALL ".join(queries))


def _view_name(prefix: str, stage: str) -> str:
    return f"`{prefix.replace('`', '``')}{stage}`"
