"""Queries on grid cells: the cube, its Gi* ranking, and alternative grids and scores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridheat.functions.text import parse_passengers
from gridheat.grid import (
    CITY_GRID,
    DAY_OF_YEAR,
    HOUR_OF_WEEK,
    STREET_GRID,
    STUDY_PERIOD,
)
from gridheat.operators import autocorrelation, cube, neighbors, scoring, significance
from gridheat.operators.ordering import top_n_per_group
from gridheat.operators.parsing import parse_pickups
from gridheat.operators.sweep import sweep_grids
from gridheat.plans.inputs import load_cube, load_pickups
from gridheat.sources.tables import read_table

_CELL = ["x", "y", "z"]
_PER_FILE = ["source_file"]


def assign_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every raw trip's parsed position, time and cell, with nulls for values that cannot be parsed."""
    cells = cube.assign_cells(
        parse_pickups(read_table(spark, data_dir, "trips"), "keep")
    )
    return cells.select(
        *("trip_id", "lon", "lat", "pickup_ts", *_CELL),
        F.dayofyear("pickup_ts").alias("day_of_year"),
        cube.in_grid().eqNullSafe(True).alias("in_grid"),
    )


def count_by_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sparse cube of pickup counts by longitude, latitude and day of month."""
    return load_cube(spark, data_dir)


def grid_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and standard deviation of cell counts used to standardise each monthly file's scores."""
    moments = scoring.grid_moments(
        load_cube(spark, data_dir, by=_PER_FILE), by=_PER_FILE
    )
    source_files = read_table(spark, data_dir, "trips").select(*_PER_FILE).distinct()
    return source_files.join(moments, _PER_FILE, "left").fillna(0)


def join_neighbor_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the neighbour graph: all ordered pairs of adjacent non-empty cells, including self-pairs."""
    pairs = neighbors.join_neighbors(load_cube(spark, data_dir))
    neighbor_cols = [f"neighbor_{axis} AS n{axis}" for axis in _CELL]
    return pairs.selectExpr(
        *_CELL, *neighbor_cols, "neighbor_n_points AS neighbor_points"
    )


def rank_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all non-empty cells by Gi*, including the counts used to compute each score."""
    ranked = scoring.rank_cells(load_cube(spark, data_dir))
    return ranked.select(
        "pos", *_CELL, "n_points", "block_points", "block_cells", "score"
    )


def gi_star_fixed27(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Gi* without boundary correction, for comparison with other uncorrected results."""
    return scoring.score_without_boundary_correction(load_cube(spark, data_dir)).select(
        *_CELL, "score"
    )


def simple_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the z-score of each block total, a simpler alternative to Gi*."""
    return scoring.score_plainly(load_cube(spark, data_dir)).select(*_CELL, "score")


def gi_star_all_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Gi* for every grid cell, including empty ones, so that maps have no gaps."""
    return scoring.score_all_cells(load_cube(spark, data_dir)).select(
        *_CELL, "n_points", "score"
    )


def gi_star_distance_decay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Gi* over a wider neighbourhood with distance-decay weights."""
    return scoring.score_with_decay(load_cube(spark, data_dir)).select(
        *_CELL, "weighted_points", "score"
    )


def hot_cells_day_of_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 hottest cells with day of year as the time axis, to keep seasons separate."""
    top_cells = scoring.hot_cells(
        load_pickups(spark, data_dir), CITY_GRID.over(DAY_OF_YEAR)
    )
    return top_cells.select("pos", *_CELL, "score")


def hot_cells_hour_of_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 hottest cells by hour of week, for shift planning. The time axis wraps from Sunday to Monday."""
    top_cells = scoring.hot_cells(
        load_pickups(spark, data_dir), CITY_GRID.over(HOUR_OF_WEEK)
    )
    return top_cells.select("pos", *_CELL, "score")


def hot_cells_fine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 hottest cells by street block and hour, on a sparse grid of eleven billion cells."""
    top_cells = scoring.hot_cells(
        load_pickups(spark, data_dir), STREET_GRID.over(STUDY_PERIOD.hours)
    )
    return top_cells.select("pos", *_CELL, "block_points", "score")


def hot_cells_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five hottest cells per date, with all years scored on one calendar axis."""
    grid = CITY_GRID.over(STUDY_PERIOD.days)
    scored = scoring.score_cells(load_cube(spark, data_dir, grid), grid)
    top_cells = top_n_per_group(scored, scoring.cell_ranking_order(), 5, by=["z"])
    return top_cells.select(
        STUDY_PERIOD.date_of_day("z").alias("pickup_date"),
        "pos",
        "x",
        "y",
        "n_points",
        "score",
    )


def hot_cells_dropoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 hottest cells by drop-off location and time, weighted by passenger count."""
    dropoffs = parse_pickups(
        read_table(spark, data_dir, "trips"), "skip", "dropoff_point", "dropoff_time"
    )
    weighted = dropoffs.withColumn("riders", parse_passengers("passengers")).filter(
        "riders IS NOT NULL"
    )
    top_cells = scoring.top_cells(cube.count_by_cell(weighted, weight="riders"))
    return top_cells.selectExpr("pos", *_CELL, "n_points AS n_passengers", "score")


def hot_cells_grid_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 hottest cells of each valid grid in `grid_specs`."""
    return sweep_grids(
        load_pickups(spark, data_dir), read_table(spark, data_dir, "grid_specs")
    )


def separated_hot_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 50 hot cells with non-overlapping blocks, to avoid reporting the same hot spot repeatedly."""
    return scoring.separated_top_cells(load_cube(spark, data_dir))


def hot_cell_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trips picked up in the 50 hottest cells."""
    return scoring.pickups_in_hot_cells(load_pickups(spark, data_dir)).select(
        "trip_id", "pos", *_CELL
    )


def score_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each monthly file's top 50 cells with and without boundary correction."""
    return scoring.ranking_agreement(
        load_cube(spark, data_dir, by=_PER_FILE), _PER_FILE
    )


def hot_cell_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the non-empty cells that are significant hot or cold spots at a false discovery rate of 5%."""
    return significance.with_significance(
        scoring.score_cells(load_cube(spark, data_dir)).select(*_CELL, "score")
    )


def gi_star_permutation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each non-empty cell's significance with a permutation test, which is robust to skewed counts."""
    return significance.permutation_test(load_cube(spark, data_dir)).drop("n_points")


def local_moran(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute local Moran's I, which distinguishes clusters from outliers such as a high count among low ones."""
    return autocorrelation.local_moran(load_cube(spark, data_dir))


def global_moran(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the spatial autocorrelation of each monthly file's pickups with Moran's I and Geary's C."""
    return autocorrelation.global_moran(
        load_cube(spark, data_dir, by=_PER_FILE), by=_PER_FILE
    )
