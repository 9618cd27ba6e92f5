"""Parameter sweep of the hot-cell analysis, to show how sensitive the results are to the choice of grid."""

from functools import reduce
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridheat.functions.geometry import cells_within_sql
from gridheat.functions.statistics import gi_star_sql, mean_and_sd
from gridheat.grid import CITY_GRID, STUDY_PERIOD, Period
from gridheat.operators.neighbors import with_block_totals
from gridheat.operators.ordering import top_n_per_group
from gridheat.operators.reuse import with_pushdown_barrier
from gridheat.operators.scoring import TOP_CELLS, cell_ranking_order
from gridheat.sources.tables import SCHEMAS, create_local_df

_SPEC_COLUMNS = [
    "grid_id",
    "cell_size",
    "min_x",
    "max_x",
    "min_y",
    "max_y",
    "step_hours",
]
_RESULT_SCHEMA = "grid_id bigint, pos bigint, x int, y int, z int, score double"


def sweep_grids(
    pickups: DataFrame,
    specs: DataFrame,
    period: Period = STUDY_PERIOD,
    top_n: int = TOP_CELLS,
    grids_per_pass: int = 100,
) -> DataFrame:
    """Return the `top_n` hottest cells of each grid in `specs`, with time steps spanning `period`.

    Specs with null fields, inverted bounds or a non-positive size are skipped. Pickups are read
    and parsed once per batch of `grids_per_pass` grids.
    """
    valid_specs = (
        specs.select(*_SPEC_COLUMNS)
        .dropna()
        .filter("min_x <= max_x AND min_y <= max_y AND step_hours > 0")
        .filter("cell_size > 0 AND cell_size < double('inf')")
    )
    spark = specs.sparkSession
    results = [create_local_df(spark, [], _RESULT_SCHEMA)]
    for spec_batch in batched(valid_specs.toLocalIterator(), grids_per_pass):
        grids = create_local_df(spark, spec_batch, SCHEMAS["grid_specs"])
        scored = _score_cubes(_count_per_grid(pickups, grids, period), grids, period)
        results.append(
            top_n_per_group(scored, cell_ranking_order(), top_n, by=["grid_id"])
        )
    return reduce(DataFrame.unionByName, results)


def _count_per_grid(pickups: DataFrame, grids: DataFrame, period: Period) -> DataFrame:
    """Count pickups per cell, producing one cube per `grid_id`."""
    hours = period.hours
    return with_pushdown_barrier(
        pickups.select("lon", "lat", hours.index(F.col("pickup_ts")).alias("hour"))
        .filter(F.col("hour").between(hours.low, hours.high))
        .withColumn("grids", grids.agg(F.collect_list(F.struct("*"))).scalar())
        .select("lon", "lat", "hour", F.inline("grids"))
        .selectExpr(
            "*",
            "floor(lon / cell_size) AS x",
            "floor(lat / cell_size) AS y",
            "hour div step_hours AS z",
        )
        .filter("x BETWEEN min_x AND max_x AND y BETWEEN min_y AND max_y")
        .groupBy("grid_id", *(F.col(axis).cast("int") for axis in ("x", "y", "z")))
        .agg(F.count("*").alias("n_points"))
    )


def _score_cubes(cubes: DataFrame, grids: DataFrame, period: Period) -> DataFrame:
    """Score like `score_cells`, reading grid bounds from columns. Both broadcasts have one row per grid in `grids`."""
    extents = grids.selectExpr(
        "*", f"{period.hours.high} div step_hours AS max_z"
    ).selectExpr(
        "*", "(max_x + 1D - min_x) * (max_y + 1D - min_y) * (max_z + 1) AS n_cells"
    )
    by_grid = cubes.join(F.broadcast(extents), "grid_id").groupBy(*extents.columns)
    moments = by_grid.agg(*mean_and_sd("n_points", "n_cells"))
    axes = [("x", "min_x", "max_x"), ("y", "min_y", "max_y"), ("z", 0, "max_z")]
    score = gi_star_sql(
        "block_points", " * ".join(cells_within_sql(*axis) for axis in axes), "n_cells"
    )
    # Block totals depend on a grid's axes but not on its bounds, so one grid definition works for all specs.
    blocks = with_block_totals(cubes, CITY_GRID.over(period.hours), by=["grid_id"])
    return blocks.join(F.broadcast(moments), "grid_id").selectExpr(
        "grid_id", "x", "y", "z", f"{score} AS score"
    )
