"""Streaming cell counts and hot-cell rankings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridheat.functions.clock import month_start, quarter_start
from gridheat.grid import CITY_GRID, MONTH_GRID, STUDY_PERIOD, Grid, Period
from gridheat.jobs.incremental import DAILY_COUNT_SCHEMA
from gridheat.operators.cube import add_counts, bin_and_filter_points
from gridheat.operators.parsing import parse_pickups
from gridheat.operators.scoring import TOP_CELLS, top_cells
from gridheat.sources.store import StoredTable
from gridheat.streaming.job import (
    MergingJob,
    is_batch_applied,
    merge_batch_idempotently,
)
from gridheat.streaming.redeliveries import SeenTrips


def assign_cells_and_dates(stream_df: DataFrame, grid: Grid) -> DataFrame:
    """Return the valid trips within a 2D grid, adding `x`, `y` and `pickup_date`."""
    return bin_and_filter_points(parse_pickups(stream_df, "skip"), grid).withColumn(
        "pickup_date", F.to_date("pickup_ts")
    )


class CellCountStream(MergingJob):
    """Maintains `n_points` per cell and date. Duplicate trips are dropped no matter how late they arrive."""

    def __init__(
        self, spark: SparkSession, folder: str, grid: Grid = CITY_GRID
    ) -> None:
        super().__init__(spark, folder)
        self._grid = grid
        self._counts = StoredTable(
            spark, f"{folder}/counts", DAILY_COUNT_SCHEMA, quarter_start("pickup_date")
        )
        self._seen = SeenTrips(spark, f"{folder}/seen")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return assign_cells_and_dates(stream_df, self._grid).select(
            "trip_id", "x", "y", "pickup_date"
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        with self._seen.first_deliveries(batch_df) as new_trips:
            counts = new_trips.groupBy("x", "y", "pickup_date").agg(
                F.count("*").alias("n_points")
            )
            merge_batch_idempotently(self._counts, counts, add_counts, batch_id)

    def result(self) -> DataFrame:
        return self._counts.read()


class HotCellStream(MergingJob):
    """Maintains the hot-cell ranking for each calendar month in `period`.

    Each month's cube is stored. A micro-batch merges its counts into the cubes for its pickup months,
    regardless of age, and only the affected quarters are re-ranked.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        grid: Grid = MONTH_GRID,
        period: Period = STUDY_PERIOD,
        count: int = TOP_CELLS,
    ) -> None:
        super().__init__(spark, folder)
        self._grid = grid
        self._period = period
        self._count = count
        quarter = quarter_start("month_start")
        cell_ddl = "x int, y int, z int"
        self._cubes = StoredTable(
            spark,
            f"{folder}/cubes",
            f"month_start date, {cell_ddl}, n_points bigint",
            quarter,
        )
        self._rankings = StoredTable(
            spark,
            f"{folder}/rankings",
            f"month_start date, pos bigint, {cell_ddl}, score double",
            quarter,
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        cells = bin_and_filter_points(parse_pickups(stream_df, "skip"), self._grid)
        in_period = cells.filter(
            F.year("pickup_ts").between(self._period.first_year, self._period.last_year)
        )
        return in_period.select(
            month_start("pickup_ts").alias("month_start"), "x", "y", "z"
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if is_batch_applied(self._cubes, batch_id):
            quarters = self._cubes.partitions_of(batch_df)
        else:
            counts = batch_df.groupBy(*batch_df.columns).agg(
                F.count("*").alias("n_points")
            )
            quarters = self._cubes.merge(counts, add_counts, batch_id=batch_id)
        rankings = top_cells(
            self._cubes.read(quarters), self._grid, self._count, by=["month_start"]
        )
        self._rankings.replace(
            rankings.select("month_start", "pos", "x", "y", "z", "score"), quarters
        )

    def result(self) -> DataFrame:
        return self._rankings.read()
