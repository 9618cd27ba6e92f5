"""Sessionization of pickups per cell, based on an inactivity gap."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridheat.functions.clock import quarter_start, to_epoch_seconds
from gridheat.grid import CITY_GRID, Grid
from gridheat.operators.cube import bin_and_filter_points
from gridheat.operators.parsing import parse_pickups
from gridheat.sources.folders import checkpoint
from gridheat.sources.store import StoredTable
from gridheat.streaming.job import MergingJob, is_batch_applied

_SESSION_SCHEMA = "x int, y int, first_pickup timestamp_ntz, last_pickup timestamp_ntz, n_points bigint"
_CROSS_QUARTER_PARTITION = "between-quarters"


class SessionStream(MergingJob):
    """Maintains pickup sessions per cell. A gap longer than `gap_seconds` ends a session.

    A late trip may extend a session or merge two, so all sessions are stored, and `result` filters out those
    with fewer than `min_points` pickups. Sessions are partitioned by quarter, except for the few that a pickup
    from another quarter could extend, which share one partition. A micro-batch therefore reads only that
    partition and the quarters of its own pickups.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        grid: Grid = CITY_GRID,
        gap_seconds: int = 1800,
        min_points: int = 3,
    ) -> None:
        super().__init__(spark, folder)
        self._grid = grid
        self._gap_seconds = gap_seconds
        self._min_points = min_points
        self._gap = F.expr(f"INTERVAL {gap_seconds} SECONDS")
        min_quarter = quarter_start(F.col("first_pickup") - self._gap)
        max_quarter = quarter_start(F.col("last_pickup") + self._gap)
        partition = F.when(
            min_quarter == max_quarter, min_quarter.cast("string")
        ).otherwise(_CROSS_QUARTER_PARTITION)
        self._spells = StoredTable(
            spark, f"{folder}/spells", _SESSION_SCHEMA, partition
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return bin_and_filter_points(
            parse_pickups(stream_df, "skip"), self._grid
        ).select("x", "y", "pickup_ts")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if is_batch_applied(self._spells, batch_id):
            return
        # Pickups in the same gap-sized time bucket belong to the same session. Pre-aggregating them leaves
        # at most one row per cell and bucket, even for heavily skewed cells.
        bucket = F.floor(to_epoch_seconds(F.col("pickup_ts")) / self._gap_seconds)
        by_bucket = batch_df.groupBy(
            "x",
            "y",
            quarter_start("pickup_ts").cast("string").alias("quarter"),
            bucket.alias("slot"),
        )
        time_bounds = F.min("pickup_ts").alias("first_pickup"), F.max(
            "pickup_ts"
        ).alias("last_pickup")
        partial_sessions = checkpoint(
            by_bucket.agg(*time_bounds, F.count("*").alias("n_points"))
        )
        affected_partitions = {
            _CROSS_QUARTER_PARTITION,
            *(
                quarter
                for (quarter,) in partial_sessions.select("quarter")
                .distinct()
                .collect()
            ),
        }
        sessions = self._spells.read(affected_partitions).unionByName(
            partial_sessions.drop("quarter", "slot")
        )
        self._spells.replace(
            self._join_up(sessions), affected_partitions, batch_id=batch_id
        )

    def result(self) -> DataFrame:
        return self._spells.read().filter(F.col("n_points") >= self._min_points)

    def _join_up(self, sessions: DataFrame) -> DataFrame:
        """Merge sessions in the same cell that overlap or are at most `gap_seconds` apart."""
        cell_window = Window.partitionBy("x", "y").orderBy("first_pickup")
        max_previous_end = F.max("last_pickup").over(
            cell_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            sessions.withColumn(
                "after_pause", F.col("first_pickup") > max_previous_end + self._gap
            )
            .withColumn("spell", F.count_if("after_pause").over(cell_window))
            .groupBy("x", "y", "spell")
            .agg(
                F.min("first_pickup").alias("first_pickup"),
                F.max("last_pickup").alias("last_pickup"),
                F.sum("n_points").alias("n_points"),
            )
            .drop("spell")
        )
