"""Alerts for cells whose daily pickup count spikes relative to the same day of the previous week."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridheat.functions.clock import quarter_start
from gridheat.grid import CITY_GRID, Grid
from gridheat.operators.ordering import running_sums
from gridheat.operators.skew import skew_aware_join, total_bytes
from gridheat.sources.folders import checkpoint
from gridheat.sources.store import StoredTable
from gridheat.sources.tables import read_output
from gridheat.streaming.cells import assign_cells_and_dates
from gridheat.streaming.job import MergingJob, is_batch_applied
from gridheat.streaming.redeliveries import SeenTrips

_CELL_DATE_KEY = ["x", "y", "pickup_date"]
_ALERT_DETAIL_COLUMNS = ["trip_id", "received_at", "n_points", "baseline"]
_COUNTS_SCHEMA = "x int, y int, pickup_date date, n_points bigint, n_alerts bigint"
_ALERT_SCHEMA = "x int, y int, pickup_date date, trip_id bigint, received_at timestamp_ntz, n_points bigint, baseline bigint"


class AlertStream(MergingJob):
    """Logs the first trip that brings a cell's daily count to both `min_points` and `factor` times its baseline.

    The baseline is the same cell's count for seven days earlier, as of that trip's arrival. Trips are
    deduplicated and counted in (`received_at`, `trip_id`) order. Alerts are never retracted, so the source
    must preserve that order across micro-batches; otherwise the job fails.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        grid: Grid = CITY_GRID,
        min_points: int = 5,
        factor: float = 2,
    ) -> None:
        super().__init__(spark, folder)
        self._grid = grid
        self._min_points = min_points
        self._factor = factor
        self._tallies = StoredTable(
            spark, f"{folder}/tallies", _COUNTS_SCHEMA, quarter_start("pickup_date")
        )
        self._seen = SeenTrips(spark, f"{folder}/seen")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return assign_cells_and_dates(stream_df, self._grid).select(
            *_CELL_DATE_KEY, "received_at", "trip_id"
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        with self._seen.first_deliveries(batch_df) as new_trips:
            if not is_batch_applied(self._tallies, batch_id):
                self._record(new_trips, batch_id)

    def result(self) -> DataFrame:
        """Return one row per alert, with the triggering trip and the count and baseline at that time."""
        return read_output(self.spark, f"{self.folder}/alerts", _ALERT_SCHEMA)

    def _record(self, new_trips: DataFrame, batch_id: int) -> None:
        last_arrival = self._check_order(new_trips)
        daily_stats = checkpoint(self._standings(new_trips))
        # Write the alerts first. If the job stops before the counts are committed, the batch is retried
        # against the same counts and overwrites its output folder with identical alerts.
        alerts_path = f"{self.folder}/alerts/batch={batch_id}"
        self._find_alerts(new_trips, daily_stats).write.parquet(
            alerts_path, mode="overwrite"
        )
        alert_counts = read_output(self.spark, alerts_path, _ALERT_SCHEMA).selectExpr(
            *_CELL_DATE_KEY, "0L AS n_points", "1L AS n_alerts"
        )
        counts = daily_stats.selectExpr(
            *_CELL_DATE_KEY, "known + arrived AS n_points", "n_alerts"
        ).filter("n_points > 0")
        updated_counts = (
            alert_counts.union(counts)
            .groupBy(*_CELL_DATE_KEY)
            .sum("n_points", "n_alerts")
        )
        self._tallies.replace(
            updated_counts.toDF(*counts.columns),
            batch_id=batch_id,
            last_arrival=last_arrival,
        )

    def _check_order(self, new_trips: DataFrame) -> list | None:
        """Raise if a new trip precedes one already counted. Return the timestamp and ID of the latest trip so far."""
        high_water_mark = self._tallies.progress().get("last_arrival")
        first, last = new_trips.agg(
            *(agg_fn(F.struct("received_at", "trip_id")) for agg_fn in (F.min, F.max))
        ).first()
        if first is None:
            return high_water_mark
        if high_water_mark and tuple(first) < (
            datetime.fromisoformat(high_water_mark[0]),
            high_water_mark[1],
        ):
            raise ValueError(
                f"Trip {first.trip_id} of {first.received_at} is out of order: it follows trip {high_water_mark[1]}"
            )
        return [last.received_at.isoformat(), last.trip_id]

    def _standings(self, new_trips: DataFrame) -> DataFrame:
        """Aggregate counts per cell and date for the affected quarters.

        Returns the stored count (`known`), the new trip count (`arrived`), `known_baseline` and `n_alerts`.
        """
        dates = new_trips.selectExpr(
            "explode(array(pickup_date, date_sub(pickup_date, 7))) AS pickup_date"
        )
        counts = self._tallies.read(self._tallies.partitions_of(dates))
        dfs = [
            counts.selectExpr(
                *_CELL_DATE_KEY,
                "n_points AS known",
                "0L AS arrived",
                "0L AS known_baseline",
                "n_alerts",
            ),
            counts.selectExpr(
                "x", "y", "date_add(pickup_date, 7)", "0L", "0L", "n_points", "0L"
            ),
            new_trips.selectExpr(*_CELL_DATE_KEY, "0L", "1L", "0L", "0L"),
        ]
        columns = dfs[0].columns
        return (
            reduce(DataFrame.union, dfs)
            .groupBy(*_CELL_DATE_KEY)
            .sum(*columns[len(_CELL_DATE_KEY) :])
            .toDF(*columns)
        )

    def _find_alerts(self, new_trips: DataFrame, daily_stats: DataFrame) -> DataFrame:
        """Find the triggering trips using running counts, checking only keys whose totals allow a first alert."""
        threshold_sql = f"greatest({self._min_points}, {self._factor} * known_baseline)"
        candidates = daily_stats.filter(
            f"n_alerts = 0 AND arrived > 0 AND known + arrived >= {threshold_sql}"
        )
        stats_bytes, max_new_trips = daily_stats.agg(
            total_bytes(daily_stats), F.expr("coalesce(max(arrived), 0)")
        ).first()
        # Each trip contributes to the count for its own date and to the baseline for one week later.
        stack_sql = "stack(2, pickup_date, 1L, 0L, date_add(pickup_date, 7), 0L, 1L) AS (pickup_date, own, base)"
        events = new_trips.selectExpr("x", "y", "received_at", "trip_id", stack_sql)
        candidate_events = skew_aware_join(
            events,
            candidates,
            _CELL_DATE_KEY,
            spread_by=["trip_id"],
            lookup_bytes=stats_bytes,
        )
        sum_columns = {"own_so_far": "own", "base_so_far": "base"}
        return (
            running_sums(
                candidate_events,
                ["received_at", "trip_id"],
                sum_columns,
                _CELL_DATE_KEY,
                largest_group=2 * max_new_trips,
            )
            .selectExpr(
                "*",
                "known + own_so_far AS n_points",
                "known_baseline + base_so_far AS baseline",
            )
            .filter(
                f"own = 1 AND n_points >= {self._min_points} AND n_points >= {self._factor} * baseline"
            )
            .groupBy(*_CELL_DATE_KEY)
            .agg(
                *(
                    F.min_by(name, "n_points").alias(name)
                    for name in _ALERT_DETAIL_COLUMNS
                )
            )
        )
