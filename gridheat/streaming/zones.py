"""Streaming zone counts. Zones are parsed rectangles and are static for the lifetime of a job."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridheat.functions.clock import quarter_start
from gridheat.operators.cube import add_counts
from gridheat.operators.parsing import parse_pickups, parse_points
from gridheat.operators.shapes import deduplicate_shapes, expand_to_duplicate_zones
from gridheat.operators.spatial_join import TiledRectangles
from gridheat.operators.zones import deduplicate_rectangles
from gridheat.sources.store import StoredTable
from gridheat.sources.tables import read_output
from gridheat.streaming.job import MergingJob, merge_batch_idempotently


class HotZoneStream(MergingJob):
    """Maintains the hot-zone counts and the latest `received_at` for each zone."""

    def __init__(self, zones: DataFrame, folder: str) -> None:
        super().__init__(zones.sparkSession, folder)
        self._zones = TiledRectangles(deduplicate_rectangles(zones))
        schema = "rectangle string, no_of_points bigint, last_received timestamp_ntz"
        self._counts = StoredTable(
            self.spark, f"{folder}/counts", schema, partition=F.lit("all")
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return parse_points(stream_df, "skip").select("lon", "lat", "received_at")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        matches = self._zones.join_points(batch_df).selectExpr(
            "rectangle", "copies AS no_of_points", "received_at AS last_received"
        )
        merge_batch_idempotently(
            self._counts, self._add_up(matches), self._add_up, batch_id
        )

    def result(self) -> DataFrame:
        return self._counts.read()

    @staticmethod
    def _add_up(counts: DataFrame) -> DataFrame:
        return counts.groupBy("rectangle").agg(
            F.sum("no_of_points").alias("no_of_points"),
            F.max("last_received").alias("last_received"),
        )


class ZoneWindowStream(MergingJob):
    """Counts each zone's pickups in sliding windows of `window_hours` that start every `slide_hours`.

    A trip is counted if it was received within `max_delay_hours` after its pickup. Late or clock-skewed trips
    go to a side output, available from `set_aside`. Lateness is based on each record's own timestamps rather
    than a watermark, so the result does not depend on micro-batch boundaries.
    """

    _ASIDE_SCHEMA = "trip_id bigint, received_at timestamp_ntz, pickup_ts timestamp_ntz, lon double, lat double"

    def __init__(
        self,
        zones: DataFrame,
        folder: str,
        window_hours: int = 24,
        slide_hours: int = 6,
        max_delay_hours: int = 6,
    ) -> None:
        if window_hours % slide_hours:
            raise ValueError("The window must be a whole number of slides")
        super().__init__(zones.sparkSession, folder)
        self._zones = zones
        self._shapes = TiledRectangles(deduplicate_shapes(zones))
        self._window = f"{window_hours} hours"
        self._slide = f"{slide_hours} hours"
        self._on_time = F.expr(
            f"received_at BETWEEN pickup_ts AND pickup_ts + INTERVAL {max_delay_hours} HOURS"
        )
        # Each pickup is counted in one pane, a tumbling window of `slide_hours`. Panes are summed into windows on read.
        schema = "zone_id bigint, pane_start timestamp_ntz, n_points bigint"
        self._panes = StoredTable(
            self.spark, f"{folder}/panes", schema, quarter_start("pane_start")
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return parse_pickups(stream_df, "skip").select(
            "trip_id", "received_at", "pickup_ts", "lon", "lat"
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            batch_df.filter(~self._on_time).write.parquet(
                f"{self.folder}/set_aside/batch={batch_id}", mode="overwrite"
            )
            matches = self._shapes.join_points(batch_df.filter(self._on_time))
            panes = matches.groupBy(
                "zone_id", F.window("pickup_ts", self._slide).start.alias("pane_start")
            )
            merge_batch_idempotently(
                self._panes,
                panes.agg(F.count("*").alias("n_points")),
                add_counts,
                batch_id,
            )
        finally:
            batch_df.unpersist()

    def result(self) -> DataFrame:
        """Return `n_points` per `zone_id` and `window_start`, including windows that are still open."""
        window_start = F.window("pane_start", self._window, self._slide).start.alias(
            "window_start"
        )
        window_counts = add_counts(
            self._panes.read().select("zone_id", window_start, "n_points")
        )
        return expand_to_duplicate_zones(window_counts, self._zones)

    def set_aside(self) -> DataFrame:
        """Return the well-formed trips that were excluded as late or clock-skewed."""
        return read_output(self.spark, f"{self.folder}/set_aside", self._ASIDE_SCHEMA)
