"""Queries that replay the archive through a streaming job and return the job's final result."""

from pyspark.sql import DataFrame, SparkSession

from gridheat.plans.inputs import load_zones
from gridheat.sources.folders import create_unique_folder
from gridheat.sources.tables import read_table
from gridheat.streaming.alerts import AlertStream
from gridheat.streaming.cells import CellCountStream, HotCellStream
from gridheat.streaming.feeds import replay_trip_lines, replay_trips
from gridheat.streaming.ingest import IngestStream
from gridheat.streaming.job import StreamJob
from gridheat.streaming.spells import SessionStream
from gridheat.streaming.zones import HotZoneStream, ZoneWindowStream


def stream_ingest_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest trip files as they arrive, and count each file's stored and quarantined lines."""
    job = IngestStream(spark, create_unique_folder(spark, "ingest-stream"))
    replay_trip_lines(read_table(spark, data_dir, "trip_lines"), job)
    return job.result()


def stream_cell_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips per cell and day, deduplicating redelivered records."""
    return _run_replay(
        CellCountStream(spark, create_unique_folder(spark, "cell-count-stream")),
        data_dir,
    )


def stream_hot_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a running pickup count per zone."""
    return _run_replay(
        HotZoneStream(
            load_zones(spark, data_dir), create_unique_folder(spark, "hot-zone-stream")
        ),
        data_dir,
    )


def stream_hot_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the top 50 cells per calendar month, updating them when late records arrive."""
    return _run_replay(
        HotCellStream(spark, create_unique_folder(spark, "hot-cell-stream")), data_dir
    )


def stream_zone_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pickups per zone over a 24-hour sliding window, dropping late and clock-skewed records."""
    return _run_replay(
        ZoneWindowStream(
            load_zones(spark, data_dir),
            create_unique_folder(spark, "zone-window-stream"),
        ),
        data_dir,
    )


def stream_cell_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize pickups by location, keeping sessions with at least three pickups."""
    return _run_replay(
        SessionStream(spark, create_unique_folder(spark, "spell-stream")), data_dir
    )


def stream_cell_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert as soon as a location's daily pickup count reaches twice that of a week earlier."""
    return _run_replay(
        AlertStream(spark, create_unique_folder(spark, "alert-stream")), data_dir
    )


def _run_replay(job: StreamJob, data_dir: str) -> DataFrame:
    trips = read_table(job.spark, data_dir, "trips").select(
        "trip_id", "received_at", "pickup_time", "pickup_point"
    )
    replay_trips(trips, job)
    return job.result()
