"""Queries that validate, ingest and apply corrections to the raw tables."""

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridheat.jobs import ingest
from gridheat.jobs.incremental import DailyCube, RestatedTrips
from gridheat.operators.corrections import corrected_zone_counts
from gridheat.operators.ordering import quantile_bucket
from gridheat.operators.quality import audit_trips, audit_zones
from gridheat.plans.inputs import load_all_zones, load_points
from gridheat.sources.folders import create_unique_folder
from gridheat.sources.tables import read_table, list_source_files


def validate_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report data quality issues per monthly file that would fail a strict run or silently distort its results."""
    return audit_trips(read_table(spark, data_dir, "trips"))


def validate_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone's bounds, flagging zones that are malformed, match nothing or would inflate their counts."""
    return audit_zones(read_table(spark, data_dir, "zones"))


def ingest_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw trip lines into a typed table and a quarantine table, and return the contents of both."""
    output_path = create_unique_folder(spark, "ingest")
    ingest.ingest_lines(read_table(spark, data_dir, "trip_lines"), output_path)
    return ingest.read_ingested(spark, output_path)


def pickup_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the archive into a typed store partitioned by pickup month, and summarize each month."""
    store_path = create_unique_folder(spark, "pickup-store")
    ingest.build_pickup_store(read_table(spark, data_dir, "trips"), store_path)
    return ingest.describe_pickup_store(ingest.read_pickup_store(spark, store_path))


def cube_incremental_merge(
    spark: SparkSession, data_dir: str, loads: int = 3
) -> DataFrame:
    """Incrementally load the monthly files into the daily counts table in `loads` batches, and return it.

    The last batch is submitted twice to simulate a scheduler retry; loading is idempotent.
    """
    trips = read_table(spark, data_dir, "trips")
    source_files = list_source_files(trips)
    batches = [
        source_files[start:end]
        for start, end in pairwise(
            len(source_files) * i // loads for i in range(loads + 1)
        )
    ]
    cube = DailyCube(spark, create_unique_folder(spark, "daily-cube"))
    for batch in batches + batches[-1:]:
        cube.load(trips.filter(F.col("source_file").isin(batch)))
    return cube.read()


def apply_trip_corrections(
    spark: SparkSession, data_dir: str, loads: int = 2
) -> DataFrame:
    """Store the deduplicated trips, apply the corrections in `loads` batches, and return the restated table."""
    table = RestatedTrips(spark, create_unique_folder(spark, "restated-trips"))
    table.load_trips(read_table(spark, data_dir, "trips"))
    corrections = read_table(spark, data_dir, "trip_corrections")
    batch_col = quantile_bucket(corrections, "correction_id", loads)
    for batch_id in range(loads):
        table.apply_corrections(corrections.filter(batch_col == batch_id))
    return table.read()


def zone_counts_restated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the effect of the corrections on each zone's distinct trip count."""
    corrections = read_table(spark, data_dir, "trip_corrections")
    return corrected_zone_counts(
        load_points(spark, data_dir), corrections, load_all_zones(spark, data_dir)
    )
