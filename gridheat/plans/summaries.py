"""Queries that summarize the trip table: sampling, pre-aggregation, heavy hitters and quantiles."""

from pyspark.sql import DataFrame, SparkSession

from gridheat.jobs.summaries import estimate_zone_counts, write_lattice, write_sample
from gridheat.operators import summaries
from gridheat.plans.inputs import load_points, load_zones
from gridheat.sources.folders import create_unique_folder
from gridheat.sources.tables import read_table


def sample_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a deterministic 10% sample of each monthly file as trip files for test runs, and return the sample."""
    sample = write_sample(
        read_table(spark, data_dir, "trips"), create_unique_folder(spark, "sample")
    )
    return sample.select("trip_id", "source_file", "pickup_time", "pickup_point")


def hot_zones_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a lattice summary of the trips, and estimate each zone's pickup count from that summary alone."""
    lattice_path = create_unique_folder(spark, "lattice")
    write_lattice(load_points(spark, data_dir), lattice_path)
    return estimate_zone_counts(load_zones(spark, data_dir), lattice_path)


def frequent_pickup_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find positions that account for at least 1 in 2,000 trips, such as taxi stands and GPS default values."""
    return summaries.frequent_positions(load_points(spark, data_dir)).withColumnRenamed(
        "n_points", "est_points"
    )


def study_area_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute coordinate quantiles per monthly file, for grid bounds that are robust to outliers."""
    return summaries.coordinate_quantiles(
        load_points(spark, data_dir), by=["source_file"]
    )
