"""Compact datasets derived from the archive: a sample for trial runs and a summary for estimating zone counts."""

from pyspark.sql import DataFrame

from gridheat.functions.geometry import BOUNDS, has_ordered_bounds
from gridheat.operators.summaries import sample_per_file, snap_to_lattice
from gridheat.operators.zones import with_point_counts
from gridheat.sources.delimited import write_trip_files
from gridheat.sources.folders import checkpoint

_LATTICE_SCHEMA = "lon double, lat double, n_points bigint"


def write_sample(
    trips: DataFrame, output_path: str, downsample_factor: int = 10, seed: int = 0
) -> DataFrame:
    """Overwrite `output_path` with sampled trip files, partitioned by source file, and return the sample."""
    sample = checkpoint(sample_per_file(trips, downsample_factor, seed))
    write_trip_files(
        sample.hint("rebalance", "source_file"), output_path, folder_by=["source_file"]
    )
    return sample


def write_lattice(points: DataFrame, path: str) -> None:
    """Overwrite `path` with point counts pre-aggregated on a zone-independent lattice."""
    snap_to_lattice(points).write.parquet(path, mode="overwrite")


def estimate_zone_counts(zones: DataFrame, lattice_path: str) -> DataFrame:
    """Compute `est_points` from a stored lattice for each zone with ordered bounds.

    Only points near a zone boundary can be misclassified.
    """
    lattice = zones.sparkSession.read.schema(_LATTICE_SCHEMA).parquet(lattice_path)
    valid_zones = zones.filter(has_ordered_bounds()).select("zone_id", *BOUNDS)
    return with_point_counts(valid_zones, lattice, weight="n_points").selectExpr(
        "zone_id", "n_points AS est_points"
    )
