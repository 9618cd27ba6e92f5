"""End-to-end zone and cell analyses: reports from delimited files, batch runs, backfills and SQL."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridheat.jobs import analyses, sql_analyses
from gridheat.jobs.backfill import create_cell_backfill, create_zone_backfill
from gridheat.jobs.requests import run_requests
from gridheat.operators import scoring
from gridheat.operators.ordering import number_sorted_rows
from gridheat.plans.inputs import load_pickups, load_zones
from gridheat.sources.delimited import write_trip_files, write_zone_files
from gridheat.sources.folders import create_unique_folder, temporary_folder
from gridheat.sources.tables import read_table


def hot_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export trips and zones as delimited files, run the zone job on them, and return its report."""
    output_path = create_unique_folder(spark, "hot-zones")
    with temporary_folder(spark, "export") as export_path:
        write_trip_files(read_table(spark, data_dir, "trips"), f"{export_path}/trips")
        write_zone_files(read_table(spark, data_dir, "zones"), f"{export_path}/zones")
        analyses.run_hot_zones(
            spark, f"{export_path}/trips", f"{export_path}/zones", output_path, "skip"
        )
    return analyses.read_zone_report(spark, output_path)


def hot_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export trips as delimited files, run the cell job on them, and return its report of the top 50 cells."""
    output_path = create_unique_folder(spark, "hot-cells")
    with temporary_folder(spark, "export") as export_path:
        write_trip_files(read_table(spark, data_dir, "trips"), export_path)
        analyses.run_hot_cells(spark, export_path, output_path, "skip")
    return analyses.read_cell_report(spark, output_path)


def hot_cells_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the top 50 cells with their unrounded Gi* scores to a single file, and return that report."""
    output_path = create_unique_folder(spark, "hot-cells-scored")
    analyses.write_cell_report(
        scoring.hot_cells(load_pickups(spark, data_dir)), output_path, with_score=True
    )
    return analyses.read_cell_report(spark, output_path, with_score=True)


def analyses_from_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export trips partitioned by source file, and return both analyses' full sorted results with row numbers."""
    with temporary_folder(spark, "export") as export_path:
        write_trip_files(
            read_table(spark, data_dir, "trips"),
            f"{export_path}/trips",
            folder_by=["source_file"],
        )
        write_zone_files(read_table(spark, data_dir, "zones"), f"{export_path}/zones")
        zones = number_sorted_rows(
            analyses.analyse_zones(
                spark, f"{export_path}/trips", f"{export_path}/zones", "skip"
            )
        )
        cells = number_sorted_rows(
            analyses.analyse_cells(spark, f"{export_path}/trips", "skip")
        )
    zones = zones.select(
        F.lit("zones").alias("analysis"), "pos", "rectangle", "no_of_points"
    )
    return zones.unionByName(
        cells.withColumn("analysis", F.lit("cells")), allowMissingColumns=True
    )


def run_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the analyses requested in `batch_tasks`, and return each task's status and output lines."""
    tasks, trips, zones = (
        read_table(spark, data_dir, name) for name in ("batch_tasks", "trips", "zones")
    )
    return run_requests(tasks, trips, zones, create_unique_folder(spark, "batches"))


def hot_cells_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the top 50 cells for each monthly file, and return all the reports."""
    backfill = create_cell_backfill(
        spark, create_unique_folder(spark, "hot-cells-monthly")
    )
    backfill.run(read_table(spark, data_dir, "trips"))
    return backfill.read()


def hot_zones_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the zone counts for each monthly file, and return all the reports."""
    backfill = create_zone_backfill(
        load_zones(spark, data_dir), create_unique_folder(spark, "hot-zones-monthly")
    )
    backfill.run(read_table(spark, data_dir, "trips"))
    return backfill.read()


def sql_hot_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pickups per zone with a SQL query over the tiled join of the raw tables."""
    return sql_analyses.query_hot_zones(
        read_table(spark, data_dir, "trips"), read_table(spark, data_dir, "zones")
    )


def sql_hot_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 cells with neighborhood statistics and scores, using one SQL query over the raw trips."""
    return sql_analyses.query_hot_cells(read_table(spark, data_dir, "trips"))


def sql_stage_views(
    spark: SparkSession, data_dir: str, prefix: str = "gridheat_"
) -> DataFrame:
    """Register the seven stages of both analyses as views named with `prefix`, and return their row counts."""
    sql_analyses.create_stage_views(
        read_table(spark, data_dir, "trips"),
        read_table(spark, data_dir, "zones"),
        prefix,
    )
    return sql_analyses.get_stage_counts(spark, prefix)
