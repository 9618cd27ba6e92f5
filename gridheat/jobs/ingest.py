"""Ingest raw text into typed Parquet tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridheat.functions.clock import month_start
from gridheat.operators.parsing import classify_lines, parse_pickups
from gridheat.sources.tables import read_output

_PICKUP_SCHEMA = "pickup_ts timestamp_ntz, lon double, lat double"
_INGESTED_SCHEMA = f"source_file string, status string, {_PICKUP_SCHEMA}, raw_line string, table string"
_PICKUP_STORE_SCHEMA = (
    f"trip_id bigint, source_file string, {_PICKUP_SCHEMA}, month_start date"
)


def route_lines(lines: DataFrame) -> DataFrame:
    """Assign each `raw_line` a target `table`: `pickups` if it parses, otherwise `quarantine` with its raw text."""
    return classify_lines(lines.select("source_file", "raw_line")).withColumns(
        {
            "raw_line": F.expr("if(status = 'ok', NULL, raw_line)"),
            "table": F.expr("if(status = 'ok', 'pickups', 'quarantine')"),
        }
    )


def ingest_lines(lines: DataFrame, output: str) -> None:
    """Overwrite `<output>/table=pickups` and `<output>/table=quarantine` with the routed lines.

    A single write produces both, so the lines are parsed once and the two tables are committed together.
    """
    route_lines(lines).write.partitionBy("table").save(
        output, "parquet", "overwrite", partitionOverwriteMode="static"
    )


def read_ingested(spark: SparkSession, output: str) -> DataFrame:
    """Read all rows from both tables, with `source_file`, `status` and the pickup fields where available."""
    return read_output(spark, output, _INGESTED_SCHEMA).drop("raw_line", "table")


def read_ingested_pickups(spark: SparkSession, output: str) -> DataFrame:
    """Read the typed pickups table in the schema the operators expect."""
    pickups = read_output(spark, output, _INGESTED_SCHEMA).filter("`table` = 'pickups'")
    return pickups.select("source_file", "pickup_ts", "lon", "lat")


def read_quarantine(spark: SparkSession, output: str) -> DataFrame:
    """Read the quarantined lines, with the rejection reason in `status`."""
    rejected = read_output(spark, output, _INGESTED_SCHEMA).filter(
        "`table` = 'quarantine'"
    )
    return rejected.select("source_file", "status", "raw_line")


def build_pickup_store(trips: DataFrame, store_path: str) -> None:
    """Overwrite `store_path` with the typed pickups of all well-formed trips, partitioned by pickup month.

    Late-arriving trips also land in their pickup month, so a monthly analysis scans only one partition.
    """
    pickups = parse_pickups(trips, "skip").select(
        "trip_id",
        "source_file",
        "pickup_ts",
        "lon",
        "lat",
        month_start("pickup_ts").alias("month_start"),
    )
    # Rebalance so that small months are written as one file and large months are split across tasks.
    writer = pickups.hint("rebalance", "month_start").write.partitionBy("month_start")
    writer.save(store_path, "parquet", "overwrite", partitionOverwriteMode="static")


def read_pickup_store(spark: SparkSession, store_path: str) -> DataFrame:
    """Read the stored pickups in the schema the operators expect. Filtering on `month_start` prunes partitions."""
    return read_output(spark, store_path, _PICKUP_STORE_SCHEMA)


def describe_pickup_store(pickups: DataFrame) -> DataFrame:
    """Return the row count, source file count, bounding box and pickup time range for each month."""
    return pickups.groupBy("month_start").agg(
        F.count("*").alias("n_points"),
        F.count_distinct("source_file").alias("n_files"),
        F.min("lon").alias("min_lon"),
        F.max("lon").alias("max_lon"),
        F.min("lat").alias("min_lat"),
        F.max("lat").alias("max_lat"),
        F.min("pickup_ts").alias("first_pickup"),
        F.max("pickup_ts").alias("last_pickup"),
    )
