"""Explicit schemas and readers for the Parquet tables in a data directory."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gridheat.sources.delimited import TRIP_FILE_SCHEMA, ZONE_FILE_SCHEMA
from gridheat.sources.folders import list_names

SCHEMAS = {
    "trips": f"trip_id bigint, source_file string, received_at timestamp_ntz, {TRIP_FILE_SCHEMA}",
    "trip_lines": "line_id bigint, source_file string, raw_line string",
    "trip_corrections": (
        "correction_id bigint, trip_id bigint, issued_at timestamp_ntz, change_kind string, "
        "pickup_time string, pickup_point string"
    ),
    "zones": f"zone_id bigint, zone_file string, {ZONE_FILE_SCHEMA}",
    "sites": "site_id bigint, rectangle string, kind string",
    "batch_tasks": "task_id bigint, batch_name string, task_name string, params array<string>",
    "grid_specs": (
        "grid_id bigint, cell_size double, min_x int, max_x int, min_y int, max_y int, step_hours int"
    ),
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from the file or folder `<table_name>.parquet` in `data_dir`."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def read_output(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the `schema` columns from a job's Parquet output, or return an empty DataFrame if there is none yet."""
    if not list_names(spark, path):
        return create_local_df(spark, [], schema)
    struct_type = StructType.fromDDL(schema)
    return spark.read.schema(struct_type).parquet(path).select(*struct_type.names)


def list_source_files(trips: DataFrame) -> list[str]:
    """Return the distinct source file names, sorted. The collected list is no larger than Spark's own file listing."""
    return sorted(name for (name,) in trips.select("source_file").distinct().collect())


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame via Arrow, so it has size statistics and needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
