"""Streaming file sources and helpers for replaying archived data through them."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridheat.operators.skew import measure_bytes
from gridheat.sources.delimited import FILE_NAME_SQL
from gridheat.sources.folders import move, list_partition_folders, temporary_folder
from gridheat.sources.tables import SCHEMAS
from gridheat.streaming.job import StreamJob

REPLAY_BATCH_BYTES = 2**32

_MIN_REPLAY_BATCHES = 3
_TARGET_FILE_BYTES = 2**23


def watch_trips(spark: SparkSession, inbox: str, **options: str) -> DataFrame:
    """Stream trip records from Parquet files in `inbox` and its subfolders.

    `options` are passed to Spark's file source, e.g. `maxBytesPerTrigger` to limit the micro-batch size. Spark
    processes files by modification time, so files must arrive in order if the job requires ordered trips.
    """
    return (
        spark.readStream.schema(SCHEMAS["trips"])
        .options(**options)
        .parquet(inbox, recursiveFileLookup=True)
    )


def read_trip_line_stream(spark: SparkSession, inbox: str, **options: str) -> DataFrame:
    """Stream `source_file` and `raw_line` from trip text files in `inbox` and its subfolders."""
    lines = spark.readStream.options(**options).text(inbox, recursiveFileLookup=True)
    return lines.selectExpr(f"{FILE_NAME_SQL} AS source_file", "value AS raw_line")


def replay_trips(
    trips: DataFrame, job: StreamJob, delivery_bytes: int = REPLAY_BATCH_BYTES
) -> None:
    """Backtest a new job by replaying archived trips in `received_at` order.

    Trips are split into at least three batches, or more if needed to limit each to about `delivery_bytes`. The job
    runs once per batch, resuming from its checkpoint as a scheduled job would. Columns that the job does not use
    may be omitted from `trips`.
    """
    batched_df = _assign_replay_batches(
        trips, ["received_at", "trip_id"], delivery_bytes
    )
    _replay_batches(batched_df.write.partitionBy("delivery").parquet, watch_trips, job)


def replay_trip_lines(
    lines: DataFrame, job: StreamJob, delivery_bytes: int = REPLAY_BATCH_BYTES
) -> None:
    """Replay archived lines as text files in `line_id` order. See `replay_trips`."""
    batched_df = _assign_replay_batches(lines, ["line_id"], delivery_bytes).select(
        "raw_line", "source_file", "delivery"
    )
    _replay_batches(
        batched_df.write.partitionBy("delivery", "source_file").text,
        _read_part_file_stream,
        job,
    )


def _assign_replay_batches(
    df: DataFrame, order_by: Sequence[str], delivery_bytes: int
) -> DataFrame:
    """Range-partition `df` into roughly file-sized partitions and add the batch number as `delivery`."""
    size_bytes = measure_bytes(df)
    n_batches = max(_MIN_REPLAY_BATCHES, math.ceil(size_bytes / delivery_bytes))
    files_per_batch = size_bytes // (n_batches * _TARGET_FILE_BYTES) + 1
    partitioned_df = df.repartitionByRange(n_batches * files_per_batch, *order_by)
    return partitioned_df.withColumn(
        "delivery", F.expr(f"spark_partition_id() div {files_per_batch}")
    )


def _replay_batches(
    write: Callable[[str], None],
    read_stream: Callable[[SparkSession, str], DataFrame],
    job: StreamJob,
) -> None:
    """Stage all batches in one write, then move them to the input folder one by one, running the job after each."""
    with temporary_folder(job.spark, "deliveries") as staging_dir, temporary_folder(
        job.spark, "inbox"
    ) as inbox:
        write(f"{staging_dir}/all")
        folders = list_partition_folders(job.spark, f"{staging_dir}/all", "delivery")
        for batch_number in sorted(folders, key=int):
            move(
                job.spark,
                f"{staging_dir}/all/{folders[batch_number]}",
                f"{inbox}/{folders[batch_number]}",
            )
            job.catch_up(read_stream(job.spark, inbox))


def _read_part_file_stream(spark: SparkSession, inbox: str) -> DataFrame:
    """Like `read_trip_line_stream`, but for Spark output, where each source file is a folder of part files."""
    lines = spark.readStream.schema(
        "raw_line string, delivery int, source_file string"
    ).text(inbox)
    return lines.selectExpr("coalesce(source_file, '') AS source_file", "raw_line")
