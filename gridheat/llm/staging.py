"""Stage intermediate results in the shared folder and join them safely at any size."""

import itertools
import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructType,
)

from gridheat import settings
from gridheat.operators.skew import skew_aware_join
from gridheat.sources.folders import checkpoint, temporary_folder

CheckpointFn = Callable[[DataFrame], DataFrame]

MAX_TASKS = "spark.gridheat.maxTasks"

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def workspace(spark: SparkSession, label: str) -> Iterator[CheckpointFn]:
    """Yield a function that writes a DataFrame to Parquet and reads it back. The files are deleted on exit."""
    table_ids = itertools.count()
    with temporary_folder(spark, label) as folder:

        def materialize(df: DataFrame) -> DataFrame:
            path = f"{folder}/{next(table_ids)}"
            with _shuffle_cleanup_enabled(spark):
                df.write.parquet(path)
            return spark.read.schema(df.schema).parquet(path)

        yield materialize


def checkpoint_result(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame that must outlive a workspace, and clean up its shuffle files."""
    with _shuffle_cleanup_enabled(df.sparkSession):
        # Spark reads the setting when a DataFrame is created, not when it is executed.
        return checkpoint(df.select("*"))


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete shuffle files after each query, so a job only needs disk space for one step at a time."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


def task_count(spark: SparkSession, total_size: int, size_per_task: int) -> int:
    """Return enough tasks to keep each within about `size_per_task`, and at least the default parallelism."""
    return max(
        spark.sparkContext.defaultParallelism, math.ceil(total_size / size_per_task)
    )


def max_tasks(spark: SparkSession) -> int:
    """Return the shuffle partition limit. Above it, a task processes multiple groups sequentially."""
    return int(spark.conf.get(MAX_TASKS, "100000"))


def group_round_robin(
    df: DataFrame, n_groups: int, id_col: str, *keys: str
) -> GroupedData:
    """Group by `id_col` (below `n_groups`) and `keys`. Ids map to tasks round-robin, for less skew than hashing."""
    return df.repartitionById(
        min(n_groups, max_tasks(df.sparkSession)), id_col
    ).groupBy(id_col, *keys)


def broadcast_or_salted_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "left",
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Join a materialized or cheap-to-compute `right`: broadcast it if small, otherwise shuffle and salt hot keys."""
    right_bytes = right.agg(F.sum(_bytes(F.struct("*"), right.schema))).first()[0] or 0
    return skew_aware_join(left, right, on, spread_by or on, how, right_bytes)


def split_by_count(
    df: DataFrame, *columns: str, min_count: int = 1
) -> tuple[pa.Table, DataFrame | None]:
    """Split a materialized DataFrame by `count` into a broadcastable head and the remaining tail, if any.

    The head holds the most frequent rows, each with a count of at least `min_count`, and is collected to the driver.
    The tail accounts for few occurrences and has no hot keys, so it is cheap to shuffle join.
    """
    log_count = F.floor(F.log2("count"))
    row_bytes = sum(_bytes(F.col(name), df.schema[name].dataType) for name in columns)
    remaining_bytes = settings.broadcast_bytes(df.sparkSession)
    for level, level_bytes in sorted(
        df.groupBy(log_count).agg(F.sum(row_bytes)).collect(), reverse=True
    ):
        remaining_bytes -= level_bytes
        if remaining_bytes < 0 or 2**level < min_count:
            head = df.filter(log_count > level)
            tail = df.filter(log_count <= level)
            return head.select(*columns).toArrow(), tail.select(*columns)
    return df.select(*columns).toArrow(), None


def _bytes(value: Column, data_type: DataType) -> Column:
    """Estimate a value's in-memory size in bytes, including the headers of nested values."""
    match data_type:
        case StringType() | BinaryType():
            payload_bytes = F.octet_length(value)
        case ArrayType(elementType=IntegerType()):
            payload_bytes = 4 * F.array_size(value)
        case ArrayType(elementType=LongType()):
            payload_bytes = 8 * F.array_size(value)
        case ArrayType(elementType=element_type):
            payload_bytes = F.aggregate(
                value,
                F.lit(0).cast("bigint"),
                lambda acc, item: acc + _bytes(item, element_type),
            )
        case StructType():
            payload_bytes = sum(
                _bytes(value[field.name], field.dataType) for field in data_type
            )
        case _:
            return F.lit(8)
    return F.coalesce(payload_bytes, F.lit(0)) + 16
