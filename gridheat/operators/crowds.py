"""Skew handling for buckets that are too large for an all-pairs comparison.

Non-skewed buckets use a regular spatial join. Points in skewed buckets are split into spatially compact chunks of
bounded size. Each box is routed only to the relevant chunks and searched by a kernel that does not materialize pairs.
Both paths give exact results.
"""

import math
from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.group_ops import PandasCogroupedOps
from pyspark.sql.types import StructType

from gridheat import settings
from gridheat.operators.skew import (
    skew_aware_join,
    measure_bytes,
    repartition_evenly,
    total_bytes,
)
from gridheat.sources.folders import checkpoint

SearchFn = Callable[[pa.Table, pa.Table], Sequence[np.ndarray]]

_EXTENT_AGGREGATES = (("min", "low"), ("max", "high"))


class SkewedBuckets:
    """The buckets with more than `settings.max_partners` rows. Truthy if there are any."""

    def __init__(self, df: DataFrame, bucket: str) -> None:
        sizes = df.groupBy(bucket).agg(F.count("*").alias("_crowd"))
        self._bucket = bucket
        self._sizes = checkpoint(
            sizes.where(F.col("_crowd") > settings.max_partners(df.sparkSession))
        )
        self._bytes = measure_bytes(self._sizes)

    def __bool__(self) -> bool:
        return self._bytes > 0

    def split(
        self, df: DataFrame, spread_by: Sequence[str]
    ) -> tuple[DataFrame, DataFrame]:
        """Split `df` into the rows of non-skewed buckets and the rows of skewed buckets."""
        with_sizes = skew_aware_join(
            df, self._sizes, [self._bucket], spread_by, "left", self._bytes
        )
        return with_sizes.where("_crowd IS NULL").drop("_crowd"), with_sizes.where(
            "_crowd IS NOT NULL"
        ).drop("_crowd")


class ZOrderChunks:
    """The points of each bucket, partitioned along a Z-order curve into task-sized chunks.

    The `key` columns identify a chunk. `extents` holds its `_low_<axis>` and `_high_<axis>` bounds and the requested
    `aggs`. The points are scanned several times, so they should be cheap to recompute.

    If every chunk can process all boxes in its bucket, chunks need not be `compact`. Points are then assigned by
    hash, which avoids a shuffle, and each chunk has the extent of its bucket and no `aggs`.
    """

    def __init__(
        self,
        points: DataFrame,
        bucket: str,
        axes: Sequence[str],
        *aggs: Column,
        compact: bool = True,
    ) -> None:
        spark = points.sparkSession
        self._limit = _rows_per_search(spark)
        self._bucket = bucket
        self._columns = points.columns
        self.key = [bucket, "_piece"]
        extent_aggs = [
            F.expr(f"{fn}({axis}) AS _{name}_{axis}")
            for axis in axes
            for fn, name in _EXTENT_AGGREGATES
        ]
        buckets = checkpoint(
            points.groupBy(bucket).agg(F.count("*").alias("_n_rows"), *extent_aggs)
        )
        n_rows, n_bytes = buckets.agg(F.sum("_n_rows"), total_bytes(buckets)).first()
        # Hash-assigned chunks are half the size, leaving each task enough memory to deduplicate its points.
        chunk_size = self._limit if compact else math.ceil(self._limit / 2)
        self._n_tasks = max(
            spark.sparkContext.defaultParallelism, math.ceil((n_rows or 0) / chunk_size)
        )
        joined = skew_aware_join(points, buckets, [bucket], axes, lookup_bytes=n_bytes)
        row_hash = F.xxhash64(*points.columns)
        if not compact:
            n_chunks = F.ceil(F.col("_n_rows") / chunk_size)
            self._points = joined.select(
                *points.columns, F.pmod(row_hash, n_chunks).alias("_piece")
            )
            self.extents = buckets.withColumn(
                "_piece", F.explode(F.sequence(F.lit(0), n_chunks - 1))
            ).drop("_n_rows")
            return
        with_z_order = joined.select(
            *points.columns, _z_order_key(axes).alias("_z"), row_hash.alias("_tie")
        )
        # Range boundaries are sampled, so checkpoint the partitioning to keep it stable when it is reused.
        partitioned = with_z_order.repartitionByRange(
            self._n_tasks, bucket, "_z", "_tie"
        )
        self._points = checkpoint(
            partitioned.select(*points.columns, F.spark_partition_id().alias("_piece"))
        )
        self.extents = checkpoint(
            self._points.groupBy(*self.key).agg(*extent_aggs, *aggs)
        )

    def annotate(self, chunk_stats: DataFrame) -> None:
        """Join a table with one row per chunk onto `extents`. Chunks without a match are dropped."""
        self.extents = checkpoint(self.extents.join(chunk_stats, self.key))

    def meet(self, boxes: DataFrame) -> DataFrame:
        """Join each box to the `extents` of its bucket's chunks. Filters on the result are pushed into the join."""
        return skew_aware_join(boxes, self.extents, [self._bucket], boxes.columns)

    def ask_points(
        self, boxes: DataFrame, search: SearchFn, result_schema: str
    ) -> DataFrame:
        """Append the result of `search(boxes, points)` to each box, searching the chunk given by its `key` columns."""
        schema = StructType([*boxes.schema, *StructType.fromDDL(result_schema)])
        box_cols, names = boxes.columns, schema.names
        return self._paired(boxes).applyInArrow(
            lambda batch, chunk: pa.table(
                [*batch.select(box_cols).columns, *search(batch, chunk)], names
            ),
            schema,
        )

    def ask_boxes(
        self, boxes: DataFrame, search: SearchFn, result_schema: str
    ) -> DataFrame:
        """Append the result of `search(points, boxes)` to each distinct point, once per batch of its chunk's boxes."""
        schema = StructType(
            [
                *self._points.select(*self._columns).schema,
                *StructType.fromDDL(result_schema),
            ]
        )
        point_cols, names = self._columns, schema.names
        return self._paired(boxes, distinct=True).applyInArrow(
            lambda batch, chunk: pa.table(
                [*chunk.select(point_cols).columns, *search(chunk, batch)], names
            ),
            schema,
        )

    def _paired(self, boxes: DataFrame, distinct: bool = False) -> PandasCogroupedOps:
        """Salt each chunk's boxes into task-sized batches and cogroup each batch with a replica of the chunk."""
        boxes = checkpoint(boxes)
        batch_counts = checkpoint(
            boxes.groupBy(*self.key).agg(
                F.ceil(F.count("*") / self._limit).alias("_queues")
            )
        )
        n_bytes = measure_bytes(batch_counts)
        keys = [*self.key, "_queue"]

        def add_salt(df: DataFrame, salt: Column) -> DataFrame:
            salted = skew_aware_join(
                df, batch_counts, self.key, df.columns, lookup_bytes=n_bytes
            ).withColumn("_queue", salt)
            # Both sides may share lineage; `toDF` assigns new attribute IDs to avoid ambiguous column references.
            return repartition_evenly(
                salted.toDF(*salted.columns).drop("_queues"),
                *keys,
                at_least=self._n_tasks,
            )

        box_salt = F.pmod(F.xxhash64(*boxes.columns), "_queues")
        all_salts = F.expr("explode(sequence(0, _queues - 1))")
        # Duplicate points are in the same chunk, so deduplicating here needs no extra shuffle.
        points = add_salt(self._points, all_salts)
        return (
            add_salt(boxes, box_salt)
            .groupBy(*keys)
            .cogroup((points.distinct() if distinct else points).groupBy(*keys))
        )


def fits_single_search(boxes: DataFrame, bucket: str) -> bool:
    """Return whether every bucket has few enough boxes to search in a single batch."""
    return (
        boxes.groupBy(bucket)
        .count()
        .where(F.col("count") > _rows_per_search(boxes.sparkSession))
        .isEmpty()
    )


def count_in_boxes(
    boxes: DataFrame,
    points: DataFrame,
    bucket: str,
    predicates: Mapping[str, tuple[str, str]],
    count: SearchFn,
) -> DataFrame:
    """Return box rows with partial counts `_count` that sum to the `n_points` each box contains in its bucket.

    `predicates` maps each axis to two SQL templates that check the value `{}` against the box's lower and upper bound.
    A chunk fully inside a box contributes its precomputed total, so only partially overlapping chunks are searched.
    """

    def check_bounds(*bounds: str) -> Column:
        conditions = (
            sql.format(f"_{bound}_{axis}")
            for axis, pair in predicates.items()
            for sql, bound in zip(pair, bounds)
        )
        return F.expr(" AND ".join(conditions))

    chunks = ZOrderChunks(
        points, bucket, list(predicates), F.sum("n_points").alias("_count")
    )
    overlaps = chunks.meet(boxes).where(check_bounds("high", "low"))
    is_covered = check_bounds("low", "high")
    searched = chunks.ask_points(
        overlaps.where(~is_covered).select(*boxes.columns, "_piece"),
        count,
        "_count bigint",
    )
    return (
        overlaps.where(is_covered)
        .select(*boxes.columns, "_count")
        .union(searched.drop("_piece"))
    )


def _rows_per_search(spark: SparkSession) -> int:
    # A row costs about ten times as much in a search as in a join.
    return max(1, settings.rows_per_task(spark) // 10)


def _z_order_key(axes: Sequence[str]) -> Column:
    """Compute a point's Z-order key within its bucket. Parsing bits in a larger base spaces them for interleaving."""
    scale = 2 ** (60 // len(axes)) - 1
    base = 2 ** len(axes)
    normalized = (
        f"try_divide({axis} / 2 - _low_{axis} / 2, _high_{axis} / 2 - _low_{axis} / 2)"
        for axis in axes
    )
    spread_bits = (
        f"bigint(conv(bin(floor(coalesce({coord}, 0) * {scale})), {base}, 10))"
        for coord in normalized
    )
    return F.expr(
        " + ".join(
            f"shiftleft({bits}, {shift})" for shift, bits in enumerate(spread_bits)
        )
    )
