"""Record packing for shuffling a few integers per corpus word without Spark's per-row overhead.

Each task packs all its records for a bucket into one row. Columns use frame-of-reference encoding: values are
stored as offsets from the minimum, in the narrowest integer type that fits.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridheat.llm.arrays import lengths_to_offsets, run_lengths, run_starts
from gridheat.llm.staging import max_tasks


def packed_schema(*columns: str) -> str:
    """Return the DDL schema of the rows that `pack` produces for these columns."""
    fields = (f"{name} struct<base bigint, offsets binary>" for name in columns)
    return ", ".join(["bucket int", "n_records int", *fields])


def pack(bucket: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """Pack records into one row per bucket, preserving their order. Columns must be 64-bit integers."""
    order = np.argsort(
        bucket.astype(np.min_scalar_type(bucket.max(initial=0))), kind="stable"
    )
    bucket = bucket[order]
    is_start = run_starts(bucket)
    sizes = run_lengths(is_start)
    packed = {
        name: _pack_column(values.view(np.int64)[order], sizes)
        for name, values in columns.items()
    }
    return pa.record_batch(
        {
            "bucket": bucket[is_start].astype(np.int32),
            "n_records": sizes.astype(np.int32),
            **packed,
        }
    )


def _pack_column(values: np.ndarray, sizes: np.ndarray) -> pa.StructArray:
    base = values.min(initial=np.iinfo(np.int64).max)
    offsets = (values - base).view(np.uint64)
    offsets = offsets.astype(np.min_scalar_type(offsets.max(initial=0)), copy=False)
    byte_offsets = (lengths_to_offsets(sizes) * offsets.itemsize).astype(np.int32)
    blobs = pa.Array.from_buffers(
        pa.binary(),
        len(sizes),
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(offsets)],
    )
    return pa.StructArray.from_arrays(
        [np.full(len(sizes), base), blobs], ["base", "offsets"]
    )


def unpack(rows: pa.Table, column: str) -> np.ndarray:
    """Decode one packed column into a flat array, preserving row order."""
    packed = rows[column].combine_chunks()
    sizes = rows["n_records"].to_numpy()
    values = np.repeat(packed.field("base").to_numpy(), sizes)
    widths = pc.binary_length(packed.field("offsets")).to_numpy() // sizes
    for width in set(widths):
        mask = widths == width
        data = b"".join(
            packed.field("offsets").filter(mask).to_numpy(zero_copy_only=False)
        )
        values[np.repeat(mask, sizes)] += np.frombuffer(data, f"<u{width}").astype(
            np.int64
        )
    return values


def reduce_buckets(
    packed_df: DataFrame,
    n_buckets: int,
    reduce_fn: Callable[[Iterator[pa.Table]], Iterator[pa.RecordBatch]],
    schema: str,
    chunk_size: int = 2**21,
) -> DataFrame:
    """Stream each non-empty bucket through `reduce_fn` in chunks of about `chunk_size` records."""
    return map_buckets(
        packed_df,
        n_buckets,
        lambda batches: reduce_fn(_coalesce_batches(batches, chunk_size)),
        schema,
    )


def map_buckets(
    df: DataFrame,
    n_buckets: int,
    map_fn: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
    *sort_cols: Column,
) -> DataFrame:
    """Stream the rows of each `bucket`, sorted by `sort_cols`, through `map_fn`. Results are ordered by bucket."""

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, bucket_batches in groupby(
            _split_batches_by_bucket(batches), lambda batch: batch["bucket"][0]
        ):
            yield from map_fn(bucket_batches)

    buckets_per_task = math.ceil(n_buckets / max_tasks(df.sparkSession))
    partitioned_df = df.repartitionById(
        math.ceil(n_buckets / buckets_per_task),
        F.expr(f"bucket div {buckets_per_task}").cast("int"),
    )
    if sort_cols or buckets_per_task > 1:
        partitioned_df = partitioned_df.sortWithinPartitions("bucket", *sort_cols)
    return partitioned_df.mapInArrow(map_partition, schema)


def _split_batches_by_bucket(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        is_start = run_starts(batch["bucket"].to_numpy())
        yield from map(batch.slice, np.flatnonzero(is_start), run_lengths(is_start))


def _coalesce_batches(
    batches: Iterable[pa.RecordBatch], chunk_size: int
) -> Iterator[pa.Table]:
    buffer, n_records = [], 0
    for batch in batches:
        buffer.append(batch)
        n_records += batch["n_records"].to_numpy().sum()
        if n_records >= chunk_size:
            yield pa.Table.from_batches(buffer)
            buffer, n_records = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)
