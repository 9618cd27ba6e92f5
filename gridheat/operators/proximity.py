"""Count pairs of nearby pickups without materializing the pairs."""

import math
from collections.abc import Sequence
from functools import partial
from itertools import product

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridheat import settings
from gridheat.functions.clock import to_epoch_seconds
from gridheat.functions.geometry import packed_key_sql
from gridheat.operators.crowds import SkewedBuckets, count_in_boxes
from gridheat.operators.kernels import count_pairs_in_disc, count_within_reach
from gridheat.operators.skew import repartition_evenly
from gridheat.sources.folders import checkpoint

# Bucket size per axis, in search radii. At this size a pickup is replicated to 3.4 buckets on average.
_BUCKET_SIZE_IN_RADII = 4
# The search radius in bucket units, padded slightly so that rounding errors never exclude a bucket.
_MARGIN = 1.001 / _BUCKET_SIZE_IN_RADII

# At this resolution, snapping two points to their cell centres changes their distance
# by less than a tenth of the radius.
_CELLS_PER_RADIUS = 15
_PATCH_BITS = 9


def count_nearby_pickups(
    pickups: DataFrame, degrees: float = 0.001, seconds: int = 300
) -> DataFrame:
    """Add `n_companions`, the number of other pickups within `degrees` on both axes and within `seconds`.

    Input rows must be distinct. Each pickup is a resident of one space-time bucket and is replicated to
    every bucket within its search radius. Non-skewed buckets join residents to replicas. Skewed buckets
    pre-aggregate replicas by location and time, then use range counting to avoid generating pairs.
    Both strategies are exact.
    """
    reaches = {"lon": degrees, "lat": degrees, "_second": seconds}
    places = {
        axis: f"{axis} / {_BUCKET_SIZE_IN_RADII * radius}D"
        for axis, radius in reaches.items()
    }
    rows = _with_second(checkpoint(pickups))
    residents = _with_bucket(rows, places)

    # Replicas far outnumber residents, so only count replicas from buckets that are skewed by resident count.
    if resident_skew := SkewedBuckets(residents, "_bucket"):
        sparse_rows, dense_rows = (
            df.drop("_bucket") for df in resident_skew.split(residents, rows.columns)
        )
        dense_replicas = _explode_to_nearby_buckets(dense_rows, places)
        replica_skew = SkewedBuckets(dense_replicas, "_bucket")
        # From a dense bucket, only the few rows replicated to a non-skewed bucket take part in the join.
        non_skewed_replicas, _ = replica_skew.split(dense_replicas, rows.columns)
        join_rows = sparse_rows.unionByName(
            checkpoint(non_skewed_replicas.drop("_bucket").distinct())
        )
        non_skewed, skewed = replica_skew.split(residents, rows.columns)
        _, replicas = replica_skew.split(
            _explode_to_nearby_buckets(rows, places), rows.columns
        )
        counted = _count_by_join(non_skewed, join_rows, places, reaches).unionByName(
            _count_by_ranges(skewed, replicas, reaches)
        )
    else:
        counted = _count_by_join(residents, rows, places, reaches)
    return counted.selectExpr(*pickups.columns, "_count - 1 AS n_companions")


def pair_distance_curve(
    points: DataFrame, radii_milli: Sequence[int] = (2, 5, 10, 20, 50, 100)
) -> DataFrame:
    """Compute `pair_share`, the fraction of point pairs within each radius (in thousandths of a degree).

    This is proportional to Ripley's K. Every pair is counted, but distances are measured between raster cell
    centres, so only pairs within a tenth of the radius of the threshold can be misclassified.
    """
    radius = _CELLS_PER_RADIUS
    cells = (
        points.select(
            "lon", "lat", F.explode(F.lit(list(radii_milli))).alias("radius_milli")
        )
        .withColumn("scale", 1000 * radius / F.col("radius_milli"))
        .groupBy(
            "radius_milli",
            F.expr("floor(lon * scale) AS x"),
            F.expr("floor(lat * scale) AS y"),
        )
        .agg(F.count("*").alias("n_points"))
    )
    # Each task processes one square raster patch plus a halo of cells within the radius.
    for axis in "xy":
        first, last = (
            f"shiftright({axis} + {offset}, {_PATCH_BITS})"
            for offset in (-radius, radius)
        )
        cells = cells.selectExpr(
            "*", f"explode(sequence({first}, {last})) AS patch_{axis}"
        )
    is_in_patch = f"patch_x = shiftright(x, {_PATCH_BITS}) AND patch_y = shiftright(y, {_PATCH_BITS})"

    def count_pairs(key: tuple[pa.Scalar, ...], patch: pa.Table) -> pa.Table:
        n_points = int(patch.filter(patch["is_own"])["n_points"].to_numpy().sum())
        n_pairs = count_pairs_in_disc(patch, radius)
        return pa.table(
            {"radius_milli": [key[0]], "n_points": [n_points], "pairs": [n_pairs]}
        )

    patch_keys = ["radius_milli", "patch_x", "patch_y"]
    patches = repartition_evenly(
        cells.withColumn("is_own", F.expr(is_in_patch)), *patch_keys
    ).groupBy(*patch_keys)
    return (
        patches.applyInArrow(
            count_pairs, "radius_milli int, n_points bigint, pairs double"
        )
        .groupBy("radius_milli")
        .agg(
            F.sum("n_points").alias("n_points"),
            F.expr("sum(CAST(pairs AS decimal(38,0))) AS pairs"),
        )
        .filter("n_points > 1")
        .selectExpr(
            "radius_milli",
            "n_points",
            "double(pairs - n_points) / n_points / (n_points - 1) AS pair_share",
        )
    )


def _with_second(pickups: DataFrame) -> DataFrame:
    return pickups.withColumn("_second", to_epoch_seconds(F.col("pickup_ts")))


def _with_bucket(rows: DataFrame, places: dict[str, str]) -> DataFrame:
    return rows.withColumn(
        "_bucket",
        F.expr(packed_key_sql(*(f"floor({coord})" for coord in places.values()))),
    )


def _explode_to_nearby_buckets(rows: DataFrame, places: dict[str, str]) -> DataFrame:
    """Replicate each row to every `_bucket` in its search radius. `places` holds its coordinates in bucket units."""
    replicas = rows
    for axis, coord in places.items():
        buckets = f"sequence(floor({coord} - {_MARGIN}), floor({coord} + {_MARGIN}))"
        replicas = replicas.selectExpr("*", f"explode({buckets}) AS _bucket_{axis}")
    return replicas.selectExpr(
        *rows.columns,
        packed_key_sql(*(f"_bucket_{axis}" for axis in places)) + " AS _bucket",
    )


def _count_by_join(
    residents: DataFrame,
    rows: DataFrame,
    places: dict[str, str],
    reaches: dict[str, float],
) -> DataFrame:
    """Add `_count` to each resident: the number of `rows` within the per-axis search radii in `reaches`.

    Blocks of adjacent buckets share a partition. Each row is shuffled once to every partition within its search
    radius (1.3 on average by default) and is only replicated per bucket after the shuffle.
    """
    spark = rows.sparkSession
    corners = list(product((-_MARGIN, _MARGIN), repeat=len(places)))
    # A row maps to at most one bucket per search box corner. A block fits in one task even if all its buckets are full.
    rows_per_partition = settings.rows_per_task(spark) / len(corners)
    block_side = max(
        1, round(math.cbrt(rows_per_partition / max(1, settings.max_partners(spark))))
    )
    n_partitions = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(rows.count() / rows_per_partition),
    )

    def get_partition_id(offsets: Sequence[float]) -> Column:
        block = (
            f"floor(({coord} + {offset}) / {block_side})"
            for coord, offset in zip(places.values(), offsets)
        )
        return F.pmod(F.hash(*map(F.expr, block)), n_partitions)

    # Partitioning both sides by id on one join key avoids another shuffle on the remaining keys.
    targets = residents.withColumn("_task", get_partition_id([0] * len(places))).drop(
        "_second", "_bucket"
    )
    targets = _with_bucket(
        _with_second(targets.repartitionById(n_partitions, "_task")), places
    )
    routed = rows.select(
        *reaches,
        F.explode(F.array_distinct(F.array(*map(get_partition_id, corners)))).alias(
            "_task"
        ),
    )
    replicas = _explode_to_nearby_buckets(
        routed.repartitionById(n_partitions, "_task"), places
    )
    candidates = replicas.withColumnsRenamed(
        {axis: f"_other_{axis}" for axis in reaches}
    )
    in_range = " AND ".join(
        f"abs({axis} - _other_{axis}) <= {radius}D" for axis, radius in reaches.items()
    )
    pairs = candidates.join(targets.hint("merge"), ["_bucket", "_task"]).filter(
        in_range
    )
    return (
        pairs.groupBy(*targets.columns).agg(F.count("*").alias("_count")).drop("_task")
    )


def _count_by_ranges(
    residents: DataFrame, replicas: DataFrame, reaches: dict[str, float]
) -> DataFrame:
    events = replicas.groupBy("_bucket", *reaches).agg(F.count("*").alias("n_points"))
    limits = {
        axis: (f"{{}} - {axis} >= -{radius}D", f"{{}} - {axis} <= {radius}D")
        for axis, radius in reaches.items()
    }
    counts = count_in_boxes(
        residents,
        checkpoint(events),
        "_bucket",
        limits,
        partial(count_within_reach, reaches),
    )
    return counts.groupBy(*residents.columns).agg(F.sum("_count").alias("_count"))
