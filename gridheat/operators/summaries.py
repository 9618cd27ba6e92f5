"""Compact summaries of a large table of points: samples, frequent positions, quantiles and lattice counts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridheat.operators.ordering import running_sums
from gridheat.operators.reuse import with_pushdown_barrier
from gridheat.operators.skew import skew_aware_join, total_bytes
from gridheat.operators.spatial_join import count_by_position
from gridheat.sources.folders import checkpoint

_BAND_BITS = 8


def sample_per_file(trips: DataFrame, one_in: int = 10, seed: int = 0) -> DataFrame:
    """Sample exactly 1/`one_in` of the distinct trips in each `source_file`, rounded up, with one row per trip.

    Selects the trips with the smallest `trip_id` hashes, so the sample is deterministic. Only IDs are shuffled to
    find each file's cutoff: a histogram of the hashes locates its bucket, and only that bucket is sorted.
    """
    # This hash is one-to-one on bigints, so no two trips tie.
    trip_hash = F.xxhash64(F.lit(seed), "trip_id")
    bucket = F.shiftright(trip_hash, 64 - _BAND_BITS)
    hashes = trips.select(
        "source_file", bucket.alias("band"), trip_hash.alias("ticket")
    )
    file_window = Window.partitionBy("source_file")
    n_samples = F.ceil(F.sum("count").over(file_window) / one_in)
    n_preceding = F.sum("count").over(file_window.orderBy("band")) - F.col("count")
    histogram = (
        hashes.distinct()
        .groupBy("source_file", "band")
        .count()
        .withColumn("missing", n_samples - n_preceding)
    )
    last_buckets = checkpoint(histogram.filter("missing BETWEEN 1 AND count"))
    size, max_rows = last_buckets.agg(
        total_bytes(last_buckets), F.expr("coalesce(max(count), 0)")
    ).first()

    candidates = skew_aware_join(
        hashes, last_buckets, ["source_file", "band"], ["ticket"], lookup_bytes=size
    ).distinct()
    ranked = running_sums(
        candidates.withColumn("one", F.lit(1)),
        ["ticket"],
        {"place": "one"},
        ["source_file"],
        max_rows,
    )
    cutoffs = ranked.filter("place = missing").selectExpr(
        "source_file", "ticket AS cutoff"
    )
    joined = skew_aware_join(
        trips, cutoffs, ["source_file"], ["trip_id"], lookup_bytes=size
    )
    return joined.filter(trip_hash <= F.col("cutoff")).select(*trips.columns).distinct()


def frequent_positions(points: DataFrame, one_in: int = 2000) -> DataFrame:
    """Return the positions that account for at least 1/`one_in` of all points, with their exact `n_points`.

    A first pass counts points in a fixed number of hash buckets, of which at most `one_in` can reach the
    threshold. Only positions in those buckets are then counted, so most unique positions are never shuffled.
    """
    hashed = points.selectExpr("lon + 0D AS lon", "lat + 0D AS lat").withColumn(
        "bucket", F.pmod(F.xxhash64("lon", "lat"), F.lit(16 * one_in))
    )
    bucket_counts = with_pushdown_barrier(
        hashed.groupBy("bucket").agg(F.count("*").alias("n_points"))
    )
    is_frequent = (
        F.col("n_points") * one_in >= bucket_counts.agg(F.sum("n_points")).scalar()
    )
    candidates = hashed.join(
        F.broadcast(bucket_counts.filter(is_frequent)), "bucket", "left_semi"
    )
    return count_by_position(candidates).filter(is_frequent)


def coordinate_quantiles(
    points: DataFrame,
    by: Sequence[str],
    percentiles: Sequence[int] = (1, 5, 25, 50, 75, 95, 99),
    accuracy: int = 4000,
) -> DataFrame:
    """Approximate the `coordinate` quantile per group, `axis` and `percent`, with relative rank error 1/`accuracy`."""
    probabilities = [percentile / 100 for percentile in percentiles]
    quantiles = points.groupBy(*by).agg(
        F.count("*").alias("n_points"),
        *(
            F.percentile_approx(axis, probabilities, accuracy).alias(axis)
            for axis in ("lon", "lat")
        ),
    )
    unpivoted = quantiles.unpivot(
        [*by, "n_points"], ["lon", "lat"], "axis", "quantiles"
    )
    exploded = F.inline(F.arrays_zip(F.lit(list(percentiles)), "quantiles")).alias(
        "percent", "coordinate"
    )
    return unpivoted.select("*", exploded).select(
        *by, "axis", "percent", "n_points", "coordinate"
    )


def snap_to_lattice(points: DataFrame, nodes_per_degree: int = 512) -> DataFrame:
    """Snap points to the nearest node (`lon`, `lat`) of an unbounded lattice and return `n_points` per node.

    No point moves by more than half a step on either axis: under 0.001 degrees by default. Rectangle
    counts can therefore only be wrong for points within that distance of an edge.
    """
    # Doubles beyond 2^52 are integers and already lie on the lattice; scaling them could overflow.
    snap_exprs = [
        f"if(abs({axis}) < {2**52}, rint({axis} * {nodes_per_degree}) / {nodes_per_degree}, {axis}) AS {axis}"
        for axis in ("lon", "lat")
    ]
    return count_by_position(points.selectExpr(*snap_exprs))
