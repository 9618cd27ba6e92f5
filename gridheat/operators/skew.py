"""Equi-joins that handle data skew in the join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridheat import settings
from gridheat.sources.folders import checkpoint

# Any key outside the top 100,000 accounts for under 1/100,000 of the work and needs no salting.
_MAX_HOT_KEYS = 100_000
_MAX_SALT_BUCKETS = 10_000
# Expected number of sampled rows for a key that fills one task. Determines the sampling fraction.
_SAMPLES_PER_TASK = 10_000
_ROW_OVERHEAD_BYTES = 32


def total_bytes(df: DataFrame) -> Column:
    """Return an aggregate estimating the size of `df` in a hash table. Columns must be strings or fixed-width."""
    string_sizes = [
        f"coalesce(octet_length(`{name}`), 0)"
        for name, dtype in df.dtypes
        if dtype == "string"
    ]
    fixed_size = f"{_ROW_OVERHEAD_BYTES + 8 * len(df.columns)}L"
    return F.expr(f"coalesce(sum({' + '.join([fixed_size, *string_sizes])}), 0)")


def measure_bytes(df: DataFrame) -> int:
    """Compute `total_bytes` for `df`. Triggers a Spark job."""
    return df.agg(total_bytes(df)).first()[0]


def fits_broadcast(df: DataFrame, known_bytes: int | None = None) -> bool:
    """Return whether `df` is small enough to broadcast. Measures it unless `known_bytes` gives an upper bound."""
    size_bytes = measure_bytes(df) if known_bytes is None else known_bytes
    return size_bytes <= settings.broadcast_bytes(df.sparkSession)


def skew_aware_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
    lookup_bytes: int | None = None,
) -> DataFrame:
    """Perform an inner or left join, broadcasting `lookup` if it is small enough and using `salted_join` otherwise.

    `lookup_bytes` is an upper bound on the size of `lookup`. If omitted, a Spark job measures it first.
    """
    if fits_broadcast(lookup, lookup_bytes):
        return df.join(F.broadcast(lookup), list(on), how)
    return salted_join(df, lookup, on, spread_by, how)


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Perform an inner or left shuffle join, salting each hot key in proportion to its workload.

    The salt for `df` is a hash of `spread_by` and the input partition ID, so exact duplicates are also
    distributed and task retries are deterministic. A hot key's `lookup` rows are replicated to every salt bucket.
    """
    key_hash = F.xxhash64(*on)
    hot_keys = checkpoint(_find_hot_keys(df, lookup, key_hash))
    if hot_keys.isEmpty():
        return df.join(lookup.hint("merge"), list(on), how)

    def with_salt(side: DataFrame, salt: Column) -> DataFrame:
        joined = side.join(F.broadcast(hot_keys), key_hash == F.col("_key"), "left")
        return joined.select(*side.columns, salt.alias("_salt"))

    n_buckets = F.coalesce("_parts", F.lit(1))
    salted = with_salt(
        df, F.pmod(F.xxhash64(*spread_by, F.spark_partition_id()), n_buckets)
    )
    replicated = with_salt(lookup, F.explode(F.sequence(F.lit(0), n_buckets - 1)))
    return salted.join(replicated.hint("merge"), [*on, "_salt"], how).drop("_salt")


def _find_hot_keys(df: DataFrame, lookup: DataFrame, key_hash: Column) -> DataFrame:
    """Return up to `_MAX_HOT_KEYS` hot key hashes, each with the number of salt buckets (`_parts`) it needs.

    Row counts per key are estimated from a sample. Sampling only affects load balancing: every row is joined.
    """
    rows_per_task = settings.rows_per_task(df.sparkSession)
    fraction = min(1.0, _SAMPLES_PER_TASK / rows_per_task)
    sample = (
        df.select(key_hash.alias("_key"))
        .sample(fraction, seed=0)
        .selectExpr("_key", "1 AS probes", "0 AS partners")
    )
    by_key = sample.union(lookup.select(key_hash, F.lit(0), F.lit(1))).groupBy("_key")
    n_rows = F.sum("probes") / fraction
    n_tasks = n_rows * F.greatest(F.sum("partners"), F.lit(1)) / rows_per_task
    n_buckets = F.ceil(F.least(n_tasks, n_rows, F.lit(_MAX_SALT_BUCKETS)))
    return (
        by_key.agg(n_buckets.alias("_parts"))
        .filter("_parts > 1")
        .orderBy(F.desc("_parts"))
        .limit(_MAX_HOT_KEYS)
    )


def repartition_evenly(
    df: DataFrame, *keys: Column | str, at_least: int = 1
) -> DataFrame:
    """Repartition across all cores before a step that is compute-heavy relative to its input size.

    Rows with equal `keys` share a partition. If `df` is already partitioned by those columns, pass their hash:
    otherwise Spark skips the shuffle and may coalesce the small partitions into one task.
    Callers that know the row count can set a minimum number of partitions with `at_least`.
    """
    spark = df.sparkSession
    n_partitions = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return df.repartition(max(n_partitions, at_least), *keys)
