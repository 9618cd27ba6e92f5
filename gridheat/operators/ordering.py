"""Top-N queries, row numbers and running aggregates that never sort a whole table in one task."""

from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridheat import settings
from gridheat.sources.folders import checkpoint

SortOrder = Sequence[Column | str]

# `monotonically_increasing_id` stores the row number within a partition in this many low bits.
_ROW_BITS = 33


def top_n_per_group(
    df: DataFrame, order: SortOrder, n: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return the first `n` rows of each group, numbered from 1 in `pos`.

    Each task keeps only its local top `n` rows per group before the shuffle.
    """
    if not by:
        top_rows = df.orderBy(*order).limit(n).coalesce(1).sortWithinPartitions(*order)
        return top_rows.withColumn("pos", F.expr("monotonically_increasing_id() + 1"))
    numbered = df.withColumn(
        "pos", F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    )
    return numbered.filter(f"pos <= {n}").withColumn("pos", F.expr("bigint(pos)"))


def with_row_number(df: DataFrame, order: SortOrder) -> DataFrame:
    """Number all rows from 1 in `pos`, in the given order."""
    return number_sorted_rows(df.orderBy(*order))


def number_sorted_rows(sorted_df: DataFrame) -> DataFrame:
    """Number sorted rows from 1 in `pos`, offsetting each partition by the row count of the preceding ones."""
    indexed = checkpoint(sorted_df.withColumn("_id", F.monotonically_increasing_id()))
    partition_id = F.expr(f"int(shiftright(_id, {_ROW_BITS}))")
    sizes = dict(indexed.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=1
    )
    first_pos = F.get(
        F.expr(f"array({', '.join(f'{offset}L' for offset in offsets)})"), partition_id
    )
    return indexed.withColumn(
        "pos", first_pos + F.pmod("_id", F.lit(2**_ROW_BITS))
    ).drop("_id")


def running_sums(
    df: DataFrame,
    order: SortOrder,
    sums: Mapping[str, str],
    by: Sequence[str] = (),
    largest_group: int | None = None,
) -> DataFrame:
    """Add a cumulative sum per group, including the current row, for each `name: column` in `sums`.

    Groups may be any size. If `largest_group` is known and fits in a task, a plain window is used.
    """
    if largest_group is not None and largest_group <= settings.rows_per_task(
        df.sparkSession
    ):
        running_window = (
            Window.partitionBy(*by)
            .orderBy(*order)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return df.withColumns(
            {name: F.sum(column).over(running_window) for name, column in sums.items()}
        )
    return _running_aggregate(
        df, order, sums, by, F.sum, lambda acc, x: F.coalesce(acc, F.lit(0)) + x
    )


def running_minimum(
    df: DataFrame, order: SortOrder, minimums: Mapping[str, str], by: Sequence[str] = ()
) -> DataFrame:
    """Add a cumulative minimum per group for each `name: column` in `minimums`. See `running_sums`."""
    return _running_aggregate(df, order, minimums, by, F.min, F.least)


def quantile_bucket(df: DataFrame, column: str, n_buckets: int) -> Column:
    """Assign each row to one of `n_buckets` approximate quantile buckets of a non-null numeric or time column."""
    fractions = [index / n_buckets for index in range(1, n_buckets + 1)]
    quantiles = (
        df.agg(
            F.percentile_approx(column, fractions, 100).cast("array<string>")
        ).first()[0]
        or []
    )
    splits = [
        F.lit(quantile).cast(df.schema[column].dataType) for quantile in quantiles[:-1]
    ]
    return sum(((F.col(column) > split).cast("int") for split in splits), F.lit(0))


def _running_aggregate(
    df: DataFrame,
    order: SortOrder,
    outputs: Mapping[str, str],
    by: Sequence[str],
    aggregate: Callable[[Column | str], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    """Aggregate within range partitions, then `combine` with the aggregate of the group's preceding partitions."""
    # Range boundaries are sampled, so checkpoint to keep them the same on both sides of the join.
    partitioned = checkpoint(
        df.repartitionByRange(*by, *order).withColumn("_range", F.spark_partition_id())
    )
    range_keys = [*by, "_range"]
    preceding_window = (
        Window.partitionBy(*by)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    running_window = (
        Window.partitionBy(*range_keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prefix_aggs = partitioned.groupBy(*range_keys).agg(
        *(
            aggregate(aggregate(column)).over(preceding_window).alias(f"_{name}")
            for name, column in outputs.items()
        )
    )
    results = {
        name: combine(F.col(f"_{name}"), aggregate(column).over(running_window))
        for name, column in outputs.items()
    }
    return (
        partitioned.join(prefix_aggs, range_keys)
        .withColumns(results)
        .drop(*prefix_aggs.columns[len(by) :])
    )
