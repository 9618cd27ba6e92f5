"""Origin-destination analysis: trip corridors and wait times from a drop-off to the next pickup."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridheat import settings
from gridheat.functions.clock import to_epoch_seconds
from gridheat.grid import CITY_GRID, STUDY_PERIOD, Grid, Period
from gridheat.operators.cube import bin_and_filter_points
from gridheat.operators.ordering import running_minimum, running_sums
from gridheat.operators.skew import skew_aware_join, repartition_evenly
from gridheat.sources.folders import checkpoint


def count_corridor_trips(trips: DataFrame, grid: Grid = CITY_GRID) -> DataFrame:
    """Count trips whose line intersects each cell's interior (`n_trips`), and those only passing through (`n_through`).

    A trip's line joins the centres of the cells of `lon`, `lat` and `to_lon`, `to_lat`, which must both be in the
    grid. Lines are rasterised once per cell pair using integer arithmetic, so touching a corner never counts.
    """
    origins = bin_and_filter_points(trips, grid).selectExpr(
        "x AS from_x", "y AS from_y", "to_lon AS lon", "to_lat AS lat"
    )
    routes = (
        bin_and_filter_points(origins, grid)
        .groupBy("from_x", "from_y", "x", "y")
        .count()
    )
    # Reflect the line to run from (0, 0) to (width, height). Column i then covers i - 1/2 to i + 1/2.
    first_row = "if(i = 0, 0, (height * (2 * i - 1) + width) div (2 * width))"
    last_row = (
        "if(i = width, height, (height * (2 * i + 1) + width - 1) div (2 * width))"
    )
    route_cells = (
        routes.selectExpr(
            "*", "abs(bigint(x) - from_x) AS width", "abs(bigint(y) - from_y) AS height"
        )
        .selectExpr("*", "explode(sequence(0, width)) AS i")
        .selectExpr("*", f"explode(sequence({first_row}, {last_row})) AS j")
        .selectExpr(
            "int(from_x + if(x < from_x, -i, i)) AS x",
            "int(from_y + if(y < from_y, -j, j)) AS y",
            "count",
            "if(i + j IN (0, width + height), 0, count) AS passing",
        )
    )
    return route_cells.groupBy("x", "y").agg(
        F.sum("count").alias("n_trips"), F.sum("passing").alias("n_through")
    )


def next_pickup_wait_times(
    events: DataFrame, grid: Grid = CITY_GRID, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Summarise the seconds from a drop-off to the cell's first strictly later pickup, per cell and `hour_of_day`.

    `events` has `lon`, `lat`, the event time as `pickup_ts`, and `is_dropoff`. Of `n_dropoffs`, `n_waits` are followed
    by a pickup; `median_wait` and `p90_wait` are exact nearest-rank quantiles of their waits. Matching runs in time
    buckets of a few days to spread a busy cell over many tasks, and equal waits are aggregated before ranking.
    """
    binned = bin_and_filter_points(events, grid).filter(
        F.year("pickup_ts").between(period.first_year, period.last_year)
    )
    second = to_epoch_seconds(F.col("pickup_ts")).alias("second")
    pickup_second = F.when(~F.col("is_dropoff"), F.col("second"))
    # Sort by descending time with drop-offs first, so a drop-off never matches a pickup in the same second.
    sort_order = [F.desc("second"), F.desc("is_dropoff")]
    bucketed = checkpoint(
        _count_waits_by_time_bucket(
            binned.select("x", "y", second, "is_dropoff"), pickup_second, sort_order
        )
    )
    unmatched = (
        bucketed.filter("wait IS NULL")
        .drop("wait")
        .withColumn("pickup_second", pickup_second)
    )
    matched = running_minimum(
        unmatched, sort_order, {"next_pickup": "pickup_second"}, ["x", "y"]
    ).filter("is_dropoff")

    group_keys = ["x", "y", "hour_of_day"]
    cross_bucket_waits = checkpoint(
        matched.selectExpr(*group_keys, "next_pickup - second AS wait", "n")
    )
    waits = (
        bucketed.filter("wait IS NOT NULL")
        .select(*cross_bucket_waits.columns)
        .union(cross_bucket_waits)
    )
    count_exprs = (
        "sum(n) AS n_dropoffs",
        "sum(nvl2(wait, n, 0)) AS n_waits",
        "count(*) AS n_rows",
    )
    group_sizes = checkpoint(waits.groupBy(*group_keys).agg(*map(F.expr, count_exprs)))
    totals, (largest_group,) = (
        group_sizes.drop("n_rows"),
        group_sizes.agg(F.max("n_rows")).first(),
    )
    ranked = running_sums(
        waits, [F.asc_nulls_last("wait")], {"reached": "n"}, group_keys, largest_group
    )

    def compute_quantile(decile: int) -> Column:
        return F.min(
            F.when(10 * F.col("reached") >= decile * F.col("n_waits"), F.col("wait"))
        )

    grouped = skew_aware_join(ranked, totals, group_keys, spread_by=["wait"]).groupBy(
        *totals.columns
    )
    return grouped.agg(
        compute_quantile(5).alias("median_wait"), compute_quantile(9).alias("p90_wait")
    )


def _count_waits_by_time_bucket(
    events: DataFrame, pickup_second: Column, sort_order: list[Column]
) -> DataFrame:
    """Count drop-offs as `n` per cell, `hour_of_day` and `wait`, matching pickups within the same time bucket.

    Unmatched drop-offs keep their `second` and have a null `wait`. So does the first pickup of each bucket and cell,
    the only one that can match a drop-off from an earlier bucket.
    """
    spark = events.sparkSession
    # After duplicate events are aggregated, a cell has at most two rows per second, so a bucket always fits in a task.
    bucket = F.floor(F.col("second") / max(1, settings.rows_per_task(spark) // 2))
    # Each trip produces two events, so use twice the usual number of partitions.
    partitioned = repartition_evenly(
        events,
        "x",
        "y",
        bucket,
        at_least=2 * int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    event_counts = partitioned.groupBy(
        "x", "y", bucket.alias("span"), "second", "is_dropoff"
    ).count()
    bucket_window = Window.partitionBy("x", "y", "span").orderBy(*sort_order)
    next_pickup, first_pickup = (
        F.min(pickup_second).over(
            bucket_window.rowsBetween(Window.unboundedPreceding, end)
        )
        for end in (Window.currentRow, Window.unboundedFollowing)
    )
    matched = event_counts.withColumns(
        {"next_pickup": next_pickup, "first_pickup": first_pickup}
    )
    waits = matched.filter(
        F.col("is_dropoff") | (pickup_second == F.col("first_pickup"))
    ).selectExpr(
        "x",
        "y",
        "int(pmod(second, 86400) div 3600) AS hour_of_day",
        "is_dropoff",
        "if(is_dropoff, next_pickup - second, NULL) AS wait",
        "if(is_dropoff AND next_pickup IS NOT NULL, NULL, second) AS second",
        "count",
    )
    return waits.groupBy(*waits.drop("count").columns).agg(F.sum("count").alias("n"))
