"""Time series analysis per cell: persistence, trends, emerging patterns and single-day surges.

Each cell of a 2D grid has a series with one value per month or day of the period, so window and
array sizes are bounded by the length of the period, regardless of the number of pickups.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridheat.functions.statistics import (
    Z_95,
    mann_kendall_s,
    mann_kendall_z,
    pairwise_slopes,
    sorted_median,
)
from gridheat.grid import CITY_GRID, STUDY_PERIOD, Grid, Period
from gridheat.operators.cube import count_by_cell
from gridheat.operators.scoring import score_all_cells, score_cells
from gridheat.operators.skew import repartition_evenly

# Score differences below this are treated as floating-point error.
_SCORE_TOLERANCE = 1e-9


def monthly_counts(
    pickups: DataFrame, grid: Grid = CITY_GRID, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Return `n_points` per occupied cell and `month`, indexed from 0 at the start of the period."""
    return count_by_cell(pickups, grid.over(period.months)).withColumnRenamed(
        "z", "month"
    )


def monthly_hot_cells(
    counts: DataFrame, grid: Grid = CITY_GRID, threshold: float = Z_95
) -> DataFrame:
    """Return the `monthly_counts` rows whose Gi* `score`, computed separately per month, exceeds `threshold`."""
    return score_cells(counts, grid, by=["month"]).filter(F.col("score") > threshold)


def monthly_scores(
    counts: DataFrame,
    cells: DataFrame,
    grid: Grid = CITY_GRID,
    period: Period = STUDY_PERIOD,
) -> DataFrame:
    """Return `n_points` and the Gi* `score` for each of `cells` in every month of the period, occupied or not."""
    cell_months = cells.selectExpr(
        "x", "y", f"explode(sequence(0, {period.n_months - 1})) AS month"
    )
    return score_all_cells(counts, grid, ["month"], cell_months).select(
        "x", "y", "month", "n_points", "score"
    )


def compute_persistence(
    hot_cells: DataFrame, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Return each hot cell's number of hot months, its first and last hot month, and its `longest_run`."""
    # Gaps and islands: month minus row number is constant within a run of consecutive months.
    run_id = F.col("month") - F.row_number().over(
        Window.partitionBy("x", "y").orderBy("month")
    )
    runs = (
        hot_cells.withColumn("run", run_id)
        .groupBy("x", "y", "run")
        .agg(
            F.count("*").alias("months"),
            F.min("month").alias("first"),
            F.max("month").alias("last"),
        )
    )
    return runs.groupBy("x", "y").agg(
        F.expr("int(sum(months)) AS hot_months"),
        period.date_of_month(F.min("first")).alias("first_month"),
        period.date_of_month(F.max("last")).alias("last_month"),
        F.expr("int(max(months)) AS longest_run"),
    )


def compute_trends(
    counts: DataFrame, period: Period = STUDY_PERIOD, threshold: float = Z_95
) -> DataFrame:
    """Compute the Mann-Kendall test (`s`, `trend_z`, `trend`) and Sen's `slope` of each cell's `monthly_counts`."""
    by_month = F.map_from_entries(F.collect_list(F.struct("month", "n_points")))
    dense_sql = f"transform(sequence(0, {period.n_months - 1}), month -> coalesce(try_element_at(by_month, month), 0))"
    cells = counts.groupBy("x", "y").agg(by_month.alias("by_month"))
    trend_stats = _with_trend_test(cells.withColumn("series", F.expr(dense_sql)))
    z = F.col("trend_z")
    trend = (
        F.when(z > threshold, "rising")
        .when(z < -threshold, "falling")
        .otherwise("none")
    )
    return trend_stats.select(
        "x", "y", "s", z, sorted_median("slopes").alias("slope"), trend.alias("trend")
    )


def emerging_patterns(
    scores: DataFrame, threshold: float = Z_95, persistence_ratio: float = 0.9
) -> DataFrame:
    """Classify each cell by its `monthly_scores` into a `kind` (hot, cold or none) and a temporal `pattern`.

    A month is hot if its score is above `threshold`, and cold if below `-threshold`. `s` is the Mann-Kendall
    statistic of the scores. If at least `persistence_ratio` of a cell's months share one state, that state
    is its kind. Its pattern is then `historical` if the last month is not in that state; else `intensifying` or
    `diminishing` if the scores trend significantly away from or towards the opposite state; else `persistent`.

    Any other cell takes the kind of its last month, and the first pattern that applies:

    - `oscillating`: previously in the opposite state;
    - `new`: never in this state before;
    - `consecutive`: in this state for a single uninterrupted run;
    - `sporadic`: in this state intermittently.
    """
    series = F.sort_array(F.collect_list(F.struct("month", "score")))["score"]
    cells = repartition_evenly(
        scores.groupBy("x", "y").agg(series.alias("series")), F.xxhash64("x", "y")
    )
    trends = cells.withColumn("s", mann_kendall_s("series", _SCORE_TOLERANCE))
    stats = _with_month_states(trends, threshold, persistence_ratio).withColumn(
        "z", mann_kendall_z("s", "series", False)
    )
    pattern = f"""CASE
        WHEN sign = 0 THEN 'none'
        WHEN lasting AND last_state != sign THEN 'historical'
        WHEN lasting AND sign * z > {threshold} THEN 'intensifying'
        WHEN lasting AND sign * z < -{threshold} THEN 'diminishing'
        WHEN lasting THEN 'persistent'
        WHEN hot_months > 0 AND cold_months > 0 THEN 'oscillating'
        WHEN alike = 1 THEN 'new'
        WHEN array_position(states, sign) = size(states) - alike + 1 THEN 'consecutive'
        ELSE 'sporadic' END"""
    kind = "CASE WHEN sign > 0 THEN 'hot' WHEN sign < 0 THEN 'cold' ELSE 'none' END"
    return stats.selectExpr(
        "x",
        "y",
        "hot_months",
        "cold_months",
        "s",
        f"{kind} AS kind",
        f"{pattern} AS pattern",
    )


def detect_daily_surges(
    pickups: DataFrame,
    grid: Grid = CITY_GRID,
    period: Period = STUDY_PERIOD,
    weeks: int = 8,
    min_excess: float = 3.0,
) -> DataFrame:
    """Find days when a cell's pickups far exceed `expected`, the same-weekday mean over the previous `weeks`.

    `excess` is the residual in Poisson standard deviations, with 1 added to the variance to suppress noise
    in low-volume cells. The period's first `weeks` are used only as history.
    """
    cube = count_by_cell(pickups, grid.over(period.days))
    weekday_window = (
        Window.partitionBy("x", "y", F.expr("z % 7"))
        .orderBy("z")
        .rangeBetween(-7 * weeks, -7)
    )
    return (
        cube.withColumn(
            "expected",
            F.coalesce(F.sum("n_points").over(weekday_window), F.lit(0)) / weeks,
        )
        .withColumn("excess", F.expr("(n_points - expected) / sqrt(expected + 1)"))
        .filter((F.col("z") >= 7 * weeks) & (F.col("excess") >= min_excess))
        .select(
            "x",
            "y",
            period.date_of_day("z").alias("pickup_date"),
            "n_points",
            "expected",
            "excess",
        )
    )


def _with_trend_test(cells: DataFrame) -> DataFrame:
    """Add the pairwise `slopes` and the Mann-Kendall statistics `s` and `trend_z` of the array `series`."""
    with_slopes = repartition_evenly(cells, F.xxhash64("x", "y")).withColumn(
        "slopes", pairwise_slopes("series")
    )
    return with_slopes.withColumn("s", mann_kendall_s("series")).withColumn(
        "trend_z", mann_kendall_z("s", "series")
    )


def _with_month_states(
    cells: DataFrame, threshold: float, persistence_ratio: float
) -> DataFrame:
    """Add the monthly `states` of a score series (1 for hot, -1 for cold, otherwise 0) and their counts.

    `sign` is the dominant state if `lasting` is true, else the last month's; `alike` counts months in that state.
    """
    states = F.transform(
        "series",
        lambda score: F.when(F.abs(score) > threshold, F.signum(score)).otherwise(0),
    )
    return cells.withColumn("states", states).selectExpr(
        "*",
        "size(filter(states, state -> state > 0)) AS hot_months",
        "size(filter(states, state -> state < 0)) AS cold_months",
        "element_at(states, -1) AS last_state",
        f"greatest(hot_months, cold_months) / size(states) >= {persistence_ratio} AS lasting",
        "if(lasting, signum(hot_months - cold_months), last_state) AS sign",
        "if(sign > 0, hot_months, cold_months) AS alike",
    )
