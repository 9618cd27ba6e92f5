"""Per-cell forecasts, trained on all but the last year of a period and tested on the last year."""

from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridheat.functions.statistics import Z_95
from gridheat.grid import CITY_GRID, STUDY_PERIOD, Grid, Period
from gridheat.operators.cube import all_cells, count_by_cell
from gridheat.operators.history import monthly_counts, monthly_scores
from gridheat.operators.reuse import with_pushdown_barrier
from gridheat.operators.skew import repartition_evenly
from gridheat.sources.folders import checkpoint

_HISTORY_DAYS = 364
_NEWTON_STEPS = 200
_NEWTON_TOLERANCE = 1e-7


def _trailing_mean_sql(days: int) -> str:
    return f"(totals[day] - totals[day - {days}]) / {days}"


def _weekday_mean_sql(weeks: int) -> str:
    counts = [
        f"totals[day - {7 * week - 1}] - totals[day - {7 * week}]"
        for week in range(1, weeks + 1)
    ]
    return f"({' + '.join(counts)}) / {weeks}"


# `totals[day]` counts a cell's pickups before that day, so the target cannot leak into the features.
_DEMAND_FEATURES = {
    "last_day": _trailing_mean_sql(1),
    "last_week": _trailing_mean_sql(7),
    "last_month": _trailing_mean_sql(28),
    "last_year": _trailing_mean_sql(_HISTORY_DAYS),
    "same_weekday": _weekday_mean_sql(12),
}

# (condition, lookback months) pairs. Each feature is based on how many of those months met the condition.
_HOT_CELL_FEATURES = [
    ("is_hot", 1),
    ("is_hot", 3),
    ("is_hot", 12),
    ("scores_high", 12),
    ("occupied", 12),
]


def forecast_demand(
    pickups: DataFrame, grid: Grid = CITY_GRID, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Return the last year's `actual` and one-day-ahead `predicted` pickups for each previously seen cell.

    The forecast is a weighted sum of the cell's trailing means. All cells share the same weights, fitted by
    non-negative least squares from sums that Spark aggregates over every cell and day of the training years.
    """
    first_test_day = _training_period(period).n_days
    cell_totals = checkpoint(
        _running_totals(pickups, grid, period).filter(f"totals[{first_test_day}] > 0")
    )

    def build_examples(first_day: int, end_day: int) -> DataFrame:
        cell_days = cell_totals.selectExpr(
            "*", f"explode(sequence({first_day}, {end_day - 1})) AS day"
        )
        features = [f"{sql} AS {name}" for name, sql in _DEMAND_FEATURES.items()]
        return cell_days.selectExpr(
            "x", "y", "day", "totals[day + 1] - totals[day] AS actual", *features
        )

    weights = _fit_nonnegative_weights(build_examples(_HISTORY_DAYS, first_test_day))
    predicted = sum(weight * F.col(name) for name, weight in weights.items())
    return build_examples(first_test_day, period.n_days).select(
        "x",
        "y",
        period.date_of_day("day").alias("pickup_date"),
        "actual",
        predicted.alias("predicted"),
    )


def forecast_hot_places(
    pickups: DataFrame,
    grid: Grid = CITY_GRID,
    period: Period = STUDY_PERIOD,
    threshold: float = Z_95,
) -> DataFrame:
    """Return the `is_hot` label and its predicted `probability` for every cell and month of the last year.

    The model is a logistic regression on how often the cell was hot, in a hot neighbourhood or occupied
    in the preceding months.
    """
    scores = monthly_scores(
        monthly_counts(pickups, grid, period),
        all_cells(pickups.sparkSession, grid),
        grid,
        period,
    )
    flagged = repartition_evenly(scores, "x", "y").selectExpr(
        "*",
        "n_points > 0 AS occupied",
        f"score > {threshold} AS scores_high",
        "occupied AND scores_high AS is_hot",
    )
    month_window = Window.partitionBy("x", "y").orderBy("month")
    log_odds = []
    for condition, months in _HOT_CELL_FEATURES:
        n_matches = F.count_if(condition).over(month_window.rowsBetween(-months, -1))
        log_odds.append(F.log((n_matches + 0.5) / (months - n_matches + 0.5)))
    features = F.array(
        F.lit(1.0), F.lag("is_hot", 12).over(month_window).cast("double"), *log_odds
    )
    examples = checkpoint(
        flagged.select("x", "y", "month", "is_hot", features.alias("inputs")).filter(
            "month >= 12"
        )
    )

    is_training = F.col("month") < _training_period(period).n_months
    weights = _fit_logistic_regression(examples.filter(is_training))
    probability = 1 / (
        1
        + F.exp(
            -sum(
                weight * F.get("inputs", index) for index, weight in enumerate(weights)
            )
        )
    )
    return examples.filter(~is_training).select(
        "x",
        "y",
        period.date_of_month("month").alias("month_start"),
        "is_hot",
        probability.alias("probability"),
    )


def _training_period(period: Period) -> Period:
    if period.last_year - period.first_year < 2:
        raise ValueError(
            "A forecast needs a year of history, a year to learn from and a year to test on"
        )
    return replace(period, last_year=period.last_year - 1)


def _running_totals(pickups: DataFrame, grid: Grid, period: Period) -> DataFrame:
    """Build a `totals` array per occupied cell: cumulative pickups before each day, then the overall total."""
    day_window = Window.partitionBy("x", "y").orderBy("z")
    step = F.struct(
        "z",
        F.sum("n_points").over(day_window).alias("total"),
        (F.lead("z", 1, period.n_days).over(day_window) - F.col("z")).alias("days"),
    )
    cube = repartition_evenly(count_by_cell(pickups, grid.over(period.days)), "x", "y")
    cells = (
        cube.withColumn("step", step)
        .groupBy("x", "y")
        .agg(F.expr("sort_array(collect_list(step)) AS steps"))
    )
    totals_sql = "array_repeat(0L, steps[0].z + 1) || flatten(transform(steps, s -> array_repeat(s.total, s.days)))"
    return with_pushdown_barrier(
        cells.selectExpr("x", "y", f"{totals_sql} AS totals"), "totals"
    )


def _fit_nonnegative_weights(examples: DataFrame) -> dict[str, float]:
    """Fit non-negative feature weights that predict `actual`, using weighted least squares."""
    names = list(_DEMAND_FEATURES)
    # The variance of a count is roughly its mean, so busy cells are downweighted accordingly.
    weighted = examples.filter("last_year > 0").withColumn(
        "weight", F.expr("1 / last_year")
    )
    sums = [
        F.expr(f"coalesce(sum(weight * {row} * {column}), 0)")
        for row in names
        for column in [*names, "actual"]
    ]
    system = np.array(weighted.agg(*sums).first()).reshape(len(names), -1)
    weights = np.zeros(len(names))
    selected = list(range(len(names)))
    while selected:
        solution = np.linalg.lstsq(
            system[np.ix_(selected, selected)], system[selected, -1], rcond=1e-9
        )[0]
        if solution.min() >= 0:
            weights[selected] = solution
            break
        del selected[solution.argmin()]
    # Floating-point sums depend on row order, so round the weights to keep them reproducible.
    return dict(zip(names, np.around(weights, 4).tolist()))


def _fit_logistic_regression(examples: DataFrame) -> list[float]:
    """Fit the weights of a lightly L2-regularised logistic regression of `is_hot` on `inputs` by Newton's method.

    Features derive from small counts, so Spark aggregates any number of examples to at most 70,304 distinct rows.
    """
    grouped_rows = sorted(examples.groupBy("inputs", "is_hot").count().collect())
    features, is_hot, counts = (np.array(column) for column in zip(*grouped_rows))
    weights = np.zeros(features.shape[1])
    penalty = 0.1 * np.eye(features.shape[1])
    for _ in range(_NEWTON_STEPS):
        probability = 1 / (1 + np.exp(-features @ weights))
        gradient = features.T @ (counts * (probability - is_hot)) + penalty @ weights
        hessian = (
            features.T * (counts * probability * (1 - probability)) @ features + penalty
        )
        step = np.linalg.solve(hessian, gradient)
        weights -= step / max(1, np.abs(step).max())
        if np.abs(step).max() <= _NEWTON_TOLERANCE:
            return weights.tolist()
    raise RuntimeError(f"The weights did not settle in {_NEWTON_STEPS} steps")
