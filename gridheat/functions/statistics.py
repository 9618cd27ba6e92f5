"""Statistical formulas as column expressions."""

import math
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F

# Two-sided critical values of the standard normal distribution at 5% and 1%.
Z_95 = 1.96
Z_99 = 2.58


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 when the denominator is zero."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def gi_star_sql(
    weighted_sum: str,
    weight_sum: str,
    n_units: str | int,
    squared_weight_sum: str | None = None,
) -> str:
    """Compute the Getis-Ord Gi* statistic (Ord and Getis 1995), or 0 when its denominator is zero.

    `weighted_sum` is the weighted sum of the values in a unit's neighborhood and `weight_sum` the sum of the weights.
    `squared_weight_sum` is only needed for non-binary weights. The columns `mean` and `sd`
    must contain the mean and standard deviation over all `n_units` units.
    """
    n = f"double({n_units})"
    k = f"double({weight_sum})"
    denominator = (
        f"sd * sqrt(try_divide({n} * ({squared_weight_sum or k}) - {k} * {k}, {n} - 1))"
    )
    return f"coalesce(try_divide({weighted_sum} - mean * {k}, {denominator}), 0)"


def sum_of_products_sql(left: str, right: str) -> str:
    """Sum integer products in decimal to avoid rounding and overflow, and return the result as a double."""
    return f"double(sum(CAST({left} AS DECIMAL(19)) * CAST({right} AS DECIMAL(19))))"


def mean_and_sd(count: str, n_units: str | int) -> list[Column]:
    """Return `mean` and population `sd` aggregates over `n_units` counts, treating missing rows as zeros."""
    mean = f"(sum({count}) / double({n_units}))"
    variance = (
        f"{sum_of_products_sql(count, count)} / double({n_units}) - {mean} * {mean}"
    )
    return [F.expr(f"{mean} AS mean"), F.expr(f"sqrt(greatest({variance}, 0)) AS sd")]


def stable_sum(value: str) -> Column:
    """Compute a deterministic, order-independent sum of a SQL expression with magnitude up to about 1.

    Floating-point addition depends on order, but is exact for integers below 2^53. Each value is
    therefore split into three 18-bit fixed-point digits, which are summed separately.
    """
    scales = [2 ** (18 * place) for place in (1, 2, 3)]
    scaled = [f"rint(({value}) * {scale}D)" for scale in scales]
    digits = [
        scaled[0],
        *(f"{finer} - {coarser} * {scales[0]}D" for coarser, finer in pairwise(scaled)),
    ]
    return F.expr(
        " + ".join(f"sum({digit}) / {scale}D" for digit, scale in zip(digits, scales))
    )


def two_sided_tail(z_score: Column) -> Column:
    """Compute the two-sided p-value of `z_score` under the standard normal distribution.

    Spark has no error function, so this approximates erfc with the trapezoid rule of Matta and Reichel (1971).
    A step of 1/2 gives twelve digits of accuracy even far into the tail. A Taylor series is used near 0.
    """
    x = F.abs(z_score) / math.sqrt(2)
    x_squared = z_score * z_score / 2
    nodes = [(step / 2) ** 2 for step in range(1, 13)]
    series = sum(
        (math.exp(-node) / (x_squared + node) for node in nodes), 0.5 / x_squared
    )
    pole_correction = F.when(x < 2 * math.pi, 2 / F.expm1(4 * math.pi * x)).otherwise(
        0.0
    )
    trapezoid = x * F.exp(-x_squared) / math.pi * series - pole_correction
    taylor = 1 - 2 / math.sqrt(math.pi) * x * (1 - x_squared / 3)
    return F.when(x < 1e-3, taylor).otherwise(trapezoid)


def pairwise_slopes(series: str) -> Column:
    """Return the sorted pairwise slopes of an array of at least two evenly spaced observations."""
    return F.expr(f"""sort_array(flatten(transform(
            sequence(1, size({series}) - 1),
            j -> transform(sequence(0, j - 1), i -> ({series}[j] - {series}[i]) / (j - i))
        )))""")


def mann_kendall_s(series: str, tolerance: float = 0.0) -> Column:
    """Compute Mann-Kendall S: increasing pairs minus decreasing pairs, ignoring changes below `tolerance`."""
    sign = f"if(abs(later - earlier) < {tolerance}D, 0, int(signum(later - earlier)))"
    sign_sum = f"aggregate(slice({series}, 1, n), 0, (s, earlier) -> s + {sign})"
    return F.expr(
        f"aggregate(transform({series}, (later, n) -> {sign_sum}), 0, (s, part) -> s + part)"
    )


def mann_kendall_z(s: str, series: str, correct_ties: bool = True) -> Column:
    """Compute the continuity-corrected z-score of the Mann-Kendall statistic `s`."""
    # A group of t tied values subtracts t(t-1)(2t+5) from the variance numerator, or (t-1)(2t+5) per member.
    group_sizes = (
        f"transform({series}, a -> bigint(size(filter({series}, b -> a = b))))"
    )
    tie_correction = (
        f"aggregate({group_sizes}, 0L, (total, t) -> total + (t - 1) * (2 * t + 5))"
    )
    n = f"bigint(size({series}))"
    variance = f"({n} * ({n} - 1) * (2 * {n} + 5) - {tie_correction if correct_ties else 0}) / 18"
    return F.expr(f"if({s} = 0, 0D, ({s} - signum({s})) / sqrt({variance}))")


def sorted_median(values: str) -> Column:
    """Return the median of a sorted, non-empty array."""
    return F.expr(
        f"({values}[int((size({values}) - 1) / 2)] + {values}[int(size({values}) / 2)]) / 2"
    )
