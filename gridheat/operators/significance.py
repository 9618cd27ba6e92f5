"""Significance tests for cell scores, using the normal distribution or random permutations."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridheat.functions.statistics import two_sided_tail
from gridheat.grid import MONTH_GRID, Grid
from gridheat.operators.cube import cell_number
from gridheat.operators.neighbors import block_size, with_block_totals
from gridheat.operators.ordering import running_minimum, with_row_number
from gridheat.operators.reuse import with_pushdown_barrier
from gridheat.sources.folders import checkpoint

_MIN_P_VALUE = 1e-15


def with_significance(
    scored: DataFrame, grid: Grid = MONTH_GRID, alpha: float = 0.05
) -> DataFrame:
    """Add a `p_value`, a Benjamini-Hochberg `q_value` and a `verdict` (hot, cold or none) to scored cells.

    `alpha` is the target false discovery rate for the verdicts.
    """
    tested = scored.withColumn(
        "p_value", F.greatest(two_sided_tail(F.col("score")), F.lit(_MIN_P_VALUE))
    )
    # Tied p-values get different ranks, but the running minimum assigns them all the bound of the last one.
    ranked = with_row_number(tested, ["p_value", *grid.axes])
    bounded = ranked.withColumn(
        "_bound", F.col("p_value") * ranked.count() / F.col("pos")
    )
    adjusted = running_minimum(bounded, [F.desc("pos")], {"q_value": "_bound"})
    verdict = (
        F.when(F.col("q_value") > alpha, "none")
        .when(F.col("score") > 0, "hot")
        .otherwise("cold")
    )
    return adjusted.select(*tested.columns, "q_value", verdict.alias("verdict"))


def permutation_test(
    cube: DataFrame, grid: Grid = MONTH_GRID, n_draws: int = 9999, seed: int = 0
) -> DataFrame:
    """Add `block_points` and its `p_value`: the probability of a total at least as large with random neighbours.

    All cells share one set of random neighbourhoods, so the cost is O(cells + draws) rather than
    O(cells * draws). Each cell excludes the few draws that contain the cell itself.
    """
    observed = {
        "cell": cell_number(grid),
        "others": block_size(grid) - 1,
        "total": F.expr("block_points - n_points"),
    }
    blocks = checkpoint(with_block_totals(cube, grid).withColumns(observed))
    # `totals[i]` is the cumulative count of a draw's first i + 1 cells, so one draw covers every block size.
    draw_window = Window.partitionBy("draw").orderBy("slot")
    full_draw_window = draw_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    samples = with_pushdown_barrier(
        _sample_cells(cube.sparkSession, grid, n_draws, seed)
        .join(blocks.select("n_points", *observed), "cell", "left")
        .withColumn("so_far", F.sum(F.expr("coalesce(n_points, 0)")).over(draw_window))
    )
    excluded_draws = (
        samples.withColumn("totals", F.collect_list("so_far").over(full_draw_window))
        .filter("slot < others")
        .groupBy("cell")
        .agg(
            F.count("*").alias("own_draws"),
            F.expr("count_if(totals[others - 1] >= total) AS own_hits"),
        )
    )
    # Build one histogram of sampled and observed totals. Its descending cumulative sum gives the upper-tail counts.
    sampled_totals = samples.selectExpr(
        "slot + 1 AS others", "so_far AS total", "1 AS draws"
    )
    histogram = sampled_totals.union(blocks.selectExpr("others", "total", "0")).groupBy(
        "others", "total"
    )
    tail_window = Window.partitionBy("others").orderBy(F.desc("total"))
    tail_counts = histogram.agg(F.sum(F.sum("draws")).over(tail_window).alias("hits"))

    tested = (
        blocks.join(tail_counts, ["others", "total"])
        .join(excluded_draws, "cell", "left")
        .fillna(0)
    )
    p_value = f"if(others = 0, 1D, (1 + hits - own_hits) / (1 + {n_draws} - own_draws))"
    return tested.selectExpr(*cube.columns, "block_points", f"{p_value} AS p_value")


def _sample_cells(
    spark: SparkSession, grid: Grid, n_draws: int, seed: int
) -> DataFrame:
    """Sample cells without replacement for each `draw`, one per neighbour `slot` in a block."""
    sample_size = min(3 ** len(grid.axes), grid.n_cells) - 1
    # Oversample, then deduplicate. Smaller grids produce more duplicates and need more attempts.
    n_attempts = 2 * sample_size + 16 if grid.n_cells > 1000 else 1000
    candidates = f"transform(sequence(1, {n_attempts}), try -> pmod(xxhash64({seed}, id, try), {grid.n_cells}))"
    return spark.range(n_draws).selectExpr(
        "id AS draw",
        f"posexplode(slice(array_distinct({candidates}), 1, {sample_size})) AS (slot, cell)",
    )
