"""Prevent redundant computation within a single Spark query."""

from pyspark.sql import DataFrame


def with_pushdown_barrier(df: DataFrame, *columns: str) -> DataFrame:
    """Return the same rows, blocking predicate pushdown on `columns` (all by default) past this point.

    Catalyst pushes a filter down by inlining its column expressions, so a range predicate on a parsed
    value would parse the text once per comparison. Likewise, plan branches only reuse a shuffle if
    none of them pushes its own filter or projection into it. A generator blocks both kinds of
    pushdown, and the one used here emits each row exactly once.
    """
    barrier_cols = [f"`{name}`" for name in columns or df.columns]
    other_cols = [f"`{name}`" for name in df.columns if f"`{name}`" not in barrier_cols]
    return df.selectExpr(
        *other_cols, f"inline(array(struct({', '.join(barrier_cols)})))"
    )
