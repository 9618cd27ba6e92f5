"""Deduplicate rectangles into shapes (distinct bounds) so that each is joined only once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridheat.functions.geometry import BOUNDS, has_ordered_bounds


def deduplicate_shapes(rectangles: DataFrame, id_col: str = "zone_id") -> DataFrame:
    """Deduplicate non-inverted rectangles by bounds, keeping the smallest `id_col` and the number of `copies`."""
    return (
        rectangles.filter(has_ordered_bounds())
        .groupBy(*BOUNDS)
        .agg(F.min(id_col).alias(id_col), F.count("*").alias("copies"))
    )


def expand_to_duplicate_zones(
    report: DataFrame, zones: DataFrame, how: str = "inner"
) -> DataFrame:
    """Expand a report on `deduplicate_shapes` output to all zones. With a `left` join, unmatched zones get nulls."""
    shape_ids = deduplicate_shapes(zones).selectExpr(*BOUNDS, "zone_id AS _shape")
    zone_to_shape = zones.select("zone_id", *BOUNDS).join(shape_ids, list(BOUNDS), how)
    return zone_to_shape.join(
        report.withColumnRenamed("zone_id", "_shape"), "_shape", how
    ).select(*report.columns)
