"""Dissolve overlapping or touching rectangles into connected groups, regardless of how densely they overlap."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridheat import settings
from gridheat.functions.geometry import BOUNDS
from gridheat.operators.components import propagate_min_labels
from gridheat.operators.cube import add_counts
from gridheat.operators.kernels import dissolve_rectangles
from gridheat.operators.shapes import deduplicate_shapes
from gridheat.operators.sites import nearest_sites
from gridheat.operators.skew import skew_aware_join, repartition_evenly
from gridheat.operators.spatial_join import count_by_position
from gridheat.sources.folders import checkpoint

_PANEL_COLUMNS = [f"panel_{bound}" for bound in BOUNDS]
_SPLIT_QUANTILES = [i / 8 for i in range(1, 8)]
# At most this many distinct fragments have no edge inside their panel, so a panel with more can always be split.
_UNSPLITTABLE_SIZE = 9


def dissolve_sites(sites: DataFrame, points: DataFrame) -> DataFrame:
    """Return one row per connected group of intersecting sites, with its smallest site id as `group_id`.

    Each row has `n_sites`, their bounding box, the `area` of their union, and the `n_points` inside that union.
    The plane is partitioned into panels (tiles) with a bounded number of site fragments. Each task dissolves one panel,
    and sites that span several panels connect the results, so no task holds a whole group or enumerates site pairs.
    """
    shapes = checkpoint(deduplicate_shapes(sites, "site_id"))
    fragments, edge_dfs = _split_into_panels(shapes)
    by_panel = repartition_evenly(fragments, *_PANEL_COLUMNS).groupBy(*_PANEL_COLUMNS)
    dissolved = checkpoint(
        by_panel.applyInArrow(dissolve_rectangles, "a bigint, b bigint, area double")
    )
    labels = propagate_min_labels(
        reduce(DataFrame.union, edge_dfs, dissolved.drop("area"))
    ).toDF("site_id", "label")

    # All sites containing a point belong to the same group, so the point can be assigned to any one of them.
    matched_points = nearest_sites(
        count_by_position(points), shapes, max_distance=0
    ).select("site_id", "n_points")
    site_stats = shapes.unionByName(
        dissolved.selectExpr("a AS site_id", "area"), allowMissingColumns=True
    )
    site_stats = site_stats.unionByName(
        add_counts(matched_points), allowMissingColumns=True
    )
    groups = site_stats.join(labels, "site_id", "left").groupBy(
        F.coalesce("label", "site_id").alias("group_id")
    )
    return groups.agg(
        F.sum("copies").alias("n_sites"),
        *(
            agg_fn(bound).alias(bound)
            for bound, agg_fn in zip(BOUNDS, (F.min, F.min, F.max, F.max))
        ),
        F.expr("coalesce(sum(area), 0) AS area"),
        F.expr("coalesce(sum(n_points), 0) AS n_points"),
    )


def _split_into_panels(shapes: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Clip shapes to panels of at most `settings.max_partners` fragments. Also return graph edges for merged ones."""
    max_fragments = max(settings.max_partners(shapes.sparkSession), _UNSPLITTABLE_SIZE)
    root_panel = (
        F.lit(float(f"{sign}inf")).alias(name)
        for name, sign in zip(_PANEL_COLUMNS, "--++")
    )
    fragments = shapes.select(*root_panel, *BOUNDS, "site_id")
    leaf_dfs = []
    edge_dfs = []
    while not (
        oversized := checkpoint(_find_oversized_panels(fragments, max_fragments))
    ).isEmpty():
        with_splits = skew_aware_join(
            fragments, oversized, _PANEL_COLUMNS, ["site_id"], "left"
        )
        leaf_dfs.append(with_splits.filter("cuts_x IS NULL").select(*fragments.columns))
        clipped = checkpoint(
            _clip(_clip(with_splits.filter("cuts_x IS NOT NULL"), "x"), "y").select(
                *fragments.columns
            )
        )
        fragments, merge_edges = _merge_redundant_pieces(clipped)
        edge_dfs.append(merge_edges)
    return reduce(DataFrame.unionByName, leaf_dfs, fragments), edge_dfs


def _find_oversized_panels(fragments: DataFrame, limit: int) -> DataFrame:
    """Find panels with more than `limit` fragments, with split points at quantiles of their interior edges."""
    corners = fragments.selectExpr(
        *_PANEL_COLUMNS, "stack(2, x1, y1, x2, y2) AS (x, y)"
    )
    interior = {
        axis: F.expr(
            f"if(panel_{axis}1 < {axis} AND {axis} < panel_{axis}2, {axis}, NULL)"
        )
        for axis in "xy"
    }
    quantiles = {
        axis: F.array_distinct(F.percentile_approx(edge, _SPLIT_QUANTILES, 100))
        for axis, edge in interior.items()
    }
    splits = [
        F.coalesce(values, F.array()).alias(f"cuts_{axis}")
        for axis, values in quantiles.items()
    ]
    return (
        corners.groupBy(*_PANEL_COLUMNS)
        .agg(F.count("*").alias("n"), *splits)
        .filter(F.col("n") > 2 * limit)
        .drop("n")
    )


def _clip(fragments: DataFrame, axis: str) -> DataFrame:
    """Split panels into strips along `axis` and clip each fragment to every strip it touches, as its new panel."""
    low, high = f"{axis}1", f"{axis}2"
    strips = f"arrays_zip(array_prepend(cuts_{axis}, panel_{low}), array_append(cuts_{axis}, panel_{high}))"
    overlaps = fragments.selectExpr("*", f"inline({strips}) AS (start, stop)").filter(
        f"{low} <= stop AND start <= {high}"
    )
    clipped_bounds = {low: F.greatest(low, "start"), high: F.least(high, "stop")}
    return (
        overlaps.withColumns(clipped_bounds)
        .drop(f"panel_{low}", f"panel_{high}")
        .withColumnsRenamed({"start": f"panel_{low}", "stop": f"panel_{high}"})
    )


def _merge_redundant_pieces(fragments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Deduplicate fragments, collapsing all of a panel's fragments into one if any of them covers the panel.

    Return the remaining fragments and the graph edges from each merged site to its representative.
    """
    covers_panel = F.expr(" AND ".join(f"{bound} = panel_{bound}" for bound in BOUNDS))
    covered_panels = (
        fragments.filter(covers_panel)
        .select(*_PANEL_COLUMNS, F.lit(True).alias("filled"))
        .distinct()
    )
    expanded_bounds = {
        bound: F.expr(f"if(filled, panel_{bound}, {bound})") for bound in BOUNDS
    }
    expanded = skew_aware_join(
        fragments, covered_panels, _PANEL_COLUMNS, ["site_id"], "left"
    ).withColumns(expanded_bounds)
    deduped = checkpoint(
        expanded.groupBy(*_PANEL_COLUMNS, *BOUNDS).agg(
            F.min("site_id").alias("site_id")
        )
    )
    edges = skew_aware_join(
        expanded,
        deduped.withColumnRenamed("site_id", "b"),
        [*_PANEL_COLUMNS, *BOUNDS],
        ["site_id"],
    )
    return deduped, edges.selectExpr("site_id AS a", "b").filter("a != b")
