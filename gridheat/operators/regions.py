"""Regions of connected cells: hot regions and their outlines, density clusters and peak basins."""

from decimal import Decimal

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridheat.functions.statistics import Z_99
from gridheat.grid import CITY_GRID, STREET_GRID, STUDY_PERIOD, Grid, Period
from gridheat.operators.components import connected_components
from gridheat.operators.cube import cell_number, decode_cell_number
from gridheat.operators.kernels import trace_rings
from gridheat.operators.neighbors import (
    aggregate_neighbors,
    join_neighbors,
    with_block_totals,
)
from gridheat.operators.reuse import with_pushdown_barrier
from gridheat.operators.scoring import score_cells
from gridheat.sources.folders import checkpoint


def with_regions(
    cells: DataFrame, grid: Grid, edge_condition: str = "true"
) -> DataFrame:
    """Add `region`, the smallest `cell_number` in each cell's connected component.

    `edge_condition` is a SQL predicate on the output of `join_neighbors` that restricts which cells are connected.
    """
    nodes = checkpoint(cells.withColumn("node", cell_number(grid)))
    edges = join_neighbors(nodes.select("node", *grid.axes), grid).filter(
        f"node < neighbor_node AND {edge_condition}"
    )
    labels = connected_components(
        edges.selectExpr("node AS a", "neighbor_node AS b"), grid.n_cells
    )
    return nodes.join(labels, "node", "left").selectExpr(
        *cells.columns, "coalesce(label, node) AS region"
    )


def hot_regions(cube: DataFrame, grid: Grid, threshold: float = Z_99) -> DataFrame:
    """Merge adjacent space-time cells with Gi* above `threshold` and return one summary row per region.

    `x`, `y`, `z` is the region's earliest cell, and `last_z` is its final time step.
    """
    hot_cells = (
        score_cells(cube, grid)
        .filter(F.col("score") > threshold)
        .select(*cube.columns, "score")
    )
    regions = (
        with_regions(hot_cells, grid)
        .groupBy("region")
        .agg(F.max("z").alias("last_z"), *_region_aggregates())
    )
    decoded = regions.withColumns(decode_cell_number("region", grid))
    return decoded.select("x", "y", "z", "last_z", "n_cells", "n_points", "peak_score")


def region_outlines(
    monthly_cells: DataFrame, grid: Grid = CITY_GRID, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Build one polygon per month and edge-connected region from the output of `monthly_hot_cells`.

    `outline` is valid WKT in degrees: the exterior ring runs anticlockwise, the `n_holes` holes run
    clockwise, and collinear vertices are omitted. `x`, `y` is the region's lowest-numbered cell.
    """
    monthly_grid = grid.over(period.months)
    shares_edge = "z = neighbor_z AND (x = neighbor_x OR y = neighbor_y)"
    hot_cells = monthly_cells.selectExpr("x", "y", "month AS z", "n_points", "score")
    cells = checkpoint(with_regions(hot_cells, monthly_grid, shares_edge))

    # Emit each cell's four edges anticlockwise. Dropping edges shared by two cells leaves the boundary.
    edges = cells.selectExpr(
        "region",
        "stack(4, x, y, 1, 0, x + 1, y, 0, 1, x + 1, y + 1, -1, 0, x, y + 1, 0, -1) AS (x, y, dx, dy)",
    )
    boundary = (
        edges.groupBy(
            "region",
            F.expr("2L * x + dx AS middle_x"),
            F.expr("2L * y + dy AS middle_y"),
        )
        .agg(
            F.count("*").alias("n_cells"),
            *(F.min(name).alias(name) for name in ("x", "y", "dx", "dy")),
        )
        .filter("n_cells = 1")
    )
    cell_size = Decimal(repr(grid.cell_size))

    def build_outline(key: tuple[pa.Scalar], segments: pa.Table) -> pa.Table:
        rings = [
            ", ".join(f"{x * cell_size:f} {y * cell_size:f}" for x, y in ring)
            for ring in trace_rings(segments)
        ]
        wkt = f"POLYGON (({'), ('.join(rings)}))"
        return pa.table(
            {"region": [key[0].as_py()], "n_holes": [len(rings) - 1], "outline": [wkt]}
        )

    outlines = boundary.groupBy("region").applyInArrow(
        build_outline, "region bigint, n_holes bigint, outline string"
    )
    regions = (
        cells.groupBy("region")
        .agg(*_region_aggregates())
        .withColumns(decode_cell_number("region", monthly_grid))
    )
    return regions.join(outlines, "region").select(
        period.date_of_month("z").alias("month_start"),
        *("x", "y", "n_cells", "n_points", "peak_score", "n_holes", "outline"),
    )


def density_clusters(
    cube: DataFrame,
    grid: Grid = STREET_GRID,
    min_points: int = 5,
    share_denominator: int = 5000,
) -> DataFrame:
    """Run DBSCAN on a 2D grid, adding each cell's `kind` (core, border or noise) and cluster.

    A cell is core if its block contains at least `min_points` and at least `1 / share_denominator` of all points.
    Adjacent core cells form a cluster, identified by its lowest-numbered cell `cluster_x`, `cluster_y`. A border
    cell is adjacent to a core cell and is assigned to the adjacent cluster with the smallest label.
    """
    total = cube.agg(F.sum("n_points")).scalar()
    is_core = (F.col("block_points") >= min_points) & (
        F.col("block_points") * share_denominator >= total
    )
    blocks = checkpoint(
        with_block_totals(cube, grid).select(*cube.columns, is_core.alias("is_core"))
    )
    cells = with_regions(blocks.filter("is_core"), grid).unionByName(
        blocks.filter("NOT is_core"), True
    )
    clustered = aggregate_neighbors(
        checkpoint(cells), grid, [F.min("neighbor_region").alias("cluster")]
    )
    kind = F.expr(
        "CASE WHEN is_core THEN 'core' WHEN cluster IS NULL THEN 'noise' ELSE 'border' END"
    )
    cluster_cols = [
        index.alias(f"cluster_{name}")
        for name, index in decode_cell_number("cluster", grid).items()
    ]
    return clustered.select(*cube.columns, kind.alias("kind"), *cluster_cols)


def peak_basins(cube: DataFrame, grid: Grid = STREET_GRID) -> DataFrame:
    """Assign each occupied cell of a 2D grid to a peak by hill climbing, and aggregate the cells per peak.

    A cell's `height` is its block total. Each cell points to the highest occupied cell in its block, with ties
    going to the larger `x` and then the smaller `y`. A cell that points to itself is a peak.
    """
    cells = with_block_totals(cube, grid).withColumnRenamed("block_points", "height")
    nodes = with_pushdown_barrier(cells.withColumn("node", cell_number(grid)))
    uphill = F.expr(
        "max(struct(neighbor_height, neighbor_x, -neighbor_y, neighbor_node)).neighbor_node AS uphill"
    )
    edges = checkpoint(aggregate_neighbors(nodes, grid, [uphill]))
    # The edges form a forest with one peak per tree, so the basins are its connected components.
    basins = connected_components(
        edges.selectExpr("node AS a", "uphill AS b"), grid.n_cells
    )
    peak_cols = [
        F.expr(f"max(if(node = uphill, {name}, NULL)) AS {name}")
        for name in ("x", "y", "height")
    ]
    return (
        edges.join(basins, "node")
        .groupBy("label")
        .agg(
            *peak_cols,
            F.count("*").alias("n_cells"),
            F.sum("n_points").alias("n_points"),
        )
        .drop("label")
    )


def _region_aggregates() -> list[Column]:
    return [
        F.count("*").alias("n_cells"),
        F.sum("n_points").alias("n_points"),
        F.max("score").alias("peak_score"),
    ]
