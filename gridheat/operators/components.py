"""Connected components: in a fixed number of steps for grid cells, and by iterative hooking for general graphs."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridheat.operators.kernels import label_components, label_each_batch
from gridheat.operators.reuse import with_pushdown_barrier
from gridheat.operators.skew import skew_aware_join
from gridheat.sources.folders import checkpoint

_INITIAL_SPAN = 2**16
_MERGE_FAN_IN = 128


def connected_components(
    edges: DataFrame, n_nodes: int, span: int = _INITIAL_SPAN
) -> DataFrame:
    """Assign each `node` of the edges `a`-`b` a `label`: the smallest node in its component.

    Nodes are cell numbers below `n_nodes`, and edges connect nearby cells. The grid is partitioned into
    ranges of `span` cell numbers, each labelled by one task. The components that meet across partition
    boundaries form a much smaller graph of the same kind, which is solved recursively with wider ranges.
    A task sees at most one first-level partition, or the boundary edges of about a hundred partitions.
    """
    partitions = edges.selectExpr("a", "b", f"least(a, b) div {span} AS slab").groupBy(
        "slab"
    )
    local_labels = partitions.applyInArrow(
        label_components, "node bigint, label bigint"
    )
    if span >= n_nodes:
        return local_labels
    nodes = with_pushdown_barrier(
        local_labels.groupBy("node").agg(F.collect_set("label").alias("labels"))
    )
    boundary_edges = nodes.filter("size(labels) > 1").selectExpr(
        "array_min(labels) AS a", "explode(labels) AS b"
    )
    merged_labels = connected_components(
        boundary_edges.filter("a != b").distinct(), n_nodes, span * _MERGE_FAN_IN
    )
    return (
        nodes.selectExpr("node", "array_min(labels) AS local_label")
        .join(
            merged_labels.withColumnRenamed("node", "local_label"),
            "local_label",
            "left",
        )
        .selectExpr("node", "coalesce(label, local_label) AS label")
    )


def propagate_min_labels(
    edges: DataFrame, materialize: Callable[[DataFrame], DataFrame] = checkpoint
) -> DataFrame:
    """Assign each `node` of the edges `a`-`b` its component's smallest node as `label`, omitting those roots.

    Each iteration hooks every node to its smallest neighbour's smallest neighbour and rewires the other edges
    likewise, until the graph is a star forest. Paths halve in each iteration, and no task holds a whole component.
    """
    while True:
        # Per-batch contraction depends on row order. Materialize it before any shuffle, which could otherwise
        # mix output from two attempts of the same task.
        contracted = materialize(
            edges.mapInArrow(label_each_batch, "node bigint, label bigint").filter(
                "node != label"
            )
        )
        label_edges = materialize(contracted.distinct())
        if _is_star_forest(label_edges):
            return label_edges
        parents = materialize(
            label_edges.groupBy("node").agg(F.min("label").alias("parent"))
        )
        with_parents = skew_aware_join(
            label_edges, parents, ["node"], spread_by=["label"]
        )
        with_parents = skew_aware_join(
            with_parents,
            parents.toDF("label", "above_label"),
            ["label"],
            ["node"],
            "left",
        )
        edges = with_parents.selectExpr(
            "IF(label = parent, node, parent) AS a", "coalesce(above_label, label) AS b"
        )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every labelled node has exactly one incident edge."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, label, false) AS (node, has_label)"
    )
    return (
        endpoints.groupBy("node")
        .agg(F.expr("any(has_label) AND count(*) > 1 AS unsettled"))
        .filter("unsettled")
        .isEmpty()
    )
