"""K-means clustering of pickup locations and of cells' hourly profiles.

Centres are initialized with k-means|| (Bahmani et al., 2012): Spark samples candidates from all rows, favouring those
far from the existing candidates, then assigns each row's weight to its nearest candidate. Restarts on this small
weighted sample are cheap, and Lloyd's algorithm then runs in Spark over all rows. Sampling is hash-based and sums
are independent of row order, so the centres are deterministic.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridheat.functions.statistics import stable_sum
from gridheat.grid import CITY_GRID, HOUR_OF_DAY, Grid
from gridheat.operators.cube import count_by_cell, bin_and_filter_points
from gridheat.operators.kernels import add_nearest_candidate
from gridheat.sources.folders import checkpoint, temporary_checkpoints
from gridheat.sources.tables import create_local_df

_SEEDING_PASSES = 4
# Number of candidates sampled per centre in each pass.
_OVERSAMPLING = 10
_RESTARTS = 8
_MAX_ITERATIONS = 300


@dataclass(frozen=True)
class Clusters:
    """Cluster centres in ascending order, with each cluster's row count and sum of squared distances."""

    centers: np.ndarray
    sizes: list[int]
    sum_squares: list[float]


def cluster_pickups(
    points: DataFrame, grid: Grid = CITY_GRID, count: int = 20
) -> DataFrame:
    """Fit `count` cluster centres to the points in the grid, capped at the number of non-empty cells.

    Each centre has the `n_points` assigned to it and the `sum_squares` of their distances in degrees.
    """
    features, rows = ["lon", "lat"], []
    with temporary_checkpoints(points.sparkSession):
        points = checkpoint(
            bin_and_filter_points(points, grid).select(*features, "x", "y")
        )
        if (
            top_cells := points.groupBy("x", "y")
            .count()
            .orderBy(F.desc("count"), F.desc("x"), "y")
            .take(count)
        ):
            # Lloyd's algorithm never increases inertia, so the result is no worse than the densest cells' centres.
            seeds = [
                init_centers(points, features, len(top_cells)),
                (np.array(top_cells)[:, :2] + 0.5) * grid.cell_size,
            ]
            initial_centers = min(
                seeds, key=lambda centers: _compute_inertia(points, features, centers)
            )
            clusters = fit_centers(
                points, features, initial_centers, tolerance=grid.cell_size / 10
            )
            rows = zip(
                range(1, count + 1),
                *clusters.centers.T.tolist(),
                clusters.sizes,
                clusters.sum_squares,
            )
    schema = (
        "center_id int, lon double, lat double, n_points bigint, sum_squares double"
    )
    return create_local_df(points.sparkSession, rows, schema)


def cluster_by_hourly_profile(
    pickups: DataFrame, grid: Grid = CITY_GRID, count: int = 4, min_points: int = 20
) -> DataFrame:
    """Cluster the cells with at least `min_points` by their share of pickups in each hour of the day.

    `distance` is the Euclidean distance from a cell's 24 hourly shares to the centre of its cluster `cluster_id`.
    """
    hour_cols = [f"hour_{hour}" for hour in range(24)]
    shares = [
        F.expr(f"sum(if(z = {z}, n_points, 0)) / sum(n_points) AS {name}")
        for z, name in enumerate(hour_cols)
    ]
    by_cell = count_by_cell(pickups, grid.over(HOUR_OF_DAY)).groupBy("x", "y")
    profiles = checkpoint(
        by_cell.agg(*shares, F.sum("n_points").alias("n_points")).filter(
            f"n_points >= {min_points}"
        )
    )

    if profiles.isEmpty():
        return profiles.selectExpr(
            "x", "y", "n_points", "1 AS cluster_id", "0D AS distance"
        )
    seeds = init_centers(profiles, hour_cols, count)
    assigned = with_nearest_center(
        profiles,
        hour_cols,
        fit_centers(profiles, hour_cols, seeds, tolerance=1e-12).centers,
    )
    return assigned.selectExpr(
        "x", "y", "n_points", "center + 1 AS cluster_id", "sqrt(gap) AS distance"
    )


def with_nearest_center(
    df: DataFrame, features: Sequence[str], centers: np.ndarray
) -> DataFrame:
    """Add the index of the nearest `center` and the squared distance `gap` to it. Ties go to the lowest index."""
    squared_distances = [
        " + ".join(
            f"({name} - {value!r}D) * ({name} - {value!r}D)"
            for name, value in zip(features, center)
        )
        for center in centers.tolist()
    ]
    return (
        df.selectExpr("*", f"array({', '.join(squared_distances)}) AS _gaps")
        .selectExpr("*", "array_min(_gaps) AS gap")
        .selectExpr(*df.columns, "gap", "int(array_position(_gaps, gap) - 1) AS center")
    )


def fit_centers(
    df: DataFrame, features: Sequence[str], centers: np.ndarray, tolerance: float
) -> Clusters:
    """Run Lloyd's algorithm until each centre is within `tolerance` of its cluster's mean.

    Each iteration is one Spark job. Requires at least as many distinct rows as centres.
    """
    for _ in range(_MAX_ITERATIONS):
        centers = centers[np.lexsort(centers.T[::-1])]
        assigned = with_nearest_center(df, features, centers)
        origin = centers[0].tolist()
        offset_sums = [
            stable_sum(f"{name} - {value!r}D") for name, value in zip(features, origin)
        ]
        totals = (
            assigned.groupBy("center")
            .agg(F.count("*"), stable_sum("gap"), F.array(*offset_sums))
            .collect()
        )
        indices, sizes, sum_squares, sums = zip(*sorted(totals))
        if len(indices) < len(centers):
            empty_cluster = min(set(range(len(centers))) - set(indices))
            centers[empty_cluster] = (
                assigned.orderBy(F.desc("gap"), *features).select(*features).first()
            )
            continue
        means = origin + np.array(sums) / np.array(sizes)[:, None]
        if np.linalg.norm(means - centers, axis=1).max() <= tolerance:
            return Clusters(centers, list(sizes), list(sum_squares))
        centers = means
    raise RuntimeError(f"The centres did not settle in {_MAX_ITERATIONS} steps")


def init_centers(df: DataFrame, features: Sequence[str], count: int) -> np.ndarray:
    """Choose `count` initial centres, capped at the number of distinct rows. `df` must not be empty."""
    with temporary_checkpoints(df.sparkSession):
        weighted = checkpoint(df.groupBy(*features).agg(F.count("*").alias("weight")))
        schema = ", ".join(
            [
                *(f"{name} double" for name in features),
                "weight bigint, candidate bigint, gap double",
            ]
        )
        candidates, assigned = np.empty((0, len(features))), weighted.withColumn(
            "gap", F.lit(1.0)
        )
        for pass_index in range(_SEEDING_PASSES):
            # Weighted sampling without replacement: sort by exponential keys with the sampling weights as rates.
            uniform = (
                F.shiftrightunsigned(F.xxhash64(*features, F.lit(pass_index)), 12) + 0.5
            ) / 2.0**52
            ranked = assigned.filter("gap > 0").orderBy(
                -F.log(uniform) / F.expr("weight * gap"), *features
            )
            candidates = np.vstack(
                [candidates, *ranked.select(*features).take(_OVERSAMPLING * count)]
            )
            assigned = weighted.mapInArrow(
                partial(add_nearest_candidate, candidates, list(features)), schema
            )
        indices, weights = np.array(
            sorted(assigned.groupBy("candidate").sum("weight").collect())
        ).T
    return _fit_local_kmeans(candidates[indices], weights, min(count, len(indices)))


def _compute_inertia(
    df: DataFrame, features: Sequence[str], centers: np.ndarray
) -> float:
    return with_nearest_center(df, features, centers).agg(stable_sum("gap")).first()[0]


def _fit_local_kmeans(
    candidates: np.ndarray, weights: np.ndarray, count: int
) -> np.ndarray:
    """Run weighted k-means on a small sample and return the best centres from several k-means++ restarts."""
    rng = np.random.default_rng(0)
    origin = candidates.mean(axis=0)
    points = candidates - origin

    def squared_distances(centers: np.ndarray) -> np.ndarray:
        squared_norms = (points**2).sum(axis=1)[:, None] + (centers**2).sum(axis=1)
        return np.maximum(
            squared_norms - 2 * np.einsum("nd,kd->nk", points, centers), 0
        )

    def seed_centers() -> np.ndarray:
        centers = points[[rng.choice(len(points), p=weights / weights.sum())]]
        min_sq_dists = squared_distances(centers)[:, 0]
        while len(centers) < count:
            sampling_weights = weights * min_sq_dists + np.finfo(float).tiny
            trial_centers = points[
                rng.choice(len(points), 5, p=sampling_weights / sampling_weights.sum())
            ]
            trial_sq_dists = np.minimum(
                min_sq_dists[:, None], squared_distances(trial_centers)
            )
            best = np.argmin(weights @ trial_sq_dists)
            centers = np.vstack([centers, trial_centers[best]])
            min_sq_dists = trial_sq_dists[:, best]
        return centers

    def run_lloyd(centers: np.ndarray) -> np.ndarray:
        for _ in range(_MAX_ITERATIONS):
            labels = squared_distances(centers).argmin(axis=1)
            sizes = np.bincount(labels, weights, count)[:, None]
            sums = np.stack(
                [np.bincount(labels, weights * values, count) for values in points.T],
                axis=1,
            )
            centers, previous = (
                np.where(sizes > 0, sums / np.maximum(sizes, 1), centers),
                centers,
            )
            if np.array_equal(centers, previous):
                break
        return centers

    solutions = [run_lloyd(seed_centers()) for _ in range(_RESTARTS)]
    return origin + min(
        solutions, key=lambda centers: weights @ squared_distances(centers).min(axis=1)
    )
