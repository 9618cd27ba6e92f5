"""The few steps that run as NumPy inside tasks, each on a group of rows whose size is bounded.

The functions travel to executors by value, so the package need not be installed there. For the same
reason this module imports nothing else of the package.
"""

import math
import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Up to this many pairs of a point and a site, trying them all is faster than dividing further.
_MAX_BRUTE_FORCE_PAIRS = 5000


def label_components(edges: pa.Table) -> pa.Table:
    """For each `node` of the edges `a`-`b`, the smallest node it is connected to, as its `label`."""
    nodes, ends = np.unique(
        np.concatenate([edges["a"], edges["b"]]), return_inverse=True
    )
    a, b = ends.reshape(2, -1)
    root = np.arange(len(nodes))
    # Hang every tree under the smallest tree that it has an edge to, flatten the trees, and repeat.
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root != root[root]).any():
            root = root[root]
    return pa.table({"node": nodes, "label": nodes[root]})


def label_each_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """`label_components` of every batch of edges on its own."""
    for batch in batches:
        yield from label_components(pa.table(batch)).to_batches()


def dissolve_rectangles(pieces: pa.Table) -> pa.Table:
    """Link each piece's site `a` to the first site `b` of its connected group, whose row has the group's `area`."""
    x1, y1, x2, y2, site = (
        pieces[name].to_numpy() for name in ("x1", "y1", "x2", "y2", "site_id")
    )
    reaches = (x1[:, None] <= x2) & (y1[:, None] <= y2)
    first = label_components(
        pa.table(list(np.nonzero(np.tril(reaches & reaches.T))), ["a", "b"])
    )["label"].to_numpy()
    areas = np.zeros(len(site))
    for group in np.unique(first):
        # The group's edges make a grid, on which running totals of the corners say how often each cell is covered.
        own = first == group
        xs, (left, right) = np.unique([x1[own], x2[own]], return_inverse=True)
        ys, (bottom, top) = np.unique([y1[own], y2[own]], return_inverse=True)
        corners = np.zeros((len(xs), len(ys)), np.int32)
        np.add.at(corners, ([left, right], [bottom, top]), 1)
        np.add.at(corners, ([left, right], [top, bottom]), -1)
        column, row = np.nonzero(corners.cumsum(axis=0).cumsum(axis=1))
        areas[group] = (np.diff(xs)[column] * np.diff(ys)[row]).sum()
    return pa.table({"a": site, "b": site[first], "area": areas})


def add_nearest_candidate(
    candidates: np.ndarray, features: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Add to each row the index of its nearest `candidate`, ties to the first, and the squared distance `gap`."""
    for batch in batches:
        rows = np.stack([batch[name].to_numpy() for name in features])
        nearest = np.zeros(len(batch), np.int64)
        least = np.full(len(batch), np.inf)
        for index, candidate in enumerate(candidates):
            gap = ((rows - candidate[:, None]) ** 2).sum(axis=0)
            nearest[gap < least] = index
            np.minimum(least, gap, out=least)
        yield batch.append_column("candidate", nearest).append_column("gap", least)


def trace_rings(sides: pa.Table) -> list[list[tuple[int, int]]]:
    """Link a region's boundary sides into closed rings of corner points, the outer ring first.

    A side starts at `x`, `y`, runs one cell along `dx`, `dy` and has the region on its left. Where the
    region touches itself at a corner the walk turns right, which keeps every ring free of crossings.
    """
    unused = set(zip(*(sides[name].to_pylist() for name in ("x", "y", "dx", "dy"))))
    every_side = frozenset(unused)
    rings = []
    for side in sorted(every_side):
        corners = []
        while side in unused:
            unused.remove(side)
            x, y, dx, dy = side
            turns = [
                (x + dx, y + dy, *heading)
                for heading in ((dy, -dx), (dx, dy), (-dy, dx))
            ]
            side = next(turn for turn in turns if turn in every_side)
            if side[2:] != (dx, dy):
                corners.append(side[:2])
        if corners:
            rings.append([corners[-1], *corners])
    return rings


def count_pairs_in_disc(cells: pa.Table, radius: int) -> float:
    """The sum, over cells that are `is_own`, of `n_points` times the points within `radius` cells."""
    x, y = (cells[name].to_numpy() for name in ("x", "y"))
    x = x - x.min() + radius
    y = y - y.min() + radius + 1
    counts = cells["n_points"].to_numpy()
    totals = np.zeros((x.max() + radius + 1, y.max() + radius + 1), np.int64)
    totals[x, y] = counts
    totals = totals.cumsum(axis=1)

    # A disc is one run of cells in each column, and a run is the difference of two running totals.
    own = cells["is_own"].to_numpy()
    x, y, nearby = x[own], y[own], 0
    for dx in range(-radius, radius + 1):
        dy = math.isqrt(radius**2 - dx**2)
        nearby = nearby + totals[x + dx, y + dy] - totals[x + dx, y - dy - 1]
    return math.fsum(counts[own].astype(float) * nearby)


def find_nearest(points: pa.Table, sites: pa.Table) -> list[np.ndarray]:
    """For each point, the squared gap to the nearest site and that `site_id`, ties to the smallest.

    The points are halved again and again. Each part keeps only the sites whose best case for it is no
    worse than every site's worst case, until few enough are left to try them all.
    """
    sites = sites.sort_by("site_id")
    ids = sites["site_id"].to_numpy()
    xy = np.column_stack([points["lon"], points["lat"]])
    lows, highs = (
        np.column_stack([sites[x], sites[y]]) for x, y in (("x1", "y1"), ("x2", "y2"))
    )
    gaps = np.full(len(xy), np.inf)
    nearest = np.zeros(len(xy), np.int64)

    def squared_gaps(
        rivals: np.ndarray, to_lows: np.ndarray, to_highs: np.ndarray
    ) -> np.ndarray:
        steps = (
            np.maximum(np.maximum(lows[rivals] - to_lows, to_highs - highs[rivals]), 0)
            ** 2
        )
        return steps[..., 0] + steps[..., 1]

    pending = (
        [(np.arange(len(xy)), np.arange(len(ids)))] if len(xy) and len(ids) else []
    )
    while pending:
        part, rivals = pending.pop()
        low = xy[part].min(axis=0)
        high = xy[part].max(axis=0)
        best = squared_gaps(rivals, high, low)
        worst = squared_gaps(rivals, low, high)
        rivals = rivals[
            (best < worst.min())
            | ((best == worst.min()) & (rivals <= rivals[worst.argmin()]))
        ]
        if len(rivals) == 1 or len(part) * len(rivals) <= _MAX_BRUTE_FORCE_PAIRS:
            tried = squared_gaps(rivals, xy[part, None], xy[part, None])
            gaps[part], nearest[part] = (
                tried.min(axis=1),
                ids[rivals[tried.argmin(axis=1)]],
            )
        else:
            along_longer_side = part[np.argsort(xy[part, (high - low).argmax()])]
            pending += [(half, rivals) for half in np.array_split(along_longer_side, 2)]
    return [gaps, nearest]


def count_in_rectangles(rectangles: pa.Table, points: pa.Table) -> list[np.ndarray]:
    """For each rectangle, the total `n_points` of the points inside it."""

    def covered(axis: str, values: np.ndarray) -> list[np.ndarray]:
        low, high = ("x1", "x2") if axis == "lon" else ("y1", "y2")
        return [
            np.searchsorted(values, rectangles[low], "left"),
            np.searchsorted(values, rectangles[high], "right"),
        ]

    return [_count_in_ranges(points, ["lon", "lat"], covered)]


def count_within_reach(
    reaches: dict[str, float], centres: pa.Table, points: pa.Table
) -> list[np.ndarray]:
    """For each centre, the total `n_points` of the points that differ by at most the reach on every axis."""

    # The search compares differences: `centre + reach` is rounded, and would misjudge values at the limit.
    def covered(axis: str, values: np.ndarray) -> list[np.ndarray]:
        middle = centres[axis].to_numpy()
        reach = reaches[axis]
        ends = []
        for is_before in (lambda gap: gap < -reach, lambda gap: gap <= reach):
            end = np.zeros(len(middle), np.int64)
            for bit in reversed(range(len(values).bit_length())):
                further = np.minimum(end + (1 << bit), len(values))
                end = np.where(is_before(values[further - 1] - middle), further, end)
            ends.append(end)
        return ends

    return [_count_in_ranges(points, list(reaches), covered)]


def _count_in_ranges(
    points: pa.Table,
    axes: list[str],
    covered: Callable[[str, np.ndarray], list[np.ndarray]],
) -> np.ndarray:
    """Range counting on nested wavelet matrices, at a cost per row that is a power of a logarithm.

    `covered` gives the start and stop of every box within an axis's sorted values.
    """
    first = points[axes[0]].to_numpy()
    order = np.argsort(first)
    ranks, bounds = [], []
    for axis in axes[1:]:
        distinct, rank = np.unique(points[axis].to_numpy()[order], return_inverse=True)
        ranks.append(rank)
        bounds.append(np.stack(covered(axis, distinct)))
    return _sum_in_boxes(
        ranks,
        points["n_points"].to_numpy()[order],
        *covered(axes[0], first[order]),
        bounds
    )


def _sum_in_boxes(
    ranks: list[np.ndarray],
    weights: np.ndarray,
    start: np.ndarray,
    stop: np.ndarray,
    bounds: list[np.ndarray],
) -> np.ndarray:
    """Per box, the weight of the rows `start:stop` whose rank on each axis is in that axis's bounds."""
    if not ranks:
        before = np.concatenate([[0], np.cumsum(weights)])
        return before[stop] - before[start]
    # Each box is the difference of two that are open below on the first axis. Bit by bit, rows with a 0
    # move to the front, and they count for a box whose limit has a 1 there and agreed with them so far.
    limit = bounds[0].ravel()
    start = np.tile(start, 2)
    stop = np.tile(stop, 2)
    other_bounds = [np.tile(pair, 2) for pair in bounds[1:]]
    below = np.zeros(len(limit), np.int64)
    for bit in reversed(range(int(ranks[0].max(initial=0) + 1).bit_length())):
        is_one = (ranks[0] >> bit & 1).astype(bool)
        zeros = np.concatenate([[0], np.cumsum(~is_one)])
        order = np.argsort(is_one, kind="stable")
        ranks, weights = [rank[order] for rank in ranks], weights[order]
        takes = (limit >> bit & 1).astype(bool)
        low, high = zeros[start], zeros[stop]
        boxes = np.flatnonzero(takes & (low < high))
        inner_bounds = [pair[:, boxes] for pair in other_bounds]
        below[boxes] += _sum_in_boxes(
            ranks[1:], weights, low[boxes], high[boxes], inner_bounds
        )
        start = np.where(takes, zeros[-1] + start - low, low)
        stop = np.where(takes, zeros[-1] + stop - high, high)
    lower, upper = below.reshape(2, -1)
    return upper - lower
