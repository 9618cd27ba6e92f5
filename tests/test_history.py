"""Test the classification of emerging hot and cold spot patterns."""

import numpy as np
import pytest

from gridheat.operators.history import emerging_patterns
from gridheat.plans import trends
from gridheat.sources.tables import create_local_df
from tests.support import run_duckdb, to_tuples

MONTHLY_SERIES_BY_PATTERN = {
    "new": [0] * 19 + [3],
    "consecutive": [0] * 15 + [3] * 5,
    "intensifying": [3 + month for month in range(20)],
    "persistent": [3, 4, 0, 4, 3] + [4, 3, 3, 4, 3] * 3,
    "diminishing": [30 - month for month in range(20)],
    "sporadic": [0, 3] * 10,
    "oscillating": [3, -3, 0, 3] * 5,
    "historical": [3] * 18 + [0] * 2,
    "none": [3, 0] * 10,
}


@pytest.mark.parametrize("sign, kind", [(1, "hot"), (-1, "cold")])
def test_classifies_every_pattern(spark, sign, kind):
    scores = [
        (x, 0, month, float(sign * score))
        for x, series in enumerate(MONTHLY_SERIES_BY_PATTERN.values())
        for month, score in enumerate(series)
    ]
    actual = emerging_patterns(
        create_local_df(spark, scores, "x int, y int, month int, score double")
    )
    expected = [
        (pattern, "none" if pattern == "none" else kind)
        for pattern in MONTHLY_SERIES_BY_PATTERN
    ]
    assert to_tuples(actual.orderBy("x").select("pattern", "kind")) == expected


def test_patterns_are_consistent_with_monthly_gi_star_scores(spark, data_dir):
    counts = np.zeros((48, 81, 41))
    statement = "WITH $city_pickups SELECT year(pickup_ts) * 12 + month(pickup_ts), x, y FROM study_pickups"
    for month, x, y in to_tuples(run_duckdb(data_dir, statement)):
        counts[month - 2009 * 12 - 1, x + 7450, y - 4050] += 1

    def sum_neighborhoods(values):
        padded = np.pad(values, [(0, 0), (1, 1), (1, 1)])
        return sum(
            padded[:, i : i + 81, j : j + 41] for i in range(3) for j in range(3)
        )

    k = sum_neighborhoods(np.ones_like(counts))
    mean = counts.mean(axis=(1, 2), keepdims=True)
    std_error = np.sqrt(
        (counts**2).mean(axis=(1, 2), keepdims=True) - mean**2
    ) * np.sqrt((3321 * k - k * k) / 3320)
    scores = np.divide(
        sum_neighborhoods(counts) - mean * k,
        std_error,
        out=np.zeros_like(counts),
        where=std_error > 0,
    )

    rows = trends.emerging_patterns(spark, data_dir).collect()
    assert len(rows) == counts.any(axis=0).sum()
    for row in rows:
        series = scores[:, row.x + 7450, row.y - 4050]
        pairwise_diffs = np.triu(series[None] - series[:, None])
        assert (row.hot_months, row.cold_months) == (
            (series > 1.96).sum(),
            (series < -1.96).sum(),
        )
        assert row.s == np.sign(pairwise_diffs[abs(pairwise_diffs) >= 1e-9]).sum()
        assert (row.kind == "hot") == (series[-1] > 1.96 or row.hot_months >= 0.9 * 48)
