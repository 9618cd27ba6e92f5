"""Test that samples and estimates stay within their documented error bounds."""

import math
from collections import Counter, defaultdict

import numpy as np

from gridheat.jobs.summaries import write_sample
from gridheat.operators.summaries import frequent_positions, sample_per_file
from gridheat.plans import summaries
from gridheat.sources.delimited import read_trip_files
from gridheat.sources.tables import create_local_df, read_table
from tests.support import assert_same_rows, run_duckdb, to_tuples


def test_sample_is_uniform_and_takes_ten_percent_of_each_file(spark, data_dir):
    sql = "SELECT DISTINCT trip_id, source_file, pickup_time, pickup_point FROM trips ORDER BY trip_id"
    trips = to_tuples(run_duckdb(data_dir, sql))
    sample = to_tuples(summaries.sample_trips(spark, data_dir))
    assert len(set(sample)) == len(sample) and set(sample) <= set(trips)
    trips_per_file = Counter(trip[1] for trip in trips)
    assert Counter(trip[1] for trip in sample) == {
        file: math.ceil(size / 10) for file, size in trips_per_file.items()
    }

    for key_func in (
        lambda trip: trip[3],
        lambda trip: trip[0] % 10,
        lambda trip: trip[0] // 250 % 2,
    ):
        sample_counts = Counter(map(key_func, sample))
        for group, size in Counter(map(key_func, trips)).items():
            expected = size * len(sample) / len(trips)
            assert abs(sample_counts[group] - expected) <= 5 * math.sqrt(expected) + 5


def test_sample_depends_on_the_seed_but_not_on_row_order(
    spark, awkward_dir, both_sizes
):
    trips_df = read_table(spark, awkward_dir, "trips")

    def get_sampled_ids(df, seed):
        return sorted(to_tuples(sample_per_file(df, seed=seed).select("trip_id")))

    assert (
        get_sampled_ids(trips_df.repartition(5), 0)
        == get_sampled_ids(trips_df, 0)
        != get_sampled_ids(trips_df, 1)
    )


def test_write_sample_overwrites_output_with_complete_trip_records(
    spark, sample_dir, awkward_dir, tmp_path
):
    write_sample(read_table(spark, awkward_dir, "trips"), str(tmp_path))
    sample_df = write_sample(read_table(spark, sample_dir, "trips"), str(tmp_path))
    written_df = read_trip_files(spark, str(tmp_path))
    expected_df = (
        read_table(spark, sample_dir, "trips")
        .distinct()
        .join(sample_df, "trip_id", "left_semi")
    )
    assert_same_rows(
        written_df, expected_df.select(*written_df.columns).replace("", None)
    )


def test_zone_estimates_are_bounded_by_inner_and_outer_rectangle_counts(
    spark, data_dir
):
    sql = """
        WITH $trips, $zones
        SELECT zone_id,
               count(*) FILTER (lon BETWEEN x1 + 1e-3 AND x2 - 1e-3 AND lat BETWEEN y1 + 1e-3 AND y2 - 1e-3),
               count(*) FILTER (lon BETWEEN x1 - 1e-3 AND x2 + 1e-3 AND lat BETWEEN y1 - 1e-3 AND y2 + 1e-3)
        FROM boxes, points GROUP BY zone_id
    """
    bounds = {
        zone_id: (low, high)
        for zone_id, low, high in to_tuples(run_duckdb(data_dir, sql))
    }
    estimates = to_tuples(summaries.hot_zones_estimate(spark, data_dir))
    assert sorted(zone_id for zone_id, _ in estimates) == sorted(bounds)
    assert all(
        bounds[zone_id][0] <= estimate <= bounds[zone_id][1]
        for zone_id, estimate in estimates
    )


def test_coordinate_quantiles_are_within_rank_error_tolerance(spark, data_dir):
    coordinates = defaultdict(list)
    for file, lon, lat in to_tuples(
        run_duckdb(data_dir, "WITH $trips SELECT source_file, lon, lat FROM points")
    ):
        coordinates[file, "lon"].append(lon)
        coordinates[file, "lat"].append(lat)
    rows = sorted(to_tuples(summaries.study_area_bounds(spark, data_dir)))
    assert [row[:3] for row in rows] == [
        (*key, p) for key in sorted(coordinates) for p in (1, 5, 25, 50, 75, 95, 99)
    ]
    for file, axis, percentile, n, estimate in rows:
        values = np.array(coordinates[file, axis])
        assert n == len(values) and estimate in values
        assert (values < estimate).sum() <= (percentile / 100 + 0.001) * n + 1
        assert (values <= estimate).sum() >= (percentile / 100 - 0.001) * n - 1


def test_frequent_positions_treats_signed_zeros_as_equal(spark):
    points = [(0.0, -0.0), (-0.0, 0.0), *((float(index), 1.0) for index in range(6))]
    assert to_tuples(
        frequent_positions(create_local_df(spark, points, "lon double, lat double"), 4)
    ) == [(0.0, 0.0, 2)]
