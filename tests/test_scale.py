"""Scalability tests: balanced partitions, and query plans without redundant scans or nested loop joins."""

import random
import re
import subprocess
import sys
import uuid
from collections import defaultdict
from unittest.mock import patch

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from gridheat import settings
from gridheat.grid import CITY_GRID
from gridheat.operators import proximity
from gridheat.operators.cube import bin_and_filter_points
from gridheat.operators.journeys import next_pickup_wait_times
from gridheat.operators.kernels import label_components
from gridheat.operators.ordering import (
    running_minimum,
    running_sums,
    quantile_bucket,
    with_row_number,
)
from gridheat.operators.proximity import count_nearby_pickups
from gridheat.operators.sites import nearest_sites
from gridheat.operators.skew import skew_aware_join, salted_join
from gridheat.operators.spatial_join import TiledRectangles
from gridheat.sources.tables import create_local_df
from tests.support import QUERIES, assert_same_rows, to_tuples


def get_executed_operators(df):
    """Run the query and return its executed plan, including subqueries but excluding operators replaced by AQE."""
    df.collect()
    plan_lines, initial_plan_depth = [], None
    for line in df._jdf.queryExecution().executedPlan().toString().splitlines():
        depth = re.match(r"[ :+\-]*", line).end()
        if "== Initial Plan ==" in line and initial_plan_depth is None:
            initial_plan_depth = depth
        elif initial_plan_depth is None or depth < initial_plan_depth:
            initial_plan_depth = None
            plan_lines.append(line)
    return "\n".join(plan_lines)


def test_salted_join_distributes_skewed_key_across_partitions(spark, as_if_large):
    skewed_df = spark.range(3000, numPartitions=4).selectExpr(
        "id", "if(id % 3 = 0, -1, nullif(id, 1)) AS key"
    )
    lookup_df = spark.range(-1, 2000).selectExpr("id AS key", "id * 2 AS value")
    joined_df = salted_join(skewed_df, lookup_df, ["key"], ["id"], "left")
    assert_same_rows(joined_df, skewed_df.join(lookup_df, "key", "left"))
    partition_counts = (
        joined_df.filter("key = -1").groupBy(F.spark_partition_id()).count()
    )
    assert max(count for _, count in to_tuples(partition_counts)) < 500


def count_shuffled_rows(spark, action):
    """Return the total number of shuffle records written by the jobs that `action` triggers."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setJobGroup(job_group, "measured")
    action()
    sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return sum(
        status_store.lastStageAttempt(stage_id).shuffleWriteRecords()
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    )


@pytest.mark.parametrize(
    "search",
    [
        lambda points, sites: TiledRectangles(sites).count_points(points),
        lambda points, sites: nearest_sites(points, sites),
        lambda points, sites: count_nearby_pickups(points),
    ],
    ids=["counts", "nearest", "companions"],
)
def test_shuffle_volume_scales_linearly_with_rows_in_one_bucket(
    spark, as_if_large, search
):
    def generate_dense_inputs(size):
        coord_templates = (
            "-73.98501D + rand({}) / 1e5 AS lon",
            "40.75501D + rand({} + 100) / 1e5 AS lat",
        )
        ids = spark.range(size)
        points, corners = (
            ids.selectExpr(
                "id", *(template.format(seed) for template in coord_templates)
            )
            for seed in (0, 50)
        )
        sites = corners.selectExpr(
            "id AS site_id",
            "lon AS x1",
            "lat AS y1",
            "lon + 2e-7 AS x2",
            "lat + 2e-7 AS y2",
        )
        return (
            points.withColumn(
                "pickup_ts", F.expr("TIMESTAMP_NTZ '2010-05-01 12:10:00'")
            ),
            sites,
        )

    spark.conf.set(settings.ROWS_PER_TASK, "2500")
    small_shuffle, large_shuffle = (
        count_shuffled_rows(
            spark, lambda size=size: search(*generate_dense_inputs(size)).toArrow()
        )
        for size in (2000, 8000)
    )
    assert large_shuffle < 5.5 * small_shuffle


def generate_skewed_points(spark, size, seed):
    """Generate points with an `id` in a 0.02-degree square, with every fifth point at the same coordinates."""
    lon = f"-73.99D + rand({seed}) / 50"
    lat = f"40.74D + rand({seed + 100}) / 50"
    coord_exprs = (
        f"if(id % 5 = 0, -73.985D, {lon}) AS lon",
        f"if(id % 5 = 0, 40.755D, {lat}) AS lat",
    )
    return spark.range(size, numPartitions=4).selectExpr("id", *coord_exprs)


@pytest.mark.parametrize("max_partners", [3, 1000], ids=["crowded", "quiet"])
def test_nearest_sites_with_many_sites_shuffles_points_once_and_balances_skew(
    spark, as_if_large, max_partners
):
    # The broadcast threshold fits one row per tile, but not the sites table.
    spark.conf.set(settings.BROADCAST_BYTES, "10000")
    spark.conf.set(settings.ROWS_PER_TASK, "10000")
    spark.conf.set(settings.MAX_PARTNERS, max_partners)
    bounds = "lon AS x1", "lat AS y1", "lon + 2e-4 AS x2", "lat + 2e-4 AS y2"
    points = generate_skewed_points(spark, 40_000, 0)
    sites = generate_skewed_points(spark, 300, 50).selectExpr("id AS site_id", *bounds)
    assert (
        count_shuffled_rows(spark, lambda: nearest_sites(points, sites).toArrow())
        < 1.3 * 40_000
    )
    partition_counts = (
        nearest_sites(points, sites).groupBy(F.spark_partition_id()).count()
    )
    assert max(count for _, count in to_tuples(partition_counts)) < 4000


def test_nearby_pickup_count_avoids_shuffling_a_row_per_neighbor_bucket(spark):
    pickup_ts = F.expr("TIMESTAMP_NTZ '2010-05-01 00:00:00' + INTERVAL 97 SECONDS * id")
    pickups = generate_skewed_points(spark, 20_000, 0).withColumn(
        "pickup_ts", pickup_ts
    )
    assert (
        count_shuffled_rows(spark, lambda: count_nearby_pickups(pickups).toArrow())
        < 3.6 * 20_000
    )


def test_nearby_pickup_count_excludes_dense_buckets_from_join(spark):
    pickup_ts = F.expr(
        "TIMESTAMP_NTZ '2010-05-01 00:00:00' + INTERVAL 97 SECONDS * if(id % 5 = 0, 0, id + 100)"
    )
    with patch.object(
        proximity, "_count_by_join", wraps=proximity._count_by_join
    ) as join_spy:
        count_nearby_pickups(
            generate_skewed_points(spark, 10_000, 0).withColumn("pickup_ts", pickup_ts)
        )
    assert [side.count() for side in join_spy.call_args.args[:2]] == [8000, 8000]


def test_wait_times_shuffle_trip_events_once(spark):
    event_ts = F.expr("TIMESTAMP_NTZ '2010-05-01 00:00:00' + INTERVAL 97 SECONDS * id")
    events = generate_skewed_points(spark, 40_000, 0).withColumns(
        {"pickup_ts": event_ts, "is_dropoff": F.expr("id % 2 = 0")}
    )
    assert (
        count_shuffled_rows(spark, lambda: next_pickup_wait_times(events).toArrow())
        < 1.5 * 40_000
    )


@pytest.mark.parametrize("text_length, strategy", [(10, "broadcast"), (10**6, "merge")])
def test_broadcast_depends_on_byte_size_not_row_count(spark, text_length, strategy):
    lookup_df = spark.range(100).selectExpr(
        "id", f"repeat(string(id), {text_length}) AS text"
    )
    plan = (
        skew_aware_join(spark.range(5), lookup_df, ["id"], ["id"])
        ._jdf.queryExecution()
        .optimizedPlan()
        .toString()
    )
    assert re.findall(r"strategy=(\w+)", plan) == [strategy]


def test_row_numbers_and_running_aggregates_span_partitions(spark, as_if_large):
    rng = random.Random(6)
    rows = [(rng.choice("aaabc"), step, rng.randint(-5, 5)) for step in range(600)]
    df = create_local_df(
        spark, rng.sample(rows, len(rows)), "key string, step int, value bigint"
    ).repartition(5)
    assert_same_rows(
        with_row_number(df, [F.desc("step")]).select("step", "pos"),
        [(s, 600 - s) for s in range(600)],
    )

    values_by_key = defaultdict(list)
    expected_sums = []
    expected_minimums = []
    for row in rows:
        values_by_key[row[0]].append(row[2])
        expected_sums.append((row[1], sum(values_by_key[row[0]])))
        expected_minimums.append((row[1], min(values_by_key[row[0]])))
    assert_same_rows(
        running_sums(df, ["step"], {"total": "value"}, ["key"]).select("step", "total"),
        expected_sums,
    )
    assert_same_rows(
        running_minimum(df, ["step"], {"least": "value"}, ["key"]).select(
            "step", "least"
        ),
        expected_minimums,
    )


def test_quantile_buckets_are_ordered_and_balanced(spark):
    df = spark.range(900).selectExpr("id * id AS square")
    bucket_stats = df.groupBy(quantile_bucket(df, "square", 3)).agg(
        F.count("*"), F.min("square"), F.max("square")
    )
    bucket_ids, sizes, min_values, max_values = zip(*sorted(to_tuples(bucket_stats)))
    assert (
        bucket_ids == (0, 1, 2)
        and min(sizes) > 250
        and max_values[0] < min_values[1]
        and max_values[1] < min_values[2]
    )


@pytest.mark.parametrize(
    "query",
    [
        "adaptive_zones",
        "count_by_zone",
        "emerging_patterns",
        "gi_star_all_cells",
        "hot_cells_fine",
        "hot_cells_grid_sweep",
        "hottest_window",
        "score_agreement",
        "space_time_scan",
        "sql_hot_cells",
        "sql_hot_zones",
        "top_cells",
        "zone_coverage",
        "zone_density",
        "zone_flows",
        "zone_week_profile",
    ],
)
def test_plan_scans_trips_once_without_nested_loops_or_python_udfs(
    spark, sample_dir, query
):
    plan = get_executed_operators(QUERIES[query](spark, sample_dir))
    scans = re.findall(r"FileScan parquet \[([^]]*pickup_point[^]]*)]", plan)
    assert len(scans) == 1 and "remark" not in scans[0]
    assert not re.search("NestedLoop|Cartesian|EvalPython", plan)


@pytest.mark.parametrize("query", ["join_zone_points", "trip_smallest_zone"])
def test_join_with_small_zone_table_does_not_shuffle_trips(spark, sample_dir, query):
    plan = get_executed_operators(QUERIES[query](spark, sample_dir))
    assert "Exchange hashpartitioning" not in plan[: plan.index("FileScan")]


def test_text_is_parsed_once(spark, sample_dir):
    assert (
        get_executed_operators(QUERIES["count_by_cell"](spark, sample_dir)).count(
            "RLIKE"
        )
        == 2
    )


def test_study_area_filter_is_pushed_down_to_typed_parquet(spark, tmp_path):
    points = create_local_df(
        spark, [(-73.985, 40.755), (0.0, 0.0)], "lon double, lat double"
    )
    points.write.parquet(str(tmp_path), mode="overwrite")
    plan = get_executed_operators(
        bin_and_filter_points(spark.read.parquet(str(tmp_path)), CITY_GRID)
    )
    assert re.search(r"PushedFilters: [^]]*GreaterThanOrEqual\(lon", plan)


@pytest.mark.parametrize(
    "query", ["rank_cells", "close_pickup_pairs", "trip_smallest_zone"]
)
def test_result_is_recoverable_after_losing_shuffle_output_and_cache(
    spark, awkward_dir, as_if_large, query
):
    result = QUERIES[query](spark, awkward_dir)
    expected = to_tuples(result.collect())
    tracker = spark._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker()
    tracker.removeOutputsOnExecutor(spark.conf.get("spark.executor.id"))
    for cached_rdd in list(spark._jsc.getPersistentRDDs().values()):
        cached_rdd.unpersist(True)
    assert_same_rows(result.collect(), expected)


def test_kernels_run_on_workers_without_the_package_installed():
    worker_script = """
import pickle, sys
import pyarrow as pa
sys.modules["gridheat"] = None
print(pickle.load(sys.stdin.buffer)(pa.table({"a": [3], "b": [2]}))["label"].to_pylist())
"""
    result = subprocess.run(
        [sys.executable, "-c", worker_script],
        input=cloudpickle.dumps(label_components),
        capture_output=True,
    )
    assert result.stdout.strip() == b"[2, 2]", result.stderr.decode()
