"""Test stored tables for idempotent reruns, failure recovery and updates that rewrite only affected data."""

import shutil
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from gridheat.jobs import ingest
from gridheat.jobs.incremental import DailyCube, RestatedTrips
from gridheat.sources.delimited import read_trip_lines
from gridheat.sources.folders import (
    list_names,
    write_text_atomically,
    get_checkpoint_folder,
    temporary_folder,
)
from gridheat.sources.store import RETAINED_VERSIONS, StoredTable, list_stale_folders
from gridheat.sources.tables import SCHEMAS, create_local_df, read_table
from tests.support import (
    Stopped,
    assert_same_rows,
    get_expected_result,
    fail_before_commit,
    to_tuples,
)


def test_update_preserves_other_partitions_and_existing_snapshots(spark, tmp_path):
    schema = "key string, value int"
    table = StoredTable(spark, str(tmp_path), schema, F.col("key"))
    table.replace(
        create_local_df(spark, [("a", 1), ("b/c", 2), ("d", 3)], schema),
        step=1,
        owner="me",
    )
    snapshot_df = table.read()
    table.replace(create_local_df(spark, [("a", 4)], schema), ["d"], step=2)

    assert_same_rows(snapshot_df, [("a", 1), ("b/c", 2), ("d", 3)])
    assert table.progress() == {"step": 2, "owner": "me"}
    stale_folders = list_stale_folders(spark, str(tmp_path))
    assert sorted(Path(folder).name for folder in stale_folders) == ["part=a", "part=d"]
    for folder in stale_folders:
        shutil.rmtree(folder)
    assert_same_rows(table.read(), [("a", 4), ("b/c", 2)])
    assert_same_rows(table.read(["b/c", "missing"]), [("b/c", 2)])


def test_cube_counts_each_file_once_across_failures_and_overlapping_loads(
    spark, awkward_dir, tmp_path
):
    trips = read_table(spark, awkward_dir, "trips")
    cube = DailyCube(spark, str(tmp_path))
    assert cube.load(trips.filter("source_file = 'march.csv'")) == ["march.csv"]
    committed_rows = to_tuples(cube.read())
    with fail_before_commit(1), pytest.raises(Stopped):
        cube.load(trips)
    assert_same_rows(cube.read(), committed_rows)

    restarted_cube = DailyCube(spark, str(tmp_path))
    assert "march.csv" not in restarted_cube.load(trips)
    assert restarted_cube.load(trips) == []
    assert_same_rows(
        restarted_cube.read(),
        get_expected_result(awkward_dir, "cube_incremental_merge"),
    )


def test_corrections_are_idempotent_and_order_independent(
    spark, awkward_dir, tmp_path, both_sizes
):
    corrections = read_table(spark, awkward_dir, "trip_corrections")
    table = RestatedTrips(spark, str(tmp_path), run_bits=8, partitions=4)
    table.apply_corrections(corrections.filter("correction_id >= 60"))
    table.load_trips(read_table(spark, awkward_dir, "trips"))
    with fail_before_commit(2), pytest.raises(Stopped):
        table.compact()
    table.compact()
    table.apply_corrections(corrections.filter("correction_id < 80"))
    assert_same_rows(
        table.read(), get_expected_result(awkward_dir, "apply_trip_corrections")
    )


def test_correction_writes_one_row_and_stale_amendment_does_not_restore_voided_trip(
    spark, awkward_dir, tmp_path
):
    def apply_correction(correction_id, kind):
        correction = (correction_id, trip_id, None, kind, "t", "p")
        table.apply_corrections(
            create_local_df(spark, [correction], SCHEMAS["trip_corrections"])
        )

    table = RestatedTrips(spark, str(tmp_path))
    table.load_trips(read_table(spark, awkward_dir, "trips"))
    trip_id = table.read().first().trip_id
    initial_files = set(tmp_path.rglob("*.parquet"))
    apply_correction(2, "void")
    assert (
        sum(
            pq.read_metadata(file).num_rows
            for file in initial_files ^ set(tmp_path.rglob("*.parquet"))
        )
        == 1
    )
    table.compact()
    apply_correction(1, "amend")
    assert table.read().filter(F.col("trip_id") == trip_id).collect() == []


def test_writer_expires_only_its_own_versions(spark, tmp_path):
    def write(table, value):
        table.replace(create_local_df(spark, [("a", value)], "key string, value int"))

    first_writer, second_writer = (
        StoredTable(spark, str(tmp_path), "key string, value int", F.col("key"))
        for _ in range(2)
    )
    write(first_writer, 0)
    snapshot_df = first_writer.read()
    for value in range(1, 7):
        write(second_writer, value)
    assert to_tuples(snapshot_df) == [("a", 0)] and to_tuples(first_writer.read()) == [
        ("a", 6)
    ]
    assert (
        len(list(tmp_path.glob("data/*")))
        == len(list(tmp_path.glob("manifests/*.json")))
        == 1 + RETAINED_VERSIONS
    )


def test_ingest_quarantines_raw_lines_and_is_idempotent(spark, tmp_path):
    # The input lines are synthetic test data.
    (tmp_path / "feed 1+2.csv").write_text(
        'a;2009-01-15 13:05:00;b;c;d;(1,2)\n\n "cut";short \n'
    )
    output_path = str(tmp_path / "out")
    for _ in range(2):
        ingest.ingest_lines(read_trip_lines(spark, f"{tmp_path}/*.csv"), output_path)
    assert to_tuples(
        ingest.read_ingested_pickups(spark, output_path).drop("pickup_ts")
    ) == [("feed 1+2.csv", 1.0, 2.0)]
    assert to_tuples(ingest.read_quarantine(spark, output_path)) == [
        ("feed 1+2.csv", "short_line", ' "cut";short ')
    ]


def test_pickup_store_overwrites_on_rebuild_and_prunes_month_partitions(
    spark, awkward_dir, tmp_path
):
    trips = read_table(spark, awkward_dir, "trips")
    ingest.build_pickup_store(
        trips.withColumn("pickup_time", F.lit("1999-01-01 00:00:00")), str(tmp_path)
    )
    ingest.build_pickup_store(trips, str(tmp_path))
    stored_pickups = ingest.read_pickup_store(spark, str(tmp_path))
    assert_same_rows(
        ingest.describe_pickup_store(stored_pickups),
        get_expected_result(awkward_dir, "pickup_store"),
    )

    for file in tmp_path.glob("month_start=2011-*/*.parquet"):
        file.write_text("not Parquet, so reading this month would fail")
    assert stored_pickups.filter("month_start = DATE '2010-03-01'").count() > 0


def test_temporary_folder_is_cleaned_up_and_atomic_write_does_not_overwrite(spark):
    with temporary_folder(spark, "test") as folder:
        write_text_atomically(spark, f"{folder}/note", "first")
        assert folder.startswith(get_checkpoint_folder(spark)) and list_names(
            spark, folder
        ) == ["note"]
        with pytest.raises(FileExistsError):
            write_text_atomically(spark, f"{folder}/note", "second")
    assert list_names(spark, folder) == []


def test_cluster_requires_explicit_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(cluster_session)
