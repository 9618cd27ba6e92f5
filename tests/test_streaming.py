"""Test streaming jobs with restarts, late records and duplicate deliveries. All trips are synthetic."""

import shutil
from datetime import date, datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from gridheat.jobs.ingest import read_quarantine
from gridheat.operators.skew import measure_bytes
from gridheat.plans.inputs import load_zones
from gridheat.sources.folders import list_names, get_checkpoint_folder
from gridheat.sources.store import RETAINED_VERSIONS, list_stale_folders
from gridheat.sources.tables import read_table
from gridheat.streaming.alerts import AlertStream
from gridheat.streaming.cells import CellCountStream, HotCellStream
from gridheat.streaming.feeds import replay_trips, read_trip_line_stream, watch_trips
from gridheat.streaming.ingest import IngestStream
from gridheat.streaming.spells import SessionStream
from gridheat.streaming.zones import HotZoneStream, ZoneWindowStream
from tests import awkward_data
from tests.support import (
    arrow_table,
    assert_same_rows,
    get_expected_result,
    fail_before_commit,
    to_tuples,
)

POINT, PLACE = "(-73.985,40.755)", (-7399, 4075)
# (job class, reference query it must match, number of table commits per micro-batch)
STREAMING_JOBS = [
    (CellCountStream, "stream_cell_counts", 2),
    (HotCellStream, "stream_hot_cells", 2),
    (SessionStream, "stream_cell_spells", 1),
    (AlertStream, "stream_cell_alerts", 2),
    (HotZoneStream, "stream_hot_zones", 1),
    (ZoneWindowStream, "stream_zone_windows", 1),
]


class StreamInputDirectory:
    """A streaming source directory that tests write trip files to."""

    def __init__(self, spark, input_dir):
        input_dir.mkdir()
        self._folder = input_dir
        self.feed = watch_trips(spark, str(input_dir))

    def deliver(self, trips):
        pq.write_table(
            arrow_table("trips", trips),
            self._folder / f"{len(list(self._folder.iterdir()))}.parquet",
        )


@pytest.fixture
def inbox(spark, tmp_path):
    return StreamInputDirectory(spark, tmp_path / "inbox")


def make_trip(trip_id, pickup_time, received_at=None):
    received_at = received_at or pickup_time + timedelta(minutes=5)
    return {
        "trip_id": trip_id,
        "received_at": received_at,
        "pickup_time": str(pickup_time),
        "pickup_point": POINT,
    }


def remove_last_checkpoint_commit(job_dir):
    """Simulate a crash after the last micro-batch was applied but before its checkpoint commit."""
    commits_dir = job_dir / "checkpoint" / "commits"
    last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
    for file in [
        commits_dir / str(last_batch_id),
        *commits_dir.glob(f".{last_batch_id}.crc"),
    ]:
        file.unlink()


@pytest.mark.parametrize("kind, query, commits", STREAMING_JOBS)
def test_exactly_once_after_failure_at_any_commit(
    spark, awkward_dir, inbox, tmp_path, kind, query, commits
):
    def create_job():
        needs_zones = kind in (HotZoneStream, ZoneWindowStream)
        return kind(
            load_zones(spark, awkward_dir) if needs_zones else spark,
            str(tmp_path / "job"),
        )

    trips = sorted(
        awkward_data.make_tables()["trips"],
        key=lambda trip: (trip["received_at"], trip["trip_id"]),
    )
    assert create_job().result().collect() == []
    inbox.deliver(trips[:700])
    create_job().catch_up(inbox.feed)
    assert create_job().result().count() > 0

    inbox.deliver(trips[700:])
    for commit_number in range(1, commits + 1):
        with fail_before_commit(commit_number), pytest.raises(
            StreamingQueryException, match="Stopped"
        ):
            create_job().catch_up(inbox.feed)
    create_job().catch_up(inbox.feed)
    remove_last_checkpoint_commit(tmp_path / "job")
    create_job().catch_up(inbox.feed)
    assert_same_rows(create_job().result(), get_expected_result(awkward_dir, query))


def test_running_job_deduplicates_redelivered_trips(spark, inbox, tmp_path):
    noon = datetime(2010, 5, 1, 12)
    future_time = datetime(2071, 1, 1)
    job = CellCountStream(spark, str(tmp_path / "job"))
    inbox.deliver([make_trip(1, noon), make_trip(-1, future_time)])
    inbox.deliver([make_trip(1, noon), make_trip(65, noon), make_trip(-1, future_time)])
    query = job.start(
        watch_trips(spark, str(tmp_path / "inbox"), maxFilesPerTrigger="1")
    )
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(
        job.result(), [(*PLACE, noon.date(), 2), (*PLACE, future_time.date(), 1)]
    )


def test_job_fails_when_checkpoint_is_replaced(spark, inbox, tmp_path):
    job = CellCountStream(spark, str(tmp_path / "job"))
    inbox.deliver([make_trip(1, datetime(2010, 5, 1))])
    job.catch_up(inbox.feed)
    shutil.rmtree(tmp_path / "job" / "checkpoint")
    inbox.deliver([make_trip(2, datetime(2010, 5, 1))])
    with pytest.raises(StreamingQueryException, match="was replaced"):
        job.catch_up(inbox.feed)


def test_alert_stream_fails_on_out_of_order_trips(spark, inbox, tmp_path):
    job = AlertStream(spark, str(tmp_path / "job"))
    inbox.deliver(
        [make_trip(1, datetime(2010, 5, 1)), make_trip(3, datetime(2010, 5, 3))]
    )
    job.catch_up(inbox.feed)
    inbox.deliver(
        [make_trip(2, datetime(2010, 5, 3)), make_trip(4, datetime(2010, 5, 4))]
    )
    with pytest.raises(StreamingQueryException, match="Trip 2 .* is out of order"):
        job.catch_up(inbox.feed)


def test_replay_in_twenty_batches_counts_all_trips_and_cleans_up_old_files(
    spark, awkward_dir, tmp_path
):
    trips_df = read_table(spark, awkward_dir, "trips")
    job = CellCountStream(spark, str(tmp_path))
    fixed_pickup_exprs = (
        "'2010-05-01 12:00:00' AS pickup_time",
        f"'{POINT}' AS pickup_point",
    )
    trips_df = trips_df.selectExpr("trip_id", "received_at", *fixed_pickup_exprs)
    get_checkpoint_folder(spark)
    initial_checkpoints = list_names(spark, spark.sparkContext.getCheckpointDir())
    replay_trips(trips_df, job, delivery_bytes=measure_bytes(trips_df) // 20 + 1)

    assert len(list(tmp_path.glob("checkpoint/commits/[0-9]*"))) == 20
    assert to_tuples(job.result()) == [
        (*PLACE, date(2010, 5, 1), trips_df.distinct().count())
    ]
    for table_dir in (tmp_path / "counts", tmp_path / "seen"):
        assert len(list(table_dir.glob("manifests/*.json"))) == RETAINED_VERSIONS
        assert len(list_stale_folders(spark, str(table_dir))) == RETAINED_VERSIONS - 1
    assert (
        list_names(spark, spark.sparkContext.getCheckpointDir()) == initial_checkpoints
    )
    with pytest.raises(RuntimeError, match="follows 19"):
        job.apply(job.prepare(trips_df), 0)


def test_late_trip_merges_sessions_across_year_boundary(spark, inbox, tmp_path):
    def time_at(minutes):
        return datetime(2011, 1, 1) + timedelta(minutes=minutes)

    job = SessionStream(spark, str(tmp_path / "job"))
    inbox.deliver(
        [
            make_trip(minutes, time_at(minutes))
            for minutes in (-100, -70, -40, 20, 50, 80, 111)
        ]
    )
    job.catch_up(inbox.feed)
    assert_same_rows(
        job.result(),
        [
            (*PLACE, time_at(-100), time_at(-40), 3),
            (*PLACE, time_at(20), time_at(80), 3),
        ],
    )
    inbox.deliver([make_trip(-10, time_at(-10))])
    job.catch_up(inbox.feed)
    assert to_tuples(job.result()) == [(*PLACE, time_at(-100), time_at(80), 7)]


def test_alert_uses_point_in_time_baseline_and_fires_once(spark, inbox, tmp_path):
    def make_trips(ids, month_day):
        return [
            make_trip(
                n,
                datetime(2010, *month_day, 20),
                datetime(2010, 5, 1) + timedelta(minutes=n),
            )
            for n in ids
        ]

    job = AlertStream(spark, str(tmp_path / "job"))
    inbox.deliver(make_trips(range(3), (3, 26)) + make_trips(range(3, 8), (4, 2)))
    job.catch_up(inbox.feed)
    assert job.result().collect() == []
    inbox.deliver(make_trips([7, 8, 10], (4, 2)) + make_trips([9], (3, 26)))
    job.catch_up(inbox.feed)
    inbox.deliver(make_trips(range(11, 30), (4, 2)))
    job.catch_up(inbox.feed)
    assert to_tuples(job.result().drop("received_at")) == [
        (*PLACE, date(2010, 4, 2), 8, 6, 3)
    ]


def test_late_and_future_dated_trips_are_quarantined(
    spark, awkward_dir, inbox, tmp_path
):
    pickup_time = datetime(2010, 3, 14, 6)
    delays = [
        timedelta(0),
        timedelta(hours=6),
        timedelta(hours=6, milliseconds=1),
        timedelta(milliseconds=-1),
    ]
    global_zone_df = load_zones(spark, awkward_dir).filter(
        "rectangle = '-180,-90,180,90'"
    )
    job = ZoneWindowStream(global_zone_df, str(tmp_path / "job"))
    inbox.deliver(
        [
            make_trip(index, pickup_time, pickup_time + delay)
            for index, delay in enumerate(delays)
        ]
    )
    job.catch_up(inbox.feed)
    assert_same_rows(job.set_aside().select("trip_id"), [(2,), (3,)])
    assert_same_rows(
        job.result().drop("zone_id"),
        [(pickup_time - timedelta(hours=h), 2) for h in (0, 6, 12, 18)],
    )


def test_ingest_stream_loads_each_line_exactly_once(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    lines_df = read_trip_line_stream(spark, str(tmp_path / "inbox"))
    job = IngestStream(spark, str(tmp_path / "job"))
    line = "a;2009-01-15 13:05:00;b;c;d;(1,2)\n"
    for name, text in [("one.csv", line * 2), ("two b.csv", line + "cut;short\n")]:
        (tmp_path / "inbox" / name).write_text(text)
        job.catch_up(lines_df)
    remove_last_checkpoint_commit(tmp_path / "job")
    job.catch_up(lines_df)
    counts_df = job.result().select("source_file", "status", "n_lines")
    assert_same_rows(
        counts_df,
        [("one.csv", "ok", 2), ("two b.csv", "ok", 1), ("two b.csv", "short_line", 1)],
    )
    assert to_tuples(read_quarantine(spark, job.output)) == [
        ("two b.csv", "short_line", "cut;short")
    ]
