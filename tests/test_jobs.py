"""Test file-based analysis jobs, task batches, the CLI and backfills. All trip data is synthetic."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from gridheat import (
    Task,
    analyse_cells,
    analyse_zones,
    read_trip_files,
    run_hot_cells,
    run_hot_zones,
    run_tasks,
)
from gridheat.__main__ import main, parse_tasks
from gridheat.jobs.backfill import create_cell_backfill, create_zone_backfill
from gridheat.plans.inputs import load_zones
from gridheat.plans.stages import scan_zones
from gridheat.sources.delimited import (
    TRIP_FIELDS,
    TRIP_FILE_SCHEMA,
    with_line_numbers,
    write_trip_files,
)
from gridheat.sources.tables import create_local_df, read_table, list_source_files
from tests.support import (
    Stopped,
    assert_same_rows,
    get_expected_result,
    fail_before_commit,
    to_tuples,
    write_input_tables,
)

TRIP_LINES = [
    "a;2009-01-15 13:05:00;b;c;d;(-73.985,40.755)",
    "a;2009-02-15 12:05:00;b;c;d;(-73.985,40.755)" + ";wide" * 20,
    '"a;b";2009-01-31 00:00:00;b;c;d;-74.495,40.505;x',
]
ZONE_LINES = [
    "-74.5,40.5,-73.7,40.9\tthe city",
    "-73.99,40.75,-73.97,40.77",
    "-73.99,40.75,-73.97,40.77",
    "0,0,1,1",
]
EXPECTED_ZONE_REPORT = ['"-73.99,40.75,-73.97,40.77",4', '"-74.5,40.5,-73.7,40.9",3']
EXPECTED_CELL_REPORT = ["-7399,4075,15", "-7450,4050,31"]


def write_lines(path, lines):
    path.write_text("".join(f"{line}\n" for line in lines))
    return str(path)


def read_report_lines(output_dir):
    (part_file,) = Path(output_dir).glob("part-*")
    return part_file.read_text().splitlines()


@pytest.fixture
def trips(tmp_path):
    return write_lines(tmp_path / "my analysis trips.csv", TRIP_LINES)


@pytest.fixture
def zones(tmp_path):
    return write_lines(tmp_path / "zones.tsv", ZONE_LINES)


def test_jobs_overwrite_output_with_single_sorted_file(spark, trips, zones, tmp_path):
    output = str(tmp_path / "out")
    run_hot_zones(spark, trips, zones, output)
    assert read_report_lines(output) == EXPECTED_ZONE_REPORT
    run_hot_cells(spark, trips, output)
    assert read_report_lines(output) == EXPECTED_CELL_REPORT
    run_hot_cells(spark, trips, output, count=1, with_score=True)
    assert read_report_lines(output)[0].startswith("-7399,4075,15,55.")


def test_jobs_fail_on_malformed_values_except_in_skip_mode(
    spark, trips, zones, tmp_path
):
    output = str(tmp_path / "out")
    bad_trips = write_lines(
        tmp_path / "bad.csv", [*TRIP_LINES, "a;some day;b;c;d;(0,2)"]
    )
    bad_zones = write_lines(tmp_path / "bad.tsv", [*ZONE_LINES, "to be drawn"])
    with pytest.raises(Exception, match="Malformed pickup_time: 'some day'"):
        run_hot_cells(spark, bad_trips, output)
    with pytest.raises(Exception, match="Malformed rectangle: 'to be drawn'"):
        run_hot_zones(spark, trips, bad_zones, output)
    with pytest.raises(Exception, match="Malformed pickup_point: 'no fix'"):
        run_hot_zones(
            spark,
            write_lines(tmp_path / "lost.csv", ["a;;b;c;d;no fix"]),
            zones,
            output,
        )
    with pytest.raises(Exception, match="Malformed rectangle"):
        run_hot_zones(
            spark,
            trips,
            write_lines(tmp_path / "blank.tsv", [*ZONE_LINES, "\t"]),
            output,
        )
    run_hot_zones(spark, bad_trips, bad_zones, output, "skip")
    assert read_report_lines(output) == EXPECTED_ZONE_REPORT


def test_trip_files_round_trip_special_characters(spark, tmp_path):
    texts = [
        ' a "b"; c ',
        "#hash",
        "back\\",
        '"',
        "乗り場",
        None,
        "two\nlines\r",
        "two␊lines",
        "␛n ␛e ␛",
    ]
    write_trip_files(
        create_local_df(
            spark, [[text] * len(TRIP_FIELDS) for text in texts], TRIP_FILE_SCHEMA
        ),
        str(tmp_path),
    )
    assert_same_rows(
        read_trip_files(spark, str(tmp_path)),
        [[text] * len(TRIP_FIELDS) for text in texts],
    )


def test_scan_zones_preserves_all_rows_including_empty(spark, tmp_path):
    fields = [
        (None, None),
        (None, "caption only"),
        (" ", None),
        ("0,0,2,2,a\nb", "a\tb"),
        ('"', None),
        ("#1", None),
    ]
    rows = [
        {"zone_id": zone_id, "rectangle": text, "caption": caption}
        for zone_id, (text, caption) in enumerate(fields)
    ]
    assert_same_rows(
        scan_zones(spark, write_input_tables(tmp_path, zones=rows)),
        [(text,) for text, _ in fields],
    )


def test_analyses_return_full_sorted_results(spark, trips, zones):
    assert [
        f'"{text}",{count}'
        for text, count in analyse_zones(spark, trips, zones).collect()
    ] == EXPECTED_ZONE_REPORT
    assert [
        ",".join(map(str, cell)) for cell in analyse_cells(spark, trips).collect()
    ] == EXPECTED_CELL_REPORT


def test_reads_input_recursively_and_ignores_hidden_files(spark, zones, tmp_path):
    for subdir in (
        "archive/2009",
        "archive/late 50%/x=1",
        "archive/_drafts",
        "unread/_drafts",
    ):
        (tmp_path / subdir).mkdir(parents=True)
    for name, line in zip(
        ["top.csv", "2009/01.csv", "late 50%/x=1/a+b.csv", "_drafts/1.csv"],
        TRIP_LINES * 2,
    ):
        write_lines(tmp_path / "archive" / name, [line])
    archive_dir = str(tmp_path / "archive")
    assert (
        main(
            [
                f"{tmp_path}/out",
                "hotzoneanalysis",
                archive_dir,
                zones,
                "hotcellanalysis",
                archive_dir,
            ]
        )
        == 0
    )
    assert (
        read_report_lines(tmp_path / "out0"),
        read_report_lines(tmp_path / "out1"),
    ) == (EXPECTED_ZONE_REPORT, EXPECTED_CELL_REPORT)

    write_lines(tmp_path / "unread/_drafts/1.csv", TRIP_LINES)
    write_lines(tmp_path / "unread/empty.csv", [])
    tasks = [
        Task("hotcellanalysis", [f"{tmp_path}/{subdir}"])
        for subdir in ("archive/late 50%", "unread")
    ]
    assert [
        result.status for result in run_tasks(spark, f"{tmp_path}/more", tasks)
    ] == ["done", "no_input"]


def test_line_numbers_are_correct_across_file_splits(spark, tmp_path):
    path = write_lines(tmp_path / "numbers.txt", range(1, 2001))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        assert_same_rows(
            with_line_numbers(spark.read.text(path)),
            [(n, str(n)) for n in range(1, 2001)],
        )
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


@pytest.mark.parametrize(
    "task, status",
    [
        (Task("hotroadanalysis", ["x"]), "bad_name"),
        (Task(None, None), "bad_name"),
        (Task("hotzoneanalysis", ["x"]), "bad_params"),
        (Task("hotcellanalysis", ["/no/such/*.csv"]), "no_input"),
    ],
)
def test_invalid_task_aborts_batch(spark, trips, tmp_path, task, status):
    results = run_tasks(
        spark, f"{tmp_path}/out", [task, Task("hotcellanalysis", [trips])]
    )
    assert [result.status for result in results] == [status, "not_run"]
    assert not list(tmp_path.glob("out*"))


def test_cli_writes_numbered_output_directories(spark, trips, zones, tmp_path, capsys):
    task_args = [
        "HotZoneAnalysis",
        trips,
        zones,
        "hotcellanalysis",
        f"{tmp_path}/my*.csv",
    ]
    assert main([f"{tmp_path}/out", *task_args]) == 0
    assert main([f"{tmp_path}/out", *task_args, "hotroadanalysis", trips]) == 1
    assert (
        read_report_lines(tmp_path / "out0"),
        read_report_lines(tmp_path / "out1"),
    ) == (EXPECTED_ZONE_REPORT, EXPECTED_CELL_REPORT)
    assert (
        capsys.readouterr().out.splitlines()[-1]
        == f"{tmp_path}/out2\thotroadanalysis\tbad_name"
    )


def test_cli_reports_or_skips_malformed_values(spark, tmp_path, capsys):
    args = [
        f"{tmp_path}/out",
        "hotcellanalysis",
        write_lines(tmp_path / "bad.csv", [*TRIP_LINES, "a;soon;b;c;d;1,2"]),
    ]
    assert main(args) == 1
    assert (
        capsys.readouterr()
        .err.splitlines()[-1]
        .startswith("Malformed pickup_time: 'soon'. Use --skip-malformed")
    )
    assert main([*args, "--skip-malformed"]) == 0
    assert read_report_lines(tmp_path / "out0") == EXPECTED_CELL_REPORT


def test_path_containing_analysis_is_not_parsed_as_task_name():
    assert parse_tasks(["hotcellanalysis", "data/analysis"]) == [
        Task("hotcellanalysis", ("data/analysis",))
    ]


def test_resumed_backfill_processes_only_uncommitted_files(spark, sample_dir, tmp_path):
    trips_df = read_table(spark, sample_dir, "trips")
    backfill = create_cell_backfill(spark, str(tmp_path))
    source_files = list_source_files(trips_df)
    with fail_before_commit(4), pytest.raises(Stopped):
        backfill.run(trips_df)
    committed_files = {
        file
        for name in source_files[:24]
        for file in tmp_path.glob(f"source_file={name}/part-*")
    }

    assert len(source_files) == 48 and backfill.run(trips_df) == source_files[24:]
    assert backfill.run(trips_df) == []
    assert len(committed_files) == 24 and committed_files < set(
        tmp_path.glob("source_file=*/part-*")
    )
    assert_same_rows(
        backfill.read(), get_expected_result(sample_dir, "hot_cells_monthly")
    )


def test_reprocessing_file_overwrites_only_its_partition(spark, awkward_dir, tmp_path):
    trips_df = read_table(spark, awkward_dir, "trips")
    backfill = create_zone_backfill(load_zones(spark, awkward_dir), str(tmp_path))
    backfill.run(trips_df)
    original_rows = to_tuples(backfill.read())
    part_files = set(tmp_path.glob("source_file=*/part-*"))

    assert backfill.run(trips_df, redo=["march.csv"]) == ["march.csv"]
    assert {file.parent.name for file in part_files if not file.exists()} == {
        "source_file=march.csv"
    }
    assert_same_rows(backfill.read(), original_rows)

    backfill.run(
        trips_df.withColumn("pickup_point", F.lit("no fix")), redo=["april 50%=x.csv"]
    )
    assert_same_rows(
        backfill.read(), [row for row in original_rows if row[0] != "april 50%=x.csv"]
    )
