"""Run a table of analysis requests against the archive, resolving input files by name."""

import re
from collections.abc import Callable, Sequence
from itertools import groupby

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from gridheat.jobs.batch import TaskStatus, Task, run_tasks
from gridheat.sources.delimited import (
    with_line_numbers,
    write_trip_files,
    write_zone_files,
)
from gridheat.sources.folders import list_partition_folders, temporary_folder
from gridheat.sources.tables import create_local_df


def run_requests(
    requests: DataFrame, trips: DataFrame, zones: DataFrame, output_path: str
) -> DataFrame:
    """Run the tasks of each `batch_name` in `task_id` order, skipping malformed rows.

    A request's `params` reference a `source_file` in `trips` and, for a zone task, a `zone_file` in `zones`.
    Reports are written to `<output_path>/<n>/<batch_name><task_index>`. Path-unsafe characters in the name are
    replaced with dashes, and `n` is the batch's index in name order, which prevents folder collisions.

    Returns one row per output line: `batch_name`, `task_index`, the line number `pos`, the task's
    `status` and the `line`. A task with no output has a single row with `pos` 0.
    """
    spark = requests.sparkSession
    # Safe to collect: each request launches its own Spark job, so this is a task list rather than bulk data.
    request_rows = sorted(
        requests.collect(), key=lambda request: (request.batch_name, request.task_id)
    )
    results = []
    with temporary_folder(spark, "export") as export_dir:
        path_lookups = [
            _export_files(
                trips,
                "source_file",
                write_trip_files,
                _get_referenced_files(request_rows, 0),
                f"{export_dir}/trips",
            ),
            _export_files(
                zones,
                "zone_file",
                write_zone_files,
                _get_referenced_files(request_rows, 1),
                f"{export_dir}/zones",
            ),
        ]
        for batch_index, (name, batch_rows) in enumerate(
            groupby(request_rows, key=lambda request: request.batch_name)
        ):
            tasks = [_request_to_task(request, path_lookups) for request in batch_rows]
            prefix = f"{output_path}/{batch_index}/{re.sub('[^A-Za-z0-9]', '-', name)}"
            for task_index, result in enumerate(
                run_tasks(spark, prefix, tasks, "skip")
            ):
                folder = (
                    result.output.removeprefix(output_path)
                    if result.status is TaskStatus.DONE
                    else None
                )
                results.append((name, task_index, result.status.value, folder))

    statuses = create_local_df(
        spark,
        results,
        "batch_name string, task_index int, status string, folder string",
    )
    lines = spark.read.text([output_path + folder for *_, folder in results if folder])
    folder_col = F.regexp_extract("_metadata.file_path", "(/[^/]+/[^/]+)/[^/]+$", 1)
    report = statuses.join(
        with_line_numbers(lines.withColumn("folder", folder_col)), "folder", "left"
    )
    return report.selectExpr(
        "batch_name", "task_index", "coalesce(pos, 0) AS pos", "status", "value AS line"
    )


def _get_referenced_files(requests: Sequence[Row], param_index: int) -> list[str]:
    """Return the sorted, distinct file names at `param_index` in the requests' `params`."""
    names = {
        request.params[param_index]
        for request in requests
        if len(request.params or []) > param_index
    }
    return sorted(names - {None})


def _export_files(
    df: DataFrame, file_column: str, write_fn: Callable, names: list[str], path: str
) -> dict[str, str]:
    """Export the named files from `df` in one pass and return a name-to-path mapping of the non-empty ones."""
    write_fn(df.filter(F.col(file_column).isin(names)), path, folder_by=[file_column])
    folders = list_partition_folders(df.sparkSession, path, file_column)
    return {name: f"{path}/{folder}" for name, folder in folders.items()}


def _request_to_task(request: Row, path_lookups: Sequence[dict[str, str]]) -> Task:
    """Convert a request to a task, resolving file names to paths. Missing files resolve to None."""
    if request.params is None:
        return Task(request.task_name, None)
    paths = [
        path_lookups[i].get(name) if i < len(path_lookups) else None
        for i, name in enumerate(request.params)
    ]
    return Task(request.task_name, paths)
