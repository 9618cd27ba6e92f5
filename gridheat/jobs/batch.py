"""Run a list of analyses in one Spark session, writing each to its own numbered output."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from enum import StrEnum, auto

from pyspark.sql import SparkSession

from gridheat.jobs.analyses import run_hot_cells, run_hot_zones
from gridheat.operators.parsing import OnMalformed
from gridheat.sources.folders import has_data_files


@dataclass(frozen=True)
class Analysis:
    """A runnable job and the input file types it expects, in argument order."""

    run: Callable[..., None]
    inputs: tuple[str, ...]


# Registry of analyses, keyed by user-facing task name.
ANALYSES = {
    "hotzoneanalysis": Analysis(run_hot_zones, ("trips", "zones")),
    "hotcellanalysis": Analysis(run_hot_cells, ("trips",)),
}


@dataclass(frozen=True)
class Task:
    """A request to run an analysis, given by its case-insensitive name and input paths."""

    name: str | None
    paths: Sequence[str | None] | None

    @property
    def analysis(self) -> Analysis | None:
        """The analysis registered under `name`, or None if the name is unknown."""
        return (
            ANALYSES.get(self.name.lower())
            if self.name and self.name.isascii()
            else None
        )


class TaskStatus(StrEnum):
    """Task outcome: succeeded, unknown name, wrong path count, missing or empty input, or skipped after a failure."""

    DONE = auto()
    BAD_NAME = auto()
    BAD_PARAMS = auto()
    NO_INPUT = auto()
    NOT_RUN = auto()


@dataclass(frozen=True)
class TaskResult:
    """The result of a task. `output` is written only if the status is `DONE`."""

    task: Task
    status: TaskStatus
    output: str


def run_tasks(
    spark: SparkSession,
    output_prefix: str,
    tasks: Sequence[Task],
    on_malformed: OnMalformed = "fail",
) -> list[TaskResult]:
    """Run tasks in order; the task at index `i` overwrites the folder `<output_prefix><i>`.

    The first validation failure stops the batch: earlier outputs are kept and later tasks are skipped.
    """
    results: list[TaskResult] = []
    for index, task in enumerate(tasks):
        output = f"{output_prefix}{index}"
        aborted = results and results[-1].status is not TaskStatus.DONE
        error_status = TaskStatus.NOT_RUN if aborted else _validate_task(spark, task)
        if error_status is None:
            task.analysis.run(spark, *task.paths, output, on_malformed)
        results.append(TaskResult(task, error_status or TaskStatus.DONE, output))
    return results


def _validate_task(spark: SparkSession, task: Task) -> TaskStatus | None:
    if task.analysis is None:
        return TaskStatus.BAD_NAME
    if task.paths is None or len(task.paths) != len(task.analysis.inputs):
        return TaskStatus.BAD_PARAMS
    if not all(path and has_data_files(spark, path) for path in task.paths):
        return TaskStatus.NO_INPUT
    return None
