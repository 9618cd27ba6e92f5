"""Count pickups per zone and find the hottest space-time cells in trip files.

Each task is a name followed by its input paths:

  hotzoneanalysis TRIP_FILES ZONE_FILES
  hotcellanalysis TRIP_FILES

Tasks run in the order given. The first writes to <output_prefix>0, the second to <output_prefix>1, and
so on. A path may be a file, a folder or a glob pattern.
"""

import argparse
import re
import sys
from collections.abc import Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

from gridheat.jobs.batch import TaskStatus, Task, run_tasks

_TASK_NAME = re.compile("[a-z]+analysis", re.IGNORECASE)
_MALFORMED_VALUE = re.compile(r"Malformed \w+: '.*'")


def parse_tasks(tokens: Sequence[str]) -> list[Task]:
    """Split CLI tokens into tasks, starting at the first token and at each one matching the task name pattern."""
    starts = [
        index
        for index, token in enumerate(tokens)
        if index == 0 or _TASK_NAME.fullmatch(token)
    ]
    return [
        Task(tokens[start], tuple(tokens[start + 1 : end]))
        for start, end in zip(starts, [*starts[1:], None])
    ]


def main(argv: Sequence[str] | None = None) -> int:
    """Run the tasks and print a status line for each. Return 0 if all succeeded, otherwise 1."""
    parser = argparse.ArgumentParser(
        prog="gridheat",
        description=__doc__,
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "output_prefix", help="path to which each task's number is appended"
    )
    parser.add_argument(
        "tasks",
        nargs="+",
        metavar="task",
        help="task names, each followed by its paths",
    )
    parser.add_argument(
        "--skip-malformed",
        action="store_true",
        help="leave out rows that cannot be parsed, instead of failing",
    )
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName("gridheat").getOrCreate()
    on_malformed = "skip" if args.skip_malformed else "fail"
    try:
        results = run_tasks(
            spark, args.output_prefix, parse_tasks(args.tasks), on_malformed
        )
    except (Py4JJavaError, PySparkException) as error:
        malformed_match = _MALFORMED_VALUE.search(str(error))
        if malformed_match is None:
            raise
        print(
            f"{malformed_match.group()}. Use --skip-malformed to leave such rows out.",
            file=sys.stderr,
        )
        return 1
    for result in results:
        print(result.output, result.task.name, result.status, sep="\t")
    return int(any(result.status is not TaskStatus.DONE for result in results))


if __name__ == "__main__":
    sys.exit(main())
