"""Hot-spot analysis of time-stamped points on Apache Spark.

This module exports the public API for the two main analyses. See the subpackages for everything else.
"""

from gridheat.functions.sql import register_functions
from gridheat.grid import Axis, Grid, Period, TimeAxis
from gridheat.jobs.analyses import (
    analyse_cells,
    analyse_zones,
    run_hot_cells,
    run_hot_zones,
)
from gridheat.jobs.batch import Task, run_tasks
from gridheat.jobs.sql_analyses import create_zone_pickups_view
from gridheat.operators.parsing import parse_pickups, parse_points, parse_rectangles
from gridheat.operators.scoring import hot_cells
from gridheat.operators.zones import hot_zones
from gridheat.sources.delimited import read_trip_files, read_zone_files

__all__ = [
    "Axis",
    "Grid",
    "Period",
    "Task",
    "TimeAxis",
    "analyse_cells",
    "analyse_zones",
    "create_zone_pickups_view",
    "hot_cells",
    "hot_zones",
    "parse_pickups",
    "parse_points",
    "parse_rectangles",
    "read_trip_files",
    "read_zone_files",
    "register_functions",
    "run_hot_cells",
    "run_hot_zones",
    "run_tasks",
]
