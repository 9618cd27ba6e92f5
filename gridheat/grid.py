"""Grid definitions that map coordinates and timestamps to integer cell indices and set a study's extent."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass, field, replace
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Axis:
    """An inclusive range of cell indices. If `wraps` is set, the axis is cyclic and `high` is adjacent to `low`."""

    low: int
    high: int
    wraps: bool = False

    def __post_init__(self) -> None:
        if self.low > self.high:
            raise ValueError(f"Axis bounds are reversed: {self.low} > {self.high}")

    @property
    def size(self) -> int:
        return self.high - self.low + 1


@dataclass(frozen=True)
class TimeAxis(Axis):
    """An axis with a function that maps a wall-clock timestamp to its index."""

    index: Callable[[Column], Column] = field(kw_only=True)


@dataclass(frozen=True)
class Grid:
    """A grid of square cells of `cell_size` degrees, with spatial axes `x` and `y` and an optional time axis `z`."""

    cell_size: float
    x: Axis
    y: Axis
    z: TimeAxis | None = None

    def __post_init__(self) -> None:
        if not 0 < self.cell_size < math.inf:
            raise ValueError(
                f"Cell size must be positive and finite, not {self.cell_size}"
            )

    @property
    def axes(self) -> dict[str, Axis]:
        """The axes, keyed by index column name."""
        spatial_axes = {"x": self.x, "y": self.y}
        return spatial_axes if self.z is None else {**spatial_axes, "z": self.z}

    @property
    def n_cells(self) -> int:
        return math.prod(axis.size for axis in self.axes.values())

    def over(self, time: TimeAxis) -> Grid:
        """Return a copy of this grid with the given time axis."""
        return replace(self, z=time)


@dataclass(frozen=True)
class Period:
    """An inclusive range of calendar years with zero-based time axes."""

    first_year: int
    last_year: int

    @property
    def start(self) -> date:
        return date(self.first_year, 1, 1)

    @property
    def n_days(self) -> int:
        return (date(self.last_year, 12, 31) - self.start).days + 1

    @property
    def n_months(self) -> int:
        return 12 * (self.last_year - self.first_year + 1)

    @property
    def hours(self) -> TimeAxis:
        """The hourly time axis, in wall-clock hours."""
        return TimeAxis(0, 24 * self.n_days - 1, index=self._hour_number)

    @property
    def days(self) -> TimeAxis:
        """The daily time axis."""
        return TimeAxis(0, self.n_days - 1, index=self._day_number)

    @property
    def months(self) -> TimeAxis:
        """The monthly time axis, in calendar months."""
        return TimeAxis(0, self.n_months - 1, index=self._month_number)

    def date_of_day(self, day_index: Column | str) -> Column:
        """Convert an index on the `days` axis to its date."""
        return F.date_add(F.lit(self.start), day_index)

    def date_of_month(self, month_index: Column | str) -> Column:
        """Convert an index on the `months` axis to the first day of that month."""
        return F.add_months(F.lit(self.start), month_index)

    def _hour_number(self, time: Column) -> Column:
        return self._day_number(time) * 24 + F.hour(time)

    def _day_number(self, time: Column) -> Column:
        return F.datediff(time, F.lit(self.start))

    def _month_number(self, time: Column) -> Column:
        return (F.year(time) - self.first_year) * 12 + F.month(time) - 1


def _hour_of_week(time: Column) -> Column:
    return F.weekday(time) * 24 + F.hour(time)


DAY_OF_MONTH = TimeAxis(1, 31, index=F.dayofmonth)
DAY_OF_YEAR = TimeAxis(1, 366, index=F.dayofyear)
HOUR_OF_DAY = TimeAxis(0, 23, wraps=True, index=F.hour)
HOUR_OF_WEEK = TimeAxis(0, 167, wraps=True, index=_hour_of_week)

# Default study extent: years 2009 to 2012, longitude -74.50 to -73.70 and latitude 40.50 to 40.90.
STUDY_PERIOD = Period(2009, 2012)
CITY_GRID = Grid(0.01, Axis(-7450, -7370), Axis(4050, 4090))
STREET_GRID = Grid(0.001, Axis(-74500, -73700), Axis(40500, 40900))

# Grid for the hot-cell analysis: all months are aggregated onto a single 31-day axis.
MONTH_GRID = CITY_GRID.over(DAY_OF_MONTH)
