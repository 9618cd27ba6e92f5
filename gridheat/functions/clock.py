"""Arithmetic on wall-clock timestamps that ignores the session's time zone and daylight saving."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def to_epoch_seconds(timestamp: Column) -> Column:
    """Convert a whole-second timestamp to wall-clock seconds since 1970-01-01."""
    return (timestamp - F.expr(_EPOCH)).cast("bigint")


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to a wall-clock timestamp. Inverse of `to_epoch_seconds`."""
    return F.expr(_EPOCH) + F.expr("INTERVAL 1 SECOND") * seconds


def month_start(timestamp: Column | str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return F.trunc(timestamp, "month")


def quarter_start(timestamp: Column | str) -> Column:
    """Truncate a date or timestamp to the first day of its quarter."""
    return F.trunc(timestamp, "quarter")
