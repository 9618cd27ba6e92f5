"""Spark session settings that select between an operator's small-data and large-data strategies."""

from pyspark.sql import SparkSession

BROADCAST_BYTES = "spark.gridheat.broadcastBytes"
ROWS_PER_TASK = "spark.gridheat.rowsPerTask"
MAX_PARTNERS = "spark.gridheat.maxPartners"


def broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, at which a join side is broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES, str(64 * 2**20)))


def rows_per_task(spark: SparkSession) -> int:
    """Return the row count above which a skewed key is split across multiple tasks."""
    return int(spark.conf.get(ROWS_PER_TASK, "1000000"))


def max_partners(spark: SparkSession) -> int:
    """Return the maximum rows per tile for pairwise comparison. Tiles with more rows are searched instead."""
    return int(spark.conf.get(MAX_PARTNERS, "1000"))
