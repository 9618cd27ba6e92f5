"""Queries for time series analysis and forecasting of demand by location."""

from pyspark.sql import DataFrame, SparkSession

from gridheat.operators import bursts, clustering, forecasting, history, journeys
from gridheat.plans.inputs import load_pickups, load_trip_ends


def hot_cell_persistence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure hot spot frequency and duration per location, to separate persistent from transient hot spots."""
    return history.compute_persistence(
        history.monthly_hot_cells(history.monthly_counts(load_pickups(spark, data_dir)))
    )


def cell_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect upward or downward trends in each location's monthly counts with a Mann-Kendall test."""
    return history.compute_trends(history.monthly_counts(load_pickups(spark, data_dir)))


def emerging_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each non-empty location's monthly Gi* history by hot spot pattern, such as new or persistent."""
    counts = history.monthly_counts(load_pickups(spark, data_dir))
    return history.emerging_patterns(
        history.monthly_scores(counts, counts.select("x", "y").distinct())
    )


def cell_day_surges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days when a location's pickups far exceed its day-of-week baseline, such as event nights."""
    return history.detect_daily_surges(load_pickups(spark, data_dir))


def dropoff_waits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the wait time from drop-off to the next pickup, by location and hour."""
    return journeys.next_pickup_wait_times(load_trip_ends(spark, data_dir))


def space_time_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each month's most anomalous short burst, adjusting for baseline demand by location and day."""
    return bursts.find_strongest_bursts(load_pickups(spark, data_dir))


def cell_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster locations by hourly pickup profile, into groups such as commuter, office and nightlife areas."""
    return clustering.cluster_by_hourly_profile(load_pickups(spark, data_dir))


def cell_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return day-ahead pickup forecasts and actuals per location over the final year."""
    return forecasting.forecast_demand(load_pickups(spark, data_dir))


def hot_cell_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month-ahead hot spot probabilities and actual outcomes per location over the final year."""
    return forecasting.forecast_hot_places(load_pickups(spark, data_dir))
