"""Apply late-arriving trip corrections, which may be duplicated or out of order.

Trips and corrections are both converted to trip *versions*. Merging versions is associative,
commutative and idempotent, so the result is independent of delivery order, batching and duplicates.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridheat.functions.geometry import contains
from gridheat.functions.text import ascii_lower
from gridheat.operators.parsing import parse_points
from gridheat.operators.shapes import deduplicate_shapes, expand_to_duplicate_zones
from gridheat.operators.spatial_join import join_points

TRIP_VERSION_SCHEMA = (
    "trip_id bigint, was_received boolean, issued_at timestamp_ntz, correction_id bigint, "
    "is_void boolean, pickup_time string, pickup_point string"
)


def trips_to_versions(trips: DataFrame) -> DataFrame:
    """Convert original trips to versions. Their `correction_id` is null, so any correction supersedes them."""
    return trips.selectExpr(
        "trip_id",
        "true AS was_received",
        "CAST(NULL AS timestamp_ntz) AS issued_at",
        "bigint(NULL) AS correction_id",
        "false AS is_void",
        "pickup_time",
        "pickup_point",
    )


def corrections_to_versions(corrections: DataFrame) -> DataFrame:
    """Convert corrections to versions, dropping those with a null `trip_id` or a kind other than amend or void."""
    return (
        corrections.withColumn("kind", ascii_lower(F.trim("change_kind")))
        .filter("trip_id IS NOT NULL AND kind IN ('amend', 'void')")
        .selectExpr(
            "trip_id",
            "false AS was_received",
            "issued_at",
            "correction_id",
            "kind = 'void' AS is_void",
            "pickup_time",
            "pickup_point",
        )
    )


def latest_statements(statements: DataFrame) -> DataFrame:
    """Return the latest version of each trip by `issued_at` (null is earliest), then highest `correction_id`.

    A voided trip is kept as a tombstone, so that an older, late-arriving amendment cannot restore it.
    """
    latest = F.max(
        F.struct("issued_at", "correction_id", "is_void", "pickup_time", "pickup_point")
    )
    merged = statements.groupBy("trip_id").agg(
        F.max("was_received").alias("was_received"), latest.alias("latest")
    )
    return merged.select("trip_id", "was_received", "latest.*")


def get_corrected_trips(latest: DataFrame) -> DataFrame:
    """Return the non-voided trips from `latest_statements`, with `origin` set to original, amended or added."""
    origin = "CASE WHEN correction_id IS NULL THEN 'original' WHEN was_received THEN 'amended' ELSE 'added' END"
    return latest.filter("NOT is_void").selectExpr(
        "trip_id", "pickup_time", "pickup_point", f"{origin} AS origin"
    )


def corrected_zone_counts(
    points: DataFrame, corrections: DataFrame, zones: DataFrame
) -> DataFrame:
    """Count each zone's distinct trips before and after corrections, and how many it `gained` and `lost`.

    `points` are the parsed pickups with their `trip_id`; rows with the same id must be exact duplicates.
    """
    old_points = points.groupBy("trip_id").agg(
        F.first("lon").alias("old_lon"), F.first("lat").alias("old_lat")
    )
    latest_corrections = latest_statements(
        corrections_to_versions(corrections)
    ).selectExpr(
        "trip_id",
        "true AS corrected",
        "if(is_void, NULL, pickup_point) AS pickup_point",
    )
    new_points = parse_points(latest_corrections, "keep", into=("new_lon", "new_lat"))
    # Each position carries the trip's other position through the join, to detect whether the trip changed zones.
    unpivot_sql = """stack(2,
        true, old_lon, old_lat, if(corrected, new_lon, old_lon), if(corrected, new_lat, old_lat),
        false, new_lon, new_lat, old_lon, old_lat
    ) AS (is_old, lon, lat, other_lon, other_lat)"""
    positions = (
        old_points.join(new_points, "trip_id", "full")
        .selectExpr(unpivot_sql)
        .filter("lon IS NOT NULL")
    )
    changes = (
        join_points(positions, deduplicate_shapes(zones))
        .withColumn(
            "stays", contains(lon="other_lon", lat="other_lat").eqNullSafe(True)
        )
        .groupBy("zone_id")
        .agg(
            F.expr("count_if(is_old) AS points_before"),
            F.expr("count_if(NOT is_old AND NOT stays) AS gained"),
            F.expr("count_if(is_old AND NOT stays) AS lost"),
        )
    )
    zone_counts = expand_to_duplicate_zones(changes, zones, "left").fillna(0)
    return zone_counts.withColumn(
        "points_after", F.expr("points_before + gained - lost")
    )
