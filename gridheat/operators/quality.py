"""Data-quality reports on raw trips and zones, covering records that would fail a strict run or distort results."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridheat.functions.bitsets import bit_mask_sql, word_index_sql
from gridheat.functions.clock import month_start
from gridheat.functions.geometry import BOUNDS
from gridheat.grid import CITY_GRID, Grid
from gridheat.operators.cube import assign_cells, in_grid
from gridheat.operators.parsing import parse_pickups, parse_rectangles
from gridheat.operators.skew import skew_aware_join, measure_bytes


def audit_trips(trips: DataFrame, grid: Grid = CITY_GRID) -> DataFrame:
    """Count duplicate, malformed and out-of-bounds records per `source_file` in a single pass.

    Rows with the same `trip_id` are treated as duplicates.
    """
    flagged = assign_cells(parse_pickups(trips, "keep"), grid).withColumns(
        {"inside": in_grid(grid), "month": month_start("pickup_ts")}
    )
    metric_conditions = {
        "n_rows": "true",
        "bad_points": "lon IS NULL",
        "bad_times": "pickup_ts IS NULL",
        "at_zero": "lon = 0 AND lat = 0",
        "off_grid": "lon IS NOT NULL AND NOT inside",
        "usable": "lon IS NOT NULL AND pickup_ts IS NOT NULL AND inside",
    }
    totals = [F.sum(name).alias(name) for name in (*metric_conditions, "n_trips")]
    first_bad_trip = F.min("first_bad_trip").alias("first_bad_trip")
    # Count distinct ids with a bitmap. Packing 64 consecutive ids per row shrinks the shuffle by the same factor.
    word_stats = flagged.groupBy(
        "source_file", "month", F.expr(word_index_sql("trip_id"))
    ).agg(
        *(
            F.expr(f"count_if({condition}) AS {name}")
            for name, condition in metric_conditions.items()
        ),
        F.expr(f"bit_count(bit_or({bit_mask_sql('trip_id')})) AS n_trips"),
        F.expr(
            "min(if(lon IS NULL OR pickup_ts IS NULL, trip_id, NULL)) AS first_bad_trip"
        ),
    )
    month_stats = word_stats.groupBy("source_file", "month").agg(
        *totals, first_bad_trip
    )
    file_stats = month_stats.groupBy("source_file").agg(
        *totals, first_bad_trip, F.count("month").alias("n_months")
    )
    return file_stats.selectExpr(
        "source_file",
        "n_rows",
        "n_rows - n_trips AS n_repeats",
        "bad_points",
        "bad_times",
        "at_zero",
        "off_grid",
        "n_months",
        "first_bad_trip",
        "usable / n_rows AS usable_share",
    )


def audit_zones(zones: DataFrame) -> DataFrame:
    """Report each zone's bounds, `status`, and the number of zones with the `same_text` or `same_bounds`.

    The status is the first match among `malformed`, `inverted`, `flat` and `ok`.
    """
    parsed = parse_rectangles(zones.select("zone_id", "rectangle"), "keep")
    well_formed = parsed.filter("x1 IS NOT NULL")
    size_bytes = measure_bytes(well_formed)
    for name, join_keys in (("same_text", ["rectangle"]), ("same_bounds", BOUNDS)):
        counts = well_formed.groupBy(*join_keys).agg(F.count("*").alias(name))
        parsed = skew_aware_join(
            parsed,
            counts,
            join_keys,
            spread_by=["zone_id"],
            how="left",
            lookup_bytes=size_bytes,
        )
    status = """CASE WHEN x1 IS NULL THEN 'malformed'
                     WHEN x1 > x2 OR y1 > y2 THEN 'inverted'
                     WHEN x1 = x2 OR y1 = y2 THEN 'flat'
                     ELSE 'ok' END"""
    return parsed.selectExpr(
        "zone_id", *BOUNDS, f"{status} AS status", "same_text", "same_bounds"
    )
