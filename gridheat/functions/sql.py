"""SQL UDFs that expose the building blocks of both analyses to analysts querying raw text tables.

They are defined in SQL, so Catalyst inlines them and execution stays in the JVM. Functions that take text
return null for null or malformed input. Spark does not allow SQL UDFs in `ORDER BY` or inside a
generator such as `explode`; select the value first.

A join on `rect_contains` tests every trip against every zone. For large tables, query the view created by
`jobs.sql_analyses.create_zone_pickups_view` instead.
"""

from pyspark.sql import SparkSession

from gridheat.functions import geometry, statistics, text
from gridheat.grid import CITY_GRID, DAY_OF_MONTH, Grid

# Marker function: shows that this library registered the UDFs and returns the grid they were registered for.
_MARKER = "gridheat_grid"

_POINT = "STRUCT<lon: DOUBLE, lat: DOUBLE>"
_BOX = "STRUCT<x1: DOUBLE, y1: DOUBLE, x2: DOUBLE, y2: DOUBLE>"


def register_functions(spark: SparkSession, grid: Grid = CITY_GRID) -> list[str]:
    """Register the session's SQL UDFs for `grid` with a day-of-month time axis, and return their names.

    Registration is idempotent. If a name conflicts with a function this library did not register, a
    `ValueError` is raised before anything is created.
    """
    definitions = _definitions(grid)
    existing_names = [
        name for name in definitions if spark.catalog.functionExists(name)
    ]
    if existing_names and not spark.catalog.functionExists(_MARKER):
        raise ValueError(
            f"These SQL function names are already in use: {', '.join(existing_names)}"
        )
    if existing_names != list(definitions) or spark.sql(f"SELECT {_MARKER}()").first()[
        0
    ] != repr(grid):
        # Leave the marker empty until all functions exist, so the next call retries an interrupted registration.
        _create(spark, _MARKER, "() RETURNS STRING", "''")
        for name, (signature, body) in definitions.items():
            _create(spark, name, signature, body)
        _create(spark, _MARKER, "() RETURNS STRING", f"'{grid!r}'")
    return list(definitions)


def _create(spark: SparkSession, name: str, signature: str, body: str) -> None:
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}{signature} RETURN {body}")


def _definitions(grid: Grid) -> dict[str, tuple[str, str]]:
    """Return each function's signature and body by name, in dependency order."""
    all_finite = text.all_finite_sql("n")
    axes = grid.over(DAY_OF_MONTH).axes
    return {
        "strip_parens": ("(text STRING) RETURNS STRING", text.strip_parens_sql("text")),
        "point_of_numbers": (
            f"(n ARRAY<DOUBLE>) RETURNS {_POINT}",
            f"CASE WHEN {all_finite} THEN struct(n[0] AS lon, n[1] AS lat) END",
        ),
        "box_of_numbers": (
            f"(n ARRAY<DOUBLE>) RETURNS {_BOX}",
            f"CASE WHEN {all_finite} THEN struct(n[0] AS x1, n[1] AS y1, n[2] AS x2, n[3] AS y2) END",
        ),
        "parse_bare_point": (
            f"(text STRING) RETURNS {_POINT}",
            f"point_of_numbers({text.leading_numbers_sql('text', 2)})",
        ),
        "parse_point": (
            f"(text STRING) RETURNS {_POINT}",
            "parse_bare_point(strip_parens(text))",
        ),
        "parse_rectangle": (
            f"(text STRING) RETURNS {_BOX}",
            f"box_of_numbers({text.leading_numbers_sql('text', 4)})",
        ),
        "parse_time": (
            "(text STRING) RETURNS TIMESTAMP_NTZ",
            text.parse_time_sql("text"),
        ),
        "rect_contains": (
            "(rectangle STRING, point STRING) RETURNS BOOLEAN",
            _rect_contains_sql(),
        ),
        "cell_index": (
            "(coordinate DOUBLE) RETURNS INT",
            geometry.cell_index_sql("coordinate", grid.cell_size),
        ),
        "cell_x": ("(point STRING) RETURNS INT", "cell_index(parse_point(point).lon)"),
        "cell_y": ("(point STRING) RETURNS INT", "cell_index(parse_point(point).lat)"),
        "cell_z": ("(text STRING) RETURNS INT", "dayofmonth(parse_time(text))"),
        "cells_adjacent": (
            "(x1 BIGINT, y1 BIGINT, z1 BIGINT, x2 BIGINT, y2 BIGINT, z2 BIGINT) RETURNS BOOLEAN",
            "abs(x1 - x2) <= 1 AND abs(y1 - y2) <= 1 AND abs(z1 - z2) <= 1",
        ),
        "neighborhood_size": (
            "(x INT, y INT, z INT) RETURNS INT",
            " * ".join(
                geometry.cells_within_sql(name, axis.low, axis.high)
                for name, axis in axes.items()
            ),
        ),
        "gi_star": (
            "(total DOUBLE, k DOUBLE, mean DOUBLE, sd DOUBLE, n DOUBLE) RETURNS DOUBLE",
            statistics.gi_star_sql("total", "k", "n"),
        ),
    }


def _rect_contains_sql() -> str:
    """Build the `rect_contains` body. A lambda evaluates each argument once; inlining would repeat it per use."""
    box = text.leading_numbers_sql("rectangle", 4)
    point = text.leading_numbers_sql(text.strip_parens_sql("point"), 2)
    is_inside = geometry.contains_sql(
        [f"b[{index}]" for index in range(4)], "p[0]", "p[1]"
    )
    predicate = f"CASE WHEN {text.all_finite_sql('b')} AND {text.all_finite_sql('p')} THEN {is_inside} END"
    return f"zip_with(array({box}), array({point}), (b, p) -> {predicate})[0]"
