"""Parse raw string columns into typed columns. Each value is parsed once, however often it is used.

`on_malformed` controls how null or malformed input is handled: `fail` fails the job and reports
the value, `skip` drops the row, and `keep` leaves nulls in the typed columns.
"""

from collections.abc import Sequence
from typing import Literal, get_args

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridheat.functions import text
from gridheat.functions.geometry import BOUNDS
from gridheat.operators.reuse import with_pushdown_barrier
from gridheat.sources.delimited import TRIP_FIELDS

OnMalformed = Literal["fail", "skip", "keep"]


def parse_points(
    df: DataFrame,
    on_malformed: OnMalformed = "fail",
    column: str = "pickup_point",
    into: Sequence[str] = ("lon", "lat"),
) -> DataFrame:
    """Parse point strings like `(-73.91,40.65)` into two coordinate columns."""
    parsed = _parse_numeric_columns(df, text.strip_parens_sql(f"`{column}`"), into)
    return _apply_malformed_policy(parsed, {column: into}, on_malformed)


def parse_times(
    df: DataFrame, on_malformed: OnMalformed = "fail", column: str = "pickup_time"
) -> DataFrame:
    """Parse timestamp strings like `2010-03-07 13:05:00` into `pickup_ts`."""
    parsed = df.withColumn("pickup_ts", F.expr(text.parse_time_sql(f"`{column}`")))
    return _apply_malformed_policy(parsed, {column: ["pickup_ts"]}, on_malformed)


def parse_pickups(
    trips: DataFrame,
    on_malformed: OnMalformed = "fail",
    point: str = "pickup_point",
    time: str = "pickup_time",
) -> DataFrame:
    """Add `lon`, `lat` and `pickup_ts` from a point column and a time column."""
    parsed = _parse_numeric_columns(
        trips, text.strip_parens_sql(f"`{point}`"), ["lon", "lat"]
    )
    parsed = parsed.withColumn("pickup_ts", F.expr(text.parse_time_sql(f"`{time}`")))
    return _apply_malformed_policy(
        parsed, {point: ["lon", "lat"], time: ["pickup_ts"]}, on_malformed
    )


def parse_rectangles(
    df: DataFrame, on_malformed: OnMalformed = "fail", column: str = "rectangle"
) -> DataFrame:
    """Parse rectangle strings `x1,y1,x2,y2` into bounds columns, without reordering corners."""
    return _apply_malformed_policy(
        _parse_numeric_columns(df, f"`{column}`", BOUNDS),
        {column: BOUNDS},
        on_malformed,
    )


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add a `status` to each `raw_line` of a trip file, plus the parsed pickup for valid lines.

    The status is the first match among `short_line`, `bad_point`, `bad_time` and `ok`. Unless it
    is `ok`, the columns `pickup_ts`, `lon` and `lat` are null. Blank lines are dropped.
    """
    line = F.col("raw_line")
    time_field, point_field = (
        TRIP_FIELDS.index(name) + 1 for name in ("pickup_time", "pickup_point")
    )
    quoted = {
        "_time": text.line_field(line, time_field),
        "_point": text.line_field(line, point_field),
    }
    fields = (
        lines.filter(F.trim(line) != "")
        .withColumns(quoted)
        .withColumns({name: text.unquote(F.col(name)) for name in quoted})
    )
    point_error = F.when(text.has_fields(line, point_field), "bad_point").otherwise(
        "short_line"
    )
    status = (
        F.when(F.isnull("lon"), point_error)
        .when(F.isnull("pickup_ts"), "bad_time")
        .otherwise("ok")
    )
    parsed = parse_pickups(fields, "keep", point="_point", time="_time").withColumn(
        "status", status
    )
    pickup_exprs = [
        f"if(status = 'ok', {name}, NULL) AS {name}"
        for name in ("pickup_ts", "lon", "lat")
    ]
    return parsed.select(*lines.columns, "status", *map(F.expr, pickup_exprs))


def _parse_numeric_columns(
    df: DataFrame, text_sql: str, names: Sequence[str]
) -> DataFrame:
    numbers_sql = text.leading_numbers_sql("_text", len(names))
    with_numbers = df.selectExpr("*", f"{text_sql} AS _text").selectExpr(
        "*", f"{numbers_sql} AS _numbers"
    )
    all_finite = text.all_finite_sql("_numbers")
    values = {
        name: F.expr(f"if({all_finite}, _numbers[{index}], NULL)")
        for index, name in enumerate(names)
    }
    return with_numbers.withColumns(values).drop("_text", "_numbers")


def _apply_malformed_policy(
    parsed: DataFrame, outputs: dict[str, Sequence[str]], on_malformed: OnMalformed
) -> DataFrame:
    """Apply the `on_malformed` policy. `outputs` maps each source column to the typed columns parsed from it."""
    if on_malformed not in get_args(OnMalformed):
        raise ValueError(
            f"on_malformed must be one of {get_args(OnMalformed)}, not {on_malformed!r}"
        )
    if on_malformed == "fail":
        for source, (first_output, *_) in outputs.items():
            message = F.format_string("Malformed %s: '%s'", F.lit(source), source)
            parsed = parsed.withColumn(
                first_output, F.coalesce(first_output, F.raise_error(message))
            )
    typed_columns = [name for names in outputs.values() for name in names]
    parsed = with_pushdown_barrier(parsed, *typed_columns)
    if on_malformed == "skip":
        return parsed.filter(
            " AND ".join(f"`{name}` IS NOT NULL" for name in typed_columns)
        )
    return parsed
