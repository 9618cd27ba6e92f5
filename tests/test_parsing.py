"""Test parsing of points, timestamps, rectangles and raw lines. All malformed input is synthetic."""

import math
import random
import re
from datetime import datetime

import pytest
from pyspark.errors import SparkRuntimeException

from gridheat.grid import CITY_GRID, Axis, Grid
from gridheat.operators.cube import assign_cells, in_grid
from gridheat.operators.parsing import (
    classify_lines,
    parse_pickups,
    parse_points,
    parse_rectangles,
    parse_times,
)
from gridheat.sources.tables import create_local_df
from tests.support import assert_same_rows, to_tuples


def create_string_column_df(spark, column_name, texts):
    return create_local_df(spark, [(text,) for text in texts], f"{column_name} string")


def test_parse_points_matches_python_float_parsing(spark):
    def parse_with_python(text):
        fields = re.sub("[()]", "", text).split(",")[:2]
        try:
            lon, lat = (
                float(field) for field in fields if re.fullmatch("[-+0-9.eE ]*", field)
            )
        except ValueError:
            return None, None
        return (lon, lat) if math.isfinite(lon) and math.isfinite(lat) else (None, None)

    rng = random.Random(1)
    tokens = [
        "1",
        "23",
        "007",
        "999",
        *"..--+eE  ()",
        ",",
        "d",
        "\t",
        "\n",
        "٣",
        "NaN",
        "inf",
    ]
    weights = [8] * 4 + [1] * (len(tokens) - 4)
    texts = [
        ",".join(
            "".join(rng.choices(tokens, weights, k=rng.randint(0, 5))) for _ in "xy"
        )
        for _ in range(10_000)
    ]
    expected = [(text, *parse_with_python(text)) for text in texts]
    assert 1000 < sum(row[1] is not None for row in expected) < 4000
    assert_same_rows(
        parse_points(create_string_column_df(spark, "pickup_point", texts), "keep"),
        expected,
    )


def test_parse_times_handles_valid_and_malformed_timestamps(spark):
    expected = {
        "2009-01-15 12:30:00": datetime(2009, 1, 15, 12, 30),
        "2009-01-15 23:59:59.999": datetime(2009, 1, 15, 23, 59, 59),
        " 2009-1-5 3:5:0 ": datetime(2009, 1, 5, 3, 5),
        "2010-03-14 02:30:00": datetime(2010, 3, 14, 2, 30),
        "0001-01-01 00:00:00": datetime(1, 1, 1),
        "2012-02-29 00:00:00": datetime(2012, 2, 29),
    }
    malformed = [
        "2011-02-29 00:00:00",
        "2009-01-15 24:00:00",
        "2009-01-15 23:59:60",
        "2009-01-15",
        "now",
        "",
        None,
    ]
    malformed += [
        "0000-01-01 00:00:00",
        "2009-01-15T12:30:00",
        "2009-01-15  12:30:00",
        "2009-01-15 12:30:00\n",
    ]
    expected |= dict.fromkeys(malformed)
    assert (
        dict(
            to_tuples(
                parse_times(
                    create_string_column_df(spark, "pickup_time", expected), "keep"
                )
            )
        )
        == expected
    )


def test_parse_rectangles_preserves_corner_order(spark):
    texts = [
        "4,4,0,0",
        " 1 ,2e0,+3,4.,extra",
        "0,0,1",
        "(0,0,1,1)",
        "0,0,1,1e999",
        None,
    ]
    parsed = parse_rectangles(
        create_string_column_df(spark, "rectangle", texts), "skip"
    )
    assert_same_rows(
        parsed, [(texts[0], 4.0, 4.0, 0.0, 0.0), (texts[1], 1.0, 2.0, 3.0, 4.0)]
    )


def test_assign_cells_uses_floating_point_division(spark):
    expected = [
        ("(-73.985,40.755)", -7399, 4075, True),
        ("(-73.93,40.76)", -7394, 4075, True),
        ("(-74.5,40.5)", -7450, 4050, True),
        ("(-73.695,40.91)", -7370, 4090, True),
        ("(-73.69,40.755)", -7369, 4075, False),
        ("(-74.500001,40.910001)", -7451, 4091, False),
        ("(-1e300,1.7e308)", -(2**31), 2**31 - 1, False),
    ]
    cells = assign_cells(
        parse_points(
            create_string_column_df(spark, "pickup_point", [row[0] for row in expected])
        ),
        CITY_GRID,
    )
    assert_same_rows(
        cells.select("pickup_point", "x", "y", in_grid(CITY_GRID)), expected
    )


@pytest.mark.parametrize(
    "point, time, message",
    [
        ("no fix", "2009-01-15 12:30:00", "Malformed pickup_point: 'no fix'"),
        (None, "2009-01-15 12:30:00", "Malformed pickup_point: 'null'"),
        ("(0,0)", "100% late", "Malformed pickup_time: '100% late'"),
    ],
)
def test_strict_parsing_reports_malformed_value_even_if_row_is_filtered_out(
    spark, point, time, message
):
    trips = create_local_df(
        spark, [(point, time)], "pickup_point string, pickup_time string"
    )
    with pytest.raises(SparkRuntimeException, match=re.escape(message)):
        parse_pickups(trips).filter("lon < -70").count()


def test_classify_lines_assigns_status(spark):
    status_by_line = {
        'a;2009-01-15 12:30:00;"c;d";e;f;"(1,2)";more': "ok",
        'a;2009-01-15 12:30:00;"c;d";e;(1,2)': "short_line",
        "a;never;c;d;e;nowhere": "bad_point",
        "a;never;c;d;e;(1,2)": "bad_time",
        ";;;;;": "bad_point",
    }
    lines = classify_lines(
        create_string_column_df(spark, "raw_line", [*status_by_line, "", "  ", None])
    )
    expected = [
        (line, status, 1.0 if status == "ok" else None)
        for line, status in status_by_line.items()
    ]
    assert_same_rows(lines.select("raw_line", "status", "lon"), expected)


def test_invalid_arguments_raise_value_error(spark):
    with pytest.raises(ValueError, match="on_malformed"):
        parse_points(create_string_column_df(spark, "pickup_point", []), "drop")
    with pytest.raises(ValueError, match="reversed"):
        Axis(1, 0)
    with pytest.raises(ValueError, match="positive"):
        Grid(0.0, Axis(0, 1), Axis(0, 1))
