"""Small edge-case tables for tests. All values are synthetic, and the corrupted text is intentional."""

import random
from datetime import datetime, timedelta

TAXI_STAND_POINT = "(-73.975,40.745)"
FILES = ["march.csv", "april 50%=x.csv", "late/mäy[1].csv", ""]

EDGE_CASE_POINTS = [
    None,
    "",
    "()",
    "(1)",
    "(a,b)",
    "(NaN,1)",
    "(1e999,40.7)",
    "(-73.98d,40.74)",
    "(0x1p3,2)",
    "(\t-73.98,40.74)",
    "(0,0)",
    "(-0.0,0)",
    "(1e300,-1e300)",
    "(1.7e308,1)",
    "(-74453212,40680435)",
    "(180,90)",
    "(-180,-90.0001)",
    " ( -73.99 , +40.73 ) ",
    "-7.396E+01,4.076e1",
    '(-73.97,40.75,junk;"x")',
    "(-7(3.9)8,40.74)",
    "(-74.,.4075e2)",
    "(-74.5,40.5)",
    "(-73.695,40.91)",
    "(-73.69,40.755)",
    "(-74.500001,40.910001)",
    "(-73.7,40.9)",
]
EDGE_CASE_TIMES = [
    None,
    "",
    "unknown",
    "2010-03-14",
    "2010-02-30 01:00:00",
    "2010-03-14 24:00:00",
    "2010-03-14 10:60:00",
    "0000-01-01 00:00:00",
    "2010-03-14T10:00:00",
    "2010-03-14 10:00:00Z",
    "2010-03-14 10:00:00.",
    "2010-03-14 10:00",
    " 2010-3-7 1:2:3.5 ",
    "0001-01-01 00:00:00",
    "9999-12-31 23:59:59",
    "1969-12-31 23:59:59",
    "1582-10-10 12:00:00",
    "2008-12-31 23:59:59",
    "2009-01-01 00:00:00",
    "2012-12-31 23:59:59",
    "2013-01-01 00:00:00",
    "2012-02-29 12:30:00",
]
RECTANGLES = [
    "-73.99,40.73,-73.96,40.76",
    "-73.99,40.73,-73.96,40.76",
    "-73.990,40.73,-73.96,40.760",
    "-73.96,40.76,-73.9,40.8",
    " -73.98 , 40.74 , -73.97 , 40.75 ",
    "-73.975,40.745,-73.975,40.745",
    "-73.975,40.7,-73.975,40.8",
    '-73.9752,40.7449,-73.9749,40.7452,"north" kerb',
    "-180,-90,180,90",
    "-1e308,-1e308,1e308,1e308",
    "1e299,-1e301,1e301,-1e299",
    "-0.0,0,0,0.0",
    "0,0,0,0",
    "-74.5,40.5,-74.49,40.51",
    "10,10,11,11",
    "-73.96,40.76,-73.99,40.73",
    "-73.99,40.76,-73.96,40.73",
    None,
    "",
    "to be drawn",
    "1,2,3",
    "1,2,NaN,4",
    "(1,2,3,4)",
]
# Bursts span the DST spring-forward gap, the same time a week earlier, a month boundary and a year boundary.
BURST_TIMES = [
    datetime(2010, 3, 14, 1, 30),
    datetime(2010, 3, 7, 1, 30),
    datetime(2010, 3, 31, 23),
    datetime(2011, 12, 31, 23),
]


def make_tables(seed=1):
    rng = random.Random(seed)
    trips = _make_trips(rng)
    return {
        "trips": trips,
        "trip_lines": _make_trip_lines(rng, trips),
        "trip_corrections": _make_corrections(rng),
        "zones": [
            {
                "zone_id": index,
                "zone_file": rng.choice(["a.tsv", "b*.tsv"]),
                "rectangle": text,
                "caption": "a\tb",
            }
            for index, text in enumerate(RECTANGLES + _random_rectangles(rng, 20, 0.02))
        ]
        + [
            {"zone_id": -1, "zone_file": "blank.tsv"},
            {"zone_id": -2, "zone_file": "one.tsv", "rectangle": "0,0,1,1"},
        ],
        "sites": [
            {"site_id": 500 - index, "rectangle": text}
            for index, text in enumerate(
                RECTANGLES[4:8]
                + RECTANGLES[10:]
                + 2 * _random_rectangles(rng, 90, 0.002)
            )
        ],
        "batch_tasks": _make_tasks(),
        "grid_specs": _make_grid_specs(),
    }


def _random_point(rng):
    random_value = rng.random()
    if random_value < 0.33:
        return TAXI_STAND_POINT
    if random_value < 0.45:
        return rng.choice(EDGE_CASE_POINTS)
    stddev, decimals = rng.choice(
        [(0.002, 3), (0.002, 6), (0.02, 2), (0.02, 4), (0.3, 6)]
    )
    return f"({rng.gauss(-73.975, stddev):.{decimals}f},{rng.gauss(40.745, stddev):.{decimals}f})"


def _make_trips(rng):
    trips = []
    for trip_id in [*range(-5, 1200), 2**62, -(2**62)]:
        if rng.random() < 0.6:
            pickup_time = rng.choice(BURST_TIMES) + timedelta(
                minutes=rng.randrange(150)
            )
        else:
            pickup_time = datetime(2009, 1, 1) + timedelta(
                seconds=rng.randrange(4 * 365 * 86400)
            )
        delay = timedelta(
            hours=rng.choice([0, 0.25, 0.25, 0.25, 6, 6.001, -1, 400, 20_000])
        )
        trip = {
            "trip_id": trip_id,
            "source_file": rng.choice(FILES),
            "received_at": pickup_time + delay,
            "fleet": rng.choice([None, "#one", 'the "night; shift"']),
            "pickup_time": (
                rng.choice(EDGE_CASE_TIMES) if rng.random() < 0.1 else str(pickup_time)
            ),
            "dropoff_time": str(pickup_time + timedelta(minutes=20)),
            "passengers": rng.choice(
                [None, "1", "2", " 03 ", "0", "10", "-1", "1.5", "two"]
            ),
            "pickup_point": _random_point(rng),
            "dropoff_point": _random_point(rng),
            "remark": rng.choice([None, "a;b", "two\nlines", "back\\", "乗り場"]),
        }
        trips += [trip] * (400 if trip_id == 7 else rng.choice([1, 1, 1, 1, 2]))
    trips.append(
        {
            "trip_id": 5000,
            "source_file": "broken.csv",
            "received_at": datetime(2010, 1, 1),
        }
    )
    rng.shuffle(trips)
    return trips


def _make_trip_lines(rng, trips):
    valid_line = "a;2010-03-14 02:30:00;c;d;e;(1,2)"
    lines = [
        None,
        "",
        "   ",
        "\t",
        ";;;;",
        ";;;;;",
        valid_line,
        valid_line,
        valid_line + ";x" * 30_000,
        valid_line.replace(";", ","),
    ]
    lines += [
        '"a;b;c;d;e";f',
        '"a;b"' + valid_line[1:],
        "fleet;pickup_time;c;d;e;pickup_point",
        "x;" + valid_line,
    ]
    for trip in trips[:300]:
        fields = [
            "a",
            trip.get("pickup_time") or "",
            "c",
            "",
            "e",
            (trip.get("pickup_point") or "").split(";")[0],
        ]
        lines.append(
            ";".join(f'"{field}"' if rng.random() < 0.2 else field for field in fields)
        )
    return [
        {"line_id": index, "source_file": rng.choice(FILES), "raw_line": line}
        for index, line in enumerate(lines)
    ]


def _make_corrections(rng):
    corrections = [
        {
            "correction_id": index,
            "trip_id": rng.choice([None, *range(30), *range(9000, 9005)]),
            "issued_at": rng.choice([None, datetime(2011, 1, 1), datetime(2011, 1, 2)]),
            "change_kind": rng.choice(
                ["amend", " AMEND ", "amend", "void", "Void", "VOİD", "review", None]
            ),
            "pickup_time": rng.choice(EDGE_CASE_TIMES),
            "pickup_point": _random_point(rng),
        }
        for index in range(120)
    ]
    return corrections + corrections[::7]


def _random_rectangles(rng, count, size):
    corners = [
        (rng.gauss(-73.975, 2 * size), rng.gauss(40.745, 2 * size))
        for _ in range(count)
    ]
    return [
        f"{x:.3f},{y:.3f},{x + rng.uniform(0, size):.3f},{y + rng.uniform(0, size):.3f}"
        for x, y in corners
    ]


def _make_tasks():
    tasks = [
        ("a", "HotZoneAnalysis", [FILES[1], "b*.tsv"]),
        ("a", "hotcellanalysis", [FILES[2]]),
        ("a", "hotzoneanalysis", [FILES[3], "blank.tsv"]),
        ("a", "hotcellanalysis", ["broken.csv"]),
        ("a", "hotzoneanalysis", [FILES[0], None]),
        ("a", "hotcellanalysis", [FILES[0]]),
        ("../b", " hotcellanalysis", [FILES[0]]),
        ("c", None, None),
        ("d", "hotcellanalysis", None),
        ("e", "hotcellanalysis", [FILES[0], "a.tsv", "more"]),
        ("f", "hotcellanalysis", ["MARCH.CSV"]),
    ]
    return [
        dict(zip(("task_id", "batch_name", "task_name", "params"), (i, *row)))
        for i, row in enumerate(tasks)
    ]


def _make_grid_specs():
    specs = [
        (0.01, -7450, -7370, 4050, 4090, 24),
        (0.01, -7398, -7398, 4074, 4074, 35064),
        (0.005, -14796, -14795, 8100, 8180, 7),
        (1e-7, -(2**31), 2**31 - 1, -(2**31), 2**31 - 1, 1),
        (1e-320, -1, 1, -1, 1, 24),
        (float("nan"), 0, 1, 0, 1, 24),
        (float("inf"), -1, 1, -1, 1, 24),
        (-0.01, 7370, 7450, -4090, -4050, 24),
        (0.01, -7370, -7450, 4050, 4090, 24),
        (0.01, -7450, -7370, 4050, 4090, 0),
        (0.01, None, -7370, 4050, 4090, 24),
    ]
    columns = ("grid_id", "cell_size", "min_x", "max_x", "min_y", "max_y", "step_hours")
    return [dict(zip(columns, (index, *spec))) for index, spec in enumerate(specs)]
