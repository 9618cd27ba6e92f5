"""Test next-pickup wait times against a brute-force reference."""

import math
import random
from collections import defaultdict
from datetime import datetime, timedelta

from gridheat.operators.journeys import next_pickup_wait_times
from gridheat.sources.tables import create_local_df
from tests.support import assert_same_rows

EVENTS_SCHEMA = "lon double, lat double, pickup_ts timestamp_ntz, is_dropoff boolean"


def test_wait_times_match_brute_force_with_duplicates_and_nulls(spark, both_sizes):
    rng = random.Random(3)
    start_times = [
        datetime(2009, 1, 1),
        datetime(2010, 3, 14, 1, 59),
        datetime(2012, 12, 31, 23, 57),
    ]
    timestamps = [
        rng.choice(start_times) + timedelta(seconds=rng.randrange(150))
        for _ in range(400)
    ]
    events = [
        (rng.choice([-73.985, -73.975]), 40.755, ts, rng.random() < 0.8)
        for ts in timestamps
    ]
    events += events[:50] + [
        (-73.965, 40.755, start_times[0], True),
        (-73.955, 40.755, start_times[0], False),
    ]
    rows_with_nulls = [
        (None, 40.755, start_times[0], True),
        (-73.985, 40.755, None, True),
        (-73.965, 40.755, start_times[1], None),
    ]

    waits_by_key = defaultdict(list)
    for lon, _, ts, is_dropoff in events:
        if is_dropoff:
            deltas = [
                other_ts - ts
                for other_lon, _, other_ts, other_is_dropoff in events
                if other_lon == lon and other_ts > ts and not other_is_dropoff
            ]
            waits_by_key[math.floor(lon / 0.01), 4075, ts.hour].append(
                int(min(deltas).total_seconds()) if deltas else None
            )
    expected = []
    for key, waits in waits_by_key.items():
        matched_waits = sorted(wait for wait in waits if wait is not None)
        quantiles = [
            (
                matched_waits[math.ceil(decile * len(matched_waits) / 10) - 1]
                if matched_waits
                else None
            )
            for decile in (5, 9)
        ]
        expected.append((*key, len(waits), len(matched_waits), *quantiles))
    assert_same_rows(
        next_pickup_wait_times(
            create_local_df(spark, events + rows_with_nulls, EVENTS_SCHEMA)
        ),
        expected,
    )
