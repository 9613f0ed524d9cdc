"""Excursion episodes and interval joins against plain loops. All readings and trips are made up for the test."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

import pytest

from sluice.operators import excursions
from sluice.operators.intervals import within_intervals

START = dt.datetime(2025, 3, 1)
READING = "device_id string, corrected_ts timestamp, is_excursion boolean, temperature_c decimal(18,6)"


def at(hours: float) -> dt.datetime:
    return START + dt.timedelta(seconds=round(hours * 3600))


@pytest.fixture(scope="module")
def readings():
    """Warm and cold stretches from minutes to many days, repeated instants and readings without a temperature."""
    chosen, rows = random.Random(8), []
    for device in ("truck", "van", "always warm", "never warm"):
        hour, warm = 0.0, False
        for _ in range(250):
            hour += chosen.choice([0.25, 1, 7, 30, 0])
            warm = {"always warm": True, "never warm": False}.get(device, warm if chosen.random() < 0.8 else not warm)
            degrees = Decimal(chosen.randrange(81, 200) if warm else chosen.randrange(20, 80)) / 10
            rows.append((device, at(hour), warm, degrees))
            if chosen.random() < 0.1:
                rows.append((device, at(hour + 0.1), None, None))
    return rows


def test_episodes_match_a_loop(spark, readings):
    instants = defaultdict(list)
    for device, when, warm, degrees in readings:
        if degrees is not None:
            instants[device, when].append((warm, degrees))
    expected, last = [], None
    for (device, when), found in sorted(instants.items()):
        hot = [degrees for warm, degrees in found if warm]
        if last and last[0] == device and last[3] is None:
            if hot:
                last[2], last[4], last[5] = when, last[4] + len(hot), max(last[5], *hot)
                continue
            last[3] = when
        if hot:
            last = [device, when, when, None, len(hot), max(hot)]
            expected.append(last)
    got = excursions.excursion_episodes(spark.createDataFrame(readings, READING).repartition(5))
    assert sorted(map(list, got.collect()), key=lambda r: r[:2]) == expected
    assert len(expected) > 40 and any(e[2] - e[1] > dt.timedelta(days=3) for e in expected)


@pytest.mark.parametrize("closed", [False, True])
def test_each_event_meets_all_intervals_around_it(spark, readings, closed):
    chosen = random.Random(9)
    spans = [(i, chosen.choice(["truck", "van", None, "bike"]), at(a := chosen.randrange(900)), at(a + chosen.choice([-5, 0, 1, 24, 200]))) for i in range(120)]
    spans += [(200, "truck", at(5), None), (201, "truck", at(-9000), dt.datetime(9999, 1, 1)), (202, "van", readings[300][1], readings[300][1])]
    events = [(i, r[0], r[1]) for i, r in enumerate(readings)]
    inside = lambda when, start, end: end is not None and (start <= when <= end if closed else start <= when < end)
    expected = {(e, i) for e, device, when in events for i, key, start, end in spans if key == device and inside(when, start, end)}
    got = within_intervals(spark.createDataFrame(events, "event int, device string, seen timestamp"), spark.createDataFrame(spans, "span int, device string, a timestamp, b timestamp"), "device", "seen", "a", "b", closed)
    rows = [(r.event, r.span) for r in got.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == expected


def test_trips_and_deliveries(spark):
    cold, warm = (False, Decimal(4)), (True, Decimal(11))
    readings = spark.createDataFrame([("a", at(1), *cold), ("a", at(5), *warm), ("a", at(6), *warm), ("b", at(3), None, None), ("b", at(30), *warm)], READING)
    trips = [
        ("T1", "a", "X", 1, at(0), at(5)), ("T2", "a", "X", 1, at(4), at(6)), ("T3", "b", "X", 1, at(0), at(9)), ("T4", "a", None, 1, at(0), None),
        ("T5", "a", "?", 0, at(0), at(9)), ("T6", "b", "?", 1, at(800), at(801)), ("T7", "a", "X", None, at(0), at(9)),
    ]
    trips = spark.createDataFrame(trips, "trip_id string, device_id string, carrier_id string, is_chilled long, departed_at timestamp, arrived_at timestamp")
    carriers = spark.createDataFrame([("X", "Express")], "carrier_id string, carrier_name string")
    shares = {(str(r.month), r.carrier_id): tuple(r)[2:] for r in excursions.carrier_trip_excursions(readings, trips, carriers).collect()}
    assert shares == {("2025-03-01", "X"): ("Express", 3, 2, 1, Decimal(50)), ("2025-03-01", None): (None, 1, 0, 0, None), ("2025-04-01", "?"): (None, 1, 0, 0, None)}

    drops = [("D1", "O1", "T1", "COMPLETE", at(5)), ("D2", "O1", "T1", None, at(7)), ("D3", "O2", "T1", "PARTIAL", at(4)), ("D4", "O9", "T2", "REFUSED", at(6)), ("D5", "O1", "T5", "COMPLETE", at(9)), ("D6", "O1", "T2", "COMPLETE", None), ("D7", None, None, "COMPLETE", at(9))]
    drops = spark.createDataFrame(drops, "delivery_id string, order_number string, trip_id string, delivery_status string, delivered_at timestamp")
    orders = spark.createDataFrame([("O1", "SHOP"), ("O2", "SHOP")], "order_number string, outlet_code string")
    found = {r.delivery_id: (r.outlet_code, r.carrier_id, r.warm_readings, r.first_warm_at, r.last_warm_at) for r in excursions.warm_deliveries(readings, drops, trips, orders).collect()}
    assert found == {"D1": ("SHOP", "X", 1, at(5), at(5)), "D2": ("SHOP", "X", 2, at(5), at(6)), "D4": (None, "X", 2, at(5), at(6))}
