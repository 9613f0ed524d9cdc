"""Orders and reach against plain Python. All orders, scans and sales are made up for the test."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

import pytest

from sluice.operators import orders, reach

DAY = dt.date(2025, 3, 31)
DROPS = "order_number string, delivery_status string, delivered_at timestamp"


def at(hour: float) -> dt.datetime:
    return dt.datetime(2025, 3, 31) + dt.timedelta(hours=hour)


@pytest.fixture(scope="module")
def tables(spark):
    """A is late by one scan and delivered twice, B has only a delivery, C is deleted, and D has nothing at all."""
    known = [("A", "SHOP", "W1", DAY, False), ("B", "SHOP", None, DAY, False), ("C", None, "W1", DAY, True), ("D", "KIOSK", "W1", dt.date(2025, 4, 1), False), ("E", "KIOSK", "W1", None, False), ("a", "KIOSK", "W1", DAY, False)]
    known = spark.createDataFrame(known, "order_number string, outlet_code string, warehouse_code string, requested_delivery_date date, is_deleted boolean")
    changes = [("A", "U", at(2)), ("A", "I", at(1)), ("C", "D", at(0)), ("C", "I", at(5))]
    scans = [
        ("A", "PICK", "b1", "TEA", 3, at(9)), ("A", "PICK", "b1", "TEA", 3, at(4)), ("A", "DISPATCH", "b1", "TEA", 3, at(3)), ("A", "DISPATCH", "b1", "TEA", -1, at(8)),
        ("B", "DISPATCH", "b1", "TEA", 5, at(7)), ("C", "DISPATCH", "b1", "TEA", None, at(6)), ("lost", "DISPATCH", "b1", "TEA", None, at(2)), (None, "DISPATCH", "b1", "TEA", None, at(1)),
        ("D", "DISPATCH", None, "TEA", 1, None), ("E", "PUTAWAY", "b2", "TEA", 1, at(1)),
    ]
    scans = spark.createDataFrame([(*s[:4], None if s[4] is None else Decimal(s[4]), s[5]) for s in scans], "order_number string, event_type string, batch_id string, sku_code string, qty_cases decimal(18,4), event_ts_utc timestamp")
    drops = [("A", "COMPLETE", at(40)), ("A", "COMPLETE", at(18)), ("A", "PARTIAL", at(2)), ("B", "COMPLETE", at(19)), ("C", "COMPLETE", None), ("a", "REFUSED", at(1)), (None, "COMPLETE", at(1)), ("lost", "COMPLETE", at(3))]
    return known, spark.createDataFrame(changes, "order_number string, __op string, __op_ts timestamp"), scans, spark.createDataFrame(drops, DROPS)


def test_steps_of_each_order(tables):
    found = {r.order_number: (r.created_at, r.picked_at, r.packed_at, r.dispatched_at, r.delivered_at, r.furthest_step) for r in orders.order_fulfilment(*tables).collect()}
    assert found == {
        "A": (at(1), at(4), None, at(3), at(18), "DELIVERED"), "B": (None, None, None, at(7), at(19), "DELIVERED"), "C": (at(5), None, None, at(6), None, "DISPATCHED"),
        "D": (None,) * 6, "E": (None,) * 6, "a": (None,) * 6,
    }


def test_days_end_at_the_local_midnight(tables):
    """18:00 UTC is 23:30 in India, and 19:00 is the next day."""
    known, _, _, drops = tables
    found = {(r.month.month, r.warehouse_code): tuple(r)[2:] for r in orders.order_service_level(known, drops).collect()}
    assert found == {(3, "W1"): (2, 1, 1, Decimal(100), Decimal(50)), (3, None): (1, 1, 0, Decimal(0), Decimal(100)), (4, "W1"): (1, 0, 0, None, Decimal(0))}


def test_a_recalled_batch_is_followed_to_its_outlets(tables):
    known, _, scans, drops = tables
    found = {r.outlet_code: tuple(r)[3:] for r in orders.batch_recall_trace(scans, known, drops).collect()}
    assert found == {"SHOP": (2, 2, Decimal(7), at(3), at(8)), None: (2, 2, None, at(1), at(6))}


def test_reach_counts_a_basket_once_in_a_window(spark):
    chosen, rows = random.Random(4), []
    for number in range(40_000):
        day = DAY + dt.timedelta(chosen.choice([0, 1, 2, 30, 31]))
        rows.append((day, chosen.choice(["GT", None]), chosen.choice([None, "", f"b{chosen.randrange(15_000)}"]), f"s{number % 7}"))
    rows.append((None, "GT", "undated", "s"))
    calendar = [DAY + dt.timedelta(d) for d in range(-3, 40) if d != 1]
    sales = spark.createDataFrame(rows, "business_date date, channel string, basket_id string, outlet_code string")
    found = reach.rolling_reach(reach.daily_reach(sales), spark.createDataFrame([(d,) for d in calendar], "calendar_date date"), 3).collect()
    expected = defaultdict(lambda: (set(), set(), []))
    for day, channel, basket, outlet in rows:
        for later in calendar:
            if day and 0 <= (later - day).days < 3:
                for held, value in zip(expected[later, channel], (basket, outlet, 1)):
                    held.append(value) if isinstance(held, list) else held.add(value)
    assert {(r.calendar_date, r.channel): r.sales_lines for r in found} == {key: len(lines) for key, (_, _, lines) in expected.items()}
    for r in found:
        baskets, outlets, _ = expected[r.calendar_date, r.channel]
        assert r.approx_baskets == pytest.approx(len(baskets - {None}), rel=0.02) and round(r.approx_outlets) == len(outlets)
