"""History, facts and marts on small tables with known results. All rows are made up for the test."""

from __future__ import annotations

import datetime as dt

from sluice.operators import cdc, facts, marts


def day(n: int) -> dt.date:
    return dt.date(2025, 1, n)


def test_every_completeness_status(spark):
    audit = [(2, "OK", 5, 5, 50), (3, "OK", 5, 4, 50), (4, "OK", 5, 5, 50), (4, "REJECTED", 0, 0, 9), (5, "OK", 5, 5, 50), (6, "OK", 5, 5, 51), (7, "OK", 5, 5, 50), (7, "OK", 5, 5, 50)]
    audit = spark.createDataFrame([("reefer_telemetry", f"dt={day(n)}", s, o, a, o - a, b) for n, s, o, a, b in audit], "feed string, partition string, status string, observed_rows long, accepted_rows long, rejected_rows long, bytes long")
    manifest = spark.createDataFrame([("reefer_telemetry", f"dt={day(n)}", 5, 50) for n in (1, 2, 3, 4, 6, 7)], "feed string, partition string, row_count long, bytes long")
    calendar = spark.createDataFrame([(day(n),) for n in range(1, 9)], "calendar_date date")
    found = {r.partition: r for r in marts.feed_completeness(audit, manifest, calendar).where("feed = 'reefer_telemetry'").collect()}
    expected = {1: "MISSING_PARTITION", 2: "COMPLETE", 3: "ROW_REJECTIONS", 4: "UNREADABLE_FILE", 5: "NO_MANIFEST", 6: "MANIFEST_MISMATCH", 7: "MANIFEST_MISMATCH", 8: "MISSING_PARTITION"}
    assert {p: r.completeness_status for p, r in found.items()} == {f"dt={day(n)}": s for n, s in expected.items()}
    assert (found[f"dt={day(7)}"].expected_files, found[f"dt={day(7)}"].observed_rows) == (1, 10)


def test_silent_days_between_the_first_and_last_reading(spark):
    readings = spark.createDataFrame([("G", day(2)), ("G", day(6)), ("G", day(6)), ("H", day(4))], "gateway_id string, reading_date date")
    calendar = spark.createDataFrame([(day(n),) for n in (1, 2, 3, 4, 6, 7)], "calendar_date date")
    parts = [("reefer_telemetry", f"dt={day(3)}", "COMPLETE"), ("reefer_telemetry", f"dt={day(4)}", "MANIFEST_MISMATCH"), ("pos_transactions", f"ingest_date={day(4)}", "COMPLETE")]
    gaps = marts.gateway_gaps(readings, calendar, spark.createDataFrame(parts, "feed string, partition string, completeness_status string"))
    assert {(r.gateway_id, r.missing_date, r.gap_status) for r in gaps.collect()} == {("G", day(3), "GATEWAY_SILENCE"), ("G", day(4), "GATEWAY_SILENCE_OR_INCOMPLETE_PARTITION")}


def test_every_cycle_status(spark):
    events = {"fine": "S10 D40", "half": "S10", "back": "S40 D10", "twice": "S10 S20 D40", "other": "P10"}
    kinds = {"S": "STAGE", "D": "DISPATCH", "P": "PICK"}
    rows = [(order, "W", day(1), kinds[e[0]], f"2025-01-01 08:{e[1:]}:30") for order, found in events.items() for e in found.split()]
    scans = spark.createDataFrame(rows, "order_number string, warehouse_code string, business_date date, event_type string, at string").selectExpr("*", "cast(at as timestamp_ntz) as event_ts")
    found = {r.order_number: (r.cycle_status, r.cycle_minutes, r.stage_scans) for r in marts.warehouse_cycles(scans).collect()}
    assert found == {"fine": ("ELIGIBLE", 30.0, 1), "half": ("MISSING_BOUNDARY", None, 1), "back": ("NEGATIVE_DURATION", None, 1), "twice": ("AMBIGUOUS_BOUNDARY", None, 2), "other": ("MISSING_BOUNDARY", None, 0)}


def test_the_bridge_explains_each_difference(spark):
    """A copy of 10, a conflict of 7 and a sale of 10 that belongs to the week before."""
    line = "ingest_date date, channel string, quantity decimal(18,4), unit_price decimal(18,4)"
    lines = lambda *values: spark.createDataFrame([(day(10), "GT", v, 1) for v in values], "d date, c string, q int, p int").selectExpr("d as ingest_date", "c as channel", "cast(q as decimal(18,4)) as quantity", "cast(p as decimal(18,4)) as unit_price")
    assert lines(1).schema.simpleString() == spark.createDataFrame([], line).schema.simpleString()
    sales = spark.createDataFrame([(day(8), "GT", 10)], "business_date date, channel string, x int").selectExpr("business_date", "channel", "cast(x as decimal(38,8)) as gross_sales_inr")
    published = spark.createDataFrame([(day(8), "GT", 50.0), (day(15), "GT", 30.0), (day(15), "MT", 4.0)], "week_ending date, channel string, gross_sales_inr double")
    calendar = spark.createDataFrame([(day(2),), (day(14),)], "calendar_date date")
    bridge = marts.finance_bridge(lines(10, 10, 7), lines(10, 7), lines(10), sales, published, calendar)
    effects = ["duplicate_effect", "conflict_effect", "date_effect", "unexplained_residual", "total_variance", "partial_week"]
    found = {(r.week_ending.day, r.channel): tuple(int(r[e]) for e in effects) for r in bridge.collect()}
    assert found == {(8, "GT"): (0, 0, -10, 50, 40, 0), (15, "GT"): (10, 7, 10, 3, 30, 1), (15, "MT"): (0, 0, 0, 4, 4, 1)}


def test_history_breaks_ties_and_remembers_the_version_before(spark):
    changes = [("A", "GT", "I", 1, 1), ("A", "MT", "U", 5, 2), ("A", "ECOM", "U", 5, 3), ("A", "ECOM", "D", 9, 4), ("A", "GT", "I", 70, 5), ("B", None, "U", 3, 9)]
    changes = spark.createDataFrame([(*c[:3], dt.datetime(2025, 1, 1) + dt.timedelta(c[3]), c[4], "f", c[4]) for c in changes], "outlet_code string, channel string, __op string, __op_ts timestamp, __seq long, landing_file string, landing_row long")
    history = cdc.scd2_history(changes.repartition(3), "outlet_code", ("outlet_code", "channel"))
    found = sorted((r.outlet_code, r.valid_from.timetuple().tm_yday - 1, r.channel, r.valid_to and r.valid_to.timetuple().tm_yday - 1, r.is_deleted, r.previous_channel, r.previous_operation) for r in history.collect())
    assert found == [
        ("A", 1, "GT", 5, False, None, None), ("A", 5, "ECOM", 9, False, "GT", "I"), ("A", 9, "ECOM", 70, True, "ECOM", "U"), ("A", 70, "GT", None, False, "ECOM", "D"), ("B", 3, None, None, False, None, None),
    ]
    assert {r.outlet_code for r in cdc.scd2_current(history).collect()} == {"A", "B"}


def test_clocks_references_and_zones(spark):
    readings = spark.createDataFrame([("2.1.4", dt.datetime(2025, 1, 2, 6)), ("2.1.5", dt.datetime(2025, 1, 2, 6)), (None, dt.datetime(2025, 1, 2, 6))], "firmware_version string, reading_ts timestamp")
    assert {(r.firmware_version, r.corrected_ts.hour, r.reading_date) for r in facts.correct_clock(readings).collect()} == {("2.1.4", 23, day(1)), ("2.1.5", 6, day(2)), (None, 6, day(2))}
    lines, skus = spark.createDataFrame([("tea",), ("Tea",), (None,)], "sku string"), spark.createDataFrame([("tea",), ("tea",)], "sku string")
    assert {r.sku: r.missing for r in facts.flag_missing_reference(lines, skus, "sku", "missing").collect()} == {"tea": False, "Tea": True, None: True}
    scans = spark.createDataFrame([("NY",), ("none",), ("?",)], "warehouse_code string").selectExpr("*", "timestamp_ntz'2025-01-02 01:00:00' as event_ts")
    zones = spark.createDataFrame([("NY", "America/New_York"), ("none", None)], "warehouse_code string, timezone string")
    found = {r.warehouse_code: (r.event_ts_utc.strftime("%d %H:%M"), r.missing_warehouse_reference, r.business_date) for r in facts.localize_scans(scans, zones).collect()}
    assert found == {"NY": ("02 06:00", False, day(2)), "none": ("01 19:30", False, day(2)), "?": ("01 19:30", True, day(2))}
