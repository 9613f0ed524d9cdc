"""Rule tests on small made-up rows, with brute-force versions of the set logic."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.testing import assertDataFrameEqual

from sluice.functions import parsing
from sluice.operators import dedup, facts, kpis, marts, validate
from sluice.plans import jobs


def _eval(spark, exprs: dict, values, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return df.selectExpr(*[f"{e} as {k}" for k, e in exprs.items()]).collect()


def test_numbers_and_integers(spark):
    from pyspark.sql.types import StringType

    value, bad = parsing.parse_number("x", StringType())
    got = _eval(spark, {"v": value, "b": bad}, [" 3 ", "3.0", "1,234", "NaN", "inf", "", None, "USD 12", "-2.5", "1e3"])
    assert [(r.v, r.b) for r in got] == [
        (Decimal("3"), False), (Decimal("3"), False), (None, True), (None, True), (None, True),
        (None, False), (None, False), (None, True), (Decimal("-2.5"), False), (Decimal("1000"), False),
    ]
    value, bad = parsing.parse_bigint("x", StringType())
    got = _eval(spark, {"v": value, "b": bad}, ["2.0", "2.5", "99999999999999999999", " 7 "])
    assert [(r.v, r.b) for r in got] == [(2, False), (None, True), (None, True), (7, False)]


def test_instants_and_local_times(spark):
    from pyspark.sql.types import StringType

    value, bad = parsing.parse_instant("x", StringType())
    got = _eval(spark, {"v": value, "b": bad}, ["2025-01-01T20:00:00Z", "2025-01-01 20:00:00+05:30", "2025-01-01T20:00:00", "2025", " "])
    assert [r.b for r in got] == [False, False, True, True, False]
    assert got[1].v == dt.datetime(2025, 1, 1, 14, 30)
    got = _eval(spark, {"v": value, "b": bad}, ["20250101T200000Z", "2025-01-01T20:00:00.123456789Z"])
    assert [(r.v, r.b) for r in got] == [(dt.datetime(2025, 1, 1, 20), False), (dt.datetime(2025, 1, 1, 20, 0, 0, 123456), False)]
    value, bad = parsing.parse_local("x", StringType())
    got = _eval(spark, {"v": value, "b": bad}, ["2025-01-02 10:00:00", "2025-01-02T10:00:00Z", "2025-01-02"])
    assert [r.b for r in got] == [False, True, False]
    value, bad = parsing.parse_date("x", StringType())
    got = _eval(spark, {"v": value, "b": bad}, ["2025-01-31", "31/01/2025", "20250131", "2025-02-30"])
    assert [(r.v, r.b) for r in got] == [(dt.date(2025, 1, 31), False), (None, True), (None, True), (None, True)]


def test_unicode_strip(spark):
    from pyspark.sql.types import StringType

    value, _ = parsing.parse_text("x", StringType())
    got = _eval(spark, {"v": value}, ["　 GT\t", "\xa0", "a b"])
    assert [r.v for r in got] == ["GT", None, "a b"]


def test_codes_are_sorted_without_a_function_call_for_each_pair(spark):
    codes = validate._sorted_codes(["case when x > 1 then 'MISSING:b' end", "case when x > 0 then 'MISSING:a' end", "case when x > 1 then 'MISSING:a' end"])
    found = spark.createDataFrame([(0,), (1,), (2,)], "x int").selectExpr("x", f"{codes} as codes")
    assert {r.x: r.codes for r in found.collect()} == {0: [], 1: ["MISSING:a"], 2: ["MISSING:a", "MISSING:b"]}
    assert "lambda" not in found._jdf.queryExecution().optimizedPlan().toString()


def test_telemetry_units_and_band_edges(spark, landed):
    base = {"device_id": "D", "telemetry_vendor": "COLDEYE", "firmware_version": "1", "warehouse_code": "W", "gateway_id": "G"}
    rows = [
        {**base, "reading_ts": "2025-01-01T00:00:01Z", "temp_value": 35.6},
        {**base, "reading_ts": "2025-01-01T00:00:02Z", "temp_value": 46.4},
        {**base, "reading_ts": "2025-01-01T00:00:03Z", "temp_value": 46.5},
        {**base, "reading_ts": "2025-01-01T00:00:04Z", "temp_value": float("nan")},
        {**base, "reading_ts": "2025-01-01T00:00:05Z", "temp_value": float("inf")},
    ]
    landed.file("reefer_telemetry", "2025-01-01", rows, columns=sorted(set(base) | {"reading_ts", "temp_value", "temp_unit"}), name="a.parquet")
    named = [
        {**base, "reading_ts": "2025-01-01T00:00:06Z", "temp_f": 50.0, "temp_unit": "C"},
        {**base, "reading_ts": "2025-01-01T00:00:07Z", "temp_c": 4.0},
    ]
    landed.file("reefer_telemetry", "2025-01-01", named, columns=sorted(set(base) | {"reading_ts", "temp_c", "temp_f", "temp_unit"}), name="b.parquet")
    root = landed.write()
    readings = {r.reading_ts.second: r for r in jobs.telemetry_readings(spark, root).collect()}
    assert readings[1].temperature_c == Decimal("2.000000") and readings[1].is_below_band is False
    assert readings[2].is_excursion is False and readings[3].is_excursion is True
    assert readings[4].temperature_c is None and readings[4].is_excursion is None
    assert readings[7].temp_unit == "C" and readings[7].unit_resolution_method == "COLUMN"
    assert {"MISSING:temp_unit", "UNIT_FROM_COLUMN"} <= set(readings[7].issues)
    assert readings[1].unit_resolution_method == "VENDOR_CONVENTION"
    reasons = {r.source_row: r.reasons for r in jobs.quarantined_rows(spark, root).collect()}
    assert reasons[5] == ["INVALID_TYPE:temp_value"]
    assert reasons[1] == ["UNIT_METADATA_CONFLICT"]


def _brute_staged(rows, keyed):
    first = {}
    for r in rows:
        pos = (r["landing_file"], r["landing_row"])
        if r["payload_hash"] not in first or pos < first[r["payload_hash"]][0]:
            first[r["payload_hash"]] = (pos, r)
    kept = [r for _, r in first.values()]
    if not keyed:
        return sorted((r["landing_file"], r["landing_row"]) for r in kept)
    by_key = {}
    for r in kept:
        by_key.setdefault(r["k"], []).append(r)
    return sorted((r["landing_file"], r["landing_row"]) for rs in by_key.values() if len(rs) == 1 for r in rs)


@pytest.mark.parametrize("seed", [1, 2])
def test_staging_matches_brute_force(spark, seed):
    rnd = random.Random(seed)
    rows = []
    for i in range(400):
        k = rnd.choice(["hot"] * 5 + [f"k{j}" for j in range(30)])
        h = f"{k}-{rnd.randint(0, 2 if k.startswith('k1') else 0)}"
        rows.append({"k": k, "payload_hash": h, "landing_file": f"raw/f{rnd.randint(0, 9)}", "landing_row": i})
    df = spark.createDataFrame(rows, "k string, payload_hash string, landing_file string, landing_row bigint")
    got = sorted((r.landing_file, r.landing_row) for r in dedup.staged_rows(df, ["k"]).collect())
    assert got == _brute_staged(rows, True)
    got = sorted((r.landing_file, r.landing_row) for r in dedup.staged_rows(df, []).collect())
    assert got == _brute_staged(rows, False)


def test_staging_shuffles_rows_once(spark):
    rows = spark.range(9).selectExpr("id % 4 as k", "'file' as landing_file", "id as landing_row", "string(id % 4) as payload_hash")
    staged = dedup.staged_rows(rows, ["k"])
    assert staged.columns == rows.columns and sorted(r.landing_row for r in staged.collect()) == [0, 1, 2, 3]
    assert staged._jdf.queryExecution().sparkPlan().toString().count("Join") == 0


@pytest.mark.parametrize("keys", [["k", "n"], []])
def test_only_rows_of_repeated_keys_are_staged_together(spark, keys):
    rows = spark.range(6000).selectExpr(
        "if(id % 50 = 0, null, string(id % 5900)) as k", "id % 5900 % 7 as n", "string(id % 5950) as payload_hash", "'file' as landing_file", "id as landing_row"
    )
    marks = dedup.repeated_keys(rows, keys)
    single, repeated = dedup.single_rows(rows, keys, marks), dedup.repeated_rows(rows, keys, marks)
    assert "SortMergeJoin" not in single._jdf.queryExecution().sparkPlan().toString()
    assert single.count() + repeated.count() == 6000 and repeated.count() < 400
    assertDataFrameEqual(single.unionByName(dedup.staged_rows(repeated, keys)), dedup.staged_rows(rows, keys))
    if not keys:
        assertDataFrameEqual(single.unionByName(dedup.dedup_exact(repeated)), dedup.dedup_exact(rows).select(rows.columns))


def test_point_in_time_join_matches_brute_force(spark):
    rnd = random.Random(7)
    start = dt.datetime(2025, 1, 1)
    versions = []
    for outlet in ["HOT", "A", "B"]:
        t = start
        for v in range(rnd.randint(1, 6)):
            versions.append((outlet, t, f"C{v}", f"W{v}", rnd.random() < 0.2))
            t = t + dt.timedelta(days=rnd.randint(0, 70), hours=rnd.randint(1, 23))
    versions.sort()
    hist = []
    for i, (o, t, ch, wh, deleted) in enumerate(versions):
        nxt = versions[i + 1][1] if i + 1 < len(versions) and versions[i + 1][0] == o else None
        hist.append((o, t, nxt, ch, wh, deleted))
    history = spark.createDataFrame(hist, "outlet_code string, valid_from timestamp, valid_to timestamp, channel string, warehouse_code string, is_deleted boolean")
    sales = [(i, rnd.choice(["HOT", "HOT", "A", "B", "Z"]), start + dt.timedelta(hours=rnd.randint(-50, 24 * 300))) for i in range(300)]
    facts_df = spark.createDataFrame(sales, "id int, outlet_code string, event_ts timestamp")
    got = {r["id"]: (r["__h_channel"], r["__h_matched"]) for r in facts.point_in_time_join(facts_df, history).collect()}
    assert len(got) == len(sales)
    for i, o, ts in sales:
        match = [h for h in hist if h[0] == o and not h[5] and h[1] <= ts and (h[2] is None or ts < h[2])]
        assert got[i] == ((match[0][3], True) if match else (None, False))


def test_week_labels_truncate_toward_zero(spark):
    df = spark.createDataFrame([(dt.date(2025, 1, 8), d) for d in [dt.date(2025, 1, 8), dt.date(2025, 1, 9), dt.date(2024, 12, 27), dt.date(2024, 12, 26)]], "a date, d date")
    got = [r.w for r in df.select(marts.anchored_week(F.col("d"), F.col("a")).alias("w")).collect()]
    assert got == [dt.date(2025, 1, 8), dt.date(2025, 1, 15), dt.date(2025, 1, 8), dt.date(2025, 1, 1)]


def test_kpi_parameters_are_refused():
    with pytest.raises(ValueError):
        kpis.check_parameters("2025-02-01", "2025-01-01")
    with pytest.raises(ValueError):
        kpis.check_parameters("2025-01-01", "2025-02-01", "RETAIL")


def test_bounded_result_flags_truncation(spark):
    rows, flag = kpis.bounded_result(spark.range(10).orderBy("id"), 3)
    assert [r.id for r in rows.collect()] == [0, 1, 2]
    assert flag.first().truncated is True
    with pytest.raises(ValueError):
        kpis.bounded_result(spark.range(1), 0)
