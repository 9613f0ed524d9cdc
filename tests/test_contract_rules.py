"""Every rule of every feed contract, broken once in a row that is otherwise valid. All rows are made up for the test."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

from pyspark.sql import functions as F

from sluice.operators.contracts import FEEDS
from sluice.plans import jobs
from tests.conftest import FEED_TABLES

DAY = "2026-02-03"
SAMPLES = {"text": "some text", "bigint": 1, "numeric": 3.5, "instant": f"{DAY}T04:05:06Z", "local": f"{DAY}T04:05:06", "date": DAY}


def source(contract, field) -> str:
    """The column that carries a field in files of the latest version."""
    latest = contract.versions[-1].needs if contract.versions else None
    return latest if latest in field.aliases else field.sources[0]


def broken_rows(contract, types: dict) -> list[tuple[dict, list[str]]]:
    """A valid row, then one for each rule, with the reasons to expect."""
    physical = lambda column, value: str(value) if types[column] == "string" else value
    valid = {source(contract, f): physical(source(contract, f), f.enum[0] if f.enum else SAMPLES[f.kind]) for f in contract.fields}
    rows = [(valid, [])]
    for f in contract.fields:
        column = source(contract, f)
        breaks = {}
        if f.required:
            breaks[None] = ["MISSING"]
        if f.enum:
            breaks[physical(column, "Some Text" if f.kind == "text" else 77)] = ["UNKNOWN_VALUE"]
        if f.bounds:
            breaks[physical(column, f.bounds[1] + 0.5 if f.kind == "numeric" else f.bounds[1] + 1)] = ["OUT_OF_RANGE"]
        if f.kind in ("instant", "local", "date") or f.kind == "numeric" and types[column] == "string":
            breaks["next week"] = ["INVALID_TYPE"] + ["MISSING"] * f.required
        rows += [(valid | {column: value}, [f"{code}:{f.name}" for code in codes]) for value, codes in breaks.items()]
    return rows


def test_each_broken_rule_is_named(spark, landed):
    expected, valid = {}, {}
    for feed, contract in FEEDS.items():
        rows = broken_rows(contract, dict(FEED_TABLES[feed][2]))
        landed.file(feed, DAY, [row for row, _ in rows], columns=sorted(rows[0][0]))
        expected |= {(feed, i): codes for i, (_, codes) in enumerate(rows, 1) if codes}
        valid[feed] = rows[0][0]
    root = landed.write()
    found = {(r.feed, r.source_row): r for r in jobs.quarantined_rows(spark, root).collect()}
    assert {key: list(r.reasons) for key, r in found.items()} == expected
    assert {code.split(":")[0] for codes in expected.values() for code in codes} == {"MISSING", "UNKNOWN_VALUE", "OUT_OF_RANGE", "INVALID_TYPE"}
    payload = json.loads(found["pos_transactions", 2].payload)
    assert payload["channel"] == valid["pos_transactions"]["channel"] and payload.get("txn_id") is None
    audit = {r.feed: (r.status, r.observed_rows, r.accepted_rows) for r in jobs.file_audit(spark, root).collect()}
    assert audit == {feed: ("OK", 1 + sum(f == feed for f, _ in expected), 1) for feed in FEEDS}


def test_one_value_under_two_names(spark, landed):
    """Both quantity columns may be filled if they agree, and signs and commas are judged on the text."""
    valid = broken_rows(FEEDS["pos_transactions"], dict(FEED_TABLES["pos_transactions"][2]))[0][0]
    pairs = [("4", "4.0"), ("4", "5"), (None, "-6"), ("7", None), ("8,000", None)]
    rows = [valid | {"txn_line_no": i, "qty": a, "quantity_units": b} for i, (a, b) in enumerate(pairs)]
    landed.file("pos_transactions", DAY, rows)
    root = landed.write()
    accepted = {r.txn_line_no: r for r in jobs.ingest_pos(spark, root).collect()}
    assert {k: r.quantity for k, r in accepted.items()} == {0: Decimal(4), 2: Decimal(-6), 3: Decimal(7)}
    assert "NEGATIVE_REVIEW:quantity" in accepted[2].issues and "NEGATIVE_REVIEW:quantity" not in accepted[0].issues
    assert {r.source_row: list(r.reasons) for r in jobs.quarantined_rows(spark, root).collect()} == {2: ["ALIAS_CONFLICT:quantity"], 5: ["INVALID_TYPE:quantity"]}


def test_damaged_and_unreadable_files_are_rejected_whole(spark, landed):
    valid = broken_rows(FEEDS["wms_scan_events"], dict(FEED_TABLES["wms_scan_events"][2]))[0][0]
    landed.file("wms_scan_events", DAY, [valid], name="good.parquet")
    landed.file("wms_scan_events", DAY, [valid, valid], name="cut.parquet", footer=3)
    landed.file("wms_scan_events", DAY, [], name="empty.parquet", readable=False)
    landed.file("wms_scan_events", DAY, [valid], name="narrow.parquet", columns=sorted(set(valid) - {"scan_id"}))
    root = landed.write()
    audit = {r.source_file.rsplit("/", 1)[1]: (r.status == "OK", r.observed_rows) for r in jobs.file_audit(spark, root).collect()}
    assert audit == {"good.parquet": (True, 1), "cut.parquet": (False, 0), "empty.parquet": (False, 0), "narrow.parquet": (False, 0)}
    assert jobs.ingest_wms(spark, root).count() == 1


def test_one_day_is_read_alone(spark, test_data_dir):
    """The date reaches the scans of both the rows and their count, and no payload is carried along."""
    data, day = f"{test_data_dir}/sf0.001", dt.date(2026, 1, 15)
    found = jobs.ingest_pos(spark, data, day, day)
    plan = found._jdf.queryExecution().toString()
    scans = [line for line in plan.split("== Physical Plan ==")[1].splitlines() if "pos_lines" in line and "PushedFilters" in line]
    assert scans and all("GreaterThanOrEqual(ingest_date,2026-01-15)" in line for line in scans) and "__raw_" not in plan
    whole = jobs.ingest_pos(spark, data).where(F.col("ingest_date") == day)
    assert sorted(map(str, found.collect())) == sorted(map(str, whole.collect())) != []
