"""One week of a small market's feeds, from landed rows to marts. All rows are made up for the test."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from sluice.operators import cdc, marts, quality
from sluice.plans import build
from sluice.plans.jobs import model
from tests.conftest import LandedTables

KIOSK = {"outlet_code": "KIOSK-7", "outlet_name": "Kiosk", "channel": "GT", "route_code": "R4", "warehouse_code": "PUNE", "status": "ACTIVE"}
SALE = {"outlet_code": "KIOSK-7", "channel": "GT", "sku_code": "JUICE", "unit_price": "12.50", "discount_amount": "0", "tax_amount": "0", "payment_mode": "CASH", "uom": "EA"}
READING = {"device_id": "TRUCK-3", "warehouse_code": "PUNE", "gateway_id": "GW-5", "firmware_version": "3.0.0", "route_code": "R4", "door_open_flag": 0}


@pytest.fixture(scope="module")
def week(spark):
    tables = LandedTables(spark, tempfile.mkdtemp(prefix="week-"))
    sale = lambda txn, quantity, at, **more: SALE | {"txn_id": txn, "txn_line_no": 1, "basket_id": txn, "quantity_units": quantity, "event_ts": at} | more
    sold = [
        sale("A", "6", "2025-11-03T19:10:00Z"),
        sale("B", "2", "2025-11-04T06:00:00+05:30", uom="CS", discount_amount="5"),
        sale("C", "-1", "2025-11-04T07:00:00Z", sku_code="UNLISTED", uom="CS"),
        sale("D", "1", "2025-11-04T08:00:00Z"),
        sale("D", "9", "2025-11-04T08:00:00Z"),
        sale("E", "1", "2025-11-04T08:00:00"),
    ]
    tables.file("pos_transactions", "2025-11-04", sold)
    tables.file("pos_transactions", "2025-11-06", [sold[0]], name="again.parquet")
    reading = lambda minute, vendor, value, **more: READING | {"telemetry_vendor": vendor, "temp_value": value, "reading_ts": f"2025-11-04T09:{minute}:00Z"} | more
    tables.file("reefer_telemetry", "2025-11-04", [reading("00", "THERMLOG", 5.0), reading("10", "COLDEYE", 50.0), reading("20", "COLDEYE", 32.0, temp_unit="C")])
    scan = lambda n, order, kind, at: {"scan_id": n, "warehouse_code": "PUNE", "event_type": kind, "order_number": order, "sku_code": "JUICE", "qty_cases": 1.0, "event_ts": at}
    scans = [scan("1", "O-1", "STAGE", "2025-11-04T10:00:00"), scan("2", "O-1", "DISPATCH", "2025-11-04T10:25:00"), scan("3", "O-2", "DISPATCH", "2025-11-04T11:00:00")]
    tables.file("wms_scan_events", "2025-11-04", scans)
    change = lambda op, at, seq, row: row | {"__op": op, "__op_ts": at, "__seq": seq}
    tables.file("erp_cdc/outlet_master", "2025-11-01", [change("I", "2025-10-01T00:00:00Z", 1, KIOSK), change("U", "2025-11-04T05:00:00Z", 2, KIOSK | {"channel": "MT", "warehouse_code": "NASHIK"})])
    tables.file("erp_cdc/product_master", "2025-11-01", [change("I", "2025-10-01T00:00:00Z", 1, {"sku_code": "JUICE", "product_name": "Juice", "case_pack": 20.0, "is_chilled": 1, "status": "ACTIVE"})])
    order = {"order_number": "O-1", "outlet_code": "KIOSK-7", "warehouse_code": "PUNE", "order_date": "2025-11-03", "order_status": "OPEN", "order_value_gross": 217.0, "source_system": "PARTNER_API"}
    tables.file("erp_cdc/sales_order_header", "2025-11-04", [change("I", "2025-11-03T10:00:00Z", 4, order), change("D", "2025-11-03T09:00:00Z", 5, order)])
    tables.lookup("uom_factors", [("JUICE", 20.0, "EA", "CS")], "sku_code string, eaches_per_case double, base_uom string, case_uom string")
    tables.lookup("warehouses", [("PUNE", "Pune", None)], "warehouse_code string, warehouse_name string, timezone string")
    days = [(dt.date(2025, 11, 3) + dt.timedelta(d), "FY26", "Q3", 8, 45, d + 1, 0) for d in range(7)]
    tables.lookup("fiscal_days", days, "calendar_date date, fiscal_year string, fiscal_quarter string, fiscal_month_no bigint, iso_week bigint, day_of_week bigint, is_weekend bigint")
    tables.lookup("finance_weekly", [(dt.date(2025, 11, 5), "GT", 500.0, 1.0, 1)], "week_ending date, channel string, gross_sales_inr double, units_sold double, basket_count bigint")
    tables.lookup("manifest_files", [(tables.files[0]["file_path"], "pos_transactions", "ingest_date=2025-11-04", 6, 1006)], "file_path string, feed string, partition string, row_count bigint, bytes bigint")
    return model(spark, tables.write())


def test_sales_keep_one_copy_and_no_conflicts(week):
    sales = {r.txn_id: r for r in week.sales().collect()}
    assert set(sales) == {"A", "B", "C"}
    assert [sales[k].gross_sales_inr for k in "ABC"] == [Decimal("75"), Decimal("25"), Decimal("-12.5")]
    assert sales["B"].net_sales_inr == Decimal("20") and sales["B"].units_eaches == Decimal("40")
    assert sales["C"].unit_status == "MISSING_CONVERSION"
    assert sales["A"].business_date == dt.date(2025, 11, 4)
    assert [sales[k].warehouse_code for k in "ABC"] == ["PUNE", "PUNE", "NASHIK"]
    assert [(r.business_key, r.raw_rows) for r in week.key_conflicts().collect()] == [("D|1", 2)]
    assert [r.source_row for r in week.all_quarantined().collect()] == [6]


def test_daily_marts(week):
    daily = {(r.channel, r.warehouse_code): r for r in week.sales_daily().collect()}
    assert daily["GT", "PUNE"].gross_sales_inr == Decimal("100") and daily["GT", "PUNE"].sales_lines == 2
    cold = {r.telemetry_vendor: r for r in week.cold_chain_daily().collect()}
    assert (cold["THERMLOG"].excursion_readings, cold["COLDEYE"].readings, cold["COLDEYE"].excursion_readings) == (0, 2, 2)
    cycles = {r.order_number: r for r in week.warehouse_cycles().collect()}
    assert (cycles["O-1"].cycle_status, cycles["O-1"].cycle_minutes, cycles["O-2"].cycle_status) == ("ELIGIBLE", 25.0, "MISSING_BOUNDARY")


def test_delete_wins_on_sequence(week):
    order = week.current_orders().first()
    assert order.is_deleted and order.deletion_timestamp_exception and order.comparable_order_value_inr == Decimal("200")


def test_completeness_and_gaps(week):
    status = {(r.feed, str(r.partition)): r for r in week.feed_completeness().collect() if r.feed == "pos_transactions"}
    assert "ROW_REJECTIONS" in {r.completeness_status for r in status.values()}
    assert dt.date(2025, 11, 4) not in {r.missing_date for r in week.gateway_gaps().collect()}


def test_latest_state_drops_deleted_keys(spark):
    rows = [("a", "I", 1, 1), ("a", "D", 2, 2), ("b", "D", 1, 1), ("b", "I", 2, 2)]
    changes = spark.createDataFrame(rows, "sku_code string, __op string, __op_ts int, __seq int")
    assert [r.sku_code for r in cdc.cdc_latest(changes, "sku_code").collect()] == ["b"]


def test_every_null_key_is_reported(spark):
    keys = spark.createDataFrame([(None,), (None,), ("x",), ("x",), ("y",)], "code string")
    found = quality.key_violations(keys, "lookup", "code").collect()
    assert sorted((r.check, r.key_value) for r in found if r.key_value) == [("DUPLICATE_KEY", "x")]
    assert sum(r.check == "NULL_KEY" for r in found) == 2


def test_unusual_day_is_flagged(spark):
    days = spark.range(21).selectExpr("date_add(date'2025-06-01', cast(id as int)) as business_date", "'GT' as channel", "cast(if(id = 20, 900, 100 + id % 3) as decimal(38,8)) as gross_sales_inr")
    assert [r.business_date for r in marts.sales_anomalies(days).collect()] == [dt.date(2025, 6, 21)]


def test_invariants_fire(spark):
    one = spark.range(1)
    sales = spark.createDataFrame([("t", 1), ("t", 1)], "txn_id string, txn_line_no int")
    history = one.selectExpr("2 as valid_from", "1 as valid_to")
    cycles = one.selectExpr("'ELIGIBLE' as cycle_status", "-1.0D as cycle_minutes")
    parts = ["duplicate_effect", "conflict_effect", "date_effect", "unexplained_residual"]
    bridge = one.select(F.lit(5.0).alias("total_variance"), *(F.lit(1.0).alias(p) for p in parts))
    cold = one.selectExpr("2 as excursion_readings", "1 as valid_readings")
    daily = one.selectExpr("2 as units_eligible_lines", "1 as sales_lines")
    assert quality.invariant_violations(sales, history, cycles, bridge, cold, daily).distinct().count() == 6


def test_run_ids_differ_and_grow(spark, tmp_path):
    ids = [build.next_run_id(spark, str(tmp_path)) for _ in range(3)]
    assert ids == sorted(set(ids))
