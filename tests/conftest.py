"""Shared Spark session and helpers that write small landed tables for tests."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from sluice.session import configure

POS_COLUMNS = [
    ("txn_id", "string"), ("txn_line_no", "bigint"), ("basket_id", "string"), ("outlet_code", "string"),
    ("channel", "string"), ("sku_code", "string"), ("event_ts", "string"), ("qty", "string"),
    ("quantity_units", "string"), ("unit_price", "string"), ("discount_amount", "string"), ("tax_amount", "string"),
    ("uom", "string"), ("payment_mode", "string"), ("till_id", "bigint"), ("cashier_id", "string"),
    ("promo_code", "string"), ("loyalty_id", "string"), ("source_file", "string"), ("store_note", "string"),
]
TELEMETRY_COLUMNS = [
    ("device_id", "string"), ("vehicle_registration", "string"), ("telemetry_vendor", "string"),
    ("firmware_version", "string"), ("route_code", "string"), ("warehouse_code", "string"), ("gateway_id", "string"),
    ("reading_ts", "string"), ("temp_value", "double"), ("temp_c", "double"), ("temp_f", "double"),
    ("temp_unit", "string"), ("humidity_pct", "double"), ("door_open_flag", "bigint"), ("battery_pct", "double"),
    ("gps_lat", "double"), ("gps_lon", "double"),
]
WMS_COLUMNS = [
    ("scan_id", "string"), ("warehouse_code", "string"), ("event_type", "string"), ("order_number", "string"),
    ("sku_code", "string"), ("batch_id", "string"), ("qty_cases", "double"), ("pallet_id", "string"),
    ("dock_door", "bigint"), ("operator_id", "string"), ("handheld_device", "string"), ("event_ts", "string"),
]
OUTLET_COLUMNS = [
    ("outlet_code", "string"), ("outlet_name", "string"), ("channel", "string"), ("outlet_format", "string"),
    ("city", "string"), ("route_code", "string"), ("warehouse_code", "string"), ("credit_limit", "double"),
    ("credit_terms_days", "bigint"), ("gst_number", "string"), ("status", "string"), ("__op", "string"),
    ("__op_ts", "string"), ("__seq", "bigint"),
]
PRODUCT_COLUMNS = [
    ("sku_code", "string"), ("product_name", "string"), ("category", "string"), ("brand", "string"),
    ("case_pack", "double"), ("mrp", "double"), ("list_price", "double"), ("gst_rate_pct", "double"),
    ("shelf_life_days", "bigint"), ("is_chilled", "bigint"), ("status", "string"), ("__op", "string"),
    ("__op_ts", "string"), ("__seq", "bigint"),
]
ORDER_COLUMNS = [
    ("order_number", "string"), ("outlet_code", "string"), ("warehouse_code", "string"), ("route_code", "string"),
    ("order_date", "string"), ("requested_delivery_date", "string"), ("order_status", "string"),
    ("line_count", "bigint"), ("order_value_gross", "double"), ("discount_amount", "double"),
    ("tax_amount", "double"), ("source_system", "string"), ("__op", "string"), ("__op_ts", "string"),
    ("__seq", "bigint"),
]
FEED_TABLES = {
    "pos_transactions": ("pos_lines", "ingest_date", POS_COLUMNS),
    "reefer_telemetry": ("reefer_readings", "dt", TELEMETRY_COLUMNS),
    "wms_scan_events": ("wms_scans", "dt", WMS_COLUMNS),
    "erp_cdc/outlet_master": ("outlet_changes", "extract_date", OUTLET_COLUMNS),
    "erp_cdc/product_master": ("product_changes", "extract_date", PRODUCT_COLUMNS),
    "erp_cdc/sales_order_header": ("order_changes", "extract_date", ORDER_COLUMNS),
}


@pytest.fixture(scope="session")
def spark():
    session = (
        configure(SparkSession.builder.master("local[4]"))
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ckpt-"))
    yield session


@pytest.fixture(scope="session")
def test_data_dir():
    return os.environ["TEST_DATA_DIR"]


class LandedTables:
    """Builds a folder of landed tables: feed rows by file, the listing, lookups."""

    def __init__(self, spark, root):
        self.spark = spark
        self.root = root
        self.feeds = {feed: [] for feed in FEED_TABLES}
        self.files = []
        self.lookups = {}

    def file(self, feed, day, rows, columns=None, name="part-0.parquet", footer=None, readable=True):
        """Land ``rows`` (dicts of raw values) as one file of ``feed`` in partition ``day``."""
        table, key, schema = FEED_TABLES[feed]
        path = f"raw/{feed}/{key}={day}/{name}"
        cols = sorted(columns if columns is not None else {c for r in rows for c in r})
        for i, r in enumerate(rows, start=1):
            rec = {c: r.get(c) for c, _ in schema}
            rec[key] = dt.date.fromisoformat(day)
            rec["landing_file"] = path
            rec["landing_row"] = i
            self.feeds[feed].append(rec)
        footer_rows = None if not readable else (len(rows) if footer is None else footer)
        self.files.append(
            {
                "file_path": path,
                "feed": feed,
                "partition": f"{key}={day}",
                "bytes": 1000 + len(rows),
                "footer_rows": footer_rows,
                "columns": cols if readable else None,
                "modified_at": dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc),
            }
        )
        return path

    def lookup(self, name, rows, schema):
        self.lookups[name] = (rows, schema)

    def write(self):
        for feed, (table, key, schema) in FEED_TABLES.items():
            ddl = ", ".join(f"`{c}` {t}" for c, t in schema) + f", `{key}` date, landing_file string, landing_row bigint"
            self.spark.createDataFrame(self.feeds[feed], ddl).coalesce(1).write.mode("overwrite").parquet(f"{self.root}/{table}.parquet")
        files_ddl = "file_path string, feed string, partition string, bytes bigint, footer_rows bigint, columns array<string>, modified_at timestamp"
        self.spark.createDataFrame(self.files, files_ddl).write.mode("overwrite").parquet(f"{self.root}/landed_files.parquet")
        for name, (rows, schema) in self.lookups.items():
            self.spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(f"{self.root}/{name}.parquet")
        return self.root


@pytest.fixture
def landed(spark):
    return LandedTables(spark, tempfile.mkdtemp(prefix="landed-"))
