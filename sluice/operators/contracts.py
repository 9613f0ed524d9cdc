"""Declared contracts of the six landed feeds.

A contract names the target fields with their kinds, the required fields, the
accepted physical aliases, enumerations, inclusive ranges and fields whose
negative values are flagged for review.  The validation job, the file audit and
the staging jobs are all driven from these objects, so adding a field or a feed
is a change here only.

Kinds: ``text``, ``bigint``, ``numeric``, ``date``, ``instant`` (text that must
carry ``Z`` or an offset) and ``local`` (site wall-clock text that must not).
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class Field:
    name: str
    kind: str
    required: bool = False
    aliases: tuple[str, ...] = ()
    enum: tuple = ()
    bounds: tuple | None = None
    review_negative: bool = False

    @property
    def sources(self) -> tuple[str, ...]:
        """Physical column names that may carry this field, in priority order."""
        return self.aliases or (self.name,)


@dataclass(frozen=True)
class Version:
    """A schema version chosen by partition date, with the alias it needs."""

    name: str
    before: str | None
    needs: str


@dataclass(frozen=True)
class FeedContract:
    feed: str
    name: str
    source_table: str
    partition: str
    key: tuple[str, ...]
    fields: tuple[Field, ...]
    numeric_type: str = "decimal(18,4)"
    versions: tuple[Version, ...] = ()
    vendor_units: tuple[tuple[str, str], ...] = ()
    unit_columns: tuple[tuple[str, str], ...] = ()

    @property
    def required(self) -> tuple[str, ...]:
        return tuple(f.name for f in self.fields if f.required)

    @property
    def field_names(self) -> tuple[str, ...]:
        return tuple(f.name for f in self.fields)

    @property
    def known_columns(self) -> frozenset[str]:
        """Physical names that are never reported as unknown."""
        names = set(self.field_names) | {self.partition}
        for f in self.fields:
            names.update(f.aliases)
        return frozenset(names)

    @property
    def physical_columns(self) -> tuple[str, ...]:
        """Physical columns the contract reads, fields first, then aliases."""
        seen: list[str] = []
        for f in self.fields:
            for name in f.sources:
                if name not in seen:
                    seen.append(name)
        return tuple(seen)

    def spark_type(self, f: Field) -> str:
        return {
            "text": "string",
            "bigint": "bigint",
            "numeric": self.numeric_type,
            "date": "date",
            "instant": "timestamp",
            "local": "timestamp_ntz",
        }[f.kind]


def _text(name, **kw):
    return Field(name, "text", **kw)


# Allowed values of the enumerated fields, case-sensitive.
CHANNELS = ("GT", "MT", "HORECA", "ECOM")
UOMS = ("EA", "CS")
VENDORS = ("THERMLOG", "COLDEYE")
TEMP_UNITS = ("C", "F")
FLAGS = (0, 1)
EVENT_TYPES = ("RECEIVE", "PUTAWAY", "PICK", "PACK", "STAGE", "DISPATCH")
OPERATIONS = ("I", "U", "D")
SOURCE_SYSTEMS = ("SFA_MOBILE", "ERP_WEB", "PARTNER_API")

# POS files landed before this date are pos-v1 (quantity in qty), later ones pos-v2.
POS_SCHEMA_CUTOVER = "2025-10-01"

POS = FeedContract(
    feed="pos_transactions",
    name="pos",
    source_table="pos_lines",
    partition="ingest_date",
    key=("txn_id", "txn_line_no"),
    fields=(
        _text("txn_id", required=True),
        Field("txn_line_no", "bigint", required=True),
        _text("basket_id"),
        _text("outlet_code", required=True),
        _text("channel", required=True, enum=CHANNELS),
        _text("sku_code", required=True),
        Field("event_ts", "instant", required=True),
        Field("quantity", "numeric", aliases=("qty", "quantity_units"), review_negative=True),
        Field("unit_price", "numeric", review_negative=True),
        Field("discount_amount", "numeric", review_negative=True),
        Field("tax_amount", "numeric", review_negative=True),
        _text("uom", enum=UOMS),
        _text("payment_mode"),
        Field("till_id", "bigint"),
        _text("cashier_id"),
        _text("promo_code"),
        _text("loyalty_id"),
        _text("source_file"),
    ),
    versions=(
        Version("pos-v1", POS_SCHEMA_CUTOVER, "qty"),
        Version("pos-v2", None, "quantity_units"),
    ),
)

TELEMETRY = FeedContract(
    feed="reefer_telemetry",
    name="telemetry",
    source_table="reefer_readings",
    partition="dt",
    key=(),
    numeric_type="decimal(18,6)",
    fields=(
        _text("device_id", required=True),
        _text("vehicle_registration"),
        _text("telemetry_vendor", required=True, enum=VENDORS),
        _text("firmware_version", required=True),
        _text("route_code"),
        _text("warehouse_code", required=True),
        _text("gateway_id", required=True),
        Field("reading_ts", "instant", required=True),
        Field("temp_value", "numeric", aliases=("temp_value", "temp_c", "temp_f")),
        _text("temp_unit", enum=TEMP_UNITS),
        Field("humidity_pct", "numeric", bounds=(0, 100)),
        Field("door_open_flag", "bigint", enum=FLAGS),
        Field("battery_pct", "numeric", bounds=(0, 100)),
        Field("gps_lat", "numeric", bounds=(-90, 90)),
        Field("gps_lon", "numeric", bounds=(-180, 180)),
    ),
    # Unit each vendor reports in when a reading states none.
    vendor_units=(("THERMLOG", "C"), ("COLDEYE", "F")),
    # Alias columns whose name states the unit of the temperature.
    unit_columns=(("temp_c", "C"), ("temp_f", "F")),
)

WMS = FeedContract(
    feed="wms_scan_events",
    name="wms",
    source_table="wms_scans",
    partition="dt",
    key=("scan_id",),
    fields=(
        _text("scan_id", required=True),
        _text("warehouse_code", required=True),
        _text("event_type", required=True, enum=EVENT_TYPES),
        _text("order_number", required=True),
        _text("sku_code", required=True),
        _text("batch_id"),
        Field("qty_cases", "numeric", review_negative=True),
        _text("pallet_id"),
        Field("dock_door", "bigint"),
        _text("operator_id"),
        _text("handheld_device"),
        Field("event_ts", "local", required=True),
    ),
)

_CHANGE_FIELDS = (
    _text("__op", required=True, enum=OPERATIONS),
    Field("__op_ts", "instant", required=True),
    Field("__seq", "bigint", required=True),
)

OUTLETS = FeedContract(
    feed="erp_cdc/outlet_master",
    name="outlet",
    source_table="outlet_changes",
    partition="extract_date",
    key=("outlet_code", "__op_ts", "__seq"),
    fields=(
        _text("outlet_code", required=True),
        _text("outlet_name"),
        _text("channel", enum=CHANNELS),
        _text("outlet_format"),
        _text("city"),
        _text("route_code"),
        _text("warehouse_code"),
        Field("credit_limit", "numeric"),
        Field("credit_terms_days", "bigint"),
        _text("gst_number"),
        _text("status"),
    )
    + _CHANGE_FIELDS,
)

PRODUCTS = FeedContract(
    feed="erp_cdc/product_master",
    name="product",
    source_table="product_changes",
    partition="extract_date",
    key=("sku_code", "__op_ts", "__seq"),
    fields=(
        _text("sku_code", required=True),
        _text("product_name"),
        _text("category"),
        _text("brand"),
        Field("case_pack", "numeric"),
        Field("mrp", "numeric"),
        Field("list_price", "numeric"),
        Field("gst_rate_pct", "numeric"),
        Field("shelf_life_days", "bigint"),
        Field("is_chilled", "bigint", enum=FLAGS),
        _text("status"),
    )
    + _CHANGE_FIELDS,
)

ORDERS = FeedContract(
    feed="erp_cdc/sales_order_header",
    name="orders",
    source_table="order_changes",
    partition="extract_date",
    key=("order_number", "__op_ts", "__seq"),
    fields=(
        _text("order_number", required=True),
        _text("outlet_code"),
        _text("warehouse_code"),
        _text("route_code"),
        Field("order_date", "date"),
        Field("requested_delivery_date", "date"),
        _text("order_status"),
        Field("line_count", "bigint"),
        Field("order_value_gross", "numeric"),
        Field("discount_amount", "numeric"),
        Field("tax_amount", "numeric"),
        _text("source_system", enum=SOURCE_SYSTEMS),
    )
    + _CHANGE_FIELDS,
)

FEEDS: dict[str, FeedContract] = {c.feed: c for c in (POS, TELEMETRY, WMS, OUTLETS, PRODUCTS, ORDERS)}
KEYED_FEEDS = tuple(c for c in FEEDS.values() if c.key)

# Provenance columns carried by every landed feed row.
LANDING_FILE = "landing_file"
LANDING_ROW = "landing_row"


@dataclass(frozen=True)
class Lookups:
    """Names of the lookup tables and their unique keys."""

    keys: dict = field(
        default_factory=lambda: {
            "uom_factors": "sku_code",
            "warehouses": "warehouse_code",
            "fiscal_days": "calendar_date",
            "manifest_files": "file_path",
        }
    )
