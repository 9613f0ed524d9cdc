"""Fact enrichment: business dates, revenue, unit conversion, point-in-time joins.

Lookups (unit factors, warehouses, current products, outlet versions) are
joined with a broadcast only after a row-count check; beyond the limit the
joins stay shuffle joins that adaptive execution can split when skewed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.sources.tables import bounded_broadcast, broadcast_if

# Zone in which sales are dated and scans default to.
BUSINESS_ZONE = "Asia/Kolkata"
UNKNOWN = "UNKNOWN"
MONEY = "decimal(38,8)"


def assign_business_date(df: DataFrame, ts: str = "event_ts", zone: str = BUSINESS_ZONE) -> DataFrame:
    """``business_date`` is the local date of the instant; ``late_arrival`` if ingested later."""
    business_date = F.to_date(F.from_utc_timestamp(F.col(ts), zone))
    return df.withColumn("business_date", business_date)


def line_revenue(df: DataFrame) -> DataFrame:
    """Gross is quantity times price whatever the unit; net subtracts the discount."""
    gross = (F.col("quantity") * F.col("unit_price")).cast(MONEY)
    return df.withColumns(
        {
            "gross_sales_inr": gross,
            "net_sales_inr": (gross - F.col("discount_amount")).cast(MONEY),
        }
    )


def convert_units(df: DataFrame, factors: DataFrame) -> DataFrame:
    """``units_eaches`` from EA quantities and CS quantities times the SKU's eaches per case.

    ``unit_status`` names the first reason a line has no units:
    MISSING_SOURCE_UOM, MISSING_QUANTITY, MISSING_CONVERSION, else CONVERTED_OR_EA.
    """
    f = factors.select(
        F.col("sku_code").alias("__factor_sku"),
        F.col("eaches_per_case").cast("decimal(20,8)").alias("__eaches_per_case"),
    )
    f = bounded_broadcast(f)
    joined = df.join(f, df["sku_code"] == f["__factor_sku"], "left")
    uom, qty, factor = F.col("uom"), F.col("quantity"), F.col("__eaches_per_case")
    units = F.when(uom == "EA", qty.cast(MONEY)).when(uom == "CS", (qty * factor).cast(MONEY))
    status = (
        F.when(uom.isNull(), F.lit("MISSING_SOURCE_UOM"))
        .when(qty.isNull(), F.lit("MISSING_QUANTITY"))
        .when((uom == "CS") & factor.isNull(), F.lit("MISSING_CONVERSION"))
        .otherwise(F.lit("CONVERTED_OR_EA"))
    )
    return joined.withColumns({"units_eaches": units, "unit_status": status}).drop("__factor_sku", "__eaches_per_case")


def point_in_time_join(
    facts: DataFrame,
    history: DataFrame,
    key: str = "outlet_code",
    ts: str = "event_ts",
    attributes: tuple[str, ...] = ("channel", "warehouse_code"),
    prefix: str = "__h_",
) -> DataFrame:
    """Attach the non-deleted version valid at ``ts`` (``valid_from <= ts < valid_to``).

    A range join on one key would test every sale against every version of its
    key, and a hot key would hold most sales.  Closed versions are therefore
    cut into calendar-month bins and joined on (key, month) before the range
    test, so each sale meets only the few versions overlapping its month; the
    open version of a key (at most one) is joined on the key alone.  A sale
    matches at most one version because versions of a key never overlap.
    Adds ``<prefix><attribute>`` columns and ``<prefix>matched``.
    """
    live = history.filter(~F.col("is_deleted")).persist()
    month = F.trunc(F.col(ts), "month")
    closed = live.filter(F.col("valid_to").isNotNull()).select(
        F.col(key).alias("__ck"),
        F.explode(
            F.sequence(
                F.trunc(F.col("valid_from"), "month"),
                F.trunc(F.col("valid_to"), "month"),
                F.expr("interval 1 month"),
            )
        ).alias("__cm"),
        F.col("valid_from").alias("__cf"),
        F.col("valid_to").alias("__ct"),
        *[F.col(a).alias(f"__c_{a}") for a in attributes],
    )
    opened = live.filter(F.col("valid_to").isNull()).select(
        F.col(key).alias("__ok"),
        F.col("valid_from").alias("__of"),
        *[F.col(a).alias(f"__o_{a}") for a in attributes],
    )
    # One pass over the cached versions bounds both build sides exactly.
    sizes = live.agg(
        F.sum(
            F.when(
                F.col("valid_to").isNotNull(),
                F.months_between(F.trunc(F.col("valid_to"), "month"), F.trunc(F.col("valid_from"), "month")) + 1,
            )
        ).alias("closed"),
        F.count_if(F.col("valid_to").isNull()).alias("open"),
    ).first()
    closed = broadcast_if(closed, int(sizes["closed"] or 0))
    opened = broadcast_if(opened, int(sizes["open"] or 0))
    with_month = facts.withColumn("__m", month)
    step = with_month.join(
        closed,
        (with_month[key] == closed["__ck"])
        & (with_month["__m"] == closed["__cm"])
        & (with_month[ts] >= closed["__cf"])
        & (with_month[ts] < closed["__ct"]),
        "left",
    )
    step = step.join(opened, (step[key] == opened["__ok"]) & (step[ts] >= opened["__of"]), "left")
    matched_closed = F.col("__cf").isNotNull()
    out = step.withColumns(
        {
            **{f"{prefix}{a}": F.when(matched_closed, F.col(f"__c_{a}")).otherwise(F.col(f"__o_{a}")) for a in attributes},
            f"{prefix}matched": matched_closed | F.col("__of").isNotNull(),
        }
    )
    drop = ["__m", "__ck", "__cm", "__cf", "__ct", "__ok", "__of"] + [f"__c_{a}" for a in attributes] + [f"__o_{a}" for a in attributes]
    return out.drop(*drop)


def flag_missing_reference(facts: DataFrame, dim: DataFrame, key: str, flag: str) -> DataFrame:
    """``flag`` is true when ``key`` is absent from ``dim``; the fact row is kept."""
    keys = dim.select(F.col(key).alias("__dim_key")).distinct().withColumn("__present", F.lit(True))
    keys = bounded_broadcast(keys)
    joined = facts.join(keys, facts[key] == keys["__dim_key"], "left")
    return joined.withColumn(flag, F.col("__present").isNull()).drop("__dim_key", "__present")


def sales_lines(staged_pos: DataFrame, factors: DataFrame, outlet_history: DataFrame, current_products: DataFrame) -> DataFrame:
    """The sales fact: one row per staged POS line with dates, revenue, units and references."""
    df = assign_business_date(staged_pos)
    df = line_revenue(df)
    df = convert_units(df, factors)
    df = point_in_time_join(df, outlet_history)
    df = flag_missing_reference(df, current_products, "sku_code", "missing_current_product_reference")
    return df.withColumns(
        {
            "historical_outlet_channel": F.coalesce(F.col("__h_channel"), F.lit(UNKNOWN)),
            "warehouse_code": F.coalesce(F.col("__h_warehouse_code"), F.lit(UNKNOWN)),
            "missing_outlet_reference": ~F.col("__h_matched"),
            "late_arrival": F.col("ingest_date") > F.col("business_date"),
        }
    ).drop("__h_channel", "__h_warehouse_code", "__h_matched")


# Firmware whose clock runs ahead, and by how many hours.
CLOCK_OFFSETS = {"2.1.4": 7}
COLD_BAND = (2, 8)


def normalize_temperature(df: DataFrame, vendor_units: dict, band: tuple = COLD_BAND) -> DataFrame:
    """Resolve the unit, convert to Celsius exactly in decimal and flag the cold band."""
    vendor_unit = None
    for vendor, unit in vendor_units.items():
        cond = F.col("telemetry_vendor") == vendor
        vendor_unit = F.when(cond, F.lit(unit)) if vendor_unit is None else vendor_unit.when(cond, F.lit(unit))
    resolved = F.coalesce(F.col("temp_unit"), vendor_unit)
    value = F.col("temp_value")
    exact = F.when(resolved == "C", value).when(resolved == "F", (value - F.lit(32)) * F.lit(5) / F.lit(9))
    lo, hi = band
    method = (
        F.when(F.array_contains("issues", "UNIT_FROM_COLUMN"), F.lit("COLUMN"))
        .when(F.col("temp_unit").isNull(), F.lit("VENDOR_CONVENTION"))
        .otherwise(F.lit("EXPLICIT"))
    )
    return df.withColumns(
        {
            "resolved_unit": resolved,
            "temperature_c": F.round(exact, 6).cast("decimal(18,6)"),
            "is_excursion": exact > F.lit(hi),
            "is_below_band": exact < F.lit(lo),
            "unit_resolution_method": method,
        }
    )


def correct_clock(df: DataFrame, offsets: dict = CLOCK_OFFSETS) -> DataFrame:
    """``corrected_ts`` takes known firmware clock offsets off; ``reading_date`` is its UTC date."""
    hours = F.lit(0)
    for firmware, h in offsets.items():
        hours = F.when(F.col("firmware_version") == firmware, F.lit(h)).otherwise(hours)
    corrected = F.col("reading_ts") - F.make_dt_interval(hours=hours)
    return df.withColumns({"corrected_ts": corrected, "reading_date": F.to_date(corrected)})


def telemetry_readings(staged_telemetry: DataFrame, vendor_units: dict) -> DataFrame:
    """The telemetry fact: unit, Celsius, corrected clock, reading date and band flags."""
    return correct_clock(normalize_temperature(staged_telemetry, vendor_units))


def localize_scans(scans: DataFrame, warehouses: DataFrame, default_zone: str = BUSINESS_ZONE) -> DataFrame:
    """UTC instants from each warehouse's zone, the local business date and a reference flag."""
    w = warehouses.select(
        F.col("warehouse_code").alias("__wh"),
        F.col("timezone").alias("__zone"),
    )
    w = bounded_broadcast(w)
    joined = scans.join(w, scans["warehouse_code"] == w["__wh"], "left")
    zone = F.coalesce(F.col("__zone"), F.lit(default_zone))
    return joined.withColumns(
        {
            "event_ts_utc": F.to_utc_timestamp(F.col("event_ts").cast("timestamp"), zone),
            "business_date": F.to_date(F.col("event_ts")),
            "missing_warehouse_reference": F.col("__wh").isNull(),
        }
    ).drop("__wh", "__zone")


# Partner-system order values include this uplift.
PARTNER_UPLIFTS = {"PARTNER_API": "1.085"}


def comparable_order_value(orders: DataFrame, uplifts: dict = PARTNER_UPLIFTS) -> DataFrame:
    """Divide out known source-system uplifts; keep the recorded value beside it."""
    gross = F.col("order_value_gross")
    value = gross.cast("decimal(38,6)")
    adjusted = None
    for system, factor in uplifts.items():
        cond = F.col("source_system") == system
        value = F.when(cond, F.round(gross / F.lit(factor).cast("decimal(10,6)"), 6)).otherwise(value)
        adjusted = cond if adjusted is None else adjusted | cond
    return orders.withColumns(
        {
            "comparable_order_value_inr": value.cast("decimal(38,6)"),
            "has_generator_supported_adjustment": adjusted,
        }
    )
