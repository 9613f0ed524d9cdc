"""Parameterised KPI queries over the published facts and marts.

Date bounds are inclusive; an empty ``channel`` or ``warehouse`` means all.
Reversed dates and channels outside the enumeration are refused before any
work starts.  Each function returns a lazy DataFrame whose filters reach the
mart scans.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.operators.contracts import CHANNELS

MONEY = "decimal(38,8)"
MAX_ROWS = 5000


def check_parameters(start, end, channel: str = "") -> tuple[dt.date, dt.date]:
    """Parse ISO dates and refuse reversed ranges and unknown channels."""
    start, end = _date(start), _date(end)
    if start > end:
        raise ValueError("start date must not follow end date")
    if channel not in ("",) + CHANNELS:
        raise ValueError(f"unsupported channel: {channel!r}")
    return start, end


def _date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def _in_range(df: DataFrame, col: str, start, end, channel: str = "", warehouse: str = "", channel_col="channel") -> DataFrame:
    out = df.filter(F.col(col).between(F.lit(start), F.lit(end)))
    if channel:
        out = out.filter(F.col(channel_col) == channel)
    if warehouse:
        out = out.filter(F.col("warehouse_code") == warehouse)
    return out


def _ratio(num, den, scale: int):
    return F.round(F.lit(100).cast("decimal(38,10)") * num.cast("decimal(38,10)") / F.nullif(den, F.lit(0)).cast("decimal(38,10)"), scale).cast(f"decimal(38,{scale})")


def kpi_sales(daily: DataFrame, sales: DataFrame, start, end, channel: str = "", warehouse: str = "") -> DataFrame:
    """Sales and exact basket counts by captured channel over a date range."""
    start, end = check_parameters(start, end, channel)
    sums = _in_range(daily, "business_date", start, end, channel, warehouse).groupBy("channel").agg(
        F.sum("gross_sales_inr").cast(MONEY).alias("gross_sales_inr"),
        F.sum("net_sales_inr").cast(MONEY).alias("net_sales_inr"),
        F.sum("sales_lines").alias("sales_lines"),
        F.sum("revenue_eligible_lines").alias("revenue_eligible_lines"),
        F.sum("late_lines").alias("late_lines"),
        F.sum("unmatched_outlet_lines").alias("unmatched_outlet_lines"),
    )
    baskets = _in_range(sales, "business_date", start, end, channel, warehouse).groupBy("channel").agg(
        F.count_distinct("basket_id").alias("basket_count")
    )
    return sums.join(baskets, "channel", "left").select(
        "channel",
        "gross_sales_inr",
        "net_sales_inr",
        F.coalesce("basket_count", F.lit(0)).alias("basket_count"),
        "sales_lines",
        "revenue_eligible_lines",
        "late_lines",
        "unmatched_outlet_lines",
    ).orderBy("channel")


def approx_basket_counts(sales: DataFrame, start, end, channel: str = "", warehouse: str = "", rsd: float = 0.005) -> DataFrame:
    """HyperLogLog++ basket counts by channel, for ranges too large for exact distinct counts."""
    start, end = check_parameters(start, end, channel)
    return _in_range(sales, "business_date", start, end, channel, warehouse).groupBy("channel").agg(
        F.approx_count_distinct("basket_id", rsd).cast("double").alias("approx_basket_count"),
        F.count(F.lit(1)).alias("sales_lines"),
    ).orderBy("channel")


def kpi_fiscal_sales(daily: DataFrame, calendar: DataFrame, as_of, channel: str = "", warehouse: str = "") -> DataFrame:
    """Gross by fiscal year, quarter and channel for the last complete quarter before ``as_of``."""
    as_of = _date(as_of)
    if channel not in ("",) + CHANNELS:
        raise ValueError(f"unsupported channel: {channel!r}")
    quarter_start = dt.date(as_of.year, 3 * ((as_of.month - 1) // 3) + 1, 1)
    last_day = quarter_start - dt.timedelta(days=1)
    first_day = dt.date(last_day.year, 3 * ((last_day.month - 1) // 3) + 1, 1)
    span_days = (last_day - first_day).days + 1
    coverage = (
        calendar.filter(F.col("calendar_date").between(F.lit(first_day), F.lit(last_day)))
        .agg(F.count_distinct("calendar_date").alias("__covered"))
        .filter(F.col("__covered") == span_days)
    )
    rows = _in_range(daily, "business_date", first_day, last_day, channel, warehouse)
    labels = calendar.select(F.col("calendar_date").alias("business_date"), "fiscal_year", "fiscal_quarter")
    return (
        rows.join(labels, "business_date")
        .crossJoin(F.broadcast(coverage))
        .groupBy("fiscal_year", "fiscal_quarter", "channel")
        .agg(F.sum("gross_sales_inr").cast(MONEY).alias("gross_sales_inr"))
        .select(
            "fiscal_year",
            "fiscal_quarter",
            "channel",
            "gross_sales_inr",
            F.lit(first_day).alias("first_day"),
            F.lit(last_day).alias("last_day"),
        )
        .orderBy("fiscal_year", "fiscal_quarter", "channel")
    )


def kpi_units(daily: DataFrame, start, end, channel: str = "", warehouse: str = "") -> DataFrame:
    """Confirmed units in eaches by channel with unit coverage."""
    start, end = check_parameters(start, end, channel)
    agg = _in_range(daily, "business_date", start, end, channel, warehouse).groupBy("channel").agg(
        F.sum("units_eaches").cast(MONEY).alias("confirmed_units_eaches"),
        F.sum("sales_lines").alias("sales_lines"),
        F.sum("units_eligible_lines").alias("units_eligible_lines"),
        F.sum("missing_uom_lines").alias("missing_uom_lines"),
        F.sum("missing_conversion_lines").alias("missing_conversion_lines"),
    )
    return agg.select(
        "channel",
        "confirmed_units_eaches",
        "sales_lines",
        "units_eligible_lines",
        _ratio(F.col("units_eligible_lines"), F.col("sales_lines"), 2).alias("coverage_pct"),
        "missing_uom_lines",
        "missing_conversion_lines",
    ).orderBy("channel")


def kpi_finance(bridge: DataFrame, start, end, channel: str = "") -> DataFrame:
    """Bridge rows with ``week_ending`` in range, by week then channel."""
    start, end = check_parameters(start, end, channel)
    return _in_range(bridge, "week_ending", start, end, channel).orderBy("week_ending", "channel")


def kpi_cold(cold_daily: DataFrame, start, end, warehouse: str = "") -> DataFrame:
    """Monthly excursion rate by vendor with the counts behind it."""
    start, end = check_parameters(start, end)
    agg = (
        _in_range(cold_daily, "reading_date", start, end, warehouse=warehouse)
        .groupBy(F.trunc("reading_date", "month").alias("month"), "telemetry_vendor")
        .agg(
            *[
                F.sum(c).cast("bigint").alias(c)
                for c in (
                    "readings",
                    "valid_readings",
                    "excursion_readings",
                    "below_band_readings",
                    "missing_temperature_readings",
                    "inferred_unit_readings",
                    "corrected_clock_readings",
                )
            ]
        )
    )
    return agg.select(
        "month",
        "telemetry_vendor",
        "readings",
        "valid_readings",
        "excursion_readings",
        _ratio(F.col("excursion_readings"), F.col("valid_readings"), 2).alias("excursion_rate_pct"),
        "below_band_readings",
        "missing_temperature_readings",
        "inferred_unit_readings",
        "corrected_clock_readings",
    ).orderBy("month", "telemetry_vendor")


def kpi_cycles(cycles: DataFrame, start, end, warehouse: str = "") -> DataFrame:
    """Exact interpolated median cycle minutes per warehouse, with coverage."""
    start, end = check_parameters(start, end)
    agg = _in_range(cycles, "business_date", start, end, warehouse=warehouse).groupBy("warehouse_code").agg(
        F.count(F.lit(1)).alias("order_warehouse_days"),
        F.count("cycle_minutes").alias("eligible_cycles"),
        F.percentile("cycle_minutes", 0.5).alias("__median"),
        F.count_if(F.col("cycle_status") == "NEGATIVE_DURATION").alias("reversed_cycles"),
        F.count_if(F.col("cycle_status") == "AMBIGUOUS_BOUNDARY").alias("ambiguous_cycles"),
    )
    return agg.select(
        "warehouse_code",
        "order_warehouse_days",
        "eligible_cycles",
        F.round(F.col("__median").cast("decimal(38,10)"), 2).cast("decimal(38,2)").alias("median_cycle_minutes"),
        _ratio(F.col("eligible_cycles"), F.col("order_warehouse_days"), 4).alias("coverage_pct"),
        "reversed_cycles",
        "ambiguous_cycles",
    ).orderBy("warehouse_code")


def approx_cycle_median(cycles: DataFrame, start, end, warehouse: str = "", accuracy: int = 10_000) -> DataFrame:
    """Approximate median minutes per warehouse with exact group and eligible counts.

    ``percentile_approx`` keeps a bounded quantile summary per group, so memory
    does not grow with the number of distinct minutes; with ``accuracy`` 10,000
    the returned rank is within n / 10,000 of the middle.
    """
    start, end = check_parameters(start, end)
    return (
        _in_range(cycles, "business_date", start, end, warehouse=warehouse)
        .groupBy("warehouse_code")
        .agg(
            F.count(F.lit(1)).alias("order_warehouse_days"),
            F.count("cycle_minutes").alias("eligible_cycles"),
            F.percentile_approx("cycle_minutes", 0.5, accuracy).alias("approx_median_minutes"),
        )
        .orderBy("warehouse_code")
    )


def kpi_outlet_channel_changes(history: DataFrame, start, end, channel: str = "", warehouse: str = "", zone: str = "Asia/Kolkata") -> DataFrame:
    """Channel changes between consecutive versions, skipping deletes and re-creations."""
    start, end = check_parameters(start, end, channel)
    local_day = F.to_date(F.from_utc_timestamp(F.col("valid_from"), zone))
    rows = history.filter(
        ~F.col("is_deleted")
        & F.coalesce(F.col("previous_operation") != "D", F.lit(True))
        & F.col("previous_channel").isNotNull()
        & F.col("channel").isNotNull()
        & (F.col("previous_channel") != F.col("channel"))
        & local_day.between(F.lit(start), F.lit(end))
    )
    if channel:
        rows = rows.filter(F.col("channel") == channel)
    if warehouse:
        rows = rows.filter(F.col("warehouse_code") == warehouse)
    return rows.select(
        "outlet_code",
        "previous_channel",
        F.col("channel").alias("new_channel"),
        "valid_from",
        "__seq",
        "landing_file",
        "landing_row",
    ).orderBy("valid_from", "outlet_code")


def kpi_orders(orders: DataFrame, start, end, warehouse: str = "") -> DataFrame:
    """Live orders in an order-date range by source system, null system last."""
    start, end = check_parameters(start, end)
    live = _in_range(orders.filter(~F.col("is_deleted")), "order_date", start, end, warehouse=warehouse)
    return (
        live.groupBy("source_system")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.count("order_value_gross").alias("value_eligible_orders"),
            F.sum("order_value_gross").cast("decimal(38,4)").alias("recorded_order_value_inr"),
            F.sum("comparable_order_value_inr").cast("decimal(38,6)").alias("comparable_order_value_inr"),
            F.count_if(F.col("has_generator_supported_adjustment")).alias("adjusted_orders"),
        )
        .orderBy(F.col("source_system").asc_nulls_last())
    )


def kpi_completeness(completeness: DataFrame, start, end) -> DataFrame:
    """Completeness rows whose partition date is in range, by feed then partition."""
    start, end = check_parameters(start, end)
    day = F.substring_index("partition", "=", -1).try_cast("date")
    return completeness.filter(day.between(F.lit(start), F.lit(end))).orderBy("feed", "partition")


def kpi_gateway_gaps(gaps: DataFrame, start, end) -> DataFrame:
    """Gateway silent days in range, by date then gateway."""
    start, end = check_parameters(start, end)
    return gaps.filter(F.col("missing_date").between(F.lit(start), F.lit(end))).orderBy("missing_date", "gateway_id")


def kpi_anomalies(anomalies: DataFrame, start, end, channel: str = "") -> DataFrame:
    """Anomaly rows in range; baselines were computed over the whole history first."""
    start, end = check_parameters(start, end, channel)
    return _in_range(anomalies, "business_date", start, end, channel).orderBy("business_date", "channel")


def kpi_trace(sales: DataFrame, lookup_key: str) -> DataFrame:
    """Every line of one transaction with its source file, row, payload hash and schema."""
    return (
        sales.filter(F.col("txn_id") == F.lit(lookup_key))
        .select(
            "txn_id",
            "txn_line_no",
            "business_date",
            "channel",
            "historical_outlet_channel",
            "sku_code",
            "quantity",
            "uom",
            "unit_price",
            "gross_sales_inr",
            "units_eaches",
            "unit_status",
            "late_arrival",
            F.col("landing_file").alias("source_file"),
            F.col("landing_row").alias("source_row"),
            "payload_hash",
            "schema_version",
            "issues",
        )
        .orderBy("txn_line_no")
    )


def bounded_result(df: DataFrame, limit: int = MAX_ROWS) -> tuple[DataFrame, DataFrame]:
    """Cap an ordered KPI result at ``limit`` rows (1 to 5,000) and report truncation.

    Returns the capped rows and a one-row frame with ``returned_rows`` and
    ``truncated``.  Only ``limit + 1`` rows are ever taken from the result.
    """
    if not 1 <= limit <= MAX_ROWS:
        raise ValueError(f"limit must be between 1 and {MAX_ROWS}")
    probe = df.limit(limit + 1)
    capped = probe.limit(limit)
    flag = probe.agg(F.count(F.lit(1)).alias("__n")).select(
        F.least(F.col("__n"), F.lit(limit)).alias("returned_rows"),
        (F.col("__n") > limit).alias("truncated"),
    )
    return capped, flag
