"""Marts: daily aggregates, cycles, completeness, gaps, anomalies and the finance bridge.

All marts are ``groupBy`` aggregations with map-side partial aggregation, so a
hot date, channel or warehouse is combined before the shuffle.  Small one-row
values (the finance anchor, calendar bounds) are attached with a cross join to
a single aggregated row, never to data that grows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.sources.files import OK

MONEY = "decimal(38,8)"


def _count_if(cond: Column, name: str) -> Column:
    return F.count_if(cond).alias(name)


def sales_daily(sales: DataFrame) -> DataFrame:
    """By business date, captured channel and historical warehouse."""
    return sales.groupBy("business_date", "channel", "warehouse_code").agg(
        F.sum("gross_sales_inr").cast(MONEY).alias("gross_sales_inr"),
        F.sum("net_sales_inr").cast(MONEY).alias("net_sales_inr"),
        F.sum("units_eaches").cast(MONEY).alias("units_eaches"),
        F.count(F.lit(1)).alias("sales_lines"),
        F.count("gross_sales_inr").alias("revenue_eligible_lines"),
        F.count("units_eaches").alias("units_eligible_lines"),
        _count_if(F.col("late_arrival"), "late_lines"),
        _count_if(F.col("unit_status") == "MISSING_SOURCE_UOM", "missing_uom_lines"),
        _count_if(F.col("unit_status") == "MISSING_CONVERSION", "missing_conversion_lines"),
        _count_if(F.col("missing_outlet_reference"), "unmatched_outlet_lines"),
    )


def cold_chain_daily(readings: DataFrame, corrected_firmware=("2.1.4",)) -> DataFrame:
    """By reading date, warehouse and vendor."""
    return readings.groupBy("reading_date", "warehouse_code", "telemetry_vendor").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count("temperature_c").alias("valid_readings"),
        _count_if(F.col("is_excursion"), "excursion_readings"),
        _count_if(F.col("is_below_band"), "below_band_readings"),
        _count_if(F.col("unit_resolution_method") != "EXPLICIT", "inferred_unit_readings"),
        _count_if(F.col("firmware_version").isin(*corrected_firmware), "corrected_clock_readings"),
        _count_if(F.col("temperature_c").isNull(), "missing_temperature_readings"),
    )


def cycle_status(staged: Column, dispatched: Column, stage_scans: Column, dispatch_scans: Column) -> Column:
    return (
        F.when(staged.isNull() | dispatched.isNull(), F.lit("MISSING_BOUNDARY"))
        .when(dispatched < staged, F.lit("NEGATIVE_DURATION"))
        .when((stage_scans != 1) | (dispatch_scans != 1), F.lit("AMBIGUOUS_BOUNDARY"))
        .otherwise(F.lit("ELIGIBLE"))
    )


def cycle_minutes(staged: Column, dispatched: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", staged, dispatched).cast("double") / F.lit(60_000_000.0)


def warehouse_cycles(scans: DataFrame) -> DataFrame:
    """Stage-to-dispatch cycles per order, warehouse and local day, on local wall-clock time."""
    stage = F.col("event_type") == "STAGE"
    dispatch = F.col("event_type") == "DISPATCH"
    grouped = scans.groupBy("order_number", "warehouse_code", "business_date").agg(
        F.min(F.when(stage, F.col("event_ts"))).alias("staged_at"),
        F.min(F.when(dispatch, F.col("event_ts"))).alias("dispatched_at"),
        F.count_if(stage).alias("stage_scans"),
        F.count_if(dispatch).alias("dispatch_scans"),
    )
    return finish_cycles(grouped)


def finish_cycles(grouped: DataFrame) -> DataFrame:
    """Status and eligible minutes from the per-group boundaries and counts."""
    status = cycle_status(F.col("staged_at"), F.col("dispatched_at"), F.col("stage_scans"), F.col("dispatch_scans"))
    return grouped.withColumn("cycle_status", status).withColumn(
        "cycle_minutes",
        F.when(F.col("cycle_status") == "ELIGIBLE", cycle_minutes(F.col("staged_at"), F.col("dispatched_at"))),
    )


# Feeds with a delivery manifest, and the partition key each uses per calendar day.
CALENDAR_FEEDS = (("pos_transactions", "ingest_date"), ("reefer_telemetry", "dt"), ("wms_scan_events", "dt"))


def feed_completeness(audit: DataFrame, manifest: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per (feed, partition): manifest against audited files and the calendar, with a status."""
    observed = audit.groupBy("feed", "partition").agg(
        F.count(F.lit(1)).alias("observed_files"),
        F.sum("observed_rows").alias("observed_rows"),
        F.sum("accepted_rows").alias("accepted_rows"),
        F.sum("rejected_rows").alias("rejected_rows"),
        F.sum("bytes").alias("observed_bytes"),
        F.count_if(F.col("status") != OK).alias("unreadable_files"),
        F.lit(True).alias("__observed"),
    )
    expected = manifest.groupBy("feed", "partition").agg(
        F.count(F.lit(1)).alias("expected_files"),
        F.sum("row_count").alias("expected_rows"),
        F.sum("bytes").alias("expected_bytes"),
    )
    feeds = F.array(*[F.struct(F.lit(f).alias("feed"), F.lit(k).alias("key")) for f, k in CALENDAR_FEEDS])
    days = calendar.select(F.col("calendar_date"), F.explode(feeds).alias("__f")).select(
        F.col("__f.feed").alias("feed"),
        F.concat(F.col("__f.key"), F.lit("="), F.col("calendar_date").cast("string")).alias("partition"),
    )
    keys = expected.select("feed", "partition").union(observed.select("feed", "partition")).union(days).distinct()
    joined = keys.join(expected, ["feed", "partition"], "left").join(observed, ["feed", "partition"], "left")
    status = (
        F.when(F.col("__observed").isNull(), F.lit("MISSING_PARTITION"))
        .when(F.col("unreadable_files") > 0, F.lit("UNREADABLE_FILE"))
        .when(F.col("expected_files").isNull(), F.lit("NO_MANIFEST"))
        .when(
            (F.col("expected_files") != F.col("observed_files"))
            | (F.col("expected_rows") != F.col("observed_rows"))
            | (F.col("expected_bytes") != F.col("observed_bytes")),
            F.lit("MANIFEST_MISMATCH"),
        )
        .when(F.col("rejected_rows") > 0, F.lit("ROW_REJECTIONS"))
        .otherwise(F.lit("COMPLETE"))
    )
    return joined.select(
        "feed",
        "partition",
        F.col("expected_files").cast("bigint"),
        F.col("expected_rows").cast("bigint"),
        F.col("expected_bytes").cast("bigint"),
        F.coalesce("observed_files", F.lit(0)).cast("bigint").alias("observed_files"),
        F.coalesce("observed_rows", F.lit(0)).cast("bigint").alias("observed_rows"),
        F.coalesce("accepted_rows", F.lit(0)).cast("bigint").alias("accepted_rows"),
        F.coalesce("rejected_rows", F.lit(0)).cast("bigint").alias("rejected_rows"),
        F.col("observed_bytes").cast("bigint"),
        F.coalesce("unreadable_files", F.lit(0)).cast("bigint").alias("unreadable_files"),
        status.alias("completeness_status"),
    )


def gateway_gaps(readings: DataFrame, calendar: DataFrame, completeness: DataFrame) -> DataFrame:
    """Calendar days without a reading between each gateway's first and last reading day."""
    activity = readings.select("gateway_id", "reading_date").distinct()
    bounds = activity.groupBy("gateway_id").agg(F.min("reading_date").alias("__first"), F.max("reading_date").alias("__last"))
    days = bounds.select(
        "gateway_id",
        F.explode(F.sequence(F.col("__first"), F.col("__last"))).alias("missing_date"),
    )
    cal = calendar.select(F.col("calendar_date").alias("missing_date"))
    days = days.join(cal, "missing_date", "left_semi")
    silent = days.join(activity.withColumnRenamed("reading_date", "missing_date"), ["gateway_id", "missing_date"], "left_anti")
    complete = completeness.filter((F.col("feed") == "reefer_telemetry") & (F.col("completeness_status") == "COMPLETE")).select(
        F.substring_index("partition", "=", -1).try_cast("date").alias("missing_date"), F.lit(True).alias("__complete")
    )
    return silent.join(complete, "missing_date", "left").select(
        "gateway_id",
        "missing_date",
        F.when(F.col("__complete"), F.lit("GATEWAY_SILENCE"))
        .otherwise(F.lit("GATEWAY_SILENCE_OR_INCOMPLETE_PARTITION"))
        .alias("gap_status"),
    )


def sales_anomalies(daily: DataFrame, days: int = 28, min_days: int = 14, sigma: int = 3) -> DataFrame:
    """Channel days more than ``sigma`` sample deviations from the previous ``days`` calendar days."""
    per_day = daily.groupBy("business_date", "channel").agg(F.sum("gross_sales_inr").cast(MONEY).alias("sales"))
    w = Window.partitionBy("channel").orderBy(F.unix_date("business_date")).rangeBetween(-days, -1)
    sales = F.col("sales").cast("double")
    base = per_day.select(
        "business_date",
        "channel",
        "sales",
        F.count("sales").over(w).alias("baseline_days"),
        F.avg(sales).over(w).alias("baseline_mean"),
        F.stddev_samp(sales).over(w).alias("baseline_stddev"),
    )
    flagged = base.filter(
        (F.col("baseline_days") >= min_days)
        & (F.col("baseline_stddev") > 0)
        & (F.abs(sales - F.col("baseline_mean")) > F.lit(sigma) * F.col("baseline_stddev"))
    )
    return flagged.select(
        "business_date",
        "channel",
        "sales",
        F.col("baseline_days").cast("bigint"),
        "baseline_mean",
        "baseline_stddev",
        ((sales - F.col("baseline_mean")) / F.col("baseline_stddev")).alias("z_score"),
        F.lit("ADVISORY_3_SIGMA").alias("rule"),
    )


def anchored_week(date: Column, anchor: Column) -> Column:
    """Week label ``anchor + 7 * ((date - anchor + 6) / 7)`` with the division truncated toward zero.

    Truncation (not flooring) means dates 7 to 12 days before the anchor also
    fall in the anchor week, as in the published report's own bucketing.
    """
    weeks = ((F.datediff(date, anchor) + F.lit(6)) / F.lit(7)).cast("int")
    return F.date_add(anchor, weeks * F.lit(7))


def anchored_week_totals(df: DataFrame, anchor: DataFrame, date: str, value: Column, name: str) -> DataFrame:
    """Sums of ``value`` by channel and anchored week label."""
    return (
        df.crossJoin(F.broadcast(anchor))
        .groupBy(anchored_week(F.col(date), F.col("__anchor")).alias("week_ending"), F.col("channel"))
        .agg(F.sum(value).cast(MONEY).alias(name))
    )


def finance_bridge(raw: DataFrame, deduped: DataFrame, staged: DataFrame, sales: DataFrame, published: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per week and channel: published against corrected sales as duplicate, conflict, date and residual effects."""
    anchor = published.agg(F.min("week_ending").alias("__anchor"))
    line = F.col("quantity") * F.col("unit_price")
    r = anchored_week_totals(raw, anchor, "ingest_date", line, "raw_ingest_sales")
    d = anchored_week_totals(deduped, anchor, "ingest_date", line, "dedup_ingest_sales")
    v = anchored_week_totals(staged, anchor, "ingest_date", line, "valid_ingest_sales")
    c = anchored_week_totals(sales, anchor, "business_date", F.col("gross_sales_inr"), "corrected_event_sales")
    pub = published.select("week_ending", "channel", F.col("gross_sales_inr").cast(MONEY).alias("published_sales"))
    keys = (
        r.select("week_ending", "channel")
        .union(c.select("week_ending", "channel"))
        .union(pub.select("week_ending", "channel"))
        .distinct()
    )
    bounds = calendar.agg(F.min("calendar_date").alias("__cal_first"), F.max("calendar_date").alias("__cal_last"))
    j = (
        keys.join(r, ["week_ending", "channel"], "left")
        .join(d, ["week_ending", "channel"], "left")
        .join(v, ["week_ending", "channel"], "left")
        .join(c, ["week_ending", "channel"], "left")
        .join(pub, ["week_ending", "channel"], "left")
        .crossJoin(F.broadcast(bounds))
    )
    z = F.lit(0).cast(MONEY)
    P = F.col("published_sales")
    R = F.coalesce(F.col("raw_ingest_sales"), z)
    D = F.coalesce(F.col("dedup_ingest_sales"), z)
    V = F.coalesce(F.col("valid_ingest_sales"), z)
    C = F.coalesce(F.col("corrected_event_sales"), z)
    partial = (F.date_sub(F.col("week_ending"), 6) < F.col("__cal_first")) | (F.col("week_ending") > F.col("__cal_last"))
    return j.select(
        "week_ending",
        "channel",
        P.alias("published_sales"),
        R.alias("raw_ingest_sales"),
        D.alias("dedup_ingest_sales"),
        V.alias("valid_ingest_sales"),
        C.alias("corrected_event_sales"),
        (R - D).cast(MONEY).alias("duplicate_effect"),
        (D - V).cast(MONEY).alias("conflict_effect"),
        (V - C).cast(MONEY).alias("date_effect"),
        (P - R).cast(MONEY).alias("unexplained_residual"),
        (P - C).cast(MONEY).alias("total_variance"),
        partial.alias("partial_week"),
    )
