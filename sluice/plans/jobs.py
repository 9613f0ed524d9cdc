"""Runnable jobs: each takes ``(spark, data_dir)`` and returns the job's DataFrame.

``data_dir`` holds the landed tables as ``<name>.parquet``.  KPIs are served from
published builds by ``sluice.plans.catalog``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators import cdc, dedup, excursions, kpis, orders, quality, restatement
from sluice.operators.contracts import FEEDS, ORDERS, OUTLETS, POS, PRODUCTS, TELEMETRY, WMS, FeedContract
from sluice.operators.validate import accepted_rows, contract_columns, validated_rows
from sluice.plans.build import own_folder
from sluice.plans.model import OUTLET_ATTRIBUTES, Model
from sluice.session import ensure_settings
from sluice.sources.files import schema_drift


def model(spark: SparkSession, data_dir: str, share: bool = True) -> Model:
    """The stages over ``data_dir``; ``share=False`` for jobs that read each stage once."""
    return Model(ensure_settings(spark), data_dir, share)


def _staged_columns(c: FeedContract) -> list[str]:
    return [x for x in contract_columns(c) if x != "payload_hash"]


# Ingest -------------------------------------------------------------------------


def _ingest(c: FeedContract):
    def job(spark: SparkSession, data_dir: str, first: dt.date | None = None, last: dt.date | None = None) -> DataFrame:
        if first is None and last is None:
            return model(spark, data_dir, share=False).accepted(c)
        landed = F.col(c.partition).between(first or dt.date.min, last or dt.date.max)
        return accepted_rows(validated_rows(model(spark, data_dir).tables, c, landed, payload=False), c)

    job.__name__ = f"ingest_{c.name}"
    job.__doc__ = f"""Accepted, typed {c.feed} rows with provenance, schema version, warnings and payload hash.

    ``first`` and ``last`` read only partitions between these dates.
    """
    return job


ingest_pos = _ingest(POS)
ingest_telemetry = _ingest(TELEMETRY)
ingest_wms = _ingest(WMS)
ingest_outlet_changes = _ingest(OUTLETS)
ingest_product_changes = _ingest(PRODUCTS)
ingest_order_changes = _ingest(ORDERS)


def file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed file of the six feeds, accepted or rejected whole, with row counts."""
    return model(spark, data_dir, share=False).all_audits()


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readable files whose columns miss required or versioned fields or add unknown ones."""
    return schema_drift(model(spark, data_dir).tables)


def quarantined_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with errors from accepted files, with reasons and the raw payload as JSON."""
    return model(spark, data_dir, share=False).all_quarantined()


# Staging ----------------------------------------------------------------------------


def _staged(c: FeedContract):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return model(spark, data_dir).staged(c).select(*_staged_columns(c))

    job.__name__ = f"staged_{c.name}"
    job.__doc__ = f"Accepted {c.feed} rows without exact duplicates and without conflicting keys."
    return job


staged_pos = _staged(POS)
staged_telemetry = _staged(TELEMETRY)
staged_wms = _staged(WMS)
staged_outlet_changes = _staged(OUTLETS)
staged_product_changes = _staged(PRODUCTS)
staged_order_changes = _staged(ORDERS)


def key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Business keys carrying more than one distinct payload among accepted rows."""
    return model(spark, data_dir).key_conflicts()


def dedup_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed: accepted, distinct and staged row counts."""
    return model(spark, data_dir).dedup_summary()


# History and current state -------------------------------------------------------------

HISTORY_COLUMNS = list(OUTLET_ATTRIBUTES) + [
    "__op",
    "__seq",
    "valid_from",
    "valid_to",
    "is_deleted",
    "previous_channel",
    "previous_operation",
    "landing_file",
    "landing_row",
]


def outlet_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type-2 outlet versions with validity intervals and the previous channel and operation."""
    return model(spark, data_dir).outlet_history().select(*HISTORY_COLUMNS)


def current_outlets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The open, non-deleted version of each outlet."""
    cols = list(OUTLET_ATTRIBUTES) + ["__op", "__seq", "valid_from", "landing_file", "landing_row"]
    return model(spark, data_dir).current_outlets().select(*cols)


def current_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest change per SKU, with SKUs whose latest change is a delete removed."""
    cols = list(PRODUCTS.field_names) + ["extract_date", "landing_file", "landing_row"]
    return model(spark, data_dir).current_products().select(*cols)


ORDER_COLUMNS = list(ORDERS.field_names) + [
    "extract_date",
    "landing_file",
    "landing_row",
    "deletion_seq",
    "is_deleted",
    "deletion_timestamp_exception",
    "comparable_order_value_inr",
    "has_generator_supported_adjustment",
]


def current_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per order with its latest state, tombstone flags and comparable value."""
    return model(spark, data_dir).current_orders().select(*ORDER_COLUMNS)


# Facts -----------------------------------------------------------------------------------

SALES_COLUMNS = _staged_columns(POS) + [
    "business_date",
    "gross_sales_inr",
    "net_sales_inr",
    "units_eaches",
    "unit_status",
    "historical_outlet_channel",
    "warehouse_code",
    "missing_outlet_reference",
    "missing_current_product_reference",
    "late_arrival",
]

READING_COLUMNS = list(TELEMETRY.field_names) + [
    "dt",
    "landing_file",
    "landing_row",
    "issues",
    "resolved_unit",
    "temperature_c",
    "corrected_ts",
    "reading_date",
    "is_excursion",
    "is_below_band",
    "unit_resolution_method",
]

SCAN_COLUMNS = list(WMS.field_names) + [
    "dt",
    "landing_file",
    "landing_row",
    "event_ts_utc",
    "business_date",
    "missing_warehouse_reference",
]


def sales_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged POS lines with business date, revenue, eaches, outlet version and reference flags."""
    return model(spark, data_dir).sales().select(*SALES_COLUMNS)


def telemetry_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct readings with resolved unit, Celsius, corrected clock and cold-band flags."""
    return model(spark, data_dir).readings().select(*READING_COLUMNS)


def scan_events_localized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged scans with UTC instants from the warehouse zone and the local business date."""
    return model(spark, data_dir).scans().select(*SCAN_COLUMNS)


# Marts ---------------------------------------------------------------------------------------


def sales_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily sales by business date, captured channel and historical warehouse."""
    return model(spark, data_dir).sales_daily()


def cold_chain_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily reading counts, excursions and corrections by date, warehouse and vendor."""
    return model(spark, data_dir).cold_chain_daily()


def warehouse_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage-to-dispatch cycles per order, warehouse and local day."""
    return model(spark, data_dir).warehouse_cycles()


def feed_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed partition: manifest against audited files and the calendar."""
    return model(spark, data_dir, share=False).feed_completeness()


def gateway_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silent calendar days of each gateway within its active span."""
    return model(spark, data_dir).gateway_gaps()


def sales_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channel days more than three sample deviations from the previous 28 days."""
    return model(spark, data_dir).sales_anomalies()


def finance_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published against corrected weekly sales, split into duplicate, conflict, date and residual effects."""
    return model(spark, data_dir).finance_bridge()


# Approximate figures ---------------------------------------------------------------------------


def _range(m: Model) -> tuple[dt.date, dt.date]:
    return m.calendar_bounds()


def approx_basket_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct baskets by channel over the whole calendar."""
    m = model(spark, data_dir)
    start, end = _range(m)
    return kpis.approx_basket_counts(m.sales(), start, end)


def approx_cycle_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median cycle minutes per warehouse over the whole calendar."""
    m = model(spark, data_dir)
    start, end = _range(m)
    return kpis.approx_cycle_median(m.warehouse_cycles(), start, end)


# Excursions ---------------------------------------------------------------------------------


def excursion_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each device got too warm, for how long and how hot."""
    return excursions.excursion_episodes(model(spark, data_dir, share=False).readings())


def warm_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries whose goods were aboard a chilled trip while it was too warm, for recalls and claims."""
    m = model(spark, data_dir, share=False)
    return excursions.warm_deliveries(m.readings(), m.tables["order_deliveries"], m.tables["reefer_trips"], m.current_orders())


# Orders --------------------------------------------------------------------------------------


def order_fulfilment(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each order passed every step, and how far it got; the fact table is written and read back."""
    m, table = model(spark, data_dir), f"{own_folder(spark, 'orders')}/order_fulfilment"
    orders.order_fulfilment(m.current_orders(), m.staged(ORDERS), m.scans(), m.tables["order_deliveries"]).write.parquet(table)
    return spark.read.parquet(table)


def batch_recall_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """The outlets that each batch went to, for a recall."""
    m = model(spark, data_dir, share=False)
    return orders.batch_recall_trace(m.scans(), m.current_orders(), m.tables["order_deliveries"])


# Restatement --------------------------------------------------------------------------------


def sales_restatement(spark: SparkSession, data_dir: str, cutoff: dt.date = dt.date(2026, 3, 31)) -> DataFrame:
    """Daily sales up to ``cutoff`` that read differently today than from what had landed by then.

    Duplicates, conflicts and outlet versions are judged anew among the rows landed by then.
    """
    m = model(spark, data_dir)
    by_then = lambda c: dedup.staged_rows(m.accepted(c).where(F.col(c.partition) <= F.lit(cutoff)), c.key)
    history = cdc.scd2_history(by_then(OUTLETS), "outlet_code", OUTLET_ATTRIBUTES)
    known = restatement.daily_figures(by_then(POS), history, cutoff)
    return restatement.sales_restatement(known, restatement.daily_figures(m.staged(POS), m.outlet_history(), cutoff))


# Quality and evidence ----------------------------------------------------------------------


def invariant_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six build invariants; any row fails the build."""
    m = model(spark, data_dir)
    return quality.invariant_violations(
        m.sales(), m.outlet_history(), m.warehouse_cycles(), m.finance_bridge(), m.cold_chain_daily(), m.sales_daily()
    )


def accepted_counts(m: Model) -> DataFrame:
    frames = [m.accepted(c).agg(F.count(F.lit(1)).alias("accepted_rows")).select(F.lit(c.feed).alias("feed"), "accepted_rows") for c in FEEDS.values()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def reference_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lookup keys, unit factors and empty feeds; any row fails the run."""
    m = model(spark, data_dir, share=False)
    t = m.tables
    return quality.reference_integrity(t["uom_factors"], t["warehouses"], t["fiscal_days"], t["manifest_files"], accepted_counts(m))


def ingest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files, accepted rows and rejected rows by feed and file status."""
    return quality.ingest_summary(model(spark, data_dir, share=False).all_audits())


def sales_coverage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overall line counts, eligibility and revenue totals of the sales fact."""
    return quality.sales_coverage_summary(model(spark, data_dir).sales())


def completeness_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed partitions per completeness status."""
    return quality.status_distribution(model(spark, data_dir, share=False).feed_completeness(), "completeness_status", "partitions")


def cycle_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order-warehouse-day groups per cycle status."""
    return quality.status_distribution(model(spark, data_dir).warehouse_cycles(), "cycle_status", "order_warehouse_days")


def deletion_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tombstoned orders and stale delete timestamps."""
    return quality.deletion_summary(model(spark, data_dir).current_orders())


def normalization_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Naive against unit-normalised excursions on distinct readings."""
    return quality.normalization_impact(model(spark, data_dir).readings())


def problem_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected files and files with unknown columns."""
    return quality.problem_files(model(spark, data_dir, share=False).all_audits())
