"""The KPI catalogue: parameter checks, the run gate, capped results and exports.

Every KPI is served from the published tables of a build, and refused unless the
latest build run over the same input succeeded.  An input that was never built is
built on first use.  ``execute`` also checks the parameters and returns at most
``limit`` rows plus a truncation flag.

The ``kpi_*`` jobs take the whole calendar as the date range, all channels and
warehouses, ``as_of`` the day after the range, and the smallest transaction id as
the trace key.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators import excursions, kpis, orders, quality, reach
from sluice.plans import build
from sluice.session import ensure_settings, output_root
from sluice.sources.tables import Tables


# The catalogue of metrics.
CATALOGUE = ("sales", "fiscal_sales", "units", "finance", "cold", "cycles", "outlets", "orders", "completeness", "gateway", "anomalies", "trace", "trips", "service")


@dataclass(frozen=True)
class Parameters:
    start: dt.date
    end: dt.date
    channel: str = ""
    warehouse: str = ""
    lookup_key: str = ""
    as_of: dt.date | None = None


def parameters(start, end, channel: str = "", warehouse: str = "", lookup_key: str = "", as_of=None) -> Parameters:
    """Validated parameters; ``as_of`` defaults to the day after ``end``."""
    start, end = kpis.check_parameters(start, end, channel)
    as_of = kpis._date(as_of) if as_of else end + dt.timedelta(days=1)
    return Parameters(start, end, channel, warehouse, lookup_key, as_of)


def run_metric(metric_id: str, t, p: Parameters) -> DataFrame:
    """The KPI DataFrame of one metric over a table source ``t`` (published run or model)."""
    if metric_id not in CATALOGUE:
        raise ValueError(f"unknown catalogue metric: {metric_id!r}")
    calendar = t["fiscal_days"]
    return {
        "sales": lambda: kpis.kpi_sales(t["sales_daily"], t["sales_lines"], p.start, p.end, p.channel, p.warehouse),
        "fiscal_sales": lambda: kpis.kpi_fiscal_sales(t["sales_daily"], calendar, p.as_of, p.channel, p.warehouse),
        "units": lambda: kpis.kpi_units(t["sales_daily"], p.start, p.end, p.channel, p.warehouse),
        "finance": lambda: kpis.kpi_finance(t["finance_bridge"], p.start, p.end, p.channel),
        "cold": lambda: kpis.kpi_cold(t["cold_chain_daily"], p.start, p.end, p.warehouse),
        "cycles": lambda: kpis.kpi_cycles(t["warehouse_cycles"], p.start, p.end, p.warehouse),
        "outlets": lambda: kpis.kpi_outlet_channel_changes(t["outlet_history"], p.start, p.end, p.channel, p.warehouse),
        "orders": lambda: kpis.kpi_orders(t["current_orders"], p.start, p.end, p.warehouse),
        "completeness": lambda: kpis.kpi_completeness(t["feed_completeness"], p.start, p.end),
        "gateway": lambda: kpis.kpi_gateway_gaps(t["gateway_gaps"], p.start, p.end),
        "anomalies": lambda: kpis.kpi_anomalies(t["sales_anomalies"], p.start, p.end, p.channel),
        "trace": lambda: kpis.kpi_trace(t["sales_lines"], p.lookup_key),
        "trips": lambda: excursions.carrier_trip_excursions(
            t["telemetry_readings"], t["reefer_trips"].where(F.to_date("departed_at").between(p.start, p.end)), t["carrier_master"]
        ),
        "service": lambda: orders.order_service_level(
            t["current_orders"].where(F.col("requested_delivery_date").between(p.start, p.end) & (F.lit(p.warehouse == "") | (F.col("warehouse_code") == p.warehouse))),
            t["order_deliveries"],
        ),
    }[metric_id]()


#: Tables that builds read but do not publish.
INPUTS = ("fiscal_days", "reefer_trips", "carrier_master", "order_deliveries")


class PublishedTables:
    """Tables of the latest successful run over ``data_dir``, plus the lookups of that input."""

    def __init__(self, spark: SparkSession, data_dir: str, out: str | None = None):
        self.published = build.Published(ensure_settings(spark), out, data_dir)
        self.inputs = Tables(spark, data_dir)

    def __getitem__(self, name: str) -> DataFrame:
        return self.inputs[name] if name in INPUTS else self.published[name]

    def whole_calendar(self) -> Parameters:
        """Parameters for every day of the calendar and the smallest transaction."""
        days = self["fiscal_days"].agg(F.min("calendar_date").alias("first"), F.max("calendar_date").alias("last")).first()
        first = self["sales_lines"].agg(F.min("txn_id").alias("txn_id")).first()
        return parameters(days["first"], days["last"], lookup_key=first["txn_id"] or "")


def execute(spark: SparkSession, data_dir: str, metric_id: str, params: Parameters, limit: int = kpis.MAX_ROWS, out: str | None = None):
    """Gate on the latest run, run the metric and cap it: ``(rows, truncated)`` DataFrames."""
    if not 1 <= limit <= kpis.MAX_ROWS:
        raise ValueError(f"limit must be between 1 and {kpis.MAX_ROWS}")
    tables = PublishedTables(spark, data_dir, out)
    return kpis.bounded_result(run_metric(metric_id, tables, params), limit)


def _kpi(metric_id: str, doc: str):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        tables = PublishedTables(spark, data_dir)
        return run_metric(metric_id, tables, tables.whole_calendar())

    job.__name__, job.__doc__ = f"kpi_{metric_id}", doc
    return job


kpi_sales = _kpi("sales", "Sales and basket counts by channel.")
kpi_fiscal_sales = _kpi("fiscal_sales", "Gross sales by channel for the last complete fiscal quarter.")
kpi_units = _kpi("units", "Confirmed units in eaches by channel.")
kpi_finance = _kpi("finance", "Published against corrected weekly sales.")
kpi_cold = _kpi("cold", "Monthly excursion rate by telemetry vendor.")
kpi_cycles = _kpi("cycles", "Median minutes from stage to dispatch per warehouse.")
kpi_outlet_channel_changes = _kpi("outlets", "Outlets that changed their channel.")
kpi_orders = _kpi("orders", "Live orders by source system.")
kpi_completeness = _kpi("completeness", "Feed partitions with their completeness.")
kpi_gateway_gaps = _kpi("gateway", "Days on which a gateway was silent.")
kpi_anomalies = _kpi("anomalies", "Unusual sales days of each channel.")
kpi_trace = _kpi("trace", "Every line of one transaction, with its source file and row.")
carrier_trip_excursions = _kpi("trips", "Share of observed chilled trips that got too warm, by month and carrier.")


def order_service_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of completed orders that were delivered by their requested date, whatever that date is."""
    t = PublishedTables(spark, data_dir)
    return orders.order_service_level(t["current_orders"], t["order_deliveries"])


def rolling_reach(spark: SparkSession, data_dir: str, days: int = 28) -> DataFrame:
    """Different baskets and outlets in the ``days`` days up to each date, from the build's daily sketches."""
    t = PublishedTables(spark, data_dir)
    return reach.rolling_reach(t["daily_reach"], t["fiscal_days"], days)


def _flagged(rows: DataFrame, flag: DataFrame) -> DataFrame:
    return rows.crossJoin(F.broadcast(flag.select("truncated")))


def kpi_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sales metric for the whole calendar as a client would request it: capped, with a ``truncated`` column."""
    return _flagged(*execute(spark, data_dir, "sales", PublishedTables(spark, data_dir).whole_calendar()))


def bounded_kpi_result(spark: SparkSession, data_dir: str) -> DataFrame:
    """The completeness KPI over the whole calendar, capped at 5,000 rows with a truncation flag."""
    return _flagged(*execute(spark, data_dir, "completeness", PublishedTables(spark, data_dir).whole_calendar()))


def export_result(df: DataFrame, path: str, fmt: str = "csv") -> None:
    """Write a KPI result as CSV with a header, or as JSON lines, in as many files as it has partitions."""
    writer = df.write.mode("overwrite")
    if fmt == "csv":
        writer.option("header", True).csv(path)
    elif fmt == "json":
        writer.json(path)
    else:
        raise ValueError(f"unsupported export format: {fmt!r}")


def export_kpi_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the units KPI for the whole calendar as CSV and read the file back."""
    path = f"{output_root(spark)}/exports/units-{uuid.uuid4().hex}"
    export_result(kpi_units(spark, data_dir), path, "csv")
    return spark.read.option("header", True).csv(path)


def evidence_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the served build holds, as ``section, item`` rows, item being JSON.

    Sections: the build run, ingest summary, sales coverage, gateway gaps, completeness counts, deletions,
    cycle statuses, cold-chain impact, sales totals, and one run per KPI with its full row count.
    """
    t = PublishedTables(spark, data_dir)
    sales, run = t["sales_lines"], t.published
    sections = {
        "run": build.latest_runs(spark, run.out).filter(F.col("run_id") == run.run_id).select("run_id", "status"),
        "files": quality.ingest_summary(run.audit()),
        "coverage": quality.sales_coverage_summary(sales),
        "gateway_gaps": t["gateway_gaps"],
        "completeness": quality.status_distribution(t["feed_completeness"], "completeness_status", "partitions"),
        "deleted_orders": quality.deletion_summary(t["current_orders"]),
        "cycles": quality.status_distribution(t["warehouse_cycles"], "cycle_status", "order_warehouse_days"),
        "cold_chain": quality.normalization_impact(t["telemetry_readings"]),
        "sales": sales.agg(
            F.count(F.lit(1)).alias("distinct_lines"),
            F.sum("gross_sales_inr").alias("gross_sales_inr"),
            F.sum("net_sales_inr").alias("net_sales_inr"),
        ),
    }
    p = t.whole_calendar()
    for metric_id in CATALOGUE:
        sections[f"kpi:{metric_id}"] = run_metric(metric_id, t, p).agg(F.count("*").alias("row_count"))
    frames = [df.select(F.lit(name).alias("section"), F.to_json(F.struct("*")).alias("item")) for name, df in sections.items()]
    return reduce(DataFrame.unionByName, frames)
