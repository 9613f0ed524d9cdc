"""The nightly build: check, ingest, audit, stage, model, test and record a run.

Every run writes its tables under ``<out>/runs/<run_id>/`` and adds audit,
quarantine and run-status rows under ``<out>/audit/``, in folders that no other run writes to.  The run is recorded as
``RUNNING`` first and its final status last, so a run that stops midway leaves
``RUNNING`` behind and readers, which serve only the latest ``SUCCESS`` run,
never see half-written tables.  While a run is under way it reports that it is
alive, and readers wait for its result.  A rerun writes a new run folder: published
tables are replaced, never doubled, and earlier audit rows are kept.

Raw tables are written first and read back, which cuts the lineage of the
validation stages before the models are built on them; a lost executor then
recomputes from the written files, not from the landed tables.
"""

from __future__ import annotations

import datetime as dt
import threading
import time
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from sluice.operators import cdc, dedup, facts, marts, quality, reach
from sluice.operators.contracts import FEEDS, OUTLETS, ORDERS, POS, PRODUCTS, TELEMETRY, WMS
from sluice.plans.model import OUTLET_ATTRIBUTES, Model
from sluice.session import ensure_settings, output_root
from sluice.sources.landing import land_folder

RUN_SCHEMA = "run_id bigint, started_at timestamp, finished_at timestamp, status string, data_path string"
#: Tables written at the same time; Spark shares its tasks among them.
WRITERS = 6
#: Seconds between a run's signs of life, and after how many without one it counts as stopped.
ALIVE_EVERY, STOPPED_AFTER = 20, 180
RUNNING, SUCCESS, FAILED, INGESTED = "RUNNING", "SUCCESS", "FAILED", "INGESTED"


def runs_path(out: str) -> str:
    return f"{out}/audit/runs"


def read_runs(spark: SparkSession, out: str) -> DataFrame:
    """All recorded run-status rows (empty when nothing has run)."""
    try:
        return spark.read.schema(RUN_SCHEMA).option("recursiveFileLookup", True).parquet(runs_path(out))
    except AnalysisException:
        return spark.createDataFrame([], RUN_SCHEMA)


def latest_runs(spark: SparkSession, out: str) -> DataFrame:
    """The latest status row of every run."""
    runs = read_runs(spark, out)
    row = F.struct(*[F.col(c) for c in runs.columns])
    final_first = F.col("finished_at").isNotNull().cast("int")
    return runs.groupBy("run_id").agg(F.max_by(row, final_first).alias("r")).select("r.*")


def latest_status(spark: SparkSession, out: str, data_dir: str | None = None) -> tuple[int | None, str | None]:
    """Id and status of the most recent run, of those over ``data_dir`` if it is given."""
    runs = latest_runs(spark, out)
    if data_dir is not None:
        runs = runs.filter(F.col("data_path") == data_dir)
    row = runs.orderBy(F.col("run_id").desc()).limit(1).collect()
    return (row[0]["run_id"], row[0]["status"]) if row else (None, None)


@contextmanager
def _alive(spark: SparkSession, out: str, run_id: int) -> Iterator[None]:
    """Report every few seconds that the run is under way."""
    done = threading.Event()

    def report() -> None:
        spark.createDataFrame([(run_id, time.time())], "run_id bigint, seen double").coalesce(1).write.mode("append").parquet(f"{out}/audit/alive/{run_id}")

    def keep_reporting() -> None:
        while not done.wait(ALIVE_EVERY):
            report()

    report()
    thread = threading.Thread(target=keep_reporting, daemon=True)
    thread.start()
    try:
        yield
    finally:
        done.set()
        thread.join()


def is_alive(spark: SparkSession, out: str, run_id: int) -> bool:
    """Whether the run has lately reported to be under way."""
    try:
        seen = spark.read.schema("run_id bigint, seen double").parquet(f"{out}/audit/alive/{run_id}").agg(F.max("seen")).first()[0]
    except AnalysisException:
        return False
    return seen is not None and time.time() - seen < STOPPED_AFTER


def published_run(spark: SparkSession, out: str, data_dir: str | None = None) -> int:
    """The run whose tables are served: the latest run, which must have succeeded.

    A run that is under way is waited for; one that stopped midway is not.
    """
    run_id, status = latest_status(spark, out, data_dir)
    while status == RUNNING and is_alive(spark, out, run_id):
        time.sleep(2)
        run_id, status = latest_status(spark, out, data_dir)
    if status != SUCCESS:
        raise RuntimeError("metrics are unavailable until the latest build run succeeds")
    return run_id


def next_run_id(spark: SparkSession, out: str) -> int:
    """The clock in microseconds, so that builds which start side by side do not share an id."""
    last, _ = latest_status(spark, out)
    return max((last or 0) + 1, time.time_ns() // 1000)


def own_folder(spark: SparkSession, purpose: str) -> str:
    """A new output folder that no other build writes to."""
    return f"{output_root(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def _record(spark: SparkSession, out: str, run_id: int, started: dt.datetime, status: str, data_path: str, finished: dt.datetime | None):
    """Write a status row in a folder of its own: of two jobs that append to one folder, the first to end removes the other's drafts."""
    row = [(run_id, started, finished, status, data_path)]
    spark.createDataFrame(row, RUN_SCHEMA).coalesce(1).write.parquet(f"{runs_path(out)}/{uuid.uuid4().hex}")


def _publish(spark: SparkSession, folder: str, tables: dict[str, Callable[[], DataFrame]], dates: dict[str, str] | None = None) -> dict[str, DataFrame]:
    """Write tables that do not depend on each other side by side, and read them back by name.

    Tables in ``dates`` are sorted by that column within each file, so that readers of a few days skip most pages.
    A folder for each day would hold a small file from every task.
    """

    def written(name: str) -> DataFrame:
        df = tables[name]()
        if name in (dates or {}):
            df = df.sortWithinPartitions(dates[name])
        df.write.mode("overwrite").parquet(f"{folder}/{name}")
        # A table without rows leaves no file to take a schema from.
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    with ThreadPoolExecutor(WRITERS) as pool:
        return dict(zip(tables, pool.map(written, tables)))


def run_build(spark: SparkSession, data_dir: str, out: str | None = None, ingest_only: bool = False) -> DataFrame:
    """Run one build over ``data_dir`` and return its final run-status row."""
    spark = ensure_settings(spark)
    out = (out or output_root(spark)).rstrip("/")
    run_id = next_run_id(spark, out)
    started = dt.datetime.now(dt.timezone.utc)
    with _alive(spark, out, run_id):
        _record(spark, out, run_id, started, RUNNING, data_dir, None)
        status = _build(spark, data_dir, out, run_id, ingest_only)
        _record(spark, out, run_id, started, status, data_dir, dt.datetime.now(dt.timezone.utc))
    return latest_runs(spark, out).filter(F.col("run_id") == run_id)


def _load(m: Model, out: str, run_id: int) -> tuple[dict[str, DataFrame], DataFrame]:
    """Write raw tables, quarantine and file audit; returns the raw tables and the accepted rows of each feed."""
    with ThreadPoolExecutor(WRITERS) as pool:
        list(pool.map(m.validated, FEEDS.values()))
    for name, rows in (("quarantine", m.all_quarantined()), ("files", m.all_audits())):
        rows.write.parquet(f"{out}/audit/{name}/run_id={run_id}")
    raw = _publish(m.spark, f"{out}/runs/{run_id}/raw", {c.name: partial(m.accepted, c) for c in FEEDS.values()})
    return raw, _union([raw[c.name].agg(F.count("*").alias("accepted_rows")).select(F.lit(c.feed).alias("feed"), "accepted_rows") for c in FEEDS.values()])


def ingest_folder(spark: SparkSession, folder: str, out: str | None = None) -> int:
    """Load and audit the feed files below ``folder``; returns the run's id.

    The run is recorded as INGESTED, or as FAILED if a feed has no file or no accepted row.
    """
    spark = ensure_settings(spark)
    out = (out or output_root(spark)).rstrip("/")
    run_id, started = next_run_id(spark, out), dt.datetime.now(dt.timezone.utc)
    _record(spark, out, run_id, started, RUNNING, folder, None)
    landed = f"{out}/runs/{run_id}/landed"
    land_folder(spark, folder, landed)
    _, counts = _load(Model(spark, landed, payload=True), out, run_id)
    status = INGESTED if counts.where("accepted_rows = 0").isEmpty() else FAILED
    _record(spark, out, run_id, started, status, folder, dt.datetime.now(dt.timezone.utc))
    return run_id


def file_audit(spark: SparkSession, out: str, run_id: int) -> DataFrame:
    """The audited files of one run."""
    return spark.read.parquet(f"{out.rstrip('/')}/audit/files").filter(F.col("run_id") == run_id).drop("run_id")


def _stage(spark: SparkSession, run_dir: str, raw: dict[str, DataFrame]) -> tuple[dict[str, DataFrame], ...]:
    """Write the staged tables; returns, by feed, the raw rows with a key of their own, the other raw rows and the staged rows.

    Only rows of repeated keys are shuffled, and they are stored for the later steps that compare them.
    """
    keys = {c.name: c.key for c in FEEDS.values()}
    marks = _publish(spark, f"{run_dir}/repeated_keys", {n: partial(dedup.repeated_keys, raw[n], k) for n, k in keys.items()})
    repeated = _publish(spark, f"{run_dir}/repeated", {n: partial(dedup.repeated_rows, raw[n], k, marks[n]) for n, k in keys.items()})
    single = {n: dedup.single_rows(raw[n], k, marks[n]) for n, k in keys.items()}
    staged = _publish(spark, f"{run_dir}/staged", {n: lambda n=n, k=k: single[n].unionByName(dedup.staged_rows(repeated[n], k)) for n, k in keys.items()})
    return single, repeated, staged


def _build(spark: SparkSession, data_dir: str, out: str, run_id: int, ingest_only: bool) -> str:
    m = Model(spark, data_dir, payload=True)
    run_dir = f"{out}/runs/{run_id}"
    t = m.tables
    raw, counts = _load(m, out, run_id)
    checks = quality.reference_integrity(t["uom_factors"], t["warehouses"], t["fiscal_days"], t["manifest_files"], counts)
    if not checks.isEmpty():
        return FAILED
    if ingest_only:
        return INGESTED

    # Staging, history and facts over the written raw tables.
    single, repeated, staged = _stage(spark, run_dir, raw)
    done = _publish(spark, run_dir, {
        "outlet_history": lambda: cdc.scd2_history(staged[OUTLETS.name], "outlet_code", OUTLET_ATTRIBUTES),
        "current_products": lambda: cdc.cdc_latest(staged[PRODUCTS.name], "sku_code"),
        "current_orders": lambda: facts.comparable_order_value(cdc.cdc_latest_with_tombstones(staged[ORDERS.name], "order_number")),
        "telemetry_readings": lambda: facts.telemetry_readings(staged[TELEMETRY.name], dict(TELEMETRY.vendor_units)),
        "scan_events_localized": lambda: facts.localize_scans(staged[WMS.name], t["warehouses"]),
        "key_conflicts": lambda: _union([dedup.key_conflicts(repeated[c.name], c.key, c.name) for c in FEEDS.values() if c.key]),
    }, {"telemetry_readings": "reading_date"})
    history = done["outlet_history"]
    done |= _publish(spark, run_dir, {
        "current_outlets": lambda: cdc.scd2_current(history),
        "sales_lines": lambda: facts.sales_lines(staged[POS.name], t["uom_factors"], history, done["current_products"]),
    }, {"sales_lines": "business_date"})

    # Marts.
    sales, readings = done["sales_lines"], done["telemetry_readings"]
    audit = file_audit(spark, out, run_id)
    # Copies have equal payloads and so equal keys.
    distinct = single[POS.name].unionByName(dedup.dedup_exact(repeated[POS.name]))
    done |= _publish(spark, run_dir, {
        "sales_daily": lambda: marts.sales_daily(sales),
        "daily_reach": lambda: reach.daily_reach(sales),
        "cold_chain_daily": lambda: marts.cold_chain_daily(readings),
        "warehouse_cycles": lambda: marts.warehouse_cycles(done["scan_events_localized"]),
        "feed_completeness": lambda: marts.feed_completeness(audit, t["manifest_files"], t["fiscal_days"]),
        "finance_bridge": lambda: marts.finance_bridge(raw[POS.name], distinct, staged[POS.name], sales, t["finance_weekly"], t["fiscal_days"]),
    })
    _publish(spark, run_dir, {
        "gateway_gaps": lambda: marts.gateway_gaps(readings, t["fiscal_days"], done["feed_completeness"]),
        "sales_anomalies": lambda: marts.sales_anomalies(done["sales_daily"]),
    })
    violations = quality.invariant_violations(
        sales, history, done["warehouse_cycles"], done["finance_bridge"], done["cold_chain_daily"], done["sales_daily"]
    )
    return FAILED if not violations.isEmpty() else SUCCESS


def _union(frames):
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


class Published:
    """The tables of the latest run, by name; refuses to open unless that run succeeded.

    With ``data_dir`` only runs over that input count, and the first use builds it if none was recorded.
    """

    def __init__(self, spark: SparkSession, out: str | None = None, data_dir: str | None = None):
        self.spark = spark
        self.out = (out or output_root(spark)).rstrip("/")
        if data_dir is not None and latest_status(spark, self.out, data_dir)[0] is None:
            run_build(spark, data_dir, self.out)
        self.run_id = published_run(spark, self.out, data_dir)

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.out}/runs/{self.run_id}/{name}")

    def audit(self) -> DataFrame:
        """The file audit of the served run."""
        return file_audit(self.spark, self.out, self.run_id)


# Runnable jobs -------------------------------------------------------------------------


def full_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nightly build over ``data_dir``; returns the run's status row."""
    return run_build(spark, data_dir)


def ingest_only_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and audit all feeds without models, in a folder of its own; the run is recorded as INGESTED."""
    return run_build(spark, data_dir, own_folder(spark, "ingest-only"), ingest_only=True)


def build_run_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a build and return its own final row; the rows of earlier runs stay recorded."""
    return run_build(spark, data_dir)


def restart_after_failed_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start a run that stops midway, rerun the build, and report what is served.

    The interrupted run leaves only its ``RUNNING`` row; the rerun publishes a
    complete new run folder.  Returns, per published table, its row count in
    the served run, so doubling would show as a changed count.
    """
    out = own_folder(spark, "restart")
    _record(spark, out, next_run_id(spark, out), dt.datetime.now(dt.timezone.utc), RUNNING, data_dir, None)
    run_build(spark, data_dir, out)
    pub = Published(spark, out)
    names = ["sales_lines", "sales_daily", "telemetry_readings", "warehouse_cycles", "current_orders", "outlet_history"]
    frames = [pub[n].agg(F.count(F.lit(1)).alias("rows")).select(F.lit(n).alias("table_name"), F.lit(pub.run_id).alias("run_id"), "rows") for n in names]
    return _union(frames)
