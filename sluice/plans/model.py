"""The pipeline's stages as lazy DataFrames over one folder of landed tables.

``Model`` builds each stage once per instance and hands the same DataFrame to
every consumer, so one query plan reads each input once and Spark can reuse
shared exchanges.  Nothing here triggers a job except the row-count checks
that guard broadcasts.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from sluice.operators import cdc, dedup, facts, marts
from sluice.operators.contracts import FEEDS, KEYED_FEEDS, OUTLETS, ORDERS, POS, PRODUCTS, TELEMETRY, WMS, FeedContract
from sluice.operators.validate import accepted_rows, audited_files, quarantined_rows, validated_rows
from sluice.sources.files import file_inventory
from sluice.sources.tables import Tables

OUTLET_ATTRIBUTES = (
    "outlet_code",
    "outlet_name",
    "channel",
    "outlet_format",
    "city",
    "route_code",
    "warehouse_code",
    "credit_limit",
    "credit_terms_days",
    "gst_number",
    "status",
)


class Model:
    """Lazy stages over the tables stored in ``root``."""

    def __init__(self, spark: SparkSession, root: str, share: bool = True, payload: bool = False):
        """``payload`` keeps the payloads of bad rows with the others, for those who read both."""
        self.spark = spark
        self.tables = Tables(spark, root)
        self.share = share
        self.payload = payload
        self._cache: dict = {}

    def _memo(self, key, build):
        if key not in self._cache:
            self._cache[key] = build()
        return self._cache[key]

    def _shared(self, key, build):
        """A stage read by several later stages, computed once and then reused.

        With a checkpoint folder configured the stage is written there by
        ``checkpoint`` (which also cuts its lineage); otherwise it is persisted
        to memory and disk.  Either way later stages read it instead of
        recomputing validation and staging for every branch of the plan.  Jobs
        that read each stage once build the model with ``share=False``.
        """
        if not self.share:
            return self._memo(key, build)
        return self._memo(key, lambda: materialize(self.spark, build()))

    # Validation and audit -------------------------------------------------

    def validated(self, c: FeedContract) -> DataFrame:
        return self._shared(("validated", c.feed), lambda: validated_rows(self.tables, c, payload=self.payload))

    def accepted(self, c: FeedContract) -> DataFrame:
        return self._memo(("accepted", c.feed), lambda: accepted_rows(self.validated(c), c))

    def quarantined(self, c: FeedContract) -> DataFrame:
        return self._memo(("quarantined", c.feed), lambda: quarantined_rows(self.validated(c) if self.payload else validated_rows(self.tables, c), c))

    def file_audit(self, c: FeedContract) -> DataFrame:
        """One row per landed file of a feed."""
        return self._memo(("audit", c.feed), lambda: audited_files(self.validated(c), file_inventory(self.tables, c)))

    def all_audits(self) -> DataFrame:
        return self._memo("audits", lambda: _union([self.file_audit(c) for c in FEEDS.values()]))

    def all_quarantined(self) -> DataFrame:
        return _union([self.quarantined(c) for c in FEEDS.values()])

    # Staging ------------------------------------------------------------------

    def deduped(self, c: FeedContract) -> DataFrame:
        return self._memo(("deduped", c.feed), lambda: dedup.dedup_exact(self.accepted(c)))

    def staged(self, c: FeedContract) -> DataFrame:
        return self._shared(("staged", c.feed), lambda: dedup.staged_rows(self.accepted(c), c.key))

    def key_conflicts(self) -> DataFrame:
        return _union([dedup.key_conflicts(self.accepted(c), c.key, c.name) for c in KEYED_FEEDS])

    def dedup_summary(self) -> DataFrame:
        frames = []
        for c in FEEDS.values():
            a = self.accepted(c).agg(F.count(F.lit(1)).alias("accepted_rows"), F.count_distinct("payload_hash").alias("distinct_rows"))
            s = self.staged(c).agg(F.count(F.lit(1)).alias("staged_rows"))
            frames.append(
                a.crossJoin(s).select(
                    F.lit(c.feed).alias("feed"),
                    "accepted_rows",
                    "distinct_rows",
                    "staged_rows",
                    (F.col("accepted_rows") - F.col("distinct_rows")).alias("duplicate_rows"),
                    (F.col("distinct_rows") - F.col("staged_rows")).alias("conflict_rows"),
                )
            )
        return _union(frames)

    # History and current state ---------------------------------------------

    def outlet_history(self) -> DataFrame:
        return self._shared("outlet_history", lambda: cdc.scd2_history(self.staged(OUTLETS), "outlet_code", OUTLET_ATTRIBUTES))

    def current_outlets(self) -> DataFrame:
        return cdc.scd2_current(self.outlet_history())

    def current_products(self) -> DataFrame:
        return self._shared("current_products", lambda: cdc.cdc_latest(self.staged(PRODUCTS), "sku_code"))

    def current_orders(self) -> DataFrame:
        return self._memo(
            "current_orders",
            lambda: facts.comparable_order_value(cdc.cdc_latest_with_tombstones(self.staged(ORDERS), "order_number")),
        )

    # Facts ----------------------------------------------------------------------

    def sales(self) -> DataFrame:
        return self._shared(
            "sales",
            lambda: facts.sales_lines(self.staged(POS), self.tables["uom_factors"], self.outlet_history(), self.current_products()),
        )

    def readings(self) -> DataFrame:
        return self._shared("readings", lambda: facts.telemetry_readings(self.staged(TELEMETRY), dict(TELEMETRY.vendor_units)))

    def scans(self) -> DataFrame:
        return self._shared("scans", lambda: facts.localize_scans(self.staged(WMS), self.tables["warehouses"]))

    # Marts ------------------------------------------------------------------------

    def sales_daily(self) -> DataFrame:
        return self._memo("sales_daily", lambda: marts.sales_daily(self.sales()))

    def cold_chain_daily(self) -> DataFrame:
        return self._memo("cold_chain_daily", lambda: marts.cold_chain_daily(self.readings()))

    def warehouse_cycles(self) -> DataFrame:
        return self._memo("cycles", lambda: marts.warehouse_cycles(self.scans()))

    def feed_completeness(self) -> DataFrame:
        return self._memo(
            "completeness",
            lambda: marts.feed_completeness(self.all_audits(), self.tables["manifest_files"], self.tables["fiscal_days"]),
        )

    def feed_completeness_for(self, feed: str) -> DataFrame:
        """Completeness of one feed only, auditing just that feed's files."""
        c = FEEDS[feed]
        manifest = self.tables["manifest_files"].filter(F.col("feed") == feed)
        calendar = self.tables["fiscal_days"]
        return marts.feed_completeness(self.file_audit(c), manifest, calendar).filter(F.col("feed") == feed)

    def gateway_gaps(self) -> DataFrame:
        return self._memo(
            "gaps",
            lambda: marts.gateway_gaps(self.readings(), self.tables["fiscal_days"], self.feed_completeness_for(TELEMETRY.feed)),
        )

    def sales_anomalies(self) -> DataFrame:
        return self._memo("anomalies", lambda: marts.sales_anomalies(self.sales_daily()))

    def finance_bridge(self) -> DataFrame:
        return self._memo(
            "bridge",
            lambda: marts.finance_bridge(
                self.accepted(POS),
                self.deduped(POS),
                self.staged(POS),
                self.sales(),
                self.tables["finance_weekly"],
                self.tables["fiscal_days"],
            ),
        )

    def calendar_bounds(self):
        """First and last calendar day (one tiny aggregate)."""
        row = self.tables["fiscal_days"].agg(F.min("calendar_date").alias("a"), F.max("calendar_date").alias("b")).first()
        return row["a"], row["b"]


def materialize(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Write ``df`` once as Parquet under the session's checkpoint folder and read it back.

    The written table cuts the lineage (a lost executor rereads files instead of
    recomputing validation) and later readers prune its columns.  Without a
    checkpoint folder the frame is persisted to memory and disk instead.
    """
    folder = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if folder:
        path = f"{folder.rstrip('/')}/sluice-stage-{uuid.uuid4().hex}"
        df.write.parquet(path)
        return spark.read.parquet(path)
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
