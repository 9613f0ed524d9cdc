"""Readers for the landed tables and lookups.

Every table is read lazily with ``spark.read.parquet`` from a folder given by the
caller, so column pruning and filter pushdown reach the scan.  ``Tables`` caches
one DataFrame per name, so a plan that reads a table twice reuses the same
relation and Spark can reuse its exchanges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from sluice.operators.contracts import FeedContract

# Broadcast a build side only when it has at most this many rows.
BROADCAST_ROW_LIMIT = 200_000
# Scans smaller than this are validated where they are read.
SPREAD_MIN_BYTES = 2 * 1024 * 1024


class Tables:
    """Lazy access to the tables stored under one folder as ``<name>.parquet``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._frames: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = self.spark.read.parquet(f"{self.root}/{name}.parquet")
        return self._frames[name]

    def feed(self, contract: FeedContract) -> DataFrame:
        return self[contract.source_table]

    def spread(self, df: DataFrame, min_bytes: int = SPREAD_MIN_BYTES) -> DataFrame:
        """Round-robin a scan over the default parallelism when it is large but under-split.

        Inputs stored in many files or row groups already split into many
        tasks and are returned unchanged, as are small inputs, for which a
        shuffle costs more than it saves.  A large input stored as one row
        group would otherwise be validated by a single core.
        """
        cores = self.spark.sparkContext.defaultParallelism
        size = int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        if size >= min_bytes and df.rdd.getNumPartitions() < cores:
            return df.repartition(cores)
        return df

    def file_counts(self) -> dict[str, int]:
        """Landed files per feed, from one small aggregate over the listing."""
        if "__file_counts" not in self._frames:
            rows = self["landed_files"].groupBy("feed").count().collect()
            self._frames["__file_counts"] = {r["feed"]: r["count"] for r in rows}
        return self._frames["__file_counts"]

    def landed_files(self, contract: FeedContract | None = None) -> DataFrame:
        files = self["landed_files"]
        if contract is not None:
            files = files.filter(F.col("feed") == contract.feed)
        return files


def broadcast_if(df: DataFrame, rows: int, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Hint a broadcast when a known row count (or upper bound) is within ``limit``."""
    return F.broadcast(df) if rows <= limit else df


def bounded_broadcast(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Hint a broadcast only after checking the row count is within ``limit``.

    The frame is persisted and counted, so the check and the later join share
    one computation (lost cache blocks are recomputed from lineage).  Beyond
    the limit the join stays a shuffle join, where adaptive execution can split
    skewed partitions.
    """
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    return F.broadcast(df) if df.count() <= limit else df
