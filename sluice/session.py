"""Session settings the library relies on.

All instants are handled in a UTC session with ANSI semantics, adaptive query
execution (runtime broadcast conversion, partition coalescing and skew-join
splitting) and Parquet column pruning.  ``configure`` applies them to a builder;
``ensure_settings`` applies the SQL-level ones to a running session.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

SQL_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Every stored row has a fingerprint in hexadecimal text, which the default codec cannot shrink.
    "spark.sql.parquet.compression.codec": "zstd",
    # Stored tables have a folder for each partition; more tasks than this only list slower.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
    # Constraint inference over the wide validation projections grows without
    # bound; the plans here gain nothing from it.
    "spark.sql.constraintPropagation.enabled": "false",
}


def configure(builder: SparkSession.Builder) -> SparkSession.Builder:
    """Apply the library's settings to a session builder."""
    for key, value in SQL_SETTINGS.items():
        builder = builder.config(key, value)
    return builder.config("spark.ui.enabled", "false")


def ensure_settings(spark: SparkSession) -> SparkSession:
    """Apply the SQL settings to an existing session and return it."""
    for key, value in SQL_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, if any."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    return spark.sparkContext.getCheckpointDir()


def output_root(spark: SparkSession) -> str:
    """Folder for published tables: ``sluice.warehouse.dir`` or the SQL warehouse."""
    value = spark.conf.get("sluice.warehouse.dir", None)
    if value:
        return value.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/sluice"
