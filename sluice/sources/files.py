"""The landed-file inventory: schema drift, whole-file rejection and file audit.

A file is judged from the listing (``landed_files``) and from how many rows its
feed table holds for it.  The row count is a column-pruned aggregate over
``landing_file`` only, so judging files never decodes the payload columns.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.operators.contracts import FEEDS, LANDING_FILE, FeedContract
from sluice.sources.tables import Tables

OK = "OK"
REJECTED = "REJECTED_FILE"

# DuckDB statement computing the schema drift report from the listing alone.
SCHEMA_DRIFT_SQL = (Path(__file__).with_name("schema_drift.sql")).read_text()


def partition_text(partition: Column) -> Column:
    """The text after '=' of a partition label such as ``dt=2025-01-02``."""
    return F.substring_index(partition, "=", -1)


def schema_version(contract: FeedContract, partition_value: Column) -> Column:
    """Versioned feeds take their version from the partition date; others are v1."""
    if not contract.versions:
        return F.lit("v1")
    expr = None
    for v in contract.versions:
        cond = partition_value < F.lit(v.before) if v.before else F.lit(True)
        expr = F.when(cond, F.lit(v.name)) if expr is None else expr.when(cond, F.lit(v.name))
    return expr


def missing_columns(contract: FeedContract, cols: Column, partition_value: Column) -> Column:
    """Sorted required fields (or alias groups, or versioned columns) absent from the file."""
    parts = []
    for f in contract.fields:
        if f.aliases:
            group = F.array(*[F.lit(a) for a in f.aliases])
            parts.append(F.when(~F.arrays_overlap(cols, group), F.lit(f.name)))
        elif f.required:
            parts.append(F.when(~F.array_contains(cols, f.name), F.lit(f.name)))
    if contract.versions:
        needed = None
        for v in contract.versions:
            cond = partition_value < F.lit(v.before) if v.before else F.lit(True)
            needed = F.when(cond, F.lit(v.needs)) if needed is None else needed.when(cond, F.lit(v.needs))
        parts.append(F.when(~F.array_contains(cols, needed), needed))
    return F.array_sort(F.array_distinct(F.array_compact(F.array(*parts))))


def extra_columns(contract: FeedContract, cols: Column) -> Column:
    """Sorted physical columns outside the contract, its aliases and the partition key."""
    known = F.array(*[F.lit(n) for n in sorted(contract.known_columns)])
    return F.array_sort(F.array_except(cols, known))


def file_columns(tables: Tables, contract: FeedContract) -> DataFrame:
    """One row per landed file of a feed with its version and drift lists.

    Reads only the listing.  Columns: file_path, feed, partition, bytes,
    footer_rows, columns, schema_version, missing_columns, extra_columns.
    """
    part = partition_text(F.col("partition"))
    readable = F.col("columns").isNotNull()
    empty = F.array().cast("array<string>")
    return tables.landed_files(contract).select(
        "file_path",
        "feed",
        "partition",
        "bytes",
        "footer_rows",
        "columns",
        F.when(readable, schema_version(contract, part)).otherwise(F.lit("unknown")).alias("schema_version"),
        F.when(readable, missing_columns(contract, F.col("columns"), part)).otherwise(empty).alias("missing_columns"),
        F.when(readable, extra_columns(contract, F.col("columns"))).otherwise(empty).alias("extra_columns"),
    )


def file_inventory(tables: Tables, contract: FeedContract, where: Column | None = None) -> DataFrame:
    """``file_columns`` plus the feed table's row count per file and the file status.

    A file is rejected whole when it is unreadable (no footer), when the table
    holds a different number of rows than its footer claims (damage), or when
    it lacks a required column.  ``where`` restricts the count to some partitions;
    the status of files in others then means nothing.
    """
    rows = tables.feed(contract) if where is None else tables.feed(contract).filter(where)
    counts = (
        rows.groupBy(F.col(LANDING_FILE).alias("file_path"))
        .agg(F.count(F.lit(1)).alias("table_rows"))
    )
    return judged(file_columns(tables, contract).join(counts, "file_path", "left"))


def judged(files: DataFrame) -> DataFrame:
    """Add the status of each of ``file_columns``, of which ``table_rows`` rows have been read."""
    files = files.withColumn("table_rows", F.coalesce("table_rows", F.lit(0)))
    rejected = (
        F.col("footer_rows").isNull()
        | F.col("columns").isNull()
        | (F.col("footer_rows") != F.col("table_rows"))
        | (F.size("missing_columns") > 0)
    )
    return files.withColumn("status", F.when(rejected, F.lit(REJECTED)).otherwise(F.lit(OK)))


def schema_drift(tables: Tables, contracts=None) -> DataFrame:
    """Readable files whose columns miss required or versioned fields, or add unknown ones."""
    frames = []
    for contract in contracts or FEEDS.values():
        inv = file_columns(tables, contract)
        frames.append(
            inv.filter(F.col("columns").isNotNull() & ((F.size("missing_columns") > 0) | (F.size("extra_columns") > 0)))
            .select(
                "feed",
                F.col("file_path").alias("source_file"),
                partition_text(F.col("partition")).try_cast("date").alias("partition_date"),
                "schema_version",
                "missing_columns",
                "extra_columns",
            )
        )
    return _union(frames)


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
