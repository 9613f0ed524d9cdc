"""Build invariants, pre-build integrity checks and evidence summaries.

Each check returns one row per violation, so an empty result passes; callers
test it with ``isEmpty`` rather than collecting it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.sources.files import OK


def _issue(df: DataFrame, name: str) -> DataFrame:
    return df.select(F.lit(name).alias("issue"))


def invariant_violations(sales: DataFrame, history: DataFrame, cycles: DataFrame, bridge: DataFrame, cold: DataFrame, daily: DataFrame) -> DataFrame:
    """The six build invariants; any row fails the build."""
    parts = [
        _issue(sales.groupBy("txn_id", "txn_line_no").count().filter(F.col("count") > 1), "sales_key_not_unique"),
        _issue(history.filter(F.col("valid_to") <= F.col("valid_from")), "history_overlaps"),
        _issue(
            cycles.filter((F.col("cycle_status") == "ELIGIBLE") & (F.col("cycle_minutes").isNull() | (F.col("cycle_minutes") < 0))),
            "negative_eligible_cycle",
        ),
        _issue(
            bridge.filter(
                F.col("total_variance").isNotNull()
                & (
                    F.abs(
                        F.col("total_variance")
                        - F.col("duplicate_effect")
                        - F.col("conflict_effect")
                        - F.col("date_effect")
                        - F.col("unexplained_residual")
                    )
                    > F.lit(0.01)
                )
            ),
            "reconciliation_bridge_does_not_balance",
        ),
        _issue(cold.filter(F.col("excursion_readings") > F.col("valid_readings")), "excursions_exceed_valid_readings"),
        _issue(daily.filter(F.col("units_eligible_lines") > F.col("sales_lines")), "unit_coverage_exceeds_lines"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def key_violations(df: DataFrame, table: str, key: str) -> DataFrame:
    """NULL_KEY for each row without a key; DUPLICATE_KEY once per repeated value."""
    nulls = df.filter(F.col(key).isNull()).select(
        F.lit("NULL_KEY").alias("check"), F.lit(table).alias("table_name"), F.lit(None).cast("string").alias("key_value")
    )
    dups = (
        df.filter(F.col(key).isNotNull())
        .groupBy(key)
        .count()
        .filter(F.col("count") > 1)
        .select(F.lit("DUPLICATE_KEY").alias("check"), F.lit(table).alias("table_name"), F.col(key).cast("string").alias("key_value"))
    )
    return nulls.unionByName(dups)


def reference_integrity(factors: DataFrame, warehouses: DataFrame, calendar: DataFrame, manifest: DataFrame, accepted_counts: DataFrame) -> DataFrame:
    """Lookup keys, unit factors and feeds with no accepted row; any row fails the run.

    ``accepted_counts`` has one row per feed with ``feed`` and ``accepted_rows``.
    """
    bad_factor = factors.filter(F.col("eaches_per_case").isNull() | (F.col("eaches_per_case") <= 0)).select(
        F.lit("BAD_FACTOR").alias("check"), F.lit("uom_factors").alias("table_name"), F.col("sku_code").cast("string").alias("key_value")
    )
    empty = accepted_counts.filter(F.col("accepted_rows") == 0).select(
        F.lit("NO_ACCEPTED_ROWS").alias("check"), F.col("feed").alias("table_name"), F.lit(None).cast("string").alias("key_value")
    )
    out = key_violations(factors, "uom_factors", "sku_code")
    for part in (
        key_violations(warehouses, "warehouses", "warehouse_code"),
        key_violations(calendar, "fiscal_days", "calendar_date"),
        key_violations(manifest, "manifest_files", "file_path"),
        bad_factor,
        empty,
    ):
        out = out.unionByName(part)
    return out


def ingest_summary(audit: DataFrame) -> DataFrame:
    """Files, accepted and rejected rows by feed and file status."""
    return (
        audit.groupBy("feed", "status")
        .agg(
            F.count(F.lit(1)).alias("files"),
            F.sum("accepted_rows").cast("bigint").alias("accepted_rows"),
            F.sum("rejected_rows").cast("bigint").alias("rejected_rows"),
        )
        .orderBy("feed", "status")
    )


def sales_coverage_summary(sales: DataFrame) -> DataFrame:
    """One row of overall line coverage and revenue totals."""
    return sales.agg(
        F.count(F.lit(1)).alias("sales_lines"),
        F.count("gross_sales_inr").alias("revenue_eligible_lines"),
        F.count("units_eaches").alias("units_eligible_lines"),
        F.count_if(F.col("unit_status") == "MISSING_SOURCE_UOM").alias("missing_uom_lines"),
        F.count_if(F.col("unit_status") == "MISSING_CONVERSION").alias("missing_conversion_lines"),
        F.sum("gross_sales_inr").cast("decimal(38,8)").alias("gross_sales_inr"),
        F.sum("net_sales_inr").cast("decimal(38,8)").alias("net_sales_inr"),
    )


def status_distribution(df: DataFrame, status: str, name: str) -> DataFrame:
    """Row count per status value, ordered by status."""
    return df.groupBy(status).agg(F.count(F.lit(1)).alias(name)).orderBy(status)


def deletion_summary(orders: DataFrame) -> DataFrame:
    """Tombstoned orders and those deleted with a stale timestamp."""
    return orders.agg(
        F.count_if(F.col("is_deleted")).alias("deleted_orders"),
        F.count_if(F.col("deletion_timestamp_exception")).alias("stale_delete_timestamps"),
    )


def normalization_impact(readings: DataFrame, corrected_firmware=("2.1.4",), hi: int = 8) -> DataFrame:
    """Naive against normalised excursions on distinct readings."""
    return readings.agg(
        F.count(F.lit(1)).alias("distinct_readings"),
        F.count("temperature_c").alias("valid_readings"),
        F.count_if(F.col("temp_value") > hi).alias("naive_excursions"),
        F.count_if(F.col("is_excursion")).alias("normalized_excursions"),
        F.count_if(F.col("unit_resolution_method") != "EXPLICIT").alias("inferred_units"),
        F.count_if(F.col("firmware_version").isin(*corrected_firmware)).alias("corrected_clocks"),
    )


def problem_files(audit: DataFrame) -> DataFrame:
    """Rejected files and files with columns unknown to the contract."""
    return audit.filter((F.col("status") != OK) | (F.size("extra_columns") > 0)).select(
        "feed",
        "source_file",
        "status",
        F.when(F.col("status") != OK, F.lit("REJECTED")).otherwise(F.lit("EXTRA_COLUMNS")).alias("reason"),
        "extra_columns",
        "missing_columns",
    )
