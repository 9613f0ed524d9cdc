"""Properties on the odd copy of the tables (nulls, repeated rows, repeated keys)."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from sluice.plans import jobs


@pytest.fixture(scope="module")
def odd(test_data_dir):
    return os.path.join(test_data_dir, "odd")


def test_audit_counts_add_up(spark, odd):
    audit = jobs.file_audit(spark, odd)
    bad = audit.filter(F.col("observed_rows") != F.col("accepted_rows") + F.col("rejected_rows")).count()
    assert bad == 0
    assert audit.count() == spark.read.parquet(f"{odd}/landed_files.parquet").count()


def test_staging_and_facts_keep_rows(spark, odd):
    staged = jobs.staged_pos(spark, odd)
    sales = jobs.sales_lines(spark, odd)
    assert staged.count() == sales.count()
    assert sales.groupBy("txn_id", "txn_line_no").count().filter("count > 1").count() == 0


def test_history_intervals_do_not_overlap(spark, odd):
    history = jobs.outlet_history(spark, odd)
    assert history.filter(F.col("valid_to") <= F.col("valid_from")).count() == 0


def test_invariants_hold(spark, odd):
    assert jobs.invariant_violations(spark, odd).count() == 0
