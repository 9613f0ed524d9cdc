"""Jobs compared with independent DuckDB statements over the same tables."""

from __future__ import annotations

import os

import duckdb
import pytest

from sluice.plans import jobs
from sluice.sources.files import SCHEMA_DRIFT_SQL


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_schema_drift_matches_sql(spark, test_data_dir, folder):
    data = os.path.join(test_data_dir, folder)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW landed_files AS SELECT * FROM '{data}/landed_files.parquet'")
    expected = sorted(tuple(tuple(x) if isinstance(x, list) else x for x in r) for r in con.execute(SCHEMA_DRIFT_SQL).fetchall())
    got = sorted(
        tuple(tuple(x) if isinstance(x, list) else x for x in r)
        for r in jobs.schema_drift_report(spark, data).select("feed", "source_file", "partition_date", "schema_version", "missing_columns", "extra_columns").collect()
    )
    assert got == expected
    assert len(got) > 0
