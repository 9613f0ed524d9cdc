"""KPIs served from a published build of the made-up market week, and refused after a run that did not succeed."""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from decimal import Decimal

import pytest

from sluice.plans import build, catalog
from tests import test_market_week

week = test_market_week.week

NOW = dt.datetime(2025, 12, 1, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def served(spark, week, tmp_path_factory):
    root = week.tables.root
    return catalog.PublishedTables(spark, root, str(tmp_path_factory.mktemp("published"))), root


def rows(served, metric: str, **changes) -> list:
    p = served[0].whole_calendar()
    return catalog.run_metric(metric, served[0], catalog.parameters(p.start, p.end, **({"lookup_key": p.lookup_key} | changes))).collect()


def test_first_use_builds_and_serves_every_kpi(served):
    sales = {r.channel: r for r in rows(served, "sales")}
    assert (sales["GT"].gross_sales_inr, sales["GT"].sales_lines, sales["GT"].basket_count) == (Decimal("87.5"), 3, 3)
    assert {r.channel: r.confirmed_units_eaches for r in rows(served, "units")} == {"GT": Decimal(46)}
    assert [(r.source_row, r.gross_sales_inr) for r in rows(served, "trace")] == [(1, Decimal(75))]
    cycles = rows(served, "cycles")
    assert [r.warehouse_code for r in cycles] == ["PUNE"] and 25.0 in tuple(cycles[0])
    assert sum(r.excursion_readings for r in served[0]["cold_chain_daily"].collect()) == 2 and len(rows(served, "cold")) == 2
    assert [r.outlet_code for r in rows(served, "outlets")] == ["KIOSK-7"]
    assert rows(served, "orders") == [] and rows(served, "anomalies") == [] and rows(served, "gateway") == []
    assert {r.feed for r in rows(served, "completeness")} >= {"pos_transactions", "wms_scan_events"}
    assert len(rows(served, "finance")) == 1
    assert rows(served, "sales", channel="MT") == []
    with pytest.raises(ValueError, match="unknown"):
        rows(served, "stock")


@pytest.mark.parametrize("status", [build.FAILED, build.RUNNING, build.INGESTED])
def test_kpis_are_refused_unless_the_latest_run_succeeded(spark, served, status):
    tables, root = served
    out = tables.published.out
    run = build.next_run_id(spark, out)
    build._record(spark, out, run, NOW, status, root, None if status == build.RUNNING else NOW)
    with pytest.raises(RuntimeError, match="unavailable"):
        catalog.execute(spark, root, "sales", tables.whole_calendar(), out=out)
    build._record(spark, out, run + 1, NOW, build.SUCCESS, root, NOW)
    assert build.published_run(spark, out, root) == run + 1


def test_a_feed_without_rows_fails_the_run(spark, served, landed):
    landed.file("pos_transactions", "2025-11-04", [{"txn_id": "only line, without its required fields"}])
    tables, _ = served
    for name in ("uom_factors", "warehouses", "fiscal_days", "manifest_files"):
        landed.lookup(name, tables.inputs[name].collect(), tables.inputs[name].schema)
    run = build.run_build(spark, landed.write(), landed.root + "/published").first()
    assert run.status == build.FAILED
    with pytest.raises(RuntimeError):
        catalog.PublishedTables(spark, landed.root, landed.root + "/published")


def test_kpis_wait_for_a_build_that_is_under_way(spark, tmp_path):
    out, run = str(tmp_path), 7
    build._record(spark, out, run, NOW, build.RUNNING, "landed", None)
    with pytest.raises(RuntimeError, match="unavailable"):
        build.published_run(spark, out, "landed")
    with ThreadPoolExecutor(1) as pool, build._alive(spark, out, run):
        served = pool.submit(build.published_run, spark, out, "landed")
        with pytest.raises(TimeoutError):
            served.result(3)
        build._record(spark, out, run, NOW, build.SUCCESS, "landed", NOW)
        assert served.result(60) == run


def test_builds_side_by_side_keep_each_others_records(spark, tmp_path):
    out, runs = str(tmp_path), range(1, 41)
    with ThreadPoolExecutor(8) as pool:
        list(pool.map(lambda run: build._record(spark, out, run, NOW, build.SUCCESS, "landed", NOW), runs))
    assert sorted(r.run_id for r in build.read_runs(spark, out).collect()) == list(runs)


def test_tables_have_no_more_files_than_tasks(spark, tmp_path):
    days = spark.range(0, 400, 1, 4).selectExpr("id", "date_add(date'2025-01-01', cast(id % 100 as int)) as day")
    sales = build._publish(spark, str(tmp_path), {"sales": lambda: days}, {"sales": "day"})["sales"]
    assert len(sales.inputFiles()) == 4 and sales.count() == 400
    assert all(".zstd." in file for file in sales.inputFiles())
