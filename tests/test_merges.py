"""Merges and streams against the batch jobs, on feeds that change between the steps. All rows are made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest
from sluice.plans import jobs

SHOP = {"outlet_code": "SHOP", "outlet_name": "Shop", "channel": "GT", "route_code": "R1", "status": "ACTIVE"}
FACTORS = "sku_code string, eaches_per_case double, base_uom string, case_uom string"


def sale(txn: str, day: str, quantity: str = "2", outlet: str = "SHOP") -> dict:
    return {
        "txn_id": txn, "txn_line_no": 1, "basket_id": txn, "outlet_code": outlet, "channel": "GT", "sku_code": "TEA", "event_ts": f"{day}T06:00:00Z", "quantity_units": quantity,
        "unit_price": "10", "discount_amount": "0", "tax_amount": "0", "payment_mode": "CASH", "uom": "EA",
    }


def moved(warehouse: str, day: str, seq: int) -> dict:
    return SHOP | {"warehouse_code": warehouse, "__op": "U" if seq > 1 else "I", "__op_ts": f"{day}T00:00:00Z", "__seq": seq}


def scan(number: int, order: str, kind: str, minute: int) -> dict:
    return {"scan_id": str(number), "warehouse_code": "W1", "event_type": kind, "order_number": order, "sku_code": "TEA", "qty_cases": 1.0, "event_ts": f"2025-11-04T10:{minute:02}:00"}


def same(a, b) -> bool:
    rows = lambda df: sorted(map(str, df.select(*a.columns).collect()))
    return rows(a) == rows(b)


def test_restated_days(spark, landed):
    """A late line, a conflict that arrives later and an outlet that had already moved."""
    landed.lookup("uom_factors", [("TEA", 12.0, "EA", "CS")], FACTORS)
    landed.file("erp_cdc/outlet_master", "2025-11-01", [moved("W1", "2025-10-01", 1)])
    landed.file("erp_cdc/outlet_master", "2025-12-02", [moved("W2", "2025-11-20", 2)])
    landed.file("pos_transactions", "2025-11-25", [sale("same", "2025-11-01"), sale("conflict", "2025-11-02"), sale("moved", "2025-11-21"), sale("both", "2025-11-03"), sale("new", "2025-12-05")])
    landed.file("pos_transactions", "2025-12-03", [sale("late", "2025-11-03", "7"), sale("conflict", "2025-11-02", "9"), sale("same", "2025-11-01")])
    found = jobs.sales_restatement(spark, landed.write(), dt.date(2025, 11, 30)).collect()
    got = {(r.business_date.day, r.warehouse_code): (r.known_gross_sales_inr, r.current_gross_sales_inr, int(r.gross_change_inr), r.known_sales_lines, r.current_sales_lines) for r in found}
    assert got == {(2, "W1"): (20, None, -20, 1, 0), (3, "W1"): (20, 90, 70, 1, 2), (21, "W1"): (20, None, -20, 1, 0), (21, "W2"): (None, 20, 20, 0, 1)}
