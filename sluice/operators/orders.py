"""What became of orders: how far each got, whether it was on time, and where its goods went.

Orders are the latest state of each order; scans are localised scan facts.  Deliveries may be
partial, refused or repeated, so they are reduced to one row for each order before any join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.operators.kpis import _ratio

# Steps of an order in their usual sequence, with the scans that show the middle ones.
SCANNED = {"PICK": "picked_at", "PACK": "packed_at", "STAGE": "staged_at", "DISPATCH": "dispatched_at"}
STEPS = {"CREATED": "created_at", "PICKED": "picked_at", "PACKED": "packed_at", "STAGED": "staged_at", "DISPATCHED": "dispatched_at", "DELIVERED": "delivered_at"}


def completions(deliveries: DataFrame) -> DataFrame:
    """Orders that were delivered completely, with the first time at which that was recorded."""
    complete = deliveries.where("delivery_status = 'COMPLETE' and order_number is not null")
    return complete.groupBy("order_number").agg(F.min("delivered_at").alias("delivered_at"))


def order_fulfilment(orders: DataFrame, changes: DataFrame, scans: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Each order with the first time of every step, deleted orders included.

    Times that contradict the sequence stay as recorded.  All sources are reduced in one
    aggregation by order, so a busy order is combined before the shuffle.
    """
    step = lambda rows, name, at: rows.select("order_number", name.alias("step"), F.col(at).alias("at"))
    scanned = reduce(lambda found, kind: found.when(F.col("event_type") == kind, SCANNED[kind]), SCANNED, F)
    events = step(changes.where("__op <> 'D'"), F.lit("created_at"), "__op_ts")
    events = events.union(step(scans, scanned, "event_ts_utc")).union(step(completions(deliveries), F.lit("delivered_at"), "delivered_at"))
    times = events.where("step is not null").groupBy("order_number").agg(*[F.min(F.when(F.col("step") == c, F.col("at"))).alias(c) for c in STEPS.values()])
    furthest = F.coalesce(*[F.when(F.col(at).isNotNull(), name) for name, at in reversed(STEPS.items())])
    known = orders.select("order_number", "outlet_code", "warehouse_code", "requested_delivery_date", "is_deleted")
    return known.join(times, "order_number", "left").withColumn("furthest_step", furthest)


def order_service_level(orders: DataFrame, deliveries: DataFrame, zone: str = "Asia/Kolkata") -> DataFrame:
    """Orders by the month of their requested date and warehouse: completed ones, and those on time in ``zone``.

    An order without a complete delivery is neither on time nor late; ``coverage_pct`` shows how many are not.
    """
    due = orders.where("not is_deleted and requested_delivery_date is not null").join(completions(deliveries), "order_number", "left")
    in_time = F.to_date(F.from_utc_timestamp("delivered_at", zone)) <= F.col("requested_delivery_date")
    counts = due.groupBy(F.trunc("requested_delivery_date", "month").alias("month"), "warehouse_code").agg(
        F.count("*").alias("orders"), F.count("delivered_at").alias("completed_orders"), F.count_if(in_time).alias("on_time_orders"),
    )
    return counts.select(
        "*", _ratio(F.col("on_time_orders"), F.col("completed_orders"), 2).alias("on_time_pct"), _ratio(F.col("completed_orders"), F.col("orders"), 2).alias("coverage_pct")
    )


def batch_recall_trace(scans: DataFrame, orders: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Outlets that each batch was dispatched to, how many cases and when, and which orders have arrived.

    Scans of unknown orders, or of orders without an outlet, form a group without one, so none is lost.
    """
    sent = scans.where("event_type = 'DISPATCH' and batch_id is not null").groupBy("batch_id", "sku_code", "order_number").agg(
        F.sum("qty_cases").alias("cases"), F.min("event_ts_utc").alias("first"), F.max("event_ts_utc").alias("last"),
    )
    arrived = completions(deliveries).select("order_number", F.lit(1).alias("arrived"))
    sent = sent.join(orders.select("order_number", "outlet_code"), "order_number", "left").join(arrived, "order_number", "left")
    return sent.groupBy("batch_id", "sku_code", "outlet_code").agg(
        F.count("order_number").alias("orders"),
        F.count("arrived").alias("delivered_orders"),
        F.sum("cases").cast("decimal(38,4)").alias("cases_dispatched"),
        F.min("first").alias("first_dispatched_at"),
        F.max("last").alias("last_dispatched_at"),
    )
