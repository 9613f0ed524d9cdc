"""Which published daily sales figures changed after a closing date, and by how much."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.operators import facts

KEYS = ["business_date", "channel", "warehouse_code"]
FIGURES = ["gross_sales_inr", "net_sales_inr", "sales_lines"]


def daily_figures(staged: DataFrame, history: DataFrame, until: dt.date) -> DataFrame:
    """Daily revenue of staged lines under one state of the outlet history, up to a business date."""
    dated = facts.assign_business_date(staged).where(F.col("business_date") <= F.lit(until))
    lines = facts.point_in_time_join(facts.line_revenue(dated), history, attributes=("warehouse_code",))
    warehouse = F.coalesce("__h_warehouse_code", F.lit(facts.UNKNOWN)).alias("warehouse_code")
    sums = [F.sum(x).cast(facts.MONEY).alias(x) for x in FIGURES[:2]]
    return lines.groupBy("business_date", "channel", warehouse).agg(*sums, F.count("*").alias("sales_lines"))


def sales_restatement(known: DataFrame, current: DataFrame) -> DataFrame:
    """Rows whose figures differ between two states of the daily figures; a key absent from one has no amounts and no lines there.

    Both states are added up by key, so a key without a channel finds its counterpart too.
    """
    side = lambda rows, name: rows.select(*KEYS, F.struct(*FIGURES).alias(name))
    both = side(known, "known").unionByName(side(current, "current"), True)
    both = both.groupBy(*KEYS).agg(F.first("known", True).alias("known"), F.first("current", True).alias("current"))
    lines = {s: F.coalesce(F.col(s)["sales_lines"], F.lit(0)) for s in ("known", "current")}
    amount = lambda s, x: F.col(s)[f"{x}_sales_inr"]
    same = amount("known", "gross").eqNullSafe(amount("current", "gross")) & amount("known", "net").eqNullSafe(amount("current", "net")) & (lines["known"] == lines["current"])
    change = F.coalesce(amount("current", "gross"), F.lit(0)) - F.coalesce(amount("known", "gross"), F.lit(0))
    return both.where(~same).select(
        *KEYS,
        amount("known", "gross").alias("known_gross_sales_inr"),
        amount("current", "gross").alias("current_gross_sales_inr"),
        change.cast(facts.MONEY).alias("gross_change_inr"),
        amount("known", "net").alias("known_net_sales_inr"),
        amount("current", "net").alias("current_net_sales_inr"),
        lines["known"].alias("known_sales_lines"),
        lines["current"].alias("current_sales_lines"),
    )
