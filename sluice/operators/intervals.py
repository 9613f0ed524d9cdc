"""Joins of instants with the intervals that hold them, where both sides may match many rows.

A join on the key alone would compare every reading of a busy device with all of its
intervals.  Both sides are therefore also joined on a time bin: an instant has one, and an
interval one for each bin that it touches.  A busy key is so spread over its bins, and an
instant meets only the intervals of its own bin.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BIN_HOURS = 24


def within_intervals(events: DataFrame, intervals: DataFrame, key: str, at: str, start: str, end: str, closed: bool = False, hours: int = BIN_HOURS) -> DataFrame:
    """Every pair of an event and an interval of one ``key`` with ``start <= at < end``, or ``<= end`` if ``closed``.

    Intervals that lack an end, or end before they start, hold nothing.  They are cut to the span of the
    events first, so one that ends in the year 9999 has no more bins than the events have.
    """
    number = lambda instant: F.floor(F.unix_micros(instant) / F.lit(hours * 3_600_000_000))
    seen = events.agg(F.min(at).alias("__first"), F.max(at).alias("__last"))
    ends = F.col(end) >= F.col(start) if closed else F.col(end) > F.col(start)
    cut = intervals.where(ends).join(F.broadcast(seen), (F.col(end) >= F.col("__first")) & (F.col(start) <= F.col("__last")))
    bins = F.sequence(number(F.greatest(start, "__first")), number(F.least(end, "__last")))
    cut = cut.select(*intervals.columns, F.explode(bins).alias("__bin"))
    inside = (F.col(at) >= F.col(start)) & (F.col(at) <= F.col(end) if closed else F.col(at) < F.col(end))
    return events.withColumn("__bin", number(F.col(at))).join(cut, [key, "__bin"]).where(inside).drop("__bin")
