"""Change-data-capture reductions: type-2 history, latest state and tombstones.

Change logs carry full row images with ``__op`` (I, U, D), ``__op_ts`` and
``__seq``.  Latest-state reductions are aggregations (``max_by`` over the
``(__op_ts, __seq)`` order), so a key with a very long history is combined
map-side.  The history needs neighbouring versions and uses one window
partitioned by the key, sorted once, for tie-breaking, ``lead`` and ``lag``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluice.operators.contracts import LANDING_FILE, LANDING_ROW

OP, TS, SEQ = "__op", "__op_ts", "__seq"


def scd2_history(changes: DataFrame, key: str, attributes: Sequence[str]) -> DataFrame:
    """Type-2 versions: the highest ``__seq`` wins a timestamp tie; deletes are versions.

    ``valid_to`` is the next version's ``valid_from`` (null when open);
    ``previous_channel`` and ``previous_operation`` come from the prior version.
    Unchanged consecutive versions are not merged.
    """
    order = Window.partitionBy(key).orderBy(F.col(TS), F.col(SEQ).desc())
    tie_broken = changes.withColumn("__prev_ts", F.lag(TS).over(order)).filter(
        F.col("__prev_ts").isNull() | (F.col("__prev_ts") != F.col(TS))
    )
    versions = Window.partitionBy(key).orderBy(F.col(TS))
    return tie_broken.select(
        *[F.col(c) for c in attributes],
        F.col(OP),
        F.col(SEQ),
        F.col(TS).alias("valid_from"),
        F.lead(TS).over(versions).alias("valid_to"),
        (F.col(OP) == F.lit("D")).alias("is_deleted"),
        F.lag("channel").over(versions).alias("previous_channel"),
        F.lag(OP).over(versions).alias("previous_operation"),
        F.col(LANDING_FILE),
        F.col(LANDING_ROW),
    )


def scd2_current(history: DataFrame) -> DataFrame:
    """Open versions that are not deletes."""
    return history.filter(F.col("valid_to").isNull() & ~F.col("is_deleted"))


def _latest(changes: DataFrame, key: str, extra=()) -> DataFrame:
    columns = [c for c in changes.columns if c != key]
    latest = F.max_by(F.struct(*[F.col(c) for c in columns]), F.struct(F.col(TS), F.col(SEQ))).alias("__latest")
    grouped = changes.groupBy(key).agg(latest, *extra)
    return grouped.select(key, *[F.col("__latest")[c].alias(c) for c in columns], *[e for e in grouped.columns if e not in (key, "__latest")])


def cdc_latest(changes: DataFrame, key: str) -> DataFrame:
    """Latest record per key by ``(__op_ts, __seq)``; the key disappears when it is a delete."""
    return _latest(changes, key).filter(F.col(OP) != F.lit("D"))


def cdc_latest_with_tombstones(changes: DataFrame, key: str) -> DataFrame:
    """Latest record per key with deletes kept and sequence-winning deletes flagged.

    ``deletion_seq`` is the highest delete sequence; ``is_deleted`` holds when the
    latest record is a delete or ``deletion_seq >= __seq``;
    ``deletion_timestamp_exception`` marks a delete that won on sequence although
    its timestamp was older (null when the key was never deleted).
    """
    deletion = F.max(F.when(F.col(OP) == F.lit("D"), F.col(SEQ))).alias("deletion_seq")
    latest = _latest(changes, key, [deletion])
    wins = F.col("deletion_seq") >= F.col(SEQ)
    return latest.withColumns(
        {
            "is_deleted": (F.col(OP) == F.lit("D")) | F.coalesce(wins, F.lit(False)),
            "deletion_timestamp_exception": wins & (F.col(OP) != F.lit("D")),
        }
    )
