"""Duplicate and key-conflict removal over accepted feed rows.

Exact duplicates share a payload fingerprint; of each group the row with the
lowest ``(landing_file, landing_row)`` is kept.  A business key that still
carries more than one payload loses every row; no winner is chosen.

Both steps are aggregations, not windows: a group of copies or a hot key is
combined map-side before the shuffle, so one huge group never lands whole in
a single task.  ``dedup_exact`` then selects the kept rows with a semi join on the
unique ``(landing_file, landing_row)`` pair, so readers of a few columns shuffle only these.

Most keys have one row.  For stored tables ``repeated_keys`` marks the others, so that only
``repeated_rows`` need these steps and ``single_rows`` are kept where they are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.operators.contracts import LANDING_FILE, LANDING_ROW

HASH = "payload_hash"
#: Repeated keys set bits, by their hash, in a table of 2^27 bits (16 MB) whatever the input's size.
MARK_BITS = 27


def _first_position() -> F.Column:
    return F.min(F.struct(F.col(LANDING_FILE), F.col(LANDING_ROW))).alias("__first")


def _keep(df: DataFrame, winners: DataFrame) -> DataFrame:
    positions = winners.select(
        F.col("__first")[LANDING_FILE].alias(LANDING_FILE),
        F.col("__first")[LANDING_ROW].alias(LANDING_ROW),
    )
    return df.join(positions, [LANDING_FILE, LANDING_ROW], "left_semi")


def dedup_exact(df: DataFrame) -> DataFrame:
    """One row per payload fingerprint: the lowest ``(landing_file, landing_row)``."""
    winners = df.groupBy(HASH).agg(_first_position())
    return _keep(df, winners)


def staged_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Exact duplicates removed, then every row of a conflicting key dropped.

    After exact-duplicate removal a key keeps one row per distinct payload, so
    a key survives only when all its rows share one fingerprint; its kept row
    is then the lowest position among all of them.  One aggregation by key
    answers both questions and carries the kept row, so rows are shuffled once.
    """
    first = F.min_by(F.struct(*df.columns), F.struct(LANDING_FILE, LANDING_ROW))
    groups = df.groupBy(*(keys or [HASH])).agg(F.min(HASH).alias("__lo"), F.max(HASH).alias("__hi"), first.alias("__row"))
    return groups.filter(F.col("__lo") == F.col("__hi")).select("__row.*")


def _key_hash(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(f'`{k}`' for k in keys or [HASH])})"


def repeated_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Marks of all keys (or payloads, without ``keys``) that have more than one row, in rows of 64 words of 64 bits."""
    repeated = df.groupBy(F.expr(_key_hash(keys)).alias("h")).count().filter("count > 1").selectExpr(f"h & {2**MARK_BITS - 1}L as h")
    words = repeated.groupBy(F.expr("shiftright(h, 12) as part"), F.expr("cast(shiftright(h, 6) & 63 as int) as word")).agg(F.expr("bit_or(shiftleft(1L, cast(h & 63 as int))) as bits"))
    return (
        words.groupBy("part")
        .agg(F.expr("map_from_entries(collect_list(struct(word, bits))) as words"))
        .selectExpr("part as __part", "transform(sequence(0, 63), w -> coalesce(words[w], 0L)) as __words")
    )


def _marked(df: DataFrame, keys: Sequence[str], marks: DataFrame, repeated: bool) -> DataFrame:
    h = f"({_key_hash(keys)} & {2**MARK_BITS - 1}L)"
    joined = df.join(F.broadcast(marks), F.expr(f"shiftright({h}, 12) = __part"), "left")
    mark = f"coalesce(getbit(__words[cast(shiftright({h}, 6) & 63 as int)], cast({h} & 63 as int)), 0)"
    return joined.filter(f"{mark} = {int(repeated)}").select(*df.columns)


def single_rows(df: DataFrame, keys: Sequence[str], marks: DataFrame) -> DataFrame:
    """Rows that surely share their key with no other row, found without a shuffle."""
    return _marked(df, keys, marks, False)


def repeated_rows(df: DataFrame, keys: Sequence[str], marks: DataFrame) -> DataFrame:
    """All other rows: every row of each repeated key, and the few whose key has the same mark as one."""
    return _marked(df, keys, marks, True)


def key_text(df: DataFrame, keys: Sequence[str]) -> F.Column:
    """Key parts joined by '|': text as is, integers in decimal, instants as UTC text.

    Instants print as ``yyyy-MM-dd HH:mm:ss`` with ``.ffffff`` only when the
    fraction is non-zero.
    """
    types = dict(df.dtypes)
    parts = []
    for k in keys:
        c = F.col(k)
        if types[k] == "timestamp":
            micros = F.unix_micros(c) % 1_000_000
            frac = F.when(micros != 0, F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0"))).otherwise(F.lit(""))
            parts.append(F.concat(F.date_format(c, "yyyy-MM-dd HH:mm:ss"), frac))
        else:
            parts.append(c.cast("string"))
    return F.concat_ws("|", *parts)


def key_conflicts(df: DataFrame, keys: Sequence[str], source_table: str) -> DataFrame:
    """Business keys with more than one distinct payload among accepted rows."""
    return (
        df.groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("raw_rows"),
            F.count_distinct(HASH).alias("distinct_payloads"),
            F.min(LANDING_FILE).alias("sample_source_file"),
        )
        .filter(F.col("distinct_payloads") > 1)
        .select(
            F.lit(source_table).alias("source_table"),
            key_text(df, keys).alias("business_key"),
            "raw_rows",
            "distinct_payloads",
            "sample_source_file",
        )
    )
