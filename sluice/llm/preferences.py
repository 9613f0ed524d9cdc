"""Format preference pairs as one prompt with two masked completions.

The chosen and the rejected conversation of a pair are compared turn by turn.  Their
longest common beginning is rendered once as the prompt.  What follows in either becomes
a completion: pieces of text with a flag that says whether the loss counts them.  Only
what the assistant writes counts, with the mark that ends its turn.

Turns are ordered by number; of repeated turns the smallest role and text counts.  A null
role is rendered as ``user`` and a null text as an empty one.  A pair is usable if both
completions hold counted text; other pairs are returned too.  Rows without a pair, a turn
number or one of the two sides take no part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROLE, END = "<|{}|>\n", "<|end|>\n"


def heading(turn: Column) -> Column:
    before, after = ROLE.split("{}")
    return F.concat(F.lit(before), turn["role"], F.lit(after))


def completion(turns: Column, side: str) -> Column:
    """The turns of one side as pieces of (text, counted)."""

    def pieces(turn: Column) -> Column:
        said = turn[side]
        head = F.struct(heading(said).alias("text"), F.lit(False).alias("counted"))
        body = F.struct(F.concat(said["text"], F.lit(END)).alias("text"), (said["role"] == "assistant").alias("counted"))
        return F.array(head, body)

    return F.flatten(F.transform(F.filter(turns, lambda turn: turn[side].isNotNull()), pieces))


def preference_examples(pairs: DataFrame) -> DataFrame:
    """One row for each pair of ``pairs(pair_id, side, turn, role, text)``."""
    said = F.struct(F.coalesce("role", F.lit("user")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    sides = [F.min(F.when(F.col("side") == side, said)).alias(side) for side in ("chosen", "rejected")]
    known = pairs.where("pair_id is not null and turn is not null and side in ('chosen', 'rejected')")
    turns = known.groupBy("pair_id", "turn").agg(*sides)
    whole = turns.groupBy("pair_id").agg(F.array_sort(F.collect_list(F.struct("turn", "chosen", "rejected"))).alias("turns"))
    same = F.transform("turns", lambda turn: turn["chosen"].eqNullSafe(turn["rejected"]))
    shared = F.when(F.array_contains(same, False), F.array_position(same, False) - 1).otherwise(F.size("turns")).cast("int")
    whole = whole.withColumn("shared_turns", shared)
    prompt = F.transform(F.slice("turns", 1, F.col("shared_turns")), lambda turn: F.concat(heading(turn["chosen"]), turn["chosen"]["text"], F.lit(END)))
    rest = F.slice("turns", F.col("shared_turns") + 1, F.size("turns"))
    made = whole.select("pair_id", "shared_turns", F.array_join(prompt, "").alias("prompt"), completion(rest, "chosen").alias("chosen"), completion(rest, "rejected").alias("rejected"))
    counted = lambda side: F.exists(side, lambda piece: piece["counted"])
    return made.withColumn("usable", counted("chosen") & counted("rejected"))
