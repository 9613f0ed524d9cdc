"""Mix sources by temperature and lay the mixture out as block permutations.

A source's weight is its share of all tokens raised to an exponent.  One keeps the
natural shares and zero makes all sources equal.  The exponent is bisected until the
mixture has a wanted entropy, or until it is as even as a limit on repetition allows.

Each source then gets its weight of the token budget.  Its documents lie in blocks, and
every pass over the source takes the blocks in a new order; the last pass ends with the
document that fills the budget.  ``position`` runs from 0 to 1 through each source's
part, so in its order every stretch of the mixture holds the sources in their weights.

By default the budget is the smallest at which every document occurs: the source that
repeats least is read exactly once, and nothing is dropped.

A document counts its words and one end token.  Rows without a source form one source of
their own, apart from the empty name.  Repeated rows are separate documents.  An empty
table gives no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.llm.common import WORD, settled, table

MAX_PASSES = 4.0
BLOCK_TOKENS = 250_000
HALVINGS = 4


def measured(totals: DataFrame, exponents: list[float]) -> list[tuple[float, float]]:
    """For each exponent, the mixture's entropy in nats and how often its most repeated source is read, against the least."""
    columns = []
    for a in exponents:
        weight, repeats = F.pow("share", F.lit(a)), F.pow("share", F.lit(a - 1))
        entropy = F.log(F.sum(weight)) - a * F.sum(weight * F.log("share")) / F.sum(weight)
        columns += [entropy, F.max(repeats) / F.min(repeats)]
    row = totals.agg(*columns).first()
    return list(zip(row[::2], row[1::2]))


def exponent(totals: DataFrame, max_passes: float | None = MAX_PASSES, entropy: float | None = None) -> float:
    """The exponent in [0, 1] at which the mixture of ``totals(source, tokens, share)`` meets the target.

    With ``entropy``, the largest exponent whose mixture is at least that even; otherwise the
    smallest that reads no source more than ``max_passes`` times.  An entropy out of reach gives
    the nearest end.  Each query over the sources halves the bracket several times at once.
    """
    low, high, parts = 0.0, 1.0, 2**HALVINGS
    even_enough = (lambda e, r: e >= entropy) if entropy is not None else (lambda e, r: r > max_passes)
    for _ in range(7):
        inner = [low + (high - low) * i / parts for i in range(parts + 1)]
        met = sum(even_enough(*m) for m in measured(totals, inner))
        if met == 0:
            return inner[0]
        if met == len(inner):
            return inner[-1]
        low, high = inner[met - 1], inner[met]
    return low if entropy is not None else high


def mixed(docs: DataFrame, tokens, max_passes: float | None = MAX_PASSES, entropy: float | None = None, budget: int | None = None) -> DataFrame:
    """``(row, tokens, pass, position)`` for each time that a row of ``docs(doc_id, source, ...)`` is read."""
    source = F.struct(F.col("source").isNull().alias("none"), F.coalesce(F.col("source").cast("string"), F.lit("")).alias("name"))
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64("doc_id").alias("key"), source.alias("source"), tokens.cast("long").alias("tokens"))
    totals = settled(rows.groupBy("source").agg(F.sum("tokens").alias("tokens")))
    everything = totals.agg(F.sum("tokens")).first()[0] or 0
    totals = totals.withColumn("share", F.col("tokens") / F.lit(float(everything or 1)))
    power = exponent(totals, max_passes, entropy) if everything else 1.0
    size = totals.agg(F.sum(F.pow("share", F.lit(power))), F.min(F.pow("share", F.lit(power - 1)))).first()
    part = F.pow("share", F.lit(power)) / F.lit(size[0] or 1.0)
    whole = F.lit(float(budget)) if budget is not None else F.lit(everything * (size[0] or 1.0) / (size[1] or 1.0))
    quotas = totals.select("source", F.col("tokens").alias("total"), (part * whole).alias("quota"))

    blocks = max(1, -(-everything // BLOCK_TOKENS))
    rows = rows.withColumn("block", F.pmod("key", F.lit(blocks)))
    passes = F.explode(F.sequence(F.lit(0), F.greatest(F.ceil(F.col("quota") / F.col("total") - 1e-9).cast("int") - 1, F.lit(0)))).alias("pass")
    order = Window.partitionBy("source", "pass").orderBy(F.xxhash64("block", "pass"), "block")
    laid = rows.groupBy("source", "block").agg(F.sum("tokens").alias("size")).join(quotas, "source").select("source", "block", "size", "total", "quota", passes)
    laid = laid.withColumn("before", F.sum("size").over(order) - F.col("size") + F.col("pass") * F.col("total")).drop("size", "total")

    within = Window.partitionBy("source", "block").orderBy("key").rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.withColumn("ahead", F.coalesce(F.sum("tokens").over(within), F.lit(0))).join(laid, ["source", "block"])
    start = F.col("before") + F.col("ahead")
    return placed.where(start < F.col("quota") - 1e-6 * F.col("tokens")).select("row", "tokens", "pass", (start / F.col("quota")).alias("position"))


def document_tokens():
    return F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)) + 1


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document occurs in the mixture."""
    docs = settled(table(spark, data_dir, "documents").select("doc_id", "source", document_tokens().alias("n_tokens")))
    return mixed(docs, F.col("n_tokens")).select("row.*", "pass", "position")


def mixed_documents(docs: DataFrame, max_passes: float = MAX_PASSES) -> DataFrame:
    """The documents themselves in the order of the mixture, repeated as often as they are read."""
    laid = mixed(docs, document_tokens(), max_passes)
    return laid.repartitionByRange("position").sortWithinPartitions("position").select("row.*")
