"""Toxicity scores from two class-conditional Kneser-Ney models.

One model is learnt from documents labelled toxic and one from ordinary ones.
Both read words byte by byte: the probability of a byte depends on the six
bytes before it in its word.  Only these longest contexts are counted by
class.  Below them both models back off to one table of continuation counts,
so an expression that neither class has shown says nothing either way.

A document's evidence is its log-likelihood ratio, normalised by length: over
all words, and over the words that speak clearly for the toxic class.  A
logistic curve turns it into a probability.  The curve is fitted on evidence
from models that have not seen the document: each half of the labelled rows is
judged by models of the other half.

Null and empty texts hold no evidence and get the score of a text with none.
Repeated rows are scored alike.  Without labels of both classes every score is
0.  Labels, language, source and key never enter a score.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.common import fold, table, words_of

MAX_LABELLED = 40_000

ORDER = 7
DISCOUNT = 0.75
REJECTED_FROM = 0.7
PAD = b" " * (ORDER - 1)
#: Occurrences in ordinary and toxic texts of either half of the labelled rows.
COUNTS = ["ordinary_0", "toxic_0", "ordinary_1", "toxic_1"]


def grams(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Seven-byte windows of each word as integers, and where each word's windows begin.

    A window ends at each byte of the word and at the space behind it; spaces fill the front.
    """
    data = np.frombuffer(PAD + b"".join(w + PAD for w in words), np.uint8)
    ends = np.flatnonzero((data[ORDER - 1 :] != 32) | (data[ORDER - 2 : -1] != 32)) + ORDER - 1
    packed = np.zeros(len(ends), np.int64)
    for back in range(ORDER):
        packed |= data[ends - back].astype(np.int64) << (8 * back)
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
    return packed, np.cumsum(sizes) - sizes


def count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of windows by half and class, for batches of (text, half, toxic)."""
    for batch in batches:
        seen = [Counter() for _ in range(4)]
        for text, half, toxic in zip(*(c.to_pylist() for c in batch.columns)):
            seen[2 * half + toxic].update(words_of(text))
        for kind, words in enumerate(seen):
            if words:
                packed, starts = grams(list(words))
                times = np.repeat(np.fromiter(words.values(), np.int64), np.diff(np.append(starts, len(packed))))
                found, at = np.unique(packed, return_inverse=True)
                counts = np.zeros((4, len(found)), np.int64)
                counts[kind] = np.bincount(at, times)
                yield pa.RecordBatch.from_arrays([found, *counts], ["gram", *COUNTS])


class EvidenceModel:
    """Log-likelihood ratios of both classes for windows and for their contexts."""

    def __init__(self, gram: np.ndarray, counts: np.ndarray) -> None:
        """``gram``: distinct windows in ascending order; ``counts``: for each, ordinary and toxic occurrences."""
        self.gram = gram
        context = gram >> 8
        self.context, first = np.unique(context, return_index=True)
        at = np.searchsorted(self.context, context)
        share = self.shared_backoff(gram)
        logs, weights = [], []
        for n in counts.T:
            total = np.add.reduceat(n, first) if len(n) else n
            kinds = np.add.reduceat((n > 0).astype(np.int64), first) if len(n) else n
            weight = np.where(total > 0, DISCOUNT * kinds / np.maximum(total, 1), 1.0)
            logs.append(np.log(np.maximum(n - DISCOUNT, 0) / np.maximum(total[at], 1) + weight[at] * share))
            weights.append(np.log(weight))
        self.by_gram = (logs[1] - logs[0]).astype(np.float32)
        self.by_context = (weights[1] - weights[0]).astype(np.float32)

    @staticmethod
    def shared_backoff(gram: np.ndarray) -> np.ndarray:
        """Kneser-Ney probability of each window's last byte from the kinds of windows that hold shorter ones."""
        below = np.full(len(gram), 1 / 256)
        for length in range(1, ORDER):
            kinds = np.unique(gram & ((1 << (8 * (length + 1))) - 1))
            short = kinds & ((1 << (8 * length)) - 1)
            found, n = np.unique(short, return_counts=True)
            context, at = np.unique(found >> 8, return_inverse=True)
            total, types = np.bincount(at, n), np.bincount(at)
            here = np.searchsorted(found, gram & ((1 << (8 * length)) - 1))
            there = at[here]
            below = np.maximum(n[here] - DISCOUNT, 0) / total[there] + DISCOUNT * types[there] / total[there] * below
        return below

    def words(self, words: list[bytes]) -> np.ndarray:
        """The evidence in each word: above zero where toxic text is likelier to hold it."""
        if not words or not len(self.gram):
            return np.zeros(len(words))
        packed, starts = grams(words)
        value = lookup(self.context, self.by_context, packed >> 8)
        known = np.minimum(np.searchsorted(self.gram, packed), len(self.gram) - 1)
        value = np.where(self.gram[known] == packed, self.by_gram[known], value)
        return np.add.reduceat(value, starts)


def lookup(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], 0)


def evidence(texts: list[bytes | None], model: EvidenceModel, known: dict[bytes, float]) -> np.ndarray:
    """Four length-normalised figures for each text; ``known`` keeps the evidence of words already looked up."""
    figures = np.zeros((len(texts), 4))
    for start in range(0, len(texts), 200):
        found = [words_of(text) for text in texts[start : start + 200]]
        if len(known) > 300_000:
            known.clear()
        new = list({w for words in found for w in words if w not in known})
        known.update(zip(new, model.words(new).tolist()))
        for row, words in zip(figures[start:], found):
            if words:
                value, n = np.fromiter(map(known.__getitem__, words), float, len(words)), len(words)
                clear = np.maximum(value - 1, 0).sum()
                row[:] = clear / n**0.5, clear / n, value.sum() / n, (value > 5).sum() / n**0.5
    return figures


def logistic_fit(figures: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Weights of a logistic curve with a constant term and a slight ridge, by Newton's method."""
    x, weights = np.c_[np.ones(len(figures)), figures], np.zeros(figures.shape[1] + 1)
    for _ in range(40):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (toxic - p) - 0.01 * weights
        weights += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(len(weights)), slope)
    return weights


def fit(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> Callable:
    """Learn from the labelled documents and return a function from a text column to a score column.

    A third of the keys is held out.  Of the others at most ``max_labelled`` are
    used, those with the smallest hashes; this bounds the table that is broadcast.
    """
    usable = labels.where("toxic in (0, 1)").where(fold("doc_id", 3) != 1)
    keys = usable.groupBy("doc_id").agg(F.max("toxic").cast("long").alias("toxic"))
    keys = keys.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled)
    half = F.pmod(F.xxhash64(F.lit("half"), "doc_id"), F.lit(2)).alias("half")
    chosen = docs.select("doc_id", F.col("text").cast("binary")).join(F.broadcast(keys), "doc_id").select("text", half, "toxic")
    counted = chosen.mapInArrow(count_grams, "gram long, " + ", ".join(f"{c} long" for c in COUNTS))
    counted = counted.groupBy("gram").agg(*(F.sum(c).cast("int").alias(c) for c in COUNTS)).toArrow().sort_by("gram")
    gram, counts = counted["gram"].to_numpy(), np.stack([counted[c].to_numpy() for c in COUNTS], 1)
    if not len(gram) or not (counts.sum(0)[::2].any() and counts.sum(0)[1::2].any()):
        return lambda text: F.lit(0.0)
    whole = EvidenceModel(gram, counts[:, :2] + counts[:, 2:])
    other = [EvidenceModel(gram, counts[:, 2:]), EvidenceModel(gram, counts[:, :2])]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = {}, {}
        for batch in batches:
            halves, toxic = batch.column(1).to_numpy(), batch.column(2)
            texts = batch.column(0).to_pylist()
            figures = np.zeros((len(texts), 4))
            for h in (0, 1):
                at = np.flatnonzero(halves == h)
                figures[at] = evidence([texts[i] for i in at], other[h], known[h])
            yield pa.RecordBatch.from_arrays([*figures.T, toxic], ["a", "b", "c", "d", "toxic"])

    judged = chosen.mapInArrow(judge, "a double, b double, c double, d double, toxic long").toArrow()
    judged = np.stack([c.to_numpy() for c in judged.columns], 1)
    weights = logistic_fit(judged[:, :4], judged[:, 4])

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known: dict[bytes, float] = {}
        for texts in batches:
            margin = weights[0] + evidence(texts.to_pylist(), whole, known) @ weights[1:]
            yield pa.array(1 / (1 + np.exp(-np.clip(margin, -30, 30))))

    return lambda text: score(text.cast("binary"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document and reject those at or above the threshold."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    score = fit(docs, table(spark, data_dir, "labels"))
    held_out = F.coalesce(fold("doc_id", 3) == 1, F.lit(False))
    scored = docs.select("doc_id", held_out.alias("held_out"), score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= REJECTED_FROM).cast("int"))


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents below the threshold, with all their columns."""
    score = fit(docs, labels)
    return docs.where(score(F.col("text")) < REJECTED_FROM)
