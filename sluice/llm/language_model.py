"""Log-likelihoods of texts under a hidden Markov model.

A text is its words, A-Z in lower case, and one end token.  The most frequent words are
symbols of their own; every other word is one of 256 spelling classes, chosen by its last
two bytes, and then a word within that class.  Hidden states emit symbols.

Baum-Welch trains the states: tasks run the forward and backward recursions over windows of
all training tokens and return expected counts, which Spark adds up by symbol.  A text begins
as the text after any end token would.  The score is exact: scaled forward recursion over the
whole text, plus the probability of each rarer word in its class.  An unknown word stands for
all unknown words of its class together.

Counts of rarer words stay in a table that is joined with the texts; frequent words, which
would make such a join uneven, are counted in the tasks.  A plain smoothed unigram score is
returned beside the model's.  A tenth of the keys is never learnt from.  Null and empty texts
are the end token alone; repeated rows count and are scored as often as they occur.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.common import fold, settled, table, words_of

FREQUENT = 32_768
SPELLINGS = 256
STATES = 6
ROUNDS = 5
STEPS = 128
END = b" "
STATE_COLUMNS = [f"state_{k}" for k in range(STATES)]


def spelling(word: bytes) -> int:
    return xxhash.xxh3_64_intdigest(word[-2:]) % SPELLINGS


def key(word: bytes) -> int:
    """A signed 64-bit hash that stands for the word in tables."""
    return xxhash.xxh3_64_intdigest(word) - 2**63


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        seen = Counter()
        for text in batch.column(0).to_pylist():
            seen.update(words_of(text))
        seen[END] += len(batch)
        columns = [list(map(key, seen)), list(map(spelling, seen)), list(seen.values())]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["word", "spelling", "n"])


class Vocabulary:
    """Symbols of frequent words and sizes of the spelling classes of all others."""

    def __init__(self, counts: DataFrame) -> None:
        tokens, kinds = counts.agg(F.sum("n"), F.count("*")).first()
        self.tokens, self.floor = tokens or 0, 0.1 / ((tokens or 0) + 0.1 * (kinds + 1))
        top = counts.orderBy(F.desc("n"), "word").limit(FREQUENT).toArrow()
        self.count = top["n"].to_numpy()
        self.symbol = {word: i for i, word in enumerate(top["word"].to_pylist())}
        sizes = np.zeros((SPELLINGS, 2))
        for row in counts.groupBy("spelling").agg(F.sum("n").alias("n"), F.count("*").alias("kinds")).collect():
            sizes[row.spelling] = row.n, row.kinds
        np.subtract.at(sizes, top["spelling"].to_numpy(), np.c_[self.count, np.ones(len(top))])
        self.new = sizes[:, 1].mean() + 1
        self.class_log = np.log10(sizes[:, 0] + self.new)

    def encode(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Symbols, rarer words, and the figures that frequent words and classes already give."""
        logs, memory = np.log10((self.count + 0.1) * self.floor / 0.1), {}
        for batch in batches:
            rows = []
            for text in batch.column(0).to_pylist():
                words = [*words_of(text), END]
                if len(memory) > 500_000:
                    memory.clear()
                for word in set(words):
                    if word not in memory:
                        code = key(word)
                        memory[word] = self.symbol.get(code, FREQUENT + spelling(word)), code
                found = [memory[w] for w in words]
                symbols = np.fromiter((x[0] for x in found), np.uint16, len(found))
                own, rare = symbols[symbols < FREQUENT], symbols[symbols >= FREQUENT] - FREQUENT
                rows.append((symbols.tobytes(), [x[1] for x in found if x[0] >= FREQUENT], len(found), len(own), logs[own].sum(), -self.class_log[rare].sum()))
            kinds = [pa.binary(), pa.list_(pa.int64()), pa.int64(), pa.int64(), pa.float64(), pa.float64()]
            coded = [pa.array(c, kind) for c, kind in zip(zip(*rows), kinds)] if rows else [pa.array([], kind) for kind in kinds]
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], *coded], ["doc_id", "held_out", "symbols", "rare", "n_tokens", "n_known", "base_score", "score"])


class HiddenStates:
    """``move[i, j]``: probability of state j after i; ``emit[x, k]``: of symbol x in state k."""

    def __init__(self, move: np.ndarray, emit: np.ndarray, start: np.ndarray) -> None:
        self.move, self.emit, self.start = move, emit, start

    @classmethod
    def begin(cls, words: Vocabulary) -> HiddenStates:
        """States that differ slightly from the overall frequencies, so that training can tell them apart."""
        random = np.random.default_rng(5)
        counts = np.full(FREQUENT + SPELLINGS, 1e-3)
        counts[: len(words.count)] += words.count
        counts[FREQUENT:] += 10**words.class_log
        emit = counts[:, None] * random.uniform(0.5, 1.5, (len(counts), STATES))
        move = np.full((STATES, STATES), 0.2 / STATES) + 0.8 * np.eye(STATES)
        return cls(move, emit / emit.sum(0), np.full(STATES, 1 / STATES))

    def expected(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Expected visits by symbol and state, and expected moves, over windows in columns."""
        seen = self.emit[windows]
        ahead, scale = np.empty_like(seen), np.empty(seen.shape[:2] + (1,))
        state = None
        for t, emitted in enumerate(seen):
            state = (self.start if state is None else state @ self.move) * emitted
            scale[t] = state.sum(1, keepdims=True)
            state = ahead[t] = state / scale[t]
        moves, back = np.zeros((STATES, STATES)), np.ones_like(state)
        for t in range(len(seen) - 1, 0, -1):
            coming = seen[t] * back / scale[t]
            moves += ahead[t - 1].T @ coming
            ahead[t] *= back
            back = coming @ self.move.T
        ahead[0] *= back
        flat = windows.ravel()
        visits = np.stack([np.bincount(flat, ahead[..., k].ravel(), len(self.emit)) for k in range(STATES)], 1)
        return visits, moves * self.move

    def count(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Expected counts of a partition: one row for each symbol, and below zero one for each state's moves."""
        visits, moves = np.zeros_like(self.emit), np.zeros_like(self.move)
        for batch in batches:
            flat = np.frombuffer(b"".join(batch.column(0).to_pylist()), np.uint16)
            for start in range(0, len(flat), 2048 * STEPS):
                part = flat[start : start + 2048 * STEPS]
                whole = len(part) // STEPS * STEPS
                for windows in (part[:whole].reshape(-1, STEPS).T, part[whole:, None]):
                    if windows.size:
                        found = self.expected(windows)
                        visits, moves = visits + found[0], moves + found[1]
        used = np.flatnonzero(visits.any(1))
        rows = np.concatenate([visits[used], moves])
        yield pa.RecordBatch.from_arrays([np.concatenate([used, -1 - np.arange(STATES)]), *rows.T], ["symbol", *STATE_COLUMNS])

    def trained(self, sequences: DataFrame, end: int) -> HiddenStates:
        """One round of Baum-Welch over all ``sequences(symbols)``."""
        shape = "symbol long, " + ", ".join(f"{c} double" for c in STATE_COLUMNS)
        found = sequences.mapInArrow(self.count, shape).groupBy("symbol").agg(*(F.sum(c).alias(c) for c in STATE_COLUMNS)).toArrow()
        symbol, rows = found["symbol"].to_numpy(), np.stack([found[c].to_numpy() for c in STATE_COLUMNS], 1)
        emit, move = np.full_like(self.emit, 1e-3), np.full_like(self.move, 1e-3)
        emit[symbol[symbol >= 0]] += rows[symbol >= 0]
        move[-1 - symbol[symbol < 0]] += rows[symbol < 0]
        move /= move.sum(1, keepdims=True)
        return HiddenStates(move, emit / emit.sum(0), emit[end] / emit[end].sum() @ move)

    def log10(self, texts: list[np.ndarray]) -> np.ndarray:
        """Exact log-likelihoods by scaled forward recursion, all texts abreast, longest first."""
        order = np.argsort([-len(x) for x in texts], kind="stable")
        lengths = np.array([len(texts[i]) for i in order])
        flat, starts = np.concatenate([texts[i] for i in order]), np.cumsum(lengths) - lengths
        total, state = np.zeros(len(texts)), np.tile(self.start, (len(texts), 1))
        active = len(texts)
        for t in range(lengths[0]):
            while lengths[active - 1] <= t:
                active -= 1
            state = (state[:active] @ self.move if t else state) * self.emit[flat[starts[:active] + t]]
            scale = state.sum(1)
            total[:active] += np.log10(scale)
            state /= scale[:, None]
        result = np.empty(len(texts))
        result[order] = total
        return result

    def score(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [np.frombuffer(x, np.uint16) for x in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), self.log10(texts) if texts else np.zeros(0)], ["row", "sequence_score"])


def likelihoods(docs: DataFrame) -> DataFrame:
    """Train on the rows of ``docs(doc_id, text)`` that are not held out, and score all of them."""
    held = F.coalesce(fold("doc_id", 10) == 0, F.lit(False)).alias("held_out")
    texts = docs.select(F.col("text").cast("binary").alias("text"), F.col("doc_id").cast("long"), held)
    counted = texts.where("not held_out").select("text").mapInArrow(count_words, "word long, spelling long, n long")
    counts = settled(counted.groupBy("word", "spelling").agg(F.sum("n").alias("n")))
    words = Vocabulary(counts)
    shape = "doc_id long, held_out boolean, symbols binary, rare array<long>, n_tokens long, n_known long, base_score double, score double"
    coded = settled(texts.mapInArrow(words.encode, shape).withColumn("row", F.monotonically_increasing_id()))

    model, end = HiddenStates.begin(words), words.symbol.get(key(END), FREQUENT + spelling(END))
    for _ in range(ROUNDS):
        model = model.trained(coded.where("not held_out").select("symbols"), end)
    sequence = coded.select("row", "symbols").mapInArrow(model.score, "row long, sequence_score double")

    rare = coded.select("row", F.explode("rare").alias("word")).join(counts.select("word", "n"), "word", "left")
    n = F.coalesce("n", F.lit(0))
    rare = rare.groupBy("row").agg(
        F.count("n").alias("known"),
        F.sum(F.log10((n + 0.1) * (words.floor / 0.1))).alias("base"),
        F.sum(F.log10(F.coalesce(F.col("n").cast("double"), F.lit(float(words.new))))).alias("within"),
    )
    found = coded.drop("symbols", "rare").join(sequence, "row").join(rare, "row", "left")
    more = lambda name: F.coalesce(name, F.lit(0))
    return found.select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + more("known")).alias("n_known"), F.lit(words.tokens).cast("long").alias("train_tokens"),
        (F.col("base_score") + more("base")).alias("base_score"), (F.col("score") + F.col("sequence_score") + more("within")).alias("score"),
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    return likelihoods(table(spark, data_dir, "documents"))
