"""Drop lines that many documents repeat, by probing a sharded minimal perfect hash.

Only 128-bit hashes of lines leave the documents.  Lines are equal here if they are so
without the white space at their ends and with A-Z in lower case.  The hashes that occur
in more than one document are dealt out to shards.  Each shard is one row of arrays: a
minimal perfect hash gives every line a slot of its own, which holds its fingerprint, how
many documents have it and the largest key among them.  Documents then ask the shards for
the fate of their hashes, so no text is ever joined with another text.

A line in a third of all documents is asked for just as often.  Shards that are asked much
are therefore copied, and each copy answers for some of the documents.

Null texts count as empty.  A row without a key keeps all its lines, but counts for the
others.  A repeated row counts as another document and shares its fate.  An empty table
gives no rows.  Only ``text`` changes in other columns, whatever their names; columns that
have the names of the two added counts are replaced.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.common import settled, table

#: Questions that one copy of a shard answers.
PART = 500_000
#: An odd factor that carries low bits into high ones.
SPREAD = np.uint64(0x9E3779B97F4A7C15)
HASHES = "doc_id long, line long, mark long"


class PerfectHash:
    """Gives each of n different pairs (line, mark) a slot from 0 to n - 1.

    Each level is a bit vector.  Pairs that meet no other at their bit set it, and the
    others go on to the next level.  The slot is the number of set bits before one's own.
    """

    def __init__(self, levels: list[np.ndarray]) -> None:
        self.levels = levels
        filled = np.cumsum(np.concatenate([[0], *(np.bitwise_count(bits) for bits in levels)]), dtype=np.int64)
        starts = np.cumsum([0, *map(len, levels)])
        self.before = [filled[start : start + len(bits)] for start, bits in zip(starts, levels)]

    @staticmethod
    def bits(line: np.ndarray, mark: np.ndarray, level: int, words: int) -> tuple[np.ndarray, np.ndarray]:
        """Word and bit of each pair at one level."""
        mixed = (line + np.uint64(level + 1) * mark) * SPREAD
        at = (mixed ^ mixed >> np.uint64(32)) % np.uint64(64 * words)
        return (at >> np.uint64(6)).astype(np.int64), at & np.uint64(63)

    @classmethod
    def build(cls, line: np.ndarray, mark: np.ndarray) -> PerfectHash:
        levels = []
        while len(line):
            words = len(line) // 32 + 1
            word, bit = cls.bits(line, mark, len(levels), words)
            at = word * 64 + bit.astype(np.int64)
            alone = np.bincount(at, minlength=64 * words) == 1
            levels.append(np.packbits(alone, bitorder="little").view("<u8"))
            line, mark = line[~alone[at]], mark[~alone[at]]
        return cls(levels)

    def slots(self, line: np.ndarray, mark: np.ndarray) -> np.ndarray:
        """Each pair's slot; a pair that was not built in gets any slot, or -1."""
        slots, left = np.full(len(line), -1), np.arange(len(line))
        for level, (bits, before) in enumerate(zip(self.levels, self.before)):
            word, bit = self.bits(line[left], mark[left], level, len(bits))
            found = bits[word] >> bit & np.uint64(1) == 1
            own = bits[word] & ((np.uint64(1) << bit) - np.uint64(1))
            slots[left[found]] = (before[word] + np.bitwise_count(own))[found]
            left = left[~found]
        return slots


def line_key(line: bytes, shortest: int) -> bytes | None:
    """What equal lines share; none for lines of fewer than ``shortest`` code points."""
    key = line.strip().lower()
    if len(key) < shortest or len(key) < 4 * shortest and len(key.decode(errors="replace")) < shortest:
        return None
    return key


def hashes(shortest: int) -> Callable:
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The different lines of each document as two 64-bit numbers."""
        for batch in batches:
            sizes, found = [], []
            for text in batch.column(1):
                keys = {line_key(line, shortest) for line in (text.as_py() or b"").split(b"\n")} - {None}
                sizes.append(len(keys))
                found.extend(map(xxhash.xxh3_128_digest, keys))
            pairs = np.frombuffer(b"".join(found), "<i8").reshape(-1, 2)
            documents = batch.column(0).take(pa.array(np.repeat(np.arange(len(sizes)), sizes)))
            yield pa.RecordBatch.from_arrays([documents, pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["doc_id", "line", "mark"])

    return hashed


def built(lines: pa.Table) -> pa.Table:
    """One shard's arrays, as one row."""
    line, mark = (lines[name].to_numpy().view(np.uint64) for name in ("line", "mark"))
    perfect = PerfectHash.build(line, mark)
    order = np.argsort(perfect.slots(line, mark))
    arrays = {name: [lines[name].to_numpy()[order].tobytes()] for name in ("mark", "documents", "last")}
    levels = pa.array([[bits.tobytes() for bits in perfect.levels]], pa.list_(pa.binary()))
    return pa.table({"shard": lines["shard"][:1], "levels": levels} | {k: pa.array(v, pa.binary()) for k, v in arrays.items()})


def probe(documents: int) -> Callable:
    def probed(shards: pa.Table, asked: pa.Table) -> pa.Table:
        """The lines that their documents lose: many documents have them, and a later one keeps them."""
        lost = np.zeros(len(asked), bool)
        if len(shards) and len(asked):
            shard = shards.slice(0, 1).to_pylist()[0]
            line, mark, keys = (asked[name].to_numpy() for name in ("line", "mark", "doc_id"))
            perfect = PerfectHash([np.frombuffer(bits, "<u8") for bits in shard["levels"]])
            marks, counts, last = (np.frombuffer(shard[name], "<i8") for name in ("mark", "documents", "last"))
            slots = perfect.slots(line.view(np.uint64), mark.view(np.uint64))
            lost = (slots >= 0) & (marks[slots] == mark) & (counts[slots] >= documents) & (keys < last[slots])
        return asked.filter(pa.array(lost)).select(["doc_id", "line"])

    return probed


def rewritten(shortest: int) -> Callable:
    @F.arrow_udf("text binary, n_lines long, n_dropped long")
    def rewrite(texts: pa.Array, lost: pa.Array) -> pa.Array:
        """Each text without its lost lines, with the number of its lines and of those dropped."""
        rows = []
        for text, gone in zip(texts, lost):
            lines = (text.as_py() or b"").split(b"\n")
            kept = lines
            if gone.is_valid:
                gone = set(gone.as_py())
                number = lambda key: int.from_bytes(xxhash.xxh3_128_digest(key)[:8], "little", signed=True)
                kept = [line for line in lines if (key := line_key(line, shortest)) is None or number(key) not in gone]
            rows.append((b"\n".join(kept), len(lines), len(lines) - len(kept)))
        text, lines, dropped = zip(*rows) if rows else ((), (), ())
        return pa.StructArray.from_arrays([pa.array(text, pa.binary()), pa.array(lines, pa.int64()), pa.array(dropped, pa.int64())], ["text", "n_lines", "n_dropped"])

    return rewrite


def lost_lines(docs: DataFrame, shortest: int = 40, documents: int = 5) -> DataFrame:
    """``(doc_id, line)``: the hashes of the lines that each document loses to the largest key that has them."""
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    lines = settled(texts.mapInArrow(hashes(shortest), HASHES))
    shards = -(-lines.count() // PART) or 1
    lines = lines.withColumn("shard", F.pmod("line", F.lit(shards)))
    asked = {r.shard: r["count"] for r in lines.groupBy("shard").count().collect()}
    copies = F.array(*(F.lit(-(-asked.get(i, 1) // PART)) for i in range(shards)))[F.col("shard").cast("int")]

    repeated = lines.groupBy("shard", "line", "mark").agg(F.count("*").alias("documents"), F.max("doc_id").alias("last")).where("documents > 1 and last is not null")
    index = repeated.groupBy("shard").applyInArrow(built, "shard long, levels array<binary>, mark binary, documents binary, last binary")
    index = index.withColumn("copy", F.explode(F.sequence(F.lit(0), copies - 1)))
    lines = lines.where("doc_id is not null").withColumn("copy", F.pmod(F.hash("doc_id"), copies))
    return index.groupBy("shard", "copy").cogroup(lines.groupBy("shard", "copy")).applyInArrow(probe(documents), "doc_id long, line long")


def without_repeated_lines(docs: DataFrame, shortest: int = 40, documents: int = 5) -> DataFrame:
    """``docs`` without the lines of at least ``shortest`` code points that at least ``documents`` documents have.

    The document with the largest key keeps them.  Adds ``n_lines``, the number of lines before, and ``n_dropped``.
    """
    lost = lost_lines(docs, shortest, documents).distinct().groupBy(F.col("doc_id").alias("__key")).agg(F.collect_list("line").alias("__lost"))
    joined = docs.join(lost, F.col("doc_id").cast("long") == F.col("__key"), "left")
    done = joined.withColumn("__done", rewritten(shortest)(F.col("text").cast("binary"), "__lost"))
    done = done.withColumns({"text": F.col("__done.text").cast("string"), "n_lines": F.col("__done.n_lines"), "n_dropped": F.col("__done.n_dropped")})
    return done.drop("__key", "__lost", "__done")


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines each document has and loses, and a hash of the text that stays."""
    docs = without_repeated_lines(table(spark, data_dir, "documents").select("doc_id", "text"))
    return docs.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
