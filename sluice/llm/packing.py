"""Pack tokenised documents into fixed windows with little padding.

A document becomes pieces: whole windows, and one shorter rest.  Only the number
of pieces of each length matters for packing, so the plan is made from one small
histogram, whatever the number of documents.  Each window starts with the longest
piece left.  A bitset records which totals the other lengths can reach, and
backtracking through it gives the multiset that comes closest to the capacity.
That multiset is used for as many windows as the counts allow.

Pieces of one length are interchangeable, so each takes its place by its rank
among them.  Ranks come from counts by partition: no group is sorted in one task.

Null and empty texts hold the end token alone.  Repeated rows are packed as often
as they occur.  An empty table gives no pieces.
"""

from __future__ import annotations

import base64
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.llm.common import settled, table, tokenizer_file

WINDOW = 1024
END_ID = 0
#: How the vocabulary's tokenizer splits a text before merging bytes.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
SPECIAL = {"<|endoftext|>": 50256}
#: Two bytes hold ids below this number if they are shifted by half of it.
SMALL = 1 << 16
PIECE = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, part long, nth long, ids array<{}>"


def byte_encoding(path: str) -> tiktoken.Encoding:
    """The 50k byte-level vocabulary from its rank file."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=SPECIAL)


def pieces(docs: DataFrame, tokenizer: str, keep_ids: bool = False) -> DataFrame:
    """Tokenise each text, add the end token and cut it into windows; ``nth`` counts a partition's pieces of one length.

    Ids are kept in two bytes, less half of ``SMALL``, if the vocabulary allows it.
    """
    small = byte_encoding(tokenizer).max_token_value < SMALL
    less, kind, width = (SMALL // 2, np.int16, pa.int16()) if small else (0, np.int32, pa.int32())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, seen, part = byte_encoding(tokenizer), Counter(), TaskContext.get().partitionId()
        schema = pa.schema([(name, pa.int64()) for name in PIECE.replace(" long", "").split(", ")[:-1]] + [("ids", pa.list_(width))])
        for batch in batches:
            rows = []
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.append(encoding.encode_to_numpy(text.as_py() or "", allowed_special="all"), END_ID).astype("<u4")
                for start in range(0, len(ids), WINDOW):
                    piece = ids[start : start + WINDOW]
                    rows.append((key, start, len(piece), zlib.crc32(piece), len(ids), part, seen[len(piece)], (piece.astype(np.int64) - less).astype(kind) if keep_ids else None))
                    seen[len(piece)] += 1
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)] if rows else [pa.array([], f.type) for f in schema], schema=schema)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECE.format("short" if small else "int"))


def fullest(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """The multiset of at most ``counts`` pieces whose total comes closest to ``capacity`` without passing it.

    Bit t of a set is 1 if some multiset of the lengths taken so far has the total t.
    """
    reached, steps, within = 1, [], (1 << (capacity + 1)) - 1
    for length in sorted((x for x in counts if x <= capacity), reverse=True):
        left, times = min(counts[length], capacity // length), 1
        while left and not reached >> capacity:
            times = min(times, left)
            steps.append((length, times, reached))
            reached |= reached << (length * times) & within
            left, times = left - times, times * 2
    total, chosen = reached.bit_length() - 1, Counter()
    for length, times, before in reversed(steps):
        if not before >> total & 1:
            chosen[length] += times
            total -= length * times
    return chosen


def plan(counts: dict[int, int], window: int = WINDOW) -> np.ndarray:
    """Rows of (length, first rank, pieces a window, first window, offset), in ascending order of length and rank."""
    left, used, windows, rows = {k: n for k, n in counts.items() if n}, Counter(), 0, []
    while left:
        longest = max(left)
        left[longest] -= 1
        chosen = fullest({k: n for k, n in left.items() if n}, window - longest)
        left[longest] += 1
        chosen[longest] += 1
        times, offset = min(left[k] // n for k, n in chosen.items()), 0
        for length, n in sorted(chosen.items(), reverse=True):
            rows.append((length, used[length], n, windows, offset))
            used[length] += n * times
            left[length] -= n * times
            offset += n * length
            if not left[length]:
                del left[length]
        windows += times
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def pack(cut: DataFrame) -> DataFrame:
    """Give each of the ``pieces`` its window and its offset there."""
    cut = settled(cut)
    counted = settled(cut.groupBy("length", "part").agg(F.count("*").alias("n")))
    counts = {r.length: r.n for r in counted.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    rows = plan(counts)
    keys = rows[:, 0] << 48 | rows[:, 1]

    @F.arrow_udf("sequence_id long, offset long")
    def place(length: pa.Array, rank: pa.Array) -> pa.Array:
        length, rank = length.to_numpy(), rank.to_numpy()
        _, first, each, window, offset = rows[np.searchsorted(keys, length << 48 | rank, side="right") - 1].T
        times, slot = np.divmod(rank - first, each)
        return pa.StructArray.from_arrays([pa.array(window + times), pa.array(offset + slot * length)], ["sequence_id", "offset"])

    earlier = F.sum("n").over(Window.partitionBy("length").orderBy("part")) - F.col("n")
    ranked = cut.join(counted.select("length", "part", earlier.alias("earlier")), ["length", "part"])
    placed = ranked.withColumn("place", place("length", F.col("earlier") + F.col("nth")))
    less = SMALL // 2 if dict(cut.dtypes)["ids"] == "array<smallint>" else 0
    ids = F.transform("ids", lambda x: x.cast("int") + less).alias("ids")
    return placed.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "place.*", ids)


def windows(packed: DataFrame) -> DataFrame:
    """The token ids of each window in order, from pieces that kept their ids."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.flatten(parts["ids"]).alias("ids"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every document lies in the packed windows."""
    return packed(table(spark, data_dir, "documents"), keep_ids=False).drop("ids")


def packed(docs: DataFrame, tokenizer: str | None = None, keep_ids: bool = True) -> DataFrame:
    """Pack ``docs`` into pieces with their token ids; the rank file defaults to the one in the TOKENIZER_DIR folder."""
    return pack(pieces(docs, tokenizer or tokenizer_file("byte_bpe_50k.tiktoken"), keep_ids))
