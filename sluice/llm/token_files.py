"""Token ids in flat binary files with Elias-Fano encoded document boundaries.

Each file holds the ids of consecutive documents as one array.  Where documents
begin, and which keys they have, are ascending numbers.  Elias-Fano keeps the low
bits of each as they are and the high bits as gaps in a bit vector, about two bits
a number more than the gaps need; samples of set bits let ``EliasFano.select`` jump
to any one of them.

    header   eight little-endian 64-bit numbers, see HEADER
    ids      two bytes each, or four if an id needs them
    starts   Elias-Fano
    keys     Elias-Fano, less the smallest key; documents without a key come first

A file is written under a temporary name and then moved, so a task that runs again
replaces its own files with the same bytes.  Null and empty texts hold the end token
alone.  Repeated rows are written as often as they occur.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.llm.common import settled, shared_folder, table, tokenizer_file

END_ID = 1
FILE_IDS = 4_000_000
HEADER = ["version", "id_bytes", "ids", "documents", "without_key", "smallest_key", "starts_bytes", "keys_bytes"]
SAMPLE = 256


class EliasFano:
    """Ascending whole numbers from 0, in near-minimal space."""

    def __init__(self, size: int, low_bits: int, low: np.ndarray, high: np.ndarray) -> None:
        self.size, self.low_bits, self.low, self.high = size, low_bits, low, high
        self.samples = np.flatnonzero(np.unpackbits(high))[::SAMPLE].astype(np.uint32)

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, np.uint64)
        n, top = len(values), int(values[-1]) if len(values) else 0
        bits = max(0, ((top + 1) // max(n, 1)).bit_length() - 1)
        low = np.concatenate([(values >> np.uint64(b) & np.uint64(1)).astype(np.uint8) for b in range(bits)] or [np.zeros(0, np.uint8)])
        high = np.zeros(n + (top >> bits) + 1, np.uint8)
        high[(values >> np.uint64(bits)).astype(np.int64) + np.arange(n)] = 1
        return cls(n, bits, np.packbits(low), np.packbits(high))

    def select(self, i: int) -> int:
        """Number ``i``, without decoding the others."""
        start = int(self.samples[i // SAMPLE])
        ones = np.flatnonzero(np.unpackbits(self.high[start // 8 : start // 8 + 64]))
        skipped, read = i % SAMPLE + int((ones < start % 8).sum()), 64
        while len(ones) <= skipped:
            read *= 4
            ones = np.flatnonzero(np.unpackbits(self.high[start // 8 : start // 8 + read]))
        value = start // 8 * 8 + int(ones[skipped]) - i
        for b in reversed(range(self.low_bits)):
            at = b * self.size + i
            value = value << 1 | int(self.low[at // 8]) >> (7 - at % 8) & 1
        return value

    def values(self) -> np.ndarray:
        found = (np.flatnonzero(np.unpackbits(self.high)) - np.arange(self.size)).astype(np.uint64) << np.uint64(self.low_bits)
        low = np.unpackbits(self.low, count=self.size * self.low_bits).reshape(self.low_bits, self.size)
        for b, bit in enumerate(low):
            found |= bit.astype(np.uint64) << np.uint64(b)
        return found.astype(np.int64)

    def to_bytes(self) -> bytes:
        return np.array([self.size, self.low_bits, len(self.low)], "<i8").tobytes() + self.low.tobytes() + self.high.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> EliasFano:
        size, bits, low = (int(x) for x in np.frombuffer(data, "<i8", 3))
        body = np.frombuffer(data, np.uint8, offset=24)
        return cls(size, bits, body[:low], body[low:])


def to_file(keys: list[int | None], ids: list[bytes]) -> bytes:
    """One file's bytes from ascending keys and each document's ids as little-endian 32-bit numbers."""
    lengths = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
    flat = np.frombuffer(b"".join(ids), "<u4")
    width = 2 if flat.max(initial=0) < 2**16 else 4
    known = np.array([k for k in keys if k is not None], np.int64)
    smallest = int(known[0]) if len(known) else 0
    starts = EliasFano.encode(np.cumsum(lengths) - lengths).to_bytes()
    coded = EliasFano.encode(known.astype(np.uint64) - np.uint64(smallest % 2**64)).to_bytes()
    header = np.array([1, width, len(flat), len(keys), len(keys) - len(known), smallest, len(starts), len(coded)], "<i8")
    return header.tobytes() + flat.astype(f"<u{width}").tobytes() + starts + coded


def from_file(data: bytes) -> tuple[list[int | None], np.ndarray, np.ndarray]:
    """A file's keys, the starts of its documents with the end of the last, and its ids."""
    head = dict(zip(HEADER, np.frombuffer(data, "<i8", len(HEADER)).tolist()))
    at = 8 * len(HEADER)
    ids = np.frombuffer(data, f"<u{head['id_bytes']}", head["ids"], at)
    at += head["ids"] * head["id_bytes"]
    starts = EliasFano.from_bytes(data[at : at + head["starts_bytes"]]).values()
    keys = EliasFano.from_bytes(data[at + head["starts_bytes"] :]).values() + head["smallest_key"]
    return [None] * head["without_key"] + keys.tolist(), np.append(starts, len(ids)), ids


class WordIds(dict):
    """Ids of lower-case words as little-endian 32-bit numbers, found when a word is first asked for.

    The tokenizer parts letters from punctuation and changes nothing about ASCII letters,
    so these go straight to its model, which takes a fraction of the time.
    """

    def __init__(self, tokenizer) -> None:
        self.tokenizer, self.model = tokenizer, tokenizer.model

    def __missing__(self, word: bytes) -> bytes:
        letters = word.rstrip(b".,;:!?%&*#$")
        if letters.isalpha():
            ids = np.array([t.id for t in self.model.tokenize(letters.decode())], "<u4").tobytes()
            if letters != word:
                ids += self[word[len(letters) :]]
        else:
            [coded] = self.tokenizer.encode_batch_fast([word.decode()], add_special_tokens=False)
            ids = np.array(coded.ids, "<u4").tobytes()
        self[word] = ids
        return ids


class WordEncoder:
    """Ids of whole texts from a tokenizer that never joins what white space separates.

    Each distinct word is encoded once and kept, as most words come again.
    """

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.known = WordIds(Tokenizer.from_file(path))

    def encode(self, texts: list[bytes | None]) -> list[bytes]:
        if len(self.known) > 600_000:
            self.known.clear()
        return [b"".join(map(self.known.__getitem__, (text or b"").lower().split())) for text in texts]


@lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    """One encoder for each Python worker, so that the words of earlier tasks stay known."""
    return WordEncoder(path)


def write_files(docs: DataFrame, folder: str, tokenizer: str) -> DataFrame:
    """Write the ids of ``docs(doc_id, text)`` in ascending order of keys; returns each file's name and number of ids."""
    end = np.array([END_ID], "<u4").tobytes()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, number = word_encoder(tokenizer), TaskContext.get().partitionId(), 0
        store, root = fs.FileSystem.from_uri(folder)
        keys, ids, size = [], [], 0

        def save() -> pa.RecordBatch:
            name = f"{part:08d}-{number:06d}.ids"
            draft = f"{root}/.{name}-{uuid.uuid4().hex}"
            with store.open_output_stream(draft) as out:
                out.write(to_file(keys, ids))
            store.move(draft, f"{root}/{name}")
            return pa.RecordBatch.from_arrays([pa.array([name]), pa.array([size], pa.int64())], ["name", "ids"])

        for batch in batches:
            for start in range(0, len(batch), 500):
                rows = batch.slice(start, 500)
                for key, coded in zip(rows.column(0).to_pylist(), encoder.encode(rows.column(1).to_pylist())):
                    keys.append(key)
                    ids.append(coded + end)
                    size += len(coded) // 4 + 1
                    if size >= FILE_IDS:
                        yield save()
                        keys, ids, size, number = [], [], 0, number + 1
        if keys:
            yield save()

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return ordered.mapInArrow(write, "name string, ids long")


def read_files(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of each file: its key, where it starts in the file, its number of ids and their checksum."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, data in zip(batch.column(0).to_pylist(), batch.column(1)):
                keys, bounds, ids = from_file(data.as_py())
                sums = [zlib.crc32(ids[a:b].astype("<u4")) for a, b in zip(bounds[:-1], bounds[1:])]
                columns = [pa.array([name] * len(keys), pa.string()), pa.array(keys, pa.int64()), bounds[:-1], np.diff(bounds), pa.array(sums, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["name", "doc_id", "at", "n_tokens", "ids_crc32"])

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.ids").load(folder)
    files = files.select(F.substring_index("path", "/", -1).alias("name"), "content")
    return files.mapInArrow(read, "name string, doc_id long, at long, n_tokens long, ids_crc32 long")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every document's ids to files in the shared folder and read them back."""
    folder = f"{shared_folder(spark)}/token-files-{uuid.uuid4().hex}"
    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root)
    written = write_files(table(spark, data_dir, "documents"), folder, tokenizer_file("word_bpe_49k.json"))
    sizes = settled(written)
    before = sizes.select("name", (F.sum("ids").over(Window.orderBy("name")) - F.col("ids")).alias("before"))
    found = read_files(spark, folder).join(before, "name")
    return found.select("doc_id", (F.col("before") + F.col("at")).alias("start"), "n_tokens", "ids_crc32")
