"""Near-duplicate documents, found with a forest of sorted MinHash signatures.

A document is the set of its distinct five-word shingles.  Documents whose sets
share at least 85 % of their union are linked, and linked documents form groups.

1. Equal sets are one class, so exact copies cost one comparison however many
   there are.
2. Each tree orders the classes by MinHash values of its own.  Classes that share a
   long enough prefix are neighbours in that order: a region.  Prefixes have four
   values in 16 trees.  Where a region would be crowded they have six, in 25 trees.
3. Every region is compared on full shingle sets.  A region that is still large
   is cut into blocks, and each is compared with itself and with the region's first
   document.  Only documents that are not reached so meet the other blocks, each
   pair of blocks in a task of its own.  No candidate is left out, and no task holds
   an unbounded group.  A task returns one link per document, not one per pair.
4. Connected components of the links are the groups.

Two documents at exactly 85 % share a given prefix of four with a probability of
0.52, and of six with one of 0.38.  Either way they miss all trees with one of 0.00001.

Null and empty texts have no shingles and are linked with nothing.  Rows without
a key are never linked.  Repeated rows are copies of one another.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.common import settled, table, words_of
from sluice.llm.components import components

SHINGLE = 5
LINKED_PERCENT = 85
TREES, SHALLOW = 16, 4
#: Crowded regions are told apart by longer prefixes, which fewer pairs share, and so take more trees for the same chance.
DEEP_TREES, DEEP = 25, 6
CROWDED = 512
BLOCK_SHINGLES = 1_000_000
_RANDOM = np.random.default_rng(7)
HASHES = _RANDOM.integers(0, 2**64, DEEP_TREES * DEEP, np.uint64) | np.uint64(1)
PLACES = _RANDOM.integers(0, 2**64, max(SHINGLE, DEEP), np.uint64) | np.uint64(1)


def shingles(text: bytes | None) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct five-word shingles; a shorter text is one shingle."""
    words = words_of(text)
    if len(words) < SHINGLE:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(words))] if words else [], np.uint64)
    each = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    n = len(each) - SHINGLE + 1
    return np.unique(sum(each[i : i + n] * PLACES[i] for i in range(SHINGLE)))


def prefixes(found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each tree a key of the short and of the long signature prefix."""
    lowest = np.full(len(HASHES), np.uint64(2**64 - 1))
    for start in range(0, len(found), 2048):
        np.minimum(lowest, (found[start : start + 2048, None] * HASHES).min(0), out=lowest)
    values = lowest.reshape(DEEP_TREES, DEEP) * PLACES[:DEEP]
    values ^= values >> np.uint64(29)
    return values[:TREES, :SHALLOW].sum(1).view(np.int64), values.sum(1).view(np.int64)


def signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, same, short, long = [], [], [], []
        for text in batch.column(1).to_pylist():
            found = shingles(text)
            sizes.append(len(found))
            same.append(xxhash.xxh3_128_digest(found.tobytes()))
            keys = prefixes(found) if len(found) else (None, None)
            short.append(keys[0])
            long.append(keys[1])
        lists = pa.list_(pa.int64())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()), pa.array(same, pa.binary()), pa.array(short, lists), pa.array(long, lists)],
            ["doc_id", "n_shingles", "same", "short", "long"],
        )


def shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = pa.array([shingles(text).tobytes() for text in batch.column(1).to_pylist()], pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column(0), sets, batch.column(2)], ["node", "found", "cells"])


def links_in_cell(cell: pa.Table) -> pa.Table:
    """Compare all sets of a cell and link each document with the smallest one it reaches there."""
    cell = cell.take(np.unique(cell["node"].to_numpy(), return_index=True)[1])
    nodes = cell["node"].to_numpy()
    sets = [np.frombuffer(x, np.uint64) for x in cell["found"].to_pylist()]
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    shared = times[column] > 1
    row, column = row[shared], (np.cumsum(times > 1) - 1)[column[shared]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        part = slice(*np.searchsorted(column, [start, start + 4096]))
        holds = np.zeros((len(sets), 4096), np.float32)
        holds[row[part], column[part] - start] = 1
        common += holds @ holds.T
    linked = 100 * common >= LINKED_PERCENT * (sizes[:, None] + sizes - common)
    np.fill_diagonal(linked, True)
    lowest, before = nodes, None
    while before is None or (lowest != before).any():
        before = lowest
        lowest = np.where(linked, lowest, np.iinfo(np.int64).max).min(1)
    other = lowest != nodes
    return pa.table({"region": cell["region"].filter(pa.array(other)), "a": nodes[other], "b": lowest[other]})


def regions(classes: DataFrame) -> DataFrame:
    """``(node, region, own, blocks, first)``: which classes are neighbours in some tree, in blocks of bounded size.

    ``first`` is the region's smallest node.
    """
    trees = classes.select("node", "n_shingles", F.explode(F.arrays_zip("short", "long")).alias("key")).select("node", "n_shingles", "key.*")
    near = trees.groupBy("short").agg(F.count("*").alias("size")).where("size > 1 and short is not null")
    crowded = F.col("size") > CROWDED
    shared = settled(trees.join(near, "short").select("node", "n_shingles", crowded.alias("crowded"), F.when(crowded, F.col("long")).otherwise(F.col("short")).alias("region")))
    more = trees.where("short is null").join(shared.where("crowded").select("node").distinct(), "node", "left_semi").select("node", "n_shingles", F.col("long").alias("region"))
    shared = shared.drop("crowded").union(more)
    found = shared.groupBy("region").agg(
        F.count("*").alias("size"),
        F.min("node").alias("first"),
        F.sum(F.xxhash64("node").cast("decimal(38,0)")).alias("members"),
        F.ceil(F.greatest(F.count("*") / CROWDED, F.sum("n_shingles") / BLOCK_SHINGLES)).alias("blocks"),
    )
    # Several trees often gather the same documents; these are compared once.
    found = found.where("size > 1").groupBy("members", "size", "first", "blocks").agg(F.min("region").alias("region"))
    return settled(shared.join(found, "region").select("node", "region", F.pmod(F.xxhash64("node"), "blocks").alias("own"), "blocks", "first"))


def compared(texts: DataFrame, cells: DataFrame) -> DataFrame:
    """``(region, a, b)``: the links within each cell of ``(node, region, i, j)``."""
    wanted = cells.groupBy("node").agg(F.collect_set(F.struct("region", "i", "j")).alias("cells"))
    sets = texts.join(wanted, texts.doc_id == wanted.node).select("doc_id", "text", "cells")
    sets = sets.mapInArrow(shingle_sets, "node long, found binary, cells array<struct<region: long, i: long, j: long>>")
    return settled(sets.select("node", "found", F.explode("cells").alias("cell")).select("node", "found", "cell.*").groupBy("region", "i", "j").applyInArrow(links_in_cell, "region long, a long, b long"))


def links(texts: DataFrame, near: DataFrame) -> DataFrame:
    """Links that connect all similar documents of each region.

    Each block is first compared within itself and with the region's first document.  In a large group of
    near copies this reaches nearly all, and those reached need no links among each other.  Only documents
    that it did not reach are compared with the other blocks.
    """
    every = F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)
    own = near.select("node", "region", F.col("own").alias("i"), F.col("own").alias("j"))
    first = near.where("node = first and blocks > 1").select("node", "region", F.explode(every).alias("i")).withColumn("j", F.col("i"))
    found = compared(texts, own.union(first))
    large = near.where("blocks > 1 and node <> first")
    reached = found.select("region", F.col("a").alias("node"), F.col("b").alias("first"))
    rest = settled(large.join(reached, ["region", "node", "first"], "left_anti"))
    if rest.isEmpty():
        return found
    asked = rest.select("node", "region", F.col("own").alias("i"), F.explode(every).alias("j"))
    blocks = rest.groupBy("region").agg(F.collect_set("own").alias("asking"))
    others = large.join(blocks, "region").select("node", "region", F.explode("asking").alias("i"), F.col("own").alias("j"))
    return found.union(compared(texts, asked.union(others).where("i <> j")))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """For each row of ``docs(doc_id, text)``: its set size, the smallest key of its group, and whether it stays."""
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    lists = "short array<long>, long array<long>"
    signed = settled(texts.mapInArrow(signatures, f"doc_id long, n_shingles long, same binary, {lists}"))
    usable = signed.where("n_shingles > 0 and doc_id is not null")
    classes = usable.groupBy("same").agg(F.min(F.struct("doc_id", "n_shingles", "short", "long")).alias("x"))
    classes = classes.select("same", F.col("x.doc_id").alias("node"), "x.n_shingles", "x.short", "x.long")
    groups = components(links(texts, regions(classes)).select("a", "b"))
    named = classes.select("same", "node").join(groups, "node", "left")
    named = named.select("same", F.coalesce("component", "node").alias("component"))
    judged = signed.select("doc_id", "n_shingles", "same").join(named, "same", "left")
    component = F.when((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull(), F.col("component")).otherwise(F.col("doc_id"))
    judged = judged.select("doc_id", "n_shingles", component.alias("component_id"))
    return judged.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates(table(spark, data_dir, "documents"))


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each group, with all its columns; rows without a key all stay."""
    gone = near_duplicates(docs).where(~F.col("kept")).select("doc_id").distinct()
    keyed = docs.where(F.col("doc_id").isNotNull())
    return keyed.join(gone, "doc_id", "left_anti").dropDuplicates(["doc_id"]).select(docs.columns).union(docs.where(F.col("doc_id").isNull()))
