"""Nearest vectors by inner product, from balanced posting lists.

Equal vectors are one entry that keeps its smallest keys, as no query can need more of
them.  One more dimension makes the largest inner product the smallest distance.

The index is fitted on a bounded sample: halving it at the median again and again gives
lists of equal size.  Their centres form a graph in memory, in which each knows the centres
around it.  A search walks from centre to centre towards a vector, and then on to all whose
distance is within a ratio of the nearest one's.  A vector near a border so goes to every
list about as near as its own.

A query reads the lists within a wider ratio.  How wide depends on how the vectors lie, so
it is measured: some queries are first compared with every vector, and the ratio is the one
that holds nearly all neighbours of these.  Long lists are searched in parts.  Every vector
is indexed and every score is the exact inner product in double precision.

Vectors that are null, zero or hold null or non-finite numbers take no part, nor do those
without the usual number of dimensions.  Ties go to the smaller key; a repeated row is an
entry of its own.  With fewer vectors than asked for, all are returned.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.llm.common import settled, table

SAMPLE = 50_000
MAX_LISTS = 4096
#: Centres that each centre knows in the graph.
AROUND = 24
BORDER, REPLICAS = 1.1, 4
#: Queries compared with every vector, and the share of their neighbours that the lists within the ratio must hold.
TRIALS, FOUND = 256, 0.995
PART = 20_000


class Lists:
    """Centres of balanced lists, and the graph between them."""

    def __init__(self, sample: np.ndarray, depth: int) -> None:
        leaves, random = [sample], np.random.default_rng(3)
        for _ in range(depth):
            halves = []
            for leaf in leaves:
                ends = leaf[random.integers(len(leaf), size=2)] if len(leaf) else leaf
                for _ in range(4 if len(leaf) > 1 else 0):
                    side = leaf @ (ends[1] - ends[0])
                    above = side > np.median(side)
                    if above.any():
                        ends = np.stack([leaf[~above].mean(0), leaf[above].mean(0)])
                halves += [leaf[~above], leaf[above]] if len(leaf) > 1 else [leaf]
            leaves = halves
        self.centres = np.stack([leaf.mean(0) for leaf in leaves if len(leaf)])

        self.graph = top(-self.distances(self.centres), AROUND + 1)
        self.hubs = np.arange(0, len(self.centres), max(1, round(len(self.centres) ** 0.5)))

    def distances(self, points: np.ndarray, only: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Squared distances of each point from all centres, or from ``only`` some."""
        centres = self.centres[only]
        return np.maximum((points**2).sum(1)[:, None] - 2 * points @ centres.T + (centres**2).sum(1), 0)

    def near(self, points: np.ndarray, ratio: float, most: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """(point, list) numbers of the lists within ``ratio`` of the nearest one's distance, or of the ``most`` nearest of these."""
        away = np.full((len(points), len(self.centres)), np.inf)
        rows, at = np.arange(len(points)), self.hubs[self.distances(points, self.hubs).argmin(1)]
        away[rows, at] = ((points - self.centres[at]) ** 2).sum(1)
        nearest = away[rows, at]
        while len(rows):
            new = np.zeros(away.shape, bool)
            new[rows[:, None], self.graph[at]] = True
            rows, at = np.nonzero(new & np.isinf(away))
            for start in range(0, len(rows), 100_000):
                part = slice(start, start + 100_000)
                away[rows[part], at[part]] = ((points[rows[part]] - self.centres[at[part]]) ** 2).sum(1)
            np.minimum.at(nearest, rows, away[rows, at])
            on = away[rows, at] <= max(ratio, BORDER) ** 2 * nearest[rows]
            rows, at = rows[on], at[on]
        if most is not None and most < away.shape[1]:
            kept = np.zeros(away.shape, bool)
            np.put_along_axis(kept, top(-away, most), True, 1)
            away[~kept] = np.inf
        return np.nonzero(away <= ratio**2 * nearest[:, None])


def top(scores: np.ndarray, most: int) -> np.ndarray:
    """Columns of the ``most`` highest scores in each row, in ascending order; ties go to the first columns."""
    if scores.shape[1] <= most:
        return np.tile(np.arange(scores.shape[1]), (len(scores), 1))
    least = -np.partition(-scores, most - 1, axis=1)[:, most - 1 : most]
    above, equal = scores > least, scores == least
    return np.nonzero(above | equal & (equal.cumsum(1) <= most - above.sum(1, keepdims=True)))[1].reshape(len(scores), most)


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy().reshape(len(column), -1)


def raised(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Vectors with the dimension that makes them equally long."""
    vectors = vectors / longest
    return np.c_[vectors, np.sqrt(np.maximum(1 - (vectors**2).sum(1), 0))]


def assign(lists: Lists, longest: float, ratio: float | None = None) -> Callable:
    """Add the numbers of the lists that hold a vector, or of those within ``ratio`` that it reads as a query."""

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = max(64, 1_000_000 // len(lists.centres))
        for batch in batches:
            for start in range(0, len(batch), step):
                rows = batch.slice(start, step)
                points = matrix(rows.column("vector"))
                at, found = lists.near(np.c_[points / longest, np.zeros(len(points))], ratio) if ratio else lists.near(raised(points, longest), BORDER, REPLICAS)
                for part in range(0, len(at), 8192):
                    yield rows.take(pa.array(at[part : part + 8192])).append_column("list", pa.array(found[part : part + 8192], pa.int64()))

    return added


def places(lists: Lists, longest: float, queries: pa.Table, most: int) -> Callable:
    """For the best ``most`` entries of each query: the ratio within which it finds them."""
    points, keys = matrix(queries["vector"]), queries["entry"].to_numpy()
    away = lists.distances(np.c_[points / longest, np.zeros(len(points))])
    ratios = np.sqrt(away / away.min(1, keepdims=True))

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score, place = np.zeros((len(points), 0)), np.zeros((len(points), 0))
        for batch in batches:
            vectors = matrix(batch.column("vector"))
            scores = points @ vectors.T
            scores[keys[:, None] == batch.column("entry").to_numpy()] = -np.inf
            best = top(scores, most)
            chosen, at = np.unique(best, return_inverse=True)
            rows, found = lists.near(raised(vectors[chosen], longest), BORDER, REPLICAS)
            needed = np.full((len(points), len(chosen)), np.inf)
            np.minimum.at(needed.T, rows, ratios.T[found])
            score = np.hstack([score, np.take_along_axis(scores, best, 1)])
            place = np.hstack([place, np.take_along_axis(needed, at.reshape(best.shape), 1)])
            best = top(score, most)
            score, place = np.take_along_axis(score, best, 1), np.take_along_axis(place, best, 1)
        query = np.repeat(np.arange(len(points)), score.shape[1])
        yield pa.RecordBatch.from_pydict({"query": query, "score": score.ravel(), "place": place.ravel()})

    return placed


def reach(entries: DataFrame, searched: DataFrame, lists: Lists, longest: float, most: int) -> float:
    """Within which ratio a query must read lists to find the share ``FOUND`` of all neighbours, from a sample of queries."""
    trials = searched.orderBy(F.xxhash64("entry")).limit(TRIALS).toArrow()
    if not len(trials):
        return BORDER
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score")))
    found = entries.select("entry", "vector").mapInArrow(places(lists, longest, trials, most), "query long, score double, place double")
    found = found.where(F.col("score") > float("-inf")).withColumn("rank", rank).where(F.col("rank") <= most)
    return max(BORDER, found.agg(F.percentile("place", F.lit(FOUND))).first()[0] or 1) + 1e-9


def search(most: int) -> Callable:
    def searched(entries: pa.Table, queries: pa.Table) -> pa.Table:
        """The best ``most`` entries of one list for each query that reads it."""
        entries, queries = entries.sort_by("entry"), queries.sort_by("entry")
        asked, wanted, found = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0)]
        if len(entries) and len(queries):
            vectors, points = matrix(entries["vector"]), matrix(queries["vector"])
            for start in range(0, len(points), 256):
                scores = points[start : start + 256] @ vectors.T
                # Products of whole matrices round differently by place, so all that may be among the best are measured alike.
                least = np.take_along_axis(scores, top(scores, most), 1).min(1, keepdims=True)
                rows, columns = np.nonzero(scores >= least - 1e-12 * np.abs(scores).max(1, keepdims=True))
                exact = np.concatenate([np.einsum("ij,ij->i", points[start + rows[i : i + PART]], vectors[columns[i : i + PART]]) for i in range(0, len(rows), PART)])
                order = np.lexsort((columns, -exact, rows))
                place = np.arange(len(order)) - np.searchsorted(rows[order], rows[order])
                order = order[place < most]
                asked.append(start + rows[order])
                wanted.append(columns[order])
                found.append(exact[order])
        asked, wanted = np.concatenate(asked), np.concatenate(wanted)
        return pa.table({"query": queries["entry"].take(pa.array(asked)), "entry": entries["entry"].take(pa.array(wanted)), "score": np.concatenate(found)})

    return searched


def nearest(vectors: DataFrame, queries: DataFrame, most: int = 20) -> DataFrame:
    """The ``most`` nearest of ``vectors(vec_id, embedding)`` to each row of ``queries``, itself left out."""
    spark = vectors.sparkSession
    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))

    def usable(rows: DataFrame) -> DataFrame:
        rows = rows.select("vec_id", F.col("embedding").cast("array<double>").alias("vector")).where("vec_id is not null")
        return rows.where(F.forall("vector", number) & F.exists("vector", lambda x: x != 0))

    rows, asking = usable(vectors), usable(queries)
    width = rows.agg(F.mode(F.size("vector"), True)).first()[0]
    if width is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows, asking = rows.where(F.size("vector") == width), asking.where(F.size("vector") == width)

    first = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    kept = rows.withColumn("place", first).where(F.col("place") <= most + 1)
    entries = settled(kept.groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")).withColumn("entry", F.col("ids")[0]))
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    count, longest = entries.agg(F.count("*"), F.max(norm)).first()
    sample = matrix(entries.select("vector").orderBy(F.xxhash64("vector")).limit(SAMPLE).toArrow()["vector"])
    lists = Lists(raised(sample, longest), int(np.log2(min(MAX_LISTS, max(1, count**0.5)))))

    asked = settled(asking.join(entries.select("vector", "entry"), "vector").select("vec_id", "entry"))
    searched = asked.select("entry").distinct().join(entries, "entry").select("entry", "vector")
    ratio = reach(entries, searched, lists, longest, most)
    shape = "entry long, vector array<double>, list long"
    held = settled(entries.select("entry", "vector").mapInArrow(assign(lists, longest), shape))
    sizes = {r.list: r.n for r in held.groupBy("list").agg(F.count("*").alias("n")).collect()}
    parts = F.array(*(F.lit(-(-sizes.get(i, 1) // PART)) for i in range(len(lists.centres))))[F.col("list").cast("int")]
    each = F.explode(F.sequence(F.lit(0), parts - 1))
    held = held.withColumn("part", F.pmod(F.xxhash64("entry"), parts)).withColumn("turn", each)
    read = searched.mapInArrow(assign(lists, longest, ratio), shape).withColumn("turn", F.pmod(F.xxhash64("entry"), parts)).withColumn("part", each)
    # Both sides are dealt out by the keys' hashes, which depend on their types.
    cell = [F.col(name).cast("long").alias(name) for name in ("list", "part", "turn")]
    found = held.groupBy(*cell).cogroup(read.groupBy(*cell)).applyInArrow(search(most + 1), "query long, entry long, score double")

    best = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    # An entry is its own smallest key, so no key of a later entry can come before those of the best ones.
    first = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "entry"))
    found = found.groupBy("query", "entry").agg(F.max("score").alias("score")).withColumn("place", first).where(F.col("place") <= most + 1)
    found = found.join(entries.select("entry", "ids"), "entry")
    found = found.select("query", "score", F.explode("ids").alias("vec_id")).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most + 1)
    answers = asked.select(F.col("vec_id").alias("query_id"), F.col("entry").alias("query")).join(found.drop("rank"), "query").where("query_id <> vec_id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return answers.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= most)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors to every vector whose key is divisible by 20."""
    vectors = table(spark, data_dir, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 20 = 0"))
