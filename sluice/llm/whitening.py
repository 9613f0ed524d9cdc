"""Whiten vectors along their principal components, found by a bidiagonal qd solver.

Tasks reduce their centred vectors to one triangular factor each, by QR decompositions of
blocks, and these factors are reduced in groups until one is left.  Its singular values and
directions are those of all vectors.  Squaring them through a covariance matrix would
lose half of the digits, so the factor is brought into bidiagonal form by Householder
reflections.  Quotient differences with shifts then give the singular values, and twisted
factorisations their directions.

Components are whole numbers on a grid of 1/1024.  Means and the total deviation come from
exact sums; ``deviation`` is null where it does not fit into a long.

Vectors that are null or hold null, non-finite or huge components (131,072 or more) take no
part, nor do those without the usual number of dimensions.  Directions in which the vectors
do not differ cannot be whitened and are left out, so equal vectors give no rows, and neither
does an empty table.  Repeated rows are vectors of their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.common import settled, table, whole_vectors

#: Added to each grid number, so that all are positive.
OFFSET = 100_000
STEP = 4096
#: Triangular factors that one task reduces to one.
FACTORS = 64
EPS = np.finfo(float).eps
#: Singular values below this share of the largest one are rounding errors.
FLAT = 1e-12


def matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def bidiagonal(r: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, upper diagonal and right-hand reflections of a square matrix, by Householder."""
    a, n = r.copy(), len(r)
    right = np.eye(n)

    def mirror(x: np.ndarray) -> np.ndarray:
        """The unit vector whose reflection turns ``x`` into a multiple of the first axis."""
        v = x.copy()
        v[0] += np.copysign(np.linalg.norm(x), x[0])
        size = np.linalg.norm(v)
        return v / size if size else v

    for i in range(n):
        v = mirror(a[i:, i])
        a[i:, i:] -= 2 * np.outer(v, v @ a[i:, i:])
        if i < n - 2:
            v = mirror(a[i, i + 1 :])
            a[i:, i + 1 :] -= 2 * np.outer(a[i:, i + 1 :] @ v, v)
            right[:, i + 1 :] -= 2 * np.outer(right[:, i + 1 :] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), right


def shifted(q: np.ndarray, e: np.ndarray, shift: float) -> tuple[np.ndarray, np.ndarray, float]:
    """One differential qd step: squares of a bidiagonal matrix whose squared values are all smaller by ``shift``.

    Also returns how far the next shift may safely go, by Laguerre's method on the characteristic polynomial.
    """
    n, tiny = len(q), np.finfo(float).tiny
    new_q, new_e = np.empty(n), np.empty(n - 1)
    d, slope, bend, first, second = q[0] - shift, -1.0, 0.0, 0.0, 0.0
    for i in range(n):
        new_q[i] = d + (e[i] if i < n - 1 else 0)
        # Sums over the inverse values and their squares, from the derivatives of log |new_q| by the shift.
        part = slope / (new_q[i] or tiny)
        first, second = first - part, second + part * part - bend / (new_q[i] or tiny)
        if i < n - 1:
            ratio, rest = q[i + 1] / (new_q[i] or tiny), e[i] / (new_q[i] or tiny)
            new_e[i] = e[i] * ratio
            bend = ratio * rest * (bend - 2 * slope * part)
            slope = ratio * rest * slope - 1
            d = d * ratio - shift
    root = np.sqrt(max((n - 1) * (n * second - first * first), 0))
    reach = n / (first + root)
    return new_q, new_e, reach if np.isfinite(reach) and reach > 0 else 0.0


@np.errstate(over="ignore", divide="ignore", invalid="ignore")
def squared_values(q: np.ndarray, e: np.ndarray) -> np.ndarray:
    """Squared singular values of a bidiagonal matrix from the squares of its two diagonals, in falling order.

    Zeros among them give infinite sums, for which no shift is safe.
    """
    found, work = [], [(q, e, 0.0)]
    while work:
        q, e, total = work.pop()
        reach = 0.0
        while True:
            cut = np.flatnonzero(e <= EPS**2 * (total + q[:-1]))
            if len(cut) or len(q) == 1:
                break
            new = shifted(q, e, reach)
            while reach and not (new[0] > 0).all():
                reach = reach / 2 if reach > EPS * (total + q.min()) else 0.0
                new = shifted(q, e, reach)
            total += reach
            q, e, reach = new
        if len(q) == 1:
            found.append(total + q[0])
        else:
            work += [(q[: cut[0] + 1], e[: cut[0]], total), (q[cut[0] + 1 :], e[cut[0] + 1 :], total)]
    return np.sort(found)[::-1]


def twisted(q: np.ndarray, e: np.ndarray, value: float) -> np.ndarray:
    """The direction of one squared singular value: two factorisations, from either end, that meet where the rest is smallest."""
    n, tiny = len(q), EPS * (value or 1) * EPS
    guard = lambda x: x if abs(x) > tiny else tiny
    top, bottom, down, up = np.empty(n), np.empty(n), np.empty(n - 1), np.empty(n - 1)
    top[0], bottom[-1] = -value, q[-1] - value
    for i in range(n - 1):
        pivot = guard(top[i] + q[i])
        down[i] = np.sqrt(q[i] * e[i]) / pivot
        top[i + 1] = e[i] * top[i] / pivot - value
    for i in range(n - 2, -1, -1):
        pivot = guard(e[i] + bottom[i + 1])
        up[i] = np.sqrt(q[i] * e[i]) / pivot
        bottom[i] = bottom[i + 1] * q[i] / pivot - value
    middle, z = np.abs(top + bottom + value).argmin(), np.zeros(n)
    z[middle] = 1
    for i in range(middle - 1, -1, -1):
        z[i] = -down[i] * z[i + 1]
    for i in range(middle, n - 1):
        z[i + 1] = -up[i] * z[i]
    return z / np.linalg.norm(z)


def principal(r: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` largest squared singular values of ``r`` that are not zero, and their right-hand directions as columns."""
    scale = np.abs(r).max() or 1.0
    diagonal, upper, right = bidiagonal(r / scale)
    q, e = diagonal**2, upper**2
    values = squared_values(q, e)
    values = values[:most][values[:most] > FLAT**2 * values[0]]
    links = np.sqrt(q[:-1] * e)
    inner = np.diag(q + np.r_[0, e]) + np.diag(links, 1) + np.diag(links, -1)
    found, random = np.zeros((len(q), 0)), np.random.default_rng(5)
    for value in values:
        z = twisted(q, e, value)
        away = z - found @ (found.T @ z)
        if np.linalg.norm(away) < 1 - 1e-12:
            # Nearly equal values share their directions: find one more among those not yet taken.
            near = inner - value * (1 + 4 * EPS) * np.eye(len(q))
            away = away if np.linalg.norm(away) > 0.1 else random.normal(size=len(q))
            for _ in range(4):
                away = np.linalg.lstsq(near, away - found @ (found.T @ away), rcond=None)[0]
                away -= found @ (found.T @ away)
                away /= np.linalg.norm(away)
        found = np.c_[found, away / np.linalg.norm(away)]
    signs = np.cumprod(np.r_[1, np.where(diagonal[:-1] * upper < 0, -1, 1)])
    return values * scale**2, right @ (signs[:, None] * found)


def triangle(rows: np.ndarray) -> np.ndarray:
    """The square triangular factor of centred rows."""
    r = np.linalg.qr(rows, mode="r")
    return np.pad(r, ((0, rows.shape[1] - len(r)), (0, 0)))


class Centred:
    """Vectors less their mean, from the exact sums over all of them."""

    def __init__(self, count: int, sums: np.ndarray) -> None:
        self.count, self.low, self.rest = count, sums // count, sums % count

    def times_count(self, batch: pa.RecordBatch) -> np.ndarray:
        """``count`` times the distance from the mean: whole numbers, without rounding."""
        return (matrix(batch.column("point")) - self.low) * self.count - self.rest

    def factors(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One triangular factor for a task's vectors."""
        r = None
        for batch in batches:
            for start in range(0, len(batch), STEP):
                rows = self.times_count(batch.slice(start, STEP)) / self.count
                r = triangle(rows if r is None else np.vstack([r, rows]))
        if r is not None:
            yield pa.RecordBatch.from_pydict({"part": [TaskContext.get().partitionId()], "factor": pa.array([r.ravel()], pa.list_(pa.float64()))})

    def joined(self, key: tuple[pa.Scalar, ...], factors: pa.Table) -> pa.Table:
        """One triangular factor for those of many tasks."""
        rows = factors["factor"].combine_chunks().flatten().to_numpy().reshape(-1, len(self.low))
        return pa.table({"part": pa.array([key[0].as_py()]), "factor": pa.array([triangle(rows).ravel()], pa.list_(pa.float64()))})


def triangular(points: DataFrame, centred: Centred) -> np.ndarray:
    """The triangular factor of all centred vectors; no task sees more than ``FACTORS`` of the tasks before it."""
    shape = "part long, factor array<double>"
    factors, parts = points.select("point").mapInArrow(centred.factors, shape), points.rdd.getNumPartitions()
    while parts > FACTORS:
        parts = -(-parts // FACTORS)
        factors = factors.groupBy(F.floor(F.col("part") / FACTORS)).applyInArrow(lambda key, rows: centred.joined(key, rows), shape)
    return triangle(np.vstack([np.reshape(r.factor, (len(centred.low), -1)) for r in factors.collect()]))


def whitened(vectors: DataFrame, most: int = 8) -> DataFrame:
    """Each of ``vectors(vec_id, embedding)`` along up to ``most`` components, each with unit variance and uncorrelated.

    One row per vector and component, which are numbered from 1 by falling variance.  ``explained`` is the
    component's share of all variance, ``deviation`` the squared sum over dimensions of ``n`` times the distance
    from the mean, and ``identity_error`` how far the result's covariances are from the identity at most.
    """
    spark = vectors.sparkSession
    points = settled(whole_vectors(vectors).withColumn("point", F.transform("point", lambda x: x + OFFSET)))
    sums = points.select(F.posexplode("point").alias("dimension", "x")).groupBy("dimension").agg(F.sum("x").alias("x"), F.count("*").alias("n")).orderBy("dimension").collect()
    nothing = spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    if not sums:
        return nothing
    centred = Centred(sums[0].n, np.array([r.x for r in sums], np.int64))
    r = triangular(points, centred)
    squares, directions = principal(r, most)
    if not len(squares):
        return nothing
    axes, shares = directions / np.sqrt(squares / centred.count), squares / (r**2).sum()

    def projected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), STEP):
                rows = batch.slice(start, STEP)
                away = centred.times_count(rows)
                fits = (away.astype(float) ** 2).sum(1) < 2.0**63
                deviation = pa.array((away**2).sum(1), mask=~fits)
                along = pa.array(list(away / centred.count @ axes), pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([rows.column("vec_id"), deviation, along], ["vec_id", "deviation", "along"])

    done = settled(points.mapInArrow(projected, "vec_id long, deviation long, along array<double>"))
    along = [F.col("along")[i] for i in range(len(squares))]
    means = done.agg(*(F.avg(x) for x in along)).first()
    errors = [F.abs(F.avg((along[i] - means[i]) * (along[j] - means[j])) - int(i == j)) for i in range(len(along)) for j in range(i + 1)]
    error = max(done.agg(*errors).first())
    share = F.array(*map(F.lit, shares.tolist()))[F.col("place")]
    rows = done.select("vec_id", "deviation", F.posexplode("along").alias("place", "whitened"))
    return rows.select("vec_id", (F.col("place") + 1).alias("component"), F.lit(centred.count).cast("long").alias("n"), "deviation", "whitened", share.alias("explained"), F.lit(error).alias("identity_error"))


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """All vectors along their eight main components."""
    return whitened(table(spark, data_dir, "embeddings"))
