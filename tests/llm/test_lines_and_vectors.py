"""Repeated lines, clusters and whitening against brute force. All texts and vectors are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from sluice.llm import clusters, near_duplicates, neighbours, repeated_lines, whitening

VECTORS = "vec_id long, embedding array<float>, cluster string, point int"


def plain_lines(rows, shortest, documents):
    """Lines before and after, from one dictionary of all lines."""
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").translate({i: i + 32 for i in range(65, 91)})
    holders = defaultdict(list)
    for doc, text in rows:
        for line in {key(x) for x in (text or "").split("\n")}:
            holders[line].append(doc)
    found = []
    for doc, text in rows:
        lines = (text or "").split("\n")
        lost = lambda k: len(k) >= shortest and len(holders[k]) >= documents and doc is not None and doc < max(x for x in holders[k] if x is not None)
        kept = [x for x in lines if not lost(key(x))]
        found.append((doc, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return found


def test_repeated_lines_match_a_dictionary_of_all_lines(spark, monkeypatch):
    monkeypatch.setattr(repeated_lines, "PART", 40)
    chosen = random.Random(3)
    shared = [f"{'é' * (i % 3)}Shared line {i} " + "x" * (i % 30) for i in range(40)]
    rows = [(None, shared[29]), (7_000, None), (7_001, ""), (7_002, "\n\n"), (7_003, (shared[28] + "\r\n") * 3), (7_003, shared[28]), (7_004, "y" * 100_000)]
    for doc in range(400):
        lines = [chosen.choice(shared) for _ in range(chosen.randrange(4))] + [f"  own line {doc} " + "z" * 30, "THE same LINE in every third document " if doc % 3 else ""]
        rows.append((doc, "\n".join(chosen.choice([str.upper, str.lower, "\t{} ".format])(x) for x in lines)))
    docs = spark.createDataFrame([(*row, 1, "a") for row in rows], "doc_id long, text string, line int, mark string").repartition(5)
    got = repeated_lines.without_repeated_lines(docs, 30, 5)
    assert got.columns == ["doc_id", "text", "line", "mark", "n_lines", "n_dropped"]
    order = lambda row: (row[0] is None, row[0] or 0, *row[1:])
    got = sorted(((r.doc_id, r.n_lines, r.n_dropped, r.text) for r in got.collect()), key=order)
    assert got == sorted(plain_lines(rows, 30, 5), key=order)
    assert sum(r[2] for r in got) > 300


def test_perfect_hash_gives_each_line_a_slot(spark):
    line, mark = np.random.default_rng(2).integers(2**63, size=(2, 10_000)).astype(np.uint64)
    line[:50], mark[50:100] = line[0], mark[50]
    perfect = repeated_lines.PerfectHash.build(line, mark)
    assert sorted(perfect.slots(line, mark)) == list(range(10_000))
    assert sum(bits.nbytes for bits in perfect.levels) < 10_000


@pytest.fixture(scope="module")
def vectors(spark):
    """Vectors on three scales with repeated rows, a repeated key, ties and unusable ones."""
    numbers = np.random.default_rng(1)
    rows = numbers.normal(size=(300, 4)) * [3, 1, 0.2, 0.2] + numbers.integers(3, size=(300, 1))
    rows = [(i, row.tolist(), "a", i) for i, row in enumerate(rows)] + [(400 + i, [1.0, 0.0, 0.5, -0.5], None, None) for i in range(150)] + [(5, [0.25] * 4, "b", 1)]
    odd = [None, [], [1.0], [1.0, None, 0.0, 0.0], [float("nan"), 0.0, 0.0, 0.0], [float("inf"), 0.0, 0.0, 0.0], [1e30, 0.0, 0.0, 0.0]]
    return spark.createDataFrame(rows + [(900 + i, row, "a", 1) for i, row in enumerate(odd)], VECTORS).repartition(7)


def grid(vectors):
    rows = [(r.vec_id, r.embedding) for r in vectors.collect() if r.vec_id < 900]
    return [r[0] for r in rows], np.floor(1024 * np.array([r[1] for r in rows], np.float64)).astype(np.int64)


def test_clusters_match_comparing_every_centroid(spark, vectors):
    keys, points = grid(vectors)
    first = sorted(range(len(keys)), key=lambda i: (hashlib.sha256(f"3:{keys[i]}".encode()).hexdigest(), points[i].tolist()))[:6]
    centroids = points[first]
    for step in range(5):
        away = ((points[:, None] - centroids) ** 2).sum(2)
        cluster = away.argmin(1)
        if step < 4:
            centroids = np.array([points[cluster == i].sum(0) // (cluster == i).sum() if (cluster == i).any() else centroids[i] for i in range(6)])
    expected = sorted((k, int(c), int(d), int(away.min(1)[cluster == c].sum()), int(away.min(1).sum()), centroids[c].tolist()) for k, c, d in zip(keys, cluster, away.min(1)))
    assert sorted(tuple(r[c] for c in ("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")) for r in clusters.clusters(vectors, 6, 4, width=4).collect()) == expected


def test_the_walk_keeps_ties_for_the_smaller_number():
    values = np.array([[2, 0], [0, 2], [-2, 0], [0, 2], [9, 9]])
    cluster, distance = clusters.Centroids(values).nearest(np.array([[0, 0], [1, 1], [-1, 1], [0, 3], [9, 8]]))
    assert cluster.tolist() == [0, 0, 1, 1, 4] and distance.tolist() == [4, 2, 2, 1, 1]


def test_whitening_matches_the_covariance(spark, vectors, monkeypatch):
    monkeypatch.setattr(whitening, "FACTORS", 2)
    keys, points = grid(vectors)
    away = points - points.mean(0)
    values, axes = np.linalg.eigh(away.T @ away / len(points))
    rows = whitening.whitened(vectors, 3).collect()
    assert len(rows) == 3 * len(points) and {r.n for r in rows} == {len(points)} and max(r.identity_error for r in rows) < 1e-9
    deviation = {k: {sum(int(x) ** 2 for x in row)} for k, row in zip(keys, len(points) * (points + 100_000) - (points + 100_000).sum(0)) if k != 5}
    for place in range(3):
        part = {r.vec_id: r for r in rows if r.component == place + 1 and r.vec_id != 5}
        expected = dict(zip(keys, away @ axes[:, -1 - place] / values[-1 - place] ** 0.5))
        sign = np.sign(part[0].whitened * expected[0])
        assert all(abs(sign * r.whitened - expected[k]) < 1e-9 and {r.deviation} == deviation[k] for k, r in part.items())
        assert part[0].explained == pytest.approx(values[-1 - place] / values.sum(), 1e-12)


@pytest.mark.parametrize("rows", [np.eye(6), np.repeat(np.random.default_rng(1).normal(size=(40, 5)), 3, 1), np.random.default_rng(2).normal(size=(3, 9)), np.diag(np.logspace(0, -9, 12))[::-1]])
def test_solver_matches_a_dense_one(rows):
    r = whitening.triangle(rows)
    squares, axes = whitening.principal(r, 9)
    values = np.linalg.svd(r, compute_uv=False)
    assert np.allclose(squares**0.5, values[: len(squares)], 1e-12) and (values[len(squares) : 9] < 1e-12).all()
    assert np.allclose(axes.T @ axes, np.eye(len(squares)), atol=1e-12) and np.allclose(r.T @ (r @ axes), axes * squares, atol=1e-13)


def test_empty_tables_and_equal_vectors(spark):
    docs, none = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([], VECTORS)
    same = spark.createDataFrame([(i, [0.5, 0.5], "a", 1) for i in range(3)], VECTORS)
    assert repeated_lines.without_repeated_lines(docs).isEmpty()
    assert clusters.clusters(none).isEmpty() and whitening.whitened(none).isEmpty() and whitening.whitened(same).isEmpty()
    assert [r.distance for r in clusters.clusters(same, width=2).collect()] == [0, 0, 0]


def test_crowded_regions_lose_no_links(spark, monkeypatch):
    """Chains of near copies in one crowded region, most of them out of reach of the first document."""
    monkeypatch.setattr(near_duplicates, "CROWDED", 12)
    words, texts = [f"w{i}" for i in range(300)], []
    for step in range(60):
        texts += [" ".join([f"n{i}" for i in range(2 * step)] + words[2 * step :])] * (1 + step % 2)
    texts += [" ".join(words[:-1] + [f"end{i}"]) for i in range(40)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    found = near_duplicates.near_duplicates(docs).collect()
    sets = [{tuple(t.split()[i : i + 5]) for i in range(len(t.split()) - 4)} for t in texts]
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    assert {r.doc_id: r.component_id for r in found} == dict(enumerate(group))


def test_equal_scores_go_to_the_smaller_key(spark):
    rows = [(i, [0.5] + [float(i == j) for j in range(60)]) for i in range(60)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(6)
    found = neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0"))
    for query in (0, 20, 40):
        assert [r.vec_id for r in found.where(F.col("query_id") == query).orderBy("rank").collect()] == [i for i in range(21) if i != query][:20]
