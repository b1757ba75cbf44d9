"""Clusters and nearest vectors against plain Python, on small made-up vectors with ties and odd rows."""

import hashlib
import math

import numpy as np
import pytest

from speechlens.llm import clusters, neighbours

SCHEMA = "vec_id long, embedding array<float>, id string, cell string, cluster string"


def table(spark, rows):
    """Vectors with columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, v, "x", "y", "z") for i, v in rows], SCHEMA)


def floats(values):
    return [float(np.float32(x)) for x in values]


def plain_clusters(rows, size, k, rounds):
    points = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows]
    points.sort(key=lambda p: hashlib.sha256(f"3:{p[0]}".encode()).hexdigest())
    centroids = [p for _, p in points[:k]]
    away = lambda p, c: sum((a - b) ** 2 for a, b in zip(p, c, strict=True))
    nearest = lambda p: min((away(p, c), j) for j, c in enumerate(centroids))
    for _ in range(rounds):
        groups = {}
        for _, p in points:
            groups.setdefault(nearest(p)[1], []).append(p)
        for j, group in groups.items():
            centroids[j] = [sum(x) // len(group) for x in zip(*group, strict=True)]
    found = {i: nearest(p)[::-1] for i, p in points}
    inertia = [sum(d for c, d in found.values() if c == j) for j in range(k)]
    return {i: (c, d, inertia[c], sum(inertia), centroids[c]) for i, (c, d) in found.items()}


@pytest.mark.parametrize(("k", "grid"), [(3, 2), (8, 2), (40, 3)])
def test_clusters_equal_plain_lloyd(spark, k, grid):
    picked = np.random.default_rng(k)
    # Few distinct values give many equal distances and some equal centroids.
    rows = [(i, floats(picked.integers(-grid, grid + 1, 4) / 7)) for i in range(300)]
    want = plain_clusters(rows, 4, k, 10)
    found = clusters.cluster_vectors(table(spark, rows), clusters=k, size=4).collect()
    assert {r.vec_id: tuple(r)[1:] for r in found} == want and len(found) == len(rows)


def test_clusters_leave_out_what_is_no_vector(spark):
    good = [(1, [0.5, -0.25]), (1, [0.5, -0.25]), (None, [2.0, 0.0])]
    bad = [(3, None), (4, []), (5, [1.0]), (6, [1.0, None]), (7, [math.nan, 1.0]), (8, [math.inf, 1.0]), (9, [3e38, 1.0])]
    found = clusters.cluster_vectors(table(spark, good + bad), size=2).collect()
    assert sorted((r.vec_id or 0, r.distance) for r in found) == [(0, 0), (1, 0), (1, 0)]
    assert clusters.cluster_vectors(table(spark, bad), size=2).count() == 0
    assert clusters.cluster_vectors(table(spark, []), size=2).count() == 0


def plain_neighbours(rows, asked, k):
    score = lambda a, b: sum(x * y for x, y in zip(a, b, strict=True))
    return {
        i: [(j, s) for s, j in sorted(((-score(q, v), j) for j, v in rows if j != i))[:k]] for i, q in asked
    }


def test_neighbours_of_clustered_and_scattered_vectors(spark):
    picked = np.random.default_rng(5)
    centres = picked.normal(size=(20, 16))
    vectors = np.concatenate([centres[picked.integers(0, 20, 1500)] + picked.normal(size=(1500, 16)) / 4, picked.normal(size=(1500, 16))])
    rows = [(i, floats(v)) for i, v in enumerate(vectors)]
    want = plain_neighbours(rows, rows[::20], 20)
    found = neighbours.nearest_vectors(table(spark, rows), table(spark, rows[::20])).collect()
    assert len(found) == 20 * len(want)
    hits = sum(r.vec_id in dict(want[r.query_id]) for r in found)
    assert hits >= 0.9 * len(found)
    scores = {(i, j): -s for i, near in want.items() for j, s in near}
    assert all(abs(scores.get((r.query_id, r.vec_id), r.score) - r.score) < 1e-12 for r in found)
    by_query = {}
    for r in sorted(found, key=lambda r: (r.query_id, r.rank)):
        by_query.setdefault(r.query_id, []).append((-r.score, r.vec_id))
    assert all(near == sorted(near) for near in by_query.values())


def test_copies_rank_by_id_and_odd_vectors_take_no_part(spark):
    copies = [(i, [0.6, 0.8, 0.0]) for i in range(100, 40, -1)]
    bad = [(1, None), (2, [0.0, 0.0, 0.0]), (3, [1.0, None, 0.0]), (4, [math.nan, 0.0, 1.0]), (5, [1.0]), (None, [1.0, 1.0, 1.0])]
    rows = copies + bad
    found = neighbours.nearest_vectors(table(spark, rows), table(spark, [rows[0], rows[-7], *bad])).collect()
    ids = {q: [r.vec_id for r in sorted(found, key=lambda r: r.rank) if r.query_id == q] for q in {r.query_id for r in found}}
    assert ids == {100: list(range(41, 61)), 41: list(range(42, 62))}


def test_few_or_no_vectors(spark):
    rows = [(1, [1.0, 0.0]), (2, [0.5, 0.5]), (2, [0.5, 0.5]), (3, [-1.0, 0.0])]
    found = neighbours.nearest_vectors(table(spark, rows), table(spark, rows[:2])).collect()
    assert sorted((r.query_id, r.rank, r.vec_id) for r in found) == [(1, 1, 2), (1, 2, 2), (1, 3, 3), (2, 1, 1), (2, 2, 3)]
    assert neighbours.nearest_vectors(table(spark, rows[:1]), table(spark, rows[:1])).count() == 0
    assert neighbours.nearest_vectors(table(spark, []), table(spark, rows)).count() == 0
    assert neighbours.nearest_vectors(table(spark, rows), table(spark, [])).count() == 0
