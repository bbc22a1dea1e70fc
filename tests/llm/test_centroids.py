"""K-means in integers against plain Python arithmetic over all distances."""

import hashlib
import math
import random

from revlens.llm import centroids


def _plain(rows, k, rounds):
    kept = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows
            if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    order = sorted(kept, key=lambda r: (hashlib.sha256(f"3:{r[0]}".encode()).hexdigest(), r[1]))
    centres = [v for _, v in order[:k]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centres))
    for _ in range(rounds):
        at = [nearest(v)[1] for _, v in kept]
        groups = [[v for (_, v), a in zip(kept, at) if a == n] for n in range(len(centres))]
        centres = [[sum(x) // len(g) for x in zip(*g)] if g else c for g, c in zip(groups, centres)]
    found = [(i, *nearest(v)[::-1]) for i, v in kept]
    inertia = [sum(d for _, c, d in found if c == n) for n in range(len(centres))]
    return sorted((i, c, d, inertia[c], sum(inertia), hashlib.sha256(",".join(map(str, centres[c])).encode()).hexdigest())
                  for i, c, d in found)


def _vectors(n):
    draw = random.Random(7)
    middles = [[draw.uniform(-1, 1) for _ in range(64)] for _ in range(5)]
    return [(i, [m + draw.gauss(0, 0.3) for m in draw.choice(middles)]) for i in range(n)]


def _frame(spark, rows):
    return spark.createDataFrame([(i, v, "x", "y") for i, v in rows], "vec_id long, embedding array<float>, point string, cluster string")


def test_equals_plain_arithmetic(spark):
    rows = _vectors(300)
    rows += [(900, rows[0][1]), (901, rows[0][1]), (902, [0.0] * 64), (903, None), (904, [1.0] * 63), (905, [None] + [0.0] * 63),
             (906, [math.nan] * 64), (907, [math.inf] * 64), (908, [])]
    frame = _frame(spark, rows)
    exact = [(r.vec_id, r.embedding) for r in frame.collect()]
    got = centroids.cluster_vectors(frame.repartition(5), rounds=4)
    assert got.columns == ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]
    assert sorted(map(tuple, got.collect())) == _plain(exact, 8, 4)


def test_ties_go_to_the_first_centroid(spark):
    same = [(i, [0.5] * 64) for i in range(12)]
    assert {r.cluster for r in centroids.cluster_vectors(_frame(spark, same), rounds=2).collect()} == {0}


def test_few_or_no_vectors(spark):
    rows = _frame(spark, _vectors(3))
    assert sorted(r.distance for r in centroids.cluster_vectors(rows, rounds=1).collect()) == [0, 0, 0]
    assert centroids.cluster_vectors(rows.limit(0)).count() == 0
    nameless = _frame(spark, [(None, [0.1] * 64), (None, [0.2] * 64)])
    assert centroids.cluster_vectors(nameless, rounds=1).count() == 2
