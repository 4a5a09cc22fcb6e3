import hashlib
import math

import numpy as np
import pytest

from cadence.llm.vector_codes import Codebook, compress_vectors


def by_hand(rows, parts=4, entries=256, rounds=4):
    rows = sorted((i, [math.floor(1024 * x) for x in v], label) for i, v, label in rows)
    width = len(rows[0][1]) // parts
    cut = lambda v, k: tuple(v[k * width : (k + 1) * width])
    far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b, strict=True))
    books = [[cut(v, k) for _, v, _ in rows[:entries]] for k in range(parts)]
    nearest = lambda v, k: min((far(cut(v, k), e), j) for j, e in enumerate(books[k]))
    for _ in range(rounds):
        chosen = {}
        for _, v, _ in rows:
            for k in range(parts):
                chosen.setdefault((k, nearest(v, k)[1]), []).append(cut(v, k))
        for (k, j), own in chosen.items():
            books[k][j] = tuple(sum(x) // len(own) for x in zip(*own, strict=True))
    found = {i: [nearest(v, k) for k in range(parts)] for i, v, _ in rows}
    error = {i: sum(d for d, _ in f) for i, f in found.items()}
    labels = {}
    for i, _, label in rows:
        labels[label] = labels.get(label, 0) + error[i]
    digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    return {i: ("".join(f"{j:02x}" for _, j in found[i]), error[i], labels[label], digest) for i, _, label in rows}


@pytest.mark.parametrize("n, entries", [(500, 16), (300, 256), (40, 256)])
def test_matches_brute_force(spark, n, entries):
    rng = np.random.default_rng(n)
    vectors = (rng.normal(size=(25, 12))[rng.integers(0, 25, n)] + rng.normal(size=(n, 12)) * rng.choice([0, 0.002, 0.3], (n, 1))).round(2)
    rows = [(int(i * 13 % 1009) - 4, v.tolist(), None if i % 7 == 0 else int(i % 3)) for i, v in enumerate(vectors)]
    bad = [(-99, None, 1), (-98, [], 1), (-97, [math.nan] + [0.0] * 11, 1), (-96, [None] + [0.0] * 11, 2), (-95, [math.inf] * 12, 0), (-94, [1e30] * 12, 0), (5000, [1.0] * 8, 1)]
    frame = spark.createDataFrame(rows + bad, "vec_id long, embedding array<double>, label int").selectExpr("*", "1 AS error", "2 AS code", "3 AS vector").repartition(5)
    got = [tuple(r) for r in compress_vectors(frame, entries=entries).collect()]
    assert {r[0]: r[1:] for r in got} == by_hand(rows, entries=entries) and len(got) == n


def test_search_finds_the_lowest_of_the_nearest():
    rng = np.random.default_rng(1)
    entries, parts = rng.integers(-4, 5, (200, 3)), rng.integers(-6, 7, (3000, 3))
    distances = ((parts[:, None] - entries[None]) ** 2).sum(axis=2)
    best, least = Codebook(entries).nearest(parts)
    assert (best == distances.argmin(axis=1)).all() and (least == distances.min(axis=1)).all()


def test_odd_tables(spark):
    schema = "vec_id long, embedding array<float>, label string"
    assert compress_vectors(spark.createDataFrame([], schema)).count() == 0
    assert compress_vectors(spark.createDataFrame([(1, None, "a")], schema)).count() == 0
    rows = [(None, [1.0] * 5, "a"), (3, [0.5] * 5, None), (3, [0.5] * 5, None)]
    assert [r.error for r in compress_vectors(spark.createDataFrame(rows, schema)).collect()] == [0, 0, 0]
