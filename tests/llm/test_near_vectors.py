import numpy as np

from cadence.llm import near_vectors as nv


def test_matches_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(nv, "BLOCK_ROWS", 40)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(30, 16))
    vectors = centres[rng.integers(0, 30, 400)] * rng.uniform(0.1, 9, (400, 1)) + rng.normal(size=(400, 16)) * 0.12
    rows = [(i * 7 % 401, [float(x) for x in v], int(i % 3)) for i, v in enumerate(vectors)]
    odd = [(500, None, 1), (501, [0.0] * 16, 1), (502, [float("nan")] + rows[0][1][1:], 0), (503, rows[0][1], None), (504, [None] + rows[0][1][1:], 0), (505, [], 0), (506, rows[0][1][:3], 0), (507, [float("inf")] * 16, 0)]
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in nv.near_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int").selectExpr("*", "1 AS block", "2 AS low")).collect()}

    ids, labels = np.array([r[0] for r in rows]), np.array([r[2] for r in rows])
    unit = np.array([r[1] for r in rows])
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    linked = (unit @ unit.T >= 0.98) & (labels[:, None] == labels) & ~np.eye(len(ids), dtype=bool)
    part = ids.copy()
    for _ in ids:
        part = np.minimum(part, np.where(linked, part[None, :], 10**9).min(axis=1))
    assert linked.sum() > 200
    expected = {int(i): (int(n), int(c), i == c) for i, n, c in zip(ids, linked.sum(axis=1), part, strict=True)}
    assert got == expected | {r[0]: (0, r[0], True) for r in odd}


def test_the_error_bound_holds():
    rng = np.random.default_rng(4)
    unit = rng.normal(size=(300, 24))
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    codes, step, error = nv.quantise(unit)
    near = (codes.astype(int) @ codes.T.astype(int)) * np.outer(step, step)
    assert (np.abs(near - unit @ unit.T) <= error[:, None] + error + np.outer(error, error) + 1e-12).all()


def test_empty_table(spark):
    assert nv.near_vectors(spark.createDataFrame([], "vec_id long, embedding array<double>, label int")).count() == 0
