"""Embedding groups against the cosines of all pairs."""

from __future__ import annotations

import tracemalloc

import numpy as np

from tagtrail.llm.embeddings import embedding_groups, tile_links

SCHEMA = "vec_id long, embedding array<float>, label int, node string, weight string"


def every_pair(rows, least=0.9):
    out = {i: (0, i) for i, _ in rows}
    ok = [(i, np.array(v, np.float32).astype(float)) for i, v in rows
          if v and None not in v and np.isfinite(v).all() and any(v)]
    near = {i: {j for j, w in ok if j != i and len(v) == len(w)
                and v @ w / np.linalg.norm(v) / np.linalg.norm(w) >= least} for i, v in ok}
    for i in near:
        seen, todo = {i}, [i]
        while todo:
            new = near[todo.pop()] - seen
            seen |= new
            todo += new
        out[i] = (len(near[i]), min(seen))
    return out


def check(spark, rows, **settings):
    df = spark.createDataFrame([(i, v, 0, "", "") for i, v in rows], SCHEMA)
    got = embedding_groups(df, **settings).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == every_pair(rows)
    assert all(r.kept == (r.vec_id == r.component_id) for r in got) and len(got) == len(rows)


def test_clusters_over_several_tiles(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(40, 32))
    x = np.repeat(centres, 8, 0) + rng.normal(size=(320, 32)) * np.tile(np.linspace(0, 0.6, 8), 40)[:, None]
    x[300:] = x[0] * 2
    check(spark, [(int(i), v.tolist()) for i, v in zip(rng.permutation(1000)[:320], x, strict=True)], block_rows=50)


def test_odd_vectors(spark):
    check(spark, [(1, None), (2, []), (3, [0.0, 0.0]), (4, [1.0, None]), (5, [float("nan"), 1.0]), (6, [float("inf"), 1.0]),
                  (7, [1.0, 0.0]), (8, [2.0, 0.0]), (9, [1.0, 0.0, 0.0]), (10, [1.0, 0.0]), (11, [1e-30, 0.0]), (12, [-1.0, 0.0])])
    check(spark, [(1, None)])
    nothing = spark.createDataFrame([], SCHEMA)
    assert embedding_groups(nothing).count() == 0
    twice = spark.createDataFrame([(1, [1.0]), (1, [1.0]), (None, [1.0])], "vec_id long, embedding array<double>")
    got = {tuple(r) for r in embedding_groups(twice).collect()}
    assert got == {(1, 1, 1, True), (None, 0, None, False)}


def test_links_at_the_threshold():
    """Pairs just above the least cosine link and those just below don't, in vectors of any width."""
    rng = np.random.default_rng(5)
    for width in (2, 24, 25, 96):
        x, away = rng.normal(size=(2, 600, width))
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        away -= (away * x).sum(1, keepdims=True) * x
        away /= np.linalg.norm(away, axis=1, keepdims=True)
        cosine = 0.9 + np.tile([1e-9, -1e-9], 300)[:, None]
        y = cosine * x + np.sqrt(1 - cosine ** 2) * away
        axes = np.linalg.eigh(x.T @ x)[1][:, ::-1]
        rows, cols = tile_links(x, y, axes, 0.9)
        assert set(zip(rows, cols, strict=True)) == set(zip(*np.nonzero(x @ y.T >= 0.9), strict=True))
        assert set(rows[rows == cols]) == set(range(0, 600, 2))


def test_a_tile_never_holds_bounds_of_all_pairs():
    x = np.random.default_rng(7).normal(size=(2048, 64))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    tracemalloc.start()
    rows, cols = tile_links(x, x, np.eye(64), 0.9)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (rows == cols).all() and len(rows) == 2048
    assert peak < 2048 * 2048 * 4
