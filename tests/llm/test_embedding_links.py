"""Embedding links against all pairs, with odd vectors and cut buckets."""

import numpy as np
import pytest

from strandworks.llm import embedding_links as e


def brute(rows, threshold):
    fine = [(i, np.array(v, float), lab) for i, v, lab in rows if lab is not None and v and None not in v and np.isfinite(np.array(v, float)).all() and any(v)]
    links = {i: set() for i, _, _ in rows}
    for a, x, p in fine:
        for b, y, q in fine:
            if a < b and p == q and len(x) == len(y) and x @ y / np.sqrt((x @ x) * (y @ y)) >= threshold:
                links[a].add(b)
                links[b].add(a)
    out = {}
    for start in sorted(links):
        stack = [start]
        while stack:
            i = stack.pop()
            if i not in out:
                out[i] = start
                stack += links[i]
    return {i: (len(links[i]), out[i], out[i] == i) for i in links}


@pytest.mark.parametrize("block_rows", [1000, 7])
def test_equals_all_pairs(spark, monkeypatch, block_rows):
    monkeypatch.setattr(e, "BLOCK_ROWS", block_rows)
    monkeypatch.setattr(e, "BUCKET_ROWS", 30)
    rng = np.random.default_rng(3)
    rows = []
    for group in range(40):
        base = rng.standard_normal(16)
        for noise in (0, 0, 0.05, 0.1, 0.3, 0.4):
            v = (base + noise * rng.standard_normal(16)) * rng.choice([1, 3])
            rows.append((len(rows), v.astype(np.float32).tolist(), int(rng.integers(2))))
    near = rng.standard_normal(16)
    rows += [(len(rows) + i, (near + 0.1 * rng.standard_normal(16)).astype(np.float32).tolist(), 1) for i in range(40)]
    odd = [None, [], [0.0] * 16, [1.0, None] * 8, [float("nan")] * 16, [float("inf")] * 16, [1.0] * 8, [1.0] * 8, [2.0] * 16]
    rows += [(1000 + i, v, 1) for i, v in enumerate(odd)] + [(2000, rows[0][1], None), (2001, rows[0][1], None)]
    df = spark.createDataFrame([(*r, 5) for r in rows], "vec_id long, embedding array<float>, label int, rep int")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in e.embedding_links(df, recall=0.99999).collect()}
    assert got == brute(rows, 0.93)


def test_empty_table(spark):
    assert e.embedding_links(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).collect() == []
