"""Exact search against a full comparison."""

import numpy as np

from citeaudit.llm import topk


def test_matches_a_full_comparison(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(topk, "ROWS_PER_BLOCK", 70)
    monkeypatch.setattr(topk, "QUERIES_PER_BLOCK", 9)
    rng = np.random.default_rng(0)
    vectors = {i: [float(x) for x in rng.choice([-0.03, 0.0, 0.02, 0.5, 1.0], 8)] for i in range(400)}
    vectors |= {i: vectors[20] for i in range(400, 460)}
    vectors |= {500: [1.0], 501: [2.0**40] * 8, 502: []}
    odd = [(600, None), (620, [1.0, None]), (640, [float("nan")]), (660, [float("inf")]), (None, [1.0])]
    df = spark.createDataFrame([(i, v, "x", "y") for i, v in [*vectors.items(), *odd, *list(vectors.items())[:45]]], "vec_id long, embedding array<double>, id string, rank string")
    df.write.parquet(f"{tmp_path}/embeddings.parquet")
    whole = {i: [int(np.floor(64 * x)) for x in v] for i, v in vectors.items()}
    got = {}
    for r in topk.nearest_embeddings(spark, str(tmp_path)).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    assert set(got) == {i for i in vectors if i % 20 == 0}
    for q, found in got.items():
        best = sorted((-sum(a * b for a, b in zip(whole[q], w, strict=False)), i) for i, w in whole.items() if i != q)[:20]
        assert found == [(n + 1, i, -s) for n, (s, i) in enumerate(best)]


def test_few_rows(spark):
    rows = spark.createDataFrame([(1, [1]), (2, [3])], "id long, weights array<long>")
    assert [tuple(r) for r in topk.search(rows.where("id = 1"), rows, 5).collect()] == [(1, 1, 2, 3)]
    assert topk.search(rows.limit(0), rows, 5).count() == topk.search(rows, rows.limit(0), 5).count() == 0
