"""Near-duplicate vectors against all pairs."""

import numpy as np
import pytest

from citeaudit.llm import vectors


def plain(rows, cosine=0.98):
    """(links, component) for each id, by comparing all pairs."""
    good = {i: (np.array(v, dtype=float), label) for i, v, label in rows if i is not None and label is not None and v
            and all(x is not None and np.isfinite(x) for x in v) and any(v)}
    ids = sorted(good)
    width = max(len(good[i][0]) for i in ids)
    table = np.array([np.pad(good[i][0], (0, width - len(good[i][0]))) for i in ids])
    table /= np.linalg.norm(table, axis=1)[:, None]
    labels = np.array([good[i][1] for i in ids])
    linked = (table @ table.T >= cosine) & (labels[:, None] == labels)
    np.fill_diagonal(linked, False)
    least, n = np.arange(len(ids)), linked.sum(1)
    while True:
        new = np.minimum(least, np.where(linked, least, len(ids)).min(1))
        if (new == least).all():
            break
        least = new
    return {i: (n[k], ids[least[k]]) for k, i in enumerate(ids)}


@pytest.mark.parametrize("part_rows", [50, 4000])
def test_matches_all_pairs(spark, tmp_path, monkeypatch, part_rows):
    monkeypatch.setattr(vectors, "PART_ROWS", part_rows)
    monkeypatch.setattr(vectors, "SAMPLE", 150)
    rng = np.random.default_rng(part_rows)
    rows, bases = [], rng.normal(size=(40, 12))
    for i in range(700):
        v = bases[min(rng.integers(80), 39)] + rng.choice([0, 0.05, 0.15, 1]) * rng.normal(size=12)
        rows.append((i, [float(x) for x in v * rng.choice([1, 1e-3, 1e150])], int(rng.integers(2))))
    rows += [(700 + i, rows[5][1], rows[5][2]) for i in range(120)]
    rows += [(900, None, 1), (901, [], 1), (902, [0.0] * 12, 1), (903, [1.0, None], 1), (904, [float("nan")] * 12, 1), (905, [1.0], 1),
             (906, [2.0, 0.0], 1), (907, rows[5][1], None), (None, rows[5][1], rows[5][2])]
    spark.createDataFrame([(*r, "x", 7) for r in rows], "vec_id long, embedding array<double>, label int, id string, copies int").write.parquet(
        f"{tmp_path}/embeddings.parquet")
    got = vectors.embedding_groups(spark, str(tmp_path)).collect()
    want = plain(rows)
    assert len(got) == len(rows)
    for r in got:
        assert (r.n_links, r.component_id) == want.get(r.vec_id, (0, r.vec_id)), r
        assert r.kept == (r.vec_id == r.component_id)
    assert sum(n for n, _ in want.values()) > 5000


def test_empty_table(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert vectors.near_duplicate_vectors(empty).count() == 0


def test_vectors_are_filed_once(spark, monkeypatch):
    """A vector that can match in several lists is written with the numbers of those lists, not once for each."""
    written = {}
    monkeypatch.setattr(vectors, "materialize", lambda df, name, write=vectors.materialize: written.setdefault(name, write(df, name)))
    drawn = np.random.default_rng(3).normal(size=(200, 8)).tolist()
    rows = spark.createDataFrame([(i, v, 0) for i, v in enumerate(drawn)], "vec_id long, embedding array<double>, label int")
    assert vectors.near_duplicate_vectors(rows).count() == 200
    assert written["probes"].count() == 200


def test_rows_that_share_an_id_are_one_node(spark):
    a, b = [1.0, 0.0, 0.0], [0.0, 0.0, 1.0]
    rows = spark.createDataFrame([(5, a, 0), (5, b, 0), (7, [1.0, 0.01, 0.0], 0), (8, [-0.0, 0.01, 1.0], 0), (9, [-0.0, 0.01, 1.0], 1), (10, [0.0, 0.01, 1.0], 1)],
                                 "vec_id long, embedding array<double>, label int")
    got = vectors.near_duplicate_vectors(rows).orderBy("vec_id").collect()
    assert [(r.vec_id, r.n_links, r.component_id, r.kept) for r in got] == [
        (5, 3, 5, True), (5, 3, 5, True), (7, 1, 5, False), (8, 1, 5, False), (9, 1, 9, True), (10, 1, 9, False)]
