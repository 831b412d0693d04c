"""Vector search against brute force."""

import numpy as np
import pytest

from wxspark.llm import nearest_vectors, queries


def brute(rows, asked, k):
    """Neighbours of each asked id over all rows, by inner product and then id."""
    ids = np.array([i for i, _ in rows])
    matrix = np.array([v for _, v in rows], np.float64)
    out = {}
    for i, v in asked:
        scores = matrix @ np.array(v, np.float64)
        order = [j for j in np.lexsort((ids, -scores)) if ids[j] != i][:k]
        out[i] = [(int(ids[j]), scores[j]) for j in order]
    return out


def usable(rows):
    return [(r.vec_id, r.embedding) for r in rows if r.embedding and None not in r.embedding and np.isfinite(r.embedding).all() and any(r.embedding)]


def by_query(found):
    out = {}
    for r in sorted(found, key=lambda r: (r.query_id, r.rank)):
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(out[r.query_id])
    return out


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1", "odd"])
def test_recall(spark, sf001, size):
    base = sf001.replace("sf0.01", size)
    rows = usable(spark.read.parquet(f"{base}/embeddings.parquet").collect())
    want = brute(rows, [x for x in rows if x[0] % 20 == 0], 20)
    got = by_query(queries.search_vectors(spark, base).collect())
    assert got.keys() == want.keys()
    hits = sum(len({i for i, _ in got[q]} & {i for i, _ in want[q]}) for q in want)
    assert all(len(got[q]) == len(want[q]) for q in want)
    assert hits >= 0.9 * sum(map(len, want.values()))
    exact = {i: np.array(v, np.float64) for i, v in rows}
    assert all(abs(exact[q] @ exact[i] - s) < 1e-9 for q in got for i, s in got[q])


def test_odd_vectors_ties_and_few_candidates(spark):
    rows = [(0, [1.0, 0.0]), (1, [2.0, 0.0]), (2, [2.0, 0.0]), (3, None), (4, [0.0, 0.0]), (5, [float("nan"), 1.0]), (6, [None, 1.0]), (7, [-1.0, 3.0])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = by_query(nearest_vectors.search(frame, frame.where("vec_id in (0, 3, 4)"), 5).collect())
    assert got == {0: [(1, 2.0), (2, 2.0), (7, -1.0)]}
    assert nearest_vectors.search(frame.limit(0), frame.limit(0), 5).count() == 0


def test_many_copies_of_one_vector(spark):
    copies = spark.range(60_000).selectExpr("id as vec_id", "array(1f, 2f, cast(id % 3 = 0 as float)) as embedding")
    got = by_query(nearest_vectors.search(copies, copies.where("vec_id = 3"), 4).collect())
    assert got == {3: [(0, 6.0), (6, 6.0), (9, 6.0), (12, 6.0)]}


@pytest.mark.parametrize("spread", [0.02, 0.5])
def test_recall_in_long_lists_of_dense_clusters(spark, monkeypatch, spread):
    monkeypatch.setattr(nearest_vectors, "FITTED", 36)  # six lists, of thousands each
    pick = np.random.default_rng(5)
    centres = pick.normal(size=(3, 64))
    matrix = centres[np.arange(12_000) % 3] + spread * pick.normal(size=(12_000, 64))
    matrix /= np.linalg.norm(matrix, axis=1)[:, None]
    rows = [(i, v.tolist()) for i, v in enumerate(matrix)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    want = brute(rows, rows[::400], 20)
    got = by_query(nearest_vectors.search(frame, frame.where("vec_id % 400 = 0"), 20).collect())
    assert sum(len({i for i, _ in got[q]} & {i for i, _ in want[q]}) for q in want) >= 0.9 * 20 * len(want)


def test_ties_among_many_copies_of_a_wide_vector(spark):
    pick = np.random.default_rng(6)
    common, others = pick.normal(size=64), pick.normal(size=(3000, 64))
    rows = [(i, (common if i % 3 else others[i // 3]).tolist()) for i in range(9000)]
    frame = spark.createDataFrame(rows[::-1], "vec_id long, embedding array<double>")
    got = by_query(nearest_vectors.search(frame, frame.where("vec_id in (4, 8000)"), 6).collect())
    assert {q: [i for i, _ in near] for q, near in got.items()} == {4: [1, 2, 5, 7, 8, 10], 8000: [1, 2, 4, 5, 7, 8]}
