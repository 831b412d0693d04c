"""Groups of near vectors against all cosines, over made-up vectors and whole tables."""

import numpy as np
import pytest

from wxspark.llm import near_vectors, queries


def plain_groups(rows, cosine=0.93):
    """Links and group of every position of ``rows`` (id, vector, label), from all pairs of a label."""
    ids = np.array([r[0] for r in rows])
    links, groups = np.zeros(len(rows), int), np.arange(len(rows))
    good = [i for i, (_, v, label) in enumerate(rows) if label is not None and v and None not in v and np.isfinite(v).all() and any(v)]
    for label in {rows[i][2] for i in good}:
        own = np.array([i for i in good if rows[i][2] == label])
        unit = np.array([rows[i][1] for i in own], float)
        unit /= np.linalg.norm(unit, axis=1)[:, None]
        near = unit @ unit.T >= cosine
        links[own] = near.sum(1) - 1
        part = np.arange(len(own))
        while True:
            least = np.where(near, part, len(own)).min(1)
            if (least == part).all():
                break
            part = least
        groups[own] = own[part]
    return links, np.array([ids[groups == g].min() for g in groups])


def check(got, rows, missing=0.0):
    links, groups = plain_groups(rows)
    want = sorted(zip([r[0] for r in rows], links.tolist(), groups.tolist()))
    got = sorted(tuple(r)[:3] for r in got)
    assert [g[0] for g in got] == [w[0] for w in want]
    assert all(g[1] <= w[1] for g, w in zip(got, want))
    assert sum(g[1] for g in got) >= (1 - missing) * sum(w[1] for w in want)
    if not missing:
        assert got == want


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1", "odd"])
def test_whole_tables(spark, sf001, size):
    base = sf001.replace("sf0.01", size)
    rows = [(r.vec_id, r.embedding, r.label) for r in spark.read.parquet(f"{base}/embeddings.parquet").collect()]
    got = queries.group_near_vectors(spark, base).collect()
    check(got, rows)
    assert all(r.kept == (r.vec_id == r.component_id) for r in got)


def copies(pick, n, noise, width=32):
    middle = pick.normal(size=width)
    return middle / np.linalg.norm(middle) + noise * pick.normal(size=(n, width)) / width**0.5


def frame(spark, rows):
    return spark.createDataFrame([(i, [float(x) for x in v], label) for i, v, label in rows], "vec_id long, embedding array<double>, label int")


def test_large_groups_chains_and_pairs(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "HELD", 300)  # cells in several parts
    pick = np.random.default_rng(3)
    tight, loose = copies(pick, 2500, 0.1), copies(pick, 700, 0.25)
    turn = np.linspace(0, 2.5, 30)
    chain = np.zeros((30, 32))
    chain[:, 0], chain[:, 1] = np.cos(turn), np.sin(turn)
    others = pick.normal(size=(2000, 32))
    pairs = others[:400] + 0.3 * pick.normal(size=(400, 32))
    matrix = np.concatenate([tight, loose, chain, others, pairs])
    # A third label holds some of the same vectors, which must not be linked across.
    labels = np.concatenate([np.full(len(matrix) - 400, 1), np.where(np.arange(400) % 5, 1, 2)])
    ids = pick.permutation(len(matrix))
    rows = [(int(i), v.tolist(), int(label)) for i, v, label in zip(ids, matrix, labels)]
    check(near_vectors.group_near(frame(spark, rows)).collect(), rows, missing=0.001)


def test_odd_vectors(spark):
    near = [1.0, 0.1]
    rows = [(5, near, 1), (5, near, 1), (3, near, 2), (4, near, None), (6, None, 1), (7, [0.0, 0.0], 1), (8, [float("nan"), 1.0], 1), (9, [None, 1.0], 1), (2, [1e200, 1e199], 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = sorted(tuple(r) for r in near_vectors.group_near(table).collect())
    assert got == [(2, 2, 2), (3, 0, 3), (4, 0, 4), (5, 2, 2), (5, 2, 2), (6, 0, 6), (7, 0, 7), (8, 0, 8), (9, 0, 9)]
    assert near_vectors.group_near(table.limit(0)).count() == 0
    with pytest.raises(ValueError, match="components"):
        near_vectors.group_near(spark.createDataFrame([(1, [1.0], 1), (2, [1.0, 2.0], 1)], table.schema))
