"""Similar texts against a comparison of all pairs, over texts made up for the tests."""

import random
import re

import numpy as np
import pytest

from wxspark.llm import similar_texts
from wxspark.llm.similar_texts import components, group_similar, group_values


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(words) < 5:
        return {tuple(words)} if words else set()
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def brute(rows):
    """n_shingles and component of each id by comparing all pairs."""
    sets = {i: shingles(t) for i, t in rows}
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    ids = sorted(sets)
    for x, a in enumerate(ids):
        for b in ids[x + 1 :]:
            if sets[a] and sets[b] and 5 * min(len(sets[a]), len(sets[b])) >= 4 * max(len(sets[a]), len(sets[b])):
                both = len(sets[a] & sets[b])
                if 100 * both >= 80 * (len(sets[a]) + len(sets[b]) - both):
                    lo, hi = sorted((root(a), root(b)))
                    parent[hi] = lo
    return {i: (len(sets[i]), root(i)) for i in ids}


def edited(pick, words, times):
    words = list(words)
    for _ in range(times):
        words[pick.randrange(len(words))] = f"new{pick.randrange(10**6)}"
    return words


@pytest.fixture(scope="module")
def texts():
    pick = random.Random(3)
    rows = [None, "", " \n ", "one", "One", "one two three four", "ONE two  three\nfour", "one two three four five", "É a b c d", "é a b c d", "a\x00b c"]
    passage = [f"p{i}" for i in range(60)]
    for size in [8, 12, 25, 50, 63, 64, 70, 100, 130, 260, 500, 1100]:
        base = [f"w{pick.randrange(5000)}" for _ in range(size)]
        # Families whose members lie just above and below the threshold, in chains too.
        for times in range(0, max(2, size // 30) + 1):
            rows.append(" ".join(edited(pick, base, times)))
            rows.append(" ".join(base[: len(base) - times * 3 or None]))
        chain = base
        for _ in range(4):
            chain = edited(pick, chain, max(1, size // 60))
            rows.append("\t".join(chain).upper())
        rows.append(" ".join(passage + base[: size // 3]))
    rows += [rows[20]] * 5
    order = list(range(len(rows)))
    pick.shuffle(order)
    return [(i * 3, rows[k]) for i, k in enumerate(order)]


def test_all_links_are_found(spark, texts):
    frame = spark.createDataFrame([(*r, 1, "x") for r in texts], "doc_id long, text string, node int, component_id string").repartition(7)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in group_similar(frame).collect()}
    assert got == brute(texts)


def test_near_copies_are_not_paired_all_with_all(spark, monkeypatch):
    """Copies of a made-up text, each with its own changes, so that many copies are unlike each other."""
    pick = random.Random(5)
    base = [f"w{i}" for i in range(150)]
    rows = [(i, " ".join(edited(pick, base, i % 4))) for i in range(400)]
    compared = []

    def counted(df, name="stage"):
        table = checkpoint(df, name)
        if name == "pairs":
            compared.append(table.count())
        return table

    checkpoint = similar_texts.checkpoint
    monkeypatch.setattr(similar_texts, "checkpoint", counted)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in group_similar(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == brute(rows)
    assert sum(compared) < 5 * len(rows)


def test_corpus_documents(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in group_similar(docs).collect()}
    assert got == brute([(r.doc_id, r.text) for r in docs.collect()])


def test_similar_sets_always_share_a_group():
    pick = np.random.default_rng(1)
    for _ in range(3000):
        n = int(pick.integers(1, 900))
        pool = pick.integers(0, 2**63, 2 * n + 2).astype(np.uint64)
        both = int(np.ceil(0.8 * n)) if n > 1 else 1
        # The most that two sets may differ: all in one, or spread over both.
        spare = int((both / 0.8) - both)
        cut = int(pick.integers(0, spare + 1))
        a, b = np.sort(pool[: both + cut]), np.sort(np.concatenate([pool[:both], pool[both + cut : both + spare]]))
        assert set(group_values(a).tolist()) & set(group_values(b).tolist()), (len(a), len(b), both)


def test_components_of_chains_and_loops(spark):
    edges = [(i + 1, i) for i in range(40)] + [(100, 101), (101, 102), (102, 100), (7, 7)]
    got = {r.node: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(41)}, 100: 100, 101: 100, 102: 100}


def test_repeated_rows_null_ids_and_empty_table(spark):
    text = "a b c d e f g"
    frame = spark.createDataFrame([(None, text), (4, text), (4, text), (None, "x"), (9, None)], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.n_shingles, r.component_id or 0) for r in group_similar(frame).collect())
    assert got == [(0, 1, 0), (0, 3, 4), (4, 3, 4), (4, 3, 4), (9, 0, 9)]
    assert group_similar(frame.limit(0)).count() == 0
