"""Periodic runs against a search of every start and period, over words made up for the test."""

import random

import pytest

from wxspark.llm import periodic_runs


def plain_runs(words):
    """Every maximal run, from comparing all words with the ones a period before."""
    n, found = len(words), {}
    for q in range(1, n // 4 + 1):
        at = 0
        while at + q < n:
            end = at
            while end + q < n and words[end] == words[end + q]:
                end += 1
            if end + q - at >= max(6, 4 * q):
                found.setdefault((at, end + q), q)  # the smallest period comes first
            at = end + 1
    return sorted((start, end - start, q) for (start, end), q in found.items())


def plain_collapse(words, runs):
    gone = {i for start, length, q in runs for i in range(start + q, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def made_up_texts(seed):
    """Random words with nested, adjacent and overlapping repeats."""
    pick = random.Random(seed)
    for _ in range(400):
        words = []
        for _ in range(pick.randint(0, 6)):
            part = [pick.choice("abcd"[: pick.randint(1, 4)]) for _ in range(pick.randint(1, 12))]
            words += (part * pick.randint(1, 7))[: pick.randint(1, 90)]
        yield pick.choice([" ", "\n", "\t \x0b"]).join(words)


@pytest.mark.parametrize("seed", [1, 2])
def test_same_runs_as_a_plain_search(spark, seed):
    texts = dict(enumerate(made_up_texts(seed)))
    frame = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = periodic_runs.find_runs(frame).collect()
    assert len(got) == len(texts)
    assert sum(len(r.runs) for r in got) > 300
    for row in got:
        words = texts[row.doc_id].split()
        want = plain_runs(words)
        assert [tuple(r) for r in row.runs] == want, texts[row.doc_id]
        assert row.collapsed == plain_collapse(words, want)


def test_odd_texts(spark):
    rows = [
        (1, None, "x"),
        (2, "", "x"),
        (3, " \n ", "x"),
        (4, "no break é a b", "x"),  # white space outside ASCII belongs to words
        (4, "no break é a b", "x"),
        (None, "go go go go go go", "x"),
        (5, "word " * 300_000, "x"),
        (6, "go go go go go", "x"),
    ]
    frame = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    got = sorted((r.doc_id or 0, [tuple(x) for x in r.runs], r.collapsed) for r in periodic_runs.find_runs(frame).collect())
    assert got == [
        (0, [(0, 6, 1)], "go"),
        (1, [], ""),
        (2, [], ""),
        (3, [], ""),
        (4, [], "no break é a b"),
        (4, [], "no break é a b"),
        (5, [(0, 300_000, 1)], "word"),
        (6, [], "go go go go go"),
    ]
    assert periodic_runs.find_runs(frame.limit(0)).count() == 0
