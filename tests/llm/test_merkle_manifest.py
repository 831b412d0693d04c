"""The manifest's digests and proofs against a tree built in plain Python over made-up rows."""

import hashlib

import pytest
from pyspark.sql import functions as F

from wxspark.llm import merkle_manifest as mm


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(*values):
    return h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def climb(nodes):
    """The top digest, and the digests beside the way of each node."""
    paths, owners = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        above, held = [], []
        for at in range(0, len(nodes), 8):
            run = nodes[at : at + 8]
            for i, members in enumerate(owners[at : at + 8]):
                for m in members:
                    paths[m].append(("".join(run[:i]), "".join(run[i + 1 :])))
            above.append(h(*run))
            held.append([m for members in owners[at : at + 8] for m in members])
        nodes, owners = above, held
    return nodes[0], paths


def plain_manifest(rows):
    groups = {}
    for i, lang, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, leaf(*r))):
        groups.setdefault(lang, []).append((i, leaf(i, lang, text)))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    tops = {g: climb([d for _, d in groups[g]]) for g in names}
    root, last = climb([tops[g][0] for g in names])
    out = []
    for g, onward in zip(names, last):
        subroot, paths = tops[g]
        out += [(i, d, subroot, root, path + onward) for (i, d), path in zip(groups[g], paths)]
    return out


def spark_manifest(spark, rows):
    frame = spark.createDataFrame(rows, "doc_id long, lang string, text string").withColumn("leaf", F.lit("clash"))
    return mm.manifest(frame, mm.row_digest(F.col("doc_id"), F.col("lang"), F.col("text")))


def key(row):
    return tuple(str(x) for x in row)


CASES = {
    "one row": [(1, "en", "a")],
    "one row per group": [(i, f"l{i}", "a") for i in range(11)],
    "one group": [(i, "en", str(i)) for i in range(70)],
    "groups of many sizes": [(i * 7 % 1009, ["en", None, "", "é", "de"][min(4, i % 29)], f"Text {i}") for i in range(1009)] + [(5000, "solo", None)],
    "repeated and null ids": [(i % 5 or None, "en", "T" if i % 2 else None) for i in range(30)],
}


@pytest.mark.parametrize("name", CASES)
def test_same_tree_as_plain_python(spark, name):
    got = spark_manifest(spark, CASES[name]).collect()
    got = [(r.doc_id, r.leaf, r.subroot, r.root, [tuple(s) for s in r.path]) for r in got]
    assert sorted(got, key=key) == sorted(plain_manifest(CASES[name]), key=key)


def test_no_rows(spark):
    assert spark_manifest(spark, []).collect() == []


def test_a_changed_row_is_found_by_its_proof(spark):
    rows = spark.createDataFrame([(i, "en" if i % 3 else "de", f"Text {i}") for i in range(200)], "doc_id long, lang string, text string")
    copy = rows.withColumn("text", F.when(F.col("doc_id") == 42, "tampered").otherwise(F.col("text")))
    digest = mm.row_digest(F.col("doc_id"), F.col("lang"), F.col("text"))
    proofs = mm.manifest(rows, digest)
    checked = copy.select("doc_id", digest.alias("received")).join(proofs, "doc_id")
    wrong = checked.where(mm.folded_root("received") != F.col("root"))
    assert [r.doc_id for r in wrong.collect()] == [42]
    assert checked.select(mm.proof_digest()).distinct().count() == 200
