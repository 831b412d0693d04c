"""Toxicity on held-out documents, and on texts made up for the tests."""

import itertools

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from wxspark.llm import queries, toxicity


@pytest.fixture(scope="module")
def model():
    # Made-up insults with changing endings, among plain words.
    plain = "the cat sat on a mat while some rain fell over green hills and old towns near rivers".split()
    texts, labels = [], []
    for i in range(400):
        words = [plain[(i * 7 + k * 3) % len(plain)] for k in range(12)]
        if i % 4 == 0:
            words[i % 12] = "gromblik" + ["", "s", "er", "ing", "en"][i // 4 % 5]
        texts.append(" ".join(words))
        labels.append(int(i % 4 == 0))
    return toxicity.train(toxicity.distinct_words(pa.array(texts)), labels)


def test_insults_with_endings_gaps_and_inserted_characters(model):
    bad = ["you gromblik", "GROMBLIKISH", "a g.r.o.m.b.l.i.k here", "grom-blik", "gromxblik", "g r o m b l i k"]
    good = ["you cat", "grown black hills", "", "   ", None, "1 2 3", "日本語 のテキスト"]
    assert all(model.texts(pa.array(bad)) > 0.5) and all(model.texts(pa.array(good)) < 0.5)


def test_one_label_or_no_words():
    def train(texts, labels):
        return toxicity.train(toxicity.distinct_words(pa.array(texts)), labels)

    assert train(["a b", "c"], [0, 0]).texts(pa.array(["a"]))[0] < 0.5
    assert train(["a b", "c"], [1, 1]).texts(pa.array([None], pa.string()))[0] > 0.5
    assert train(["", " "], [0, 1]).texts(pa.array(["a"]))[0] == pytest.approx(0.5)


def test_kernel_counts_common_subsequences():
    words = ["grom", "gxrom", "mat", "tam", "a"]

    def counted(word):  # three characters in order, with up to one left out between two
        found = {}
        marked = "\n" + word
        for i, j, k in itertools.combinations(range(len(marked)), 3):
            if j - i <= 2 and k - j <= 2:
                part = marked[i] + marked[j] + marked[k]
                found.setdefault(part, []).append(toxicity.GAP_PRICE ** (k - i - 2))
        size = sum(x * x for parts in found.values() for x in parts) ** 0.5
        return {part: sum(parts) / size for part, parts in found.items()}

    rows = [counted(w) for w in words]
    direct = [[sum(a[p] * b.get(p, 0) for p in a) for b in rows] for a in rows]
    assert np.allclose(toxicity._kernel(words, words), direct, atol=1e-6)


def test_held_out_documents(spark, sf001):
    base = sf001.replace("sf0.01", "sf0.1")
    scored = queries.score_toxicity(spark, base)
    held = scored.where("held_out").join(spark.read.parquet(f"{base}/labels.parquet"), "doc_id")
    right, clean = held.agg(F.avg((F.col("predicted") == F.col("toxic")).cast("int")), F.avg(F.when(F.col("toxic") == 0, F.col("predicted")))).first()
    assert right > 0.95 and clean < 0.02
    assert scored.count() == spark.read.parquet(f"{base}/documents.parquet").count()


def test_rows_without_texts_or_labels(spark, model):
    rows = spark.createDataFrame([(1, None, 0.5), (1, None, 0.5), (2, "gromblik", 0.5)], "doc_id long, text string, toxicity double")
    assert sorted(r.toxicity > 0.5 for r in toxicity.score(rows, model).collect()) == [False, False, True]
    empty = toxicity.fit(rows, rows.limit(0).withColumn("toxic", F.lit(1)))
    assert all(r.toxicity < 0.5 for r in toxicity.score(rows, empty).collect())
