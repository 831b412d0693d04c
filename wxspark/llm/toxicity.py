"""Toxicity by a subsequence string kernel and a support vector machine.

Two words are alike as far as they share subsequences of letters, with gaps
allowed at a price, so that an insult with other endings, left-out or inserted
characters stays near the plain one. A linear machine works on Nyström
features: kernel values with landmark words. Labels belong to whole texts, so
training picks each text's most telling word anew as the machine improves, and
a text scores as its worst word.

The kernel's feature map is explicit, so the trained machine becomes one
weight for each subsequence, and scoring a word is a sum.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from wxspark.llm.arrow_text import text_blocks
from wxspark.llm.tables import checkpoint

#: Labelled rows of each class that the machine is fitted on, at most.
SAMPLED = 1_000
#: Landmark words of each class.
LANDMARKS = 128
ROUNDS = 6
#: Subsequences have three characters, with up to one left out between two, at this price each.
GAP_PRICE = 0.5
FEATURES = 1 << 16
#: So many single letters in a row are read as a spelled-out word.
SPELLED = 4
BLOCK_BYTES = 1 << 20


def subsequences(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature numbers, weights and word numbers of all subsequences; the start of a word counts as a character.

    Characters other than letters are left out first. Weights are scaled so
    that the squares of a word's weights add up to 1.
    """
    letters = np.frombuffer(("\n" + "\n".join(words)).encode("utf-32-le"), np.uint32) if words else np.empty(0, np.uint32)
    letters = letters[(letters == 10) | ((letters >= 97) & (letters <= 122)) | (letters >= 0xAA)].astype(np.int64)
    word = np.cumsum(letters == 10) - 1
    numbers, weights, owners = [], [], []
    for first in (1, 2):
        for second in (1, 2):
            last = len(letters) - first - second
            if last <= 0:
                continue
            inside = np.flatnonzero(word[:last] == word[first + second :])
            a, b, c = letters[inside], letters[inside + first], letters[inside + first + second]
            numbers.append((((a * 1_000_003 + b) * 998_244_353 + c * 7_919) % 2_147_483_647 % FEATURES).astype(np.int32))
            weights.append(np.full(len(inside), GAP_PRICE ** (first + second - 2), np.float32))
            owners.append(word[inside].astype(np.int32))
    if not numbers:
        return np.empty(0, np.int64), np.empty(0), np.empty(0, np.int64)
    number, weight, owner = map(np.concatenate, (numbers, weights, owners))
    size = np.sqrt(np.bincount(owner, weight**2, minlength=len(words)))
    return number, weight / size.astype(np.float32)[owner], owner


def words_of(texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Distinct lower-case words of the texts, and a pair of text and word number for each word in them."""
    lists = pc.ascii_split_whitespace(pc.utf8_lower(pc.fill_null(texts, "")))
    flat = lists.flatten()
    owner = np.repeat(np.arange(len(texts)), pc.list_value_length(lists).to_numpy())
    coded = flat.dictionary_encode()
    distinct, codes = coded.dictionary.to_pylist(), coded.indices.to_numpy().astype(np.int64)
    single = np.concatenate([[False], pc.equal(pc.utf8_length(flat), 1).to_numpy(zero_copy_only=False), [False]])
    steps = np.diff(single.astype(np.int8))
    extra = [
        (owner[a], "".join(distinct[c] for c in codes[a:b]))
        for a, b in zip(np.flatnonzero(steps == 1), np.flatnonzero(steps == -1))
        if b - a >= SPELLED and owner[a] == owner[b - 1]
    ]
    owner = np.concatenate([owner, np.array([o for o, _ in extra], np.int64)])
    codes = np.concatenate([codes, len(distinct) + np.arange(len(extra))])
    return distinct + [w for _, w in extra], owner, codes


def distinct_words(texts: pa.Array) -> pa.ListArray:
    """Each text's words, every one once."""
    words, owner, codes = words_of(texts)
    owner, codes = np.divmod(np.unique(owner * len(words) + codes), max(len(words), 1))
    ends = np.searchsorted(owner, np.arange(len(texts)), side="right")
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), pa.array(words, pa.string()).take(pa.array(codes)))


@dataclass
class Model:
    """Weights of the subsequences, and the logistic curve from a text's worst word to a score."""

    weights: np.ndarray
    slope: float
    offset: float

    def words(self, words: list[str]) -> np.ndarray:
        number, weight, owner = subsequences(words)
        return np.bincount(owner, self.weights[number] * weight, minlength=len(words))

    def texts(self, texts: pa.Array) -> np.ndarray:
        words, owner, codes = words_of(texts)
        worst = np.zeros(len(texts))  # a text without words is like one with an unknown word
        np.maximum.at(worst, owner, self.words(words)[codes])
        return 1 / (1 + np.exp(-np.clip(self.slope * worst + self.offset, -500, 500)))


def _support_vectors(features: np.ndarray, labels: np.ndarray, price: float = 1.0) -> np.ndarray:
    """Weights of a linear machine with squared hinge loss, by Newton steps over the rows within the margin."""
    weights = np.zeros(features.shape[1])
    for _ in range(30):
        near = labels * (features @ weights) < 1
        rows = features[near]
        new = np.linalg.solve(rows.T @ rows + np.eye(features.shape[1]) / price, rows.T @ labels[near])
        if np.allclose(new, weights, atol=1e-8):
            break
        weights = new
    return weights


def _logistic(values: np.ndarray, labels: np.ndarray, counts: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the likeliest logistic curve, with a light pull to 0."""
    x = np.stack([values, np.ones(len(values))], axis=1)
    w = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -500, 500)))
        curve = (x * (counts * np.maximum(p * (1 - p), 1e-9))[:, None]).T @ x + 1e-2 * np.eye(2)
        step = np.linalg.solve(curve, x.T @ (counts * (labels - p)) - 1e-2 * w)
        w = w + step * min(1.0, 5 / (np.abs(step).max() + 1e-9))
    return float(w[0]), float(w[1])


def train(texts: pa.ListArray, labels: np.ndarray, shares: tuple[float, float] = (0.5, 0.5)) -> Model:
    """Fit the machine on the distinct words of texts labelled 1 (toxic) or 0.

    ``shares`` of the two labels at large set the level of scores. With rows
    of one label only, every text scores by that label.
    """
    labels = np.asarray(labels, np.int64)
    coded = texts.flatten().dictionary_encode()
    words, codes = coded.dictionary.to_pylist(), coded.indices.to_numpy().astype(np.int64)
    if len(set(labels.tolist())) < 2:
        return Model(np.zeros(FEATURES, np.float32), 0.0, 3.0 if labels.any() else -3.0)
    owner = np.repeat(np.arange(len(texts)), pc.list_value_length(texts).to_numpy())
    starts = np.flatnonzero(np.diff(owner, prepend=-1))
    lasts = np.append(starts[1:], len(codes)) - 1
    toxic = labels[owner[starts]] == 1
    number, weight, at = subsequences(words)
    # First guess: words that stand in toxic texts more often than in others.
    bad = np.bincount(codes, labels[owner] / labels.mean(), minlength=len(words))
    good = np.bincount(codes, (1 - labels[owner]) / (1 - labels.mean()), minlength=len(words))
    value = (bad - good) / np.sqrt(bad + good + 1)
    harmless: dict[int, int] = {}
    for _ in range(ROUNDS):
        telling = codes[np.lexsort((value[codes], owner))[lasts]]
        found, times = np.unique(telling[toxic], return_counts=True)
        for word in telling[~toxic].tolist():  # kept from round to round
            harmless[word] = harmless.get(word, 0) + 1
        known = np.array(sorted(harmless, key=lambda w: (-harmless[w], w)))
        marks = [words[i] for i in [*found[np.argsort(-times, kind="stable")][:LANDMARKS], *known[:LANDMARKS]]]
        roots, axes = np.linalg.eigh(_kernel(marks, marks))
        whiten = axes / np.sqrt(np.maximum(roots, 1e-6))
        disguised = [_with_extra_letter(words[i]) for i in telling[toxic]]
        examples = [*[words[i] for i in telling[toxic]], *disguised, *[words[i] for i in known]]
        features = np.column_stack([_kernel(examples, marks) @ whiten, np.ones(len(examples))])
        machine = _support_vectors(features, np.repeat([1.0, -1.0], [2 * toxic.sum(), len(known)]))
        mark_number, mark_weight, mark = subsequences(marks)
        weights = np.bincount(mark_number, mark_weight * (whiten @ machine[:-1])[mark], minlength=FEATURES).astype(np.float32)
        value = np.bincount(at, weights[number] * weight, minlength=len(words))
    worst = np.zeros(len(texts))
    np.maximum.at(worst, owner, value[codes])
    counts = np.where(labels == 1, shares[1] / labels.mean(), shares[0] / (1 - labels.mean()))
    return Model(weights, *_logistic(worst, labels, counts))


def _with_extra_letter(word: str) -> str:
    """A disguise to learn from: the word with a letter put into its middle, always the same one."""
    middle = len(word) // 2
    return word[:middle] + "xkjwzhvq"[sum(map(ord, word)) % 8] + word[middle:]


def _kernel(words: list[str], marks: list[str]) -> np.ndarray:
    """Kernel values of words with landmarks."""
    number, weight, owner = subsequences(words)
    mark_number, mark_weight, mark = subsequences(marks)
    values = np.empty((len(words), len(marks)))
    for i in range(len(marks)):
        row = np.bincount(mark_number[mark == i], mark_weight[mark == i], minlength=FEATURES)
        values[:, i] = np.bincount(owner, row[number] * weight, minlength=len(words))
    return values


def _labelled_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_blocks(batches, "text", BLOCK_BYTES):
        yield pa.RecordBatch.from_arrays([distinct_words(batch["text"]), batch["label"]], ["words", "label"])


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", sampled: int = SAMPLED) -> Model:
    """Fit on up to ``sampled`` random documents of each label (0 and 1) that ``labels`` gives by ``id_col``.

    Rows without such a label are left out. The documents are picked by id, so
    that no text is shuffled, and only their distinct words are gathered.
    Without any labelled document, all texts score alike and near 0.
    """
    known = labels.select(id_col, F.col(label_col).cast("int").alias("label")).where("label in (0, 1)")
    known = checkpoint(known.join(docs.select(id_col), id_col, "left_semi"), "labelled")
    counts = {r["label"]: r["n"] for r in known.groupBy("label").agg(F.count("*").alias("n")).collect()}
    if not counts:
        return Model(np.zeros(FEATURES, np.float32), 0.0, -3.0)
    total = sum(counts.values())
    parts = []
    for label in sorted(counts):
        picked = known.where(F.col("label") == label).orderBy(F.xxhash64(id_col), id_col).limit(sampled)
        texts = docs.select(id_col, F.coalesce(F.col(text_col), F.lit("")).alias("text")).join(F.broadcast(picked), id_col)
        parts.append(texts.select("text", "label").mapInArrow(_labelled_words, "words array<string>, label int").toArrow())
    sample = pa.concat_tables(parts).combine_chunks()
    return train(sample["words"].combine_chunks(), sample["label"].to_numpy(), (counts.get(0, 0) / total, counts.get(1, 0) / total))


def score(docs: DataFrame, model: Model, text_col: str = "text", score_col: str = "toxicity") -> DataFrame:
    """``docs`` with ``score_col``, from 0 to 1; a null or empty text scores like one with unknown words only.

    Repeated rows stay repeated; a column of that name is replaced.
    """
    kept = [f for f in docs.schema if f.name != score_col]

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches, text_col, BLOCK_BYTES):
            scores = pa.array(model.texts(batch[text_col]), pa.float64())
            yield pa.RecordBatch.from_arrays([*[batch[f.name] for f in kept], scores], [*[f.name for f in kept], score_col])

    return docs.mapInArrow(add, StructType([*kept, StructField(score_col, DoubleType())]))
