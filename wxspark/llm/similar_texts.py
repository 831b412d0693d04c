"""Texts with nearly the same word sequences: an exact Jaccard join by parity sketches.

A text is the set of its five-word shingles. Shingles are dealt into groups by
hash, and each group keeps the exclusive-or of its shingles' hashes. One
shingle more or less changes one group, so two sets that differ in D shingles
agree in all but D groups at most. Sets of a similarity of 0.8 differ in a
ninth of their joint size at most; with more groups in use than that, they
share at least one, and a join on the groups' values finds them. Groups are
cut to the size of the sets: one grouping for each doubling of size. Mostly
similar sets share several groups, so each set leaves out its most frequent
values, those of widely quoted passages, and still meets every similar set.

A sketch of 512 parity bits, of which each shingle turns one, then bounds the
difference of a pair from below, and the pairs left are compared in full.

Of the texts that share a group value, each is first compared with one only:
the one with the most common values, which stands in the middle of its near
copies and is similar to most of them. What that links is one component; a
second pass compares texts of different components alone, so no link between
components is missed and near copies aren't paired all with all. Values with
the same text in the middle are one group there, as near copies share many.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType
from pyspark.sql.window import Window

from wxspark.llm.arrow_text import text_blocks
from wxspark.llm.tables import checkpoint

WORDS = 5
BLOCK_BYTES = 2 << 20
#: Sets smaller than this use each shingle as a group of its own.
SMALL = 64
SKETCH_BITS = 512
#: A finer sketch sorts out most pairs just below the threshold before whole sets are moved.
FINE_BITS = 2048
#: Up to so many 8-byte ids are sent to every task.
IDS_SENT = 1_000_000

_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F], np.uint64)

_BASE = np.uint64(0x5851F42D4C957F2D)
_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
#: A byte's value in the polynomial, with capital ASCII letters as small ones; none is 0.
_LOWER = np.array([ord(chr(b).lower()) + 1 if b < 128 else b + 1 for b in range(256)], np.uint64)


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every word of the texts, A-Z as a-z, and where each text's words end.

    A word's hash is the part of a running polynomial over all bytes that lies
    within the word, brought back to the power 0, so no word is looked at by
    itself.
    """
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    whole = pa.LargeListArray.from_arrays(pa.array([0, len(texts)], pa.int64()), texts)
    joined = pc.binary_join(whole, pa.scalar("\n", pa.large_string()))
    data = np.frombuffer(joined[0].as_buffer(), np.uint8)
    text_ends = np.cumsum(pc.binary_length(texts).to_numpy() + 1) - 1
    edges = np.flatnonzero(np.diff(np.concatenate([[True], _SPACE[data], [True]]).astype(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    powers = np.cumprod(np.full(len(data) + 1, _BASE, np.uint64))
    running = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_LOWER[data] * powers[:-1], dtype=np.uint64)])
    back = np.cumprod(np.full(len(data) + 1, pow(int(_BASE), -1, 1 << 64), np.uint64))
    return _mix((running[ends] - running[starts]) * back[starts]), np.searchsorted(starts, text_ends)


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in ascending order."""
    values = np.sort(values)
    return values[np.diff(values, prepend=~values[:1]) != 0]


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """Each text's distinct shingle hashes, sorted; a text of fewer than five words has one, one without words none."""
    hashes, ends = word_hashes(texts)
    # A few zeros after the last word let every word start a shingle; those that leave their text are skipped below.
    padded = np.concatenate([hashes, np.zeros(WORDS, np.uint64)])
    shingles = _mix(sum(padded[i : i + len(hashes)] * _FACTORS[i] for i in range(WORDS)))
    start = 0
    for end in ends.tolist():
        if end - start >= WORDS:
            yield distinct(shingles[start : end - WORDS + 1])
        elif end > start:
            yield _mix(np.array([(hashes[start:end] * _FACTORS[: end - start]).sum() + np.uint64(end - start)], np.uint64))
        else:
            yield np.empty(0, np.uint64)
        start = end


def set_name(shingles: np.ndarray) -> int:
    """One number for a set; equal sets have equal ones."""
    return int((_mix(shingles ^ _FACTORS[0]).sum() + np.uint64(len(shingles))).astype(np.int64)) if len(shingles) else 0


def sketch(shingles: np.ndarray, bits: int = SKETCH_BITS) -> list[int]:
    """The parity bits: bit i tells whether an odd number of shingles falls on it."""
    odd = np.bincount((shingles & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64).tolist()


def _groupings(shingles: np.ndarray) -> Iterator[tuple[int, np.ndarray | None, int]]:
    """The set's groupings: size class, each shingle's group, and how many groups of a similar set can differ.

    Small sets have no groups, as each shingle is one of its own.
    """
    n = len(shingles)
    most = n * 5 // 4
    for scheme in {n.bit_length(), most.bit_length()} if n else ():
        if 1 << scheme <= SMALL:
            yield scheme, None, 0
        else:
            group = (shingles >> np.uint64(20)) & np.uint64((1 << scheme - 2) - 1)
            # A partner of this size class has up to so many shingles, which bounds the groups that can differ.
            yield scheme, group, (n + min(most, (1 << scheme) - 1)) // 9


def _marked(values: np.ndarray, scheme: int, single: bool) -> np.ndarray:
    """Values whose last two bits tell a set's groupings apart; 48 bits are enough and make smaller shuffles."""
    return values >> np.uint64(16) & ~np.uint64(3) | np.uint64(2 * (scheme & 1) + single)


def group_values(shingles: np.ndarray) -> np.ndarray:
    """The values of a set's groups: two sets of a similarity of 0.8 or more share one at least."""
    values = [np.empty(0, np.uint64)]
    for scheme, group, apart in _groupings(shingles):
        tag = np.uint64(scheme) << np.uint64(56)
        used = ()
        if group is not None:
            order = np.argsort(group.astype(np.min_scalar_type(1 << scheme - 2)), kind="stable")
            starts = np.flatnonzero(np.diff(group[order], prepend=~group[:1]))
            used = group[order[starts]]
            joint = np.bitwise_xor.reduceat(shingles[order], starts)
            values.append(_marked(_mix((joint ^ _mix(used + tag)) + tag), scheme, False))
        if len(used) <= apart:
            values.append(_marked(_mix(shingles + tag), scheme, True))
    return np.concatenate(values)


def spare_values(shingles: np.ndarray) -> list[int]:
    """For each ending of a value, how many of the set's values can go unseen.

    A similar set shares so many values and one more. Leaving out the most
    frequent ones on both sides thus keeps the rarest value they share.
    """
    spare = [0] * 4
    for scheme, group, apart in _groupings(shingles):
        used = 0 if group is None else np.count_nonzero(np.bincount(group.astype(np.int64)))
        spare[2 * (scheme & 1)] = max(0, int(used) - apart - 1)
        spare[2 * (scheme & 1) + 1] = (4 * len(shingles) + 4) // 5 - 1
    return spare


def _describe(batches: Iterable[pa.RecordBatch], id_col: str, text_col: str) -> Iterator[pa.RecordBatch]:
    for block in text_blocks(batches, text_col, BLOCK_BYTES):
        sets = list(shingle_sets(block[text_col]))
        yield pa.RecordBatch.from_arrays(
            [
                block[id_col],
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([set_name(s) for s in sets], pa.int64()),
                pa.array([sketch(s) for s in sets], pa.list_(pa.int64())),
                pa.array([spare_values(s) for s in sets], pa.list_(pa.int64())),
            ],
            [id_col, "n", "node", "bits", "spare"],
        )


def _group_rows(batches: Iterable[pa.RecordBatch], text_col: str) -> Iterator[pa.RecordBatch]:
    seen: set[int] = set()  # copies within a task need no second turn
    for block in text_blocks(batches, text_col, BLOCK_BYTES):
        keys, nodes = [], []
        for shingles in shingle_sets(block[text_col]):
            node = set_name(shingles)
            if len(shingles) and node not in seen:
                seen.add(node)
                keys.append(group_values(shingles))
                nodes.append(np.full(len(keys[-1]), node))
        if keys:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys).view(np.int64)), pa.array(np.concatenate(nodes))], ["key", "node"])


def _fine_rows(batches: Iterable[pa.RecordBatch], text_col: str) -> Iterator[pa.RecordBatch]:
    for block in text_blocks(batches, text_col, BLOCK_BYTES):
        sets = list(shingle_sets(block[text_col]))
        columns = [[set_name(s) for s in sets], [len(s) for s in sets], [sketch(s, FINE_BITS) for s in sets]]
        kinds = [pa.int64(), pa.int64(), pa.list_(pa.int64())]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["node", "n", "bits"])


def _set_rows(batches: Iterable[pa.RecordBatch], text_col: str) -> Iterator[pa.RecordBatch]:
    for block in text_blocks(batches, text_col, BLOCK_BYTES):
        sets = list(shingle_sets(block[text_col]))
        columns = [pa.array([set_name(s) for s in sets], pa.int64()), pa.array([s.tobytes() for s in sets], pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, ["node", "shingles"])


def _compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        linked = []
        for x, y in zip(batch["a_set"], batch["b_set"]):
            a, b = (np.frombuffer(s.as_buffer(), np.uint64) for s in (x, y))
            both = len(np.intersect1d(a, b, assume_unique=True))
            linked.append(100 * both >= 80 * (len(a) + len(b) - both))
        yield pa.RecordBatch.from_arrays([batch["a"], batch["b"]], ["a", "b"]).filter(pa.array(linked, pa.bool_()))


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest member) of every node of ``edges`` (``a``, ``b``).

    Nodes take the smallest label around them, then the label of that label,
    until nothing changes; the rounds grow with the logarithm of a chain.
    """
    both = checkpoint(edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "links")
    labels = both.groupBy("a").agg(F.least("a", F.min("b")).alias("component")).withColumnRenamed("a", "node")
    while True:
        labels = checkpoint(labels, "components")
        around = both.join(labels, both["b"] == labels["node"]).groupBy("a").agg(F.min("component").alias("near"))
        nearer = labels.join(around, labels["node"] == around["a"]).select("node", "component", F.least("component", "near").alias("new"))
        jumps = labels.select(F.col("node").alias("root"), F.col("component").alias("above"))
        moved = checkpoint(nearer.join(jumps, nearer["new"] == jumps["root"]).select("node", "component", F.least("new", "above").alias("new")), "components")
        if moved.where("new != component").isEmpty():
            return labels
        labels = moved.select("node", F.col("new").alias("component"))


def _described(rows: DataFrame, info: DataFrame, side: str) -> DataFrame:
    """``rows`` with the size and sketch of the set in column ``side``."""
    return rows.join(info.select(F.col("node").alias(side), F.col("n").alias(f"{side}_n"), F.col("bits").alias(f"{side}_bits")), side)


def _may_be_similar() -> Column:
    """Whether the sizes and sketches of the sets ``a`` and ``b`` allow the similarity."""
    apart = F.expr("aggregate(zip_with(a_bits, b_bits, (x, y) -> bit_count(x ^ y)), 0, (s, x) -> s + x)")
    return (4 * F.greatest("a_n", "b_n") <= 5 * F.least("a_n", "b_n")) & (9 * apart <= F.col("a_n") + F.col("b_n"))


def _texts_of(pairs: DataFrame, docs: DataFrame, info: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The text of one document for each set in ``pairs``."""
    asked = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    ids = checkpoint(info.join(asked, "node").select(F.col("doc").alias("_s_id")), "pair-texts")
    if ids.count() <= IDS_SENT:
        ids = F.broadcast(ids)
    return docs.select(id_col, text_col).join(ids, docs[id_col].eqNullSafe(F.col("_s_id")), "left_semi").select(text_col)


def _verified(pairs: DataFrame, docs: DataFrame, info: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The pairs that are similar indeed, from whole texts; a finer sketch first saves moving most sets."""
    pairs = checkpoint(pairs, "pairs")
    fine = _texts_of(pairs, docs, info, id_col, text_col).mapInArrow(lambda it: _fine_rows(it, text_col), "node long, n long, bits array<bigint>")
    fine = checkpoint(fine.dropDuplicates(["node"]), "fine-sketches")
    near = checkpoint(_described(_described(pairs, fine, "a"), fine, "b").where(_may_be_similar()).select("a", "b"), "near-pairs")
    sets = _texts_of(near, docs, info, id_col, text_col).mapInArrow(lambda it: _set_rows(it, text_col), "node long, shingles binary")
    sets = sets.dropDuplicates(["node"])
    for side in ("a", "b"):
        near = near.join(sets.select(F.col("node").alias(side), F.col("shingles").alias(f"{side}_set")), side)
    return near.mapInArrow(_compare, "a long, b long")


def group_similar(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``n_shingles`` and ``component_id`` of every row of ``docs``.

    Rows are linked when their shingle sets have a Jaccard similarity of 0.8 or
    more; ``component_id`` is the smallest id that links reach. Null and empty
    texts have no shingles and are linked with nothing; rows with a null id
    take part, but name no component unless all its ids are null.
    """
    slim = docs.select(id_col, text_col)
    kind = slim.schema[id_col]
    described = StructType([kind]).add("n", "long").add("node", "long").add("bits", ArrayType(LongType())).add("spare", ArrayType(LongType()))
    rows = checkpoint(slim.mapInArrow(lambda it: _describe(it, id_col, text_col), described), "shingled")
    same = [F.first(c).alias(c) for c in ("n", "bits", "spare")]
    info = checkpoint(rows.where("n > 0").groupBy("node").agg(*same, F.min(id_col).alias("doc")), "sets")

    keys = slim.mapInArrow(lambda it: _group_rows(it, text_col), StructType([StructField("key", LongType()), StructField("node", LongType())]))
    group = Window.partitionBy("key")
    ends = [F.min("node").over(group).alias("first"), F.max("node").over(group).alias("last")]
    shared = keys.select("key", "node", *ends, F.count("*").over(group).alias("crowd")).where("first != last").select("key", "node", "crowd").distinct()
    # Passages that many texts quote make values that many share; each text leaves out as many of these as it can spare.
    frequent = Window.partitionBy("node", F.col("key").bitwiseAND(3)).orderBy(F.desc("crowd"), "key")
    ranked = shared.join(info.select("node", "spare"), "node").withColumn("place", F.row_number().over(frequent))
    ranked = ranked.withColumn("common", F.sum("crowd").over(Window.partitionBy("node", F.col("key").bitwiseAND(3))))
    middle = F.max(F.struct("common", "node")).over(group)["node"].alias("middle")
    shared = ranked.where("place > spare[cast(key & 3 as int)]").select("node", middle).where("node != middle")
    shared = checkpoint(shared.distinct(), "shared-groups")

    # First every text with the middle of each group, then texts of different components.
    stars = shared.select(F.col("middle").alias("a"), F.col("node").alias("b"))
    stars = checkpoint(_described(_described(stars, info, "a"), info, "b").where(_may_be_similar()).select("a", "b"), "stars")
    links = checkpoint(_verified(stars, slim, info, id_col, text_col), "links")
    parts = components(links)
    heads = parts.select(F.col("node").alias("middle"), F.col("component").alias("head"))
    placed = shared.join(parts, "node", "left").join(heads, "middle", "left")
    placed = placed.select("middle", "node", F.coalesce("component", "node").alias("component"), F.coalesce("head", "middle").alias("head"))
    placed = checkpoint(placed, "placed-groups")
    apart = _described(placed.where("component != head").select("middle", F.col("node").alias("a"), F.col("component").alias("a_part")), info, "a")
    # The sketches go along, as passages that many texts quote make many pairs that are unlike otherwise.
    others = placed.join(apart.select("middle").distinct(), "middle", "left_semi")
    others = others.select("middle", F.col("node").alias("b"), F.col("component").alias("b_part"), (F.col("component") == F.col("head")).alias("in_head"))
    others = _described(others, info, "b")
    crossing = (
        apart.join(others, "middle")
        .where((F.col("a_part") != F.col("b_part")) & (F.col("in_head") | (F.col("a") < F.col("b"))) & _may_be_similar())
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
    )
    fresh = crossing.join(stars.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")), ["a", "b"], "left_anti")
    more = checkpoint(_verified(fresh, slim, info, id_col, text_col), "links")
    if not more.isEmpty():
        parts = components(links.unionByName(more))

    named = info.join(parts, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = named.groupBy("component").agg(F.min("doc").alias("component_id"))
    names = named.join(least, "component").select("node", "component_id")
    return rows.join(names, "node", "left").select(
        id_col, F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col(id_col)).alias("component_id")
    )


def keep_first(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the rows whose text is similar to one of a smaller id; rows with a null id stay."""
    others = checkpoint(
        group_similar(docs, id_col, text_col).where(F.col(id_col) != F.col("component_id")).select(F.col(id_col).alias("_s_id")).distinct(), "similar"
    )
    if others.count() <= IDS_SENT:
        others = F.broadcast(others)
    return docs.join(others, docs[id_col] == others["_s_id"], "left_anti")
