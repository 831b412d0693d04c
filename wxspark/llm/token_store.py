"""A compact store of token ids: fixed-width bit packing in blocks.

Each id takes as many bits as the vocabulary needs. A file row is a block of
whole documents: the packed words, the ends of its documents, and how many ids
stand before it, so that numpy unpacks a block, or a part of it, at once, and
a reader of a few documents reads only their blocks.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer

from wxspark.llm.arrow_text import binary_rows, encode_each, gather, plain, text_blocks

BLOCK_BYTES = 4 << 20
#: Ids per group: with 64 of them, a group is as many 64-bit words as an id has bits.
GROUP = 64
#: Pieces whose ids a worker keeps, under 100 MB.
REMEMBERED = 500_000


def pack(ids: np.ndarray, width: int) -> np.ndarray:
    """``ids`` in ``width`` bits each, lowest bits first, as 64-bit words; the last group is filled with zeros."""
    groups = np.zeros((-(-len(ids) // GROUP), GROUP), np.uint64)
    groups.ravel()[: len(ids)] = ids
    words = np.zeros((len(groups), width), np.uint64)
    for i in range(GROUP):
        word, shift = divmod(i * width, 64)
        words[:, word] |= groups[:, i] << np.uint64(shift)
        if shift + width > 64:
            words[:, word + 1] |= groups[:, i] >> np.uint64(64 - shift)
    return words.ravel()


def unpack(words: np.ndarray, width: int, start: int, end: int) -> np.ndarray:
    """The packed ids from ``start`` to ``end``, reading only their groups."""
    first = start // GROUP
    part = words.reshape(-1, width)[first : -(-end // GROUP)]
    ids = np.empty((len(part), GROUP), np.uint32)
    mask = np.uint64((1 << width) - 1)
    for i in range(GROUP):
        word, shift = divmod(i * width, 64)
        value = part[:, word] >> np.uint64(shift)
        if shift + width > 64:
            value = value | part[:, word + 1] << np.uint64(64 - shift)
        ids[:, i] = value & mask
    return ids.ravel()[start - first * GROUP : end - first * GROUP]


#: White space before a space before white space: only there does a cut before the space change the tokens.
_LONG_GAP = r"[\s\x0b\x1c-\x1f\x{85}\pZ] (?:[\s\x0b\x1c-\x1f\x{85}\pZ]|$)"


#: A space and a Latin or Cyrillic word, and what follows from a punctuation mark or line break on: tokens end between them.
_WORD = re.compile(r"( [A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f\u0400-\u0481]+)([!-/:-@\n].*)?", re.DOTALL)
#: Words that are encoded as one text.
WORDS_JOINED = 1000


class PieceEncoder:
    """Encodes pieces of text, each once for as long as it is remembered."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self.known: dict[str, bytes] = {}
        vocabulary = tokenizer.get_vocab(with_added_tokens=True)
        self.spaced = np.zeros(max(vocabulary.values()) + 1, bool)
        self.spaced[[i for token, i in vocabulary.items() if token.startswith("Ġ")]] = True

    def _encode_words(self, words: list[str]) -> Iterator[bytes]:
        """The ids of words with a space before each; in a joined text, a word starts at each token with a space."""
        for start in range(0, len(words), WORDS_JOINED):
            (encoding,) = self.tokenizer.encode_batch_fast(["".join(words[start : start + WORDS_JOINED])], add_special_tokens=False)
            ids = np.array(encoding.ids, np.uint32)
            edges = 4 * np.append(np.flatnonzero(self.spaced[ids]), len(ids))
            data = ids.tobytes()
            yield from (data[a:b] for a, b in pairwise(edges.tolist()))

    def encode(self, pieces: list[str]) -> list[bytes]:
        """The ids of distinct pieces, as raw 32-bit integers."""
        new = [x for x in pieces if x not in self.known]
        if len(self.known) + len(new) > REMEMBERED:
            self.known = {x: self.known[x] for x in pieces if x in self.known}
        cut = [_WORD.fullmatch(x) for x in new]
        words = dict.fromkeys(m[1] for m in cut if m)
        others = dict.fromkeys((m[2] if m else x) for x, m in zip(new, cut) if not m or m[2])
        words, others = ([x for x in part if x not in self.known] for part in (words, others))
        self.known.update(zip(words, self._encode_words(words), strict=True))
        self.known.update(zip(others, encode_each(self.tokenizer, others, np.dtype(np.uint32)), strict=True))
        self.known.update((m[0], self.known[m[1]] + self.known[m[2]]) for m in cut if m and m[2])
        return [self.known[x] for x in pieces]


@lru_cache(maxsize=1)
def worker_encoder(tokenizer_json: str) -> PieceEncoder:
    """The encoder of this worker process; its later tasks meet most pieces again."""
    return PieceEncoder(Tokenizer.from_str(tokenizer_json))


def encode_texts(texts: pa.Array, encoder: PieceEncoder, special: list[str], end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts end to end, each with ``end_id`` after it, and the texts' ends.

    Byte-level tokenizers start a token at every space that follows another
    character, so texts are cut there and equal pieces are encoded once. Texts
    with long gaps or special tokens are encoded whole.
    """
    whole = pc.match_substring_regex(texts, _LONG_GAP)
    for token in special:
        whole = pc.or_(whole, pc.match_substring(texts, token))
    cut = pc.split_pattern(pc.if_else(whole, "", texts), " ")
    lengths = pc.list_value_length(cut).to_numpy()
    starts = np.cumsum(lengths, dtype=np.int64) - lengths
    pieces = cut.flatten().dictionary_encode()
    codes = pieces.indices.to_numpy().astype(np.int64)
    # The first piece of a text has no space before it; texts encoded whole have one piece.
    first = pc.if_else(whole, texts, pieces.dictionary.take(pa.array(codes[starts])))
    codes[starts] = len(pieces.dictionary) + np.arange(len(texts))
    encoded = encoder.encode([" " + x for x in pieces.dictionary.to_pylist()])
    encoded += encode_each(encoder.tokenizer, first.to_pylist(), np.dtype(np.uint32))
    encoded.append(np.uint32(end_id).tobytes())
    codes = np.insert(codes, starts + lengths, len(encoded) - 1)
    offsets = np.concatenate([[0], np.cumsum(np.fromiter(map(len, encoded), np.int64, len(encoded)) // 4)])
    values = np.frombuffer(b"".join(encoded), np.uint32)
    flat, ends = gather(values, offsets, codes)
    return flat, ends[np.cumsum(lengths + 1, dtype=np.int64) - 1]


def _pack_blocks(batches: Iterable[pa.RecordBatch], id_col: str, text_col: str, tokenizer_json: str, end_id: int) -> Iterator[pa.RecordBatch]:
    encoder = worker_encoder(tokenizer_json)
    tokenizer = encoder.tokenizer
    special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
    width = max(end_id, *tokenizer.get_vocab(with_added_tokens=True).values()).bit_length()
    part, before = TaskContext.get().partitionId(), 0
    for block in text_blocks(batches, text_col, BLOCK_BYTES):
        ids, ends = encode_texts(pc.fill_null(block[text_col], ""), encoder, special, end_id)
        docs = block[id_col]
        whole = pa.array([0, len(docs)], pa.int32())
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([part], pa.int32()),
                pa.array([before], pa.int64()),
                pa.array([len(ids)], pa.int64()),
                docs.slice(0, 1),
                docs.slice(len(docs) - 1, 1),
                pa.ListArray.from_arrays(whole, docs),
                pa.ListArray.from_arrays(whole, pa.array(ends)),
                pa.array([width], pa.int32()),
                pa.array([pack(ids, width).astype("<u8").tobytes()], pa.binary()),
            ],
            ["part", "before", "n_ids", "first_doc", "last_doc", "docs", "ends", "width", "packed"],
        )
        before += len(ids)


def write_tokens(
    docs: DataFrame, path: str, tokenizer_json: str, end_id: int, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Write the ids of ``docs`` to the new folder ``path`` in ascending order of the integer column ``id_col``.

    Every document ends with ``end_id``. A null text counts as an empty one; a
    null id comes first; rows with one id follow each other.
    """
    rows = docs.select(F.col(id_col).cast("long").alias(id_col), text_col).repartitionByRange(id_col).sortWithinPartitions(id_col)
    schema = (
        "part int, before long, n_ids long, first_doc long, last_doc long, docs array<long>, ends array<long>, width int, packed binary"
    )
    rows.mapInArrow(lambda it: _pack_blocks(it, id_col, text_col, tokenizer_json, end_id), schema).write.parquet(path)


def _unpack_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            words = np.frombuffer(row["packed"], "<u8")
            ends = np.array(row["ends"], np.int64)
            ids = unpack(words, row["width"], 0, row["n_ids"]).astype("<u4")
            starts = row["start"] + np.concatenate([[0], ends[:-1]])
            yield pa.RecordBatch.from_arrays(
                [pa.array(row["docs"], pa.int64()), pa.array(starts), plain(binary_rows(ids, ends))], ["doc_id", "start", "token_ids"]
            )


def read_tokens(spark: SparkSession, path: str, low: int | None = None, high: int | None = None) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it) and ``token_ids`` (little-endian, 32 bits) of a store.

    With ``low`` or ``high``, only blocks that hold such documents are read
    and unpacked.
    """
    store = spark.read.parquet(path)
    totals = store.groupBy("part").agg(F.sum("n_ids").alias("n"))
    # One row per file part.
    bases = totals.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("base"))
    asked = store
    if low is not None:
        asked = asked.where(F.col("last_doc") >= low)
    if high is not None:
        asked = asked.where(F.col("first_doc") <= high)
    blocks = asked.join(bases, "part").select("docs", "ends", "width", "n_ids", "packed", (F.col("base") + F.col("before")).alias("start"))
    docs = blocks.mapInArrow(_unpack_blocks, "doc_id long, start long, token_ids binary")
    if low is not None:
        docs = docs.where(F.col("doc_id") >= low)
    return docs.where(F.col("doc_id") <= high) if high is not None else docs
