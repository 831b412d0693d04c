"""BPE encoding and decoding through a table of distinct words.

Texts are split into words in blocks of documents. Each distinct word of the
corpus is encoded once; its ids go back to the blocks that hold it, where they
are put in the places of the word. Decoding joins ids with the vocabulary's
pieces.

The texts themselves are never shuffled: a block travels as the numbers of its
words, and its words travel in buckets, so that a bucket's distinct words fit
in a task.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StructField, StructType
from tokenizers import Tokenizer

from wxspark.llm.arrow_text import binary_rows, encode_each, gather, plain, release_memory, releasing, text_blocks

BLOCK_BYTES = 16 << 20
BUCKETS = 4096
#: Text, or words of buckets, that a task takes apart at once: words by themselves take many times the memory of their text.
SLICE_BYTES = 1 << 20
#: Words that are hashed, or put in their places, at once.
SLICE_WORDS = 1 << 17


def _number_words(block: pa.RecordBatch, text_col: str) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Words per text, each word's place among the block's distinct words, and these, in order of appearance.

    Words are what stands between ASCII white space: the tokenizer drops white
    space, so words can be encoded apart.
    """
    lengths, words = [], []
    for part in text_blocks([block], text_col, SLICE_BYTES):
        lists = pc.ascii_split_whitespace(pc.fill_null(part[text_col], ""))
        lengths.append(pc.list_value_length(lists).to_numpy())
        words.append(lists.flatten().dictionary_encode())
    words = pa.chunked_array(words).unify_dictionaries()
    return np.concatenate(lengths), np.concatenate([x.indices.to_numpy() for x in words.chunks]), words.chunk(0).dictionary


def _read_block(block: pa.RecordBatch, id_col: str, text_col: str) -> tuple[int, np.ndarray, np.ndarray, np.ndarray, pa.Array]:
    """A block's key, words per text, word numbers, and its distinct words by bucket with the buckets' ends."""
    lengths, codes, words = _number_words(block, text_col)
    bucket = np.empty(len(words), np.int16)
    for i in range(0, len(words), SLICE_WORDS):
        part = words.slice(i, SLICE_WORDS).to_numpy(zero_copy_only=False)
        bucket[i : i + len(part)] = pd.util.hash_array(part, categorize=False) % BUCKETS
    order = np.argsort(bucket, kind="stable")
    number = np.empty(len(order), np.int32)
    number[order] = np.arange(len(order), dtype=np.int32)
    codes = number[codes]
    ends = np.searchsorted(bucket[order], np.arange(BUCKETS), side="right")
    distinct = words.take(pa.array(order))
    # The ids tell blocks of copies apart, which would all meet in one group otherwise.
    digest = hashlib.blake2b(codes.tobytes(), digest_size=8)
    digest.update(repr(block[id_col].to_pylist()).encode())
    for part in distinct.buffers()[1:]:
        digest.update(part)
    return int.from_bytes(digest.digest(), "little", signed=True), lengths, codes, ends, distinct


def _block_words(batches: Iterable[pa.RecordBatch], id_col: str, text_col: str) -> Iterator[pa.RecordBatch]:
    for block in text_blocks(batches, text_col, BLOCK_BYTES):
        key, _, _, ends, distinct = _read_block(block, id_col, text_col)
        joined = pc.binary_join(pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), distinct), "\n")
        used = np.flatnonzero(np.diff(ends, prepend=0))
        yield pa.RecordBatch.from_arrays(
            [pa.array(used.astype(np.int32)), pa.array(np.full(len(used), key)), joined.take(pa.array(used))], ["bucket", "block", "words"]
        )


def _block_codes(batches: Iterable[pa.RecordBatch], id_col: str, text_col: str) -> Iterator[pa.RecordBatch]:
    for block in text_blocks(batches, text_col, BLOCK_BYTES):
        key, lengths, codes, _, _ = _read_block(block, id_col, text_col)
        packed = pa.compress(codes.tobytes(), codec="zstd", asbytes=True)
        whole = pa.array([0, block.num_rows], pa.int32())
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([key]),
                pa.ListArray.from_arrays(whole, block[id_col]),
                pa.ListArray.from_arrays(whole, pa.array(lengths)),
                pa.array([len(codes)]),
                pa.array([packed]),
            ],
            ["block", "ids", "lengths", "n_codes", "codes"],
        )


def _encode_words(batches: Iterable[pa.RecordBatch], tokenizer_json: str) -> Iterator[pa.RecordBatch]:
    """Ids of each row's words; rows come by bucket, and a word is encoded when its bucket first shows it."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    narrow = np.dtype(np.min_scalar_type(max(tokenizer.get_vocab(with_added_tokens=True).values())))
    known: dict[str, bytes] = {}
    last = -1
    for batch in text_blocks(batches, "words", SLICE_BYTES):
        rows = [x.split("\n") for x in batch["words"].to_pylist()]
        buckets = batch["bucket"].to_pylist()
        new = list(dict.fromkeys(w for row in rows for w in row if w not in known))
        known.update(zip(new, encode_each(tokenizer, new, narrow)))
        parts = [[known[w] for w in row] for row in rows]
        counts = [np.fromiter(map(len, row), np.uint32, len(row)) // narrow.itemsize for row in parts]
        yield pa.RecordBatch.from_arrays(
            [
                batch["block"],
                batch["bucket"],
                pa.array([x.tobytes() for x in counts], pa.binary()),
                pa.array([b"".join(row) for row in parts], pa.binary()),
            ],
            ["block", "bucket", "counts", "tokens"],
        )
        if buckets and buckets[-1] != last:
            last = buckets[-1]
            known = {w: known[w] for row, bucket in zip(rows, buckets) if bucket == last for w in row}


def _join_tokens(tokens: np.ndarray, offsets: np.ndarray, codes: np.ndarray, text_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all words end to end, and the texts' ends among them; ``text_ends`` count words."""
    parts, before = [np.empty(0, "<u4")], 0
    ends = [np.zeros(np.searchsorted(text_ends, 0, side="right"), np.int64)]
    for start in range(0, len(codes), SLICE_WORDS):
        flat, word_ends = gather(tokens, offsets, codes[start : start + SLICE_WORDS])
        first, last = np.searchsorted(text_ends, [start, start + SLICE_WORDS], side="right")
        ends.append(before + word_ends[text_ends[first:last] - start - 1])
        parts.append(flat.astype("<u4"))
        before += len(flat)
    return np.concatenate(parts), np.concatenate(ends)


def _place_tokens(blocks: pa.Table, words: pa.Table, id_col: str, narrow: str) -> pa.Table:
    """Token ids of every text of the blocks with one key, from the ids of their distinct words."""
    release_memory()  # what the group before this one left
    words = words.take(pc.sort_indices(words["bucket"]))
    first = np.flatnonzero(np.diff(words["bucket"].to_numpy(), prepend=-1))  # equal blocks send their words twice
    words = words.take(pa.array(first))
    counts = np.frombuffer(b"".join(words["counts"].to_pylist()), np.uint32)
    tokens = np.frombuffer(b"".join(words["tokens"].to_pylist()), narrow)
    offsets = np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])
    out = []
    for row in range(blocks.num_rows):
        raw = pa.decompress(blocks["codes"][row].as_py(), 4 * blocks["n_codes"][row].as_py(), codec="zstd", asbytes=True)
        codes = np.frombuffer(raw, np.int32)
        if len(codes) and codes.max() >= len(counts):
            raise RuntimeError("the input rows changed while they were read")
        text_ends = np.cumsum(blocks["lengths"][row].values.to_numpy(), dtype=np.int64)
        token_ids = plain(binary_rows(*_join_tokens(tokens, offsets, codes, text_ends)))
        rows = pa.record_batch([blocks["ids"][row].values, token_ids], [id_col, "token_ids"])
        out.extend(text_blocks([rows], "token_ids", SLICE_BYTES))  # Spark gets one slice at a time
    return pa.Table.from_batches(out, pa.schema([(id_col, blocks.schema.field("ids").type.value_type), ("token_ids", pa.binary())]))


def encode_documents(docs: DataFrame, tokenizer_json: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``token_ids`` (little-endian unsigned 32-bit integers) of every row of ``docs``.

    ``tokenizer_json`` is the content of a ``tokenizers`` file whose
    pre-tokenizer drops white space. A null text has no ids, like an empty
    one; repeated rows stay repeated.
    """
    slim = docs.select(id_col, text_col)
    narrow = np.min_scalar_type(max(Tokenizer.from_str(tokenizer_json).get_vocab(with_added_tokens=True).values())).str
    words = slim.mapInArrow(lambda it: _block_words(it, id_col, text_col), "bucket int, block long, words string")
    encoded = words.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(
        lambda it: releasing(_encode_words(it, tokenizer_json)), "block long, bucket int, counts binary, tokens binary"
    )
    kind = slim.schema[id_col].dataType
    fields = [("block", LongType()), ("ids", ArrayType(kind)), ("lengths", ArrayType(IntegerType())), ("n_codes", LongType()), ("codes", BinaryType())]
    codes = slim.mapInArrow(lambda it: _block_codes(it, id_col, text_col), StructType([StructField(*f) for f in fields]))
    return (
        codes.groupBy("block")
        .cogroup(encoded.groupBy("block"))
        .applyInArrow(lambda left, right: _place_tokens(left, right, id_col, narrow), StructType([StructField(id_col, kind), StructField("token_ids", BinaryType())]))
    )


def _byte_alphabet() -> dict[str, int]:
    """The characters that stand for bytes in byte-level vocabularies: printable ones for themselves, others from 256 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def vocabulary_pieces(tokenizer_json: str) -> tuple[list[bytes], bytes]:
    """What each id stands for in a decoded text, and what stands between two ids.

    Files without a decoder show pieces as they are, with spaces between.
    """
    tokenizer = Tokenizer.from_str(tokenizer_json)
    decoder = json.loads(tokenizer_json)["decoder"]
    vocabulary = tokenizer.get_vocab(with_added_tokens=True)
    pieces = [b""] * (max(vocabulary.values()) + 1)
    alphabet = _byte_alphabet()
    for piece, i in vocabulary.items():
        if decoder is None:
            pieces[i] = piece.encode()
        elif decoder["type"] == "ByteLevel":
            pieces[i] = bytes(alphabet[c] for c in piece) if all(c in alphabet for c in piece) else piece.encode()
        else:
            raise ValueError(f"no decoding for {decoder['type']}")
    return pieces, b" " if decoder is None else b""


def _decode(batches: Iterable[pa.RecordBatch], tokenizer_json: str, bytes_each: int) -> Iterator[pa.RecordBatch]:
    pieces, between = vocabulary_pieces(tokenizer_json)
    table = pa.array(pieces, pa.large_binary())
    for batch in text_blocks(batches, "token_ids", bytes_each):
        ids = pc.fill_null(batch["token_ids"], b"")
        ends = np.cumsum(pc.binary_length(ids).to_numpy(), dtype=np.int64) // 4
        flat = np.frombuffer(b"".join(ids.to_pylist()), "<u4")
        lists = pa.LargeListArray.from_arrays(pa.array(np.concatenate([[0], ends])), table.take(pa.array(flat)))
        joined = pc.binary_join(lists, pa.scalar(between, pa.large_binary()))
        if not between:  # cuts within a character can leave bytes that are no UTF-8
            joined = pa.array([x.decode("utf-8", "replace") for x in joined.to_pylist()], pa.string())
        columns = [c for c in batch.schema.names if c != "text"]
        yield pa.RecordBatch.from_arrays([*[batch[c] for c in columns], plain(joined).cast(pa.string())], [*columns, "text"])


def decode_documents(encoded: DataFrame, tokenizer_json: str) -> DataFrame:
    """``encoded`` with ``text`` decoded from ``token_ids``; null ids give an empty text."""
    schema = StructType([f for f in encoded.schema if f.name != "text"]).add("text", "string")
    return encoded.mapInArrow(lambda it: _decode(it, tokenizer_json, 4 << 20), schema)
