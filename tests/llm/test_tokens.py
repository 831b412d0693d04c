"""Encoded, stored and decoded texts against the tokenizers library, over texts made up for the tests."""

import hashlib
import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from wxspark.llm import bpe, queries, token_store

TEXTS = [
    None,
    "",
    "   ",
    "Hello world",
    " a  b   c \n\n d\t\te  f   g  ",
    "x\n y\n  z \n",
    "Don't stop <|endoftext|> now<|startoftext|>x  <|endoftext|>  <|ENDOFTEXT|>",
    "Çédille É́ é ΑΣ ΣΑΣ İstanbul \x1c\x85 odd",
    "日本語 のテキスト 🙂👍🏽 مرحبا",
    "w" * 30_000,
    "the cat " * 9_000,
    "\r\n\x0b\x0c mixed \x00 nul",
]

#: Tells how much memory was used at most; it has to outlive all that it gave memory to.
MEASURED = pa.proxy_memory_pool(pa.default_memory_pool())


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """A documents table with the texts above, some of them twice, in mixed order."""
    path = str(tmp_path_factory.mktemp("texts"))
    rows = [(i * 7 % 30, TEXTS[i % len(TEXTS)], b"x") for i in range(30)]
    spark.createDataFrame(rows, "doc_id long, text string, token_ids binary").repartition(3).write.parquet(f"{path}/documents.parquet")
    return path, {i: t or "" for i, t, _ in rows}


def library(name):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def sha(data):
    return hashlib.sha256(data).hexdigest()


def check_round_trip(rows, texts):
    tokenizer = library("word_bpe_49k.json")
    assert len(rows) == len(texts)
    for row in rows:
        ids = tokenizer.encode(texts[row.doc_id], add_special_tokens=False).ids
        assert row.n_tokens == len(ids), texts[row.doc_id][:80]
        assert row.ids_sha256 == sha(np.array(ids, "<u4").tobytes())
        assert row.decoded_sha256 == sha(tokenizer.decode(ids, skip_special_tokens=False).encode())


def check_store(rows, texts):
    tokenizer = library("byte_bpe_50k.json")
    start = 0
    rows = {r.doc_id: r for r in rows}
    assert len(rows) == len(texts)
    for doc_id in sorted(texts):
        ids = [*tokenizer.encode(texts[doc_id], add_special_tokens=False).ids, 2]
        row = rows[doc_id]
        assert (row.start, row.n_tokens) == (start, len(ids)), texts[doc_id][:80]
        assert row.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_odd_texts_encode_and_decode_as_the_library_does(spark, folder):
    check_round_trip(queries.encode_and_decode(spark, folder[0]).collect(), folder[1])


def test_odd_texts_are_stored_in_order(spark, folder):
    check_store(queries.store_tokens(spark, folder[0]).collect(), folder[1])


def test_corpus_texts(spark, sf0001):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    check_round_trip(queries.encode_and_decode(spark, sf0001).collect(), texts)
    check_store(queries.store_tokens(spark, sf0001).collect(), texts)


def test_byte_level_decoding(spark):
    file = queries.tokenizer_file("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_str(file)
    texts = ["Hello wörld 🙂", "", "a <|endoftext|> b"]
    rows = [(t, np.array(tokenizer.encode(t).ids, "<u4").tobytes()) for t in texts] + [("", None)]
    got = bpe.decode_documents(spark.createDataFrame(rows, "want string, token_ids binary"), file)
    assert all(r.text == r.want for r in got.collect())


@pytest.mark.parametrize("width", [1, 7, 16, 17, 31, 32])
def test_packed_ids_come_back(width):
    ids = np.random.default_rng(width).integers(0, 2**width, 1000).astype(np.uint32)
    words = token_store.pack(ids, width)
    assert len(words) == width * 16
    for start, end in [(0, 1000), (0, 0), (63, 65), (999, 1000), (128, 640)]:
        assert (token_store.unpack(words, width, start, end) == ids[start:end]).all()


def test_reading_a_range_of_documents(spark, tmp_path):
    docs = spark.range(500).selectExpr("500 - id as doc_id", "repeat('some text ', cast(id as int)) as text")
    path = str(tmp_path / "store")
    token_store.write_tokens(docs, path, queries.tokenizer_file("byte_bpe_50k.json"), 2)
    whole = {r.doc_id: r for r in token_store.read_tokens(spark, path).collect()}
    part = token_store.read_tokens(spark, path, 100, 120).collect()
    assert {r.doc_id for r in part} == set(range(100, 121)) and all(whole[r.doc_id] == r for r in part)


def test_empty_table(spark, tmp_path):
    empty = spark.createDataFrame([], "doc_id long, text string")
    file = queries.tokenizer_file("word_bpe_49k.json")
    assert bpe.decode_documents(bpe.encode_documents(empty, file), file).count() == 0
    token_store.write_tokens(empty, str(tmp_path / "store"), file, 2)
    assert token_store.read_tokens(spark, str(tmp_path / "store")).count() == 0


def test_long_gaps_only_are_encoded_whole():
    tokenizer = library("byte_bpe_50k.json")
    for text in ["a b", "a  b", "a   b", "a \n b", "a\n  b", "a ", "a  ", " ", "  ", " a", "a   b"]:
        ids, ends = token_store.encode_texts(pa.array([text, "x"]), token_store.PieceEncoder(tokenizer), ["<|endoftext|>"], 2)
        assert ids[: ends[0]].tolist() == [*tokenizer.encode(text).ids, 2], repr(text)


def test_words_are_encoded_once_whatever_follows_them():
    """Made-up words: the tokenizer gets each one a single time, joined with others, and the ids stay the library's."""
    tokenizer = library("byte_bpe_50k.json")
    asked = []

    class Counting:
        def __getattr__(self, name):
            return getattr(tokenizer, name)

        def encode_batch_fast(self, texts, **options):
            asked.extend(texts)
            return tokenizer.encode_batch_fast(texts, **options)

    words = ["don", "Élan", "слово", "ſtraße", "x" * 300, "e\u0301t", "日本", "a1", "²", "ǅ"]
    pieces = [f" {w}{end}" for w in words for end in ["", ".", ",", "'t", "'", ".\nNext", "\n", "\n\n", "!?", "\tx", "…", "_", "1", "-way"]] + [" ", " \n", " ."]
    encoder = token_store.PieceEncoder(Counting())
    for part in (pieces[::2], pieces):
        got = encoder.encode(part)
        assert [np.frombuffer(x, np.uint32).tolist() for x in got] == [tokenizer.encode(x).ids for x in part]
    assert "".join(asked).count("Élan") == 1 + len(["\tx", "…", "_", "1"])
    assert len(asked) < len(pieces)


def test_blocks_are_taken_apart_in_slices():
    """Splitting a large block of made-up texts takes about twice its size, and its tokens come back in small batches."""
    texts = ["", None, *(f"{i} alpha beta gamma delta {i % 9} " * 60 for i in range(8_000)), "", None]
    block = pa.record_batch([pa.array(range(len(texts)), pa.int64()), pa.array(texts)], ["doc_id", "text"])
    usual = pa.default_memory_pool()
    pa.set_memory_pool(MEASURED)
    try:
        bpe._read_block(block, "doc_id", "text")
    finally:
        pa.set_memory_pool(usual)
    assert MEASURED.max_memory() < 2.2 * block.nbytes
    _, lengths, codes, ends, words = bpe._read_block(block, "doc_id", "text")
    named = words.to_pylist()
    assert ends[-1] == len(named) == len(set(named))
    assert lengths.tolist() == [len((t or "").split(" ")) for t in texts]
    assert [named[c] for c in codes] == [w for t in texts for w in (t or "").split(" ")]

    offsets = np.arange(len(named) + 1) * 2  # each word has two tokens here
    ids, text_ends = bpe._join_tokens(np.arange(2 * len(named), dtype=np.uint16), offsets, codes, np.cumsum(lengths, dtype=np.int64))
    assert (ids == np.stack([2 * codes, 2 * codes + 1], axis=1).ravel()).all()
    assert (text_ends == 2 * np.cumsum(lengths)).all()

    (blocks,) = bpe._block_codes([block], "doc_id", "text")
    tokens = {"bucket": [0], "counts": [np.full(len(named), 2, np.uint32).tobytes()], "tokens": [np.arange(2 * len(named), dtype=np.uint16).tobytes()]}
    placed = bpe._place_tokens(pa.Table.from_batches([blocks]), pa.table(tokens), "doc_id", "<u2")
    assert placed["doc_id"].to_pylist() == list(range(len(texts)))
    assert b"".join(placed["token_ids"].to_pylist()) == ids.tobytes()
    assert max(b.nbytes for b in placed.to_batches()) < 2 * bpe.SLICE_BYTES
