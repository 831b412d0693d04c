"""Arrow and numpy helpers for tasks that work on whole batches of texts."""

from __future__ import annotations

import ctypes
import os
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

#: Words that are encoded in one call: encodings are far larger than their ids.
AT_ONCE = 10_000


def release_memory() -> None:
    """Give freed memory back to the system: Python workers stay alive between tasks, beside the JVM's own memory."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # other C libraries than glibc do so by themselves
    if trim:
        trim(0)


def releasing(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``batches``, after which all that their maker held is given back to the system."""
    yield from batches
    release_memory()


def text_blocks(batches: Iterable[pa.RecordBatch], text_col: str, most: int) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in slices of about ``most`` bytes of text; a longer text has its own."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch[text_col]), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        cuts = np.flatnonzero(np.diff(ends // most, prepend=0)).tolist()
        for start, end in zip([0, *cuts], [*cuts, batch.num_rows]):
            if end > start:
                yield batch.slice(start, end - start)
    release_memory()


def encode_each(tokenizer: Tokenizer, words: list[str], kind: np.dtype) -> Iterator[bytes]:
    """Each word's token ids as raw integers of ``kind``."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark gives each task its core
    for start in range(0, len(words), AT_ONCE):
        for encoding in tokenizer.encode_batch_fast(words[start : start + AT_ONCE], add_special_tokens=False):
            yield array(kind.char, encoding.ids).tobytes()


def gather(values: np.ndarray, offsets: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ragged ``rows`` of ``values`` end to end, and their ends; row i is ``values[offsets[i]:offsets[i + 1]]``."""
    ends = np.cumsum(np.diff(offsets)[rows], dtype=np.int64)
    flat = pa.LargeListArray.from_arrays(pa.array(offsets, pa.int64()), pa.array(values)).take(pa.array(rows)).flatten()
    return flat.to_numpy(), ends


def binary_rows(data: np.ndarray, ends: np.ndarray) -> pa.Array:
    """One binary value per row from values laid end to end; ``ends`` count values."""
    offsets = np.concatenate([[0], ends]).astype(np.int64) * data.itemsize
    return pa.Array.from_buffers(pa.large_binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data))])


def plain(array: pa.Array | pa.ChunkedArray) -> pa.Array:
    """One array with 32-bit offsets, as Spark expects binary and text columns."""
    array = array.combine_chunks() if isinstance(array, pa.ChunkedArray) else array
    narrow = {pa.large_binary(): pa.binary(), pa.large_string(): pa.string()}
    return array.cast(narrow[array.type]) if array.type in narrow else array
