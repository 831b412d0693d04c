"""Passages that repeat themselves at once: maximal runs of a period, and texts without the repeats.

A run is a stretch of words in which each word equals the one a period before
it. Runs are found from a dictionary of basic factors: for each power of two,
the places of a text get a number for the words of that length that start
there, equal words having equal numbers. Where such a factor occurs again
within its own length, the distance proposes a period. Neighbouring places
with the same distance form one progression, which spans the run to both ends.
Longer factors propose the same run again, and such repeats are removed.

Factors that occur once in a text are dropped before longer ones are numbered,
so ordinary prose costs little more than one sort of its words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, LongType, StringType, StructType

from wxspark.llm.arrow_text import text_blocks

BLOCK_BYTES = 2 << 20
#: Words that a run has at least, and periods that it holds at least.
LEAST_WORDS, LEAST_PERIODS = 6, 4


def maximal_runs(words: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and smallest period of every run, by start and period.

    ``words`` numbers the words of several texts laid end to end (equal words
    of one text have equal numbers, words of different texts don't), and
    ``ends`` gives for each word where its text ends.
    """
    proposed = [np.empty((3, 0), np.int64)]
    places, names, width = np.arange(len(words)), words, 1
    while len(places):
        order = np.argsort(names, kind="stable")
        places, names = places[order], names[order]
        again = names[1:] == names[:-1]
        gaps = np.diff(places)
        near = again & (gaps <= width)
        starts, periods = places[:-1][near], gaps[near]
        order = np.argsort(starts)
        starts, periods = starts[order], periods[order]
        heads = np.flatnonzero((np.diff(starts, prepend=-2) != 1) | (np.diff(periods, prepend=0) != 0))
        tails = np.append(heads[1:], len(starts))[: len(heads)] - 1
        proposed.append(np.stack([starts[heads], starts[tails] + periods[tails] + width - starts[heads], periods[heads]]))

        # Numbers of the factors twice as long, from two that occur more than once.
        repeated = np.append(again, False) | np.concatenate([[False], again])[: len(places)]
        numbers = np.full(len(words), -1)
        numbers[places[repeated]] = np.cumsum(np.append(True, ~again))[: len(places)][repeated]
        places = np.sort(places[repeated])
        places = places[places + width < ends[places]]
        places = places[numbers[places + width] >= 0]
        names = numbers[places] * (len(words) + 1) + numbers[places + width]
        width *= 2
    starts, lengths, periods = np.concatenate(proposed, axis=1)
    long = lengths >= np.maximum(LEAST_WORDS, LEAST_PERIODS * periods)
    runs = np.unique(np.stack([starts, periods, lengths])[:, long], axis=1)
    return runs[0], runs[2], runs[1]


def _find(batches: Iterable[pa.RecordBatch], id_col: str, text_col: str) -> Iterator[pa.RecordBatch]:
    for block in text_blocks(batches, text_col, BLOCK_BYTES):
        # Bytes are split at the white space of ASCII alone.
        texts = [(t or b"").split() for t in block[text_col].cast(pa.binary()).to_pylist()]
        sizes = np.array([len(t) for t in texts], np.int64)
        ends = np.cumsum(sizes)
        numbers = pa.array([w for t in texts for w in t], pa.binary()).dictionary_encode().indices.to_numpy().astype(np.int64)
        owner = np.repeat(np.arange(len(texts)), sizes)
        starts, lengths, periods = maximal_runs(owner * (len(numbers) + 1) + numbers, ends[owner])

        # A word goes when it lies in a run behind the run's first period.
        cover = np.zeros(len(numbers) + 1, np.int64)
        np.add.at(cover, starts + periods, 1)
        np.add.at(cover, starts + lengths, -1)
        kept = np.cumsum(cover)[:-1] == 0
        text_of = owner[starts]
        for i in np.unique(text_of).tolist():
            texts[i] = [w for w, keep in zip(texts[i], kept[ends[i] - sizes[i] : ends[i]].tolist()) if keep]
        fields = [pa.array(x) for x in (starts - (ends - sizes)[text_of], lengths, periods)]
        offsets = np.searchsorted(text_of, np.arange(len(texts) + 1)).astype(np.int32)
        runs = pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays(fields, ["start", "length", "period"]))
        collapsed = pa.array([b" ".join(t) for t in texts], pa.binary()).cast(pa.string())
        yield pa.RecordBatch.from_arrays([block[id_col], runs, collapsed], [id_col, "runs", "collapsed"])


def find_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``runs`` and ``collapsed`` of every row of ``docs``.

    ``runs`` lists, by start and period, each stretch of at least six words and
    four periods that no neighbouring word extends: ``start`` (word number from
    0), ``length`` and smallest ``period``, in words. ``collapsed`` is the text
    with one space between words and only the first period of each run. Words
    are what white space of ASCII separates. Null texts count as empty: no
    runs, and an empty ``collapsed``. Repeated rows each have their result.
    """
    slim = docs.select(id_col, text_col)
    run = StructType().add("start", LongType()).add("length", LongType()).add("period", LongType())
    result = StructType([slim.schema[id_col]]).add("runs", ArrayType(run)).add("collapsed", StringType())
    return slim.mapInArrow(lambda batches: _find(batches, id_col, text_col), result)
