"""Approximate nearest neighbours by inner product, with an adaptive scan of the dimensions.

Vectors are turned by a random rotation, which spreads their length evenly
over the dimensions, and dealt into lists around centres. A query looks
through its nearest lists. Within a list, vectors lie in blocks of columns:
after each block a test compares the most that the rest of a vector could
still add with the query's worst kept neighbour, and vectors out of hope are
given up. The test is a strict bound, so that it never loses a neighbour,
however dense a cluster is.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Rows whose vectors the centres and the rotation are fitted on, at most.
FITTED = 20_000
#: Vectors of a list that one task scans together, about; longer lists are split.
LIST_PART = 20_000
#: Pairs of a query and a vector that are measured together, at most (or one query's whole list part).
TILE = 100_000
#: Share of pairs still in hope under which they are measured one by one.
FEW = 0.125
#: Sample rows that serve as queries when the number of probed lists is chosen, about.
TRIED = 500


class Index:
    """A random rotation and the centres of the lists, fitted on a bounded sample."""

    def __init__(self, sample: np.ndarray, seed: int = 7):
        pick = np.random.default_rng(seed)
        width = sample.shape[1]
        self.rotation = np.linalg.qr(pick.normal(size=(width, width)))[0]
        # As many lists as the square root of the sample, so that lists and centres take like work.
        n = max(1, int(np.sqrt(len(sample))))
        turned = self.turn(sample)
        self.centres = turned[pick.permutation(len(turned))[:n]]
        for _ in range(8):
            own = self.nearest_lists(turned, 1)[:, 0]
            sums = np.zeros_like(self.centres)
            np.add.at(sums, own, turned)
            counts = np.bincount(own, minlength=n)
            self.centres = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], self.centres)

    def turn(self, vectors: np.ndarray) -> np.ndarray:
        return vectors @ self.rotation

    def nearest_lists(self, turned: np.ndarray, n: int) -> np.ndarray:
        """The ``n`` centres nearest to each vector by distance, nearest first."""
        far = (self.centres**2).sum(1) - 2 * turned @ self.centres.T
        return np.argsort(far, axis=1, kind="stable")[:, :n]

    def promising_lists(self, turned: np.ndarray, n: int) -> np.ndarray:
        """The ``n`` centres with the largest inner product with each query, largest first."""
        return np.argsort(-(turned @ self.centres.T), axis=1, kind="stable")[:, :n]

    def probes_for(self, sample: np.ndarray, k: int, recall: float) -> int:
        """How many lists hold the share ``recall`` of the ``k`` nearest, as measured within the sample."""
        turned = self.turn(sample)
        asked = turned[:: max(1, len(turned) // TRIED)]
        near = np.argsort(-(asked @ turned.T), axis=1)[:, : k + 1]
        lists = self.nearest_lists(turned, 1)[:, 0][near]
        place = np.argsort(self.promising_lists(asked, len(self.centres)), axis=1)
        return int(np.quantile(np.take_along_axis(place, lists, axis=1), recall)) + 1


def scan_list(queries: np.ndarray, vectors: np.ndarray, k: int, block: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of positions (query, vector) that hold each query's ``k`` largest inner products, ties included.

    The first vectors are measured whole and give each query a bar. All are
    then measured by blocks of columns, as offsets from their common centre,
    and a pair is dropped when the lengths of what is still unseen can't lift
    it to the bar.
    """
    n, width = vectors.shape
    start = min(n, max(4 * k, n // 8))
    cuts = range(0, width, block)
    centre = vectors.mean(0)
    offsets = vectors - centre
    longest = np.sqrt((vectors**2).sum(1).max())

    def unseen(rows: np.ndarray) -> np.ndarray:
        """Length of what is still unseen of each row, before each block."""
        return np.sqrt(np.cumsum((rows**2)[:, ::-1], axis=1)[:, ::-1][:, cuts])

    rest = unseen(offsets)
    step = max(1, TILE // n)
    for at in range(0, len(queries), step):
        asked = queries[at : at + step]
        asked_rest = unseen(asked)
        bar = np.full(len(asked), -np.inf)
        if start >= k:
            bar = np.partition(asked @ vectors[:start].T, start - k, axis=1)[:, start - k]
        # What the offsets must add, less a margin for rounding.
        need = bar - asked @ centre - 1e-9 * asked_rest[:, 0] * longest
        partial, pairs = np.zeros((len(asked), n)), None
        for i, cut in enumerate(cuts):
            columns = slice(cut, cut + block)
            if pairs is None:
                stay = partial + asked_rest[:, i, None] * rest[:, i] >= need[:, None]
                if np.count_nonzero(stay) > FEW * stay.size:
                    partial += asked[:, columns] @ offsets[:, columns].T
                    continue
                pairs, partial = np.nonzero(stay), partial[stay]
            else:
                stay = partial + asked_rest[pairs[0], i] * rest[pairs[1], i] >= need[pairs[0]]
                pairs, partial = (pairs[0][stay], pairs[1][stay]), partial[stay]
            partial = partial + (asked[pairs[0], columns] * offsets[pairs[1], columns]).sum(1)
        if pairs is None:
            q, v = np.nonzero(partial >= need[:, None])
        else:
            q, v = (x[partial >= need[pairs[0]]] for x in pairs)
        yield q + at, v


def _matrix(column: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)


def usable(vectors: DataFrame, vector_col: str) -> DataFrame:
    """Rows whose vector has a direction: not null or zero, and with finite components only."""
    bad = F.exists(vector_col, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vectors.where(F.col(vector_col).isNotNull() & ~bad & F.exists(vector_col, lambda x: x != 0))


def search(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    recall: float = 0.97,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    block: int = 16,
) -> DataFrame:
    """The ``k`` nearest of ``vectors`` found for each row of ``queries``: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Nearness is the inner product in double precision; ties go to the smaller
    id. A vector is no neighbour of a query with its own id. A query looks
    through as many lists as hold the share ``recall`` of the neighbours in
    the fitted sample, and at least ``k`` candidates. Vectors without a
    direction take no part. All vectors must have one length, which the first
    one gives.
    """
    rows = usable(vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("v")), "v")
    asked = usable(queries.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("v")), "v")
    fitted = rows.orderBy(F.xxhash64("id")).limit(FITTED).select("v").toArrow()["v"]
    result = "query_id long, rank int, vec_id long, score double"
    if not len(fitted):
        return vectors.sparkSession.createDataFrame([], result)
    width = len(fitted[0])
    sample = _matrix(fitted, width)
    index = Index(sample)
    n_lists = len(index.centres)

    def deal(batches: Iterable[pa.RecordBatch], probed: int) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            turned = index.turn(_matrix(batch["v"], width))
            lists = index.promising_lists(turned, probed) if probed else index.nearest_lists(turned, 1)
            times = lists.shape[1]
            taken = pa.array(np.repeat(np.arange(batch.num_rows), times))
            yield pa.RecordBatch.from_arrays([batch["id"].take(taken), batch["v"].take(taken), pa.array(lists.ravel().astype(np.int32))], ["id", "v", "list"])

    schema = "id long, v array<double>, list int"
    dealt = rows.mapInArrow(lambda it: deal(it, 0), schema)
    sizes = {r["list"]: r["n"] for r in dealt.groupBy("list").agg(F.count("*").alias("n")).collect()}  # a row for each centre
    parts = F.element_at(F.array(*[F.lit(max(1, -(-sizes.get(i, 0) // LIST_PART))) for i in range(n_lists)]), F.col("list") + 1)
    # Probe so many lists that the smallest of them together hold enough candidates.
    small = np.cumsum(sorted(sizes.get(i, 0) for i in range(n_lists)))
    probed = min(n_lists, max(index.probes_for(sample, k, recall), int(np.searchsorted(small, k + 1)) + 1))
    candidates = dealt.withColumn("part", F.pmod(F.xxhash64("id"), parts).cast("int"))
    probing = asked.mapInArrow(lambda it: deal(it, probed), schema).withColumn("part", F.explode(F.sequence(F.lit(0), parts - 1)))

    def scan(left: pa.Table, right: pa.Table) -> pa.Table:
        empty = pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        if not left.num_rows or not right.num_rows:
            return empty
        asked_ids, ids = left["id"].to_numpy(), right["id"].to_numpy()
        originals, whole = _matrix(left["v"], width), _matrix(right["v"], width)
        out = [empty]
        # One more than asked, as a query meets itself.
        for q, near in scan_list(index.turn(originals), index.turn(whole), k + 1, block):
            other = ids[near] != asked_ids[q]
            q, near = q[other], near[other]
            scores = (whole[near] * originals[q]).sum(1)
            order = np.lexsort((ids[near], -scores, q))
            q, near, scores = q[order], near[order], scores[order]
            # Places from 0 among the same query's rows.
            best = np.arange(len(q)) - np.searchsorted(q, q) < k
            out.append(pa.table({"query_id": asked_ids[q[best]], "vec_id": ids[near[best]], "score": scores[best]}))
        return pa.concat_tables(out)

    found = (
        probing.groupBy("list", "part")
        .cogroup(candidates.groupBy("list", "part"))
        .applyInArrow(scan, "query_id long, vec_id long, score double")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
