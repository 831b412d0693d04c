"""Near-duplicate embeddings: spherical k-means cells, and cosine products within them.

Only vectors with the same label are compared. Vectors are dealt into the cells
of spherical k-means centres, and blocks of a cell are multiplied with each
other. Two near vectors can lie on both sides of a border, so a vector also
visits further cells. How many is measured: sample vectors are turned by the
largest angle that still counts, and nearly all of these pairs must meet.

A group of copies may hold a large share of all vectors. Such groups show in
the sample. All vectors within half the angle of such a group's middle are
near each other, so they are counted and linked without any product. Vectors
around the group are still compared with each of its members.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from wxspark.llm.nearest_vectors import usable
from wxspark.llm.similar_texts import components
from wxspark.llm.tables import checkpoint

#: Rows of a cell that a task holds at once; the rest of the cell streams past them.
HELD = 4096
#: Rows that are multiplied with the held ones in one product.
TILE = 512
#: Sample rows that make a group of copies large.
LARGE = 32
#: Share of pairs at the threshold, the hardest ones, that must meet in a cell.
MEETING = 0.995

_MEMBER, _INSIDE, _OUTSIDE = 0, 1, 2


def unit_rows(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """The vectors of a column in double precision and of length 1."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)
    rows = rows / np.abs(rows).max(1, keepdims=True)  # no overflow or underflow in the squares
    return rows / np.sqrt((rows**2).sum(1, keepdims=True))


class Cells:
    """Centres of cells and middles of large groups of copies, fitted on a sample of unit vectors."""

    def __init__(self, sample: np.ndarray, labels: np.ndarray, n_cells: int, cosine: float, seed: int = 11):
        pick = np.random.default_rng(seed)
        angle = np.arccos(cosine)
        self.within = np.cos(angle / 2 - 1e-7)
        self.around = np.cos(min(np.pi, 1.5 * angle + 1e-7))
        self.middles, self.middle_labels = self._large_groups(sample, labels)
        free = sample[self.group_of(sample, labels) < 0]
        if not len(free):
            free = sample
        self.centres = free[pick.permutation(len(free))[:n_cells]]
        for _ in range(10):
            own = np.concatenate([np.argmax(part @ self.centres.T, axis=1) for part in np.array_split(free, len(free) // 8192 + 1)])
            sums = np.zeros_like(self.centres)
            np.add.at(sums, own, free)
            length = np.sqrt((sums**2).sum(1, keepdims=True))
            self.centres = np.where(length > 1e-9, sums / np.maximum(length, 1e-9), self.centres)
        self.visits = self._visits(free[pick.permutation(len(free))[:4000]], cosine, pick)

    def _large_groups(self, sample: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        middles, owners = [np.empty((0, sample.shape[1]))], []
        for label in np.unique(labels):
            rows = sample[labels == label]
            near = np.concatenate([(part @ rows.T >= self.within).sum(1) for part in np.array_split(rows, len(rows) // 2048 + 1)])
            while len(rows) and near.max() >= LARGE:
                first = rows[near.argmax()]
                middle = rows[rows @ first >= self.within].mean(0)
                middle /= np.sqrt((middle**2).sum())
                if (rows @ middle >= self.within).sum() < near.max():
                    middle = first
                inside = rows @ middle >= self.within
                middles.append(middle[None])
                owners.append(label)
                gone, rows, near = rows[inside], rows[~inside], near[~inside]
                for part in np.array_split(gone, len(gone) // 2048 + 1):
                    near = near - (rows @ part.T >= self.within).sum(1)
        return np.concatenate(middles), np.array(owners, dtype=labels.dtype)

    def _nearness(self, rows: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Cosines with the middles of the same label; others count as -2."""
        return np.where(labels[:, None] == self.middle_labels, rows @ self.middles.T, -2.0)

    def group_of(self, rows: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """The large group that each vector belongs to, or -1."""
        if not len(self.middles):
            return np.full(len(rows), -1)
        near = self._nearness(rows, labels)
        best = near.argmax(1)
        return np.where(near[np.arange(len(rows)), best] >= self.within, best, -1)

    def _visits(self, rows: np.ndarray, cosine: float, pick: np.random.Generator) -> int:
        """Cells that a vector must see so that pairs at the threshold meet."""
        aside = pick.normal(size=rows.shape)
        aside -= (aside * rows).sum(1, keepdims=True) * rows
        length = np.sqrt((aside**2).sum(1, keepdims=True))
        partners = cosine * rows + np.sqrt(1 - cosine**2) * aside / np.maximum(length, 1e-12)
        near, far = rows @ self.centres.T, partners @ self.centres.T
        home, other = near.argmax(1), far.argmax(1)
        # The vector with the later home visits the earlier one.
        seen = np.where((home < other)[:, None], far, near)
        wanted = np.take_along_axis(seen, np.minimum(home, other)[:, None], axis=1)
        return int(np.quantile((seen > wanted).sum(1), MEETING, method="higher")) + 1

    def deal(self, rows: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Positions of vectors, the cells they come to, and whether as members or visitors.

        Cells of large groups follow the ordinary ones.
        """
        n, n_cells = len(rows), len(self.centres)
        group = self.group_of(rows, labels)
        near = rows @ self.centres.T
        home = np.where(group < 0, near.argmax(1), n_cells + group)
        bar = -np.partition(-near, self.visits - 1, axis=1)[:, self.visits - 1 : self.visits]
        at, cell = np.nonzero((near >= bar) & (np.arange(n_cells) < home[:, None]) & (group < 0)[:, None])
        if len(self.middles):
            # Members of one group visit later groups only, so that each pair meets once.
            at_group, around = np.nonzero((self._nearness(rows, labels) >= self.around) & (np.arange(len(self.middles)) > group[:, None]))
            at, cell = np.concatenate([at, at_group]), np.concatenate([cell, n_cells + around])
        places = np.concatenate([np.arange(n), at])
        return places, np.concatenate([home, cell]), np.repeat([_MEMBER, _OUTSIDE], [n, len(at)])


class _Block:
    """Held rows of a cell, the links found for them, and which of them are known to hang together."""

    def __init__(self, cosine: float):
        self.cosine, self.ids, self.rows = cosine, np.empty(0, np.int64), None
        self.links, self.part = np.empty(0, np.int64), np.empty(0, np.int64)

    def hold(self, ids: np.ndarray, rows: np.ndarray) -> None:
        self.ids = np.concatenate([self.ids, ids])
        self.rows = rows if self.rows is None else np.concatenate([self.rows, rows])
        self.links, self.part = np.zeros(len(self.ids), np.int64), np.arange(len(self.ids))

    def meet(self, ids: np.ndarray, rows: np.ndarray, inside: bool) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Rows with their number of links, and links (row, other row) that join what hung apart before."""
        near = rows @ self.rows.T >= self.cosine
        if inside:
            near &= ids[:, None] != self.ids
        else:
            self.links += near.sum(0)
        linked = np.flatnonzero(near.any(1))
        ends = []
        for i in linked.tolist():
            others = np.flatnonzero(near[i])
            parts, first = np.unique(self.part[others], return_index=True)
            if inside:
                own = self.part[np.searchsorted(self.ids, ids[i])]
                first = first[parts != own]
                parts = np.union1d(parts, own)
            ends += [(ids[i], self.ids[others[j]]) for j in first.tolist()]
            if len(parts) > 1:
                self.part[np.isin(self.part, parts)] = parts[0]
        yield ids[linked], near[linked].sum(1), np.array(ends, np.int64).reshape(-1, 2)


def _compare(batches: Iterable[pa.RecordBatch], cosine: float, width: int) -> Iterator[pa.RecordBatch]:
    """Links of each row, and pairs that hold the groups together, from rows sorted by cell, part and role."""

    def found(ids: np.ndarray, links: np.ndarray, ends: np.ndarray) -> pa.RecordBatch:
        rows = np.concatenate([ids, ends[:, 0]])
        others = pa.array(np.concatenate([np.zeros(len(ids), np.int64), ends[:, 1]]), mask=np.arange(len(rows)) < len(ids))
        return pa.RecordBatch.from_arrays([pa.array(rows), pa.array(np.concatenate([links, np.zeros(len(ends), np.int64)])), others], ["row", "links", "other"])

    none = np.empty((0, 2), np.int64)
    block, name = _Block(cosine), None
    for batch in batches:
        if not batch.num_rows:
            continue
        names = list(zip(*(batch[c].to_pylist() for c in ("label", "cell", "part", "role"))))
        cuts = [0, *(i for i in range(1, len(names)) if names[i] != names[i - 1]), len(names)]
        ids, rows = batch["row"].to_numpy(), unit_rows(batch["v"], width)
        for start, end in zip(cuts, cuts[1:]):
            *place, role = names[start]
            if place != name:
                yield found(block.ids[block.links > 0], block.links[block.links > 0], none)
                block, name = _Block(cosine), place
            if role == _MEMBER:
                block.hold(ids[start:end], rows[start:end])
            elif len(block.ids):
                for at in range(start, end, TILE):
                    tile = slice(at, min(end, at + TILE))
                    yield from (found(*x) for x in block.meet(ids[tile], rows[tile], role == _INSIDE))
    yield found(block.ids[block.links > 0], block.links[block.links > 0], none)


def group_near(vectors: DataFrame, cosine: float = 0.93, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """``id_col``, ``n_links`` and ``component_id`` of every row of ``vectors``.

    Rows with the same label are linked when the cosine of their vectors, in
    double precision, is ``cosine`` (above 0) or more; ``component_id`` is the
    smallest id that links reach. No link is below the threshold; few links
    between vectors near it can be missed (see ``MEETING``), none with a large
    group of copies. Rows with a null label, and vectors that are null, zero or
    hold null or non-finite components, are linked with nothing. Repeated rows
    are linked with each other. Vectors of different lengths raise an error.

    Cells and sample grow with the square root of the rows.
    """
    columns = [F.col(id_col).alias("id"), F.col(label_col).cast("string").alias("label"), F.col(vector_col).alias("v")]
    base = checkpoint(vectors.select(*columns, F.monotonically_increasing_id().alias("row")), "vectors")
    rows = usable(base.where("label is not null"), "v").select("row", "label", "v")
    n, least, width = rows.agg(F.count("*"), F.min(F.size("v")), F.max(F.size("v"))).first()
    if least != width:
        raise ValueError(f"vectors have from {least} to {width} components")
    if not n:
        return base.select(F.col("id").alias(id_col), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    n_cells = max(1, int(n**0.5 / 4))
    sample = rows.where(F.pmod(F.xxhash64("row"), F.lit(n)) < 64 * n_cells) if n > 64 * n_cells else rows
    sample = sample.select("label", "v").toArrow()
    cells = Cells(unit_rows(sample["v"], width), np.array(sample["label"].to_pylist(), object).astype(str), n_cells, cosine)
    n_cells = len(cells.centres)
    shared = vectors.sparkSession.sparkContext.broadcast(cells)

    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                labels = np.array(batch["label"].to_pylist(), object).astype(str)
                at, cell, role = shared.value.deal(unit_rows(batch["v"], width), labels)
                taken = batch.take(pa.array(at))
                yield pa.RecordBatch.from_arrays([*taken.columns, pa.array(cell.astype(np.int32)), pa.array(role.astype(np.int32))], ["row", "label", "v", "cell", "role"])

    placed_schema = StructType([*rows.schema, StructField("cell", IntegerType()), StructField("role", IntegerType())])
    dealt = checkpoint(rows.mapInArrow(deal, placed_schema), "vector-cells")
    members = dealt.where(F.col("role") == _MEMBER)
    sizes = checkpoint(members.groupBy("label", "cell").agg(F.count("*").alias("size"), F.min("row").alias("head")), "cell-sizes")
    # A cell is held in parts; members of ordinary cells visit their own part and those before it.
    placed = dealt.join(sizes, ["label", "cell"]).withColumn("parts", F.ceil(F.col("size") / HELD).cast("int"))
    placed = placed.withColumn("part", F.when(F.col("role") == _MEMBER, F.pmod(F.xxhash64("row"), "parts").cast("int")))

    def visit(last: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), last), lambda part: F.struct(part.alias("part"), F.lit(_OUTSIDE).alias("role")))

    own, inside = (F.struct("part", F.lit(role).alias("role")) for role in (_MEMBER, _INSIDE))
    turns = (
        F.when(F.col("role") == _OUTSIDE, visit(F.col("parts") - 1))
        .when((F.col("cell") >= n_cells) | (F.col("size") == 1), F.array(own))
        .when(F.col("part") == 0, F.array(own, inside))
        .otherwise(F.concat(F.array(own, inside), visit(F.col("part") - 1)))
    )
    met = placed.select("row", "label", "v", "cell", F.explode(turns).alias("turn")).select("row", "label", "v", "cell", "turn.part", "turn.role")
    place = ["label", "cell", "part"]
    found = met.repartition(*place).sortWithinPartitions(*place, "role", "row")
    found = checkpoint(found.mapInArrow(lambda it: _compare(it, cosine, width), "row long, links long, other long"), "near-vectors")

    grouped = members.where(F.col("cell") >= n_cells).join(sizes, ["label", "cell"])
    counts = found.select("row", "links").unionByName(grouped.select("row", (F.col("size") - 1).alias("links"))).groupBy("row").agg(F.sum("links").alias("links"))
    edges = found.where("other is not null").select(F.col("row").alias("a"), F.col("other").alias("b"))
    edges = edges.unionByName(grouped.where("row != head").select(F.col("row").alias("a"), F.col("head").alias("b")))
    parts = components(edges).withColumnRenamed("node", "row")
    named = base.select("id", "row").join(counts, "row", "left").join(parts, "row", "left").withColumn("component", F.coalesce("component", "row"))
    least_id = named.groupBy("component").agg(F.min("id").alias("component_id"))
    return named.join(least_id, "component").select(F.col("id").alias(id_col), F.coalesce("links", F.lit(0)).alias("n_links"), "component_id")
