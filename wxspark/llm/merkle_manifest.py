"""Merkle manifest of a dataset: one digest for all rows, and a proof for each.

Rows are the leaves of one hash tree for each group, ordered by id; the groups'
top digests are the leaves of a last tree, whose top stands for the dataset.
Eight consecutive nodes have one parent.

A row's proof is the digests beside its way to the top. Each node first holds
the segment to its parent. Then nodes are joined with the nodes they point to,
which doubles the distance and joins the segments, until all point to the top:
the number of joins is the logarithm of the tree's depth. Rows take the way of
the run that they stand in, so only one node in eight takes part.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wxspark.llm.tables import checkpoint

#: Consecutive nodes that share a parent.
FAN = 8

_PATH = "array<struct<before:string,after:string>>"


def row_digest(*values: Column) -> Column:
    """SHA-256 of the values in order, as lowercase hex: each as its UTF-8 length, a colon and its text, a null as ``-``."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def proof_digest(path: str = "path") -> Column:
    """SHA-256 of all digests of a proof, from the row up, left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def folded_root(leaf: str, path: str = "path") -> Column:
    """The top digest that follows from a row's digest and its proof."""
    return F.aggregate(path, F.col(leaf), lambda below, step: F.sha2(F.concat(step["before"], below, step["after"]), 256))


def _numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with ``place``, from 0 in their ``group`` by ``order``, and ``size``, the group's rows.

    Rows are sorted in slices over all tasks, and a slice starts where the
    group's earlier ones end, so that no group is sorted as a whole.
    """
    by = [F.col(c).asc_nulls_first() for c in ["group", *order]]
    dealt = rows.repartitionByRange(*by).sortWithinPartitions(*by)
    dealt = checkpoint(dealt.select("*", F.spark_partition_id().alias("slice"), F.monotonically_increasing_id().alias("at")), "manifest-order")
    whole = Window.partitionBy("group")
    slices = dealt.groupBy("group", "slice").agg(F.count("*").alias("n"), F.min("at").alias("first"))
    slices = slices.select(
        F.col("group").alias("_group"),
        F.col("slice").alias("_slice"),
        (F.sum("n").over(whole.orderBy("slice")) - F.col("n") - F.col("first")).alias("shift"),
        F.sum("n").over(whole).alias("size"),
    )
    placed = dealt.join(slices, dealt["group"].eqNullSafe(slices["_group"]) & (dealt["slice"] == slices["_slice"]))
    return placed.select(*rows.columns, (F.col("at") + F.col("shift")).alias("place"), "size")


def _runs(nodes: DataFrame, height: int) -> DataFrame:
    """The parents of the ``nodes`` that aren't alone in their group, each with its ``members`` from left to right."""
    runs = nodes.where("size > 1").groupBy("group", F.floor(F.col("place") / FAN).alias("run"))
    held = runs.agg(F.array_sort(F.collect_list(F.struct("place", *[c for c in nodes.columns if c not in ("group", "place", "size")]))).alias("members"), F.max("size").alias("below"))
    return checkpoint(
        held.select(
            "group",
            F.col("run").alias("place"),
            F.ceil(F.col("below") / FAN).alias("size"),
            F.concat_ws(":", F.lit(height), "run", "group").alias("node"),
            F.sha2(F.array_join("members.digest", ""), 256).alias("digest"),
            "members",
        ),
        "manifest-runs",
    )


def _grow(leaves: DataFrame, height: int) -> tuple[list[DataFrame], DataFrame]:
    """The runs of every level above ``leaves``, and the top node of each group."""
    nodes, levels, tops = leaves, [], []
    core = ["group", "place", "size", "node", "digest"]
    most = leaves.agg(F.max("size")).first()[0] or 0
    while most > 1:
        tops.append(nodes.where("size = 1").select(*core))
        levels.append(_runs(nodes, height + len(levels) + 1))
        nodes, most = levels[-1].select(*core), -(-most // FAN)
    return levels, reduce(DataFrame.unionByName, tops, nodes.select(*core))


def _members(runs: DataFrame, *columns: str) -> DataFrame:
    """One row per member of ``runs``: its fields as ``member``, and ``step``, the digests beside it."""
    row = runs.select(*columns, "members.digest", F.posexplode("members").alias("i", "member"))
    before = F.array_join(F.slice("digest", F.lit(1), F.col("i")), "")
    after = F.array_join(F.slice("digest", F.col("i") + 2, F.lit(FAN)), "")
    return row.select(*columns, "member", F.struct(before.alias("before"), after.alias("after")).alias("step"))


def _ways_to_top(levels: list[DataFrame]) -> DataFrame:
    """``node`` and ``path``, the steps to the top, of every node under a run of ``levels``; each level is one higher."""
    steps = reduce(
        DataFrame.unionByName,
        [
            _members(runs, "node").select(F.col("member.node").alias("node"), F.col("node").alias("above"), F.array("step").alias("path"), F.lit(i).alias("height"))
            for i, runs in enumerate(levels)
        ],
    )
    reach = 1
    while reach < len(levels):
        steps = checkpoint(steps, "manifest-ways")
        # A node that another one reaches over this distance stands that high at least.
        onward = steps.where(F.col("height") >= reach).select(F.col("node").alias("_node"), F.col("above").alias("further"), F.col("path").alias("rest"))
        steps = steps.join(onward, F.col("above") == F.col("_node"), "left").select(
            "node", F.coalesce("further", "above").alias("above"), F.concat("path", F.coalesce("rest", F.array().cast(_PATH))).alias("path"), "height"
        )
        reach *= 2
    return steps.select("node", "path")


def manifest(rows: DataFrame, digest: Column, id_col: str = "doc_id", group_col: str = "lang", keep: tuple[str, ...] = ()) -> DataFrame:
    """``id_col``, the columns ``keep``, ``leaf``, ``subroot``, ``root`` and ``path`` of every row.

    ``digest`` gives a row's digest (see :func:`row_digest`); ``subroot`` stands
    for the row's group and ``root`` for all rows. ``path`` holds the digests
    left and right of each step to the root. :func:`folded_root` makes the root
    anew from it and from the digest of a copy of the row, and differs from
    ``root`` when the copy does.

    Groups and ids are taken in ascending order, nulls first; rows with the
    same id follow by digest, and equal rows each have a place of their own. A
    row alone in its group is the group's top itself. No rows give no rows.
    """
    spark = rows.sparkSession
    item = F.struct(F.col(id_col).alias("id"), *[F.col(c).alias(f"kept_{i}") for i, c in enumerate(keep)])
    leaves = checkpoint(rows.select(F.col(group_col).cast("string").alias("group"), digest.alias("digest"), item.alias("item")), "manifest-leaves")
    leaves = _numbered(leaves, ["item.id", "digest"]).withColumn("node", F.concat_ws(":", F.lit(0), "place", "group"))
    levels, tops = _grow(leaves, 0)
    tops = checkpoint(tops.select("group", "node", "digest"), "manifest-tops")
    last = _numbered(tops.select(F.lit("").alias("group"), F.col("group").alias("name"), "node", "digest"), ["name"])
    last_levels, top = _grow(last, len(levels))
    found = top.first()
    root = found["digest"] if found else None

    # Rows with neighbours start from their run, the others from themselves.
    alone = leaves.where("size = 1").select("group", "node", "item", F.col("digest").alias("leaf"), F.array().cast(_PATH).alias("own"))
    if levels:
        inner = _members(levels[0], "group", "node")
        alone = alone.unionByName(inner.select("group", "node", "member.item", F.col("member.digest").alias("leaf"), F.array("step").alias("own")))
    if levels[1:] or last_levels:
        ways = _ways_to_top(levels[1:] + last_levels)
        alone = alone.join(ways.withColumnRenamed("node", "_node"), F.col("node") == F.col("_node"), "left")
        alone = alone.withColumn("own", F.concat("own", F.coalesce("path", F.array().cast(_PATH))))
    subroots = tops.select(F.col("group").alias("_group"), F.col("digest").alias("subroot"))
    return alone.join(subroots, F.col("group").eqNullSafe(F.col("_group"))).select(
        F.col("item.id").alias(id_col),
        *[F.col(f"item.kept_{i}").alias(c) for i, c in enumerate(keep)],
        "leaf",
        "subroot",
        F.lit(root).cast("string").alias("root"),
        F.col("own").alias("path"),
    )
