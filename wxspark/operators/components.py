"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxspark.paths import checkpoint


def connected(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the least node that links reach, for every row of ``nodes`` (``node``).

    ``links`` has ``a`` and ``b``, in either order. In each round a node takes
    the least component around it and then that component's own, so long chains
    need few rounds. Every round is written to the shared folder.
    """
    both = checkpoint(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = checkpoint(nodes.select("node", F.col("node").alias("component")), "components")
    while True:
        around = both.join(labels, F.col("b") == F.col("node")).groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near"))
        # ``least`` skips the null of a node without links.
        stepped = checkpoint(labels.join(around, "node", "left").select("node", "component", F.least("component", "near").alias("next")), "components")
        if stepped.where("next != component").isEmpty():
            return labels
        above = stepped.select(F.col("node").alias("next"), F.col("next").alias("above"))
        labels = checkpoint(stepped.join(above, "next").select("node", F.col("above").alias("component")), "components")
