"""Stored report tables on Parquet: two layouts that loads append to.

Two layouts serve the two kinds of question:

* the **station table**, with a folder for each station and sorted by time,
  for reports about one place over time; folders are named by a marked copy of
  the code, so that an empty code stays one;
* the **time table**, partitioned by year and month and sorted down to the
  minute, for maps of one instant and scans of a period.

Rows are rebalanced on the folder partition columns before writing (the
``rebalance`` hint): each folder is written by few tasks, so files stay few
and large, and adaptive execution splits a busy folder (a hub station, a
busy month) over several tasks instead of one.

Tables only grow: a load or a merge appends its rows, and readers take the
newest row of each key. A merge so writes as much as was delivered, wherever
its lines fall in time. Nothing stored is rewritten, so a stop at any moment
loses no row, and applying the same rows twice changes nothing. From time to
time :func:`fold` writes the newest rows alone to a new folder, which then
takes the table's place.

Every stored row keeps its load order; merged tables use ``_rank``, ``_seq`` and
``_line``: archive rows rank before feed lines, then ingest sequence or (batch,
line).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxspark.operators.dedupe import last_per_key

ORDER = ["_rank", "_seq", "_line"]
POSITION = ["longitude", "latitude"]
TIME_SORT = ["year", "month", "day", "hour", "minute"]


def write_station_table(df: DataFrame, path: str) -> None:
    """Append ``df`` with a folder for each station, each file sorted by time."""
    placed = df.withColumn("station_folder", F.expr("coalesce(concat('s-', station), 'none')"))
    ordered = placed.hint("rebalance", "station_folder").sortWithinPartitions("station_folder", *TIME_SORT)
    ordered.write.mode("append").partitionBy("station_folder").parquet(path)


def write_time_table(df: DataFrame, path: str, placed: bool = False) -> None:
    """Append ``df`` partitioned by year and month, each file sorted down to the minute.

    Rows ``placed`` by :func:`by_time` are written where they are.
    """
    ordered = (df if placed else df.hint("rebalance", "year", "month")).sortWithinPartitions(*TIME_SORT)
    ordered.write.mode("append").partitionBy("year", "month").parquet(path)


def by_time(df: DataFrame) -> DataFrame:
    """Rows dealt by time, so that each task has a stretch of it and all rows of a minute.

    Reducing by a key that holds the minute and writing the time table then need
    no further shuffle.
    """
    return df.repartitionByRange(*TIME_SORT)


def read_table(
    spark: SparkSession, path: str, columns: Sequence[str], schema, key: Sequence[str], order: Sequence[str] = ORDER, state: str | None = None
) -> DataFrame:
    """The newest row of each ``key``, with ``columns`` in the given order.

    ``state``, a condition on the load order, gives an earlier state of the
    table: only rows that meet it count.

    Only these columns, the key and the load order are read, and filters on key
    columns reach the scan. The declared schema keeps
    partition values as stored (no type inference turns a station code into a
    number).

    Each load wrote a key once at most, so rows are dealt by key as they are:
    reducing them before, too, would sort whole rows in every scan and drop few.
    """
    rows = spark.read.schema(schema).parquet(path).where(state or "true")
    rows = rows.select(*dict.fromkeys([*key, *columns, *order]))
    if not set(POSITION) & set(key):  # Spark groups by another form of floats, for which it would sort dealt rows twice
        rows = rows.repartition(*key)
    return last_per_key(rows, key, order).select(*columns)


def fold(spark: SparkSession, path: str, target: str, schema, key: Sequence[str], writer, order: Sequence[str] = ORDER) -> None:
    """Write the newest row of each key of the table at ``path`` to the new table ``target``."""
    writer(read_table(spark, path, [f.name for f in schema.fields], schema, key, order), target)


def with_order(df: DataFrame, rank: int, seq: str, line: str | None = None) -> DataFrame:
    """Attach the load order used to decide which row of a key is newer."""
    return df.withColumns(
        {
            "_rank": F.lit(rank).cast("int"),
            "_seq": F.col(seq).cast("long"),
            "_line": (F.col(line) if line else F.lit(0)).cast("long"),
        }
    )
