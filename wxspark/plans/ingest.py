"""Loading the raw feed into the stored tables, merging later deliveries, and
resuming an interrupted merge.

The loader parses every feed line (see :mod:`wxspark.sources.feed`), applies
a table's key rule (the last-loaded line per key wins, whole) and writes the
table in its layout. Three keys exist:

* station, position and day (the station table; one report a day survives);
* minute across all stations (the historical time table; stations reporting
  in the same minute overwrite each other);
* station and minute (loses only true repeats).

CSV deliveries fill the station table and the time table from one parse. A
later load counts as newer than an earlier one.

Merging applies delivered lines to a stored table: archive rows count as
older than every feed line, feed lines are ordered by (batch_id, line_no),
and the newest row per key replaces the older one whole. Merged rows are
appended and the newest is taken on read (see :mod:`wxspark.sources.store`). A
resumable merge records each applied batch in a log beside the table after the
batch's data is committed; a restart skips logged batches, and because applying
a batch twice changes nothing, a stop between the data commit and the log entry
is harmless.
"""

from __future__ import annotations

import math
import time

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wxspark import schema as S
from wxspark.operators.dedupe import (
    MINUTE_KEY,
    STATION_DAY_KEY,
    STATION_MINUTE_KEY,
    last_per_key,
    last_per_station_day,
    last_per_station_minute,
)
from wxspark.paths import checkpoint, fresh_dir
from wxspark.sources import feed, repair, store, tables

LOADED_COLUMNS = S.REPORT_COLUMNS + ["batch_id", "line_no"]
LOADED_SCHEMA = T.StructType(
    [T.StructField(n, t) for n, t in S.REPORT_FIELDS]
    + [T.StructField("batch_id", T.LongType()), T.StructField("line_no", T.IntegerType())]
)
MERGED_COLUMNS = S.REPORT_COLUMNS + ["source"]
STORED_SCHEMA = T.StructType(
    [T.StructField(n, t) for n, t in S.REPORT_FIELDS]
    + [
        T.StructField("source", T.StringType()),
        T.StructField("_rank", T.IntegerType()),
        T.StructField("_seq", T.LongType()),
        T.StructField("_line", T.LongType()),
    ]
)
STORED_COLUMNS = [f.name for f in STORED_SCHEMA.fields]
LOG_SCHEMA = T.StructType([T.StructField("step", T.StringType()), T.StructField("batch_id", T.LongType())])


# ---- initial loads -------------------------------------------------------------

LINE_ORDER = ["batch_id", "line_no"]


def load_feed(lines: DataFrame, key, drop_null_keys: bool = False) -> DataFrame:
    """Parsed feed lines reduced to the last-loaded line per ``key``."""
    parsed = feed.parse_lines(lines)
    return last_per_key(parsed, key, LINE_ORDER, drop_null_keys=drop_null_keys).select(*LOADED_COLUMNS)


def ingest_station_day_table(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """Load the feed into the station table: last-loaded line per station, position and day."""
    target = path or fresh_dir(spark, "station-day-table")
    store.write_station_table(load_feed(tables.feed_lines(spark, base_dir), STATION_DAY_KEY, drop_null_keys=True), target)
    return store.read_table(spark, target, LOADED_COLUMNS, LOADED_SCHEMA, STATION_DAY_KEY, LINE_ORDER)


def ingest_minute_table(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """Load the feed into the time table keyed by minute only (stations overwrite each other)."""
    target = path or fresh_dir(spark, "minute-table")
    store.write_time_table(load_feed(tables.feed_lines(spark, base_dir), MINUTE_KEY), target)
    return store.read_table(spark, target, LOADED_COLUMNS, LOADED_SCHEMA, MINUTE_KEY, LINE_ORDER)


def ingest_station_minute_table(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """Load the feed into the time table keyed by station and minute."""
    target = path or fresh_dir(spark, "station-minute-table")
    store.write_time_table(load_feed(tables.feed_lines(spark, base_dir), STATION_MINUTE_KEY), target)
    return store.read_table(spark, target, LOADED_COLUMNS, LOADED_SCHEMA, STATION_MINUTE_KEY, LINE_ORDER)


REPAIRED_SCHEMA = T.StructType([*LOADED_SCHEMA.fields, T.StructField("repaired", T.BooleanType())])


def repair_feed_lines(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """Load the feed with repaired times and station codes; returns the rows that a repair brought in.

    The station-minute table goes to ``path`` and the lines that stay rejected
    to ``<path>_rejected``.
    """
    target = path or fresh_dir(spark, "repaired-table")
    lines = feed.distinct_lines(tables.feed_lines(spark, base_dir))
    lines = checkpoint(repair.repair_lines(lines, tables.station_list(spark, base_dir)), "repaired-lines")
    feed.rejected_lines(lines).write.mode("append").parquet(f"{target}_rejected")
    parsed = feed.parse_lines(lines, dedupe=False, keep=("repaired",))
    store.write_time_table(last_per_key(parsed, STATION_MINUTE_KEY, LINE_ORDER), target)
    loaded = store.read_table(spark, target, [*LOADED_COLUMNS, "repaired"], REPAIRED_SCHEMA, STATION_MINUTE_KEY, LINE_ORDER)
    return loaded.where("repaired").drop("repaired")


# ---- CSV deliveries --------------------------------------------------------------

DELIVERED_ORDER = ["loaded_at", *LINE_ORDER]
DELIVERED_SCHEMA = T.StructType([*LOADED_SCHEMA.fields, T.StructField("loaded_at", T.LongType())])


def load_csv(spark: SparkSession, csv_path: str | list[str], station_table: str, time_table: str) -> None:
    """Load delivered CSV files into the station table and the time table, from one parse.

    The station table keeps the last-loaded line per station, position and day,
    the time table the last per minute across all stations. Files count in the
    order of their paths, and a later load as newer than all earlier ones, so
    loading the same files again changes neither table.
    """
    loaded_at = F.lit(time.time_ns()).cast("long").alias("loaded_at")
    parsed = checkpoint(feed.parse_lines(feed.read_feed_csv(spark, csv_path), dedupe=False).select("*", loaded_at), "parsed-deliveries")
    store.write_station_table(last_per_key(parsed, STATION_DAY_KEY, DELIVERED_ORDER, drop_null_keys=True), station_table)
    store.write_time_table(last_per_key(parsed, MINUTE_KEY, DELIVERED_ORDER), time_table)


def read_station_table(spark: SparkSession, path: str, columns: list[str] = S.REPORT_COLUMNS) -> DataFrame:
    """Reports of the station table that :func:`load_csv` fills."""
    return store.read_table(spark, path, columns, DELIVERED_SCHEMA, STATION_DAY_KEY, DELIVERED_ORDER)


def read_time_table(spark: SparkSession, path: str, columns: list[str] = S.REPORT_COLUMNS) -> DataFrame:
    """Reports of the time table that :func:`load_csv` fills."""
    return store.read_table(spark, path, columns, DELIVERED_SCHEMA, MINUTE_KEY, DELIVERED_ORDER)


# ---- merging deliveries into a stored table -------------------------------------


def archive_rows(observations: DataFrame, rule) -> DataFrame:
    """Archive rows reduced by ``rule``, with source and load order attached."""
    kept = rule(observations)
    return store.with_order(kept, 0, "ingest_seq").withColumn("source", F.lit("observations")).select(
        *STORED_COLUMNS
    )


def feed_rows(parsed: DataFrame) -> DataFrame:
    """Parsed feed lines as stored rows: newer than any archive row, ordered by batch and line."""
    return store.with_order(parsed, 1, "batch_id", "line_no").withColumn("source", F.lit("metar_feed")).select(
        *STORED_COLUMNS
    )


class StationMinuteTable:
    """The station-minute time table (partitioned by year and month)."""

    key = STATION_MINUTE_KEY
    writer = staticmethod(store.write_time_table)
    rule = staticmethod(last_per_station_minute)

    #: Dealing rows by time goes over them twice, first to find how they spread.
    passes = 2

    @staticmethod
    def reduce_and_write(rows: DataFrame, reduced, path: str) -> None:
        store.write_time_table(reduced(store.by_time(rows)), path, placed=True)

    @staticmethod
    def feed_filter(parsed: DataFrame) -> DataFrame:
        return parsed


class StationDayTable:
    """The station table keyed by station, position and day (partitioned by station)."""

    key = STATION_DAY_KEY
    writer = staticmethod(store.write_station_table)
    rule = staticmethod(last_per_station_day)
    passes = 1

    @staticmethod
    def reduce_and_write(rows: DataFrame, reduced, path: str) -> None:
        # One report a day is left, so reducing first moves less.
        store.write_station_table(reduced(rows), path)

    @staticmethod
    def feed_filter(parsed: DataFrame) -> DataFrame:
        return parsed.where(F.col("longitude").isNotNull() & F.col("latitude").isNotNull())


def create_table(spark: SparkSession, path: str, observations: DataFrame, layout) -> None:
    """Start a stored table with the archive under the layout's key rule.

    When this was stopped halfway, or before it was logged, it can run again.
    """
    layout.reduce_and_write(observations, lambda rows: archive_rows(rows, layout.rule), path)


def apply_lines(path: str, parsed: DataFrame, layout) -> None:
    """Merge parsed feed lines into the table; only the newest line of each key is written.

    Copies of a line have one key and load order, so they may come along. Parsing
    costs more than reading its result, so a layout that goes over the lines more
    than once finds them parsed, on the executors' disks.
    """
    rows = feed_rows(layout.feed_filter(parsed))
    if layout.passes > 1:
        rows = rows.persist(StorageLevel.DISK_ONLY)
    try:
        layout.reduce_and_write(rows, lambda rows: last_per_key(rows, layout.key, store.ORDER), path)
    finally:
        rows.unpersist()


def read_merged(
    spark: SparkSession, path: str, layout=StationMinuteTable, columns: list[str] = MERGED_COLUMNS, archive_only: bool = False
) -> DataFrame:
    """The current rows of a merged table, or with ``archive_only`` those before any delivery."""
    return store.read_table(spark, path, columns, STORED_SCHEMA, layout.key, state="_rank = 0" if archive_only else None)


def fold_table(spark: SparkSession, path: str, target: str, layout=StationMinuteTable) -> None:
    """Write a merged table without its replaced rows to ``target``, with its log of applied batches.

    Merges go on with ``target``; the table at ``path`` stays as it is.
    """
    base, done = applied_steps(spark, path)
    store.fold(spark, path, target, STORED_SCHEMA, layout.key, layout.writer)
    done.write.mode("append").parquet(_log_path(target))
    if base:
        log_base(spark, target)


def upsert_feed_batches(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """Merge every delivered batch into the station-minute table built from the archive."""
    target = path or fresh_dir(spark, "station-minute-merged")
    create_table(spark, target, tables.observations(spark, base_dir), StationMinuteTable)
    apply_lines(target, feed.parse_lines(tables.feed_lines(spark, base_dir), dedupe=False), StationMinuteTable)
    return read_merged(spark, target)


def upsert_station_day_table(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """Merge the delivered feed into the station table keyed by station, position and day."""
    target = path or fresh_dir(spark, "station-day-merged")
    create_table(spark, target, tables.observations(spark, base_dir), StationDayTable)
    apply_lines(target, feed.parse_lines(tables.feed_lines(spark, base_dir)), StationDayTable)
    return read_merged(spark, target, StationDayTable)


# ---- resumable merge ---------------------------------------------------------------

#: Commits in which a run applies a long backlog.
COMMITS = 4


def _log_path(path: str) -> str:
    return path.rstrip("/") + "_applied"


def applied_steps(spark: SparkSession, path: str) -> tuple[bool, DataFrame]:
    """Whether the table has its archive rows, and the ``batch_id`` of every applied batch, from the table's log."""
    try:
        log = spark.read.schema(LOG_SCHEMA).parquet(_log_path(path))
    except AnalysisException as err:  # a table that was never started has no log yet
        if "PATH_NOT_FOUND" not in str(err):
            raise
        log = spark.createDataFrame([], LOG_SCHEMA)
    return not log.where("step = 'base'").isEmpty(), log.where("step = 'batch'")


def log_base(spark: SparkSession, path: str) -> None:
    """Record that the table has its archive rows, after they are committed."""
    spark.createDataFrame([("base", None)], LOG_SCHEMA).coalesce(1).write.mode("append").parquet(_log_path(path))


def resume_merge(
    spark: SparkSession,
    path: str,
    observations: DataFrame,
    lines: DataFrame,
    batches: DataFrame,
    stop_after: int | None = None,
    layout=StationMinuteTable,
    batches_per_commit: int = 64,
) -> int:
    """Apply delivered batches in batch_id order, committing whole batches only.

    Takes every batch that ``batches`` or ``lines`` name and the log doesn't.
    ``batches_per_commit`` of them are applied together and logged after their
    data is written, so a stop never leaves half a batch recorded, and applying
    an unlogged commit again changes nothing. A long backlog is applied in larger
    commits, ``COMMITS`` at most, so that the passes over ``lines`` don't grow in
    number with it. With ``stop_after`` the run stops after that many batches, as
    an interrupted run would. Returns the number of batches applied in this run.
    """
    base, done = applied_steps(spark, path)
    if not base:
        create_table(spark, path, observations, layout)
        log_base(spark, path)
    named = batches.select("batch_id").unionByName(lines.select("batch_id")).distinct()
    pending = checkpoint(named.join(done.select("batch_id"), "batch_id", "left_anti"), "pending-batches")
    waiting = pending.count()
    total = waiting if stop_after is None else min(stop_after, waiting)
    size = max(batches_per_commit, math.ceil(total / COMMITS))
    applied, later = 0, pending
    while applied < total:
        commit = later.orderBy("batch_id").limit(min(size, total - applied))
        first, last, n = commit.agg(F.min("batch_id"), F.max("batch_id"), F.count("*")).first()
        chosen = pending.where(F.col("batch_id").between(first, last))
        delivered = lines.where(F.col("batch_id").between(first, last)).join(chosen, "batch_id", "left_semi")
        apply_lines(path, feed.parse_lines(delivered, dedupe=False), layout)
        chosen.select(F.lit("batch").alias("step"), "batch_id").coalesce(1).write.mode("append").parquet(_log_path(path))
        applied, later = applied + n, pending.where(F.col("batch_id") > last)
    return applied


def resume_feed_ingest(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """The feed merge run as a resumable job: stopped halfway, then restarted to the end."""
    target = path or fresh_dir(spark, "station-minute-resumed")
    obs = tables.observations(spark, base_dir)
    lines = tables.feed_lines(spark, base_dir)
    batches = tables.feed_batches(spark, base_dir)
    total = batches.select("batch_id").distinct().count()
    resume_merge(spark, target, obs, lines, batches, stop_after=total // 2)
    resume_merge(spark, target, obs, lines, batches)
    return read_merged(spark, target)
