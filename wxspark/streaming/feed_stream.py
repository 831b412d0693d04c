"""Structured Streaming over delivered feed files.

A landing folder receives one Parquet file (or folder of files) per delivered
batch, in delivery order; the stream reads a bounded amount of data per
trigger, in however many files and whatever their time stamps. A delivery of many files can span
triggers, so every result counts a line, (batch_id, line_no), once over all of
them.

Results are kept exactly once across restarts:

* stateful aggregations (hourly blend, hourly coverage) keep their state in
  the query's checkpoint; each micro-batch's updated keys go to a changelog
  table under ``epoch=<id>``, rewritten whole if the epoch is replayed, and
  the current table is the newest changelog row per key;
* monthly statistics and late lines write their few columns of each line to
  an epoch partition the same way, and are reduced on read, where copies of a
  line are dropped;
* the station-minute merge appends each micro-batch to a table whose newest
  rows count, so a replayed epoch changes nothing.

Every query is started with ``availableNow``: it processes what has landed
and stops, and a later run continues from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxspark.operators import blend, quality
from wxspark.operators.dedupe import last_per_key
from wxspark.plans import ingest
from wxspark.schema import FEED_LINE_SCHEMA
from wxspark.sources import feed

HOUR_KEY = ["year", "month", "day", "hour"]
STATION_HOUR_KEY = ["station", *HOUR_KEY]
MONTH_KEY = ["station", "year", "month"]


#: Size of the files that a micro-batch takes. Deliveries are small, so a backlog of
#: thousands needs few micro-batches.
TRIGGER_BYTES = 128 * 1024 * 1024


def feed_line_stream(spark: SparkSession, landing: str) -> DataFrame:
    """Raw feed lines as a stream, reading the landing folder in arrival order.

    A micro-batch takes files of up to ``TRIGGER_BYTES`` together. Files count
    however old their time stamps are; by default Spark skips those a week older
    than the newest.
    """
    return (
        spark.readStream.schema(FEED_LINE_SCHEMA)
        .option("maxBytesPerTrigger", TRIGGER_BYTES)
        .option("maxFileAge", "36500d")
        .option("recursiveFileLookup", "true")
        .parquet(landing)
    )


def _run(writer, checkpoint: str, name: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).queryName(name).trigger(availableNow=True).start()
    query.awaitTermination()


def _write_epoch(df: DataFrame, path: str, epoch_id: int) -> None:
    (
        df.withColumn("epoch", F.lit(epoch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("epoch")
        .parquet(path)
    )


def read_changelog(spark: SparkSession, path: str, key: list[str], columns: list[str]) -> DataFrame:
    """Current table of a changelog: the newest epoch's row per key."""
    log = spark.read.parquet(path)
    return last_per_key(log.select(*key, *[c for c in columns if c not in key], "epoch"), key, ["epoch"]).select(
        *columns
    )


# ---- station-minute merge ---------------------------------------------------------


def merge_stream(
    spark: SparkSession,
    landing: str,
    table: str,
    quarantine: str,
    checkpoint: str,
    observations: DataFrame | None = None,
) -> None:
    """Apply landed deliveries to the station-minute table, quarantining rejected lines.

    The table is created from ``observations`` on the first run. Each
    micro-batch is merged (newest report per station-minute wins) and its
    rejected lines are written under the epoch in the quarantine folder.
    """
    base, _ = ingest.applied_steps(spark, table)
    if not base:
        if observations is None:
            raise ValueError("the first run needs the archive to create the table")
        ingest.create_table(spark, table, observations, ingest.StationMinuteTable)
        ingest.log_base(spark, table)

    def apply(batch: DataFrame, epoch_id: int) -> None:
        _write_epoch(feed.rejected_lines(batch), quarantine, epoch_id)
        ingest.apply_lines(table, feed.parse_lines(batch, dedupe=False), ingest.StationMinuteTable)

    _run(feed_line_stream(spark, landing).writeStream.foreachBatch(apply), checkpoint, "feed_to_station_minute")


def read_merged(spark: SparkSession, table: str) -> DataFrame:
    return ingest.read_merged(spark, table)


# ---- hourly blend and coverage (stateful aggregations) -----------------------------


def _kept_temperatures(stream: DataFrame) -> DataFrame:
    parsed = feed.parse_lines(stream, dedupe=False)
    ok = F.lit(True)
    for c in ("longitude", "latitude", "temperature_fahrenheit"):
        ok = ok & F.col(c).isNotNull() & (F.col(c) != 0)
    return parsed.where(ok).select(
        "station",
        *HOUR_KEY,
        "minute",
        "batch_id",
        "line_no",
        F.col("temperature_fahrenheit").cast("double").alias("value"),
        F.col("longitude").cast("double").alias("longitude"),
        F.col("latitude").cast("double").alias("latitude"),
    )


BLEND_COLUMNS = [*STATION_HOUR_KEY, "value", "readings", "longitude", "latitude"]
COVERAGE_COLUMNS = [*HOUR_KEY, "stations", "readings", "min_value", "max_value"]


def hourly_blend_stream(spark: SparkSession, landing: str, out: str, checkpoint: str) -> None:
    """Maintain each station-hour's blended temperature; late lines revise their hour.

    State per station-hour is the set of its readings (a copy of a line counts
    once); the fold orders them by minute, then batch and line.
    """
    kept = _kept_temperatures(feed_line_stream(spark, landing))
    folded = blend.fold_half(kept, STATION_HOUR_KEY, ("minute", "batch_id", "line_no"), distinct=True)
    writer = folded.writeStream.outputMode("update").foreachBatch(
        lambda df, epoch: _write_epoch(df.select(*BLEND_COLUMNS), out, epoch)
    )
    _run(writer, checkpoint, "hourly_blend")


def read_hourly_blend(spark: SparkSession, out: str) -> DataFrame:
    return read_changelog(spark, out, STATION_HOUR_KEY, BLEND_COLUMNS)


def snapshot_coverage_stream(spark: SparkSession, landing: str, out: str, checkpoint: str) -> None:
    """Maintain per hour: reporting stations, kept lines and the temperature range."""
    kept = _kept_temperatures(feed_line_stream(spark, landing))
    agg = kept.groupBy(*HOUR_KEY).agg(
        F.size(F.collect_set("station")).cast("long").alias("stations"),
        F.size(F.collect_set(F.struct("batch_id", "line_no"))).cast("long").alias("readings"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )
    writer = agg.writeStream.outputMode("update").foreachBatch(
        lambda df, epoch: _write_epoch(df.select(*COVERAGE_COLUMNS), out, epoch)
    )
    _run(writer, checkpoint, "snapshot_coverage")


def read_snapshot_coverage(spark: SparkSession, out: str) -> DataFrame:
    return read_changelog(spark, out, HOUR_KEY, COVERAGE_COLUMNS)


# ---- results reduced on read (narrow lines per epoch) --------------------------------

LINE_KEY = ["batch_id", "line_no"]


def monthly_stats_stream(spark: SparkSession, landing: str, out: str, checkpoint: str) -> None:
    """Keep the temperature readings of every station-month; late lines count in their month."""

    def readings(batch: DataFrame, epoch_id: int) -> None:
        value = F.col("temperature_fahrenheit").cast("double").alias("value")
        _write_epoch(feed.parse_lines(batch).select(*MONTH_KEY, *LINE_KEY, value).where("value is not null"), out, epoch_id)

    _run(feed_line_stream(spark, landing).writeStream.foreachBatch(readings), checkpoint, "monthly_stats")


def read_monthly_stats(spark: SparkSession, out: str) -> DataFrame:
    """Current monthly statistics of the readings, each line counted once."""
    return (
        spark.read.parquet(out)
        .dropDuplicates(LINE_KEY)
        .groupBy(*MONTH_KEY)
        .agg(
            F.count("value").alias("n"),
            F.avg("value").alias("mean"),
            F.min("value").alias("min"),
            F.max("value").alias("max"),
            F.stddev_pop("value").alias("std"),
        )
    )


def late_reports_stream(spark: SparkSession, landing: str, batches: DataFrame, out: str, checkpoint: str) -> None:
    """Keep the delay of every kept line."""

    def delays(batch: DataFrame, epoch_id: int) -> None:
        _write_epoch(quality.line_delays(feed.parse_lines(batch), batches).select(*LINE_KEY, "delay_minutes"), out, epoch_id)

    _run(feed_line_stream(spark, landing).writeStream.foreachBatch(delays), checkpoint, "late_reports")


def read_late_reports(spark: SparkSession, out: str) -> DataFrame:
    """Per delivery: kept lines, lines more than a day late, and the greatest delay."""
    return (
        spark.read.parquet(out)
        .dropDuplicates(LINE_KEY)
        .groupBy("batch_id")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if(F.col("delay_minutes") > quality.LATE_MINUTES).alias("late_lines"),
            F.max("delay_minutes").cast("long").alias("max_delay_minutes"),
        )
    )
