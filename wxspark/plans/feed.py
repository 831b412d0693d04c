"""Feed jobs: typed rows, rejected lines, bad tokens, deliveries and delays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxspark.operators import quality
from wxspark.paths import fresh_dir
from wxspark.sources import feed, tables


def parse_feed_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every kept feed line as a typed report row (batch_id, line_no, 35 columns)."""
    return feed.parse_lines(tables.feed_lines(spark, base_dir))


def quarantine(lines: DataFrame, path: str) -> DataFrame:
    """Write the rejected lines, with their reason, to ``path`` and read them back."""
    feed.rejected_lines(lines).write.mode("errorifexists").parquet(path)
    return lines.sparkSession.read.parquet(path)


def quarantine_feed_rows(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """The feed lines the loader rejects, written to a quarantine folder for repair."""
    target = path or fresh_dir(spark, "feed-quarantine")
    return quarantine(tables.feed_lines(spark, base_dir), target).select(
        "batch_id", "line_no", "station", "valid", "reason"
    )


def feed_bad_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per numeric feed field, each token a strict load would refuse, with its line count."""
    return feed.bad_tokens(tables.feed_lines(spark, base_dir)).select("field", "token", "lines")


def feed_batch_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each delivered file reconciled with its lines; re-deliveries flagged."""
    return quality.feed_batch_status(tables.feed_batches(spark, base_dir), tables.feed_lines(spark, base_dir))


def late_reports(spark: SparkSession, base_dir: str, late_minutes: int = quality.LATE_MINUTES) -> DataFrame:
    """Feed lines that arrived more than a day after the time they report."""
    parsed = feed.parse_lines(tables.feed_lines(spark, base_dir))
    delays = quality.line_delays(parsed, tables.feed_batches(spark, base_dir))
    return delays.where(F.col("delay_minutes") > late_minutes)


def station_code_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feed station codes that differ from their trimmed upper-case form."""
    return quality.station_code_variants(tables.feed_lines(spark, base_dir), tables.station_list(spark, base_dir))
