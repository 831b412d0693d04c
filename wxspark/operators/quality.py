"""Archive and feed checks: repeats, conflicts, coverage, positions and deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wxspark.functions.calendar import report_time_ntz, report_time_utc
from wxspark.functions.geo import haversine_km
from wxspark.schema import INDICATORS, REPORT_COLUMNS
from wxspark.sources.feed import NULL_MARKER, distinct_lines

STATION_MINUTE = ["station", "year", "month", "day", "hour", "minute"]
# A line is late when it arrives more than a day (in minutes) after its report time.
LATE_MINUTES = 1440


def distinct_reports(observations: DataFrame) -> DataFrame:
    """Distinct report contents (all 35 columns, NULLs equal) with their row count.

    Repeats collapse map-side, so the shuffle carries each content once per task.
    """
    return observations.groupBy(*REPORT_COLUMNS).agg(
        F.count(F.lit(1)).alias("_rows"), F.max("ingest_seq").alias("_last_seq")
    )


def conflicting_readings(observations: DataFrame) -> DataFrame:
    """Station-minutes reported more than once: copies, distinct versions, spread, last load."""
    versions = distinct_reports(
        observations.select("ingest_seq", *REPORT_COLUMNS)
    )
    temp = F.col("temperature_fahrenheit").cast("double")
    return (
        versions.groupBy(*STATION_MINUTE)
        .agg(
            F.sum("_rows").alias("rows"),
            F.count(F.lit(1)).alias("versions"),
            (F.max(temp) - F.min(temp)).alias("temperature_spread"),
            F.max("_last_seq").alias("last_seq"),
        )
        .where(F.col("rows") >= 2)
    )


def key_loss_summary(observations: DataFrame) -> DataFrame:
    """Per year: rows, distinct keys of each storage key, and exact repeats.

    Distinct key counts are the same over distinct contents as over rows, so
    everything is counted after one collapse of repeated contents.
    """
    contents = distinct_reports(observations)
    has_pos = F.col("longitude").isNotNull() & F.col("latitude").isNotNull()
    station_day = F.when(
        has_pos, F.struct("station", "longitude", "latitude", "month", "day")
    )
    return contents.groupBy("year").agg(
        F.sum("_rows").alias("rows"),
        F.count_distinct(station_day).alias("station_day_keys"),
        F.count_distinct(F.struct("month", "day", "hour", "minute")).alias("minute_keys"),
        F.count_distinct(F.struct("station", "month", "day", "hour", "minute")).alias(
            "station_minute_keys"
        ),
        (F.sum("_rows") - F.count(F.lit(1))).alias("exact_repeats"),
    )


def indicator_profile(observations: DataFrame, indicators=INDICATORS) -> DataFrame:
    """Per indicator: rows, NULLs, zeros, min, max, mean and share of zeros, in one scan."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for name in indicators:
        v = F.col(name).cast("double")
        aggs += [
            F.count(v).alias(f"{name}__values"),
            F.count(F.when(v == 0, 1)).alias(f"{name}__zeros"),
            F.min(v).alias(f"{name}__min"),
            F.max(v).alias(f"{name}__max"),
            F.avg(v).alias(f"{name}__mean"),
        ]
    wide = observations.agg(*aggs)
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(name).alias("indicator"),
                    F.col(f"{name}__values").alias("values"),
                    F.col(f"{name}__zeros").alias("zeros"),
                    F.col(f"{name}__min").alias("min"),
                    F.col(f"{name}__max").alias("max"),
                    F.col(f"{name}__mean").alias("mean"),
                )
                for name in indicators
            ]
        )
    ).alias("r")
    return wide.select("_rows", rows).select(
        "r.indicator",
        F.col("_rows").alias("rows"),
        (F.col("_rows") - F.col("r.values")).alias("nulls"),
        "r.zeros",
        "r.min",
        "r.max",
        "r.mean",
        F.try_divide(F.col("r.zeros").cast("double"), F.col("r.values")).alias("zero_share"),
    )


def station_year_coverage(observations: DataFrame) -> DataFrame:
    """Per station and year: reports, distinct days and hours, first and last report."""
    t = report_time_ntz()
    return observations.groupBy("station", "year").agg(
        F.count(F.lit(1)).alias("reports"),
        F.count_distinct("month", "day").alias("days"),
        F.count_distinct("month", "day", "hour").alias("hours"),
        F.min(t).alias("first_report"),
        F.max(t).alias("last_report"),
    )


def station_position_history(observations: DataFrame) -> DataFrame:
    """Each position a station reported from, first and last use, ranked by first use."""
    t = report_time_ntz()
    pos = (
        observations.where(F.col("longitude").isNotNull() & F.col("latitude").isNotNull())
        .groupBy("station", "longitude", "latitude")
        .agg(F.count(F.lit(1)).alias("reports"), F.min(t).alias("first_seen"), F.max(t).alias("last_seen"))
    )
    w = Window.partitionBy("station").orderBy("first_seen", "longitude", "latitude")
    return pos.withColumn("position_rank", F.row_number().over(w).cast("int"))


def catalog_reconciliation(stations: DataFrame, observations: DataFrame) -> DataFrame:
    """Codes in the catalog or the reports: catalogued?, reports, positions, furthest stray."""
    positions = observations.groupBy("station", "longitude", "latitude").agg(
        F.count(F.lit(1)).alias("_n")
    )
    cat = stations.select(
        "station", F.col("longitude").alias("_clon"), F.col("latitude").alias("_clat")
    )
    with_cat = positions.join(cat, "station", "left")
    has_pos = F.col("longitude").isNotNull() & F.col("latitude").isNotNull()
    offset = F.when(
        has_pos & F.col("_clon").isNotNull(),
        haversine_km("_clat", "_clon", "latitude", "longitude"),
    )
    reported = with_cat.groupBy("station").agg(
        F.sum("_n").alias("reports"),
        F.count(F.when(has_pos, 1)).alias("positions"),
        F.max(offset).alias("max_offset_km"),
    )
    listed = stations.select("station", F.lit(True).alias("in_catalog")).distinct()
    both = listed.join(reported, "station", "full_outer")
    return both.select(
        "station",
        F.coalesce(F.col("in_catalog"), F.lit(False)).alias("in_catalog"),
        F.coalesce(F.col("reports"), F.lit(0)).cast("long").alias("reports"),
        F.coalesce(F.col("positions"), F.lit(0)).cast("long").alias("positions"),
        F.when(F.col("in_catalog"), F.col("max_offset_km")).alias("max_offset_km"),
    )


def station_code_variants(lines: DataFrame, stations: DataFrame) -> DataFrame:
    """Raw feed station codes that differ from their trimmed upper-case form."""
    src = distinct_lines(lines).where(
        F.col("station").isNotNull() & (F.col("station") != NULL_MARKER)
    )
    variants = (
        src.groupBy(F.col("station").alias("raw"))
        .agg(F.count(F.lit(1)).alias("lines"))
        .withColumn("normalized", F.upper(F.regexp_replace("raw", r"^\s+|\s+$", "")))
        .where(F.col("normalized") != F.col("raw"))
    )
    codes = stations.select(F.col("station").alias("normalized"), F.lit(True).alias("_listed")).distinct()
    return variants.join(codes, "normalized", "left").select(
        "raw", "normalized", "lines", F.coalesce("_listed", F.lit(False)).alias("in_catalog")
    )


def feed_batch_status(batches: DataFrame, lines: DataFrame) -> DataFrame:
    """Each delivered file against its lines: empty, short, excess or complete; re-delivery."""
    got = lines.groupBy("batch_id").agg(
        F.count_distinct("line_no").alias("lines_received"),
        F.count(F.lit(1)).alias("_copies"),
    )
    w = Window.partitionBy("file_name").orderBy("received_at", "batch_id")
    b = batches.withColumn("redelivery", F.row_number().over(w) > 1)
    j = b.join(got, "batch_id", "left").withColumns(
        {
            "lines_received": F.coalesce("lines_received", F.lit(0)).cast("long"),
            "duplicate_lines": F.coalesce(F.col("_copies") - F.col("lines_received"), F.lit(0)).cast("long"),
        }
    )
    status = (
        F.when((F.col("declared_rows") == 0) & (F.col("lines_received") == 0), F.lit("empty"))
        .when(F.col("lines_received") < F.col("declared_rows"), F.lit("short"))
        .when(F.col("lines_received") > F.col("declared_rows"), F.lit("excess"))
        .otherwise(F.lit("complete"))
    )
    return j.select(
        "batch_id",
        "file_name",
        "received_at",
        "declared_rows",
        "lines_received",
        "duplicate_lines",
        status.alias("status"),
        "redelivery",
    )


def line_delays(parsed: DataFrame, batches: DataFrame) -> DataFrame:
    """Parsed lines with their report time (UTC), arrival time and delay in whole minutes."""
    report = report_time_utc()
    j = parsed.select("batch_id", "line_no", "station", *["year", "month", "day", "hour", "minute"]).join(
        batches.select("batch_id", "received_at"), "batch_id"
    )
    delay_s = F.unix_seconds("received_at") - F.unix_seconds(report)
    return j.select(
        "batch_id",
        "line_no",
        "station",
        report.alias("report_time"),
        "received_at",
        F.when(delay_s >= 0, F.floor(delay_s / 60)).otherwise(F.ceil(delay_s / 60)).cast("long").alias(
            "delay_minutes"
        ),
    )

