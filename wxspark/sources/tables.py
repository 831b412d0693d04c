"""Readers for the stored tables.

Every reader takes the folder or file path as an argument and declares the
schema it expects, so a scan never infers types and Catalyst can prune
columns and push filters down to Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wxspark import schema


def table_path(base_dir: str, name: str) -> str:
    """Path of table ``name`` stored as ``<base_dir>/<name>.parquet``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def _read(spark: SparkSession, path: str, struct) -> DataFrame:
    return spark.read.schema(struct).parquet(path)


def read_observations(spark: SparkSession, path: str) -> DataFrame:
    """The stored report archive: ``ingest_seq`` plus the 35 report columns."""
    return _read(spark, path, schema.OBSERVATION_SCHEMA)


def read_station_list(spark: SparkSession, path: str) -> DataFrame:
    """The station catalog: code, longitude, latitude and list position."""
    return _read(spark, path, schema.STATION_LIST_SCHEMA)


def read_feed_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw feed lines: delivery id, line number and every feed field as text."""
    return _read(spark, path, schema.FEED_LINE_SCHEMA)


def read_feed_batches(spark: SparkSession, path: str) -> DataFrame:
    """One row per delivered feed file."""
    return _read(spark, path, schema.FEED_BATCH_SCHEMA)


def read_query_points(spark: SparkSession, path: str) -> DataFrame:
    """Places users ask about: point id and coordinates."""
    return _read(spark, path, schema.QUERY_POINT_SCHEMA)


def observations(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_observations(spark, table_path(base_dir, "observations"))


def station_list(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_station_list(spark, table_path(base_dir, "station_list"))


def feed_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_feed_lines(spark, table_path(base_dir, "metar_feed"))


def feed_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_feed_batches(spark, table_path(base_dir, "feed_batches"))


def query_points(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_query_points(spark, table_path(base_dir, "query_points"))


def scan_period(observations: DataFrame, years: tuple[int, int], columns) -> DataFrame:
    """Rows of an inclusive range of years, projected to ``columns``.

    On a table partitioned by year and month the range prunes partitions; on
    a flat file it is pushed to the Parquet scan.
    """
    from pyspark.sql import functions as F

    return observations.where(F.col("year").between(years[0], years[1])).select(*columns)
