"""Readers of the corpus tables, and the folder for tables written on the way."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wxspark.paths import checkpoint, fresh_dir

__all__ = ["checkpoint", "fresh_dir", "table"]


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """The table stored as ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{base_dir}/{name}.parquet")
