"""Jobs between places and stations against all pairs, and search work in a dense catalog."""

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from wxspark.paths import checkpoint
from wxspark.plans import reports as place_reports
from wxspark.schema import OBSERVATION_SCHEMA


def test_written_reports_near_points_take_little_room(spark, tmp_path):
    known = {"ingest_seq": F.col("id"), "station": F.lit("AAAA"), "temperature_fahrenheit": F.rand(1) * 90, "dew_point_temperature": F.rand(2) * 90}
    known |= {c: F.lit(2010) for c in ("year", "month", "day", "hour", "minute")}
    reports = spark.range(20_000).select(*[known.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in OBSERVATION_SCHEMA.fields])
    reports.write.parquet(f"{tmp_path}/observations.parquet")
    spark.createDataFrame([("AAAA", 24.0, 60.0, 0)], "station string, longitude double, latitude double, list_pos int").write.parquet(f"{tmp_path}/station_list.parquet")
    spark.range(100).select(F.col("id").alias("point_id"), (F.col("id") / 100 + 24).alias("longitude"), F.lit(60.0).alias("latitude")).write.parquet(f"{tmp_path}/query_points.parquet")
    place_reports.observations_near_points(spark, str(tmp_path)).write.parquet(f"{tmp_path}/found")
    assert spark.read.parquet(f"{tmp_path}/found").distinct().count() == 2_000_000
    assert sum(f.stat().st_size for f in (tmp_path / "found").glob("*.parquet")) < 2_000_000
