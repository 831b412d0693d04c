"""CSV deliveries of several files, and streams over old and many-file deliveries; all lines are made up for the tests."""

import os

from pyspark.sql import functions as F

from wxspark.functions.geo import haversine_km
from wxspark.plans import ingest
from wxspark.schema import FEED_FIELDS, FEED_LINE_SCHEMA
from wxspark.sources import feed, tables
from wxspark.streaming import feed_stream


def test_files_are_deliveries_and_split_files_keep_their_line_order(spark, tmp_path):
    sizes = {"a.csv": 5, "b.csv": 3000, "c.csv": 5}
    for name, n in sizes.items():
        lines = [",".join(FEED_FIELDS)]
        lines += [",".join({"station": "XAAB", "valid": "2015-01-01 00:20", "tmpf": str(i)}.get(f, "null") for f in FEED_FIELDS) for i in range(n)]
        (tmp_path / name).write_text("\n".join(lines) + "\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20k")
    try:
        rows = feed.read_feed_csv(spark, str(tmp_path), batch_id=7).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    got = {}
    for r in rows:
        got.setdefault(r.batch_id, []).append((r.line_no, int(r.tmpf)))
    assert {b: sorted(x) for b, x in got.items()} == {7 + i: [(k + 1, k) for k in range(n)] for i, n in enumerate(sizes.values())}


def _land(spark, folder, name, lines, age_days=0):
    rows = [
        tuple({"batch_id": b, "line_no": n, "station": "XAAB", "valid": f"2015-01-01 00:{n % 60:02d}", "tmpf": t}.get(f, "null") for f in FEED_LINE_SCHEMA.fieldNames())
        for b, n, t in lines
    ]
    spark.createDataFrame(rows, FEED_LINE_SCHEMA).coalesce(1).write.parquet(f"{folder}/{name}")
    for file in os.listdir(f"{folder}/{name}"):
        path = f"{folder}/{name}/{file}"
        os.utime(path, (os.path.getmtime(path) - age_days * 86400,) * 2)


def test_a_backlog_of_small_files_takes_one_micro_batch(spark, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    for i in range(70):
        _land(spark, landing, f"delivery{i}", [(i, 1, "33.8")])
    feed_stream.monthly_stats_stream(spark, landing, out, str(tmp_path / "cp"))
    assert [x for x in os.listdir(out) if x.startswith("epoch=")] == ["epoch=0"]
    assert feed_stream.read_monthly_stats(spark, out).first().n == 70


def test_old_files_and_deliveries_over_several_triggers_count_once(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(feed_stream, "TRIGGER_BYTES", 200_000)
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    _land(spark, landing, "first", [(1, 1, "33.8"), (1, 2, "33.8")])
    feed_stream.monthly_stats_stream(spark, landing, out, str(tmp_path / "cp"))
    _land(spark, landing, "old", [(2, 1, "33.8")], age_days=30)
    for i in range(70):  # one delivery in more files than a trigger takes; all repeat a line
        _land(spark, landing, f"part{i}", [(3, 1, "33.8"), (3, 2 + i, "33.8")])
    feed_stream.monthly_stats_stream(spark, landing, out, str(tmp_path / "cp"))
    [row] = feed_stream.read_monthly_stats(spark, out).collect()
    assert (row.station, row.month, row.n) == ("XAAB", 1, 74)
    assert row.std < 1e-12 and abs(row["mean"] - 33.8) < 1e-5


def test_the_stream_merge_parses_and_moves_each_line_once(spark, tmp_path, sf0001, monkeypatch):
    plans = []
    write = ingest.store.write_time_table

    def seen(df, path, placed=False):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        write(df, path, placed)

    monkeypatch.setattr(ingest.store, "write_time_table", seen)
    landing, table, quarantine = (str(tmp_path / name) for name in ("landing", "table", "quarantine"))
    _land(spark, landing, "first", [(1, 1, "33.8"), (1, 1, "33.8"), (1, 2, "35.6")])
    # A rejected line that was delivered twice, without a station.
    bad = spark.read.parquet(f"{landing}/first").where("line_no = 1").withColumns({"station": F.lit("null"), "line_no": F.lit(9)})
    bad.write.parquet(f"{landing}/second")
    feed_stream.merge_stream(spark, landing, table, quarantine, str(tmp_path / "cp"), tables.observations(spark, sf0001))
    assert [p.count("Exchange") for p in plans] == [1, 1]
    assert "InMemoryTableScan" in plans[1]
    merged = feed_stream.read_merged(spark, table).where("source = 'metar_feed'")
    assert sorted((r.minute, round(r.temperature_fahrenheit, 1)) for r in merged.collect()) == [(1, 33.8), (2, 35.6)]
    rejected = spark.read.parquet(quarantine).collect()
    assert [(r.batch_id, r.line_no, r.reason) for r in rejected] == [(1, 9, "null_station")]


def test_opposite_points_have_a_distance(spark):
    points = spark.range(-90, 91).select(F.col("id").cast("double").alias("lat"), (F.col("id") * 1.7).alias("lon"))
    far = points.select(haversine_km("lat", "lon", -F.col("lat"), F.col("lon") + 180).alias("km"))
    assert far.where("isnan(km) or abs(km - 20015.0868) > 0.01").isEmpty()
