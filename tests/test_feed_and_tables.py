"""Feed parsing, the CSV reader, stored-table loads, upserts and the resumable merge."""

import os
import tempfile

import pytest
from compare import assert_same, duck
from wxspark.plans import ingest, ingest_sql
from wxspark.schema import FEED_FIELDS, FEED_LINE_SCHEMA
from wxspark.sources import feed, store, tables


def feed_lines(spark, rows):
    """Feed lines from (batch, line, station, valid, lon, lat, tmpf, peak_wind_gust); other fields 'null'."""
    out = []
    for b, n, station, valid, lon, lat, tmpf, gust in rows:
        vals = {f: "null" for f in FEED_FIELDS}
        vals.update(station=station, valid=valid, lon=lon, lat=lat, tmpf=tmpf, peak_wind_gust=gust)
        out.append((b, n, *[vals[f] for f in FEED_FIELDS]))
    return spark.createDataFrame(out, FEED_LINE_SCHEMA)


# Made-up feed lines for the test, with the kinds of damage a real feed shows.
LINES = [
    (1, 1, "AAAA", "2010-01-01 00:20", "24", "60", "10", "null"),
    (1, 2, "AAAA", "2010-01-01 23:50", "24", "60", "null", "25.00"),
    (1, 3, "AAAA", "2010-01-02 12:20", "24", "60", "20", "null"),
    (1, 4, "AAAA", "2010-01-02 06:20", "24", "60", "0", "null"),
    (1, 5, "BBBB", "2010-01-01 00:20", "26", "60", "30", "null"),
    (1, 6, "BBBB", "2010-1-3 4:5:59Z", "26", "60", "33.8", "null"),
    (1, 7, "BBBB", "03/01/2010 04:05", "26", "60", "40", "null"),
    (1, 8, "BBBB", "2010-01-04 00:20", "26", "60", "M", "null"),
    (1, 9, "null", "2010-01-05 00:20", "26", "60", "50", "null"),
    (1, 10, "BBBB", "2010-13-40 00:20", "26", "60", "60", "null"),
    (1, 10, "BBBB", "2010-13-40 00:20", "26", "60", "60", "null"),
    (2, 1, "bbbb ", "2010-02-30 00:20", "26", "60", "1", "null"),
    (2, 2, "BBBB", None, "26", "60", "1", "null"),
    (2, 3, "CCCC", "2010-01-05 24:00", "26", "60", "1", "null"),
    (2, 4, "CCCC", "2010-01-05 07:00", "26", "60", "+1.5", "T"),
]


def test_parse_keeps_real_times_and_types_numbers(spark):
    parsed = {(r["batch_id"], r["line_no"]): r for r in feed.parse_lines(feed_lines(spark, LINES)).collect()}
    assert sorted(parsed) == [(1, 1), (1, 2), (1, 3), (1, 4), (1, 5), (1, 6), (1, 8), (2, 4)]
    six = parsed[(1, 6)]
    assert (six["year"], six["month"], six["day"], six["hour"], six["minute"]) == (2010, 1, 3, 4, 5)
    assert six["temperature_fahrenheit"] == pytest.approx(33.8, abs=1e-5)
    assert parsed[(1, 8)]["temperature_fahrenheit"] is None
    assert parsed[(1, 2)]["peak_wind_gust"] == 25.0
    assert parsed[(1, 4)]["temperature_fahrenheit"] == 0.0
    assert parsed[(2, 4)]["temperature_fahrenheit"] == 1.5 and parsed[(2, 4)]["peak_wind_gust"] is None


def test_rejected_lines_carry_the_first_reason(spark):
    got = {(r["batch_id"], r["line_no"]): r["reason"] for r in feed.rejected_lines(feed_lines(spark, LINES)).collect()}
    assert got == {
        (1, 7): "bad_time_shape",
        (1, 9): "null_station",
        (1, 10): "impossible_time",
        (2, 1): "impossible_time",
        (2, 2): "bad_time_shape",
        (2, 3): "impossible_time",
    }


def test_strict_parse_refuses_bad_tokens(spark):
    with pytest.raises(Exception):
        feed.parse_lines(feed_lines(spark, LINES), strict=True).collect()


def test_bad_tokens_are_counted_per_field(spark):
    got = {(r["field"], r["token"]): r["lines"] for r in feed.bad_tokens(feed_lines(spark, LINES)).collect()}
    assert got == {("tmpf", "M"): 1, ("peak_wind_gust", "T"): 1}


def test_csv_reader_binds_fields_by_name_and_numbers_lines(spark):
    folder = tempfile.mkdtemp(prefix="wxspark-csv-")
    header = ["valid", "station"] + [f for f in FEED_FIELDS if f not in ("valid", "station")]
    with open(os.path.join(folder, "delivery.csv"), "w") as fh:
        fh.write(",".join(header) + "\n")
        for i in range(5):
            vals = {f: "null" for f in header}
            vals.update(valid=f"2015-01-0{i + 1} 00:20", station="XAAB", tmpf=str(10 + i))
            fh.write(",".join(vals[f] for f in header) + "\n")
    df = feed.read_feed_csv(spark, folder, batch_id=7)
    rows = sorted(df.collect(), key=lambda r: r["line_no"])
    assert [r["line_no"] for r in rows] == [1, 2, 3, 4, 5]
    assert [r["tmpf"] for r in rows] == ["10", "11", "12", "13", "14"]
    assert {r["station"] for r in rows} == {"XAAB"} and {r["batch_id"] for r in rows} == {7}


def _rows(df, key):
    return sorted(tuple(r) for r in df.select(*key, *[c for c in df.columns if c not in key]).collect())


def test_applying_the_feed_twice_equals_once(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="wxspark-upsert-")
    obs = tables.observations(spark, sf0001)
    parsed = feed.parse_lines(tables.feed_lines(spark, sf0001))
    once, twice = f"{folder}/once", f"{folder}/twice"
    for path, times in ((once, 1), (twice, 2)):
        ingest.create_table(spark, path, obs, ingest.StationMinuteTable)
        for _ in range(times):
            ingest.apply_lines(path, parsed, ingest.StationMinuteTable)
    key = ["station", "year", "month", "day", "hour", "minute"]
    assert _rows(ingest.read_merged(spark, once), key) == _rows(ingest.read_merged(spark, twice), key)


def test_station_partitions_keep_codes_exactly(spark):
    folder = tempfile.mkdtemp(prefix="wxspark-codes-")
    # Station codes as a damaged feed may deliver them: lower case, trailing space, digits, empty.
    lines = feed_lines(spark, [
        (1, 1, "xaab", "2015-01-01 00:20", "24", "60", "1", "null"),
        (1, 2, "XAAB ", "2015-01-01 00:20", "24", "60", "2", "null"),
        (1, 3, "0123", "2015-01-01 00:20", "24", "60", "3", "null"),
        (1, 4, "", "2015-01-01 00:20", "24", "60", "4", "null"),
    ])
    rows = ingest.load_feed(lines, ["station", "longitude", "latitude", "year", "month", "day"])
    store.write_station_table(rows, f"{folder}/t")
    back = store.read_table(spark, f"{folder}/t", ingest.LOADED_COLUMNS, ingest.LOADED_SCHEMA, ingest.STATION_DAY_KEY, ingest.LINE_ORDER)
    assert sorted(r["station"] for r in back.collect()) == ["", "0123", "XAAB ", "xaab"]


def test_merge_replaces_a_day_of_a_station_without_code(spark, sf0001):
    path = tempfile.mkdtemp(prefix="wxspark-no-code-") + "/t"
    # Made-up lines with an empty station code; the second replaces the first.
    lines = [feed_lines(spark, [(b, 1, "", "2015-01-01 00:20", "24", "60", str(b), "null")]) for b in (1, 2)]
    ingest.create_table(spark, path, tables.observations(spark, sf0001), ingest.StationDayTable)
    before = ingest.read_merged(spark, path, ingest.StationDayTable).count()
    for delivery in lines:
        ingest.apply_lines(path, feed.parse_lines(delivery), ingest.StationDayTable)
    merged = ingest.read_merged(spark, path, ingest.StationDayTable)
    assert merged.count() == before + 1
    assert [r["temperature_fahrenheit"] for r in merged.where("station = ''").collect()] == [2.0]


def test_merge_restarts_after_a_stop_before_the_base_is_logged(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="wxspark-restart-")
    source = [read(spark, sf0001) for read in (tables.observations, tables.feed_lines, tables.feed_batches)]
    ingest.create_table(spark, f"{folder}/stopped", source[0], ingest.StationMinuteTable)
    results = []
    for path in (f"{folder}/stopped", f"{folder}/whole"):
        ingest.resume_merge(spark, path, *source)
        results.append(ingest.read_merged(spark, path))
    assert results[0].count() == results[1].count()
    assert results[0].exceptAll(results[1]).isEmpty()


@pytest.mark.parametrize("stop_after", [0, 1, 3])
def test_resumed_merge_equals_the_uninterrupted_merge(spark, sf001, stop_after):
    folder = tempfile.mkdtemp(prefix="wxspark-resume-")
    obs = tables.observations(spark, sf001)
    lines = tables.feed_lines(spark, sf001)
    batches = tables.feed_batches(spark, sf001)
    path = f"{folder}/t"
    first = ingest.resume_merge(spark, path, obs, lines, batches, stop_after=stop_after, batches_per_commit=3)
    assert first == stop_after
    ingest.resume_merge(spark, path, obs, lines, batches, batches_per_commit=3)
    again = ingest.resume_merge(spark, path, obs, lines, batches)
    assert again == 0
    con = duck(sf001)
    rel = con.sql(ingest_sql.UPSERT_FEED_BATCHES_SQL)
    cols = rel.columns
    assert_same(ingest.read_merged(spark, path), con, ingest_sql.UPSERT_FEED_BATCHES_SQL, ingest.STATION_MINUTE_KEY)
    assert ingest.read_merged(spark, path).columns == cols


def test_a_long_backlog_takes_few_commits(spark, sf0001):
    path = tempfile.mkdtemp(prefix="wxspark-backlog-") + "/t"
    lines = feed_lines(spark, [(b, 1, "AAAA", f"2015-01-01 00:{b:02d}", "24", "60", str(b), "null") for b in range(1, 41)])
    applied = ingest.resume_merge(spark, path, tables.observations(spark, sf0001), lines, lines.select("batch_id"), batches_per_commit=2)
    commits = [x for x in os.listdir(f"{path}_applied") if x.endswith(".parquet")]
    assert applied == 40 and len(commits) <= 1 + ingest.COMMITS
    assert ingest.read_merged(spark, path).where("source = 'metar_feed'").count() == 40


def test_a_merge_moves_its_rows_once(spark, sf0001, monkeypatch):
    written = []
    monkeypatch.setattr(ingest.store, "write_time_table", lambda df, path, placed=False: written.append(df))
    ingest.create_table(spark, "unused", tables.observations(spark, sf0001), ingest.StationMinuteTable)
    ingest.apply_lines("unused", feed.parse_lines(tables.feed_lines(spark, sf0001), dedupe=False), ingest.StationMinuteTable)
    assert [df._jdf.queryExecution().executedPlan().toString().count("Exchange") for df in written] == [1, 1]


def test_rows_are_sorted_once_to_be_stored_or_read(spark, sf0001, monkeypatch):
    path = tempfile.mkdtemp(prefix="wxspark-sorts-") + "/t"
    frames, write = [], store.write_time_table

    def seen(df, path, placed=False):
        frames.append(df.sortWithinPartitions(*store.TIME_SORT))
        write(df, path, placed)

    monkeypatch.setattr(store, "write_time_table", seen)
    ingest.create_table(spark, path, tables.observations(spark, sf0001), ingest.StationMinuteTable)
    frames.append(ingest.read_merged(spark, path))
    plans = [df._jdf.queryExecution().executedPlan().toString() for df in frames]
    assert [(p.count("Sort ["), p.count("Exchange")) for p in plans] == [(1, 1), (1, 1)]


def test_merge_takes_batches_that_only_their_lines_name(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="wxspark-unlisted-")
    obs, lines, batches = (read(spark, sf0001) for read in (tables.observations, tables.feed_lines, tables.feed_batches))
    ingest.resume_merge(spark, f"{folder}/t", obs, lines, batches.where("batch_id % 3 != 0"))
    ingest.create_table(spark, f"{folder}/whole", obs, ingest.StationMinuteTable)
    ingest.apply_lines(f"{folder}/whole", feed.parse_lines(lines), ingest.StationMinuteTable)
    got, want = (ingest.read_merged(spark, f"{folder}/{name}") for name in ("t", "whole"))
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def test_folded_table_holds_each_key_once_and_goes_on(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="wxspark-fold-")
    source = [read(spark, sf0001) for read in (tables.observations, tables.feed_lines, tables.feed_batches)]
    ingest.resume_merge(spark, f"{folder}/t", *source, stop_after=2)
    ingest.fold_table(spark, f"{folder}/t", f"{folder}/folded")
    stored = spark.read.parquet(f"{folder}/folded")
    assert stored.count() == stored.select(*ingest.STATION_MINUTE_KEY).distinct().count()
    rest = [ingest.resume_merge(spark, f"{folder}/{name}", *source) for name in ("t", "folded")]
    assert rest[0] == rest[1] > 0
    got, want = (ingest.read_merged(spark, f"{folder}/{name}") for name in ("folded", "t"))
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def test_loading_twice_into_one_path_gives_the_same_table(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="wxspark-twice-")
    for job in (ingest.ingest_station_day_table, ingest.ingest_minute_table, ingest.ingest_station_minute_table):
        path = f"{folder}/{job.__name__}"
        once = sorted(map(str, job(spark, sf0001, path).collect()))
        assert sorted(map(str, job(spark, sf0001, path).collect())) == once
