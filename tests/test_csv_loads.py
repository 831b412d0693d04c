"""CSV files into both stored tables; all lines are made up for the tests."""

import csv
import random

import pytest

from wxspark.plans import ingest
from wxspark.schema import FEED_FIELDS
from wxspark.sources import feed

TRICKY = ["a,b", 'say "hi"', '"', 'x\ny', "x\r\n\ny", "\r", " outer ", "", "back\\slash\\", '\\"', "null", "é\n\"\n\"", ",", "\n", "tab\t", "a\n,\"b\",\nc"]


def write_files(folder, deliveries, seed=None, end="\n"):
    """One file per delivery; with a seed, header columns in another order for each file."""
    folder.mkdir()
    for name, rows in deliveries.items():
        header = list(FEED_FIELDS)
        if seed is not None:
            random.Random(f"{seed}{name}").shuffle(header)
            header.insert(3, "not a field")
        with open(folder / f"{name}.csv", "w", newline="", encoding="utf-8") as file:
            out = csv.DictWriter(file, header, restval="null", lineterminator=end)
            out.writeheader()
            out.writerows(rows)


def made_up_lines(n, seed):
    pick = random.Random(seed)
    for i in range(n):
        yield {
            "station": pick.choice(["XAAA", "XAAB", "xaab ", ""]),
            "valid": f"2015-0{pick.randint(1, 3)}-{pick.randint(1, 28)} {pick.randint(0, 2)}:{pick.randint(0, 9)}",
            "lon": "24.5",
            "lat": pick.choice(["60.1", "60.2", "null"]),
            "tmpf": str(i),
            "wxcodes": pick.choice(TRICKY),
            "metar": pick.choice(TRICKY),
        }


@pytest.fixture(params=["200", "5k", "128m"])
def split_size(spark, request):
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", request.param)
    yield request.param
    spark.conf.set("spark.sql.files.maxPartitionBytes", old)


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_every_field_survives_however_files_are_split(spark, tmp_path, split_size, end):
    deliveries = {f"d{i}": list(made_up_lines(60, i)) for i in range(2)}
    write_files(tmp_path / "in", deliveries, seed=1, end=end)
    got = {(r.batch_id, r.line_no): r for r in feed.read_feed_csv(spark, str(tmp_path / "in"), batch_id=5).collect()}
    want = {(5 + b, n + 1): line for b, rows in enumerate(deliveries.values()) for n, line in enumerate(rows)}
    assert got.keys() == want.keys()
    for key, line in want.items():
        assert {f: got[key][f] for f in FEED_FIELDS} == {f: line.get(f, "null") for f in FEED_FIELDS}


def test_files_are_read_once_and_headers_are_looked_up_apart(spark, tmp_path, monkeypatch):
    write_files(tmp_path / "in", {"a": made_up_lines(20, 1), "b": made_up_lines(20, 2)}, seed=3)
    sources, write = {}, feed.checkpoint

    def seen(df, name):
        leaves = df._jdf.queryExecution().withCachedData().collectLeaves()
        sources[name] = {leaves.apply(i).nodeName() for i in range(leaves.size())}, df.inputFiles()
        return write(df, name)

    monkeypatch.setattr(feed, "checkpoint", seen)
    feed.read_feed_csv(spark, str(tmp_path / "in"))
    assert sources["csv-records"][0] == {"InMemoryRelation"}
    files = sources["csv-header-names"][1]
    assert files and all("/csv-headers-" in file for file in files)


def test_a_file_without_a_field_is_refused(spark, tmp_path):
    write_files(tmp_path / "in", {"a": made_up_lines(2, 1)})
    (tmp_path / "in" / "b.csv").write_text("station,valid\nXAAA,2015-01-01 00:20\n")
    with pytest.raises(ValueError, match="b.csv lacks"):
        feed.read_feed_csv(spark, str(tmp_path / "in"))


def plain_tables(deliveries):
    """The last line per key of both tables, as (temperature, weather codes, text)."""
    stations, minutes = {}, {}
    for rows in deliveries.values():
        for line in rows:
            date, clock = line["valid"].split(" ")
            kept = (float(line["tmpf"]), *(None if line[f] == "null" else line[f] for f in ("wxcodes", "metar")))
            minutes[(*date.split("-"), *clock.split(":"))] = kept
            if line["lat"] != "null":
                stations[line["station"], line["lat"], date] = kept
    return sorted(map(str, stations.values())), sorted(map(str, minutes.values()))


def read_both(spark, tmp_path):
    tables = ingest.read_station_table(spark, f"{tmp_path}/station"), ingest.read_time_table(spark, f"{tmp_path}/time")
    return tuple(sorted(str((r.temperature_fahrenheit, r.weather_codes, r.metar)) for r in t.collect()) for t in tables)


def test_both_tables_hold_the_last_line_of_each_key_after_every_load(spark, tmp_path):
    first = {f"d{i}": list(made_up_lines(300, i)) for i in range(3)}
    later = {"a": list(made_up_lines(50, 9))}
    write_files(tmp_path / "first", first)
    write_files(tmp_path / "shuffled", first, seed=2)
    write_files(tmp_path / "later", later)
    tables = f"{tmp_path}/station", f"{tmp_path}/time"
    for folder, want in (("first", first), ("first", first), ("shuffled", first), ("later", first | {"later": later["a"]})):
        ingest.load_csv(spark, str(tmp_path / folder), *tables)
        assert read_both(spark, tmp_path) == plain_tables(want)
