"""Parsing of raw feed lines into typed report rows, and what the parse rejects.

A feed line is kept when its ``valid`` text starts with
``digits-digits-digits digits:digits`` (anything may follow) forming a real
calendar time, and its station is neither NULL nor the text ``null``. The
text ``null`` means missing in every field. Numeric fields hold an optional
sign, digits and an optional decimal part; any other token (``M``, ``T``,
junk) loads as NULL, or makes a strict load fail. Text fields are kept as
delivered, without trimming or case changes.

Lines are identified by (batch_id, line_no); a line read twice is an exact
copy and counts once. Load order is batch_id, then line_no.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wxspark.paths import checkpoint
from wxspark.schema import (
    FEED_FIELDS,
    FEED_TO_REPORT,
    NUMERIC_FEED_FIELDS,
    REPORT_COLUMNS,
    REPORT_FIELDS,
)

# Leading time pattern of the valid field, with its five number groups.
TIME_PATTERN = r"^([0-9]+)-([0-9]+)-([0-9]+) ([0-9]+):([0-9]+)"
# What counts as a number in a numeric feed field.
NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?$"
NULL_MARKER = "null"

_FLOAT_COLUMNS = {name for name, dtype in REPORT_FIELDS if dtype.typeName() == "float"}


def _csv_records(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Every record of the CSV files under ``path``: ``file``, ``record`` (0 is the header) and its ``text``.

    Tasks read parts of files, which are cut at line breaks. A line starts a
    record when the quotes before it in its file are even in number; it is
    counted within its part, and the parts' sums give the state in which each
    part starts. Only records of several lines are put together from rows.

    Files are read once: the counted lines stay on the executors' disks until
    the records are written.
    """
    lines = spark.read.option("recursiveFileLookup", True).option("lineSep", "\n").text(path)
    lines = lines.select(
        "value",
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("start"),
        F.monotonically_increasing_id().alias("at"),
        ((F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))) % 2).alias("odd"),
    )
    part = Window.partitionBy("file", "start").orderBy("at")
    lines = lines.withColumn("inside", (F.sum("odd").over(part) - F.col("odd")) % 2)
    lines = lines.withColumns({"inside_lines": F.sum("inside").over(part), "lines": F.row_number().over(part)})
    lines = lines.persist(StorageLevel.DISK_ONLY)

    parts = lines.groupBy("file", "start").agg((F.sum("odd") % 2).alias("turns"), F.sum("inside").alias("n_inside"), F.count("*").alias("n"))
    earlier = Window.partitionBy("file").orderBy("start")
    parts = parts.withColumn("opened", (F.sum("turns").over(earlier) - F.col("turns")) % 2)
    begun = F.when(F.col("opened") == 0, F.col("n") - F.col("n_inside")).otherwise(F.col("n_inside"))
    parts = parts.select("file", "start", "opened", (F.sum(begun).over(earlier) - begun).alias("records"))

    begun = F.when(F.col("opened") == 0, F.col("lines") - F.col("inside_lines")).otherwise(F.col("inside_lines"))
    placed = lines.join(parts, ["file", "start"]).select(
        "file", (F.col("records") + begun - 1).alias("record"), "start", "at", "value", ((F.col("inside") == F.col("opened")) & (F.col("odd") == 0)).alias("whole")
    )
    pieces = F.array_sort(F.collect_list(F.struct("start", "at", "value")))
    joined = placed.where("not whole").groupBy("file", "record").agg(F.array_join(pieces["value"], "\n").alias("text"))
    records = placed.where("whole").select("file", "record", F.col("value").alias("text")).unionByName(joined)
    # A carriage return at the end belongs to the line break: within a field it would stand before a quote.
    records = records.select("file", "record", F.regexp_replace("text", "\r$", "").alias("text")).where("text != ''")
    try:
        return checkpoint(records, "csv-records")
    finally:
        lines.unpersist()


def read_feed_csv(spark: SparkSession, path: str | list[str], batch_id: int = 1) -> DataFrame:
    """Lines of delivered CSV files with a header, every field as text.

    Fields are found by the names in each file's own header, in any order, and
    further columns are ignored; a file that lacks a field raises ValueError.
    Quoted fields may hold commas, line breaks and doubled quotes; spaces and
    empty text stay as they are, and fields absent at a line's end are empty.
    Each file is a delivery: files get ``batch_id``, ``batch_id`` + 1, ... in
    the order of their paths. ``line_no`` numbers a file's data lines from 1;
    blank lines count, but aren't returned.
    """
    records = _csv_records(spark, path)
    options = {"quote": '"', "escape": '"', "lineSep": "\n", "multiLine": "true", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}

    def fields(width: int):
        row = F.from_csv("text", F.lit(", ".join(f"c{i} string" for i in range(width))), options)
        return row, F.array(*[F.coalesce(F.col(f"row.c{i}"), F.lit("")) for i in range(width)])

    headers = checkpoint(records.where("record = 0"), "csv-headers")
    width = (headers.agg(F.max(F.length("text") - F.length(F.replace("text", F.lit(","), F.lit(""))))).first()[0] or 0) + 1
    row, values = fields(width)
    # One row per file goes through this window, not the files' lines.
    delivery = (F.row_number().over(Window.orderBy("file")) + batch_id - 1).cast("long")
    names = headers.select("file", delivery.alias("batch_id"), row.alias("row")).select("file", "batch_id", values.alias("names"))
    wanted = F.array(*[F.lit(f) for f in FEED_FIELDS])
    names = checkpoint(names.withColumn("names", F.transform("names", lambda n: F.btrim(F.replace(n, F.lit("\ufeff"), F.lit(""))))), "csv-header-names")
    short = names.select("file", F.array_except(wanted, "names").alias("missing")).where(F.size("missing") > 0).first()
    if short:
        raise ValueError(f"{short['file']} lacks the fields {short['missing']}")
    places = names.select("file", "batch_id", F.transform(wanted, lambda f: F.array_position("names", f).cast("int")).alias("places"))
    lines = records.where("record > 0").select("file", "record", row.alias("row")).select("file", F.col("record").cast("int").alias("line_no"), values.alias("values"))
    return lines.join(places, "file").select(
        *[F.element_at("values", F.col("places")[i]).alias(f) for i, f in enumerate(FEED_FIELDS)], "line_no", "batch_id"
    )


def null_marker(c: str) -> Column:
    """The field as text, with the exact text ``null`` read as NULL."""
    return F.when(F.col(c) == NULL_MARKER, F.lit(None)).otherwise(F.col(c))


def is_number(c: str) -> Column:
    return F.col(c).rlike(NUMBER_PATTERN)


def time_parts(valid: str = "valid") -> list[Column]:
    """The five integers of the leading time pattern (NULL when absent or too long)."""
    v = F.col(valid)
    return [F.regexp_extract(v, TIME_PATTERN, i).try_cast("int") for i in range(1, 6)]


def time_checks(df: DataFrame) -> DataFrame:
    """Add ``_shape_ok``, ``_time_ok`` and the five parsed time parts."""
    v = F.col("valid")
    shape = F.coalesce(v.rlike(TIME_PATTERN), F.lit(False))
    parts = time_parts()
    names = ["_year", "_month", "_day", "_hour", "_minute"]
    df = df.withColumns({n: F.when(shape, p) for n, p in zip(names, parts)})
    real = F.try_make_timestamp_ntz(*[F.col(n) for n in names], F.lit(0)).isNotNull()
    return df.withColumns({"_shape_ok": shape, "_time_ok": shape & F.coalesce(real, F.lit(False))})


def station_ok() -> Column:
    return F.col("station").isNotNull() & (F.col("station") != NULL_MARKER)


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per (batch_id, line_no); copies of a line are identical."""
    return lines.dropDuplicates(["batch_id", "line_no"])


def _typed(feed: str, column: str, strict: bool) -> Column:
    text = null_marker(feed)
    if column not in _FLOAT_COLUMNS:
        return text.alias(column)
    if strict:
        checked = F.when(text.isNull() | is_number(feed), text).otherwise(
            F.raise_error(F.concat(F.lit(f"bad token in {feed}: "), F.col(feed)))
        )
        return checked.cast("float").alias(column)
    return F.when(is_number(feed), F.col(feed).cast("float")).alias(column)


def parse_lines(lines: DataFrame, strict: bool = False, dedupe: bool = True, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed report rows of the kept feed lines: batch_id, line_no, 35 report columns, and the columns ``keep``.

    No de-duplication by report key; only copies of the same line collapse.
    With ``strict`` a bad numeric token raises instead of loading as NULL.
    """
    src = distinct_lines(lines) if dedupe else lines
    checked = time_checks(src).where(F.col("_time_ok") & station_ok())
    cols = {name: _typed(feed, name, strict) for feed, name in FEED_TO_REPORT}
    out = [F.col("batch_id"), F.col("line_no")]
    for name in REPORT_COLUMNS:
        if name in ("year", "month", "day", "hour", "minute"):
            out.append(F.col(f"_{name}").alias(name))
        else:
            out.append(cols[name])
    return checked.select(*out, *keep)


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Lines the parse drops, with the first reason that applies.

    ``bad_time_shape``: valid is NULL or lacks the leading time pattern;
    ``impossible_time``: the five numbers are not a real calendar time;
    ``null_station``: station is NULL or the text ``null``.
    """
    reason = (
        F.when(~F.col("_shape_ok"), F.lit("bad_time_shape"))
        .when(~F.col("_time_ok"), F.lit("impossible_time"))
        .when(~station_ok(), F.lit("null_station"))
    )
    rejected = time_checks(lines).select("batch_id", "line_no", "station", "valid", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )
    return distinct_lines(rejected)


def bad_tokens(lines: DataFrame, fields=NUMERIC_FEED_FIELDS) -> DataFrame:
    """Per numeric field and token that is neither a number nor ``null``: lines carrying it.

    Only offending tokens are emitted (a filtered array per line), so the
    unpivot does not multiply the data by the number of fields.
    """
    src = distinct_lines(lines)
    items = F.array(
        *[
            F.when(
                F.col(f).isNotNull() & (F.col(f) != NULL_MARKER) & ~is_number(f),
                F.struct(F.lit(f).alias("field"), F.col(f).alias("token")),
            )
            for f in fields
        ]
    )
    found = src.select(F.explode(F.filter(items, lambda x: x.isNotNull())).alias("t"))
    return found.groupBy("t.field", "t.token").agg(F.count(F.lit(1)).alias("lines"))
