"""Repair of feed lines whose time or station code the load could not read or would misfile."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxspark.sources.feed import NULL_MARKER, TIME_PATTERN

#: Leading day/month/year time, in groups.
DAY_FIRST = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{1,2})"
#: Day, hour and minute in the second word of a report's text.
REPORT_TIME = r"^\s*\S+\s+([0-9]{2})([0-9]{2})([0-9]{2})Z(?!\S)"
_OUTER_SPACE = r"^\s+|\s+$"


def _repaired_time():
    """``valid`` as year-month-day time where it needs repair and can have it, else NULL."""
    valid, part = F.col("valid"), lambda text, pattern, i: F.regexp_extract(text, pattern, i)
    turned = F.concat(*[x for i, mark in ((3, "-"), (2, "-"), (1, " "), (4, ":"), (5, "")) for x in (part(valid, DAY_FIRST, i), F.lit(mark))])
    year, month, day = (part(valid, TIME_PATTERN, i).try_cast("int") for i in (1, 2, 3))
    day_missing = F.try_make_timestamp_ntz(year, month, F.lit(1), F.lit(0), F.lit(0), F.lit(0)).isNotNull() & (
        F.try_make_timestamp_ntz(year, month, day, F.lit(0), F.lit(0), F.lit(0)).isNull()
    )
    told = [part(F.col("metar"), REPORT_TIME, i) for i in (1, 2, 3)]
    real = F.try_make_timestamp_ntz(year, month, *[t.try_cast("int") for t in told], F.lit(0)).isNotNull()
    retold = F.concat(part(valid, TIME_PATTERN, 1), F.lit("-"), part(valid, TIME_PATTERN, 2), F.lit("-"), told[0], F.lit(" "), told[1], F.lit(":"), told[2])
    return F.when(valid.rlike(DAY_FIRST), turned).when(valid.rlike(TIME_PATTERN) & day_missing & real, retold)


def repair_lines(lines: DataFrame, stations: DataFrame) -> DataFrame:
    """``lines`` with repaired ``station`` and ``valid``, and ``repaired``, whether either changed.

    A station code becomes the catalog's when it differs in case or outer
    spaces; a missing one is taken from the first word of the report's text.
    Day/month/year times are turned around, and a day that its month lacks is
    replaced by the time within the report's text. What can't be repaired
    stays as it is.
    """
    trimmed = F.translate(F.regexp_replace("station", _OUTER_SPACE, ""), "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")
    missing = F.col("station").isNull() | (F.col("station") == NULL_MARKER)
    meant = F.when(missing, F.regexp_extract("metar", r"^\s*(\S+)", 1)).otherwise(trimmed)
    known = stations.select(F.col("station").alias("_code")).distinct()
    found = lines.withColumns({"_meant": meant, "_time": _repaired_time()}).join(known, F.col("_meant") == F.col("_code"), "left")
    changed = (F.col("_code").isNotNull() & ~F.col("_code").eqNullSafe(F.col("station"))) | F.col("_time").isNotNull()
    columns = {"station": F.coalesce("_code", "station"), "valid": F.coalesce("_time", "valid"), "repaired": changed}
    return found.withColumns(columns).select(*lines.columns, "repaired")
