"""Keyed de-duplication: keep the last-loaded row for each storage key.

A stored table keeps one row per primary key and a later insert replaces the
earlier one whole, NULL fields included. We express that as an aggregation,
``max_by(row, load_order)`` per key, rather than a ``row_number`` window: the
aggregation combines map-side before the shuffle, so a key that holds a large
share of all rows (a hub station, a busy minute) is reduced in every map task
instead of landing whole in one reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxspark.schema import REPORT_COLUMNS

# Storage keys of the three report tables.
STATION_DAY_KEY = ["station", "longitude", "latitude", "year", "month", "day"]
MINUTE_KEY = ["year", "month", "day", "hour", "minute"]
# Time stands first, as in the time table's sort order: rows sorted to be reduced need no further sort to be written.
STATION_MINUTE_KEY = [*MINUTE_KEY, "station"]


def last_per_key(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    drop_null_keys: bool = False,
) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order`` tuple, taken whole.

    ``order`` must be unique within a key (a load sequence). Output columns keep
    the input's order.
    """
    key = list(key)
    if drop_null_keys:
        cond = F.lit(True)
        for k in key:
            cond = cond & F.col(k).isNotNull()
        df = df.where(cond)
    rest = [c for c in df.columns if c not in key]
    picked = df.groupBy(*key).agg(
        F.max_by(F.struct(*rest), F.struct(*order)).alias("_kept")
    )
    return picked.select(*[F.col(c) if c in key else F.col(f"_kept.{c}").alias(c) for c in df.columns])


def last_per_station_day(observations: DataFrame) -> DataFrame:
    """The station table's rule: last-loaded row per station, position and day.

    Rows with a NULL in the key are left out, and a later NULL measurement
    replaces an earlier value because the whole row is kept.
    """
    return last_per_key(observations, STATION_DAY_KEY, ["ingest_seq"], drop_null_keys=True)


def last_per_minute(observations: DataFrame) -> DataFrame:
    """The time table's rule: last-loaded row per minute across all stations."""
    return last_per_key(observations, MINUTE_KEY, ["ingest_seq"])


def last_per_station_minute(observations: DataFrame) -> DataFrame:
    """Last-loaded row per station and minute; loses only true repeats."""
    return last_per_key(observations, STATION_MINUTE_KEY, ["ingest_seq"])


def archive_columns() -> list[str]:
    return ["ingest_seq"] + REPORT_COLUMNS
