"""Calendar columns derived from the five integer time parts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def quarter(month="month") -> Column:
    """Quarter 1-4 of a month number."""
    m = F.col(month) if isinstance(month, str) else month
    return (F.floor((m - 1) / 3) + 1).cast("int")


def month_start(year="year", month="month") -> Column:
    """First day of the month as a DATE."""
    return F.make_date(F.col(year), F.col(month), F.lit(1))


def report_time_ntz() -> Column:
    """Report time as TIMESTAMP_NTZ (the parts carry no zone); NULL if invalid."""
    return F.try_make_timestamp_ntz(
        F.col("year"), F.col("month"), F.col("day"), F.col("hour"), F.col("minute"), F.lit(0)
    )


def report_time_utc() -> Column:
    """Report time as an instant, reading the parts as UTC whatever the session zone."""
    return F.try_make_timestamp(
        F.col("year"),
        F.col("month"),
        F.col("day"),
        F.col("hour"),
        F.col("minute"),
        F.lit(0),
        F.lit("UTC"),
    )
