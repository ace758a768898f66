"""UTC calendar parts of instants, independent of the session time zone.

Spark's `hour`, `to_date` and friends follow `spark.sql.session.timeZone`;
reports here are defined in UTC, so they work from epoch seconds instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_SECONDS = 86400


def epoch_seconds(ts: Column) -> Column:
    """Seconds since the epoch, with the microsecond fraction kept."""
    return F.unix_micros(ts) / F.lit(1_000_000.0)


def utc_date(ts: Column) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(DAY_SECONDS * 1_000_000)).cast("int"))


def utc_midnight(day: Column) -> Column:
    """The instant a UTC date starts."""
    return F.timestamp_seconds(F.unix_date(day).cast("bigint") * F.lit(DAY_SECONDS))


def utc_hour_start(ts: Column) -> Column:
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(3_600_000_000)) * F.lit(3_600_000_000))


def utc_hour(ts: Column) -> Column:
    return F.pmod(F.floor(F.unix_micros(ts) / F.lit(3_600_000_000)), F.lit(24)).cast("int")


def utc_weekday(ts: Column) -> Column:
    """ISO weekday in UTC: 1 for Monday to 7 for Sunday (1970-01-01 was a Thursday)."""
    days = F.floor(F.unix_micros(ts) / F.lit(DAY_SECONDS * 1_000_000))
    return (F.pmod(days + F.lit(3), F.lit(7)) + F.lit(1)).cast("int")


def hours_between(later: Column, earlier: Column) -> Column:
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(3_600_000_000.0)


def seconds_between(later: Column, earlier: Column) -> Column:
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)
