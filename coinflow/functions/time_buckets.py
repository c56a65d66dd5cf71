"""Time buckets on epoch time, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS = 1_000_000


def floor_ts(ts: Column, seconds: int) -> Column:
    """``ts`` floored to a multiple of ``seconds`` of UTC epoch time."""
    step = F.lit(seconds * MICROS)
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, step))


def bucket_id(ts: Column, seconds: int) -> Column:
    """Index of the ``seconds``-long epoch bucket holding ``ts``."""
    return F.floor(F.unix_micros(ts) / F.lit(seconds * MICROS)).cast("long")


def utc_hour(ts: Column) -> Column:
    return floor_ts(ts, 3600)


def utc_day(ts: Column) -> Column:
    """UTC calendar date of ``ts``, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def utc_weekday(ts: Column) -> Column:
    """ISO weekday of ``ts`` in UTC: 1 for Monday to 7 for Sunday.  The epoch
    day, 1970-01-01, was a Thursday."""
    days = F.floor(F.unix_seconds(ts) / F.lit(86400))
    return (F.pmod(days + F.lit(3), F.lit(7)) + F.lit(1)).cast("int")


def utc_hour_of_day(ts: Column) -> Column:
    """Hour of the UTC day of ``ts``, 0 to 23."""
    return F.floor(F.pmod(F.unix_seconds(ts), F.lit(86400)) / F.lit(3600)).cast("int")


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds, microseconds as the fraction."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(float(MICROS))


def record_order(prefix: str = "") -> Column:
    """``ord``: arrival time, then broker partition, then offset."""
    return F.struct(F.col(prefix + "arrival_ts").alias("arrival_ts"),
                    F.col(prefix + "partition_id").alias("partition_id"),
                    F.col(prefix + "seq").alias("seq"))
