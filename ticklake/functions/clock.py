"""Nanosecond epoch times, New York market days and bucket starts.

Trade times arrive as epoch nanoseconds.  Spark timestamps hold microseconds,
so the nanosecond value stays the ordering column and timestamps are derived
from it.  Every expression here is independent of the session time zone:
New York wall-clock time is taken from ``from_utc_timestamp`` (which shifts an
instant by the zone's offset at that instant) and dates are computed from
integer day numbers, never from a session-dependent cast.
"""

from __future__ import annotations

import datetime as _dt
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

from ticklake.codes import MARKET_TZ

NS_PER_US = 1_000
NS_PER_SECOND = 1_000_000_000
US_PER_DAY = 86_400_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_div(c, n: int) -> Column:
    """Exact integer floor division of a bigint column by a positive constant."""
    c = _col(c)
    return F.call_function("div", c - F.pmod(c, F.lit(n)), F.lit(n)).cast("long")


def ns_to_timestamp(ns) -> Column:
    """Instant of an epoch-nanosecond value, floored to the microsecond."""
    return F.timestamp_micros(floor_div(ns, NS_PER_US))


def ns_to_optional_timestamp_ns(ns) -> Column:
    """Epoch nanoseconds where 0 or null both mean 'not reported'."""
    ns = _col(ns)
    return F.when(ns.isNull() | (ns == 0), F.lit(None).cast("long")).otherwise(ns)


def market_wall_micros(ts) -> Column:
    """New York wall-clock time of an instant, as microseconds after the local epoch."""
    return F.unix_micros(F.from_utc_timestamp(_col(ts), MARKET_TZ))


def market_date_of_ts(ts) -> Column:
    """New York calendar date of an instant, daylight saving applied."""
    local = market_wall_micros(ts)
    return F.date_from_unix_date(floor_div(local, US_PER_DAY).cast("int"))


def market_date_of_ns(ns) -> Column:
    """New York calendar date of an epoch-nanosecond instant."""
    return market_date_of_ts(ns_to_timestamp(ns))


def market_minute_of_day(ts) -> Column:
    """Minutes after New York midnight of an instant (0 to 1439)."""
    local = market_wall_micros(ts)
    return floor_div(F.pmod(local, F.lit(US_PER_DAY)), 60_000_000).cast("int")


def market_midnight(date) -> Column:
    """Instant of New York midnight at the start of a date."""
    local_midnight = F.timestamp_micros(F.unix_date(_col(date)).cast("long") * F.lit(US_PER_DAY))
    return F.to_utc_timestamp(local_midnight, MARKET_TZ)


def floor_seconds(ns, seconds: int) -> Column:
    """Instant of an epoch-nanosecond value floored to a multiple of ``seconds``."""
    return F.timestamp_seconds(floor_div(ns, NS_PER_SECOND * seconds) * F.lit(seconds))


def file_day(file_name) -> Column:
    """Date in the first ten characters of a delivered file name, null when invalid."""
    head = F.substring(_col(file_name), 1, 10)
    return F.when(head.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), head.try_cast("date"))


def market_midnight_ns(day: _dt.date) -> int:
    """Epoch nanoseconds of New York midnight at the start of ``day`` (driver-side constant)."""
    local = _dt.datetime(day.year, day.month, day.day, tzinfo=ZoneInfo(MARKET_TZ))
    return int(local.timestamp()) * NS_PER_SECOND
