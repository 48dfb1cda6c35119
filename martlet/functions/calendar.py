"""Business-calendar expressions.

All instants are ``TIMESTAMP`` values (or epoch microseconds). Local
wall-clock values are ``TIMESTAMP_NTZ``. Every expression here gives the same
answer whatever ``spark.sql.session.timeZone`` is: instants become UTC wall-clock
values by counting from the epoch, never through the session zone, which may skip or
repeat an hour.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day names accepted by ``week_start`` and their ``dayofweek`` numbers (Sunday = 1).
WEEKDAY_NUMBERS = {
    "sunday": 1,
    "monday": 2,
    "tuesday": 3,
    "wednesday": 4,
    "thursday": 5,
    "friday": 6,
    "saturday": 7,
}


def _epoch() -> Column:
    return F.expr("timestamp_ntz'1970-01-01 00:00:00'")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def instant_from_micros(micros: Column | str) -> Column:
    """Epoch microseconds as a ``TIMESTAMP`` instant."""
    return F.timestamp_micros(_col(micros))


def local_datetime(instant: Column | str, tz: str) -> Column:
    """Wall-clock time of an instant in zone ``tz`` (``TIMESTAMP_NTZ``)."""
    seconds = F.unix_micros(_col(instant)).cast("decimal(20,0)") / F.lit(1_000_000).cast("decimal(7,0)")
    utc = _epoch() + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds.cast("decimal(18,6)"))
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc)


def local_date(instant: Column | str, tz: str) -> Column:
    """Calendar date of an instant in zone ``tz``."""
    return F.to_date(local_datetime(instant, tz))


def utc_date(instant: Column | str) -> Column:
    """Calendar date of an instant in UTC."""
    return local_date(instant, "UTC")


def wall_clock_as_utc(wall_clock: Column | str) -> Column:
    """Reads a ``TIMESTAMP_NTZ`` wall-clock value as a UTC instant."""
    gap = _col(wall_clock) - _epoch()
    part = lambda name: F.extract(F.lit(name), gap)
    minutes = (part("DAY").cast("bigint") * 24 + part("HOUR")) * 60 + part("MINUTE")
    return F.timestamp_micros(minutes * 60_000_000 + (part("SECOND") * 1_000_000).cast("bigint"))


def week_start(day: Column | str, weekday: str) -> Column:
    """The ``weekday`` on or before ``day``; a day that is that weekday maps to itself."""
    n = WEEKDAY_NUMBERS[weekday.lower()]
    d = _col(day)
    return F.date_sub(d, F.pmod(F.dayofweek(d) - F.lit(n), F.lit(7)))
