"""Calendar columns computed from epoch milliseconds.

The day and hour are derived arithmetically from the instant, shifted by the
requested zone's offset, so the results never depend on the session time
zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_MS = 86_400_000
HOUR_MS = 3_600_000


def local_millis(ts: Column, tz: str = "UTC") -> Column:
    """Epoch milliseconds shifted to the wall clock of ``tz``."""
    if tz in (None, "UTC", "Z", "+00:00"):
        return ts
    return F.unix_millis(F.from_utc_timestamp(F.timestamp_millis(ts), tz))


def day_text(ms: Column) -> Column:
    """``yyyy-MM-dd`` of an epoch-millisecond wall clock."""
    return F.date_from_unix_date(F.floor(ms / DAY_MS).cast("int")).cast("string")


def hour_text(ms: Column) -> Column:
    """Two-digit hour (``00`` to ``23``) of an epoch-millisecond wall clock."""
    return F.lpad(F.floor(F.pmod(ms, F.lit(DAY_MS)) / HOUR_MS).cast("string"), 2, "0")


def log_date(ts: Column, tz: str = "UTC") -> Column:
    return day_text(local_millis(ts, tz))


def log_hour(ts: Column, tz: str = "UTC") -> Column:
    return hour_text(local_millis(ts, tz))


def floor_millis(ms: Column, step_ms: int) -> Column:
    """Start of the ``step_ms``-long slot holding ``ms``, aligned to the epoch."""
    return ms - F.pmod(ms, F.lit(step_ms))


def hour_start(ms: Column) -> Column:
    """UTC hour start of an epoch-millisecond instant, as a timestamp."""
    return F.timestamp_millis(floor_millis(ms, HOUR_MS))


def instant_millis(ts: Column) -> Column:
    """Epoch milliseconds of a timestamp column."""
    return F.unix_millis(ts)


def add_log_time(df, tz: str = "UTC", ts: str = "ts"):
    """Add ``logDate`` (``yyyy-MM-dd``) and ``logHour`` (``HH``) of ``ts`` in ``tz``."""
    wall = local_millis(F.col(ts), tz)
    return df.withColumn("logDate", day_text(wall)).withColumn("logHour", hour_text(wall))


def order_date(create_time: Column) -> Column:
    """Text before the first space of an order time, or the whole text."""
    return F.substring_index(create_time, " ", 1)


def order_hour(create_time: Column) -> Column:
    """Text after the first space up to the next colon; NULL without a space."""
    space = F.instr(create_time, " ")
    after = F.substring(create_time, space + 1, F.length(create_time))
    return F.when(space > 0, F.substring_index(after, ":", 1))


def add_order_time(df, create_time: str = "create_time"):
    """Add ``create_date`` and ``create_hour`` split from the creation time text."""
    t = F.col(create_time)
    return df.withColumn("create_date", order_date(t)).withColumn("create_hour", order_hour(t))
