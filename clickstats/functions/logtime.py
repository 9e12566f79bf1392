"""Access-log time expressions.

Log times look like ``[10/Nov/2016:00:01:02 +0800]``.  They are parsed to an
instant and written as wall-clock text ``yyyy-MM-dd HH:mm:ss`` in a chosen zone.
A time that cannot be read (missing, malformed or an impossible date such as
``31/Nov``) becomes epoch 0.  The text is built with arithmetic on epoch
microseconds, so the result does not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Brackets are literal, months are English abbreviations, Z reads +0800.
LOG_TIME_PATTERN = "'['dd/MMM/yyyy:HH:mm:ss Z']'"
MONTHS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")
DEFAULT_ZONE = "+08:00"


def parse_log_time(raw: Column) -> Column:
    """Bracketed, zoned log time to TIMESTAMP; null when unreadable.

    Months count in the case that logs write them in, which the pattern alone ignores."""
    return F.when(F.substring(raw, 5, 3).isin(*MONTHS), F.try_to_timestamp(raw, F.lit(LOG_TIME_PATTERN)))


def epoch_ms(ts: Column) -> Column:
    """Milliseconds since 1970-01-01 UTC, 0 when ``ts`` is null."""
    return F.coalesce(F.unix_millis(ts), F.lit(0).cast("bigint"))


def wall_clock_text(ts: Column, zone: str = DEFAULT_ZONE) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` of ``ts`` in ``zone``; epoch 0 when ``ts`` is null.

    ``from_utc_timestamp`` shifts the instant by the zone's offset at that
    instant, so its epoch seconds count local wall-clock seconds.
    """
    base = F.coalesce(ts, F.timestamp_seconds(F.lit(0)))
    local = F.unix_seconds(F.from_utc_timestamp(base, zone))
    return F.timestamp_add("SECOND", local, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")).cast("string")


def day_key(time_text: Column) -> Column:
    """``yyyyMMdd`` from the first ten characters of ``yyyy-MM-dd ...`` text."""
    return F.replace(F.substring(time_text, 1, 10), F.lit("-"), F.lit(""))
