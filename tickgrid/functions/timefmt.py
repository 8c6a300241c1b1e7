"""Timestamp expressions for trade moments and candle buckets.

All times are wall-clock ``timestamp_ntz`` values with no zone. The
expressions avoid ``date_trunc`` and ``date_format``, which go through the
session time zone and can shift times inside a daylight-saving gap.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000


def day_start(ts: Column) -> Column:
    """Midnight of the timestamp's own day, as ``timestamp_ntz``."""
    return ts.cast("date").cast("timestamp_ntz")


def ms_of_day(ts: Column) -> Column:
    """Whole milliseconds since midnight of the timestamp's day.

    Built from the clock fields, which ``timestamp_ntz`` holds without any
    zone, in integer arithmetic.
    """
    seconds_ms = (F.extract(F.lit("SECOND"), ts) * F.lit(1000)).cast("long")
    return F.hour(ts).cast("long") * 3600000 + F.minute(ts).cast("long") * 60000 + seconds_ms


def minute_of_day(ts: Column) -> Column:
    """Minutes since midnight: ``HHmm`` bounds compare against this."""
    return F.hour(ts) * 60 + F.minute(ts)


def bucket_start(ts: Column, width_ms: int) -> Column:
    """Start of the fixed-width bucket holding ``ts``.

    Buckets are counted from midnight of the trade's own day, so a width
    that does not divide a day still starts every day at 00:00 and the last
    bucket of a day is cut at midnight.
    """
    if width_ms <= 0:
        raise ValueError(f"width must be a positive number of milliseconds, got {width_ms}")
    ms = ms_of_day(ts)
    return F.timestamp_add("MILLISECOND", ms - F.pmod(ms, F.lit(int(width_ms))), day_start(ts))


def parse_moment17(text: Column) -> Column:
    """Parse ``yyyyMMddHHmmssSSS`` text into ``timestamp_ntz``.

    Returns null unless the text is exactly 17 digits naming a real date and
    time (hour below 24, second below 60).
    """
    s = text
    ok = s.rlike(r"^[0-9]{17}$") & (s.substr(13, 2).cast("int") < 60)
    seconds = (s.substr(13, 5).cast("decimal(8,0)") / F.lit(1000)).cast("decimal(8,6)")
    parsed = F.try_make_timestamp_ntz(
        s.substr(1, 4).cast("int"),
        s.substr(5, 2).cast("int"),
        s.substr(7, 2).cast("int"),
        s.substr(9, 2).cast("int"),
        s.substr(11, 2).cast("int"),
        seconds,
    )
    return F.when(ok, parsed)


def format_moment17(ts: Column) -> Column:
    """Render a timestamp as 17 digits ``yyyyMMddHHmmssSSS``.

    Goes through the string cast of ``timestamp_ntz`` (``yyyy-MM-dd
    HH:mm:ss[.fraction]``), keeps the digits and pads the missing fraction.
    """
    digits = F.regexp_replace(ts.cast("string"), r"[^0-9]", "")
    return F.substring(F.rpad(digits, 17, "0"), 1, 17)


def parse_yyyymmdd(value: str, name: str = "date") -> dt.datetime:
    """Validate a ``yyyyMMdd`` bound on the driver and return midnight of it."""
    v = str(value).strip()
    if len(v) != 8 or not v.isdigit():
        raise ValueError(f"{name} must be yyyyMMdd, got {value!r}")
    try:
        return dt.datetime(int(v[:4]), int(v[4:6]), int(v[6:]))
    except ValueError as exc:
        raise ValueError(f"{name} is not a real date: {value!r}") from exc


def parse_hhmm(value: str, name: str = "time") -> int:
    """Validate an ``HHmm`` bound (0000 to 2400) and return minutes of day."""
    v = str(value).strip()
    if len(v) != 4 or not v.isdigit():
        raise ValueError(f"{name} must be four digits HHmm, got {value!r}")
    hh, mm = int(v[:2]), int(v[2:])
    if mm >= 60 or hh * 60 + mm > 24 * 60:
        raise ValueError(f"{name} must lie between 0000 and 2400, got {value!r}")
    return hh * 60 + mm
