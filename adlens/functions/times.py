"""Event times, as seconds of a clock without time zone.

Log times are text. Only a real date and time written ``yyyy-MM-dd HH:mm:ss``
(or with slashes) counts; anything else has no time. Every day has 24 hours, so
seconds are counted from 1970-01-01 without looking at the session's time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WRITTEN = r"^\d{4}([-/])\d{2}\1\d{2} ([01]\d|2[0-3]):[0-5]\d:[0-5]\d\z"
DAY = 86_400


def clock_seconds(name: str) -> Column:
    """Seconds since 1970-01-01 00:00:00 of the time written in column ``name``, or null."""
    return F.expr(f"""CASE WHEN {name} RLIKE '{_WRITTEN.replace(chr(92), chr(92) * 2)}' THEN
        unix_date(try_cast(translate(left({name}, 10), '/', '-') AS DATE)) * {DAY}L
        + int(substr({name}, 12, 2)) * 3600 + int(substr({name}, 15, 2)) * 60 + int(substr({name}, 18, 2)) END""")


def clock_time(seconds: Column) -> Column:
    """The time that ``clock_seconds`` counted, as ``timestamp_ntz``."""
    return F.to_timestamp_ntz(F.lit("1970-01-01 00:00:00")) + F.make_dt_interval(secs=seconds.cast("decimal(18,6)"))


def clock_date(seconds: Column) -> Column:
    return F.date_from_unix_date(F.floor(seconds / DAY).cast("int"))
